"""Tests for reading and cleaning zipped exports. The corrupt archives are synthetic test data."""

from __future__ import annotations

import io
import zipfile
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from pyarrow import fs

from tauline.jobs import clean
from tauline.listings import EXPORT_FORMAT, SCHEMA
from tauline.plans.materialize import staged
from tauline.queries import cleaning_sql, ingest, ingest_sql, tables
from tauline.sources import archives
from tauline.sources.storage import StorageConfig
from tauline.sources.versions import read_latest
from tests import by_hand
from tests.compare import assert_matches_sql, assert_same_rows


def make_zip(*members: bytes) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for i, member in enumerate(members):
            archive.writestr(f"{9 - i}.txt", member)
    return buffer.getvalue()


@pytest.fixture(scope="module")
def unzipped(data_dir) -> pd.DataFrame:
    rows = []
    for archive in by_hand.read(data_dir, "listing_archives").itertuples():
        if zipfile.is_zipfile(io.BytesIO(archive.content)):
            with zipfile.ZipFile(io.BytesIO(archive.content)) as zip_file:
                member = io.BytesIO(zip_file.read(zip_file.namelist()[0]))
            lines = (line.strip().decode(errors="replace") for line in member)
            rows += [
                (archive.archive_id, line_no, line)
                for line_no, line in enumerate(lines, start=1)
            ]
    return pd.DataFrame(rows, columns=["file_id", "line_no", "line"])


def test_zip_line_scan(spark, data_dir, unzipped, output):
    assert_same_rows(
        ingest.zip_line_scan(spark, data_dir, output).collect(),
        unzipped.values.tolist(),
    )
    unreadable_ids = {
        row.archive_id for row in read_latest(spark, f"{output}/unreadable").collect()
    }
    assert (
        unreadable_ids
        == set(by_hand.read(data_dir, "listing_archives").archive_id)
        - set(unzipped.file_id)
        != set()
    )


@pytest.mark.parametrize(
    "loaded_file_bytes", [archives.LOADED_FILE_BYTES, 0], ids=["loaded", "streamed"]
)
@pytest.mark.parametrize("mounted", [False, True], ids=["local path", "mount table"])
def test_reads_directory_with_empty_and_corrupt_archives(
    spark, tmp_path, monkeypatch, loaded_file_bytes, mounted
):
    spark = spark.newSession()
    mount_table = f"store{loaded_file_bytes}"
    spark.conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./exports", tmp_path.as_uri()
    )
    monkeypatch.setattr(archives, "LOADED_FILE_BYTES", loaded_file_bytes)
    monkeypatch.setattr(archives, "LISTED_IDS", 1 if mounted else archives.LISTED_IDS)
    monkeypatch.setattr(archives, "PASSAGE_BYTES", 4)
    files = {
        "good 100%": make_zip(b"head\r\n\n a\rb \xff\n\n\nlast", b"ignored"),
        "hollow": make_zip(b""),
        "no member": make_zip(),
        "cut": make_zip(b"text")[:-10],
        "bad checksum": make_zip(b"line\n" * 9000 + b"end").replace(b"end", b"END"),
    }
    for name, content in files.items():
        (tmp_path / f"{name}.zip").write_bytes(content)
    input_dir = f"viewfs://{mount_table}/exports" if mounted else str(tmp_path)
    chunks_df = staged(archives.unzip(archives.read_zip_files(spark, input_dir)))
    actual = (
        archives.explode_lines(archives.drop_unreadable_text(chunks_df))
        .orderBy("line_no")
        .select("line_no", "line")
        .collect()
    )
    assert actual == list(enumerate(["head", "", "a\rb �", "", "", "last"], start=1))
    unreadable = {
        Path(row.file_name).stem
        for row in archives.unreadable_archives(chunks_df).collect()
    }
    assert unreadable == {"no member", "cut", "bad checksum"}


def test_cleaning_job_writes_clean_rows_skipped_lines_and_ledger(
    spark, data_dir, unzipped, tmp_path, output
):
    unzipped.to_parquet(tmp_path / "raw_lines.parquet")
    cleaned_df = ingest.clean_listing_archives(spark, data_dir, output)
    skipped_df = clean.read_skipped_lines(spark, output).withColumnRenamed(
        "archive_id", "file_id"
    )
    assert_matches_sql(
        cleaned_df,
        tmp_path,
        f"SELECT * EXCLUDE (file_id, line_no) FROM ({cleaning_sql.CLEAN_LISTINGS})",
    )
    assert_matches_sql(skipped_df, tmp_path, ingest_sql.QUARANTINE_MALFORMED)
    headers = {
        path.read_text("utf-8").partition("\n")[0]
        for path in Path(output).rglob("*.csv")
    }
    assert (
        headers == {",".join(EXPORT_FORMAT.clean_header)}
        and "isCab" in EXPORT_FORMAT.clean_header
    )

    ledger = ingest.archive_intake_ledger(spark, data_dir, output).collect()
    skipped_pdf = skipped_df.toPandas()
    assert len(ledger) == len(by_hand.read(data_dir, "listing_archives"))
    assert sum(entry.n_kept for entry in ledger) == cleaned_df.count()
    for entry in ledger:
        n_lines = (unzipped.file_id == entry.archive_id).sum()
        bad_line_nos = skipped_pdf.line_no[skipped_pdf.file_id == entry.archive_id]
        assert entry.status == {0: "unreadable", 1: "empty"}.get(n_lines, "cleaned")
        assert entry.n_lines == max(n_lines - 1, 0)
        assert (entry.n_bad, entry.first_bad_line) == (
            len(bad_line_nos),
            min(bad_line_nos, default=None),
        )


def test_restart_after_crash_writes_no_duplicates(
    spark, data_dir, tmp_path, output, monkeypatch
):
    archives_df = tables.table(spark, data_dir, "listing_archives")
    clean.clean_archives(
        archives_df.orderBy("archive_id").limit(2), EXPORT_FORMAT, output
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(clean, "_ledger", None)
        clean.clean_archives(archives_df, EXPORT_FORMAT, output)
    baseline_dir = str(tmp_path / "unbroken")
    for output_dir in (output, baseline_dir):
        clean.clean_archives(archives_df, EXPORT_FORMAT, output_dir)
    for read in (
        clean.read_ledger,
        lambda session, path: clean.read_clean_rows(session, path, SCHEMA),
    ):
        assert Counter(read(spark, output).collect()) == Counter(
            read(spark, baseline_dir).collect()
        )


def test_restart_skips_archives_in_completed_slices(
    spark, tmp_path, output, monkeypatch
):
    (exports_dir := tmp_path / "exports").mkdir()
    for i in range(4):
        (exports_dir / f"{i}.zip").write_bytes(make_zip(b"header\n" + b"," * 65))
    archives_df = archives.read_zip_files(spark, str(exports_dir))
    original_clean_slice = clean._clean_slice

    def fail_after_first_slice(*args):
        original_clean_slice(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(clean, "_clean_slice", fail_after_first_slice)
        clean.clean_archives(archives_df, EXPORT_FORMAT, output, archives_per_slice=2)
    completed = clean.read_ledger(spark, output).collect()
    # Replace completed archives with directories so they are still listed but can no longer be opened.
    for entry in completed:
        (exports_dir / Path(entry.file_name).name).unlink()
        (exports_dir / Path(entry.file_name).name).mkdir()
    clean.clean_archives(archives_df, EXPORT_FORMAT, output, archives_per_slice=2)
    assert (
        len(completed) == 2
        and [entry.n_kept for entry in clean.read_ledger(spark, output).collect()]
        == [1] * 4
    )


def test_object_store_paths_use_session_credentials(monkeypatch):
    # The access keys and the endpoint are dummy values.
    hadoop_conf = {
        "fs.s3a.access.key": "shared",
        "fs.s3a.bucket.cars.access.key": "own",
        "fs.s3a.endpoint": "s3.example",
    }
    monkeypatch.setattr(fs, "S3FileSystem", dict)
    expected_options = {"access_key": "own", "endpoint_override": "s3.example"}
    assert StorageConfig(hadoop_conf).locate("s3a://cars/a b/100%.zip") == (
        expected_options,
        "cars/a b/100%.zip",
    )
