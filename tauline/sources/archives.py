"""Read zip archives as numbered lines of text.

A zip member is not splittable, so a single task decompresses it once. That task only splits the text into
line-aligned chunks and writes them in small row groups, which all executors can then parse in parallel.
"""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tauline.functions import csv_fields, sql
from tauline.plans.joins import lookup_join
from tauline.sources.storage import StorageConfig

PASSAGE_SCHEMA = "archive_id bigint, file_name string, first_line bigint, n_lines bigint, text string, problem string"
PASSAGE_BYTES = 2**15
PASSAGES_PER_BATCH = 256
# Options for writing text chunks as Parquet.
SMALL_ROW_GROUPS = {"parquet.block.size": str(4 * 2**20)}

# Maximum number of unreadable archive IDs to inline in an IN filter. Above this, an anti join is used.
LISTED_IDS = 10_000
# Larger files are streamed from storage inside the task, not loaded into a binary column.
LOADED_FILE_BYTES = 256 * 2**20

_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    RuntimeError,
    ValueError,
)


def read_zip_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the ``*.zip`` files at ``paths`` as ``archive_id``, ``file_name`` and ``content``.

    The ID is a hash of the path, so it is stable across runs. Filtering on it prunes the other files without
    opening them. ``content`` is null for large files.
    """
    files = spark.read.load(
        paths if isinstance(paths, str) else list(paths),
        "binaryFile",
        pathGlobFilter="*.zip",
    )
    archives = files.selectExpr(
        f"{sql.stable_id('_metadata.file_path')} AS archive_id",
        "path AS file_name",
        "*",
    )
    small_files = archives.where(F.col("length") <= LOADED_FILE_BYTES).select(
        "archive_id", "file_name", "content"
    )
    large_files = archives.where(F.col("length") > LOADED_FILE_BYTES).select(
        "archive_id", "file_name"
    )
    return small_files.unionByName(large_files, allowMissingColumns=True)


def unzip(archives: DataFrame) -> DataFrame:
    """Decompress the first member of each archive into chunks of ``n_lines`` lines, starting at ``first_line``.

    Each archive ends with a status row that has no text. Its ``problem`` holds the error if the archive is
    unreadable. Corruption may only be detected by the final checksum, so materialize the result and then apply
    :func:`drop_unreadable_text`.
    """
    schema = StructType.fromDDL(PASSAGE_SCHEMA)
    storage = StorageConfig.of(archives.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for archive in batch.to_pylist():
                content = archive.pop("content")
                for chunk in _read_chunks(storage, archive["file_name"], content):
                    buffer.append(archive | chunk)
                    if len(buffer) == PASSAGES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer = []
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return archives.select("archive_id", "file_name", "content").mapInArrow(
        decompress_batches, schema
    )


def drop_unreadable_text(chunks: DataFrame) -> DataFrame:
    """Drop the text chunks of unreadable archives from the output of :func:`unzip`, keeping all status rows."""
    unreadable_df = unreadable_archives(chunks).select("archive_id")
    if (
        len(
            unreadable_ids := unreadable_df.limit(LISTED_IDS + 1)
            .toArrow()["archive_id"]
            .to_pylist()
        )
        <= LISTED_IDS
    ):
        return chunks.where(
            f"n_lines = 0 OR NOT {archive_id_predicate(unreadable_ids)}"
        )
    return lookup_join(
        chunks.where("n_lines > 0"), unreadable_df, ["archive_id"], "anti"
    ).union(chunks.where("n_lines = 0"))


def archive_id_predicate(ids: Sequence[int]) -> str:
    """Build a SQL predicate that matches ``archive_id`` against a short list of IDs."""
    return (
        f"archive_id IN ({', '.join(f'{archive_id}L' for archive_id in ids)})"
        if ids
        else "false"
    )


def explode_lines(chunks: DataFrame) -> DataFrame:
    """Explode chunks into rows of ``archive_id``, 1-based ``line_no`` and whitespace-trimmed ``line``."""
    lines = chunks.selectExpr(
        "archive_id",
        "first_line",
        r"posexplode(split(text, '\n', -1)) AS (place, line)",
    )
    return lines.selectExpr(
        "archive_id",
        "first_line + place AS line_no",
        f"{csv_fields.trim_whitespace('line')} AS line",
    )


def unreadable_archives(chunks: DataFrame) -> DataFrame:
    """Return the archives that :func:`unzip` could not read, with the error message in ``problem``."""
    return chunks.where("problem IS NOT NULL").select(
        "archive_id", "file_name", "problem"
    )


def _read_chunks(
    storage: StorageConfig, file_name: str, content: bytes | None
) -> Iterator[dict]:
    # An in-memory I/O error means corruption. A storage I/O error may be transient, so let the task fail and retry.
    corruption_errors = _DAMAGE if content is None else (*_DAMAGE, OSError)
    first_line = 1
    error_message = None
    with _open_archive(storage, file_name, content) as file:
        try:
            for block in _read_line_blocks(file):
                text = block.removesuffix(b"\n").decode("utf-8", errors="replace")
                n_lines = text.count("\n") + 1
                yield {"first_line": first_line, "n_lines": n_lines, "text": text}
                first_line += n_lines
        except corruption_errors as error:
            error_message = f"{type(error).__name__}: {error}"
    yield {"first_line": 0, "n_lines": 0, "problem": error_message}


def _open_archive(
    storage: StorageConfig, file_name: str, content: bytes | None
) -> IO[bytes]:
    if content is not None:
        return io.BytesIO(content)
    file_system, path = storage.locate(file_name)
    return file_system.open_input_file(path)


def _read_line_blocks(file: IO[bytes]) -> Iterator[bytes]:
    with zipfile.ZipFile(file) as archive:
        if not archive.infolist():
            raise zipfile.BadZipFile("the archive has no member")
        with archive.open(archive.infolist()[0]) as member:
            while block := member.read(PASSAGE_BYTES):
                yield block + member.readline()
