"""Versioned folders, whose contents are replaced by adding a version rather than deleting data.

Each write goes to a new subfolder such as ``v000002`` and is committed once Spark writes its ``_SUCCESS`` marker.
A failed job therefore leaves earlier data readable, and a job can read the folder it writes to. The ``_CURRENT``
file points to the last published version. Partition discovery does not treat these subfolders as partitions, so
reading the folder directly cannot mix versions. Each folder supports one writer at a time, and old versions are
retained until the folder's owner removes them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tauline.plans.ordering import top_k_per_group

POINTER = "_CURRENT"
_VERSION = re.compile(r"v(\d{6,})")


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the next version, numbered after all committed and uncommitted versions."""
    return _version_path(folder, _max_version_number(spark, folder) + 1)


def list_committed_versions(
    spark: SparkSession, folder: str, last_table: str = "."
) -> list[str]:
    """List committed version paths, oldest first. A multi-table version is committed once its ``last_table`` is."""
    paths = [
        _version_path(folder, number) for number in _version_numbers(spark, folder)
    ]
    return [path for path in paths if _exists(spark, f"{path}/{last_table}/_SUCCESS")]


def latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version, or ``folder`` itself if it is unversioned."""
    if not (max_version := _max_version_number(spark, folder)):
        return folder
    for number in range(max_version, 0, -1):
        if _exists(spark, f"{_version_path(folder, number)}/_SUCCESS"):
            return _version_path(folder, number)
    raise FileNotFoundError(f"{folder} holds no finished version")


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the next version's path, then point ``_CURRENT`` to it if the ``with`` block succeeds."""
    path = next_version_path(spark, folder)
    yield path
    file_system, pointer = _get_fs_and_path(spark, f"{folder}/{POINTER}")
    with closing(file_system.create(pointer, True)) as stream:
        stream.write(path.rpartition("/")[2].encode())


def publish(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the folder's next Parquet version, and return the written rows."""
    with publishing(df.sparkSession, folder) as path:
        df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def read_latest(
    spark: SparkSession, folder: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read the latest committed version of the table in ``folder``."""
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(
        latest_version_path(spark, folder)
    )


def read_all(
    spark: SparkSession,
    folder: str,
    table: str,
    schema: str | StructType,
    last_table: str,
) -> DataFrame:
    """Read ``table`` across all committed versions, for folders where each version appends data."""
    return spark.read.schema(schema).parquet(
        *(
            f"{path}/{table}"
            for path in _require_committed_versions(spark, folder, last_table)
        )
    )


def read_upserted(
    spark: SparkSession, folder: str, keys: Sequence[str], schema: str
) -> DataFrame:
    """Return the latest row for each key across all committed versions."""
    df = spark.read.schema(schema).parquet(
        *_require_committed_versions(spark, folder), recursiveFileLookup=True
    )
    version = F.regexp_extract("_metadata.file_path", f".*/{_VERSION.pattern}/", 1)
    df = df.withColumn("version", version.cast("long"))
    return top_k_per_group(df, 1, [F.desc("version")], keys).select(
        StructType.fromDDL(schema).names
    )


def _require_committed_versions(
    spark: SparkSession, folder: str, last_table: str = "."
) -> list[str]:
    if committed_paths := list_committed_versions(spark, folder, last_table):
        return committed_paths
    raise FileNotFoundError(f"{folder} holds no finished version")


def _version_path(folder: str, number: int) -> str:
    return f"{folder.rstrip('/')}/v{number:06d}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def _max_version_number(spark: SparkSession, folder: str) -> int:
    """Return the highest version number, committed or not, or 0 if there is none.

    Starting from the ``_CURRENT`` pointer avoids listing all earlier versions.
    """
    file_system, pointer = _get_fs_and_path(spark, f"{folder}/{POINTER}")
    pointer_match = None
    if file_system.exists(pointer):
        with closing(file_system.open(pointer)) as stream:
            pointer_match = _VERSION.fullmatch(stream.readLine() or "")
    number = (
        int(pointer_match[1])
        if pointer_match
        else max(_version_numbers(spark, folder), default=0)
    )
    while _exists(spark, _version_path(folder, number + 1)):
        number += 1
    return number


def _version_numbers(spark: SparkSession, folder: str) -> list[int]:
    file_system, pattern = _get_fs_and_path(spark, f"{folder}/v[0-9]*")
    matches = (
        _VERSION.fullmatch(status.getPath().getName())
        for status in file_system.globStatus(pattern) or ()
    )
    return sorted(int(match[1]) for match in matches if match)
