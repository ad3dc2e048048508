"""Access cluster storage from Python tasks, for file formats that Spark cannot read or write."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps PyArrow S3 client options to the equivalent Hadoop settings under fs.s3a.
S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


@dataclass(frozen=True)
class StorageConfig:
    """A session's Hadoop storage settings, which let PyArrow open the same URIs with the same credentials."""

    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> StorageConfig:
        settings = _get_hadoop_conf(spark).getValByRegex(
            r"^(fs|dfs|hadoop\.security)\."
        )
        # Serialize to JSON to fetch all settings in one Py4J call rather than several per setting.
        return cls(
            json.loads(
                spark._jvm.com.fasterxml.jackson.databind.ObjectMapper().writeValueAsString(
                    settings
                )
            )
        )

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a Hadoop URI to a PyArrow file system and a path within it. A URI without a scheme is local.

        Schemes without a PyArrow client fall back to Hadoop's native library.
        """
        scheme, has_scheme, rest = uri.partition(":/")
        if not has_scheme or "/" in scheme:
            return fs.LocalFileSystem(), uri
        authority, _, path = (
            rest[1:].partition("/") if rest.startswith("/") else ("", "", rest)
        )
        if scheme == "file":
            return fs.LocalFileSystem(), f"/{path}"
        if scheme in ("s3", "s3a", "s3n"):
            return fs.S3FileSystem(**self._s3_options(authority)), f"{authority}/{path}"
        if scheme == "gs":
            return fs.GcsFileSystem(), f"{authority}/{path}"
        if scheme in ("abfs", "abfss"):
            container, _, host = authority.partition("@")
            account_key = self.settings.get(f"fs.azure.account.key.{host}")
            return (
                fs.AzureFileSystem(host.partition(".")[0], account_key=account_key),
                f"{container}/{path}",
            )
        if scheme == "viewfs" and (target := self._mounted(authority, f"/{path}")):
            return self.locate(target)
        return (
            fs.HadoopFileSystem(
                f"{scheme}://{authority}", port=0, extra_conf=dict(self.settings)
            ),
            f"/{path}",
        )

    def _s3_options(self, bucket: str) -> dict[str, str]:
        return {
            option: value
            for option, name in S3_OPTIONS.items()
            if (
                value := self.settings.get(f"fs.s3a.bucket.{bucket}.{name}")
                or self.settings.get(f"fs.s3a.{name}")
            )
        }

    def _mounted(self, mount_table: str, path: str) -> str | None:
        link_prefix = f"fs.viewfs.mounttable.{mount_table or 'default'}.link."
        for name, target in self.settings.items():
            if name.startswith(link_prefix) and f"{path}/".startswith(
                f"{name.removeprefix(link_prefix)}/"
            ):
                return target.rstrip("/") + path.removeprefix(
                    name.removeprefix(link_prefix)
                )
        return None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority resolved from the session's Hadoop configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(_get_hadoop_conf(spark))
        .makeQualified(hadoop_path)
        .toString()
    )


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()
