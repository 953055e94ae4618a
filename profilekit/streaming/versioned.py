"""Versioned Parquet tables: write a new version, never overwrite the one being read.

A table lives under ``root/v=<version>``; a version counts once its own ``_COMMITTED``
marker exists, written after Spark's job commit (so it does not depend on whether the
cluster writes ``_SUCCESS`` files). Streaming jobs name versions by micro-batch id, so a batch
replayed after a restart rewrites its own version from the same predecessor and the
result is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "v="
_MARKER = "_COMMITTED"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _fs(self):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:012d}"

    def versions(self) -> list[int]:
        """Committed versions in increasing order."""
        fs, root = self._fs()
        if not fs.exists(root):
            return []
        found = []
        jvm = self.spark._jvm
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)):
                    found.append(int(name[len(_PREFIX):]))
        return sorted(found)

    def latest(self, before: int | None = None) -> int | None:
        candidates = [v for v in self.versions() if before is None or v < before]
        return candidates[-1] if candidates else None

    def read(self, version: int | None = None) -> DataFrame:
        """A committed version (default: the newest); an empty table if none exists yet."""
        version = self.latest() if version is None else version
        if version is None:
            if self.schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(self.path(version))

    def read_before(self, version: int) -> DataFrame:
        """The newest committed version older than ``version``: the state a batch starts from."""
        previous = self.latest(before=version)
        if previous is None:
            if self.schema is None:
                raise FileNotFoundError(f"no committed version under {self.root} before {version}")
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(self.path(previous))

    def commit(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version``; rewriting the same version replaces only that version."""
        df.write.mode("overwrite").parquet(self.path(version))
        fs, _ = self._fs()
        fs.create(self.spark._jvm.org.apache.hadoop.fs.Path(self.path(version), _MARKER), True).close()
