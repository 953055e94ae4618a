"""The profile store in hash buckets, with one manifest per version.

Each id belongs to one bucket by its hash, and a manifest names the folder that holds each
bucket in that version. An upsert writes only buckets whose rows really change; the new
manifest keeps naming the old folders for all others. A lookup reads only the buckets of the
ids asked for. Readers of a version are never disturbed, since no version changes the folders
of another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.operators.store import STORE_COLUMNS, lookup, upsert
from profilekit.session import materialize
from profilekit.streaming.versioned import VersionedTable

KEY = "profile_id_str"
BUCKETS = 64


class BucketedStore:
    """``buckets`` counts for a new store; an existing one keeps its own number."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifests = VersionedTable(spark, f"{self.root}/manifests")
        self.buckets = buckets if self.latest() is None else self.manifests.read().first()["buckets"]

    def latest(self, before: int | None = None) -> int | None:
        return self.manifests.latest(before)

    def folders(self, version: int | None = None) -> dict[int, str]:
        """The folder of each bucket that holds rows, at most one per bucket."""
        return {r["bucket"]: r["folder"] for r in self.manifests.read(version).where("bucket IS NOT NULL").collect()}

    def read(self, version: int | None = None) -> DataFrame:
        """A version of the store (default: the newest)."""
        return self._rows(self.folders(version).values())

    def read_before(self, version: int) -> DataFrame:
        return self.read(self.latest(before=version))

    def commit(self, store: DataFrame, version: int) -> None:
        """Write a whole store as ``version``."""
        self._write(store.select(*STORE_COLUMNS), version, {})

    def upsert(self, items: DataFrame, version: int) -> None:
        """Write ``version``: the one before it with whole items replaced by id. Items equal to
        the stored ones change no bucket."""
        before = self.folders(self.latest(before=version))
        placed = materialize(items.select(*STORE_COLUMNS, self._bucket(KEY)))
        stored = self._rows([before[b] for b in self._found(placed) if b in before])
        fresh = materialize(placed.drop("bucket").exceptAll(stored).select("*", self._bucket(KEY)))
        changed = self._found(fresh)
        kept = {b: folder for b, folder in before.items() if b not in changed}
        self._write(upsert(self._rows([before[b] for b in changed if b in before]), fresh.drop("bucket")), version, kept)

    def lookup(self, requests: DataFrame, id_col: str = "customer_id") -> DataFrame:
        """Answer lookup requests from the newest version, reading only the buckets they fall in."""
        folders = self.folders()
        asked = self._found(requests.select(self._bucket(id_col)))
        return lookup(self._rows([folders[b] for b in asked if b in folders]), requests, id_col)

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int").alias("bucket")

    def _found(self, placed: DataFrame) -> list[int]:
        return [r["bucket"] for r in placed.select("bucket").distinct().collect()]

    def _rows(self, folders) -> DataFrame:
        schema = ("profile_id_str string, profile_id long, user_id string, email_normalized string, "
                  "first_name_std string, last_name_std string, ingest_date date")
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _write(self, rows: DataFrame, version: int, kept: dict[int, str]) -> None:
        data = f"{self.root}/data/v={version:012d}"
        rows.select("*", self._bucket(KEY)).repartition(self.buckets, "bucket").write.mode("overwrite").partitionBy(
            "bucket").parquet(data)
        schema = "bucket int, folder string, buckets int"
        # A row without a bucket keeps the number of buckets of a store without rows.
        written = self.spark.read.schema("profile_id_str string, bucket int").parquet(data)
        manifest = [(b, f"{data}/bucket={b}", self.buckets) for b in self._found(written)]
        manifest += [(b, folder, self.buckets) for b, folder in kept.items()] + [(None, None, self.buckets)]
        self.manifests.commit(self.spark.createDataFrame(manifest, schema).coalesce(1), version)
