"""Running Structured Streaming jobs to completion and reading what they wrote."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = 1) -> DataFrame:
    """A streaming DataFrame over files landing in ``path``, oldest first.

    ``max_files_per_trigger`` bounds each micro-batch, which is also the rate limit.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def run_batches(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Process everything available with ``handle(batch_df, batch_id)``, then stop.

    ``foreachBatch`` may replay the last batch after a failure, so handlers write only
    to locations named by the batch id (see ``VersionedTable`` and ``batch_path``).
    """
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_keyed(values: DataFrame, keys: Sequence[str], checkpoint: str, root: str) -> DataFrame:
    """Keep a streaming aggregate per key current, and return its newest value per key.

    Spark's state store (RocksDB, so state is not bound to memory) holds the aggregates in
    the checkpoint. Each micro-batch reads and writes only the keys it touches: their new
    values go to the folder of the batch below ``root``, which a replay replaces. A reader
    takes each key's value from its last batch.
    """
    spark = values.sparkSession
    spark.conf.set(STATE_STORE, ROCKS_DB)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(root, batch_id))

    query = (
        values.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    rest = [c for c in values.columns if c not in keys]
    schema = T.StructType([*values.schema.fields, T.StructField("batch", T.LongType())])
    written = read_batches(spark, root, schema)
    newest = written.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("_v"))
    return newest.select(*keys, *[F.col("_v")[c].alias(c) for c in rest])


def run_to_files(stream: DataFrame, checkpoint: str, path: str, fmt: str = "parquet",
                 partition_by: tuple[str, ...] = (), options: dict[str, str] | None = None, open_files: int = 16) -> None:
    """Append a stream to files with Spark's exactly-once file sink, then stop.

    A task keeps up to ``open_files`` partition values open at once, so it writes rows as they
    come instead of sorting all of them by partition first. Only rows of further values are sorted.
    """
    conf = stream.sparkSession.conf
    writer = stream.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, open_files)
    try:
        writer.outputMode("append").trigger(availableNow=True).start().awaitTermination()
    finally:
        conf.set(OPEN_FILES, before)


def batch_path(root: str, batch_id: int) -> str:
    """Output folder of one micro-batch; rewriting it on replay replaces only that batch."""
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Everything written under ``root`` by ``batch_path`` folders (empty if nothing yet)."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(*[f.name for f in schema.fields])
