"""File scans and sinks: JSON lines, JSON documents, Parquet, optional sources.

JSON framing is explicit: line mode on multi-line documents, or multi-line mode on JSON
lines, silently keeps only the first record, so each format has its own scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


class CorruptInputError(ValueError):
    """Raised when no record of an input could be parsed."""


def scan_json_lines(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """One record per line. Pass the contract's schema to skip the inference pass."""
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    return (reader.schema(schema) if schema is not None else reader).json(path)


def scan_json_documents(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Files that each hold one (possibly pretty-printed) object or array; one row per element."""
    reader = (
        spark.read.option("multiLine", True).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    )
    return (reader.schema(schema) if schema is not None else reader).json(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def sample_corrupt_records(df: DataFrame, n: int = 5) -> list[str]:
    """Up to ``n`` unparsable records, for error messages.

    Spark refuses a query that reads only the corrupt-record column of a raw JSON scan.
    When that is the only column (nothing parsed), lines are sampled from a text scan of
    the same files; otherwise the column is read together with a parsed column.
    """
    if CORRUPT not in df.columns:
        return []
    others = [c for c in df.columns if c != CORRUPT]
    if not others:
        files = df.inputFiles()
        if not files:
            return []
        lines = df.sparkSession.read.text(files).where(F.trim("value") != "").limit(n).collect()
        return [r.value for r in lines]
    rows = df.select(F.col(CORRUPT).alias("record"), F.col(others[0])).where(F.col("record").isNotNull()).limit(n).collect()
    return [r.record for r in rows]


def guard_corrupt_input(df: DataFrame) -> DataFrame:
    """Fail when nothing parsed (only the corrupt-record column exists), showing five samples.

    Partly corrupt input passes through unchanged.
    """
    if list(df.columns) == [CORRUPT]:
        raise CorruptInputError(f"input holds no parsable record; samples: {sample_corrupt_records(df, 5)}")
    return df


def _is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return True
    if fs.getFileStatus(hadoop_path).isDirectory():
        visible = [s for s in fs.listStatus(hadoop_path) if not s.getPath().getName().startswith(("_", "."))]
        return len(visible) == 0
    return False


def scan_optional_source(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a Parquet source that may not exist yet.

    Only a missing path or an empty folder becomes an empty table of nullable strings;
    a damaged file still fails, so it can never silently empty a downstream table.
    """
    if _is_missing_or_empty(spark, path):
        schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
        return spark.createDataFrame([], schema)
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
            return spark.createDataFrame([], schema)
        raise


def write_objects(df: DataFrame, root: str, key: str = "object_key", body: str = "body") -> None:
    """Write each row's text as one file at exactly ``root/<key>``, replacing what is there.

    Tasks write their own rows, so nothing passes through the driver. A file is written under
    another name and then moved, so a reader never sees half of it, and a task that runs again
    writes the same files. A key that would lie outside ``root`` or name a folder is replaced
    by ``unplaced/`` and its digest. ``root`` is a path or URI that pyarrow's file systems know.
    """
    unsafe = F.col(key).rlike(r"(^|/)\.{0,2}(/|$)")
    placed = F.when(unsafe, F.concat(F.lit("unplaced/"), F.sha2(key, 256))).otherwise(F.col(key))

    def write(rows):
        files, base = fs.FileSystem.from_uri(root)
        for row in rows:
            path = f"{base}/{row[key]}"
            folder = path.rsplit("/", 1)[0]
            unfinished = f"{folder}/.{uuid.uuid4().hex}"
            files.create_dir(folder, recursive=True)
            with files.open_output_stream(unfinished) as out:
                out.write(row[body].encode())
            files.move(unfinished, path)

    df.select(placed.alias(key), body).foreachPartition(write)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return what was written."""
    sink_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def sink_parquet(df: DataFrame, path: str, files: int | None = None, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path``. Writes in parallel unless ``files`` asks for compaction."""
    out = df.repartition(files) if files else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
