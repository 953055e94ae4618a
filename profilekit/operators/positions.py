"""Numbering a key's rows in time order without sorting the whole key in one task.

Rows are numbered inside (key, time bucket) groups; a summary of one row per bucket adds
how many rows earlier buckets hold and when the last of them happened.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_in_time(
    df: DataFrame, key: str, ts: str, tiebreak: Sequence[str], name: str = "position",
    since: str = "seconds_since_previous", bucket_seconds: int = 86400,
) -> DataFrame:
    """Add ``name`` (1, 2, ... per ``key`` by ``ts``, then ``tiebreak``) and ``since``: whole
    seconds after the key's previous row, rounded down, NULL for its first.

    ``ts`` must not be NULL.
    """
    micros = F.unix_micros(F.col(ts))
    bucketed = df.withColumns({"_t": micros, "_b": F.floor(micros / F.lit(bucket_seconds * 1_000_000))})
    in_bucket = Window.partitionBy(key, "_b").orderBy("_t", *tiebreak)
    local = bucketed.withColumns({"_n": F.row_number().over(in_bucket), "_prev": F.lag("_t").over(in_bucket)})
    across = Window.partitionBy(key).orderBy("_b")
    buckets = bucketed.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_rows"), F.max("_t").alias("_last")).select(
        key, "_b",
        F.coalesce(F.sum("_rows").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lag("_last").over(across).alias("_carried"),
    )
    gap = F.col("_t") - F.coalesce("_prev", "_carried")
    return (
        local.join(buckets, [key, "_b"])
        .withColumns({name: (F.col("_before") + F.col("_n")).cast("bigint"), since: F.floor(gap / 1_000_000).cast("bigint")})
        .drop("_t", "_b", "_n", "_prev", "_before", "_carried")
    )
