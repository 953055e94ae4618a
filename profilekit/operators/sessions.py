"""Gap-based sessionization that stays parallel when one session is huge.

Events are first numbered into visits inside (session, time bucket) groups, so no task
holds more than one bucket of one session. A small per-bucket summary (first and last
time, visits) then decides, bucket by bucket, whether a bucket's first visit continues
the previous bucket's last visit, and gives each bucket its visit offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_visits(
    events: DataFrame,
    session: str = "session_id",
    ts: str = "event_timestamp",
    tiebreak: str = "event_id",
    gap_seconds: int = 1800,
    bucket_seconds: int = 86400,
    name: str = "visit_no",
) -> DataFrame:
    """Add ``name``: a new visit starts at a session's first event and after any gap > ``gap_seconds``."""
    micros = F.unix_micros(F.col(ts))
    gap = F.lit(gap_seconds * 1_000_000)
    bucketed = events.withColumns({"_t": micros, "_b": F.floor(micros / F.lit(bucket_seconds * 1_000_000))})
    in_bucket = Window.partitionBy(session, "_b").orderBy("_t", tiebreak)
    local = bucketed.withColumn("_prev", F.lag("_t").over(in_bucket)).withColumn(
        "_local", F.sum(F.when(F.col("_prev").isNull() | ((F.col("_t") - F.col("_prev")) > gap), 1).otherwise(0)).over(
            in_bucket.rowsBetween(Window.unboundedPreceding, 0)
        )
    )
    summary = local.groupBy(session, "_b").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.max("_local").alias("_visits")
    )
    across = Window.partitionBy(session).orderBy("_b")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    upto = across.rowsBetween(Window.unboundedPreceding, 0)
    summary = summary.withColumn(
        "_cont",
        F.when((F.col("_first") - F.lag("_last").over(across)) <= gap, 1).otherwise(0),
    ).withColumn(
        "_offset",
        F.coalesce(F.sum("_visits").over(before), F.lit(0)) - F.sum("_cont").over(upto),
    )
    return (
        local.join(summary.select(session, "_b", "_offset"), [session, "_b"])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_t", "_b", "_prev", "_local", "_offset")
    )
