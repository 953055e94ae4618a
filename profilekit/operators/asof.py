"""Point-in-time counts and next-row lookups that stay parallel for very active keys.

Both operators work inside (key, time bucket) groups and carry what happened in earlier
buckets through a per-bucket summary, so a key holding a large share of the rows is
split across buckets and no row is ever paired with all rows of its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def counts_before(
    points: DataFrame,
    events: DataFrame,
    key: str,
    point_cols: Sequence[str],
    point_time: str,
    event_time: str,
    counters: dict[str, Column],
    bucket_micros: int = DAY_MICROS,
) -> DataFrame:
    """Add to each point, per counter, how many events of its key happened strictly before it.

    ``point_cols`` identify a point (they include ``key``); ``counters`` maps an output
    name to a numeric expression over ``events`` (1 for an event that counts).
    """
    names = list(counters)
    others = [c for c in point_cols if c != key]
    ev = events.select(
        F.col(key), *[F.lit(None).cast(points.schema[c].dataType).alias(c) for c in others],
        F.unix_micros(event_time).alias("_t"), F.lit(1).alias("_kind"), *[counters[n].cast("long").alias(n) for n in names],
    )
    query = points.select(
        F.col(key), *others, F.unix_micros(point_time).alias("_t"), F.lit(0).alias("_kind"),
        *[F.lit(0).cast("long").alias(n) for n in names],
    )
    stream = ev.unionByName(query).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_micros)))
    # Points sort before events at the same instant, so only strictly earlier events count.
    running = Window.partitionBy(key, "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    within = stream.select(key, *others, "_b", "_kind", *[F.sum(n).over(running).alias(n) for n in names]).where(
        F.col("_kind") == 0)
    per_bucket = stream.groupBy(key, "_b").agg(*[F.sum(n).alias(n) for n in names])
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(key, "_b", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_c_{n}") for n in names])
    totals = within.join(carried, [key, "_b"]).select(
        key, *others, *[(F.col(n) + F.col(f"_c_{n}")).alias(n) for n in names])
    return points.join(totals, list(point_cols))


def next_value(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    name: str,
    bucket_size: int = 1 << 20,
) -> DataFrame:
    """Add ``name``: the ``value`` of the next row of the same key in ``order`` (a long), or NULL.

    Rows are grouped by (key, order // bucket_size); the last row of a bucket takes the
    first value of the key's next non-empty bucket from a per-bucket summary.
    """
    bucketed = df.withColumn("_b", F.floor(F.col(order) / F.lit(bucket_size)))
    inside = Window.partitionBy(*keys, "_b").orderBy(order)
    with_next = bucketed.withColumn("_n", F.lead(value).over(inside)).withColumn(
        "_last", F.lead(order).over(inside).isNull())
    firsts = bucketed.groupBy(*keys, "_b").agg(F.min_by(F.col(value), F.col(order)).alias("_first"))
    following = firsts.withColumn("_following", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_b"))).select(
        *keys, "_b", "_following")
    return (
        with_next.join(following, [*keys, "_b"])
        .withColumn(name, F.when(F.col("_last"), F.col("_following")).otherwise(F.col("_n")))
        .drop("_b", "_n", "_last", "_following")
    )
