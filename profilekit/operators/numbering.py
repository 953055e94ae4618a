"""Dense 1..N numbering in a global order, computed in parallel.

A window ``row_number()`` without a partition moves every row into one task. Instead
the rows are range-partitioned and sorted on the order key, materialized once (range
boundaries are sampled, so two evaluations could differ), and each row's number is the
count of rows in earlier partitions plus its position inside its own partition. The
per-partition counts are one row per partition, so joining them back is a broadcast of
a table whose size is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilekit.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def dense_number(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "row_number",
    start: Column | int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (ties take consecutive numbers).

    Without ``partitions`` the range exchange is sized by adaptive execution.
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = materialize(
        ranged
        .sortWithinPartitions(*order)
        .withColumn("__dn_mid", F.monotonically_increasing_id())
    )
    tagged = tagged.withColumns(
        {
            "__dn_part": F.shiftright(F.col("__dn_mid"), _POSITION_BITS),
            "__dn_pos": F.col("__dn_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
        }
    )
    offsets = (
        tagged.groupBy("__dn_part")
        .agg(F.count(F.lit(1)).alias("__dn_n"))
        .withColumn("__dn_offset", F.sum("__dn_n").over(Window.orderBy("__dn_part").rowsBetween(Window.unboundedPreceding, -1)))
        .select("__dn_part", F.coalesce("__dn_offset", F.lit(0)).alias("__dn_offset"))
    )
    base = F.lit(start) if isinstance(start, int) else start
    return (
        tagged.join(F.broadcast(offsets), "__dn_part")
        .withColumn(name, (F.col("__dn_offset") + F.col("__dn_pos") + base).cast("bigint"))
        .drop("__dn_mid", "__dn_part", "__dn_pos", "__dn_offset")
    )
