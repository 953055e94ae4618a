"""Exact rank statistics over a whole table without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilekit.operators.numbering import dense_number


def count_smaller(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: how many rows have a strictly smaller ``value``.

    Rows are numbered 1..n in value order in parallel; the smallest number among rows
    sharing a value, minus one, is the count of strictly smaller rows. A row hash breaks
    ties in the range partitioning, so a value shared by many rows spreads over
    several partitions instead of filling one.
    """
    numbered = dense_number(df, [F.col(value).asc(), F.xxhash64(*df.columns).asc()], name="_pos")
    first = numbered.groupBy(value).agg((F.min("_pos") - 1).alias(name))
    return numbered.drop("_pos").join(first, value)
