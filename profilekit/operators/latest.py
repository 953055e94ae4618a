"""Reduce repeated deliveries to one row per key.

All reducers are aggregates (``max_by``/``min`` over structs), not windows, so Spark
combines them map-side before the shuffle: a key that holds a large share of the rows
is reduced in every map task instead of being sorted in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ranked(order: Sequence[Column | str], known_first: bool) -> list[Column]:
    """Ordering fields: for each order column a known-value flag, then the value.

    Under ``max`` a known value beats NULL (``known_first``); under ``min`` the flag is
    inverted so a known value also comes first.
    """
    fields = []
    for i, o in enumerate(order):
        c = F.col(o) if isinstance(o, str) else o
        fields += [(c.isNotNull() if known_first else c.isNull()).alias(f"_k{i}"), c.alias(f"_o{i}")]
    return fields


def latest_struct(order: Sequence[Column | str], columns: Sequence[str]) -> Column:
    """Aggregate picking the row with the greatest ``order`` (NULL lowest); ties go to the
    greatest remaining values, so the choice never depends on row order."""
    return F.max(F.struct(*_ranked(order, True), *[F.col(c) for c in columns]))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple (NULL ranks lowest).

    ``columns`` are copied from the chosen row; ``count_as`` adds the number of rows
    of the key, exact repeats included. Remaining ties resolve on the copied values.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    aggs = [latest_struct(order, columns).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in columns], *([count_as] if count_as else []))


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, the row with the smallest ``order`` tuple (NULL ranks last); ties resolve on
    the smallest copied values (NULL first)."""
    payload = F.min(F.struct(*_ranked(order, False), *[F.col(c) for c in columns]))
    return df.groupBy(*keys).agg(payload.alias("_row")).select(
        *keys, *[F.col("_row")[c].alias(c) for c in columns if c not in keys]
    )


def latest_crm_rows(crm: DataFrame, count_as: str | None = None) -> DataFrame:
    """Current CRM profile per user: greatest ``updated_at`` (NULL lowest), then ingestion time."""
    return latest_per_key(crm, ["user_id"], ["updated_at", "ingestion_timestamp"], count_as=count_as)


def current_orders(orders: DataFrame, columns: Sequence[str] | None = None, count_as: str | None = None) -> DataFrame:
    """Latest known state per ``order_id``: the row with the greatest ingestion time."""
    return latest_per_key(orders, ["order_id"], ["ingestion_timestamp"], columns=columns, count_as=count_as)


def first_copy_per_event(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each ``event_id`` once, with the attributes of its earliest ``event_timestamp`` row."""
    kept = [c for c in columns if c != "event_id"]
    return earliest_per_key(events, ["event_id"], ["event_timestamp"], kept)


def currency_key(col: Column | str) -> Column:
    """Currency group: upper-cased after trimming spaces; NULL stays its own group."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))
