"""Change-feed operators: table state from a full load plus replicated row changes.

Change rows carry ``op`` (I, U, D), a log position ``seq`` that grows per key, and the
full row (deletes carry only keys). Rows repeated with one ``seq`` are one change. The
newest change per key decides, so a late change with a smaller ``seq`` never revives a
deleted row, and applying changes in one batch or many gives the same table.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilekit.operators.asof import next_value

CHANGE_VALUES = ["email", "first_name", "last_name", "phone", "loyalty_tier", "updated_at"]


def select_changes(changes: DataFrame, schema: str = "crm", table: str = "customers") -> DataFrame:
    """Changes of one source table (exact case), each ``seq`` once."""
    return changes.where((F.col("source_schema") == schema) & (F.col("source_table") == table)).dropDuplicates(["seq"])


def latest_changes(changes: DataFrame, keys: Sequence[str] = ("user_id",), values: Sequence[str] = CHANGE_VALUES) -> DataFrame:
    """Per key, the change with the greatest ``seq`` (delete markers kept)."""
    row = F.struct("seq", "op", *values)
    return changes.groupBy(*keys).agg(F.max_by(row, F.col("seq")).alias("_c")).select(
        *keys, F.col("_c.seq").alias("seq"), F.col("_c.op").alias("op"), *[F.col(f"_c.{v}").alias(v) for v in values]
    )


def apply_changes(
    snapshot: DataFrame, changes: DataFrame, keys: Sequence[str] = ("user_id",), values: Sequence[str] = CHANGE_VALUES
) -> DataFrame:
    """Current table: snapshot rows replaced by their key's newest change; deletes removed.

    Untouched keys keep their snapshot values with ``last_seq`` NULL.
    """
    newest = latest_changes(changes, keys, values)
    untouched = snapshot.join(newest.select(*keys), list(keys), "left_anti").select(
        *keys, *values, F.lit(None).cast("bigint").alias("last_seq")
    )
    changed = newest.where(F.col("op") != "D").select(*keys, *values, F.col("seq").alias("last_seq"))
    return untouched.unionByName(changed)


def merge_change_state(state: DataFrame, batch: DataFrame, keys: Sequence[str] = ("user_id",),
                       values: Sequence[str] = CHANGE_VALUES) -> DataFrame:
    """Fold a batch of changes into the per-key state of newest changes, delete markers included.

    Idempotent: folding the same batch again leaves the state unchanged.
    """
    cols = [*keys, "seq", "op", *values]
    return latest_changes(state.select(*cols).unionByName(batch.select(*cols)), keys, values)


def history(changes: DataFrame, keys: Sequence[str] = ("user_id",), values: Sequence[str] = CHANGE_VALUES[:-1]) -> DataFrame:
    """Type-2 validity intervals: one row per insert or update, valid until the key's next change.

    The next change is found within ranges of the log position, so a key with a very
    long history is spread over many tasks.
    """
    versions = next_value(changes, keys, "seq", "committed_at", "valid_to")
    return versions.where(F.col("op").isin("I", "U")).select(
        *keys, "seq", *values, F.col("committed_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def wildcard_regex(pattern: str) -> str:
    """Anchored, case-sensitive regex for a pattern where only ``%`` is special (any run of characters)."""
    return "^" + ".*".join(re.escape(part) for part in pattern.split("%")) + "$"


def match_rules(schema_col: str, table_col: str, rules: Sequence[tuple[str, str]]) -> Column:
    """True when (schema, table) matches any (schema pattern, table pattern) include rule."""
    cond = F.lit(False)
    for schema_pattern, table_pattern in rules:
        cond = cond | (F.col(schema_col).rlike(wildcard_regex(schema_pattern)) & F.col(table_col).rlike(wildcard_regex(table_pattern)))
    return cond
