"""Change-feed jobs: current CRM table, point-in-time state, type-2 history, table snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.operators.changes import CHANGE_VALUES, apply_changes, history, latest_changes, match_rules, select_changes
from profilekit.operators.latest import latest_crm_rows
from profilekit.plans.crm import CRM_CONTACT_COLUMNS, LATEST_CRM_SQL
from profilekit.session import fresh_path
from profilekit.sources.tables import read_table
from profilekit.streaming.versioned import VersionedTable

DEFAULT_RULES: tuple[tuple[str, str], ...] = (("crm", "%"),)


def crm_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full load: each user's current CRM profile."""
    return latest_crm_rows(read_table(spark, data_dir, "crm_profiles").select(*CRM_CONTACT_COLUMNS)).select(
        "user_id", *CHANGE_VALUES
    )


def apply_crm_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current CRM customers: the full load plus every replicated insert, update and delete."""
    changes = select_changes(read_table(spark, data_dir, "crm_changes"))
    return apply_changes(crm_snapshot(spark, data_dir), changes)


def write_crm_table_version(spark: SparkSession, data_dir: str, table_root: str | None = None, version: int = 1) -> DataFrame:
    """Write the rebuilt table as a new version under ``table_root`` (default: a new folder of
    the shared work folder); the version being read is never overwritten."""
    table = VersionedTable(spark, table_root or fresh_path(spark, "crm-table"))
    table.commit(apply_crm_changes(spark, data_dir), version)
    return table.read(version)


_CHANGES_SQL = LATEST_CRM_SQL + """,
ch AS (SELECT DISTINCT ON (seq) * FROM crm_changes WHERE source_schema = 'crm' AND source_table = 'customers' {where}),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS rn FROM ch) WHERE rn = 1)
SELECT user_id, email, first_name, last_name, phone, loyalty_tier, updated_at, CAST(NULL AS BIGINT) AS last_seq
FROM latest WHERE user_id NOT IN (SELECT user_id FROM last)
UNION ALL
SELECT user_id, email, first_name, last_name, phone, loyalty_tier, updated_at, seq FROM last WHERE op <> 'D'
"""

APPLY_CRM_CHANGES_SQL = _CHANGES_SQL.format(where="")


def default_as_of(changes: DataFrame):
    """Midpoint of the commit times of the selected changes, as a scalar Column."""
    return changes.select(
        F.timestamp_micros(F.floor((F.unix_micros(F.min("committed_at")) + F.unix_micros(F.max("committed_at"))) / 2))
    ).scalar()


def crm_state_as_of(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The CRM customer table as it stood at ``as_of`` (default: midpoint of the change log)."""
    changes = select_changes(read_table(spark, data_dir, "crm_changes"))
    instant = default_as_of(changes) if as_of is None else F.lit(as_of).cast("timestamp")
    return apply_changes(crm_snapshot(spark, data_dir), changes.where(F.col("committed_at") <= instant))


CRM_STATE_AS_OF_SQL = _CHANGES_SQL.format(
    where="AND committed_at <= (SELECT make_timestamp((epoch_us(min(committed_at)) + epoch_us(max(committed_at))) // 2) "
    "AT TIME ZONE 'UTC' FROM crm_changes WHERE source_schema = 'crm' AND source_table = 'customers')"
)


def crm_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity interval of every inserted or updated customer version (type-2 history)."""
    return history(select_changes(read_table(spark, data_dir, "crm_changes")))


CRM_PROFILE_HISTORY_SQL = """
WITH ch AS (SELECT DISTINCT ON (seq) * FROM crm_changes WHERE source_schema = 'crm' AND source_table = 'customers'),
v AS (SELECT *, lead(committed_at) OVER (PARTITION BY user_id ORDER BY seq) AS valid_to FROM ch)
SELECT user_id, seq, email, first_name, last_name, phone, loyalty_tier, committed_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM v WHERE op IN ('I', 'U')
"""


def full_load(crm: DataFrame) -> DataFrame:
    """Each user's current CRM row: greatest ``updated_at``, then ingestion time (NULL lowest); of
    rows tied on both the smallest values, NULL first."""
    newest_first = [f(F.unix_micros(c)) for c in ("updated_at", "ingestion_timestamp") for f in (F.isnull, F.negative)]
    values = [F.col(c) for c in CHANGE_VALUES]
    row = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(newest_first)], *values)
    return crm.groupBy("user_id").agg(F.min(row).alias("_r")).select("user_id", *[F.col(f"_r.{c}").alias(c) for c in CHANGE_VALUES])


def snapshot_tables(changes: DataFrame, customers: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> DataFrame:
    """Full copies of every source table whose schema and name match an include rule.

    A table's rows are its keys' newest changes, deletes removed. ``crm.customers`` also holds
    the rows of ``customers``, its full load, whose users have no change there.
    """
    table = ["source_schema", "source_table"]
    newest = latest_changes(changes.where(match_rules(*table, rules)), [*table, "user_id"])
    loaded = customers.withColumns({"source_schema": F.lit("crm"), "source_table": F.lit("customers")}).where(
        match_rules(*table, rules)).join(newest.select(*table, "user_id"), [*table, "user_id"], "left_anti")
    columns = [*table, "user_id", *CHANGE_VALUES, "last_seq"]
    return newest.where(F.col("op") != "D").withColumnRenamed("seq", "last_seq").select(*columns).unionByName(
        loaded.withColumn("last_seq", F.lit(None).cast("bigint")).select(*columns))


def write_snapshots(snapshots: DataFrame, target: str) -> DataFrame:
    """Write each table to its own folder below ``target`` and return what was written."""
    snapshots.write.mode("overwrite").partitionBy("source_schema", "source_table").parquet(target)
    return snapshots.sparkSession.read.schema(snapshots.schema).parquet(target).select(*snapshots.columns)


def snapshot_source_tables(spark: SparkSession, data_dir: str, target: str | None = None,
                           rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> DataFrame:
    """Copy in full every source table matching the include rules (default: every table of schema
    crm) to ``target``, by default a new folder of the shared work folder."""
    customers = full_load(read_table(spark, data_dir, "crm_profiles"))
    snapshots = snapshot_tables(read_table(spark, data_dir, "crm_changes"), customers, rules)
    return write_snapshots(snapshots, target or fresh_path(spark, "snapshots"))


_SNAPSHOT_SQL = """
WITH r AS (SELECT * FROM crm_profiles QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY
             updated_at DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, email NULLS FIRST, first_name NULLS FIRST,
             last_name NULLS FIRST, phone NULLS FIRST, loyalty_tier NULLS FIRST) = 1),
ch AS (SELECT DISTINCT ON (seq) * FROM crm_changes),
cut AS (SELECT (SELECT {cutover}) AS pos),
n AS (SELECT * FROM ch WHERE source_schema = 'crm' AND seq <= (SELECT pos FROM cut)
      QUALIFY row_number() OVER (PARTITION BY source_schema, source_table, user_id ORDER BY seq DESC) = 1),
s AS (SELECT source_schema, source_table, user_id, email, first_name, last_name, phone, loyalty_tier, updated_at, seq AS last_seq
      FROM n WHERE op <> 'D'
      UNION ALL
      SELECT 'crm', 'customers', user_id, email, first_name, last_name, phone, loyalty_tier, updated_at, NULL FROM r
      WHERE user_id NOT IN (SELECT user_id FROM n WHERE source_table = 'customers'))
"""

SNAPSHOT_SOURCE_TABLES_SQL = _SNAPSHOT_SQL.format(cutover="max(seq) FROM ch") + "SELECT * FROM s"


LOAD_AT = "2025-07-01T00:00:00Z"


def write_load(changes: DataFrame, customers: DataFrame, target: str, load_at: str = LOAD_AT,
               rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> int:
    """Copy the tables as of ``load_at`` below ``target`` and return the log position of the copy.

    The position is recorded once the copy is complete. A run that was broken off copies
    again; after that the recorded copy and position stay, whatever the source holds by then.
    The position is -1 when nothing had been committed.
    """
    spark = changes.sparkSession
    recorded = VersionedTable(spark, f"{target}/cutover")
    if recorded.latest() is None:
        position = changes.where(F.col("committed_at") <= F.lit(load_at).cast("timestamp")).agg(
            F.coalesce(F.max("seq"), F.lit(-1)).alias("cutover"))
        cutover = position.first()[0]
        write_snapshots(snapshot_tables(changes.where(F.col("seq") <= cutover), customers, rules), f"{target}/load")
        recorded.commit(spark.createDataFrame([(cutover,)], "cutover long"), 0)
    return recorded.read().first()[0]


REPLICATE_SOURCE_TABLES_SQL = _SNAPSHOT_SQL.format(
    cutover="coalesce(max(seq), -1) FROM ch WHERE committed_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'") + """
SELECT source_schema, source_table, 'L' AS op, last_seq AS seq, user_id, email, first_name, last_name, phone, loyalty_tier,
       updated_at FROM s
UNION ALL
SELECT source_schema, source_table, op, seq, user_id, email, first_name, last_name, phone, loyalty_tier, updated_at
FROM ch WHERE source_schema = 'crm' AND seq > (SELECT pos FROM cut)
"""


LIVE_IDENTITY_MAP_SQL = SNAPSHOT_SOURCE_TABLES_SQL.removesuffix("SELECT * FROM s") + """,
c AS (SELECT user_id, lower(trim(email, ' ')) AS email_normalized FROM s WHERE source_table = 'customers'),
k AS (SELECT DISTINCT 'orders' AS source_system, lower(trim(email, ' ')) AS e FROM order_records
      UNION ALL SELECT DISTINCT 'marketing', lower(trim(email, ' ')) FROM marketing_events
      UNION ALL SELECT DISTINCT 'clickstream', lower(trim(email, ' ')) FROM web_events)
SELECT user_id, email_normalized, 'crm' AS source_system, 1.0::DOUBLE AS match_score FROM c
UNION ALL SELECT user_id, email_normalized, source_system, 1.0::DOUBLE FROM c JOIN k ON e = email_normalized WHERE e <> ''
"""
