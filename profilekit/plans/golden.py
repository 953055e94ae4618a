"""Golden-record jobs: merge CRM and web contacts, attach orders, flag high-value customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilekit.functions.contact import clean_contacts
from profilekit.operators.golden import (
    attach_orders,
    contact_rows,
    flag_high_value,
    golden_record,
    order_lists,
    split_unresolved,
)
from profilekit.session import fresh_path
from profilekit.sources.files import sink_parquet, stored
from profilekit.sources.tables import read_table


def _golden_parts(spark: SparkSession, data_dir: str):
    crm = contact_rows(read_table(spark, data_dir, "crm_profiles"), keep=["user_id", "first_name", "last_name"])
    web = contact_rows(read_table(spark, data_dir, "web_events"))
    crm_keyed, crm_unresolved = split_unresolved(crm)
    web_keyed, web_unresolved = split_unresolved(web)
    orders = read_table(spark, data_dir, "order_records")
    gold = attach_orders(golden_record(crm_keyed, web_keyed), order_lists(orders, crm_keyed))
    unresolved = crm_unresolved.select(F.lit("crm").alias("source_system"), "user_id", "email", "phone").unionByName(
        web_unresolved.select(F.lit("clickstream").alias("source_system"), "email", "phone"), allowMissingColumns=True
    )
    return gold, unresolved


def match_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden records keyed by e-mail or phone, with each customer's sorted order ids."""
    gold, _ = _golden_parts(spark, data_dir)
    return gold.select("primary_id", "first_name", "last_name", "emails", "phones", "orders")


def enrich_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden records with their order count and the high-value flag (more than two orders)."""
    return order_counts(build_golden_profiles(spark, data_dir))


def order_counts(enriched: DataFrame) -> DataFrame:
    return enriched.select(
        "primary_id", F.coalesce(F.size("orders"), F.lit(0)).cast("bigint").alias("order_count"), "high_value_flag"
    )


def build_golden_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize contacts, build golden records and flag high-value customers in one plan."""
    return flag_high_value(match_profiles(spark, data_dir))


def write_golden_records(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write golden records and the rows without any identifier, and return the records.

    ``target`` defaults to a new folder of the shared work folder.
    """
    root = target or fresh_path(spark, "golden")
    gold, unresolved = _golden_parts(spark, data_dir)
    sink_parquet(unresolved, f"{root}/golden/unresolved")
    return stored(gold, f"{root}/golden/records")


def write_enriched_records(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write golden records with the high-value flag, and return each record's order count and flag."""
    root = target or fresh_path(spark, "enriched")
    return order_counts(stored(build_golden_profiles(spark, data_dir), f"{root}/golden/enriched"))


def run_golden_pipeline(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write standardized contacts, the unresolved output, golden records and enriched golden records.

    ``target`` defaults to a new folder of the shared work folder. Returns the enriched records.
    """
    root = target or fresh_path(spark, "golden")
    for name, table in (("crm", "crm_profiles"), ("clickstream", "web_events")):
        sink_parquet(clean_contacts(read_table(spark, data_dir, table)), f"{root}/standardized/{name}")
    return stored(flag_high_value(write_golden_records(spark, data_dir, root)), f"{root}/golden/enriched")


GOLDEN_SQL = """
WITH c AS (SELECT trim(user_id, ' ') AS user_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
                  nullif(lower(trim(email, ' ')), '') AS email,
                  nullif(regexp_replace(trim(phone, ' '), '[^0-9]', '', 'g'), '') AS phone FROM crm_profiles),
w AS (SELECT nullif(lower(trim(email, ' ')), '') AS email,
             nullif(regexp_replace(trim(phone, ' '), '[^0-9]', '', 'g'), '') AS phone FROM web_events),
j AS (SELECT c.user_id, c.first_name, c.last_name, c.email AS ce, c.phone AS cp, w.email AS we, w.phone AS wp
      FROM c FULL OUTER JOIN w ON c.email = w.email),
k AS (SELECT *, coalesce(ce, we, cp, wp) AS primary_id FROM j WHERE coalesce(ce, we, cp, wp) IS NOT NULL),
g AS (SELECT primary_id,
             (min(struct_pack(u := user_id, n := first_name)) FILTER (WHERE first_name IS NOT NULL)).n AS first_name,
             (min(struct_pack(u := user_id, n := last_name)) FILTER (WHERE last_name IS NOT NULL)).n AS last_name,
             list_sort(list_distinct(list_filter(list(ce) || list(we), lambda x: x IS NOT NULL))) AS emails,
             list_sort(list_distinct(list_filter(list(cp) || list(wp), lambda x: x IS NOT NULL))) AS phones
      FROM k GROUP BY primary_id),
m AS (SELECT DISTINCT user_id, primary_id FROM k WHERE user_id IS NOT NULL),
ol AS (SELECT m.primary_id, list_sort(list(o.order_id)) AS orders FROM order_records o JOIN m ON o.user_id = m.user_id
       GROUP BY 1),
gold AS (SELECT g.*, ol.orders FROM g LEFT JOIN ol USING (primary_id))
"""

MATCH_PROFILES_SQL = GOLDEN_SQL + "SELECT primary_id, first_name, last_name, emails, phones, orders FROM gold"

ENRICH_HIGH_VALUE_SQL = GOLDEN_SQL + """
SELECT primary_id, CAST(coalesce(len(orders), 0) AS BIGINT) AS order_count, coalesce(len(orders) > 2, false) AS high_value_flag
FROM gold
"""

BUILD_GOLDEN_PROFILES_SQL = GOLDEN_SQL + """
SELECT primary_id, first_name, last_name, emails, phones, orders, coalesce(len(orders) > 2, false) AS high_value_flag
FROM gold
"""

# Day number standing for rows without an ingestion time, which count from the start.
_ALWAYS = -(2**31)


def golden_history(crm: DataFrame, web: DataFrame) -> DataFrame:
    """Golden records as they were on each ingest date on which they changed.

    ``crm`` and ``web`` are keyed contact rows with ``ingestion_timestamp``. Every value is
    first reduced to the day it appears, so a key costs one row per day with something new.
    """
    rows = crm.unionByName(web, allowMissingColumns=True).withColumn(
        "_day", F.coalesce(F.unix_date(F.to_date("ingestion_timestamp")), F.lit(_ALWAYS)))
    named = {c: F.when(F.col(c).isNotNull(), F.struct("user_id", F.col(c).alias("value"))) for c in ("first_name", "last_name")}
    values = ["email", "phone", "user_id"]
    seen = rows.groupBy("primary_id", *values).agg(
        F.min("_day").alias("_day")).select("primary_id", "_day", F.explode(F.array(*[
            F.struct(F.lit(v).alias("kind"), F.col(v).alias("value")) for v in values])).alias("_v"))
    seen = seen.where(F.col("_v.value").isNotNull()).groupBy("primary_id", "_v").agg(F.min("_day").alias("_day"))
    new_values = seen.groupBy("primary_id", "_day").agg(*[
        F.collect_list(F.when(F.col("_v.kind") == v, F.col("_v.value"))).alias(f"{v}s") for v in values])
    names = rows.groupBy("primary_id", "_day").agg(*[F.min(c).alias(f"_{n}") for n, c in named.items()])
    upto = Window.partitionBy("primary_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("primary_id").orderBy("_day")
    records = names.join(new_values, ["primary_id", "_day"], "left").select(
        "primary_id", "_day",
        *[F.min(f"_{n}").over(upto)["value"].alias(n) for n in named],
        *[F.array_sort(F.flatten(F.collect_list(f"{v}s").over(upto))).alias(f"{v}s") for v in values],
    )
    record = F.struct(*named, *[f"{v}s" for v in values])
    changed = records.withColumns({"_now": record, "_old": F.lag(record).over(before)}).where(
        ~F.col("_now").eqNullSafe(F.col("_old")))
    return changed.select(
        "primary_id", F.when(F.col("_day") != _ALWAYS, F.date_from_unix_date("_day")).alias("ingest_date"),
        *named, *[f"{v}s" for v in values],
    )


def golden_record_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the history of golden records over ingest dates to ``target`` (default: a new
    folder of the shared work folder) and return it."""
    names = ["user_id", "first_name", "last_name"]
    crm = contact_rows(read_table(spark, data_dir, "crm_profiles"), keep=[*names, "ingestion_timestamp"])
    web = contact_rows(read_table(spark, data_dir, "web_events"), keep=["ingestion_timestamp"])
    path = target or fresh_path(spark, "golden-history")
    sink_parquet(golden_history(split_unresolved(crm)[0], split_unresolved(web)[0]), path)
    return spark.read.parquet(path)


GOLDEN_RECORD_HISTORY_SQL = """
WITH r AS (
  SELECT nullif(lower(trim(email, ' ')), '') AS email, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone,
         trim(user_id, ' ') AS u, trim(first_name, ' ') AS f, trim(last_name, ' ') AS l, ingestion_timestamp AS t FROM crm_profiles
  UNION ALL SELECT nullif(lower(trim(email, ' ')), ''), nullif(regexp_replace(phone, '[^0-9]', '', 'g'), ''),
                   NULL, NULL, NULL, ingestion_timestamp FROM web_events),
k AS (SELECT DISTINCT coalesce(email, phone) AS id, email, phone, u, f, l,
                      coalesce(CAST(t AT TIME ZONE 'UTC' AS DATE), DATE '0001-01-01') AS d FROM r WHERE coalesce(email, phone) IS NOT NULL),
p AS (SELECT DISTINCT id, d FROM k),
g AS (SELECT p.id, p.d, (min(struct_pack(u := u, n := f)) FILTER (WHERE f IS NOT NULL)).n AS first_name,
             (min(struct_pack(u := u, n := l)) FILTER (WHERE l IS NOT NULL)).n AS last_name,
             coalesce(list_sort(list(DISTINCT email) FILTER (WHERE email IS NOT NULL)), []) AS emails,
             coalesce(list_sort(list(DISTINCT phone) FILTER (WHERE phone IS NOT NULL)), []) AS phones,
             coalesce(list_sort(list(DISTINCT u) FILTER (WHERE u IS NOT NULL)), []) AS user_ids
      FROM p JOIN k ON k.id = p.id AND k.d <= p.d GROUP BY 1, 2),
h AS (SELECT *, row(first_name, last_name, emails, phones, user_ids) AS now,
             lag(row(first_name, last_name, emails, phones, user_ids)) OVER (PARTITION BY id ORDER BY d) AS old,
             row_number() OVER (PARTITION BY id ORDER BY d) AS n FROM g)
SELECT id AS primary_id, nullif(d, DATE '0001-01-01') AS ingest_date, first_name, last_name, emails, phones, user_ids
FROM h WHERE n = 1 OR now IS DISTINCT FROM old
"""
