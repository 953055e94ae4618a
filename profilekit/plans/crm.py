"""CRM profile jobs: cleaning, current profiles, contact quality and per-customer overviews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.functions.contact import (
    clean_contacts,
    email_well_formed,
    match_email,
    match_phone,
    normalize_email,
    normalize_phone,
)
from profilekit.operators.identity import standardize_crm as standardize_crm_rows
from profilekit.operators.latest import latest_crm_rows
from profilekit.session import fresh_path
from profilekit.sources.files import guard_corrupt_input, scan_json_documents, stored
from profilekit.sources.tables import read_events, read_table

CRM_COLUMNS = [
    "user_id", "email", "first_name", "last_name", "phone", "loyalty_tier", "address",
    "created_at", "updated_at", "ingestion_timestamp",
]

# What most jobs need of the current profile: without the address, which is wide.
CRM_CONTACT_COLUMNS = [c for c in CRM_COLUMNS if c not in ("address", "created_at")]

# DuckDB has no initcap: capitalize each space-separated word of the lower-cased text.
_INITCAP = "array_to_string(list_transform(string_split(lower(trim({c}, ' ')), ' '), " \
           "lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')"


def standardize_contacts(spark: SparkSession, data_dir: str, table: str = "crm_profiles") -> DataFrame:
    """Clean contact fields in place: trimmed strings and address members, lower-case e-mail,
    digits-only phone. Row count, columns and types are kept."""
    return clean_contacts(read_table(spark, data_dir, table))


def write_standardized_contacts(spark: SparkSession, data_dir: str, target: str | None = None,
                                table: str = "crm_profiles") -> DataFrame:
    """Overwrite the standardized contacts table at ``target`` (default: a new folder of the
    shared work folder) and return it."""
    return stored(standardize_contacts(spark, data_dir, table), target or fresh_path(spark, "contacts"))


STANDARDIZE_CONTACTS_SQL = """
SELECT trim(user_id, ' ') AS user_id, trim(schema_name, ' ') AS schema_name, trim(schema_version, ' ') AS schema_version,
       trim(source_system, ' ') AS source_system, lower(trim(email, ' ')) AS email,
       trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
       regexp_replace(trim(phone, ' '), '[^0-9]', '', 'g') AS phone, trim(loyalty_tier, ' ') AS loyalty_tier,
       CASE WHEN address IS NULL THEN NULL ELSE struct_pack(
         line1 := trim(address.line1, ' '), city := trim(address.city, ' '),
         postal_code := trim(address.postal_code, ' '), country := trim(address.country, ' ')) END AS address,
       created_at, updated_at, ingestion_timestamp
FROM crm_profiles
"""


def standardize_crm(spark: SparkSession, data_dir: str, ingest_date: str | None = None) -> DataFrame:
    """Standardized CRM rows: originals kept, ``source_system`` = crm, normalized e-mail and
    names, and the run's ingest date (default today, UTC)."""
    raw = guard_corrupt_input(read_table(spark, data_dir, "crm_profiles"))
    return standardize_crm_rows(raw, ingest_date)


def standardize_crm_exports(spark: SparkSession, path: str, ingest_date: str | None = None) -> DataFrame:
    """Standardize CRM exports landed as JSON documents (a pretty-printed array per file).

    Fails when no record parses, listing up to five of the unparsable records.
    """
    raw = guard_corrupt_input(scan_json_documents(spark, path))
    return standardize_crm_rows(raw, ingest_date)


def write_standardized_crm(spark: SparkSession, data_dir: str, target: str | None = None,
                           ingest_date: str | None = None) -> DataFrame:
    """Overwrite the standardized CRM table at ``target`` (default: a new folder of the
    shared work folder) and return it."""
    return stored(standardize_crm(spark, data_dir, ingest_date), target or fresh_path(spark, "standardized-crm"))


STANDARDIZE_CRM_SQL = f"""
SELECT user_id, schema_name, schema_version, 'crm' AS source_system, email, first_name, last_name, phone,
       loyalty_tier, address, created_at, updated_at, ingestion_timestamp,
       lower(trim(email, ' ')) AS email_normalized,
       {_INITCAP.format(c='first_name')} AS first_name_std,
       {_INITCAP.format(c='last_name')} AS last_name_std,
       CAST(now() AT TIME ZONE 'UTC' AS DATE) AS ingest_date
FROM crm_profiles
"""


def latest_crm_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current profile of each CRM user and how many exports it has."""
    crm = read_table(spark, data_dir, "crm_profiles").select(*CRM_COLUMNS)
    return latest_crm_rows(crm, count_as="versions")


LATEST_CRM_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST,
                                 ingestion_timestamp DESC NULLS LAST, email DESC NULLS LAST,
                                 first_name DESC NULLS LAST, last_name DESC NULLS LAST, phone DESC NULLS LAST,
                                 loyalty_tier DESC NULLS LAST, address DESC NULLS LAST,
                                 created_at DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY user_id) AS versions
    FROM crm_profiles) WHERE rn = 1)
"""

LATEST_CRM_PROFILE_SQL = LATEST_CRM_SQL + """
SELECT user_id, email, first_name, last_name, phone, loyalty_tier, address, created_at, updated_at,
       ingestion_timestamp, versions FROM latest
"""


def crm_shared_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized e-mails held by two or more CRM users, with the sorted user ids."""
    crm = read_table(spark, data_dir, "crm_profiles")
    pairs = crm.select(match_email("email").alias("email_normalized"), "user_id").where(
        F.col("email_normalized").isNotNull()
    ).distinct()
    return (
        pairs.groupBy("email_normalized")
        .agg(F.count(F.lit(1)).alias("users"), F.array_sort(F.collect_list("user_id")).alias("user_ids"))
        .where(F.col("users") >= 2)
    )


CRM_SHARED_EMAILS_SQL = """
SELECT lower(trim(email, ' ')) AS email_normalized, count(DISTINCT user_id) AS users,
       list(DISTINCT user_id ORDER BY user_id) AS user_ids
FROM crm_profiles WHERE lower(trim(email, ' ')) <> ''
GROUP BY 1 HAVING count(DISTINCT user_id) >= 2
"""


def customer_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CRM customer, each source system holding a row with exactly its user id.

    Each source is reduced to distinct user ids (combined map-side) before the semi
    join, so a user with a large share of a source's rows costs one row.
    """
    users = read_table(spark, data_dir, "crm_profiles").select("user_id").distinct()
    sources = {"orders": read_table(spark, data_dir, "order_records"), **read_events(spark, data_dir)}
    frames = [users.select("user_id", F.lit("crm").alias("source_system"))] + [
        users.join(df.select("user_id").distinct(), "user_id", "left_semi").select("user_id", F.lit(name).alias("source_system"))
        for name, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, frames)


CUSTOMER_SOURCE_COVERAGE_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM crm_profiles)
SELECT user_id, 'crm' AS source_system FROM u
UNION ALL SELECT user_id, 'orders' FROM u WHERE user_id IN (SELECT user_id FROM order_records)
UNION ALL SELECT user_id, 'web' FROM u WHERE user_id IN (SELECT user_id FROM web_events)
UNION ALL SELECT user_id, 'mobile' FROM u WHERE user_id IN (SELECT user_id FROM mobile_events)
UNION ALL SELECT user_id, 'marketing' FROM u WHERE user_id IN (SELECT user_id FROM marketing_events)
"""


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per CRM customer: current e-mail and tier, and activity counts per source.

    Each source is aggregated per user before the joins, so every join input is at most
    one row per user and all of them share the user_id partitioning.
    """
    crm = latest_crm_rows(read_table(spark, data_dir, "crm_profiles").select(*CRM_CONTACT_COLUMNS)).select(
        "user_id", normalize_email("email").alias("email_normalized"), "loyalty_tier"
    )
    orders = read_table(spark, data_dir, "order_records").groupBy("user_id").agg(
        F.count_distinct("order_id").alias("orders"), F.max("order_date").alias("_seen_orders")
    )
    out = crm.join(orders, "user_id", "left")
    seen = ["_seen_orders"]
    for name, df in read_events(spark, data_dir).items():
        agg = df.groupBy("user_id").agg(
            F.count_distinct("event_id").alias(f"{name}_events"), F.max("event_timestamp").alias(f"_seen_{name}")
        )
        out = out.join(agg, "user_id", "left")
        seen.append(f"_seen_{name}")
    counts = ["orders", "web_events", "mobile_events", "marketing_events"]
    return out.select(
        "user_id",
        "email_normalized",
        "loyalty_tier",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.greatest(*[F.col(s) for s in seen]).alias("last_seen"),
    )


CUSTOMER_OVERVIEW_SQL = LATEST_CRM_SQL + """,
o AS (SELECT user_id, count(DISTINCT order_id) AS n, max(order_date) AS seen FROM order_records GROUP BY 1),
w AS (SELECT user_id, count(DISTINCT event_id) AS n, max(event_timestamp) AS seen FROM web_events GROUP BY 1),
m AS (SELECT user_id, count(DISTINCT event_id) AS n, max(event_timestamp) AS seen FROM mobile_events GROUP BY 1),
k AS (SELECT user_id, count(DISTINCT event_id) AS n, max(event_timestamp) AS seen FROM marketing_events GROUP BY 1)
SELECT l.user_id, lower(trim(l.email, ' ')) AS email_normalized, l.loyalty_tier,
       coalesce(o.n, 0) AS orders, coalesce(w.n, 0) AS web_events, coalesce(m.n, 0) AS mobile_events,
       coalesce(k.n, 0) AS marketing_events, greatest(o.seen, w.seen, m.seen, k.seen) AS last_seen
FROM latest l LEFT JOIN o USING (user_id) LEFT JOIN w USING (user_id) LEFT JOIN m USING (user_id)
LEFT JOIN k USING (user_id)
"""


def contact_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: rows, usable and well-formed e-mails, present and plausible phones."""
    tables = {
        "crm": "crm_profiles",
        "orders": "order_records",
        "web": "web_events",
        "marketing": "marketing_events",
    }
    frames = []
    for name, table in tables.items():
        df = read_table(spark, data_dir, table)
        email = match_email("email")
        has_phone = "phone" in df.columns
        digits = normalize_phone("phone") if has_phone else F.lit(None).cast("string")
        frames.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(email.isNotNull()).alias("email_present"),
                F.count_if(email.isNotNull() & email_well_formed(email)).alias("email_well_formed"),
                F.count_if(F.length(digits) > 0).alias("phone_present"),
                F.count_if(F.length(digits).between(10, 15)).alias("phone_plausible"),
            ).select(F.lit(name).alias("source_system"), "*")
        )
    return reduce(DataFrame.unionByName, frames)


def _quality_sql(name: str, table: str, phone: bool) -> str:
    digits = "regexp_replace(phone, '[^0-9]', '', 'g')" if phone else "CAST(NULL AS VARCHAR)"
    return f"""
SELECT '{name}' AS source_system, count(*) AS rows,
       count(*) FILTER (WHERE lower(trim(email, ' ')) <> '') AS email_present,
       count(*) FILTER (WHERE lower(trim(email, ' ')) <> ''
                        AND regexp_full_match(lower(trim(email, ' ')), '[^@\\s]+@[^@\\s]+')
                        AND contains(split_part(lower(trim(email, ' ')), '@', 2), '.')) AS email_well_formed,
       count(*) FILTER (WHERE length({digits}) > 0) AS phone_present,
       count(*) FILTER (WHERE length({digits}) BETWEEN 10 AND 15) AS phone_plausible
FROM {table}"""


CONTACT_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [
        _quality_sql("crm", "crm_profiles", True),
        _quality_sql("orders", "order_records", False),
        _quality_sql("web", "web_events", True),
        _quality_sql("marketing", "marketing_events", False),
    ]
)


def unresolved_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, rows whose cleaned e-mail and phone are both missing, so never mergeable."""
    frames = []
    for name, table in (("crm", "crm_profiles"), ("clickstream", "web_events")):
        df = read_table(spark, data_dir, table)
        missing = match_email("email").isNull() & match_phone(F.trim("phone")).isNull()
        frames.append(
            df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("unresolved")).select(
                F.lit(name).alias("source_system"), "rows", "unresolved"
            )
        )
    return reduce(DataFrame.unionByName, frames)


UNRESOLVED_CONTACTS_SQL = """
SELECT 'crm' AS source_system, count(*) AS rows,
       count(*) FILTER (WHERE coalesce(lower(trim(email, ' ')), '') = ''
                        AND coalesce(regexp_replace(phone, '[^0-9]', '', 'g'), '') = '') AS unresolved
FROM crm_profiles
UNION ALL
SELECT 'clickstream', count(*),
       count(*) FILTER (WHERE coalesce(lower(trim(email, ' ')), '') = ''
                        AND coalesce(regexp_replace(phone, '[^0-9]', '', 'g'), '') = '')
FROM web_events
"""
