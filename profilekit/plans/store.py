"""Profile store jobs: documents, lookups, cache warm-up, upserts and end-to-end refresh."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilekit.functions.contact import match_email, normalize_email, normalize_name
from profilekit.operators.bucketed_store import BucketedStore
from profilekit.operators.identity import assign_ids, score_matches
from profilekit.operators.latest import latest_crm_rows
from profilekit.operators.store import STORE_COLUMNS, change_report, lookup, profile_documents, upsert
from profilekit.plans.crm import CRM_CONTACT_COLUMNS, LATEST_CRM_SQL, _INITCAP
from profilekit.plans.identity import LINKED_SOURCES
from profilekit.session import fresh_path, materialize
from profilekit.sources.files import sink_parquet, stored
from profilekit.sources.tables import read_table
from profilekit.streaming.versioned import VersionedTable


def _documents_sql(prefix: str = "") -> str:
    p = prefix
    obj = (
        f"json_object('profile_id', {p}profile_id_str, 'email_normalized', {p}email_normalized, "
        f"'first_name_std', {p}first_name_std, 'last_name_std', {p}last_name_std, "
        f"'ingest_date', strftime({p}ingest_date, '%Y-%m-%d'))"
    )
    # Drop keys whose value is null, as the served documents leave them out.
    return f"regexp_replace(regexp_replace(CAST({obj} AS VARCHAR), '\"[a-z_]+\":null,?', '', 'g'), ',}}', '}}')"


def profile_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored profile as the sparse JSON document served by id."""
    return profile_documents(read_table(spark, data_dir, "profile_store"))


def write_documents(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write documents sorted by id, so a lookup reads one file range, and return them.

    ``target`` defaults to a new folder of the shared work folder.
    """
    return stored(profile_documents_job(spark, data_dir).sort("profile_id_str"), target or fresh_path(spark, "documents"))


PROFILE_DOCUMENTS_SQL = f"""
SELECT profile_id_str, {_documents_sql()} AS document FROM profile_store WHERE profile_id_str IS NOT NULL
"""


def lookup_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer lookup requests against the store: the document (200) or not-found (404)."""
    return lookup(read_table(spark, data_dir, "profile_store"), read_table(spark, data_dir, "lookup_requests"))


LOOKUP_PROFILES_SQL = f"""
SELECT r.request_id, r.customer_id,
       CAST(CASE WHEN s.profile_id_str IS NOT NULL AND r.customer_id <> '' THEN 200 ELSE 404 END AS INTEGER) AS status,
       CASE WHEN s.profile_id_str IS NOT NULL AND r.customer_id <> '' THEN {_documents_sql('s.')}
            ELSE '{{"error": "Customer not found"}}' END AS body
FROM lookup_requests r LEFT JOIN profile_store s ON r.customer_id = s.profile_id_str
"""


def top_requested_profiles(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The most requested ids with hit or miss, to size and warm the lookup cache."""
    requests = read_table(spark, data_dir, "lookup_requests").where(F.col("customer_id").isNotNull())
    counts = requests.groupBy("customer_id").agg(F.count(F.lit(1)).alias("requests"))
    leaders = counts.orderBy(F.desc("requests"), F.asc("customer_id")).limit(top)
    stored = read_table(spark, data_dir, "profile_store").select(
        F.col("profile_id_str").alias("customer_id"), F.lit(True).alias("_hit")
    ).distinct()
    ranked = leaders.join(stored, "customer_id", "left")
    return ranked.select(
        F.row_number().over(Window.orderBy(F.desc("requests"), F.asc("customer_id"))).cast("int").alias("rank"),
        "customer_id",
        "requests",
        F.coalesce("_hit", F.lit(False)).alias("hit"),
    )


TOP_REQUESTED_PROFILES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, customer_id) AS INTEGER) AS rank, customer_id, requests,
       customer_id IN (SELECT profile_id_str FROM profile_store WHERE profile_id_str IS NOT NULL) AS hit
FROM (SELECT customer_id, count(*) AS requests FROM lookup_requests WHERE customer_id IS NOT NULL GROUP BY 1)
QUALIFY rank <= 20
"""


def store_items(spark: SparkSession, data_dir: str, ingest_date: str | None = None, store: DataFrame | None = None) -> DataFrame:
    """One store item per CRM user from its current profile, with its stable profile id.

    Ids continue those of ``store``, by default the landed profile store.
    """
    crm = read_table(spark, data_dir, "crm_profiles")
    store = read_table(spark, data_dir, "profile_store") if store is None else store
    current = latest_crm_rows(crm.select(*CRM_CONTACT_COLUMNS))
    ids = assign_ids(current.select("user_id"), store.select("user_id", "profile_id"))
    day = F.current_date() if ingest_date is None else F.lit(ingest_date).cast("date")
    return current.join(ids, "user_id").select(
        F.col("profile_id").cast("string").alias("profile_id_str"),
        "profile_id",
        "user_id",
        normalize_email("email").alias("email_normalized"),
        normalize_name("first_name").alias("first_name_std"),
        normalize_name("last_name").alias("last_name_std"),
        day.alias("ingest_date"),
    )


def upsert_profile_store(spark: SparkSession, data_dir: str, ingest_date: str | None = None) -> DataFrame:
    """The new store after upserting every CRM user's current profile."""
    store = read_table(spark, data_dir, "profile_store").select(*STORE_COLUMNS)
    return upsert(store, store_items(spark, data_dir, ingest_date))


def previous_store(spark: SparkSession, data_dir: str, table: VersionedTable | BucketedStore, version: int) -> DataFrame:
    """The store that ``version`` builds on: the version before it, or the landed store for the first."""
    if table.latest(before=version) is not None:
        return table.read_before(version)
    return read_table(spark, data_dir, "profile_store").select(*STORE_COLUMNS)


def write_store_version(spark: SparkSession, data_dir: str, store_root: str | None = None, version: int = 1,
                        ingest_date: str | None = None) -> DataFrame:
    """Write the upserted store as version ``version`` under ``store_root`` and return it.

    Each version builds on the one before it and writes only the buckets that change. The
    version being read is never overwritten; rerunning a version rewrites only itself.
    ``store_root`` defaults to a new folder of the shared work folder.
    """
    table = BucketedStore(spark, store_root or fresh_path(spark, "profile-store"))
    previous = previous_store(spark, data_dir, table, version)
    items = store_items(spark, data_dir, ingest_date, previous)
    if table.latest(before=version) is None:
        table.commit(upsert(previous, items), version)
    else:
        table.upsert(items, version)
    return table.read(version)


_ITEMS_SQL = LATEST_CRM_SQL + f""",
s AS (SELECT user_id, min(profile_id) AS profile_id FROM profile_store GROUP BY user_id),
mx AS (SELECT coalesce(max(profile_id), 0) AS m FROM profile_store),
ids AS (SELECT l.user_id, s.profile_id FROM latest l JOIN s USING (user_id)
        UNION ALL
        SELECT user_id, m + row_number() OVER (ORDER BY user_id) FROM
          (SELECT user_id FROM latest WHERE user_id NOT IN (SELECT user_id FROM s)), mx),
items AS (SELECT CAST(i.profile_id AS VARCHAR) AS profile_id_str, i.profile_id, l.user_id,
                 lower(trim(l.email, ' ')) AS email_normalized,
                 {_INITCAP.format(c='l.first_name')} AS first_name_std,
                 {_INITCAP.format(c='l.last_name')} AS last_name_std,
                 CAST(now() AT TIME ZONE 'UTC' AS DATE) AS ingest_date
          FROM latest l JOIN ids i USING (user_id)),
new_store AS (SELECT * FROM items UNION ALL
              SELECT profile_id_str, profile_id, user_id, email_normalized, first_name_std, last_name_std, ingest_date
              FROM profile_store WHERE profile_id_str NOT IN (SELECT profile_id_str FROM items))
"""

UPSERT_PROFILE_STORE_SQL = _ITEMS_SQL + "SELECT * FROM new_store"


def refresh_profile_store(spark: SparkSession, data_dir: str, ingest_date: str | None = None) -> DataFrame:
    """New store rows, each marked added, changed or unchanged against the previous store."""
    old = read_table(spark, data_dir, "profile_store")
    return change_report(old, upsert_profile_store(spark, data_dir, ingest_date))


REFRESH_PROFILE_STORE_SQL = _ITEMS_SQL + """
SELECT n.*, CASE WHEN o.profile_id_str IS NULL THEN 'added'
                 WHEN n.user_id IS NOT DISTINCT FROM o.user_id AND n.email_normalized IS NOT DISTINCT FROM o.email_normalized
                  AND n.first_name_std IS NOT DISTINCT FROM o.first_name_std
                  AND n.last_name_std IS NOT DISTINCT FROM o.last_name_std THEN 'unchanged'
                 ELSE 'changed' END AS change
FROM new_store n LEFT JOIN profile_store o ON n.profile_id_str = o.profile_id_str
"""


def run_refresh(spark: SparkSession, data_dir: str, target: str | None = None, version: int = 1,
                ingest_date: str | None = None) -> DataFrame:
    """End to end: write the standardized CRM table, master and identity map, and the new
    store version ``version`` under ``target``; return the per-id change report.

    All of them carry the same id per person, and a later run keeps every id. ``target``
    defaults to a new folder of the shared work folder.
    """
    from profilekit.plans.crm import write_standardized_crm
    from profilekit.plans.identity import run_identity_resolution

    target = target or fresh_path(spark, "refresh")
    write_standardized_crm(spark, data_dir, f"{target}/standardized/crm", ingest_date)
    table = VersionedTable(spark, f"{target}/profile_store")
    previous = previous_store(spark, data_dir, table, version)
    profiles = materialize(store_items(spark, data_dir, ingest_date, previous))
    run_identity_resolution(spark, data_dir, target, ingest_date, version, profiles)
    table.commit(upsert(previous, profiles), version)
    return change_report(previous, table.read(version))


def current_people(crm: DataFrame) -> DataFrame:
    """One row per CRM user with its normal-form e-mail and names.

    The newest update counts, then the newest ingestion; among rows equal in both, the
    smallest values.
    """
    newest_first = [f for c in ("updated_at", "ingestion_timestamp")
                    for f in (F.col(c).isNull().alias(f"_no_{c}"), (-F.unix_micros(c)).alias(f"_{c}"))]
    chosen = F.min(F.struct(*newest_first, "email", "first_name", "last_name")).alias("_r")
    return crm.groupBy("user_id").agg(chosen).select(
        "user_id", normalize_email("_r.email").alias("email_normalized"),
        normalize_name("_r.first_name").alias("first_name_std"), normalize_name("_r.last_name").alias("last_name_std"))


def publish_customer_master(spark: SparkSession, data_dir: str, target: str | None = None, version: int = 1,
                            ingest_date: str | None = None) -> DataFrame:
    """Publish master, identity map, profile store and documents with one stable id per person.

    Everything goes under ``target`` (default: a new folder of the shared work folder).
    Ids come from the store version before ``version``, or from the landed store for the
    first, so later runs change nobody's id. Returns the written master.
    """
    root = target or fresh_path(spark, "customer-master")
    store = VersionedTable(spark, f"{root}/profile_store")
    documents = VersionedTable(spark, f"{root}/documents")
    previous = previous_store(spark, data_dir, store, version)
    people = current_people(read_table(spark, data_dir, "crm_profiles"))
    ids = assign_ids(people.select("user_id"), previous.select("user_id", "profile_id"))
    holders = reduce(DataFrame.unionByName, [
        read_table(spark, data_dir, table).select(match_email("email").alias("email_normalized"), F.lit(name).alias("_source"))
        for name, table in LINKED_SOURCES.items()
    ]).where(F.col("email_normalized").isNotNull()).groupBy("email_normalized").agg(F.collect_set("_source").alias("_sources"))
    day = F.current_date() if ingest_date is None else F.lit(ingest_date).cast("date")
    master = people.join(ids, "user_id").join(holders, "email_normalized", "left").select(
        "profile_id", F.col("profile_id").cast("string").alias("profile_id_str"), "user_id", "email_normalized",
        "first_name_std", "last_name_std",
        F.array_sort(F.concat(F.array(F.lit("crm")), F.coalesce("_sources", F.array().cast("array<string>")))).alias("sources"),
        day.alias("ingest_date"),
    )
    sink_parquet(master, f"{root}/master/customer")
    written = spark.read.parquet(f"{root}/master/customer")
    links = written.select("profile_id", "email_normalized", F.explode("sources").alias("source_system"))
    sink_parquet(score_matches(links), f"{root}/master/customer_ids")
    store.commit(upsert(previous, written), version)
    documents.commit(profile_documents(store.read(version)).sort("profile_id_str"), version)
    return written


PUBLISH_CUSTOMER_MASTER_SQL = """
WITH cur AS (SELECT user_id, lower(trim(email, ' ')) AS e, first_name, last_name FROM crm_profiles
             QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST,
               ingestion_timestamp DESC NULLS LAST, email NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST) = 1),
s AS (SELECT user_id, min(profile_id) AS id FROM profile_store GROUP BY 1),
n AS (SELECT user_id, (SELECT coalesce(max(profile_id), 0) FROM profile_store) + row_number() OVER (ORDER BY user_id) AS id
      FROM cur WHERE user_id NOT IN (SELECT user_id FROM s)),
i AS (SELECT * FROM s UNION ALL SELECT * FROM n),
k AS (SELECT DISTINCT 'orders' AS src, lower(trim(email, ' ')) AS e FROM order_records
      UNION ALL SELECT DISTINCT 'marketing', lower(trim(email, ' ')) FROM marketing_events
      UNION ALL SELECT DISTINCT 'clickstream', lower(trim(email, ' ')) FROM web_events),
l AS (SELECT e, list(src) AS srcs FROM k WHERE e <> '' GROUP BY e)
SELECT i.id AS profile_id, CAST(i.id AS VARCHAR) AS profile_id_str, cur.user_id, cur.e AS email_normalized,
""" + f"""
       {_INITCAP.format(c='first_name')} AS first_name_std, {_INITCAP.format(c='last_name')} AS last_name_std,
       list_sort(['crm'] || coalesce(l.srcs, [])) AS sources, CAST(now() AT TIME ZONE 'UTC' AS DATE) AS ingest_date
FROM cur JOIN i ON i.user_id = cur.user_id LEFT JOIN l ON l.e = cur.e
"""
