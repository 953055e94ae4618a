"""Identity jobs: profile numbering, linking sources by e-mail, identity clusters and
probable duplicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.functions.contact import match_email, normalize_email, normalize_phone
from profilekit.operators.components import connected_components
from profilekit.operators.identity import (
    assign_ids,
    build_master,
    link_source,
    number_profiles,
    standardize_crm,
    union_identity_map,
)
from profilekit.operators.latest import latest_crm_rows
from profilekit.operators.similarity import near_duplicate_pairs
from profilekit.plans.crm import CRM_COLUMNS
from profilekit.session import fresh_path, materialize, use_utc
from profilekit.sources.files import scan_optional_source, sink_parquet
from profilekit.sources.tables import read_table, table_path

# Sources linked to CRM profiles, with the source_system name each gets in the identity map.
LINKED_SOURCES = {"orders": "order_records", "marketing": "marketing_events", "clickstream": "web_events"}


def numbered_crm(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and normal-form e-mail of each CRM row with profile ids 1..N, materialized once so
    every output agrees."""
    crm = read_table(spark, data_dir, "crm_profiles").select("user_id", "email", "updated_at", "ingestion_timestamp")
    return number_profiles(crm.withColumn("email_normalized", normalize_email("email")))


def identity_map(customers: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    links = [link_source(customers, df, name) for name, df in sources.items()]
    return union_identity_map(customers, links).select("profile_id", "email_normalized", "source_system", "match_score")


def resolve_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The identity map: every CRM row as a profile, plus one row per source holding its e-mail."""
    customers = numbered_crm(spark, data_dir)
    sources = {
        name: read_table(spark, data_dir, table).select("email") for name, table in LINKED_SOURCES.items()
    }
    return identity_map(customers, sources)


# Sources linked by exact user id, with their source_system names; mobile carries no e-mail.
USER_ID_SOURCES = {**LINKED_SOURCES, "mobile": "mobile_events"}


def resolve_identities_by_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The identity map keyed on exact user id: every CRM row as a profile, plus one row per
    (CRM row, source) where the source holds a row with that user id, mobile included."""
    customers = numbered_crm(spark, data_dir)
    base = customers.select("profile_id", "user_id", F.lit("crm").alias("source_system"))
    links = [
        customers.join(read_table(spark, data_dir, table).select("user_id").distinct(), "user_id", "left_semi").select(
            "profile_id", "user_id", F.lit(name).alias("source_system"))
        for name, table in USER_ID_SOURCES.items()
    ]
    return reduce(DataFrame.unionByName, [base, *links]).withColumn("match_score", F.lit(1.0))


RESOLVE_IDENTITIES_BY_USER_ID_SQL = """
WITH c AS (SELECT row_number() OVER (ORDER BY user_id, updated_at NULLS FIRST, ingestion_timestamp) AS profile_id,
                  user_id FROM crm_profiles)
SELECT profile_id, user_id, 'crm' AS source_system, 1.0::DOUBLE AS match_score FROM c
UNION ALL SELECT profile_id, user_id, 'orders', 1.0::DOUBLE FROM c WHERE user_id IN (SELECT user_id FROM order_records)
UNION ALL SELECT profile_id, user_id, 'marketing', 1.0::DOUBLE FROM c WHERE user_id IN (SELECT user_id FROM marketing_events)
UNION ALL SELECT profile_id, user_id, 'clickstream', 1.0::DOUBLE FROM c WHERE user_id IN (SELECT user_id FROM web_events)
UNION ALL SELECT profile_id, user_id, 'mobile', 1.0::DOUBLE FROM c WHERE user_id IN (SELECT user_id FROM mobile_events)
"""


def run_identity_resolution(spark: SparkSession, data_dir: str, target: str | None = None, ingest_date: str | None = None,
                            version: int = 1, profiles: DataFrame | None = None) -> DataFrame:
    """Write master and identity map under ``target``, and upsert the profile documents
    into the document store ``target/store`` as ``version``; return the map.

    Master, map and documents carry the same ids: those of ``profiles`` (one row per person
    with a stable id), otherwise 1..N over the CRM rows. A missing non-CRM source reads as
    empty; a missing CRM table is an error. The store version being read is never overwritten.
    ``target`` defaults to a new folder of the shared work folder.
    """
    from profilekit.operators.store import profile_documents, upsert_documents
    from profilekit.streaming.versioned import VersionedTable

    use_utc(spark)
    target = target or fresh_path(spark, "identities")
    crm = spark.read.parquet(table_path(data_dir, "crm_profiles"))
    customers = number_profiles(standardize_crm(crm, ingest_date)) if profiles is None else profiles
    sources = {
        name: scan_optional_source(spark, table_path(data_dir, table), ["email"]).select("email")
        for name, table in LINKED_SOURCES.items()
    }
    imap = identity_map(customers, sources)
    master = build_master(customers)
    sink_parquet(master, f"{target}/master/customer")
    sink_parquet(imap, f"{target}/master/customer_ids")
    store = VersionedTable(spark, f"{target}/store")
    previous = store.read_before(version) if store.latest(before=version) is not None else None
    fresh = profile_documents(master)
    store.commit(upsert_documents(previous, fresh).sortWithinPartitions("profile_id_str"), version)
    return spark.read.parquet(f"{target}/master/customer_ids")


RESOLVE_IDENTITIES_SQL = """
WITH c AS (SELECT row_number() OVER (ORDER BY user_id, updated_at NULLS FIRST, ingestion_timestamp) AS profile_id,
                  lower(trim(email, ' ')) AS email_normalized FROM crm_profiles),
k AS (SELECT DISTINCT 'orders' AS source_system, lower(trim(email, ' ')) AS e FROM order_records
      UNION ALL SELECT DISTINCT 'marketing', lower(trim(email, ' ')) FROM marketing_events
      UNION ALL SELECT DISTINCT 'clickstream', lower(trim(email, ' ')) FROM web_events)
SELECT profile_id, email_normalized, 'crm' AS source_system, 1.0::DOUBLE AS match_score FROM c
UNION ALL
SELECT c.profile_id, c.email_normalized, k.source_system, 1.0::DOUBLE FROM c JOIN k ON c.email_normalized = k.e
WHERE c.email_normalized <> ''
"""


def assign_profile_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable profile ids: stored users keep theirs, new users continue from the largest."""
    users = read_table(spark, data_dir, "crm_profiles").select("user_id").distinct()
    store = read_table(spark, data_dir, "profile_store").select("user_id", "profile_id")
    return assign_ids(users, store)


ASSIGN_PROFILE_IDS_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM crm_profiles),
s AS (SELECT user_id, min(profile_id) AS profile_id FROM profile_store GROUP BY user_id),
mx AS (SELECT coalesce(max(profile_id), 0) AS m FROM profile_store)
SELECT u.user_id, s.profile_id FROM u JOIN s USING (user_id)
UNION ALL
SELECT user_id, m + row_number() OVER (ORDER BY user_id) FROM (SELECT user_id FROM u WHERE user_id NOT IN
  (SELECT user_id FROM s)), mx
"""


def fuzzy_duplicate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of current CRM users with the same postal code and names within edit distance 2."""
    cur = latest_crm_rows(read_table(spark, data_dir, "crm_profiles").select(*CRM_COLUMNS))
    keyed = cur.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()).select(
        "user_id",
        F.concat_ws(" ", F.lower(F.trim("first_name")), F.lower(F.trim("last_name"))).alias("name_key"),
        F.trim(F.col("address.postal_code")).alias("postal_key"),
    ).where(F.col("postal_key") != "")
    return near_duplicate_pairs(keyed, "user_id", "postal_key", "name_key")


FUZZY_DUPLICATE_PROFILES_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST,
                                              ingestion_timestamp DESC NULLS LAST, email DESC NULLS LAST,
                                              first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                                              phone DESC NULLS LAST, loyalty_tier DESC NULLS LAST,
                                              address DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
                 FROM crm_profiles) WHERE rn = 1),
k AS (SELECT user_id, lower(trim(first_name, ' ')) || ' ' || lower(trim(last_name, ' ')) AS name_key,
             trim(address.postal_code, ' ') AS postal_key
      FROM cur WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND trim(address.postal_code, ' ') <> '')
SELECT a.user_id AS user_a, b.user_id AS user_b, CAST(levenshtein(a.name_key, b.name_key) AS INTEGER) AS distance
FROM k a JOIN k b ON a.postal_key = b.postal_key AND a.user_id < b.user_id
WHERE levenshtein(a.name_key, b.name_key) <= 2
"""


def identity_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of user ids that share an e-mail, phone, device or web session.

    Users are linked through attribute nodes (one edge per user and shared value), so a
    value shared by many users adds one edge per user rather than all pairs of them.
    """
    crm = read_table(spark, data_dir, "crm_profiles")
    orders = read_table(spark, data_dir, "order_records")
    web = read_table(spark, data_dir, "web_events")
    mobile = read_table(spark, data_dir, "mobile_events")
    marketing = read_table(spark, data_dir, "marketing_events")

    def phone_key(df):
        digits = normalize_phone("phone")
        return df.select("user_id", F.when(F.length(digits) >= 7, F.concat(F.lit("p:"), digits)).alias("attr"))

    attrs = reduce(
        DataFrame.unionByName,
        [df.select("user_id", F.concat(F.lit("e:"), match_email("email")).alias("attr")) for df in (crm, orders, web, marketing)]
        + [phone_key(crm), phone_key(web)]
        + [mobile.select("user_id", F.concat(F.lit("d:"), "device_id").alias("attr"))]
        + [web.select("user_id", F.concat(F.lit("s:"), "session_id").alias("attr"))],
    ).where(F.col("user_id").isNotNull() & F.col("attr").isNotNull()).distinct()
    users = reduce(
        DataFrame.unionByName, [df.select("user_id") for df in (crm, orders, web, mobile, marketing)]
    ).where(F.col("user_id").isNotNull()).distinct()
    # A value held by a single user links nobody; only shared values enter the graph.
    shared = attrs.groupBy("attr").agg(F.count(F.lit(1)).alias("_users")).where(F.col("_users") >= 2)
    links = attrs.join(shared.select("attr"), "attr", "left_semi")
    # User nodes sort before attribute nodes, so a component's smallest node is a user.
    user_node = F.concat(F.lit("0"), F.col("user_id"))
    edges = links.select(user_node.alias("src"), F.concat(F.lit("1"), F.col("attr")).alias("dst"))
    labels = connected_components(users.select(user_node.alias("id")), edges)
    labelled = materialize(
        labels.select(F.expr("substr(id, 2)").alias("user_id"), F.expr("substr(component, 2)").alias("cluster_id"))
    )
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "cluster_id").select("user_id", "cluster_id", "size")
