"""Jobs across all activity of a customer: timelines, cart reminders and erasure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.functions.contact import match_email
from profilekit.functions.json_text import text_member
from profilekit.operators.changes import latest_changes, select_changes
from profilekit.operators.positions import number_in_time
from profilekit.session import fresh_path
from profilekit.sources.files import sink_parquet
from profilekit.sources.tables import read_table


def stitched_web_events(web: DataFrame) -> DataFrame:
    """Web events with a known user: their own, or the only user their session has."""
    per_session = web.groupBy("session_id").agg(F.min("user_id").alias("_user"), F.max("user_id").alias("_other"))
    sole = per_session.where(F.col("_user") == F.col("_other")).select("session_id", "_user")
    anonymous = web.where(F.col("user_id").isNull()).join(sole, "session_id")
    return web.where(F.col("user_id").isNotNull()).unionByName(
        anonymous.withColumn("user_id", F.col("_user")).select(*web.columns)
    )


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order and event of each customer in one numbered history.

    Anonymous web events go to the only user of their session, if there is exactly one.
    """
    web = read_table(spark, data_dir, "web_events").select(
        "session_id", "event_id", "user_id", "event_timestamp", "event_type")
    events = {
        "web": stitched_web_events(web),
        "mobile": read_table(spark, data_dir, "mobile_events"),
        "marketing": read_table(spark, data_dir, "marketing_events"),
    }
    frames = [read_table(spark, data_dir, "order_records").select(
        F.lit("orders").alias("source_system"), F.col("order_id").alias("interaction_id"),
        F.struct(F.col("order_date").alias("happened_at"), "user_id", F.lit("order").alias("interaction_type")).alias("_row"),
    )] + [df.select(
        F.lit(name).alias("source_system"), F.col("event_id").alias("interaction_id"),
        F.struct(F.col("event_timestamp").alias("happened_at"), "user_id", F.col("event_type").alias("interaction_type")).alias("_row"),
    ) for name, df in events.items()]
    known = reduce(DataFrame.unionByName, frames).where(F.col("_row.user_id").isNotNull())
    once = known.groupBy("source_system", "interaction_id").agg(F.min("_row").alias("_row")).select(
        "source_system", "interaction_id", "_row.*")
    numbered = number_in_time(once, "user_id", "happened_at", ["source_system", "interaction_id"])
    return numbered.select("user_id", "position", "happened_at", "source_system", "interaction_id", "interaction_type",
                           "seconds_since_previous")


CUSTOMER_TIMELINE_SQL = """
WITH s AS (SELECT session_id, min(user_id) AS sole FROM web_events GROUP BY 1 HAVING count(DISTINCT user_id) = 1),
a AS (SELECT 'orders' AS source_system, order_id AS id, order_date AS t, user_id, 'order' AS type FROM order_records
      UNION ALL SELECT 'web', event_id, event_timestamp, coalesce(user_id, sole), event_type
                FROM web_events LEFT JOIN s USING (session_id)
      UNION ALL SELECT 'mobile', event_id, event_timestamp, user_id, event_type FROM mobile_events
      UNION ALL SELECT 'marketing', event_id, event_timestamp, user_id, event_type FROM marketing_events),
o AS (SELECT * FROM a WHERE user_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY source_system, id ORDER BY t, user_id, type) = 1)
SELECT user_id, row_number() OVER w AS position, t AS happened_at, source_system, id AS interaction_id,
       type AS interaction_type, (epoch_us(t) - lag(epoch_us(t)) OVER w) // 1000000 AS seconds_since_previous
FROM o WINDOW w AS (PARTITION BY user_id ORDER BY t, source_system, id)
"""


def abandoned_cart_audience(spark: SparkSession, data_dir: str, as_of=None, hours: int = 24) -> DataFrame:
    """Customers who put products in their cart, last at least ``hours`` ago, and bought nothing since.

    ``as_of`` defaults to the newest web or mobile event; later rows are ignored.
    Customers who unsubscribed are left out.
    """
    columns = ["user_id", "event_type", "event_timestamp", "properties"]
    events = read_table(spark, data_dir, "web_events").select(*columns).unionByName(
        read_table(spark, data_dir, "mobile_events").select(*columns))
    cutoff = events.select(F.max("event_timestamp")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    seen = events.where((F.col("event_timestamp") <= cutoff) & F.col("user_id").isNotNull())
    additions = (
        seen.where(F.col("event_type") == "add_to_cart")
        .select("user_id", text_member(F.try_parse_json("properties"), "product_id").alias("product_id"), "event_timestamp")
        .where(F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id").agg(F.max("event_timestamp").alias("_added"))
    )
    orders = read_table(spark, data_dir, "order_records").where(F.col("order_date") <= cutoff)
    purchases = (
        seen.where(F.col("event_type") == "purchase").select("user_id", F.col("event_timestamp").alias("_t"))
        .unionByName(orders.select("user_id", F.col("order_date").alias("_t")))
        .groupBy("user_id").agg(F.max("_t").alias("_bought"))
    )
    unsubscribed = read_table(spark, data_dir, "marketing_events").where(
        (F.col("event_type") == "unsubscribe") & (F.col("event_timestamp") <= cutoff)).select("user_id").distinct()
    still_open = additions.join(purchases, "user_id", "left").where(
        F.col("_bought").isNull() | (F.col("_added") > F.col("_bought")))
    carts = still_open.groupBy("user_id").agg(
        F.array_sort(F.collect_list("product_id")).alias("products"), F.max("_added").alias("last_added"))
    return carts.where(F.col("last_added") <= cutoff - F.expr(f"INTERVAL {hours} HOURS")).join(
        unsubscribed, "user_id", "left_anti")


ABANDONED_CART_AUDIENCE_SQL = """
WITH e AS (SELECT user_id, event_type, event_timestamp AS t, properties FROM web_events
           UNION ALL SELECT user_id, event_type, event_timestamp, properties FROM mobile_events),
p AS (SELECT max(t) AS as_of FROM e),
b AS (SELECT user_id, max(t) AS bought FROM (
        SELECT user_id, t FROM e WHERE event_type = 'purchase' UNION ALL SELECT user_id, order_date FROM order_records), p
      WHERE t <= as_of GROUP BY 1),
a AS (SELECT user_id, t, properties ->> '$.product_id' AS product_id FROM e
      WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL AND json_type(properties, '$.product_id') = 'VARCHAR')
SELECT a.user_id, list_sort(list(DISTINCT product_id)) AS products, max(t) AS last_added
FROM a LEFT JOIN b USING (user_id), p
WHERE (bought IS NULL OR t > bought) AND a.user_id NOT IN (
  SELECT user_id FROM marketing_events, p WHERE event_type = 'unsubscribe' AND event_timestamp <= as_of)
GROUP BY a.user_id, as_of HAVING max(t) <= as_of - INTERVAL 24 HOUR
"""

# Tables holding personal data of customers, with the column that identifies a row.
ERASED_TABLES = {
    "order_records": "order_id", "web_events": "event_id", "mobile_events": "event_id", "marketing_events": "event_id",
}
PERSONAL_COLUMNS = ("user_id", "email", "phone", "shipping_address")


def _user_key(user="user_id"):
    return F.concat(F.lit("u:"), F.col(user))


def _email_key():
    return F.concat(F.lit("e:"), match_email("email"))


def deleted_identifiers(crm: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(users whose newest change deletes them, keys of all their personal data).

    A key is a deleted user id or an e-mail that only deleted users ever held.
    """
    selected = select_changes(changes)
    deleted = latest_changes(selected, values=["email"]).where(F.col("op") == "D").select("user_id")
    holders = crm.select("user_id", _email_key().alias("_key")).unionByName(
        selected.select("user_id", _email_key().alias("_key"))).where(F.col("_key").isNotNull()).distinct()
    marked = holders.join(deleted.withColumn("_gone", F.lit(True)), "user_id", "left")
    emails = marked.groupBy("_key").agg(F.bool_and(F.coalesce("_gone", F.lit(False))).alias("_all")).where("_all")
    return deleted, deleted.select(_user_key().alias("_key")).unionByName(emails.select("_key"))


def erase(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Clear the personal columns of rows that belong to ``keys``, and add ``erased``.

    A row belongs to its user id; only without one, to its e-mail.
    """
    key = F.coalesce(_user_key(), _email_key()) if "email" in df.columns else _user_key()
    marked = df.withColumn("_key", key).join(keys.withColumn("_hit", F.lit(True)), "_key", "left")
    erased = F.coalesce("_hit", F.lit(False))
    return marked.select(
        *[F.when(~erased, F.col(c)).alias(c) if c in PERSONAL_COLUMNS else F.col(c) for c in df.columns],
        erased.alias("erased"),
    )


def erase_deleted_customers(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Erase customers deleted in CRM from every order and event table.

    Writes the four tables after erasure, and CRM profiles and profile store without the
    deleted users, under ``target`` (default: a new folder of the shared work folder).
    Returns one row per order and event row with its identifiers afterwards.
    """
    root = target or fresh_path(spark, "erased")
    crm = read_table(spark, data_dir, "crm_profiles")
    deleted, keys = deleted_identifiers(crm, read_table(spark, data_dir, "crm_changes"))
    sink_parquet(deleted, f"{root}/deleted_users")
    sink_parquet(keys, f"{root}/deleted_keys")
    deleted, keys = spark.read.parquet(f"{root}/deleted_users"), spark.read.parquet(f"{root}/deleted_keys")
    for name in ("crm_profiles", "profile_store"):
        sink_parquet(read_table(spark, data_dir, name).join(deleted, "user_id", "left_anti"), f"{root}/{name}.parquet")
    frames = []
    for name, record_key in ERASED_TABLES.items():
        after = erase(read_table(spark, data_dir, name), keys)
        sink_parquet(after.drop("erased"), f"{root}/{name}.parquet")
        held = [F.col(c) if c in after.columns else F.lit(None).cast("string").alias(c) for c in ("user_id", "email", "phone")]
        frames.append(after.select(F.lit(name).alias("table_name"), F.col(record_key).alias("record_key"), *held, "erased"))
    return reduce(DataFrame.unionByName, frames)


ERASE_DELETED_CUSTOMERS_SQL = """
WITH c AS (SELECT * FROM crm_changes WHERE source_schema = 'crm' AND source_table = 'customers'),
d AS (SELECT user_id FROM c GROUP BY 1 HAVING arg_max(op, seq) = 'D'),
h AS (SELECT user_id, lower(trim(email, ' ')) AS e FROM crm_profiles
      UNION SELECT user_id, lower(trim(email, ' ')) FROM c),
m AS (SELECT e FROM h WHERE e <> '' GROUP BY e HAVING bool_and(user_id IN (SELECT user_id FROM d))),
r AS (SELECT 'order_records' AS table_name, order_id AS record_key, user_id, email, NULL AS phone FROM order_records
      UNION ALL SELECT 'web_events', event_id, user_id, email, phone FROM web_events
      UNION ALL SELECT 'mobile_events', event_id, user_id, NULL, NULL FROM mobile_events
      UNION ALL SELECT 'marketing_events', event_id, user_id, email, NULL FROM marketing_events),
x AS (SELECT *, CASE WHEN user_id IS NOT NULL THEN user_id IN (SELECT user_id FROM d)
                     ELSE coalesce(lower(trim(email, ' ')) IN (SELECT e FROM m), false) END AS erased FROM r)
SELECT table_name, record_key, CASE WHEN NOT erased THEN user_id END AS user_id, CASE WHEN NOT erased THEN email END AS email,
       CASE WHEN NOT erased THEN phone END AS phone, erased FROM x
"""
