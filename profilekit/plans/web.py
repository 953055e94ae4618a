"""Web and app activity reports over the landed event tables.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame. Event days and weeks
are UTC calendar boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilekit.functions.json_text import text_member
from profilekit.operators.latest import earliest_per_key, first_copy_per_event
from profilekit.operators.sessions import number_visits
from profilekit.session import fresh_path
from profilekit.sources.tables import read_events, read_table

FUNNEL_STAGES = ["page_view", "product_view", "add_to_cart", "checkout", "purchase"]


def _day(col: str = "event_timestamp"):
    return F.to_date(F.col(col))


VISIT_COLUMNS = ["event_id", "event_timestamp", "session_id"]


def visits(web: DataFrame, details: Sequence[str] = ("event_type", "properties", "user_id")) -> DataFrame:
    """Deduplicated web events (earliest row per event_id) numbered into visits."""
    return number_visits(first_copy_per_event(web, [*VISIT_COLUMNS, *details]))


def web_sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each web session into visits wherever consecutive events are > 30 minutes apart."""
    return visits(read_table(spark, data_dir, "web_events"), details=()).select("event_id", "session_id", "visit_no")


VISITS_SQL = """
WITH ev AS (
  SELECT * FROM (
    SELECT event_id, session_id, event_timestamp, event_type, properties,
           row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp ASC NULLS LAST,
             session_id ASC NULLS FIRST, event_type ASC NULLS FIRST, properties ASC NULLS FIRST,
             user_id ASC NULLS FIRST) AS rn
    FROM web_events) WHERE rn = 1),
g AS (
  SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                   OR event_timestamp - lag(event_timestamp) OVER w > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS nv
  FROM ev WINDOW w AS (PARTITION BY session_id ORDER BY event_timestamp, event_id)),
v AS (
  SELECT *, CAST(sum(nv) OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id
                               ROWS UNBOUNDED PRECEDING) AS INTEGER) AS visit_no
  FROM g)
"""

WEB_SESSIONIZE_SQL = VISITS_SQL + "SELECT event_id, session_id, visit_no FROM v"


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visit: start, end, events, page views, distinct products viewed, and purchase flag."""
    v = visits(read_table(spark, data_dir, "web_events"))
    product = F.get_json_object("properties", "$.product_id")
    return v.groupBy("session_id", "visit_no").agg(
        F.min("event_timestamp").alias("started"),
        F.max("event_timestamp").alias("ended"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "page_view").alias("page_views"),
        F.count_distinct(F.when(F.col("event_type") == "product_view", product)).alias("products"),
        F.coalesce(F.max(F.col("event_type") == "purchase"), F.lit(False)).alias("purchased"),
    )


SESSION_SUMMARY_SQL = VISITS_SQL + """
SELECT session_id, visit_no, min(event_timestamp) AS started, max(event_timestamp) AS ended,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       count(DISTINCT CASE WHEN event_type = 'product_view'
                           THEN json_extract_string(properties, '$.product_id') END) AS products,
       coalesce(bool_or(event_type = 'purchase'), false) AS purchased
FROM v GROUP BY session_id, visit_no
"""


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and funnel stage, the sessions with at least one event of that exact type."""
    web = read_table(spark, data_dir, "web_events")
    return (
        web.where(F.col("event_type").isin(FUNNEL_STAGES))
        .groupBy(_day().alias("day"), F.col("event_type").alias("stage"))
        .agg(F.count_distinct("session_id").alias("sessions"))
    )


CONVERSION_FUNNEL_SQL = """
SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, event_type AS stage,
       count(DISTINCT session_id) AS sessions
FROM web_events
WHERE event_type IN ('page_view', 'product_view', 'add_to_cart', 'checkout', 'purchase')
GROUP BY 1, 2
"""


def _active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = [
        df.select(_day().alias("day"), F.lit(name).alias("source_system"), "user_id").where(F.col("user_id").isNotNull())
        for name, df in read_events(spark, data_dir).items()
    ]
    return reduce(DataFrame.unionByName, frames)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per UTC day on web, mobile and marketing."""
    return (
        _active_users(spark, data_dir)
        .groupBy("day", "source_system")
        .agg(F.count_distinct("user_id").alias("users"))
    )


DAILY_ACTIVE_USERS_SQL = """
SELECT day, source_system, count(DISTINCT user_id) AS users FROM (
  SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, 'web' AS source_system, user_id FROM web_events
  UNION ALL
  SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE), 'mobile', user_id FROM mobile_events
  UNION ALL
  SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE), 'marketing', user_id FROM marketing_events)
WHERE user_id IS NOT NULL GROUP BY 1, 2
"""


def approx_daily_active_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of daily active users per source.

    The sketches merge map-side, so the shuffle carries one small sketch per (day, source)
    and map task instead of every distinct user id.
    """
    return (
        _active_users(spark, data_dir)
        .groupBy("day", "source_system")
        .agg(F.approx_count_distinct("user_id", rsd).alias("users"))
    )


def top_pages_daily(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ten most viewed page paths (URL cut before ``?`` or ``#``) each day."""
    web = read_table(spark, data_dir, "web_events")
    counts = (
        web.where(F.col("event_type") == "page_view")
        .groupBy(_day().alias("day"), F.regexp_extract("page_url", r"^[^?#]*", 0).alias("path"))
        .agg(F.count(F.lit(1)).alias("views"))
    )
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("day").orderBy(F.desc("views"), F.asc("path")))
    )
    return ranked.where(F.col("rank") <= top).select("day", F.col("rank").cast("int"), "path", "views")


TOP_PAGES_DAILY_SQL = """
SELECT day, CAST(rank AS INTEGER) AS rank, path, views FROM (
  SELECT day, path, views, row_number() OVER (PARTITION BY day ORDER BY views DESC, path) AS rank FROM (
    SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
           regexp_extract(page_url, '^[^?#]*') AS path, count(*) AS views
    FROM web_events WHERE event_type = 'page_view' GROUP BY 1, 2))
WHERE rank <= 10
"""


def top_products_viewed(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The twenty most viewed products over web and mobile, by distinct viewing events."""
    frames = [
        read_table(spark, data_dir, table)
        .where(F.col("event_type") == "product_view")
        .select(F.lit(source).alias("source_system"), "event_id", text_member(F.try_parse_json("properties"), "product_id").alias("product_id"))
        for source, table in (("web", "web_events"), ("mobile", "mobile_events"))
    ]
    views = (
        reduce(DataFrame.unionByName, frames)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count_distinct("source_system", "event_id").alias("views"))
    )
    leaders = views.orderBy(F.desc("views"), F.asc("product_id")).limit(top)
    return leaders.select(
        F.row_number().over(Window.orderBy(F.desc("views"), F.asc("product_id"))).cast("int").alias("rank"),
        "product_id",
        "views",
    )


TOP_PRODUCTS_VIEWED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY views DESC, product_id) AS INTEGER) AS rank, product_id, views FROM (
  SELECT product_id, count(DISTINCT (source_system, event_id)) AS views FROM (
    SELECT 'web' AS source_system, event_id, json_extract_string(properties, '$.product_id') AS product_id
    FROM web_events WHERE event_type = 'product_view' AND json_type(properties, '$.product_id') = 'VARCHAR'
    UNION ALL
    SELECT 'mobile', event_id, json_extract_string(properties, '$.product_id')
    FROM mobile_events WHERE event_type = 'product_view' AND json_type(properties, '$.product_id') = 'VARCHAR')
  GROUP BY product_id)
QUALIFY rank <= 20
"""


def cross_device_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users seen on both web and mobile, with events, devices and sessions per side."""
    web = read_table(spark, data_dir, "web_events").where(F.col("user_id").isNotNull())
    mobile = read_table(spark, data_dir, "mobile_events").where(F.col("user_id").isNotNull())
    w = web.groupBy("user_id").agg(
        F.count_distinct("event_id").alias("web_events"), F.count_distinct("session_id").alias("sessions")
    )
    m = mobile.groupBy("user_id").agg(
        F.count_distinct("event_id").alias("mobile_events"), F.count_distinct("device_id").alias("devices")
    )
    return w.join(m, "user_id").select("user_id", "web_events", "mobile_events", "devices", "sessions")


CROSS_DEVICE_USERS_SQL = """
SELECT w.user_id, w.web_events, m.mobile_events, m.devices, w.sessions FROM
  (SELECT user_id, count(DISTINCT event_id) AS web_events, count(DISTINCT session_id) AS sessions
   FROM web_events WHERE user_id IS NOT NULL GROUP BY user_id) w
JOIN
  (SELECT user_id, count(DISTINCT event_id) AS mobile_events, count(DISTINCT device_id) AS devices
   FROM mobile_events WHERE user_id IS NOT NULL GROUP BY user_id) m
ON w.user_id = m.user_id
"""


def app_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of active devices reporting each app version (Monday-based UTC weeks)."""
    mobile = read_table(spark, data_dir, "mobile_events").select(
        F.to_date(F.date_trunc("week", "event_timestamp")).alias("week"), "device_id", "app_version"
    )
    per_version = (
        mobile.where(F.col("app_version").isNotNull())
        .groupBy("week", "app_version")
        .agg(F.count_distinct("device_id").alias("devices"))
    )
    per_week = mobile.groupBy("week").agg(F.count_distinct("device_id").alias("_active"))
    return per_version.join(per_week, "week").select(
        "week", "app_version", "devices", (F.col("devices") / F.col("_active")).alias("share")
    )


APP_VERSION_ADOPTION_SQL = """
WITH m AS (SELECT CAST(date_trunc('week', event_timestamp AT TIME ZONE 'UTC') AS DATE) AS week, device_id, app_version
           FROM mobile_events),
t AS (SELECT week, count(DISTINCT device_id) AS active FROM m GROUP BY week)
SELECT v.week, v.app_version, v.devices, CAST(v.devices AS DOUBLE) / t.active AS share FROM
  (SELECT week, app_version, count(DISTINCT device_id) AS devices FROM m
   WHERE app_version IS NOT NULL GROUP BY 1, 2) v JOIN t ON v.week = t.week
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and event day: rows, rows landing over an hour late, and the worst delay."""
    frames = [
        df.select(
            F.lit(name).alias("source_system"),
            _day().alias("day"),
            (F.unix_micros("ingestion_timestamp") - F.unix_micros("event_timestamp")).alias("_delay"),
        )
        for name, df in read_events(spark, data_dir).items()
    ]
    return (
        reduce(DataFrame.unionByName, frames)
        .groupBy("source_system", "day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_delay") > 3_600_000_000).alias("late_rows"),
            F.floor(F.max("_delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
    )


LATE_ARRIVAL_REPORT_SQL = """
SELECT source_system, day, count(*) AS rows, count(*) FILTER (WHERE d > 3600000000) AS late_rows,
       CAST(floor(max(d) / 1000000.0) AS BIGINT) AS max_delay_seconds FROM (
  SELECT 'web' AS source_system, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
         epoch_us(ingestion_timestamp) - epoch_us(event_timestamp) AS d FROM web_events
  UNION ALL
  SELECT 'mobile', CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE),
         epoch_us(ingestion_timestamp) - epoch_us(event_timestamp) FROM mobile_events
  UNION ALL
  SELECT 'marketing', CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE),
         epoch_us(ingestion_timestamp) - epoch_us(event_timestamp) FROM marketing_events)
GROUP BY 1, 2
"""


def heavy_hitter_users(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Users producing at least ``share`` of all web rows (shared or test accounts).

    A Misra-Gries summary (``freqItems`` at half the threshold) finds every candidate
    in one pass with a bounded number of counters; only those candidates, at most
    ``2 / share`` ids, are then counted exactly. No full group-by of all users is needed.
    """
    web = read_table(spark, data_dir, "web_events").select("user_id")
    candidates = web.where(F.col("user_id").isNotNull()).freqItems(["user_id"], support=share / 2)
    candidate_ids = candidates.select(F.explode("user_id_freqItems").alias("user_id"))
    total = web.select(F.count(F.lit(1))).scalar()
    counted = (
        web.join(F.broadcast(candidate_ids), "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("est_rows"))
    )
    return counted.where(F.col("est_rows") >= total * F.lit(share))


HEAVY_HITTER_USERS_SQL = """
SELECT user_id, count(*) AS est_rows FROM web_events WHERE user_id IS NOT NULL GROUP BY user_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM web_events)
"""


def geo_device_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web traffic by normalized country and device type (first copy of each event)."""
    events = first_copy_per_event(
        read_table(spark, data_dir, "web_events"), ["event_id", "event_timestamp", "geo_country", "device_type", "user_id"]
    )
    return (
        events.select(
            F.upper(F.trim("geo_country")).alias("country"), F.lower(F.trim("device_type")).alias("device"), "user_id"
        )
        .groupBy("country", "device")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
    )


GEO_DEVICE_MIX_SQL = """
SELECT upper(trim(geo_country, ' ')) AS country, lower(trim(device_type, ' ')) AS device,
       count(*) AS events, count(DISTINCT user_id) AS users FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp ASC NULLS LAST,
    geo_country ASC NULLS FIRST, device_type ASC NULLS FIRST, user_id ASC NULLS FIRST) AS rn
  FROM web_events) WHERE rn = 1
GROUP BY 1, 2
"""


def device_user_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which users signed in on each mobile device, with counts and first and last sightings.

    Users per device comes from a per-device aggregate joined back, not a window, so a
    very hot device is counted map-side and its join can be split by adaptive execution.
    """
    mobile = read_table(spark, data_dir, "mobile_events").where(F.col("user_id").isNotNull())
    pairs = mobile.groupBy("device_id", "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )
    per_device = pairs.groupBy("device_id").agg(F.count(F.lit(1)).alias("users_on_device"))
    return pairs.join(per_device, "device_id")


DEVICE_USER_LINKS_SQL = """
SELECT device_id, user_id, count(*) AS events, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
       count(*) OVER (PARTITION BY device_id) AS users_on_device
FROM mobile_events WHERE user_id IS NOT NULL GROUP BY device_id, user_id
"""


def session_identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web session: signed-in users, the stitched user when exactly one, and anonymous rows."""
    web = read_table(spark, data_dir, "web_events")
    per = web.groupBy("session_id").agg(
        F.count_distinct("user_id").alias("known_users"),
        F.min("user_id").alias("_user"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous_events"),
    )
    return per.select(
        "session_id",
        "known_users",
        F.when(F.col("known_users") == 1, F.col("_user")).alias("user_id"),
        F.when(F.col("known_users") == 0, "anonymous")
        .when(F.col("known_users") == 1, "stitched")
        .otherwise("ambiguous")
        .alias("status"),
        "anonymous_events",
    )


SESSION_IDENTITY_STITCHING_SQL = """
SELECT session_id, count(DISTINCT user_id) AS known_users,
       CASE WHEN count(DISTINCT user_id) = 1 THEN min(user_id) END AS user_id,
       CASE WHEN count(DISTINCT user_id) = 0 THEN 'anonymous' WHEN count(DISTINCT user_id) = 1 THEN 'stitched'
            ELSE 'ambiguous' END AS status,
       count(*) FILTER (WHERE user_id IS NULL) AS anonymous_events
FROM web_events GROUP BY session_id
"""


def dedupe_event_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (source, event_id): first ingestion time and number of delivered copies."""
    frames = [
        df.select(F.lit(name).alias("source_system"), "event_id", "ingestion_timestamp")
        for name, df in read_events(spark, data_dir).items()
    ]
    return (
        reduce(DataFrame.unionByName, frames)
        .groupBy("source_system", "event_id")
        .agg(F.min("ingestion_timestamp").alias("first_ingested"), F.count(F.lit(1)).alias("copies"))
    )


def first_arrivals(df: DataFrame, key: str = "event_id", arrival: str = "ingestion_timestamp") -> DataFrame:
    """Full rows of the first arrival of each event, for writing the deduplicated zone."""
    return earliest_per_key(df, [key], [arrival], df.columns)


def write_deduplicated_events(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the first arrival of every event per source under ``target/<source>`` (default: a
    new folder of the shared work folder), and return the number of copies of each event."""
    root = (target or fresh_path(spark, "deduplicated")).rstrip("/")
    for name, df in read_events(spark, data_dir).items():
        first_arrivals(df).write.mode("overwrite").parquet(f"{root}/{name}")
    return dedupe_event_deliveries(spark, data_dir)


DEDUPE_EVENT_DELIVERIES_SQL = """
SELECT source_system, event_id, min(ingestion_timestamp) AS first_ingested, count(*) AS copies FROM (
  SELECT 'web' AS source_system, event_id, ingestion_timestamp FROM web_events
  UNION ALL SELECT 'mobile', event_id, ingestion_timestamp FROM mobile_events
  UNION ALL SELECT 'marketing', event_id, ingestion_timestamp FROM marketing_events)
GROUP BY 1, 2
"""


def inactive_customers(spark: SparkSession, data_dir: str, as_of=None, days: int = 90) -> DataFrame:
    """CRM users with no order or event in the ``days`` before ``as_of`` (default: last event)."""
    events = read_events(spark, data_dir)
    if as_of is None:
        stamps = reduce(DataFrame.unionByName, [df.select("event_timestamp") for df in events.values()])
        cutoff = stamps.select(F.max("event_timestamp")).scalar()
    else:
        cutoff = F.lit(as_of).cast("timestamp")
    activity = reduce(
        DataFrame.unionByName,
        [read_table(spark, data_dir, "order_records").select("user_id", F.col("order_date").alias("ts"))]
        + [df.select("user_id", F.col("event_timestamp").alias("ts")) for df in events.values()],
    )
    latest = activity.where(F.col("ts") <= cutoff).groupBy("user_id").agg(F.max("ts").alias("last_activity"))
    users = read_table(spark, data_dir, "crm_profiles").select("user_id").distinct()
    return (
        users.join(latest, "user_id", "left")
        .where(F.col("last_activity").isNull() | (F.col("last_activity") < cutoff - F.expr(f"INTERVAL {days} DAYS")))
        .select("user_id", "last_activity")
    )


INACTIVE_CUSTOMERS_SQL = """
WITH a AS (SELECT max(event_timestamp) AS as_of FROM (
             SELECT event_timestamp FROM web_events UNION ALL SELECT event_timestamp FROM mobile_events
             UNION ALL SELECT event_timestamp FROM marketing_events)),
act AS (SELECT user_id, ts FROM (
          SELECT user_id, order_date AS ts FROM order_records UNION ALL
          SELECT user_id, event_timestamp FROM web_events UNION ALL
          SELECT user_id, event_timestamp FROM mobile_events UNION ALL
          SELECT user_id, event_timestamp FROM marketing_events), a WHERE ts <= a.as_of),
l AS (SELECT user_id, max(ts) AS last_activity FROM act GROUP BY user_id)
SELECT u.user_id, l.last_activity FROM (SELECT DISTINCT user_id FROM crm_profiles) u
LEFT JOIN l ON u.user_id = l.user_id, a
WHERE l.last_activity IS NULL OR l.last_activity < a.as_of - INTERVAL 90 DAY
"""
