"""Campaign reporting over marketing events, and order attribution to campaign clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilekit.operators.latest import earliest_per_key
from profilekit.plans.orders import CURRENT_ORDERS_SQL, live_orders
from profilekit.sources.tables import read_table

SEND_TYPES = ["email_sent", "sms_sent"]
CLICK_TYPES = ["email_click", "sms_click"]


def campaign_counters(events: DataFrame) -> DataFrame:
    """Per campaign: sends, opens, clicks, unsubscribes, reached users and rates.

    ``events`` must hold each event_id once.
    """
    t = F.col("event_type")
    sent, opened, clicked = t.isin(SEND_TYPES), t == "email_open", t.isin(CLICK_TYPES)
    out = events.groupBy("campaign_id").agg(
        F.count_if(sent).alias("sends"),
        F.count_if(opened).alias("opens"),
        F.count_if(clicked).alias("clicks"),
        F.count_if(t == "unsubscribe").alias("unsubscribes"),
        F.count_distinct(F.when(sent, F.col("user_id"))).alias("users_sent"),
        F.count_distinct(F.when(opened, F.col("user_id"))).alias("users_opened"),
        F.count_distinct(F.when(clicked, F.col("user_id"))).alias("users_clicked"),
    )
    reached = F.col("users_sent")
    return out.withColumns(
        {
            "open_rate": F.when(reached > 0, F.col("users_opened") / reached),
            "click_rate": F.when(reached > 0, F.col("users_clicked") / reached),
        }
    )


def unique_marketing_events(marketing: DataFrame) -> DataFrame:
    """Each event_id once (its copies agree), keeping the earliest delivered row."""
    return earliest_per_key(
        marketing, ["event_id"], ["ingestion_timestamp"], ["campaign_id", "user_id", "event_type", "event_timestamp"]
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: sends, opens, clicks, unsubscribes, reached users, open and click rates."""
    return campaign_counters(unique_marketing_events(read_table(spark, data_dir, "marketing_events")))


CAMPAIGN_PERFORMANCE_SQL = """
WITH e AS (SELECT * FROM (
             SELECT event_id, campaign_id, user_id, event_type,
                    row_number() OVER (PARTITION BY event_id ORDER BY ingestion_timestamp ASC NULLS LAST,
                      campaign_id ASC NULLS FIRST, user_id ASC NULLS FIRST, event_type ASC NULLS FIRST,
                      event_timestamp ASC NULLS FIRST) AS rn
             FROM marketing_events) WHERE rn = 1),
c AS (SELECT campaign_id,
        count(*) FILTER (WHERE event_type IN ('email_sent', 'sms_sent')) AS sends,
        count(*) FILTER (WHERE event_type = 'email_open') AS opens,
        count(*) FILTER (WHERE event_type IN ('email_click', 'sms_click')) AS clicks,
        count(*) FILTER (WHERE event_type = 'unsubscribe') AS unsubscribes,
        count(DISTINCT user_id) FILTER (WHERE event_type IN ('email_sent', 'sms_sent')) AS users_sent,
        count(DISTINCT user_id) FILTER (WHERE event_type = 'email_open') AS users_opened,
        count(DISTINCT user_id) FILTER (WHERE event_type IN ('email_click', 'sms_click')) AS users_clicked
      FROM e GROUP BY campaign_id)
SELECT *, CASE WHEN users_sent > 0 THEN users_opened / users_sent END AS open_rate,
          CASE WHEN users_sent > 0 THEN users_clicked / users_sent END AS click_rate
FROM c
"""


def attribute_orders(orders: DataFrame, touches: DataFrame, days: int = 7, bucket_days: int = 1) -> DataFrame:
    """As-of join: each order takes the latest touch of its user at or before the order,
    if no older than ``days``; ties go to the greatest event_id.

    Orders and touches are merged into one time-ordered stream per (user, day bucket),
    where a running maximum gives the latest touch so far. A small per-bucket summary
    carries the latest touch of earlier buckets forward. No order is ever paired with
    all touches of its user, and a very active user is split by day.
    """
    bucket_us = bucket_days * 86_400_000_000
    window_us = days * 86_400_000_000
    touch = F.struct(F.unix_micros("ts").alias("t"), F.col("event_id"), F.col("campaign_id"))
    stream = (
        touches.select("user_id", F.col("event_timestamp").alias("ts"), "event_id", "campaign_id", F.lit(0).alias("_kind"))
        .withColumn("_touch", touch)
        .unionByName(
            orders.select("user_id", F.col("order_date").alias("ts"), "order_id", F.lit(1).alias("_kind")),
            allowMissingColumns=True,
        )
        .withColumn("_b", F.floor(F.unix_micros("ts") / F.lit(bucket_us)))
    )
    running = Window.partitionBy("user_id", "_b").orderBy("ts", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    with_running = stream.withColumn("_inside", F.max("_touch").over(running))
    order_rows = with_running.where(F.col("_kind") == 1)
    # Latest touch of each earlier bucket, offered to the buckets that can still reach it.
    reach = days // bucket_days + 1
    prior = (
        stream.where(F.col("_kind") == 0)
        .groupBy("user_id", "_b")
        .agg(F.max("_touch").alias("_last"))
        .select("user_id", F.explode(F.sequence(F.col("_b") + 1, F.col("_b") + reach)).alias("_b"), "_last")
        .groupBy("user_id", "_b")
        .agg(F.max("_last").alias("_prior"))
    )
    best = order_rows.join(prior, ["user_id", "_b"], "left").withColumn(
        "_best", F.greatest(F.col("_inside"), F.col("_prior"))
    )
    return best.where(F.col("_best.t") >= F.unix_micros("ts") - F.lit(window_us)).select(
        "order_id",
        "user_id",
        F.col("_best.campaign_id").alias("campaign_id"),
        F.col("_best.event_id").alias("event_id"),
        ((F.unix_micros("ts") - F.col("_best.t")) / F.lit(3_600_000_000.0)).alias("hours_before"),
    )


def campaign_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each current non-cancelled order to its user's last marketing click in the 7 days before it."""
    touches = read_table(spark, data_dir, "marketing_events").where(F.col("event_type").isin(CLICK_TYPES))
    return attribute_orders(live_orders(spark, data_dir), touches)


CAMPAIGN_ORDER_ATTRIBUTION_SQL = CURRENT_ORDERS_SQL + """
SELECT order_id, user_id, campaign_id, event_id, hours_before FROM (
  SELECT o.order_id, o.user_id, t.campaign_id, t.event_id,
         (epoch_us(o.order_date) - epoch_us(t.event_timestamp)) / 3600000000.0 AS hours_before,
         row_number() OVER (PARTITION BY o.order_id ORDER BY t.event_timestamp DESC, t.event_id DESC) AS rn
  FROM live o JOIN marketing_events t
    ON t.user_id = o.user_id AND t.event_type IN ('email_click', 'sms_click')
   AND t.event_timestamp <= o.order_date AND t.event_timestamp >= o.order_date - INTERVAL 7 DAY)
WHERE rn = 1
"""


def channel_event_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, events whose channel contradicts the channel implied by their type."""
    m = read_table(spark, data_dir, "marketing_events")
    expected = F.when(F.col("event_type").startswith("email_"), "email").when(F.col("event_type").startswith("sms_"), "sms")
    mismatch = F.col("channel").isNotNull() & expected.isNotNull() & (F.col("channel") != expected)
    return (
        m.groupBy("campaign_id")
        .agg(F.count_if(mismatch).alias("mismatched"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("mismatched") > 0)
    )


CHANNEL_EVENT_MISMATCH_SQL = """
SELECT campaign_id, count(*) FILTER (WHERE channel IS NOT NULL AND exp IS NOT NULL AND channel <> exp) AS mismatched,
       count(*) AS rows FROM (
  SELECT *, CASE WHEN starts_with(event_type, 'email_') THEN 'email'
                 WHEN starts_with(event_type, 'sms_') THEN 'sms' END AS exp FROM marketing_events)
GROUP BY campaign_id HAVING mismatched > 0
"""


def suppression_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who unsubscribed, when, and how many sends still reached them afterwards."""
    m = read_table(spark, data_dir, "marketing_events")
    unsub = m.where(F.col("event_type") == "unsubscribe").groupBy("user_id").agg(
        F.min("event_timestamp").alias("unsubscribed_at")
    )
    sends = m.where(F.col("event_type").isin(SEND_TYPES)).select("user_id", "event_id", "event_timestamp")
    after = (
        sends.join(unsub, "user_id")
        .where(F.col("event_timestamp") > F.col("unsubscribed_at"))
        .groupBy("user_id")
        .agg(F.count_distinct("event_id").alias("sends_after"))
    )
    return unsub.join(after, "user_id", "left").select(
        "user_id", "unsubscribed_at", F.coalesce("sends_after", F.lit(0)).alias("sends_after")
    )


SUPPRESSION_LIST_SQL = """
WITH u AS (SELECT user_id, min(event_timestamp) AS unsubscribed_at FROM marketing_events
           WHERE event_type = 'unsubscribe' GROUP BY user_id)
SELECT u.user_id, u.unsubscribed_at,
       count(DISTINCT s.event_id) AS sends_after
FROM u LEFT JOIN marketing_events s
  ON s.user_id = u.user_id AND s.event_type IN ('email_sent', 'sms_sent') AND s.event_timestamp > u.unsubscribed_at
GROUP BY 1, 2
"""


def contact_frequency(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Users who received more than three sends in one Monday-based UTC week."""
    m = read_table(spark, data_dir, "marketing_events").where(F.col("event_type").isin(SEND_TYPES))
    return (
        m.groupBy("user_id", F.to_date(F.date_trunc("week", "event_timestamp")).alias("week"))
        .agg(F.count_distinct("event_id").alias("sends"), F.count_distinct("campaign_id").alias("campaigns"))
        .where(F.col("sends") > limit)
    )


CONTACT_FREQUENCY_SQL = """
SELECT user_id, CAST(date_trunc('week', event_timestamp AT TIME ZONE 'UTC') AS DATE) AS week,
       count(DISTINCT event_id) AS sends, count(DISTINCT campaign_id) AS campaigns
FROM marketing_events WHERE event_type IN ('email_sent', 'sms_sent')
GROUP BY 1, 2 HAVING count(DISTINCT event_id) > 3
"""


def approx_campaign_reach(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users reached per campaign, with exact row counts."""
    return (
        read_table(spark, data_dir, "marketing_events")
        .groupBy("campaign_id")
        .agg(F.approx_count_distinct("user_id", rsd).alias("reach"), F.count(F.lit(1)).alias("rows"))
    )
