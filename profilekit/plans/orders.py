"""Order reporting over current order states.

Orders are delivered repeatedly as their status changes; the current state of an order
is its row with the greatest ingestion time. Currency groups are upper-cased after
trimming spaces, NULL forming its own group, and amounts are never converted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilekit.operators.latest import currency_key, current_orders
from profilekit.operators.ranking import count_smaller
from profilekit.session import materialize
from profilekit.sources.tables import read_table

ORDER_COLUMNS = ["user_id", "status", "order_date", "total_amount", "currency"]

CURRENT_ORDERS_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT order_id, user_id, status, order_date, total_amount, currency, items,
           count(*) OVER (PARTITION BY order_id) AS deliveries,
           row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC NULLS LAST,
             user_id DESC NULLS LAST, status DESC NULLS LAST, order_date DESC NULLS LAST,
             total_amount DESC NULLS LAST, currency DESC NULLS LAST, items DESC NULLS LAST) AS rn
    FROM order_records) WHERE rn = 1),
live AS (SELECT *, upper(trim(currency, ' ')) AS cur_key FROM cur WHERE status IS DISTINCT FROM 'cancelled')
"""


def current_order_rows(spark: SparkSession, data_dir: str, count_as: str | None = None, items: bool = False) -> DataFrame:
    """Current state of each order; the wide item lists only when asked for."""
    columns = ORDER_COLUMNS + ["items"] * items
    return current_orders(read_table(spark, data_dir, "order_records"), columns, count_as=count_as)


def live_orders(spark: SparkSession, data_dir: str, items: bool = False) -> DataFrame:
    """Current orders that are not cancelled, with the currency group key."""
    return (
        current_order_rows(spark, data_dir, items=items)
        .where(~F.col("status").eqNullSafe("cancelled"))
        .withColumn("currency", currency_key("currency"))
    )


def current_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known state of each order and how many times it was delivered."""
    return current_order_rows(spark, data_dir, count_as="deliveries").select(
        "order_id", "user_id", "status", "order_date", "total_amount", "currency", "deliveries"
    )


CURRENT_ORDER_STATUS_SQL = CURRENT_ORDERS_SQL + """
SELECT order_id, user_id, status, order_date, total_amount, currency, deliveries FROM cur
"""


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and currency: order count, spend, first and last order."""
    return live_orders(spark, data_dir).groupBy("user_id", "currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("spend"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


CUSTOMER_ORDER_SUMMARY_SQL = CURRENT_ORDERS_SQL + """
SELECT user_id, cur_key AS currency, count(*) AS orders, sum(total_amount) AS spend,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM live GROUP BY 1, 2
"""


def _items_total() -> Column:
    return F.aggregate("items", F.lit(0.0), lambda acc, x: acc + x["quantity"] * x["price"])


def order_item_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders whose stated total differs from the sum of their items by over a cent."""
    cur = current_order_rows(spark, data_dir, items=True).where(F.size("items") > 0)
    return (
        cur.select("order_id", "total_amount", _items_total().alias("items_total"))
        .withColumn("difference", F.col("total_amount") - F.col("items_total"))
        .where(F.abs("difference") > 0.01)
    )


ORDER_ITEM_MISMATCH_SQL = CURRENT_ORDERS_SQL + """
SELECT order_id, total_amount, items_total, total_amount - items_total AS difference FROM (
  SELECT order_id, total_amount,
         list_sum(list_transform(items, lambda x: x.quantity * x.price)) AS items_total
  FROM cur WHERE len(items) > 0)
WHERE abs(total_amount - items_total) > 0.01
"""


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and orders per product and currency over paid, shipped or completed orders."""
    cur = current_order_rows(spark, data_dir, items=True).where(F.col("status").isin("paid", "shipped", "completed"))
    items = cur.select("order_id", currency_key("currency").alias("currency"), F.explode("items").alias("item"))
    return items.groupBy(F.col("item.product_id").alias("product_id"), "currency").agg(
        F.sum("item.quantity").alias("units"),
        F.sum(F.col("item.quantity") * F.col("item.price")).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


PRODUCT_SALES_SQL = CURRENT_ORDERS_SQL + """
SELECT it.product_id, currency, CAST(sum(it.quantity) AS BIGINT) AS units, sum(it.quantity * it.price) AS revenue,
       count(DISTINCT order_id) AS orders FROM (
  SELECT order_id, upper(trim(currency, ' ')) AS currency, unnest(items) AS it
  FROM cur WHERE status IN ('paid', 'shipped', 'completed'))
GROUP BY 1, 2
"""


def monthly_revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders, revenue and distinct customers per currency."""
    return (
        live_orders(spark, data_dir)
        .groupBy(F.trunc("order_date", "month").alias("month"), "currency")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").alias("revenue"),
            F.count_distinct("user_id").alias("customers"),
        )
    )


MONTHLY_REVENUE_BY_CURRENCY_SQL = CURRENT_ORDERS_SQL + """
SELECT CAST(date_trunc('month', order_date AT TIME ZONE 'UTC') AS DATE) AS month, cur_key AS currency,
       count(*) AS orders, sum(total_amount) AS revenue, count(DISTINCT user_id) AS customers
FROM live GROUP BY 1, 2
"""


def customer_rfm_scores(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per ordering customer.

    A score depends on how many customers have a strictly smaller value; those counts
    come from a parallel global numbering, not a single-partition window.
    """
    if as_of is None:
        cutoff = read_table(spark, data_dir, "order_records").select(F.max("order_date")).scalar()
    else:
        cutoff = F.lit(as_of).cast("timestamp")
    per_user = live_orders(spark, data_dir).groupBy("user_id").agg(
        F.max("order_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").alias("monetary"),
    )
    per_user = per_user.withColumn(
        "recency_days",
        F.floor((F.unix_micros(cutoff) - F.unix_micros("_last")) / F.lit(86_400_000_000)).cast("int"),
    ).drop("_last")
    per_user = count_smaller(per_user, "recency_days", "_r")
    per_user = count_smaller(per_user, "frequency", "_f")
    per_user = count_smaller(per_user, "monetary", "_m")
    n = per_user.select(F.count(F.lit(1))).scalar()
    return per_user.select(
        "user_id",
        "recency_days",
        "frequency",
        "monetary",
        (5 - F.floor(5 * F.col("_r") / n)).cast("int").alias("r_score"),
        (1 + F.floor(5 * F.col("_f") / n)).cast("int").alias("f_score"),
        (1 + F.floor(5 * F.col("_m") / n)).cast("int").alias("m_score"),
    )


CUSTOMER_RFM_SCORES_SQL = CURRENT_ORDERS_SQL + """,
u AS (SELECT user_id, CAST(floor((epoch_us((SELECT max(order_date) FROM order_records)) - epoch_us(max(order_date)))
                              / 86400000000.0) AS INTEGER) AS recency_days,
             count(*) AS frequency, sum(total_amount) AS monetary FROM live GROUP BY user_id),
n AS (SELECT count(*) AS n FROM u)
SELECT user_id, recency_days, frequency, monetary,
       CAST(5 - floor(5 * (rank() OVER (ORDER BY recency_days) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM u, n
"""


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of each first-order month who order again in each later month."""
    orders = live_orders(spark, data_dir).select("user_id", F.trunc("order_date", "month").alias("month"))
    cohorts = orders.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = orders.distinct().join(cohorts, "user_id").withColumn(
        "month_offset", F.months_between("month", "cohort_month").cast("int")
    )
    return (
        active.groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("customers"))
        .join(sizes, "cohort_month")
    )


MONTHLY_COHORT_RETENTION_SQL = CURRENT_ORDERS_SQL + """,
o AS (SELECT DISTINCT user_id, CAST(date_trunc('month', order_date AT TIME ZONE 'UTC') AS DATE) AS month FROM live),
c AS (SELECT user_id, min(month) AS cohort_month FROM o GROUP BY user_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, o.month) AS INTEGER) AS month_offset,
       count(*) AS customers, s.cohort_size
FROM o JOIN c USING (user_id) JOIN s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, 4
"""


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from CRM profile creation to the first order, per CRM customer who ordered."""
    crm = read_table(spark, data_dir, "crm_profiles").groupBy("user_id").agg(F.min("created_at").alias("created_at"))
    first = (
        read_table(spark, data_dir, "order_records").groupBy("user_id").agg(F.min("order_date").alias("first_order"))
    )
    return crm.join(first, "user_id").withColumn(
        "days_to_first_order",
        (F.unix_micros("first_order") - F.unix_micros("created_at")) / F.lit(86_400_000_000.0),
    )


TIME_TO_FIRST_PURCHASE_SQL = """
SELECT c.user_id, c.created_at, o.first_order,
       (epoch_us(o.first_order) - epoch_us(c.created_at)) / 86400000000.0 AS days_to_first_order
FROM (SELECT user_id, min(created_at) AS created_at FROM crm_profiles GROUP BY 1) c
JOIN (SELECT user_id, min(order_date) AS first_order FROM order_records GROUP BY 1) o USING (user_id)
"""


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of current order totals per currency.

    ``percentile_approx`` keeps a mergeable quantile sketch per currency, so the shuffle
    is a few sketches rather than every amount; rank error is at most n / accuracy.
    """
    cur = current_order_rows(spark, data_dir).withColumn("currency", currency_key("currency"))
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        cur.groupBy("currency")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select("currency", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def orders_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders whose user id matches no CRM profile."""
    crm_users = read_table(spark, data_dir, "crm_profiles").select("user_id")
    return current_order_rows(spark, data_dir).join(crm_users, "user_id", "left_anti").select(
        "order_id", "user_id", "status", "order_date"
    )


ORDERS_WITHOUT_CUSTOMER_SQL = CURRENT_ORDERS_SQL + """
SELECT order_id, user_id, status, order_date FROM cur
WHERE user_id NOT IN (SELECT user_id FROM crm_profiles WHERE user_id IS NOT NULL)
"""


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How orders move between statuses: per (from, to) status change seen in successive
    deliveries of an order, the number of changes, of orders, and the mean hours between
    the two deliveries. Repeated deliveries with an unchanged status are not changes.

    Deliveries are ordered per order id; an order has few deliveries, so the window
    groups stay small however many orders a customer places.
    """
    o = read_table(spark, data_dir, "order_records").where(F.col("ingestion_timestamp").isNotNull())
    w = Window.partitionBy("order_id").orderBy("ingestion_timestamp", "status")
    steps = o.select(
        "order_id",
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        ((F.unix_micros("ingestion_timestamp") - F.lag(F.unix_micros("ingestion_timestamp")).over(w))
         / F.lit(3_600_000_000.0)).alias("hours"),
    )
    changes = steps.where(F.col("from_status").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changes.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("order_id").alias("orders"),
        F.avg("hours").alias("avg_hours"),
    )


ORDER_STATUS_TRANSITIONS_SQL = """
WITH s AS (
  SELECT order_id, lag(status) OVER w AS from_status, status AS to_status,
         (epoch_us(ingestion_timestamp) - lag(epoch_us(ingestion_timestamp)) OVER w) / 3600000000.0 AS hours
  FROM order_records WHERE ingestion_timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY order_id ORDER BY ingestion_timestamp, status NULLS FIRST))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders, avg(hours) AS avg_hours
FROM s WHERE from_status IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY 1, 2
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products found in the same order, and how much more often than by chance.

    An order counts once with the products of all its deliveries; cancelled ones are left
    out. Each product is paired with the rest of its basket row by row, so a very large
    basket never becomes one large value.
    """
    deliveries = read_table(spark, data_dir, "order_records").select(
        "order_id", F.col("items.product_id").alias("_products"), F.col("status").eqNullSafe("cancelled").alias("_cancelled"))
    baskets = materialize(
        deliveries.groupBy("order_id")
        .agg(F.flatten(F.collect_set("_products")).alias("_products"), F.bool_or("_cancelled").alias("_cancelled"))
        .where(~F.col("_cancelled"))
        .select(F.array_sort(F.array_distinct(F.array_compact("_products"))).alias("products"))
        .where(F.size("products") > 0)
    )
    n = baskets.select(F.count(F.lit(1))).scalar()
    singles = baskets.select(F.explode("products").alias("_p")).groupBy("_p").agg(F.count(F.lit(1)).alias("_orders"))
    pairs = (
        baskets.select("products", F.posexplode("products").alias("_i", "product_a"))
        .select("product_a", F.explode(F.slice("products", F.col("_i") + 2, F.size("products"))).alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both"))
    )
    counted = pairs
    for side in ("a", "b"):
        counted = counted.join(singles.select(F.col("_p").alias(f"product_{side}"), F.col("_orders").alias(f"orders_{side}")),
                               f"product_{side}")
    both = F.col("orders_both")
    return counted.select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b",
        (both / F.col("orders_a")).alias("confidence_ab"),
        (both / F.col("orders_b")).alias("confidence_ba"),
        (both * n / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH ok AS (SELECT order_id FROM order_records GROUP BY 1 HAVING count(*) FILTER (WHERE status = 'cancelled') = 0),
i AS (SELECT DISTINCT order_id, it.product_id AS p FROM (SELECT order_id, unnest(items) AS it FROM order_records)
      WHERE it.product_id IS NOT NULL AND order_id IN (SELECT order_id FROM ok)),
n AS (SELECT count(DISTINCT order_id) AS n FROM i),
s AS (SELECT p, count(*) AS c FROM i GROUP BY p),
b AS (SELECT x.p AS a, y.p AS b, count(*) AS c FROM i x JOIN i y ON x.order_id = y.order_id AND x.p < y.p GROUP BY 1, 2)
SELECT b.a AS product_a, b.b AS product_b, b.c AS orders_both, sa.c AS orders_a, sb.c AS orders_b,
       b.c / sa.c AS confidence_ab, b.c / sb.c AS confidence_ba, b.c * n / (sa.c * sb.c) AS lift
FROM b JOIN s sa ON sa.p = b.a JOIN s sb ON sb.p = b.b, n
"""
