"""Approximate jobs stay within their stated error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from profilekit.operators.latest import currency_key
from profilekit.plans import marketing, orders, web


def _within(pairs, typical=0.05, worst=0.15, share=0.95):
    errors = [abs(est - exact) / exact for est, exact in pairs]
    assert max(errors) <= worst
    assert sum(e <= typical for e in errors) >= share * len(errors)


def test_daily_active_users_estimates(spark, sf001):
    est = {(r.day, r.source_system): r.users for r in web.approx_daily_active_users(spark, sf001).collect()}
    exact = {(r.day, r.source_system): r.users for r in web.daily_active_users(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    _within([(est[k], exact[k]) for k in exact])


def test_campaign_reach_estimates(spark, sf001):
    m = spark.read.parquet(f"{sf001}/marketing_events.parquet")
    exact = {r.campaign_id: (r.u, r.n) for r in m.groupBy("campaign_id").agg(
        F.count_distinct("user_id").alias("u"), F.count(F.lit(1)).alias("n")).collect()}
    est = {r.campaign_id: (r.reach, r.rows) for r in marketing.approx_campaign_reach(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(est[k][1] == exact[k][1] for k in exact)
    _within([(est[k][0], exact[k][0]) for k in exact if exact[k][0] > 0])


def test_order_amount_quantile_ranks(spark, sf001):
    cur = orders.current_order_rows(spark, sf001).withColumn("currency", currency_key("currency"))
    amounts = {}
    for r in cur.select("currency", "total_amount").collect():
        amounts.setdefault(r.currency, []).append(r.total_amount)
    for r in orders.approx_order_amount_quantiles(spark, sf001).collect():
        values = sorted(amounts[r.currency])
        n = len(values)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_bounds(spark, sf001):
    w = spark.read.parquet(f"{sf001}/web_events.parquet")
    n = w.count()
    exact = {r.user_id: r["count"] for r in w.where(F.col("user_id").isNotNull()).groupBy("user_id").count().collect()}
    got = {r.user_id: r.est_rows for r in web.heavy_hitter_users(spark, sf001).collect()}
    assert {u for u, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[u] >= 0.005 * n and abs(got[u] - exact[u]) <= 0.001 * n for u in got)
