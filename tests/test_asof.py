"""Bucketed point-in-time operators against brute force on small made-up data."""

import datetime as dt
import random

from pyspark.sql import functions as F

from profilekit.operators.asof import counts_before, next_value
from profilekit.plans.marketing import attribute_orders


def test_counts_before_matches_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2025, 1, 1)
    events = [(rng.choice("abc"), base + dt.timedelta(hours=rng.randrange(0, 24 * 9)), rng.choice(["x", "y"]))
              for _ in range(300)]
    points = [(u, f"p{i}", base + dt.timedelta(hours=rng.randrange(0, 24 * 9))) for i, u in enumerate("abcabcabcd")]
    points.append(("a", "same-time", events[0][1]))
    ev = spark.createDataFrame(events, "user_id string, t timestamp, kind string")
    pt = spark.createDataFrame(points, "user_id string, pid string, at timestamp")
    got = counts_before(pt, ev, "user_id", ["user_id", "pid"], "at", "t",
                        {"xs": (F.col("kind") == "x").cast("int"), "all": F.lit(1)}, bucket_micros=6 * 3_600_000_000)
    result = {(r.user_id, r.pid): (r.xs, r.all) for r in got.collect()}
    want = {}
    for u, pid, at in points:
        earlier = [k for (eu, t, k) in events if eu == u and t < at]
        want[(u, pid)] = (sum(k == "x" for k in earlier), len(earlier))
    assert result == want


def test_next_value_matches_lead(spark):
    rng = random.Random(9)
    rows = [(rng.choice("ab"), seq, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=seq)) for seq in rng.sample(range(1000), 120)]
    df = spark.createDataFrame(rows, "k string, seq long, at timestamp")
    got = {r.seq: r.nxt for r in next_value(df, ["k"], "seq", "at", "nxt", bucket_size=37).collect()}
    want = {}
    for k in "ab":
        mine = sorted((s, a) for kk, s, a in rows if kk == k)
        for (s, _), nxt in zip(mine, mine[1:] + [(None, None)]):
            want[s] = nxt[1]
    assert got == want


def test_attribution_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2025, 3, 1)
    touches = [(rng.choice("uv"), base + dt.timedelta(hours=rng.randrange(0, 24 * 20)), f"e{i:03d}", f"c{i % 4}")
               for i in range(120)]
    touches.append(("u", touches[0][1], "e999", "c9"))
    orders = [(f"o{i}", rng.choice("uvw"), base + dt.timedelta(hours=rng.randrange(0, 24 * 22))) for i in range(40)]
    orders.append(("o-same", "u", touches[0][1]))
    t_df = spark.createDataFrame(touches, "user_id string, event_timestamp timestamp, event_id string, campaign_id string")
    o_df = spark.createDataFrame(orders, "order_id string, user_id string, order_date timestamp")
    got = {r.order_id: (r.event_id, round(r.hours_before, 6)) for r in attribute_orders(o_df, t_df).collect()}
    want = {}
    for oid, u, at in orders:
        cands = [(t, e) for (tu, t, e, c) in touches if tu == u and at - dt.timedelta(days=7) <= t <= at]
        if cands:
            t, e = max(cands)
            want[oid] = (e, round((at - t).total_seconds() / 3600, 6))
    assert got == want


def test_visits_across_bucket_boundaries(spark):
    from profilekit.operators.sessions import number_visits

    base = dt.datetime(2025, 1, 1, 23, 50)
    offsets = [0, 25, 55, 86, 86, 200, 230, 231, 2000, 2029, 2060, 2061]  # minutes
    rows = [("s1", f"e{i:02d}", base + dt.timedelta(minutes=m)) for i, m in enumerate(offsets)]
    rng = random.Random(11)
    rows += [("s2", f"r{i:03d}", base + dt.timedelta(minutes=rng.randrange(0, 5000))) for i in range(150)]
    df = spark.createDataFrame(rows, "session_id string, event_id string, event_timestamp timestamp")
    for bucket in (3600, 86400, 7 * 86400):
        got = {r.event_id: r.visit_no for r in number_visits(df, bucket_seconds=bucket).collect()}
        want = {}
        for s in ("s1", "s2"):
            mine = sorted((t, e) for ss, e, t in rows if ss == s)
            visit, prev = 0, None
            for t, e in mine:
                if prev is None or (t - prev).total_seconds() > 1800:
                    visit += 1
                want[e] = visit
                prev = t
        assert got == want, bucket
