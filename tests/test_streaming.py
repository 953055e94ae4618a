"""Streaming jobs: a stream equals the batch result, and restarts neither repeat nor lose rows."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from profilekit.plans.changes import apply_crm_changes, crm_snapshot
from profilekit.plans.marketing import campaign_performance
from profilekit.plans.orders import current_order_rows
from profilekit.streaming import jobs
from profilekit.streaming.runner import file_stream, run_keyed
from profilekit.streaming.versioned import VersionedTable


def land(df, folder, parts):
    """Append ``df`` to ``folder`` as ``parts`` files, one write after another."""
    with_key = df.withColumn("_k", F.abs(F.hash(*df.columns)) % parts)
    for p in range(parts):
        with_key.where(F.col("_k") == p).drop("_k").coalesce(1).write.mode("append").parquet(folder)


def test_order_status_stream_equals_batch_and_survives_restart(spark, sf001, scratch):
    orders = spark.read.parquet(f"{sf001}/order_records.parquet")
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    first, second = orders.randomSplit([0.5, 0.5], seed=3)
    land(first, src, 2)
    jobs.run_order_status(file_stream(spark, src, orders.schema), out, ckpt)
    land(second, src, 2)
    result = jobs.run_order_status(file_stream(spark, src, orders.schema), out, ckpt)
    want = current_order_rows(spark, sf001, count_as="deliveries").select(*result.columns)
    assert sorted(result.collect()) == sorted(want.collect())


def test_dedupe_restart_emits_each_event_once(spark, sf001, scratch):
    web = spark.read.parquet(f"{sf001}/web_events.parquet")
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    cut = web.select(F.percentile_approx("ingestion_timestamp", 0.5)).first()[0]
    land(web.where(F.col("ingestion_timestamp") <= cut), src, 2)
    jobs.run_dedupe_events(file_stream(spark, src, web.schema), out, ckpt)
    land(web.where(F.col("ingestion_timestamp") > cut), src, 2)
    result = jobs.run_dedupe_events(file_stream(spark, src, web.schema), out, ckpt)
    assert result.count() == result.select("event_id").distinct().count()
    want = web.groupBy("event_id").agg(F.min("ingestion_timestamp").alias("first_ingested"))
    assert sorted(result.collect()) == sorted(want.collect())


def test_replayed_batch_changes_nothing(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    table.commit(df, 0)
    before = table.read_before(1)
    table.commit(before.unionByName(spark.createDataFrame([(2, "b")], "k int, v string")), 1)
    table.commit(table.read_before(1).unionByName(spark.createDataFrame([(2, "b")], "k int, v string")), 1)
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]


def test_session_windows_merge_bridging_events(spark, scratch):
    base = dt.datetime(2025, 1, 1, 12)
    rows = [("u1", base, base), ("u1", base + dt.timedelta(minutes=60), base + dt.timedelta(minutes=60)),
            ("u1", base + dt.timedelta(minutes=30), base + dt.timedelta(minutes=61)),
            ("u1", base + dt.timedelta(hours=3), base + dt.timedelta(hours=10)),
            ("u2", base, base), (None, base, base)]
    schema = "user_id string, event_timestamp timestamp, ingestion_timestamp timestamp"
    src = f"{scratch}/src"
    for r in rows:
        spark.createDataFrame([r], schema).coalesce(1).write.mode("append").parquet(src)
    result = jobs.run_session_windows(file_stream(spark, src, spark.createDataFrame([], schema).schema), f"{scratch}/out",
                                      f"{scratch}/ckpt")
    got = sorted((r.user_id, r.window_start, r.window_end, r.events) for r in result.collect())
    assert got == [("u1", base, base + dt.timedelta(minutes=90), 3), ("u2", base, base + dt.timedelta(minutes=30), 1)]


def test_hourly_users_survive_restart_and_drop_late_rows(spark, sf001, scratch):
    web = spark.read.parquet(f"{sf001}/web_events.parquet")
    mobile = spark.read.parquet(f"{sf001}/mobile_events.parquet")
    cut = web.select(F.percentile_approx("ingestion_timestamp", 0.5)).first()[0]
    w_src, m_src, out, ckpt = f"{scratch}/w", f"{scratch}/m", f"{scratch}/out", f"{scratch}/ckpt"
    land(web.where(F.col("ingestion_timestamp") <= cut), w_src, 2)
    land(mobile.where(F.col("ingestion_timestamp") <= cut), m_src, 2)
    jobs.run_active_users_hourly(file_stream(spark, w_src, web.schema), file_stream(spark, m_src, mobile.schema), out, ckpt)
    land(web.where(F.col("ingestion_timestamp") > cut), w_src, 2)
    land(mobile.where(F.col("ingestion_timestamp") > cut), m_src, 2)
    got = jobs.run_active_users_hourly(file_stream(spark, w_src, web.schema), file_stream(spark, m_src, mobile.schema),
                                       out, ckpt)
    both = web.select(F.lit("web").alias("source_system"), "user_id", "event_timestamp", "ingestion_timestamp").unionByName(
        mobile.select(F.lit("mobile").alias("source_system"), "user_id", "event_timestamp", "ingestion_timestamp"))
    counted = both.where("ingestion_timestamp IS NULL OR ingestion_timestamp <= event_timestamp + INTERVAL 6 HOURS")
    want = counted.groupBy(F.date_trunc("hour", "event_timestamp").alias("window_start"), "source_system").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_session_windows_any_arrival_order(spark, sf001, scratch):
    web = spark.read.parquet(f"{sf001}/web_events.parquet")
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    first, second = web.randomSplit([0.5, 0.5], seed=4)
    land(first, src, 2)
    jobs.run_session_windows(file_stream(spark, src, web.schema), out, ckpt)
    land(second, src, 2)
    got = jobs.run_session_windows(file_stream(spark, src, web.schema), out, ckpt)
    counted = web.where(F.col("user_id").isNotNull() & (
        (F.unix_micros("ingestion_timestamp") - F.unix_micros("event_timestamp")) <= 6 * 3_600_000_000))
    intervals = counted.select("user_id", F.col("event_timestamp").alias("start"), F.col("event_timestamp").alias("last"),
                               F.lit(1).cast("bigint").alias("events"))
    want = jobs.merge_sessions(intervals).select(
        "user_id", F.col("start").alias("window_start"),
        (F.col("last") + F.expr("INTERVAL 30 MINUTES")).alias("window_end"), "events")
    assert sorted(got.collect()) == sorted(want.collect())


def test_rows_without_an_arrival_time_count(spark, scratch):
    schema = "user_id string, event_timestamp timestamp, ingestion_timestamp timestamp"
    rows = [("a", "10:00", "10:01"), ("a", "10:20", None), ("a", "10:30", "17:00"), ("b", None, "10:00")]
    at = lambda t: t and dt.datetime.fromisoformat(f"2025-03-01T{t}:00+00:00")
    events = spark.createDataFrame([(u, at(e), at(i)) for u, e, i in rows], schema)
    land(events, f"{scratch}/src", 1)
    stream = lambda: file_stream(spark, f"{scratch}/src", events.schema)
    hours = jobs.run_active_users_hourly(stream(), stream(), f"{scratch}/hours", f"{scratch}/c1").collect()
    assert sorted((r["source_system"], r["events"], r["users"]) for r in hours) == [("mobile", 2, 1), ("web", 2, 1)]
    sessions = jobs.run_session_windows(stream(), f"{scratch}/sessions", f"{scratch}/c2").collect()
    assert [(r["user_id"], r["events"]) for r in sessions] == [("a", 2)]


def test_replayed_file_routing_writes_each_body_once(spark, scratch):
    files = spark.createDataFrame([("batch/a.json", "[1]"), ("batch/b.json", "{")], "path string, body string")
    land(files, f"{scratch}/src", 1)
    for attempt in ("first", "again"):  # a new checkpoint repeats the batch, as after a crash before its commit
        jobs.run_route_files(file_stream(spark, f"{scratch}/src", files.schema), f"{scratch}/out", f"{scratch}/{attempt}")
    assert Path(f"{scratch}/out/files/raw/a.json").read_text() == "[1]"
    assert Path(f"{scratch}/out/files/error/b.json").read_text() == "{"


def restarted(run, df, folder, name):
    """The result of a job that stops after half of the files and starts again from its checkpoint."""
    src, out, ckpt = f"{folder}/{name}/src", f"{folder}/{name}/out", f"{folder}/{name}/ckpt"
    first, second = df.randomSplit([0.5, 0.5], seed=6)
    land(first, src, 2)
    run(file_stream(df.sparkSession, src, df.schema), out, ckpt)
    land(second, src, 2)
    return run(file_stream(df.sparkSession, src, df.schema), out, ckpt), out


def test_keyed_streams_survive_restart(spark, sf001, scratch):
    changes = spark.read.parquet(f"{sf001}/crm_changes.parquet")
    got, _ = restarted(lambda s, o, c: jobs.run_apply_changes(s, crm_snapshot(spark, sf001), o, c), changes, scratch, "changes")
    assert sorted(got.collect(), key=repr) == sorted(apply_crm_changes(spark, sf001).collect(), key=repr)

    marketing = spark.read.parquet(f"{sf001}/marketing_events.parquet")
    got, _ = restarted(jobs.run_campaign_counters, marketing, scratch, "campaigns")
    assert sorted(got.collect()) == sorted(campaign_performance(spark, sf001).select(*got.columns).collect())

    web, store = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("web_events", "profile_store"))
    got, _ = restarted(lambda s, o, c: jobs.run_profile_activity(s, store, o, c), web, scratch, "activity")
    owners = store.groupBy("user_id").agg(F.min("profile_id").alias("profile_id"))
    want = web.join(owners, "user_id").groupBy("profile_id").agg(F.count_distinct("event_id"), F.max("event_timestamp"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_a_batch_writes_only_the_keys_it_touches(spark, scratch):
    schema = "user_id string, seq long, n string"
    src = f"{scratch}/src"
    stream = lambda: file_stream(spark, src, spark.createDataFrame([], schema).schema)
    newest = lambda: stream().groupBy("user_id").agg(F.max("seq").alias("seq"))
    spark.createDataFrame([(f"u{i}", i, "") for i in range(50)], schema).coalesce(1).write.parquet(src)
    run_keyed(newest(), ["user_id"], f"{scratch}/ckpt", f"{scratch}/out")
    spark.createDataFrame([("u7", 100, ""), ("new", 1, "")], schema).coalesce(1).write.mode("append").parquet(src)
    got = run_keyed(newest(), ["user_id"], f"{scratch}/ckpt", f"{scratch}/out")
    assert got.count() == 51 and got.where("user_id = 'u7'").first()["seq"] == 100
    assert spark.read.parquet(f"{scratch}/out/batch=000000000001").count() == 2
