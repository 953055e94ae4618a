"""Jobs across a customer's activity: outputs on disk and repeated runs."""

import os

from pyspark.sql import functions as F

from profilekit.operators.positions import number_in_time
from profilekit.operators.store import STORE_COLUMNS
from profilekit.plans import customers, store
from profilekit.streaming.jobs import run_publish_profiles
from profilekit.streaming.runner import file_stream
from tests.conftest import rows_of


def test_positions_continue_over_buckets(spark):
    # One key with all rows in few buckets, one with gaps of many buckets.
    rows = [("a", s) for s in (0, 1, 1, 9, 10, 11, 35)] + [("b", 100), ("b", 5)]
    df = spark.createDataFrame([(k, s, i) for i, (k, s) in enumerate(rows)], "k string, s long, i int").withColumn(
        "t", F.timestamp_seconds("s"))
    got = rows_of(number_in_time(df, "k", "t", ["i"], bucket_seconds=10).select("k", "position", "s", "seconds_since_previous"))
    assert got == sorted(
        [("a", 1, 0, None), ("a", 2, 1, 1), ("a", 3, 1, 0), ("a", 4, 9, 8), ("a", 5, 10, 1), ("a", 6, 11, 1), ("a", 7, 35, 24),
         ("b", 1, 5, None), ("b", 2, 100, 95)], key=repr)


def test_erasing_twice_changes_nothing(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    customers.erase_deleted_customers(spark, data_dir, f"{scratch}/once")
    spark.read.parquet(f"{data_dir}/crm_changes.parquet").write.parquet(f"{scratch}/once/crm_changes.parquet")
    customers.erase_deleted_customers(spark, f"{scratch}/once", f"{scratch}/twice")
    gone = {r.user_id for r in spark.read.parquet(f"{scratch}/once/deleted_users").collect()}
    assert gone
    for table in customers.ERASED_TABLES:
        before, after = (spark.read.parquet(f"{scratch}/{run}/{table}.parquet") for run in ("once", "twice"))
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
        assert before.columns == spark.read.parquet(f"{data_dir}/{table}.parquet").columns
        assert not gone & {r.user_id for r in before.select("user_id").distinct().collect()}


def test_next_master_keeps_every_id(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    first = {r.user_id: r.profile_id for r in store.publish_customer_master(spark, data_dir, scratch).collect()}
    crm = spark.read.parquet(f"{data_dir}/crm_profiles.parquet")
    leaver = min(first)
    # A made-up user that sorts before all others joins, and one leaves.
    joined = crm.where(F.col("user_id") != leaver).unionByName(crm.limit(1).withColumn("user_id", F.lit("a-new-user")))
    joined.write.parquet(f"{scratch}/next/crm_profiles.parquet")
    for table in ("order_records", "marketing_events", "web_events"):
        spark.read.parquet(f"{data_dir}/{table}.parquet").limit(100).write.parquet(f"{scratch}/next/{table}.parquet")
    second = {r.user_id: r.profile_id for r in
              store.publish_customer_master(spark, f"{scratch}/next", scratch, version=2).collect()}
    assert second.pop("a-new-user") > max(first.values())
    assert second == {u: i for u, i in first.items() if u != leaver}
    kept = spark.read.parquet(f"{scratch}/profile_store/v={2:012d}")
    assert kept.where(F.col("user_id") == leaver).count() >= 1
    links = spark.read.parquet(f"{scratch}/master/customer_ids")
    assert {r.profile_id for r in links.select("profile_id").distinct().collect()} == set(second.values()) | {max(first.values()) + 1}


def test_streamed_profiles_do_not_depend_on_batches(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    changes = spark.read.parquet(f"{data_dir}/crm_changes.parquet")
    stored = spark.read.parquet(f"{data_dir}/profile_store.parquet").select(*STORE_COLUMNS)
    cuts = [r[0] for r in changes.select(F.expr("percentile(unix_micros(arrived_at), array(0.3, 0.6))")).collect()][0]
    t = F.unix_micros("arrived_at")
    parts = [changes.where(t <= cuts[0]), changes.where((t > cuts[0]) & (t <= cuts[1])), changes.where(t > cuts[1])]
    changes.coalesce(1).write.parquet(f"{scratch}/whole")
    whole = run_publish_profiles(file_stream(spark, f"{scratch}/whole", changes.schema), stored, f"{scratch}/a", f"{scratch}/ca")
    # Each part arrives after the job has stopped, so every batch is also a restart.
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/parts")
        split = run_publish_profiles(file_stream(spark, f"{scratch}/parts", changes.schema), stored, f"{scratch}/b", f"{scratch}/cb")
    assert rows_of(whole) == rows_of(split)
