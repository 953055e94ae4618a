"""Full copy plus later changes: nothing lost or applied twice, wherever the job stops."""

import pytest
from pyspark.sql import functions as F

from profilekit.operators.changes import CHANGE_VALUES, apply_changes
from profilekit.plans import changes as plans
from profilekit.streaming import jobs
from profilekit.streaming.runner import file_stream

TABLES = ["source_schema", "source_table"]


@pytest.fixture(scope="module")
def log(spark, sf001):
    return spark.read.parquet(f"{sf001}/crm_changes.parquet")


def test_feed_applied_to_the_copy_gives_the_current_tables(spark, sf001, log, scratch):
    customers = plans.full_load(spark.read.parquet(f"{sf001}/crm_profiles.parquet"))
    src, target, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    early, late = log.randomSplit([0.6, 0.4], seed=8)  # deliveries in any order, copies in both halves

    # The copy is broken off after it has written files but before its position is recorded.
    early.limit(5).select(*TABLES, "user_id").write.partitionBy(*TABLES).parquet(f"{target}/load")
    early.repartition(2).write.parquet(src)
    run = lambda table: jobs.run_replicate_tables(file_stream(spark, src, log.schema), table, customers, target, ckpt)
    run(log)
    late.unionByName(early.limit(50)).repartition(2).write.mode("append").parquet(src)
    # On restart the source holds other rows by now; the recorded copy stays.
    got = run(log.limit(10)).cache()

    assert got.where("op <> 'L'").count() == log.where("source_schema = 'crm'").join(
        got.where("op = 'L'").agg(F.max("seq").alias("_at")), F.col("seq") > F.col("_at")).select("seq").distinct().count()
    load, feed = got.where("op = 'L'"), got.where("op <> 'L'")
    values = [*CHANGE_VALUES]
    merged = apply_changes(load.select(*TABLES, "user_id", *values), feed, [*TABLES, "user_id"]).drop("last_seq")
    want = plans.snapshot_tables(log, customers).drop("last_seq")
    assert sorted(merged.collect(), key=repr) == sorted(want.select(*merged.columns).collect(), key=repr)


def test_without_earlier_changes_everything_is_in_the_feed(spark, sf001, log, scratch):
    customers = plans.full_load(spark.read.parquet(f"{sf001}/crm_profiles.parquet"))
    assert plans.write_load(log, customers, scratch, load_at="1999-01-01T00:00:00Z") == -1
    assert spark.read.parquet(f"{scratch}/load").count() == customers.count()
