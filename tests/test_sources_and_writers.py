"""File scans, optional sources, and the jobs that write their outputs."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from profilekit.plans import changes, crm, golden, identity, landing
from profilekit.sources.files import (
    CorruptInputError,
    guard_corrupt_input,
    sample_corrupt_records,
    scan_json_documents,
    scan_json_lines,
    scan_optional_source,
)
from profilekit.streaming import jobs
from profilekit.streaming.runner import file_stream, run_to_files


def write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_json_framing(spark, scratch):
    lines, docs = os.path.join(scratch, "lines.json"), os.path.join(scratch, "docs.json")
    write(lines, '{"a": 1}\n{"a": 2}\n{"a": 3}\n')
    write(docs, '[\n  {"a": 1},\n  {"a": 2}\n]\n')
    assert scan_json_lines(spark, lines, "a long").count() == 3
    assert scan_json_documents(spark, docs, "a long").count() == 2


def test_corrupt_input_guard(spark, scratch):
    bad = os.path.join(scratch, "bad.json")
    write(bad, "not json\nstill not\n")
    with pytest.raises(CorruptInputError) as err:
        guard_corrupt_input(scan_json_lines(spark, bad))
    assert "not json" in str(err.value)
    mixed = os.path.join(scratch, "mixed.json")
    write(mixed, '{"a": 1}\noops\n')
    df = guard_corrupt_input(scan_json_lines(spark, mixed).cache())
    assert sample_corrupt_records(df) == ["oops"]


def test_crm_exports_standardize_and_reject_garbage(spark, scratch):
    export = os.path.join(scratch, "crm.json")
    # Made-up CRM export for the test, using the alias column names of older exports.
    write(export, json.dumps([{"user_id": "u1", "Email": " A@X.com ", "FirstName": "o'neil", "last_name": "mcDONALD"}]))
    row = crm.standardize_crm_exports(spark, export, ingest_date="2025-05-01").first()
    assert (row.email_normalized, row.first_name_std, row.last_name_std, row.source_system) == (
        "a@x.com", "O'neil", "Mcdonald", "crm")
    garbage = os.path.join(scratch, "garbage.json")
    write(garbage, "<html>\nnot an export\n")
    with pytest.raises(CorruptInputError):
        crm.standardize_crm_exports(spark, garbage)


def test_optional_source(spark, scratch):
    assert scan_optional_source(spark, os.path.join(scratch, "missing"), ["email"]).count() == 0
    os.makedirs(os.path.join(scratch, "empty"))
    assert scan_optional_source(spark, os.path.join(scratch, "empty"), ["email"]).columns == ["email"]
    damaged = os.path.join(scratch, "damaged")
    os.makedirs(damaged)
    write(os.path.join(damaged, "part-0.parquet"), "this is not parquet")
    with pytest.raises(Exception):
        scan_optional_source(spark, damaged, ["email"]).count()


def test_golden_pipeline_outputs(spark, sf001, scratch):
    enriched = golden.run_golden_pipeline(spark, sf001, scratch)
    assert enriched.count() == golden.match_profiles(spark, sf001).count()
    unresolved = spark.read.parquet(f"{scratch}/golden/unresolved")
    assert unresolved.where(F.col("email").isNotNull() | F.col("phone").isNotNull()).count() == 0


def test_identity_outputs_and_missing_sources(spark, sf001, scratch):
    imap = identity.run_identity_resolution(spark, sf001, scratch, ingest_date="2025-06-01")
    assert sorted(imap.collect()) == sorted(identity.resolve_identities(spark, sf001).collect())
    master = spark.read.parquet(f"{scratch}/master/customer")
    docs = spark.read.parquet(f"{scratch}/store/v=000000000001")
    assert master.select("profile_id_str").distinct().count() == master.count()
    # An id from the identity map leads to the document of that very person.
    served = {r.profile_id_str: json.loads(r.document) for r in docs.collect()}
    ids = imap.where("source_system = 'crm'").collect()
    assert len(served) == len(ids) == master.count()
    assert all(served[str(r.profile_id)].get("email_normalized") == r.email_normalized for r in ids)
    assert all("null" not in r.document for r in docs.limit(50).collect())
    lonely = os.path.join(scratch, "only-crm")
    os.makedirs(lonely)
    spark.read.parquet(f"{sf001}/crm_profiles.parquet").write.parquet(f"{lonely}/crm_profiles.parquet")
    only = identity.run_identity_resolution(spark, lonely, os.path.join(scratch, "out2"))
    assert {r.source_system for r in only.select("source_system").distinct().collect()} == {"crm"}
    with pytest.raises(Exception):
        identity.run_identity_resolution(spark, os.path.join(scratch, "nothing"), os.path.join(scratch, "out3"))


def test_snapshots_and_payloads(spark, sf001, scratch):
    copied = changes.snapshot_source_tables(spark, sf001, f"{scratch}/snap", rules=[("crm", "cust%")])
    assert {r.source_table for r in copied.select("source_table").distinct().collect()} == {"customers", "customer_notes"}
    assert os.path.isdir(f"{scratch}/snap/source_schema=crm/source_table=customers")
    landed = landing.write_landed_payloads(spark, sf001, f"{scratch}/payloads")
    keys = {r.object_key for r in landed.collect()}
    assert keys
    for key in keys:
        with open(f"{scratch}/payloads/{key}") as f:
            json.load(f)


def test_raw_landing_restart_keeps_every_message(spark, sf001, scratch):
    web = spark.read.parquet(f"{sf001}/web_events.parquet")
    mobile = spark.read.parquet(f"{sf001}/mobile_events.parquet")
    first, second = web.randomSplit([0.5, 0.5], seed=1)
    web_src, mob_src = f"{scratch}/web", f"{scratch}/mobile"
    first.write.parquet(web_src)
    mobile.write.parquet(mob_src)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    jobs.run_land_stream_raw(file_stream(spark, web_src, web.schema), file_stream(spark, mob_src, mobile.schema), out, ckpt)
    second.write.mode("append").parquet(web_src)
    result = jobs.run_land_stream_raw(file_stream(spark, web_src, web.schema), file_stream(spark, mob_src, mobile.schema), out, ckpt)
    assert result.count() == web.count() + mobile.count()
    sample = json.loads(result.where("source_system = 'web'").first().value)
    assert "event_id" in sample and all(v is not None for v in sample.values())


def test_stream_files_are_written_as_rows_come(spark, scratch):
    """A task opens its files at the first rows, so it never holds all of its rows to sort them by partition."""
    source, target = f"{scratch}/src", f"{scratch}/out"
    spark.range(50_000).selectExpr("id", "id % 2 AS side").coalesce(1).write.parquet(source)

    @F.udf("string")
    def files_so_far(i):
        # Long, different values, so that the rows cannot all wait between the function and the writer.
        return str(len(glob.glob(f"{target}/side=*/*.json")) if i in (0, 49_999) else i).ljust(400)

    rows = file_stream(spark, source, spark.read.parquet(source).schema).withColumn("seen", files_so_far("id"))
    run_to_files(rows, f"{scratch}/ckpt", target, fmt="json", partition_by=("side",))
    written = spark.read.json(target)
    assert written.count() == 50_000 and written.where("side = id % 2").count() == 50_000
    assert {r.id: int(r.seen) for r in written.where("id IN (0, 49999)").collect()} == {0: 0, 49_999: 2}


def test_catalog_snapshot(spark, scratch):
    from profilekit.sources.catalog import snapshot_catalog_tables

    spark.sql(f"CREATE DATABASE IF NOT EXISTS crm_snapshot_test LOCATION '{scratch}/warehouse'")
    spark.range(5).write.saveAsTable("crm_snapshot_test.customers")
    spark.range(3).write.saveAsTable("crm_snapshot_test.customer_notes")
    spark.range(2).write.saveAsTable("crm_snapshot_test.orders")
    manifest = snapshot_catalog_tables(spark, [("crm_snapshot_test", "customer%")], f"{scratch}/copies")
    assert {(r.source_table, r.rows) for r in manifest.collect()} == {("customers", 5), ("customer_notes", 3)}
    assert spark.read.parquet(f"{scratch}/copies/crm_snapshot_test/customers").count() == 5
    spark.sql("DROP DATABASE crm_snapshot_test CASCADE")


def test_refresh_writes_every_output(spark, sf001, scratch):
    from profilekit.plans import store

    report = store.run_refresh(spark, sf001, scratch, 1, ingest_date="2025-07-01")
    assert sorted(report.collect()) == sorted(store.refresh_profile_store(spark, sf001, "2025-07-01").collect())
    for part in ("standardized/crm", "master/customer", "master/customer_ids", "store/v=000000000001",
                 "profile_store/v=000000000001"):
        assert spark.read.parquet(f"{scratch}/{part}").count() > 0


def test_refresh_keeps_one_id_per_person(spark, sf001, scratch):
    from profilekit.plans import store

    tables = f"{scratch}/tables"
    crm = spark.read.parquet(f"{sf001}/crm_profiles.parquet").where("user_id < 'user-2'")
    newcomer = crm.limit(1).withColumn("user_id", F.lit("user-0"))
    for name in ("profile_store", "order_records", "marketing_events", "web_events"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    crm.write.parquet(f"{tables}/crm_profiles.parquet")
    store.run_refresh(spark, tables, f"{scratch}/out", 1)
    ids = {r["user_id"]: r["profile_id"] for r in spark.read.parquet(f"{scratch}/out/profile_store/v=000000000001").collect()}
    newcomer.write.mode("append").parquet(f"{tables}/crm_profiles.parquet")
    store.run_refresh(spark, tables, f"{scratch}/out", 2)
    later = spark.read.parquet(f"{scratch}/out/profile_store/v=000000000002").collect()
    assert {r["user_id"]: r["profile_id"] for r in later if r["user_id"] != "user-0"} == ids
    emails = {r["profile_id"]: r["email_normalized"] for r in later}
    for part in ("master/customer", "master/customer_ids"):
        assert all(emails[r["profile_id"]] == r["email_normalized"] for r in spark.read.parquet(f"{scratch}/out/{part}").collect())


def test_first_copies_without_arrival_times_keep_their_columns(spark):
    from profilekit.plans.web import first_arrivals

    rows = [("a", None, "x"), ("a", None, "x"), ("b", None, "late"), ("b", 5, "first"), ("b", 7, "second")]
    events = spark.createDataFrame(rows, "event_id string, ingestion_timestamp long, page string")
    assert sorted(r["page"] for r in first_arrivals(events).collect()) == ["first", "x"]


def test_small_operators(spark, sf001, scratch):
    from profilekit.functions.contact import name_block_key
    from profilekit.operators.golden import fill_missing
    from profilekit.plans import store, web
    from profilekit.sources.files import scan_parquet

    df = spark.createDataFrame([("Ölund", None), (None, "555")], "last_name string, phone string")
    assert [r.k for r in df.select(name_block_key("last_name").alias("k")).collect()] == ["ö", None]
    assert [r.phone for r in fill_missing(df, {"phone": ""}).collect()] == ["", "555"]
    assert scan_parquet(spark, f"{sf001}/profile_store.parquet").count() > 0
    web.write_deduplicated_events(spark, sf001, f"{scratch}/dedup")
    deduped = spark.read.parquet(f"{scratch}/dedup/web")
    assert deduped.count() == deduped.select("event_id").distinct().count()
    store.write_documents(spark, sf001, f"{scratch}/docs")
    assert spark.read.parquet(f"{scratch}/docs").count() == store.profile_documents_job(spark, sf001).count()
