"""Routing uploaded files and landing API payloads."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from profilekit.plans.landing import land_payloads, route_files, write_routed_files


def test_route_cases(spark, scratch):
    bodies = {
        "batch/a.json": "[]", "batch/b.json": "[1]", "batch/c.json": "{}", "batch/d.json": "[1,",
        "batch/e.json": "[1] junk", "batch/f.json": "", "batch/g.json": "﻿[]", "batch/h.json": '[{"a":1,"a":2}]',
        "batch/i.json": "[NaN]", "batch/j.json": "['a']", "batch/k.json": "[{'a': 1}]", "batch/a/batch/b.json": ' [\n {"x": 1}\n] ', "other/b.json": "[]", "Batch/c.json": "[]",
    }
    df = spark.createDataFrame(list(bodies.items()), "path string, body string")
    routed = route_files(df).cache()
    got = {r.path: (r.dest, r.accepted, r.reason) for r in routed.collect()}
    assert got == {
        "batch/a.json": ("raw/a.json", True, None),
        "batch/b.json": ("raw/b.json", True, None),
        "batch/c.json": ("error/c.json", False, "not_array"),
        "batch/d.json": ("error/d.json", False, "malformed"),
        "batch/e.json": ("error/e.json", False, "malformed"),
        "batch/f.json": ("error/f.json", False, "malformed"),
        "batch/g.json": ("error/g.json", False, "malformed"),
        "batch/h.json": ("error/h.json", False, "malformed"),
        "batch/i.json": ("error/i.json", False, "malformed"),
        "batch/j.json": ("error/j.json", False, "malformed"),
        "batch/k.json": ("error/k.json", False, "malformed"),
        "batch/a/batch/b.json": ("raw/a/batch/b.json", True, None),
    }
    write_routed_files(routed, scratch)
    for path, (dest, _, _) in got.items():
        assert (Path(scratch) / dest).read_bytes() == bodies[path].encode()
    assert sum(f.is_file() and f.suffix != ".crc" for f in Path(scratch).rglob("*")) == len(got)


def test_bodies_never_leave_the_target_folder(spark, scratch):
    rows = [("raw/../../out.json", "1"), ("/raw/a", "2"), ("raw/", "3"), ("raw/..a.json", "4\r\né")]
    write_routed_files(spark.createDataFrame(rows, "dest string, body string"), f"{scratch}/target")
    files = {f.relative_to(scratch).parts[1]: f.read_bytes() for f in Path(scratch).rglob("*") if f.is_file()}
    assert set(files) == {"unplaced", "raw"} and files["raw"] == "4\r\né".encode()


def test_api_payloads(spark):
    t = dt.datetime(2025, 6, 17, 7, 31, 6, 100000)
    rows = [(0, t, ""), (1, t, '[{"a": 1}, {"b": 2}]'), (2, t.replace(microsecond=900000), '{"x": 1, "y": 2, "z": 3}'),
            (3, t, "<html></html>"), (4, t, '{"a": 1, "a": 2}'), (5, t, "7"),
            (6, t, "['a']")]
    df = spark.createDataFrame(rows, "fetch_id long, fetched_at timestamp, body string")
    got = {r.fetch_id: (r.object_key, r.records) for r in land_payloads(df).collect()}
    key = "marketing/raw/events_20250617T073106.json"
    assert got == {1: (key, 2), 2: (key, 3), 5: (key, None)}


def _strict(text):
    import json

    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(items)

    def no_constants(name):
        raise ValueError(name)

    return json.loads(text, object_pairs_hook=pairs, parse_constant=no_constants)


def test_tables_match_python_parsing(spark, data_root):
    import os

    from profilekit.plans import landing

    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        uploads = spark.read.parquet(f"{data_dir}/upload_files.parquet").collect()
        want = {}
        for r in uploads:
            if not r.path.startswith("batch/"):
                continue
            try:
                doc = _strict(r.body)
                reason = None if isinstance(doc, list) else "not_array"
            except ValueError:
                reason = "malformed"
            accepted = reason is None
            want[r.path] = (("raw/" if accepted else "error/") + r.path[len("batch/"):], accepted, reason)
        got = {r.path: (r.dest, r.accepted, r.reason) for r in landing.route_upload_files(spark, data_dir).collect()}
        assert got == want
        responses = spark.read.parquet(f"{data_dir}/api_responses.parquet").collect()
        expected = {}
        for r in responses:
            try:
                doc = _strict(r.body)
            except ValueError:
                continue
            count = len(doc) if isinstance(doc, (list, dict)) else None
            expected[r.fetch_id] = (f"marketing/raw/events_{r.fetched_at:%Y%m%dT%H%M%S}.json", count)
        got = {r.fetch_id: (r.object_key, r.records) for r in landing.land_api_payloads(spark, data_dir).collect()}
        assert got == expected


def test_arrays_of_any_size_are_accepted(spark):
    record = '{"a": "' + "x" * 1000 + '"}'
    files = spark.range(4).selectExpr("concat('batch/', id) AS path", "id").repartition(4)
    many = F.concat(F.lit("["), F.repeat(F.lit(record + ","), 139_999), F.lit(record))
    ends = {0: "]", 1: "] junk", 2: ", NaN]", 3: ""}
    tail = F.create_map(*[F.lit(x) for kv in ends.items() for x in kv])[F.col("id").cast("int")]
    routed = route_files(files.withColumn("body", F.concat(many, tail))).drop("body").collect()
    assert {r["path"][-1]: r["accepted"] for r in routed} == {"0": True, "1": False, "2": False, "3": False}
