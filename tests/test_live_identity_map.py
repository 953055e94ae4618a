"""The live identity map equals one run over everything, however the input is cut and restarted."""

import random

from profilekit.streaming.identity import run_identity_map
from profilekit.streaming.runner import file_stream

CHANGES = "user_id string, seq long, op string, email string, source_schema string, source_table string"
# Customers, changes and source rows made up for the test.
START = [("u1", " A@x "), ("u2", "b@x"), ("u3", None), ("u4", "a@x")]
LOG = [("u1", 5, "U", "c@x"), ("u1", 3, "U", "b@x"), ("u2", 7, "D", None), ("u2", 6, "U", "c@x"), ("u5", 8, "I", "A@X"),
       ("u3", 9, "U", ""), ("u4", 10, "D", None), ("u4", 11, "I", "b@x")]
SHOWN = {"orders": ["a@x", "C@x ", None, ""], "marketing": ["b@x", "b@x"], "clickstream": ["c@x", "z@x"]}
WANT = {("u1", "c@x", "crm"), ("u1", "c@x", "orders"), ("u1", "c@x", "clickstream"), ("u5", "a@x", "crm"), ("u5", "a@x", "orders"),
        ("u3", "", "crm"), ("u4", "b@x", "crm"), ("u4", "b@x", "marketing")}


def test_any_order_and_restart_give_the_same_map(spark, scratch):
    customers = spark.createDataFrame(START, "user_id string, email string")
    for seed in (1, 2):
        rng, root = random.Random(seed), f"{scratch}/{seed}"
        log = [(*r, "crm", "customers") for r in [*LOG, LOG[0]]] + [("u1", 99, "D", None, "crm", "orders")]
        tables = {"changes": (log, CHANGES)} | {n: ([(e,) for e in rows], "email string") for n, rows in SHOWN.items()}
        schemas = {n: spark.createDataFrame([], s).schema for n, (_, s) in tables.items()}
        for half in (0, 1):  # each half lands, is processed, and the job stops
            for name, (rows, schema) in tables.items():
                rng.shuffle(rows) if half == 0 else None
                part = rows[: len(rows) // 2] if half == 0 else rows[len(rows) // 2 :]
                for few in (part[::2], part[1::2]):
                    spark.createDataFrame(few, schema).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
            streams = {n: file_stream(spark, f"{root}/{n}", s) for n, s in schemas.items()}
            got = run_identity_map(streams.pop("changes"), streams, customers, f"{root}/out", f"{root}/ckpt")
        rows = got.collect()
        assert {tuple(r)[:3] for r in rows} == WANT and len(rows) == len(WANT)
