"""Feed jobs against strict Python parsing of the same tables."""

import json
import os
import re

import pytest
from pyspark.sql import functions as F
from profilekit.plans import feeds
from profilekit.sources.files import CorruptInputError

FOLDERS = ("sf0.01", "odd")


def _unique(pairs):
    out = dict(pairs)
    if len(out) != len(pairs):
        raise ValueError("repeated key")
    return out


def _no_constant(name):
    raise ValueError(name)


def strict(text):
    return json.loads(text, object_pairs_hook=_unique, parse_constant=_no_constant)


def text(obj, keys):
    return all(obj.get(k) is None or isinstance(obj[k], str) for k in keys)


def capitalized(name):
    return None if name is None else " ".join(w[:1].upper() + w[1:].lower() for w in name.strip(" ").split(" "))


@pytest.mark.parametrize("folder", FOLDERS)
def test_contact_feed(spark, data_root, scratch, folder):
    data_dir = os.path.join(data_root, folder)
    records = spark.read.parquet(f"{data_dir}/raw_records.parquet").where("feed = 'crm_profile'").collect()
    want, unreadable = {}, {}
    for r in records:
        try:
            doc = strict(r.body)
            assert isinstance(doc, dict) and text(doc, feeds.CRM_FEED_TEXTS)
            address = doc.get("address")
            assert address is None or (isinstance(address, dict) and text(address, feeds.ADDRESS_TEXTS))
        except (ValueError, AssertionError):
            unreadable[r.record_id] = r.body
            continue
        row = {k: doc[k].strip(" ") if doc.get(k) is not None else None for k in feeds.CRM_FEED_TEXTS}
        row["email"] = row["email"] and row["email"].lower()
        row["phone"] = row["phone"] and re.sub("[^0-9]", "", row["phone"])
        row["address"] = address if address is None else {
            k: address[k].strip(" ") if address.get(k) is not None else None for k in feeds.ADDRESS_TEXTS}
        want[r.record_id] = row
    got = {r.record_id: r.asDict(recursive=True) for r in feeds.clean_contact_feed(spark, data_dir, scratch).collect()}
    assert {i: {k: v for k, v in r.items() if k != "record_id"} for i, r in got.items()} == want
    rejected = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert {r.record_id: r.body for r in rejected} == unreadable


def test_contact_feed_without_readable_record_fails(spark, scratch):
    schema = "record_id long, feed string, body string"
    spark.createDataFrame([(1, "crm_profile", "{"), (2, "other", "{}")], schema).write.parquet(f"{scratch}/raw_records.parquet")
    with pytest.raises(CorruptInputError):
        feeds.clean_contact_feed(spark, scratch, f"{scratch}/out")


def test_date_time_texts(spark):
    cases = {
        "2025-01-02T03:04:05Z": "2025-01-02 03:04:05", "2025-01-02t03:04:05.5+02:00": "2025-01-02 01:04:05.5",
        "2025-01-02": None, "2025-01-02 03:04:05": None, "2025-13-02T03:04:05Z": None, "2025-01-02T03:04:05Z\n": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = df.select("t", feeds.rfc3339_instant(F.col("t")).cast("string").alias("i")).collect()
    assert {r.t: r.i for r in got} == cases


@pytest.mark.parametrize("folder", FOLDERS)
def test_crm_uploads(spark, data_root, scratch, folder):
    data_dir = os.path.join(data_root, folder)
    store = spark.read.parquet(f"{data_dir}/profile_store.parquet").select("user_id", "profile_id").collect()
    ids = {}
    for r in store:
        ids[r.user_id] = min(r.profile_id, ids.get(r.user_id, r.profile_id))
    winners, bad = {}, set()
    for f in spark.read.parquet(f"{data_dir}/upload_files.parquet").where("startswith(path, 'batch/crm/')").collect():
        try:
            doc = strict(f.body)
        except ValueError:
            continue
        for i, e in enumerate(doc if isinstance(doc, list) else []):
            if isinstance(e, dict) and e.get("user_id") and text(e, ["user_id", "email", "first_name", "last_name"]):
                rank = (f.uploaded_at, f.path, i)
                if e["user_id"] not in winners or winners[e["user_id"]][0] < rank:
                    winners[e["user_id"]] = (rank, e)
            else:
                bad.add((f.path, i))
    fresh = {u: n for n, u in enumerate(sorted(set(winners) - set(ids)), max(ids.values()) + 1 if ids else 1)}
    want = {
        u: (ids.get(u, fresh.get(u)), e["email"].strip(" ").lower() if e.get("email") is not None else None,
            capitalized(e.get("first_name")), capitalized(e.get("last_name")), rank[1], u in fresh)
        for u, (rank, e) in winners.items()
    }
    got = feeds.publish_crm_uploads(spark, data_dir, scratch).collect()
    assert len(got) == len(want) > 0
    assert {r.user_id: tuple(r)[1:] for r in got} == want
    assert {(r.path, r.position) for r in spark.read.parquet(f"{scratch}/quarantine").collect()} == bad
    again = feeds.publish_crm_uploads(spark, data_dir, scratch, version=2).collect()
    assert {r.user_id: r.profile_id for r in again} == {u: w[0] for u, w in want.items()}
    assert not any(r.is_new for r in again)
