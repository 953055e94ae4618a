"""The bucketed profile store: which files an upsert writes and a lookup reads."""

import datetime as dt

from profilekit.operators.bucketed_store import BucketedStore
from profilekit.operators.store import lookup, upsert

SCHEMA = ("profile_id_str string, profile_id long, user_id string, email_normalized string, "
          "first_name_std string, last_name_std string, ingest_date date")
DAY = dt.date(2025, 1, 1)


def people(spark, ids, email="a@x"):
    return spark.createDataFrame([(str(i), i, f"u{i}", email, None, "Lee", DAY) for i in ids], SCHEMA)


def test_upsert_writes_only_changed_buckets(spark, scratch):
    store, first = BucketedStore(spark, scratch, buckets=8), people(spark, range(60))
    store.commit(first, 1)
    items = people(spark, range(20)).unionByName(people(spark, [30, 99], "new@x"))  # 20 of 22 are stored already
    for _ in range(2):  # a repeated run writes the same version
        store.upsert(items, 2)
        before, after = store.folders(1), store.folders(2)
        assert 1 <= sum(after[b] != before.get(b) for b in after) <= 2
        assert sorted(store.read(2).collect()) == sorted(upsert(first, items).collect())
    assert sorted(store.read(1).collect()) == sorted(first.collect())
    again = BucketedStore(spark, scratch, buckets=3)
    again.upsert(items, 3)
    assert again.buckets == 8 and again.folders(3) == store.folders(2)


def test_lookup_reads_the_bucket_of_the_id(spark, scratch):
    store, rows = BucketedStore(spark, scratch, buckets=8), people(spark, range(60))
    store.commit(rows, 1)
    one = spark.createDataFrame([(1, "7")], "request_id long, customer_id string")
    found = store.lookup(one)
    assert len({f.rsplit("/", 2)[1] for f in found.inputFiles() if "bucket=" in f}) == 1
    odd = spark.createDataFrame([(1, "7"), (2, None), (3, ""), (4, " 7"), (5, "700")], one.schema)
    assert sorted(store.lookup(odd).collect()) == sorted(lookup(rows, odd).collect())


def test_an_empty_store_takes_items(spark, scratch):
    store = BucketedStore(spark, scratch, buckets=4)
    store.commit(people(spark, []), 1)
    assert store.read().count() == 0
    store.upsert(people(spark, [1, 2]), 2)
    assert store.read().count() == 2
