"""Profile store upserts and lookups; change-feed application and history."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from profilekit.operators.changes import apply_changes, history, merge_change_state, select_changes, wildcard_regex
from profilekit.operators.store import STORE_COLUMNS, change_report, lookup, upsert
from profilekit.plans import store

STORE_SCHEMA = ("profile_id_str string, profile_id long, user_id string, email_normalized string, "
                "first_name_std string, last_name_std string, ingest_date date")


def test_upsert_replaces_whole_items_and_keeps_others(spark):
    day = dt.date(2025, 1, 1)
    old = spark.createDataFrame([("1", 1, "u1", "a@x", "Ann", "Lee", day), ("2", 2, "u2", "b@x", "Bo", None, day)], STORE_SCHEMA)
    items = spark.createDataFrame([("1", 1, "u1", None, "Ann", "Lee", dt.date(2025, 2, 1))], STORE_SCHEMA)
    new = upsert(old, items)
    rows = {r.profile_id_str: r for r in new.collect()}
    assert rows["1"].email_normalized is None and rows["2"].first_name_std == "Bo"
    assert sorted(upsert(new, items).collect()) == sorted(new.collect())
    changes = {r.profile_id_str: r.change for r in change_report(old, new).collect()}
    assert changes == {"1": "changed", "2": "unchanged"}
    twice = items.unionByName(spark.createDataFrame([("1", 1, "u1", "z@x", "Ann", "Lee", dt.date(2025, 3, 1))], STORE_SCHEMA))
    assert {r.profile_id_str: r.email_normalized for r in upsert(old, twice).collect()} == {"1": "z@x", "2": "b@x"}


def test_lookup_statuses(spark):
    day = dt.date(2025, 1, 1)
    st = spark.createDataFrame([("1", 1, "u1", "a@x", None, "Lee", day)], STORE_SCHEMA)
    req = spark.createDataFrame([(1, "1"), (2, " 1"), (3, None), (4, ""), (5, "9")], "request_id long, customer_id string")
    got = {r.request_id: (r.status, json.loads(r.body)) for r in lookup(st, req).collect()}
    assert got[1] == (200, {"profile_id": "1", "email_normalized": "a@x", "last_name_std": "Lee", "ingest_date": "2025-01-01"})
    assert all(got[i] == (404, {"error": "Customer not found"}) for i in (2, 3, 4, 5))


def test_store_version_does_not_overwrite_input(spark, sf001, scratch):
    first = sorted(store.write_store_version(spark, sf001, scratch, 1, ingest_date="2025-03-01").collect())
    again = store.write_store_version(spark, sf001, scratch, 1, ingest_date="2025-03-01")
    assert first == sorted(again.collect()) and sorted(again.columns) == sorted(STORE_COLUMNS)


CHANGE_SCHEMA = ("seq long, op string, source_schema string, source_table string, user_id string, email string, "
                 "first_name string, last_name string, phone string, loyalty_tier string, updated_at timestamp, "
                 "committed_at timestamp, arrived_at timestamp")


def change(seq, op, user, email=None, table="customers", schema="crm"):
    t = dt.datetime(2025, 1, 1) + dt.timedelta(hours=seq)
    return (seq, op, schema, table, user, email, None, None, None, None, t, t, t)


def test_late_update_never_revives_delete(spark):
    snapshot = spark.createDataFrame([("u1", "old@x", None, None, None, None, None), ("u2", "keep@x", None, None, None, None, None)],
                                     "user_id string, email string, first_name string, last_name string, phone string, "
                                     "loyalty_tier string, updated_at timestamp")
    rows = [change(3, "D", "u1"), change(2, "U", "u1", "new@x"), change(2, "U", "u1", "new@x"), change(5, "I", "u3", "c@x"),
            change(9, "U", "u2", "x@x", table="orders"), change(8, "U", "u2", "y@x", schema="CRM")]
    changes = select_changes(spark.createDataFrame(rows, CHANGE_SCHEMA))
    got = {r.user_id: (r.email, r.last_seq) for r in apply_changes(snapshot, changes).collect()}
    assert got == {"u2": ("keep@x", None), "u3": ("c@x", 5)}
    one, two = changes.where("seq < 3"), changes.where("seq >= 3")
    empty = merge_change_state(changes.limit(0).select("user_id", "seq", "op", "email", "first_name", "last_name", "phone",
                                                       "loyalty_tier", "updated_at"), changes.limit(0))
    state = merge_change_state(merge_change_state(empty, two), one)
    incremental = {r.user_id: (r.email, r.last_seq) for r in apply_changes(snapshot, state).collect()}
    assert incremental == got


def test_history_intervals(spark):
    rows = [change(1, "I", "u1", "a"), change(2, "U", "u1", "b"), change(3, "D", "u1"), change(4, "I", "u1", "c")]
    h = {r.seq: (r.valid_to, r.is_current) for r in history(spark.createDataFrame(rows, CHANGE_SCHEMA)).collect()}
    assert h[1][0] == dt.datetime(2025, 1, 1, 2) and h[2][0] == dt.datetime(2025, 1, 1, 3)
    assert h[4] == (None, True) and 3 not in h


def test_wildcards_are_literal_except_percent():
    import re
    assert re.match(wildcard_regex("crm"), "crm") and not re.match(wildcard_regex("crm"), "crm_stage")
    assert re.match(wildcard_regex("cust_%"), "cust_notes") and not re.match(wildcard_regex("cust_%"), "custXnotes")


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 8), st.sampled_from(["a@x", "b@x", None])), max_size=8),
       st.lists(st.tuples(st.integers(1, 12), st.sampled_from(["c@x", None])), max_size=8))
def test_upsert_is_idempotent_and_keeps_others(spark, stored, batch):
    day = dt.date(2025, 1, 1)

    def frame(rows, when):
        unique = {i: e for i, e in rows}
        data = [(str(i), i, f"u{i}", e, None, None, when) for i, e in unique.items()]
        return spark.createDataFrame(data, STORE_SCHEMA)

    old, items = frame(stored, day), frame(batch, dt.date(2025, 2, 1))
    once = upsert(old, items)
    twice = upsert(once, items)
    assert sorted(once.collect()) == sorted(twice.collect())
    batch_ids = {str(i) for i, _ in batch}
    kept = {r.profile_id_str: r for r in old.collect() if r.profile_id_str not in batch_ids}
    assert {r.profile_id_str: r for r in once.collect() if r.profile_id_str not in batch_ids} == kept
