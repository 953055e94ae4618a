"""Golden records: edge cases, and the union form against the outer-join form."""

from pyspark.sql import functions as F

from profilekit.operators.golden import (
    attach_orders,
    contact_rows,
    flag_high_value,
    golden_record,
    order_lists,
    outer_match,
    split_unresolved,
)


def build(spark, crm_rows, web_rows, order_rows):
    crm = contact_rows(spark.createDataFrame(
        crm_rows, "user_id string, first_name string, last_name string, email string, phone string"),
        keep=["user_id", "first_name", "last_name"])
    web = contact_rows(spark.createDataFrame(web_rows, "email string, phone string"))
    orders = spark.createDataFrame(order_rows, "order_id string, user_id string")
    crm_k, crm_u = split_unresolved(crm)
    web_k, web_u = split_unresolved(web)
    gold = attach_orders(golden_record(crm_k, web_k), order_lists(orders, crm_k))
    return gold, crm_u.count() + web_u.count(), crm, web


def test_edge_cases(spark):
    gold, unresolved, _, _ = build(
        spark,
        [("u1", "Ann", None, " A@X.com ", None), ("u2", None, "Lee", "a@x.com", "555-0101"), ("u3", "Bo", "Ray", None, None)],
        [(None, "(555) 0199"), (None, None), ("", "")],
        [("o2", "u1"), ("o1", "u2"), ("o1", "u2"), ("o9", "u3")],
    )
    rows = {r.primary_id: r for r in gold.collect()}
    assert unresolved == 3
    assert set(rows) == {"a@x.com", "5550199"}
    a = rows["a@x.com"]
    assert (a.first_name, a.last_name, a.emails, a.phones, a.orders) == ("Ann", "Lee", ["a@x.com"], ["5550101"], ["o1", "o1", "o2"])
    assert rows["5550199"].orders is None


def test_high_value_flag(spark):
    df = spark.createDataFrame([("a", None), ("b", []), ("c", ["1", "2"]), ("d", ["1", "2", "3"])], "primary_id string, orders array<string>")
    assert [r.high_value_flag for r in flag_high_value(df).orderBy("primary_id").collect()] == [False, False, False, True]


def test_union_form_equals_outer_join(spark, sf001):
    crm_raw = spark.read.parquet(f"{sf001}/crm_profiles.parquet")
    web_raw = spark.read.parquet(f"{sf001}/web_events.parquet")
    crm = contact_rows(crm_raw, keep=["user_id", "first_name", "last_name"])
    web = contact_rows(web_raw)
    crm_k, _ = split_unresolved(crm)
    web_k, _ = split_unresolved(web)
    fast = golden_record(crm_k, web_k)
    joined = outer_match(crm, web).where(F.col("primary_id").isNotNull())
    slow = joined.groupBy("primary_id").agg(
        F.min(F.when(F.col("crm_first_name").isNotNull(), F.struct("crm_user_id", "crm_first_name")))["crm_first_name"].alias("first_name"),
        F.min(F.when(F.col("crm_last_name").isNotNull(), F.struct("crm_user_id", "crm_last_name")))["crm_last_name"].alias("last_name"),
        F.array_sort(F.array_union(F.collect_set("crm_email"), F.collect_set("web_email"))).alias("emails"),
        F.array_sort(F.array_union(F.collect_set("crm_phone"), F.collect_set("web_phone"))).alias("phones"),
    )
    assert sorted(fast.collect()) == sorted(slow.collect())
