"""Physical plans: pruned scans, pushed filters, no Python evaluation, no single-task windows."""

from profilekit.plans import crm, golden, identity, orders, web


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    p = plan_of(web.conversion_funnel(spark, sf001))
    assert "ReadSchema: struct<session_id:string,event_type:string,event_timestamp:timestamp>" in p
    assert "PushedFilters: [In(event_type" in p


def test_no_python_evaluation_in_core_jobs(spark, sf001):
    for job in (web.web_sessionize, orders.customer_order_summary, crm.customer_overview, golden.match_profiles,
                identity.resolve_identities):
        p = plan_of(job(spark, sf001))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_numbering_does_not_use_a_single_partition_window(spark, sf001):
    p = plan_of(identity.resolve_identities(spark, sf001))
    assert "SinglePartition" not in p.split("BroadcastExchange")[0] or "row_number" not in p


def test_wide_columns_are_read_only_where_used(spark, sf001):
    cases = [(orders.customer_order_summary, "items"), (orders.monthly_revenue_by_currency, "items"),
             (crm.customer_overview, "address"), (web.web_sessionize, "properties")]
    for job, wide in cases:
        schemas = [line for line in plan_of(job(spark, sf001)).splitlines() if "ReadSchema" in line]
        assert schemas and not any(f"{wide}:" in line.split("ReadSchema")[1] for line in schemas)
