"""Plan shape: scans read only needed columns, the customer side is broadcast, aggregates combine map-side."""

from duck_helpers import sf_folder
from tillroll.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_product_balance_reads_only_the_line_text(spark):
    plan = _plan(jobs.product_balance(spark, sf_folder("sf0.001")))
    assert "ReadSchema: struct<value:string>" in plan
    assert plan.count("HashAggregate") >= 2


def test_enrichment_broadcasts_the_small_customer_side(spark):
    plan = _plan(jobs.enrich_sales(spark, sf_folder("sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_customer_summary_aggregates_sales_before_the_join(spark):
    df = jobs.customer_summary(spark, sf_folder("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join LeftOuter")
    assert join_at >= 0
    assert "Aggregate [customer_id" in plan[join_at:]


LAZY_JOBS = [
    "load_sales",
    "rejected_lines",
    "bad_field_lines",
    "load_customers",
    "customer_rejects",
    "customer_key_audit",
    "enrich_sales",
    "orphan_sales",
    "orphan_count",
    "orphan_reasons",
    "customer_summary",
    "product_balance",
    "monthly_totals",
    "monthly_change",
    "monthly_alerts",
    "file_load_audit",
    "redelivered_files",
    "duplicate_sale_ids",
    "input_gate",
    "load_audit",
    "sales_reconciliation",
    "store_daily_revenue",
    "late_postings",
    "customer_age_bands",
    "redelivered_sales_excess",
    "sale_anomaly_model",
]


def test_no_cartesian_products_and_no_python_evaluation(spark):
    for name in LAZY_JOBS:
        plan = _plan(getattr(jobs, name)(spark, sf_folder("sf0.001")))
        for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert banned not in plan, f"{name} plans {banned}"
