"""Plan shape of the reconciliation: the properties it relies on to scale."""

from audit_cases import Feeds, contract
from parcel_audit import jobs
from parcel_audit.config import AuditConfig
from parcel_audit.plans import history
from parcel_audit.plans import reconciliation as recon_plan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reconciliation_plan_shape(spark, sf001):
    df = recon_plan.reconciliation_table(jobs.reconciliation_rows(spark, sf001))
    plan = _plan(df)
    assert "SortMergeJoin" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan
    assert "Window" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = jobs.reconciliation_rows(spark, sf001).select("tracking_id", "audit_status")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "expected_cost" not in plan
    assert "extraction_source" not in plan


def test_result_independent_of_partitioning(spark, sf001):
    cols = ["tracking_id", "anomaly_codes", "total_recoverable_usd", "dispute_priority"]
    base = sorted(map(tuple, jobs.reconciliation_rows(spark, sf001).select(cols).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(map(tuple, jobs.reconciliation_rows(spark, sf001).select(cols).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_history_repeats_only_what_the_verdict_needs(spark, sf001):
    plan = _plan(jobs.audit_history(spark, sf001))
    assert "is_gsr_eligible" in plan
    assert "origin_warehouse" not in plan


def test_history_moves_packages_and_lines_no_more_often_than_the_reconciliation(spark):
    feeds = Feeds()
    feeds.scan("A"); feeds.edi_line("A"); feeds.portal_line("A")
    cfg = AuditConfig(audit_carrier_code="KWK")
    st = recon_plan.stage(feeds.sources(spark), contract(spark), cfg)
    plan = _plan(history.dispute_filings(history.audit_history(st, cfg)))
    assert plan.count("Exchange hashpartitioning") == 3
    assert "SortMergeJoin" not in plan
