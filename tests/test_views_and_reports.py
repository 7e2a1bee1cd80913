from decimal import Decimal

from pyspark.sql import functions as F

from parcel_audit import jobs
from parcel_audit.config import AuditConfig
from parcel_audit.plans import reports
from parcel_audit.sources.views import register_views


def test_views_are_queryable(spark, sf001):
    st = jobs.staged_inputs(spark, sf001)
    names = register_views(st, AuditConfig(), prefix="t_")
    assert len(names) == 9
    scans = spark.sql("select count(*) as n from t_stage_scans").collect()[0]["n"]
    assert scans == st.scans.count()


def test_late_delivery_by_lane_totals(spark, sf001):
    recon = jobs.reconciliation_rows(spark, sf001)
    lanes = jobs.late_delivery_by_lane(spark, sf001)
    late = recon.filter("has_carrier_invoice and is_gsr_eligible and is_sla_delivery_failure")
    assert lanes.agg(F.sum("late_shipments")).collect()[0][0] == late.count()
    refunds = late.agg(F.sum("gsr_refund_usd")).collect()[0][0] or Decimal("0")
    assert lanes.agg(F.sum("refund_usd")).collect()[0][0] == refunds


def test_invoice_size_estimate_within_tolerance(spark, sf001):
    est = {r["invoice_number"]: r["approx_packages"] for r in jobs.invoice_size_estimate(spark, sf001).collect()}
    exact = {
        r["invoice_number"]: r["n"]
        for r in jobs.unify_invoice_lines(spark, sf001)
        .groupBy("invoice_number")
        .agg(F.count_distinct("tracking_id").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(0.05 * n, 1)


def test_weight_quantiles_rank_within_tolerance(spark, sf001):
    recon = jobs.reconciliation_rows(spark, sf001).filter(F.col("weight_variance_lbs").isNotNull())
    by_service = {}
    for r in recon.select("service_level", "weight_variance_lbs").collect():
        by_service.setdefault(r[0], []).append(r[1])
    for r in jobs.weight_variance_quantiles(spark, sf001).collect():
        values = sorted(by_service[r["service_level"]])
        n = len(values)
        assert r["shipments"] == n
        for q, got in ((0.5, r["p50_lbs"]), (0.9, r["p90_lbs"]), (0.99, r["p99_lbs"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_base_rate_drift_totals(spark, sf001):
    recon = jobs.reconciliation_rows(spark, sf001).filter("has_carrier_invoice and has_rate_card_match")
    drift = jobs.base_rate_drift_by_week(spark, sf001)
    assert drift.agg(F.sum("shipments")).collect()[0][0] == recon.count()
    above = recon.filter("billed_base_rate_usd > contract_base_rate_usd").count()
    assert drift.agg(F.sum("billed_above_card")).collect()[0][0] == above
    weekdays = {r[0] for r in drift.select(F.dayofweek("invoice_week_start")).distinct().collect()}
    assert weekdays <= {2}


def test_invoice_sizes_are_exact_for_large_invoices(spark):
    lines = spark.range(20_000).selectExpr(
        "concat('I', id % 5) AS invoice_number", "concat('T', id div 10) AS tracking_id", "CAST(1 AS decimal(12,2)) AS billed_total_usd"
    )
    found = {r.invoice_number: tuple(r)[1:] for r in reports.invoice_size_estimate(lines).collect()}
    assert found == {f"I{i}": (4000, Decimal("4000.00"), 2000) for i in range(5)}
