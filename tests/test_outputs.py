"""Output tables, late-delivery hours, fault reports and inputs, on rows made up for the tests."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcel_audit import jobs
from parcel_audit.config import AuditConfig
from parcel_audit.operators import gates
from parcel_audit.plans import quality_report, reports
from parcel_audit.plans import reconciliation as recon_plan
from parcel_audit.sources import marts
from parcel_audit.sources.tables import SchemaMismatch, Sources, read_sources
from audit_cases import build

KWK = AuditConfig(audit_carrier_code="KWK")


def test_failed_run_leaves_the_previous_table(spark, tmp_path):
    table = spark.range(5)
    marts.replace_table(table, f"{tmp_path}/t")
    broken = table.select(F.expr("if(id = 3, raise_error('made up'), id)").cast("long").alias("id"))
    with pytest.raises(Exception, match="made up"):
        marts.replace_table(broken, f"{tmp_path}/t")
    assert marts.read_written(spark, f"{tmp_path}/t", table.schema).count() == 5
    marts.replace_table(spark.range(7), f"{tmp_path}/t")
    assert marts.read_written(spark, f"{tmp_path}/t", table.schema).count() == 7


def test_hours_across_a_clock_change(spark):
    rows = [(datetime(2026, 3, 8, 2, 30), datetime(2026, 3, 8, 4, 30))]
    df = spark.createDataFrame(rows, "due timestamp_ntz, actual timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        hours = df.select(gates.hours_between(F.col("due"), F.col("actual")), gates.hours_between(F.col("actual"), F.col("due"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(hours) == (Decimal("2.00"), Decimal("-2.00"))


def test_quality_report_counts_faults_it_meets(spark):
    sources, contract = build(spark)
    scans = sources.wms_package_scans
    doubled = Sources(scans.unionByName(scans.filter("tracking_id = 'C01'")), sources.edi_invoices, sources.portal_invoices, sources.accessorial_charges)
    card = contract.rate_card
    overlapping = card.unionByName(card.filter("service_level = 'GROUND' and weight_tier_min_lbs = 1").withColumn("weight_tier_min_lbs", F.lit(2)))
    faulty = type(contract)(**{**dict(contract.items()), "rate_card": overlapping})
    failures = {r["check_name"]: r["failures"] for r in quality_report.quality_report(doubled, faulty, KWK).collect()}
    assert failures["unique.wms_package_scans.tracking_id"] == 1
    assert failures["unique.package_physical_truth.tracking_id"] == 1
    assert failures["unique.contract_expectations.tracking_id"] > 1
    assert failures["unique.shipment_reconciliation.tracking_id"] == 0
    assert sum(n for name, n in failures.items() if name.endswith("rate_card_overlaps")) == 1


def test_relations_are_written_with_the_columns_their_checks_read(spark):
    sources, contract = build(spark)
    relations = quality_report._derived_relations(recon_plan.stage(sources, contract, KWK), KWK)
    for name in ("contract_expectations", "rollup_fees", "billed_charges"):
        unique, not_null, accepted = quality_report.DECLARED[name]
        assert set(relations[name].columns) == {*unique, *not_null, *accepted}


@pytest.mark.parametrize(
    "job", [jobs.effective_delivery, jobs.reconcile_spine, jobs.gate_weight_inflation, jobs.gate_base_rate, jobs.gate_fuel_surcharge,
            jobs.gate_duplicate_billing, jobs.gate_late_delivery, jobs.flag_billing_mismatch]
)
def test_jobs_that_need_no_fees_do_not_read_them(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "edi_invoices" in plan
    assert "accessorial_charges" not in plan


def test_second_file_with_another_type_is_refused(spark, sf001, tmp_path):
    for name, df in read_sources(spark, sf001).items():
        df.limit(3).write.parquet(f"{tmp_path}/{name}.parquet")
    wrong = read_sources(spark, sf001).edi_invoices.limit(3).withColumn("zone_billed", F.col("zone_billed").cast("string"))
    wrong.write.mode("append").parquet(f"{tmp_path}/edi_invoices.parquet")
    with pytest.raises(SchemaMismatch):
        read_sources(spark, str(tmp_path))
