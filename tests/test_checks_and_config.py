from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from audit_cases import build
from parcel_audit import schemas
from parcel_audit.config import AuditConfig
from parcel_audit.operators import quality
from parcel_audit.plans import reconciliation as recon_plan


def test_config_from_session(spark):
    session = spark.newSession()  # so that the other tests keep their settings
    session.conf.unset("parcel_audit.audit_carrier_code")
    assert AuditConfig.from_spark_conf(session) == AuditConfig()
    session.conf.set("parcel_audit.weight_variance_tolerance_lbs", "0.50")
    session.conf.set("parcel_audit.sla_grace_minutes", "0")
    session.conf.set("parcel_audit.audit_carrier_code", "TRL")
    cfg = AuditConfig.from_spark_conf(session)
    assert cfg.weight_variance_tolerance_lbs == Decimal("0.50")
    assert cfg.sla_grace_minutes == 0
    assert cfg.audit_carrier_code == "TRL"
    assert cfg.base_rate_variance_tolerance_usd == Decimal("0.05")
    with pytest.raises(TypeError):
        AuditConfig(fuel_variance_tolerance_usd=0.25)


def test_tolerances_move_flags_not_dollars(spark):
    sources, contract = build(spark)
    strict = AuditConfig(base_rate_variance_tolerance_usd=Decimal("0.00"), sla_grace_minutes=0)
    rows = {
        r["tracking_id"]: r
        for r in recon_plan.shipment_reconciliation(sources, contract, strict).collect()
    }
    # a 0.05 overcharge now fires gate 2 with the same 0.05 recovered
    assert rows["C09"]["anomaly_codes"] == "BASE_RATE_OVERCHARGE"
    assert rows["C09"]["total_recoverable_usd"] == Decimal("0.05")
    # 15 minutes late is late once there is no grace
    assert rows["C21"]["anomaly_codes"] == "SLA_DELIVERY_FAILURE_REFUND"


def test_rate_card_overlaps_found(spark):
    y0, mid, y1 = date(2026, 1, 1), date(2026, 6, 30), date(2026, 12, 31)
    # made-up rate card in which the 5 lb tier overlaps
    rows = [
        ("KWK", "GROUND", 4, 1, 5, Decimal("13.00"), y0, y1),
        ("KWK", "GROUND", 4, 5, 8, Decimal("15.00"), y0, mid),
        ("KWK", "GROUND", 4, 9, 10, Decimal("16.00"), y0, y1),
        ("KWK", "GROUND", 5, 1, 5, Decimal("14.00"), y0, y1),
    ]
    card = spark.createDataFrame(rows, schemas.RATE_CARD)
    pairs = [tuple(r) for r in quality.check_rate_card_overlaps(card).collect()]
    assert pairs == [("KWK", "GROUND", 4, 1, y0, 5, y0)]


def test_declared_checks_on_built_rows(spark):
    sources, contract = build(spark)
    st = recon_plan.stage(sources, contract, AuditConfig())
    nulls = {
        r["column_name"]: r["null_rows"]
        for r in quality.check_not_null(sources.edi_invoices, "edi_invoices", ["tracking_id", "edi_record_id"]).collect()
    }
    assert nulls == {"tracking_id": 1, "edi_record_id": 0}
    unknown = {r["value"]: r["rows"] for r in quality.check_relationship(
        st.fees, "accessorial_code", contract.accessorial_tariff, "accessorial_code").collect()}
    assert unknown == {"MYSTERY_FEE": 1}
    services = quality.check_accepted_values(st.scans, "stage_scans", "service_level", ["GROUND", "NEXT_DAY_AIR"])
    assert services.count() == 0
    assert quality.check_unique(st.scans, "stage_scans", "tracking_id").count() == 0


def test_checks_find_planted_faults(spark):
    sources, contract = build(spark)
    st = recon_plan.stage(sources, contract, AuditConfig())
    recon = recon_plan.reconcile(st, AuditConfig())
    # a repeated key, an unknown service and an altered count, planted for the test
    repeated = st.scans.unionByName(st.scans.filter("tracking_id = 'C01'"))
    assert [r["value"] for r in quality.check_unique(repeated, "stage_scans", "tracking_id").collect()] == ["C01"]
    odd_service = st.scans.withColumn(
        "service_level",
        F.when(F.col("tracking_id") == "C03", "HOVERCRAFT").otherwise(F.col("service_level")),
    )
    bad = quality.check_accepted_values(odd_service, "stage_scans", "service_level", ["GROUND", "NEXT_DAY_AIR"])
    assert [(r["value"], r["rows"]) for r in bad.collect()] == [("HOVERCRAFT", 1)]
    altered = recon.withColumn("anomaly_count", recon["anomaly_count"] + 1)
    assert quality.check_codes_match_count(altered).count() == recon.count()
    nulls = {r["column_name"]: r["null_rows"] for r in quality.check_not_null(
        recon, "shipment_reconciliation", ["contract_base_rate_usd", "tracking_id"]).collect()}
    assert nulls == {"contract_base_rate_usd": 1, "tracking_id": 0}


def test_repeated_values_are_found_through_a_count_of_short_hashes(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("a",), ("a ",), (None,), (None,), ("",), ("",)], "id string")
    found = quality.check_unique(rows, "made_up", "id")
    assert sorted(map(tuple, found.collect())) == [("made_up", "id", "", 2), ("made_up", "id", "a", 2)]
    assert "HashAggregate(keys=[hash" in found._jdf.queryExecution().executedPlan().toString()
