from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from audit_cases import EXPECTED, build
from parcel_audit.config import AuditConfig
from parcel_audit.operators import quality
from parcel_audit.plans import reconciliation as recon_plan

KWK = AuditConfig(audit_carrier_code="KWK")


@pytest.fixture(scope="module")
def staged(spark):
    sources, contract = build(spark)
    return recon_plan.stage(sources, contract, KWK)


@pytest.fixture(scope="module")
def recon(spark, staged):
    return recon_plan.reconcile(staged, KWK).cache()


@pytest.fixture(scope="module")
def rows(recon):
    return {r["tracking_id"]: r for r in recon.collect()}


def test_one_row_per_scanned_package(rows):
    assert set(rows) == set(EXPECTED)


@pytest.mark.parametrize("case", sorted(EXPECTED))
def test_case_outcome(rows, case):
    status, codes, recoverable, priority = EXPECTED[case]
    r = rows[case]
    assert (r["audit_status"], r["anomaly_codes"], r["total_recoverable_usd"], r["dispute_priority"]) == (
        status,
        codes,
        Decimal(recoverable),
        priority,
    )


def test_base_parcel_weights_and_expectation(rows):
    r = rows["C01"]
    assert r["dim_weight_lbs"] == Decimal("2.89")
    assert r["rating_weight_lbs"] == 5
    assert r["billable_weight_basis"] == "ACTUAL_SCALE"
    assert r["expected_fuel_surcharge_usd"] == Decimal("2.18")
    assert r["expected_total_cost_usd"] == Decimal("15.18")


def test_rounding_and_boundaries(rows):
    assert rows["C07"]["dim_weight_lbs"] == Decimal("7.81")
    assert rows["C07"]["billable_weight_basis"] == "DIMENSIONAL"
    assert rows["C08"]["dim_weight_lbs"] == Decimal("5.00")
    assert rows["C08"]["rating_weight_lbs"] == 5
    assert rows["C21"]["delivery_variance_hours"] == Decimal("0.25")
    assert rows["C22"]["delivery_variance_hours"] == Decimal("0.27")
    assert rows["C03"]["total_variance_usd"] == Decimal("-15.18")
    assert rows["C27"]["total_variance_usd"] == Decimal("2.18")
    assert rows["C27"]["has_fuel_index_match"] is False


def test_late_delivery_uses_primary_line(rows):
    r = rows["C24"]
    assert r["primary_source_channel"] == "UPS_EDI"
    assert r["duplicate_recovery_usd"] == Decimal("44.77")
    assert r["gsr_refund_usd"] == Decimal("44.77")


def test_checks_find_planted_faults(recon, staged):
    clean = {r["tracking_id"] for r in quality.check_clean_reconciles(recon).collect()}
    assert clean == {"C09", "C11", "C12", "C19", "C27", "C28"}
    negative = {r["tracking_id"] for r in quality.check_recovery_not_negative(recon).collect()}
    assert negative == {"C20"}
    arithmetic = {r["tracking_id"] for r in quality.check_invoice_arithmetic(staged.lines, staged.fees).collect()}
    assert arithmetic == {"C28"}
    assert quality.check_codes_match_count(recon).count() == 0
    conserved = quality.check_recovery_conserved(recon).collect()
    assert len(conserved) == 1
    assert conserved[0]["unattributed_usd"] == Decimal("15.73")
    orphans = {r["tracking_id"] for r in quality.orphan_invoice_lines(staged.lines, staged.scans).collect()}
    assert orphans == {"C29"}


def test_repeated_tracking_id_fails_the_job(spark):
    sources, contract = build(spark)
    twice = sources.wms_package_scans.unionByName(
        sources.wms_package_scans.filter(F.col("tracking_id") == "C01")
    )
    doubled = type(sources)(twice, sources.edi_invoices, sources.portal_invoices, sources.accessorial_charges)
    df = recon_plan.shipment_reconciliation(doubled, contract, KWK)
    for result in (df, df.select("tracking_id"), df.agg(F.count(F.lit(1))), df.agg(F.sum("total_recoverable_usd"))):
        with pytest.raises(Exception, match="tracking_id repeats"):
            result.collect()
    loose = recon_plan.reconcile(recon_plan.stage(doubled, contract, KWK), KWK, unique=False)
    assert loose.count() == len(EXPECTED)  # one row for each package, not for each scan


def test_numbering_matches_a_window_per_id(spark, data_root):
    from pyspark.sql import Window

    from parcel_audit import jobs
    from parcel_audit.operators import billing

    lines = jobs.staged_inputs(spark, f"{data_root}/sf0.001").lines
    order = ["invoice_received_at", "invoice_date", "source_channel", "invoice_number", "invoice_line_id"]
    window = Window.partitionBy("tracking_id").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    keys = ["tracking_id", *order, "billing_sequence"]
    expected = lines.withColumn("billing_sequence", F.row_number().over(window)).select(keys)
    assert sorted(map(str, billing.sequence_billing(lines).select(keys).collect())) == sorted(map(str, expected.collect()))


def test_row_order_does_not_change_values(spark, rows):
    from parcel_audit.sources.tables import Sources

    sources, contract = build(spark)
    shuffled = Sources(*[df.repartition(3).orderBy(F.rand(11)) for _, df in sources.items()])
    again = recon_plan.reconcile(recon_plan.stage(shuffled, contract, KWK), AuditConfig())
    other = {r["tracking_id"]: r for r in again.collect()}
    assert other == rows


def test_empty_claims_table_reads_back(spark):
    import tempfile

    from parcel_audit import jobs
    from parcel_audit.sources.tables import Sources

    sources, contract = build(spark)
    clean_only = Sources(
        sources.wms_package_scans.filter(F.col("tracking_id") == "C01"),
        sources.edi_invoices.filter(F.col("tracking_id") == "C01"),
        sources.portal_invoices.filter(F.lit(False)),
        sources.accessorial_charges.filter(F.lit(False)),
    )
    folder = tempfile.mkdtemp(prefix="parcel-audit-empty-")
    rows = recon_plan.reconciliation_table(recon_plan.reconcile(recon_plan.stage(clean_only, contract, KWK), AuditConfig()))
    from parcel_audit.sources import marts

    marts.write_reconciliation(rows, f"{folder}/recon")
    claims = jobs.build_anomalies(spark, f"{folder}/recon", f"{folder}/claims")
    assert claims.count() == 0
    assert "dispute_evidence" in claims.columns
