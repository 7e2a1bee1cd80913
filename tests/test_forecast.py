"""Predicted charges: accuracy on later invoices, and independence of them."""

from pyspark.sql import functions as F

from parcel_audit import jobs
from parcel_audit.config import AuditConfig
from parcel_audit.plans import forecast
from parcel_audit.plans import reconciliation as recon_plan


def test_predictions_on_later_invoices(spark, sf001):
    st = jobs.staged_inputs(spark, sf001, AuditConfig(audit_carrier_code="KWK"))
    packages = recon_plan.expected_packages(st)
    found = {r[0]: r[1] for r in forecast.predict_charges(packages, st.lines).collect()}
    scanned = st.scans.where(F.col("scan_date") >= F.lit(forecast.FIRST_DAY)).count()
    assert len(found) == scanned
    assert all(usd is not None and usd >= 0 for usd in found.values())

    primary = jobs.select_primary_line(spark, sf001).where("billed_total_usd is not null").select("tracking_id", "billed_total_usd", "primary_invoice_date").collect()
    past = [float(r[1]) for r in primary if r[2] < forecast.FIRST_DAY]
    later = [(float(found[r[0]]), float(r[1])) for r in primary if r[0] in found]
    mean = sum(past) / len(past)
    assert len(later) > 200
    assert sum(abs(a - b) for a, b in later) <= 0.5 * sum(abs(mean - b) for _, b in later)

    known = st.lines.where(F.col("invoice_received_at") < F.lit(forecast.FIRST_DAY))
    assert {r[0]: r[1] for r in forecast.predict_charges(packages, known).collect()} == found


def test_without_past_invoices_the_contract_decides(spark, sf001):
    st = jobs.staged_inputs(spark, sf001, AuditConfig(audit_carrier_code="KWK"))
    packages = recon_plan.expected_packages(st)
    rows = forecast.predict_charges(packages, st.lines.limit(0)).join(packages, "tracking_id")
    wrong = rows.where("predicted_total_usd != coalesce(contract_base_rate_usd + coalesce(expected_fuel_surcharge_usd, 0), 0)")
    assert wrong.count() == 0
