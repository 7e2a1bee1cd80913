"""Staging, fee rulings and billing summaries, on hand-worked rows made up for the tests."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from audit_cases import GROUND_ON_TIME, Feeds, contract
from parcel_audit import schemas
from parcel_audit.config import AuditConfig
from parcel_audit.operators import billing, fees, quality, staging
from parcel_audit.plans import reconciliation as recon_plan

KWK = AuditConfig(audit_carrier_code="KWK")


@pytest.fixture(scope="module")
def st(spark):
    f = Feeds()
    f.scan("A", address="RESIDENTIAL", cass=True)
    f.scan("B", cass=False)
    f.edi_line("A", invoice="I1", fees="30.00")
    f.portal_line("A", invoice="I2", weight="9.50", delivered=datetime(2026, 3, 5))
    f.portal_line("A", invoice="I1", total="15.00", extracted=datetime(2026, 4, 1), delivered=None)
    f.edi_line("B", invoice="I1", delivered=None)
    f.edi_line("B", invoice="I1", invoice_date=date(2026, 3, 10), service="NEXT_DAY_AIR", zone=5)
    for code, amount, invoice in [
        ("RESIDENTIAL", "6.00", "I1"), ("address_correction ", "18.00", "I1"), ("ADDRESS_CORRECTION", "2.00", "I1"),
        ("MYSTERY", "4.00", "I1"), ("DELIVERY_AREA_SURCHARGE", "9.00", "I3"),
    ]:
        f.fee("A", code, amount, invoice=invoice)
    f.fee("B", "ADDRESS_CORRECTION", "18.00", invoice="I1")
    f.fee("C", "RESIDENTIAL", "5.00", invoice="I1")  # never scanned
    return recon_plan.stage(f.sources(spark), contract(spark), KWK)


def test_each_fee_is_ruled_by_its_delivery_point(st):
    ruled = fees.authorize_fees(st.fees, st.lookups.tariff, st.scans).collect()
    found = sorted((r["tracking_id"], r["accessorial_code"], r["accessorial_amount_usd"], r["contract_amount_usd"], r["dest_address_type"], r["is_authorized"]) for r in ruled)
    assert found == [
        ("A", "ADDRESS_CORRECTION", D("2.00"), D("18.00"), "RESIDENTIAL", False),
        ("A", "ADDRESS_CORRECTION", D("18.00"), D("18.00"), "RESIDENTIAL", False),
        ("A", "DELIVERY_AREA_SURCHARGE", D("9.00"), D("4.00"), "RESIDENTIAL", True),
        ("A", "MYSTERY", D("4.00"), None, "RESIDENTIAL", False),
        ("A", "RESIDENTIAL", D("6.00"), D("6.00"), "RESIDENTIAL", True),
        ("B", "ADDRESS_CORRECTION", D("18.00"), D("18.00"), "COMMERCIAL", True),
        ("C", "RESIDENTIAL", D("5.00"), D("6.00"), None, False),
    ]


def test_fees_and_lines_of_each_package_and_invoice(st):
    rollup = fees.rollup_fees(fees.authorize_fees(st.fees, st.lookups.tariff, st.scans))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in rollup.collect()}
    zero = D("0.00")
    assert found == {
        ("A", "I1"): (4, D("30.00"), D("6.00"), D("24.00"), False, zero, True, D("20.00"), "ADDRESS_CORRECTION | MYSTERY"),
        ("A", "I3"): (1, D("9.00"), D("9.00"), zero, False, zero, False, zero, None),
        ("B", "I1"): (1, D("18.00"), D("18.00"), zero, False, zero, False, zero, None),
        ("C", "I1"): (1, D("5.00"), zero, D("5.00"), True, D("5.00"), False, zero, "RESIDENTIAL"),
    }
    lines = billing.attach_invoice_fees(st.lines, rollup)
    own = sorted((r["tracking_id"], r["invoice_number"], r["unauthorized_accessorial_usd"], r["unauthorized_accessorial_codes"]) for r in lines.collect())
    both = ("A", "I1", D("24.00"), "ADDRESS_CORRECTION | MYSTERY")
    assert own == [both, both, ("A", "I2", zero, None), ("B", "I1", zero, None), ("B", "I1", zero, None)]
    package = {r["tracking_id"]: tuple(r)[1:] for r in billing.rollup_shipment_billing(lines).collect()}
    assert package == {
        "A": (3, 2, 2, D("75.36"), D("48.00"), D("9.50"), datetime(2026, 3, 5), "I1 | I2", "PORTAL_PDF_AI | UPS_EDI"),
        "B": (2, 1, 1, D("30.36"), zero, D("5.00"), GROUND_ON_TIME, "I1", "UPS_EDI"),
    }


def test_primary_line_and_its_invoices_fees(st):
    found = {r["tracking_id"]: r for r in billing.package_billing(st.lines, st.fees, st.lookups.tariff, st.scans).collect()}
    a, b = found["A"], found["B"]
    assert (a["primary_invoice_number"], a["billed_total_usd"], a["duplicate_billed_amount_usd"]) == ("I1", D("45.18"), D("30.18"))
    assert (a["billed_accessorial_usd"], a["authorized_accessorial_usd"], a["unauthorized_accessorial_codes"]) == (D("30.00"), D("6.00"), "ADDRESS_CORRECTION | MYSTERY")
    assert (b["service_level_billed"], b["zone_billed"], b["primary_delivery_timestamp"]) == ("GROUND", 4, None)
    assert (a["unauthorized_accessorial_all_lines_usd"], b["unauthorized_accessorial_all_lines_usd"]) == (D("48.00"), D("0.00"))
    delivered = {r["tracking_id"]: tuple(r)[1:] for r in billing.effective_delivery(st.lines).collect()}
    assert delivered == {"A": (GROUND_ON_TIME, datetime(2026, 3, 5), GROUND_ON_TIME), "B": (None, GROUND_ON_TIME, GROUND_ON_TIME)}
    assert {k: r["actual_delivery_timestamp"] for k, r in found.items()} == {k: v[2] for k, v in delivered.items()}


def test_both_ways_give_the_same_unauthorized_fees(spark, data_root):
    from parcel_audit import jobs

    column = "unauthorized_accessorial_all_lines_usd"
    folder = f"{data_root}/sf0.001"
    one, other = (sorted(map(tuple, job(spark, folder).select("tracking_id", column).collect())) for job in (jobs.billed_charges_job, jobs.rollup_shipment_billing))
    assert one == other


def test_mismatches_are_flagged(spark):
    f = Feeds()
    for tid, billed in {"SAME": {}, "SERVICE": dict(service="NEXT_DAY_AIR"), "ZONE": dict(zone=5)}.items():
        f.scan(tid)
        f.edi_line(tid, **billed)
    f.scan("UNKNOWN", service=None)
    f.edi_line("UNKNOWN")
    rows = recon_plan.reconcile(recon_plan.stage(f.sources(spark), contract(spark), KWK), KWK).collect()
    found = {r["tracking_id"]: (r["is_service_level_mismatch"], r["is_zone_mismatch"]) for r in rows}
    assert found == {"SAME": (False, False), "SERVICE": (True, False), "ZONE": (False, True), "UNKNOWN": (False, False)}


def test_scans_are_cleaned(spark):
    when = datetime(2026, 12, 31, 23, 59)
    rows = [
        (" P1 ", " kw 1\t", None, " ground ", D("4.20"), D("1.005"), D("2.000"), D("3.000"), " wh-1", " 01234-5678 ", "0123 ", " residential", None, when, None, None),
        ("P2", None, "KWK", "GROUND", None, None, D("2.000"), D("3.000"), "W", "1", None, None, True, when, when, D("1.00")),
        ("P3", "", " trl", "\tGROUND", None, None, D("2.000"), D("3.000"), None, "1", None, None, True, when, when, D("1.00")),
    ]
    one, other = sorted(staging.stage_scans(spark.createDataFrame(rows, schemas.WMS_PACKAGE_SCANS), KWK).collect(), key=lambda r: r["package_id"])
    assert tuple(one) == (
        "P1", "KW1\t", "KWK", "GROUND", D("4.20"), D("1.01"), D("2.00"), D("3.00"), D("6.03"), "WH-1", "01234-5678", "012", "0123", "012",
        "RESIDENTIAL", False, when, date(2026, 12, 31), None, None,
    )
    assert (other["tracking_id"], other["carrier_code"], other["service_level"], other["package_volume_cuin"]) == ("", "TRL", "\tGROUND", None)


def test_totals_that_do_not_add_up(spark):
    f = Feeds()
    f.edi_line("A", total="15.19")  # a cent is allowed
    f.edi_line("B", total="15.20")
    f.edi_line("C", total="20.18"); f.fee("C", "X", "3.00"); f.fee("C", "Y", "2.00")
    f.portal_line("D", invoice="P", total="20.18"); f.fee("D", "X", "5.00", invoice="OTHER")
    st = recon_plan.stage(f.sources(spark), contract(spark), KWK)
    found = {r["tracking_id"]: (r["accessorial_usd"], r["unexplained_usd"]) for r in quality.check_invoice_arithmetic(st.lines, st.fees).collect()}
    assert found == {"B": (D("0.00"), D("0.02")), "D": (D("0.00"), D("5.00"))}
