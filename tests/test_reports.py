"""Reports on hand-worked rows, made up for the tests: nulls, ties, empty groups and dollars that cancel out."""

from datetime import date
from decimal import Decimal as D

import pytest

from parcel_audit.plans import reports

USD = "decimal(18,2)"
COLUMNS = {
    "tracking_id": "string",
    "package_id": "string",
    "carrier_code": "string",
    "service_level": "string",
    "zone": "int",
    "contract_id": "string",
    "rating_weight_lbs": "int",
    "has_carrier_invoice": "boolean",
    "has_rate_card_match": "boolean",
    "primary_invoice_number": "string",
    "audit_status": "string",
    "dispute_priority": "string",
    "anomaly_codes": "string",
    "anomaly_count": "int",
    "total_recoverable_usd": USD,
    "billed_total_all_lines_usd": USD,
    "expected_total_cost_usd": USD,
    "fuel_index_week_start_date": "date",
    "billed_fuel_surcharge_usd": USD,
    "expected_fuel_surcharge_usd": USD,
    "fuel_surcharge_variance_usd": USD,
    "is_fuel_surcharge_overcharge": "boolean",
}
P2, NONE, REVIEW = "P2_FILE_WEEKLY_BATCH", "NONE", "REVIEW"
WEEK = date(2026, 3, 2)


def package(name, **changed):
    """An invoiced, clean package of the bulk invoice; `changed` says what is different."""
    row = dict.fromkeys(COLUMNS) | dict(
        tracking_id=name, carrier_code="KWK", service_level="GROUND", zone=4, contract_id="C-1", rating_weight_lbs=5,
        has_carrier_invoice=True, has_rate_card_match=True, primary_invoice_number="BULK", audit_status="CLEAN",
        dispute_priority=NONE, anomaly_codes="", anomaly_count=0, total_recoverable_usd=D("0.00"),
        billed_total_all_lines_usd=D("15.18"), expected_total_cost_usd=D("15.18"), fuel_index_week_start_date=WEEK,
        billed_fuel_surcharge_usd=D("2.18"), expected_fuel_surcharge_usd=D("2.18"), fuel_surcharge_variance_usd=D("0.00"),
        is_fuel_surcharge_overcharge=False,
    )
    return tuple((row | changed)[c] for c in COLUMNS)


def flagged(count, usd, **more):
    codes = " | ".join(["WEIGHT_INFLATION", "BASE_RATE_OVERCHARGE"][:count])
    return dict(audit_status="ANOMALY_DETECTED", dispute_priority=P2, anomaly_codes=codes, anomaly_count=count, total_recoverable_usd=D(usd)) | more


WAITING = dict(
    has_carrier_invoice=False, primary_invoice_number=None, audit_status="AWAITING_INVOICE", dispute_priority=REVIEW,
    billed_total_all_lines_usd=None, billed_fuel_surcharge_usd=None, fuel_surcharge_variance_usd=None,
)
UNRATED = dict(has_rate_card_match=False, audit_status="UNRATEABLE_NO_TARIFF_MATCH", dispute_priority=REVIEW)


@pytest.fixture(scope="module")
def packages(spark):
    rows = [
        package("A"),
        package("B", **flagged(2, "12.00", billed_total_all_lines_usd=D("27.18"))),
        package("C", **flagged(1, "12.00", primary_invoice_number="", zone=None, is_fuel_surcharge_overcharge=True,
                               billed_fuel_surcharge_usd=D("3.18"), fuel_surcharge_variance_usd=D("1.00"))),
        package("D", **flagged(1, "-5.00", billed_total_all_lines_usd=D("10.18"))),
        package("E", total_recoverable_usd=D("0.05"), fuel_index_week_start_date=None, expected_fuel_surcharge_usd=None,
                fuel_surcharge_variance_usd=None),
        package("F", **WAITING),
        package("G", **WAITING | dict(has_rate_card_match=False, contract_id=None, zone=None, carrier_code="TRL")),
        package("H", **UNRATED, zone=None, rating_weight_lbs=None),
        package("I", **UNRATED, rating_weight_lbs=None, billed_total_all_lines_usd=None),
        package("J", **UNRATED, service_level=None),
        package("K", **UNRATED, service_level=None, billed_total_all_lines_usd=D("-0.18")),
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in COLUMNS.items()))


def found(report):
    return {tuple(r) for r in report.collect()}


def test_recovery_by_priority(packages):
    assert found(reports.recovery_by_priority(packages)) == {
        (NONE, 2, 0, D("0.05")), (P2, 3, 3, D("19.00")), (REVIEW, 6, 0, D("0.00")),
    }


def test_invoices_count_only_their_own_packages(packages):
    assert found(reports.invoice_dispute_summary(packages)) == {
        ("BULK", 8, 2, 3, D("7.05"), D("97.90")), ("", 1, 1, 1, D("12.00"), D("15.18")),
    }


def test_scorecard_leaves_out_packages_that_were_not_audited(packages):
    assert found(reports.service_zone_scorecard(packages)) == {
        ("GROUND", 4, 4, 2, D("60.72"), D("67.72"), D("7.05")), ("GROUND", None, 1, 1, D("15.18"), D("15.18"), D("12.00")),
    }


def test_the_first_missing_fact_explains_a_rating_gap(packages):
    assert found(reports.rating_gaps(packages)) == {
        ("TRL", "GROUND", "NO_CONTRACT", 1, 0, D("0.00")),
        ("KWK", "GROUND", "NO_ZONE", 1, 1, D("15.18")),
        ("KWK", "GROUND", "NO_WEIGHT", 1, 1, D("0.00")),
        ("KWK", None, "NO_RATE", 2, 2, D("15.00")),
    }


def test_top_shipments_rank_ties_by_id_and_skip_what_is_worth_nothing(packages):
    top = [(r["rank"], r["tracking_id"], r["total_recoverable_usd"]) for r in reports.top_recoverable_shipments(packages).collect()]
    assert sorted(top) == [(1, "B", D("12.00")), (2, "C", D("12.00")), (3, "E", D("0.05"))]
    assert [r["tracking_id"] for r in reports.top_recoverable_shipments(packages, limit=1).collect()] == ["B"]


def test_fuel_weeks_keep_packages_without_a_week(packages):
    assert found(reports.fuel_week_audit(packages)) == {
        (WEEK, 8, D("18.44"), D("17.44"), D("1.00"), 1), (None, 1, D("2.18"), D("0.00"), D("0.00"), 0),
    }


def test_claims_by_week_and_by_batch(spark):
    rows = [
        (date(2026, 3, 1), "BASE_RATE_OVERCHARGE", "BULK", P2, D("1.00")),  # a Sunday
        (date(2026, 3, 2), "BASE_RATE_OVERCHARGE", "BULK", P2, D("2.00")),  # a Monday
        (date(2026, 3, 8), "BASE_RATE_OVERCHARGE", "", P2, D("3.00")),
        (date(2026, 3, 8), "DUPLICATE_BILLING_COLLISION", "BULK", P2, D("-4.00")),
        (date(2025, 12, 31), "WEIGHT_INFLATION", "BULK", P2, D("0.00")),
    ]
    claims = spark.createDataFrame(rows, f"scan_date date, anomaly_code string, primary_invoice_number string, dispute_priority string, recoverable_usd {USD}")
    assert found(reports.weekly_recovery_by_gate(claims)) == {
        (date(2026, 2, 23), "BASE_RATE_OVERCHARGE", 1, D("1.00")),
        (date(2026, 3, 2), "BASE_RATE_OVERCHARGE", 2, D("5.00")),
        (date(2026, 3, 2), "DUPLICATE_BILLING_COLLISION", 1, D("-4.00")),
        (date(2025, 12, 29), "WEIGHT_INFLATION", 1, D("0.00")),
    }
    assert found(reports.dispute_letter_batches(claims)) == {
        ("BULK", P2, "BASE_RATE_OVERCHARGE", 2, D("3.00")),
        ("", P2, "BASE_RATE_OVERCHARGE", 1, D("3.00")),
        ("BULK", P2, "DUPLICATE_BILLING_COLLISION", 1, D("-4.00")),
        ("BULK", P2, "WEIGHT_INFLATION", 1, D("0.00")),
    }
