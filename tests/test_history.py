"""Audit history, filings and origins of duplicates, on hand-worked rows made up for the tests."""

from datetime import date, datetime
from decimal import Decimal as D

from audit_cases import Feeds, build, contract
from parcel_audit.config import AuditConfig
from parcel_audit.plans import history, settlement
from parcel_audit.plans import reconciliation as recon_plan

KWK = AuditConfig(audit_carrier_code="KWK")
DUPLICATE = "DUPLICATE_BILLING_COLLISION"


def staged(spark, feeds):
    return recon_plan.stage(feeds.sources(spark), contract(spark), KWK)


def test_versions_of_a_package(spark):
    f = Feeds()
    f.scan("A")  # scanned on March 2, billed on the 9th, rebilled on the 30th, credited in full on April 6
    f.edi_line("A")
    f.portal_line("A", invoice="P1")
    f.portal_line("A", invoice="P2", base="-15.18", fuel="0.00", extracted=datetime(2026, 4, 6, 9, 0))
    f.scan("B")
    f.scan("C"); f.edi_line("C", invoice_date=date(2026, 2, 1)); f.edi_line("C", invoice_date=date(2026, 5, 1), total="0.00")
    found = sorted(tuple(r) for r in history.audit_history(staged(spark, f), KWK).collect())
    waiting = ("", D("0.00"), "AWAITING_INVOICE", "REVIEW")
    clean = ("", D("0.00"), "CLEAN", "NONE")
    assert found == [
        ("A", date(2026, 3, 2), date(2026, 3, 8), *waiting),
        ("A", date(2026, 3, 9), date(2026, 3, 29), *clean),
        ("A", date(2026, 3, 30), date(2026, 4, 5), DUPLICATE, D("15.18"), "ANOMALY_DETECTED", "P2_FILE_WEEKLY_BATCH"),
        ("A", date(2026, 4, 6), None, DUPLICATE, D("0.00"), "ANOMALY_DETECTED", "P4_NO_COST_VARIANCE"),
        ("B", date(2026, 3, 2), None, *waiting),
        ("C", date(2026, 3, 2), None, *clean),
    ]


def test_the_last_versions_are_the_reconciliation(spark):
    sources, terms = build(spark)
    st = recon_plan.stage(sources, terms, KWK)
    now = {tuple(r) for r in recon_plan.reconcile(st, KWK).select("tracking_id", *history.STATE).collect()}
    last = history.audit_history(st, KWK).where("valid_to is null").select("tracking_id", *history.STATE).collect()
    assert {tuple(r) for r in last} == now
    assert len(last) == len(now)


def test_no_dollar_is_filed_twice(spark):
    p1, p2, p3 = "P1_FILE_IMMEDIATELY", "P2_FILE_WEEKLY_BATCH", "P3_AGGREGATE_FOR_QBR"
    rows = [
        # 12.00 from Wednesday on, filed on Sunday; 40.00 from Tuesday on; a credit; then 45.00
        ("A", date(2026, 3, 4), date(2026, 3, 9), D("12.00"), p2),
        ("A", date(2026, 3, 10), date(2026, 3, 19), D("40.00"), p1),
        ("A", date(2026, 3, 20), date(2026, 3, 24), D("30.00"), p1),
        ("A", date(2026, 3, 25), None, D("45.00"), p1),
        ("B", date(2026, 3, 4), date(2026, 3, 7), D("12.00"), p2),  # over before Sunday
        ("B", date(2026, 3, 8), date(2026, 3, 30), D("5.00"), p3),  # over before the quarter ends
        ("B", date(2026, 3, 31), None, D("6.00"), p3),
        ("C", date(2026, 3, 8), None, D("11.00"), p2),  # a Sunday
        ("D", date(2026, 4, 1), None, D("3.00"), p3),
        ("E", date(2026, 4, 1), None, D("99.00"), "REVIEW"),
    ]
    data = spark.createDataFrame(rows, "tracking_id string, valid_from date, valid_to date, total_recoverable_usd decimal(18,2), dispute_priority string")
    assert sorted(tuple(r) for r in history.dispute_filings(data).collect()) == [
        ("A", date(2026, 3, 8), p2, D("12.00")),
        ("A", date(2026, 3, 10), p1, D("28.00")),
        ("A", date(2026, 3, 25), p1, D("5.00")),
        ("B", date(2026, 3, 31), p3, D("6.00")),
        ("C", date(2026, 3, 8), p2, D("11.00")),
        ("D", date(2026, 6, 30), p3, D("3.00")),
    ]


def test_origins_of_later_lines(spark):
    f = Feeds()
    f.scan("A")
    f.edi_line("A", record="R1")
    f.edi_line("A", record="R1")
    f.edi_line("A", record="R2")
    f.edi_line("A", record="R3", base="14.00", invoice_date=date(2026, 3, 12))
    f.portal_line("A", extracted=datetime(2026, 3, 20))
    f.portal_line("A", base="14.00", total="1.00", extracted=datetime(2026, 3, 21))
    f.portal_line("A", base="0.00", extracted=datetime(2026, 3, 22))
    f.portal_line("A", base="0.00", total="7.00", extracted=datetime(2026, 3, 23))
    f.edi_line("Z"); f.edi_line("Z")  # never scanned
    st = staged(spark, f)
    found = {r["billing_sequence"]: (r["origin"], r["original_line_id"]) for r in settlement.duplicate_origins(st.lines, st.scans).collect()}
    assert found == {
        2: ("RESENT", "R1"), 3: ("REPEATED", "R1"), 4: ("ADJUSTED", None), 5: ("REBILLED", "R1"),
        6: ("REBILLED", "R3"), 7: ("ADJUSTED", None), 8: ("ADJUSTED", None),
    }
