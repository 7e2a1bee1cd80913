"""Settlement jobs and audit history on whole tables, against plain versions that go row by row or day by day."""

from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from parcel_audit import jobs
from parcel_audit.config import AuditConfig
from parcel_audit.operators import billing, quality
from parcel_audit.plans import history, settlement
from parcel_audit.plans import reconciliation as recon_plan

KWK = AuditConfig(audit_carrier_code="KWK")


@pytest.fixture(scope="module")
def staged(spark, sf001):
    return jobs.staged_inputs(spark, sf001, KWK)


@pytest.fixture(scope="module")
def packages(staged):
    """Reconciled row and numbered invoice lines of each scanned package."""
    recon = {r["tracking_id"]: r for r in recon_plan.reconcile(staged, KWK).collect()}
    lines = defaultdict(list)
    for line in billing.sequence_billing(staged.lines).orderBy("billing_sequence").collect():
        if line["tracking_id"] in recon:
            lines[line["tracking_id"]].append(line)
    return recon, lines


def same(found, expected):
    assert sorted(map(repr, found)) == sorted(map(repr, expected))


def test_credits_settle_claims_one_after_the_other(staged, packages):
    recon, lines = packages
    expected = []
    for package, billed in lines.items():
        r, still_open = recon[package], []
        first = r["gsr_refund_usd"] + r["base_rate_recovery_usd"] + r["fuel_recovery_usd"] + r["accessorial_recovery_usd"]
        for line in billed:
            me, total = (line["billing_sequence"], line["invoice_line_id"]), line["billed_total_usd"] or D(0)
            credit = max(-total, D(0))
            for claim in still_open:
                paid = min(claim[1], credit)
                if paid > 0:
                    expected.append((package, claim[0], me, paid))
                    claim[1] -= paid
                    credit -= paid
            if credit > 0:
                expected.append((package, (None, None), me, credit))
            worth = first if me[0] == 1 else total
            if worth > 0:
                still_open.append([me, worth])
        expected += [(package, claim, (None, None), rest) for claim, rest in still_open if rest > 0]
    found = settlement.match_credits(staged.lines, recon_plan.reconcile(staged, KWK)).collect()
    same(
        [(r["tracking_id"], r["claim_sequence"], r["claim_line_id"], r["credit_sequence"], r["credit_line_id"], str(r["amount_usd"])) for r in found],
        [(package, *claim, *credit, str(usd.quantize(D("0.01")))) for package, claim, credit, usd in expected],
    )


def test_origin_is_the_first_rule_that_an_earlier_line_meets(staged, packages):
    rules = {
        "RESENT": lambda a, b: a["invoice_line_id"] == b["invoice_line_id"],
        "REPEATED": lambda a, b: all(a[c] == b[c] for c in ("source_channel", "invoice_number", "invoice_date", "billed_base_rate_usd", "billed_total_usd")),
        "REBILLED": lambda a, b: a["billed_base_rate_usd"] == b["billed_base_rate_usd"] and bool(a["billed_base_rate_usd"]),
    }
    expected = []
    for package, billed in packages[1].items():
        for i, line in enumerate(billed[1:], 1):
            met = ((rule, a["invoice_line_id"]) for rule, fits in rules.items() for a in billed[:i] if fits(a, line))
            expected.append((package, line["billing_sequence"], line["invoice_line_id"], *next(met, ("ADJUSTED", None))))
    found = settlement.duplicate_origins(staged.lines, staged.scans)
    columns = ["tracking_id", "billing_sequence", "invoice_line_id", "origin", "original_line_id"]
    same(map(tuple, found.select(columns).collect()), expected)


def one_apart(a, b):
    """Whether one replaced, inserted or lost character makes the difference."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_misread_ids_against_every_scan(spark, sf001, staged, packages):
    scans = set(packages[0])
    means, expected = {}, []
    for line in quality.orphan_invoice_lines(staged.lines, staged.scans).collect():
        misread = line["tracking_id"]
        if misread not in means:
            means[misread] = [s for s in scans if one_apart(s, misread)]
        near = means[misread]
        expected.append((line["invoice_line_id"], misread, len(near), near[0] if len(near) == 1 else None))
    columns = ["invoice_line_id", "tracking_id", "candidate_packages", "repaired_tracking_id"]
    same(map(tuple, jobs.repair_tracking_ids(spark, sf001).select(columns).collect()), expected)


def test_payment_line_by_line(staged, packages):
    recon, lines = packages
    first = {(line["tracking_id"], line["billing_sequence"]): line for billed in lines.values() for line in billed[:1]}
    expected = defaultdict(lambda: [0, D(0), D(0), D(0)])
    for line in billing.sequence_billing(staged.lines).collect():
        package, total = recon.get(line["tracking_id"]), line["billed_total_usd"] or D(0)
        invoice = expected[line["invoice_number"]]
        invoice[0] += 1
        invoice[1] += total
        if package is None or package["dispute_priority"] == "REVIEW" or first[line["tracking_id"], 1]["billed_total_usd"] is None:
            invoice[2] += total
        elif line["billing_sequence"] == 1:
            invoice[3] += package["total_recoverable_usd"] - package["duplicate_recovery_usd"]
        else:
            invoice[3] += total
    found = settlement.invoice_payment_approval(staged.lines, recon_plan.reconcile(staged, KWK)).collect()
    assert {r["invoice_number"]: tuple(r)[1:] for r in found} == {k: (n, usd, held, claimed, usd - held - claimed) for k, (n, usd, held, claimed) in expected.items()}


def test_accrual_month_by_month(staged, packages):
    shipped = recon_plan.expected_packages(staged).collect()
    received = F.min(F.to_date("invoice_received_at"))
    invoiced = dict(map(tuple, staged.lines.groupBy("tracking_id").agg(received).collect()))
    expected = set()
    for end in {(p["scan_date"].replace(day=28) + timedelta(days=4)).replace(day=1) - timedelta(days=1) for p in shipped}:
        waiting = [p for p in shipped if p["scan_date"] <= end < invoiced.get(p["tracking_id"], end + timedelta(days=1))]
        cost = sum(((p["contract_base_rate_usd"] or 0) + (p["expected_fuel_surcharge_usd"] or 0) for p in waiting), D(0))
        expected.add((end, len(waiting), sum(not p["has_rate_card_match"] for p in waiting), cost))
    assert set(map(tuple, settlement.month_end_accrual(recon_plan.expected_packages(staged), staged.lines).collect())) == expected


@pytest.fixture(scope="module")
def versions(staged):
    return history.audit_history(staged, KWK).persist()


def test_filings_day_by_day(versions):
    expected = []
    runs = defaultdict(list)
    for r in versions.orderBy("valid_from").collect():
        runs[r["tracking_id"]].append(r)
    for package, states in runs.items():
        filed = D(0)
        for state in states:
            day, last = state["valid_from"], state["valid_to"] or state["valid_from"] + timedelta(days=100)
            while day <= last and state["total_recoverable_usd"] > filed:
                tomorrow = day + timedelta(days=1)
                priority = state["dispute_priority"]
                if (
                    priority == "P1_FILE_IMMEDIATELY"
                    or priority == "P2_FILE_WEEKLY_BATCH" and day.isoweekday() == 7
                    or priority == "P3_AGGREGATE_FOR_QBR" and tomorrow.day == 1 and tomorrow.month in (1, 4, 7, 10)
                ):
                    expected.append((package, day, priority, state["total_recoverable_usd"] - filed))
                    filed = state["total_recoverable_usd"]
                day = tomorrow
    same(map(tuple, history.dispute_filings(versions).collect()), expected)


def test_history_on_a_day_is_the_audit_of_the_lines_received_by_then(staged, versions):
    versions = versions.collect()
    received = F.to_date("invoice_received_at")
    first, last = staged.lines.agg(F.min(received), F.max(received)).first()
    for share in (0.3, 0.8):
        day = first + timedelta(days=int(share * (last - first).days))
        then = recon_plan.reconcile(replace(staged, lines=staged.lines.where(received <= F.lit(day))), KWK).where(F.col("scan_date") <= F.lit(day))
        on_day = [(r["tracking_id"], *(r[c] for c in history.STATE)) for r in versions if r["valid_from"] <= day and (r["valid_to"] is None or day <= r["valid_to"])]
        same(on_day, map(tuple, then.select("tracking_id", *history.STATE).collect()))
