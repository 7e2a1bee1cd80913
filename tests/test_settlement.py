"""Payment, accrual, credits, causes of overcharges and contract prices, on hand-worked rows made up for the tests."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from audit_cases import Feeds, build, contract
from parcel_audit import schemas
from parcel_audit.config import AuditConfig
from parcel_audit.operators import misread_ids, quality
from parcel_audit.operators.rating import ContractLookups
from parcel_audit.plans import pricing, settlement
from parcel_audit.plans import reconciliation as recon_plan

KWK = AuditConfig(audit_carrier_code="KWK")


def staged(spark, feeds, terms=None):
    return recon_plan.stage(feeds.sources(spark), terms or contract(spark), KWK)


def test_payment_of_hand_worked_invoices(spark):
    f = Feeds()
    f.scan("A"); f.edi_line("A", invoice="I1"); f.portal_line("A", invoice="I2")  # billed twice: 15.18 each
    f.scan("B"); f.edi_line("B", invoice="I1", base="14.00", fuel="2.18")  # 1.00 too much
    f.scan("C", weight="151.00"); f.edi_line("C", invoice="I1", base="99.00", fuel="1.00")  # no rate: review
    f.edi_line("D", invoice="I3"); f.edi_line("D", invoice="I3")  # never scanned
    f.scan("E"); f.edi_line("E", invoice="I4"); f.portal_line("E", invoice="I4", base="-5.00", fuel="0.00")  # a credit
    f.scan("F")
    st = staged(spark, f)
    recon = recon_plan.reconcile(st, KWK)
    found = {r[0]: tuple(r)[1:] for r in settlement.invoice_payment_approval(st.lines, recon).collect()}
    assert found == {
        "I1": (3, D("131.36"), D("100.00"), D("1.00"), D("30.36")),
        "I2": (1, D("15.18"), D("0.00"), D("15.18"), D("0.00")),
        "I3": (2, D("30.36"), D("30.36"), D("0.00"), D("0.00")),
        "I4": (2, D("10.18"), D("0.00"), D("-5.00"), D("15.18")),
    }


def test_disputes_add_up_to_what_is_recoverable(spark):
    sources, terms = build(spark)
    st = recon_plan.stage(sources, terms, KWK)
    recon = recon_plan.reconcile(st, KWK)
    invoices = settlement.invoice_payment_approval(st.lines, recon).agg(F.sum("disputed_usd"), F.sum("billed_usd"), F.sum("billed_lines")).first()
    judged = recon.where("has_carrier_invoice and dispute_priority != 'REVIEW' and billed_total_usd is not null")
    assert invoices[0] == judged.agg(F.sum("total_recoverable_usd")).first()[0]
    assert tuple(invoices[1:]) == tuple(st.lines.agg(F.sum("billed_total_usd"), F.count(F.lit(1))).first())


def test_accrual_over_three_months(spark):
    f = Feeds()
    january, march = datetime(2026, 1, 20, 23, 30), datetime(2026, 3, 2, 8, 0)
    f.scan("A", scan=january)  # invoiced in April: open at the ends of January, February and March
    f.edi_line("A", invoice_date=date(2026, 4, 1)); f.edi_line("A", invoice_date=date(2026, 4, 1))
    f.scan("B", scan=march); f.edi_line("B", invoice_date=date(2026, 3, 31))  # invoiced on the last day of its month
    f.scan("C", scan=march)  # never invoiced: 13.00 and 2.18 of fuel
    f.scan("D", scan=march, weight="151.00")  # no rate
    f.scan("E", scan=datetime(2026, 5, 4, 1, 0)); f.edi_line("E", invoice_date=date(2026, 5, 1))  # invoiced before its scan
    st = staged(spark, f)
    found = sorted(tuple(r) for r in settlement.month_end_accrual(recon_plan.expected_packages(st), st.lines).collect())
    assert found == [
        (date(2026, 1, 31), 1, 0, D("13.00")),
        (date(2026, 3, 31), 3, 1, D("28.18")),
        (date(2026, 5, 31), 2, 1, D("15.18")),
    ]


def test_one_cause_two_causes_and_none(spark):
    base = contract(spark)
    y0, y1 = date(2026, 1, 1), date(2026, 12, 31)
    more = [
        ("KWK", "GROUND", 5, 1, 5, D("14.00"), y0, y1),
        ("KWK", "SECOND_DAY_AIR", 4, 1, 5, D("20.00"), y0, y1),
        ("KWK", "GROUND", 4, 1, 5, D("13.65"), date(2027, 1, 1), date(2027, 12, 31)),
        ("KWK", "GROUND", 6, 1, 5, D("15.00"), y0, y1),
    ]
    terms = replace(base, rate_card=base.rate_card.unionByName(spark.createDataFrame(more, schemas.RATE_CARD)))
    f = Feeds()
    for tid, billed in {
        "weight": dict(weight="7.20", base="15.04"),
        "zone": dict(zone=5, base="14.05"),
        "service": dict(service="SECOND_DAY_AIR", base="20.00"),
        "early": dict(base="13.65"),
        "two": dict(weight="8.00", zone=6, base="15.02"),
        "none": dict(weight="8.00", zone=5, base="19.00"),
        "fair": dict(),
    }.items():
        f.scan(tid)
        f.edi_line(tid, **billed)
    st = staged(spark, f, terms)
    found = {r["tracking_id"]: r for r in pricing.overcharge_causes(recon_plan.reconcile(st, KWK), st.lookups).collect()}
    flags = {k: "".join("wzse"[i] for i, v in enumerate(tuple(r)[4:]) if v) for k, r in found.items()}
    assert flags == {"WEIGHT": "w", "ZONE": "z", "SERVICE": "s", "EARLY": "e", "TWO": "wz", "NONE": ""}
    assert tuple(found["ZONE"])[1:4] == (D("14.05"), D("13.00"), D("1.05"))


def test_prices_under_two_contracts(spark):
    f = Feeds()
    f.scan("A")
    f.scan("B", dims=("12", "12", "9"))  # 7.81 lb at 166, 9.33 lb at 139
    f.scan("C", weight="151.00")
    f.scan("D", service=None)
    st = staged(spark, f)
    other = contract(spark)
    same = pricing.contract_renewal_impact(st.scans, st.lookups, ContractLookups.build(other)).collect()
    assert {(r["packages"], r["current_cost_usd"] == r["proposed_cost_usd"]) for r in same} == {(3, True), (1, True)}
    other = replace(other, contract_terms=other.contract_terms.withColumn("dim_divisor", F.lit(139)))
    found = {r["service_level"]: tuple(r)[1:] for r in pricing.contract_renewal_impact(st.scans, st.lookups, ContractLookups.build(other)).collect()}
    # 13.00 + 2.18 for A; for B 15.04 + 2.52 now and 16.40 + 2.75 then
    assert found == {"GROUND": (4, 3, 2, D("32.74"), D("34.33")), None: (4, 1, 0, D("0.00"), D("0.00"))}


def settle(amounts):
    """Credits matched to earlier claims one by one; amounts by line, credits negative."""
    claims, out = [], []
    for i, usd in enumerate(amounts, 1):
        if usd > 0:
            claims.append([i, usd])
        left = max(-usd, 0)
        for claim in claims:
            paid = min(claim[1], left)
            if paid:
                out.append((claim[0], i, paid))
                claim[1], left = claim[1] - paid, left - paid
        if left:
            out.append((None, i, left))
    return sorted(map(str, [*out, *((i, None, rest) for i, rest in claims if rest)]))


def test_credits_settle_the_earliest_claims(spark):
    import random

    pick = random.Random(6)
    f, expected = Feeds(), {}
    for n in range(25):
        tid = f"P{n}"
        f.scan(tid)
        f.edi_line(tid)  # nothing to claim on the first line
        amounts = [D(0), *[D(pick.randrange(-9, 9)) for _ in range(pick.randrange(7))]]
        for day, usd in enumerate(amounts[1:], 10):
            f.edi_line(tid, total=str(usd), invoice_date=date(2026, 4, day))
        expected[tid] = settle(amounts)
    st = staged(spark, f)
    found = settlement.match_credits(st.lines, recon_plan.reconcile(st, KWK)).collect()
    assert all((r["claim_line_id"] is None) == (r["claim_sequence"] is None) for r in found)
    got = {t: sorted(str((r["claim_sequence"], r["credit_sequence"], D(int(r["amount_usd"])))) for r in found if r["tracking_id"] == t) for t in expected}
    assert got == expected


def test_misread_ids(spark):
    f = Feeds()
    for tid in ("KW100", "KW200", "KW207", "XY9", "KW300"):
        f.scan(tid)
    lines = {
        "KW10O": (1, "KW100"), "KW1100": (1, "KW100"), "KW30": (1, "KW300"), "kw 3\t00": (1, "KW300"),
        "KW20": (1, "KW200"), "KW20X": (2, None), "KW010": (0, None), "KW99": (0, None), "": (0, None), "YX9": (0, None),
    }
    for tid in lines:
        f.portal_line(tid)
    f.portal_line("KW10O")
    st = staged(spark, f)
    found = misread_ids.repair_tracking_ids(quality.orphan_invoice_lines(st.lines, st.scans), st.scans).collect()
    assert len(found) == len(lines) + 1
    expected = {t.replace(" ", "").upper(): v for t, v in lines.items()}
    expected["KW20"] = (2, None)  # KW200 and KW207 without their last character
    assert {r["tracking_id"]: (r["candidate_packages"], r["repaired_tracking_id"]) for r in found} == expected


def test_published_tables_stay_together(spark, tmp_path, monkeypatch):
    from parcel_audit import jobs
    from parcel_audit.sources import marts

    sources, terms = build(spark)
    folder = str(tmp_path / "feeds")
    for name, rows in [*sources.items(), *terms.items()]:
        rows.write.parquet(f"{folder}/{name}.parquet")
    spark.conf.set("parcel_audit.output_dir", str(tmp_path / "out"))
    try:
        before = [tuple(r) for r in jobs.publish_audit(spark, folder).collect()]
        assert [r[:2] for r in before] == [("shipment_reconciliation", 28), ("billing_anomalies", 16)]
        sources.edi_invoices.limit(0).write.mode("overwrite").parquet(f"{folder}/edi_invoices.parquet")
        for step in ("store_anomalies", "release"):  # the run stops there
            with monkeypatch.context() as patch:
                patch.setattr(marts, step, lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    jobs.publish_audit(spark, folder)
            later = spark.newSession()
            later.conf.set("parcel_audit.output_dir", str(tmp_path / "out"))
            assert [jobs.read_published(later, name).count() for name, *_ in before] == [r[1] for r in before]
        assert [r[1] for r in jobs.publish_audit(spark, folder).collect()] == [28, 0]
    finally:
        spark.conf.unset("parcel_audit.output_dir")


@pytest.mark.parametrize("bad", ["1.234", "12345678901234.00", "x"])
def test_contract_values_must_fit_their_type(spark, tmp_path, bad):
    from parcel_audit.sources.tables import load_contract

    for name, rows in contract(spark).items():
        if name == "rate_card":
            rows = rows.withColumn("contract_base_rate_usd", F.lit(bad))
        rows.write.option("header", True).csv(f"{tmp_path}/{name}.csv")
    loaded = load_contract(spark, str(tmp_path), fmt="csv")
    assert loaded.zone_matrix.first()["dest_zip3"] == "606"
    with pytest.raises(Exception, match="rate_card|MALFORMED"):
        loaded.rate_card.select("zone").collect()
