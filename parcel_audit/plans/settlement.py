"""Paying, accruing and settling: what the audit's verdicts mean for invoices, month ends and credits."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parcel_audit.functions.columns import dec, zero_if_null
from parcel_audit.operators import billing, recovery

SUM = "decimal(28,2)"
# What is recoverable on a package's primary line; later lines are recoverable as a whole.
PRIMARY_PARTS = [p for p in recovery.RECOVERY_PARTS if p != "duplicate_recovery_usd"]


def _primary_claim() -> Column:
    return reduce(add, map(F.col, PRIMARY_PARTS)).cast("decimal(18,2)")


def invoice_payment_approval(lines: DataFrame, recon: DataFrame) -> DataFrame:
    """Per invoice number: what is billed, and how much of it to hold, to dispute and to pay.

    Packages that nobody scanned, that need review or whose primary line has no total
    are held. Of others, the recoverable part of the primary line and all later lines
    are disputed.

    Lines are summed per package and invoice before they meet the package's verdict,
    so an id or invoice with very many lines moves as a few sums. The primary line
    needs no numbering: its invoice and total are part of the verdict.
    """
    billed = lines.groupBy("tracking_id", "invoice_number").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("billed_total_usd"), F.lit(0)).cast(SUM).alias("usd")
    )
    verdicts = recon.where("has_carrier_invoice").select(
        F.col("tracking_id"),
        ((F.col("dispute_priority") != recovery.REVIEW) & F.col("billed_total_usd").isNotNull()).alias("judged"),
        "primary_invoice_number",
        F.col("billed_total_usd").alias("primary_usd"),
        _primary_claim().alias("primary_claim"),
    )
    held = ~F.coalesce("judged", F.lit(False))
    own_primary = F.col("invoice_number").eqNullSafe(F.col("primary_invoice_number"))
    disputed = F.col("usd") - F.when(own_primary, F.col("primary_usd") - F.col("primary_claim")).otherwise(dec("0"))
    split = billed.join(verdicts, "tracking_id", "left").select(
        "invoice_number",
        "lines",
        "usd",
        F.when(held, F.col("usd")).otherwise(dec("0")).cast(SUM).alias("held"),
        F.when(held, dec("0")).otherwise(disputed).cast(SUM).alias("disputed"),
    )
    sums = split.groupBy("invoice_number").agg(F.sum("lines").alias("billed_lines"), *[F.sum(c).cast(SUM).alias(f"{c}_usd") for c in ("usd", "held", "disputed")])
    approved = F.col("usd_usd") - F.col("held_usd") - F.col("disputed_usd")
    return sums.select("invoice_number", "billed_lines", F.col("usd_usd").alias("billed_usd"), "held_usd", "disputed_usd", approved.cast(SUM).alias("approved_usd"))


def month_end_accrual(packages: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month with scans: the packages shipped but not invoiced by its end, and their contract cost.

    A package opens in the month of its scan and closes in the month of its first
    invoice line. Both are events with the package's value, summed per month; running
    sums over the months then give what is open, so no package is repeated for each
    month that it stays open.
    """
    first = lines.groupBy("tracking_id").agg(F.min(F.to_date("invoice_received_at")).alias("invoiced"))
    cost = zero_if_null("contract_base_rate_usd") + zero_if_null("expected_fuel_surcharge_usd")
    value = packages.select("tracking_id", F.last_day("scan_date").alias("opens"), (~F.col("has_rate_card_match")).cast("int").alias("unpriced"), cost.alias("cost"))
    value = value.join(first, "tracking_id", "left").withColumn("closes", F.greatest("opens", F.last_day("invoiced")))
    events = F.array(
        F.struct(F.col("opens").alias("month_end"), F.lit(1).alias("sign"), F.lit(1).alias("scans")),
        F.when(F.col("invoiced").isNotNull(), F.struct(F.col("closes").alias("month_end"), F.lit(-1).alias("sign"), F.lit(0).alias("scans"))),
    )
    changes = value.select("unpriced", "cost", F.inline(F.array_compact(events))).groupBy("month_end").agg(
        F.sum("sign").alias("packages"), F.sum(F.col("sign") * F.col("unpriced")).alias("unpriced"), F.sum(F.col("sign") * F.col("cost")).alias("cost"), F.sum("scans").alias("scans")
    )
    so_far = W.orderBy("month_end").rowsBetween(W.unboundedPreceding, W.currentRow)  # one row for each month
    return changes.select(
        "month_end",
        F.sum("packages").over(so_far).alias("open_packages"),
        F.sum("unpriced").over(so_far).alias("unpriced_packages"),
        F.sum("cost").over(so_far).cast(SUM).alias("accrued_usd"),
        "scans",
    ).where("scans > 0").drop("scans")


def duplicate_origins(lines: DataFrame, scans: DataFrame) -> DataFrame:
    """Where each line after a package's first comes from: the first rule that an earlier line meets.

    RESENT: the same record. REPEATED: the same invoice, channel, date and amounts.
    REBILLED: the same base rate. Otherwise the line is ADJUSTED. The earliest line of
    each group of equals is the original, so no two lines need to be compared.
    """
    numbered = billing.sequence_billing(lines).join(scans.select("tracking_id").distinct(), "tracking_id", "left_semi")
    line = F.struct(F.col("billing_sequence").alias("sequence"), F.col("invoice_line_id").alias("line_id"))
    same = {
        "RESENT": ["invoice_line_id"],
        "REPEATED": ["source_channel", "invoice_number", "invoice_date", "billed_base_rate_usd", "billed_total_usd"],
        "REBILLED": ["billed_base_rate_usd"],
    }
    rows = numbered.repartition("tracking_id")  # serves all three groupings
    for rule, columns in same.items():
        first = F.min(line).over(W.partitionBy("tracking_id", *columns))
        usable = F.col("billed_base_rate_usd") != 0 if rule == "REBILLED" else F.lit(True)
        rows = rows.withColumn(rule, F.when(usable & (first["sequence"] < F.col("billing_sequence")), first["line_id"]))
    origin = F.coalesce(*[F.when(F.col(rule).isNotNull(), rule) for rule in same], F.lit("ADJUSTED"))
    return rows.where("billing_sequence > 1").select(
        "tracking_id", "billing_sequence", "invoice_line_id", "invoice_number", "billed_total_usd",
        origin.alias("origin"), F.coalesce(*same).alias("original_line_id"),
    )


def match_credits(lines: DataFrame, recon: DataFrame) -> DataFrame:
    """Which credit settles which claim of its package, what is still open and what no claim explains.

    The primary line claims what is recoverable on it, each later line its whole
    total. A credit settles open claims of earlier lines, the earliest first.

    So credits use up the package's claims from the first dollar on. Laid end to end,
    claims and used credits are intervals on one line of dollars, and where two overlap
    a credit settles a claim. How far credits reach is their running sum, less what
    was left over each time that no claim was open: the lowest point of claims minus
    credits so far.
    """
    packages = recon.where("has_carrier_invoice").select("tracking_id", _primary_claim().alias("primary_claim"))
    rows = billing.sequence_billing(lines).join(packages, "tracking_id")
    total = F.coalesce("billed_total_usd", dec("0"))
    claim = F.when(F.col("billing_sequence") == 1, F.col("primary_claim")).otherwise(total)
    rows = rows.select(
        "tracking_id",
        F.struct(F.col("billing_sequence").alias("sequence"), F.col("invoice_line_id").alias("line_id")).alias("line"),
        F.greatest(claim, dec("0")).cast(SUM).alias("claim"),
        F.greatest(-total, dec("0")).cast(SUM).alias("credit"),
    )
    order = W.partitionBy("tracking_id").orderBy("line.sequence")
    so_far = order.rowsBetween(W.unboundedPreceding, W.currentRow)
    rows = rows.withColumns({"claimed": F.sum("claim").over(so_far), "credited": F.sum("credit").over(so_far)})
    rows = rows.withColumn("before", F.col("claimed") - F.col("claim"))
    rows = rows.withColumn("used", F.col("credited") + F.least(dec("0"), F.min(F.col("before") - F.col("credited")).over(so_far)))
    rows = rows.withColumns({"used_before": F.lag("used", 1, 0).over(order), "reached": F.max("used").over(W.partitionBy("tracking_id"))})

    def part(wanted: Column, at: Column, rest: Column | None, claim: bool) -> Column:
        """An end of an interval, or with `rest` the part of a line that nothing meets."""
        line, none = F.col("line"), F.lit(None)
        return F.when(
            wanted,
            F.struct(
                at.cast(SUM).alias("at"),
                (dec("0") if rest is None else rest).cast(SUM).alias("rest"),
                F.when(F.lit(claim), line).otherwise(none).alias("claim_line"),
                F.when(F.lit(not claim), line).otherwise(none).alias("credit_line"),
                (F.lit(0) if rest is None else F.col("line.sequence") * (1 if claim else -1)).alias("alone"),
            ),
        )

    unpaid = F.col("claimed") - F.greatest("before", "reached")
    unused = F.col("credit") - F.col("used") + F.col("used_before")
    parts = F.array(
        part((F.col("claim") > 0) & (F.col("before") < F.col("reached")), F.least("claimed", "reached"), None, True),
        part(F.col("used") > F.col("used_before"), F.col("used"), None, False),
        part((F.col("claim") > 0) & (unpaid > 0), F.lit(0), unpaid, True),
        part((F.col("credit") > 0) & (unused > 0), F.lit(0), unused, False),
    )
    ends = rows.select("tracking_id", F.inline(F.array_compact(parts))).groupBy("tracking_id", "alone", "at")
    ends = ends.agg(*[F.max(c).alias(c) for c in ("rest", "claim_line", "credit_line")])
    along = W.partitionBy("tracking_id", "alone").orderBy("at")
    onwards = along.rowsBetween(W.currentRow, W.unboundedFollowing)
    claimed, credited = (F.first(c, ignorenulls=True).over(onwards) for c in ("claim_line", "credit_line"))
    met = ends.select("tracking_id", claimed.alias("claim"), credited.alias("credit"), (F.col("rest") + F.col("at") - F.lag("at", 1, 0).over(along)).alias("usd"))
    return met.select(
        "tracking_id",
        F.col("claim.sequence").alias("claim_sequence"),
        F.col("credit.sequence").alias("credit_sequence"),
        F.col("claim.line_id").alias("claim_line_id"),
        F.col("credit.line_id").alias("credit_line_id"),
        F.col("usd").cast("decimal(18,2)").alias("amount_usd"),
    )
