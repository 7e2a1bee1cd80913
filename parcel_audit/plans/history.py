"""Dated versions of each package's audit result, and the claims to file from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parcel_audit.config import AuditConfig
from parcel_audit.functions.columns import dec
from parcel_audit.operators import recovery
from parcel_audit.plans import reconciliation as recon_plan

STATE = ["anomaly_codes", "total_recoverable_usd", "audit_status", "dispute_priority"]


def audit_history(st: recon_plan.Staged, cfg: AuditConfig) -> DataFrame:
    """One row for each run of days on which a package's audit result stays the same.

    A result can change only on days on which a line arrives, so a package is judged
    on its scan date and on each such day after it. Packages are rated and meet their
    invoice lines once for all their days.
    """
    packages = recon_plan.expected_packages(st).select(*recon_plan.VERDICT_FACTS, "scan_date")
    audited = recon_plan.audit_by_day(packages, st, cfg).select("tracking_id", F.col("day").alias("valid_from"), F.struct(*STATE).alias("state"))
    order = W.partitionBy("tracking_id").orderBy("valid_from")
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(order))
    runs = audited.withColumn("changed", changed).where("changed")
    return runs.select("tracking_id", "valid_from", F.date_sub(F.lead("valid_from").over(order), 1).alias("valid_to"), "state.*")


def dispute_filings(history: DataFrame) -> DataFrame:
    """What to claim on which day: large claims at once, middling ones on Sundays, small ones at the end of a quarter.

    While a result lasts, its first filing day files all that is new; later ones have
    nothing left. What a package has filed so far is the largest total it ever filed,
    so a filing is worth what exceeds that.
    """
    start = F.col("valid_from")
    priority = F.col("dispute_priority")
    quarter_end = F.last_day(F.add_months(F.trunc(start, "quarter"), 2))
    day = (
        F.when(priority == recovery.P1, start)
        .when(priority == recovery.P2, F.next_day(F.date_sub(start, 1), "Sunday"))
        .when(priority == recovery.P3, quarter_end)
    )
    due = history.withColumn("filing_date", day).where("filing_date <= coalesce(valid_to, filing_date)")
    earlier = W.partitionBy("tracking_id").orderBy("filing_date").rowsBetween(W.unboundedPreceding, -1)
    filed = F.col("total_recoverable_usd") - F.greatest(F.max("total_recoverable_usd").over(earlier), dec("0"))
    return due.select("tracking_id", "filing_date", "dispute_priority", filed.cast("decimal(18,2)").alias("filed_usd")).where("filed_usd > 0")
