"""Reports a recovery team works from, built over the reconciliation rows.

All are grouped aggregates with sums and counts only, so they combine
map-side; a bulk invoice number holding a large share of shipments is
pre-aggregated in every task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcel_audit import schemas
from parcel_audit.functions.columns import zero_if_null
from parcel_audit.operators.recovery import ANOMALY_DETECTED, CLEAN

TOP_RECOVERABLE_LIMIT = 100
# Accuracy of the weight-variance quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# Reasons a package found no rate, in the order they are tested.
GAP_NO_CONTRACT = "NO_CONTRACT"
GAP_NO_ZONE = "NO_ZONE"
GAP_NO_WEIGHT = "NO_WEIGHT"
GAP_NO_RATE = "NO_RATE"


def _sum(c: str) -> F.Column:
    return F.sum(F.col(c)).cast(schemas.TOTAL)


def _count_true(c: F.Column) -> F.Column:
    return F.count(F.when(c, F.lit(1))).cast("long")


def recovery_by_priority(recon: DataFrame) -> DataFrame:
    """Shipments, flagged shipments and recoverable dollars per dispute priority."""
    return recon.groupBy("dispute_priority").agg(
        F.count(F.lit(1)).alias("shipments"),
        _count_true(F.col("anomaly_count") > 0).alias("flagged_shipments"),
        zero_if_null(_sum("total_recoverable_usd"), schemas.TOTAL).alias("total_recoverable_usd"),
    )


def invoice_dispute_summary(recon: DataFrame) -> DataFrame:
    """Audit results per primary invoice number, the unit disputes are filed in."""
    return (
        recon.filter(F.col("has_carrier_invoice"))
        .groupBy("primary_invoice_number")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            _count_true(F.col("anomaly_count") > 0).alias("flagged_shipments"),
            F.sum("anomaly_count").cast("long").alias("claims"),
            _sum("total_recoverable_usd").alias("total_recoverable_usd"),
            _sum("billed_total_all_lines_usd").alias("billed_total_all_lines_usd"),
        )
    )


def dispute_letter_batches(anomalies: DataFrame) -> DataFrame:
    """Claims and recoverable dollars per primary invoice number, dispute priority and anomaly code."""
    return anomalies.groupBy("primary_invoice_number", "dispute_priority", "anomaly_code").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("recoverable_usd").cast("decimal(28,2)").alias("recoverable_usd"),
    )


def weekly_recovery_by_gate(anomalies: DataFrame) -> DataFrame:
    """Claims and recoverable dollars per scan week (Monday start) and anomaly code."""
    # dayofweek: Sunday=1 ... Saturday=7; days since Monday = (dayofweek + 5) % 7.
    since_monday = (F.dayofweek("scan_date") + F.lit(5)) % F.lit(7)
    monday = F.date_sub(F.col("scan_date"), since_monday)
    return (
        anomalies.withColumn("scan_week_start", monday)
        .groupBy("scan_week_start", "anomaly_code")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            zero_if_null(_sum("recoverable_usd"), schemas.TOTAL).alias("recoverable_usd"),
        )
    )


def service_zone_scorecard(recon: DataFrame) -> DataFrame:
    """Billing accuracy per purchased service and derived zone over audited shipments."""
    return (
        recon.filter(F.col("audit_status").isin(CLEAN, ANOMALY_DETECTED))
        .groupBy("service_level", "zone")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            _count_true(F.col("audit_status") == F.lit(ANOMALY_DETECTED)).alias("flagged_shipments"),
            _sum("expected_total_cost_usd").alias("expected_total_cost_usd"),
            _sum("billed_total_all_lines_usd").alias("billed_total_all_lines_usd"),
            _sum("total_recoverable_usd").alias("total_recoverable_usd"),
        )
    )


def weight_variance_quantiles(recon: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of billed-minus-billable weight per service."""
    q = F.percentile_approx(
        F.col("weight_variance_lbs"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    agg = (
        recon.filter(F.col("weight_variance_lbs").isNotNull())
        .groupBy("service_level")
        .agg(F.count(F.lit(1)).alias("shipments"), q.alias("q"))
    )
    return agg.select(
        "service_level",
        "shipments",
        F.col("q")[0].cast(schemas.AMOUNT).alias("p50_lbs"),
        F.col("q")[1].cast(schemas.AMOUNT).alias("p90_lbs"),
        F.col("q")[2].cast(schemas.AMOUNT).alias("p99_lbs"),
    )


def rating_gaps(recon: DataFrame) -> DataFrame:
    """Unrated packages per carrier, service and first missing contract fact."""
    reason = (
        F.when(F.col("contract_id").isNull(), F.lit(GAP_NO_CONTRACT))
        .when(F.col("zone").isNull(), F.lit(GAP_NO_ZONE))
        .when(F.col("rating_weight_lbs").isNull(), F.lit(GAP_NO_WEIGHT))
        .otherwise(F.lit(GAP_NO_RATE))
    )
    return (
        recon.filter(~F.col("has_rate_card_match"))
        .withColumn("gap_reason", reason)
        .groupBy("carrier_code", "service_level", "gap_reason")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            _count_true(F.col("has_carrier_invoice")).alias("invoiced_shipments"),
            zero_if_null(_sum("billed_total_all_lines_usd"), schemas.TOTAL).alias(
                "billed_total_all_lines_usd"
            ),
        )
    )


def fee_code_audit(ruled_fees: DataFrame) -> DataFrame:
    """Billed, authorized and unauthorized fee dollars per staged fee code."""
    amount = F.col("accessorial_amount_usd")
    agg = ruled_fees.groupBy("accessorial_code").agg(
        F.max(F.col("authorization_rule").isNotNull()).alias("in_tariff"),
        F.count(F.lit(1)).alias("fee_lines"),
        F.sum(amount).alias("billed"),
        F.sum(F.when(F.col("is_authorized"), amount)).alias("authorized"),
        _count_true(
            amount.isNotNull()
            & F.col("contract_amount_usd").isNotNull()
            & (amount != F.col("contract_amount_usd"))
        ).alias("off_tariff_lines"),
    )
    billed = zero_if_null("billed", "decimal(22,2)")
    authorized = zero_if_null("authorized", "decimal(22,2)")
    return agg.select(
        "accessorial_code",
        "in_tariff",
        "fee_lines",
        billed.alias("billed_usd"),
        authorized.alias("authorized_usd"),
        (billed - authorized).cast("decimal(22,2)").alias("unauthorized_usd"),
        "off_tariff_lines",
    )


def top_recoverable_shipments(recon: DataFrame, limit: int = TOP_RECOVERABLE_LIMIT) -> DataFrame:
    """The shipments with the largest recoverable dollars, ranked without ties.

    The limit is applied per task first and then merged (a top-k, not a sort of
    the whole table), so only limit rows per task reach the final ranking.
    """
    order = [F.col("total_recoverable_usd").desc(), F.col("tracking_id").asc()]
    top = (
        recon.filter(F.col("total_recoverable_usd") > 0)
        .select(
            "tracking_id",
            "package_id",
            "primary_invoice_number",
            "anomaly_codes",
            "dispute_priority",
            "total_recoverable_usd",
        )
        .orderBy(*order)
        .limit(limit)
    )
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank",
        "tracking_id",
        "package_id",
        "primary_invoice_number",
        "anomaly_codes",
        "dispute_priority",
        "total_recoverable_usd",
    )


def fuel_week_audit(recon: DataFrame) -> DataFrame:
    """Billed against contract fuel surcharge per fuel-index week of the scan date."""
    return (
        recon.filter(F.col("has_carrier_invoice"))
        .groupBy("fuel_index_week_start_date")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            zero_if_null(_sum("billed_fuel_surcharge_usd"), schemas.TOTAL).alias("billed_fuel_usd"),
            zero_if_null(_sum("expected_fuel_surcharge_usd"), schemas.TOTAL).alias("expected_fuel_usd"),
            zero_if_null(_sum("fuel_surcharge_variance_usd"), schemas.TOTAL).alias("fuel_variance_usd"),
            _count_true(F.col("is_fuel_surcharge_overcharge")).alias("overcharged_shipments"),
        )
    )


def invoice_size_estimate(lines: DataFrame) -> DataFrame:
    """Lines, dollars and distinct packages per invoice number.

    Most invoice numbers bill few packages, so lines are summed per package and
    invoice first and then counted; a sketch for each of very many invoices would
    take far more memory. Both steps combine map-side, so a bulk invoice holding a
    large share of all lines never gathers its ids in one task.
    """
    packages = lines.groupBy("invoice_number", "tracking_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("billed_total_usd").alias("usd")
    )
    return packages.groupBy("invoice_number").agg(
        F.sum("lines").alias("billed_lines"),
        zero_if_null(F.sum("usd"), "decimal(22,2)").alias("billed_total_usd"),
        F.count("tracking_id").alias("approx_packages"),
    )


def late_delivery_by_lane(recon: DataFrame) -> DataFrame:
    """Late guaranteed deliveries and refunds per origin warehouse, destination ZIP3 and service.

    Over invoiced, refund-eligible shipments: how many were billed, how many
    missed the guarantee plus grace, the refund dollars, and the average hours
    late of the late ones, so the lanes where the carrier misses commitments
    stand out.
    """
    late = F.col("is_sla_delivery_failure")
    return (
        recon.filter(F.col("has_carrier_invoice") & F.col("is_gsr_eligible"))
        .withColumn("dest_zip3", F.substring(F.col("dest_zip"), 1, 3))
        .groupBy("origin_warehouse", "dest_zip3", "service_level")
        .agg(
            F.count(F.lit(1)).alias("eligible_shipments"),
            _count_true(late).alias("late_shipments"),
            zero_if_null(F.sum(F.when(late, F.col("gsr_refund_usd"))), schemas.TOTAL).alias("refund_usd"),
            F.avg(F.when(late, F.col("delivery_variance_hours"))).cast(schemas.AMOUNT).alias("avg_hours_late"),
        )
    )


def base_rate_drift_by_week(recon: DataFrame) -> DataFrame:
    """Billed against contract base rate per purchased service, derived zone and invoice week.

    Over invoiced, rated shipments, grouped by the Monday of the primary invoice
    date: billed and contract base dollars, their difference, and how many
    primary lines were billed above the rate card at all. A rise that starts on
    one week across many zones is the mark of a rate increase applied early.
    """
    since_monday = (F.dayofweek("primary_invoice_date") + F.lit(5)) % F.lit(7)
    diff = F.col("billed_base_rate_usd") - F.col("contract_base_rate_usd")
    return (
        recon.filter(F.col("has_carrier_invoice") & F.col("has_rate_card_match"))
        .withColumn("invoice_week_start", F.date_sub(F.col("primary_invoice_date"), since_monday))
        .groupBy("service_level", "zone", "invoice_week_start")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            zero_if_null(_sum("billed_base_rate_usd"), schemas.TOTAL).alias("billed_base_usd"),
            zero_if_null(_sum("contract_base_rate_usd"), schemas.TOTAL).alias("contract_base_usd"),
            zero_if_null(F.sum(diff).cast(schemas.TOTAL), schemas.TOTAL).alias("base_variance_usd"),
            _count_true(diff > 0).alias("billed_above_card"),
        )
    )
