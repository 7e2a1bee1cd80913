"""Data-quality checks. Each returns its violations; an empty result means pass.

They run over production-sized relations, so each is a distributed job:
NULL counts for all columns of a relation come from one aggregate pass,
uniqueness and accepted values from a grouped count, relationships from an
anti join, and the accounting assertions from filters over the shipment rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcel_audit import schemas
from parcel_audit.functions.columns import LIST_SEPARATOR, dec, round2, zero_if_null
from parcel_audit.operators import findings
from parcel_audit.operators.recovery import CLEAN, RECOVERY_PARTS

CENT = "0.01"


def _union(parts: list[DataFrame]) -> DataFrame:
    """Bag union of many frames, paired up as a balanced tree.

    Each union is analysed when it is built, so joining the parts pairwise
    keeps the analysis work near n log n instead of n squared.
    """
    level = list(parts)
    while len(level) > 1:
        level = [
            level[i].unionByName(level[i + 1]) if i + 1 < len(level) else level[i]
            for i in range(0, len(level), 2)
        ]
    return level[0]


def check_not_null(df: DataFrame, relation: str, columns: list[str]) -> DataFrame:
    """(relation, column_name, null_rows) for every listed column, passing ones included."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows")) for c in columns]
    )
    return counts.select(F.lit(relation).alias("relation"), F.inline(pairs))


def check_unique(df: DataFrame, relation: str, column: str) -> DataFrame:
    """(relation, column_name, value, occurrences) for non-NULL values seen more than once.

    Nearly all values are unique, so they are first counted by a hash. Only values whose
    hash repeats are then counted as text, which keeps long values out of the large count.
    """
    values = df.select(F.col(column).cast("string").alias("value")).filter(F.col("value").isNotNull())
    hashed = values.withColumn("hash", F.xxhash64("value"))
    repeated = hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select("hash")
    return (
        hashed.join(repeated, "hash", "left_semi")
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(
            F.lit(relation).alias("relation"),
            F.lit(column).alias("column_name"),
            "value",
            "occurrences",
        )
    )


def check_accepted_values(df: DataFrame, relation: str, column: str, values: list[str]) -> DataFrame:
    """(relation, column_name, value, rows) for non-NULL values outside the list."""
    return (
        df.select(F.col(column).cast("string").alias("value"))
        .filter(F.col("value").isNotNull() & ~F.col("value").isin(values))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit(relation).alias("relation"),
            F.lit(column).alias("column_name"),
            "value",
            "rows",
        )
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """(column_name, value, rows) for non-NULL child values with no equal parent key."""
    keys = parent.select(F.col(key).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
    orphans = child.select(F.col(column).alias("value")).filter(F.col("value").isNotNull())
    return (
        orphans.join(keys, orphans["value"] == keys["_parent_key"], "left_anti")
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(column).alias("column_name"), F.col("value").cast("string"), "rows")
    )


def check_invoice_arithmetic(lines: DataFrame, fees: DataFrame) -> DataFrame:
    """Invoice lines whose total is more than a cent off base + fuel + that invoice's fees."""
    fee_sums = fees.groupBy("tracking_id", "invoice_number").agg(
        F.sum("accessorial_amount_usd").alias("accessorial_usd")
    )
    joined = lines.join(fee_sums, ["tracking_id", "invoice_number"], "left").withColumn(
        "accessorial_usd", zero_if_null("accessorial_usd")
    )
    diff = (
        F.col("billed_total_usd")
        - F.col("billed_base_rate_usd")
        - F.col("billed_fuel_surcharge_usd")
        - F.col("accessorial_usd")
    )
    return joined.filter(F.abs(diff) > dec(CENT)).select(
        "invoice_line_id",
        "tracking_id",
        "invoice_number",
        "source_channel",
        "billed_base_rate_usd",
        "billed_fuel_surcharge_usd",
        "accessorial_usd",
        "billed_total_usd",
        round2(diff).alias("unexplained_usd"),
    )


def check_clean_reconciles(recon: DataFrame) -> DataFrame:
    """Shipments marked clean whose absolute total variance exceeds one cent."""
    return recon.filter(
        (F.col("audit_status") == F.lit(CLEAN)) & (F.abs(F.col("total_variance_usd")) > dec(CENT))
    ).select("tracking_id", "total_variance_usd", "total_recoverable_usd")


def code_count(codes: Column) -> Column:
    """Number of parts of a code string split on the literal separator; '' or NULL is 0."""
    escaped = LIST_SEPARATOR.replace("|", "\\|")
    return F.when(F.coalesce(codes, F.lit("")) == F.lit(""), F.lit(0)).otherwise(
        F.size(F.split(codes, escaped))
    ).cast("int")


def check_codes_match_count(recon: DataFrame) -> DataFrame:
    """Shipments whose code string lists a different number of codes than anomaly_count."""
    return (
        recon.select("tracking_id", "anomaly_codes", "anomaly_count", code_count(F.col("anomaly_codes")).alias("code_count"))
        .filter(~F.col("code_count").eqNullSafe(F.col("anomaly_count")))
    )


def claimed_per_shipment() -> Column:
    """Sum of the recoverable dollars of a shipment's claim rows, computed in the row."""
    total = dec("0.00", "decimal(28,2)")
    for f in findings.FINDINGS:
        total = total + F.when(F.col(f.flag), round2(f.amount())).otherwise(dec("0.00"))
    return total.cast(schemas.TOTAL)


def check_recovery_conserved(recon: DataFrame, anomalies: DataFrame | None = None) -> DataFrame:
    """One row when shipment and claim recoverable totals differ by more than a cent.

    Without an anomalies table, the claims total is computed from the shipment
    rows in the same pass, which equals summing the claim rows.
    """
    if anomalies is None:
        totals = recon.agg(
            F.sum("total_recoverable_usd").cast(schemas.TOTAL).alias("shipment_total_usd"),
            F.sum(claimed_per_shipment()).cast(schemas.TOTAL).alias("claims_total_usd"),
        )
    else:
        amounts = recon.select(
            F.col("total_recoverable_usd").cast(schemas.TOTAL).alias("s"),
            F.lit(None).cast(schemas.TOTAL).alias("c"),
        ).unionByName(
            anomalies.select(
                F.lit(None).cast(schemas.TOTAL).alias("s"),
                F.col("recoverable_usd").cast(schemas.TOTAL).alias("c"),
            )
        )
        totals = amounts.agg(
            F.sum("s").cast(schemas.TOTAL).alias("shipment_total_usd"),
            F.sum("c").cast(schemas.TOTAL).alias("claims_total_usd"),
        )
    totals = totals.select(
        zero_if_null("shipment_total_usd", schemas.TOTAL).alias("shipment_total_usd"),
        zero_if_null("claims_total_usd", schemas.TOTAL).alias("claims_total_usd"),
    )
    diff = (F.col("shipment_total_usd") - F.col("claims_total_usd")).cast(schemas.TOTAL)
    return totals.select("*", diff.alias("unattributed_usd")).filter(
        F.abs(F.col("unattributed_usd")) > dec(CENT)
    )


def check_recovery_not_negative(recon: DataFrame) -> DataFrame:
    """Shipments with a negative recovery component or total."""
    cols = RECOVERY_PARTS + ["total_recoverable_usd"]
    cond = F.lit(False)
    for c in cols:
        cond = cond | (F.col(c) < dec("0"))
    return recon.filter(cond).select("tracking_id", *cols)


def check_rate_card_overlaps(rate_card: DataFrame) -> DataFrame:
    """Pairs of rate-card rows of one carrier, service and zone overlapping in weight and dates.

    Rows are exploded into the whole pounds of their tier and joined on the
    pound, so only rows that share a pound are ever paired.
    """
    rows = rate_card.filter(F.col("weight_tier_min_lbs") <= F.col("weight_tier_max_lbs")).select(
        "carrier_code",
        "service_level",
        "zone",
        "weight_tier_min_lbs",
        "weight_tier_max_lbs",
        "effective_date",
        "expiration_date",
        F.explode(F.sequence("weight_tier_min_lbs", "weight_tier_max_lbs")).alias("pound"),
    )
    a = rows.alias("a")
    b = rows.alias("b")
    keys = ["carrier_code", "service_level", "zone", "pound"]
    a_first = (F.col("a.weight_tier_min_lbs") < F.col("b.weight_tier_min_lbs")) | (
        (F.col("a.weight_tier_min_lbs") == F.col("b.weight_tier_min_lbs"))
        & (F.col("a.effective_date") < F.col("b.effective_date"))
    )
    dates_overlap = (F.col("a.effective_date") <= F.col("b.expiration_date")) & (
        F.col("b.effective_date") <= F.col("a.expiration_date")
    )
    pairs = a.join(b, [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys]).filter(a_first & dates_overlap)
    return pairs.select(
        F.col("a.carrier_code").alias("carrier_code"),
        F.col("a.service_level").alias("service_level"),
        F.col("a.zone").alias("zone"),
        F.col("a.weight_tier_min_lbs").alias("a_tier_min_lbs"),
        F.col("a.effective_date").alias("a_effective_date"),
        F.col("b.weight_tier_min_lbs").alias("b_tier_min_lbs"),
        F.col("b.effective_date").alias("b_effective_date"),
    ).distinct()


def orphan_invoice_lines(lines: DataFrame, scans: DataFrame) -> DataFrame:
    """Invoice lines whose tracking id matches no staged scan."""
    keys = scans.select("tracking_id").filter(F.col("tracking_id").isNotNull())
    return lines.join(keys, "tracking_id", "left_anti").select(
        "invoice_line_id", "tracking_id", "invoice_number", "source_channel", "invoice_date", "billed_total_usd"
    )


def orphan_fee_lines(fees: DataFrame, lines: DataFrame) -> DataFrame:
    """Fee lines whose (tracking id, invoice number) matches no invoice line."""
    keys = lines.select("tracking_id", "invoice_number").distinct()
    return fees.join(keys, ["tracking_id", "invoice_number"], "left_anti").select(
        "accessorial_charge_id", "tracking_id", "invoice_number", "accessorial_code", "accessorial_amount_usd"
    )


def union_all(parts: list[DataFrame]) -> DataFrame:
    return _union(parts)
