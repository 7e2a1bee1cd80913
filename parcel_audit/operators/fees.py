"""Accessorial fee rulings.

A fee is judged on its tariff rule and the package's delivery point only; the
billed amount is never compared with the tariff amount, and the carrier is
not part of the tariff join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcel_audit import schemas
from parcel_audit.functions.columns import LIST_SEPARATOR, dec, joined_sorted

# Authorization rules a tariff row may name.
RULE_ALWAYS = "ALWAYS"
RULE_RESIDENTIAL = "DEST_ADDRESS_TYPE_RESIDENTIAL"
RULE_NOT_CASS_VALIDATED = "DEST_ADDRESS_NOT_CASS_VALIDATED"
AUTHORIZATION_RULES = (RULE_ALWAYS, RULE_RESIDENTIAL, RULE_NOT_CASS_VALIDATED)

# Fee codes with their own findings under gate 3.
RESIDENTIAL_CODE = "RESIDENTIAL"
ADDRESS_CORRECTION_CODE = "ADDRESS_CORRECTION"
RESIDENTIAL_ADDRESS = "RESIDENTIAL"


def is_authorized_sql(rule: str, address_type: str, cass_validated: str) -> str:
    """The authorization rule as SQL text over the given column expressions.

    True only when the rule's condition holds; unknown rules and NULL facts give false.
    """
    return (
        f"coalesce(CASE WHEN {rule} = '{RULE_ALWAYS}' THEN true "
        f"WHEN {rule} = '{RULE_RESIDENTIAL}' THEN {address_type} = '{RESIDENTIAL_ADDRESS}' "
        f"WHEN {rule} = '{RULE_NOT_CASS_VALIDATED}' THEN NOT {cass_validated} END, false)"
    )


def is_authorized(rule: str, address_type: str, cass_validated: str) -> Column:
    return F.expr(is_authorized_sql(rule, address_type, cass_validated))


def attach_fee_tariff(fees: DataFrame, tariff: DataFrame) -> DataFrame:
    """Tariff amount and rule of the fee code; unknown codes get NULL for both."""
    return fees.join(tariff, "accessorial_code", "left")


def attach_delivery_point(fees: DataFrame, scans: DataFrame) -> DataFrame:
    """Address type and postal validation of the scanned package the fee bills."""
    point = scans.select("tracking_id", "dest_address_type", "is_dest_address_cass_validated")
    return fees.join(point, "tracking_id", "left")


def authorize_fees(fees: DataFrame, tariff: DataFrame, scans: DataFrame) -> DataFrame:
    """Each fee line with its rule, delivery point and authorization ruling."""
    return (
        fees.transform(lambda d: attach_fee_tariff(d, tariff))
        .transform(lambda d: attach_delivery_point(d, scans))
        .withColumn(
            "is_authorized",
            is_authorized("authorization_rule", "dest_address_type", "is_dest_address_cass_validated"),
        )
    )


def _sum_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("accessorial_amount_usd")).otherwise(dec("0")))


def rollup_fees(ruled: DataFrame) -> DataFrame:
    """Fee rulings rolled up per (tracking id, invoice number); the channel is ignored."""
    unauthorized = ~F.col("is_authorized")
    residential = unauthorized & (F.col("accessorial_code") == F.lit(RESIDENTIAL_CODE))
    correction = unauthorized & (F.col("accessorial_code") == F.lit(ADDRESS_CORRECTION_CODE))
    codes = F.collect_set(F.when(unauthorized, F.col("accessorial_code")))
    return ruled.groupBy("tracking_id", "invoice_number").agg(
        F.count(F.lit(1)).alias("accessorial_line_count"),
        F.sum("accessorial_amount_usd").cast(schemas.AMOUNT).alias("billed_accessorial_usd"),
        _sum_if(F.col("is_authorized")).cast(schemas.AMOUNT).alias("authorized_accessorial_usd"),
        _sum_if(unauthorized).cast(schemas.AMOUNT).alias("unauthorized_accessorial_usd"),
        F.coalesce(F.bool_or(residential), F.lit(False)).alias("is_unauthorized_residential_fee"),
        _sum_if(residential).cast(schemas.AMOUNT).alias("unauthorized_residential_fee_usd"),
        F.coalesce(F.bool_or(correction), F.lit(False)).alias(
            "is_unauthorized_address_correction_fee"
        ),
        _sum_if(correction).cast(schemas.AMOUNT).alias("unauthorized_address_correction_fee_usd"),
        F.when(F.size(codes) > 0, joined_sorted(codes)).alias("unauthorized_accessorial_codes"),
    )


# ---- rulings over per-code fee summaries ------------------------------------
#
# The reconciliation does not join fee lines to scans. Fees are first summed per
# (tracking id, invoice number, fee code), which is exact because every line of
# one code on one package shares its rule and its delivery point. The primary
# invoice's code summaries then travel with the primary line and are ruled once
# the package's delivery point is at hand.

FEE_CODE_SUMMARY = "struct<accessorial_code:string,lines:bigint,amount:decimal(22,2),rule:string>"


def summarize_fee_codes(fees: DataFrame, tariff: DataFrame) -> DataFrame:
    """(tracking id, invoice number, code) with line count, amount and tariff rule."""
    per_code = fees.groupBy("tracking_id", "invoice_number", "accessorial_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("accessorial_amount_usd").alias("amount"),
    )
    return per_code.join(tariff.select("accessorial_code", "authorization_rule"), "accessorial_code", "left")


def fee_code_struct() -> Column:
    return F.struct(
        F.col("accessorial_code"),
        F.col("lines").cast("long").alias("lines"),
        F.col("amount").cast("decimal(22,2)").alias("amount"),
        F.col("authorization_rule").alias("rule"),
    )


def rule_fee_summaries(summaries: str, address_type: str, cass_validated: str) -> dict[str, Column]:
    """Fee columns of one invoice from its per-code summaries and the delivery point.

    Arguments are SQL column expressions. An absent or empty summary list gives
    0 dollars, false flags and NULL codes, as for an invoice line with no fee lines.
    """
    items = f"coalesce({summaries}, CAST(array() AS array<{FEE_CODE_SUMMARY}>))"
    authorized = is_authorized_sql("e.rule", address_type, cass_validated)
    unauthorized = f"NOT {authorized}"
    residential = f"({unauthorized} AND e.accessorial_code = '{RESIDENTIAL_CODE}')"
    correction = f"({unauthorized} AND e.accessorial_code = '{ADDRESS_CORRECTION_CODE}')"

    def total(pred: str | None) -> str:
        chosen = f"filter({items}, e -> {pred})" if pred else items
        return (
            f"CAST(aggregate({chosen}, CAST(0 AS DECIMAL(28,2)), "
            f"(acc, e) -> CAST(acc + coalesce(e.amount, 0) AS DECIMAL(28,2))) AS DECIMAL(18,2))"
        )

    codes = (
        f"array_sort(array_distinct(array_compact(transform(filter({items}, e -> {unauthorized}), "
        f"e -> e.accessorial_code))))"
    )
    text = {
        "billed_accessorial_usd": total(None),
        "authorized_accessorial_usd": total(authorized),
        "unauthorized_accessorial_usd": total(unauthorized),
        "is_unauthorized_residential_fee": f"exists({items}, e -> {residential})",
        "unauthorized_residential_fee_usd": total(residential),
        "is_unauthorized_address_correction_fee": f"exists({items}, e -> {correction})",
        "unauthorized_address_correction_fee_usd": total(correction),
        "unauthorized_accessorial_codes": f"CASE WHEN size({codes}) > 0 THEN array_join({codes}, '{LIST_SEPARATOR}') END",
    }
    return {name: F.expr(expr) for name, expr in text.items()}
