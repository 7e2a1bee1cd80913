"""Expected cost, recovery attribution, status and dispute priority.

Every recoverable dollar is attributed to exactly one part: a late premium
parcel's refund supersedes its base and fuel variances, fees are recovered
from the primary invoice, and everything billed beyond the primary line is
duplicate exposure. Tolerances move flags only, never dollars.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcel_audit.functions.columns import dec, round2, zero_if_null
from parcel_audit.operators import findings

# Audit statuses, first matching rule wins.
AWAITING_INVOICE = "AWAITING_INVOICE"
UNRATEABLE = "UNRATEABLE_NO_TARIFF_MATCH"
ANOMALY_DETECTED = "ANOMALY_DETECTED"
CLEAN = "CLEAN"
AUDIT_STATUSES = (AWAITING_INVOICE, UNRATEABLE, ANOMALY_DETECTED, CLEAN)

# Dispute priorities and their dollar thresholds.
REVIEW = "REVIEW"
NONE = "NONE"
P4 = "P4_NO_COST_VARIANCE"
P1 = "P1_FILE_IMMEDIATELY"
P2 = "P2_FILE_WEEKLY_BATCH"
P3 = "P3_AGGREGATE_FOR_QBR"
DISPUTE_PRIORITIES = (REVIEW, NONE, P4, P1, P2, P3)
P1_THRESHOLD_USD = "25.00"
P2_THRESHOLD_USD = "10.00"

RECOVERY_PARTS = [
    "gsr_refund_usd",
    "base_rate_recovery_usd",
    "fuel_recovery_usd",
    "accessorial_recovery_usd",
    "duplicate_recovery_usd",
]


def _c(name: str) -> Column:
    return F.col(name)


def expected_total_cost() -> dict[str, Column]:
    """Contract base + expected fuel + authorized fees on the primary invoice, NULLs as 0."""
    return {
        "expected_total_cost_usd": round2(
            zero_if_null("contract_base_rate_usd")
            + zero_if_null("expected_fuel_surcharge_usd")
            + zero_if_null("authorized_accessorial_usd")
        )
    }


def attribute_recovery() -> dict[str, Column]:
    """Split recoverable dollars into refund, base, fuel, fees and duplicates."""
    late = _c("is_sla_delivery_failure")
    zero = dec("0.00")
    return {
        "gsr_refund_usd": round2(
            F.when(
                late, zero_if_null("billed_base_rate_usd") + zero_if_null("billed_fuel_surcharge_usd")
            ).otherwise(zero)
        ),
        "base_rate_recovery_usd": round2(
            F.when(late, zero).otherwise(F.greatest(zero_if_null("base_rate_variance_usd"), zero))
        ),
        "fuel_recovery_usd": round2(
            F.when(late, zero).otherwise(F.greatest(zero_if_null("fuel_surcharge_variance_usd"), zero))
        ),
        "accessorial_recovery_usd": zero_if_null("unauthorized_accessorial_usd"),
        "duplicate_recovery_usd": zero_if_null("duplicate_billed_amount_usd"),
    }


def total_variance() -> dict[str, Column]:
    """Everything billed on all lines minus the expected total cost."""
    return {
        "total_variance_usd": round2(
            zero_if_null("billed_total_all_lines_usd") - _c("expected_total_cost_usd")
        )
    }


def codes_and_count() -> dict[str, Column]:
    return {"anomaly_codes": findings.anomaly_codes(), "anomaly_count": findings.anomaly_count()}


def total_recoverable() -> dict[str, Column]:
    total = _c(RECOVERY_PARTS[0])
    for part in RECOVERY_PARTS[1:]:
        total = total + _c(part)
    return {"total_recoverable_usd": round2(total)}


def audit_status() -> Column:
    return (
        F.when(~_c("has_carrier_invoice"), F.lit(AWAITING_INVOICE))
        .when(~_c("has_rate_card_match"), F.lit(UNRATEABLE))
        .when(_c("anomaly_count") > 0, F.lit(ANOMALY_DETECTED))
        .otherwise(F.lit(CLEAN))
    )


def dispute_priority() -> Column:
    total = _c("total_recoverable_usd")
    return (
        F.when(~_c("has_carrier_invoice") | ~_c("has_rate_card_match"), F.lit(REVIEW))
        .when(_c("anomaly_count") == 0, F.lit(NONE))
        .when(total <= dec("0"), F.lit(P4))
        .when(total >= dec(P1_THRESHOLD_USD), F.lit(P1))
        .when(total >= dec(P2_THRESHOLD_USD), F.lit(P2))
        .otherwise(F.lit(P3))
    )


def outcome() -> dict[str, Column]:
    return {"audit_status": audit_status(), "dispute_priority": dispute_priority()}
