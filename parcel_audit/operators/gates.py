"""The audit gates, as column expressions over a reconciliation row.

Every threshold test is a strict greater-than on exact decimals and only
overcharges fire. A NULL input makes the flag false and leaves the variance
NULL. Gates are independent, so a shipment can fail several.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcel_audit import schemas
from parcel_audit.config import AuditConfig
from parcel_audit.functions.columns import dec, false_if_null, round2, zero_if_null

SECONDS_PER_HUNDREDTH_HOUR = 36

# Fee findings of the primary invoice as billed; the gates below restate them
# with NULL (no invoice line) as false and 0. The billed values are read under
# this prefix so the restated columns can keep the plain names.
BILLED_PREFIX = "billed_"
BILLED_FEE_FINDINGS = (
    "is_unauthorized_residential_fee",
    "unauthorized_residential_fee_usd",
    "is_unauthorized_address_correction_fee",
    "unauthorized_address_correction_fee_usd",
)


def _billed(name: str) -> Column:
    return F.col(BILLED_PREFIX + name)


def _c(name: str) -> Column:
    return F.col(name)


def gate_weight_inflation(cfg: AuditConfig) -> dict[str, Column]:
    """Gate 1: billed weight minus billable weight (before the ceiling) above the tolerance."""
    diff = _c("billed_weight_lbs") - _c("billable_weight_expected_lbs")
    return {
        "weight_variance_lbs": round2(diff),
        "is_weight_inflation": false_if_null(diff > dec(cfg.weight_variance_tolerance_lbs)),
    }


def gate_base_rate(cfg: AuditConfig) -> dict[str, Column]:
    """Gate 2: billed base minus contract base above the base tolerance."""
    diff = _c("billed_base_rate_usd") - _c("contract_base_rate_usd")
    return {
        "base_rate_variance_usd": round2(diff),
        "is_base_rate_overcharge": false_if_null(diff > dec(cfg.base_rate_variance_tolerance_usd)),
    }


def gate_fuel_surcharge(cfg: AuditConfig) -> dict[str, Column]:
    """Billed fuel minus expected fuel above the fuel tolerance; informational, no code."""
    diff = _c("billed_fuel_surcharge_usd") - _c("expected_fuel_surcharge_usd")
    return {
        "fuel_surcharge_variance_usd": round2(diff),
        "is_fuel_surcharge_overcharge": false_if_null(diff > dec(cfg.fuel_variance_tolerance_usd)),
    }


def gate_residential_fee() -> dict[str, Column]:
    """Gate 3: unauthorized residential fee on the primary invoice."""
    return {
        "is_unauthorized_residential_fee": false_if_null(_billed("is_unauthorized_residential_fee")),
        "unauthorized_residential_fee_usd": zero_if_null(_billed("unauthorized_residential_fee_usd")),
    }


def gate_address_correction_fee() -> dict[str, Column]:
    """Gate 3: unauthorized address-correction fee on the primary invoice."""
    return {
        "is_unauthorized_address_correction_fee": false_if_null(
            _billed("is_unauthorized_address_correction_fee")
        ),
        "unauthorized_address_correction_fee_usd": zero_if_null(
            _billed("unauthorized_address_correction_fee_usd")
        ),
    }


def gate_other_fees() -> dict[str, Column]:
    """Gate 3: unauthorized fees beyond residential and address correction."""
    rest = (
        zero_if_null("unauthorized_accessorial_usd")
        - zero_if_null(_billed("unauthorized_residential_fee_usd"))
        - zero_if_null(_billed("unauthorized_address_correction_fee_usd"))
    )
    return {
        "unauthorized_other_accessorial_usd": round2(rest),
        "is_unauthorized_other_accessorial": false_if_null(rest > dec("0")),
    }


def gate_duplicate_billing() -> dict[str, Column]:
    """Gate 4: more than one distinct invoice number, or more than one channel."""
    return {
        "is_duplicate_billing_collision": false_if_null(
            (_c("distinct_invoice_number_count") > 1) | (_c("distinct_source_channel_count") > 1)
        )
    }


def hours_between(start: Column, end: Column) -> Column:
    """Signed hours from start to end, exact, rounded half away from zero to 2 places.

    The difference of zone-free timestamps is an interval that no session time
    zone or daylight-saving rule can move.
    """
    seconds = (end - start).cast("interval second").cast("decimal(20,6)")
    hundredths = F.round(seconds / F.lit(SECONDS_PER_HUNDREDTH_HOUR).cast("decimal(2,0)"), 0)
    return (hundredths / F.lit(100).cast("decimal(3,0)")).cast(schemas.AMOUNT)


def gate_late_delivery(cfg: AuditConfig) -> dict[str, Column]:
    """Gate 5: refund-eligible and delivered after the commitment plus grace."""
    actual = _c("actual_delivery_timestamp")
    due = _c("guaranteed_delivery_timestamp")
    return {
        "delivery_variance_hours": hours_between(due, actual),
        "is_sla_delivery_failure": false_if_null(
            _c("is_gsr_eligible") & (actual > due + F.make_dt_interval(mins=F.lit(cfg.sla_grace_minutes)))
        ),
    }


def flag_billing_mismatch() -> dict[str, Column]:
    """Billed service or zone differs from the purchased service or derived zone (not NULL-safe)."""
    return {
        "is_service_level_mismatch": false_if_null(_c("service_level_billed") != _c("service_level")),
        "is_zone_mismatch": false_if_null(_c("zone_billed") != _c("zone")),
    }


def all_gates(cfg: AuditConfig) -> list[dict[str, Column]]:
    """Gate column groups in output order; each group only reads earlier columns."""
    return [
        gate_weight_inflation(cfg),
        gate_base_rate(cfg),
        gate_fuel_surcharge(cfg),
        gate_residential_fee(),
        gate_address_correction_fee(),
        gate_other_fees(),
        gate_duplicate_billing(),
        gate_late_delivery(cfg),
        flag_billing_mismatch(),
    ]
