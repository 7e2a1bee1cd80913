"""The seven coded findings, defined once.

Each finding names its flag, gate, anomaly code, recoverable dollars and the
evidence sentence a dispute cites. The reconciliation's code string and count
and the claims table are all derived from this one list, so they cannot
drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcel_audit import schemas
from parcel_audit.functions.columns import LIST_SEPARATOR, dec, round2, text

# One label per gate number.
GATE_NAMES = {
    1: "Gate 1 - billed weight above contractual billable weight",
    2: "Gate 2 - base rate above the contract rate card",
    3: "Gate 3 - accessorial fee the contract does not authorize",
    4: "Gate 4 - package billed more than once",
    5: "Gate 5 - guaranteed delivery missed",
}


@dataclass(frozen=True)
class Finding:
    flag: str
    gate_number: int
    anomaly_code: str
    amount: Callable[[], Column]
    evidence: Callable[[], Column]


def _c(name: str) -> Column:
    return F.col(name)


def _sentence(*parts) -> Column:
    """Concatenate text and facts; one NULL fact makes the whole sentence NULL."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else text(p) for p in parts])


FINDINGS: list[Finding] = [
    Finding(
        "is_weight_inflation",
        1,
        "WEIGHT_INFLATION",
        lambda: dec("0.00"),
        lambda: _sentence(
            "Billed weight ", _c("billed_weight_lbs"), " lb; warehouse scale weight ",
            _c("actual_scale_weight_lbs"), " lb; dimensional weight ", _c("dim_weight_lbs"),
            " lb from ", _c("package_length_in"), " x ", _c("package_width_in"), " x ",
            _c("package_height_in"), " in at divisor ", _c("dim_divisor"),
            "; contractual billable weight ", _c("billable_weight_expected_lbs"),
            " lb, so the bill is ", _c("weight_variance_lbs"), " lb heavy.",
        ),
    ),
    Finding(
        "is_base_rate_overcharge",
        2,
        "BASE_RATE_OVERCHARGE",
        lambda: _c("base_rate_recovery_usd") + _c("fuel_recovery_usd"),
        lambda: _sentence(
            "Billed base rate $", _c("billed_base_rate_usd"), " for ", _c("service_level"),
            " zone ", _c("zone"), " at ", _c("rating_weight_lbs"), " lb (tier ",
            _c("weight_tier_min_lbs"), "-", _c("weight_tier_max_lbs"), " lb) where contract ",
            _c("contract_id"), " sets $", _c("contract_base_rate_usd"), ", a variance of $",
            _c("base_rate_variance_usd"), "; fuel billed $", _c("billed_fuel_surcharge_usd"),
            " against $", _c("expected_fuel_surcharge_usd"), " expected for the week of ",
            _c("fuel_index_week_start_date"), " at rate ", _c("fuel_surcharge_pct"), ".",
        ),
    ),
    Finding(
        "is_unauthorized_residential_fee",
        3,
        "UNAUTHORIZED_RESIDENTIAL_FEE",
        lambda: _c("unauthorized_residential_fee_usd"),
        lambda: _sentence(
            "Residential surcharge of $", _c("unauthorized_residential_fee_usd"),
            " billed for delivery to ZIP ", _c("dest_zip"),
            ", which the warehouse recorded as a ", _c("dest_address_type"), " address.",
        ),
    ),
    Finding(
        "is_unauthorized_address_correction_fee",
        3,
        "UNAUTHORIZED_ADDRESS_CORRECTION_FEE",
        lambda: _c("unauthorized_address_correction_fee_usd"),
        lambda: _sentence(
            "Address correction fee of $", _c("unauthorized_address_correction_fee_usd"),
            " billed for delivery to ZIP ", _c("dest_zip"),
            "; postal validation of that address before shipping: ",
            _c("is_dest_address_cass_validated"), ".",
        ),
    ),
    Finding(
        "is_unauthorized_other_accessorial",
        3,
        "UNAUTHORIZED_ACCESSORIAL_OTHER",
        lambda: _c("unauthorized_other_accessorial_usd"),
        lambda: _sentence(
            "Fees of $", _c("unauthorized_other_accessorial_usd"),
            " billed outside the contract tariff; unauthorized fee codes on the invoice: ",
            F.coalesce(_c("unauthorized_accessorial_codes"), F.lit("unspecified")), ".",
        ),
    ),
    Finding(
        "is_duplicate_billing_collision",
        4,
        "DUPLICATE_BILLING_COLLISION",
        lambda: _c("duplicate_recovery_usd"),
        lambda: _sentence(
            "Billed on ", _c("billed_line_count"), " lines through ",
            _c("distinct_source_channel_count"), " channels under ",
            _c("distinct_invoice_number_count"), " invoice numbers (invoices ",
            _c("all_invoice_numbers"), "; channels ", _c("all_source_channels"),
            "); all lines total $", _c("billed_total_all_lines_usd"), " against $",
            _c("billed_total_usd"), " on the first bill, $", _c("duplicate_recovery_usd"),
            " billed in excess.",
        ),
    ),
    Finding(
        "is_sla_delivery_failure",
        5,
        "SLA_DELIVERY_FAILURE_REFUND",
        lambda: _c("gsr_refund_usd"),
        lambda: _sentence(
            _c("service_level"), " guarantees delivery within ", _c("guaranteed_transit_hours"),
            " hours: departed the dock ", _c("dock_departure_timestamp"), ", due ",
            _c("guaranteed_delivery_timestamp"), ", delivered ", _c("actual_delivery_timestamp"),
            ", ", _c("delivery_variance_hours"), " hours late; refund of base and fuel $",
            _c("gsr_refund_usd"), ".",
        ),
    ),
]

ANOMALY_CODES = [f.anomaly_code for f in FINDINGS]


def anomaly_codes() -> Column:
    """Codes of the true flags, in gate order, joined by the separator; '' when none."""
    return F.concat_ws(LIST_SEPARATOR, *[F.when(_c(f.flag), F.lit(f.anomaly_code)) for f in FINDINGS])


def anomaly_count() -> Column:
    total = F.lit(0)
    for f in FINDINGS:
        total = total + F.when(_c(f.flag), F.lit(1)).otherwise(F.lit(0))
    return total.cast("int")


def claim_struct(f: Finding) -> Column:
    return F.struct(
        F.lit(f.gate_number).alias("gate_number"),
        F.lit(f.anomaly_code).alias("anomaly_code"),
        F.lit(GATE_NAMES[f.gate_number]).alias("gate_name"),
        round2(f.amount(), schemas.AMOUNT).alias("recoverable_usd"),
        f.evidence().alias("dispute_evidence"),
    )


def unpivot_findings(recon: DataFrame, *keep: str) -> DataFrame:
    """One claim row per true flag, in a single pass over the shipment rows."""
    claims = F.filter(
        F.array(*[F.when(_c(f.flag), claim_struct(f)) for f in FINDINGS]),
        lambda c: c.isNotNull(),
    )
    return recon.select(*keep, F.inline(claims))


def claims_for(recon: DataFrame, code: str) -> DataFrame:
    """Claim rows of one finding: (tracking_id, gate_number, anomaly_code, gate_name, recoverable_usd, dispute_evidence)."""
    (f,) = [x for x in FINDINGS if x.anomaly_code == code]
    return recon.filter(_c(f.flag)).select("tracking_id", F.inline(F.array(claim_struct(f))))
