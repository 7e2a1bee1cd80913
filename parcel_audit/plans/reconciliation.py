"""The shipment reconciliation: one row per scanned package.

Plan shape, designed for feeds far larger than one machine:

* scans meet the contract through broadcast equi-joins only (no shuffle);
* fee lines are summed per (tracking id, invoice number, code) with map-side
  combine;
* invoice lines and those fee summaries are aggregated per (tracking id,
  invoice number), again combining map-side;
* the invoice groups and the enriched scan rows are aggregated per tracking
  id. This single exchange replaces the left joins of billing onto the scans,
  finds the primary line as a struct minimum, and counts scan rows per key so
  that a repeated tracking id fails the job before anything is written.

A hot key (for example the blank tracking id, or one bulk invoice number) is
pre-aggregated on the map side at each of the three exchanges, so no task
receives its raw rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

from parcel_audit.config import AuditConfig
from parcel_audit.operators import billing, fees as fee_ops, gates, recovery, staging
from parcel_audit.operators.rating import (
    PHYSICAL_TRUTH_COLUMNS,
    ContractLookups,
    contract_expectations,
    physical_truth,
)
from parcel_audit.sources.tables import Contract, Sources

DUPLICATE_KEY_MESSAGE = "tracking_id repeats in the shipment reconciliation; nothing is written"

# The 86 columns of the written table, in order, with their types.
RECONCILIATION_SCHEMA: list[tuple[str, str]] = [
    ("tracking_id", "string"),
    ("package_id", "string"),
    ("carrier_code", "string"),
    ("contract_id", "string"),
    ("service_level", "string"),
    ("origin_warehouse", "string"),
    ("origin_zip", "string"),
    ("dest_zip", "string"),
    ("zone", "int"),
    ("scan_timestamp", "timestamp_ntz"),
    ("scan_date", "date"),
    ("dock_departure_timestamp", "timestamp_ntz"),
    ("actual_scale_weight_lbs", "decimal(10,2)"),
    ("package_length_in", "decimal(10,2)"),
    ("package_width_in", "decimal(10,2)"),
    ("package_height_in", "decimal(10,2)"),
    ("package_volume_cuin", "decimal(14,2)"),
    ("dim_divisor", "int"),
    ("dim_weight_lbs", "decimal(18,2)"),
    ("billable_weight_expected_lbs", "decimal(18,2)"),
    ("rating_weight_lbs", "int"),
    ("billable_weight_basis", "string"),
    ("dest_address_type", "string"),
    ("is_dest_address_cass_validated", "boolean"),
    ("weight_tier_min_lbs", "int"),
    ("weight_tier_max_lbs", "int"),
    ("contract_base_rate_usd", "decimal(12,2)"),
    ("fuel_index_week_start_date", "date"),
    ("fuel_surcharge_pct", "decimal(8,5)"),
    ("expected_fuel_surcharge_usd", "decimal(18,2)"),
    ("has_rate_card_match", "boolean"),
    ("has_fuel_index_match", "boolean"),
    ("guaranteed_transit_hours", "int"),
    ("is_gsr_eligible", "boolean"),
    ("guaranteed_delivery_timestamp", "timestamp_ntz"),
    ("expected_total_cost_usd", "decimal(18,2)"),
    ("primary_invoice_number", "string"),
    ("primary_source_channel", "string"),
    ("primary_invoice_date", "date"),
    ("service_level_billed", "string"),
    ("zone_billed", "int"),
    ("billed_weight_lbs", "decimal(10,2)"),
    ("billed_base_rate_usd", "decimal(12,2)"),
    ("billed_fuel_surcharge_usd", "decimal(12,2)"),
    ("billed_accessorial_usd", "decimal(18,2)"),
    ("billed_total_usd", "decimal(12,2)"),
    ("authorized_accessorial_usd", "decimal(18,2)"),
    ("unauthorized_accessorial_usd", "decimal(18,2)"),
    ("unauthorized_accessorial_codes", "string"),
    ("actual_delivery_timestamp", "timestamp_ntz"),
    ("billed_line_count", "bigint"),
    ("distinct_invoice_number_count", "bigint"),
    ("distinct_source_channel_count", "bigint"),
    ("all_invoice_numbers", "string"),
    ("all_source_channels", "string"),
    ("billed_total_all_lines_usd", "decimal(18,2)"),
    ("duplicate_billed_amount_usd", "decimal(18,2)"),
    ("has_carrier_invoice", "boolean"),
    ("weight_variance_lbs", "decimal(18,2)"),
    ("is_weight_inflation", "boolean"),
    ("base_rate_variance_usd", "decimal(18,2)"),
    ("is_base_rate_overcharge", "boolean"),
    ("fuel_surcharge_variance_usd", "decimal(18,2)"),
    ("is_fuel_surcharge_overcharge", "boolean"),
    ("is_unauthorized_residential_fee", "boolean"),
    ("unauthorized_residential_fee_usd", "decimal(18,2)"),
    ("is_unauthorized_address_correction_fee", "boolean"),
    ("unauthorized_address_correction_fee_usd", "decimal(18,2)"),
    ("unauthorized_other_accessorial_usd", "decimal(18,2)"),
    ("is_unauthorized_other_accessorial", "boolean"),
    ("is_duplicate_billing_collision", "boolean"),
    ("delivery_variance_hours", "decimal(18,2)"),
    ("is_sla_delivery_failure", "boolean"),
    ("is_service_level_mismatch", "boolean"),
    ("is_zone_mismatch", "boolean"),
    ("gsr_refund_usd", "decimal(18,2)"),
    ("base_rate_recovery_usd", "decimal(18,2)"),
    ("fuel_recovery_usd", "decimal(18,2)"),
    ("accessorial_recovery_usd", "decimal(18,2)"),
    ("duplicate_recovery_usd", "decimal(18,2)"),
    ("total_variance_usd", "decimal(18,2)"),
    ("anomaly_codes", "string"),
    ("anomaly_count", "int"),
    ("total_recoverable_usd", "decimal(18,2)"),
    ("audit_status", "string"),
    ("dispute_priority", "string"),
]
RECONCILIATION_COLUMNS = [name for name, _ in RECONCILIATION_SCHEMA]


def reconciliation_schema() -> StructType:
    """The written table's schema."""
    return StructType.fromDDL(", ".join(f"{n} {t}" for n, t in RECONCILIATION_SCHEMA))

# Working columns kept next to the 86 for the component reports.
EXTRA_COLUMNS: list[tuple[str, str]] = [
    ("origin_zip3", "string"),
    ("dest_zip3", "string"),
    ("primary_invoice_line_id", "string"),
    ("primary_invoice_received_at", "timestamp_ntz"),
    ("billed_carrier_code", "string"),
    ("billed_dest_zip", "string"),
    ("primary_delivery_timestamp", "timestamp_ntz"),
    ("first_delivery_timestamp", "timestamp_ntz"),
    ("max_billed_weight_lbs", "decimal(10,2)"),
]


# What the audit's verdict on a package depends on, besides its billing.
VERDICT_FACTS = [
    "tracking_id",
    "service_level",
    "zone",
    "billable_weight_expected_lbs",
    "dest_address_type",
    "is_dest_address_cass_validated",
    "contract_base_rate_usd",
    "expected_fuel_surcharge_usd",
    "has_rate_card_match",
    "is_gsr_eligible",
    "guaranteed_delivery_timestamp",
]

_ONE_SCAN = f"""
    CASE WHEN scan_rows > 1 THEN CAST(raise_error('{DUPLICATE_KEY_MESSAGE}') AS BOOLEAN) ELSE scan_rows = 1 END
"""


@dataclass(frozen=True)
class Staged:
    """Staged relations of one run, shared by every report built from it."""

    scans: DataFrame
    edi: DataFrame
    portal: DataFrame
    lines: DataFrame
    fees: DataFrame
    lookups: ContractLookups


def stage(sources: Sources, contract: Contract, cfg: AuditConfig) -> Staged:
    edi = staging.stage_edi_invoices(sources.edi_invoices, cfg)
    portal = staging.stage_portal_invoices(sources.portal_invoices, cfg)
    return Staged(
        scans=staging.stage_scans(sources.wms_package_scans, cfg),
        edi=edi,
        portal=portal,
        lines=staging.unify_invoice_lines(edi, portal),
        fees=staging.stage_fee_lines(sources.accessorial_charges),
        lookups=ContractLookups.build(contract),
    )


def expected_packages(st: Staged) -> DataFrame:
    """Physical truth with contract expectations: one row per staged scan, no shuffle."""
    return contract_expectations(physical_truth(st.scans, st.lookups), st.lookups)


def _merge_billing(packages: DataFrame, groups: DataFrame, aggregates: list[Column], unique: bool) -> DataFrame:
    """Aggregate invoice groups and scan rows per tracking id (one exchange).

    With ``unique``, a tracking id scanned twice fails the job. The check is the
    row filter itself, so no selection of columns can leave it out.
    """
    # Expressions below are given as SQL text where a plan needs many of them:
    # each is then built on the JVM side in one call.
    scan_fields = [c for c in packages.columns if c != "tracking_id"]
    scan_rows = packages.selectExpr(
        "tracking_id",
        f"struct({', '.join(scan_fields)}) AS scan",
        *[
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in groups.schema.fields
            if f.name != "tracking_id"
        ],
    )
    group_rows = groups.select(
        "*", F.lit(None).cast(scan_rows.schema["scan"].dataType).alias("scan")
    )
    return (
        group_rows.unionByName(scan_rows)
        .groupBy("tracking_id")
        .agg(F.count("scan").alias("scan_rows"), F.first("scan", ignorenulls=True).alias("scan"), *aggregates)
        .filter(_ONE_SCAN if unique else "scan_rows > 0")
    )


def _billed_packages(merged: DataFrame) -> DataFrame:
    """Scan columns and billed columns of packages that have met their billing."""
    cols = billing.billing_columns("scan.dest_address_type", "scan.is_dest_address_cass_validated")
    # The billed line's own carrier and ZIP must not shadow the scanned ones.
    renamed = {"dest_zip": "billed_dest_zip", **{c: gates.BILLED_PREFIX + c for c in gates.BILLED_FEE_FINDINGS}}
    out = [F.col("tracking_id"), F.col("scan_rows"), F.col("scan.*")]
    for name, expr in cols.items():
        out.append(expr.alias(renamed.get(name, name)))
    out.append(F.col("max_billed_weight_lbs"))
    out.append(F.col("first_delivery_timestamp"))
    return merged.select(*out)


def derived_columns(cfg: AuditConfig) -> dict[str, Column]:
    """Expected cost, gates, recovery, codes and outcome, in dependency order.

    They are evaluated in one projection: each expression may refer to the
    names defined before it (lateral column aliases), so the plan is analysed
    once instead of once per layer.
    """
    out: dict[str, Column] = {}
    out.update(recovery.expected_total_cost())
    for group in gates.all_gates(cfg):
        out.update(group)
    out.update(recovery.attribute_recovery())
    out.update(recovery.total_variance())
    out.update(recovery.codes_and_count())
    out.update(recovery.total_recoverable())
    out.update(recovery.outcome())
    return out


def audit_packages(packages: DataFrame, st: Staged, cfg: AuditConfig, unique: bool = True) -> DataFrame:
    """Rated packages with their billing and all derived columns.

    The packages need the columns in VERDICT_FACTS; others are carried along.
    """
    groups = billing.invoice_groups(st.lines, fee_ops.summarize_fee_codes(st.fees, st.lookups.tariff))
    merged = _merge_billing(packages, groups, billing.package_billing_aggregates(), unique)
    return _judged(_billed_packages(merged), cfg)


def audit_by_day(packages: DataFrame, st: Staged, cfg: AuditConfig) -> DataFrame:
    """Rated packages as ``audit_packages`` judges them on their scan date and on each later day that brought lines.

    On each day only the lines received by then count. Packages meet their billing
    once; their days are told apart afterwards, without moving any row again.
    """
    fee_codes = fee_ops.summarize_fee_codes(st.fees, st.lookups.tariff)
    bills = billing.dated_billing(st.lines.where("invoice_received_at IS NOT NULL"), fee_codes)
    merged = _merge_billing(packages, bills, billing.dated_billing_aggregates(), unique=True)
    later = "filter(transform(bills, b -> b.received_date), d -> d > scan.scan_date)"
    days = merged.withColumn("day", F.expr(f"explode(array_distinct(concat(array(scan.scan_date), {later})))"))
    arrived = days.withColumn("bills", F.expr("filter(bills, b -> b.received_date <= day)"))
    billed = [expr.alias(name) for name, expr in billing.billing_from_bills().items()]
    return _judged(_billed_packages(arrived.select("tracking_id", "scan_rows", F.struct("scan.*", "day").alias("scan"), *billed)), cfg)


def _judged(billed: DataFrame, cfg: AuditConfig) -> DataFrame:
    return billed.select("*", *[expr.alias(name) for name, expr in derived_columns(cfg).items()])


def reconcile(st: Staged, cfg: AuditConfig, unique: bool = True) -> DataFrame:
    """All reconciliation columns (the 86 plus working columns), not yet written.

    A repeated tracking id fails the job; with ``unique=False``, for reports on
    faulty data, one of its scans stands for the package.
    """
    return _typed(audit_packages(expected_packages(st), st, cfg, unique))


def reconcile_unbilled(st: Staged, cfg: AuditConfig) -> DataFrame:
    """All reconciliation columns as they are before any invoice or fee line has arrived.

    Without lines there is nothing to match, so the packages are not shuffled. Whether
    tracking ids repeat is for the caller to check.
    """
    packages = expected_packages(st)
    groups = billing.invoice_groups(st.lines, fee_ops.summarize_fee_codes(st.fees, st.lookups.tariff))
    billed = groups.groupBy("tracking_id").agg(*billing.package_billing_aggregates()).drop("tracking_id")
    merged = packages.select(
        "tracking_id",
        F.lit(1).cast("long").alias("scan_rows"),
        F.struct(*[c for c in packages.columns if c != "tracking_id"]).alias("scan"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in billed.schema.fields],
    )
    return _typed(_judged(_billed_packages(merged), cfg))


def _typed(df: DataFrame) -> DataFrame:
    typed = {n: f"CAST({n} AS {t})" for n, t in RECONCILIATION_SCHEMA + EXTRA_COLUMNS}
    return df.selectExpr(*[f"{expr} AS {n}" for n, expr in typed.items()])


def reconciliation_table(df: DataFrame) -> DataFrame:
    """The 86 written columns, in order."""
    return df.select(RECONCILIATION_COLUMNS)


def shipment_reconciliation(sources: Sources, contract: Contract, cfg: AuditConfig) -> DataFrame:
    return reconciliation_table(reconcile(stage(sources, contract, cfg), cfg))
