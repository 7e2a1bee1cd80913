"""Runnable audit jobs: each takes a Spark session and the folder holding the
ten input tables (``<name>.parquet``) and returns a DataFrame.

Parameters come from the session configuration (``parcel_audit.<name>``, see
``AuditConfig``). Jobs that produce the two output tables write them under the
session's shared work folder (``spark.checkpoint.dir``) and return the table
as read back from storage.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.config import AuditConfig
from parcel_audit.operators import billing, fees as fee_ops, findings, misread_ids, quality, staging
from parcel_audit.operators.rating import ContractLookups, contract_expectations, physical_truth
from parcel_audit.plans import anomalies as anomaly_plan
from parcel_audit.plans import forecast, history, pricing
from parcel_audit.plans import quality_report as quality_plan
from parcel_audit.plans import reconciliation as recon_plan
from parcel_audit.plans import reports, settlement
from parcel_audit.session import output_dir, state_dir
from parcel_audit.sources import marts
from parcel_audit.sources.tables import (
    Contract,
    contract_row_counts,
    feed_row_counts,
    load_contract,
    read_sources,
)


def _config(spark: SparkSession, cfg: AuditConfig | None) -> AuditConfig:
    return cfg if cfg is not None else AuditConfig.from_spark_conf(spark)


def contract_tables(spark: SparkSession, source_dir: str) -> Contract:
    """The carrier contract, from ``parcel_audit.contract_dir`` (else the feeds' folder) as
    ``parcel_audit.contract_format`` (parquet or csv)."""
    folder = spark.conf.get("parcel_audit.contract_dir", None) or source_dir
    return load_contract(spark, folder, fmt=spark.conf.get("parcel_audit.contract_format", None) or "parquet")


def staged_inputs(spark: SparkSession, source_dir: str, cfg: AuditConfig | None = None) -> recon_plan.Staged:
    cfg = _config(spark, cfg)
    return recon_plan.stage(read_sources(spark, source_dir), contract_tables(spark, source_dir), cfg)


def _without_fees(st: recon_plan.Staged) -> recon_plan.Staged:
    """For results that no fee line can change: the fee feed is then not read."""
    return replace(st, fees=st.fees.filter(F.lit(False)))


def reconciliation_rows(
    spark: SparkSession, source_dir: str, cfg: AuditConfig | None = None, fees: bool = True
) -> DataFrame:
    """Every reconciliation column (86 plus working columns), computed lazily, not written.

    Without ``fees``, the columns that depend on fee lines are those of packages without any.
    """
    cfg = _config(spark, cfg)
    st = staged_inputs(spark, source_dir, cfg)
    return recon_plan.reconcile(st if fees else _without_fees(st), cfg)


# ---- output tables ------------------------------------------------------------


def build_reconciliation(
    spark: SparkSession, source_dir: str, table_path: str, cfg: AuditConfig | None = None
) -> DataFrame:
    """Write the reconciliation table at table_path (replacing it) and return it as stored."""
    rows = recon_plan.reconciliation_table(reconciliation_rows(spark, source_dir, cfg))
    return marts.write_reconciliation(rows, table_path)


def build_anomalies(spark: SparkSession, reconciliation_path: str, table_path: str) -> DataFrame:
    """Write the anomalies table from the written reconciliation table and return it as stored."""
    recon = marts.read_written(spark, reconciliation_path, recon_plan.reconciliation_schema())
    return marts.write_anomalies(anomaly_plan.billing_anomalies(recon), table_path)


def shipment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per scanned package: expectation, billed charges, gates, recovery, status, priority."""
    return build_reconciliation(spark, source_dir, output_dir(spark, "shipment_reconciliation"))


def billing_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per shipment and fired anomaly code, with dollars, evidence and context."""
    recon_path = output_dir(spark, "shipment_reconciliation")
    build_reconciliation(spark, source_dir, recon_path)
    return build_anomalies(spark, recon_path, output_dir(spark, "billing_anomalies"))


def publish_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the audit and release both output tables together; returns what a new reader finds of each.

    They lie where ``parcel_audit.output_dir`` says, and ``read_published`` reads them.
    """
    place = output_dir(spark, "published_audit")
    folder = marts.new_release(place)
    recon = marts.store_reconciliation(recon_plan.reconciliation_table(reconciliation_rows(spark, source_dir)), f"{folder}/shipment_reconciliation")
    marts.store_anomalies(anomaly_plan.billing_anomalies(recon), f"{folder}/billing_anomalies")
    marts.release(spark, place, folder)
    dollars = {"shipment_reconciliation": "total_recoverable_usd", "billing_anomalies": "recoverable_usd"}
    parts = [
        read_published(spark, name).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(usd), F.lit(0)).cast("decimal(28,2)").alias("recoverable_usd"),
        )
        for name, usd in dollars.items()
    ]
    return quality.union_all(parts)


def read_published(spark: SparkSession, name: str) -> DataFrame:
    """A table of the last published audit: shipment_reconciliation or billing_anomalies."""
    schema = recon_plan.reconciliation_schema()
    if name == "billing_anomalies":
        schema = anomaly_plan.billing_anomalies(spark.createDataFrame([], schema)).schema
    return marts.read_written(spark, output_dir(spark, "published_audit"), schema, name)


def audit_with_overrides(
    spark: SparkSession, source_dir: str, cfg: AuditConfig | None = None
) -> DataFrame:
    """The reconciliation under run-time tolerances, grace and audit carrier."""
    rows = reconciliation_rows(spark, source_dir, cfg)
    return rows.select(
        "tracking_id", "anomaly_codes", "anomaly_count", "total_recoverable_usd", "audit_status", "dispute_priority"
    )


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures per declared data-quality check over every relation of the audit."""
    cfg = AuditConfig.from_spark_conf(spark)
    sources = read_sources(spark, source_dir)
    return quality_plan.quality_report(sources, contract_tables(spark, source_dir), cfg)


# ---- sources and staging --------------------------------------------------------


def load_contract_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each of the six contract tables, read with pinned types."""
    return contract_row_counts(contract_tables(spark, source_dir))


def read_source_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read and rows with a non-NULL tracking id, per raw feed."""
    return feed_row_counts(read_sources(spark, source_dir))


def normalize_tracking_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalized tracking key of every raw row with a key, on all four feeds."""
    sources = read_sources(spark, source_dir)
    first_column = {
        "wms_package_scans": "package_id",
        "edi_invoices": "edi_record_id",
        "portal_invoices": "portal_record_id",
        "accessorial_charges": "accessorial_charge_id",
    }
    parts = []
    for name, df in sources.items():
        parts.append(
            df.filter(F.col("tracking_id").isNotNull()).select(
                F.lit(name).alias("feed"),
                F.col(first_column[name]).cast("string").alias("record_id"),
                F.col("tracking_id").alias("raw_tracking_id"),
                staging.normalize_tracking_id("tracking_id").alias("tracking_id"),
            )
        )
    return quality.union_all(parts)


def stage_scans(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_inputs(spark, source_dir).scans


def stage_edi_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_inputs(spark, source_dir).edi


def stage_portal_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_inputs(spark, source_dir).portal


def stage_fee_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_inputs(spark, source_dir).fees


def unify_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_inputs(spark, source_dir).lines


# ---- physical truth and contract expectation ---------------------------------------


def _physical(spark: SparkSession, source_dir: str) -> DataFrame:
    st = staged_inputs(spark, source_dir)
    return physical_truth(st.scans, st.lookups)


def _expected(spark: SparkSession, source_dir: str) -> DataFrame:
    st = staged_inputs(spark, source_dir)
    return contract_expectations(physical_truth(st.scans, st.lookups), st.lookups)


def attach_contract_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return _physical(spark, source_dir).select("tracking_id", "carrier_code", "scan_date", "contract_id", "dim_divisor")


def resolve_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    return _physical(spark, source_dir).select("tracking_id", "origin_zip3", "dest_zip3", "zone")


def attach_service_level(spark: SparkSession, source_dir: str) -> DataFrame:
    return _physical(spark, source_dir).select(
        "tracking_id", "service_level", "guaranteed_transit_hours", "is_gsr_eligible"
    )


def dimensional_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    return _physical(spark, source_dir).select("tracking_id", "package_volume_cuin", "dim_divisor", "dim_weight_lbs")


def billable_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    return _physical(spark, source_dir).select(
        "tracking_id",
        "actual_scale_weight_lbs",
        "dim_weight_lbs",
        "billable_weight_expected_lbs",
        "rating_weight_lbs",
        "billable_weight_basis",
    )


def delivery_commitment(spark: SparkSession, source_dir: str) -> DataFrame:
    return _physical(spark, source_dir).select(
        "tracking_id", "dock_departure_timestamp", "guaranteed_transit_hours", "guaranteed_delivery_timestamp"
    )


def package_physical_truth(spark: SparkSession, source_dir: str) -> DataFrame:
    return _physical(spark, source_dir)


def lookup_base_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return _expected(spark, source_dir).select(
        "tracking_id",
        "service_level",
        "zone",
        "rating_weight_lbs",
        "scan_date",
        "weight_tier_min_lbs",
        "weight_tier_max_lbs",
        "contract_base_rate_usd",
    )


def lookup_fuel_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return _expected(spark, source_dir).select(
        "tracking_id", "scan_date", "fuel_index_week_start_date", "fuel_surcharge_pct"
    )


def expected_fuel(spark: SparkSession, source_dir: str) -> DataFrame:
    return _expected(spark, source_dir).select(
        "tracking_id",
        "contract_base_rate_usd",
        "fuel_surcharge_pct",
        "expected_fuel_surcharge_usd",
        "has_rate_card_match",
        "has_fuel_index_match",
    )


def contract_expectations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _expected(spark, source_dir).select(
        "tracking_id",
        "package_id",
        "carrier_code",
        "service_level",
        "zone",
        "scan_date",
        "rating_weight_lbs",
        "weight_tier_min_lbs",
        "weight_tier_max_lbs",
        "contract_base_rate_usd",
        "fuel_index_week_start_date",
        "fuel_surcharge_pct",
        "expected_fuel_surcharge_usd",
        "has_rate_card_match",
        "has_fuel_index_match",
    )


# ---- fees and billing ----------------------------------------------------------------


def attach_fee_tariff(spark: SparkSession, source_dir: str) -> DataFrame:
    st = staged_inputs(spark, source_dir)
    return fee_ops.attach_fee_tariff(st.fees, st.lookups.tariff).select(
        "accessorial_charge_id",
        "tracking_id",
        "invoice_number",
        "accessorial_code",
        "accessorial_amount_usd",
        "contract_amount_usd",
        "authorization_rule",
    )


def attach_delivery_point(spark: SparkSession, source_dir: str) -> DataFrame:
    st = staged_inputs(spark, source_dir)
    return fee_ops.attach_delivery_point(st.fees, st.scans).select(
        "accessorial_charge_id",
        "tracking_id",
        "accessorial_code",
        "dest_address_type",
        "is_dest_address_cass_validated",
    )


def _ruled_fees(st: recon_plan.Staged) -> DataFrame:
    return fee_ops.authorize_fees(st.fees, st.lookups.tariff, st.scans)


def authorize_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ruled_fees(staged_inputs(spark, source_dir)).select(
        "accessorial_charge_id",
        "tracking_id",
        "invoice_number",
        "accessorial_code",
        "accessorial_amount_usd",
        "authorization_rule",
        "is_authorized",
    )


def rollup_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    return fee_ops.rollup_fees(_ruled_fees(staged_inputs(spark, source_dir)))


def _lines_with_fees(st: recon_plan.Staged) -> DataFrame:
    return billing.attach_invoice_fees(st.lines, fee_ops.rollup_fees(_ruled_fees(st)))


def attach_invoice_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lines_with_fees(staged_inputs(spark, source_dir)).select(
        "invoice_line_id",
        "tracking_id",
        "invoice_number",
        "source_channel",
        "billed_accessorial_usd",
        "authorized_accessorial_usd",
        "unauthorized_accessorial_usd",
        "is_unauthorized_residential_fee",
        "unauthorized_residential_fee_usd",
        "is_unauthorized_address_correction_fee",
        "unauthorized_address_correction_fee_usd",
        "unauthorized_accessorial_codes",
    )


def sequence_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.sequence_billing(staged_inputs(spark, source_dir).lines).select(
        "invoice_line_id",
        "tracking_id",
        "invoice_number",
        "source_channel",
        "invoice_received_at",
        "invoice_date",
        "billing_sequence",
    )


def _package_billing(st: recon_plan.Staged) -> DataFrame:
    return billing.package_billing(st.lines, st.fees, st.lookups.tariff, st.scans)


def billed_charges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed reality per distinct tracking id among the invoice lines."""
    return _package_billing(staged_inputs(spark, source_dir))


def select_primary_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return _package_billing(staged_inputs(spark, source_dir)).select(
        "tracking_id",
        "primary_invoice_line_id",
        "primary_invoice_number",
        "primary_source_channel",
        "primary_invoice_date",
        F.col("billed_carrier_code").alias("carrier_code"),
        "service_level_billed",
        "zone_billed",
        "billed_weight_lbs",
        "billed_base_rate_usd",
        "billed_fuel_surcharge_usd",
        "billed_total_usd",
        "billed_accessorial_usd",
        "authorized_accessorial_usd",
        "unauthorized_accessorial_usd",
        "unauthorized_accessorial_codes",
        "delivery_timestamp",
    )


def rollup_shipment_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.rollup_shipment_billing(_lines_with_fees(staged_inputs(spark, source_dir)))


def effective_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.effective_delivery(staged_inputs(spark, source_dir).lines).select(
        "tracking_id",
        "primary_delivery_timestamp",
        "first_delivery_timestamp",
        "actual_delivery_timestamp",
    )


# ---- reconciliation components -------------------------------------------------------


def _recon(spark: SparkSession, source_dir: str, fees: bool = True) -> DataFrame:
    return reconciliation_rows(spark, source_dir, fees=fees)


def duplicate_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recon(spark, source_dir, fees=False).select(
        "tracking_id",
        "billed_total_all_lines_usd",
        F.col("billed_total_usd").alias("primary_billed_total_usd"),
        "duplicate_billed_amount_usd",
    )


def reconcile_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recon(spark, source_dir, fees=False).select(
        "tracking_id", "package_id", "has_carrier_invoice", "has_rate_card_match", "primary_invoice_number"
    )


def expected_total_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recon(spark, source_dir).select(
        "tracking_id",
        "contract_base_rate_usd",
        "expected_fuel_surcharge_usd",
        "authorized_accessorial_usd",
        "expected_total_cost_usd",
    )


def gate_weight_inflation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recon(spark, source_dir, fees=False).select(
        "tracking_id", "billed_weight_lbs", "billable_weight_expected_lbs", "weight_variance_lbs", "is_weight_inflation"
    )


def gate_base_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recon(spark, source_dir, fees=False).select(
        "tracking_id", "billed_base_rate_usd", "contract_base_rate_usd", "base_rate_variance_usd", "is_base_rate_overcharge"
    )


def gate_fuel_surcharge(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recon(spark, source_dir, fees=False).select(
        "tracking_id",
        "billed_fuel_surcharge_usd",
        "expected_fuel_surcharge_usd",
        "fuel_surcharge_variance_usd",
        "is_fuel_surcharge_overcharge",
    )


def gate_residential_fee(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recon(spark, source_dir).select(
        "tracking_id", "is_unauthorized_residential_fee", "unauthorized_residential_fee_usd"
    )


def gate_address_correction_fee(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recon(spark, source_dir).select(
        "tracking_id", "is_unauthorized_address_correction_fee", "unauthorized_address_correction_fee_usd"
    )


def gate_other_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recon(spark, source_dir).select(
        "tracking_id",
        F.coalesce(F.col("unauthorized_accessorial_usd"), F.lit(0).cast("decimal(18,2)")).alias(
            "unauthorized_accessorial_usd"
        ),
        "unauthorized_other_accessorial_usd",
        "is_unauthorized_other_accessorial",
    )


def gate_duplicate_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recon(spark, source_dir, fees=False).select(
        "tracking_id",
        "billed_line_count",
        "distinct_invoice_number_count",
        "distinct_source_channel_count",
        "is_duplicate_billing_collision",
    )


def gate_late_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recon(spark, source_dir, fees=False).select(
        "tracking_id",
        "is_gsr_eligible",
        "guaranteed_delivery_timestamp",
        "actual_delivery_timestamp",
        "delivery_variance_hours",
        "is_sla_delivery_failure",
    )


def flag_billing_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recon(spark, source_dir, fees=False).select(
        "tracking_id",
        "service_level",
        "service_level_billed",
        "zone",
        "zone_billed",
        "is_service_level_mismatch",
        "is_zone_mismatch",
    )


def attribute_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recon(spark, source_dir).select(
        "tracking_id",
        "gsr_refund_usd",
        "base_rate_recovery_usd",
        "fuel_recovery_usd",
        "accessorial_recovery_usd",
        "duplicate_recovery_usd",
    )


def total_recoverable(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recon(spark, source_dir).select("tracking_id", "total_recoverable_usd")


def total_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recon(spark, source_dir).select(
        "tracking_id",
        F.coalesce(F.col("billed_total_all_lines_usd"), F.lit(0).cast("decimal(18,2)")).alias(
            "billed_total_all_lines_usd"
        ),
        "expected_total_cost_usd",
        "total_variance_usd",
    )


def anomaly_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recon(spark, source_dir).select("tracking_id", "anomaly_codes")


def anomaly_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recon(spark, source_dir).select("tracking_id", "anomaly_count")


def audit_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recon(spark, source_dir).select(
        "tracking_id", "has_carrier_invoice", "has_rate_card_match", "anomaly_count", "audit_status"
    )


def dispute_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    return _recon(spark, source_dir).select("tracking_id", "total_recoverable_usd", "dispute_priority")


def unpivot_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomaly_plan.unpivot_findings(_recon(spark, source_dir))


def attach_claim_context(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomaly_plan.attach_claim_context(_recon(spark, source_dir)).select(
        "anomaly_id",
        "tracking_id",
        "anomaly_code",
        "package_id",
        "carrier_code",
        "contract_id",
        "service_level",
        "dest_zip",
        "zone",
        "scan_date",
        "primary_invoice_number",
        "primary_source_channel",
        "primary_invoice_date",
        "expected_total_cost_usd",
        "billed_total_all_lines_usd",
        "total_variance_usd",
        "shipment_total_recoverable_usd",
        "shipment_anomaly_count",
        "dispute_priority",
    )


def _claims(code: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return findings.claims_for(_recon(spark, source_dir), code)

    return job


def claim_weight_inflation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate 1 claim rows with the measurement evidence."""
    return _claims("WEIGHT_INFLATION")(spark, source_dir)


def claim_base_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate 2 claim rows with rate-card and fuel evidence."""
    return _claims("BASE_RATE_OVERCHARGE")(spark, source_dir)


def claim_residential_fee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate 3 claim rows for unauthorized residential fees."""
    return _claims("UNAUTHORIZED_RESIDENTIAL_FEE")(spark, source_dir)


def claim_address_correction_fee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate 3 claim rows for unauthorized address-correction fees."""
    return _claims("UNAUTHORIZED_ADDRESS_CORRECTION_FEE")(spark, source_dir)


def claim_other_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate 3 claim rows for other unauthorized fees."""
    return _claims("UNAUTHORIZED_ACCESSORIAL_OTHER")(spark, source_dir)


def claim_duplicate_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate 4 claim rows for packages billed more than once."""
    return _claims("DUPLICATE_BILLING_COLLISION")(spark, source_dir)


def claim_late_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate 5 claim rows for missed guaranteed deliveries."""
    return _claims("SLA_DELIVERY_FAILURE_REFUND")(spark, source_dir)


# ---- checks ------------------------------------------------------------------------

RAW_NOT_NULL = {
    "wms_package_scans": ["package_id", "tracking_id", "actual_scale_weight"],
    "edi_invoices": ["edi_record_id", "tracking_id", "carrier_invoice_id", "invoice_date"],
    "portal_invoices": ["portal_record_id", "tracking_id", "invoice_number"],
    "accessorial_charges": [
        "accessorial_charge_id",
        "tracking_id",
        "invoice_number",
        "accessorial_code",
        "accessorial_amount",
    ],
}

RAW_UNIQUE = [
    ("wms_package_scans", "package_id"),
    ("wms_package_scans", "tracking_id"),
    ("edi_invoices", "edi_record_id"),
    ("portal_invoices", "portal_record_id"),
    ("accessorial_charges", "accessorial_charge_id"),
]


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = dict(read_sources(spark, source_dir).items())
    return quality.union_all(
        [quality.check_not_null(sources[rel], rel, cols) for rel, cols in RAW_NOT_NULL.items()]
    )


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = dict(read_sources(spark, source_dir).items())
    return quality.union_all([quality.check_unique(sources[rel], rel, c) for rel, c in RAW_UNIQUE])


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    st = staged_inputs(spark, source_dir)
    channels = [staging.EDI_CHANNEL, staging.PORTAL_CHANNEL]
    return quality.union_all(
        [
            quality.check_accepted_values(st.scans, "stage_scans", "service_level", quality_plan.SERVICE_LEVELS),
            quality.check_accepted_values(st.scans, "stage_scans", "dest_address_type", quality_plan.ADDRESS_TYPES),
            quality.check_accepted_values(st.edi, "stage_edi_invoices", "source_channel", [staging.EDI_CHANNEL]),
            quality.check_accepted_values(st.portal, "stage_portal_invoices", "source_channel", [staging.PORTAL_CHANNEL]),
            quality.check_accepted_values(st.lines, "unify_invoice_lines", "source_channel", channels),
        ]
    )


def check_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    st = staged_inputs(spark, source_dir)
    contract = contract_tables(spark, source_dir)
    return quality.union_all(
        [
            quality.check_relationship(st.fees, "tracking_id", st.scans, "tracking_id"),
            quality.check_relationship(st.fees, "accessorial_code", contract.accessorial_tariff, "accessorial_code"),
        ]
    )


def check_invoice_arithmetic(spark: SparkSession, source_dir: str) -> DataFrame:
    st = staged_inputs(spark, source_dir)
    return quality.check_invoice_arithmetic(st.lines, st.fees)


def check_clean_reconciles(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_clean_reconciles(_recon(spark, source_dir))


def check_codes_match_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_codes_match_count(_recon(spark, source_dir))


def check_recovery_conserved(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_recovery_conserved(_recon(spark, source_dir))


def check_recovery_not_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_recovery_not_negative(_recon(spark, source_dir))


def check_rate_card_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_rate_card_overlaps(contract_tables(spark, source_dir).rate_card)


def orphan_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    st = staged_inputs(spark, source_dir)
    return quality.orphan_invoice_lines(st.lines, st.scans)


def orphan_fee_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    st = staged_inputs(spark, source_dir)
    return quality.orphan_fee_lines(st.fees, st.lines)


# ---- reports -------------------------------------------------------------------------


def recovery_by_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.recovery_by_priority(_recon(spark, source_dir))


def dispute_letter_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The batches of claims that a recovery team files: per invoice, priority and anomaly code."""
    return reports.dispute_letter_batches(anomaly_plan.attach_claim_context(_recon(spark, source_dir)))


def invoice_dispute_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.invoice_dispute_summary(_recon(spark, source_dir))


def weekly_recovery_by_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekly_recovery_by_gate(anomaly_plan.attach_claim_context(_recon(spark, source_dir)))


def service_zone_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.service_zone_scorecard(_recon(spark, source_dir))


def weight_variance_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weight_variance_quantiles(_recon(spark, source_dir))


def rating_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rating_gaps(_recon(spark, source_dir))


def fee_code_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fee_code_audit(_ruled_fees(staged_inputs(spark, source_dir)))


def top_recoverable_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_recoverable_shipments(_recon(spark, source_dir))


def fuel_week_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fuel_week_audit(_recon(spark, source_dir))


def base_rate_drift_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.base_rate_drift_by_week(_recon(spark, source_dir))


def late_delivery_by_lane(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_delivery_by_lane(_recon(spark, source_dir))


def invoice_size_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.invoice_size_estimate(staged_inputs(spark, source_dir).lines)


# ---- settlement and contract prices ---------------------------------------------------


def invoice_payment_approval(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each carrier invoice to pay, to dispute and to hold for review."""
    st, cfg = staged_inputs(spark, source_dir), _config(spark, None)
    return settlement.invoice_payment_approval(st.lines, recon_plan.reconcile(st, cfg))


def month_end_accrual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value of the freight shipped but not yet invoiced at each month end."""
    st = staged_inputs(spark, source_dir)
    return settlement.month_end_accrual(recon_plan.expected_packages(st), st.lines)


def duplicate_origins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each later line of a package was re-sent, repeated, rebilled or adjusts the bill."""
    st = staged_inputs(spark, source_dir)
    return settlement.duplicate_origins(st.lines, st.scans)


def audit_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dated version of each package's audit result."""
    return history.audit_history(staged_inputs(spark, source_dir), _config(spark, None))


def dispute_filings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which dollars to claim from the carrier on which day."""
    return history.dispute_filings(audit_history(spark, source_dir))


def match_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which claims the carrier's credits settle, which claims are still open and which credits are unexplained."""
    st, cfg = staged_inputs(spark, source_dir), _config(spark, None)
    return settlement.match_credits(st.lines, recon_plan.reconcile(st, cfg))


def predict_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the carrier will charge for packages scanned from the forecast's first day on."""
    st = staged_inputs(spark, source_dir)
    return forecast.predict_charges(recon_plan.expected_packages(st), st.lines)


def overcharge_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wrong fact that explains each base-rate overcharge: weight, zone, service or a rate not yet in force."""
    st, cfg = staged_inputs(spark, source_dir), _config(spark, None)
    return pricing.overcharge_causes(recon_plan.reconcile(_without_fees(st), cfg), st.lookups)


def contract_renewal_impact(spark: SparkSession, source_dir: str, proposed: Contract | None = None) -> DataFrame:
    """What all shipped packages cost under the current contract and under a proposed one.

    Without ``proposed``, the proposed contract is read from ``parcel_audit.proposed_contract_dir``.
    """
    st = staged_inputs(spark, source_dir)
    proposed = proposed or load_contract(spark, spark.conf.get("parcel_audit.proposed_contract_dir"))
    return pricing.contract_renewal_impact(st.scans, st.lookups, ContractLookups.build(proposed))


def repair_tracking_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The package meant by invoice lines whose tracking id was misread in one character."""
    st = staged_inputs(spark, source_dir)
    return misread_ids.repair_tracking_ids(quality.orphan_invoice_lines(st.lines, st.scans), st.scans)


# ---- streaming -----------------------------------------------------------------------


def incremental_reaudit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconciliation kept current while invoice and fee lines stream in; final state after draining."""
    from parcel_audit.streaming.reaudit import run_incremental_reaudit

    cfg = AuditConfig.from_spark_conf(spark)
    table = run_incremental_reaudit(
        spark,
        source_dir,
        state_dir(spark, "incremental_reaudit", source_dir),
        read_sources(spark, source_dir),
        contract_tables(spark, source_dir),
        cfg,
    )
    return table.select(
        "tracking_id", "billed_line_count", "anomaly_codes", "total_recoverable_usd", "audit_status", "dispute_priority"
    )


def duplicate_collision_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate-billing alerts maintained from the streamed invoice feeds."""
    from parcel_audit.streaming.alerts import run_duplicate_collision_stream

    return run_duplicate_collision_stream(
        spark, source_dir, state_dir(spark, "duplicate_collision_stream", source_dir), AuditConfig.from_spark_conf(spark)
    )


def awaiting_invoice_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backlog of scanned packages no invoice line has billed, maintained from streams."""
    from parcel_audit.streaming.alerts import run_awaiting_invoice_stream

    return run_awaiting_invoice_stream(
        spark, source_dir, state_dir(spark, "awaiting_invoice_stream", source_dir), AuditConfig.from_spark_conf(spark)
    )
