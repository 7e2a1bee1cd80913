"""Every declared data-quality check of the audit, evaluated over production data.

One output row per check, passing ones included: (check_name, check_type,
relation, column_name, failures, passed). Failure counts follow the usual
meaning of each check type: rows for not_null and relationships, offending
distinct values for unique and accepted_values, offending rows for the five
accounting assertions. Only the counts are returned; every check runs as a
distributed job, and the NULL counts of one relation share a single pass.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcel_audit.config import AuditConfig
from parcel_audit.operators import billing, fees as fee_ops, findings, quality, staging
from parcel_audit.operators.rating import BASIS_ACTUAL, BASIS_DIMENSIONAL, contract_expectations, physical_truth
from parcel_audit.operators.recovery import AUDIT_STATUSES, DISPUTE_PRIORITIES
from parcel_audit.plans import anomalies as anomaly_plan
from parcel_audit.plans import reconciliation as recon_plan
from parcel_audit.session import run_dir, work_dir
from parcel_audit.sources.tables import Contract, Sources

# Accepted values of the purchased service and the delivery address type.
SERVICE_LEVELS = ["GROUND", "SECOND_DAY_AIR", "NEXT_DAY_AIR"]
ADDRESS_TYPES = ["COMMERCIAL", "RESIDENTIAL"]
CHANNELS = [staging.EDI_CHANNEL, staging.PORTAL_CHANNEL]

# relation -> (unique columns, other not_null columns, {column: accepted values})
DECLARED: dict[str, tuple[list[str], list[str], dict[str, list[str]]]] = {
    "wms_package_scans": (["package_id", "tracking_id"], ["actual_scale_weight"], {}),
    "edi_invoices": (["edi_record_id"], ["tracking_id", "carrier_invoice_id", "invoice_date"], {}),
    "portal_invoices": (["portal_record_id"], ["tracking_id", "invoice_number"], {}),
    "accessorial_charges": (
        ["accessorial_charge_id"],
        ["tracking_id", "invoice_number", "accessorial_code", "accessorial_amount"],
        {},
    ),
    "contract_terms": (["carrier_code"], ["dim_divisor", "effective_date"], {}),
    "service_levels": (["service_level"], ["guaranteed_transit_hours", "is_gsr_eligible"], {}),
    "zone_matrix": ([], ["origin_zip3", "dest_zip3", "zone"], {}),
    "rate_card": ([], ["contract_base_rate_usd", "weight_tier_min_lbs", "weight_tier_max_lbs"], {}),
    "fuel_index": (["week_start_date"], ["fuel_surcharge_pct"], {}),
    "accessorial_tariff": (
        ["accessorial_code"],
        ["contract_amount_usd", "authorization_rule"],
        {"authorization_rule": list(fee_ops.AUTHORIZATION_RULES)},
    ),
    "stage_scans": (
        ["package_id", "tracking_id"],
        [
            "carrier_code",
            "service_level",
            "actual_scale_weight_lbs",
            "package_volume_cuin",
            "origin_zip3",
            "dest_zip3",
            "dest_address_type",
            "is_dest_address_cass_validated",
            "dock_departure_timestamp",
            "scan_timestamp",
        ],
        {"service_level": SERVICE_LEVELS, "dest_address_type": ADDRESS_TYPES},
    ),
    "stage_edi_invoices": (
        ["invoice_line_id"],
        ["tracking_id", "invoice_number", "billed_weight_lbs", "billed_base_rate_usd", "billed_total_usd"],
        {"source_channel": [staging.EDI_CHANNEL]},
    ),
    "stage_portal_invoices": (
        ["invoice_line_id"],
        ["tracking_id", "invoice_number", "billed_weight_lbs", "billed_base_rate_usd", "billed_total_usd"],
        {"source_channel": [staging.PORTAL_CHANNEL]},
    ),
    "unify_invoice_lines": (
        ["invoice_line_id"],
        ["tracking_id", "invoice_number", "source_channel", "billed_total_usd", "invoice_received_at"],
        {"source_channel": CHANNELS},
    ),
    "stage_fee_lines": (["accessorial_charge_id"], ["tracking_id", "accessorial_code", "accessorial_amount_usd"], {}),
    "package_physical_truth": (
        ["tracking_id"],
        [
            "dim_divisor",
            "dim_weight_lbs",
            "billable_weight_expected_lbs",
            "rating_weight_lbs",
            "billable_weight_basis",
            "zone",
            "guaranteed_delivery_timestamp",
            "is_gsr_eligible",
        ],
        {"billable_weight_basis": [BASIS_DIMENSIONAL, BASIS_ACTUAL]},
    ),
    "contract_expectations": (
        ["tracking_id"],
        ["contract_base_rate_usd", "fuel_surcharge_pct", "expected_fuel_surcharge_usd", "has_rate_card_match"],
        {},
    ),
    "rollup_fees": (
        [],
        [
            "tracking_id",
            "invoice_number",
            "billed_accessorial_usd",
            "authorized_accessorial_usd",
            "unauthorized_accessorial_usd",
        ],
        {},
    ),
    "billed_charges": (
        ["tracking_id"],
        [
            "primary_invoice_number",
            "primary_source_channel",
            "billed_total_usd",
            "billed_total_all_lines_usd",
            "duplicate_billed_amount_usd",
            "distinct_invoice_number_count",
            "distinct_source_channel_count",
        ],
        {"primary_source_channel": CHANNELS},
    ),
    "shipment_reconciliation": (
        ["tracking_id", "package_id"],
        [
            "actual_scale_weight_lbs",
            "dim_weight_lbs",
            "billable_weight_expected_lbs",
            "dest_address_type",
            "contract_base_rate_usd",
            "expected_total_cost_usd",
            "guaranteed_delivery_timestamp",
            "has_carrier_invoice",
            "is_weight_inflation",
            "is_base_rate_overcharge",
            "is_fuel_surcharge_overcharge",
            "is_unauthorized_residential_fee",
            "is_unauthorized_address_correction_fee",
            "is_unauthorized_other_accessorial",
            "is_duplicate_billing_collision",
            "duplicate_billed_amount_usd",
            "is_sla_delivery_failure",
            "total_recoverable_usd",
            "anomaly_count",
            "audit_status",
            "dispute_priority",
        ],
        {
            "dest_address_type": ADDRESS_TYPES,
            "audit_status": list(AUDIT_STATUSES),
            "dispute_priority": list(DISPUTE_PRIORITIES),
        },
    ),
    "billing_anomalies": (
        ["anomaly_id"],
        ["tracking_id", "gate_number", "anomaly_code", "recoverable_usd", "dispute_evidence"],
        {
            "gate_number": [str(g) for g in sorted(findings.GATE_NAMES)],
            "anomaly_code": list(findings.ANOMALY_CODES),
        },
    ),
}


def _row(check_type: str, relation: str, column: str, failures) -> DataFrame:
    return failures.select(
        F.concat_ws(".", F.lit(check_type), F.lit(relation), F.lit(column)).alias("check_name"),
        F.lit(check_type).alias("check_type"),
        F.lit(relation).alias("relation"),
        F.lit(column).alias("column_name"),
        F.col("failures").cast("long").alias("failures"),
    )


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures"))


def _sum_rows(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.coalesce(F.sum(col), F.lit(0)).alias("failures"))


def _failures(counts: DataFrame, relation: str, checks: list[tuple[str, str, str]]) -> DataFrame:
    """One row for each (check type, column, name of its count) from the single row of counts."""
    # Built as SQL text: one call per relation instead of several per column.
    pairs = ", ".join(
        f"struct('{kind}' AS check_type, '{column}' AS column_name, CAST(`{count}` AS BIGINT) AS failures)"
        for kind, column, count in checks
    )
    return counts.selectExpr(f"inline(array({pairs}))").selectExpr(
        f"concat_ws('.', check_type, '{relation}', column_name) AS check_name",
        "check_type",
        f"'{relation}' AS relation",
        "column_name",
        "failures",
    )


def _by_column(offending: DataFrame, check_type: str, relation: str, columns: list[str]) -> DataFrame:
    """One row for each declared column, with the number of rows that name it in `offending`."""
    counts = offending.agg(*[F.expr(f"count_if(column_name = '{c}') AS `{c}`") for c in columns])
    return _failures(counts, relation, [(check_type, c, c) for c in columns])


def relation_checks(relation: str, df: DataFrame) -> list[DataFrame]:
    """All declared column checks of one relation in two passes.

    NULL counts and accepted-value failures (distinct offending values) come
    from one aggregate over the relation; every unique column is checked by one
    grouped count over (column, value) pairs, so a relation costs one shuffle
    however many unique columns it declares.
    """
    unique, not_null, accepted = DECLARED[relation]
    parts = []
    offending: list[str] = []
    aggregates = [f"count_if({c} IS NULL) AS `null:{c}`" for c in unique + not_null]
    for column, values in accepted.items():
        listed = ", ".join("'" + v.replace("'", "''") + "'" for v in values)
        bad = f"CASE WHEN {column} IS NOT NULL AND CAST({column} AS STRING) NOT IN ({listed}) THEN CAST({column} AS STRING) END"
        offending.append(f"struct('{column}' AS column_name, {bad} AS value)")
    counts = df.agg(*[F.expr(a) for a in aggregates])
    parts.append(_failures(counts, relation, [("not_null", c, f"null:{c}") for c in unique + not_null]))
    if accepted:
        found = df.selectExpr(f"inline(array({', '.join(offending)}))").filter("value IS NOT NULL").distinct()
        parts.append(_by_column(found, "accepted_values", relation, list(accepted)))
    if unique:
        pairs = ", ".join(f"struct('{c}' AS column_name, CAST({c} AS STRING) AS value)" for c in unique)
        values = df.selectExpr(f"inline(array({pairs}))").filter("value IS NOT NULL")
        repeated = values.groupBy("column_name", "value").count().filter("count > 1")
        parts.append(_by_column(repeated, "unique", relation, unique))
    return parts


def _declared(df: DataFrame, relation: str) -> DataFrame:
    """The columns of a relation that its checks read."""
    unique, not_null, accepted = DECLARED[relation]
    return df.select(*dict.fromkeys([*unique, *not_null, *accepted]))


def _saved(df: DataFrame, name: str) -> DataFrame:
    """Write a relation that several checks read to the shared work folder, once."""
    path = run_dir(df.sparkSession, f"quality-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _derived_relations(st: recon_plan.Staged, cfg: AuditConfig) -> dict[str, DataFrame]:
    """The relations that take joins and aggregations, each computed and written once.

    Those that don't build on each other are written at the same time, so the
    short last tasks of one leave no core idle. A relation that only its own checks
    read is written with the columns they need.
    """

    def expectations() -> dict[str, DataFrame]:
        truth = _saved(physical_truth(st.scans, st.lookups), "physical-truth")
        expected = _saved(_declared(contract_expectations(truth, st.lookups), "contract_expectations"), "expectations")
        return {"package_physical_truth": truth, "contract_expectations": expected}

    def fees() -> dict[str, DataFrame]:
        ruled = fee_ops.authorize_fees(st.fees, st.lookups.tariff, st.scans)
        return {"rollup_fees": _saved(_declared(fee_ops.rollup_fees(ruled), "rollup_fees"), "fees")}

    def charges() -> dict[str, DataFrame]:
        billed = billing.package_billing(st.lines, st.fees, st.lookups.tariff, st.scans)
        return {"billed_charges": _saved(_declared(billed, "billed_charges"), "billed-charges")}

    def outputs() -> dict[str, DataFrame]:
        recon = _saved(recon_plan.reconciliation_table(recon_plan.reconcile(st, cfg, unique=False)), "reconciliation")
        return {"shipment_reconciliation": recon, "billing_anomalies": _saved(anomaly_plan.billing_anomalies(recon), "anomalies")}

    spark = st.scans.sparkSession
    work_dir(spark)  # a local session makes its folder on first use: once, not in each thread
    steps = [expectations, fees, charges, outputs]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        return {name: df for step in running for name, df in step.result().items()}


def quality_report(sources: Sources, contract: Contract, cfg: AuditConfig) -> DataFrame:
    """Failures of every declared check.

    A fault is counted and never stops the report: packages scanned twice or
    priced by two rate tiers show in the uniqueness checks of the scans, the
    physical truth and the contract expectation, and the output relations are
    computed with one row for each tracking id.
    """
    st = recon_plan.stage(sources, contract, cfg)
    saved = _derived_relations(st, cfg)
    recon, anomalies = saved["shipment_reconciliation"], saved["billing_anomalies"]
    relations: dict[str, DataFrame] = {
        **dict(sources.items()),
        **dict(contract.items()),
        "stage_scans": st.scans,
        "stage_edi_invoices": st.edi,
        "stage_portal_invoices": st.portal,
        "unify_invoice_lines": st.lines,
        "stage_fee_lines": st.fees,
        **saved,
    }
    parts: list[DataFrame] = []
    for relation, df in relations.items():
        parts.extend(relation_checks(relation, df))
    relationships = [
        ("stage_fee_lines", "tracking_id", quality.check_relationship(st.fees, "tracking_id", st.scans, "tracking_id")),
        (
            "stage_fee_lines",
            "accessorial_code",
            quality.check_relationship(st.fees, "accessorial_code", contract.accessorial_tariff, "accessorial_code"),
        ),
        (
            "billing_anomalies",
            "tracking_id",
            quality.check_relationship(anomalies, "tracking_id", recon, "tracking_id"),
        ),
    ]
    for relation, column, bad in relationships:
        parts.append(_row("relationships", relation, column, _sum_rows(bad, "rows")))
    assertions = [
        ("invoice_arithmetic", "unify_invoice_lines", quality.check_invoice_arithmetic(st.lines, st.fees)),
        ("clean_reconciles", "shipment_reconciliation", quality.check_clean_reconciles(recon)),
        ("codes_match_count", "shipment_reconciliation", quality.check_codes_match_count(recon)),
        ("recovery_conserved", "shipment_reconciliation", quality.check_recovery_conserved(recon, anomalies)),
        ("recovery_not_negative", "shipment_reconciliation", quality.check_recovery_not_negative(recon)),
        ("rate_card_overlaps", "rate_card", quality.check_rate_card_overlaps(contract.rate_card)),
    ]
    for name, relation, bad in assertions:
        parts.append(_row("assertion", relation, name, _count(bad)))
    report = quality.union_all(parts)
    return report.withColumn("passed", F.col("failures") == 0)
