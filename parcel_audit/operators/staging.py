"""Staging: clean and type the raw feeds.

Only rows whose raw tracking id is NULL are dropped. Blank keys and carriers
survive as ''. Exact re-sent rows stay, each its own row, because repeated
billing is evidence for the duplicate gate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcel_audit import schemas
from parcel_audit.config import AuditConfig
from parcel_audit.functions.columns import clean, normalize_tracking_id, trim_spaces

# Channel labels of the two invoice feeds.
EDI_CHANNEL = "UPS_EDI"
PORTAL_CHANNEL = "PORTAL_PDF_AI"
# Prefix of portal line ids, followed by the portal record id in decimal digits.
PORTAL_LINE_PREFIX = "PORTAL-"

INVOICE_LINE_COLUMNS = [
    "invoice_line_id",
    "tracking_id",
    "invoice_number",
    "source_channel",
    "carrier_code",
    "service_level_billed",
    "zone_billed",
    "dest_zip",
    "billed_weight_lbs",
    "billed_base_rate_usd",
    "billed_fuel_surcharge_usd",
    "billed_total_usd",
    "invoice_date",
    "delivery_timestamp",
    "invoice_received_at",
]


def normalize_tracking_ids(df: DataFrame) -> DataFrame:
    """Keep rows with a non-NULL raw key and replace it by its normalized form."""
    return df.filter(F.col("tracking_id").isNotNull()).withColumn(
        "tracking_id", normalize_tracking_id("tracking_id")
    )


def stage_scans(raw: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Warehouse scans with trimmed keys, cleaned codes, exact measures and ZIP3 prefixes."""
    origin_zip = trim_spaces("origin_zip")
    dest_zip = trim_spaces("dest_zip")
    return raw.filter(F.col("tracking_id").isNotNull()).select(
        trim_spaces("package_id").alias("package_id"),
        normalize_tracking_id("tracking_id").alias("tracking_id"),
        F.coalesce(clean("carrier_code"), F.lit(cfg.audit_carrier_code)).alias("carrier_code"),
        clean("service_level").alias("service_level"),
        F.col("actual_scale_weight").cast(schemas.POUNDS).alias("actual_scale_weight_lbs"),
        F.col("package_length_in").cast(schemas.POUNDS).alias("package_length_in"),
        F.col("package_width_in").cast(schemas.POUNDS).alias("package_width_in"),
        F.col("package_height_in").cast(schemas.POUNDS).alias("package_height_in"),
        # Volume from the raw dimensions, multiplied exactly before rounding.
        (F.col("package_length_in") * F.col("package_width_in") * F.col("package_height_in"))
        .cast("decimal(14,2)")
        .alias("package_volume_cuin"),
        clean("origin_warehouse").alias("origin_warehouse"),
        origin_zip.alias("origin_zip"),
        F.substring(origin_zip, 1, 3).alias("origin_zip3"),
        dest_zip.alias("dest_zip"),
        F.substring(dest_zip, 1, 3).alias("dest_zip3"),
        clean("dest_address_type").alias("dest_address_type"),
        F.coalesce(F.col("dest_address_cass_validated"), F.lit(False)).alias(
            "is_dest_address_cass_validated"
        ),
        F.col("scan_timestamp").cast(schemas.TS).alias("scan_timestamp"),
        F.col("scan_timestamp").cast("date").alias("scan_date"),
        F.col("dock_departure_timestamp").cast(schemas.TS).alias("dock_departure_timestamp"),
        F.col("expected_cost").cast(schemas.MONEY).alias("legacy_expected_cost_usd"),
    )


def stage_edi_invoices(raw: DataFrame, cfg: AuditConfig) -> DataFrame:
    """EDI charge lines on the shared invoice-line shape; received at midnight of the invoice date."""
    return raw.filter(F.col("tracking_id").isNotNull()).select(
        trim_spaces("edi_record_id").alias("invoice_line_id"),
        normalize_tracking_id("tracking_id").alias("tracking_id"),
        clean("carrier_invoice_id").alias("invoice_number"),
        F.lit(EDI_CHANNEL).alias("source_channel"),
        F.lit(cfg.audit_carrier_code).alias("carrier_code"),
        clean("service_level_billed").alias("service_level_billed"),
        F.col("zone_billed").cast("int").alias("zone_billed"),
        trim_spaces("dest_zip").alias("dest_zip"),
        F.col("billed_weight").cast(schemas.POUNDS).alias("billed_weight_lbs"),
        F.col("base_rate").cast(schemas.MONEY).alias("billed_base_rate_usd"),
        F.col("fuel_surcharge").cast(schemas.MONEY).alias("billed_fuel_surcharge_usd"),
        F.col("total_billed_amount").cast(schemas.MONEY).alias("billed_total_usd"),
        F.col("invoice_date").cast("date").alias("invoice_date"),
        F.col("delivery_timestamp").cast(schemas.TS).alias("delivery_timestamp"),
        F.col("invoice_date").cast(schemas.TS).alias("invoice_received_at"),
    )


def stage_portal_invoices(raw: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Portal-extracted charge lines; the extraction time is the receipt time."""
    return raw.filter(F.col("tracking_id").isNotNull()).select(
        F.concat(F.lit(PORTAL_LINE_PREFIX), F.col("portal_record_id").cast("string")).alias(
            "invoice_line_id"
        ),
        normalize_tracking_id("tracking_id").alias("tracking_id"),
        clean("invoice_number").alias("invoice_number"),
        F.lit(PORTAL_CHANNEL).alias("source_channel"),
        F.coalesce(clean("carrier_name"), F.lit(cfg.audit_carrier_code)).alias("carrier_code"),
        clean("service_level_billed").alias("service_level_billed"),
        F.col("zone_billed").cast("int").alias("zone_billed"),
        trim_spaces("dest_zip").alias("dest_zip"),
        F.col("billed_weight").cast(schemas.POUNDS).alias("billed_weight_lbs"),
        F.col("base_charge").cast(schemas.MONEY).alias("billed_base_rate_usd"),
        F.col("fuel_surcharge").cast(schemas.MONEY).alias("billed_fuel_surcharge_usd"),
        F.col("grand_total").cast(schemas.MONEY).alias("billed_total_usd"),
        F.col("invoice_date").cast("date").alias("invoice_date"),
        F.col("delivery_timestamp").cast(schemas.TS).alias("delivery_timestamp"),
        F.col("extraction_timestamp").cast(schemas.TS).alias("invoice_received_at"),
    )


def unify_invoice_lines(edi: DataFrame, portal: DataFrame) -> DataFrame:
    """Bag union of both channels; repeats are kept as duplicate-billing evidence."""
    return edi.select(INVOICE_LINE_COLUMNS).unionByName(portal.select(INVOICE_LINE_COLUMNS))


def stage_fee_lines(raw: DataFrame) -> DataFrame:
    """Accessorial fee lines with cleaned codes and the (tracking id, invoice) link."""
    return raw.filter(F.col("tracking_id").isNotNull()).select(
        trim_spaces("accessorial_charge_id").alias("accessorial_charge_id"),
        normalize_tracking_id("tracking_id").alias("tracking_id"),
        clean("invoice_number").alias("invoice_number"),
        clean("source_channel").alias("source_channel"),
        F.col("charge_line_number").cast("int").alias("charge_line_number"),
        clean("accessorial_code").alias("accessorial_code"),
        F.col("accessorial_amount").cast(schemas.MONEY).alias("accessorial_amount_usd"),
        F.col("invoice_date").cast("date").alias("invoice_date"),
    )
