"""Explicit schemas of the raw feeds and the carrier contract tables.

Nothing is inferred: every read applies one of these, and a file whose column
types differ from it is rejected before any row is read.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S = StringType()
I = IntegerType()
L = LongType()
B = BooleanType()
D = DateType()
TS = TimestampNTZType()
MONEY = DecimalType(12, 2)
POUNDS = DecimalType(10, 2)
INCHES_RAW = DecimalType(10, 3)
FUEL_RATE = DecimalType(8, 5)
# Wide type for sums and derived amounts.
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---- raw feeds --------------------------------------------------------------

WMS_PACKAGE_SCANS = _schema(
    ("package_id", S),
    ("tracking_id", S),
    ("carrier_code", S),
    ("service_level", S),
    ("actual_scale_weight", POUNDS),
    ("package_length_in", INCHES_RAW),
    ("package_width_in", INCHES_RAW),
    ("package_height_in", INCHES_RAW),
    ("origin_warehouse", S),
    ("origin_zip", S),
    ("dest_zip", S),
    ("dest_address_type", S),
    ("dest_address_cass_validated", B),
    ("scan_timestamp", TS),
    ("dock_departure_timestamp", TS),
    ("expected_cost", MONEY),
)

EDI_INVOICES = _schema(
    ("edi_record_id", S),
    ("tracking_id", S),
    ("carrier_invoice_id", S),
    ("billed_weight", POUNDS),
    ("base_rate", MONEY),
    ("fuel_surcharge", MONEY),
    ("total_billed_amount", MONEY),
    ("service_level_billed", S),
    ("zone_billed", I),
    ("dest_zip", S),
    ("delivery_timestamp", TS),
    ("invoice_date", D),
)

PORTAL_INVOICES = _schema(
    ("portal_record_id", L),
    ("tracking_id", S),
    ("invoice_number", S),
    ("carrier_name", S),
    ("billed_weight", POUNDS),
    ("base_charge", MONEY),
    ("fuel_surcharge", MONEY),
    ("grand_total", MONEY),
    ("extraction_timestamp", TS),
    ("extraction_source", S),
    ("invoice_date", D),
    ("service_level_billed", S),
    ("zone_billed", I),
    ("delivery_timestamp", TS),
    ("dest_zip", S),
)

ACCESSORIAL_CHARGES = _schema(
    ("accessorial_charge_id", S),
    ("tracking_id", S),
    ("invoice_number", S),
    ("source_channel", S),
    ("charge_line_number", I),
    ("accessorial_code", S),
    ("accessorial_amount", MONEY),
    ("invoice_date", D),
)

FEEDS: dict[str, StructType] = {
    "wms_package_scans": WMS_PACKAGE_SCANS,
    "edi_invoices": EDI_INVOICES,
    "portal_invoices": PORTAL_INVOICES,
    "accessorial_charges": ACCESSORIAL_CHARGES,
}

# ---- carrier contract -------------------------------------------------------

CONTRACT_TERMS = _schema(
    ("carrier_code", S),
    ("contract_id", S),
    ("dim_divisor", I),
    ("effective_date", D),
    ("expiration_date", D),
    ("billing_currency", S),
)

SERVICE_LEVELS = _schema(
    ("carrier_code", S),
    ("service_level", S),
    ("guaranteed_transit_hours", I),
    ("is_gsr_eligible", B),
    ("service_description", S),
)

ZONE_MATRIX = _schema(
    ("carrier_code", S),
    ("origin_zip3", S),
    ("dest_zip3", S),
    ("zone", I),
)

RATE_CARD = _schema(
    ("carrier_code", S),
    ("service_level", S),
    ("zone", I),
    ("weight_tier_min_lbs", I),
    ("weight_tier_max_lbs", I),
    ("contract_base_rate_usd", MONEY),
    ("effective_date", D),
    ("expiration_date", D),
)

FUEL_INDEX = _schema(
    ("carrier_code", S),
    ("week_start_date", D),
    ("week_end_date", D),
    ("fuel_surcharge_pct", FUEL_RATE),
)

ACCESSORIAL_TARIFF = _schema(
    ("carrier_code", S),
    ("accessorial_code", S),
    ("contract_amount_usd", MONEY),
    ("authorization_rule", S),
    ("is_fuel_surchargeable", B),
)

CONTRACT_TABLES: dict[str, StructType] = {
    "contract_terms": CONTRACT_TERMS,
    "service_levels": SERVICE_LEVELS,
    "zone_matrix": ZONE_MATRIX,
    "rate_card": RATE_CARD,
    "fuel_index": FUEL_INDEX,
    "accessorial_tariff": ACCESSORIAL_TARIFF,
}
