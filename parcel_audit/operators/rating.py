"""Physical truth and contract expectation of each scanned package.

Contract lookups with ranges (contract dates, weight tiers, fuel weeks) are
turned into equi-joins by exploding each range into its days or whole pounds.
A package then probes one hash bucket instead of scanning every range row of
its carrier, and the exploded tables are broadcast only after their measured
size is checked. Overlapping ranges still repeat a package once per match,
exactly as a range join would.

Neither step shuffles the scans: every join here is against a contract table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcel_audit import schemas
from parcel_audit.functions.columns import round2
from parcel_audit.session import broadcast_if_small
from parcel_audit.sources.tables import Contract

BASIS_DIMENSIONAL = "DIMENSIONAL"
BASIS_ACTUAL = "ACTUAL_SCALE"


def _days(start: str, end: str) -> F.Column:
    return F.explode(F.sequence(F.col(start), F.col(end), F.expr("INTERVAL 1 DAY")))


@dataclass(frozen=True)
class ContractLookups:
    """Equi-join forms of the contract tables, each hinted for broadcast only when small."""

    terms: DataFrame
    zones: DataFrame
    services: DataFrame
    rates_by_pound: DataFrame
    fuel_by_day: DataFrame
    tariff: DataFrame

    @classmethod
    def build(cls, contract: Contract) -> "ContractLookups":
        sizes = contract_lookup_sizes(contract)
        terms = (
            contract.contract_terms.filter(F.col("effective_date") <= F.col("expiration_date"))
            .select(
                F.col("carrier_code").alias("terms_carrier"),
                F.col("effective_date").alias("terms_from"),
                F.col("expiration_date").alias("terms_to"),
                "contract_id",
                "dim_divisor",
            )
        )
        zones = contract.zone_matrix.select("carrier_code", "origin_zip3", "dest_zip3", "zone")
        services = contract.service_levels.select(
            "carrier_code", "service_level", "guaranteed_transit_hours", "is_gsr_eligible"
        )
        rates = (
            contract.rate_card.filter(F.col("weight_tier_min_lbs") <= F.col("weight_tier_max_lbs"))
            .select(
                "carrier_code",
                "service_level",
                "zone",
                F.explode(F.sequence("weight_tier_min_lbs", "weight_tier_max_lbs")).alias(
                    "rating_weight_lbs"
                ),
                "weight_tier_min_lbs",
                "weight_tier_max_lbs",
                "contract_base_rate_usd",
                F.col("effective_date").alias("rate_effective_date"),
                F.col("expiration_date").alias("rate_expiration_date"),
            )
        )
        fuel = (
            contract.fuel_index.filter(F.col("week_start_date") <= F.col("week_end_date"))
            .select(
                "carrier_code",
                _days("week_start_date", "week_end_date").alias("scan_date"),
                F.col("week_start_date").alias("fuel_index_week_start_date"),
                "fuel_surcharge_pct",
            )
        )
        tariff = contract.accessorial_tariff.select(
            "accessorial_code", "contract_amount_usd", "authorization_rule"
        )
        return cls(
            terms=broadcast_if_small(terms, sizes["terms"]),
            zones=broadcast_if_small(zones, sizes["zones"]),
            services=broadcast_if_small(services, sizes["services"]),
            rates_by_pound=broadcast_if_small(rates, sizes["rates_by_pound"]),
            fuel_by_day=broadcast_if_small(fuel, sizes["fuel_by_day"]),
            tariff=broadcast_if_small(tariff, sizes["tariff"]),
        )


def contract_lookup_sizes(contract: Contract) -> dict[str, int]:
    """Exact row counts of the exploded lookups, measured in one small job."""

    def span(lo: str, hi: str) -> F.Column:
        return F.sum(F.when(F.col(lo) <= F.col(hi), F.datediff(F.col(hi), F.col(lo)) + 1))

    def width(lo: str, hi: str) -> F.Column:
        return F.sum(F.when(F.col(lo) <= F.col(hi), F.col(hi) - F.col(lo) + 1))

    parts = [
        contract.contract_terms.agg(F.count(F.lit(1)).alias("n")).select(F.lit("terms").alias("k"), "n"),
        contract.zone_matrix.agg(F.count(F.lit(1)).alias("n")).select(F.lit("zones").alias("k"), "n"),
        contract.service_levels.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("services").alias("k"), "n"
        ),
        contract.rate_card.agg(width("weight_tier_min_lbs", "weight_tier_max_lbs").alias("n")).select(
            F.lit("rates_by_pound").alias("k"), "n"
        ),
        contract.fuel_index.agg(span("week_start_date", "week_end_date").alias("n")).select(
            F.lit("fuel_by_day").alias("k"), "n"
        ),
        contract.accessorial_tariff.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("tariff").alias("k"), "n"
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part.select("k", F.col("n").cast("long").alias("n")))
    return {row["k"]: int(row["n"] or 0) for row in out.collect()}


# ---- physical truth ---------------------------------------------------------


def attach_contract_terms(scans: DataFrame, lookups: ContractLookups) -> DataFrame:
    """Contract in force on the scan date for the same carrier: contract id and divisor.

    The dates are a condition on the carrier's few contracts, so a contract
    without an end date costs no more than any other.
    """
    in_force = (F.col("carrier_code") == F.col("terms_carrier")) & F.col("scan_date").between(F.col("terms_from"), F.col("terms_to"))
    return scans.join(lookups.terms, in_force, "left").drop("terms_carrier", "terms_from", "terms_to")


def resolve_zone(scans: DataFrame, lookups: ContractLookups) -> DataFrame:
    """Zone from carrier and origin/destination ZIP3; the billed zone plays no part."""
    return scans.join(lookups.zones, ["carrier_code", "origin_zip3", "dest_zip3"], "left")


def attach_service_level(scans: DataFrame, lookups: ContractLookups) -> DataFrame:
    """Guaranteed transit hours and refund eligibility of the purchased service."""
    return scans.join(lookups.services, ["carrier_code", "service_level"], "left")


def dim_weight(volume: F.Column, divisor: F.Column) -> F.Column:
    """Volume / divisor computed exactly in decimal, rounded half away from zero to 2 places."""
    return round2(volume / divisor)


def dimensional_weight(pkgs: DataFrame) -> DataFrame:
    return pkgs.withColumn(
        "dim_weight_lbs", dim_weight(F.col("package_volume_cuin"), F.col("dim_divisor"))
    )


def billable_weight(pkgs: DataFrame) -> DataFrame:
    """Greater of scale and dimensional weight, its whole-pound ceiling, and which governs."""
    billable = F.greatest(
        F.col("actual_scale_weight_lbs").cast(schemas.AMOUNT), F.col("dim_weight_lbs")
    ).cast(schemas.AMOUNT)
    return pkgs.withColumns(
        {
            "billable_weight_expected_lbs": billable,
            "rating_weight_lbs": F.ceil(billable).cast("int"),
            "billable_weight_basis": F.when(
                F.col("dim_weight_lbs") > F.col("actual_scale_weight_lbs"), F.lit(BASIS_DIMENSIONAL)
            ).otherwise(F.lit(BASIS_ACTUAL)),
        }
    )


def delivery_commitment(pkgs: DataFrame) -> DataFrame:
    """Dock departure plus the guaranteed hours on a zone-free clock."""
    return pkgs.withColumn(
        "guaranteed_delivery_timestamp",
        F.col("dock_departure_timestamp")
        + F.make_dt_interval(hours=F.col("guaranteed_transit_hours")),
    )


PHYSICAL_TRUTH_COLUMNS = [
    "package_id",
    "tracking_id",
    "carrier_code",
    "service_level",
    "contract_id",
    "dim_divisor",
    "zone",
    "guaranteed_transit_hours",
    "is_gsr_eligible",
    "actual_scale_weight_lbs",
    "package_length_in",
    "package_width_in",
    "package_height_in",
    "package_volume_cuin",
    "origin_warehouse",
    "origin_zip",
    "origin_zip3",
    "dest_zip",
    "dest_zip3",
    "dest_address_type",
    "is_dest_address_cass_validated",
    "scan_timestamp",
    "scan_date",
    "dock_departure_timestamp",
    "dim_weight_lbs",
    "billable_weight_expected_lbs",
    "rating_weight_lbs",
    "billable_weight_basis",
    "guaranteed_delivery_timestamp",
]


def physical_truth(scans: DataFrame, lookups: ContractLookups) -> DataFrame:
    """Staged scan plus contract, zone, service commitment and the three weights (29 columns)."""
    return (
        scans.transform(lambda d: attach_contract_terms(d, lookups))
        .transform(lambda d: resolve_zone(d, lookups))
        .transform(lambda d: attach_service_level(d, lookups))
        .transform(dimensional_weight)
        .transform(billable_weight)
        .transform(delivery_commitment)
        .select(PHYSICAL_TRUTH_COLUMNS)
    )


# ---- contract expectations --------------------------------------------------


def lookup_base_rate(pkgs: DataFrame, lookups: ContractLookups) -> DataFrame:
    """Rate-card row for carrier, service, zone and rating weight, valid on the scan date."""
    rates = lookups.rates_by_pound
    joined = pkgs.join(
        rates,
        (pkgs["carrier_code"] == rates["carrier_code"])
        & (pkgs["service_level"] == rates["service_level"])
        & (pkgs["zone"] == rates["zone"])
        & (pkgs["rating_weight_lbs"] == rates["rating_weight_lbs"])
        & pkgs["scan_date"].between(rates["rate_effective_date"], rates["rate_expiration_date"]),
        "left",
    )
    return joined.select(
        pkgs["*"],
        rates["weight_tier_min_lbs"],
        rates["weight_tier_max_lbs"],
        rates["contract_base_rate_usd"],
    )


def lookup_fuel_index(pkgs: DataFrame, lookups: ContractLookups) -> DataFrame:
    """Fuel week containing the scan date (never the invoice date) for the same carrier."""
    return pkgs.join(lookups.fuel_by_day, ["carrier_code", "scan_date"], "left")


def expected_fuel(rated: DataFrame) -> DataFrame:
    """Contract base times fuel rate, rounded half away from zero, plus the two match flags."""
    return rated.withColumns(
        {
            "expected_fuel_surcharge_usd": round2(
                F.col("contract_base_rate_usd") * F.col("fuel_surcharge_pct")
            ),
            "has_rate_card_match": F.col("contract_base_rate_usd").isNotNull(),
            "has_fuel_index_match": F.col("fuel_surcharge_pct").isNotNull(),
        }
    )


CONTRACT_EXPECTATION_COLUMNS = [
    "weight_tier_min_lbs",
    "weight_tier_max_lbs",
    "contract_base_rate_usd",
    "fuel_index_week_start_date",
    "fuel_surcharge_pct",
    "expected_fuel_surcharge_usd",
    "has_rate_card_match",
    "has_fuel_index_match",
]


def contract_expectations(physical: DataFrame, lookups: ContractLookups) -> DataFrame:
    """Physical truth with the rate tier, base rate, fuel week and rate, and expected fuel."""
    return (
        physical.transform(lambda d: lookup_base_rate(d, lookups))
        .transform(lambda d: lookup_fuel_index(d, lookups))
        .transform(expected_fuel)
        .select(PHYSICAL_TRUTH_COLUMNS + CONTRACT_EXPECTATION_COLUMNS)
    )
