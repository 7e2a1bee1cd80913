"""Contract prices under changed facts: why a rate was too high, and what another contract would cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcel_audit.functions.columns import dec, zero_if_null
from parcel_audit.operators import rating
from parcel_audit.operators.rating import ContractLookups

SAME_RATE_USD = "0.05"  # a contract rate this near to the billed one explains it
CAUSES = ("weight", "zone", "service", "early_rate")
SUM = "decimal(28,2)"


def _facts(cause: str, weight: str = "rating_weight_lbs", zone: str = "zone", service: str = "service_level") -> Column:
    return F.struct(F.lit(cause).alias("cause"), F.col(weight).alias("pounds"), F.col(zone).alias("in_zone"), F.col(service).alias("service"))


def overcharge_causes(recon: DataFrame, lookups: ContractLookups) -> DataFrame:
    """Per package with a base-rate overcharge, which single wrong fact yields the billed rate.

    The rate card is looked up once more for each fact that was billed differently,
    and for the rates not yet in force on the scan date. Only overcharged packages
    take part, with at most four lookups each.
    """
    found = recon.where("is_base_rate_overcharge").withColumn("billed_pounds", F.ceil("billed_weight_lbs").cast("int"))
    changed = F.array(
        F.when(F.col("billed_pounds") != F.col("rating_weight_lbs"), _facts("weight", weight="billed_pounds")),
        F.when(F.col("zone_billed") != F.col("zone"), _facts("zone", zone="zone_billed")),
        F.when(F.col("service_level_billed") != F.col("service_level"), _facts("service", service="service_level_billed")),
        _facts("early_rate"),
    )
    result = ["tracking_id", "billed_base_rate_usd", "contract_base_rate_usd", "base_rate_variance_usd"]
    tried = found.select(*result, "carrier_code", "scan_date", F.inline(F.array_compact(changed)))
    rates = lookups.rates_by_pound.withColumnRenamed("contract_base_rate_usd", "rate")
    starts_later = rates["rate_effective_date"] > tried["scan_date"]
    in_force = tried["scan_date"].between(rates["rate_effective_date"], rates["rate_expiration_date"])
    matched = tried.join(
        rates,
        (tried["carrier_code"] == rates["carrier_code"])
        & (tried["service"] == rates["service_level"])
        & (tried["in_zone"] == rates["zone"])
        & (tried["pounds"] == rates["rating_weight_lbs"])
        & F.when(tried["cause"] == "early_rate", starts_later).otherwise(in_force)
        & (F.abs(rates["rate"] - tried["billed_base_rate_usd"]) <= dec(SAME_RATE_USD)),
        "left",
    )
    flags = [F.coalesce(F.bool_or((F.col("cause") == c) & F.col("rate").isNotNull()), F.lit(False)).alias(f"is_{c}_cause") for c in CAUSES]
    return matched.groupBy(*result).agg(*flags)


def with_price(packages: DataFrame, lookups: ContractLookups, into: str) -> DataFrame:
    """The packages with a struct `into` (zone, cost): what a contract charges for base and fuel; a null cost has no rate."""
    steps = (rating.attach_contract_terms, rating.resolve_zone, lambda d, _: rating.billable_weight(rating.dimensional_weight(d)))
    priced = packages
    for step in (*steps, rating.lookup_base_rate, rating.lookup_fuel_index, lambda d, _: rating.expected_fuel(d)):
        priced = step(priced, lookups)
    cost = F.col("contract_base_rate_usd") + zero_if_null("expected_fuel_surcharge_usd")
    return priced.select(*[F.col(c) for c in packages.columns], F.struct("zone", cost.cast("decimal(18,2)").alias("cost")).alias(into))


def contract_renewal_impact(scans: DataFrame, current: ContractLookups, proposed: ContractLookups) -> DataFrame:
    """Packages and their cost under two contracts, per staged service and zone of the current one.

    Both prices are attached in one pass over the scans, without a shuffle. Costs are
    summed over the packages that both contracts have a rate for.
    """
    priced = with_price(with_price(scans, current, "now"), proposed, "then")
    comparable = F.col("now.cost").isNotNull() & F.col("then.cost").isNotNull()

    def total(cost: str) -> Column:
        return F.coalesce(F.sum(F.when(comparable, F.col(cost))), F.lit(0)).cast(SUM)

    return priced.groupBy("service_level", F.col("now.zone").alias("zone")).agg(
        F.count(F.lit(1)).alias("packages"),
        F.count(F.when(comparable, F.lit(1))).alias("comparable_packages"),
        total("now.cost").alias("current_cost_usd"),
        total("then.cost").alias("proposed_cost_usd"),
    )
