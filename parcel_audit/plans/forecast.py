"""What the carrier will charge for new packages, learned from past invoices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcel_audit import schemas
from parcel_audit.functions.columns import zero_if_null
from parcel_audit.operators import billing
from parcel_audit.session import broadcast_if_small, work_dir

FIRST_DAY = date(2026, 10, 1)
ENOUGH = 20  # past packages that make a group's average reliable
# Ever coarser groups of packages; the first with enough of them decides.
GROUPS = (["service_level", "zone", "rating_weight_lbs"], ["service_level", "rating_weight_lbs"], ["rating_weight_lbs"], ["service_level"], [])


def predict_charges(packages: DataFrame, lines: DataFrame, first_day: date = FIRST_DAY) -> DataFrame:
    """tracking_id and predicted_total_usd of all packages scanned from `first_day` on.

    Only invoice lines received before that day count, the first-billed one of each
    package. A package with a contract price is predicted from it, times what the
    carrier has billed for each contract dollar of that service. For others, the
    average of similar past packages counts.

    What is learned is a sum and a count for each service, zone and pound, so it is
    small however many invoices there are.
    """
    work_dir(packages.sparkSession)
    before = lines.where(F.col("invoice_received_at") < F.lit(first_day).cast("timestamp_ntz"))
    billed = before.groupBy("tracking_id").agg(F.min(billing.line_struct()).alias("line")).select("tracking_id", F.col("line.billed_total_usd").alias("billed"))
    price = F.col("contract_base_rate_usd") + zero_if_null("expected_fuel_surcharge_usd")
    priced = packages.select("tracking_id", "scan_date", *GROUPS[0], price.alias("price"))

    past = priced.join(billed.where("billed is not null"), "tracking_id").groupBy(*GROUPS[0])
    learned = past.agg(
        F.count(F.lit(1)).alias("n"), F.sum("billed").alias("billed"), F.sum(F.when(F.col("price") > 0, F.col("billed"))).alias("priced_billed"), F.sum("price").alias("price")
    ).checkpoint()
    size = learned.count()

    out = priced.where(F.col("scan_date") >= F.lit(first_day))
    guesses = []
    for i, keys in enumerate([["service_level"], *GROUPS]):
        sums = learned.groupBy(*[F.col(k).alias(f"{k}_{i}") for k in keys]).agg(*[F.sum(c).alias(f"{c}_{i}") for c in ("n", "billed", "priced_billed", "price")])
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"{k}_{i}"))
        out = out.join(broadcast_if_small(sums, size), same, "left")
        mean = F.when(F.col(f"n_{i}") >= (ENOUGH if keys else 1), F.col(f"billed_{i}") / F.col(f"n_{i}"))
        factor = F.when(F.col(f"price_{i}") > 0, F.col(f"priced_billed_{i}") / F.col(f"price_{i}"))
        guesses.append(F.when(F.col(f"n_{i}") >= ENOUGH, F.col("price") * factor) if i == 0 else mean)
    predicted = F.greatest(F.coalesce(*[g.cast("decimal(18,6)") for g in (*guesses, F.col("price"), F.lit(0))]), F.lit(0))
    return out.select("tracking_id", F.round(predicted, 2).cast(schemas.MONEY).alias("predicted_total_usd"))
