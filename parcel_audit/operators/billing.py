"""Billed reality of each package: the primary charge line and the all-lines rollup.

The first-billed line of a package is its primary line; gates 1, 2, 3 and 5
judge it, and every later line is duplicate exposure for gate 4. The order is
invoice_received_at, invoice_date, source_channel, invoice_number, then
invoice_line_id, ascending with NULLs last.

Instead of numbering lines with a window over each tracking id (which puts a
whole key in one task), the primary line is found by aggregation: the minimum
of a struct whose leading fields are the sort keys. Minimum and the other
aggregates here combine map-side, so a tracking id holding a large share of
all lines (the blank key '' is one) is pre-aggregated before it is shuffled.

Two aggregation levels are used:

* per (tracking id, invoice number): the invoice lines and the per-code fee
  summaries of that invoice meet, so each invoice's fees travel with its own
  first line without a join on the two keys;
* per tracking id: the invoice groups (and, in the reconciliation, the
  package's scan row) meet, giving the primary line with its invoice's fees,
  the counts, totals and lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcel_audit import schemas
from parcel_audit.functions.columns import joined_sorted, round2, zero_if_null
from parcel_audit.operators import fees as fee_ops
from parcel_audit.session import work_dir

# Sort keys of billing order, each ascending with NULLs last.
BILLING_ORDER = [
    "invoice_received_at",
    "invoice_date",
    "source_channel",
    "invoice_number",
    "invoice_line_id",
]

# Staged values of a line that the primary line carries forward.
LINE_VALUES = [
    "carrier_code",
    "service_level_billed",
    "zone_billed",
    "dest_zip",
    "billed_weight_lbs",
    "billed_base_rate_usd",
    "billed_fuel_surcharge_usd",
    "billed_total_usd",
    "delivery_timestamp",
]


def _order_fields() -> list[Column]:
    """Struct fields that sort like the billing order with NULLs last."""
    out = []
    for i, name in enumerate(BILLING_ORDER):
        out.append(F.col(name).isNull().alias(f"k{i}_null"))
        out.append(F.col(name).alias(f"k{i}"))
    return out


def line_struct() -> Column:
    """A line as a struct that orders by billing order."""
    return F.struct(*_order_fields(), *[F.col(c) for c in LINE_VALUES])


def _billing_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in BILLING_ORDER]


def sequence_billing(lines: DataFrame) -> DataFrame:
    """Number each package's lines 1, 2, 3 ... in billing order.

    All lines are range-partitioned on (id, billing order), so an id with very
    many lines (the blank id, for one) spreads over several slices. Each slice
    numbers its own lines; the counts of the earlier slices of the same id, a
    small table, give the offset. The slices are checkpointed, so both readers
    see the same ones even if a lost executor forces the shuffle to run again.
    """
    work_dir(lines.sparkSession)
    sliced = (
        lines.repartitionByRange(F.col("tracking_id"), *_billing_order())
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    in_slice = Window.partitionBy("tracking_id", "_slice").orderBy(*_billing_order())
    earlier = Window.partitionBy("tracking_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy("tracking_id", "_slice")
        .agg(F.count(F.lit(1)).alias("_size"))
        .select("tracking_id", "_slice", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    )
    return (
        sliced.withColumn("_local", F.row_number().over(in_slice))
        .join(offsets, ["tracking_id", "_slice"])
        .withColumn("billing_sequence", (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_slice", "_local", "_offset")
    )


def invoice_groups(lines: DataFrame, fee_codes: DataFrame) -> DataFrame:
    """One row per (tracking id, invoice number) seen on a line or a fee line.

    Carries the invoice's line count, its first line in billing order, its
    channels, total billed, heaviest weight and earliest delivery, and the
    per-code fee summaries of that invoice.
    """
    line_rows = lines.select(
        "tracking_id",
        "invoice_number",
        F.lit(True).alias("is_line"),
        line_struct().alias("line"),
        "source_channel",
        "billed_total_usd",
        "billed_weight_lbs",
        "delivery_timestamp",
        F.lit(None).cast(fee_ops.FEE_CODE_SUMMARY).alias("fee"),
    )
    fee_rows = fee_codes.select(
        "tracking_id",
        "invoice_number",
        F.lit(False).alias("is_line"),
        F.lit(None).cast(line_rows.schema["line"].dataType).alias("line"),
        F.lit(None).cast("string").alias("source_channel"),
        F.lit(None).cast(schemas.MONEY).alias("billed_total_usd"),
        F.lit(None).cast(schemas.POUNDS).alias("billed_weight_lbs"),
        F.lit(None).cast(schemas.TS).alias("delivery_timestamp"),
        fee_ops.fee_code_struct().alias("fee"),
    )
    return (
        line_rows.unionByName(fee_rows)
        .groupBy("tracking_id", "invoice_number")
        .agg(
            F.count(F.when(F.col("is_line"), F.lit(1))).alias("line_count"),
            F.min("line").alias("first_line"),
            F.collect_set("source_channel").alias("channels"),
            F.sum("billed_total_usd").alias("total_billed"),
            F.max("billed_weight_lbs").alias("max_weight"),
            F.min("delivery_timestamp").alias("first_delivery"),
            F.collect_list("fee").alias("fee_codes"),
        )
    )


def _primary_struct() -> Column:
    return F.when(
        F.col("line_count") > 0,
        F.struct(F.col("first_line").alias("line"), F.col("invoice_number"), F.col("fee_codes")),
    )


def package_billing_aggregates() -> list[Column]:
    """Aggregates over a package's invoice groups (rows without lines contribute nothing)."""
    has_lines = F.col("line_count") > 0
    return [
        F.sum("line_count").alias("billed_line_count"),
        F.min(_primary_struct()).alias("primary"),
        F.count(F.when(has_lines & F.col("invoice_number").isNotNull(), F.lit(1))).alias(
            "distinct_invoice_number_count"
        ),
        F.collect_list(F.when(has_lines, F.col("invoice_number"))).alias("invoice_numbers"),
        F.collect_list(F.when(has_lines, F.col("channels"))).alias("channel_sets"),
        F.sum("total_billed").alias("billed_total_all_lines"),
        F.max("max_weight").alias("max_billed_weight_lbs"),
        F.min("first_delivery").alias("first_delivery_timestamp"),
    ]


def bills_by_day(lines: DataFrame) -> DataFrame:
    """Lines received per (tracking id, invoice number, channel, day), with the first of them in billing order."""
    day = F.to_date("invoice_received_at").alias("received_date")
    return lines.groupBy("tracking_id", "invoice_number", "source_channel", day).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min(line_struct()).alias("first_line"),
        F.sum("billed_total_usd").alias("total_billed"),
        F.max("billed_weight_lbs").alias("max_weight"),
        F.min("delivery_timestamp").alias("first_delivery"),
    )


def dated_billing(lines: DataFrame, fee_codes: DataFrame) -> DataFrame:
    """Each package's bills by day, and the fee summaries of its invoices, as rows of one shape."""
    fees = fee_codes.select("tracking_id", "invoice_number", fee_ops.fee_code_struct().alias("fee"))
    return bills_by_day(lines).unionByName(fees, allowMissingColumns=True)


def dated_billing_aggregates() -> list[Column]:
    """Aggregates over a package's ``dated_billing``, from which ``billing_from_bills`` tells any day's billing."""
    bill = F.struct("received_date", "invoice_number", "source_channel", "line_count", "total_billed", "max_weight", "first_delivery")
    return [
        F.min("first_line").alias("first_line"),
        F.collect_list(F.when(F.col("line_count") > 0, bill)).alias("bills"),
        F.collect_list(F.when(F.col("fee").isNotNull(), F.struct("invoice_number", "fee"))).alias("fees"),
    ]


def billing_from_bills() -> dict[str, Column]:
    """The columns of ``package_billing_aggregates`` from those of a package's ``bills`` that have arrived.

    Billing order begins with the time of receipt, so a package's primary line stays
    the same from its first bill on.
    """
    invoices = "array_distinct(array_compact(transform(bills, b -> b.invoice_number)))"
    total = "CAST(coalesce(total + b.total_billed, total, b.total_billed) AS DECIMAL(32,2))"
    text = {
        "billed_line_count": "aggregate(bills, 0L, (n, b) -> n + b.line_count)",
        "primary": """CASE WHEN size(bills) > 0 THEN struct(
            first_line AS line,
            first_line.k3 AS invoice_number,
            transform(filter(fees, f -> f.invoice_number <=> first_line.k3), f -> f.fee) AS fee_codes) END""",
        "distinct_invoice_number_count": f"size({invoices})",
        "invoice_numbers": invoices,
        "channel_sets": "array(transform(bills, b -> b.source_channel))",
        "billed_total_all_lines": f"aggregate(bills, CAST(NULL AS DECIMAL(32,2)), (total, b) -> {total})",
        "max_billed_weight_lbs": "array_max(transform(bills, b -> b.max_weight))",
        "first_delivery_timestamp": "array_min(transform(bills, b -> b.first_delivery))",
    }
    return {name: F.expr(expr) for name, expr in text.items()}


def billing_columns(address_type: str, cass_validated: str) -> dict[str, Column]:
    """Billed-reality columns from the package aggregates, ruling the primary invoice's fees.

    The delivery point is given as SQL column expressions.
    """
    p = F.col("primary")
    line = p["line"]
    channels = F.array_distinct(F.flatten(F.col("channel_sets")))
    ruled = fee_ops.rule_fee_summaries("primary.fee_codes", address_type, cass_validated)
    has_lines = F.coalesce(F.col("billed_line_count"), F.lit(0)) > 0
    all_lines_total = F.col("billed_total_all_lines").cast(schemas.AMOUNT)
    out = {
        "primary_invoice_line_id": line["k4"],
        "primary_invoice_number": p["invoice_number"],
        "primary_source_channel": line["k2"],
        "primary_invoice_date": line["k1"],
        "primary_invoice_received_at": line["k0"],
    }
    for c in LINE_VALUES:
        out[c if c != "carrier_code" else "billed_carrier_code"] = line[c]
    for name, expr in ruled.items():
        out[name] = F.when(p.isNotNull(), expr)
    out.update(
        {
            "primary_delivery_timestamp": line["delivery_timestamp"],
            "actual_delivery_timestamp": F.coalesce(
                line["delivery_timestamp"], F.col("first_delivery_timestamp")
            ),
            "billed_line_count": F.when(has_lines, F.col("billed_line_count").cast("long")),
            "distinct_invoice_number_count": F.when(
                has_lines, F.col("distinct_invoice_number_count").cast("long")
            ),
            "distinct_source_channel_count": F.when(has_lines, F.size(channels).cast("long")),
            "all_invoice_numbers": F.when(has_lines, joined_sorted(F.col("invoice_numbers"))),
            "all_source_channels": F.when(has_lines, joined_sorted(channels)),
            "billed_total_all_lines_usd": all_lines_total,
            "duplicate_billed_amount_usd": zero_if_null(
                round2(all_lines_total - line["billed_total_usd"])
            ),
            "has_carrier_invoice": has_lines,
        }
    )
    return out


def _fees_if_unauthorized() -> dict[str, Column]:
    """Fees of an invoice group, once for each of its lines, by the condition that would authorize them."""
    conditions = {
        "fees_if_not_residential": f"e.rule = '{fee_ops.RULE_RESIDENTIAL}'",
        "fees_if_validated": f"e.rule = '{fee_ops.RULE_NOT_CASS_VALIDATED}'",
        "fees_never_authorized": f"coalesce(e.rule NOT IN {fee_ops.AUTHORIZATION_RULES}, true)",
    }
    amounts = "aggregate(filter(fee_codes, e -> {}), CAST(0 AS DECIMAL(28,2)), (n, e) -> CAST(n + coalesce(e.amount, 0) AS DECIMAL(28,2)))"
    return {name: F.expr(f"CAST(line_count * {amounts.format(condition)} AS DECIMAL(28,2))") for name, condition in conditions.items()}


def package_billing(
    lines: DataFrame, fees: DataFrame, tariff: DataFrame, scan_facts: DataFrame
) -> DataFrame:
    """Billed reality per distinct tracking id among the invoice lines.

    ``scan_facts`` gives (tracking_id, dest_address_type, is_dest_address_cass_validated)
    of scanned packages; ids without a scan have NULL facts, so their conditional
    fees are unauthorized.
    """
    by_condition = _fees_if_unauthorized()
    groups = invoice_groups(lines, fee_ops.summarize_fee_codes(fees, tariff)).withColumns(by_condition)
    facts = scan_facts.select(
        "tracking_id",
        F.struct("dest_address_type", "is_dest_address_cass_validated").alias("point"),
    )
    group_rows = groups.select("*", F.lit(None).cast(facts.schema["point"].dataType).alias("point"))
    fact_rows = facts.select(
        "tracking_id",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in groups.schema.fields if f.name != "tracking_id"],
        "point",
    )
    merged = (
        group_rows.unionByName(fact_rows)
        .groupBy("tracking_id")
        .agg(*package_billing_aggregates(), F.first("point", ignorenulls=True).alias("point"), *[F.sum(c).alias(c) for c in by_condition])
        .filter(F.col("billed_line_count") > 0)
    )
    cols = billing_columns("point.dest_address_type", "point.is_dest_address_cass_validated")
    residential = F.coalesce(F.col("point.dest_address_type") == fee_ops.RESIDENTIAL_ADDRESS, F.lit(False))
    not_validated = F.coalesce(~F.col("point.is_dest_address_cass_validated"), F.lit(False))
    unauthorized = (
        F.col("fees_never_authorized")
        + F.when(residential, 0).otherwise(F.col("fees_if_not_residential"))
        + F.when(not_validated, 0).otherwise(F.col("fees_if_validated"))
    )
    return merged.select(
        "tracking_id",
        *[expr.alias(name) for name, expr in cols.items()],
        unauthorized.cast(schemas.AMOUNT).alias("unauthorized_accessorial_all_lines_usd"),
        "max_billed_weight_lbs",
        "first_delivery_timestamp",
    )


def effective_delivery(lines: DataFrame) -> DataFrame:
    """Delivery time of each billed package: the primary line's, else the earliest on any line."""
    first = lines.groupBy("tracking_id").agg(F.min(line_struct()).alias("line"), F.min("delivery_timestamp").alias("first_delivery_timestamp"))
    primary = F.col("line.delivery_timestamp")
    return first.select(
        "tracking_id",
        primary.alias("primary_delivery_timestamp"),
        "first_delivery_timestamp",
        F.coalesce(primary, "first_delivery_timestamp").alias("actual_delivery_timestamp"),
    )


def attach_invoice_fees(lines: DataFrame, rollup: DataFrame) -> DataFrame:
    """Every invoice line with the fee rollup of its own (tracking id, invoice number).

    Lines sharing that pair each carry the whole sums; without a match the dollar
    columns are 0, the flags false and the code list NULL.
    """
    joined = lines.join(rollup, ["tracking_id", "invoice_number"], "left")
    zero_cols = [
        "billed_accessorial_usd",
        "authorized_accessorial_usd",
        "unauthorized_accessorial_usd",
        "unauthorized_residential_fee_usd",
        "unauthorized_address_correction_fee_usd",
    ]
    flag_cols = ["is_unauthorized_residential_fee", "is_unauthorized_address_correction_fee"]
    return joined.withColumns(
        {
            **{c: zero_if_null(c) for c in zero_cols},
            **{c: F.coalesce(F.col(c), F.lit(False)) for c in flag_cols},
        }
    )


def rollup_shipment_billing(lines_with_fees: DataFrame) -> DataFrame:
    """All lines of each tracking id: counts, totals, heaviest weight, earliest delivery, lists.

    Distinct counts come from the same bounded sets as the lists, so no row
    expansion is needed for two distinct aggregates.
    """
    agg = lines_with_fees.groupBy("tracking_id").agg(
        F.count(F.lit(1)).alias("billed_line_count"),
        F.collect_set("invoice_number").alias("invoice_set"),
        F.collect_set("source_channel").alias("channel_set"),
        F.sum("billed_total_usd").cast(schemas.AMOUNT).alias("billed_total_all_lines_usd"),
        F.sum("unauthorized_accessorial_usd").cast(schemas.AMOUNT).alias(
            "unauthorized_accessorial_all_lines_usd"
        ),
        F.max("billed_weight_lbs").alias("max_billed_weight_lbs"),
        F.min("delivery_timestamp").alias("first_delivery_timestamp"),
    )
    return agg.select(
        "tracking_id",
        "billed_line_count",
        F.size("invoice_set").cast("long").alias("distinct_invoice_number_count"),
        F.size("channel_set").cast("long").alias("distinct_source_channel_count"),
        "billed_total_all_lines_usd",
        "unauthorized_accessorial_all_lines_usd",
        "max_billed_weight_lbs",
        "first_delivery_timestamp",
        joined_sorted(F.col("invoice_set")).alias("all_invoice_numbers"),
        joined_sorted(F.col("channel_set")).alias("all_source_channels"),
    )
