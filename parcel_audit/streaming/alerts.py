"""Streaming alerts over the invoice feeds.

Both jobs keep per-tracking-id state in Spark's state store through a
streaming aggregation (update mode), and push each micro-batch's changed keys
into a table of its own. Lines are never dropped for lateness: no
watermark bounds the state, because a rebill can arrive weeks after its scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, DateType

from parcel_audit import schemas
from parcel_audit.config import AuditConfig
from parcel_audit.functions.columns import joined_sorted
from parcel_audit.operators import staging
from parcel_audit.streaming.tables import MaintainedTable, stream_feed

ALERT_SCHEMA = StructType(
    [
        StructField("tracking_id", StringType()),
        StructField("billed_line_count", LongType()),
        StructField("distinct_invoice_number_count", LongType()),
        StructField("distinct_source_channel_count", LongType()),
        StructField("all_invoice_numbers", StringType()),
        StructField("all_source_channels", StringType()),
    ]
)

BACKLOG_SCHEMA = StructType(
    [
        StructField("tracking_id", StringType()),
        StructField("package_id", StringType()),
        StructField("carrier_code", StringType()),
        StructField("service_level", StringType()),
        StructField("scan_date", DateType()),
    ]
)


def streamed_invoice_lines(spark: SparkSession, location: str, cfg: AuditConfig) -> DataFrame:
    """Both invoice feeds as one stream of staged lines."""
    edi = staging.stage_edi_invoices(stream_feed(spark, location, "edi_invoices", schemas.EDI_INVOICES), cfg)
    portal = staging.stage_portal_invoices(
        stream_feed(spark, location, "portal_invoices", schemas.PORTAL_INVOICES), cfg
    )
    return staging.unify_invoice_lines(edi, portal)


def _run(query_builder, state_dir: str, handler) -> None:
    query = (
        query_builder.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_duplicate_collision_stream(
    spark: SparkSession, location: str, state_dir: str, cfg: AuditConfig
) -> DataFrame:
    """Maintain the duplicate-billing alert table and return it after the feeds are drained."""
    alerts = MaintainedTable(spark, f"{state_dir}/alerts", "tracking_id", ALERT_SCHEMA)
    counts = streamed_invoice_lines(spark, location, cfg).groupBy("tracking_id").agg(
        F.count(F.lit(1)).alias("billed_line_count"),
        F.collect_set("invoice_number").alias("invoice_set"),
        F.collect_set("source_channel").alias("channel_set"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(
            "tracking_id",
            "billed_line_count",
            F.size("invoice_set").cast("long").alias("distinct_invoice_number_count"),
            F.size("channel_set").cast("long").alias("distinct_source_channel_count"),
            joined_sorted(F.col("invoice_set")).alias("all_invoice_numbers"),
            joined_sorted(F.col("channel_set")).alias("all_source_channels"),
        ).filter((F.col("distinct_invoice_number_count") > 1) | (F.col("distinct_source_channel_count") > 1))
        alerts.upsert(batch_id, changed)

    _run(counts, state_dir, handle)
    alerts.compact_if_long()
    return alerts.read()


def run_awaiting_invoice_stream(
    spark: SparkSession, location: str, state_dir: str, cfg: AuditConfig
) -> DataFrame:
    """Maintain the backlog of scanned, never-billed packages and return it after the feeds are drained."""
    backlog = MaintainedTable(spark, f"{state_dir}/backlog", "tracking_id", BACKLOG_SCHEMA)
    scans = staging.stage_scans(
        stream_feed(spark, location, "wms_package_scans", schemas.WMS_PACKAGE_SCANS), cfg
    ).select(
        "tracking_id",
        F.struct("package_id", "carrier_code", "service_level", "scan_date").alias("scan"),
        F.lit(0).cast("long").alias("lines"),
    )
    lines = streamed_invoice_lines(spark, location, cfg).select(
        "tracking_id",
        F.lit(None).cast(scans.schema["scan"].dataType).alias("scan"),
        F.lit(1).cast("long").alias("lines"),
    )
    state = scans.unionByName(lines).groupBy("tracking_id").agg(
        F.max("scan").alias("scan"), F.sum("lines").alias("lines")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        waiting = batch.filter(F.col("scan").isNotNull() & (F.col("lines") == 0)).select(
            "tracking_id", "scan.package_id", "scan.carrier_code", "scan.service_level", "scan.scan_date"
        )
        billed = batch.filter(F.col("lines") > 0).select("tracking_id")
        backlog.upsert(batch_id, waiting, deletes=billed)

    _run(state, state_dir, handle)
    backlog.compact_if_long()
    return backlog.read()
