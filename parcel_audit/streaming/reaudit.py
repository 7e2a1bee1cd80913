"""Incremental re-audit: keep the reconciliation current as billing lines stream in.

The job starts from a full batch reconciliation of the scans (before any
billing line has arrived). Each micro-batch of invoice and fee lines enters a
log of lines under its batch id, so a batch that is replayed after a restart
counts once. The tracking ids the batch touches are then re-audited from the log with the
same reconciliation plan as the batch job, and their rows enter the
maintained table as changes. Nothing is dropped for lateness: a line
landing weeks after its invoice date re-audits its package when it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit import schemas
from parcel_audit.config import AuditConfig
from parcel_audit.operators import staging
from parcel_audit.plans import reconciliation as recon_plan
from parcel_audit.session import work_dir
from parcel_audit.sources.marts import assert_unique
from parcel_audit.sources.tables import Contract, Sources
from parcel_audit.streaming.tables import BatchLog, MaintainedTable, stream_feed


def run_incremental_reaudit(
    spark: SparkSession, location: str, state_dir: str, sources: Sources, contract: Contract, cfg: AuditConfig
) -> DataFrame:
    """Drain the billing feeds into the maintained reconciliation and return it."""
    base = recon_plan.stage(sources, contract, cfg)
    initial_rows = recon_plan.reconciliation_table(recon_plan.reconcile_unbilled(base, cfg))
    table = MaintainedTable(spark, f"{state_dir}/reconciliation", "tracking_id", initial_rows.schema)
    line_log = BatchLog(spark, f"{state_dir}/invoice_lines", base.lines.schema)
    fee_log = BatchLog(spark, f"{state_dir}/fee_lines", base.fees.schema)

    def reaudited(touched: DataFrame) -> DataFrame:
        """The rows of the touched tracking ids, recomputed from all their lines so far."""
        work_dir(spark)
        touched = touched.checkpoint(eager=True)
        staged = recon_plan.Staged(
            scans=base.scans.join(touched, "tracking_id", "left_semi"),
            edi=base.edi,
            portal=base.portal,
            lines=line_log.rows().join(touched, "tracking_id", "left_semi"),
            fees=fee_log.rows().join(touched, "tracking_id", "left_semi"),
            lookups=base.lookups,
        )
        return recon_plan.reconciliation_table(recon_plan.reconcile(staged, cfg))

    if not table.exists():
        assert_unique(base.scans, "tracking_id")
        table.replace(initial_rows)
    else:
        # Packages scanned since the last run get their rows from the lines already seen.
        new_scans = base.scans.select("tracking_id").join(table.read().select("tracking_id"), "tracking_id", "left_anti")
        if not new_scans.isEmpty():
            table.compact(reaudited(new_scans))

    edi = staging.stage_edi_invoices(stream_feed(spark, location, "edi_invoices", schemas.EDI_INVOICES), cfg)
    portal = staging.stage_portal_invoices(
        stream_feed(spark, location, "portal_invoices", schemas.PORTAL_INVOICES), cfg
    )
    fees = staging.stage_fee_lines(
        stream_feed(spark, location, "accessorial_charges", schemas.ACCESSORIAL_CHARGES)
    )
    line_type = F.struct(*staging.INVOICE_LINE_COLUMNS)
    lines = staging.unify_invoice_lines(edi, portal)
    line_events = lines.select("tracking_id", line_type.alias("line"))
    fee_events = fees.select("tracking_id", F.struct(*fees.columns).alias("fee"))
    events = line_events.select(
        "tracking_id", "line", F.lit(None).cast(fee_events.schema["fee"].dataType).alias("fee")
    ).unionByName(
        fee_events.select(
            "tracking_id", F.lit(None).cast(line_events.schema["line"].dataType).alias("line"), "fee"
        )
    )
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        line_log.append(batch.filter(F.col("line").isNotNull()).select("line.*"), batch_id)
        fee_log.append(batch.filter(F.col("fee").isNotNull()).select("fee.*"), batch_id)
        table.upsert(batch_id, reaudited(batch.select("tracking_id").distinct()))
        batch.unpersist()

    query = (
        events.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    table.compact_if_long()
    return table.read()
