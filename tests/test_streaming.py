import os
import shutil
import tempfile
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcel_audit import jobs
from parcel_audit.config import AuditConfig
from parcel_audit.plans import reconciliation as recon_plan
from parcel_audit.sources.marts import DuplicateKey
from parcel_audit.sources.tables import load_contract, read_sources
from parcel_audit.streaming.alerts import run_awaiting_invoice_stream, run_duplicate_collision_stream
from parcel_audit.streaming import tables
from parcel_audit.streaming.reaudit import run_incremental_reaudit
from parcel_audit.streaming.tables import BatchLog, MaintainedTable

STREAMED = ("edi_invoices", "portal_invoices", "accessorial_charges", "wms_package_scans")
COLUMNS = ["tracking_id", "billed_line_count", "anomaly_codes", "total_recoverable_usd", "audit_status", "dispute_priority"]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def split_feeds(small):
    """A copy of the small tables whose streamed feeds land as folders of files."""
    root = tempfile.mkdtemp(prefix="parcel-audit-stream-")
    for name in os.listdir(small):
        if name.endswith(".parquet") and name[: -len(".parquet")] not in STREAMED:
            shutil.copy(os.path.join(small, name), os.path.join(root, name))
    halves = {}
    for name in STREAMED:
        table = pq.read_table(os.path.join(small, f"{name}.parquet"))
        os.makedirs(os.path.join(root, f"{name}.parquet"))
        half = table.num_rows // 2
        halves[name] = (table.slice(0, half), table.slice(half))
    return root, halves


def _land(root, halves, part):
    for name, pieces in halves.items():
        pq.write_table(pieces[part], os.path.join(root, f"{name}.parquet", f"part-{part}.parquet"))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(cols).collect())


@pytest.fixture(scope="module")
def drained(spark, split_feeds):
    """Run all three streaming jobs twice on one state folder: first half, then the rest."""
    root, halves = split_feeds
    cfg = AuditConfig(audit_carrier_code="KWK")
    state = tempfile.mkdtemp(prefix="parcel-audit-state-")
    results = {}
    for part in (0, 1):
        _land(root, halves, part)
        sources = read_sources(spark, root)
        contract = load_contract(spark, root)
        results["reaudit"] = run_incremental_reaudit(spark, root, f"{state}/reaudit", sources, contract, cfg)
        results["alerts"] = run_duplicate_collision_stream(spark, root, f"{state}/alerts", cfg)
        results["backlog"] = run_awaiting_invoice_stream(spark, root, f"{state}/backlog", cfg)
        if part == 0:
            results["first_backlog"] = _rows(results["backlog"], ["tracking_id"])
    return root, results


def test_reaudit_after_restart_equals_batch(spark, drained):
    root, results = drained
    batch = jobs.reconciliation_rows(spark, root)
    assert _rows(results["reaudit"], COLUMNS) == _rows(batch, COLUMNS)


def test_duplicate_alerts_equal_batch_rollup(spark, drained):
    root, results = drained
    rollup = jobs.rollup_shipment_billing(spark, root).filter(
        "distinct_invoice_number_count > 1 or distinct_source_channel_count > 1"
    )
    cols = [
        "tracking_id",
        "billed_line_count",
        "distinct_invoice_number_count",
        "distinct_source_channel_count",
        "all_invoice_numbers",
        "all_source_channels",
    ]
    assert _rows(results["alerts"], cols) == _rows(rollup, cols)


def test_backlog_equals_awaiting_packages(spark, drained):
    root, results = drained
    batch = jobs.reconciliation_rows(spark, root).filter("audit_status = 'AWAITING_INVOICE'")
    cols = ["tracking_id", "package_id", "carrier_code", "service_level", "scan_date"]
    assert _rows(results["backlog"], cols) == _rows(batch, cols)
    assert len(results["first_backlog"]) > 0


@pytest.fixture(scope="module")
def many_files(spark, small):
    """A copy of the small tables whose feeds have arrived as six files each."""
    root = tempfile.mkdtemp(prefix="parcel-audit-many-")
    for name in os.listdir(small):
        if name.endswith(".parquet"):
            files = 6 if name[: -len(".parquet")] in STREAMED else 1
            spark.read.parquet(os.path.join(small, name)).repartition(files).write.parquet(os.path.join(root, name))
    return root


def _batches(state):
    return len([name for name in os.listdir(f"{state}/checkpoint/commits") if name.isdigit()])


def test_backlog_takes_all_arrived_files_at_once(spark, many_files, tmp_path):
    run_awaiting_invoice_stream(spark, many_files, str(tmp_path), AuditConfig(audit_carrier_code="KWK"))
    assert _batches(tmp_path) == 1


def test_alerts_take_all_arrived_files_at_once(spark, many_files, tmp_path):
    run_duplicate_collision_stream(spark, many_files, str(tmp_path), AuditConfig(audit_carrier_code="KWK"))
    assert _batches(tmp_path) == 1


def test_reaudit_takes_all_arrived_files_at_once(spark, many_files, tmp_path):
    sources, contract = read_sources(spark, many_files), load_contract(spark, many_files)
    run_incremental_reaudit(spark, many_files, str(tmp_path), sources, contract, AuditConfig(audit_carrier_code="KWK"))
    assert _batches(tmp_path) == 1


def test_packages_before_any_line_equal_the_batch_without_lines(spark, small):
    cfg = AuditConfig(audit_carrier_code="KWK")
    st = recon_plan.stage(read_sources(spark, small), load_contract(spark, small), cfg)
    found = recon_plan.reconcile_unbilled(st, cfg)
    expected = recon_plan.reconcile(replace(st, lines=st.lines.limit(0), fees=st.fees.limit(0)), cfg)
    assert found.schema.simpleString() == expected.schema.simpleString()
    assert found.count() > 0
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_reaudit_writes_nothing_when_a_scan_repeats(spark, small, tmp_path):
    sources, contract = read_sources(spark, small), load_contract(spark, small)
    doubled = replace(sources, wms_package_scans=sources.wms_package_scans.union(sources.wms_package_scans.limit(1)))
    with pytest.raises(DuplicateKey):
        run_incremental_reaudit(spark, small, str(tmp_path), doubled, contract, AuditConfig(audit_carrier_code="KWK"))
    assert os.listdir(tmp_path) == []


SCHEMA = StructType().add("id", "long").add("text", "string")


def test_a_replayed_batch_counts_once(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    assert log.rows().collect() == []
    for batch, text in [(0, "a"), (1, "b"), (1, "b again"), (2, "c")]:
        log.append(spark.createDataFrame([(batch, text)], SCHEMA), batch)
    assert sorted(map(tuple, log.rows().collect())) == [(0, "a"), (1, "b again"), (2, "c")]


def test_a_stopped_update_loses_no_row(spark, tmp_path):
    def rows(*pairs):
        return spark.createDataFrame(pairs, SCHEMA)

    def now():
        return dict(map(tuple, table.read().collect()))

    table = MaintainedTable(spark, str(tmp_path), "id", SCHEMA)
    assert not table.exists()
    table.replace(rows((1, "one"), (2, "two"), (3, "three")))
    table.upsert(0, rows((2, "changed"), (4, "new")), deletes=rows((1, "")))
    expected = {2: "changed", 3: "three", 4: "new"}
    assert now() == expected
    with pytest.raises(Exception, match="made up"):  # the batch stops while it writes
        table.upsert(1, rows((3, "x"), (4, "y")).withColumn("text", F.expr("if(id = 4, raise_error('made up'), text)")))
    assert now() == expected
    table.upsert(1, rows((3, "x"), (5, None)))
    table.compact(rows((9, "scanned later")))
    table.upsert(1, rows((3, "x"), (5, None)))  # replayed after the compaction
    expected |= {3: "x", 5: None, 9: "scanned later"}
    assert now() == expected
    table.upsert(2, rows((1, "back")))
    table.compact()
    assert now() == expected | {1: "back"}


def test_a_full_log_is_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "LONG_LOG", 2)
    table = MaintainedTable(spark, str(tmp_path), "id", SCHEMA)
    for batch in range(4):
        table.upsert(batch, spark.createDataFrame([(batch % 3, f"batch {batch}")], SCHEMA))
    table.compact_if_long()
    assert sorted(map(tuple, table.read().collect())) == [(0, "batch 3"), (1, "batch 1"), (2, "batch 2")]
