"""Jobs against plain-SQL statements of what they return."""

import datetime
import math
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from parcel_audit import jobs
from parcel_audit.oracles import oracle_queries

TABLES = [
    "wms_package_scans",
    "edi_invoices",
    "portal_invoices",
    "accessorial_charges",
    "contract_terms",
    "service_levels",
    "zone_matrix",
    "rate_card",
    "fuel_index",
    "accessorial_tariff",
]


def _value(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, Decimal)):
        return Decimal(str(v)).normalize() if Decimal(str(v)) != 0 else Decimal(0)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _oracle(folder, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(oracle_queries()[name]).arrow().read_all().to_pandas()


def test_timestamps_are_zone_free(spark, sf001):
    cols = ["tracking_id", "guaranteed_delivery_timestamp", "delivery_variance_hours", "is_sla_delivery_failure"]
    before = sorted(map(tuple, jobs.reconciliation_rows(spark, sf001).select(cols).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        after = sorted(map(tuple, jobs.reconciliation_rows(spark, sf001).select(cols).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert isinstance(before[0][1], (datetime.datetime, type(None)))


COMPONENT_JOBS = {
    "fee_code_audit": jobs.fee_code_audit,
    "orphan_invoice_lines": jobs.orphan_invoice_lines,
    "orphan_fee_lines": jobs.orphan_fee_lines,
    "normalize_tracking_ids": jobs.normalize_tracking_ids,
    "check_not_null": jobs.check_not_null,
    "check_unique": jobs.check_unique,
}


@pytest.mark.parametrize("name", sorted(COMPONENT_JOBS))
def test_component_matches_sql(spark, sf001, name):
    expected = _oracle(sf001, name)
    got = COMPONENT_JOBS[name](spark, sf001).toPandas()
    cols = list(expected.columns)
    assert set(cols) <= set(got.columns)
    a = sorted(tuple(map(str, map(_value, r))) for r in expected[cols].astype(object).itertuples(index=False))
    b = sorted(tuple(map(str, map(_value, r))) for r in got[cols].astype(object).itertuples(index=False))
    assert a == b
