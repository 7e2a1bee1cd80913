import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcel_audit import jobs, schemas
from parcel_audit.sources.tables import SchemaMismatch, load_contract, read_table


def test_contract_counts_and_types(spark, sf001):
    counts = {r["table_name"]: r["row_count"] for r in jobs.load_contract_counts(spark, sf001).collect()}
    assert set(counts) == set(schemas.CONTRACT_TABLES)
    contract = load_contract(spark, sf001)
    assert contract.zone_matrix.schema["origin_zip3"].dataType.simpleString() == "string"
    assert contract.fuel_index.schema["fuel_surcharge_pct"].dataType.simpleString() == "decimal(8,5)"


def test_feed_counts_keep_blank_keys(spark, sf001):
    rows = {r["feed"]: r for r in jobs.read_source_counts(spark, sf001).collect()}
    scans = spark.read.parquet(os.path.join(sf001, "wms_package_scans.parquet"))
    assert rows["wms_package_scans"]["rows_read"] == scans.count()
    assert rows["wms_package_scans"]["rows_kept"] == scans.filter(F.col("tracking_id").isNotNull()).count()


def test_type_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="parcel-audit-schema-")
    bad = spark.createDataFrame([("KWK", "C-1", "166")], "carrier_code string, contract_id string, dim_divisor string")
    bad.write.parquet(os.path.join(folder, "contract_terms.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "contract_terms", schemas.CONTRACT_TERMS)


def test_csv_contract_fails_on_bad_value(spark):
    folder = tempfile.mkdtemp(prefix="parcel-audit-csv-")
    # made-up contract rows for the test
    good = {
        "contract_terms": "carrier_code,contract_id,dim_divisor,effective_date,expiration_date,billing_currency\n"
        "KWK,C-2026,139,2026-01-01,2026-12-31,USD\n",
        "service_levels": "carrier_code,service_level,guaranteed_transit_hours,is_gsr_eligible,service_description\n"
        "KWK,GROUND,120,false,ground\n",
        "zone_matrix": "carrier_code,origin_zip3,dest_zip3,zone\nKWK,021,606,4\n",
        "rate_card": "carrier_code,service_level,zone,weight_tier_min_lbs,weight_tier_max_lbs,contract_base_rate_usd,"
        "effective_date,expiration_date\nKWK,GROUND,4,1,5,13.00,2026-01-01,2026-12-31\n",
        "fuel_index": "carrier_code,week_start_date,week_end_date,fuel_surcharge_pct\nKWK,2026-03-02,2026-03-08,0.16750\n",
        "accessorial_tariff": "carrier_code,accessorial_code,contract_amount_usd,authorization_rule,is_fuel_surchargeable\n"
        "KWK,RESIDENTIAL,6.00,DEST_ADDRESS_TYPE_RESIDENTIAL,true\n",
    }
    for name, text in good.items():
        with open(os.path.join(folder, f"{name}.csv"), "w") as fh:
            fh.write(text)
    contract = load_contract(spark, folder, fmt="csv")
    zone = contract.zone_matrix.collect()[0]
    assert zone["origin_zip3"] == "021"
    assert contract.rate_card.collect()[0]["contract_base_rate_usd"] == Decimal("13.00")
    with open(os.path.join(folder, "zone_matrix.csv"), "w") as fh:
        fh.write("carrier_code,origin_zip3,dest_zip3,zone\nKWK,021,606,four\n")
    with pytest.raises(Exception):
        load_contract(spark, folder, fmt="csv").zone_matrix.collect()


def test_normalized_keys_are_idempotent(spark, sf001):
    df = jobs.normalize_tracking_ids(spark, sf001)
    again = df.select(F.upper(F.replace("tracking_id", F.lit(" "), F.lit(""))).alias("t"), "tracking_id")
    assert again.filter(F.col("t") != F.col("tracking_id")).count() == 0
    assert df.filter(F.col("tracking_id").contains(" ")).count() == 0
