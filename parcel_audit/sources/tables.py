"""Typed reads of the raw feeds and the carrier contract.

Every table is read with an explicit schema. Before rows are read, the file's
own schema is compared with the expected one, so a column whose type differs
fails the job instead of being converted or turned into NULLs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from parcel_audit import schemas


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the pinned schema."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_schema(name: str, actual: StructType, expected: StructType) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in expected.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, location: str, name: str, schema: StructType) -> DataFrame:
    """Read one Parquet table with a pinned schema after checking the stored types of all its files.

    Merging the files' schemas is a distributed read of their footers; it fails
    when two files disagree on a type.
    """
    path = table_path(location, name)
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" in str(error):
            raise SchemaMismatch(f"{name}: its files differ in a column's type") from error
        raise
    check_schema(name, stored, schema)
    return spark.read.schema(schema).parquet(path)


def read_csv_table(spark: SparkSession, path: str, name: str, schema: StructType) -> DataFrame:
    """Read a header CSV with a pinned schema; any value that does not fit its type fails the job.

    That holds for values in columns that the job doesn't use, too. Amounts are read
    with more places than their type has, since they would else be rounded silently.
    """
    money = [f for f in schema.fields if isinstance(f.dataType, DecimalType)]
    wide = StructType([StructField(f.name, DecimalType(38, 18) if f in money else f.dataType) for f in schema.fields])
    rows = (
        spark.read.schema(wide)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("columnPruning", False)
        .csv(path)
    )
    for f in money:
        kept = F.col(f.name).try_cast(f.dataType).eqNullSafe(F.col(f.name))
        rows = rows.where(F.when(kept, True).otherwise(F.raise_error(f"{name}: a value of {f.name} does not fit {f.dataType.simpleString()}").cast("boolean")))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


@dataclass(frozen=True)
class Sources:
    """The four raw landing feeds."""

    wms_package_scans: DataFrame
    edi_invoices: DataFrame
    portal_invoices: DataFrame
    accessorial_charges: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


@dataclass(frozen=True)
class Contract:
    """The six carrier contract tables."""

    contract_terms: DataFrame
    service_levels: DataFrame
    zone_matrix: DataFrame
    rate_card: DataFrame
    fuel_index: DataFrame
    accessorial_tariff: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def _read_all(spark: SparkSession, location: str, tables: dict[str, StructType]) -> dict[str, DataFrame]:
    """Read several tables; their stored schemas are checked concurrently (footers only)."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(read_table, spark, location, name, schema) for name, schema in tables.items()}
        return {name: future.result() for name, future in futures.items()}


def read_sources(spark: SparkSession, location: str) -> Sources:
    """Read the four raw feeds in full with their explicit schemas."""
    return Sources(**_read_all(spark, location, schemas.FEEDS))


def load_contract(spark: SparkSession, location: str, fmt: str = "parquet") -> Contract:
    """Load the six contract tables with pinned types, from Parquet or header CSV files."""
    if fmt == "parquet":
        return Contract(**_read_all(spark, location, schemas.CONTRACT_TABLES))
    if fmt == "csv":
        return Contract(
            **{
                name: read_csv_table(spark, f"{location.rstrip('/')}/{name}.csv", name, schema)
                for name, schema in schemas.CONTRACT_TABLES.items()
            }
        )
    raise ValueError(f"unsupported contract format {fmt!r}")


def feed_row_counts(sources: Sources) -> DataFrame:
    """Per feed: rows read, and rows kept because their raw tracking id is not NULL."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count("tracking_id").alias("rows_kept"),
        ).select(F.lit(name).alias("feed"), "rows_read", "rows_kept")
        for name, df in sources.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def contract_row_counts(contract: Contract) -> DataFrame:
    """One row per contract table with its full row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in contract.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
