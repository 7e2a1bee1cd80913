"""Releasing output tables so that readers always find complete ones.

A run writes its tables into a new folder. Only when all of them are there is the
folder added to the list of releases, and readers take the last one listed. So
tables released together always come from one run, and a run that fails at any
step leaves the list, and with it the earlier release, as it was. Earlier releases
stay on storage until whoever owns the folder removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RELEASE = "number long, folder string"
TABLE = "table"  # folder name of a table that is released alone


class DuplicateKey(RuntimeError):
    """An output key occurs more than once; nothing was written."""


def assert_unique(df: DataFrame, key: str) -> None:
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).limit(1).collect()
    if dup:
        raise DuplicateKey(f"{key} {dup[0][key]!r} occurs {dup[0]['n']} times; nothing is written")


def current_release(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and folder of the last complete release; (0, None) before the first."""
    try:
        last = spark.read.schema(RELEASE).parquet(f"{path}/releases").orderBy(F.desc("number"), "folder").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    return (last.number, last.folder) if last else (0, None)


def new_release(path: str) -> str:
    """A new folder for the tables of one run; nobody reads it before it is released."""
    return f"{path}/release-{uuid.uuid4().hex}"


def release(spark: SparkSession, path: str, folder: str) -> None:
    """Make all tables in the folder the current ones at once. Of two runs, the one released later counts."""
    number = max(current_release(spark, path)[0] + 1, time.time_ns())
    spark.createDataFrame([(number, folder)], RELEASE).coalesce(1).write.mode("append").parquet(f"{path}/releases")


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write df as the table's new version, make it the current one and return it as stored."""
    folder = new_release(path)
    stored = _write(df, f"{folder}/{TABLE}", partition_by)
    release(df.sparkSession, path, folder)
    return stored


def _write(df: DataFrame, target: str, partition_by: list[str] | None = None) -> DataFrame:
    df.write.partitionBy(*(partition_by or [])).parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target).select(df.columns)


def store_reconciliation(recon: DataFrame, target: str) -> DataFrame:
    """Write the reconciliation into a folder; rows are sorted by tracking_id within each file."""
    return _write(recon.sortWithinPartitions("tracking_id"), target)


def store_anomalies(anomalies: DataFrame, target: str) -> DataFrame:
    """Write the anomalies into a folder, laid out by anomaly code for per-gate dispute queues.

    Each task writes its own file per code it holds; rows are not shuffled by
    code, so one very common code does not land in a single task.
    """
    assert_unique(anomalies, "anomaly_id")
    return _write(anomalies.sortWithinPartitions("anomaly_code", "tracking_id"), target, ["anomaly_code"])


def write_reconciliation(recon: DataFrame, path: str) -> DataFrame:
    """Replace the reconciliation table."""
    folder = new_release(path)
    stored = store_reconciliation(recon, f"{folder}/{TABLE}")
    release(recon.sparkSession, path, folder)
    return stored


def write_anomalies(anomalies: DataFrame, path: str) -> DataFrame:
    """Replace the anomalies table."""
    folder = new_release(path)
    stored = store_anomalies(anomalies, f"{folder}/{TABLE}")
    release(anomalies.sparkSession, path, folder)
    return stored


def read_written(spark: SparkSession, path: str, schema: StructType, name: str = TABLE) -> DataFrame:
    """The current release of an output table, with the schema it was written with."""
    _, folder = current_release(spark, path)
    if folder is None:
        raise FileNotFoundError(f"{path} holds no complete table")
    return spark.read.schema(schema).parquet(f"{folder}/{name}").select([f.name for f in schema.fields])
