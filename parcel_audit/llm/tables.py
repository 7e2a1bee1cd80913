"""Shared steps of the text operators: reading a table, saving a step, batching texts."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from parcel_audit.session import run_dir


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def save(df: DataFrame, name: str) -> DataFrame:
    """Write a step to the shared work folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only its own tasks, and no step is computed twice.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(texts: list[str], chars: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive runs of texts that hold about so many characters together."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
