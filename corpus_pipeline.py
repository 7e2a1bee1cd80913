"""From crawled documents to packed training sequences.

Each stage takes (spark, docs, source_dir) and returns a table that is written
as Parquet and read again as the next stage's docs. All stages but the last
return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.llm import decontamination, line_dedup, near_duplicates, packing, toxicity
from parcel_audit.llm.tables import save, table


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that are more likely ordinary than toxic, by models learned from the labels of these documents."""
    model = toxicity.fit(docs, table(spark, source_dir, "labels"))
    score = "toxicity score"
    return toxicity.with_toxicity(docs, model, into=score).where(F.col(score) < 0.5).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one shows; those of which nothing is left go."""
    before = "had text"
    cleaned = line_dedup.remove_repeated_passages(docs.withColumn(before, F.coalesce(F.length("text") > 0, F.lit(False))))
    cleaned = cleaned.where(~F.col(before) | (F.length("text") > 0)).drop(before)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, source_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of the documents, packed into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, source_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
