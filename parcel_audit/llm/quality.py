"""Text quality by ordinal regression on graded ratings.

A text becomes the shares of its hashed byte 3-grams, which show case, symbols
and layout as well as words. One set of weights turns them into a number; ordered
thresholds on that number give the probability of each grade or a better one
(cumulative logits). Selection can use the expected grade or such a tail.

The model is fitted on a bounded sample of rated documents and has a fixed
size; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.llm.tables import save, table

SLOTS = 4096
MAX_RATED = 6000  # rated documents that the model is fitted on, those with the smallest hashed keys
STEPS = 300
PENALTY = 1e-4


def _slots(text: str) -> np.ndarray:
    data = np.frombuffer(b" " + text.encode("utf-8") + b"  ", np.uint8).astype(np.uint32)
    grams = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    return (grams * np.uint32(2654435761)) >> np.uint32(20)


def shares(text: str) -> np.ndarray:
    """Share of each slot among the text's 3-grams."""
    slots = _slots(text)
    return np.bincount(slots, minlength=SLOTS).astype(np.float32) / len(slots)


@dataclass
class OrdinalModel:
    """P(grade > grades[k]) = logistic(sum of weights - thresholds[k]), thresholds ascending."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: str) -> np.ndarray:
        """Probability of a grade above grades[0], above grades[1], ..."""
        value = float(self.weights[_slots(text)].mean())
        return 1 / (1 + np.exp(np.clip(self.thresholds - value, -30, 30)))


def fit_ordinal(x: np.ndarray, grades: np.ndarray) -> OrdinalModel:
    """Maximum likelihood of the cumulative logits, by gradient steps with momentum (Adam)."""
    levels = sorted(set(grades.tolist()))
    if len(levels) < 2:
        return OrdinalModel(levels or [0], np.zeros(SLOTS), np.zeros(0))
    above = (grades[:, None] > np.array(levels[:-1])).astype(np.float64)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-4
    z = (x - mean) / scale
    first = np.log((1 - above.mean(axis=0)) / above.mean(axis=0))
    # Parameters: weights, lowest threshold, log of the gaps between thresholds.
    p = np.concatenate([np.zeros(x.shape[1]), first[:1], np.log(np.maximum(np.diff(first), 1e-3))])
    n, fast, slow = x.shape[1], np.zeros(len(p)), np.zeros(len(p))
    rows = np.arange(len(z))
    level = np.searchsorted(levels, grades)
    for step in range(1, STEPS + 1):
        gaps = np.exp(p[n + 1 :])
        thresholds = p[n] + np.concatenate([[0.0], np.cumsum(gaps)])
        tail = 1 / (1 + np.exp(np.clip(thresholds - (z @ p[:n].astype(np.float32))[:, None], -30, 30)))
        edge = np.concatenate([np.ones((len(z), 1)), tail, np.zeros((len(z), 1))], axis=1)
        chance = np.maximum(edge[rows, level] - edge[rows, level + 1], 1e-9)
        slopes = edge * (1 - edge)
        to_value = (slopes[rows, level] - slopes[rows, level + 1]) / chance
        to_threshold = np.zeros_like(edge)
        to_threshold[rows, level] -= slopes[rows, level] / chance
        to_threshold[rows, level + 1] += slopes[rows, level + 1] / chance
        by_threshold = to_threshold[:, 1:-1].mean(axis=0)
        gain = np.concatenate(
            [z.T @ (to_value / len(z)).astype(np.float32) - PENALTY * p[:n], [by_threshold.sum()], np.cumsum(by_threshold[::-1])[::-1][1:] * gaps]
        )
        fast, slow = 0.9 * fast + 0.1 * gain, 0.99 * slow + 0.01 * gain**2
        p += 0.02 * (fast / (1 - 0.9**step)) / (np.sqrt(slow / (1 - 0.99**step)) + 1e-8)
    thresholds = p[n] + np.concatenate([[0.0], np.cumsum(np.exp(p[n + 1 :]))])
    weights = p[:n] / scale
    return OrdinalModel(levels, weights, thresholds + float(mean @ weights))


def fit(documents: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text", grade: str = "grade") -> OrdinalModel:
    """Fit on at most MAX_RATED rated documents; null grades and null keys are ignored."""
    rated = ratings.select(F.col(key).alias("rated"), F.col(grade).cast("int").alias("grade")).dropna()
    rated = save(rated.orderBy(F.xxhash64("rated")).limit(MAX_RATED), "rated-documents")

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shares(t).astype(np.float16).tobytes())

    rows = documents.select(F.col(key).alias("rated"), F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(rated), "rated")
    found = rows.select("grade", features("text").alias("x")).toPandas()
    x = np.frombuffer(b"".join(found["x"]), np.float16).reshape(-1, SLOTS).astype(np.float32)
    return fit_ordinal(x, found["grade"].to_numpy(np.int64))


def grade(model: OrdinalModel, text: Column) -> Column:
    """Struct of expected_grade and tails (probability of a grade above each but the highest); null counts as empty."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("struct<expected_grade:double,tails:array<double>>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        steps = np.diff(model.grades)
        for texts in batches:
            tails = [model.tails(t) for t in texts.fillna("")]
            yield pd.DataFrame({"expected_grade": [model.grades[0] + float(t @ steps) for t in tails], "tails": tails})

    return run.asNondeterministic()(text)


def grade_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is more likely useful than not.

    Grades: 0 for text of low quality, 1 for good but toxic text, 2 for good text.
    Ratings that lack one of the two labels are left out.
    """
    documents, labels = (table(spark, source_dir, t) for t in ("documents", "labels"))
    known = labels.select("doc_id", "quality", "toxic").dropna()
    model = fit(documents, known.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2).alias("grade")))
    graded = documents.select("doc_id", grade(model, F.col("text")).alias("g"))
    p_useful = F.coalesce(F.get("g.tails", F.lit(0)), F.lit(1.0)).alias("p_useful")
    return graded.select("doc_id", "g.expected_grade", p_useful, F.get("g.tails", F.lit(1)).alias("p_best")).withColumn("keep", F.col("p_useful") >= 0.5)
