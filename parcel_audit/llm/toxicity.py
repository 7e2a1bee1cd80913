"""Toxicity from class-conditional Kneser-Ney language models.

Two models of words, one learned from toxic and one from ordinary documents,
discount their counts and give what they hold back to one shared back-off. The
back-off covers all documents and counts a word once for each text that shows
it, not for each time it occurs. So a word that one class has hardly seen gets
its probability from the common counts and says little about the class.

A text is measured by what its words are likelier under the toxic model than
under the ordinary one, over a power of its number of words; a logistic curve
turns that into the probability that a reader would mark it.

All counting and smoothing is done in Spark tables that grow with the corpus.
Each word that speaks for toxicity keeps a ratio of its own. If these words are
few enough they are broadcast; otherwise the texts' words are joined with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.llm.tables import save, slices, table

DISCOUNT = 1.0
SHARED_WEIGHT = 0.3  # weight of the back-off beside what the discounts hold back, for each occurrence counted
MARGIN = 1.0  # log-likelihood ratio that a word must exceed to speak for toxicity
LENGTH_POWER = 0.75  # between the mean (1), which loses a few insults in a long text, and the sum (0)
BROADCAST_WORDS = 1 << 20  # words whose ratios are broadcast, 16 bytes each; more are joined
MAX_LABELLED = 1_000_000  # labelled documents that are learned from; their ids are broadcast
MAX_CURVE = 50_000  # labelled documents that the logistic curve is fitted on

# ASCII letters are lower-cased and every other ASCII character but a digit becomes a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _words(text: str) -> np.ndarray:
    """A 64-bit hash of each word of the folded text: its bytes as digits of a number, modulo 2**64."""
    data = np.frombuffer(text.encode("utf-8").translate(_FOLD), np.uint8)
    inside = data != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    if not len(edges):
        return np.zeros(0, np.int64)
    lengths = edges[1::2] - edges[::2]
    first = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(lengths.max(), _FACTOR))
    digits = data[inside] * powers[np.arange(lengths.sum()) - np.repeat(first, lengths)]
    return np.add.reduceat(digits, first).view(np.int64)


def count_words(documents: DataFrame, text: str, label: str) -> DataFrame:
    """word (hash), texts, toxic, ordinary: texts that show it, and its occurrences in either class.

    Texts whose label is null count for the back-off alone.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, labels = batch["text"].tolist(), batch["label"].to_numpy()
            for a, b in slices(texts):
                parts = [np.unique(_words(t), return_counts=True) for t in texts[a:b]]
                words, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                times, of = np.concatenate([p[1] for p in parts]), np.repeat(labels[a:b], [len(p[0]) for p in parts])
                sums = {"texts": np.ones(len(times)), "toxic": times * (of == 1), "ordinary": times * (of == 0)}
                yield pd.DataFrame({"word": words} | {c: np.bincount(at, x, len(words)).astype(np.int64) for c, x in sums.items()})

    rows = documents.select(F.coalesce(text, F.lit("")).alias("text"), F.coalesce(label, F.lit(-1)).cast("int").alias("label"))
    counts = rows.mapInPandas(count, "word long, texts long, toxic long, ordinary long")
    return counts.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("texts", "toxic", "ordinary")])


def log_ratios(counts: DataFrame) -> DataFrame:
    """word, ratio: log of its probability in toxic over that in ordinary text; 0 if a class has no words."""
    counts = save(counts, "word-counts")
    classes = ("toxic", "ordinary")
    sums = [F.sum(c).alias(c) for c in ("texts", *classes)] + [F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"{c}_held") for c in classes]
    whole = counts.agg(*sums).first()
    if not whole["toxic"] or not whole["ordinary"]:
        return counts.select("word", F.lit(0.0).alias("ratio"))

    def chance(c: str) -> Column:
        held = whole[f"{c}_held"] + SHARED_WEIGHT * whole[c]
        own = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + held * F.col("texts") / float(whole["texts"])
        return own / ((1 + SHARED_WEIGHT) * whole[c])

    return counts.select("word", (F.log(chance("toxic")) - F.log(chance("ordinary"))).alias("ratio"))


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of all words above MARGIN, and the logistic curve over the length-normalised measure."""

    ratios: DataFrame  # word, ratio
    known: tuple[np.ndarray, np.ndarray] | None  # the same, sorted by word; None if they are too many to broadcast
    slope: float = 1.0
    middle: float = 0.0


def _measure(known: tuple[np.ndarray, np.ndarray], text: Column) -> Column:
    """What the words' ratios exceed MARGIN by, in all, for the text's length; 0 without words."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(known)

    def measure(text: str) -> float:
        (known, ratios), words = shared.value, _words(text)
        at = np.searchsorted(known, words)
        at[at == len(known)] = 0
        excess = (ratios[at[known[at] == words]] - MARGIN).sum() if len(known) else 0.0
        return float(excess / max(len(words), 1) ** LENGTH_POWER)

    @F.pandas_udf("double")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.fillna("").map(measure).astype(float)

    return apply.asNondeterministic()(text)


def _with_measure(documents: DataFrame, model: ToxicityModel, text: str, into: str) -> DataFrame:
    """The documents with their measure in column `into`, whatever the number of words in the model."""
    if model.known is not None:
        return documents.withColumn(into, _measure(model.known, F.col(text)))
    row = f"{into} row"

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, texts = batch["row"].to_numpy(), batch["text"].tolist()
            for a, b in slices(texts):
                parts = [np.unique(_words(t), return_counts=True) for t in texts[a:b]]
                sizes = [len(p[0]) for p in parts]
                words, times = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
                yield pd.DataFrame({"row": np.repeat(rows[a:b], sizes), "word": words, "times": times, "n": np.repeat([p[1].sum() for p in parts], sizes)})

    numbered = save(documents.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    words = numbered.select(F.col(row).alias("row"), F.coalesce(text, F.lit("")).alias("text")).mapInPandas(count, "row long, word long, times long, n long")
    excess = F.sum(F.col("times") * (F.col("ratio") - MARGIN)) / F.pow(F.max("n"), F.lit(LENGTH_POWER))
    found = words.join(model.ratios, "word").groupBy(F.col("row").alias(row)).agg(excess.alias(into))
    return numbered.join(found, row, "left").drop(row).fillna(0.0, [into])


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve, by Newton steps that never raise the loss."""
    if len(set(y)) < 2:
        return 20.0, float(x.max(initial=0.0)) + 0.2
    scale = x.std() or 1.0
    a = np.stack([(x - x.mean()) / scale, np.ones_like(x)], 1)
    ridge = np.diag([1e-3, 1e-6])

    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, np.where(y == 1, -1, 1) * (a @ w)).mean() + w @ ridge @ w / 2)

    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p) / len(y))[:, None]).T @ a + ridge, a.T @ (p - y) / len(y) + ridge @ w)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w = w - step
        if np.abs(step).max() < 1e-8:
            break
    steep = max(w[0], 1e-3) / scale
    return steep, x.mean() - w[1] / steep


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from labels (key, label 0 or 1); four fifths of them make the models, the rest the curve.

    Labels that are null or neither 0 nor 1 are ignored. Of more than
    MAX_LABELLED labels, those with the smallest hashed keys are used. Without
    labels of both classes, every text scores low.
    """
    known = labels.select(F.col(key).alias("labelled"), F.col(label).cast("int").alias("label")).where("labelled is not null and label in (0, 1)")
    known = known.orderBy(F.xxhash64("labelled")).limit(MAX_LABELLED)
    known = known.withColumn("curve", F.pmod(F.xxhash64("labelled", F.lit("curve")), F.lit(5)) == 0)
    rows = documents.select(F.col(key).alias("labelled"), F.col(text).alias("text")).join(F.broadcast(save(known, "labels")), "labelled", "left")
    ratios = log_ratios(count_words(rows.withColumn("label", F.when(~F.col("curve"), F.col("label"))), "text", "label"))

    ratios = save(ratios.where(F.col("ratio") > MARGIN), "toxic-words")  # no other word counts
    known = None
    if ratios.count() <= BROADCAST_WORDS:
        found = ratios.toArrow()
        words, values = found["word"].to_numpy(), found["ratio"].to_numpy()
        order = np.argsort(words)
        known = words[order], values[order]
    model = ToxicityModel(ratios, known)
    curve = _with_measure(rows.where("curve").select("labelled", "label", "text"), model, "text", "x")
    curve = curve.orderBy(F.xxhash64("labelled")).select("label", "x").limit(MAX_CURVE).toArrow()
    model.slope, model.middle = _curve(curve["x"].to_numpy(), curve["label"].to_numpy())
    return model


def _score(model: ToxicityModel, measure: Column) -> Column:
    return 1 / (1 + F.exp(-float(model.slope) * (measure - float(model.middle))))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Score of a text between 0 and 1; a null text scores like an empty one. For models that can be broadcast."""
    if model.known is None:
        raise ValueError("The model has too many words to broadcast; use with_toxicity")
    return _score(model, _measure(model.known, text))


def with_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """The documents with the score of each text in column `into`, by a model of any size."""
    return _with_measure(documents, model, text, into).withColumn(into, _score(model, F.col(into)))


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is held out."""
    documents, labels = (table(spark, source_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(documents, labels.where(~held_out))
    scored = with_toxicity(documents.select("doc_id", "text"), model, into="score").select("doc_id", held_out.alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
