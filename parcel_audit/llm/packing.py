"""Packing documents into training sequences by non-negative least squares.

A document's tokens fill whole windows first; the tail that remains is packed
with other tails. Tail lengths are rounded up to units. All combinations of up
to three lengths that fill a window exactly are enumerated, and non-negative
least squares finds how often to repeat each so that together they use up the
histogram of tails. The counts are rounded down. What is left over is packed
greedily: tails follow each other, and the one that meets the end of a sequence
is cut there.

Only the histogram, of fixed size, reaches the driver. Tails find their place
by their number within their length: a count for each task and length, plus
the counts of the tasks before.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parcel_audit.llm.tables import save, table
from parcel_audit.llm.tokens import Encoder

WINDOW = 2048
UNITS = 256  # lengths that a window is divided into
END_ID = 1  # follows the ids of every document


def combinations(units: int) -> np.ndarray:
    """All ways to fill `units` with one, two or three lengths; unused places are 0."""
    rows = [(a, b, units - a - b) for a in range(1, units + 1) for b in range(min(a, units - a) + 1) if units - a - b <= b and (b or a == units)]
    return np.array(rows)


def repeat_counts(histogram: np.ndarray, ways: np.ndarray) -> np.ndarray:
    """Non-negative repeats of each combination that come closest to the histogram (index: length).

    An active-set search: the combination that lowers the error most joins the
    set, and those that least squares makes negative leave it.
    """
    total = histogram.sum()
    uses = np.zeros((len(histogram), len(ways)))
    for place in ways.T:
        np.add.at(uses, (place, np.arange(len(ways))), place > 0)
    goal, x = histogram / max(total, 1), np.zeros(len(ways))
    chosen = np.zeros(len(ways), bool)
    for _ in range(4 * len(histogram)):
        gain = np.where(chosen, -np.inf, uses.T @ (goal - uses @ x))
        if gain.max() < 1e-7:
            break
        chosen[np.argmax(gain)] = True
        while True:
            own = uses[:, chosen]
            best = np.linalg.solve(own.T @ own + 1e-10 * np.eye(own.shape[1]), own.T @ goal)
            if best.min(initial=1) > 0:
                x[:] = 0
                x[chosen] = best
                break
            now = x[chosen]
            low = best <= 0
            step = (now[low] / (now[low] - best[low] + 1e-300)).min()
            now = now + step * (best - now)
            now[low & (now < 1e-12)] = 0
            if (now > 0).all():
                now[np.argmin(best)] = 0
            x[chosen] = now
            chosen &= x > 0
            if not chosen.any():
                break
    return x * total


def plan(histogram: np.ndarray) -> pd.DataFrame:
    """Which tails make sequences: `length` numbers `low` to `high` go to sequences from `sequence` on, at `place`."""
    ways = combinations(len(histogram) - 1)
    used, rows, sequence = np.zeros(len(histogram), np.int64), [], 0
    counts = np.floor(repeat_counts(histogram, ways) + 1e-6).astype(np.int64)
    for way in np.argsort(-counts, kind="stable"):
        lengths, each = np.unique(ways[way][ways[way] > 0], return_counts=True)
        count = min(counts[way], ((histogram - used)[lengths] // each).min())
        if count <= 0:
            continue
        for place, length in enumerate(ways[way][ways[way] > 0]):
            rows.append((int(length), int(used[length]), int(used[length] + count), sequence, place))
            used[length] += count
        sequence += int(count)
    return pd.DataFrame(rows, columns=["length", "low", "high", "sequence", "place"]).astype("int64")


def encode(documents: DataFrame, key: str, text: str, window: int, folder: str | None) -> DataFrame:
    """Per document: its tokens, checksums of its whole windows, and its tail with a number within the task and length."""
    unit = window // UNITS

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = Encoder(folder), TaskContext.get().partitionId()
        seen, row, windows = np.zeros(UNITS + 1, np.int64), 0, 0
        for batch in batches:
            out = []
            for t in batch["text"]:
                data = np.append(encoder(t), np.uint32(END_ID)).astype("<u4").tobytes()
                whole = len(data) // (4 * window)
                tail = data[4 * window * whole :]
                length = -(-len(tail) // (4 * unit))
                sums = [zlib.crc32(data[4 * window * i : 4 * window * (i + 1)]) for i in range(whole)]
                out.append((part, row, len(data) // 4, sums, windows, length, int(seen[length]), len(tail) // 4, zlib.crc32(tail), tail))
                seen[length] += 1
                row, windows = row + 1, windows + whole
            names = ["part", "row", "tokens", "sums", "windows_before", "length", "rank", "tail", "tail_sum", "tail_ids"]
            made = pd.DataFrame(out, columns=names)
            made.insert(0, "id", batch["id"].to_numpy())
            yield made

    rows = documents.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(
        run,
        f"id {kind}, part int, row long, tokens long, sums array<long>, windows_before long, length int, rank long, tail long, tail_sum long, tail_ids binary",
    )


def pack(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, folder: str | None = None) -> DataFrame:
    """One row for each piece of a document in a sequence of at most `window` tokens.

    Columns: `key`, start (in the document), length, ids_crc32, doc_tokens,
    sequence_id, offset (in the sequence). A null text counts as empty and still
    has its end id. Rows with equal or null keys are packed like any others.
    """
    spark = documents.sparkSession
    coded = save(encode(documents, key, text, window, folder), "token-tails")
    tails = coded.where("tail > 0").drop("tail_ids", "sums")
    by_task = save(tails.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "tail-counts")
    histogram = np.zeros(UNITS + 1, np.int64)
    for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[r.length] = r.n
    places = plan(histogram)
    taken = places.groupby("length")["high"].max().reindex(range(UNITS + 1), fill_value=0).rename("taken").reset_index()
    packed_sequences = int((places["sequence"] + places["high"] - places["low"]).max()) if len(places) else 0

    before = F.sum("n").over(W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    numbers = by_task.select("part", "length", F.coalesce(before, F.lit(0)).alias("before"))
    tails = tails.join(numbers, ["part", "length"]).withColumn("number", F.col("before") + F.col("rank"))
    tails = tails.join(F.broadcast(spark.createDataFrame(taken, "length int, taken long")), "length")

    # `places` has at most three rows for each combination in use, and of these there are no more than lengths.
    places = F.broadcast(spark.createDataFrame(places, "length int, low long, high long, sequence long, place long"))
    fitted = tails.where("number < taken").join(places, "length").where("number >= low and number < high")
    fitted = fitted.withColumn("sequence_id", F.col("sequence") + F.col("number") - F.col("low"))
    offset = F.sum("tail").over(W.partitionBy("sequence_id").orderBy("place").rowsBetween(W.unboundedPreceding, -1))
    start = (F.col("tokens") - F.col("tail")).alias("start")
    columns = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    fitted = fitted.withColumn("offset", F.coalesce(offset, F.lit(0))).select(
        "id", start, F.col("tail").alias("length"), F.col("tail_sum").alias("ids_crc32"), F.col("tokens").alias("doc_tokens"), "sequence_id", "offset"
    )

    rest = save(tails.where("number >= taken").select("id", "part", "row", "tokens", "tail", "tail_sum"), "tails-left-over")
    sums = rest.groupBy("part").agg(F.sum("tail").alias("n"))  # one row for each task
    sums = sums.select("part", F.coalesce(F.sum("n").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    running = F.sum("tail").over(W.partitionBy("part").orderBy("row")) - F.col("tail")
    rest = rest.withColumn("running", running).join(sums, "part").withColumn("at", F.col("before") + F.col("running"))
    rest = rest.withColumn("sequence", F.explode(F.expr(f"sequence(at div {window}, (at + tail - 1) div {window})")))
    low = F.greatest("at", F.col("sequence") * window)
    high = F.least(F.col("at") + F.col("tail"), (F.col("sequence") + 1) * window)
    rest = rest.withColumns({"skipped": low - F.col("at"), "piece": high - low, "offset": low - F.col("sequence") * window})
    cut = rest.where("piece < tail").join(coded.select("part", "row", "tail_ids"), ["part", "row"])
    cut = cut.withColumn("tail_sum", F.crc32(F.expr("substring(tail_ids, cast(4 * skipped + 1 as int), cast(4 * piece as int))"))).drop("tail_ids")
    rest = rest.where("piece = tail").unionByName(cut).select(
        "id",
        (F.col("tokens") - F.col("tail") + F.col("skipped")).alias("start"),
        F.col("piece").alias("length"),
        F.col("tail_sum").alias("ids_crc32"),
        F.col("tokens").alias("doc_tokens"),
        (F.col("sequence") + packed_sequences).alias("sequence_id"),
        "offset",
    )

    # Whole windows are sequences of their own, numbered downwards from -1 within each task's range.
    whole = coded.select("id", "part", "tokens", "windows_before", F.posexplode("sums").alias("at", "ids_crc32")).select(
        "id",
        (F.col("at").cast("long") * window).alias("start"),
        F.lit(window).cast("long").alias("length"),
        "ids_crc32",
        F.col("tokens").alias("doc_tokens"),
        (-1 - F.shiftleft(F.col("part").cast("long"), 36) - F.col("windows_before") - F.col("at")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    return fitted.select(columns).unionByName(rest.select(columns)).unionByName(whole.select(columns)).withColumnRenamed("id", key)


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(table(spark, source_dir, "documents"))
