"""Benchmark decontamination with suffix arrays over the training text.

Every Arrow batch of documents is one shard. A task sorts the shard's suffixes
into a suffix array and binary-searches each suffix of the benchmark in it, so
it finds every verbatim occurrence with its place. A suffix whose first words
are not all benchmark words cannot match and is left out of the array.

Benchmark texts go to the executors in blocks of bounded size; each block is
one pass over the documents, and the passes add to the same spans and items.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.llm.tables import save, slices, table

WINDOW = 10
BLOCK_CHARS = 8_000_000  # of benchmark text sent to the executors at once; its suffixes take some 250 MB of a Python process

# ASCII letters are lower-cased, other ASCII characters but digits part words.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)

MATCHES = "struct<n_words:long,spans:array<struct<start:long,length:long>>,items:array<string>,longest:long>"


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8").translate(_FOLD).split()


def _keys(ids: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """The first `width` word numbers of the suffixes that start at `at`, as byte strings in word order."""
    rows = np.lib.stride_tricks.sliding_window_view(ids, width)[at]
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * width}").ravel()


class BenchmarkSuffixes:
    """All suffixes of a block of benchmark texts, as distinct sorted windows per window length."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        texts = [(item, words_of(text)) for item, text in items]
        self.vocabulary = {w: n for n, w in enumerate(dict.fromkeys(w for _, ws in texts for w in ws), 1)}
        self.ids = np.zeros(sum(len(ws) + 1 for _, ws in texts) + window, np.uint32)
        places: dict[int, list[int]] = defaultdict(list)
        owners: dict[int, list[str]] = defaultdict(list)
        start = 0
        for item, ws in texts:
            self.ids[start : start + len(ws)] = [self.vocabulary[w] for w in ws]
            if ws:
                width = min(window, len(ws))
                places[width] += range(start, start + len(ws) - width + 1)
                owners[width] += [item] * (len(ws) - width + 1)
            start += len(ws) + 1
        self.windows = {}
        for width, at in places.items():
            keys, number, times = np.unique(_keys(self.ids, np.array(at), width), return_inverse=True, return_counts=True)
            items_of = [set() for _ in keys]
            for n, item in zip(number, owners[width], strict=True):
                items_of[n].add(item)
            self.windows[width] = keys, np.array(at)[np.argsort(number, kind="stable")], np.cumsum(times) - times, times, items_of


def find_matches(texts: list[str], suffixes: BenchmarkSuffixes) -> list[tuple[int, list, set, int]]:
    """Per text: its number of words, hit spans (start, length) in words, items found, longest match in words."""
    known = suffixes.vocabulary.get
    parts, starts, counts = [], [], []
    size = 0
    for text in texts:
        words = words_of(text)
        parts.append(np.fromiter((known(w, 0) for w in words), np.uint32, len(words)))
        parts.append(np.zeros(1, np.uint32))  # no match runs into the next text
        starts.append(size)
        counts.append(len(words))
        size += len(words) + 1
    ids = np.concatenate([*parts, np.zeros(WINDOW, np.uint32)])
    gaps = np.concatenate([[0], np.cumsum(ids == 0)])
    starts = np.array(starts)
    edges = np.zeros(len(ids) + 1, np.int64)
    items: list[set] = [set() for _ in texts]
    longest = np.zeros(len(texts), np.int64)
    for width, (windows, everywhere, first, copies, items_of) in suffixes.windows.items():
        at = np.flatnonzero(gaps[width:] == gaps[:-width])
        if not len(at):
            continue
        keys = _keys(ids, at, width)
        order = np.argsort(keys, kind="stable")
        array, keys = at[order], keys[order]
        low, high = np.searchsorted(keys, windows, "left"), np.searchsorted(keys, windows, "right")
        found = np.flatnonzero(high > low)
        if not len(found):
            continue
        times = high[found] - low[found]
        number = np.repeat(found, times)
        place = array[np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low[found], times)]
        np.add.at(edges, place, 1)
        np.add.at(edges, place + width, -1)
        owner = np.searchsorted(starts, place, "right") - 1
        for text, n in np.unique(np.stack([owner, number], 1), axis=0):
            items[text] |= items_of[n]
        np.maximum.at(longest, owner, width)
        pairs, copy = np.arange(len(place)), 0
        while len(pairs):  # each turn compares with one more place of the window in the benchmark
            a, b = place[pairs], everywhere[first[number[pairs]] + copy]
            starts_here = (ids[a - 1] != suffixes.ids[b - 1]) | (ids[a - 1] == 0)  # else a longer match starts one word before
            a, b, of = a[starts_here], b[starts_here], owner[pairs[starts_here]]
            length, going = np.full(len(a), width), np.arange(len(a))
            while len(going):
                here, there = ids[a[going] + length[going]], suffixes.ids[b[going] + length[going]]
                going = going[(here == there) & (here > 0)]
                length[going] += 1
            np.maximum.at(longest, of, length)
            copy += 1
            pairs = pairs[copies[number[pairs]] > copy]
    hit = np.diff(np.concatenate([[0], (np.cumsum(edges) > 0).astype(np.int8)]))
    begin, end = np.flatnonzero(hit == 1), np.flatnonzero(hit == -1)
    spans: list[list] = [[] for _ in texts]
    for b, e, text in zip(begin, end, np.searchsorted(starts, begin, "right") - 1, strict=True):
        spans[text].append((int(b - starts[text]), int(e - b)))
    return [(n, s, i, int(m)) for n, s, i, m in zip(counts, spans, items, longest, strict=True)]


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, length in sorted(spans):
        if out and start <= out[-1][0] + out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], start + length - out[-1][0])
        else:
            out.append((start, length))
    return out


def match_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    into: str = "matches",
    window: int = WINDOW,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """The documents with a column `into`: words, hit spans, items found, longest verbatim match.

    A document word is hit when it lies in any occurrence of `window`
    consecutive words of an item, or of a whole item that is shorter. Null and
    empty texts have no words and no matches; items without words or without an
    id match nothing. `longest` is the longest run of words that a text shares
    with an item and that holds such a match. All columns and rows of the
    documents stay as they are; a column already named `into` is replaced.
    """
    usable = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).dropna()
    chars = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    out = documents.withColumn(into, F.lit(None).cast(MATCHES))
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        shared = documents.sparkSession.sparkContext.broadcast([(r.item, r.text) for r in rows])

        @F.pandas_udf(MATCHES)
        def matches(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
            suffixes = BenchmarkSuffixes(shared.value, window)
            for series, before in batches:
                texts = series.fillna("").tolist()
                found = [m for a, b in slices(texts) for m in find_matches(texts[a:b], suffixes)]
                if before["items"].notna().any():
                    old = before.itertuples(index=False)
                    found = [
                        (n, _joined(s + [(x["start"], x["length"]) for x in o.spans]), i | set(o.items), max(m, o.longest))
                        for (n, s, i, m), o in zip(found, old, strict=True)
                    ]
                yield pd.DataFrame(
                    {
                        "n_words": [f[0] for f in found],
                        "spans": [[{"start": a, "length": b} for a, b in f[1]] for f in found],
                        "items": [sorted(f[2]) for f in found],
                        "longest": [f[3] for f in found],
                    }
                )

        out = out.withColumn(into, matches.asNondeterministic()(F.col(text), F.col(into)))
        if block + 1 < blocks:
            out = save(out, "benchmark-matches")
    return out


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items they come from."""
    found = match_benchmark(table(spark, source_dir, "documents").select("doc_id", "text"), table(spark, source_dir, "benchmark"))
    m = F.col("matches")
    n_hit = F.aggregate(m["spans"], F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return found.select(
        "doc_id",
        m["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(m["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(m["items"], ",").cast("binary"), 256).alias("items_sha256"),
        (F.size(m["spans"]) > 0).alias("contaminated"),
        m["longest"].alias("longest_match"),
        m["spans"].alias("spans"),
        m["items"].alias("items"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark window, with their columns."""
    matches = "benchmark matches"
    return match_benchmark(documents, benchmark, text, into=matches).where(F.size(F.col(f"`{matches}`.spans")) == 0).drop(matches)
