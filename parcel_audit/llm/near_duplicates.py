"""Similarity join on word shingles with signature trees, and its connected components.

Texts with the same set of shingles are one class, and only classes are
compared. Two classes can meet if they share one of their smallest shingle
hashes. At a Jaccard similarity s the smallest hashes of both sets together are
shared with probability s each, so twelve of them miss a link at 0.8 with a
chance of about 4 in a billion; sets of up to twelve shingles are never missed.

A passage that very many texts show, like a licence notice, would make them all
meet. Hashes that more than GROUP_ROWS classes have among their smallest are
common, and a class takes its twelve from the others. It meets at common hashes
too only if they are over a third of its smallest: then most of its similarity to
another text may come from such passages. The chance to miss a link at 0.8 between
texts with common passages is a few in a million.

Classes that share such a hash form a group. Each group is joined through a
signature tree: its leaves are bitmaps of shingle hashes with the size of the
set, its inner nodes are combined by OR and hold the range of sizes. Both sides
descend together, and a pair of nodes is left as soon as the largest possible
overlap is too small. Pairs of texts that remain are compared exactly, unless
links found before connect them already. A group larger than GROUP_ROWS is split
into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.llm.components import components
from parcel_audit.llm.tables import save, table

WORDS = 5
PERCENT = 80
SMALLEST = 24  # hashes kept of each set
MEETINGS = 12  # of these, the hashes at which it meets others
GROUP_ROWS = 2048  # of a block; a task joins two blocks at most
PAIRS_AT_ONCE = 1 << 15

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of `words` words; a shorter text is one run."""
    parts = (text or "").encode("utf-8").translate(_LOWER).split()
    if not parts:
        return np.zeros(0, np.uint64)
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = (ends - [len(p) + 1 for p in parts]).tolist()
    ends = (ends - 1).tolist()[min(words, len(parts)) - 1 :]
    digest = xxhash.xxh3_64_intdigest
    return np.unique(np.array([digest(joined[a:b]) for a, b in zip(starts, ends, strict=False)], np.uint64))


class SignatureTree:
    """Bitmaps and sizes of sets at level 0; each level above joins two neighbours of the one below."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        bits = 1 << max(6, min(16, int(8 * sizes.max() - 1).bit_length()))
        maps = np.zeros((len(sets), bits // 64), np.uint64)
        for row, s in zip(maps, sets, strict=True):
            at = (s & np.uint64(bits - 1)).astype(np.int64)
            np.bitwise_or.at(row, at // 64, np.uint64(1) << (at % 64).astype(np.uint64))
        shared = sizes - np.bitwise_count(maps).sum(axis=1)  # shingles whose bit another one of the set has too
        self.levels = [(maps, sizes, sizes, shared)]
        while len(maps := self.levels[-1][0]) > 1:
            maps, low, high, shared = self.levels[-1]
            if len(maps) % 2:
                maps, low, high, shared = (np.concatenate([x, x[-1:]]) for x in (maps, low, high, shared))
            self.levels.append(
                (maps[::2] | maps[1::2], np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]), np.maximum(shared[::2], shared[1::2]))
            )

    def possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether any set below node a can be similar to any below node b."""
        maps, low, high, shared = self.levels[level]
        fits = 100 * np.minimum(high[a], high[b]) >= percent * np.maximum(low[a], low[b])
        a, b = a[fits], b[fits]
        common = np.bitwise_count(maps[a] & maps[b]).sum(axis=1) + np.minimum(shared[a], shared[b])
        overlap = np.minimum(common, np.minimum(high[a], high[b]))
        fits[fits] = 100 * overlap >= percent * (np.maximum(low[a], overlap) + np.maximum(low[b], overlap) - overlap)
        return fits


def links_within(ids: list[int], sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs with enough similarity would."""
    order = sorted(range(len(ids)), key=lambda i: (len(sets[i]), sets[i][:2].tolist()))
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    tree, root, found = SignatureTree(sets), np.arange(len(ids)), []
    members = {i: [i] for i in range(len(ids))}
    elements: dict[int, set[int]] = {}
    top = len(tree.levels) - 1
    todo = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        fits = tree.possible(level, a, b, percent)
        a, b = a[fits], b[fits]
        if level:
            n = len(tree.levels[level - 1][0])
            a, b = np.concatenate([2 * a, 2 * a, 2 * a + 1, 2 * a + 1]), np.concatenate([2 * b, 2 * b + 1, 2 * b, 2 * b + 1])
            below = (a <= b) & (b < n) & (a < n)
            a, b = a[below], b[below]
            todo += [(level - 1, a[i : i + PAIRS_AT_ONCE], b[i : i + PAIRS_AT_ONCE]) for i in range(0, len(a), PAIRS_AT_ONCE)]
            continue
        apart = root[a] != root[b]
        for i, j in zip(a[apart].tolist(), b[apart].tolist(), strict=True):
            if root[i] == root[j]:
                continue
            for k in (i, j):
                if k not in elements:
                    elements[k] = set(sets[k].tolist())
            both = len(elements[i] & elements[j])
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                found.append((ids[i], ids[j]))
                small, large = sorted((int(root[i]), int(root[j])), key=lambda r: len(members[r]))
                root[members[small]] = large
                members[large] += members.pop(small)
    return found


def _rows(documents: DataFrame, key: str, text: str) -> DataFrame:
    return documents.select(F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))


def shingle_classes(documents: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """id, version (hash of the text), n, digest of the set of shingles, its smallest hashes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, words) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "version": batch["version"],
                    "n": [len(s) for s in sets],
                    "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                    "smallest": [s[:SMALLEST].view(np.int64) for s in sets],
                }
            )

    return _rows(documents, key, text).mapInPandas(run, "id long, version long, n long, digest binary, smallest array<long>")


def _meeting_hashes(classes: DataFrame) -> DataFrame:
    """id, hash: the hashes at which a class meets others, with as few common ones as can be."""
    hashes = classes.select("id", F.explode("smallest").alias("hash"))
    common = save(hashes.groupBy("hash").count().where(F.col("count") > GROUP_ROWS).select("hash"), "common-hashes")
    common = hashes.join(common, "hash").groupBy("id").agg(F.collect_set("hash").alias("common"))
    sets = classes.select("id", "smallest").join(common, "id", "left")
    sets = sets.withColumn("common", F.coalesce("common", F.expr("cast(array() as array<long>)")))
    sets = sets.withColumn("rare", F.array_except("smallest", "common"))
    also = F.when(3 * F.size("common") > F.size("smallest"), F.array_intersect(F.slice("smallest", 1, MEETINGS), "common"))
    at = F.concat(F.slice("rare", 1, MEETINGS), F.coalesce(also, F.expr("cast(array() as array<long>)")))
    return sets.select("id", F.explode(at).alias("hash"))


def _meetings(classes: DataFrame) -> DataFrame:
    """id, task: in which tasks a class is compared; groups with the same members are one."""
    hashes = save(_meeting_hashes(classes), "meeting-hashes")
    groups = hashes.groupBy("hash").agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y")
    )
    groups = groups.where("rows > 1").groupBy("rows", "x", "y").agg(F.min("hash").alias("hash"))
    groups = save(groups.select("hash", F.ceil(F.col("rows") / GROUP_ROWS).cast("int").alias("blocks")), "hash-groups")
    rows = hashes.join(groups, "hash").withColumn("block", F.pmod(F.xxhash64("id", F.lit(2)), F.col("blocks")).cast("int"))
    others = F.expr("filter(sequence(0, blocks - 1), other -> other != block or blocks = 1)")
    rows = rows.withColumn("other", F.explode_outer(others))
    return rows.select("id", F.xxhash64("hash", F.least("block", "other"), F.greatest("block", "other")).alias("task"))


def near_duplicate_links(documents: DataFrame, classes: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Links (a, b) between classes. `classes` has one document (id) for each class and its smallest hashes."""

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, ids, sets = None, [], []

        def links() -> pd.DataFrame:
            return pd.DataFrame(links_within(ids, sets, percent) if len(ids) > 1 else [], columns=["a", "b"], dtype="int64")

        for batch in batches:  # the rows of a task follow each other
            for row in batch.itertuples(index=False):
                if row.task != task:
                    yield links()
                    task, ids, sets = row.task, [], []
                ids.append(row.id)
                sets.append(shingles(row.text, words))
        yield links()

    meetings = save(_meetings(classes), "group-members").groupBy("id").agg(F.collect_set("task").alias("tasks"))
    members = classes.select("id", "version").join(meetings, "id")
    rows = _rows(documents, key, text).join(members, ["id", "version"]).select("id", F.explode("tasks").alias("task"), "text")
    return rows.repartition("task").sortWithinPartitions("task").mapInPandas(join, "a long, b long")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """id, n_shingles, component_id (the smallest id that links reach) for every document.

    Two documents are linked when they share `percent` of all their distinct
    shingles. `key` is an integer. Documents without words are linked with
    nothing, and neither are those with a null key. Rows with the same key count
    as one document with several texts.
    """
    rows = save(shingle_classes(documents, key, text, words), "shingle-sets")
    usable = rows.where("n > 0 and id is not null")
    classes = usable.groupBy("digest").agg(F.min(F.struct("id", "version", "smallest")).alias("first"))
    classes = save(classes.select("digest", "first.*"), "shingle-classes")
    same = usable.select("id", "digest").join(classes.select("digest", F.col("id").alias("first")), "digest")
    links = near_duplicate_links(documents, classes, key, text, words, percent)
    found = components(links.unionByName(same.select(F.col("id").alias("a"), F.col("first").alias("b"))))
    component = F.coalesce("component", "id").alias("component_id")
    return rows.join(found.withColumnRenamed("node", "id"), "id", "left").select("id", F.col("n").alias("n_shingles"), component)


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its number of shingles and the smallest doc_id that links of near copies reach."""
    return near_duplicates(table(spark, source_dir, "documents")).withColumnRenamed("id", "doc_id")


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies of another: of each component the smallest key stays.

    Rows with a null key stay; of rows with the same key all stay or all go.
    """
    found = near_duplicates(documents, key, text)
    gone = found.where("component_id < id").select(F.col("id").alias("near copy")).distinct()
    return documents.join(gone, F.col(f"`{key}`") == gone["near copy"], "left_anti")
