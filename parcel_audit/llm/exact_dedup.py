"""Exact deduplication by deterministic block naming.

Texts are cut into blocks of fixed size. The distinct blocks are sorted by their
keys and numbered; each document becomes a short sequence of block names.
Neighbouring names are then paired and the distinct pairs sorted and numbered
again, until one name is left. Two documents have the same name and number of
blocks exactly when their texts are equal. A name is a place in the sort order over
all tasks, so the same documents get the same names in every run.

Block contents move through one shuffle, combined on the map side first.
Everywhere else a block travels as a 128-bit key, and a check proves that no
key stands for two different blocks; if one did, the run would take new keys.
Every naming step is saved before it is joined, so a name that a third of all
documents share is split by adaptive execution like any other skewed join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcel_audit.llm.tables import save, table

BLOCK_BYTES = 4096
PLACE_BITS = 33  # of monotonically_increasing_id, those that number the rows of a task


def _blocks(size: int) -> Column:
    """The bytes in column `data` in blocks of `size`; no bytes make one empty block."""
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length("data"), F.lit(1)), F.lit(size))
    return F.transform(starts, lambda at: F.substring("data", at, F.lit(size)))


def _numbered(distinct: DataFrame, by: list[str], step: str) -> DataFrame:
    """Integer names for distinct rows: their places, from 0, in the sort order over all tasks."""
    rows = save(distinct.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("place", F.monotonically_increasing_id()), step)
    task = F.shiftright("place", PLACE_BITS)
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(task.alias("task")).count()  # one row for each task
    starts = sizes.select("task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    name = F.col("start") + F.col("place") - F.shiftleft("task", PLACE_BITS)
    return rows.withColumn("task", task).join(F.broadcast(starts), "task").select(*by, name.alias("name"))


def content_keys(block: Column, seed: int, bits: int) -> list[Column]:
    """Two hashes that stand for a block's content, of `bits` bits together."""
    hashes = [F.xxhash64(F.lit(2 * seed + i), block) for i in (0, 1)]
    return hashes if bits == 128 else [F.shiftrightunsigned(h, 64 - bits // 2) for h in hashes]


def name_documents(documents: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES, key_bits: int = 128) -> DataFrame:
    """One row per document: `document` (its columns but the text), `row`, `blocks` and `name`.

    (blocks, name) is equal for two rows exactly when their texts are equal.
    Null counts as the empty text. `row` numbers the rows, so repeated or null
    ids do no harm. `key_bits` is where the search for a key without clashes
    begins.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text]).alias("document")
    cut = documents.select(others, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))
    cut = cut.withColumn("pieces", _blocks(block_bytes)).drop("data")
    seed = 0
    while True:
        pieces = cut.select(F.explode_outer("pieces").alias("block"))
        k1, k2 = content_keys(F.col("block"), seed, key_bits)
        names = _numbered(pieces.select(k1.alias("k1"), k2.alias("k2"), "block").distinct().drop("block"), ["k1", "k2"], "block-names")
        if names.groupBy("k1", "k2").count().where("count > 1").isEmpty():
            break
        seed += 1
        key_bits = min(128, 2 * key_bits)
    keys = F.transform("pieces", lambda b: F.struct(*[k.alias(n) for k, n in zip(content_keys(b, seed, key_bits), ("k1", "k2"), strict=True)]))
    rows = save(cut.select("document", keys.alias("keys")).withColumn("row", F.monotonically_increasing_id()), "document-keys")
    level = rows.select("row", F.size("keys").alias("blocks"), F.posexplode_outer("keys").alias("at", "key"))
    level = save(level.select("row", "blocks", "at", "key.*").join(names, ["k1", "k2"]).select("row", "blocks", "at", "name"), "named-blocks")
    longest = level.agg(F.max("blocks")).first()[0] or 1
    done = level.where("blocks = 1")
    width = 1
    while width < longest:
        pairs = (
            level.where(F.col("blocks") > width)
            .groupBy("row", "blocks", F.expr("at div 2").cast("int").alias("at"))
            .agg(F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"), F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        )
        pairs = save(pairs, "block-pairs")
        names = _numbered(pairs.select("left", "right").distinct(), ["left", "right"], "pair-names")
        level = save(pairs.join(names, ["left", "right"]).select("row", "blocks", "at", "name"), "named-pairs")
        done = done.unionByName(level.where((F.col("blocks") > width) & (F.col("blocks") <= 2 * width)))
        width *= 2
    return rows.select("row", "document").join(done.select("row", "blocks", "name"), "row")


def keep_largest_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: the copy that stays (largest doc_id), the size of its group of equal texts, and whether it stays."""
    documents = table(spark, source_dir, "documents").select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))
    named = save(name_documents(documents), "document-names")
    groups = save(named.groupBy("blocks", "name").agg(F.max(F.struct("document.doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")), "equal-texts")
    return named.join(groups, ["blocks", "name"]).select(
        "document.doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "document.text_sha256"
    )
