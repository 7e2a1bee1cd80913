"""Removal of repeated passages by content-defined line chunks.

A chunk is a run of whole lines that is just long enough to be a passage:
without its first or without its last line it would be too short. Chunks start
at every line and overlap, and where they end depends on their own lines alone.
So a passage that two texts share, whatever its line lengths and neighbours,
is made up of chunks that both texts have. Of equal chunks the first stays, and
the lines of the others go.

Lines and chunks are compared by hashes. Before anything is removed, a
comparison of the contents shows that no hash stands for two of them; if one
did, the run would take new hashes.

Only SQL functions are used. What is shuffled is a hash for each chunk, the
documents once to meet what repeats in them, and the distinct lines of chunks
that repeat.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.llm.exact_dedup import content_keys
from parcel_audit.llm.tables import save, table

PASSAGE_CHARS = 200
LINES_AT_ONCE = 4096  # of a long text; what is cut out of it to find passages is held for so many lines only


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`; the value is computed once, even if `use` needs it for each element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _slice(array: Column, run: Column) -> Column:
    return F.slice(array, run["first"] + 1, run["last"] - run["first"] + 1)


def cut_into_chunks(documents: DataFrame, text: str, into: str) -> DataFrame:
    """The documents with an array `into` of lines, of which passages are made; joined by line breaks they are the text."""
    return documents.withColumn(into, _lines(F.col(text)))


def chunk_places(text: Column, passage_chars: int = PASSAGE_CHARS) -> Column:
    """First and last line (from 0) of all chunks, in order; the last lines never decrease.

    These are the runs of lines with at least `passage_chars` characters that
    have fewer without their first line or without their last.
    """
    # The first characters from each line's start on, as many as a passage needs: their line breaks tell where it ends.
    def ends(lines: Column, start: Column) -> Column:
        some = F.array_join(F.slice(lines, start + 1, LINES_AT_ONCE + passage_chars), "\n")
        heads = F.regexp_extract_all(some, F.lit(rf"(?<![^\n])(?=((?s:.{{{passage_chars}}})))[^\n]*"), F.lit(1))
        return F.transform(F.slice(heads, 1, LINES_AT_ONCE), lambda head, i: start + i + F.size(F.split(head, "\n", -1)) - 1)

    def all_ends(lines: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(lines) - 1, F.lit(LINES_AT_ONCE))
        return F.struct(F.flatten(F.transform(starts, lambda start: ends(lines, start))).alias("ends"), F.size(lines).alias("n_lines"))

    def runs(known: Column) -> Column:
        def from_line(end: Column, first: Column) -> Column:
            next_end = F.coalesce(F.get(known["ends"], first + 1), known["n_lines"])
            return F.transform(F.sequence(end, F.greatest(end, next_end - 1)), lambda last: F.struct(first.alias("first"), last.alias("last")))

        return F.flatten(F.transform(known["ends"], from_line))

    return _once(_once(_lines(text), all_ends), runs)


def _joined(places: Column) -> Column:
    """Overlapping places joined to runs of lines."""

    def join(places: Column) -> Column:
        starts = F.filter(places, lambda p, i: F.coalesce(p["first"] > F.get(places, i - 1)["last"], F.lit(True)))
        ends = F.filter(places, lambda p, i: F.coalesce(F.get(places, i + 1)["first"] > p["last"], F.lit(True)))
        return F.zip_with(starts, ends, lambda a, b: F.struct(a["first"].alias("first"), b["last"].alias("last")))

    return _once(F.sort_array(places), join)


def _without(text: Column, gone: Column) -> Column:
    """The text without the runs of lines in `gone`."""

    def kept(lines: Column) -> Column:
        def before(k: Column) -> Column:
            start = F.coalesce(F.get(gone, k - 1)["last"] + 1, F.lit(0))
            return F.slice(lines, start + 1, F.coalesce(F.get(gone, k)["first"], F.size(lines)) - start)

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), before))

    return F.array_join(_once(_lines(text), kept), "\n")


def remove_repeated_passages(
    documents: DataFrame, key: str = "doc_id", text: str = "text", passage_chars: int = PASSAGE_CHARS, key_bits: int = 128
) -> DataFrame:
    """The documents, each text without the passages that an earlier document or place has already shown.

    A passage is any run of whole lines with at least `passage_chars` characters,
    line breaks between them included. The first place is the one with the
    smallest key, then the smallest hash of the text, then the earliest line;
    null keys come first. Each line stays at the first place that shows it. All
    rows and columns stay. A text of which nothing is left becomes empty; null
    stays null. Rows equal in key and text count as one document and keep the
    same lines. `key_bits` is where the search for hashes without clashes begins.
    """
    marks = "repeated passage places"
    place, seed = F.struct("id", "text_hash", "at"), 0
    while True:

        def keys(content: Column, seed: int = seed, bits: int = key_bits) -> list[Column]:
            return [k.alias(n) for k, n in zip(content_keys(content, seed, bits), ("k1", "k2"), strict=True)]

        def chunks_of(text: Column, places: Column, use: Callable[[Column], list[Column]], keys: Callable[[Column], list[Column]] = keys) -> Column:
            """Each chunk's place and what `use` makes of the hashes of its lines."""
            hashes = F.transform(_lines(text), lambda line: F.struct(*keys(line)))
            return _once(F.struct(hashes.alias("lines"), places.alias("places")), lambda c: F.transform(c["places"], lambda p: F.struct(p.alias("at"), *use(_slice(c["lines"], p)))))

        # Outer generators: from others Spark infers a filter that would cut every text a second time.
        spots = documents.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"), F.explode_outer(chunks_of(F.col(text), chunk_places(F.col(text), passage_chars), keys)).alias("chunk"))
        hashed = save(spots.where("chunk is not null").select("id", "text_hash", "chunk.*"), "chunk-hashes")
        repeated = hashed.groupBy("k1", "k2").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
        places = hashed.join(save(repeated, "repeated-hashes"), ["k1", "k2"])
        later = F.when(~place.eqNullSafe(F.col("first")), F.col("at"))
        found = places.groupBy("id", "text_hash").agg(F.collect_set("at").alias("all"), F.collect_set(later).alias("gone"))
        found = found.select("id", "text_hash", F.struct("all", _joined(F.col("all")).alias("shown"), _joined(F.col("gone")).alias("gone")).alias(marks))
        same = F.col(f"`{key}`").eqNullSafe(found["id"]) & (F.xxhash64(F.col(f"`{text}`")) == found["text_hash"])
        marked = save(documents.join(found, same, "left").select(*[documents[f"`{c}`"] for c in documents.columns], marks), "documents-with-repeats")

        repeats = marked.where(F.col(marks).isNotNull()).select(F.col(text).alias("text"), F.col(marks).alias("marks"))
        lines = _once(_lines(F.col("text")), lambda lines: F.flatten(F.transform(F.col("marks.shown"), lambda run: _slice(lines, run))))
        chunks = F.transform(chunks_of(F.col("text"), F.col("marks.all"), lambda lines: [lines.alias("lines")]), lambda chunk: chunk["lines"])
        compared = [repeats.select(F.explode_outer(c).alias("content")).select(*keys(F.col("content")), "content") for c in (lines, chunks)]
        if all(c.distinct().groupBy("k1", "k2").count().where("count > 1").isEmpty() for c in compared):
            break
        seed += 1
        key_bits = min(128, 2 * key_bits)
    gone = F.col(marks)["gone"]
    text_now = F.when(F.size(gone) > 0, _without(F.col(f"`{text}`"), gone)).otherwise(F.col(f"`{text}`"))
    return marked.select(*[text_now.alias(c) if c == text else F.col(f"`{c}`") for c in documents.columns])


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with repeated passages removed, and how many characters that took."""
    documents = table(spark, source_dir, "documents")
    before = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    cleaned = remove_repeated_passages(documents.withColumn("chars_before", before))
    return cleaned.select("doc_id", "text", (F.col("chars_before") - F.coalesce(F.length("text"), F.lit(0))).alias("chars_removed"))
