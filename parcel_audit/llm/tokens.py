"""Byte-level BPE encoding of whole texts, and token counts by section.

A section here is a line with its line break, so sections tile the text. The
text is encoded once; each token keeps its span, which is matched with the
sections' spans. A token that crosses a boundary counts for the section that
holds most of it, and for the earlier one in a tie. So the counts of a text's
sections always add up to its number of tokens.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.llm.bpe import byte_pairs
from parcel_audit.llm.tables import table

RANKS = "byte_bpe_50k.tiktoken"
SPECIAL = "<|endoftext|>"  # its id follows those of the ranks
LONG_SPACE = re.compile(r"\s{100000}").search  # tiktoken fails on runs of white space that are much longer
# The vocabulary's own split pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Ids of whole texts, equal to those of the tokenizers library.

    `folder` holds the vocabulary file; by default the environment variable
    TOKENIZER_DIR of the Python process names it.
    """

    def __init__(self, folder: str | None = None):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._folder = folder
        self.widths = np.zeros(len(ranks) + 1, np.int64)
        self.widths[list(ranks.values())] = [len(token) for token in ranks]
        self.widths[-1] = len(SPECIAL)

    def __call__(self, text: str) -> np.ndarray:
        if SPECIAL in text or len(text) > 100_000 and LONG_SPACE(text):
            return byte_pairs(self._folder).encode([text])[0].astype(np.uint32)
        return np.array(self._encode(text), np.uint32)


def tokens_by_line(text: str, encoder: Encoder) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line: its first byte, its tokens, and how many of them cross a boundary of it."""
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    starts = np.concatenate([[0], np.flatnonzero(data == 10) + 1]).astype(np.int64)
    if len(starts) > 1 and starts[-1] == len(data):
        starts = starts[:-1]
    edges = np.concatenate([[0], np.cumsum(encoder.widths[encoder(text)])])
    first, last = edges[:-1], edges[1:]
    begins = np.searchsorted(starts, first, "right") - 1
    ends = np.searchsorted(starts, last, "left") - 1
    owner = begins.copy()
    for token in np.flatnonzero(ends > begins):
        bounds = np.concatenate([[first[token]], starts[begins[token] + 1 : ends[token] + 1], [last[token]]])
        owner[token] += np.argmax(np.diff(bounds))
    crossing = np.bincount(owner[ends > begins], minlength=len(starts))
    return starts, np.bincount(owner, minlength=len(starts)), crossing


def count_tokens(documents: DataFrame, text: str = "text", into: str = "sections", folder: str | None = None) -> DataFrame:
    """The documents with an array `into`: one element for each line of the text, in order.

    Elements have start_byte, n_bytes, n_tokens and n_crossing. A null or empty
    text has one line without tokens. Other columns stay; `into` is replaced.
    """

    @F.pandas_udf("array<struct<start_byte:long,n_bytes:long,n_tokens:long,n_crossing:long>>")
    def sections(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(folder)
        names = ("start_byte", "n_bytes", "n_tokens", "n_crossing")
        for texts in batches:
            out = []
            for t in texts.fillna(""):
                starts, counts, crossing = tokens_by_line(t, encoder)
                sizes = np.diff(np.concatenate([starts, [len(t.encode("utf-8"))]]))
                out.append([dict(zip(names, row, strict=True)) for row in zip(*(x.tolist() for x in (starts, sizes, counts, crossing)), strict=True)])
            yield pd.Series(out)

    return documents.withColumn(into, sections.asNondeterministic()(F.col(text)))


def line_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its tokens in all and in each line of its text."""
    counted = count_tokens(table(spark, source_dir, "documents").select("doc_id", "text"))
    total = F.aggregate("sections", F.lit(0).cast("long"), lambda n, s: n + s["n_tokens"])
    crossing = F.aggregate("sections", F.lit(0).cast("long"), lambda n, s: n + s["n_crossing"])
    return counted.select("doc_id", total.alias("n_tokens"), F.size("sections").cast("long").alias("n_sections"), crossing.alias("n_crossing"), "sections")
