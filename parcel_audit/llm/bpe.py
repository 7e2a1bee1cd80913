"""Byte-level BPE encoding by guessing and checking, and decoding.

A text is split into words, and each distinct word is encoded once. The guess is
greedy: always the longest token that fits. A sequence of tokens is the right
encoding exactly when every two neighbours are, so all neighbours of all new words
are checked together. Only words that fail are merged pair by pair.

Two neighbours are right if no merge across their border comes before the merges
that use up its parts. To see that, their last merges are undone one by one, the
latest first, and at each step the pieces that then touch the border are looked up.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from parcel_audit.llm.tables import slices, table

VOCABULARY = "byte_bpe_50k.json"
KNOWN_WORDS = 500_000  # kept by a Python process; then it starts anew
PIECE_CHARS = 1_000_000  # of a long text at a time
SHORT_WORD = 100
NEVER = 1 << 40

# The vocabulary's split pattern, as far as Python's classes of characters are the same.
WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
BORDER = re.compile(r"(?<=\S)(?=\s)")  # no word goes on from other characters to white space


class WordSplitter:
    """Cuts a text into the words that are encoded by themselves.

    The tokenizer's own splitter takes over where a text has characters that Python
    classes in another way: fractions and the like, separators of ASCII, and letters
    that are newer than its tables.
    """

    def __init__(self) -> None:
        self._same: set[str] = set()
        self._own = pre_tokenizers.ByteLevel(add_prefix_space=False)

    def _all_same(self, piece: str) -> bool:
        fresh = set(piece) - self._same
        self._same |= {c for c in fresh if unicodedata.category(c) not in ("No", "Nl", "Cn") and not "\x1c" <= c <= "\x1f"}
        return fresh <= self._same

    def __call__(self, text: str) -> Iterator[list[str]]:
        """The words, in lists for about PIECE_CHARS characters each."""
        start = 0
        while start < len(text):
            border = BORDER.search(text, start + PIECE_CHARS) if len(text) - start > PIECE_CHARS else None
            end = border.start() if border else len(text)
            piece = text[start:end]
            yield WORDS.findall(piece) if self._all_same(piece) else [piece[a:b] for _, (a, b) in self._own.pre_tokenize_str(piece)]
            start = end


class BytePairs:
    """Encoder and decoder of a byte-level BPE vocabulary with its list of merges."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        # Printable characters of Latin-1 stand for their own bytes, those from 256 on for the other bytes in order.
        plain = [b for b in range(256) if chr(b).isprintable() and b != 32]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        vocabulary = stored["model"]["vocab"]
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.tokens = [b""] * (1 + max([*vocabulary.values(), *special.values()]))
        for token, i in vocabulary.items():
            self.tokens[i] = bytes(map(byte.__getitem__, token))
        for token, i in special.items():
            self.tokens[i] = token.encode("utf-8")
        self._by_byte = [vocabulary[c] for c, _ in sorted(byte.items(), key=lambda item: item[1])]

        merges = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
        made = self._made = np.array([vocabulary[a + b] for a, b in merges])
        parts = np.array([(vocabulary[a], vocabulary[b]) for a, b in merges]).reshape(-1, 2)
        self._merged = {(a, b): (rank, int(made[rank])) for rank, (a, b) in enumerate(parts.tolist())}
        self._first, self._second = np.zeros((2, len(self.tokens)), np.int64)
        self._rank = np.full(len(self.tokens), -1, np.int64)  # of the merge that makes a token; -1 for single bytes
        self._first[made], self._second[made], self._rank[made] = parts[:, 0], parts[:, 1], np.arange(len(made))
        keys = parts[:, 0] * len(self.tokens) + parts[:, 1]
        order = np.argsort(keys)
        self._pairs, self._pair_ranks = np.append(keys[order], NEVER), np.append(order, NEVER)

        # A token whose own bytes would be merged in another way is never right, nor is one made of it.
        right = self.compatible(parts[:, 0], parts[:, 1], np.arange(len(made)))
        reached = set(self._by_byte)
        for rank, (a, b) in enumerate(parts.tolist()):
            if right[rank] and a in reached and b in reached:
                reached.add(int(made[rank]))
        self._ids = {self.tokens[i]: i for i in reached}
        self._longest: dict[bytes, int] = {}  # by the first three bytes
        for token in self._ids:
            self._longest[token[:3]] = max(len(token), self._longest.get(token[:3], 0))
        self._split_special = re.compile("(" + "|".join(map(re.escape, special)) + ")").split if special else lambda text: [text]
        self._split_words = WordSplitter()
        self._special_ids = {content: np.array([i], "<i4").tobytes() for content, i in special.items()}
        self._known = dict(self._special_ids)

    def compatible(self, left: np.ndarray, right: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """For each pair of tokens, whether they stay apart when their bytes are merged up to the rank `before`."""
        apart = np.ones(len(left), bool)
        rows, u, v = np.arange(len(left)), left, right
        u_ends, v_ends = np.broadcast_to(before, (2, len(left)))
        while len(rows):
            across = self._ranks(u, v)
            joined = (across < u_ends) & (across <= v_ends)  # of equal merges the one further left comes first
            apart[rows[joined]] = False
            u_rank, v_rank = self._rank[u], self._rank[v]
            undo_v = v_rank >= u_rank
            v_ends, u_ends = np.where(undo_v, v_rank, v_ends), np.where(undo_v, u_ends, u_rank)
            u, v = np.where(undo_v, u, self._second[u]), np.where(undo_v, self._first[v], v)
            more = ~joined & (np.maximum(u_rank, v_rank) >= 0)
            rows, u, v, u_ends, v_ends = rows[more], u[more], v[more], u_ends[more], v_ends[more]
        return apart

    def _guess(self, word: bytes) -> list[int]:
        ids, known, longest, start, size = [], self._ids, self._longest, 0, len(word)
        while start < size:
            end = min(size, start + longest.get(word[start : start + 3], 2))
            while (token := known.get(word[start:end])) is None:
                end -= 1
            ids.append(token)
            start = end
        return ids

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair; NEVER if there is none."""
        keys = left * len(self.tokens) + right
        at = np.searchsorted(self._pairs, keys)
        return np.where(self._pairs[at] == keys, self._pair_ranks[at], NEVER)

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """The exact encodings: the earliest merge first, of equal ones the one further left.

        Each round makes one merge in every word, so long words go another way.
        """
        out = [self._merge_long([self._by_byte[b] for b in w]) if len(w) > SHORT_WORD else [] for w in words]
        short = [k for k, w in enumerate(words) if 0 < len(w) <= SHORT_WORD]
        ids = np.array(self._by_byte)[np.frombuffer(b"".join(words[k] for k in short), np.uint8)]
        owner = np.repeat(np.arange(len(short)), [len(words[k]) for k in short])
        ranks = np.append(np.where(owner[:-1] == owner[1:], self._ranks(ids[:-1], ids[1:]), NEVER), NEVER)[: len(ids)]
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            order = ranks * SHORT_WORD + np.arange(len(ids)) - np.repeat(starts, np.diff(starts, append=len(ids)))
            best = np.minimum.reduceat(order, starts)
            going = best < NEVER * SHORT_WORD
            sizes = np.diff(starts, append=len(ids))
            for k, start, size in zip(owner[starts[~going]].tolist(), starts[~going].tolist(), sizes[~going].tolist(), strict=True):
                out[short[k]] = ids[start : start + size].tolist()
            at = starts[going] + best[going] % SHORT_WORD
            ids[at] = self._made[ranks[at]]
            keep = np.repeat(going, sizes)
            keep[at + 1] = False
            changed = np.zeros(len(ids), bool)
            changed[at] = True
            ids, owner, ranks, changed = ids[keep], owner[keep], ranks[keep], np.flatnonzero(changed[keep])
            for left in (changed, changed[changed > 0] - 1):
                right = np.minimum(left + 1, len(ids) - 1)
                ranks[left] = np.where((owner[left] == owner[right]) & (right > left), self._ranks(ids[left], ids[right]), NEVER)
        return out

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Merges in one word with a heap, whose time hardly grows faster than the word."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        merged = self._merged
        heap = [(*found, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (found := merged.get((ids[i], ids[i + 1])))]
        heapq.heapify(heap)
        while heap:
            _, token, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # an earlier merge has used one of them
            ids[i], ids[j], after[i] = token, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
                if found := merged.get((token, ids[after[i]])):
                    heapq.heappush(heap, (*found, i, token, ids[after[i]]))
            if before[i] >= 0 and (found := merged.get((ids[before[i]], token))):
                heapq.heappush(heap, (*found, before[i], ids[before[i]], token))
        return [i for i in ids if i >= 0]

    def _learn(self, words: list[str]) -> None:
        """Encode new words: guess all, check all neighbours at once, merge those that fail."""
        data = [w.encode("utf-8", "surrogatepass") for w in words]
        guesses = [[i] if (i := self._ids.get(d)) is not None else self._guess(d) for d in data]
        flat = np.fromiter(chain.from_iterable(guesses), np.int64)
        owner = np.repeat(np.arange(len(words)), [len(g) for g in guesses])
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        wrong = inside[~self.compatible(flat[inside], flat[inside + 1])]
        failed = np.unique(owner[wrong]).tolist()
        for k, ids in zip(failed, self.merge([data[k] for k in failed]), strict=True):
            guesses[k] = ids
        ends = (4 * np.cumsum([len(g) for g in guesses])).tolist()
        flat = np.fromiter(chain.from_iterable(guesses), "<i4").tobytes()
        self._known.update(zip(words, map(flat.__getitem__, map(slice, [0, *ends], ends)), strict=True))

    def _flush(self, waiting: list[tuple[int, list[str]]], out: list[list[bytes]]) -> None:
        if len(self._known) > KNOWN_WORDS:
            self._known = dict(self._special_ids)
        self._learn(list(set().union(*[words for _, words in waiting]).difference(self._known)))
        for k, words in waiting:
            out[k].append(b"".join(map(self._known.__getitem__, words)))

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Ids of whole texts. The strings of special tokens become their ids."""
        out: list[list[bytes]] = []
        waiting, chars = [], 0
        for k, text in enumerate(texts):
            out.append([])
            for part in self._split_special(text):
                for words in [[part]] if part in self._special_ids else self._split_words(part):
                    waiting.append((k, words))
                    chars += sum(map(len, words))
                    if chars > PIECE_CHARS:
                        self._flush(waiting, out)
                        waiting, chars = [], 0
        self._flush(waiting, out)
        return [np.frombuffer(b"".join(parts), "<i4") for parts in out]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def byte_pairs(folder: str | None = None) -> BytePairs:
    """The vocabulary in `folder`, by default the one that TOKENIZER_DIR names, once for each Python process."""
    return BytePairs(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def encode(text: Column, folder: str | None = None) -> Column:
    """The text's token ids, an array<int>; null counts as the empty text, which has none."""

    @F.pandas_udf("array<int>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(byte_pairs(folder).encode(texts.fillna("")), dtype=object)

    return run.asNondeterministic()(text)


def decode(ids: Column, folder: str | None = None) -> Column:
    """The text that token ids stand for; null stays null."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for arrays in batches:
            yield arrays.map(byte_pairs(folder).decode, na_action="ignore")

    return run.asNondeterministic()(ids)


def round_trips(documents: DataFrame, key: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """`key`, ids and decoded (the text that the ids stand for) of every document; null counts as the empty text.

    Results leave the task in slices of about PIECE_CHARS characters, so that a
    batch of long texts doesn't have to be held as a whole.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = byte_pairs(folder)
        for batch in batches:
            keys, texts = batch.iloc[:, 0], batch.iloc[:, 1].tolist()
            for a, b in slices(texts, PIECE_CHARS):
                ids = coder.encode(texts[a:b])
                yield pd.DataFrame({key: keys[a:b].to_numpy(), "ids": ids, "decoded": [coder.decode(i) for i in ids]})

    rows = documents.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    return rows.mapInPandas(run, f"`{key}` {rows.schema['key'].dataType.simpleString()}, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its number of tokens and checksums of its ids and of the text decoded from them."""
    return round_trips(table(spark, source_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
