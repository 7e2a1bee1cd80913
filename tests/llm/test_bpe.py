"""BPE encoding against the tokenizers library and plain merging. All texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcel_audit.llm import bpe


@pytest.fixture(scope="module")
def pairs():
    return bpe.byte_pairs()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


def made_up_texts():
    pick = random.Random(3)
    letters = ["abcdefghijklmnopqrstuvwxyz", "etaoin", "ab", "é ü ß ñ 日本 ½²", "aA1 _-.\n\t '", "  \x1c \xa0x", "𝒳👍🏽Ᲊ"]
    texts = ["".join(pick.choice(pick.choice(letters)) for _ in range(pick.randrange(80))) for _ in range(4000)]
    odd = ["", " ", "it's we'LL", "<|endoftext|>", "a<|endoftext|><|endoftext|> b", "<|endoftext|", "the the", " " * 3000, "a" * 3001, "ab" * 900]
    return [*texts, *odd, *odd]


def test_ids_and_texts_equal_those_of_the_library(pairs, library, monkeypatch):
    texts = made_up_texts()
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in pairs.encode(texts)] == expected
    monkeypatch.setattr(bpe, "PIECE_CHARS", 7)  # pieces end inside texts
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 50)
    assert [ids.tolist() for ids in pairs.encode(texts[-2000:])] == expected[-2000:]
    for ids in expected[-2000:]:
        for part in (ids, ids[1:]):  # a part may begin within a character
            assert pairs.decode(np.array(part, np.int32)) == library.decode(part, skip_special_tokens=False)


def test_neighbours_are_right_exactly_when_merging_keeps_them(pairs):
    pick = random.Random(5)
    short = [i for i, token in enumerate(pairs.tokens) if 0 < len(token) <= 3]
    left, right = (np.array([pick.choice(short) for _ in range(5000)]) for _ in range(2))
    merged = pairs.merge([pairs.tokens[a] + pairs.tokens[b] for a, b in zip(left.tolist(), right.tolist(), strict=True)])
    kept = [m == [a, b] for m, a, b in zip(merged, left.tolist(), right.tolist(), strict=True)]
    assert pairs.compatible(left, right).tolist() == kept
    assert 0 < sum(kept) < len(kept)


def test_both_ways_of_merging_agree(pairs, monkeypatch):
    words = ["".join(random.Random(i).choices("aehnrst ", k=i % 40)).encode() for i in range(500)]
    short = pairs.merge(words)
    monkeypatch.setattr(bpe, "SHORT_WORD", 0)
    assert pairs.merge(words) == short


def test_very_long_white_space(pairs, library):
    text = " " * 1_000_000 + "x"
    assert pairs.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_columns(spark):
    rows = [(1, None, "n"), (1, "", "n"), (None, "the the", None), (4, "x" * 50_000, "n")]
    coded = spark.createDataFrame(rows, "ids long, text string, token string").withColumn("coded", bpe.encode(F.col("text")))
    found = coded.withColumn("back", bpe.decode(F.col("coded"))).orderBy(F.length("text")).collect()
    assert [r["back"] for r in found] == ["", "", "the the", "x" * 50_000]
    assert [len(r["coded"]) for r in found[:3]] == [0, 0, 2]
    empty = coded.limit(0)
    assert empty.select(bpe.decode(F.col("coded"))).collect() == []


def test_documents_come_back_whole(spark, documents_dir, library):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{documents_dir}/documents.parquet").collect()}
    found = bpe.encoded_documents(spark, documents_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r["doc_id"]]
        ids = library.encode(text, add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
