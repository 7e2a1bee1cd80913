"""Repair of conversations against brute force. All turns are made up for the tests."""

import hashlib
import itertools
import random

import pytest

from parcel_audit.llm import conversations
from parcel_audit.llm.conversations import COMPLETE, COSTS, NEXT, START, Lattice, joined, paths

SCHEMA = "conv_id long, turn long, role string, text string, id string, fault string, audit string"


def apply(edits, rows, bad):
    """Cost of a string of edits and the initials it leads to; None if it may not be used."""
    at, last, cost, initials = 0, START, 0, ""
    for edit in edits:
        cost += COSTS[edit]
        if edit != "I":
            initial, fault = rows[at], bad[at]
            at += 1
            if edit == "D":
                continue
            if fault == "-" or edit == "K" and initial == " ":
                return None
            cost += 5 if fault == "<" else 0
        last = initial if edit == "K" else NEXT[last]
        initials += last
    body = initials.removeprefix("s")
    return cost if body == "ua" * (len(body) // 2) and initials != "s" else None


def least(rows, bad):
    found = []
    for size in range(len(rows), len(rows) + 3):
        for edits in itertools.product("DIKR", repeat=size):
            if size - edits.count("I") == len(rows) and (cost := apply(edits, rows, bad)) is not None:
                found.append((cost, "".join(edits)))
    return min(found)


def test_cheapest_edits_and_joined_segments_equal_brute_force():
    pick = random.Random(1)
    for _ in range(250):
        size = pick.randrange(1, 6)
        rows, bad = ("".join(pick.choice(letters) for _ in range(size)) for letters in ("suaua ", "   -<"))
        expected = least(rows, bad)
        assert Lattice(rows, bad).cheapest(START, COMPLETE) == expected
        for cut in range(1, size):
            ways = joined(paths(rows[:cut], bad[:cut], pick.random() < 0.5, False), paths(rows[cut:], bad[cut:], False, pick.random() < 0.5))
            assert min(way for (before, after), way in ways.items() if before == START and after in COMPLETE) == expected


def expected_repair(rows):
    """Faults, edits and repaired lines of one conversation, row by row."""
    rows = sorted(((t is not None, t or 0, r or "", hashlib.md5((x or "").encode()).digest(), x or "") for t, r, x in rows))
    seen, faults = set(), []
    for _, _, role, _, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [r[2][:1] if r[2][:1] in ("s", "u", "a") else " " for r in rows]
    turns = [r[1] for r in rows if r[0]]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
    cost, audit = least("".join(initials), "".join({"blank": "-", "duplicate": "-", "truncated": "<"}.get(f, " ") for f in faults))
    lines, at, last = [], iter(rows), START
    for edit in audit:
        row = next(at) if edit != "I" else None
        if edit != "D":
            last = row[2][0] if edit == "K" else NEXT[last]
            role = row[2] if edit == "K" else {"u": "user", "a": "assistant"}[last]
            lines.append(f"{role}:{row[4] if row else ''}")
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), lines


@pytest.fixture(scope="module")
def made_up():
    pick = random.Random(7)
    texts = ["Well.", "Yes!", "So it is", "", " \n", None, "Why?", "Good. \t", "é", "long. " * 3000]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    found = {}
    for key in range(60):
        size = pick.randrange(1, 6)
        found[key] = [(pick.choice([None, *range(6)]), pick.choice(roles), pick.choice(texts)) for _ in range(size)]
    return found


def run(spark, rows):
    data = spark.createDataFrame([(k, t, r, x, "i", "f", "a") for k, turns in rows.items() for t, r, x in turns], SCHEMA).repartition(5)
    repairs = conversations.save(conversations.find_repairs(data), "repairs")
    found = {r["conv_id"]: tuple(r[c] for c in conversations.RESULT) for r in repairs.collect()}
    repaired = conversations.save(conversations.apply_repairs(data, repairs), "repaired").collect()
    lines = {k: [f"{r['role']}:{r['text']}" for r in sorted((r for r in repaired if r["conv_id"] == k), key=lambda r: r["position"])] for k in rows}
    sums = {r["conv_id"]: r["sha256"] for r in conversations.fingerprints(conversations.apply_repairs(data, repairs)).collect()}
    return found, lines, sums


@pytest.mark.parametrize("segment_rows", [1, 2, 256])
def test_repairs_equal_those_row_by_row(spark, made_up, monkeypatch, segment_rows):
    monkeypatch.setattr(conversations, "SEGMENT_ROWS", segment_rows)
    found, lines, sums = run(spark, made_up)
    assert found.keys() == made_up.keys()
    for key, rows in made_up.items():
        assert (found[key], lines[key]) == expected_repair(rows)
    assert sums == {k: hashlib.sha256("\n".join(text).encode()).hexdigest() for k, text in lines.items() if text}


def test_a_conversation_longer_than_a_segment(spark):
    rows = {1: [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(1001)], 2: [(0, "user", "Hi."), (0, "user", "Hi.")]}
    found, lines, _ = run(spark, rows)
    assert found[1] == (0, 0, 0, 0, 0, 2, "K" * 1000 + "D")
    assert len(lines[1]) == 1000
    assert found[2] == (0, 0, 1, 0, 1, 4, "DD")


def test_rows_without_a_conversation_and_empty_tables(spark):
    data = spark.createDataFrame([(None, 1, "user", "Hi.", "", "", "")], SCHEMA)
    for rows in (data, data.limit(0)):
        repairs = conversations.find_repairs(rows)
        assert repairs.collect() == []
        assert conversations.fingerprints(conversations.apply_repairs(rows, repairs)).collect() == []
