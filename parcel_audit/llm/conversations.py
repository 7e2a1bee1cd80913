"""Repair of the turn structure of conversations with the cheapest edits.

A good conversation is empty, or has one or more turns of user and assistant in
alternation, after at most one system turn. Each row can be kept, given another
role or deleted, and empty turns can be inserted. Where n rows are used up and the
last role so far is r is a node of a lattice; edits are its links. The cheapest path
is found by Dijkstra's search from both ends. The searches go on until no other link
between them can be as cheap; of all such crossings the one with the least string
of edits counts.

Rows are sorted over all tasks, and each task cuts its conversations into segments of
bounded length. A segment's cheapest edits are found for every role before it and
after it, so the segments of a long conversation are searched in parallel and joined
afterwards. Only short facts about rows are moved for that, not their texts.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from itertools import batched, groupby, islice, pairwise

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcel_audit.llm.tables import save

SEGMENT_ROWS = 256
BATCH = 1000  # segments that leave a task at once
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # of a truncated row that stays
WHITE_SPACE = " \t\n\x0b\x0c\r"
ENDINGS = (".", "!", "?")

# By the initial of the last role so far: whose turn is next. Nothing may precede a system turn.
START, ROLES = "", {"u": "user", "a": "assistant"}
NEXT = {START: "u", "s": "u", "u": "a", "a": "u"}
COMPLETE = (START, "a")
RESULT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

Node = tuple[int, str]
Link = tuple[str, int, Node]  # edit, cost, other end


class Lattice:
    """Edits of some rows. A row is the initial of its role and what may be done with it.

    `rows` has one letter for each row: its role's initial (" " for others than s, u
    and a). `bad` says of each whether it must go ("-"), is truncated ("<") or fine (" ").
    """

    def __init__(self, rows: str, bad: str):
        self.rows, self.bad = rows, bad

    def _edits(self, at: int, last: str) -> Iterator[Link]:
        yield DELETE, COSTS[DELETE], (at + 1, last)
        if self.bad[at] != "-":
            more = TRUNCATED_COST if self.bad[at] == "<" else 0
            initial = self.rows[at]
            if initial == NEXT[last] or initial == "s" and last == START:
                yield KEEP, COSTS[KEEP] + more, (at + 1, initial)
            yield REROLE, COSTS[REROLE] + more, (at + 1, NEXT[last])

    def forward(self, node: Node) -> Iterator[Link]:
        at, last = node
        yield INSERT, COSTS[INSERT], (at, NEXT[last])
        if at < len(self.rows):
            yield from self._edits(at, last)

    def backward(self, node: Node) -> Iterator[Link]:
        at, now = node
        for last in NEXT:
            if NEXT[last] == now:
                yield INSERT, COSTS[INSERT], (at, last)
            if at:
                for edit, cost, (_, reached) in self._edits(at - 1, last):
                    if reached == now:
                        yield edit, cost, (at - 1, last)

    def cheapest(self, first: str, lasts: tuple[str, ...]) -> tuple[int, str] | None:
        """Cost and edits of the cheapest path from the role `first` to one of `lasts`; of equal costs the least string."""
        ends = ({(0, first): (0, "")}, {(len(self.rows), last): (0, "") for last in lasts})
        links, done = (self.forward, self.backward), (set(), set())
        # Equal costs are settled in the order of the rows, so all links that cost nothing have been followed before.
        heaps = [[(0, 0, node) for node in side] for side in ends]
        best: tuple[int, str] | None = None
        while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
            side = min((0, 1), key=lambda k: (heaps[k][0][:2] != (0, 0), heaps[k][0][0]))  # both ends come first
            _, _, node = heapq.heappop(heaps[side])
            if node in done[side]:
                continue
            done[side].add(node)
            cost, edits = ends[side][node]
            for edit, more, other in links[side](node):
                label = (cost + more, edits + edit if side == 0 else edit + edits)
                if other in done[1 - side]:  # a crossing
                    rest, tail = ends[1 - side][other]
                    whole = (label[0] + rest, label[1] + tail if side == 0 else tail + label[1])
                    best = whole if best is None else min(best, whole)
                if other not in ends[side] or label < ends[side][other]:
                    ends[side][other] = label
                    heapq.heappush(heaps[side], (label[0], abs(other[0] - (0, len(self.rows))[side]), other))
        return best


Paths = dict[tuple[str, str], tuple[int, str]]  # by the role before and after


def paths(rows: str, bad: str, first: bool, last: bool) -> Paths:
    """The cheapest edits between all roles before and after a segment; `first` and `last` if a conversation begins or ends there."""
    lattice = Lattice(rows, bad)
    found = {}
    for before in (START,) if first else NEXT:
        for lasts in [COMPLETE] if last else [(role,) for role in NEXT]:
            if way := lattice.cheapest(before, lasts):
                found[before, lasts[-1]] = way
    return found


def joined(left: Paths, right: Paths) -> Paths:
    out: Paths = {}
    for (before, middle), (cost, edits) in left.items():
        for (also, after), (more, rest) in right.items():
            if middle == also:
                whole = (cost + more, edits + rest)
                out[before, after] = min(out.get((before, after), whole), whole)
    return out


ORDER = ("id", "has_turn", "turn", "role", "text_key")


def _facts(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The rows with what their order and faults depend on."""
    text, role = (F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in (text, role))
    end = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    initial = F.left(role, F.lit(1))
    return rows.where(F.col(f"`{conversation}`").isNotNull()).select(
        F.col(f"`{conversation}`").alias("id"),
        F.col(f"`{turn}`").isNotNull().alias("has_turn"),
        F.coalesce(F.col(f"`{turn}`").cast("long"), F.lit(0)).alias("turn"),
        role.alias("role"),
        F.unhex(F.md5(text)).alias("text_key"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise(" ").alias("initial"),
        F.when(end == "", "blank").when(~end.isin(*ENDINGS), "truncated").alias("fault"),
        text.alias("text"),
    )


def _segment(rows: list, begins: bool, ends: bool) -> dict:
    """Counts and cheapest edits of consecutive rows; `begins` and `ends` if the conversation surely does there."""
    initials = "".join(r.initial for r in rows)
    turns = [r.turn for r in rows if r.has_turn]
    faults = [r.fault for r in rows]
    found = paths(initials, "".join({"blank": "-", "duplicate": "-", "truncated": "<"}.get(f, " ") for f in faults), begins, ends)
    return {
        "first_turn": turns[0] if turns else None,
        "last_turn": turns[-1] if turns else None,
        "turns": len(set(turns)),
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(map(_illegal, initials, initials[1:])),
        "initials": initials[0] + initials[-1],
        "paths": [{"before": a, "after": b, "cost": c, "edits": e} for (a, b), (c, e) in found.items()],
    }


def _illegal(a: str, b: str) -> bool:
    return a + b not in ("su", "ua", "au")


SEGMENT = """struct<task:int,number:int,first_turn:long,last_turn:long,turns:long,blank:long,duplicate:long,truncated:long,
    illegal:long,initials:string,paths:array<struct<before:string,after:string,cost:long,edits:string>>>"""


def _segments(rows: DataFrame) -> DataFrame:
    """id and segment. `rows` are sorted over all tasks, and `later` tells those that an earlier turn of the conversation equals."""

    def with_faults(batches: Iterator[pd.DataFrame]) -> Iterator:
        before = None
        for batch in batches:
            for r in batch.itertuples(index=False):
                key = (r.id, r.has_turn, r.turn, r.role, r.text_key)
                yield r._replace(fault="duplicate") if r.fault != "blank" and (r.later or key == before) else r
                before = key

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number, out = TaskContext.get().partitionId(), 0, []
        conversations = groupby(with_faults(batches), key=lambda r: r.id)
        following = next(conversations, None)
        while following:
            key, rows = following
            begins = number > 0  # the first rows of a task may go on with a conversation of the task before
            part = list(islice(rows, SEGMENT_ROWS))
            while part:
                rest = list(islice(rows, SEGMENT_ROWS))
                if not rest:
                    following = next(conversations, None)
                out.append((key, {"task": task, "number": number, **_segment(part, begins, not rest and following is not None)}))
                number, begins, part = number + 1, False, rest
            if len(out) >= BATCH or following is None:
                yield pd.DataFrame(out, columns=["id", "segment"])
                out = []

    return rows.mapInPandas(run, f"id {rows.schema['id'].dataType.simpleString()}, segment {SEGMENT}")


def _conversation(segments: list[dict]) -> tuple:
    """gaps, blank, duplicate, truncated, illegal, cost and audit of a conversation from its segments in order."""
    borders = list(pairwise(segments))
    turns = sum(s["turns"] for s in segments) - sum(a["last_turn"] is not None and a["last_turn"] == b["first_turn"] for a, b in borders)
    known = [s for s in segments if s["turns"]]
    gaps = known[-1]["last_turn"] - known[0]["first_turn"] + 1 - turns if known else 0
    illegal = sum(s["illegal"] for s in segments) + sum(_illegal(a["initials"][1], b["initials"][0]) for a, b in borders)
    ways = [{(p["before"], p["after"]): (p["cost"], p["edits"]) for p in s["paths"]} for s in segments]
    while len(ways) > 1:
        ways = [joined(*pair) if len(pair) == 2 else pair[0] for pair in batched(ways, 2)]
    cost, audit = min(way for (before, after), way in ways[0].items() if before == START and after in COMPLETE)
    return gaps, *(sum(s[f] for s in segments) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit


def find_repairs(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its faults and the cheapest edits that repair it.

    Columns: `conversation`, gaps (turn numbers missing between the first and the
    last), blank, duplicate and truncated (rows by their first fault), illegal
    (neighbours that may not follow each other), cost and audit: the initials of
    Keep, Rerole, Delete and Insert in order, of equally cheap ones the least string.

    Rows are taken by turn, null ones first, then by role and text. A null role or
    text counts as empty. Rows without a conversation are left out. Roles count by
    their initial. Blank rows and those whose role and text came before must go.
    The audit is one string, so only its length bounds a conversation.
    """
    facts = _facts(rows, conversation, turn, role, text).drop("text")
    same = ["id", "role", "text_key"]
    when = F.struct("has_turn", "turn")
    first = save(facts.groupBy(*same).agg(F.min(when).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated-turns")
    facts = facts.join(first, same, "left").withColumn("later", F.coalesce(when > F.col("first"), F.lit(False))).drop("first")
    facts = facts.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    segments = save(_segments(facts), "conversation-segments")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(key, *_conversation(list(segments))) for key, segments in zip(batch["id"], batch["segments"], strict=True)]
            yield pd.DataFrame(found, columns=["id", *RESULT])

    whole = segments.groupBy("id").agg(F.array_sort(F.collect_list("segment")).alias("segments"))
    kind = segments.schema["id"].dataType.simpleString()
    found = whole.mapInPandas(run, f"id {kind}, " + ", ".join(f"{c} {'string' if c == 'audit' else 'long'}" for c in RESULT))
    return found.withColumnRenamed("id", conversation)


def apply_repairs(
    rows: DataFrame, repairs: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The rows of the repaired conversations: `conversation`, position (from 0), role and text.

    `repairs` comes from find_repairs for the same rows. The rows of a conversation
    follow each other in one task, which handles them one at a time.
    """
    facts = _facts(rows, conversation, turn, role, text).select(*ORDER, "initial", "text", F.lit(None).cast("string").alias("audit"))
    audits = repairs.select(F.col(f"`{conversation}`").alias("id"), "audit")
    audits = audits.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name not in audits.columns else f.name for f in facts.schema])
    both = facts.unionByName(audits).withColumn("turn", F.coalesce("turn", F.lit(0)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edits, last, position = iter(""), START, 0
        for batch in batches:
            out = []

            def insert(key: object, out: list = out) -> str:
                """The next edit that concerns a row, after all inserted turns before it."""
                nonlocal last, position
                for edit in edits:
                    if edit != INSERT:
                        return edit
                    last = NEXT[last]
                    out.append((key, position, ROLES[last], ""))
                    position += 1
                return ""

            for r in batch.itertuples(index=False):
                if r.audit is not None:
                    edits, last, position = iter(r.audit), START, 0
                    waiting = insert(r.id)
                    continue
                if waiting != DELETE:
                    last = r.initial if waiting == KEEP else NEXT[last]
                    out.append((r.id, position, r.role if waiting == KEEP else ROLES[last], r.text))
                    position += 1
                waiting = insert(r.id)
            yield pd.DataFrame(out, columns=["id", "position", "role", "text"])

    kind = facts.schema["id"].dataType.simpleString()
    streamed = both.repartition("id").sortWithinPartitions("id", F.col("audit").isNull(), *ORDER[1:])
    return streamed.mapInPandas(run, f"id {kind}, position long, role string, text string").withColumnRenamed("id", conversation)


def fingerprints(repaired: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """`conversation` and sha256 of its lines `role:text`, joined by line breaks. Takes what apply_repairs returns, as it is."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, digest = None, None
        for batch in batches:
            out = []
            for key, position, role, text in zip(batch[conversation], batch["position"], batch["role"], batch["text"], strict=True):
                if position == 0:
                    if digest:
                        out.append((now, digest.hexdigest()))
                    now, digest = key, hashlib.sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield pd.DataFrame(out, columns=[conversation, "sha256"])
        if digest:
            yield pd.DataFrame([(now, digest.hexdigest())], columns=[conversation, "sha256"])

    return repaired.mapInPandas(run, f"`{conversation}` {repaired.schema[conversation].dataType.simpleString()}, sha256 string")
