"""URL rules as wildcard patterns, all matched at once by a bit-parallel automaton.

Every rule is a glob over the canonical URL (host in lower case, then path).
The globs' characters are packed into the bits of a few machine words, one bit
for each state. One shift, one AND with the mask of the next character and one
OR for the wildcards move all patterns one character on (Shift-And), for a
whole batch of URLs at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.llm.tables import table


@dataclass(frozen=True)
class Rule:
    """`pattern` is a glob: `*` stands for any characters but a slash, `**` for any at all."""

    verdict: str
    name: str
    pattern: str


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with all its subdomains, and a path that the URL's path starts with."""
    return Rule(verdict, site, f"*.{site}**")


SITE_RULES = (
    site_rule("block", "net/"),
    site_rule("allow", "example.net/en/"),
    site_rule("block", "example.com/de/"),
    site_rule("allow", "org/fr/"),
)
# Host names of link farms and adult or gambling sites; they decide where no site rule fits.
HOST_RULES = tuple(Rule("block", f"{word} host", f"*{word}*/**") for word in ("spam", "casino", "porn", "viagra"))


class GlobAutomaton:
    """Bit masks of all patterns; bit 0 of a pattern is its start, and each literal byte adds a bit."""

    def __init__(self, patterns: list[str]):
        tokens = [self._tokens(p) for p in patterns]
        bits = sum(len(t) for t in tokens)
        self.words = -(-max(bits, 1) // 64)
        self.start, self.end = (np.zeros(self.words, np.uint64) for _ in range(2))
        self.step, self.stay = (np.zeros((256, self.words), np.uint64) for _ in range(2))
        self.last = []
        at = 0
        for states in tokens:
            self.start[at // 64] |= self._bit(at)
            for byte, loop in states:
                if byte is not None:
                    self.step[byte, at // 64] |= self._bit(at)
                if loop:
                    self.stay[:, at // 64] |= self._bit(at)
                    if loop == 1:
                        self.stay[ord("/"), at // 64] &= ~self._bit(at)
                at += 1
            self.last.append(at - 1)

    @staticmethod
    def _bit(at: int) -> np.uint64:
        return np.uint64(1 << at % 64)

    @staticmethod
    def _tokens(pattern: str) -> list[tuple[int | None, int]]:
        """(byte, loop) for each state; loop is 1 after `*`, 2 after `**`."""
        states: list[tuple[int | None, int]] = [(None, 0)]
        for byte in pattern.encode("utf-8"):
            if byte == ord("*"):
                states[-1] = states[-1][0], min(2, states[-1][1] + 1)
            else:
                states.append((byte, 0))
        return states

    def match(self, urls: list[str]) -> np.ndarray:
        """For each URL and pattern, whether the pattern covers the whole URL."""
        data = [u.encode("utf-8") for u in urls]
        sizes = np.array([len(d) for d in data], np.int64)
        order = np.argsort(-sizes, kind="stable")
        text = np.frombuffer(b"".join(data), np.uint8)
        starts = (np.cumsum(sizes) - sizes)[order]
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
        states = np.tile(self.start, (len(urls), 1))
        for i, n in enumerate(active):  # the first n URLs are longer than i
            byte, now = text[starts[:n] + i], states[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:n] = (moved & self.step[byte]) | (now & self.stay[byte])
        out = np.zeros((len(urls), len(self.last)), bool)
        for k, at in enumerate(self.last):
            out[order, k] = (states[:, at // 64] & self._bit(at)) > 0
        return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no `://`."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(
    pages: DataFrame, url: str = "url", rules: tuple[Rule, ...] = SITE_RULES, otherwise: tuple[Rule, ...] = HOST_RULES, into: str = "judged"
) -> DataFrame:
    """The pages with a struct `into`: host, path, rule, verdict.

    Of the `rules` that fit, the one with the longest name wins and is named. If
    none fits, rule is null and the URL is blocked if a pattern of `otherwise`
    fits, else allowed. For these patterns an empty path is a slash. A null URL, or one without `://`, is allowed.
    """

    @F.pandas_udf("struct<rule:string,verdict:string>")
    def verdicts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        ranked = sorted(rules, key=lambda r: -len(r.name)) + list(otherwise)
        automaton = GlobAutomaton([r.pattern for r in ranked])
        names = np.array([r.name for r in ranked[: len(rules)]] + [None] * (len(otherwise) + 1), object)
        given = np.array([r.verdict for r in ranked] + ["allow"], object)
        for urls, with_path in batches:
            fits = automaton.match(urls.tolist())
            bare = np.flatnonzero(urls != with_path)
            fits[bare, len(rules) :] = automaton.match(with_path.iloc[bare].tolist())[:, len(rules) :]
            first = np.where(fits.any(axis=1), fits.argmax(axis=1), len(ranked)) if ranked else np.zeros(len(urls), int)
            yield pd.DataFrame({"rule": names[first], "verdict": given[first]})

    host, path = host_and_path(F.col(url))
    found = pages.withColumn(into, F.struct(host.alias("host"), path.alias("path")))
    host, path = F.col(into)["host"], F.col(into)["path"]
    judged = verdicts.asNondeterministic()(F.concat(F.lit("."), host, path), F.concat(F.lit("."), host, F.when(path == "", "/").otherwise(path)))
    found = found.withColumn(into, F.struct(F.col(into)["host"].alias("host"), F.col(into)["path"].alias("path"), judged.alias("by")))
    c = F.col(into)
    return found.withColumn(into, F.struct(c["host"].alias("host"), c["path"].alias("path"), c["by"]["rule"].alias("rule"), c["by"]["verdict"].alias("verdict")))


def judge_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return judge_urls(table(spark, source_dir, "pages").select("page_id", "url")).select("page_id", "judged.*", "url")
