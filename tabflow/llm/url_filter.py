"""Judging URLs by wildcard rules, all rules at once.

A rule is a site and the start of a path, such as ``example.com/en/``; it fits that host and
its subdomains.  ``*`` stands for any characters and ``?`` for one, each on its own side of the
first slash.  Every rule becomes a glob over the canonical form ``.host#path`` of a URL, and all
globs together one automaton: a bit for each of their characters, packed into 64-bit words.
Reading a character shifts the bits of all URLs of a batch and masks them with the places where
that character may stand (Shift-And), so the work does not grow with single rules but with words.

Of the rules that fit, the first one counts; order them by weight.  A null URL, or one without
``://``, has an empty host and path.  URLs are read whole, however long.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

#: State words held for one slice of URLs.
SLICE_WORDS = 2_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    pattern: str
    verdict: str


#: Rules on whole sites and their language sections.
SITE_RULES = [
    Rule("com/", "allow"), Rule("example.com/en/", "block"), Rule("www.example.com/en/", "allow"),
    Rule("net/es/", "block"), Rule("net/fr/", "block"),
]
#: What is left is blocked where host or path tell of advertising, tracking, spam or sign-in pages.
WILDCARD_RULES = [Rule(p, "block") for p in (
    "ad.*/", "ads.*/", "ad-*/", "ads-*/", "adserv*/", "*-ads.*/", "*banner*/", "*doubleclick*/", "track.*/", "tracker*/", "*-track.*/",
    "*casino*/", "*cheap-*/", "*-pills*/", "*viagra*/", "*payday*/", "*/*/login", "*/login", "*/signup", "*/cart", "*/checkout")]


def most_specific_first(rules: list[Rule]) -> list[Rule]:
    return sorted(rules, key=lambda r: -len(r.pattern))


def glob_of(pattern: str) -> str:
    """The glob over ``.host#path`` that a rule stands for."""
    host, slash, path = pattern.partition("/")
    return f"*.{host}#{slash}{path}*"


class WildcardAutomaton:
    """All globs as one bit-parallel automaton over the characters of many texts."""

    def __init__(self, globs: list[str]):
        places: list[tuple[str, bool]] = []  # character, whether a star follows it
        first, floating, last = [], [], []
        for glob in globs:
            star = glob.startswith("*")
            symbols = [part for part in glob.split("*") if part]
            if not symbols:
                raise ValueError(f"a rule needs more than wildcards: {glob!r}")
            first.append(len(places))
            floating += [len(places)] * star
            for i, part in enumerate(symbols):
                ends = i + 1 < len(symbols) or glob.endswith("*")
                places += [(c, ends and j + 1 == len(part)) for j, c in enumerate(part)]
            last.append(len(places) - 1)
        self.words = -(-len(places) // 64)
        self.known = np.unique(np.array([ord(c) for c, _ in places if c != "?"], dtype=np.uint32))
        self.stands = np.zeros((len(self.known) + 1, self.words), dtype=np.uint64)  # the last row is for all other characters
        for k in range(len(self.stands)):
            self.stands[k] = self._mask([i for i, (c, _) in enumerate(places) if c == "?" or (k < len(self.known) and ord(c) == self.known[k])])
        self.inner = ~self._mask(first)
        self.start, self.anywhere = self._mask(first), self._mask(floating)
        self.stays = self._mask([i for i, (_, star) in enumerate(places) if star])
        self.last = np.array(last)

    def _mask(self, bits: list[int]) -> np.ndarray:
        mask = np.zeros(self.words, dtype=np.uint64)
        np.bitwise_or.at(mask, np.array(bits, dtype=int) // 64, np.uint64(1) << (np.array(bits, dtype=np.uint64) % np.uint64(64)))
        return mask

    def matches(self, texts: list[str]) -> np.ndarray:
        """Which glob (columns) matches which whole text (rows)."""
        sizes = np.array([len(t) for t in texts])
        order = np.argsort(-sizes, kind="stable")
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
        at = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
        symbol = np.where(self.known[at] == codes, at, len(self.known)).astype(np.int32)
        begins = (np.cumsum(sizes) - sizes)[order]
        state = np.zeros((len(texts), self.words), dtype=np.uint64)
        longer = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")  # texts with a character there
        for j, active in enumerate(longer.tolist()):
            now = state[:active]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            moved = (moved & self.inner) | (self.anywhere if j else self.start)
            state[:active] = (moved & self.stands[symbol[begins[:active] + j]]) | (now & self.stays)
        found = np.empty((len(texts), len(self.last)), dtype=bool)
        found[order] = (state[:, self.last // 64] >> (self.last % 64).astype(np.uint64)) & np.uint64(1)
        return found


def canonical_parts(url: Column) -> tuple[Column, Column]:
    """Host, with ASCII letters in lower case, and path, without query and fragment."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def first_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The first of ``rules`` that fits, as struct<pattern, verdict> with nulls if none does."""
    patterns = pa.array([r.pattern for r in rules] + [None], pa.string())
    verdicts = pa.array([r.verdict for r in rules] + [None], pa.string())

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = WildcardAutomaton([glob_of(r.pattern) for r in rules])
        step = max(1, SLICE_WORDS // max(automaton.words, len(rules)))
        for urls in batches:
            found = [np.empty(0, dtype=int)]
            for i in range(0, len(urls), step):
                fits = automaton.matches(urls.slice(i, step).to_pylist())
                found.append(np.where(fits.any(axis=1), fits.argmax(axis=1), len(rules)))
            rule = pa.array(np.concatenate(found))
            yield pa.StructArray.from_arrays([patterns.take(rule), verdicts.take(rule)], ["pattern", "verdict"])

    return arrow_udf(judge, "struct<pattern:string,verdict:string>", ArrowUDFType.SCALAR_ITER)(F.concat(F.lit("."), host, F.lit("#"), path))


def filter_urls(pages: DataFrame, url: str = "url", site_rules: list[Rule] | None = None,
                wildcard_rules: list[Rule] | None = None, otherwise: str = "allow") -> DataFrame:
    """The rows of ``pages`` with host, path, rule, wildcard and verdict (columns of these names are replaced).

    The most specific site rule decides; where none fits, the first wildcard rule does; where
    that fails too, the verdict is ``otherwise``.
    """
    sites = most_specific_first(SITE_RULES if site_rules is None else site_rules)
    others = WILDCARD_RULES if wildcard_rules is None else wildcard_rules
    host, path = canonical_parts(F.col(url))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "wildcard", "verdict")]
    parts = pages.select(*kept, host.alias("host"), path.alias("path"))
    judged = parts.withColumn("__found", first_rule(F.col("host"), F.col("path"), sites + others))
    pattern, of_site = F.col("__found.pattern"), F.col("__found.pattern").isin([r.pattern for r in sites])
    return judged.select(*kept, "host", "path", F.when(of_site, pattern).alias("rule"), F.when(~of_site, pattern).alias("wildcard"),
                         F.coalesce("__found.verdict", F.lit(otherwise)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: canonical host and path, the site rule that fits, and whether to keep the page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "wildcard")
