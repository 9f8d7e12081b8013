"""URL filtering with rules and a cascade of Bloom filters.

The first filter holds the listed keys.  The second holds the keys of the
corpus that pass the first by mistake, the third the listed keys that pass the second,
and so on until no mistake is left.  As the cascade is built over every key
of the corpus, its answer is exact for each of them, and pages are judged without a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.common import settled, table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str) -> Column:
    """The host after the first ``://``, ASCII letters in lower case; empty without ``://`` or for null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to a query or fragment; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(rules: Sequence[str], host: Column, path: Column) -> Column:
    """The longest of the rules ``host/path`` that fits a URL, or null.

    A rule fits its host and all subdomains, if the URL's path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


@dataclass(frozen=True)
class Cascade:
    """Bit arrays by level, numbered from ``first_depth``; ``hashes`` bits are looked up for a key in each."""

    levels: tuple[np.ndarray, ...]
    hashes: int
    first_depth: int = 0

    def holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether keys are listed, by their two 64-bit hashes."""
        deepest = np.zeros(len(first), np.int64)
        open_ = np.arange(len(first))
        for depth, bits in enumerate(self.levels, self.first_depth):
            for k in range(self.hashes):
                at = _position(first[open_], second[open_], depth, k, len(bits) * 8)
                open_ = open_[(bits[at >> 3] >> (at & 7)) & 1 == 1]
            deepest[open_] += 1
        return deepest % 2 == 1


def _position(first, second, depth: int, k: int, bits: int) -> np.ndarray:
    mixed = first.view(np.uint64) + np.uint64(depth * 31 + k + 1) * (second.view(np.uint64) | np.uint64(1))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed >> np.uint64(20)) % np.uint64(bits)).astype(np.int64)


def key_hashes(key: str) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(F.lit(1), key)


def set_bits(keys: DataFrame, depth: int, size: int, hashes: int, chunk: int = 4096) -> np.ndarray:
    """The bit array of one level.  Tasks set the bits of one stretch each; only finished stretches reach the driver."""

    def positions(batches):
        for batch in batches:
            a, b = batch["first"].to_numpy(), batch["second"].to_numpy()
            at = np.unique(np.concatenate([_position(a, b, depth, k, size * 8) for k in range(hashes)]))
            yield pd.DataFrame({"stretch": at // (chunk * 8), "bit": at % (chunk * 8)})

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(chunk * 8, np.uint8)
        bits[rows["bit"]] = 1
        return pd.DataFrame({"stretch": rows["stretch"][:1], "bytes": [np.packbits(bits, bitorder="little").tobytes()]})

    marked = keys.select("first", "second").mapInPandas(positions, "stretch long, bit long").distinct()
    out = np.zeros(-(-size // chunk) * chunk, np.uint8)
    for stretch, data in marked.groupBy("stretch").applyInPandas(fill, "stretch long, bytes binary").collect():
        out[stretch * chunk : (stretch + 1) * chunk] = np.frombuffer(data, np.uint8)
    return out[:size]


def build_cascade(listed: DataFrame, universe: DataFrame, bits_per_key: int = 10, hashes: int = 5) -> Cascade:
    """A cascade over keys, given by their two hashes ``(first, second)``, that is exact for each key of ``universe``.

    Only the keys that pass the first level, the listed ones and about one in a hundred others, are compared with the list.
    """
    inside, opposed = settled(listed.distinct()), universe
    levels: list[np.ndarray] = []
    while count := inside.count():
        size = max(8, -(-count * bits_per_key // 8))
        levels.append(set_bits(inside, len(levels), size, hashes))
        one_level = Cascade((levels[-1],), hashes, len(levels) - 1)
        passes = F.pandas_udf(lambda a, b, f=one_level: pd.Series(f.holds(a.to_numpy(), b.to_numpy())), "boolean")
        mistakes = opposed.where(passes("first", "second"))
        if len(levels) == 1:
            mistakes = mistakes.distinct().join(inside, ["first", "second"], "left_anti")
        inside, opposed = settled(mistakes), inside
    return Cascade(tuple(levels), hashes)


def listed_keys(pages: DataFrame, key: str, listed: DataFrame, name: str, max_bytes: int = 64 << 20, bits_per_key: int = 10) -> DataFrame:
    """Add the boolean ``name``: whether the row's non-null ``key`` is in the one column of ``listed``.

    Every task gets a whole cascade.  A list that needs more than ``max_bytes`` is split by a hash of
    the keys into several cascades, each of which judges its own share of the rows.
    """
    hashed = lambda rows, column: rows.select(*[h.alias(n) for h, n in zip(key_hashes(column), ("first", "second"))])
    wanted = settled(hashed(listed.toDF("_listed").where("_listed is not null"), "_listed").distinct())
    parts = max(1, -(-wanted.count() * bits_per_key // (8 * max_bytes)))
    universe = hashed(pages.where(F.col(key).isNotNull()), key)
    share = lambda first, part: F.pmod(first, F.lit(parts)) == part

    def judged(part: int) -> DataFrame:
        cascade = build_cascade(wanted.where(share(F.col("first"), part)), universe.where(share(F.col("first"), part)), bits_per_key)

        @F.pandas_udf("boolean")
        def holds(first: pd.Series, second: pd.Series) -> pd.Series:
            return pd.Series(cascade.holds(first.to_numpy(), second.to_numpy()))

        found = F.col(key).isNotNull() & holds(*key_hashes(key))
        return pages.where(share(key_hashes(key)[0], part)).withColumn(name, found)

    return reduce(DataFrame.unionAll, [judged(part) for part in range(parts)])


def filtered(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url", key: str = "page_id") -> DataFrame:
    """Rows ``(key, host, path, rule, verdict)``, one for each page.

    ``rules`` are pairs of a verdict, ``allow`` or ``block``, and a ``host/path``.  The longest rule that fits
    decides.  Without one, a page is blocked if its host is in ``listed``.  A null URL and one without
    ``://`` have an empty host and path.
    """
    parts = pages.select(key, host_of(url).alias("host"), path_of(url).alias("path"))
    parts = listed_keys(parts, "host", listed, "_blocked")
    out = parts.withColumn("rule", matched_rule([r for _, r in rules], F.col("host"), F.col("path")))
    verdict = F.when(F.col("_blocked"), "block").otherwise("allow")
    for says, rule in rules:
        verdict = F.when(F.col("rule") == rule, F.lit(says)).otherwise(verdict)
    return out.select(key, "host", "path", "rule", verdict.alias("verdict"))


#: Rules for the pages of a crawl.
PAGE_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))

#: A host is listed when one part of its name holds one of these words.
SPAM_WORDS = ("pills", "casino", "spam", "poker", "viagra", "replica", "payday")


def page_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Which pages to allow or block, by the page rules and by the list of spam hosts."""
    pages = table(spark, source, "pages").select("page_id", "url")
    spam = pages.select(host_of("url").alias("host")).distinct().where(F.col("host").rlike("|".join(SPAM_WORDS)))
    return filtered(pages, spam, PAGE_RULES)
