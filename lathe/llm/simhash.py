"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

Fingerprints that differ by few bits are cut into so few segments that one
of them differs by at most one bit.  Each segment is indexed once for every
bit that may be ignored, so an equality join on (segment, ignored bit, rest
of the segment) finds every pair, and the distance of the whole fingerprints
is checked in the join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.common import components, settled, table

_BLOCK = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of one text: bit i is set when more than half of the shingle hashes have it.

    ASCII letters are lower-cased.  A text with fewer words than a shingle is
    one shingle; a null text or one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    first, last = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(first), _BLOCK):
        hashes = [digest(joined[a:b], 42) for a, b in zip(first[at : at + _BLOCK], last[at : at + _BLOCK])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(first)).tobytes(), "big")


def fingerprint(text: str = "text", shingle: int = 3) -> Column:
    """The fingerprint of every whole text of a column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def read(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(x, shingle) for x in texts], np.uint64).view(np.int64))

    return read(F.col(text))


def _segments(max_distance: int) -> list[range]:
    """Bit ranges, one of which differs by at most one bit between fingerprints that differ by ``max_distance``."""
    count = max_distance // 2 + 1
    return [range(64 * i // count, 64 * (i + 1) // count) for i in range(count)]


def _bits(which: range | set[int]) -> Column:
    """The given bits of the fingerprint ``f``; all others are 0."""
    mask = sum(1 << b for b in which)
    return F.col("f").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def _variants(segments: list[range]) -> Column:
    """Keys of a fingerprint: for each segment and each of its bits, the segment without that bit."""
    keys = [(s, b, _bits(set(bits) - {b})) for s, bits in enumerate(segments) for b in bits]
    return F.array(*[F.struct(F.lit(s).alias("s"), F.lit(b).alias("bit"), rest.alias("rest")) for s, b, rest in keys])


def links(fingerprints: DataFrame, max_distance: int = 2, crowd: int = 1000) -> DataFrame:
    """Pairs ``(a, b)`` that connect all distinct fingerprints ``f`` which differ by 1 to ``max_distance`` bits.

    A segment value that more than ``crowd`` fingerprints share is not joined,
    as the work there would grow with the square of their number.  Fingerprints
    with such a key are tied exactly in another way: each lists itself and
    all that differ from it by one bit.  Two fingerprints meet at such a centre
    if and only if they differ by two bits at most, so every member of a centre
    is linked to its smallest.  Distances of 1 and 2 are supported.
    """
    if max_distance not in (1, 2):
        raise ValueError("fingerprints can be linked at 1 or 2 bits")
    segments = _segments(max_distance)
    key = ["s", "bit", "rest"]
    distinct = fingerprints.select("f").distinct()
    keyed = distinct.select("f", F.explode(_variants(segments)).alias("key")).select("f", "key.*")
    parts = F.array(*[F.struct(F.lit(s).alias("s"), _bits(bits).alias("value")) for s, bits in enumerate(segments)])
    shared = distinct.select("f", F.explode(parts).alias("part")).groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("f").alias("f"))
    full = settled(shared.where(F.col("n") > crowd).select("f", F.col("part.s").alias("of")))
    crowded = not full.isEmpty()
    if crowded:
        keys = full.select("of", F.explode(_variants(segments)).alias("key")).select("of", "key.*").where("s = of").select(*key).distinct()
        members = settled(keyed.join(keys, key, "left_semi").select("f").distinct())
        keyed = keyed.join(keys, key, "left_anti")
    x, y = keyed.alias("x"), keyed.alias("y")
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in key]
    near = F.bit_count(F.col("x.f").bitwiseXOR(F.col("y.f"))) <= max_distance
    # A fingerprint has 64 keys, so the keys outgrow the size that Spark expects of them and must not be broadcast.
    found = x.join(y.hint("merge"), [*same, F.col("x.f") < F.col("y.f"), near]).select(F.col("x.f").alias("a"), F.col("y.f").alias("b"))
    if not crowded:
        return found
    flips = [F.col("f").bitwiseXOR(F.lit(1 << b if b < 63 else -(1 << 63))) for b in range(64)]
    centres = members.select("f", F.explode(F.array("f", *flips)).alias("centre"))
    # A centre has 65 members at most.
    stars = centres.groupBy("centre").agg(F.min("f").alias("a"), F.collect_set("f").alias("all")).where(F.size("all") > 1)
    return found.unionByName(stars.select("a", F.explode("all").alias("b")).where("a <> b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Rows ``(key, fingerprint, component_id)``, one for each row of ``docs``.

    ``component_id`` is the smallest key reachable over links between
    fingerprints that differ by ``max_distance`` bits at most.  Copies share a
    fingerprint and are compared once.  Null texts and texts without words
    have fingerprint 0 and link like any other.  Rows with a null key keep a
    fingerprint and the component of their group, which is null if no row of
    the group has a key.  Other columns are not read.
    """
    prints = settled(docs.select(F.col(key).alias("id"), fingerprint(text, shingle).alias("f")))
    classes = settled(prints.groupBy("f").agg(F.min("id").alias("id")))
    groups = components(links(classes, max_distance)).withColumnRenamed("node", "f")
    # Lists of classes grow with the number of texts, so none is broadcast.
    roots = groups.join(classes.hint("merge"), "f").groupBy("component").agg(F.min("id").alias("root"))
    linked = groups.join(roots, "component").select("f", "root")
    of_class = classes.join(linked.hint("merge"), "f", "left").select("f", F.coalesce("root", "id").alias("component_id"))
    return prints.join(of_class.hint("merge"), "f").select(F.col("id").alias(key), F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprints of 3-word shingles that differ by 2 bits or fewer."""
    return near_duplicates(table(spark, source, "documents"), shingle=3, max_distance=2)
