"""Near-duplicate passages found with compact windows of min-hashes.

A compact window groups all passages of a text that share one min-hash, the
shingle with the smallest hash: it holds the places where such passages begin.
The windows of a text come from the Cartesian tree over its hashes.  Two passages that
are alike share their smallest shingle under most hash functions, so the windows of several
functions are joined where their intervals overlap, and texts only meet where
two functions agree on the same passage.  What meets is compared shingle by shingle.

Texts that meet are compared with one of them, their centre, and then dealt out
by how they go on where they part from it.  Two texts that have more in common with
each other than with the centre go on alike, so they meet again without it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.llm.common import table
from lathe.session import free_shuffle_files, work_root


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """A 64-bit hash for each run of ``width`` words; ASCII letters are lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) < width:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    n = len(words) - width + 1
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    return _mix(out)


def compact_windows(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """Rows (start, end, place) of the Cartesian trees over texts, in the order of their starts.

    ``hashes`` holds the texts one after another, each from one of ``starts`` to one of ``ends``.
    Every passage of ``least`` hashes that begins from ``start`` to before ``end`` has its smallest hash at ``place``.
    One step parts all stretches of a level of the trees.  Of equal hashes the middle one parts a stretch, so a text that
    repeats itself has a shallow tree.
    """
    found, low, high = [np.zeros((0, 3), np.int64)], np.asarray(starts, np.int64), np.asarray(ends, np.int64)
    while True:
        long = high - low >= least
        low, high = low[long], high[long]
        if not len(low):
            break
        size = high - low
        first = np.cumsum(size) - size
        part = hashes[np.arange(size.sum()) + np.repeat(low - first, size)]
        smallest = np.flatnonzero(part == np.repeat(np.minimum.reduceat(part, first), size))
        begin = np.searchsorted(smallest, first)
        at = smallest[(begin + np.append(begin[1:], len(smallest))) // 2] - first + low
        found.append(np.stack([np.maximum(low, at - least + 1), np.minimum(at, high - least) + 1, at], axis=1))
        low, high = np.stack([low, at + 1], axis=1).ravel(), np.stack([at, high], axis=1).ravel()
    windows = np.concatenate(found)
    return windows[windows[:, 0].argsort()]


def shared_signatures(texts: Sequence[np.ndarray], least: int, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of all passages of ``least`` shingles: the number of their text, the signature and a place in the passage.

    The windows of one hash function part the beginnings of all passages into intervals.  Where those of two
    functions overlap, the passages have both smallest hashes in common, which make one signature.
    """
    hashes = np.concatenate([np.zeros(0, np.uint64), *texts])
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    starts = ends - np.array([len(t) for t in texts], np.int64)
    ranked = [_mix(hashes ^ seed) for seed in seeds]
    windows = [compact_windows(r, starts, ends, least) for r in ranked]
    signs, places = [], []
    for k in range(len(seeds)):
        one, two = windows[k - 1], windows[k]
        begins = np.union1d(one[:, 0], two[:, 0])
        x = one[np.searchsorted(one[:, 0], begins, "right") - 1, 2]
        y = two[np.searchsorted(two[:, 0], begins, "right") - 1, 2]
        sign = _mix(ranked[k - 1][x] + _mix(ranked[k][y] ^ seeds[k]))
        # Neighbouring passages can differ in neither.
        new = np.append(True, (sign[1:] != sign[:-1]) | (x[1:] != x[:-1]))[: len(x)]
        signs.append(sign[new])
        places.append(x[new])
    place = np.concatenate(places)
    text = np.searchsorted(ends, place, "right")
    return text, np.concatenate(signs).view(np.int64), place - starts[text]


def _stretches(alike: np.ndarray, least: int, share: float) -> list[tuple[int, int]]:
    """Stretches of ``least`` or more that begin and end alike and of which at least ``share`` is alike, the longest first."""
    found, ranges = [], [(0, len(alike))]
    while ranges:
        low, high = ranges.pop()
        starts = low + np.flatnonzero(alike[low:high])
        if high - low < least or not len(starts):
            continue
        total = np.concatenate([[0.0], np.cumsum(alike[low:high] - share)])
        # The first start that lies no higher than an end is the furthest one for it.
        begins = starts[np.searchsorted(-np.minimum.accumulate(total[starts - low]), -total[starts + 1 - low])]
        best = int((starts - begins).argmax())
        start, end = int(begins[best]), int(starts[best]) + 1
        if end - start >= least:
            found.append((start, end))
            ranges += [(low, start), (end, high)]
    return found


def _common_run(a: np.ndarray, b: np.ndarray, x: int, y: int) -> tuple[int, int]:
    """How many shingles before the places ``x`` and ``y`` agree without a gap, and how many from them on."""
    back, on = min(x, y), min(len(a) - x, len(b) - y)
    before = np.flatnonzero(a[x - back : x] != b[y - back : y])
    after = np.flatnonzero(a[x : x + on] != b[y : y + on])
    return back - 1 - int(before[-1]) if len(before) else back, int(after[0]) if len(after) else on


def alike_passages(a: np.ndarray, b: np.ndarray, places: Iterable[tuple[int, int]], least: int, similarity: float) -> list[tuple[int, int, int, int]]:
    """Stretches (start, end, start, end) of both texts with a Jaccard similarity of ``similarity``.

    If the share ``2 s / (1 + s)`` of each stretch occurs in the other, their similarity is s or more.  Passages that
    are neighbours in one text only make its stretch too long, so each is narrowed to what the other one holds.  Repeated shingles
    can hide the difference of two stretches; what agrees word for word around one of the ``places`` is alike in any case.
    """
    share = 2 * similarity / (1 + similarity) - 1e-9
    within = lambda x, y: _stretches(np.isin(x, y), least, share)
    found = set()
    for start, end in within(a, b):
        for low, high in within(b, a[start:end]):
            for first, last in within(a[start:end], b[low:high]):
                x = start + first, start + last
                found |= {(*x, low + i, low + j) for i, j in within(b[low:high], a[slice(*x)]) if _similar(a[slice(*x)], b[low + i : low + j], similarity)}
    runs: dict[int, int] = {}
    for x, y in sorted(places):
        if x >= runs.get(x - y, 0):
            back, on = _common_run(a, b, x, y)
            runs[x - y] = x + on
            if back + on >= least and not any(s <= x - back and x + on <= e and t <= y - back and y + on <= u for s, e, t, u in found):
                found.add((x - back, x + on, y - back, y + on))
    return sorted(found)


def _similar(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    one, two = np.unique(a), np.unique(b)
    both = len(np.intersect1d(one, two, assume_unique=True))
    return both >= similarity * (len(one) + len(two) - both)


def _partings(a: np.ndarray, b: np.ndarray, meetings: list[tuple[int, int, int]], most: int) -> list[tuple[int, int, int]]:
    """Where ``a`` parts from ``b``: rows (hash, start, length) of stretches of ``a``.

    A meeting (x, n, y) stands for ``n`` shingles from ``x`` on that both texts have.  Its two stretches go on to the
    first shingle before it, and to the first one after it, that ``b`` does not have there.  Those of more than ``most``
    shingles are left out: every window of ``most`` shingles has a meeting place of its own, from which it is reached.
    """
    total, out, runs = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(a))]), set(), {}
    for x, n, y in sorted(meetings):
        first, last = runs.get(x - y, (0, 0))
        if not first <= x < last:
            back, on = _common_run(a, b, x, y)
            first, last = runs[x - y] = x - back, x + on
        if first > 0 and x + n - first < most:
            out.add((first - 1, x + n))
        if last < len(a) and last - x < most:
            out.add((x, max(x + n, last + 1)))
    places = np.array(sorted(out), np.int64).reshape(-1, 2)
    start, end = places[:, 0], places[:, 1]
    signs = _mix(total[end] - total[start] + (end - start).astype(np.uint64)).view(np.int64)
    return list(zip(signs.tolist(), start.tolist(), (end - start).tolist()))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder as Parquet, which takes a fraction of a checkpoint's room.

    What was shuffled to make it is freed, so the disk holds the shuffles of one step only.
    """
    path = f"{work_root(df.sparkSession)}/passages-{uuid.uuid4().hex}"
    df.write.parquet(path)
    free_shuffle_files(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50, width: int = 5,
                      similarity: float = 0.8, hashes: int = 4) -> DataFrame:
    """Rows ``(key, first_word, n_words, like_id)``: passages that stand in another document too, nearly or exactly.

    Overlapping passages of a document are one.  ``like_id`` is the smallest key of the documents it was
    compared with.  Documents that meet at a shingle are compared with the one of smallest key there, so a passage in
    many documents costs few comparisons for each; those that part from it in the same way meet again, until all have parted.
    Each of the ``hashes`` functions is joined with its neighbour, and one joint signature is enough for texts to meet.  Null texts, texts under ``min_words`` words and rows with a null key give no rows; rows
    that repeat a key are taken as one document.
    """
    least = min_words - width + 1
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    id_type = rows.schema["id"].dataType.simpleString()

    seeds = _mix(np.arange(1, hashes + 1, dtype=np.uint64))

    def windows(batches):
        for batch in batches:
            ids, texts, held = [], [], 0
            for i, content in zip(batch["id"], batch["text"]):
                found = shingles(content, width)
                if len(found) >= least:
                    ids.append(i)
                    texts.append(found)
                    held += len(found)
                if held > 200_000:
                    yield signed(ids, texts)
                    ids, texts, held = [], [], 0
            yield signed(ids, texts)

    def signed(ids, texts):
        text, sign, place = shared_signatures(texts, least, seeds)
        return pd.DataFrame({"id": pd.Series(ids, dtype=object).to_numpy()[text], "sign": sign, "x": place})

    def compare(batches):
        last, known = None, None
        for batch in batches:
            out = []
            for i, other, x, y, met in zip(batch["id"], batch["other"], batch["text"], batch["other_text"], batch["met"]):
                if x == y:
                    n = len(shingles(x, width))
                    out.append((i, other, 0, n, 0, n, None))
                    continue
                if y is not last:
                    last, known = y, shingles(y, width)
                own = shingles(x, width)
                # Rows that repeat a key can have other texts than the one that met.
                places = [(p["x"], p["n"], p["y"], p["all"]) for p in met if p["x"] + p["n"] <= len(own) and p["y"] < len(known) and own[p["x"]] == known[p["y"]]]
                spans = alike_passages(own, known, [(x, y) for x, _, y, _ in places], least, similarity)
                out += [(i, other, *span, None) for span in spans]
                # What is in a passage already needs no other partner.
                apart = [p[:3] for p in places if not p[3] and not any(span[0] <= p[0] < span[1] for span in spans)]
                out += [(i, None, start, n, None, None, sign) for sign, start, n in _partings(own, known, apart, least)]
            yield pd.DataFrame(out, columns=["id", "other", "a", "b", "c", "d", "sign"], dtype=object)

    groups = rows.mapInPandas(windows, f"id {id_type}, sign long, x int")
    compared = []
    while True:
        # Dealt out by signature once, both to find the centres and to meet them.
        groups = stored(groups).where("id is not null and sign is not null").repartition("sign")
        # What is left of a few texts is compared each with each, so that nothing of them remains.
        places = groups.groupBy("sign", "id").agg(F.min("x").alias("x")) if compared else groups
        few = F.col("texts") <= (12 if compared else 2)
        first = places.groupBy("sign").agg(F.min(F.struct("id", "x")).alias("other"), F.max("id").alias("last"), F.count(F.lit(1)).alias("texts"))
        centres = first = first.where(F.col("other.id") < F.col("last")).select("sign", "other", few.alias("all"))
        if compared:
            each = places.select("sign", F.struct("id", "x").alias("other")).join(first.where("all").select("sign"), "sign")
            centres = first.where("not all").unionByName(each.withColumn("all", F.lit(True)))
        met = groups.join(centres, "sign").where(F.col("id") > F.col("other.id"))
        met = met if compared else met.withColumn("n", F.lit(1))
        pairs = stored(met.groupBy("id", F.col("other.id").alias("other")).agg(F.collect_set(F.struct("x", "n", F.col("other.x").alias("y"), "all")).alias("met")))
        if compared and pairs.isEmpty():
            break
        # While the pairs are few, Spark sends them to the texts, and only texts that meet are shuffled.
        others = rows.select(F.col("id").alias("other"), F.col("text").alias("other_text")).join(pairs.select("other"), "other", "left_semi")
        with_text = pairs.join(rows, "id").join(others, "other")
        result = stored(with_text.mapInPandas(compare, f"id {id_type}, other {id_type}, a int, b int, c int, d int, sign long"))
        compared.append(result.where("sign is null").drop("sign"))
        groups = result.where("sign is not null").select("id", "sign", F.col("a").alias("x"), F.col("b").alias("n")).distinct()
    alike = reduce(DataFrame.unionAll, compared).select("id", "other", F.struct("a", "b", "c", "d").alias("p"))
    spans = alike.select("id", F.col("p.a").alias("start"), F.col("p.b").alias("end"), F.col("other").alias("like")).unionByName(
        alike.select(F.col("other").alias("id"), F.col("p.c").alias("start"), F.col("p.d").alias("end"), F.col("id").alias("like"))
    )
    spans = spans.groupBy("id", "start", "end").agg(F.min("like").alias("like"))
    order = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", F.when(F.col("start") < reached, 0).otherwise(1)).withColumn("passage", F.sum("new").over(order))
    merged = spans.groupBy("id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("like").alias("like_id"))
    return merged.select(F.col("id").alias(key), F.col("start").alias("first_word"), (F.col("end") - F.col("start") + width - 1).alias("n_words"), "like_id")


def document_passages(spark: SparkSession, source: str) -> DataFrame:
    """Passages of 50 words or more that several documents share with a similarity of 0.8 or more."""
    return repeated_passages(table(spark, source, "documents"), min_words=50, width=5, similarity=0.8)
