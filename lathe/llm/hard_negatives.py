"""Hard negatives for contrastive training, scored by the method of the Four Russians.

Components are whole numbers, stored as bit planes: one byte holds one bit of
eight neighbouring components.  For each anchor and each such group of eight the
sums of all 256 subsets of its components are computed once.  The bytes of a row
then look up its score plane by plane: shift the sum so far, add the looked-up
values.  Scores are exact inner products.

The anchors are a stated query set.  They and the rows are packed in blocks of
bounded size, and each pair of blocks is scored by one task, which keeps only
the best rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lathe.llm.common import blocks_for, settled

ROWS_PER_BLOCK = 4096
#: Scores that are in memory at a time, as rows times anchors.
TILE = 1 << 20


def bit_planes(components: str, planes: int, groups: int) -> Column:
    """Whole-number vectors as ``planes`` times ``groups`` bytes in two's complement, the plane of the signs first."""

    @F.pandas_udf("binary")
    def pack(vectors: pd.Series) -> pd.Series:
        shifts = np.arange(planes - 1, -1, -1)[:, None]
        out = []
        for vector in vectors:
            padded = np.zeros(8 * groups, np.int64)
            padded[: len(vector)] = vector
            out.append(np.packbits(padded >> shifts & 1, axis=1, bitorder="little").tobytes())
        return pd.Series(out)

    return pack(F.col(components))


def components_of(planes: np.ndarray) -> np.ndarray:
    """The vectors that ``planes`` (rows, planes, groups) stand for."""
    bits = np.unpackbits(planes, axis=2, bitorder="little").astype(np.int64)
    total = -bits[:, 0]
    for plane in bits.transpose(1, 0, 2)[1:]:
        total = 2 * total + plane
    return total


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums over every subset of each eight components: (groups, 256, anchors)."""
    parts = anchors.T.reshape(-1, 8, 1, len(anchors))
    table = np.zeros((len(parts), 256, len(anchors)), np.int64)
    for bit in range(8):
        table[:, 1 << bit : 2 << bit] = table[:, : 1 << bit] + parts[:, bit]
    return table


def scores(table: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products (rows, anchors) of packed rows with the anchors of a table of subset sums."""
    total = np.zeros((len(planes), table.shape[2]), np.int64)
    for at in range(planes.shape[1]):
        total <<= 1
        for sums, row in zip(table, planes[:, at].T):
            looked_up = sums[row]
            total += looked_up if at else -looked_up
    return total


def best(values: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest values, highest first; of equal values the first ones."""
    among = np.arange(len(values))
    if len(values) > most:
        among = np.flatnonzero(values >= np.partition(values, len(values) - most)[len(values) - most])
    return among[np.argsort(~values[among], kind="stable")][:most]


def _block(row: pd.Series, side: str, planes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and planes of one packed block, in the order of ids."""
    ids = np.asarray(row[f"{side}_id"], np.int64)
    packed = np.frombuffer(b"".join(row[f"{side}_bits"]), np.uint8).reshape(len(ids), planes, -1)
    order = np.argsort(ids)
    return ids[order], np.asarray(row[f"{side}_label"], object)[order], packed[order]


def _scored(pairs: DataFrame, planes: int, same: bool, schema: str, choose: Callable[[int, np.ndarray, np.ndarray, dict], Iterator[tuple]]) -> DataFrame:
    """What ``choose`` makes of each anchor's scores with the rows of its own label, or with those of all others."""

    def run(batches):
        for batch in batches:
            for _, pair in batch.iterrows():
                ids, labels, packed = _block(pair, "row", planes)
                anchors, own, anchor_bits = _block(pair, "anchor", planes)
                sought = {a: list(p) for a, p in zip(pair["anchor_id"], pair["anchor_sought"])} if "anchor_sought" in pair else {}
                out = []
                for label in sorted(set(own)):
                    rows, mine = np.flatnonzero((labels == label) == same), np.flatnonzero(own == label)
                    step = max(1, TILE // max(1, len(rows)))
                    for at in range(0, len(mine) if len(rows) else 0, step):
                        part = mine[at : at + step]
                        found = scores(subset_sums(components_of(anchor_bits[part])), packed[rows]).T
                        for anchor, values in zip(anchors[part].tolist(), np.ascontiguousarray(found)):
                            out += choose(anchor, ids[rows], values, sought)
                yield pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")])

    return pairs.mapInPandas(run, schema)


def hard_negatives(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", every: int = 100,
                   positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: float = 256) -> DataFrame:
    """Rows ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Anchors are the rows whose whole-number ``key`` is divisible by ``every``.  The positives of an anchor are the other rows of
    its label with the highest scores; the negatives for a positive are the rows of other labels with the highest
    scores from ``least`` to ``most`` percent of the positive's.  Ties go to the smaller key.  Each component counts as
    ``floor(scale * component)``.

    Rows with a null key, label or vector, or with a null or non-finite component, take no part.  Of rows that repeat a key,
    the one of smallest label, then smallest vector, takes part.  A shorter vector counts as if zeros followed.  Scores
    beyond a 64-bit number wrap around.  An anchor without positives, and a positive without negatives, give no rows.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("v"))
    sound = sound.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("v", finite), F.lit(False)))
    whole = sound.select("id", F.struct("label", F.transform("v", lambda x: F.floor(x * scale)).alias("v")).alias("row"))
    rows = settled(whole.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    # -1 - x has as many bits as x, for every negative x.
    widest = F.array_max(F.transform("v", lambda x: F.greatest(x, -1 - x)))
    n, length, largest = rows.agg(F.count(F.lit(1)), F.max(F.size("v")), F.max(widest)).first()
    planes, groups = (largest or 0).bit_length() + 1, max(1, -(-(length or 0) // 8))
    packed = settled(rows.select("id", "label", bit_planes("v", planes, groups).alias("bits")))
    is_anchor = F.col("id") % every == 0
    parts = blocks_for(packed.where(is_anchor).count(), ROWS_PER_BLOCK)

    def blocks(part: DataFrame, side: str, count: int) -> DataFrame:
        columns = [c for c in part.columns]
        grouped = part.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(f"{side}_block")).agg(F.collect_list(F.struct(*columns)).alias("r"))
        return grouped.select(f"{side}_block", *[F.col(f"r.{c}").alias(f"{side}_{c}") for c in columns])

    row_blocks = settled(blocks(packed, "row", blocks_for(n, ROWS_PER_BLOCK)))
    for_each = row_blocks.withColumn("anchor_block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def paired(anchors: DataFrame) -> DataFrame:
        return for_each.join(blocks(anchors, "anchor", parts), "anchor_block").repartition("row_block", "anchor_block")

    def nearest(anchor, ids, values, _):
        others = ids != anchor
        ids, values = ids[others], values[others]
        return [(anchor, int(ids[i]), int(values[i])) for i in best(values, positives)]

    def within(anchor, ids, values, sought):
        out = []
        for positive in sought[anchor]:
            score = positive["score"]
            fit = np.flatnonzero((values >= -(-least * score // 100)) & (values <= most * score // 100))
            out += [(anchor, positive["id"], score, int(ids[i]), int(values[i])) for i in fit[best(values[fit], negatives)]]
        return out

    def first(found: DataFrame, by: list[str], of: str, score: str, count: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), of)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    near = _scored(paired(packed.where(is_anchor)), planes, True, "anchor_id long, id long, score long", nearest)
    near = first(near, ["anchor_id"], "id", "score", positives).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("sought"))
    found = _scored(paired(packed.join(near, "id")), planes, False,
                    "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", within)
    ranked = first(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
