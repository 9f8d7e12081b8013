"""Shards of nearly equal bytes by Karmarkar-Karp differencing.

Documents that must stay together are one indivisible group.  Each group
starts as a partial partition of its own: one shard holds it, the others are
empty.  The two partial partitions with the largest spread are combined
again and again, the fullest shard of one with the emptiest of the other,
until one is left.  Blocks of groups are combined by their tasks, and the
partial partitions they leave are combined in the same way.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.common import blocks_for, numbered, settled, table


def difference(parts: np.ndarray) -> np.ndarray:
    """Combine partial partitions (one per row, one column per shard) into one.

    Returns the shard in which each part of each row ends up.
    """
    n, shards = parts.shape
    sums = {i: row for i, row in enumerate(parts.tolist())}
    heap = [(min(row) - max(row), i) for i, row in sums.items()]
    heapify(heap)
    merges = []
    for new in range(n, 2 * n - 1):
        a, b = heappop(heap)[1], heappop(heap)[1]
        x, y = sums.pop(a), sums.pop(b)
        falling = sorted(range(shards), key=lambda j: -x[j])
        rising = sorted(range(shards), key=y.__getitem__)
        row = [x[i] + y[j] for i, j in zip(falling, rising)]
        sums[new] = row
        merges.append((a, falling, b, rising))
        heappush(heap, (min(row) - max(row), new))
    where = np.zeros((2 * n - 1, shards), np.int64)
    where[-1] = np.arange(shards)
    for new in range(2 * n - 2, n - 1, -1):
        a, falling, b, rising = merges[new - n]
        where[a, falling] = where[new]
        where[b, rising] = where[new]
    return where[:n]


def _combine(shards: int, one_shard: bool):
    """Combine the partial partitions of one block; ``sums`` is an array of ``shards`` byte counts, or one of a single group."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part", ignore_index=True)
        sums = np.zeros((len(rows), shards), np.int64)
        if one_shard:
            sums[:, 0] = rows["bytes"]
        else:
            sums[:] = np.stack(rows["sums"].to_numpy())
        where = difference(sums)
        total = np.zeros(shards, np.int64)
        np.add.at(total, where.ravel(), sums.ravel())
        to = list(where) if not one_shard else list(where[:, :1])
        return pd.DataFrame({"part": rows["part"], "block": rows["block"], "to": to, "total": [total] * len(rows)})

    return run


def balanced(groups: DataFrame, shards: int = 8, groups_per_block: int = 10_000) -> DataFrame:
    """Rows ``(part, shard)`` for groups ``(part binary, bytes)`` with distinct, non-null parts.

    No task holds more than about ``groups_per_block`` groups or blocks: the
    partial partitions of the blocks are combined in blocks again until one is left.
    """
    blocks = blocks_for(groups.count(), groups_per_block)
    block = lambda n: F.pmod(F.xxhash64("part"), F.lit(n)).cast("long")
    schema = "part binary, block long, to array<long>, total array<long>"
    step = settled(groups.withColumn("block", block(blocks)).groupBy("block").applyInPandas(_combine(shards, True), schema))
    placed = step.select("part", "block", F.col("to")[0].alias("shard"))
    while blocks > 1:
        higher = blocks_for(blocks, groups_per_block)
        left = step.groupBy("block").agg(F.first("total").alias("sums"))
        left = left.select(F.col("block").alias("own"), F.col("block").cast("string").cast("binary").alias("part"), "sums")
        step = left.withColumn("block", F.col("own") % higher).groupBy("block").applyInPandas(_combine(shards, False), schema)
        step = settled(step)
        moved = step.select(F.col("part").cast("string").cast("long").alias("block"), F.col("block").alias("next"), "to")
        placed = placed.join(moved, "block").select("part", F.col("next").alias("block"), F.expr("to[int(shard)]").alias("shard"))
        blocks = higher
    return placed.select("part", F.col("shard").cast("int").alias("shard"))


def sharded(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = 8, rows_per_cell: int = 200_000) -> DataFrame:
    """Rows ``(key, size, text_crc32, shard, slot)``, one for each row of ``docs``.

    ``size`` is the UTF-8 bytes of the text plus 1, so empty and null texts count too.  Equal
    texts share a shard; a null text equals an empty one.  ``slot`` numbers the rows of a shard
    from 0 without gaps, in no order that a reader should rely on.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("id"), (F.octet_length(content) + 1).cast("long").alias("size"),
                       F.crc32(content).alias("text_crc32"), F.unhex(F.md5(content)).alias("part"))
    rows = settled(rows)
    groups = settled(rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")))
    cells = blocks_for(groups.agg(F.sum("n")).first()[0] or 0, rows_per_cell)
    placed = rows.join(balanced(groups.select("part", "bytes"), shards), "part")
    placed = settled(placed.select("id", "size", "text_crc32", "shard", F.pmod(F.xxhash64("id"), F.lit(cells)).alias("cell")))
    out = numbered(placed, "shard", "cell", ["id", "text_crc32"], "slot")
    return out.select(F.col("id").alias(key), "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    out = sharded(table(spark, source, "documents"), shards=8)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
