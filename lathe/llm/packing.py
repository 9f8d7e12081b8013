"""Best-fit packing of documents into training sequences under conflicts.

A sequence (bin) never holds two documents of one source or of one
duplicate cluster.  Bins are kept in order of the room they have left, and
each carries one bitmap of its sources and one of its clusters.  A document
goes to the tightest bin that fits: the search starts at the first bin with
enough room and moves on to the next until the bitmaps allow it.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.common import blocks_for, settled, table, word_count


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """(bin, offset in the bin) of every item, taken in the given order.

    ``sources`` and ``clusters`` are small whole numbers that stand for bits; -1 is in
    conflict with nothing.  A full bin is closed.
    """
    open_bins: list[tuple[int, int]] = []  # (room, bin)
    held: dict[int, tuple[int, int]] = {}  # bin: bitmaps of sources and clusters
    bins, offsets, count = [], [], 0
    for size, source, cluster in zip(sizes, sources, clusters):
        s, c = (1 << source if source >= 0 else 0), (1 << cluster if cluster >= 0 else 0)
        at = bisect_left(open_bins, (size, -1))
        while at < len(open_bins) and (held[open_bins[at][1]][0] & s or held[open_bins[at][1]][1] & c):
            at += 1
        if at < len(open_bins):
            room, own = open_bins.pop(at)
            s, c = s | held[own][0], c | held[own][1]
        else:
            room, own, count = capacity, count, count + 1
        bins.append(own)
        offsets.append(capacity - room)
        if room > size:
            insort(open_bins, (room - size, own))
            held[own] = s, c
        else:
            held.pop(own, None)
    return bins, offsets


def _codes(values: pd.Series) -> list[int]:
    """Small numbers for values that occur more than once; -1 for others and for null."""
    repeated = values[values.duplicated(keep=False) & values.notna()]
    codes = {v: i for i, v in enumerate(repeated.unique())}
    return [codes.get(v, -1) for v in values]


def packed(docs: DataFrame, size: str, source: str, cluster: str, key: str = "doc_id", capacity: int = 2048,
           rows_per_block: int = 8000) -> DataFrame:
    """Rows ``(key, piece, first, size, bin, offset)`` that place every document in bins of ``capacity``.

    A document longer than a bin is cut into pieces that fill bins of their own and
    a rest that is packed like any other; ``first`` is where a piece begins in
    its document.  Null and zero sizes take no room but keep a row, and are in conflict with
    nothing, like a null source or cluster.  Equal rows are documents of their own.

    Documents are dealt into blocks of about ``rows_per_block`` by a hash and
    packed from the largest to the smallest in each, so that memory and time of a task
    do not grow with the table.  ``bin`` is a string that is unique in the result.
    """
    filled = lambda name: F.when(F.col(size) > 0, F.col(name))
    items = docs.select(F.col(key).alias("id"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
                        filled(source).alias("source"), filled(cluster).alias("cluster"))
    items = settled(items)
    blocks = blocks_for(items.count(), rows_per_block)
    whole = F.floor(F.col("size") / capacity)
    starts = F.when(F.col("size") % capacity == 0, F.sequence(F.lit(0), F.greatest(whole - 1, F.lit(0)))).otherwise(F.sequence(F.lit(0), whole))
    pieces = items.select("id", "source", "cluster", F.col("size").alias("length"), F.explode(starts).alias("piece"))
    pieces = pieces.withColumn("first", F.col("piece") * capacity)
    pieces = pieces.withColumn("size", F.least(F.col("length") - F.col("first"), F.lit(capacity))).drop("length")
    block = F.pmod(F.xxhash64("id", "cluster", "piece"), F.lit(blocks)).cast("int")

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "id", "piece"], ascending=[False, True, True], ignore_index=True)
        bins, offsets = best_fit(rows["size"].tolist(), _codes(rows["source"]), _codes(rows["cluster"]), capacity)
        names = rows["block"].astype(str) + "-" + pd.Series(bins, dtype="int64").astype(str)
        return rows[["id", "piece", "first", "size"]].assign(bin=names, offset=offsets)

    id_type = items.schema["id"].dataType.simpleString()
    out = pieces.withColumn("block", block).groupBy("block").applyInPandas(
        pack, f"id {id_type}, piece long, first long, size long, bin string, offset long"
    )
    return out.withColumnRenamed("id", key)


def pack_documents(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack documents by their words; equal texts are one duplicate cluster."""
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("cluster"))
    return packed(sized, "size", "source", "cluster", capacity=capacity)


def document_packing(spark: SparkSession, source: str) -> DataFrame:
    """Training sequences of 2,048 words that hold all documents."""
    return pack_documents(table(spark, source, "documents"))
