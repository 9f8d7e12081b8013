"""Mixing sources to target weights by systematic sampling.

Every document of a source expects the same number of copies: the source's
target over its size.  The expected copies are summed along the source, one
random offset is added, and a document is taken once for every whole number
that its stretch of the sum crosses.  Documents stand in order of their size
class, so the words taken come near the target even in sources with a few
very long documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.llm.common import blocks_for, numbered, settled, table, word_count


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeat: int = 3) -> DataFrame:
    """Add ``target`` to one row per source with its ``key`` and ``source_size``.

    Sources in order of ``key`` take the weights in turn.  Together the targets
    are as large as the sources.  No target is above ``max_repeat`` times its
    source; what is cut off goes to the others by weight.  So a target is the
    smaller of its ceiling and ``level`` times its weight, and the level follows
    from the sources sorted by ceiling over weight.
    """
    turn = (F.row_number().over(Window.orderBy("key")) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    weighed = weighed.withColumn("ceiling", (F.col("source_size") * max_repeat).cast("double"))
    by_ratio = Window.orderBy(F.col("ceiling") / F.col("weight"), "key")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("ceiling").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full) / left
    fits = F.when(level <= F.col("ceiling") / F.col("weight"), level)
    return weighed.select("key", "source_size", "weight", "ceiling", fits.alias("fits")).select(
        "key", "source_size", F.least("ceiling", F.max("fits").over(everything) * F.col("weight")).alias("target")
    )


def _offset(key: str, seed: int) -> Column:
    """A random number between 0 and 1 for each source, the same in every run."""
    return (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_003)) + 0.5) / 1_000_003


def mixed(docs: DataFrame, size: str, source: str = "source", order: str = "doc_id", weights: tuple[float, ...] = (1, 2, 3),
          max_repeat: int = 3, seed: int = 1, rows_per_cell: int = 200_000) -> DataFrame:
    """Add ``copies``, ``source_size`` and ``target`` to every row of ``docs``.

    ``docs`` must give the same rows whenever it is read.  A null source is a
    source of its own and comes last; a null size counts as 0.  Equal rows are
    documents of their own.  A source without any word has target 0 and is not
    taken.  Columns of ``docs`` with the three names are replaced.
    """
    keyed = docs.drop("copies", "source_size", "target").withColumns({
        "_key": F.when(F.col(source).isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col(source))),
        "_size": F.coalesce(F.col(size), F.lit(0)).cast("long"),
    })
    totals = keyed.groupBy(F.col("_key").alias("key")).agg(F.sum("_size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    totals = settled(totals)
    rows = totals.agg(F.sum("rows")).first()[0] or 0
    targets = source_targets(totals.select("key", "source_size"), weights, max_repeat)
    # Eight size classes an octave; classes of many rows are cut by a hash.
    size_class = F.floor(F.log2(F.col("_size") + 1) * 8) * blocks_for(rows, rows_per_cell)
    cell = size_class + F.pmod(F.xxhash64(order), F.lit(blocks_for(rows, rows_per_cell)))
    placed = numbered(keyed.withColumn("_cell", cell), "_key", "_cell", ["_size", order], "_at")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    crossed = lambda at: F.floor(at * F.col("_rate") + F.col("_offset"))
    out = placed.join(targets.withColumnRenamed("key", "_key"), "_key").withColumns({"_rate": rate, "_offset": _offset("_key", seed)})
    out = out.withColumn("copies", (crossed(F.col("_at") + 1) - crossed(F.col("_at"))).cast("int"))
    return out.drop("_key", "_size", "_cell", "_at", "_rate", "_offset")


def document_mix(spark: SparkSession, source: str) -> DataFrame:
    """How many words of each document a mix takes whose sources have weights 1, 2, 3, 1, 2, 3 and so on."""
    sizes = settled(table(spark, source, "documents").select("doc_id", "source", word_count("text").alias("size")))
    mix = mixed(sizes, "size")
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
