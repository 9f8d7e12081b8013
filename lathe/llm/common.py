"""Helpers shared by the corpus operators: word counting, lineage cuts, row numbers and link components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.session import work_root

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One corpus table below ``source``."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def word_count(text: str) -> Column:
    """Words of a text column; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so later steps read it and never recompute it."""
    work_root(df.sparkSession)
    return df.checkpoint()


def blocks_for(rows: int, rows_per_block: int) -> int:
    """Blocks that hold ``rows_per_block`` rows each on average."""
    return max(1, -(-rows // rows_per_block))


def numbered(df: DataFrame, group: str, cell: str, order: Sequence[str | Column], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in the order of (cell, order).

    ``group`` and ``cell`` must not be null.  Only the rows of one cell are
    sorted together: a cell starts at the number of rows in the cells before
    it, so a group that holds most of the table is still numbered by many tasks.
    """
    counts = df.groupBy(group, cell).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, cell, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, cell).orderBy(*order))
    return df.join(starts, [group, cell]).withColumn(name, (F.col("_start") + within - 1).cast("long")).drop("_start")


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected links ``(a, b)``: rows ``(node, component)``.

    ``component`` is the smallest node that can be reached.  Nodes without a
    link to another node are left out.  Each round first ties every node's
    larger neighbours to its smallest neighbour, then does the same for its
    smaller ones, until every component is a star around its smallest node.
    That takes a number of rounds logarithmic in the longest path, and no
    round holds more links than nodes and links at the start.
    """
    edges = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = found
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        rest = large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = settled(rest.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct())
