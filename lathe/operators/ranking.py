"""Positions in the order of a whole table, without a task that sees every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_ranges(df: DataFrame, order: Sequence[str | Column], name: str = "range") -> DataFrame:
    """Sort rows roughly: each task gets one range of ``order``, and ``name`` numbers the ranges.

    Store the result before using ``name``, as a range's borders come from a sample of the rows.
    """
    return df.repartitionByRange(*order).withColumn(name, F.spark_partition_id())


def equal_groups(df: DataFrame, order: Sequence[str | Column], groups: int, name: str, ranges: str = "range") -> DataFrame:
    """Cut stored rows of ``in_ranges`` into ``groups`` consecutive groups in the order of ``order``.

    Sizes differ by one at most, larger groups come first, and ``name`` counts from 1.  Only the rows of one range
    are sorted together.
    """
    counts = df.groupBy(ranges).agg(F.count(F.lit(1)).alias("_rows"))
    total = F.sum("_rows").over(Window.partitionBy())
    before = F.sum("_rows").over(Window.orderBy(ranges)) - F.col("_rows")
    starts = counts.select(ranges, before.alias("_start"), total.alias("_total"))
    within = F.row_number().over(Window.partitionBy(ranges).orderBy(*order)) - 1
    placed = df.withColumn("_within", within).join(starts, ranges).withColumn("_at", F.col("_start") + F.col("_within"))
    size, larger = F.floor(F.col("_total") / groups), F.col("_total") % groups
    in_larger = F.col("_at") < larger * (size + 1)
    group = F.when(in_larger, F.floor(F.col("_at") / (size + 1))).otherwise(
        larger + F.floor(F.try_divide(F.col("_at") - larger * (size + 1), size))
    )
    return placed.withColumn(name, (group + 1).cast("int")).drop("_within", "_start", "_total", "_at")
