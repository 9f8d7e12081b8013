"""Order statistics and distinct counts that stay safe under skew.

All of these aggregate partially on the map side before any shuffle, so a
group holding a large share of the rows never lands whole in one task:
quantile summaries and HyperLogLog++ sketches merge, and the exact median
works from a histogram of (group, value) counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_median(df: DataFrame, group: str, value: str, out: str = "median") -> DataFrame:
    """Exact lower median per group: the smallest value with at least half the group's rows at or below it.

    Counts rows per (group, value) first, then runs a cumulative sum over the
    distinct values of each group only, so its cost grows with the number of
    distinct values, not rows.  Suited to columns with a modest value domain
    such as counts; NULL values are skipped.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_n").over(upto)).withColumn("_all", F.sum("_n").over(Window.partitionBy(group)))
    return hist.where(F.col("_cum") * 2 >= F.col("_all")).groupBy(group).agg(F.min(value).alias(out))


def exact_quantiles(counts: DataFrame, group: str, value: str, n: str, parts: int, name: str) -> DataFrame:
    """Exact quantiles per group from a histogram: rows ``(group, name)``, an array of the ``parts - 1`` inner ones.

    The i-th is the smallest value with at least ``i / parts`` of the rows at or below it.  Values repeat where one
    covers several parts.  NULL values are skipped.
    """
    hist = counts.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.sum(n).alias("_n"))
    upto = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_upto", F.sum("_n").over(upto)).withColumn("_all", F.sum("_n").over(Window.partitionBy(group)))
    reached = [F.min(F.when(F.col("_upto") * parts >= F.col("_all") * i, F.col(value))) for i in range(1, parts)]
    return hist.groupBy(group).agg(F.array(*reached).alias(name))


def approx_quantiles(
    df: DataFrame, group: str, value: str, probabilities: Sequence[float], names: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles per group with rank error at most 1/accuracy of the group's rows, plus its exact count."""
    q = F.percentile_approx(F.col(value), list(probabilities), accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(group).agg(F.count(F.col(value)).alias("count"), q.alias("_q"))
    return agg.select(group, "count", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def approx_distinct(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct estimate of ``value`` per group, capped at the row count."""
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(F.col(value), rsd).alias("_distinct")
    )
    return agg.select(group, "rows", F.least(F.col("_distinct"), F.col("rows")).alias("distinct"))
