"""Column profiles: summaries, correlations, distinct values and pivots.

Each statistic table is computed by one aggregation over the input, however
many columns it covers, and is reshaped to long form afterwards from the
single result row (an ``inline`` of structs, no second pass over the data).
Several tables over the same input share one aggregation (``one_pass``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class StatTable:
    """A statistic table as aggregate expressions plus the reshaping of their single result row."""

    aggs: list[Column]
    rows: Column

    def over(self, df: DataFrame) -> DataFrame:
        """The table computed by one aggregation over ``df``."""
        return df.agg(*self.aggs).select(F.inline(self.rows))


def one_pass(df: DataFrame, tables: dict[str, StatTable]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Several statistic tables from a single aggregation over ``df``.

    Returns the tables and their shared one-row result, which is cached so
    each table reads it instead of scanning ``df`` again; the caller
    unpersists it once the tables are written.
    """
    result = df.agg(*[a for t in tables.values() for a in t.aggs]).persist(StorageLevel.MEMORY_AND_DISK)
    return {name: result.select(F.inline(t.rows)) for name, t in tables.items()}, result


def summary_table(columns: Sequence[str], tag: str = "d") -> StatTable:
    """Count of non-NULL values, mean, sample standard deviation, min and max of each column."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{tag}n{i}"),
            F.avg(x).alias(f"{tag}m{i}"),
            F.stddev_samp(x).alias(f"{tag}s{i}"),
            F.min(x).alias(f"{tag}lo{i}"),
            F.max(x).alias(f"{tag}hi{i}"),
        ]
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{tag}n{i}").alias("count"),
            F.col(f"{tag}m{i}").alias("mean"),
            F.col(f"{tag}s{i}").alias("stddev"),
            F.col(f"{tag}lo{i}").alias("min"),
            F.col(f"{tag}hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return StatTable(aggs, F.array(*rows))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: count of non-NULL values, mean, sample standard deviation, min and max."""
    return summary_table(columns).over(df)


def _pearson(a: Column, b: Column) -> Column:
    """Pearson correlation; NULL when either side is constant, clamped to [-1, 1]."""
    r = F.try_divide(F.covar_pop(a, b), F.sqrt(F.var_pop(a) * F.var_pop(b)))
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def _pair(df_cols: dict[str, Column], a: str, b: str, pairwise: bool) -> tuple[Column, Column, Column]:
    x, y = df_cols[a], df_cols[b]
    if pairwise:
        both = x.isNotNull() & y.isNotNull()
        x, y = F.when(both, x), F.when(both, y)
        return x, y, F.count(F.when(both, F.lit(1)))
    return x, y, F.count(F.lit(1))


def _values(columns: Sequence[str], nulls: str, zero_fill: Sequence[str] | None) -> dict[str, Column]:
    out = {}
    for c in columns:
        x = F.col(c).cast("double")
        if nulls == "zero" or (zero_fill is not None and c in zero_fill):
            x = F.coalesce(x, F.lit(0.0))
        out[c] = x
    return out


def target_correlation_table(columns: Sequence[str], target: str, nulls: str = "zero", tag: str = "c") -> StatTable:
    """Pearson correlation of each column with the target (the target itself included).

    ``nulls='zero'`` counts NULL as 0 in both columns; ``'pairwise'`` skips a
    row for a pair when either value is NULL.
    """
    vals = _values(list(columns) + [target], nulls, None)
    aggs = []
    for i, c in enumerate(columns):
        x, y, _ = _pair(vals, c, target, nulls == "pairwise")
        aggs.append(_pearson(x, y).alias(f"{tag}r{i}"))
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"{tag}r{i}").alias("corr")) for i, c in enumerate(columns)]
    return StatTable(aggs, F.array(*rows))


def correlations_with(df: DataFrame, columns: Sequence[str], target: str, nulls: str = "zero") -> DataFrame:
    """One row per column: its Pearson correlation with the target (the target itself included)."""
    return target_correlation_table(columns, target, nulls).over(df)


def correlation_matrix_table(
    columns: Sequence[str], nulls: str = "zero", zero_fill: Sequence[str] | None = None, tag: str = "m"
) -> StatTable:
    """Pearson correlation of every ordered pair of columns, diagonal included, with rows used.

    Only the upper triangle is aggregated; the lower triangle is its mirror.
    ``nulls='zero'`` counts NULL as 0; ``'pairwise'`` skips a row for a pair
    when either value is NULL, after filling ``zero_fill`` columns with 0.
    """
    vals = _values(columns, nulls, zero_fill)
    aggs, rows = [], []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            x, y, n = _pair(vals, a, b, nulls == "pairwise")
            aggs += [_pearson(x, y).alias(f"{tag}r{i}_{j}"), n.alias(f"{tag}n{i}_{j}")]
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = min(i, j), max(i, j)
            rows.append(
                F.struct(
                    F.lit(a).alias("column_1"),
                    F.lit(b).alias("column_2"),
                    F.col(f"{tag}r{lo}_{hi}").alias("corr"),
                    F.col(f"{tag}n{lo}_{hi}").alias("n"),
                )
            )
    return StatTable(aggs, F.array(*rows))


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], nulls: str = "zero", zero_fill: Sequence[str] | None = None
) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, diagonal included, with rows used."""
    return correlation_matrix_table(columns, nulls, zero_fill).over(df)


def pivot_sum(df: DataFrame, row: str, column: str, value: str, values: Sequence | None = None) -> DataFrame:
    """Wide matrix: one row per ``row`` value, one column per ``column`` value, summed ``value``.

    Missing cells are NULL.  Without ``values`` the distinct column values
    are looked up first (one small aggregation), as each becomes a column of
    the plan; with a value list no lookup is needed.  Cells are summed and
    brought together by row before they are spread over the columns, so no
    wide row is shuffled.
    """
    if values is None:
        found = df.select(column).distinct().collect()
        values = sorted(r[0] for r in found if r[0] is not None)
    cells = df.groupBy(row, column).agg(F.sum(value).alias(value)).repartition(row)
    return cells.groupBy(row).pivot(column, list(values)).agg(F.first(value))
