"""Category dictionaries, indexing, one-hot indicators and feature assembly.

Dictionaries order levels by row count, most frequent first, breaking ties
by the value's text in code-point order; this is the order Spark MLlib's
``StringIndexer`` uses, so a dictionary table and a fitted indexer agree.
Numeric codes are indexed by their decimal text, so ties sort 1 < 12 < 3.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def category_dictionary(
    df: DataFrame,
    columns: Sequence[str],
    value_col: str = "value",
    count_col: str = "rows",
    index_col: str = "category_index",
) -> DataFrame:
    """One row per (column_name, non-NULL value): its row count and its index from 0.

    All columns are counted in one aggregation over an unpivoted view, so a
    dictionary of several columns costs one scan and one small shuffle.  The
    ranking window is partitioned by column and sees only distinct levels.
    """
    long = df.unpivot([], list(columns), "column_name", value_col).where(F.col(value_col).isNotNull())
    counts = long.groupBy("column_name", value_col).agg(F.count(F.lit(1)).alias(count_col))
    order = Window.partitionBy("column_name").orderBy(F.col(count_col).desc(), F.col(value_col).cast("string"))
    return counts.withColumn(index_col, (F.row_number().over(order) - 1).cast("double"))


def fit_indexer(df: DataFrame, columns: Sequence[str], handle_invalid: str = "error"):
    """Fit one ``StringIndexer`` for several columns, most frequent level first."""
    return StringIndexer(
        inputCols=list(columns),
        outputCols=[f"{c}_index" for c in columns],
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    ).fit(df)


def indicator_array(index: str | Column, levels: int) -> Column:
    """The one-hot indicators of an index as ``levels - 1`` doubles; the last level is all zeros."""
    idx = F.col(index) if isinstance(index, str) else index
    return F.array(*[F.when(idx == float(i), F.lit(1.0)).otherwise(F.lit(0.0)) for i in range(levels - 1)]).cast(
        "array<double>"
    )


def one_hot_arrays(df: DataFrame, columns: Sequence[str], suffix: str = "_vector") -> tuple[DataFrame, dict]:
    """Index and one-hot encode columns with MLlib and export each block as ``array<double>``.

    Returns the encoded frame and the fitted level labels per column.  A
    column with one level gets empty arrays (MLlib cannot drop its only level).
    """
    indexer = fit_indexer(df, columns)
    labels = dict(zip(columns, indexer.labelsArray))
    out = indexer.transform(df)
    multi = [c for c in columns if len(labels[c]) > 1]
    if multi:
        encoder = OneHotEncoder(
            inputCols=[f"{c}_index" for c in multi], outputCols=[f"{c}_onehot" for c in multi], dropLast=True
        ).fit(out)
        out = encoder.transform(out)
    out = out.withColumns(
        {
            f"{c}{suffix}": vector_to_array(F.col(f"{c}_onehot")) if c in multi else F.array().cast("array<double>")
            for c in columns
        }
    )
    return out, labels


@dataclass
class CategoryEncoder:
    """Fitted indexers and one-hot encoders for a set of category columns.

    ``model`` is a ``PipelineModel`` that adds ``<col>_vec`` per column.  A
    level unseen when fitting, or a NULL, is mapped to the dropped last
    level, so it gets all-zero indicators instead of failing the job.  A column
    with one level or none tells rows apart by nothing and has no ``<col>_vec``.
    """

    model: PipelineModel
    columns: list[str]
    labels: dict[str, list[str]]

    def vector_cols(self) -> list[str]:
        return [f"{c}_vec" for c in self.columns if len(self.labels[c]) > 1]

    def indicator_names(self, columns: Sequence[str] | None = None) -> list[str]:
        """Names 'column=level' of the indicators, in vector order."""
        return [f"{c}={lab}" for c in (columns or self.columns) for lab in self.labels[c][:-1]]


def fit_category_encoder(df: DataFrame, columns: Sequence[str]) -> CategoryEncoder:
    """Learn the levels of category columns on ``df`` and build their indicator encoders."""
    columns = list(columns)
    indexer = StringIndexer(
        inputCols=columns,
        outputCols=[f"{c}_rawidx" for c in columns],
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    ).fit(df)
    labels = {c: list(lab) for c, lab in zip(columns, indexer.labelsArray)}
    several = [c for c in columns if len(labels[c]) > 1]
    if not several:
        return CategoryEncoder(PipelineModel(stages=[indexer]), columns, labels)
    clamp = SQLTransformer(
        statement="SELECT *, "
        + ", ".join(f"least(`{c}_rawidx`, {float(len(labels[c]) - 1)}) AS `{c}_idx`" for c in several)
        + " FROM __THIS__"
    )
    # Fit the encoders on an empty frame whose index columns carry the level
    # counts as metadata, so fitting needs no pass over the data.
    empty = df.limit(0)
    meta_cols = [
        F.lit(0.0).alias(f"{c}_idx", metadata={"ml_attr": {"type": "nominal", "num_vals": len(labels[c])}})
        for c in several
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in several], outputCols=[f"{c}_vec" for c in several], dropLast=True
    ).fit(empty.select(*meta_cols))
    return CategoryEncoder(PipelineModel(stages=[indexer, clamp, encoder]), columns, labels)


def assembler(input_cols: Sequence[str], output_col: str = "features") -> VectorAssembler:
    """Concatenate numbers and vectors into one feature vector, in the listed order."""
    return VectorAssembler(inputCols=list(input_cols), outputCol=output_col, handleInvalid="error")


def as_array(c: str | Column) -> Column:
    """A vector column as ``array<double>``."""
    return vector_to_array(F.col(c) if isinstance(c, str) else c, "float64")
