"""Model evaluation as single aggregations over scored rows.

Each metric table is one ``agg`` (or a group-by for the confusion matrix),
so it costs one pass with map-side partial aggregation and returns a tiny
DataFrame rather than a driver-side number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def regression_metrics(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """n, r2 = 1 - SSE/SST (NULL when SST is 0) and rmse = sqrt(SSE/n), per group of ``by``."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    grouped = df.groupBy(*by) if by else df
    sums = grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(F.col(label).cast("double")) * F.count(F.lit(1))).alias("sst"),
    )
    return sums.select(
        *by,
        "n",
        (F.lit(1.0) - F.try_divide("sse", "sst")).alias("r2"),
        F.sqrt(F.try_divide("sse", F.col("n").cast("double"))).alias("rmse"),
    )


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs; absent pairs have no row."""
    return df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("count")
    )


def class_rates(confusion: DataFrame) -> DataFrame:
    """True- and false-positive rate per label value, from a confusion matrix.

    For label l: TPR = rows predicted l among rows labelled l; FPR = rows
    predicted l among rows not labelled l (NULL when there are none).  The
    confusion matrix has at most one row per label pair, so this is tiny.
    """
    by_label = confusion.groupBy("label").agg(
        F.sum("count").alias("pos"),
        F.sum(F.when(F.col("prediction").cast("double") == F.col("label").cast("double"), F.col("count")).otherwise(0)).alias("tp"),
    )
    by_prediction = confusion.groupBy(F.col("prediction").cast("double").alias("p")).agg(
        F.sum("count").alias("predicted")
    )
    rates = by_label.join(by_prediction, F.col("label").cast("double") == F.col("p"), "left")
    total = F.sum("pos").over(Window.partitionBy())
    fp = F.coalesce(F.col("predicted"), F.lit(0)) - F.col("tp")
    return rates.select(
        "label",
        F.try_divide(F.col("tp").cast("double"), F.col("pos").cast("double")).alias("true_positive_rate"),
        F.try_divide(fp.cast("double"), (total - F.col("pos")).cast("double")).alias("false_positive_rate"),
    )


def binary_summary(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, accuracy, recall and precision of label 1, and TPR1 / (TPR1 + FPR0).

    The last ratio divides the true-positive rate of label 1 by itself plus
    the false-positive rate of label 0, which is 1 - TPR1, so it equals
    recall; it is reported under its own name so the two can be compared.
    """
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    s = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when((y == 1) & (p == 1), 1).otherwise(0)).alias("tp"),
        F.sum(F.when((y == 0) & (p == 0), 1).otherwise(0)).alias("tn"),
        F.sum(F.when((y == 0) & (p == 1), 1).otherwise(0)).alias("fp"),
        F.sum(F.when((y == 1) & (p != 1), 1).otherwise(0)).alias("fn"),
        F.sum(F.when((y != 0) & (p == 0), 1).otherwise(0)).alias("fp0"),
        F.sum(F.when(y != 0, 1).otherwise(0)).alias("not0"),
    )
    tpr1 = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    fpr0 = F.try_divide(F.col("fp0").cast("double"), F.col("not0").cast("double"))
    return s.select(
        "n",
        F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("n").cast("double")).alias("accuracy"),
        tpr1.alias("recall"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(tpr1, tpr1 + fpr0).alias("likelihood_ratio"),
    )


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n and the share of rows whose prediction equals the label."""
    hit = (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))
