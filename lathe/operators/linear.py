"""Linear and logistic regression with named weights.

Fits are Spark MLlib estimators (normal equations or L-BFGS/OWL-QN over
tree aggregation); only model-sized results (weights, intercept) reach the
driver, and they come back as small DataFrames of (term, weight).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession


def linear_regression(
    reg_param: float = 0.0,
    elastic_net: float = 0.0,
    solver: str = "auto",
    features: str = "features",
    label: str = "label",
    max_iter: int = 100,
    tol: float = 1e-6,
) -> LinearRegression:
    """Least squares with an intercept and standardised features; ridge, lasso or elastic net when penalised."""
    return LinearRegression(
        featuresCol=features,
        labelCol=label,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        solver=solver,
        maxIter=max_iter,
        tol=tol,
        fitIntercept=True,
        standardization=True,
    )


def logistic_regression(
    reg_param: float = 0.0,
    elastic_net: float = 0.0,
    features: str = "features",
    label: str = "label",
    max_iter: int = 100,
    tol: float = 1e-6,
) -> LogisticRegression:
    """Binary logistic regression with an intercept, standardised features and an elastic-net penalty."""
    return LogisticRegression(
        featuresCol=features,
        labelCol=label,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        maxIter=max_iter,
        tol=tol,
        fitIntercept=True,
        standardization=True,
        family="binomial",
        threshold=0.5,
    )


def weights_table(
    spark: SparkSession, model: LinearRegressionModel | LogisticRegressionModel, names: Sequence[str]
) -> DataFrame:
    """The intercept and one weight per named feature as rows (term, weight)."""
    weights = model.coefficients.toArray().tolist()
    if len(weights) != len(names):
        raise ValueError(f"{len(names)} names for {len(weights)} weights")
    rows = [("intercept", float(model.intercept))] + [(n, float(w)) for n, w in zip(names, weights)]
    return spark.createDataFrame(rows, "term string, weight double")
