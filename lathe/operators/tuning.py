"""Grid search over estimator parameters with one shared validation split.

The tuning input is split once by a seeded hash of the row key, so the
split does not change with partitioning; every candidate is fitted on the
same training part (concurrently, in driver threads that each submit Spark
jobs), all candidates are scored on the validation part in one pass, and
the best, earlier in grid order on ties, is refitted on the whole input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.functions.split import split_by_key, split_rows
from lathe.session import blocks_for


def fit_parallelism(spark: SparkSession, cap: int = 8) -> int:
    """How many model fits to run at once: the cluster's task slots, at least 2 and at most ``cap``.

    Each fit is a sequence of small Spark jobs, so a few concurrent fits keep
    the executors busy between one fit's jobs; more would only queue.
    """
    return max(2, min(cap, spark.sparkContext.defaultParallelism))


def grid(**axes: tuple[Param, Sequence]) -> list[dict[Param, object]]:
    """Parameter maps of the cross product of the axes, first axis varying slowest."""
    maps: list[dict[Param, object]] = [{}]
    for param, values in axes.values():
        maps = [{**m, param: v} for m in maps for v in values]
    return maps


@dataclass
class GridResult:
    """Scores of every candidate, the winner's index and the winner refitted on all input."""

    param_maps: list[dict[Param, object]]
    scores: list[dict[str, float | None]]
    best_index: int
    best_model: Model

    def best_value(self, param: Param):
        return self.param_maps[self.best_index][param]


def _score_all(models: list[Model], validation: DataFrame, label: str, kind: str) -> list[dict[str, float | None]]:
    """Score every candidate on the validation rows in a single aggregation."""
    scored = validation
    for i, m in enumerate(models):
        extra = {m.predictionCol: f"_cand{i}"}
        if kind == "classification":
            extra.update({m.probabilityCol: "", m.rawPredictionCol: ""})
        scored = m.copy(extra).transform(scored)
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), (F.var_pop(y) * F.count(F.lit(1))).alias("sst")]
    for i in range(len(models)):
        err = y - F.col(f"_cand{i}").cast("double")
        aggs.append(F.sum(err * err).alias(f"sse{i}"))
    row = scored.agg(*aggs).collect()[0]
    out = []
    for i in range(len(models)):
        sse, sst, n = row[f"sse{i}"], row["sst"], row["n"]
        r2 = None if not sst else 1.0 - sse / sst
        entry = {"r2": r2}
        if kind == "classification":
            entry["accuracy"] = None if not n else 1.0 - sse / n
        out.append(entry)
    return out


def grid_search(
    spark: SparkSession,
    estimator: Estimator,
    param_maps: list[dict[Param, object]],
    data: DataFrame,
    train_share: float,
    seed: int,
    key_cols: Sequence[str] | None = None,
    label: str = "label",
    kind: str = "regression",
    metric: str = "r2",
    parallelism: int = 4,
) -> GridResult:
    """Tune ``estimator`` over ``param_maps`` on one validation split of ``data``.

    ``metric`` names the score to maximise: 'r2' (of predictions, also of 0/1
    class predictions) or, for classifiers, 'accuracy'.  A candidate whose
    score is undefined ranks last.
    """
    if key_cols:
        inner, validation = split_by_key(data, key_cols, train_share, seed)
    else:
        inner, validation = split_rows(data, train_share, seed)
    inner = inner.persist(StorageLevel.MEMORY_AND_DISK)
    validation = validation.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def fit_one(i: int) -> Model:
            return estimator.fit(inner, param_maps[i])

        with ThreadPool(max(1, min(parallelism, len(param_maps)))) as pool:
            models = pool.map(fit_one, range(len(param_maps)))
        scores = _score_all(models, validation, label, kind)
    finally:
        inner.unpersist()
        validation.unpersist()
    ranked = [(-(s[metric]) if s[metric] is not None else float("inf"), i) for i, s in enumerate(scores)]
    best = min(ranked)[1]
    best_model = estimator.fit(data, param_maps[best])
    return GridResult(param_maps, scores, best, best_model)


def scores_table(spark: SparkSession, result: GridResult, columns: dict[str, Param], score_names: dict[str, str]) -> DataFrame:
    """One row per candidate: its parameter values and its validation scores (a tiny frame)."""
    rows = []
    for pm, sc in zip(result.param_maps, result.scores):
        rows.append(tuple(float(pm[p]) for p in columns.values()) + tuple(sc.get(k) for k in score_names.values()))
    schema = ", ".join([f"{c} double" for c in columns] + [f"{c} double" for c in score_names])
    return spark.createDataFrame(rows, schema)


ROWS_PER_PARTITION = 100_000
PARTITIONS_PER_SLOT = 3


def training_frame(df: DataFrame, rows: int | None = None, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Cache model inputs in partitions sized by row count.

    Iterative fits make one pass over their input per iteration, so the
    input is cached once.  Its partition count follows the data (about
    ``rows_per_partition`` rows each): large inputs spread over the whole
    cluster, while small ones are not split into tasks that cost more to
    schedule than to run.  Every task of every iteration reports to the driver,
    so there are never more than a few for each task slot.  Explicit repartitioning keeps its partition count
    under adaptive execution.  The cache is filled here, so callers can release
    what the inputs were made from.
    """
    rows = df.count() if rows is None else rows
    most = PARTITIONS_PER_SLOT * df.sparkSession.sparkContext.defaultParallelism
    partitions = min(most, blocks_for(rows, rows_per_partition))
    frame = df.repartition(partitions).persist(StorageLevel.MEMORY_AND_DISK)
    frame.count()
    return frame
