"""K-means clustering, cluster descriptions and a sweep over k.

Cluster numbers from MLlib are arbitrary; ``fit_kmeans`` renumbers them by
sorting the centres, so the numbering is stable for a given fit.  Centres
are model-sized (k vectors), so the renumbering map is built on the driver
and applied as a literal array lookup inside the projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Clustering:
    model: KMeansModel
    order: list[int]  # order[new] = MLlib cluster number

    def centres(self) -> list[list[float]]:
        raw = self.model.clusterCenters()
        return [raw[i].tolist() for i in self.order]

    def assign(self, df: DataFrame, out: str = "cluster") -> DataFrame:
        """Each row with its cluster number (0..k-1, by sorted centre)."""
        new_of_old = [0] * len(self.order)
        for new, old in enumerate(self.order):
            new_of_old[old] = new
        mapping = F.array(*[F.lit(v) for v in new_of_old])
        scored = self.model.transform(df)
        return scored.withColumn(out, F.element_at(mapping, F.col("prediction") + 1).cast("int")).drop("prediction")


def fit_kmeans(df: DataFrame, k: int, seed: int, features: str = "features", max_iter: int = 20, tol: float = 1e-4) -> Clustering:
    """K-means with Euclidean distance and k-means|| (parallel k-means++) seeding."""
    model = KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=tol, initMode="k-means||", featuresCol=features, distanceMeasure="euclidean"
    ).fit(df)
    centres = model.clusterCenters()
    order = sorted(range(len(centres)), key=lambda i: tuple(centres[i].tolist()))
    return Clustering(model, order)


def centres_table(spark: SparkSession, clustering: Clustering, names: Sequence[str]) -> DataFrame:
    """One row per (cluster, feature): the centre coordinate."""
    rows = [(c, n, float(v)) for c, centre in enumerate(clustering.centres()) for n, v in zip(names, centre)]
    return spark.createDataFrame(rows, "cluster int, feature string, value double")


def cost(model: KMeansModel, df: DataFrame, features: str = "features") -> float:
    """Sum of squared distances from rows to the final centre of their cluster.

    MLlib's training cost is measured before the centres move for the last time.
    """
    centres = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in model.clusterCenters()])
    own = F.element_at(centres, F.col("prediction") + 1)
    squares = F.zip_with(vector_to_array(features), own, lambda x, c: (x - c) * (x - c))
    return float(model.transform(df).agg(F.sum(F.aggregate(squares, F.lit(0.0), lambda a, x: a + x))).first()[0])


def sweep(
    spark: SparkSession, df: DataFrame, ks: Sequence[int], seed: int, features: str = "features", parallelism: int = 4
) -> DataFrame:
    """For each k: cluster sizes (descending), cost and silhouette on squared Euclidean distance.

    ``df`` should be cached by the caller; fits for different k run
    concurrently from driver threads.
    """
    evaluator = ClusteringEvaluator(featuresCol=features, metricName="silhouette", distanceMeasure="squaredEuclidean")

    def one(k: int):
        model = KMeans(k=k, seed=seed, maxIter=20, tol=1e-4, initMode="k-means||", featuresCol=features).fit(df)
        sizes = sorted((int(s) for s in model.summary.clusterSizes if s > 0), reverse=True)
        total = cost(model, df, features)
        silhouette = float(evaluator.evaluate(model.transform(df))) if len(sizes) > 1 else None
        return (int(k), sizes, total, silhouette)

    with ThreadPool(max(1, min(parallelism, len(ks)))) as pool:
        rows = pool.map(one, list(ks))
    return spark.createDataFrame(rows, "k int, sizes array<bigint>, cost double, silhouette double")
