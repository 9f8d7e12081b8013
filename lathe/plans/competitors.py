"""Gym competitor jobs: gender dictionary and indicators, a least-squares
repetitions model, and k-means segmentation.

A competitor export can repeat a whole row; rows equal in ``competitor_id``
are copies, so one row per id is kept (a shuffle on the id alone, with
map-side de-duplication so a hot group of copies collapses before it moves).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.operators.clustering import centres_table, fit_kmeans, sweep
from lathe.operators.encoding import as_array, assembler, category_dictionary, fit_category_encoder, one_hot_arrays
from lathe.operators.linear import linear_regression, weights_table
from lathe.operators.metrics import regression_metrics
from lathe.operators.tuning import fit_parallelism, training_frame
from lathe.session import job_path
from lathe.sources.readers import read_table
from lathe.sources.schemas import KEYS
from lathe.sources.sinks import read_back, save_model, write_table

NUMERIC = ["age", "height", "weight"]
MODEL_COLUMNS = ["gender", "age", "height", "weight", "no_of_reps"]
SEED = 42

# Gender dictionary: levels as stored, most frequent first, ties by value.
GENDER_DICTIONARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM competitors),
c AS (SELECT gender, count(*) AS competitors FROM d WHERE gender IS NOT NULL GROUP BY gender)
SELECT gender, competitors,
       CAST(row_number() OVER (ORDER BY competitors DESC, gender) - 1 AS DOUBLE) AS gender_index
FROM c
"""


# Gender indicators per competitor: position i is 1 for the level with index i; the last level is all zeros.
GENDER_ONE_HOT_SQL = """
WITH d AS (SELECT DISTINCT * FROM competitors WHERE gender IS NOT NULL),
lv AS (SELECT gender, row_number() OVER (ORDER BY count(*) DESC, gender) - 1 AS idx, count(*) OVER () AS levels
       FROM d GROUP BY gender)
SELECT competitor_id,
       list_transform(range(levels - 1), lambda i: CASE WHEN i = idx THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)
         AS gender_vector
FROM d JOIN lv USING (gender)
"""

# Clustering features per usable competitor: gender indicators, then age, height, weight and repetitions.
FEATURES_SQL = """
WITH d AS (SELECT DISTINCT * FROM competitors
           WHERE gender IS NOT NULL AND age IS NOT NULL AND height IS NOT NULL AND weight IS NOT NULL
             AND no_of_reps IS NOT NULL),
lv AS (SELECT gender, row_number() OVER (ORDER BY count(*) DESC, gender) - 1 AS idx, count(*) OVER () AS levels
       FROM d GROUP BY gender)
SELECT competitor_id,
       list_concat(
         list_transform(range(levels - 1), lambda i: CASE WHEN i = idx THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END),
         [CAST(age AS DOUBLE), CAST(height AS DOUBLE), CAST(weight AS DOUBLE), CAST(no_of_reps AS DOUBLE)]
       ) AS features
FROM d JOIN lv USING (gender)
"""


def competitor_rows(spark: SparkSession, source: str) -> DataFrame:
    """One row per competitor id."""
    return read_table(spark, source, "competitors").dropDuplicates(KEYS["competitors"])


def usable_competitors(spark: SparkSession, source: str) -> DataFrame:
    """Competitors with every model column present."""
    return competitor_rows(spark, source).dropna(subset=MODEL_COLUMNS)


def gender_index(spark: SparkSession, source: str) -> DataFrame:
    """Gender dictionary: each stored gender value, its competitor count and its index."""
    d = category_dictionary(
        competitor_rows(spark, source), ["gender"], value_col="gender", count_col="competitors", index_col="gender_index"
    )
    return d.select("gender", "competitors", "gender_index")


def gender_one_hot(spark: SparkSession, source: str) -> DataFrame:
    """Each competitor with a gender and its indicators, the last level dropped."""
    df = competitor_rows(spark, source).where(F.col("gender").isNotNull())
    out, _ = one_hot_arrays(df, ["gender"])
    return out.select("competitor_id", "gender_vector")


def feature_frame(df: DataFrame):
    """Clustering features: gender indicators, age, height, weight, repetitions (unscaled)."""
    encoder = fit_category_encoder(df, ["gender"])
    cols = [*encoder.vector_cols(), *NUMERIC, "no_of_reps"]
    feats = assembler(cols).transform(encoder.model.transform(df))
    names = encoder.indicator_names() + NUMERIC + ["no_of_reps"]
    return feats.select("competitor_id", *MODEL_COLUMNS, "features"), names


def competitor_features(spark: SparkSession, source: str) -> DataFrame:
    """Each usable competitor's clustering features as an array of doubles."""
    feats, _ = feature_frame(usable_competitors(spark, source))
    return feats.select("competitor_id", as_array("features").alias("features"))


def fit_repetitions_model(spark: SparkSession, source: str):
    """Ordinary least squares of repetitions on gender indicators, age, height and weight."""
    df = usable_competitors(spark, source).persist(StorageLevel.MEMORY_AND_DISK)
    encoder = fit_category_encoder(df, ["gender"])
    feats = training_frame(
        assembler([*encoder.vector_cols(), *NUMERIC])
        .transform(encoder.model.transform(df))
        .withColumn("label", F.col("no_of_reps").cast("double"))
        .select("competitor_id", "label", "features")
    )
    df.unpersist()
    model = linear_regression(solver="normal").fit(feats)
    names = encoder.indicator_names() + NUMERIC
    return feats, model, names


def reps_regression(spark: SparkSession, source: str) -> DataFrame:
    """Fit repetitions by least squares and score every competitor it was fitted on.

    Writes the coefficients, the predictions and a count of competitors left
    out for missing values; returns the written predictions.
    """
    out = job_path(spark, source, "reps_regression")
    all_rows = competitor_rows(spark, source)
    feats, model, names = fit_repetitions_model(spark, source)
    try:
        write_table(weights_table(spark, model, names), f"{out}/coefficients")
        write_table(
            all_rows.agg(
                F.count(F.lit(1)).alias("competitors"),
                F.sum(F.when(F.greatest(*[F.col(c).isNull() for c in MODEL_COLUMNS]), 1).otherwise(0)).alias(
                    "left_out_for_nulls"
                ),
            ),
            f"{out}/input_counts",
        )
        preds = model.transform(feats).select("competitor_id", "label", F.col("prediction").cast("double"))
        write_table(preds, f"{out}/predictions")
    finally:
        feats.unpersist()
    return read_back(spark, f"{out}/predictions")


def reps_ols_coefficients(spark: SparkSession, source: str) -> DataFrame:
    """Intercept and weights of the repetitions model, named by feature and gender level."""
    feats, model, names = fit_repetitions_model(spark, source)
    table = weights_table(spark, model, names)
    feats.unpersist()
    return table


def reps_train_metrics(spark: SparkSession, source: str) -> DataFrame:
    """R2 and RMSE of the repetitions model on the rows it was fitted on."""
    out = job_path(spark, source, "reps_train_metrics")
    feats, model, _ = fit_repetitions_model(spark, source)
    try:
        write_table(regression_metrics(model.transform(feats)), out)
    finally:
        feats.unpersist()
    return read_back(spark, out)


def _cluster_input(spark: SparkSession, source: str):
    df = usable_competitors(spark, source).persist(StorageLevel.MEMORY_AND_DISK)
    feats, names = feature_frame(df)
    feats = training_frame(feats)
    df.unpersist()
    return feats, names


def fit_competitor_clusters(spark: SparkSession, source: str, k: int = 4, seed: int = SEED):
    """The four-cluster fit, saved with its centres; returns the features, fit and feature names."""
    feats, names = _cluster_input(spark, source)
    clustering = fit_kmeans(feats, k, seed)
    out = job_path(spark, source, "competitor_kmeans")
    save_model(clustering.model, f"{out}/model")
    write_table(centres_table(spark, clustering, names), f"{out}/centres")
    return feats, clustering, names


def competitor_kmeans(spark: SparkSession, source: str) -> DataFrame:
    """Each usable competitor's cluster in the four-cluster fit."""
    feats, clustering, _ = fit_competitor_clusters(spark, source)
    out = job_path(spark, source, "competitor_kmeans", "assignment")
    write_table(clustering.assign(feats).select("competitor_id", "cluster"), out)
    feats.unpersist()
    return read_back(spark, out)


def competitor_cluster_centers(spark: SparkSession, source: str) -> DataFrame:
    """Centre coordinates of the four-cluster fit, one row per cluster and feature."""
    feats, clustering, names = fit_competitor_clusters(spark, source)
    feats.unpersist()
    return centres_table(spark, clustering, names)


def competitor_cluster_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Competitors per cluster of the four-cluster fit."""
    feats, clustering, _ = fit_competitor_clusters(spark, source)
    out = job_path(spark, source, "competitor_cluster_sizes")
    write_table(clustering.assign(feats).groupBy("cluster").agg(F.count(F.lit(1)).alias("competitors")), out)
    feats.unpersist()
    return read_back(spark, out)


def competitor_segmentation(spark: SparkSession, source: str) -> DataFrame:
    """Sizes, cost and silhouette of k-means fits for k = 2 to 8 over cached features."""
    feats, _ = _cluster_input(spark, source)
    result = sweep(spark, feats, range(2, 9), SEED, parallelism=fit_parallelism(spark))
    out = job_path(spark, source, "competitor_segmentation")
    write_table(result, out)
    feats.unpersist()
    return read_back(spark, out)
