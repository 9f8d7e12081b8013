"""Free-trial jobs: country groups, conversion labels and rates, and a
depth-3 tree and forest predicting whether a trial converts.

Trials have no key and repeated rows are separate trials, so every row
counts; the train/holdout split is Spark's seeded row sampler.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.functions.columns import EUROPEAN_COUNTRIES, KEPT_COUNTRIES, group_values, label_at_least
from lathe.functions.split import label_rows_split
from lathe.operators.encoding import as_array, assembler, category_dictionary
from lathe.operators.metrics import accuracy
from lathe.operators.tuning import training_frame
from lathe.operators.sketches import approx_quantiles, lower_median
from lathe.operators.trees import decision_tree, forest_rules, leaf_index, leaf_rules, random_forest, rule_table
from lathe.session import job_path
from lathe.sources.readers import read_table
from lathe.sources.sinks import read_back, save_model, write_table

SEED = 42
FEATURES = ["country_group", "rebill_period", "chapter_access_count", "seconds_watched"]
OUTPUT = ["split", "country_group", "rebill_period", "chapter_access_count", "seconds_watched", "label"]

# A trial's country group as a SQL CASE expression over its country code.
COUNTRY_GROUP_SQL = (
    "CASE WHEN country IN ({kept}) THEN country WHEN country IN ({eu}) THEN 'EUROPE' ELSE 'OTHER' END".format(
        kept=", ".join(f"'{c}'" for c in KEPT_COUNTRIES), eu=", ".join(f"'{c}'" for c in EUROPEAN_COUNTRIES)
    )
)

# Group of every distinct country value (NULL included) with its trials.
COUNTRY_GROUPS_SQL = f"""
SELECT country, {COUNTRY_GROUP_SQL} AS country_group, count(*) AS trials FROM free_trials GROUP BY country
"""

# Every trial with its conversion label.
CONVERSION_LABELS_SQL = """
SELECT country, rebill_period, payments_made, chapter_access_count, seconds_watched,
       CASE WHEN payments_made >= 1 THEN 1 ELSE 0 END AS label
FROM free_trials
"""

# Group indices by trials descending, ties by name.
GROUP_DECODE_SQL = f"""
WITH g AS (SELECT {COUNTRY_GROUP_SQL} AS country_group, count(*) AS trials FROM free_trials GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY trials DESC, country_group) - 1 AS DOUBLE) AS country_index,
       country_group, trials
FROM g
"""

# Trials, conversions, conversion rate and lower median of chapters per group.
CONVERSION_BY_GROUP_SQL = f"""
WITH t AS (SELECT {COUNTRY_GROUP_SQL} AS country_group, payments_made, chapter_access_count FROM free_trials),
h AS (SELECT country_group, chapter_access_count AS v, count(*) AS n FROM t GROUP BY 1, 2),
c AS (SELECT country_group, v, sum(n) OVER (PARTITION BY country_group ORDER BY v) AS cum,
             sum(n) OVER (PARTITION BY country_group) AS total FROM h),
m AS (SELECT country_group, CAST(min(v) AS INTEGER) AS median_chapters FROM c WHERE cum * 2 >= total GROUP BY 1),
a AS (SELECT country_group, count(*) AS trials, sum(CASE WHEN payments_made >= 1 THEN 1 ELSE 0 END) AS converted
      FROM t GROUP BY 1)
SELECT a.country_group, trials, converted, CAST(converted AS DOUBLE) / trials AS conversion_rate, median_chapters
FROM a JOIN m USING (country_group)
"""

# Model inputs of every trial with a watch time: group index and three numbers, with the label.
FEATURE_VECTORS_SQL = f"""
WITH t AS (SELECT {COUNTRY_GROUP_SQL} AS country_group, * FROM free_trials WHERE seconds_watched IS NOT NULL),
g AS (SELECT country_group, row_number() OVER (ORDER BY count(*) DESC, country_group) - 1 AS idx
      FROM t GROUP BY country_group)
SELECT [CAST(idx AS DOUBLE), CAST(rebill_period AS DOUBLE), CAST(chapter_access_count AS DOUBLE),
        CAST(seconds_watched AS DOUBLE)] AS features,
       CASE WHEN payments_made >= 1 THEN 1 ELSE 0 END AS label
FROM t JOIN g USING (country_group)
"""


def trials(spark: SparkSession, source: str) -> DataFrame:
    """Every trial row with its country group and conversion label."""
    return read_table(spark, source, "free_trials").withColumns(
        {"country_group": group_values("country"), "label": label_at_least("payments_made", 1)}
    )


def trial_country_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group of each distinct country value (NULL as one value) and its number of trials."""
    df = read_table(spark, source, "free_trials")
    return df.groupBy("country").agg(F.count(F.lit(1)).alias("trials")).select(
        "country", group_values("country").alias("country_group"), "trials"
    )


def conversion_labels(spark: SparkSession, source: str) -> DataFrame:
    """Every trial with label 1 when at least one payment followed it."""
    df = read_table(spark, source, "free_trials")
    return df.withColumn("label", label_at_least("payments_made", 1))


def country_group_decode(spark: SparkSession, source: str) -> DataFrame:
    """Country-group indices (most trials first) with the group each decodes to."""
    d = category_dictionary(
        trials(spark, source), ["country_group"], value_col="country_group", count_col="trials", index_col="country_index"
    )
    return d.select("country_index", "country_group", "trials")


def trial_conversion_by_group(spark: SparkSession, source: str) -> DataFrame:
    """Trials, conversions, conversion rate and lower median of chapters opened per country group."""
    df = trials(spark, source)
    rates = df.groupBy("country_group").agg(
        F.count(F.lit(1)).alias("trials"), F.sum("label").cast("bigint").alias("converted")
    )
    medians = lower_median(df, "country_group", "chapter_access_count", "median_chapters")
    return rates.join(medians, "country_group").select(
        "country_group",
        "trials",
        "converted",
        (F.col("converted") / F.col("trials")).alias("conversion_rate"),
        F.col("median_chapters").cast("int"),
    )


def trial_watch_quantiles_approx(spark: SparkSession, source: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of seconds watched per country group."""
    q = approx_quantiles(
        trials(spark, source), "country_group", "seconds_watched", [0.25, 0.5, 0.75, 0.9], ["p25", "p50", "p75", "p90"]
    )
    return q.withColumnRenamed("count", "trials")


def usable_trials(spark: SparkSession, source: str) -> DataFrame:
    """Trials with a recorded watch time."""
    return trials(spark, source).where(F.col("seconds_watched").isNotNull())


def _indexed(df: DataFrame):
    indexer = StringIndexer(inputCol="country_group", outputCol="country_index", stringOrderType="frequencyDesc").fit(df)
    feats = assembler(["country_index", "rebill_period", "chapter_access_count", "seconds_watched"]).transform(
        indexer.transform(df)
    )
    return feats, list(indexer.labels)


def trial_feature_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Model inputs of every trial with a watch time: [group index, period, chapters, seconds] and label."""
    feats, _ = _indexed(usable_trials(spark, source))
    return feats.select(as_array("features").alias("features"), F.col("label").cast("int"))


def _split_features(spark: SparkSession, source: str):
    rows = label_rows_split(usable_trials(spark, source), 0.8, SEED).persist(StorageLevel.MEMORY_AND_DISK)
    feats, labels = _indexed(rows)
    feats = training_frame(feats.withColumn("label", F.col("label").cast("double")))
    rows.unpersist()
    return feats, labels


def _fit_tree(spark: SparkSession, source: str):
    feats, labels = _split_features(spark, source)
    model = decision_tree(max_bins=max(32, len(labels)), seed=SEED).fit(feats.where(F.col("split") == "train"))
    return feats, labels, model


def _fit_forest(spark: SparkSession, source: str, feats: DataFrame, labels):
    return random_forest(max_bins=max(32, len(labels)), seed=SEED).fit(feats.where(F.col("split") == "train"))


def trial_decision_tree(spark: SparkSession, source: str) -> DataFrame:
    """Depth-3 tree fitted on an 80% split; every usable trial with its side and prediction."""
    out = job_path(spark, source, "trial_decision_tree")
    feats, _, model = _fit_tree(spark, source)
    try:
        save_model(model, f"{out}/model")
        write_table(model.transform(feats).select(*OUTPUT, "prediction").withColumn("label", F.col("label").cast("int")), f"{out}/scored")
    finally:
        feats.unpersist()
    return read_back(spark, f"{out}/scored")


def trial_random_forest(spark: SparkSession, source: str) -> DataFrame:
    """Forest of 20 depth-3 trees fitted on an 80% split; every usable trial with probability and prediction."""
    out = job_path(spark, source, "trial_random_forest")
    feats, labels = _split_features(spark, source)
    try:
        model = _fit_forest(spark, source, feats, labels)
        save_model(model, f"{out}/model")
        scored = model.transform(feats).select(
            *OUTPUT, vector_to_array(F.col("probability"))[1].alias("probability"), "prediction"
        ).withColumn("label", F.col("label").cast("int"))
        write_table(scored, f"{out}/scored")
    finally:
        feats.unpersist()
    return read_back(spark, f"{out}/scored")


def _rules(spark: SparkSession, source: str, feats: DataFrame, labels, model) -> DataFrame:
    rules = leaf_rules(spark, model, job_path(spark, source, "trial_tree_rules", "tree"), FEATURES, {0: labels})
    cols = [F.col("country_index"), F.col("rebill_period"), F.col("chapter_access_count"), F.col("seconds_watched")]
    return rule_table(feats.where(F.col("split") == "train"), rules, cols)


def trial_tree_rules(spark: SparkSession, source: str) -> DataFrame:
    """The depth-3 conversion tree as leaf rules with training rows and conversions per leaf."""
    feats, labels, model = _fit_tree(spark, source)
    out = job_path(spark, source, "trial_tree_rules", "rules")
    try:
        write_table(_rules(spark, source, feats, labels, model), out)
    finally:
        feats.unpersist()
    return read_back(spark, out)


def trial_conversion_trees(spark: SparkSession, source: str) -> DataFrame:
    """Holdout accuracy of the depth-3 tree and of the 20-tree forest on the same split.

    Writes the group dictionary and the tree's leaf rules.
    """
    out = job_path(spark, source, "trial_conversion_trees")
    feats, labels = _split_features(spark, source)
    try:
        train = feats.where(F.col("split") == "train")
        bins = max(32, len(labels))
        estimators = [decision_tree(max_bins=bins, seed=SEED), random_forest(max_bins=bins, seed=SEED)]
        with ThreadPool(2) as pool:
            tree, forest = pool.map(lambda est: est.fit(train), estimators)
        write_table(
            spark.createDataFrame([(float(i), g) for i, g in enumerate(labels)], "country_index double, country_group string"),
            f"{out}/group_dictionary",
        )
        write_table(_rules(spark, source, feats, labels, tree), f"{out}/tree_rules")
        holdout = feats.where(F.col("split") == "holdout")
        t = accuracy(tree.transform(holdout)).withColumn("model", F.lit("decision_tree"))
        f = accuracy(forest.transform(holdout)).withColumn("model", F.lit("random_forest"))
        write_table(t.unionByName(f).select("model", F.col("n").alias("n_holdout"), "accuracy"), f"{out}/report")
    finally:
        feats.unpersist()
    return read_back(spark, f"{out}/report")


def _importances(spark: SparkSession, model, model_name: str) -> DataFrame:
    """One row per feature: its share of the model's total impurity decrease (1 in all, 0 each for a tree without splits)."""
    weights = model.featureImportances.toArray().tolist()
    rows = [(model_name, name, float(w)) for name, w in zip(FEATURES, weights)]
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def trial_forest_importances(spark: SparkSession, source: str) -> DataFrame:
    """Importance of each conversion feature in the 20-tree forest, named by feature.

    Importances are the forest's mean impurity decrease per feature,
    normalised to sum to 1; they show which trial signals the forest relies
    on, the table form of reading the printed trees.
    """
    feats, labels = _split_features(spark, source)
    try:
        forest = _fit_forest(spark, source, feats, labels)
    finally:
        feats.unpersist()
    return _importances(spark, forest, "random_forest")


def trial_tree_importances(spark: SparkSession, source: str) -> DataFrame:
    """Importance of each conversion feature in the depth-3 tree, named by feature."""
    feats, _, tree = _fit_tree(spark, source)
    feats.unpersist()
    return _importances(spark, tree, "decision_tree")


# Conversion per billing period and country group, with each pair's share of all trials.
CONVERSION_BY_PERIOD_SQL = f"""
SELECT rebill_period, {COUNTRY_GROUP_SQL} AS country_group, count(*) AS trials,
       CAST(sum(CASE WHEN payments_made >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS converted,
       avg(CASE WHEN payments_made >= 1 THEN 1.0 ELSE 0.0 END) AS conversion_rate,
       count(*) / (SELECT count(*) FROM free_trials) AS trial_share
FROM free_trials GROUP BY 1, 2
"""


def trial_conversion_by_period(spark: SparkSession, source: str) -> DataFrame:
    """Trials, conversions, conversion rate and share of all trials per billing period and country group."""
    counts = trials(spark, source).groupBy("rebill_period", "country_group").agg(
        F.count(F.lit(1)).alias("trials"), F.sum("label").cast("bigint").alias("converted")
    )
    total = F.sum("trials").over(Window.partitionBy())
    return counts.select(
        "rebill_period", "country_group", "trials", "converted",
        (F.col("converted") / F.col("trials")).alias("conversion_rate"), (F.col("trials") / total).alias("trial_share"),
    )


def trial_forest_rules(spark: SparkSession, source: str) -> DataFrame:
    """The 20-tree conversion forest as leaf rules, one row per tree and leaf, with the training rows that satisfy each."""
    out = job_path(spark, source, "trial_forest_rules")
    feats, labels = _split_features(spark, source)
    try:
        forest = _fit_forest(spark, source, feats, labels)
        rules = forest_rules(spark, forest, f"{out}/forest", FEATURES, {0: labels})
        cols = [F.col("country_index"), F.col("rebill_period"), F.col("chapter_access_count"), F.col("seconds_watched")]
        reached = F.array(*[F.struct(F.lit(t).alias("tree"), leaf_index(r, cols).alias("leaf")) for t, r in rules.items()])
        rows = feats.where(F.col("split") == "train").select(F.col("label").cast("int").alias("y"), F.explode(reached).alias("at"))
        counts = rows.groupBy("at.tree", "at.leaf").agg(F.count(F.lit(1)).alias("rows"), F.sum("y").alias("positives"))
        text = [(t, i, leaf[0], float(leaf[2])) for t, r in rules.items() for i, leaf in enumerate(r)]
        table = spark.createDataFrame(text, "tree int, leaf int, rule string, probability double").join(counts, ["tree", "leaf"], "left")
        write_table(table.fillna(0, ["rows", "positives"]).select("tree", "leaf", "rule", "rows", "positives", "probability"), f"{out}/rules")
    finally:
        feats.unpersist()
    return read_back(spark, f"{out}/rules")
