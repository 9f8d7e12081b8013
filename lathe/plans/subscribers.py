"""Subscriber observation jobs: cleaning and labelling, naive baselines,
category dictionaries, correlations, a tuned next-month views forecast and a
tuned logistic churn classifier with batch scoring.

An observation is identified by (subscriber_id, observation_date); rows
equal in that key are exact copies, so de-duplication shuffles on the key.
Model inputs are active observations (cancellation flag false), with missing
view counts and first-subscription flags read as 0.
"""

from __future__ import annotations

from datetime import date
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.functions.columns import fill_zero, keep_false, label_not_positive, month_of
from lathe.functions.split import label_split
from lathe.operators.encoding import assembler, category_dictionary, fit_category_encoder
from lathe.operators.linear import linear_regression, logistic_regression, weights_table
from lathe.operators.metrics import binary_summary, class_rates, confusion_matrix, regression_metrics
from lathe.operators.profile import correlation_matrix
from lathe.operators.ranking import equal_groups, in_ranges
from lathe.operators.tuning import fit_parallelism, grid, grid_search, scores_table, training_frame
from lathe.session import content_tag, job_path
from lathe.sources.readers import read_table
from lathe.sources.schemas import KEYS
from lathe.sources.sinks import read_back, save_model, write_partitions, write_table

KEY = KEYS["chapter_views"]
SEED = 42
INNER_SEED = 43
VIEW_COUNTS = ["all_time_views", "last_month_views", "next_month_views"]
FILLED = ["first_sub", *VIEW_COUNTS]
NUMERIC = ["first_sub", "age", "all_time_views", "last_month_views"]
CATEGORIES = ["payment_method_type", "country", "rebill_period_in_months"]
REG_PARAMS = [0.001, 0.01, 0.1, 0.3, 0.5, 0.7, 1.0]
ELASTIC_NET = [0.0, 0.5, 1.0]
CORRELATED = ["age", "first_sub", "all_time_views", "last_month_views", "next_month_views", "rebill_period_in_months"]

_ACTIVE_DISTINCT = "(SELECT DISTINCT * FROM chapter_views WHERE is_cancelled = false)"

# Active observations, every column but the flag.
ACTIVE_SQL = """
SELECT subscriber_id, observation_date, first_sub, age, all_time_views, last_month_views, next_month_views,
       payment_method_type, country, rebill_period_in_months
FROM chapter_views WHERE is_cancelled = false
"""

# Missing counts and first-subscription flags read as 0.
FILL_SQL = """
SELECT subscriber_id, observation_date, coalesce(first_sub, 0) AS first_sub,
       coalesce(all_time_views, 0) AS all_time_views, coalesce(last_month_views, 0) AS last_month_views,
       coalesce(next_month_views, 0) AS next_month_views
FROM chapter_views
"""

# Churn label: 1 unless next month's views are above 0.
CHURN_LABEL_SQL = """
SELECT subscriber_id, observation_date, CASE WHEN next_month_views > 0 THEN 0 ELSE 1 END AS label
FROM chapter_views
"""

# Naive forecast 'next month equals last month' on distinct active observations.
USAGE_BASELINE_SQL = f"""
WITH r AS (SELECT CAST(coalesce(next_month_views, 0) AS DOUBLE) AS y,
                  CAST(coalesce(last_month_views, 0) AS DOUBLE) AS p FROM {_ACTIVE_DISTINCT})
SELECT count(*) AS n, 1 - sum((y - p) * (y - p)) / NULLIF(var_pop(y) * count(*), 0) AS r2,
       sqrt(sum((y - p) * (y - p)) / count(*)) AS rmse
FROM r
"""

_BASELINE_ROWS = f"""
WITH r AS (SELECT CASE WHEN next_month_views > 0 THEN 0 ELSE 1 END AS label,
                  CASE WHEN last_month_views > 0 THEN 0 ELSE 1 END AS prediction FROM {_ACTIVE_DISTINCT})
"""

# Confusion matrix of the no-views-last-month churn rule.
BASELINE_CONFUSION_SQL = _BASELINE_ROWS + "SELECT label, prediction, count(*) AS count FROM r GROUP BY label, prediction"

# True- and false-positive rate per label of the churn rule.
BASELINE_CLASS_RATES_SQL = _BASELINE_ROWS + """,
l AS (SELECT DISTINCT label AS l FROM r)
SELECT l AS label,
       CAST(sum(CASE WHEN prediction = l AND label = l THEN 1 ELSE 0 END) AS DOUBLE)
         / NULLIF(sum(CASE WHEN label = l THEN 1 ELSE 0 END), 0) AS true_positive_rate,
       CAST(sum(CASE WHEN prediction = l AND label <> l THEN 1 ELSE 0 END) AS DOUBLE)
         / NULLIF(sum(CASE WHEN label <> l THEN 1 ELSE 0 END), 0) AS false_positive_rate
FROM l, r GROUP BY l
"""

# Accuracy, recall, precision and TPR1 / (TPR1 + FPR0) of the churn rule.
BASELINE_RECALL_PRECISION_SQL = _BASELINE_ROWS + """,
c AS (SELECT count(*) AS n,
             sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS tp,
             sum(CASE WHEN label = 0 AND prediction = 0 THEN 1 ELSE 0 END) AS tn,
             sum(CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END) AS fp,
             sum(CASE WHEN label = 1 AND prediction <> 1 THEN 1 ELSE 0 END) AS fn,
             sum(CASE WHEN label <> 0 AND prediction = 0 THEN 1 ELSE 0 END) AS fp0,
             sum(CASE WHEN label <> 0 THEN 1 ELSE 0 END) AS not0 FROM r),
m AS (SELECT *, CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) AS tpr1, CAST(fp0 AS DOUBLE) / NULLIF(not0, 0) AS fpr0 FROM c)
SELECT n, CAST(tp + tn AS DOUBLE) / NULLIF(n, 0) AS accuracy, tpr1 AS recall,
       CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0) AS precision, tpr1 / NULLIF(tpr1 + fpr0, 0) AS likelihood_ratio
FROM m
"""

# Dictionaries of payment method and country over distinct observations.
CATEGORY_DICTIONARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM chapter_views),
l AS (SELECT 'payment_method_type' AS column_name, payment_method_type AS value FROM d
      UNION ALL SELECT 'country', country FROM d),
c AS (SELECT column_name, value, count(*) AS rows FROM l WHERE value IS NOT NULL GROUP BY column_name, value)
SELECT column_name, value, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1 AS DOUBLE) AS category_index
FROM c
"""

# Dictionary of billing-period codes, ties by the code's text.
REBILL_DICTIONARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM chapter_views),
c AS (SELECT rebill_period_in_months AS code, count(*) AS rows FROM d
      WHERE rebill_period_in_months IS NOT NULL GROUP BY rebill_period_in_months)
SELECT code, rows, CAST(row_number() OVER (ORDER BY rows DESC, CAST(code AS VARCHAR)) - 1 AS DOUBLE) AS code_index
FROM c
"""


def _corr_matrix_sql() -> str:
    def val(c: str) -> str:
        return f"coalesce(CAST({c} AS DOUBLE), 0)" if c in VIEW_COUNTS else f"CAST({c} AS DOUBLE)"

    parts = []
    for a in CORRELATED:
        for b in CORRELATED:
            both = f"{val(a)} IS NOT NULL AND {val(b)} IS NOT NULL"
            x, y = f"CASE WHEN {both} THEN {val(a)} END", f"CASE WHEN {both} THEN {val(b)} END"
            r = f"covar_pop({x}, {y}) / NULLIF(sqrt(var_pop({x}) * var_pop({y})), 0)"
            parts.append(
                f"SELECT '{a}' AS column_1, '{b}' AS column_2, "
                f"CASE WHEN {r} IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, {r})) END AS corr, "
                f"count(CASE WHEN {both} THEN 1 END) AS n FROM chapter_views"
            )
    return "\nUNION ALL\n".join(parts)


# Pairwise-complete correlation matrix, missing view counts read as 0.
CORRELATION_MATRIX_SQL = _corr_matrix_sql()


def observations(spark: SparkSession, source: str) -> DataFrame:
    """Every observation row, copies included."""
    return read_table(spark, source, "chapter_views")


def active_distinct(spark: SparkSession, source: str) -> DataFrame:
    """Distinct active observations with missing counts and first-subscription flags as 0."""
    df = keep_false(observations(spark, source), "is_cancelled").dropDuplicates(KEY)
    return fill_zero(df, FILLED)


def active_subscribers(spark: SparkSession, source: str) -> DataFrame:
    """Observations whose cancellation flag is false (true or NULL flags are dropped)."""
    return keep_false(observations(spark, source), "is_cancelled").drop("is_cancelled")


def fill_view_counts(spark: SparkSession, source: str) -> DataFrame:
    """Every observation with missing view counts and first-subscription flags as 0."""
    df = fill_zero(observations(spark, source), FILLED)
    return df.select(*KEY, *FILLED)


def churn_labels(spark: SparkSession, source: str) -> DataFrame:
    """Every observation labelled 1 when nothing was watched next month (NULL counts as nothing)."""
    return observations(spark, source).select(*KEY, label_not_positive("next_month_views").alias("label"))


def usage_baseline_metrics(spark: SparkSession, source: str) -> DataFrame:
    """R2 and RMSE of forecasting next month's views as last month's, on active observations."""
    df = active_distinct(spark, source)
    return regression_metrics(df, "next_month_views", "last_month_views")


def _baseline_rows(spark: SparkSession, source: str) -> DataFrame:
    return active_distinct(spark, source).select(
        label_not_positive("next_month_views").alias("label"),
        label_not_positive("last_month_views").alias("prediction"),
    )


def churn_baseline_confusion(spark: SparkSession, source: str) -> DataFrame:
    """Confusion matrix of 'no views last month means no views next month'."""
    return confusion_matrix(_baseline_rows(spark, source))


def churn_baseline_class_rates(spark: SparkSession, source: str) -> DataFrame:
    """True- and false-positive rate per label of the no-views-last-month rule."""
    return class_rates(confusion_matrix(_baseline_rows(spark, source)))


def churn_baseline_recall_precision(spark: SparkSession, source: str) -> DataFrame:
    """Accuracy, recall, precision and the positive likelihood ratio of the no-views-last-month rule."""
    return binary_summary(_baseline_rows(spark, source))


def subscriber_category_dictionary(spark: SparkSession, source: str) -> DataFrame:
    """Dictionaries of payment method and country over distinct observations, in one aggregation."""
    df = observations(spark, source).dropDuplicates(KEY)
    return category_dictionary(df, ["payment_method_type", "country"])


def rebill_code_dictionary(spark: SparkSession, source: str) -> DataFrame:
    """Dictionary of billing-period codes; count ties broken by the code's text."""
    df = observations(spark, source).dropDuplicates(KEY)
    d = category_dictionary(df, ["rebill_period_in_months"], value_col="code", index_col="code_index")
    return d.select(F.col("code").cast("int"), "rows", "code_index")


def subscriber_correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Pearson matrix of numeric columns; view counts NULL as 0, other NULLs skipped pairwise."""
    return correlation_matrix(observations(spark, source), CORRELATED, nulls="pairwise", zero_fill=VIEW_COUNTS)


def usage_ridge_fit(spark: SparkSession, source: str) -> DataFrame:
    """Ridge regression (penalty 0.1, standardised) of next month's views on four numeric features."""
    df = active_distinct(spark, source).where(F.col("age").isNotNull())
    feats = assembler(NUMERIC).transform(df).withColumn("label", F.col("next_month_views").cast("double"))
    model = linear_regression(reg_param=0.1, elastic_net=0.0, solver="normal").fit(feats)
    return weights_table(spark, model, NUMERIC)


def model_rows(spark: SparkSession, source: str) -> DataFrame:
    """Distinct active observations usable by the forecast and churn models."""
    return active_distinct(spark, source).dropna(subset=["age", *CATEGORIES])


def _features(df: DataFrame, encoder=None):
    encoder = encoder or fit_category_encoder(df, CATEGORIES)
    pipeline = PipelineModel(stages=[*encoder.model.stages, assembler(NUMERIC + encoder.vector_cols())])
    return pipeline, NUMERIC + encoder.indicator_names()


def _prepared(spark: SparkSession, source: str, label: str):
    df = model_rows(spark, source)
    df = df.withColumn(
        "label",
        F.col("next_month_views").cast("double") if label == "views" else label_not_positive("next_month_views").cast("double"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pipeline, names = _features(df)
        feats = training_frame(label_split(pipeline.transform(df), KEY, 0.9, SEED).select(*KEY, "split", "label", "features"))
    finally:
        df.unpersist()
    return feats, pipeline, names


def _usage_tuned(spark: SparkSession, source: str):
    feats, pipeline, names = _prepared(spark, source, "views")
    est = linear_regression()
    maps = grid(reg=(est.regParam, REG_PARAMS), enet=(est.elasticNetParam, ELASTIC_NET))
    train = feats.where(F.col("split") == "train")
    result = grid_search(spark, est, maps, train, 0.9, INNER_SEED, key_cols=KEY, parallelism=fit_parallelism(spark))
    return feats, pipeline, names, est, result


def usage_grid_scores(spark: SparkSession, source: str) -> DataFrame:
    """Validation R2 of each of the 21 elastic-net forecast candidates."""
    feats, _, _, est, result = _usage_tuned(spark, source)
    feats.unpersist()
    return scores_table(
        spark, result, {"reg_param": est.regParam, "elastic_net_param": est.elasticNetParam}, {"validation_r2": "r2"}
    )


def usage_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Tuned 7x3 elastic-net forecast of next month's views: best parameters and both sides' metrics.

    Writes the best model's coefficients and the holdout predictions whose
    label is not 0.
    """
    from lathe.plans.houses import _metrics_row

    out = job_path(spark, source, "usage_forecast")
    feats, _, names, est, result = _usage_tuned(spark, source)
    try:
        scored = result.best_model.transform(feats)
        write_table(weights_table(spark, result.best_model, names), f"{out}/coefficients")
        write_table(
            scored.where((F.col("split") == "holdout") & (F.col("label") != 0)).select(*KEY, "label", "prediction"),
            f"{out}/holdout_predictions",
        )
        report = _metrics_row(spark, result, est, regression_metrics(scored, by=["split"]))
        write_table(report, f"{out}/report")
    finally:
        feats.unpersist()
    return read_back(spark, f"{out}/report")


def _churn_tuned(spark: SparkSession, source: str):
    feats, pipeline, names = _prepared(spark, source, "churn")
    est = logistic_regression()
    maps = grid(reg=(est.regParam, REG_PARAMS), enet=(est.elasticNetParam, ELASTIC_NET))
    train = feats.where(F.col("split") == "train")
    result = grid_search(
        spark, est, maps, train, 0.9, INNER_SEED, key_cols=KEY, kind="classification", parallelism=fit_parallelism(spark)
    )
    model = PipelineModel(stages=[*pipeline.stages, result.best_model])
    save_model(model, _churn_model_path(spark, source))
    return feats, model, names, est, result


def churn_grid_scores(spark: SparkSession, source: str) -> DataFrame:
    """Validation R2 of 0/1 predictions and accuracy of each of the 21 logistic churn candidates."""
    feats, _, _, est, result = _churn_tuned(spark, source)
    feats.unpersist()
    return scores_table(
        spark,
        result,
        {"reg_param": est.regParam, "elastic_net_param": est.elasticNetParam},
        {"validation_r2": "r2", "validation_accuracy": "accuracy"},
    )


def churn_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Tuned logistic churn model: best parameters, accuracy on both sides, holdout recall and precision.

    Writes the holdout confusion matrix and the per-label rates.
    """
    out = job_path(spark, source, "churn_classifier")
    feats, _, _, est, result = _churn_tuned(spark, source)
    try:
        scored = result.best_model.transform(feats).select("split", "label", "prediction")
        write_table(scored, f"{out}/scored")
        scored = read_back(spark, f"{out}/scored")
        holdout = scored.where(F.col("split") == "holdout")
        confusion = confusion_matrix(holdout)
        write_table(confusion, f"{out}/holdout_confusion")
        write_table(class_rates(read_back(spark, f"{out}/holdout_confusion")), f"{out}/holdout_class_rates")
        train_acc = scored.where(F.col("split") == "train").agg(
            F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("a")
        ).collect()[0]["a"]
        s = binary_summary(holdout).collect()[0]
        row = (
            float(result.best_value(est.regParam)),
            float(result.best_value(est.elasticNetParam)),
            s["n"],
            train_acc,
            s["accuracy"],
            s["recall"],
            s["precision"],
        )
    finally:
        feats.unpersist()
    return spark.createDataFrame(
        [row],
        "reg_param double, elastic_net_param double, n_holdout bigint, train_accuracy double, "
        "holdout_accuracy double, recall double, precision double",
    )


def churn_logistic_fit(spark: SparkSession, source: str) -> DataFrame:
    """Weights of one logistic churn model (regParam 0.001, no L1 part) on all usable observations."""
    df = model_rows(spark, source).withColumn("label", label_not_positive("next_month_views").cast("double"))
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    pipeline, names = _features(df)
    feats = training_frame(pipeline.transform(df).select("label", "features"))
    df.unpersist()
    try:
        model = logistic_regression(reg_param=0.001, elastic_net=0.0).fit(feats)
    finally:
        feats.unpersist()
    return weights_table(spark, model, names)


def _churn_model_path(spark: SparkSession, source: str) -> str:
    tag = content_tag(read_table(spark, source, "chapter_views"))
    return job_path(spark, source, "churn_model", spark.sparkContext.applicationId, tag)


def churn_model(spark: SparkSession, source: str) -> PipelineModel:
    """The saved churn pipeline (encoders, assembler, tuned model); tuned and saved first if absent.

    Saved models are kept per Spark application, so a run never picks up a
    model fitted by other code on other data.
    """
    path = _churn_model_path(spark, source)
    try:
        return PipelineModel.load(path)
    except AnalysisException:  # nothing is saved there yet
        feats, model, _, _, _ = _churn_tuned(spark, source)
        feats.unpersist()
        return PipelineModel.load(path)


def score_churn(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Churn probability and 0/1 prediction (probability above 0.5) per observation."""
    scored = model.transform(rows)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(*KEY, prob.alias("probability"), (prob > 0.5).cast("int").alias("prediction"))


def prepare_for_scoring(df: DataFrame) -> DataFrame:
    """Active observations with counts filled and age and categories present, as the model expects."""
    df = fill_zero(keep_false(df, "is_cancelled"), FILLED)
    return df.dropna(subset=["age", *CATEGORIES])


def churn_scoring_batch(spark: SparkSession, source: str) -> DataFrame:
    """Score every usable active observation with the saved churn model; write by observation month."""
    model = churn_model(spark, source)
    rows = prepare_for_scoring(observations(spark, source)).dropDuplicates(KEY)
    out = job_path(spark, source, "churn_scoring_batch")
    scored = score_churn(model, rows).withColumn("observation_month", month_of("observation_date"))
    write_partitions(scored, out, ["observation_month"], spread_by=["subscriber_id"])
    return read_back(spark, out).join(rows.select(*KEY), KEY, "left_semi").select(*KEY, "probability", "prediction")


def churn_holdout_confusion(spark: SparkSession, source: str) -> DataFrame:
    """Confusion matrix of the tuned churn classifier on its holdout: rows per (label, prediction) that occur."""
    churn_classifier(spark, source)
    confusion = read_back(spark, f"{job_path(spark, source, 'churn_classifier')}/holdout_confusion")
    return confusion.select(F.col("label").cast("int"), F.col("prediction").cast("int"), "count")


def usage_forecast_coefficients(spark: SparkSession, source: str) -> DataFrame:
    """Intercept and named weights of the tuned next-month views forecast (its best candidate, refitted)."""
    usage_forecast(spark, source)
    return read_back(spark, f"{job_path(spark, source, 'usage_forecast')}/coefficients")


def churn_classifier_coefficients(spark: SparkSession, source: str) -> DataFrame:
    """Intercept and named weights of the tuned churn classifier, on the log-odds of watching nothing next month."""
    feats, _, names, _, result = _churn_tuned(spark, source)
    feats.unpersist()
    return weights_table(spark, result.best_model, names)


def churn_gain_deciles(spark: SparkSession, source: str) -> DataFrame:
    """Holdout observations in ten equal groups by churn risk, and the share of churners reached from the top.

    Tells how many churners a campaign meets that starts with the riskiest subscribers.
    """
    out = job_path(spark, source, "churn_gain_deciles")
    order = [F.col("probability").desc(), *KEY]
    feats, _, _, _, result = _churn_tuned(spark, source)
    try:
        scored = result.best_model.transform(feats.where(F.col("split") == "holdout"))
        ranged = in_ranges(scored.select(*KEY, "label", vector_to_array("probability")[1].alias("probability")), order)
        write_table(ranged, out)
    finally:
        feats.unpersist()
    groups = equal_groups(read_back(spark, out, ranged.schema), order, 10, "decile").groupBy("decile").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("churners"), F.min("probability").alias("min_probability")
    )
    reached, everyone = F.sum("churners").over(Window.orderBy("decile")), F.sum("churners").over(Window.partitionBy())
    return groups.select(
        "decile", "rows", "churners", (F.col("churners") / F.col("rows")).alias("churn_rate"), "min_probability",
        F.try_divide(reached, everyone).alias("captured"),
    )


def churn_monthly_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Replay the churn model: for each month, fit on all earlier months and score the month.

    Category levels are learned from the earlier months too.  A month without churners or without others before it has no row.
    """
    rows = model_rows(spark, source).select(
        *NUMERIC, *CATEGORIES, label_not_positive("next_month_views").cast("double").alias("label"),
        F.trunc("observation_date", "month").alias("month"),
    )
    rows = training_frame(rows)
    months = rows.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("churners"))
    replayed, n, churners = [], 0, 0
    for month in months.orderBy("month").collect():
        if 0 < churners < n:
            replayed.append((month["month"], n))
        n, churners = n + month["rows"], churners + month["churners"]

    def replay(task: tuple[date, int]) -> tuple:
        month, n_train = task
        past = rows.where(F.col("month") < F.lit(month))
        pipeline, _ = _features(past)
        model = logistic_regression(reg_param=0.001, elastic_net=0.0).fit(pipeline.transform(past).select("label", "features"))
        scored = model.transform(pipeline.transform(rows.where(F.col("month") == F.lit(month))))
        scored = scored.select((F.col("label") == 1).alias("churned"), vector_to_array("probability")[1].alias("p"))
        report = scored.selectExpr(
            "count(*)", "count_if(churned)", "avg(p)", "avg(double(churned = (p > 0.5)))",
            "try_divide(count_if(churned AND p > 0.5), count_if(churned))", "try_divide(count_if(churned AND p > 0.5), count_if(p > 0.5))",
        )
        return (month, n_train, *report.first())

    try:
        with ThreadPool(fit_parallelism(spark)) as pool:
            reports = pool.map(replay, replayed, chunksize=1)
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        reports, "month date, n_train bigint, n_scored bigint, churners bigint, mean_probability double, accuracy double, "
        "recall double, precision double"
    )


# Per cohort of first observed months: subscribers observed and active in each later month.
RETENTION_SQL = """
WITH rows AS (SELECT subscriber_id, date_trunc('month', observation_date) AS month, is_cancelled FROM chapter_views),
first AS (SELECT subscriber_id, min(month) AS cohort FROM rows GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM first GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort_month,
       CAST((year(month) - year(cohort)) * 12 + month(month) - month(cohort) AS INT) AS months_since,
       n AS cohort_size, count(DISTINCT subscriber_id) AS observed,
       count(DISTINCT CASE WHEN NOT is_cancelled THEN subscriber_id END) AS active,
       count(DISTINCT CASE WHEN NOT is_cancelled THEN subscriber_id END) / n AS retention
FROM rows JOIN first USING (subscriber_id) JOIN sizes USING (cohort) GROUP BY cohort, month, n
"""


def subscriber_retention_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """How many subscribers of each cohort (month first observed) are observed and active in each later month."""
    rows = observations(spark, source).select("subscriber_id", F.trunc("observation_date", "month").alias("month"), "is_cancelled")
    months = rows.groupBy("subscriber_id", "month").agg(F.coalesce(F.bool_or(~F.col("is_cancelled")), F.lit(False)).alias("active"))
    first = months.groupBy("subscriber_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = months.join(first, "subscriber_id").groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("observed"), F.count_if("active").alias("active")
    )
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", since, "cohort_size", "observed", "active", (F.col("active") / F.col("cohort_size")).alias("retention")
    )
