"""House sale jobs: profiling and correlation screens, category dictionaries
and indicators, a reproducible split, and tuned elastic-net price models.

Rows equal in (id, date) are copies of one sale, so de-duplication shuffles
on that key only.  Model inputs drop sales with a missing feature or a zero
living area (the above-ground share would be undefined).
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.functions.columns import ratio
from lathe.functions.split import label_split, split_by_key
from lathe.operators.encoding import (
    as_array,
    assembler,
    category_dictionary,
    fit_category_encoder,
    one_hot_arrays,
)
from lathe.operators.linear import linear_regression, weights_table
from lathe.operators.metrics import regression_metrics
from lathe.operators.profile import (
    correlation_matrix_table,
    correlations_with,
    describe,
    one_pass,
    summary_table,
    target_correlation_table,
)
from lathe.operators.tuning import fit_parallelism, grid, grid_search, scores_table, training_frame
from lathe.session import job_path
from lathe.sources.readers import read_table
from lathe.sources.schemas import HOUSE_SALES, KEYS
from lathe.sources.sinks import read_back, save_model, write_table
from pyspark.ml import PipelineModel

KEY = KEYS["house_sales"]
SEED = 42
INNER_SEED = 43
CODES = ["condition", "grade", "zipcode"]
# Order of the indicator blocks in the price model's feature vector.
FEATURE_CODES = ["condition", "zipcode", "grade"]
NUMERIC = ["bedrooms", "bathrooms", "sqft_living", "sqft_above_percent", "floors", "waterfront"]
REQUIRED = ["price", "bedrooms", "bathrooms", "sqft_living", "sqft_above", "floors", "waterfront", *CODES]
DESCRIBED = [f.name for f in HOUSE_SALES.fields if f.name != "date"]
PRICE_CANDIDATES = [
    "price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors",
    "sqft_above", "sqft_basement", "yr_built", "sqft_living15", "sqft_lot15",
]
RETAINED = ["price", "bedrooms", "bathrooms", "sqft_living", "floors", "sqft_above", "sqft_basement"]
REG_PARAMS = [0.01, 0.1, 0.5]
ELASTIC_NET = [0.0, 0.5, 1.0]

# Seeded hash split of distinct sales: 'train' when the bucket is below 8,000 of 10,000.
SPLIT_SQL = """
SELECT id, date,
       CASE WHEN ('0x' || substr(md5(concat_ws(':', '42', CAST(id AS VARCHAR), date)), 1, 8))::BIGINT % 10000 < 8000
            THEN 'train' ELSE 'holdout' END AS split
FROM (SELECT DISTINCT id, date FROM house_sales)
"""

# Above-ground share of living area, NULL where undefined.
ABOVE_RATIO_SQL = """
SELECT id, date, CAST(sqft_above AS DOUBLE) / NULLIF(CAST(sqft_living AS DOUBLE), 0) AS sqft_above_percent
FROM house_sales
"""

# Count, mean, sample deviation, min and max of every numeric column.
DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count("{c}") AS count, avg(CAST("{c}" AS DOUBLE)) AS mean,
       stddev_samp(CAST("{c}" AS DOUBLE)) AS stddev, CAST(min("{c}") AS DOUBLE) AS min, CAST(max("{c}") AS DOUBLE) AS max
FROM house_sales"""
    for c in DESCRIBED
)


def _corr_sql(a: str, b: str) -> str:
    x, y = f'coalesce(CAST("{a}" AS DOUBLE), 0)', f'coalesce(CAST("{b}" AS DOUBLE), 0)'
    r = f"covar_pop({x}, {y}) / NULLIF(sqrt(var_pop({x}) * var_pop({y})), 0)"
    return f"CASE WHEN {r} IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, {r})) END"


# Correlation of each candidate column with price, NULL counted as 0.
PRICE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {_corr_sql(c, 'price')} AS corr FROM house_sales" for c in PRICE_CANDIDATES
)

# Correlation matrix of the retained columns, NULL counted as 0.
FEATURE_SCREEN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_1, '{b}' AS column_2, {_corr_sql(a, b)} AS corr FROM house_sales"
    for a in RETAINED
    for b in RETAINED
)

# Dictionaries of the three code columns over distinct sales.
CODE_DICTIONARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM house_sales),
l AS (SELECT 'condition' AS column_name, "condition" AS code FROM d
      UNION ALL SELECT 'grade', grade FROM d
      UNION ALL SELECT 'zipcode', zipcode FROM d),
c AS (SELECT column_name, code, count(*) AS rows FROM l WHERE code IS NOT NULL GROUP BY column_name, code)
SELECT column_name, code, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, CAST(code AS VARCHAR)) - 1 AS DOUBLE)
         AS code_index
FROM c
"""



def _levels_sql(column: str) -> str:
    """A CTE of one code column's levels: index by count descending, ties by the code's text, and level count."""
    return (
        f'lv_{column} AS (SELECT "{column}" AS code, '
        f'row_number() OVER (ORDER BY count(*) DESC, CAST("{column}" AS VARCHAR)) - 1 AS idx, '
        f'count(*) OVER () AS levels FROM d GROUP BY "{column}")'
    )


def _indicators_sql(column: str) -> str:
    return (
        f"list_transform(range(lv_{column}.levels - 1), "
        f"lambda i: CASE WHEN i = lv_{column}.idx THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)"
    )


def _level_joins_sql(columns) -> str:
    return " ".join(f'JOIN lv_{c} ON d."{c}" = lv_{c}.code' for c in columns)


# One-hot indicators of condition, grade and zipcode per distinct sale with all three codes.
ONE_HOT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM house_sales WHERE {" AND ".join(f'"{c}" IS NOT NULL' for c in CODES)}),
{", ".join(_levels_sql(c) for c in CODES)}
SELECT d.id, d."date", {", ".join(f"{_indicators_sql(c)} AS {c}_vector" for c in CODES)}
FROM d {_level_joins_sql(CODES)}
"""

# Price model inputs per usable sale: six numbers, then condition, zipcode and grade indicators.
FEATURE_VECTORS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM house_sales
           WHERE {" AND ".join(f'"{c}" IS NOT NULL' for c in REQUIRED)} AND sqft_living <> 0),
{", ".join(_levels_sql(c) for c in FEATURE_CODES)}
SELECT d.id, d."date", CAST(d.price AS DOUBLE) AS label,
       [CAST(d.bedrooms AS DOUBLE), CAST(d.bathrooms AS DOUBLE), CAST(d.sqft_living AS DOUBLE),
        CAST(d.sqft_above AS DOUBLE) / CAST(d.sqft_living AS DOUBLE), CAST(d.floors AS DOUBLE),
        CAST(d.waterfront AS DOUBLE)]
       || {" || ".join(_indicators_sql(c) for c in FEATURE_CODES)} AS features
FROM d {_level_joins_sql(FEATURE_CODES)}
"""


def sales(spark: SparkSession, source: str) -> DataFrame:
    """Every row of the export, copies included."""
    return read_table(spark, source, "house_sales")


def distinct_sales(spark: SparkSession, source: str) -> DataFrame:
    """One row per (id, date)."""
    return sales(spark, source).dropDuplicates(KEY)


def usable_sales(spark: SparkSession, source: str) -> DataFrame:
    """Distinct sales with every model input present and a non-zero living area."""
    df = distinct_sales(spark, source).dropna(subset=REQUIRED).where(F.col("sqft_living") != 0)
    return df.withColumn("sqft_above_percent", ratio("sqft_above", "sqft_living")).withColumn(
        "label", F.col("price").cast("double")
    )


def house_sales_split(spark: SparkSession, source: str, train_share: float = 0.8, seed: int = SEED) -> DataFrame:
    """Each sale's side of a seeded 80/20 split, decided by a hash of (id, date) alone."""
    keys = sales(spark, source).select(*KEY).distinct()
    return label_split(keys, KEY, train_share, seed)


def house_above_ratio(spark: SparkSession, source: str) -> DataFrame:
    """Every sale with sqft_above / sqft_living (a fraction; NULL where undefined)."""
    return sales(spark, source).select("id", "date", ratio("sqft_above", "sqft_living").alias("sqft_above_percent"))


def house_describe(spark: SparkSession, source: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every numeric column, in one pass."""
    return describe(sales(spark, source), DESCRIBED)


def house_price_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Correlation of each candidate column with price, NULL counted as 0."""
    return correlations_with(sales(spark, source), PRICE_CANDIDATES, "price", nulls="zero")


def house_feature_screen(spark: SparkSession, source: str) -> DataFrame:
    """Profile, screen against price, and return the correlation matrix of the retained columns.

    Writes the column summary and the price correlations beside the matrix;
    all three come from one aggregation, so the sales are scanned once.
    """
    out = job_path(spark, source, "house_feature_screen")
    tables, result = one_pass(
        sales(spark, source),
        {
            "summary": summary_table(DESCRIBED),
            "price_correlations": target_correlation_table(PRICE_CANDIDATES, "price", nulls="zero"),
            "matrix": correlation_matrix_table(RETAINED, nulls="zero"),
        },
    )
    try:
        write_table(tables["summary"], f"{out}/summary")
        write_table(tables["price_correlations"], f"{out}/price_correlations")
        write_table(tables["matrix"].drop("n"), f"{out}/matrix")
    finally:
        result.unpersist()
    return read_back(spark, f"{out}/matrix")


def house_code_dictionary(spark: SparkSession, source: str) -> DataFrame:
    """Dictionaries of condition, grade and zipcode over distinct sales, in one aggregation."""
    d = category_dictionary(distinct_sales(spark, source), CODES, value_col="code", index_col="code_index")
    return d.select("column_name", F.col("code").cast("int"), "rows", "code_index")


def house_one_hot(spark: SparkSession, source: str) -> DataFrame:
    """Indicators of condition, grade and zipcode per distinct sale, last level dropped per column."""
    df = distinct_sales(spark, source).dropna(subset=CODES)
    out, _ = one_hot_arrays(df, CODES)
    return out.select(*KEY, "condition_vector", "grade_vector", "zipcode_vector")


def _encode(df: DataFrame, encoder=None):
    encoder = encoder or fit_category_encoder(df, FEATURE_CODES)
    stages = [*encoder.model.stages, assembler(NUMERIC + encoder.vector_cols())]
    pipeline = PipelineModel(stages=stages)
    names = NUMERIC + encoder.indicator_names()
    return pipeline, names


def house_feature_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Price model inputs per usable sale: label and features in model order."""
    df = usable_sales(spark, source)
    pipeline, _ = _encode(df)
    return pipeline.transform(df).select(*KEY, "label", as_array("features").alias("features"))


def _grid():
    est = linear_regression()
    return est, grid(reg=(est.regParam, REG_PARAMS), enet=(est.elasticNetParam, ELASTIC_NET))


def _tuned(spark: SparkSession, source: str):
    """Encode usable sales, split 80/20 by key, tune on training, refit the best."""
    df = usable_sales(spark, source).persist(StorageLevel.MEMORY_AND_DISK)
    pipeline, names = _encode(df)
    feats = training_frame(label_split(pipeline.transform(df), KEY, 0.8, SEED).select(*KEY, "split", "label", "features"))
    df.unpersist()
    train = feats.where(F.col("split") == "train")
    est, maps = _grid()
    result = grid_search(spark, est, maps, train, 0.8, INNER_SEED, key_cols=KEY, parallelism=fit_parallelism(spark))
    return feats, result, names, est


def _scores(spark: SparkSession, result, est) -> DataFrame:
    return scores_table(
        spark, result, {"reg_param": est.regParam, "elastic_net_param": est.elasticNetParam}, {"validation_r2": "r2"}
    )


def house_grid_scores(spark: SparkSession, source: str) -> DataFrame:
    """Validation R2 of each of the nine elastic-net candidates."""
    feats, result, _, est = _tuned(spark, source)
    feats.unpersist()
    return _scores(spark, result, est)


def _metrics_row(spark, result, est, metrics: DataFrame) -> DataFrame:
    by = {r["split"]: r for r in metrics.collect()}
    tr, ho = by.get("train"), by.get("holdout")
    row = (
        float(result.best_value(est.regParam)),
        float(result.best_value(est.elasticNetParam)),
        tr["n"] if tr else 0,
        ho["n"] if ho else 0,
        tr["r2"] if tr else None,
        tr["rmse"] if tr else None,
        ho["r2"] if ho else None,
        ho["rmse"] if ho else None,
    )
    return spark.createDataFrame(
        [row],
        "reg_param double, elastic_net_param double, n_train bigint, n_holdout bigint, "
        "train_r2 double, train_rmse double, holdout_r2 double, holdout_rmse double",
    )


def house_price_tuned_regression(spark: SparkSession, source: str) -> DataFrame:
    """Tune the 3x3 elastic-net grid, refit the best on training sales, report both sides' metrics.

    Writes the grid scores and the best model's coefficients.
    """
    out = job_path(spark, source, "house_price_tuned_regression")
    feats, result, names, est = _tuned(spark, source)
    try:
        write_table(_scores(spark, result, est), f"{out}/grid_scores")
        write_table(weights_table(spark, result.best_model, names), f"{out}/coefficients")
        metrics = regression_metrics(result.best_model.transform(feats), by=["split"])
        report = _metrics_row(spark, result, est, metrics)
        write_table(report, f"{out}/report")
    finally:
        feats.unpersist()
    return read_back(spark, f"{out}/report")


def house_price_holdout_regression(spark: SparkSession, source: str) -> DataFrame:
    """Split first; learn levels, tune and refit on training sales only; score the raw holdout.

    The fitted encoders, assembler and model are saved as one pipeline; the
    holdout predictions and both sides' metrics are written.
    """
    out = job_path(spark, source, "house_price_holdout_regression")
    df = usable_sales(spark, source)
    train_raw, holdout_raw = split_by_key(df, KEY, 0.8, SEED)
    train_raw = train_raw.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pipeline, _ = _encode(train_raw)
        train = training_frame(pipeline.transform(train_raw).select(*KEY, "label", "features"))
        est, maps = _grid()
        result = grid_search(spark, est, maps, train, 0.8, INNER_SEED, key_cols=KEY, parallelism=fit_parallelism(spark))
        fitted = PipelineModel(stages=[*pipeline.stages, result.best_model])
        save_model(fitted, f"{out}/model")
        scored = fitted.transform(holdout_raw).select(*KEY, "label", F.col("prediction").cast("double"))
        write_table(scored, f"{out}/predictions")
        both = result.best_model.transform(train).withColumn("split", F.lit("train")).select(
            "split", "label", "prediction"
        ).unionByName(read_back(spark, f"{out}/predictions").withColumn("split", F.lit("holdout")).select(
            "split", "label", "prediction"
        ))
        write_table(regression_metrics(both, by=["split"]), f"{out}/metrics")
        train.unpersist()
    finally:
        train_raw.unpersist()
    return read_back(spark, f"{out}/predictions")


def house_regularization_path(spark: SparkSession, source: str) -> DataFrame:
    """Weights of the price model for each of the nine grid penalties, fitted on all usable sales."""
    df = usable_sales(spark, source).persist(StorageLevel.MEMORY_AND_DISK)
    pipeline, names = _encode(df)
    feats = training_frame(pipeline.transform(df).select("label", "features"))
    df.unpersist()
    est, maps = _grid()
    try:
        with ThreadPool(fit_parallelism(spark)) as pool:
            models = pool.map(lambda pm: est.fit(feats, pm), maps)
    finally:
        feats.unpersist()
    rows = []
    for pm, m in zip(maps, models):
        reg, enet = float(pm[est.regParam]), float(pm[est.elasticNetParam])
        rows.append((reg, enet, "intercept", float(m.intercept)))
        rows += [(reg, enet, n, float(w)) for n, w in zip(names, m.coefficients.toArray().tolist())]
    return spark.createDataFrame(rows, "reg_param double, elastic_net_param double, term string, weight double")


def house_price_coefficients(spark: SparkSession, source: str) -> DataFrame:
    """Intercept and named weights of the tuned house price model (its best candidate, refitted)."""
    house_price_tuned_regression(spark, source)
    return read_back(spark, f"{job_path(spark, source, 'house_price_tuned_regression')}/coefficients")


def house_price_holdout_residuals(spark: SparkSession, source: str) -> DataFrame:
    """Holdout residuals of the house price model per zipcode: sales, mean residual and RMSE.

    The model is the one fitted on training sales only; residual is price
    minus prediction, so a positive mean marks a zipcode the model
    undervalues.  The holdout predictions carry the sale key, which joins
    back to the sales for the zipcode (one row per key on both sides).
    """
    predictions = house_price_holdout_regression(spark, source)
    zipcodes = distinct_sales(spark, source).select(*KEY, "zipcode")
    residual = F.col("label") - F.col("prediction")
    return (
        predictions.join(zipcodes, KEY)
        .groupBy("zipcode")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.avg(residual).alias("mean_residual"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
        )
    )
