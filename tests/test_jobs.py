"""Laws of the loading, merging, streaming, scoring and sketch jobs, on rows built here and on the odd tables."""

import datetime
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lathe.plans import competitors, loading, subscribers, trials
from lathe.sources.readers import read_table
from lathe.sources.schemas import CHAPTER_VIEWS, KEYS
from tests.conftest import write_source

KEY = KEYS["chapter_views"]
COLUMNS = [f.name for f in CHAPTER_VIEWS.fields]


def _obs(sid, day, cancelled=False, first=1, age=30, views=(5, 2, 3), pay="card", country="US", rebill=1):
    return (sid, day, cancelled, first, age, *views, pay, country, rebill)


def _observation_rows():
    d = datetime.date
    rows = [_obs(1, d(2025, 1, 1)), _obs(1, d(2025, 2, 1), views=(None, None, None)), _obs(2, d(2025, 1, 1), pay=" Card")]
    rows += [_obs(3, d(2023, 6, 1), country=""), _obs(4, d(2025, 3, 1), cancelled=None, age=None)]
    rows += [rows[0], rows[0], rows[3]]
    bad = [_obs(5, d(2025, 1, 1), views=(-1, 0, 1)), _obs(None, d(2025, 1, 1)), _obs(6, None), _obs(7, d(2025, 4, 1), age=-3)]
    return rows, bad


def _frame(df, cols=COLUMNS):
    return df.select(*cols).toPandas().sort_values(KEY).reset_index(drop=True)


def _distinct(rows):
    return pd.DataFrame(rows, columns=COLUMNS).drop_duplicates().sort_values(KEY).reset_index(drop=True)


def test_load_quarantines_invalid_rows_and_rerun_is_identical(spark, tmp_path):
    rows, bad = _observation_rows()
    write_source(spark, str(tmp_path), "chapter_views", rows + bad)
    table = str(tmp_path / "out" / "table")
    quarantine = str(tmp_path / "out" / "quarantine")
    raw = read_table(spark, str(tmp_path), "chapter_views")
    first = _frame(loading.load_observations(spark, raw, table, quarantine))
    pd.testing.assert_frame_equal(first, _distinct(rows), check_dtype=False)
    q = spark.read.parquet(quarantine)
    assert q.count() == len(bad) and q.where(F.col("reason").isNull()).count() == 0
    second = _frame(loading.load_observations(spark, raw, table, quarantine))
    pd.testing.assert_frame_equal(first, second)
    months = {p for p in os.listdir(table) if p.startswith("observation_month=")}
    assert months == {"observation_month=2023-06-01", "observation_month=2025-01-01", "observation_month=2025-02-01", "observation_month=2025-03-01"}


def test_segmentation_laws(spark, small):
    seg = competitors.competitor_segmentation(spark, small).toPandas().sort_values("k")
    used = competitors.usable_competitors(spark, small).count()
    assert seg.k.tolist() == list(range(2, 9))
    for r in seg.itertuples():
        assert sum(r.sizes) == used and len(r.sizes) <= r.k and list(r.sizes) == sorted(r.sizes, reverse=True)
        assert r.cost >= 0 and -1 <= r.silhouette <= 1


def test_tree_comparison_laws(spark, small):
    res = trials.trial_conversion_trees(spark, small).toPandas().set_index("model")
    usable = trials.usable_trials(spark, small).count()
    assert sorted(res.index) == ["decision_tree", "random_forest"]
    assert res.n_holdout.nunique() == 1 and abs(res.n_holdout.iloc[0] - 0.2 * usable) < 0.05 * usable
    assert res.accuracy.between(0, 1).all()


def test_importances_are_shares_of_named_features(spark, small):
    for job in (trials.trial_forest_importances, trials.trial_tree_importances):
        imp = job(spark, small).toPandas()
        assert imp.feature.tolist() == trials.FEATURES
        assert (imp.importance >= 0).all() and abs(imp.importance.sum() - 1) < 1e-9


def test_churn_confusion_adds_up_to_the_holdout(spark, small):
    confusion = subscribers.churn_holdout_confusion(spark, small).toPandas()
    report = subscribers.churn_classifier(spark, small).collect()[0]
    assert confusion["count"].sum() == report.n_holdout
    assert set(confusion.label) <= {0, 1} and set(confusion.prediction) <= {0, 1}
    right = confusion[confusion.label == confusion.prediction]["count"].sum()
    assert abs(right / report.n_holdout - report.holdout_accuracy) < 1e-12


def test_tuned_coefficients_are_named(spark, small):
    from lathe.plans import houses

    for job in (subscribers.usage_forecast_coefficients, houses.house_price_coefficients):
        terms = job(spark, small).toPandas()
        assert terms.term.iloc[0] == "intercept" and terms.term.is_unique
        assert terms.weight.notna().all()
    names = houses.house_price_coefficients(spark, small).toPandas().term.tolist()
    assert names[1:7] == houses.NUMERIC and all("=" in n for n in names[7:])


def test_holdout_residuals_cover_every_holdout_sale(spark, small):
    from lathe.plans import houses

    res = houses.house_price_holdout_residuals(spark, small).toPandas()
    preds = houses.house_price_holdout_regression(spark, small).toPandas()
    assert res.sales.sum() == len(preds) and res.zipcode.is_unique
    assert (res.rmse >= res.mean_residual.abs() - 1e-9).all()
    sales = pd.read_parquet(os.path.join(small, "house_sales.parquet")).drop_duplicates(["id", "date"])
    joined = preds.merge(sales[["id", "date", "zipcode"]], on=["id", "date"])
    want = (joined.label - joined.prediction).groupby(joined.zipcode).mean()
    got = res.set_index("zipcode").mean_residual
    assert ((got.sort_index() - want.sort_index()).abs() < 1e-6 * (1 + want.abs().sort_index())).all()


def test_holdout_prices_do_not_reach_the_fit(spark, small, tmp_path):
    from lathe.functions.split import in_training
    from lathe.plans import houses

    raw = read_table(spark, small, "house_sales")
    held = ~in_training(houses.SEED, houses.KEY, 0.8)
    changed = raw.withColumn("price", F.when(held, F.col("price") * 3 + 1).otherwise(F.col("price")))
    changed.write.parquet(str(tmp_path / "house_sales.parquet"))
    before = houses.house_price_holdout_regression(spark, small).toPandas().sort_values(houses.KEY)
    after = houses.house_price_holdout_regression(spark, str(tmp_path)).toPandas().sort_values(houses.KEY)
    assert len(before) == len(after) > 0
    assert (before.label.to_numpy() != after.label.to_numpy()).all()
    assert abs(before.prediction.to_numpy() - after.prediction.to_numpy()).max() < 1e-6
