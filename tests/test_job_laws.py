"""Jobs whose results depend on a fit, held against what must be true of any fit."""

import os

import numpy as np
import pandas as pd
import pytest

from lathe.functions.columns import group_values
from lathe.plans import competitors, houses, subscribers, trials


def test_competitors_belong_to_their_nearest_centre(spark, small):
    assigned = competitors.competitor_kmeans(spark, small).toPandas().set_index("competitor_id").cluster
    centres = competitors.competitor_cluster_centers(spark, small).toPandas().pivot(index="cluster", columns="feature", values="value")
    rows = competitors.usable_competitors(spark, small).toPandas().set_index("competitor_id").loc[assigned.index]
    values = [rows.gender == f[7:] if f.startswith("gender=") else rows[f] for f in centres.columns]
    points = np.column_stack(values).astype(float)
    distance = np.linalg.norm(points[:, None] - centres.to_numpy()[None], axis=2)
    own = distance[np.arange(len(points)), centres.index.get_indexer(assigned)]
    assert len(centres) == 4 and (own <= distance.min(axis=1) + 1e-6).all()
    sizes = competitors.competitor_cluster_sizes(spark, small).toPandas().set_index("cluster").competitors
    assert sizes.to_dict() == assigned.value_counts().to_dict()


def test_watch_quantiles_lie_within_one_percent(spark, small):
    raw = spark.read.parquet(os.path.join(small, "free_trials.parquet")).where("seconds_watched is not null")
    seconds = raw.select(group_values("country").alias("g"), "seconds_watched").toPandas().groupby("g").seconds_watched
    found = trials.trial_watch_quantiles_approx(spark, small).toPandas().set_index("country_group")
    assert found.trials.to_dict() == seconds.size().to_dict()
    for name, values in seconds:
        for column, share in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)]:
            value = found[column][name]
            assert (values == value).any()
            assert (values < value).sum() <= (share + 0.01) * len(values) and (values <= value).sum() >= (share - 0.01) * len(values)


def test_tuned_price_model_is_the_best_of_its_grid(spark, small):
    grid = houses.house_grid_scores(spark, small).toPandas()
    best = grid.loc[grid.validation_r2.idxmax()]
    tuned = houses.house_price_tuned_regression(spark, small).first()
    assert len(grid) == 9 and (grid.validation_r2 <= 1).all()
    assert (tuned.reg_param, tuned.elastic_net_param) == (best.reg_param, best.elastic_net_param)
    assert tuned.n_train > tuned.n_holdout > 0 and 0 < tuned.train_r2 <= 1 and tuned.holdout_rmse > 0


def test_every_penalty_weighs_the_same_terms(spark, small):
    path = houses.house_regularization_path(spark, small).toPandas()
    terms = path.groupby(["reg_param", "elastic_net_param"]).term.agg(frozenset)
    assert len(terms) == 9 and terms.nunique() == 1 and np.isfinite(path.weight).all()
    assert not path.duplicated(["reg_param", "elastic_net_param", "term"]).any()
    assert {"intercept", "bedrooms", "sqft_above_percent"} <= terms.iloc[0]


def test_tuned_forecast_is_the_best_of_its_grid(spark, small):
    grid = subscribers.usage_grid_scores(spark, small).toPandas()
    best = grid.loc[grid.validation_r2.idxmax()]
    tuned = subscribers.usage_forecast(spark, small).first()
    assert len(grid) == 21 and not grid.duplicated(["reg_param", "elastic_net_param"]).any()
    assert (tuned.reg_param, tuned.elastic_net_param) == (best.reg_param, best.elastic_net_param)
    assert tuned.n_train > tuned.n_holdout > 0 and 0 < tuned.train_r2 <= 1 and tuned.train_rmse > 0
    usable = subscribers.model_rows(spark, small).count()
    assert tuned.n_train + tuned.n_holdout == usable


def test_tuned_churn_model_is_the_best_of_its_grid_and_has_named_weights(spark, small):
    grid = subscribers.churn_grid_scores(spark, small).toPandas()
    best = grid.loc[grid.validation_r2.idxmax()]
    tuned = subscribers.churn_classifier(spark, small).first()
    assert len(grid) == 21 and grid.validation_accuracy.between(0, 1).all()
    assert (tuned.reg_param, tuned.elastic_net_param) == (best.reg_param, best.elastic_net_param)
    weights = {r.term: r.weight for r in subscribers.churn_classifier_coefficients(spark, small).collect()}
    assert {"intercept", "age", "last_month_views"} <= set(weights) and weights["last_month_views"] <= 0


def test_logistic_fit_has_no_slope_left(spark, small):
    """With a small squared penalty on standardised features, mean probability equals the share of churners."""
    weights = {r.term: r.weight for r in subscribers.churn_logistic_fit(spark, small).collect()}
    rows = subscribers.model_rows(spark, small).toPandas()
    score = weights["intercept"] + sum(weights[c] * rows[c].astype(float) for c in subscribers.NUMERIC)
    for column in subscribers.CATEGORIES:
        score += rows[column].map(lambda v, c=column: weights.get(f"{c}={v}", 0.0))
    churned = ~(rows.next_month_views > 0)
    assert (1 / (1 + np.exp(-score))).mean() == pytest.approx(churned.mean(), abs=1e-4)


def test_forest_leaves_hold_every_training_row_once_per_tree(spark, small):
    rules = trials.trial_forest_rules(spark, small).toPandas()
    trees = rules.groupby("tree").rows.sum()
    assert len(trees) == 20 and trees.nunique() == 1 and trees.iloc[0] > 0
    assert rules.groupby("tree").size().le(8).all() and (rules.positives <= rules.rows).all() and rules.probability.between(0, 1).all()
