import os

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from lathe.operators.clustering import fit_kmeans, sweep
from lathe.operators.encoding import assembler
from lathe.operators.linear import linear_regression, logistic_regression
from lathe.operators.tuning import grid, grid_search, training_frame
from lathe.plans import competitors, subscribers, trials
from tests.conftest import write_source


def _planted(spark, n=400, seed=0):
    rng = np.random.default_rng(seed)
    x1, x2, noise = rng.normal(size=n), rng.normal(size=n), rng.normal(size=n)
    y = 3.0 + 2.0 * x1 - 1.5 * x2 + 0.05 * rng.normal(size=n)
    rows = [(i, float(a), float(b), float(c), float(t)) for i, (a, b, c, t) in enumerate(zip(x1, x2, noise, y))]
    df = spark.createDataFrame(rows, "id long, x1 double, x2 double, noise double, label double")
    return assembler(["x1", "x2", "noise"]).transform(df)


def test_least_squares_recovers_weights(spark):
    model = linear_regression(solver="normal").fit(_planted(spark))
    w = model.coefficients.toArray()
    assert abs(model.intercept - 3.0) < 0.02 and abs(w[0] - 2.0) < 0.02 and abs(w[1] + 1.5) < 0.02
    assert abs(w[2]) < 0.02


def test_strong_lasso_zeroes_noise(spark):
    model = linear_regression(reg_param=0.3, elastic_net=1.0).fit(_planted(spark))
    assert model.coefficients.toArray()[2] == 0.0


def test_grid_search_scores_every_candidate_and_picks_best(spark):
    data = training_frame(_planted(spark))
    est = linear_regression()
    maps = grid(reg=(est.regParam, [0.01, 1.0, 10.0]), enet=(est.elasticNetParam, [0.0, 1.0]))
    result = grid_search(spark, est, maps, data, 0.8, 5, key_cols=["id"])
    scores = [s["r2"] for s in result.scores]
    assert len(scores) == 6 and result.best_index == scores.index(max(scores))
    data.unpersist()


def test_logistic_mean_probability_matches_label_share(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=2000)
    y = (rng.random(2000) < 1 / (1 + np.exp(-(0.5 + 2 * x)))).astype(float)
    df = assembler(["x"]).transform(spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, label double"))
    model = logistic_regression(reg_param=0.001).fit(df)
    mean_p = model.transform(df).select(F.avg(vector_to_array("probability")[1])).collect()[0][0]
    assert abs(mean_p - y.mean()) < 0.01
    assert abs(model.coefficients[0] - 2.0) < 0.3


def test_ridge_fit_matches_closed_form(spark, small):
    got = {r.term: r.weight for r in subscribers.usage_ridge_fit(spark, small).collect()}
    df = pd.read_parquet(os.path.join(small, "chapter_views.parquet"))
    df = df[df.is_cancelled.eq(True).eq(False) & df.is_cancelled.notna()]
    df = df.drop_duplicates(["subscriber_id", "observation_date"])
    for c in ["first_sub", "all_time_views", "last_month_views", "next_month_views"]:
        df[c] = df[c].fillna(0)
    df = df[df.age.notna()]
    x = df[subscribers.NUMERIC].to_numpy(float)
    y = df.next_month_views.to_numpy(float)
    c = np.cov(x, rowvar=False, bias=True)
    cxy = ((x - x.mean(0)) * (y - y.mean())[:, None]).mean(0)
    w = np.linalg.solve(c + (0.1 / y.std()) * np.diag(np.diag(c)), cxy)
    for name, want in zip(subscribers.NUMERIC, w):
        assert abs(got[name] - want) <= 1e-6 * max(1.0, abs(want))
    assert abs(got["intercept"] - (y.mean() - x.mean(0) @ w)) < 1e-6


def test_repetitions_model_on_awkward_competitors(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        g = ["M", "F", "m", " F"][i % 4] if i % 17 else None
        age, h, wt = int(rng.integers(18, 45)), int(rng.integers(150, 200)), int(rng.integers(50, 100))
        reps = int(20 + 0.3 * age + 0.1 * h - 0.05 * wt + (3 if g == "M" else 0) + rng.integers(0, 3))
        rows.append((1000 + i, g, age, h, wt, reps))
    rows += rows[:10]
    write_source(spark, str(tmp_path), "competitors", rows)
    preds = competitors.reps_regression(spark, str(tmp_path)).toPandas()
    kept = [r for r in rows[:300] if r[1] is not None]
    assert len(preds) == len(kept) == preds.competitor_id.nunique()
    resid = preds.label - preds.prediction
    assert abs(resid.sum()) < 1e-6
    coef = {r.term: r.weight for r in competitors.reps_ols_coefficients(spark, str(tmp_path)).collect()}
    frame = pd.DataFrame(kept, columns=["id", "g", "age", "height", "weight", "reps"])
    levels = frame.g.value_counts().sort_index().sort_values(ascending=False, kind="stable").index.tolist()
    assert [t for t in coef if t.startswith("gender=")] == [f"gender={lv}" for lv in levels[:-1]]
    means = frame[["age", "height", "weight"]].mean()
    lhs = coef["intercept"] + sum(coef[f"gender={lv}"] * (frame.g == lv).mean() for lv in levels[:-1])
    lhs += sum(coef[c] * means[c] for c in ["age", "height", "weight"])
    assert abs(lhs - frame.reps.mean()) < 1e-6
    design = np.column_stack([np.ones(len(frame))] + [(frame.g == lv).to_numpy(float) for lv in levels[1:]] + [frame[c] for c in ["age", "height", "weight"]])
    fitted = design @ np.linalg.lstsq(design, frame.reps.to_numpy(float), rcond=None)[0]
    by_id = dict(zip(preds.competitor_id, preds.prediction))
    assert max(abs(by_id[i] - f) for i, f in zip(frame.id, fitted)) < 1e-6
    m = competitors.reps_train_metrics(spark, str(tmp_path)).collect()[0]
    assert m.n == len(kept) and 0 <= m.r2 <= 1


def test_trial_tree_rules_partition_training_rows(spark, tmp_path):
    rng = np.random.default_rng(4)
    countries = ["US", "GB", "IN", "UNKNOWN", "DE", "us", None, "BR"]
    rows = []
    for i in range(3000):
        c = countries[i % len(countries)]
        sec = int(rng.integers(0, 50000))
        paid = int((c in ("US", "GB") and sec > 20000) or (c == "IN" and sec > 40000))
        rows.append((c, int(rng.choice([1, 6, 12])), paid * int(rng.integers(1, 5)), int(rng.integers(0, 60)), sec if i % 97 else None))
    write_source(spark, str(tmp_path), "free_trials", rows)
    src = str(tmp_path)
    scored = trials.trial_decision_tree(spark, src).toPandas()
    assert len(scored) == sum(r[4] is not None for r in rows)
    rules = trials.trial_tree_rules(spark, src).toPandas()
    assert rules.rows.sum() == (scored.split == "train").sum()
    assert len(rules) <= 8 and all(r.count(" AND ") <= 2 for r in rules.rule)
    train = scored[scored.split == "train"]
    assert ((train.prediction == train.label).mean()) > 0.9
    report = trials.trial_conversion_trees(spark, src).toPandas()
    assert set(report.model) == {"decision_tree", "random_forest"} and report.n_holdout.nunique() == 1
    forest = trials.trial_random_forest(spark, src).toPandas()
    assert forest.probability.between(0, 1).all()
    assert ((forest.probability > 0.5).astype(float) == forest.prediction).all()


def test_kmeans_recovers_blobs_and_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = np.array([[0, 0], [10, 10], [0, 10]])
    pts = np.vstack([c + rng.normal(scale=0.5, size=(30, 2)) for c in centres])
    df = spark.createDataFrame([(i, float(x), float(y), i // 30) for i, (x, y) in enumerate(pts)], "id long, x double, y double, blob int")
    feats = assembler(["x", "y"]).transform(df).cache()
    fit = fit_kmeans(feats, 3, 1)
    got = fit.assign(feats).select("blob", "cluster").distinct().collect()
    assert len(got) == 3 and len({r.cluster for r in got}) == 3
    result = {r.k: r for r in sweep(spark, feats, [2, 3], 1).collect()}
    labels = np.array([r.prediction for r in fit_kmeans(feats, 2, 1).model.transform(feats).orderBy("id").collect()])
    d = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    sil = []
    for i in range(len(pts)):
        own = labels == labels[i]
        a = d[i, own].sum() / max(own.sum() - 1, 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        sil.append(0.0 if own.sum() == 1 else (b - a) / max(a, b))
    assert abs(result[2].silhouette - np.mean(sil)) < 1e-9
    assert sum(result[3].sizes) == 90 and result[3].cost >= 0
