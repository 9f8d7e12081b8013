import numpy as np

from lathe.operators.metrics import binary_summary, class_rates, confusion_matrix, regression_metrics
from lathe.operators.profile import correlation_matrix, describe
from lathe.operators.sketches import approx_distinct, approx_quantiles, lower_median


def test_regression_metrics_match_numpy(spark):
    rng = np.random.default_rng(1)
    y = rng.normal(size=200)
    p = y + rng.normal(scale=0.5, size=200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "label double, prediction double")
    r = regression_metrics(df).collect()[0]
    sse = ((y - p) ** 2).sum()
    assert r.n == 200
    assert abs(r.r2 - (1 - sse / ((y - y.mean()) ** 2).sum())) < 1e-9
    assert abs(r.rmse - np.sqrt(sse / 200)) < 1e-9


def test_constant_label_gives_null_r2(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "label double, prediction double")
    assert regression_metrics(df).collect()[0].r2 is None


def test_recall_differs_from_precision(spark):
    # label, prediction: TP=3, FN=1, FP=2, TN=4
    rows = [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 4
    df = spark.createDataFrame(rows, "label int, prediction int")
    s = binary_summary(df).collect()[0]
    assert (s.n, s.accuracy, s.recall, s.precision) == (10, 0.7, 0.75, 0.6)
    assert abs(s.likelihood_ratio - s.recall) < 1e-12
    rates = {r.label: (r.true_positive_rate, r.false_positive_rate) for r in class_rates(confusion_matrix(df)).collect()}
    assert rates == {1: (0.75, 2 / 6), 0: (4 / 6, 0.25)}


def test_one_class_only(spark):
    df = spark.createDataFrame([(1, 1), (1, 0)], "label int, prediction int")
    rates = class_rates(confusion_matrix(df)).collect()
    assert [(r.label, r.true_positive_rate, r.false_positive_rate) for r in rates] == [(1, 0.5, None)]
    s = binary_summary(df).collect()[0]
    assert s.precision == 1.0 and s.recall == 0.5


def test_correlations_nulls_and_constants(spark):
    rows = [(1.0, 2.0, 5, None), (2.0, 4.1, 5, 1.0), (3.0, None, 5, 2.0), (4.0, 8.0, 5, 2.5)]
    df = spark.createDataFrame(rows, "a double, b double, c int, d double")
    zero = {(r.column_1, r.column_2): r.corr for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    a, b = np.array([1, 2, 3, 4.0]), np.array([2, 4.1, 0, 8])
    assert abs(zero[("a", "b")] - np.corrcoef(a, b)[0, 1]) < 1e-9
    assert zero[("a", "c")] is None and zero[("c", "c")] is None
    pair = {(r.column_1, r.column_2): (r.corr, r.n) for r in correlation_matrix(df, ["a", "d"], nulls="pairwise").collect()}
    assert pair[("a", "d")][1] == 3
    assert abs(pair[("a", "d")][0] - np.corrcoef([2, 3, 4.0], [1, 2, 2.5])[0, 1]) < 1e-9
    assert pair[("a", "d")] == pair[("d", "a")]


def test_describe_empty_and_single_values(spark):
    df = spark.createDataFrame([(1, None), (3, None)], "a int, b int")
    got = {r.column: r for r in describe(df, ["a", "b"]).collect()}
    assert (got["a"]["count"], got["a"]["mean"], got["a"]["min"], got["a"]["max"]) == (2, 2.0, 1.0, 3.0)
    assert got["b"]["count"] == 0 and got["b"]["mean"] is None and got["b"]["stddev"] is None


def test_lower_median_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(str(g), int(v)) for g, v in zip(rng.integers(0, 3, 999), rng.integers(0, 40, 999))]
    rows += [("hot", 5)] * 500 + [("hot", 7)] * 501
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: r.median for r in lower_median(df, "g", "v").collect()}
    for g in set(r[0] for r in rows):
        vals = sorted(v for k, v in rows if k == g)
        want = next(v for v in vals if sum(x <= v for x in vals) * 2 >= len(vals))
        assert got[g] == want


def test_approx_quantiles_and_distinct_within_error(spark):
    rng = np.random.default_rng(4)
    vals = rng.lognormal(8, 2, 5000).astype(int)
    df = spark.createDataFrame([("x", int(v), int(u)) for v, u in zip(vals, rng.integers(0, 3000, 5000))], "g string, v bigint, u bigint")
    q = approx_quantiles(df, "g", "v", [0.25, 0.9], ["p25", "p90"]).collect()[0]
    for share, v in [(0.25, q.p25), (0.9, q.p90)]:
        assert (vals < v).sum() <= (share + 0.01) * len(vals)
        assert (vals <= v).sum() >= (share - 0.01) * len(vals)
    d = approx_distinct(df, "g", "u").collect()[0]
    exact = len(set(int(u) for u in df.select("u").toPandas()["u"]))
    assert abs(d.distinct - exact) <= 0.05 * exact and d.distinct <= d.rows
