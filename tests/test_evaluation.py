"""Replayed models and ranked lists against brute force and the laws they keep."""

import math
import random
from datetime import date

import pandas as pd
from pyspark.sql import functions as F

from lathe.operators.ranking import equal_groups, in_ranges
from lathe.plans import subscribers
from lathe.sources.schemas import TABLES
from tests.conftest import write_source


def test_equal_groups_cut_the_sorted_table(spark, tmp_path):
    for n in (0, 3, 10, 47):
        rows = [(i, float(i * 7 % 5)) for i in range(n)]
        order = [F.col("score").desc(), "id"]
        ranged = in_ranges(spark.createDataFrame(rows, "id long, score double"), order)
        ranged.write.parquet(f"{tmp_path}/{n}")
        found = equal_groups(spark.read.schema(ranged.schema).parquet(f"{tmp_path}/{n}"), order, 10, "part").collect()
        sizes = [n // 10 + (i < n % 10) for i in range(10)]
        parts = [i + 1 for i, size in enumerate(sizes) for _ in range(size)]
        wanted = {row[0]: part for row, part in zip(sorted(rows, key=lambda r: (-r[1], r[0])), parts)}
        assert {r.id: r.part for r in found} == wanted


def test_churn_groups_keep_their_laws(spark, small):
    groups = subscribers.churn_gain_deciles(spark, small).toPandas().sort_values("decile")
    assert groups.rows.max() - groups.rows.min() <= 1 and groups.rows.is_monotonic_decreasing
    assert groups.rows.sum() == subscribers.churn_classifier(spark, small).first().n_holdout
    assert groups.min_probability.is_monotonic_decreasing and groups.captured.is_monotonic_increasing
    assert groups.captured.iloc[-1] == 1


def _observations(last_month_label):
    """Invented observations over four months; a country first appears in the third."""
    draw, rows = random.Random(5), []
    for i in range(400):
        month = 1 + i // 100
        views = draw.randrange(20)
        after = (0 if views < 8 else 5) if month < 4 else last_month_label
        values = {"subscriber_id": i, "observation_date": date(2024, month, 1 + i % 28), "is_cancelled": False, "first_sub": i % 2, "age": 20 + i % 40,
                  "all_time_views": views * 3, "last_month_views": views, "next_month_views": after, "payment_method_type": "card" if i % 3 else "other",
                  "country": "FR" if month == 3 and i % 5 == 0 else "US" if i % 2 else "GB", "rebill_period_in_months": 1 + i % 2 * 11}
        rows.append(tuple(values.get(f.name) for f in TABLES["chapter_views"]))
    return rows


def test_months_are_scored_by_models_of_earlier_months_alone(spark, tmp_path):
    reports = []
    for label in (0, 5):
        write_source(spark, f"{tmp_path}/{label}", "chapter_views", _observations(label))
        reports.append(subscribers.churn_monthly_backtest(spark, f"{tmp_path}/{label}").toPandas().sort_values("month", ignore_index=True))
    one, other = reports
    assert one.n_train.tolist() == [100, 200, 300] and one.n_scored.tolist() == [100] * 3
    pd.testing.assert_frame_equal(one[:2], other[:2])
    assert abs(one.mean_probability[2] - other.mean_probability[2]) < 1e-9
    assert one.churners[2] == 100 and other.churners[2] == 0 and other.recall.isna()[2]
    assert one.accuracy[:2].min() > 0.8
