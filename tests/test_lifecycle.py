"""Subscriber histories, alerts and monthly summaries on small made-up tables."""

import datetime
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lathe.plans import bundles, lifecycle
from lathe.plans.bundles import frequent_sets
from lathe.sources.schemas import CHAPTER_VIEWS
from lathe.streaming.lapses import lapsed_subscriber_alerts


def month(i):
    return datetime.date(2024 + i // 12, i % 12 + 1, 1)


def observation(subscriber, i, cancelled=False):
    return (subscriber, month(i), cancelled, 1, 30, 5, 2, 3, "card", "US", 1)


def write_part(spark, folder, rows):
    spark.createDataFrame(rows, CHAPTER_VIEWS).coalesce(1).write.mode("append").parquet(f"{folder}/chapter_views.parquet")


def alerts(spark, folder, state):
    found = lapsed_subscriber_alerts(spark, str(folder), folder=str(state), files_per_batch=1)
    return sorted((r.subscriber_id, r.last_active_month) for r in found.collect())


def test_alerts_follow_late_rows_and_outlast_restarts(spark, tmp_path):
    source, state = tmp_path / "in", tmp_path / "state"
    write_part(spark, source, [observation(1, 0), observation(2, 0), observation(3, 1, cancelled=None)])
    assert alerts(spark, source, state) == []
    write_part(spark, source, [observation(9, 2)])
    assert alerts(spark, source, state) == [(1, month(0)), (2, month(0))]
    assert alerts(spark, source, state) == [(1, month(0)), (2, month(0))]
    # A back-filled month withdraws one alert, and creates another once its own two months have passed.
    write_part(spark, source, [observation(1, 1), observation(1, 1), observation(2, 1, cancelled=True)])
    assert alerts(spark, source, state) == [(2, month(0))]
    write_part(spark, source, [observation(3, 3, cancelled=True), observation(9, 3)])
    assert alerts(spark, source, state) == [(1, month(1)), (2, month(0))]


def test_alerts_do_not_depend_on_the_order_of_rows(spark, tmp_path):
    draw = random.Random(3)
    rows = [observation(draw.randrange(12), draw.randrange(12), draw.choice([True, False, False, None])) for _ in range(150)]
    found = []
    for order in range(2):
        draw.shuffle(rows)
        for start in range(0, 150, 50):
            write_part(spark, tmp_path / f"in{order}", rows[start : start + 50])
        found.append(alerts(spark, tmp_path / f"in{order}", tmp_path / f"state{order}"))
    assert found[0] == found[1] and found[0]
    for (a, first), (b, second) in combinations(found[0], 2):
        assert a != b or (second - first).days >= 89


def test_survival_by_hand(spark):
    rows = [("a", 1, True), ("a", 1, False), ("a", 2, True), ("a", 3, False), ("b", 0, True)]
    found = lifecycle.survival(spark.createDataFrame(rows, "g string, t int, lost boolean"), "g", "t", "lost").collect()
    assert sorted(map(tuple, found)) == [
        ("a", 1, 4, 1, 1, pytest.approx(3 / 4)), ("a", 2, 2, 1, 0, pytest.approx(3 / 8)), ("a", 3, 1, 0, 1, pytest.approx(3 / 8)), ("b", 0, 1, 1, 0, 0)]


def test_drift_is_zero_for_equal_months_and_high_for_a_shift(spark):
    counts = [(month(i), "f", b, n) for i in range(3) for b, n in (("x", 60), ("y", 40), (None, 20))]
    counts += [(month(3), "f", "x", 10), (month(3), "f", "z", 110)]
    found = {r.month: r for r in lifecycle.stability_index(spark.createDataFrame(counts, "month date, feature string, bin string, n long")).collect()}
    assert sorted(found) == [month(1), month(2), month(3)]
    assert found[month(1)].drift == pytest.approx(0, abs=1e-12) and found[month(2)].drift == pytest.approx(0, abs=1e-12)
    assert found[month(3)].drift > 5 and (found[month(3)].rows, found[month(3)].earlier_rows) == (120, 360)


def test_reach_comes_from_stored_months(spark, tmp_path):
    path = str(tmp_path / "reach")
    rows = spark.range(3000).select(F.col("id").alias("subscriber_id"), F.lit(month(0)).alias("observation_date"))
    later = spark.range(2000, 6000).select(F.col("id").alias("subscriber_id"), F.lit(month(1)).alias("observation_date"))
    lifecycle.store_monthly_reach(rows.unionAll(rows), path)
    reach = lambda: {(r.from_month, r.to_month): r.subscribers for r in lifecycle.reach_between_months(spark.read.parquet(path)).collect()}
    first = reach()
    lifecycle.store_monthly_reach(later, path)
    both = reach()
    assert first.items() <= both.items() and len(both) == 3
    assert both == {(month(0), month(0)): pytest.approx(3000, rel=0.05), (month(1), month(1)): pytest.approx(4000, rel=0.05),
                    (month(0), month(1)): pytest.approx(6000, rel=0.05)}


def test_frequent_sets_equal_counts_of_all_sets(spark):
    draw = random.Random(1)
    pairs = [(user, course) for user in range(120) for course in draw.sample(range(9), draw.randrange(1, 7))]
    held = {user: {c for u, c in pairs if u == user} for user in range(120)}
    found, n = frequent_sets(spark.createDataFrame(pairs + pairs[:50], "u int, c int"), "u", "c", one_in=20)
    counts = {s: sum(set(s) <= items for items in held.values()) for size in range(1, 8) for s in combinations(range(9), size)}
    assert n == 120
    assert {tuple(sorted(r["items"])): r.freq for r in found.collect()} == {s: c for s, c in counts.items() if c >= 6}


def test_frequent_sets_of_many_tasks_equal_counts_of_all_sets(spark, monkeypatch):
    """No task sees all baskets, and a set may be rare in most of them."""
    monkeypatch.setattr(bundles, "BASKETS_PER_TASK", 40)
    draw = random.Random(2)
    held = {user: set(draw.sample(range(8), draw.randrange(1, 6))) for user in range(300)}
    found, n = frequent_sets(spark.createDataFrame([(u, c) for u in held for c in held[u]], "u int, c bigint"), "u", "c", one_in=10)
    counts = {s: sum(set(s) <= items for items in held.values()) for size in range(1, 6) for s in combinations(range(8), size)}
    assert n == 300
    assert {tuple(r["items"]): r.freq for r in found.collect()} == {s: c for s, c in counts.items() if c >= 30}
