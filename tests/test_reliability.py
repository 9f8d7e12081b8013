"""Neighbours, keyless splits, metric ranges and calibrated risks against brute force and their laws."""

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lathe.functions.split import split_rows
from lathe.operators import nearest


def distance(a, b):
    half = lambda x, y: math.sin(math.radians(y - x) / 2) ** 2
    chord = half(a[2], b[2]) + math.cos(math.radians(a[2])) * math.cos(math.radians(b[2])) * half(a[3], b[3])
    return math.floor(2 * 6_371_000 * math.asin(min(1, math.sqrt(chord))) + 0.5)


def test_neighbours_equal_brute_force_everywhere_on_the_sphere(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PAIRS_PER_TASK", 50)
    draw = random.Random(7)
    near = lambda lat, long: (max(-90.0, min(90.0, lat + draw.gauss(0, 0.01))), (long + draw.gauss(0, 0.01) + 180) % 360 - 180)
    centres = [(47.5, -122.2)] * 4 + [(10.0, 180.0), (89.99, 30.0), (-90.0, 0.0)]
    rows = [(i % 170, datetime.date(2025, 1, 1) + datetime.timedelta(days=i // 9), *near(*draw.choice(centres))) for i in range(240)]
    rows += [(500 + i, datetime.date(2025, 2, 1), 47.5, -122.2) for i in range(12)]
    df = spark.createDataFrame(rows, "id long, day date, lat double, long double")
    found = {(r.id, r.day, r["rank"]): (r.distance_m, r.other_day, r.other_id) for r in nearest.nearest_earlier(df, df, 5, per_cell=2).collect()}
    expected = {}
    for a in rows:
        others = sorted((distance(a, b), -b[1].toordinal(), b[0]) for b in rows if b[0] != a[0] and b[1] < a[1])
        expected |= {(a[0], a[1], i + 1): (d, datetime.date.fromordinal(-day), id_) for i, (d, day, id_) in enumerate(others[:5])}
    assert found == expected


def test_a_split_without_key_does_not_depend_on_partitions(spark):
    rows = spark.range(4000).select((F.col("id") % 700).cast("int").alias("a"), F.when(F.col("id") % 3 > 0, F.col("id") % 5).alias("b"))
    holdouts = []
    for partitions in (1, 7):
        train, holdout = split_rows(rows.repartition(partitions), 0.9, 5)
        holdouts.append(sorted(map(tuple, holdout.collect()), key=repr))
        assert sorted(map(tuple, train.unionAll(holdout).collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
    assert holdouts[0] == holdouts[1] and 300 < len(holdouts[0]) < 500
