"""Property checks of the row-level expressions and the split against plain-Python statements of the same rules."""

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lathe.functions.columns import (
    EUROPEAN_COUNTRIES,
    KEPT_COUNTRIES,
    fill_zero,
    group_values,
    is_false,
    label_at_least,
    label_not_positive,
    ratio,
    scaled,
    within_int32,
)
from lathe.functions.split import label_split
from lathe.operators.encoding import category_dictionary

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

counts = st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1))
codes = st.one_of(
    st.none(), st.sampled_from(list(KEPT_COUNTRIES) + EUROPEAN_COUNTRIES + ["GR", "us", " US", "", "N/A", "BR"])
)
flags = st.one_of(st.none(), st.booleans())


def _group(c):
    if c in KEPT_COUNTRIES:
        return c
    return "EUROPE" if c in EUROPEAN_COUNTRIES else "OTHER"


@SETTINGS
@given(st.lists(st.tuples(counts, counts, codes, flags), min_size=1, max_size=40))
def test_row_expressions_follow_their_rules(spark, rows):
    df = spark.createDataFrame(rows, "a int, b int, c string, f boolean")
    out = df.select(
        label_not_positive("a").alias("churn"),
        label_at_least("a", 1).alias("converted"),
        ratio("a", "b").alias("r"),
        scaled("a").alias("pct"),
        group_values("c").alias("g"),
        is_false("f").alias("nf"),
        within_int32(F.col("a").cast("bigint") * 2).alias("fits"),
    ).collect()
    filled = fill_zero(df, ["a", "b"]).collect()
    for (a, b, c, f), r, z in zip(rows, out, filled):
        assert r.churn == (0 if a is not None and a > 0 else 1)
        assert r.converted == (1 if a is not None and a >= 1 else 0)
        assert r.r == (None if a is None or b is None or b == 0 else a / b)
        assert r.pct == (None if a is None else a * 100.0)
        assert r.g == _group(c)
        assert r.nf is (f is False)
        assert r.fits == (None if a is None else -(2**31) <= 2 * a <= 2**31 - 1)
        assert (z.a, z.b) == (0 if a is None else a, 0 if b is None else b)


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 10**12), st.sampled_from(["20240501T000000", "20250531T000000"])), max_size=60),
    st.integers(0, 1000),
    st.sampled_from([0.5, 0.8, 0.9]),
)
def test_split_is_a_pure_function_of_key_and_seed(spark, keys, seed, share):
    keys = sorted(set(keys))
    df = spark.createDataFrame(keys, "id bigint, day string")
    got = {(r.id, r.day): r.split for r in label_split(df.repartition(3), ["id", "day"], share, seed).collect()}
    assert set(got) == set(keys)
    for k, side in got.items():
        digest = hashlib.md5(f"{seed}:{k[0]}:{k[1]}".encode()).hexdigest()
        bucket = int(digest[:8], 16) % 10_000
        assert side == ("train" if bucket < round(share * 10_000) else "holdout")


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(["card", "Card", "paypal", " gift", "b", "a", ""])), max_size=50))
def test_dictionary_ranks_by_count_then_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r.value, r.rows, r.category_index) for r in category_dictionary(df, ["v"]).collect()]
    tally = {}
    for v in values:
        if v is not None:
            tally[v] = tally.get(v, 0) + 1
    want = sorted(tally.items(), key=lambda kv: (-kv[1], kv[0]))
    assert sorted(got, key=lambda t: t[2]) == [(v, n, float(i)) for i, (v, n) in enumerate(want)]
