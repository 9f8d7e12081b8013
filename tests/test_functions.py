import duckdb
from pyspark.sql import functions as F

from lathe.functions.columns import (
    fill_zero,
    group_values,
    keep_false,
    label_at_least,
    label_not_positive,
    ratio,
    within_int32,
)
from lathe.functions.split import hash_bucket, label_split


def test_country_groups_match_exactly(spark):
    rows = [("GB",), ("US",), ("us",), (" US",), ("EL",), ("GR",), ("",), (None,), ("UNKNOWN",), ("DE",), ("N/A",)]
    df = spark.createDataFrame(rows, "country string")
    got = dict(df.select("country", group_values("country").alias("g")).collect())
    assert got == {
        "GB": "GB", "US": "US", "us": "OTHER", " US": "OTHER", "EL": "EUROPE", "GR": "OTHER",
        "": "OTHER", None: "OTHER", "UNKNOWN": "UNKNOWN", "DE": "EUROPE", "N/A": "OTHER",
    }


def test_labels_treat_null_as_documented(spark):
    df = spark.createDataFrame([(None,), (0,), (1,), (5,), (-1,)], "v int")
    out = df.select("v", label_not_positive("v").alias("churn"), label_at_least("v", 1).alias("conv")).collect()
    assert [(r.v, r.churn, r.conv) for r in out] == [(None, 1, 0), (0, 1, 0), (1, 0, 1), (5, 0, 1), (-1, 1, 0)]


def test_flag_filter_drops_true_and_null(spark):
    df = spark.createDataFrame([(1, False), (2, True), (3, None)], "id int, f boolean")
    assert [r.id for r in keep_false(df, "f").collect()] == [1]


def test_fill_zero_keeps_type_and_values(spark):
    df = spark.createDataFrame([(None, 3), (2, None)], "a int, b int")
    out = fill_zero(df, ["a", "b"])
    assert [f.dataType for f in out.schema] == [f.dataType for f in df.schema]
    assert [tuple(r) for r in out.collect()] == [(0, 3), (2, 0)]


def test_ratio_is_null_when_undefined(spark):
    df = spark.createDataFrame([(1, 2), (1, 0), (None, 2), (3, None)], "a int, b int")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [0.5, None, None, None]


def test_int32_range(spark):
    df = spark.createDataFrame([(2**31 - 1,), (2**31,), (-(2**31),), (-(2**31) - 1,)], "v bigint")
    assert [r[0] for r in df.select(within_int32("v")).collect()] == [True, False, True, False]


def test_hash_split_ignores_partitioning_and_matches_duckdb(spark):
    df = spark.range(0, 5000).select(F.col("id"), F.concat(F.lit("d"), F.col("id") % 7).alias("day"))
    a = label_split(df, ["id", "day"], 0.8, 7).collect()
    b = label_split(df.repartition(13), ["id", "day"], 0.8, 7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    share = sum(r.split == "holdout" for r in a) / len(a)
    assert abs(share - 0.2) < 4 * (0.16 / len(a)) ** 0.5
    spark_buckets = {(r.id, r.day): r.b for r in df.select("id", "day", hash_bucket(7, ["id", "day"]).alias("b")).collect()}
    con = duckdb.connect()
    duck = con.execute(
        "SELECT id, 'd' || (id % 7) AS day, "
        "('0x' || substr(md5(concat_ws(':', '7', CAST(id AS VARCHAR), 'd' || (id % 7))), 1, 8))::BIGINT % 10000 "
        "FROM range(0, 5000) t(id)"
    ).fetchall()
    assert {(i, d): b for i, d, b in duck} == spark_buckets
