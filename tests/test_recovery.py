"""Merges that stop midway, models that follow their input, and odd but valid inputs."""

import datetime
import os
import re

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from lathe.operators.clustering import cost
from lathe.operators.encoding import assembler, fit_category_encoder
from lathe.operators.profile import pivot_sum
from lathe.operators.tuning import training_frame
from lathe.plans.loading import sale_day, upsert_chapter_views
from lathe.session import content_tag
from lathe.sources.readers import read_csv
from lathe.streaming.lapses import lapsed_subscriber_alerts


def test_the_tag_of_an_input_follows_its_content(spark, tmp_path):
    path = str(tmp_path / "in")
    spark.range(3).write.parquet(path)
    before = content_tag(spark.read.parquet(path))
    assert content_tag(spark.read.parquet(path)) == before
    spark.range(5).write.mode("append").parquet(path)
    assert content_tag(spark.read.parquet(path)) != before


def test_a_category_with_one_level_has_no_indicators(spark):
    df = spark.createDataFrame([("M", "x", 1.0), ("M", "y", 2.0)], "g string, h string, n double")
    encoder = fit_category_encoder(df, ["g", "h"])
    assert encoder.vector_cols() == ["h_vec"] and encoder.indicator_names() == ["h=x"]
    for columns in (["g"], ["g", "h"]):
        encoder = fit_category_encoder(df, columns)
        assert assembler([*encoder.vector_cols(), "n"]).transform(encoder.model.transform(df)).count() == 2


def test_cost_is_measured_to_the_given_centres(spark):
    class Model:
        def clusterCenters(self):
            return np.array([[0.0, 0.0], [4.0, 0.0]])

        def transform(self, df):
            return df.withColumn("prediction", F.col("id").cast("int"))

    df = spark.createDataFrame([(0, Vectors.dense(1, 2)), (1, Vectors.dense(4, 3))], ["id", "features"])
    assert cost(Model(), df) == pytest.approx(5 + 9)


def test_a_pivot_takes_any_number_of_columns(spark):
    df = spark.range(10_001).select(F.lit(1).alias("r"), F.col("id").alias("c"), F.lit(1.0).alias("v"))
    assert len(pivot_sum(df, "r", "c", "v").columns) == 10_002


def test_a_pivot_shuffles_cells_and_no_wide_rows(spark, capsys):
    df = spark.createDataFrame([(1, 7, 1.0), (1, 7, 2.0), (1, 8, None), (2, None, 5.0), (None, 8, 4.0)], "r int, c int, v double")
    wide = pivot_sum(df, "r", "c", "v")
    wide.explain()
    assert "partial_pivotfirst" in capsys.readouterr().out.split("Exchange")[0]
    assert {tuple(row) for row in wide.collect()} == {(1, 3.0, None), (2, None, None), (None, None, 4.0)}


def test_training_rows_fill_a_few_tasks_for_each_slot(spark):
    """Each task of each iteration reports to the driver, so their number stops growing with the rows."""
    frame = training_frame(spark.range(1000), rows_per_partition=10)
    assert frame.rdd.getNumPartitions() == 3 * spark.sparkContext.defaultParallelism
    frame.unpersist()


def test_sale_dates_end_after_the_time(spark):
    dates = spark.createDataFrame([("20250102T000000",), ("20250102T000000\n",)], "d string")
    assert [r[0] for r in dates.select(sale_day(F.col("d"))).collect()] == [datetime.date(2025, 1, 2), None]


def test_csv_fields_may_hold_a_newline(spark, tmp_path):
    path = os.path.join(tmp_path, "a.csv")
    with open(path, "w") as f:
        f.write('k,v\n1,"two\nlines"\n')
    assert [r.v for r in read_csv(spark, path, multi_line=True).collect()] == ["two\nlines"]
