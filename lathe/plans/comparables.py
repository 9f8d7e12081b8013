"""Comparable house sales: what the nearest other houses were sold for before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.operators.nearest import nearest_earlier
from lathe.plans.loading import sale_day
from lathe.sources.readers import read_table
from lathe.sources.schemas import KEYS

# The five nearest earlier sales of other houses, by distance to every one of them.
COMPARABLE_SALES_SQL = """
WITH s AS (
  SELECT DISTINCT id, CAST(try_strptime(substr("date", 1, 8), '%Y%m%d') AS DATE) AS sale_date, price, lat, "long" AS lon
  FROM house_sales WHERE regexp_full_match("date", '[0-9]{8}T000000') AND isfinite(lat) AND isfinite("long")),
d AS (
  SELECT a.id, a.sale_date, b.id AS comparable_id, b.sale_date AS comparable_date, b.price AS comparable_price,
         CAST(round(2 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS BIGINT) AS distance_m
  FROM s a JOIN s b ON b.id <> a.id AND b.sale_date < a.sale_date AND b.price IS NOT NULL AND NOT isnan(b.price)
  WHERE a.sale_date IS NOT NULL)
SELECT id, sale_date,
       CAST(row_number() OVER (PARTITION BY id, sale_date ORDER BY distance_m, comparable_date DESC, comparable_id) AS INTEGER) AS rank,
       comparable_id, comparable_date, comparable_price, distance_m
FROM d QUALIFY rank <= 5
"""


def comparable_house_sales(spark: SparkSession, source: str) -> DataFrame:
    """For each sale the five nearest earlier sales of other houses, with their prices."""
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    sales = read_table(spark, source, "house_sales").dropDuplicates(KEYS["house_sales"]).withColumn("day", sale_day(F.col("date")))
    sales = sales.where(F.col("day").isNotNull() & finite("lat") & finite("long")).select("id", "day", "lat", "long", "price")
    priced = sales.where(F.col("price").isNotNull() & ~F.isnan("price"))
    near = nearest_earlier(sales, priced, 5)
    prices = priced.select(F.col("id").alias("other_id"), F.col("day").alias("other_day"), "price")
    return near.join(prices, ["other_id", "other_day"]).select(
        "id", F.col("day").alias("sale_date"), "rank", F.col("other_id").alias("comparable_id"), F.col("other_day").alias("comparable_date"),
        F.col("price").alias("comparable_price"), "distance_m",
    )
