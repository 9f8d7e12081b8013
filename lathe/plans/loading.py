"""Validating loads of the raw exports and keyed merges of observation batches.

Each load reads with a declared schema, writes rejected rows with a reason
to a quarantine table, de-duplicates exact copies on the row key and writes
the clean table.  Monthly tables overwrite only the months they write, so a
rerun over the same input (also after a stop midway) gives the same table.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.functions.columns import month_of, within_int32
from lathe.session import job_path
from lathe.sources.merge import merge_into, read_merged
from lathe.sources.readers import read_table
from lathe.sources.schemas import CHAPTER_VIEWS, HOUSE_SALES, KEYS
from lathe.sources.sinks import read_back, write_partitions, write_table

OBSERVATION_COLUMNS = [f.name for f in CHAPTER_VIEWS.fields]
SALE_COLUMNS = ["id", "sale_date"] + [f.name for f in HOUSE_SALES.fields if f.name not in ("id", "date")]

# Valid observations, each once: key present and no negative count or age.
CLEAN_OBSERVATIONS_SQL = """
SELECT DISTINCT * FROM chapter_views
WHERE subscriber_id IS NOT NULL AND observation_date IS NOT NULL
  AND coalesce(all_time_views, 0) >= 0 AND coalesce(last_month_views, 0) >= 0
  AND coalesce(next_month_views, 0) >= 0 AND coalesce(age, 0) >= 0
"""

# Every observation once: merged batches replace rows by key, and copies of a key are equal.
MERGED_OBSERVATIONS_SQL = "SELECT DISTINCT * FROM chapter_views"

# Sales whose date names a real day, each once, with that day.
CLEAN_SALES_SQL = """
WITH s AS (
  SELECT *, CASE WHEN regexp_full_match("date", '[0-9]{8}T000000')
                 THEN CAST(try_strptime(substr("date", 1, 8), '%Y%m%d') AS DATE) END AS sale_date
  FROM house_sales)
SELECT DISTINCT id, sale_date, price, bedrooms, bathrooms, sqft_living, sqft_lot, floors, waterfront, "view",
       "condition", grade, sqft_above, sqft_basement, yr_built, yr_renovated, zipcode, lat, "long",
       sqft_living15, sqft_lot15
FROM s WHERE sale_date IS NOT NULL
"""

# Views with 32-bit ids and a proportion, every row kept.
ACCEPTED_VIEWS_SQL = """
SELECT CAST(user_id AS INTEGER) AS user_id, CAST(course_id AS INTEGER) AS course_id, proportion_watched
FROM course_views
WHERE user_id BETWEEN -2147483648 AND 2147483647 AND course_id BETWEEN -2147483648 AND 2147483647
  AND proportion_watched IS NOT NULL
"""


def _reasons(checks: list[tuple[Column, str]]) -> Column:
    """All failed checks of a row joined by '; ', or NULL when it passes."""
    text = F.concat_ws("; ", *[F.when(cond, F.lit(reason)) for cond, reason in checks])
    return F.when(text != "", text)


def observation_checks() -> list[tuple[Column, str]]:
    checks = [
        (F.col("subscriber_id").isNull(), "missing subscriber_id"),
        (F.col("observation_date").isNull(), "missing observation_date"),
    ]
    checks += [(F.col(c) < 0, f"negative {c}") for c in ["all_time_views", "last_month_views", "next_month_views", "age"]]
    return checks


def months_of(rows: DataFrame, table: DataFrame) -> DataFrame:
    """The part of a monthly table whose months occur in ``rows``; months that left the export stay in the table only."""
    months = [r[0] for r in rows.select("observation_month").distinct().collect()]
    return table.where(F.col("observation_month").isin(months))


def load_observations(spark: SparkSession, raw: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Quarantine invalid observations, keep one row per key and write the table by observation month."""
    checked = raw.withColumn("reason", _reasons(observation_checks()))
    write_table(checked.where(F.col("reason").isNotNull()), quarantine)
    clean = (
        checked.where(F.col("reason").isNull())
        .drop("reason")
        .dropDuplicates(KEYS["chapter_views"])
        .withColumn("observation_month", month_of("observation_date"))
    )
    write_partitions(clean, table, ["observation_month"], spread_by=["subscriber_id"])
    return months_of(clean, read_back(spark, table, clean.schema)).select(*OBSERVATION_COLUMNS)


def load_chapter_views(spark: SparkSession, source: str) -> DataFrame:
    """Clean observation table: valid rows, one per (subscriber_id, observation_date), written by month."""
    out = job_path(spark, source, "load_chapter_views")
    raw = read_table(spark, source, "chapter_views")
    return load_observations(spark, raw, f"{out}/table", f"{out}/quarantine")


def sale_day(date: Column) -> Column:
    """The calendar day of a 'YYYYMMDDT000000' sale date; NULL when the text is malformed or no real day."""
    return F.when(date.rlike(r"^[0-9]{8}T000000\z"), F.try_to_date(F.substring(date, 1, 8), "yyyyMMdd"))


def load_house_sales(spark: SparkSession, source: str) -> DataFrame:
    """Clean sales table with a parsed sale day; rows with an unparsable date are quarantined."""
    out = job_path(spark, source, "load_house_sales")
    raw = read_table(spark, source, "house_sales").withColumn("sale_date", sale_day(F.col("date")))
    write_table(
        raw.where(F.col("sale_date").isNull()).withColumn("reason", F.lit("unparsable date")).drop("sale_date"),
        f"{out}/quarantine",
    )
    clean = raw.where(F.col("sale_date").isNotNull()).dropDuplicates(KEYS["house_sales"]).select(*SALE_COLUMNS)
    write_table(clean, f"{out}/table")
    return read_back(spark, f"{out}/table")


def load_course_views(spark: SparkSession, source: str) -> DataFrame:
    """Views ready for factorisation: 32-bit ids and a proportion; the rest is quarantined with a reason."""
    out = job_path(spark, source, "load_course_views")
    raw = read_table(spark, source, "course_views")
    checked = raw.withColumn(
        "reason",
        _reasons(
            [
                (~within_int32("user_id"), "user_id beyond 32 bits"),
                (~within_int32("course_id"), "course_id beyond 32 bits"),
                (F.col("proportion_watched").isNull(), "missing proportion_watched"),
            ]
        ),
    )
    write_table(checked.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    accepted = checked.where(F.col("reason").isNull()).select(
        F.col("user_id").cast("int"), F.col("course_id").cast("int"), "proportion_watched"
    )
    write_table(accepted, f"{out}/table")
    return read_back(spark, f"{out}/table")


def merge_observations(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Upsert a batch of observations into a monthly table keyed by (subscriber_id, observation_date)."""
    merge_into(
        spark,
        batch.select(*OBSERVATION_COLUMNS).withColumn("observation_month", month_of("observation_date")),
        table,
        KEYS["chapter_views"],
        "observation_month",
    )


def upsert_chapter_views(spark: SparkSession, source: str, cutoff: datetime.date = datetime.date(2026, 1, 1)) -> DataFrame:
    """Merge the observations before ``cutoff``, then the rest, then the first batch again, into an empty table.

    Back-filled and re-sent rows replace the row of their key, so the result
    has one row per (subscriber_id, observation_date).
    """
    table = job_path(spark, source, "upsert_chapter_views", uuid.uuid4().hex)
    raw = read_table(spark, source, "chapter_views")
    early = raw.where(F.col("observation_date") < F.lit(cutoff))
    late = raw.where(~(F.col("observation_date") < F.lit(cutoff)) | F.col("observation_date").isNull())
    for batch in (early, late, early):
        merge_observations(spark, batch, table)
    return read_merged(spark, table, KEYS["chapter_views"], "observation_month", raw.schema).select(*OBSERVATION_COLUMNS)
