"""Alerts for lapsed subscribers, kept while monthly observations stream in.

The stream's state holds the active months of each subscriber, so rows may arrive
in any order: a back-filled month can end a lapse as well as begin one.  After each batch
the subscribers it changed are replaced in a table, with all lapses that their months
allow.  A lapse is an alert once the latest month seen has reached its end.  That depends on
all subscribers, so the table is compared with its own latest month when the alerts are read, and
alerts fall due as months pass without touching the rows of silent subscribers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StructType

from lathe.session import job_path
from lathe.sources.merge import read_merged
from lathe.sources.readers import read_table_stream
from lathe.streaming.runner import drain, upserting

#: Months without activity that make a lapse.
MONTHS_AWAY = 2

LAPSES = (
    StructType().add("subscriber_id", LongType()).add("latest_month", DateType()).add("lapses", ArrayType(DateType()))
)

# Active months that two months without activity follow, up to the latest month of the table.
LAPSE_ALERTS_SQL = """
WITH r AS (SELECT subscriber_id, CAST(date_trunc('month', observation_date) AS DATE) AS month, is_cancelled FROM chapter_views),
a AS (SELECT DISTINCT subscriber_id, month FROM r WHERE is_cancelled = false)
SELECT subscriber_id, month AS last_active_month FROM a
WHERE month + INTERVAL 2 MONTH <= (SELECT max(month) FROM r)
  AND NOT EXISTS (SELECT 1 FROM a b WHERE b.subscriber_id = a.subscriber_id
                  AND b.month IN (a.month + INTERVAL 1 MONTH, a.month + INTERVAL 2 MONTH))
"""


def lapses(stream: DataFrame) -> DataFrame:
    """Per subscriber the latest month seen and every active month without activity in the months after it."""
    month = F.trunc("observation_date", "month")
    active = F.collect_set(F.when(F.col("is_cancelled").eqNullSafe(False), month))
    months = stream.groupBy("subscriber_id").agg(F.max(month).alias("latest_month"), active.alias("active"))
    follows = lambda m: F.exists("active", lambda other: (other > m) & (other <= F.add_months(m, MONTHS_AWAY)))
    return months.select("subscriber_id", "latest_month", F.filter("active", lambda m: ~follows(m)).alias("lapses"))


def current_alerts(table: DataFrame) -> DataFrame:
    """The lapses whose months without activity have all been reached."""
    clock = table.agg(F.max("latest_month").alias("now"))
    each = table.select("subscriber_id", F.explode("lapses").alias("last_active_month"))
    # The clock is one row.
    return each.join(F.broadcast(clock), F.add_months("last_active_month", MONTHS_AWAY) <= F.col("now")).select("subscriber_id", "last_active_month")


def lapsed_subscriber_alerts(spark: SparkSession, source: str, folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """One alert for each time a subscriber was active and then not for two months.

    Started again with the same ``folder``, the stream resumes where it stopped.
    """
    base = folder or job_path(spark, source, "lapsed_subscriber_alerts", spark.sparkContext.applicationId)
    stream = read_table_stream(spark, source, "chapter_views", files_per_batch)
    drain(lapses(stream), f"{base}/checkpoint", upserting(spark, f"{base}/table", ["subscriber_id"]), output_mode="update")
    return current_alerts(read_merged(spark, f"{base}/table", ["subscriber_id"], schema=LAPSES))
