"""Subscriber histories from monthly observations: unbroken runs of active months,
survival by billing period, each subscriber's past as model features, drift of
the churn features, and reach over any period from stored monthly summaries.

A subscriber is active in a calendar month if any of their rows in it has a
cancellation flag that is false.  Copies are collapsed before rows are
shuffled, so a subscriber brings at most one row for each month or day to a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.functions.columns import keep_false
from lathe.operators.sketches import exact_quantiles
from lathe.plans.subscribers import CATEGORIES, KEY, NUMERIC, observations
from lathe.session import job_path
from lathe.sources.sinks import read_back, write_partitions

# Runs of consecutive active months per subscriber, with the months away before each.
SPELLS_SQL = """
WITH a AS (SELECT DISTINCT subscriber_id, CAST(date_trunc('month', observation_date) AS DATE) AS month
           FROM chapter_views WHERE is_cancelled = false),
n AS (SELECT *, month - to_months(CAST(row_number() OVER (PARTITION BY subscriber_id ORDER BY month) AS INTEGER)) AS run FROM a),
s AS (SELECT subscriber_id, min(month) AS start_month, max(month) AS end_month, CAST(count(*) AS INTEGER) AS months
      FROM n GROUP BY subscriber_id, run)
SELECT subscriber_id, CAST(row_number() OVER w AS INTEGER) AS spell, start_month, end_month, months,
       CAST(datediff('month', lag(end_month) OVER w, start_month) - 1 AS INTEGER) AS months_away
FROM s WINDOW w AS (PARTITION BY subscriber_id ORDER BY start_month)
"""

# Product-limit estimate: of those still observed after each duration, the share that did not cancel then.
SURVIVAL_SQL = """
WITH s AS (
  SELECT arg_min(rebill_period_in_months, observation_date) AS rebill_period_in_months,
         min(CASE WHEN is_cancelled THEN observation_date END) IS NOT NULL AS lost,
         CAST(datediff('month', min(observation_date), coalesce(
           min(CASE WHEN is_cancelled THEN observation_date END), max(observation_date))) AS INTEGER) AS months
  FROM chapter_views GROUP BY subscriber_id),
c AS (SELECT rebill_period_in_months, months, count(*) AS n, count(*) FILTER (lost) AS cancelled FROM s GROUP BY 1, 2),
r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY rebill_period_in_months ORDER BY months DESC) AS BIGINT) AS at_risk FROM c)
SELECT a.rebill_period_in_months, a.months, a.at_risk, a.cancelled, a.n - a.cancelled AS censored,
       product(1 - b.cancelled / b.at_risk) AS survival
FROM r a JOIN r b ON a.rebill_period_in_months = b.rebill_period_in_months AND b.months <= a.months
GROUP BY ALL
"""

# The past of each subscriber at each observation, from a join of all their rows with the earlier ones.
HISTORY_SQL = """
WITH d AS (SELECT DISTINCT subscriber_id, observation_date, is_cancelled, coalesce(last_month_views, 0) AS views,
                  date_trunc('month', observation_date) AS month FROM chapter_views),
p AS (SELECT r.subscriber_id, r.observation_date, r.month, r.views, e.observation_date AS day, e.month AS then_month, e.views AS then_views,
             e.is_cancelled AS then_cancelled,
             max(CASE WHEN e.views > 0 THEN e.observation_date END) OVER (PARTITION BY r.subscriber_id, r.observation_date) AS last_seen
      FROM d r JOIN d e ON e.subscriber_id = r.subscriber_id AND e.observation_date <= r.observation_date)
SELECT subscriber_id, observation_date, CAST(datediff('month', min(day), observation_date) AS INTEGER) AS months_known,
       CAST(count(*) - 1 AS INTEGER) AS past_rows,
       CAST(sum(CASE WHEN then_month >= month - INTERVAL 2 MONTH THEN then_views ELSE 0 END) AS BIGINT) AS views_3_months,
       avg(CASE WHEN day < observation_date THEN then_views END) AS past_mean_views,
       CAST(count(*) FILTER (last_seen IS NULL OR day > last_seen) AS INTEGER) AS idle_rows,
       coalesce(bool_or(then_cancelled) FILTER (day < observation_date), false) AS was_cancelled
FROM p GROUP BY subscriber_id, observation_date
"""

_AS_TEXT = ", ".join(f"('{c}', CAST({c} AS VARCHAR), NULL)" for c in CATEGORIES)
_AS_NUMBER = ", ".join(f"('{c}', NULL, {c})" for c in NUMERIC)

# Stability index of every churn feature in each month against all months before it.
DRIFT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM chapter_views WHERE is_cancelled = false),
l AS (SELECT date_trunc('month', observation_date) AS month, f.feature, f.text, f.number
      FROM d, LATERAL (VALUES {_AS_TEXT}, {_AS_NUMBER}) f(feature, text, number)),
q AS (SELECT feature, unnest(quantile_disc(number, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS cut FROM l WHERE number IS NOT NULL GROUP BY feature),
b AS (SELECT month, feature, coalesce(text, CAST((SELECT count(DISTINCT cut) FROM q WHERE q.feature = l.feature AND cut < number) AS VARCHAR)) AS bin,
             text IS NULL AND number IS NULL AS missing FROM l),
c AS (SELECT month, feature, bin, missing, count(*) AS n FROM b GROUP BY ALL),
m AS (SELECT month, feature, sum(n) AS rows, sum(sum(n)) OVER (PARTITION BY feature ORDER BY month) - sum(n) AS earlier FROM c GROUP BY month, feature),
g AS (SELECT m.month, m.feature, any_value(m.rows) AS rows, any_value(m.earlier) AS earlier,
             greatest(coalesce(sum(c.n) FILTER (c.month = m.month), 0) / any_value(m.rows), 0) AS p,
             coalesce(sum(c.n) FILTER (c.month < m.month), 0) / any_value(m.earlier) AS q
      FROM m JOIN c ON c.feature = m.feature WHERE m.earlier > 0 GROUP BY m.month, m.feature, c.bin, c.missing)
SELECT CAST(month AS DATE) AS month, feature, CAST(any_value(rows) AS BIGINT) AS rows, CAST(any_value(earlier) AS BIGINT) AS earlier_rows,
       sum((if(p = 0, 0.0001, p) - if(q = 0, 0.0001, q)) * ln(if(p = 0, 0.0001, p) / if(q = 0, 0.0001, q))) AS drift
FROM g GROUP BY month, feature
"""


def _month(day: str | Column) -> Column:
    return F.trunc(day, "month")


def _number(month: str | Column) -> Column:
    """Calendar months as consecutive whole numbers."""
    return F.year(month) * 12 + F.month(month)


def active_months(rows: DataFrame) -> DataFrame:
    """Each subscriber's active months, once."""
    return keep_false(rows, "is_cancelled").select("subscriber_id", _month("observation_date").alias("month")).distinct()


def subscription_spells(spark: SparkSession, source: str) -> DataFrame:
    """Unbroken runs of active months, numbered per subscriber, with the months away before each.

    The months of one run keep the same distance to their position among the subscriber's active months.
    """
    by_month = Window.partitionBy("subscriber_id").orderBy("month")
    months = active_months(observations(spark, source)).withColumn("run", _number("month") - F.row_number().over(by_month))
    runs = months.groupBy("subscriber_id", "run").agg(
        F.min("month").alias("start_month"), F.max("month").alias("end_month"), F.count(F.lit(1)).cast("int").alias("months")
    )
    by_start = Window.partitionBy("subscriber_id").orderBy("start_month")
    away = _number("start_month") - _number(F.lag("end_month").over(by_start)) - 1
    return runs.select("subscriber_id", F.row_number().over(by_start).alias("spell"), "start_month", "end_month", "months", away.alias("months_away"))


def survival(durations: DataFrame, group: str, time: str, lost: str) -> DataFrame:
    """Product-limit survival per group: rows ``(group, time, at_risk, cancelled, censored, survival)``.

    ``lost`` tells whether a row's duration ended in a loss; the others were still there when last seen.  Only counts per
    duration reach the windows.
    """
    counts = durations.groupBy(group, time).agg(F.count_if(lost).alias("cancelled"), F.count_if(~F.col(lost)).alias("censored"))
    later, until = Window.partitionBy(group).orderBy(F.desc(time)), Window.partitionBy(group).orderBy(time)
    counts = counts.withColumn("at_risk", F.sum(F.col("cancelled") + F.col("censored")).over(later))
    kept = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(until)
    return counts.select(group, time, "at_risk", "cancelled", "censored", kept.alias("survival"))


def subscriber_survival_curve(spark: SparkSession, source: str) -> DataFrame:
    """Share of subscribers not yet cancelled after each number of months, per billing period of their first row."""
    first_loss = F.min(F.when(F.col("is_cancelled"), F.col("observation_date")))
    spans = observations(spark, source).groupBy("subscriber_id").agg(
        F.min_by("rebill_period_in_months", "observation_date").alias("rebill_period_in_months"),
        F.min("observation_date").alias("start"), first_loss.alias("loss"), F.max("observation_date").alias("end"),
    )
    months = _number(F.coalesce("loss", "end")) - _number("start")
    durations = spans.select("rebill_period_in_months", months.alias("months"), F.col("loss").isNotNull().alias("lost"))
    return survival(durations, "rebill_period_in_months", "months", "lost")


def subscriber_history_features(spark: SparkSession, source: str) -> DataFrame:
    """What was known of a subscriber at each observation: nothing later enters a row."""
    rows = observations(spark, source).dropDuplicates(KEY).select(
        *KEY, "is_cancelled", F.coalesce("last_month_views", F.lit(0)).cast("long").alias("views"), _number("observation_date").alias("month")
    )
    by_day = Window.partitionBy("subscriber_id").orderBy("observation_date")
    past, until = by_day.rowsBetween(Window.unboundedPreceding, -1), by_day.rowsBetween(Window.unboundedPreceding, 0)
    # Whole months first, less what the row's own month holds after it.
    three_months = F.sum("views").over(Window.partitionBy("subscriber_id").orderBy("month").rangeBetween(-2, 0))
    later = F.sum("views").over(Window.partitionBy("subscriber_id", "month").orderBy("observation_date").rowsBetween(1, Window.unboundedFollowing))
    rows = rows.withColumn("place", F.row_number().over(by_day))
    last_seen = F.max(F.when(F.col("views") > 0, F.col("place"))).over(until)
    return rows.select(
        *KEY,
        (F.col("month") - F.min("month").over(until)).alias("months_known"),
        (F.col("place") - 1).alias("past_rows"),
        (three_months - F.coalesce(later, F.lit(0))).alias("views_3_months"),
        F.avg("views").over(past).alias("past_mean_views"),
        (F.col("place") - F.coalesce(last_seen, F.lit(0))).alias("idle_rows"),
        F.coalesce(F.bool_or("is_cancelled").over(past), F.lit(False)).alias("was_cancelled"),
    )


def stability_index(counts: DataFrame, least: float = 0.0001) -> DataFrame:
    """Rows ``(month, feature, rows, earlier_rows, drift)`` from ``(month, feature, bin, n)``: each month against all before it.

    A share of 0 counts as ``least``.  Equal shares give 0, and any move adds to the index.
    """
    by_month, by_bin = Window.partitionBy("feature").orderBy("month"), Window.partitionBy("feature", "bin").orderBy("month")
    months = counts.groupBy("feature", "month").agg(F.sum("n").alias("rows"))
    months = months.withColumn("earlier_rows", F.sum("rows").over(by_month) - F.col("rows"))
    # Every bin of a feature takes part in each of its months, also where it has no rows.
    grid = months.join(counts.select("feature", "bin").distinct(), "feature").alias("g")
    same = [F.col("g.feature") == F.col("c.feature"), F.col("g.month") == F.col("c.month"), F.col("g.bin").eqNullSafe(F.col("c.bin"))]
    filled = grid.join(counts.alias("c"), same, "left").select("g.*", F.coalesce("n", F.lit(0)).alias("n"))
    filled = filled.withColumn("earlier", F.sum("n").over(by_bin) - F.col("n")).where("earlier_rows > 0")
    share = lambda part, of: F.when(F.col(part) == 0, F.lit(least)).otherwise(F.try_divide(part, of))
    shares = filled.select("month", "feature", "rows", "earlier_rows", share("n", "rows").alias("p"), share("earlier", "earlier_rows").alias("q"))
    return shares.groupBy("month", "feature", "rows", "earlier_rows").agg(F.sum((F.col("p") - F.col("q")) * F.log(F.col("p") / F.col("q"))).alias("drift"))


def subscriber_feature_drift(spark: SparkSession, source: str) -> DataFrame:
    """How far each churn feature has moved in each month from all earlier months of active observations.

    Numbers fall in bins between their deciles, texts and billing periods in one bin for each value, and nulls in their own.
    """
    rows = keep_false(observations(spark, source), "is_cancelled").dropDuplicates(KEY)
    texts = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("text"), F.lit(None).cast("int").alias("number")) for c in CATEGORIES]
    numbers = [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("string").alias("text"), F.col(c).alias("number")) for c in NUMERIC]
    long = rows.select(_month("observation_date").alias("month"), F.explode(F.array(*texts, *numbers)).alias("f")).select("month", "f.*")
    counts = long.groupBy("month", "feature", "text", "number").agg(F.count(F.lit(1)).alias("n"))
    cuts = exact_quantiles(counts, "feature", "number", "n", 10, "cuts")
    bin_ = F.coalesce("text", F.size(F.filter("cuts", lambda c: c < F.col("number"))).cast("string"))
    bins = counts.join(cuts, "feature", "left").withColumn("bin", F.when(F.col("text").isNotNull() | F.col("number").isNotNull(), bin_))
    return stability_index(bins.groupBy("month", "feature", "bin").agg(F.sum("n").alias("n")))


def store_monthly_reach(rows: DataFrame, path: str, log_k: int = 14) -> None:
    """Write one mergeable summary of the subscribers of each month in ``rows``; other months stay as they are.

    A summary takes some 10 KB.  Its estimates are off by about 1%.
    """
    months = rows.groupBy(_month("observation_date").alias("month")).agg(F.hll_sketch_agg("subscriber_id", log_k).alias("subscribers"))
    write_partitions(months, path, ["month"])


def reach_between_months(summaries: DataFrame) -> DataFrame:
    """Estimated distinct subscribers between every two stored months, from the summaries alone."""
    until = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    starts = summaries.withColumn("months", F.collect_list("month").over(until)).withColumn("from_month", F.explode("months"))
    merged = F.hll_union_agg("subscribers").over(Window.partitionBy("from_month").orderBy("month"))
    return starts.select("from_month", F.col("month").alias("to_month"), F.hll_sketch_estimate(merged).alias("subscribers"))


def subscriber_reach_any_period(spark: SparkSession, source: str) -> DataFrame:
    """Distinct subscribers observed between any two months, answered from stored monthly summaries."""
    path = job_path(spark, source, "subscriber_reach", spark.sparkContext.applicationId)
    rows = observations(spark, source)
    store_monthly_reach(rows, path)
    return reach_between_months(read_back(spark, path, "subscribers binary, month date"))
