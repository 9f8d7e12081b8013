"""Declared schemas of the six raw exports, so no read infers types."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind(), True) for name, kind in fields])


COMPETITORS = _schema(
    ("competitor_id", LongType),
    ("gender", StringType),
    ("age", IntegerType),
    ("height", IntegerType),
    ("weight", IntegerType),
    ("no_of_reps", IntegerType),
)

FREE_TRIALS = _schema(
    ("country", StringType),
    ("rebill_period", IntegerType),
    ("payments_made", IntegerType),
    ("chapter_access_count", IntegerType),
    ("seconds_watched", LongType),
)

HOUSE_SALES = _schema(
    ("id", LongType),
    ("date", StringType),
    ("price", DoubleType),
    ("bedrooms", IntegerType),
    ("bathrooms", DoubleType),
    ("sqft_living", IntegerType),
    ("sqft_lot", IntegerType),
    ("floors", DoubleType),
    ("waterfront", IntegerType),
    ("view", IntegerType),
    ("condition", IntegerType),
    ("grade", IntegerType),
    ("sqft_above", IntegerType),
    ("sqft_basement", IntegerType),
    ("yr_built", IntegerType),
    ("yr_renovated", IntegerType),
    ("zipcode", IntegerType),
    ("lat", DoubleType),
    ("long", DoubleType),
    ("sqft_living15", IntegerType),
    ("sqft_lot15", IntegerType),
)

CHAPTER_VIEWS = _schema(
    ("subscriber_id", LongType),
    ("observation_date", DateType),
    ("is_cancelled", BooleanType),
    ("first_sub", IntegerType),
    ("age", IntegerType),
    ("all_time_views", IntegerType),
    ("last_month_views", IntegerType),
    ("next_month_views", IntegerType),
    ("payment_method_type", StringType),
    ("country", StringType),
    ("rebill_period_in_months", IntegerType),
)

COURSE_VIEWS = _schema(
    ("user_id", LongType),
    ("course_id", IntegerType),
    ("proportion_watched", DoubleType),
)

SCORE_REQUESTS = _schema(
    ("user_id", LongType),
    ("course_id", IntegerType),
    ("proportion_watched", DoubleType),
)

TABLES = {
    "competitors": COMPETITORS,
    "free_trials": FREE_TRIALS,
    "house_sales": HOUSE_SALES,
    "chapter_views": CHAPTER_VIEWS,
    "course_views": COURSE_VIEWS,
    "score_requests": SCORE_REQUESTS,
}

# Columns that identify a row; rows equal in them are exact copies of each other.
KEYS = {
    "competitors": ["competitor_id"],
    "house_sales": ["id", "date"],
    "chapter_views": ["subscriber_id", "observation_date"],
}
