"""Nearest earlier neighbours on a sphere, found in grid cells instead of all pairs.

Every row looks in its own cell and the eight around it.  Whatever lies outside
them is further away than one cell is wide, so a row whose last wanted neighbour is
nearer than that is done.  The others look again in cells four times as wide,
until one cell holds everything.  Few rows get that far: those at the edge
and those with few rows before them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lathe.session import blocks_for, work_root

EARTH_RADIUS = 6_371_000.0
#: The finest grid has 2 ** FINEST cells around the sphere, some 40 m each at the equator.
FINEST = 20
#: Pairs that a task compares on average, and so few that all that is left is compared at once.
PAIRS_PER_TASK = 1_000_000


def great_circle(lat_1: Column, long_1: Column, lat_2: Column, long_2: Column) -> Column:
    """Distance in metres between two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat_1, lat_2) + F.cos(F.radians(lat_1)) * F.cos(F.radians(lat_2)) * half(long_1, long_2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(F.lit(1.0), chord)))


def _cell(lat: Column, long: Column, level: int, down: int = 0, right: int = 0) -> Column:
    """Number of the cell of a place, or of the one ``down`` and ``right`` of it; cells meet again behind the date line."""
    across = 2**level
    return (F.floor((lat + 90) * across / 360) + down) * across + F.pmod(F.floor((long + 180) * across / 360) + right, F.lit(across))


def _start_level(rows: DataFrame, per_cell: int) -> int:
    """The finest grid whose cells with rows hold ``per_cell`` of them on average."""
    levels = range(2, FINEST + 1, 2)
    n, *cells = rows.agg(F.count(F.lit(1)), *[F.approx_count_distinct(_cell(F.col("lat"), F.col("long"), level)) for level in levels]).first()
    return max([level for level, c in zip(levels, cells) if n >= per_cell * c], default=0)


def nearest_earlier(rows: DataFrame, known: DataFrame, k: int, per_cell: int = 8) -> DataFrame:
    """Rows ``(id, day, rank, other_id, other_day, distance_m)``: the ``k`` nearest ``known`` places of an earlier day for each of ``rows``.

    Both sides have ``id``, ``day``, ``lat`` (-90 to 90) and ``long`` (-180 to 180), and (id, day) names a row.  Places of the same id are left out.
    Distances are whole metres; ties go to the later day, then to the smaller id.  A row with fewer places before it has
    fewer neighbours.
    """
    work_root(rows.sparkSession)
    rows, known = rows.select("id", "day", "lat", "long").checkpoint(), known.select("id", "day", "lat", "long").checkpoint()
    level, done, waiting, n_waiting = _start_level(known, per_cell), [], rows, rows.count()
    order = Window.partitionBy("id", "day").orderBy("distance_m", F.desc("other_day"), "other_id")
    while True:
        offsets = [(down, right) for down in (-1, 0, 1) for right in (-1, 0, 1)] if level else [(0, 0)]
        cells = F.array(*[_cell(F.col("lat"), F.col("long"), level, *offset) if level else F.lit(0) for offset in offsets])
        # Coarse cells are for early rows: later places can't be their neighbours.
        last_day = waiting.agg(F.max("day")).first()[0]
        places = known.where(F.col("day") < F.lit(last_day)).select(
            F.col("id").alias("other_id"), F.col("day").alias("other_day"), F.col("lat").alias("other_lat"), F.col("long").alias("other_long"),
            (_cell(F.col("lat"), F.col("long"), level) if level else F.lit(0)).alias("cell"),
        )
        # Some rows meet many times more places than the average cell holds.
        parts = blocks_for(n_waiting * 9 * per_cell * 2, PAIRS_PER_TASK)
        looking = waiting.withColumn("cell", F.explode(F.array_distinct(cells))).repartition(parts, "cell")
        met = looking.join(places.repartition(parts, "cell"), "cell").where("other_day < day and other_id <> id")
        distance = great_circle(F.col("lat"), F.col("long"), F.col("other_lat"), F.col("other_long"))
        found = met.withColumn("distance_m", F.floor(distance + 0.5)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found = found.select("id", "day", "lat", "rank", "other_id", "other_day", "distance_m").checkpoint()
        if not level:
            return reduce(DataFrame.unionByName, [*done, found.drop("lat")])
        # A place outside the cells is a cell's width away, north or south, or beyond the next meridian.
        width = F.radians(F.lit(360 / 2**level))
        reach = EARTH_RADIUS * F.least(width, F.asin(F.cos(F.radians("lat")) * F.sin(width)))
        complete = found.where((F.col("rank") == k) & (F.col("distance_m") < F.floor(reach))).select("id", "day").checkpoint()
        done.append(found.drop("lat").join(complete, ["id", "day"], "left_semi"))
        waiting = waiting.join(complete, ["id", "day"], "left_anti").checkpoint()
        n_waiting = waiting.count()
        if not n_waiting:
            return reduce(DataFrame.unionByName, done)
        level = 0 if n_waiting * places.count() <= PAIRS_PER_TASK else max(0, level - 2)
