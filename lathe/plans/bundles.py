"""Sets of courses that many users watch, as candidates for bundles and learning paths."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.plans.courses import views
from lathe.session import job_path
from lathe.sources.sinks import read_back, write_table


BASKETS_PER_TASK = 100_000
ITEM_TYPES = {"int": pa.int32(), "bigint": pa.int64()}


def _bitmaps(batches: Iterator[pa.RecordBatch], wanted: set[int] | None, one_in: int) -> tuple[dict[int, np.ndarray], int]:
    """For each item the baskets of one task that hold it, as a bitmap, and their number.

    Without ``wanted`` items, those that at least one basket in ``one_in`` holds.
    """
    held, ends, n = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for batch in batches:
        lists = batch.column(0)
        sizes = np.diff(lists.offsets.to_numpy())
        held.append(lists.flatten().to_numpy(zero_copy_only=False))
        ends.append(n + np.repeat(np.arange(len(sizes)), sizes))
        n += len(sizes)
    items, baskets = np.concatenate(held), np.concatenate(ends)
    order = np.argsort(items, kind="stable")
    names, starts = np.unique(items[order], return_index=True)
    maps = {}
    for name, rows in zip(names.tolist(), np.split(baskets[order], starts[1:])):
        if len(rows) * one_in >= n if wanted is None else name in wanted:
            present = np.zeros(n, bool)
            present[rows] = True
            maps[name] = np.packbits(present)
    return maps, n


def _common(maps: dict[int, np.ndarray], least: float) -> Iterator[tuple[int, ...]]:
    """Every set of items that ``least`` baskets or more hold together, its items in ascending order."""
    open_sets = [((), sorted(maps.items()))]
    while open_sets:
        items, further = open_sets.pop()
        for i, (item, baskets) in enumerate(further):
            yield (*items, item)
            both = [(other, baskets & rows) for other, rows in further[i + 1 :]]
            both = [(other, rows) for other, rows in both if np.bitwise_count(rows).sum() >= least]
            if both:
                open_sets.append(((*items, item), both))


def frequent_sets(pairs: DataFrame, basket: str, item: str, one_in: int) -> tuple[DataFrame, int]:
    """Rows ``(items, freq)``: every set of items that at least one basket in ``one_in`` holds, and the number of baskets.

    Items are int or bigint.  A set that reaches this share of all baskets reaches it among those of some task too.  So each task first finds the
    sets that are frequent among its own baskets, then all of these are counted in every task.  Tasks
    hold many baskets, as chance makes more sets frequent among few.
    """
    kind = pairs.schema[item].dataType.simpleString()
    about = pairs.agg(F.approx_count_distinct(basket)).first()[0]
    baskets = pairs.repartition(max(1, about // BASKETS_PER_TASK), basket).groupBy(basket).agg(F.collect_set(item).alias("items")).select("items")
    baskets = baskets.persist()

    def local(batches):
        maps, n = _bitmaps(batches, None, one_in)
        found = _common(maps, n / one_in)
        while some := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_pydict({"items": some}, pa.schema([("items", pa.list_(ITEM_TYPES[kind]))]))

    try:
        n = baskets.count()
        candidates = sorted(tuple(r[0]) for r in baskets.mapInArrow(local, f"items array<{kind}>").distinct().collect())
        wanted = {i for items in candidates for i in items}

        def count(batches):
            maps, _ = _bitmaps(batches, wanted, one_in)
            none, counts, path = np.zeros(0, np.uint8), np.zeros(len(candidates), np.int64), []
            for k, items in enumerate(candidates):
                # In this order a set comes right after those it begins with.
                del path[len(items) - 1 :]
                rows = maps.get(items[-1], none)
                path.append(rows if not path else path[-1] & rows if len(rows) and len(path[-1]) else none)
                counts[k] = np.bitwise_count(path[-1]).sum()
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(candidates)), "freq": counts})

        counted = baskets.mapInArrow(count, "place long, freq long").groupBy("place").agg(F.sum("freq").alias("freq"))
        named = pairs.sparkSession.createDataFrame(list(enumerate(map(list, candidates))), f"place long, items array<{kind}>")
        found = named.join(counted.where(F.col("freq") * one_in >= n), "place").select("items", "freq").checkpoint()
    finally:
        baskets.unpersist()
    return found, n


def frequent_course_sets(spark: SparkSession, source: str) -> DataFrame:
    """Sets of three or more courses that at least 2% of all users watch, with share and lift over chance."""
    out = job_path(spark, source, "frequent_course_sets")
    found, users = frequent_sets(views(spark, source).select("user_id", "course_id"), "user_id", "course_id", one_in=50)
    sets = found.where(F.size("items") >= 3).select(F.sort_array("items").alias("courses"), F.size("items").alias("size"), F.col("freq").alias("users"))
    share = F.try_divide("freq", F.lit(users))
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("course_id"), share.alias("own_share"))
    chance = sets.select("courses", F.explode("courses").alias("course_id")).join(single, "course_id").groupBy("courses").agg(F.product("own_share").alias("chance"))
    of_all = F.try_divide("users", F.lit(users))
    write_table(sets.join(chance, "courses").select("courses", "size", "users", of_all.alias("share"), (of_all / F.col("chance")).alias("lift")), out)
    return read_back(spark, out)
