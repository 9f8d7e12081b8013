"""Reproducible train/holdout splits.

A keyed row's side is decided by a seeded hash of its key alone, so the same
seed and input give the same assignment however the data is partitioned,
and a row's side never depends on other rows.  The bucket is the first 32
bits of an MD5 digest modulo 10,000, which other SQL engines can recompute
exactly.  In tables without a key, a row is known by its values and its number among equal rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10_000


def hash_bucket(seed: int, key_cols: Sequence[str]) -> Column:
    """Bucket 0..9,999 of a row from its key columns and a seed."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in key_cols])
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % BUCKETS).cast("int")


def in_training(seed: int, key_cols: Sequence[str], train_share: float) -> Column:
    """True for rows on the training side of a split with the given training share."""
    return hash_bucket(seed, key_cols) < F.lit(int(round(train_share * BUCKETS)))


def label_split(df: DataFrame, key_cols: Sequence[str], train_share: float, seed: int, name: str = "split") -> DataFrame:
    """Add a column naming each row's side, 'train' or 'holdout'."""
    return df.withColumn(
        name, F.when(in_training(seed, key_cols, train_share), F.lit("train")).otherwise(F.lit("holdout"))
    )


def split_by_key(
    df: DataFrame, key_cols: Sequence[str], train_share: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Training and holdout rows of a keyed table; disjoint and together complete."""
    cond = in_training(seed, key_cols, train_share)
    return df.where(cond), df.where(~cond)


def split_rows(df: DataFrame, train_share: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Seeded split of a table without a key; repeated rows are separate rows.

    Equal rows are counted before they are dealt out by their number, so the split does not depend on
    files, partitions or the order of rows.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    rows = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).withColumn("_row", F.xxhash64(*df.columns))
    train = in_training(seed, ["_row", "_copy"], train_share)
    return rows.where(train).select(df.columns), rows.where(~train).select(df.columns)


def label_rows_split(df: DataFrame, train_share: float, seed: int, name: str = "split") -> DataFrame:
    """Rows of a keyless table with their side of a seeded split, 'train' or 'holdout'."""
    train, holdout = split_rows(df, train_share, seed)
    return train.withColumn(name, F.lit("train")).unionByName(holdout.withColumn(name, F.lit("holdout")))
