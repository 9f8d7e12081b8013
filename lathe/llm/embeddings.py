"""Near-duplicate embeddings by Euclidean p-stable hashing.

Vectors are normalised and projected on random Gaussian directions; each
projection is shifted and cut into cells of one width.  The cells of several
projections together are a bucket, and there are several tables of buckets.
Two close vectors share a bucket in at least one table with high
probability.  Pairs that meet are checked by their exact cosine.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.common import components, settled, table


@cache
def _projections(dim: int, tables: int, per_table: int, width: float, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    draw = np.random.default_rng([seed, dim])
    n = tables * per_table
    return draw.normal(size=(dim, n)), draw.uniform(0, width, n), draw.integers(1, 2**62, n, np.int64) | 1


def _unit(vectors: list[np.ndarray]) -> np.ndarray:
    x = np.stack(vectors).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _by_length(vectors: pd.Series) -> dict[int, np.ndarray]:
    return pd.Series(np.arange(len(vectors))).groupby(vectors.map(len).to_numpy()).apply(np.asarray).to_dict()


def buckets(vector: str, tables: int = 24, per_table: int = 16, width: float = 2.0, seed: int = 5) -> Column:
    """The bucket of a vector in each table, as an array of longs.  Vectors of unlike length do not share buckets by design."""

    @F.pandas_udf("array<long>")
    def hash_(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        for dim, rows in _by_length(vectors).items():
            directions, shift, mix = _projections(dim, tables, per_table, width, seed)
            cells = np.floor((_unit(list(vectors.iloc[rows])) @ directions + shift) / width).astype(np.int64) + dim
            keys = (cells * mix).reshape(len(rows), tables, per_table).sum(axis=2)
            for i, row in zip(rows, keys):
                out.iat[i] = row
        return out

    return hash_(F.col(vector))


def cosine(a: str, b: str) -> Column:
    """Cosine of two columns of usable vectors in double precision; 0 if their lengths differ."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        out = np.zeros(len(a))
        same = np.flatnonzero((a.map(len) == b.map(len)).to_numpy())
        for rows in _by_length(a.iloc[same]).values():
            at = same[rows]
            out[at] = np.einsum("ij,ij->i", _unit(list(a.iloc[at])), _unit(list(b.iloc[at])))
        return pd.Series(out)

    return compare(a, b)


def usable(vector: str) -> Column:
    """Vectors with finite components that are not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", min_cosine: float = 0.95,
                 tables: int = 24, per_table: int = 16, width: float = 2.0) -> DataFrame:
    """Rows ``(key, n_links, component_id, kept)``, one for each row of ``vectors``.

    Null, empty and zero vectors and those with null or non-finite components
    link with nothing.  Equal vectors are one class that is compared once, and each counts
    all others of the class as links.  Rows with a null key count as links, but
    cannot name a component; ``kept`` is false for them.
    """
    rows = settled(vectors.select(F.col(key).alias("id"), F.when(usable(vector), F.col(vector)).alias("v")))
    sound = rows.where("v is not null")
    classes = sound.groupBy("v").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"))
    classes = settled(classes)
    keyed = classes.where("id is not null").select("id", F.posexplode(buckets("v", tables, per_table, width)).alias("table", "bucket"))
    x, y = keyed.alias("x"), keyed.alias("y")
    met = x.join(y, [F.col("x.table") == F.col("y.table"), F.col("x.bucket") == F.col("y.bucket"), F.col("x.id") < F.col("y.id")])
    pairs = met.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    side = lambda c: classes.select(F.col("id").alias(c), F.col("v").alias("v" + c), F.col("n").alias("n" + c))
    links = settled(pairs.join(side("a"), "a").join(side("b"), "b").where(cosine("va", "vb") >= min_cosine).select("a", "b", "na", "nb"))
    both = links.select(F.col("a").alias("id"), F.col("nb").alias("n")).unionAll(links.select(F.col("b").alias("id"), F.col("na").alias("n")))
    others = both.groupBy("id").agg(F.sum("n").alias("others"))
    roots = components(links.select("a", "b")).withColumnRenamed("node", "id")
    found = classes.join(others, "id", "left").join(roots, "id", "left").select(
        "v", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("root")
    )
    out = rows.join(found, "v", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "id").alias("component_id")
    )
    return out.withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False)))


def embedding_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Groups of all embeddings whose cosine is 0.95 or more."""
    return near_vectors(table(spark, source, "embeddings"), min_cosine=0.95)
