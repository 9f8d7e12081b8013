"""Writing job outputs as Parquet tables and fitted models to the shared folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], spread_by: Sequence[str] | None = None
) -> None:
    """Overwrite only the partitions present in ``df``; other partitions are kept.

    Rewriting the same input therefore rewrites the same partitions with the
    same rows, which makes a rerun (also after a stop midway) idempotent.

    With ``spread_by`` the rows are first range-partitioned by the partition
    columns and then those columns, so each task writes one or two table
    partitions instead of a file for every partition it holds, and a large
    partition value is still split over many tasks by the ``spread_by``
    ranges.
    """
    if spread_by:
        df = df.repartitionByRange(*partition_by, *spread_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_back(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A table this library wrote.  One that may be empty needs its ``schema``, as no file tells it."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def save_model(model, path: str) -> None:
    """Persist a fitted MLlib model or pipeline, replacing an earlier save."""
    model.write().overwrite().save(path)
