"""Batch and stream readers for the raw exports.

Parquet and CSV are read with a declared schema, so no extra pass over the
data is spent on type inference and every part file gets the same types.
``read_csv`` still offers inference for ad-hoc files without a schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lathe.sources.schemas import TABLES


def table_path(source: str, name: str) -> str:
    """Location of a named export below an input folder (a file or a folder of part files)."""
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one of the six exports with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(source, name))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    header: bool = True,
    null_value: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files (a file, a folder or a glob such as ``dir/part-r-*.csv``) as one table.

    With a schema the files are read once; without one Spark infers the
    column types from the data, which costs an extra pass.  ``null_value``
    is the text that marks NULL; by default an empty field is NULL, and so
    is a quoted empty string, so exports that keep empty strings should mark
    NULL with their own text (such as ``\\N``).  ``multi_line`` keeps fields with a
    newline whole; a file is then read by one task.
    """
    reader = spark.read.option("header", header).option("multiLine", multi_line)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_table_stream(spark: SparkSession, source: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read an export as a stream of arriving Parquet files with its declared schema.

    An export is either a folder of part files, watched as it is, or a single
    file, in which case its folder is watched for files of that name only.
    """
    path = table_path(source, name)
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = spark.read.schema(TABLES[name]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").split("/")[-1]):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)
    return reader.parquet(path)
