"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it has kept, applies one
operator of ``lathe.llm`` to all of them, and is written to the shared
folder before the next one starts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.common import table, word_count
from lathe.llm.language_id import language, train
from lathe.llm.mixing import mixed
from lathe.llm.packing import pack_documents
from lathe.llm.secret_scan import redacted
from lathe.llm.simhash import near_duplicates
from lathe.session import work_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language the model rejects."""
    return docs.where(~language(train(docs))["rejected"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, if any of them has one.

    Rows that repeat an id are told apart by their text; of rows that agree in both, one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"))
    named = docs.withColumn("_row", row)
    groups = near_duplicates(named, key="_row", shingle=3, max_distance=2)
    first = groups.where("_row = component_id").groupBy("_row").agg(F.count(F.lit(1)).alias("_rows"))
    # Most documents are kept, so their list grows with the corpus and is not broadcast.
    kept = named.join(first.hint("merge"), "_row")
    # Few rows are repeated whole, so only these are grouped with their texts.
    return kept.where("_rows = 1").unionAll(kept.where("_rows > 1").dropDuplicates(["_row"])).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets of every text and count its characters anew."""
    clean = docs.withColumn("text", redacted("text"))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for, which may be never."""
    mix = mixed(docs.withColumn("_words", word_count("text")), "_words")
    return mix.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
