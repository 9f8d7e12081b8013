"""License notices in text, found by votes on diagonals.

Every run of ``WIDTH`` words of a text is hashed and joined with the places where a
template has the same words.  A place in the text less the place in the template
names a diagonal, so a notice puts all its votes on one diagonal, and words
left out or added move the rest to a neighbouring one.  Diagonals with enough
votes between them are spans, which are then compared with the template word by word.
"""

from __future__ import annotations

from collections.abc import Mapping
from difflib import SequenceMatcher
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.llm.common import settled, table

#: Words that are hashed together; no template may have fewer.
WIDTH = 2

#: Names of licenses, which must stand in the text word by word.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Versions and variants, which must stand in the text word by word.
VERSIONS = {
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "apache license version 2 0": "apache-2.0",
    "cc by 4 0": "cc-by-4.0",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "mozilla public license": "mpl",
}

#: Opening words of license texts, which may have been edited a little.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "this work is licensed under a creative commons attribution": "creative-commons",
}

# ASCII letters in lower case, digits and all bytes of other characters stay; the rest parts words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_N_WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: str | None) -> list[bytes]:
    """Words of a text in lower case: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def rolling_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each run of ``WIDTH`` words."""
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    n = max(0, len(words) - WIDTH + 1)
    out = np.zeros(n, np.uint64)
    for i in range(WIDTH):
        out = out * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    return out.view(np.int64)


def _hashes(text: str) -> Column:
    @F.pandas_udf("array<long>")
    def read(texts: pd.Series) -> pd.Series:
        return pd.Series([rolling_hashes(words_of(x)) for x in texts])

    return read(F.col(text))


def likeness(template: list[bytes], words: list[bytes]) -> tuple[float, int, int]:
    """The share of a template's words that stand in ``words`` in the same order, and where they start and end."""
    *same, _ = SequenceMatcher(None, template, words, autojunk=False).get_matching_blocks()
    if not same:
        return 0.0, 0, 0
    return sum(block.size for block in same) / len(template), same[0].b, same[-1].b + same[-1].size


def license_spans(docs: DataFrame, text: str = "text", names: Mapping[str, str] = NAMES | VERSIONS, notices: Mapping[str, str] = NOTICES,
                  similarity: float = 0.8) -> DataFrame:
    """Rows ``(content, spans)``: where the texts of this ``xxhash64`` may hold a template.

    A span has the number of a ``template``, names first, and its ``first`` and ``last`` diagonal.  A notice of n words of
    which the share ``similarity`` stands in a text has at least ``n - 1 - 2 * (1 - similarity) * n`` votes, so
    none is missed.  Copies of a text vote together, which can only add spans.
    """
    templates = [(phrase.encode().split(), True) for phrase in names] + [(notice.encode().split(), False) for notice in notices]
    if any(len(words) < WIDTH for words, _ in templates):
        raise ValueError(f"a template needs {WIDTH} words or more")
    places = [(int(h), t, at) for t, (words, _) in enumerate(templates) for at, h in enumerate(rolling_hashes(words))]
    slack = [0 if exact else int(2 * (1 - similarity) * len(words)) for words, exact in templates]
    needed = [len(words) - WIDTH + 1 - s for (words, _), s in zip(templates, slack)]
    spark = docs.sparkSession
    known = spark.createDataFrame(places, "hash long, template int, at int")
    # About 16 MB; a longer list is shuffled.
    known = F.broadcast(known) if len(places) <= 1_000_000 else known
    per_template = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("template") + 1)
    runs = docs.select(F.xxhash64(text).alias("content"), F.posexplode(_hashes(text)).alias("place", "hash"))
    votes = runs.join(known, "hash").groupBy("content", "template", (F.col("place") - F.col("at")).alias("diagonal")).agg(F.count(F.lit(1)).alias("votes"))
    by_diagonal = Window.partitionBy("content", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > per_template(slack)
    merged = votes.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("new").over(by_diagonal))
    spans = merged.groupBy("content", "template", "span").agg(F.min("diagonal").alias("first"), F.max("diagonal").alias("last"), F.sum("votes").alias("votes"))
    spans = spans.where(F.col("votes") >= per_template(needed))
    return spans.groupBy("content").agg(F.collect_list(F.struct("template", "first", "last")).alias("spans"))


def license_labels(docs: DataFrame, key: str = "doc_id", text: str = "text", names: Mapping[str, str] = NAMES, versions: Mapping[str, str] = VERSIONS,
                   notices: Mapping[str, str] = NOTICES, similarity: float = 0.8) -> DataFrame:
    """Rows ``(key, n_words, n_base, first_word, last_word, base_labels, labels, score, spans)``, one for each row of ``docs``.

    ``n_base`` counts all places where a phrase of ``names`` stands, ``first_word`` and ``last_word`` are the first and last of
    them.  ``labels`` has those of all templates.  ``score`` is the highest share of a template found, 1 for an exact one.
    ``spans`` lists each template found: its label, first word, number of words and share.  Null texts and texts without words count as empty: they have no
    places and score 0.  Repeated rows and null keys are answered like any other; other columns are not read.
    """
    phrases = names | versions
    templates = [(w.encode().split(), label) for w, label in [*phrases.items(), *notices.items()]]
    spans = settled(license_spans(docs, text, phrases, notices, similarity))
    result = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
              "spans array<struct<label: string, first_word: long, n_words: long, share: double>>")

    @F.pandas_udf(result)
    def verify(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for content, candidates in zip(texts, spans):
            words, base, labels, found = words_of(content), [], set(), []
            for span in candidates:
                number, first, last = span["template"], span["first"], span["last"]
                template, label = templates[number]
                start, end = max(0, first), min(len(words), last + len(template))
                if number < len(phrases):
                    share = float(words[start:end] == template)
                else:
                    share, first, last = likeness(template, words[start:end])
                    start, end = start + first, start + last
                if share < (1 if number < len(phrases) else similarity):
                    continue
                found.append((label, start, end - start, share))
                if number < len(names):
                    base.append((start, label))
            base_labels, labels = {label for _, label in base}, {f[0] for f in found}
            places = [start for start, _ in base]
            out.append((len(words), len(base), min(places, default=None), max(places, default=None), ",".join(sorted(base_labels)),
                        ",".join(sorted(labels)), max((f[3] for f in found), default=0.0), sorted(found)))
        frame = pd.DataFrame(out, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"])
        return frame.astype({"first_word": "Int64", "last_word": "Int64"})

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("content"))
    checked = rows.join(spans, "content").select("id", verify("text", "spans").alias("r")).select(F.col("id").alias(key), "r.*")
    n_words = F.coalesce(F.regexp_count("text", F.lit(_N_WORDS)), F.lit(0)).cast("long")
    others = rows.select("id", "content", n_words.alias("n_words")).join(spans, "content", "left_anti")
    none = {"n_base": F.lit(0).cast("long"), "first_word": F.lit(None).cast("long"), "last_word": F.lit(None).cast("long"),
            "base_labels": F.lit(""), "labels": F.lit(""), "score": F.lit(0.0), "spans": F.array().cast(checked.schema["spans"].dataType)}
    return checked.unionByName(others.select(F.col("id").alias(key), "n_words", *[c.alias(n) for n, c in none.items()]))


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """License names and notices in all documents."""
    return license_labels(table(spark, source, "documents")).drop("spans")
