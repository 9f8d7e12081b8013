"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its letter pairs and triples,
which are hashed into a fixed number of buckets.  A linear softmax over that
average gives the language.  Both parts are trained together by stochastic
gradient descent on a bounded sample of labelled rows.  A temperature fitted
on rows kept out of the training turns the softmax into calibrated
probabilities, so a text is rejected when its best language is more likely
wrong than right.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.llm.common import table

#: The language of a text without letters.
UNDETERMINED = "und"

_BLOCK = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """``scores`` holds each bucket's share of every language's logit: the embeddings times the softmax weights."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    min_confidence: float


@cache
def _letters() -> np.ndarray:
    """The lower-case code point of each letter; 0 for all other characters."""
    codes = np.zeros(0x110000, np.uint64)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            codes[i] = ord(low) if len(low) == 1 else i
    return codes


def subwords(text: str, bits: int):
    """Yield the bucket numbers of the letter pairs and triples of ``text``, block by block.

    A word's first and last letter also form a pair and a triple with its border.
    """
    padded = f" {text}  "
    for start in range(0, len(text) + 1, _BLOCK):
        piece = padded[start : start + _BLOCK + 2]
        a = _letters()[np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)]
        pairs = a[:-1] * np.uint64(0x9E3779B97F4A7C15) + a[1:]
        triples = pairs[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + a[2:] + np.uint64(1)
        pairs = pairs[:-1][(a[:-2] | a[1:-1]) > 0]
        found = np.concatenate([pairs, triples[a[1:-1] > 0]]) * np.uint64(0xD6E8FEB86659FD93)
        yield (found >> np.uint64(64 - bits)).astype(np.int64)


def _features(bits: int):
    def read(batches):
        for batch in batches:
            ids, counts = [], []
            for text in batch["text"]:
                total = np.zeros(1 << bits, np.int64)
                for found in subwords(text, bits):
                    total += np.bincount(found, minlength=1 << bits)
                ids.append(np.flatnonzero(total).astype(np.int32))
                counts.append(total[ids[-1]].astype(np.float32))
            yield pd.DataFrame({"label": batch["label"], "ids": ids, "counts": counts})

    return read


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    key: str = "doc_id",
    rows_per_language: int = 600,
    max_rows: int = 6000,
    bits: int = 15,
    dim: int = 16,
    epochs: int = 12,
    rate: float = 2.0,
    min_confidence: float = 0.5,
    seed: int = 7,
) -> LanguageModel:
    """Fit a model on at most ``rows_per_language`` rows of each label and ``max_rows`` in all.

    The rows with the smallest hash of ``key`` are taken, so the same table
    gives the same model.  Rows without a text, letters or label teach
    nothing.  Without any usable row the model knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label"), F.xxhash64(key, label).alias("at"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy("at"))
    usable = rows.where("label is not null and text is not null").select("label", "at")
    chosen = usable.withColumn("n", rank).where(F.col("n") <= rows_per_language).orderBy("n", "at").limit(max_rows)
    # At most max_rows hashes, so they fit into a broadcast whatever the size of the table.
    sample = rows.join(F.broadcast(chosen.select("at").distinct()), "at").select("label", "text", "at")
    sample = sample.where("label is not null and text is not null").orderBy("at", "text").limit(max_rows).select("label", "text")
    data = sample.mapInPandas(_features(bits), "label string, ids array<int>, counts array<float>").toPandas()
    data = data[data["ids"].map(len).astype(int) > 0]
    languages = tuple(sorted(set(data["label"])))
    if not languages:
        return LanguageModel((), np.zeros((1 << bits, 0), np.float32), np.zeros(0), min_confidence)
    truth = np.array([languages.index(x) for x in data["label"]])
    items = [(i, (c / c.sum())[:, None]) for i, c in zip(map(np.asarray, data["ids"]), map(np.asarray, data["counts"]))]
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(items))
    held, taught = order[: len(items) // 5], order[len(items) // 5 :]
    embedding = draw.normal(0, 1 / dim, (1 << bits, dim))
    weights, bias = np.zeros((dim, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in draw.permutation(taught):
            ids, share = items[i]
            x = (embedding[ids] * share).sum(axis=0)
            error = _softmax(x @ weights + bias)
            error[truth[i]] -= 1
            back = weights @ error
            weights -= step * np.outer(x, error)
            bias -= 0.1 * step * error
            embedding[ids] -= step * len(ids) ** 0.5 * share * back
    scores = embedding @ weights
    logits = np.array([(scores[ids] * share).sum(axis=0) + bias for ids, share in (items[i] for i in held)])
    scale = 1.0
    if len(held):
        known = truth[held]
        loss = lambda s: -np.log(_softmax(logits * s)[np.arange(len(held)), known] + 1e-12).mean()
        scale = min(np.geomspace(0.05, 20, 60), key=loss)
    return LanguageModel(languages, (scores * scale).astype(np.float32), bias * scale, min_confidence)


def predict(model: LanguageModel, text: str | None) -> tuple[str, float, bool]:
    """(language, probability, rejected) of one text."""
    bits = len(model.scores).bit_length() - 1
    total, n = np.zeros(len(model.languages)), 0
    for found in subwords(text or "", bits):
        total += model.scores[found].sum(axis=0, dtype=np.float64)
        n += len(found)
    if not n or not model.languages:
        return UNDETERMINED, 0.0, True
    chance = _softmax(total / n + model.bias)
    best = int(chance.argmax())
    return model.languages[best], float(chance[best]), bool(chance[best] < model.min_confidence)


def language(model: LanguageModel, text: str = "text") -> Column:
    """The struct (lang, score, rejected) of every whole text of a column.

    A null or empty text, and one without a letter, gives ``und``, 0 and
    rejected.  Only the text column is read; all other columns stay as they are.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(model, x) for x in texts], columns=["lang", "score", "rejected"])

    return identify(F.col(text))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled documents.

    ``held_out`` marks the quarter that took no part in the training, so the
    accuracy there is the accuracy on new text.
    """
    docs = table(spark, source, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
