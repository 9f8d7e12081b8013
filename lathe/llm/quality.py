"""Quality rules: base counts of a text, and its divergence from the languages of the corpus.

A text is described by two histograms: its characters by class, and its
words by a short list of common words.  Running prose of one language has
similar histograms, while shouting, tables, markup and word salad differ.
The Jensen-Shannon distance to the nearest language tells them apart.
Everything is computed by Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lathe.llm.common import settled, table

_SPACE = r"[\x20\x09-\x0D]+"
_WINDOW = 3

#: Classes of characters; whatever else a text's words hold, mostly small letters, is one more class.
SYMBOLS, NON_ASCII = r"[#*$%&|<>]", r"[^\x00-\x7F]"
CHARACTER_CLASSES = ("[A-Z]", "[0-9]", r"[.,;:?!'\"()-]", SYMBOLS, NON_ASCII)

#: Frequent short words of English, German, French and Spanish.
COMMON_WORDS = tuple(dict.fromkeys((
    "the of and to in is that for "
    "der die und das mit von zu den "
    "de la le et les des un que "
    "el en y los se con una por"
).split()))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def with_repeated_words(df: DataFrame, words: str, n: str, name: str) -> DataFrame:
    """Add how many words lie in a window of three words that is found twice or more in the array ``words`` of ``n`` words.

    A text whose windows all differ, as most do, is done after one look at their hashes.  Otherwise each
    window is one number: its hash, rounded to a multiple of ``n``, plus its position.
    Sorting puts equal windows side by side, so the work grows with n log n however
    often a text repeats itself.
    """
    hashed = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, _WINDOW)]))
    df = df.withColumn("_hashes", F.when(F.col(n) >= _WINDOW, F.slice(hashed, 1, (F.col(n) - _WINDOW + 1).cast("int"))))
    rounded = lambda x: x - F.pmod(x, F.col(n))
    placed = F.sort_array(F.transform("_hashes", lambda x, i: rounded(F.shiftright(x, 1)) + i))
    df = df.withColumn("_windows", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), placed)).drop("_hashes")
    same = lambda x, i: F.coalesce(rounded(F.get("_windows", i)) == rounded(x), F.lit(False))
    repeated = F.filter("_windows", lambda x, i: same(x, i - 1) | same(x, i + 1))
    starts = F.sort_array(F.transform(repeated, lambda x: F.pmod(x, F.col(n))))
    none = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end"))
    add = lambda seen, x: F.struct(
        (seen["total"] + x + _WINDOW - F.greatest(x, seen["end"])).alias("total"), (x + _WINDOW).alias("end")
    )
    return df.withColumn(name, F.coalesce(F.aggregate(starts, none, add, lambda seen: seen["total"]), F.lit(0)).cast("long")).drop("_windows")


def measured(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Base counts and both histograms of every whole text; a null text counts as empty."""
    content = F.coalesce(F.col(text), F.lit(""))
    df = docs.select(F.col(key).alias("id"), F.col(language).alias("lang"), content.alias("text"))
    df = df.withColumn("words", F.array_remove(F.split("text", _SPACE), ""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    classes = [F.regexp_count("text", F.lit(c)) for c in CHARACTER_CLASSES]
    df = df.select(
        "id", "lang", "words", F.size("words").cast("long").alias("n_words"), lines.alias("lines"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"), F.array(*classes).alias("chars"),
        F.filter("words", lambda w: w.isin(*COMMON_WORDS)).alias("common"),
    )
    df = with_repeated_words(df, "words", "n_words", "n_repeat_words")
    count = lambda w: F.size("common") - F.size(F.array_remove("common", w))
    rest = F.array((F.col("n_words") - F.size("common")).cast("int"))
    others = F.array((F.col("word_chars") - _sum(F.col("chars"))).cast("int"))
    return df.select(
        "id", "lang", "n_words", "word_chars", F.col("chars")[CHARACTER_CLASSES.index(SYMBOLS)].cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.concat("chars", others).alias("chars"), F.concat(*[F.array(count(w)) for w in COMMON_WORDS], rest).alias("common"),
    )


def base_failed() -> Column:
    """Texts of fewer than 50 words, or with more than half of their words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def language_references(rows: DataFrame) -> list[Row]:
    """Both histograms of each language with sound texts, however few: one row per language.

    The share of a character class is its median over the texts, so that junk,
    which piles up in a few classes, does not shape the reference.  Common words are
    summed, as many of them are rare in a single text.
    """
    total = _sum(F.col("chars").cast("array<double>"))
    chars = F.array(*[F.percentile_approx(F.col("chars")[i] / total, 0.5) for i in range(len(CHARACTER_CLASSES) + 1)])
    common = F.array(*[F.sum(F.col("common")[i].cast("double")) for i in range(len(COMMON_WORDS) + 1)])
    sound = rows.where(~base_failed() & F.col("lang").isNotNull())
    return sound.groupBy("lang").agg(chars.alias("chars"), common.alias("common")).orderBy("lang").collect()


def divergence(histogram: str, reference: Sequence[float]) -> Column:
    """Jensen-Shannon distance, 0 to 1, between a column of counts, whose total is in ``_histogram``, and reference counts."""
    expected = F.array(*[F.lit(x / sum(reference)) for x in reference])
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(F.transform(histogram, lambda x: x / F.col("_" + histogram)), expected, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(_sum(terms) / 2, F.lit(0.0)))


def judged(rows: DataFrame, references: list[Row], max_chars: float = 0.3, max_sum: float = 0.42, min_words: int = 50) -> DataFrame:
    """Add ``base_failed``, the distances to the nearest language and ``kept`` to measured texts.

    A text is dropped if its characters alone are further than ``max_chars``, or both distances together
    exceed ``max_sum``.  Texts under ``min_words`` words are too short for a histogram and get no distance.
    A text is compared with every language of its script, whatever its own label says: with those that are
    mostly written in ASCII, or with the others.  The base rules decide alone if there is none.
    """
    df = rows.withColumn("base_failed", base_failed())
    df = df.withColumns({"_chars": _sum(F.col("chars")), "_common": _sum(F.col("common"))})
    long_enough = (F.col("n_words") >= min_words) & (F.col("_chars") > 0)
    if references:
        non_ascii = CHARACTER_CLASSES.index(NON_ASCII)
        foreign = F.col("chars")[non_ascii] * 2 > F.col("_chars")
        each = [F.when(foreign == F.lit(r["chars"][non_ascii] * 2 > sum(r["chars"])),
                       F.struct((divergence("common", r["common"]) + divergence("chars", r["chars"])).alias("sum"), F.lit(r["lang"]).alias("nearest"),
                                divergence("common", r["common"]).alias("common"), divergence("chars", r["chars"]).alias("chars"))) for r in references]
        nearest = F.when(long_enough, reduce(lambda a, b: F.least(a, b), each) if len(each) > 1 else each[0])
    else:
        nearest = F.lit(None).cast("struct<sum double, nearest string, common double, chars double>")
    df = df.withColumn("_nearest", nearest)
    far = F.coalesce((F.col("_nearest.chars") > max_chars) | (F.col("_nearest.sum") > max_sum), F.lit(False))
    return df.select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & ~far).alias("kept"),
        F.col("_nearest.nearest").alias("nearest_lang"), F.col("_nearest.chars").alias("char_distance"), F.col("_nearest.common").alias("word_distance"),
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Base counts, distance to the nearest language of the corpus and verdict for every document."""
    rows = settled(measured(table(spark, source, "documents")))
    return judged(rows, language_references(rows)).withColumnRenamed("id", "doc_id")
