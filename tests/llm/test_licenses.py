"""License names and notices against a search at every word."""

import random
import re

import pytest

from lathe.llm import licenses

SCHEMA = "doc_id long, text string, content string, spans int, n_words string"
MIT = next(notice for notice, label in licenses.NOTICES.items() if label == "mit")


def brute_force(text):
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for i in range(len(words)) for phrase, label in licenses.NAMES.items() if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that are built from the words of license names."""
    draw, pool = random.Random(2), "GNU general Public license, Apache MIT cc-by cc BY nc license. version 2 é the\n".split()
    out = [" ".join(draw.choices(pool, k=draw.randrange(60))) for _ in range(150)]
    return [*out, None, "", " \n ", "MIT", "MIT License", "mit_license", "xmit license", "Mit License " * 3000, *out[:20]]


def test_names_stand_where_a_plain_search_finds_them(spark, texts):
    docs = spark.createDataFrame([(i if i else None, t, "clash", 1, "clash") for i, t in enumerate(texts)], SCHEMA)
    rows = licenses.license_labels(docs).collect()
    found = {r.doc_id or 0: tuple(r)[1:6] for r in rows}
    assert len(rows) == len(texts)
    assert found == {i: brute_force(t) for i, t in enumerate(texts)}
    for r in rows:
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert (r.score == 1) if r.n_base else (0 <= r.score <= 1)


def edited(share, seed):
    """The MIT notice with a share of its words left out, replaced or followed by another one."""
    draw, out = random.Random(seed), []
    for word in MIT.split():
        change = draw.random() / share if share else 1
        out += [word] if change >= 1 else [] if change < 0.4 else ["other"] if change < 0.7 else [word, "more"]
    return "before it " * 9 + " ".join(out) + " and after"


def test_edited_notices(spark):
    texts = [edited(share, seed) for share in (0, 0.05, 0.1, 0.5) for seed in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.license_labels(docs).collect()}
    template = MIT.encode().split()
    for i, text in enumerate(texts):
        likeness, *_ = licenses.likeness(template, licenses.words_of(text))
        assert (found[i].labels == "mit") == (likeness >= 0.8)
        assert found[i].score == (pytest.approx(likeness) if likeness >= 0.8 else 0)
    assert all(found[i].labels == "mit" and found[i].n_base == 0 for i in range(20))
    assert found[0].spans[0].first_word == 18 and found[0].spans[0].n_words == len(template)


def test_empty_table(spark):
    assert licenses.license_labels(spark.createDataFrame([], SCHEMA)).collect() == []


def test_templates_need_two_words(spark):
    with pytest.raises(ValueError):
        licenses.license_spans(spark.createDataFrame([], SCHEMA), names={"mit": "mit"})
