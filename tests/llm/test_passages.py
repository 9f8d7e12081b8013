"""Compact windows and joint signatures against direct counts."""

import numpy as np

from lathe.llm import passages
from lathe.llm.passages import compact_windows, shared_signatures, shingles

LEAST = 20


def test_windows_hold_the_smallest_hash_of_every_passage():
    draw = np.random.default_rng(5)
    for top in (3, 2**60):
        hashes = draw.integers(0, top, 400).astype(np.uint64)
        starts, ends = np.array([0, 150, 160, 160]), np.array([150, 160, 160, 400])
        windows = compact_windows(hashes, starts, ends, LEAST)
        begins = [i for a, b in zip(starts, ends) for i in range(a, b - LEAST + 1)]
        assert [i for a, b, _ in windows for i in range(a, b)] == begins
        assert all(a <= at < a + LEAST + b - a and hashes[at] == hashes[i : i + LEAST].min() for a, b, at in windows for i in range(a, b))


def test_equal_passages_share_signatures_whatever_stands_around_them():
    seeds = np.arange(1, 5, dtype=np.uint64)
    words = lambda n, tag: " ".join(f"{tag}{i}" for i in range(n))
    shared = words(LEAST + 4, "same")
    texts = [shingles(t) for t in (f"{words(70, 'a')} {shared}", f"{shared} {words(90, 'b')}", words(100, "c"), "word " * 5000)]
    text, sign, place = shared_signatures(texts, LEAST, seeds)
    signs = [set(sign[text == k]) for k in range(4)]
    assert len(signs[0] & signs[1]) >= 1 and not signs[2] & (signs[0] | signs[1] | signs[3])
    assert all(0 <= p < len(texts[t]) for t, p in zip(text, place))
    assert not len(shared_signatures([], LEAST, seeds)[0])


def test_every_step_frees_what_it_shuffled(spark, monkeypatch):
    """Else the disk holds the signatures and texts of all steps at once."""
    freed, free = [], passages.free_shuffle_files
    monkeypatch.setattr(passages, "free_shuffle_files", lambda spark: freed.append(spark) or free(spark))
    shared = " ".join(f"same{i}" for i in range(60))
    docs = spark.createDataFrame([(i, f"start{i} {shared} end{i}") for i in range(3)], "doc_id int, text string")
    assert sorted(map(tuple, passages.repeated_passages(docs).collect())) == [(0, 1, 60, 1), (1, 1, 60, 0), (2, 1, 60, 0)]
    assert len(freed) >= 3
