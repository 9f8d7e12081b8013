"""Hard negatives against a plain search over all pairs of rows."""

import math
import random

import numpy as np
import pytest

from lathe.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string, bits int, rank string"


def brute_force(rows, every):
    usable = {}
    for key, vector, label, *_ in rows:
        if key is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(256 * float(np.float32(x))) for x in vector]
        usable[key] = min(usable.get(key, (str(label), whole)), (str(label), whole))
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for anchor in (k for k in usable if k % every == 0):
        label, vector = usable[anchor]
        scored = sorted((-dot(vector, v), k, of == label) for k, (of, v) in usable.items() if k != anchor)
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            fit = [(k, -s) for s, k, same in scored if not same and 30 * -score <= 100 * -s <= 90 * -score]
            out += [(anchor, positive, i + 1, k, -score, s) for i, (k, s) in enumerate(fit[:10])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors of 13 components with many ties, and odd rows."""
    draw = random.Random(4)
    out = [(i, [draw.choice([-0.5, -0.1, 0.0, 0.2, 0.7]) for _ in range(13)], draw.choice([1, 1, 1, 2, 3])) for i in range(-20, 220)]
    out += [(7, out[40][1], 2), (8, out[28][1], out[28][2]), (300, None, 1), (301, [None] * 13, 1), (302, [math.nan] * 13, 1), (303, [math.inf] * 13, 2),
            (304, [0.1] * 13, None), (None, [0.1] * 13, 1), (310, [0.0] * 13, 1), (320, [], 2), (330, [90.0, -90.0], 1), (340, [0.4] * 13, 9)]
    return [(*row, "clash", 0, "clash") for row in out]


def test_equals_a_plain_search(spark, rows, monkeypatch):
    monkeypatch.setattr(hn, "ROWS_PER_BLOCK", 16)
    monkeypatch.setattr(hn, "TILE", 20)
    found = sorted(map(tuple, hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), every=10).collect()))
    assert found == brute_force(rows, 10)
    assert len(found) > 300


def test_no_rows(spark, rows):
    for table in (spark.createDataFrame([], SCHEMA), spark.createDataFrame(rows, SCHEMA).where("label is null")):
        assert hn.hard_negatives(table).collect() == []


def test_scores_from_bit_planes(spark):
    draw = np.random.default_rng(1)
    vectors = draw.integers(-(2**20), 2**20, (50, 19))
    packed = spark.createDataFrame([(v.tolist(),) for v in vectors], "v array<long>").select(hn.bit_planes("v", 21, 3)).collect()
    planes = np.frombuffer(b"".join(bytes(r[0]) for r in packed), np.uint8).reshape(50, 21, 3)
    assert (hn.components_of(planes)[:, :19] == vectors).all()
    assert (hn.scores(hn.subset_sums(hn.components_of(planes[:7])), planes) == vectors @ vectors[:7].T).all()
