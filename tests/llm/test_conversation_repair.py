"""Conversation repair against a search through every sequence of edits."""

import hashlib
import random
from itertools import product

import pytest

from lathe.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault int, copy string"
WHITE = " \t\n\x0b\x0c\r"


def legal(initials):
    rest = initials[1:] if initials[:1] == ["s"] else initials
    return not initials or (len(rest) >= 2 and rest == ["u", "a"] * (len(rest) // 2))


def brute_force(turns):
    """Faults, and the cheapest sequence of edits among all of them."""
    faults, seen = [], set()
    for _, role, text in turns:
        bare = text.strip(WHITE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    best = None
    for edits in product("DKua", repeat=len(turns)):
        kept = [(t, f, e) for t, f, e in zip(turns, faults, edits) if e != "D"]
        if any(f in ("blank", "duplicate") for _, f, _ in kept) or not legal([t[1][:1] if e == "K" else e for t, _, e in kept]):
            continue
        cost = 2 * edits.count("D") + sum((e != "K") + 5 * (f == "truncated") for _, f, e in kept)
        lines = [f"{t[1] if e == 'K' else {'u': 'user', 'a': 'assistant'}[e]}:{t[2]}" for t, _, e in kept]
        found = cost, "".join(e if e in "DK" else "R" for e in edits), hashlib.sha256("\n".join(lines).encode()).hexdigest()
        best = min(best or found, found)
    numbers = [t[0] for t in turns if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, *best


@pytest.fixture(scope="module")
def talks():
    """Made-up conversations with every fault, odd roles and missing turn numbers."""
    draw = random.Random(5)
    out = {}
    for i in range(150):
        roles = draw.choices(["user", "assistant", "system", "tool", "User", " ", ""], [6, 6, 2, 1, 1, 1, 1], k=draw.randrange(1, 7))
        turns = [(draw.choice([None, *range(9)]), role, draw.choice(["Yes.", "No!", "so", "", " \n", "Why? ", "é", "Well."])) for role in roles]
        out[i] = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2].encode()))
    return out


@pytest.mark.parametrize("stretch", [1, 2, 1024])
def test_equals_a_search_of_all_edits(spark, talks, monkeypatch, stretch):
    monkeypatch.setattr(cr, "STRETCH", stretch)
    for turns in list(talks.values()):
        search = cr._Search()
        faults, seen = [], set()
        for _, role, text in turns:
            bare = text.strip(WHITE)
            faults.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
            seen.add((role, text))
        for (_, role, _), fault in zip(turns, faults):
            search.add(role[:1], fault)
        assert search.audit() == brute_force(turns)[6]


def test_report(spark, talks):
    rows = [(i, *turn, "clash", 1, "clash") for i, turns in talks.items() for turn in turns]
    random.Random(1).shuffle(rows)
    keys = spark.createDataFrame([(i,) for i in [*talks, *talks, 999]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in cr.repair_report(spark.createDataFrame(rows, SCHEMA), keys=keys).collect()}
    assert found == {i: brute_force(turns) for i, turns in talks.items()} | {999: (0,) * 6 + ("", hashlib.sha256(b"").hexdigest())}


def test_null_roles_texts_and_keys(spark):
    rows = [(None, 1, "user", "Hi."), (None, 2, None, "Hello."), (1, None, "user", None), (1, 2, "user", "Hi.")]
    edits = cr.repaired(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, r.place, r.edit, r.role, r.text) for r in sorted(edits, key=lambda r: (r.conv_id or 0, r.place))] == [
        (None, 1, "K", "user", "Hi."), (None, 2, "R", "assistant", "Hello."), (1, 1, "D", None, None), (1, 2, "D", None, None)]


def test_a_long_conversation_is_repaired_in_stretches(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(5001)]
    report = cr.repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert (report.cost, report.audit) == (2, "K" * 5000 + "D")


def test_empty_table(spark):
    assert cr.repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
