"""Repair of damaged conversations at the least cost.

A conversation should be an optional system turn followed by pairs of a user and an
assistant turn.  Keeping, deleting, re-roling and inserting turns are the edges of a
lattice whose nodes are (turns read, role of the last turn kept).  Dijkstra's
search runs from both ends of the lattice.  Once the two sides have met, every
other way of equal cost is finished too, and the least sequence of edits in
ASCII order is taken, so the same damage is always repaired alike.

Spark sorts the turns; a task reads them in order and holds one stretch at a time, so a
conversation may be longer than memory.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELETE, INSERT, RE_ROLE, CUT_OFF = 2, 5, 1, 5
#: What was kept last: nothing, or a turn of this initial.
STATES = ("", "s", "u", "a")
COMPLETE = ("", "a")
#: Turns of a conversation that are searched together.
STRETCH = 1024

_BLANK = r"[^\x20\x09-\x0D]"
_ENDED = r"[.!?][\x20\x09-\x0D]*\z"


def next_role(state: str) -> str:
    """The role that a new or re-roled turn must have."""
    return "assistant" if state == "u" else "user"


@cache
def edits(initial: str, fault: str | None, state: str) -> tuple[tuple[int, str, str], ...]:
    """Ways past one turn from a state: (cost, edit, state after it)."""
    out = [(DELETE, "D", state)]
    if fault not in ("blank", "duplicate"):
        extra, role = CUT_OFF if fault == "truncated" else 0, next_role(state)[0]
        out.append((RE_ROLE + extra, "R", role))
        if initial == role or (initial == "s" and not state):
            out.append((extra, "K", initial))
    return tuple(out)


@cache
def _edits_before(initial: str, fault: str | None, state: str) -> tuple[tuple[int, str, str], ...]:
    """Ways past one turn into a state: (cost, edit, state before it)."""
    return tuple((cost, edit, old) for old in STATES for cost, edit, new in edits(initial, fault, old) if new == state)


def cheapest(turns: list[tuple[str, str | None]], start: str, ends: Iterable[str]) -> tuple[float, str]:
    """Cost and edits of the cheapest repair of (initial, fault) turns from one state to one of ``ends``.

    An insertion costs more than the deletion that would do the same for the order of
    roles.  So all cheapest ways to a node have equally many edits, and the least
    way consists of least parts.
    """
    if not turns and start in ends:
        return 0, ""
    last = len(turns)
    best = (math.inf, "")
    # A node is settled in the order of (cost, turns read from that side), so its least edits are known by then.
    labels = {(0, start): (0, "")}, {(last, end): (0, "") for end in ends}
    settled: tuple[dict, dict] = {}, {}
    heaps: tuple[list, list] = [], []

    def steps(side: int, at: int, state: str) -> Iterator[tuple[int, str, tuple[int, str]]]:
        if side == 0:
            yield INSERT, "I", (at, next_role(state)[0])
            if at < last:
                yield from ((cost, edit, (at + 1, new)) for cost, edit, new in edits(*turns[at], state))
        else:
            yield from ((INSERT, "I", (at, old)) for old in STATES if next_role(old)[0] == state)
            if at:
                yield from ((cost, edit, (at - 1, old)) for cost, edit, old in _edits_before(*turns[at - 1], state))

    def settle(side: int, node: tuple[int, str]) -> None:
        nonlocal best
        cost, way = settled[side][node] = labels[side][node]
        for more, edit, other in steps(side, *node):
            label = (cost + more, way + edit if side == 0 else edit + way)
            if other in settled[1 - side]:
                rest, onward = settled[1 - side][other]
                best = min(best, (label[0] + rest, label[1] + onward if side == 0 else onward + label[1]))
            if other not in settled[side] and label < labels[side].get(other, (math.inf, "")):
                labels[side][other] = label
                heappush(heaps[side], (label[0], other[0] if side == 0 else last - other[0], other[1]))

    for side in (0, 1):
        for node in list(labels[side]):
            settle(side, node)
    while True:
        costs = [heap[0][0] if heap else math.inf for heap in heaps]
        if sum(costs) > best[0] or math.inf in costs:
            return best
        side = int(costs[1] < costs[0])
        _, read, state = heappop(heaps[side])
        node = (read if side == 0 else last - read, state)
        if node not in settled[side]:
            settle(side, node)


class _Search:
    """The cheapest repair of turns that arrive one by one."""

    def __init__(self) -> None:
        self.turns: list[tuple[str, str | None]] = []
        self.ways: dict[str, tuple[float, str]] = {"": (0, "")}

    def _reach(self, ends: Iterable[str]) -> tuple[float, str]:
        found = ((cost, way, *cheapest(self.turns, state, ends)) for state, (cost, way) in self.ways.items())
        return min((cost + more, way + onward) for cost, way, more, onward in found)

    def add(self, initial: str, fault: str | None) -> None:
        if len(self.turns) == STRETCH:
            ways = {state: self._reach([state]) for state in STATES}
            self.ways, self.turns = {s: w for s, w in ways.items() if w[0] < math.inf}, []
        self.turns.append((initial, fault))

    def audit(self) -> str:
        return self._reach(COMPLETE)[1]


def repaired(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each edit: ``(key, place, turn, old_role, fault, edit, cost, role, text)``.

    The turns of a conversation are taken by ``turn``, nulls first, then by role and text.  A null role or text counts as one space.  ``fault`` is the first that fits:
    ``blank`` without a character other than ASCII white space, ``duplicate`` when an earlier turn has the same role and text, ``truncated`` when the last
    such character does not end a sentence.  ``edit`` is K (keep), D (delete: blank and duplicate turns always go), R (re-role to user or assistant) or I
    (insert an empty turn).  ``role`` and ``text`` are null for deleted turns; the others, in the order of ``place``, are the repaired conversation.  Only the first character of a
    role counts, in lower case; turns with any other role are re-roled or deleted.  Rows with a null key are one conversation.

    The rows of a conversation come in order, in one partition.
    """
    rows = turns.select(F.col(key).alias("id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    # One shuffle by conversation serves all windows and sorts below.
    rows = rows.repartition("id")
    copy = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("turn", "role", "text", "copy"))
    fault = F.when(~F.col("text").rlike(_BLANK), "blank").when(F.col("copy") > 1, "duplicate").when(~F.col("text").rlike(_ENDED), "truncated")
    rows = rows.withColumn("copy", copy).withColumn("place", place).withColumn("fault", fault)
    # Each turn comes twice: first without its text, to find the edits, then with it, to apply them.
    rows = rows.withColumn("apply", F.explode(F.array(F.lit(False), F.lit(True))))
    usable = F.col("apply") & (F.col("fault").isNull() | (F.col("fault") == "truncated"))
    rows = rows.select("id", "apply", "place", "turn", "role", "fault", F.when(usable, F.col("text")).alias("text")).sortWithinPartitions("id", "apply", "place")
    types = {"id": rows.schema["id"].dataType, "place": T.LongType(), "turn": rows.schema["turn"].dataType, "old_role": T.StringType(), "fault": T.StringType(),
             "edit": T.StringType(), "cost": T.LongType(), "role": T.StringType(), "text": T.StringType()}
    schema = T.StructType([T.StructField(name, of) for name, of in types.items()])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, audit, at, state = None, "", 0, ""
        for batch in batches:
            out = []

            def write(row: dict, old_role: str | None, fault: str | None, edit: str, cost: int, role: str | None, text: str | None) -> None:
                out.append({"id": row["id"], "place": at, "turn": row["turn"] if edit != "I" else None, "old_role": old_role, "fault": fault,
                            "edit": edit, "cost": cost, "role": role, "text": text})

            def insert(row: dict) -> None:
                nonlocal at, state
                while at < len(audit) and audit[at] == "I":
                    at, role = at + 1, next_role(state)
                    write(row, None, None, "I", INSERT, role, "")
                    state = role[0]

            for row in batch.to_pylist():
                initial, fault = row["role"][:1], row["fault"]
                if not row["apply"]:
                    if row["place"] == 1:
                        search = _Search()
                    search.add(initial, fault)
                    continue
                if row["place"] == 1:
                    audit, at, state = search.audit(), 0, ""
                insert(row)
                edit, at = audit[at], at + 1
                cost = next(cost for cost, name, _ in edits(initial, fault, state) if name == edit)
                if edit == "D":
                    write(row, row["role"], fault, edit, cost, None, None)
                else:
                    role = row["role"] if edit == "K" else next_role(state)
                    write(row, row["role"], fault, edit, cost, role, row["text"])
                    state = role[0]
                if at < len(audit) and not audit[at:].strip("I"):
                    insert(row)
            yield pa.RecordBatch.from_pylist(out, _arrow(batch, types))

    return rows.mapInArrow(repair, schema).withColumnsRenamed({"id": key})


def _arrow(batch: pa.RecordBatch, types: dict[str, T.DataType]) -> pa.Schema:
    """Arrow types of the edit rows; keys and turns keep those they came with."""
    whole, names = {"place", "cost"}, {"id", "turn"}
    return pa.schema([(n, batch.schema.field(n).type if n in names else pa.int64() if n in whole else pa.string()) for n in types])


def repair_report(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", keys: DataFrame | None = None) -> DataFrame:
    """Rows ``(key, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256)``, one for each conversation.

    ``gaps`` counts turn numbers that are missing between the first and the last, ``illegal`` neighbouring turns whose
    roles do not follow each other, both before the repair.  ``audit`` has the initials of the edits, and
    ``repaired_sha256`` the hash of the repaired ``role:text`` lines.  Conversations of ``keys`` without any turn are reported
    too: zeros, an empty audit and the hash of an empty text.
    """
    edit_rows = repaired(turns, key, turn, role, text)
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = T.StructType([T.StructField(key, edit_rows.schema[key].dataType), *[T.StructField(c, T.LongType()) for c in counts],
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total, arrow = None, None, None

        def report() -> dict:
            gaps = total["high"] - total["low"] + 1 - total["turns"] if total["turns"] else 0
            return {key: total["key"], "gaps": gaps, **{c: total[c] for c in counts[1:]}, "audit": "".join(total["audit"]), "repaired_sha256": now.hexdigest()}

        for batch in batches:
            out = []
            arrow = pa.schema([(key, batch.schema.field(key).type), *[(c, pa.int64()) for c in counts], ("audit", pa.string()), ("repaired_sha256", pa.string())])
            for row in batch.to_pylist():
                if row["place"] == 1:
                    if total:
                        out.append(report())
                    now, total = hashlib.sha256(), {"key": row[key], "turns": 0, "low": None, "high": None, "last": None, "lines": 0, "audit": []} | dict.fromkeys(counts, 0)
                if row["edit"] != "I":
                    initial = row["old_role"][:1]
                    total["illegal"] += total["last"] is not None and total["last"] + initial not in ("su", "ua", "au")
                    total["last"] = initial
                    if row["turn"] is not None and row["turn"] != total["high"]:
                        total["low"] = row["turn"] if total["low"] is None else total["low"]
                        total["high"], total["turns"] = row["turn"], total["turns"] + 1
                if row["fault"]:
                    total[row["fault"]] += 1
                total["cost"] += row["cost"]
                total["audit"].append(row["edit"])
                if row["role"] is not None:
                    line = f"{row['role']}:{row['text']}"
                    now.update(("\n" + line if total["lines"] else line).encode("utf-8", "surrogatepass"))
                    total["lines"] += 1
            if out:
                yield pa.RecordBatch.from_pylist(out, arrow)
        if total:
            yield pa.RecordBatch.from_pylist([report()], arrow)

    # No shuffle lies between the edits and their digest, so they still come in order.
    reports = edit_rows.mapInArrow(digest, schema)
    if keys is None:
        return reports
    empty = {c: F.lit(0).cast("long") for c in counts} | {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
    filled = reports.withColumn("_found", F.lit(True)).withColumnRenamed(key, "_key")
    joined = keys.select(key).distinct().join(filled, F.col(key).eqNullSafe(F.col("_key")), "left")
    return joined.select(key, *[F.when(F.col("_found"), F.col(c)).otherwise(default).alias(c) for c, default in empty.items()])
