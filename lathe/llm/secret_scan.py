"""Secrets in text: single patterns, and credentials whose parts only mean something together.

An access identifier, a secret and an endpoint are weak evidence each: a
long random word may be a checksum, a host name is no secret.  The parts of
one text are joined by their intervals: a weak candidate is reported only if
complementary parts stand within one scope of characters.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.common import table

#: (start, end, kind) in code points, end exclusive.
Span = tuple[int, int, str]

#: Kinds that are secrets on their own: pattern, the group that is measured, and its least length.
STRONG = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_DIGIT = re.compile(r"[0-9]")
_LONG_HEX = re.compile(r"[0-9a-f]{32}")

#: Parts that are reported only beside complementary parts.
WEAK = {
    "identifier": re.compile(r"""\b(?:client_?id|access_?(?:key_?)?id|account|user(?:name)?|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.@-]{3,})""", re.I | re.A),
    "credential": re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])"),
    "endpoint": re.compile(r"\b(?:https?|wss?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+", re.A),
}
ORDER = {kind: i for i, kind in enumerate([*STRONG, *WEAK])}


def strong_spans(text: str) -> list[Span]:
    """Spans of each strong kind, leftmost and without overlap within the kind; matches that are too short are dropped."""
    low = text.lower()
    likely = {"assign": any(k in low for k in _KEYWORDS), "access": "AKIA" in text, "hex": bool(_LONG_HEX.search(text))}
    found = []
    for kind, (pattern, group, least) in STRONG.items():
        if likely[kind]:
            found += [(*m.span(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


def _near(parts: list[Span], others: list[Span], scope: int) -> Iterator[Span]:
    """The ``parts`` that have one of ``others`` within ``scope`` characters: an interval join of sorted spans."""
    starts, ends = sorted(s for s, _, _ in others), sorted(e for _, e, _ in others)
    for part in parts:
        # Those that begin before the part's scope ends, less those that end before it begins.
        if bisect_right(starts, part[1] + scope) > bisect_left(ends, part[0] - scope):
            yield part


def linked_spans(text: str, strong: list[Span], scope: int = 200) -> list[Span]:
    """Weak parts that complete a credential.

    A secret is a strong span or a random-looking word.  An identifier counts
    beside a secret.  A random-looking word counts beside an identifier or an
    access key.  An endpoint counts beside a credential that is complete, so a
    link near a checksum is not reported.
    """
    identifiers = [(*m.span(), "identifier") for m in WEAK["identifier"].finditer(text)] if ":" in text or "=" in text else []
    access = [s for s in strong if s[2] == "access"]
    if not identifiers and not access:
        return []
    starts, ends = sorted(s for s, _, _ in strong + identifiers), sorted(e for _, e, _ in strong + identifiers)
    # No span overlaps a word if all that begin before its end are over at its start.
    free = lambda m: bisect_left(starts, m.end()) == bisect_right(ends, m.start())
    words = [(*m.span(), "credential") for m in WEAK["credential"].finditer(text) if _DIGIT.search(m[0]) and free(m)]
    secrets = [s for s in strong if s[2] != "access"] + words
    known = list(_near(identifiers, secrets, scope))
    found = known + list(_near(words, identifiers + access, scope))
    complete = known + list(_near(access, secrets, scope))
    if complete and "://" in text:
        ends = [(*m.span(), "endpoint") for m in WEAK["endpoint"].finditer(text)]
        found += list(_near(ends, complete, scope))
    return found


def find_secrets(text: str | None, scope: int = 200) -> list[Span]:
    """All spans of one text, by start, then kind.  A null or empty text has none."""
    if not text:
        return []
    strong = strong_spans(text)
    return sorted(strong + linked_spans(text, strong, scope), key=lambda s: (s[0], ORDER[s[2]], s[1]))


def secret_spans(text: str = "text", scope: int = 200) -> Column:
    """An array of (kind, start, end) for every whole text of a column; never null."""

    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for s, e, k in find_secrets(x, scope)] for x in texts], dtype=object)

    return scan(F.col(text))


def redact(text: str | None, scope: int = 200, mark: str = "[redacted]") -> str | None:
    """The text with every span, or run of overlapping spans, replaced by ``mark``; all else stays as it is."""
    spans = find_secrets(text, scope)
    if not spans:
        return text
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redacted(text: str = "text", scope: int = 200) -> Column:
    """Every whole text of a column without its secrets; null stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(x, scope) for x in texts], dtype=object)

    return clean(F.col(text))


def span_list(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Secrets in every document: counts of each strong kind, their digest, and all spans with the linked parts."""

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def report(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for spans in map(find_secrets, texts):
            base = [s for s in spans if s[2] in STRONG]
            counts = [sum(s[2] == kind for s in base) for kind in STRONG]
            rows.append([*counts, hashlib.sha256(span_list(base).encode()).hexdigest(), span_list(spans)])
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return table(spark, source, "documents").select("doc_id", report("text").alias("found")).select("doc_id", "found.*")
