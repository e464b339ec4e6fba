"""Secret scanning by assignment-aware lexing.

Three fixed patterns find assignments to well-known names, cloud access keys
and long hexadecimal strings. Beside them a small lexer reads source and
configuration syntax as name-value pairs (``name = "literal"``,
``"name": "literal"``, ``name: other_name``), follows names to the literal
they were given, and reports literals that reach a sensitive name.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm.workers import each

BASE_KINDS = ("assign", "access", "hex")
NAMED = "named"
_ORDER = {kind: i for i, kind in enumerate((*BASE_KINDS, NAMED))}

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

# Parts of a name that make what is assigned to it sensitive, and their weight.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "secrets": 1.0, "token": 0.9,
    "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "privatekey": 1.0, "accesskey": 1.0, "signingkey": 1.0,
    "encryptionkey": 1.0, "auth": 0.7,
}
# Texts that stand in for a secret in examples and templates.
PLACEHOLDERS = ("example", "changeme", "placeholder", "redacted", "your", "xxxx", "****", "....", "none", "null", "undefined")
# Sensitivity of the name times variety of the literal that is reported.
MIN_SCORE = 0.6

_OPERATOR = re.compile(r"[:=]")
_NAME_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_.-")
_VALUE = re.compile(r"""(?:[:=]?=|=?>)?[ \t]*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([A-Za-z0-9+/_.=-]+))""")
_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_.]*\Z")
_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

SPAN = "struct<kind:string,start:int,end:int,score:double>"


def name_weight(name: str) -> float:
    """How sensitive a name is, from its parts: ``dbPassword``, ``AWS_SECRET`` and ``api.key`` all count."""
    parts = [p.lower() for p in _PARTS.findall(name)]
    return max((SENSITIVE.get(p, 0.0) for p in [*parts, *map("".join, zip(parts, parts[1:]))]), default=0.0)


def literal_weight(literal: str) -> float:
    """0 for short, repetitive, spaced or placeholder texts; near 1 for random-looking ones."""
    if len(literal) < 8 or any(c.isspace() for c in literal) or literal[0] in "$<{%" or any(p in literal.lower() for p in PLACEHOLDERS):
        return 0.0
    n = len(literal)
    entropy = -sum(k / n * math.log2(k / n) for k in Counter(literal).values())
    mixed = sum((any(c.isdigit() for c in literal), any(c.islower() for c in literal), any(c.isupper() for c in literal), not literal.isalnum()))
    return min(1.0, entropy / 3.0) * (1.0 if mixed > 1 else 0.5)


def name_value_pairs(text: str) -> Iterator[tuple[str, str, int, int, bool]]:
    """(name, value, start, end, quoted) of every assignment in the text, in order."""
    done = 0
    for op in _OPERATOR.finditer(text):
        if op.start() < done:
            continue
        end = op.start()
        while end > done and text[end - 1] in " \t":
            end -= 1
        if end > done and text[end - 1] in "\"'":
            end -= 1
        start = end
        while start > done and text[start - 1] in _NAME_CHARS:
            start -= 1
        if start == end:
            continue
        value = _VALUE.match(text, op.end())
        if value:
            group = value.lastindex
            done = value.end() if group < 3 else op.end()
            yield text[start:end], value[group], value.start(group), value.end(group), group < 3


def _lexed(text: str) -> list[tuple[str, int, int, float]]:
    """Literals that reach a sensitive name, directly or through other names.

    An unquoted value that is no name in the text is a literal itself, as in
    configuration files, unless it is called or indexed.
    """

    def called(value: str, end: int) -> bool:
        return text[end : end + 1] in ("(", "[") and bool(_IDENTIFIER.match(value))

    pairs = list(name_value_pairs(text))
    assigned: dict[str, list[int]] = {}
    for i, (name, value, _, end, quoted) in enumerate(pairs):
        places = assigned.setdefault(name, [])
        # A call may well return what the name held before, so it doesn't count.
        if quoted or not called(value, end):
            places.append(i)
    # The assignment whose literal each one ends at; None if it ends at none.
    origin: dict[int, int | None] = {}
    found: dict[tuple[int, int], float] = {}

    def before(i: int) -> int | None:
        """The assignment that gave the value of assignment ``i``: the last one above it, else the first below; ``i`` for a literal."""
        _, value, _, end, quoted = pairs[i]
        if quoted or not _IDENTIFIER.match(value):
            return i
        places = assigned.get(value)
        if places is None:
            return None if called(value, end) else i
        at = bisect_left(places, i)
        if at:
            return places[at - 1]
        return next((p for p in places[:2] if p != i), None)

    for i, (name, *_) in enumerate(pairs):
        weight = name_weight(name)
        if not weight:
            continue
        path, at, end = [], i, None
        while at is not None and at not in origin:
            path.append(at)
            origin[at] = None
            following = before(at)
            if following == at:
                end = at
                break
            at = following
        else:
            end = None if at is None else origin[at]
        origin.update(dict.fromkeys(path, end))
        if end is not None:
            _, literal, first, last, _ = pairs[end]
            score = weight * literal_weight(literal)
            if score >= MIN_SCORE:
                found[first, last] = max(score, found.get((first, last), 0.0))
    return [(NAMED, start, end, score) for (start, end), score in found.items()]


def secret_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all secrets in a text; offsets count code points, ends are exclusive."""
    assigns = "=" in text or ":" in text
    spans = [("assign", *m.span(), 1.0) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8] if assigns else []
    spans += [("access", *m.span(), 1.0) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [("hex", *m.span(), 1.0) for m in _HEX.finditer(text)]
    starts, ends = [], []
    for start, end in sorted(s[1:3] for s in spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    for found in _lexed(text) if assigns else ():
        before = bisect_left(starts, found[2])
        if not before or ends[before - 1] <= found[1]:
            spans.append(found)
    return sorted(spans, key=lambda s: (s[1], _ORDER[s[0]], s[2]))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``secrets``, an array of (kind, start, end, score) by start.

    A null or empty text has no secrets. Repeated rows are scanned each on
    their own, and an input column named ``secrets`` is replaced.
    """
    kept = [c for c in docs.columns if c != "secrets"]
    found = _spans_udf()(F.coalesce(F.col(text), F.lit("")))
    return docs.select(*kept, found.alias("secrets"))


def _spans_udf():
    @F.arrow_udf(f"array<{SPAN}>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        rows = [[dict(zip(("kind", "start", "end", "score"), s)) for s in secret_spans(t)] for t in each(texts)]
        return pa.array(rows, kind)

    return spans


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping secrets get one mark.

    Rows, columns and null texts stay as they are.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        out = []
        for t in each(texts):
            parts, at = [], 0
            for _, start, end, _ in secret_spans(t) if t else ():
                if start >= at:
                    parts += [t[at:start], mark]
                at = max(at, end)
            out.append("".join([*parts, t[at:]]) if at else t)
        return pa.array(out, pa.string())

    return docs.withColumn(text, redact(F.col(text)))
