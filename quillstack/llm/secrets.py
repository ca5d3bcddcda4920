"""Credentials left in texts.

Known formats are found by pattern. Beyond those, source code and
configuration in a text is read as assignments: a name, and a string literal,
an expression over literals and names assigned before, or a value without
quotes that ends its line or stands before a comment. Each literal that
reaches a name is scored by how sensitive the name sounds and how random the
value looks, so ``prefix = "k9Q"; db_passphrase = prefix + "x7..."`` is found
although neither line alone tells.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstack.llm.batches import map_slices

#: Spans found by format, in the order of kinds that breaks ties of position.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_CHARS = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: How sensitive a word in a name is.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "pass": 0.7, "secret": 1.0, "token": 0.8,
    "credential": 0.9, "credentials": 0.9, "private": 0.6, "apikey": 1.0, "key": 0.5, "api": 0.3, "auth": 0.6,
    "access": 0.3, "signing": 0.4, "bearer": 0.7, "salt": 0.5, "pin": 0.5,
}
#: Words that make a name harmless: it tells where or what a secret is, not the secret.
HARMLESS = {"path", "file", "url", "uri", "name", "id", "length", "type", "count", "public", "label", "field"}
PLACEHOLDER = re.compile(r"(?i)^(?:<.*>|\$\{.*\}|%\(.*\)s|changeme|example|placeholder|todo|none|null|"
                         r"true|false|your[-_ ].*)$")
MIN_SCORE = 0.6

# Quantifiers are possessive and names start where no other character of a name stands before, so that time is linear.
_NAME = r"[A-Za-z_][A-Za-z0-9_.-]*+"
# name = value, name: value, name: type = "value", "name": value, table["name"] = value, name := value, name => value and
# call("name", "value"), at most one per statement
_STATEMENT = re.compile(
    rf"""(?<![A-Za-z0-9_.-])[0-9.-]*+(?P<name>{_NAME})(?:["']?\]?[ \t]*+(?::[ \t]*+[A-Za-z_][^\s="']*+[ \t]++(?==[ \t]*+["']))?"""
    r"""(?::=|=>|[:=](?![=>:]))|["'][ \t]*+,(?=[ \t]*+["']))[ \t]*+""")
#: <name>value</name>
_ELEMENT = re.compile(rf"<(?P<name>{_NAME})>[ \t]*+(?P<value>[^<\n]++)</(?P=name)>")
_TRIPLE = r"(?:[^{0}\\]++|\\.|{0}(?!{0}{0}))*+"
_TERM = re.compile(
    rf"""(?:(?P<format>[fF])|[rRbBuU])?(?:\"\"\"(?P<double3>{_TRIPLE.format('"')})\"\"\"|\'\'\'(?P<single3>{_TRIPLE.format("'")})\'\'\'|"""
    r""""(?P<double>(?:[^"\\\n]++|\\.)*+)"|'(?P<single>(?:[^'\\\n]++|\\.)*+)')|"""
    rf"""(?P<ref>\$?\{{?{_NAME}\}}?)""", re.DOTALL)
_PLUS = re.compile(r"[ \t]*+[+.][ \t]*+(?=[\"'$A-Za-z_])|[ \t]++(?=[\"'])")
#: A call with a literal as its last argument, such as the default of a setting.
_CALL = re.compile(r"""[A-Za-z_][A-Za-z0-9_.]*+\([ \t]*+(?:["'][^"'\n]*+["'][ \t]*+,[ \t]*+)++(?=["'])""")
_INSERTED = re.compile(rf"\{{({_NAME})\}}")
#: After a name, what makes it a part of a longer value.
_GLUED = re.compile(r"""[^\s;,+.)\]}"']""")
_BARE = re.compile(r"""(?!["'])[^\s;,]++(?:[;,]++[^\s;,]++)*+""")
_BARE_END = re.compile(r"[;,]*+[ \t\r]*+(?:\n|\Z|(?<=[ \t])(?:#|;|//))")
#: A call or an attribute, which stands for a value that is not in the text.
_CODE = re.compile(r"[A-Za-z_.]++\(.*\)|[A-Za-z_]++(?:\.[A-Za-z_]++)++")
_ESCAPE = re.compile(r"\\(.)")
#: First and last line of a key file, the only parts of it with blanks.
_KEY_MARK = re.compile(r"-----(?:BEGIN|END) [A-Z0-9 ]++-----")
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    score: float


def name_score(name: str) -> float:
    """How likely a variable of this name holds a secret, 0 to 1."""
    words = [w.lower() for w in _WORDS.findall(name)]
    if not words or words[-1] in HARMLESS:
        return 0.0
    return min(1.0, sum(SENSITIVE.get(w, 0.0) for w in set(words)))


class Value(NamedTuple):
    """What the score of a value depends on. Joined values stay small, however often they repeat their parts."""
    chars: Counter
    edges: str  # the value, or the first and last characters of a long one

    @classmethod
    def of(cls, literal: str) -> Value:
        if "\\" in literal:
            literal = _ESCAPE.sub(r"\1", literal)
        if "-----" in literal:
            literal = _KEY_MARK.sub("", literal)
        return cls(Counter(literal), _edges(literal))

    def __add__(self, other: Value) -> Value:
        return Value(self.chars + other.chars, _edges(self.edges + other.edges))


def _edges(value: str) -> str:
    return value if len(value) <= 32 else value[:16] + value[-16:]


def value_score(value: Value) -> float:
    """How much a value looks like a secret: long, varied and no placeholder, 0 to 1."""
    n = value.chars.total()
    if n < 8 or " " in value.chars or PLACEHOLDER.match(value.edges):
        return 0.0
    entropy = -sum(c / n * math.log2(c / n) for c in value.chars.values())
    return min(1.0, entropy / 3.5)


def assigned_literals(text: str) -> list[tuple[str, Value, int, int]]:
    """(name, value, start, end) of each assignment, names replaced by what they were assigned before.

    The range covers the literals on the right-hand side; an assignment
    without a literal of its own names its value's first place.
    """
    constants: dict[str, tuple[Value, int, int]] = {}
    found = []
    # Ends of the last values without quotes: of any name, and of a sensitive one. Assignments inside the
    # first count only for sensitive names, inside the second not at all.
    any_end = sensitive_end = 0
    for statement in _STATEMENT.finditer(text):
        name, at = statement["name"], statement.end()
        if statement[0].rstrip().endswith(",") and text[max(statement.start("name") - 2, 0)] != "(":
            continue  # an item of a list, not the first argument of a call
        value, start, end = None, None, None
        if call := _CALL.match(text, at):
            at = call.end()
        while term := _TERM.match(text, at):
            group = next(g for g in ("double3", "single3", "double", "single", "ref") if term[g] is not None)
            if group != "ref":
                part = Value.of(term[group])
                if term["format"] and "{" in term[group]:
                    part = _with_inserted(term[group], constants)
                start, end = term.start(group) if start is None else start, term.end(group)
            elif (known := constants.get(term["ref"].strip("${}"))) and not _GLUED.match(text, term.end()):
                part = known[0]
                if start is None:
                    start, end = known[1:]
            else:
                value = None
                break
            value = part if value is None else value + part
            if not (plus := _PLUS.match(text, term.end())):
                break
            at = plus.end()
        if value is None and statement.end() >= sensitive_end:
            sensitive = name_score(name) >= MIN_SCORE
            if (sensitive or statement.end() >= any_end) and (bare := _BARE.match(text, statement.end())):
                any_end = max(any_end, bare.end())
                if sensitive:
                    sensitive_end = bare.end()
                if _BARE_END.match(text, bare.end()) and not _CODE.fullmatch(bare[0]):
                    literal = bare[0].rstrip("\"'")  # of a string around the assignment
                    value, start, end = Value.of(literal), bare.start(), bare.start() + len(literal)
        if value is not None:
            constants[name] = (value, start, max(start, end))
            found.append((name, *constants[name]))
    found += [(element["name"], Value.of(element["value"]), *element.span("value")) for element in _ELEMENT.finditer(text)]
    return found


def _with_inserted(literal: str, constants: dict[str, tuple[Value, int, int]]) -> Value:
    """Value of a literal that takes in constants by name; unknown names stand for nothing."""
    parts = _INSERTED.split(literal)
    value = Value.of("".join(parts[::2]))
    for name in parts[1::2]:
        if name in constants:
            value += constants[name][0]
    return value


def find_spans(text: str | None) -> list[Span]:
    """Secrets of a text by position; known formats score 1."""
    if not text:
        return []
    spans = [Span(*m.span(), "access", 1.0) for m in ACCESS.finditer(text)]
    spans += [Span(*m.span(), "hex", 1.0) for m in HEX.finditer(text)]
    if ":" in text or "=" in text or "</" in text or "(" in text:
        spans += [Span(*m.span(), "assign", 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
        taken = _merged(spans)
        literals = {}
        for name, value, start, end in assigned_literals(text):
            if (score := name_score(name) * value_score(value)) >= MIN_SCORE:
                literals[start, end] = max(score, literals.get((start, end), 0.0))
        spans += [Span(*place, "literal", score) for place, score in literals.items()
                  if not _overlaps(taken, *place)]
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def _merged(spans: list[Span]) -> list[tuple[int, int]]:
    """The spans as ranges without overlaps, by position."""
    out: list[tuple[int, int]] = []
    for start, end, *_ in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _overlaps(ranges: list[tuple[int, int]], start: int, end: int) -> bool:
    at = bisect_left(ranges, (end,)) - 1
    return at >= 0 and ranges[at][1] > start


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (start, end, kind, score), of every row.

    Positions count code points, ``end`` is exclusive. A null text has no
    secrets. Secret values themselves are not returned.
    """
    def rows(columns):
        return [(doc_id, [s._asdict() for s in find_spans(text)]) for doc_id, text in zip(*columns)]

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"),
                      "doc_id long, secrets array<struct<start: int, end: int, kind: string, score: double>>", rows)
