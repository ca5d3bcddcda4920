"""Personal data in texts, found with Spark's own functions.

Patterns propose spans, checksums confirm them (Luhn for payment cards,
mod-97 for bank accounts, value ranges for addresses and phone numbers), and
words shortly before or after a span raise its score. Plain patterns come first and
always count. Stricter ones then look for what the plain ones swallow or
miss, such as a card number right after a phone number, and count if their
score reaches ``MIN_SCORE``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: In the order that breaks ties of position.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
MIN_SCORE = 0.5
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40
#: A word right before a number that says what else it is. Context then counts only if it follows the last match.
OTHER_NUMBER = r"(?:order|invoice|parcel|ticket|serial)(?:\x20(?:no|number|id))?[\x20.:#]*$"


class Pattern(NamedTuple):
    """A pattern and what it is worth. Quantifiers are possessive where that changes no match,

    so that long texts neither recurse nor backtrack.
    """
    kind: str
    regex: str
    needs: str  # a character without which there is no match
    score: float
    context: str  # words nearby that speak for this kind


PLAIN = (
    Pattern("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            "@", 0.9, "mail|contact|write"),
    Pattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".", 0.6, "ip|address|host|server|login"),
    Pattern("card", r"[0-9](?:[\x20-]?[0-9])++", "", 0.7, "card|visa|master|amex|credit|debit|pay"),
    Pattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", 0.7, "phone|tel|call|mobile|fax"),
)
STRICT = (
    Pattern("card", r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5})"
                    r"(?![0-9])", "", 0.7, "card|visa|master|amex|credit|debit|pay"),
    Pattern("phone", r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[\x20.-]?[0-9]{2,4}){2,4}(?![0-9])", "+",
            0.7, "phone|tel|call|mobile|fax"),
    Pattern("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
            "", 0.8, "iban|account|bank|transfer"),
    Pattern("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", "-", 0.3,
            "ssn|social|security|tax"),
)

_SPANS = "array<struct<start: int, end: int, kind: int, score: double, plain: boolean>>"


#: Matches whose spans are gathered in one list.
BLOCK_MATCHES = 256


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total, at):
        digit = F.substring(F.reverse(digits), at, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(at % 2 == 1, digit).otherwise(doubled - F.when(doubled > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _mod_97(account: Column) -> Column:
    """Whether an account number passes the mod-97 check: letters count 10 to 35, the first four come last."""
    moved = F.concat(F.substring(account, 5, 64), F.substring(account, 1, 4))

    def add(rest, at):
        char = F.substring(moved, at, F.lit(1))
        return F.when(char.between("0", "9"), (rest * 10 + F.ascii(char) - 48) % 97).otherwise(
            (rest * 100 + F.ascii(char) - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


def _confirmed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "iban":
        account = F.replace(match, F.lit(" "), F.lit(""))
        return F.when(F.length(account).between(15, 34), _mod_97(account)).otherwise(False)
    return F.lit(True)


def _matches(text: Column, pattern: Pattern, plain: bool) -> Column:
    """Confirmed matches, leftmost first and without overlaps, with positions in code points.

    Positions add up from the matches and the texts between them, and so does
    the context before a match. A look ahead takes the context after it.
    """
    gaps = F.split(text, pattern.regex, -1)
    hits = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0))
    context = F.regexp_extract_all(text, F.lit(f"(?:{pattern.regex})(?=((?s:.{{0,{CONTEXT_CHARS}}})))"), F.lit(1))

    def last(part):
        return F.right(part, F.lit(CONTEXT_CHARS))

    def add(seen, piece):
        start = seen["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        before = last(F.concat(seen["before"], last(piece["gap"])))
        around = F.lower(before).rlike(pattern.context) | F.lower(piece["after"]).rlike(pattern.context)
        gap = F.lower(last(piece["gap"]))
        near = gap.rlike(pattern.context) | (around & ~gap.rlike(OTHER_NUMBER))
        score = F.lit(pattern.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(KINDS.index(pattern.kind)).alias("kind"),
                        F.least(score, F.lit(1.0)).alias("score"), F.lit(plain).alias("plain"))
        # The text after the last match comes without one.
        keep = piece["hit"].isNotNull() & _confirmed(pattern.kind, piece["hit"]) & (F.lit(plain) | (score >= MIN_SCORE))
        return F.struct(F.coalesce(end, start).alias("at"),
                        last(F.concat(before, F.coalesce(piece["hit"], F.lit("")))).alias("before"),
                        F.when(keep, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    def add_block(pieces, seen, block):
        start = F.struct(seen["at"].alias("at"), seen["before"].alias("before"), F.array().cast(_SPANS).alias("spans"))
        done = F.aggregate(F.slice(pieces, block * BLOCK_MATCHES + 1, BLOCK_MATCHES), start, add)
        return F.transform(F.array(done), lambda d: F.struct(
            d["at"].alias("at"), d["before"].alias("before"), F.array_append(seen["spans"], d["spans"]).alias("spans")))[0]

    pieces = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), context.alias("after"))
    blocks = F.sequence(F.lit(0), F.floor(F.size(gaps) / BLOCK_MATCHES).cast("int"))
    nothing = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(f"array<{_SPANS}>").alias("spans"))
    # Each step copies the list it adds to, so spans are gathered in blocks. The array around the pieces computes them once.
    found = F.flatten(F.transform(F.array(pieces), lambda p: F.flatten(F.aggregate(
        blocks, nothing, lambda seen, block: add_block(p, seen, block), lambda seen: seen["spans"]))))
    likely = text.contains(pattern.needs) if pattern.needs else text.rlike(r"[0-9][\x20-]?[0-9]")
    return F.when(likely, found).otherwise(F.array().cast(_SPANS))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row, by position and then kind.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``,
    ``score`` and ``plain`` (found by a plain pattern). A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    plain = F.concat(*(_matches(text, pattern, True) for pattern in PLAIN))
    strict = F.concat(*(_matches(text, pattern, False) for pattern in STRICT))
    found = docs.select(F.col("doc_id").cast("long"), plain.alias("plain"), strict.alias("strict"))
    # What a plain pattern has found already is not reported again.
    more = F.filter("strict", lambda s: ~F.exists("plain", lambda p: (
        (p["kind"] == s["kind"]) & (p["start"] < s["end"]) & (s["start"] < p["end"]))))
    spans = F.array_sort(F.concat("plain", more), lambda a, b: F.when(
        a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"]))
    names = F.array(*map(F.lit, KINDS))
    return found.select("doc_id", F.transform(spans, lambda s: s.withField("kind", names[s["kind"]])).alias("spans"))
