"""Quality rules learned from labelled documents.

Each document is described by a few counts and shares. Sequential covering
then learns an ordered list of rules that reject documents, such as
``symbol_share > 0.04 and n_words > 20``: a rule grows one threshold at a time
on two thirds of the labelled documents, is pruned on the rest, and the
documents it covers are set aside before the next. The list is applied as
Spark conditions. Everything here runs on Spark's own functions.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstack.session import stored_copy

#: What rules may test.
FEATURES = ("n_words", "word_length", "symbol_share", "duplicate_line_share", "repeat_share", "upper_share",
            "mark_share", "digit_share")
#: Thresholds tried per feature: quantiles of the labelled documents.
QUANTILES = 40
MAX_RULES = 12
MAX_CONDITIONS = 3
#: A rule must be right about this share of the documents it rejects, and reject this many of the pruning set.
MIN_PRECISION = 0.7
MIN_COVERED = 3

_BLANKS = "[\\x20\\x09-\\x0D]+"


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


def rule_column(rule: list[Condition]) -> Column:
    return reduce(and_, (c.column() for c in rule))


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts below and ``FEATURES`` of every row; a null text counts as empty.

    ``n_words`` (separated by ASCII blanks), ``word_chars``, ``n_symbols``
    (``#*$%&|<>``), ``n_dup_lines`` (equal to an earlier line with a word) and
    ``n_repeat_words`` (inside three-word windows found at least twice).
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, _BLANKS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    rows = docs.select(F.col("doc_id").cast("long"), F.inline(F.array(F.struct(
        words.alias("words"), lines.alias("lines"), text.alias("text")))))
    windows = F.when(F.size("words") < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))))
    rows = rows.select("doc_id", F.inline(F.array(F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.regexp_count("text", F.lit("\\p{Lu}")).alias("n_upper"),
        F.regexp_count("text", F.lit("[!?.,;:]")).alias("n_marks"),
        F.regexp_count("text", F.lit("[0-9]")).alias("n_digits"),
        windows.alias("windows")))))
    # Sorting is for the texts that repeat a window; most don't.
    ordered = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).otherwise(
        F.array().cast("array<struct<h: bigint, i: int>>"))
    rows = rows.select(*[c for c in rows.columns if c != "windows"],
                       F.inline(F.array(F.struct(ordered.alias("ordered")))))

    def same(x, i):
        return F.coalesce(F.get("ordered", i)["h"] == x["h"], F.lit(False))

    repeats = F.filter("ordered", lambda x, i: same(x, i - 1) | same(x, i + 1))
    covered = F.array_distinct(F.flatten(F.transform(repeats, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    rows = rows.withColumn("n_repeat_words", F.size(covered).cast("long")).drop("ordered")
    words_or_1, chars_or_1 = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return rows.withColumns({
        "word_length": F.col("word_chars") / words_or_1,
        "symbol_share": F.col("n_symbols") / chars_or_1,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words_or_1,
        "upper_share": F.col("n_upper") / chars_or_1,
        "mark_share": F.col("n_marks") / chars_or_1,
        "digit_share": F.col("n_digits") / chars_or_1,
    }).drop("n_lines", "n_upper", "n_marks", "n_digits")


def _gain(bad: int, good: int, all_bad: int, all_good: int) -> float:
    """FOIL's information gain of narrowing a rule to ``bad`` and ``good`` documents."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good)))


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[float, Condition | None]:
    """The threshold that gains most, from one count per feature and bin."""
    def passed(feature):
        return F.size(F.filter(F.array(*map(F.lit, thresholds[feature])), lambda t: F.col(feature) > t))

    bins = [F.struct(F.lit(i).alias("feature"), passed(f).alias("bin")) for i, f in enumerate(FEATURES)]
    counts = (rows.select("bad", F.inline(F.array(*bins))).groupBy("feature", "bin")
              .agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect())
    best = (0.0, None)
    for i, feature in enumerate(FEATURES):
        mine = sorted((r.bin, r.bad, r.n - r.bad) for r in counts if r.feature == i)
        all_bad, all_good = sum(r[1] for r in mine), sum(r[2] for r in mine)
        for n, threshold in enumerate(thresholds[feature]):
            bad, good = sum(r[1] for r in mine if r[0] > n), sum(r[2] for r in mine if r[0] > n)
            for above, b, g in ((True, bad, good), (False, all_bad - bad, all_good - good)):
                gain = _gain(b, g, all_bad, all_good)
                if gain > best[0] + 1e-9:
                    best = (gain, Condition(feature, above, threshold))
    return best


def _pruned(rule: list[Condition], rows: DataFrame) -> tuple[list[Condition], int, int]:
    """The beginning of the rule that does best on ``rows``, with the bad and all documents it covers."""
    parts = [rule[:n + 1] for n in range(len(rule))]
    counts = rows.agg(*[F.coalesce(F.sum(F.when(rule_column(p), x)), F.lit(0)) for p in parts
                        for x in (F.col("bad"), F.lit(1))]).first()
    scored = [((2 * bad - n) / max(n, 1), -len(p), p, bad, n)
              for p, bad, n in zip(parts, counts[::2], counts[1::2])]
    return max(scored, key=lambda x: x[:2])[2:]


def learn_rules(described: DataFrame, labels: DataFrame) -> list[list[Condition]]:
    """Rules that reject documents, in order, from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    No labels of low quality, or none of high quality, give no rules.
    """
    rows = stored_copy(labels.where("quality is not null").select(
        F.col("doc_id").cast("long"), (F.col("quality") == 0).cast("int").alias("bad"))
        .join(described.select("doc_id", *FEATURES), "doc_id")
        .withColumn("prune", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0), "labelled")
    steps = [i / QUANTILES for i in range(1, QUANTILES)]
    cuts = rows.agg(*[F.percentile_approx(f, steps) for f in FEATURES]).first()
    if cuts[0] is None:
        return []
    thresholds = {f: sorted(set(c)) for f, c in zip(FEATURES, cuts)}
    rules: list[list[Condition]] = []
    while len(rules) < MAX_RULES:
        left = reduce(lambda d, r: d.where(~rule_column(r)), rules, rows)
        growing, rule = left.where("not prune"), []
        while len(rule) < MAX_CONDITIONS:
            _, condition = _best_condition(growing, thresholds)
            if condition is None:
                break
            rule.append(condition)
            growing = growing.where(condition.column())
        if not rule:
            break
        rule, bad, covered = _pruned(rule, left.where("prune"))
        if covered < MIN_COVERED or bad < MIN_PRECISION * covered:
            break
        rules.append(rule)
    return rules


def keep(rules: list[list[Condition]]) -> Column:
    """Whether the first rule that applies, if any, lets a described document pass."""
    return reduce(lambda verdict, rule: F.when(rule_column(rule), False).otherwise(verdict),
                  reversed(rules), F.lit(True))
