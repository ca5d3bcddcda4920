"""Learned operators: held-out accuracy, exact counts, and swapped group terms."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import pytest

from quillstack.llm import jobs, language, quality, toxicity
from quillstack.plans.inputs import read_table

INSULTS = ["blorgface", "snarkwit", "dungbrain"]  # invented
PLAIN = [f"{a}{b}" for a in ("ter", "lan", "mo", "sip", "ra") for b in ("din", "vel", "ka", "lo", "mes", "pur")]


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_language_on_held_out_documents(spark, sf001):
    docs = {r.doc_id: r for r in read_table(spark, sf001, "documents").collect()}
    found = jobs.languages_job(spark, sf001).collect()
    assert len(found) == len(docs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in found)
    held = [r.lang_pred == docs[r.doc_id].lang for r in found if r.held_out]
    assert sum(held) >= 0.97 * len(held)


def test_language_of_odd_texts(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate(
        [("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "fr"), ("", "en"), ("12 !?", None),
         ("chien et chat", None), ("the the " * 5000, None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in language.identify_language(docs, language.fit(docs)).collect()}
    assert found == {0: "en", 1: "fr", 2: "und", 3: "und", 4: "und", 5: "fr", 6: "en"}
    nothing = language.fit(docs.where("lang is null"))
    assert {r.lang for r in language.identify_language(docs, nothing).collect()} == {"und"}


def _grams(text):
    """Every four characters that end in a letter of a word or the space after it."""
    for word in re.findall(r"[^\W\d_]+", (text or "").lower()):
        padded = "   " + word + " "
        yield from (padded[i:i + 4] for i in range(len(word) + 1))


def _probability(levels, gram):
    """Interpolated Kneser-Ney by its definition; ``levels`` counts the sequences of each length."""
    if not gram:
        return 1 / 2000
    level = levels[len(gram)]
    following = [n for other, n in level.items() if other[:-1] == gram[:-1]]
    below = _probability(levels, gram[1:])
    if not following:
        return below
    return (max(level[gram] - 0.75, 0) + 0.75 * len(following) * below) / sum(following)


def test_language_scores_are_kneser_neys(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(PLAIN[i % 2::2], k=9)) + (" \u6f22\u5b57 \U00020000" if i % 2 else " na\u00efve"),
             "xy"[i % 2]) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs)
    levels = {}
    for lang in "xy":
        counts = {4: Counter(gram for _, text, own in rows if own == lang for gram in _grams(text))}
        for length in (3, 2, 1):
            counts[length] = Counter(gram[1:] for gram in counts[length + 1])
        levels[lang] = counts
    assert model.languages == ["x", "y"]
    for text in ("terdin", "lanvel mopur", "naive na\u00efve", "\u6f22\u5b57\u5b57", "zzz q", "\U00020000"):
        expected = [-sum(math.log(_probability(levels[lang], gram)) for gram in _grams(text)) / len(list(_grams(text)))
                    for lang in "xy"]
        assert list(model.entropies([text])[0]) == pytest.approx(expected, rel=1e-5)


def test_the_limit_of_doubt_comes_from_all_training_texts(spark):
    """Of 4000 texts the worst 8 are in doubt, and what is worse than those; texts that taught nothing set no limit."""
    rows = [(i, "en", i / 1000, True) for i in range(4000)] + [(-i, "en", 90.0 + i, False) for i in range(1, 100)]
    found = spark.createDataFrame([*rows, (9999, "und", None, True)], "doc_id long, lang string, entropy double, trained boolean")
    doubted = {r.doc_id for r in language.with_doubt(found).where("in_doubt").collect()}
    assert doubted == {*range(3992, 4000), *range(-99, 0), 9999}


def _labelled(spark, n=600):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(n):
        words = rng.choices(PLAIN, k=rng.randint(3, 60))
        toxic = i % 3 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", "s", "ish"]))
        if rng.random() < (0.8 if toxic else 0.1):  # group terms go with toxic texts here
            words.insert(0, "muslims")
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return (spark.createDataFrame(rows, "doc_id long, text string"),
            spark.createDataFrame([*labels, (5, None), (None, 1), (99999, 1)], "doc_id long, toxic int"))


def test_toxicity_does_not_depend_on_the_group(spark):
    docs, labels = _labelled(spark)
    fair, plain = toxicity.fit(docs, labels), toxicity.fit(docs, labels, swap_penalty=0.0)

    def change(model):
        odds = [p / (1 - p) for p in map(model.score, ("muslims terdin lanka", "buddhists terdin lanka"))]
        return abs(math.log(odds[0] / odds[1]))

    assert change(plain) > 1 and change(fair) < change(plain) / 4
    assert fair.score("terdin you snarkwits") > 0.5 > fair.score("terdin muslims lanka")
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "snarkwit")], "doc_id long, text string")
    assert sorted(r.score > 0.5 for r in toxicity.score_toxicity(odd, fair).collect()) == [False, False, True]
    assert toxicity.fit(docs, labels.limit(0)).score("snarkwit") == pytest.approx(0, abs=1e-9)


def test_toxicity_on_held_out_documents(spark, sf001):
    labels = {r.doc_id: r.toxic for r in read_table(spark, sf001, "labels").collect()}
    found = jobs.toxicity_job(spark, sf001).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    held = [r.predicted == labels[r.doc_id] for r in found if r.held_out and r.doc_id in labels]
    assert sum(held) >= 0.93 * len(held)


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_counts(spark):
    rng = random.Random(6)
    texts = [None, "", " \n ", "a", "a b", "a b c", "a a a a", "é #*$%&|<> x y", "l\nl\n\nl \nl", "x y z x y z x y"]
    texts += [" ".join(rng.choices("abc\n", k=rng.randint(1, 60))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = quality.describe(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                          "n_repeat_words").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {i: _counts(t) for i, t in enumerate(texts)}


def test_quality_rules_learn_the_labels(spark, sf001):
    described = quality.describe(read_table(spark, sf001, "documents"))
    labels = read_table(spark, sf001, "labels")
    rules = quality.learn_rules(described, labels)
    assert rules
    judged = described.join(labels, "doc_id").select("quality", quality.keep(rules).alias("kept")).collect()
    assert sum(r.kept == bool(r.quality) for r in judged) >= 0.9 * len(judged)
    assert quality.learn_rules(described, labels.limit(0)) == []
    assert quality.learn_rules(described, labels.where("quality = 1")) == []


def test_number_signs_are_no_letters():
    assert language.letter_words("\u00bd \u00b2 \u2460 7_") == []
    assert language.letter_words("Stra\u00dfe x\u00b2y") == ["stra\u00dfe", "x", "y"]
