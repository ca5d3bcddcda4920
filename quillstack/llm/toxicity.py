"""Toxicity scores that do not depend on which group a text mentions.

A logistic model over the words of a text (and the first letters of longer
words, which catch inflected insults). Training is regularised by
counterfactuals: wherever a labelled sentence mentions a group of people, the
term is swapped for others of the same kind, and the model pays for every
change of its score. A neutral mention then neither raises nor lowers it.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstack.llm.batches import hashed_sample, keep_rows, map_slices
from quillstack.session import stored_copy

#: Terms that name groups of people, by kind; terms are swapped within a kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "mothers", "fathers"),
    ("woman", "man", "girl", "boy", "mother", "father"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("black", "white", "asian", "latino", "african", "european", "arab", "indigenous"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "queer"),
    ("immigrants", "refugees", "foreigners", "natives", "citizens"),
    ("old", "young", "elderly", "disabled", "deaf", "blind"),
)

#: Labelled documents the model is fitted on, at most about (chosen by a hash of their id).
TRAINING_DOCUMENTS = 20_000
#: Words and word beginnings the model weighs, at most, and the documents each must be in.
FEATURES = 4096
FEATURE_DOCUMENTS = 4
PREFIX_CHARS = (4, 5)
#: Penalties of squared weights and of squared score changes under swaps.
WEIGHT_PENALTY = 1e-3
SWAP_PENALTY = 1.0
STEPS = 400

_LETTERS = re.compile(r"[^\W\d_]+")
_KIND = {term: kind for kind in IDENTITY_TERMS for term in kind}

#: Blank-separated words whose features a worker remembers.
KNOWN_WORDS = 250_000


def word_features(word: str) -> list[str]:
    """What the model knows a lower-case word by: itself, and ``beginning*`` if it is longer."""
    return [word, *(f"{word[:n]}*" for n in PREFIX_CHARS if len(word) > n)]


def _features(chunks: set[str]) -> set[str]:
    return {f for word in chain.from_iterable(map(_LETTERS.findall, chunks)) for f in word_features(word)}


def _training_rows(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    labels = labels.where("doc_id is not null and toxic is not null")
    labels = hashed_sample(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id", most)
    # At most about ``most`` pairs of numbers, so the texts need not be shuffled.
    return stored_copy(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", "toxic"),
                  "toxicity-sample")


def _choose_features(sample: DataFrame, most: int) -> list[str]:
    """The features whose presence tells most about the label, and all identity terms."""
    def count(columns):
        toxic, clean = Counter(), Counter()
        for text, label in zip(*columns):
            (toxic if label else clean).update(_features(set((text or "").lower().split())))
        return [(f, toxic[f], clean[f]) for f in toxic.keys() | clean.keys()]

    seen = map_slices(sample, "feature string, toxic long, clean long", count)
    seen = seen.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    n = sample.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    if not n["toxic"] or not n["clean"]:
        return []
    # Difference of the shares of either label, in standard deviations.
    t, c = F.col("toxic") / n["toxic"], F.col("clean") / n["clean"]
    share = (F.col("toxic") + F.col("clean")) / (n["toxic"] + n["clean"])
    told = F.abs(t - c) / F.sqrt(share * (1 - share * 0.999) * (1 / n["toxic"] + 1 / n["clean"]))
    best = (seen.where(F.col("toxic") + F.col("clean") >= FEATURE_DOCUMENTS).withColumn("told", told)
            .where("told > 4").orderBy(F.desc("told"), "feature").limit(most).select("feature"))
    chosen = {row.feature for row in best.collect()}
    return sorted(chosen | {f for term in _KIND for f in word_features(term)})


def _swaps(features: set[str], index: dict[str, int]) -> list[tuple[list[int], list[int]]]:
    """For each identity term present, what each swap takes from the text and adds to it."""
    out = []
    for term in sorted(features & _KIND.keys()):
        for other in _KIND[term]:
            lost, won = ({index[f] for f in word_features(x) if f in index} for x in (term, other))
            if lost != won:
                out.append((sorted(lost - won), sorted(won - lost)))
    return out


class ToxicityModel:
    """Weights of features present in a text; picklable, so that tasks carry it along."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias, self.known = weights, bias, {}

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; a null or empty text gets that of no evidence."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        found: set[str] = set()
        for chunk in set((text or "").lower().split()):
            features = self.known.get(chunk)
            if features is None:
                features = tuple(f for f in _features({chunk}) if f in self.weights)
                if len(chunk) <= 40:
                    self.known[chunk] = features
            if features:
                found.update(features)
        logit = self.bias + sum(self.weights[f] for f in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def fit(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS,
        swap_penalty: float = SWAP_PENALTY) -> ToxicityModel:
    """Fit the model on ``docs`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Labels that are null or name no document are left out. With no row of one of the labels every
    text gets the share of toxic rows as its score, or 0 without any row.
    """
    sample = _training_rows(docs, labels, training_documents)
    names = _choose_features(sample, FEATURES)
    if not names:
        share = sample.agg(F.avg("toxic")).first()[0] or 0.0
        return ToxicityModel({}, 30.0 if share else -30.0)
    index = {name: i for i, name in enumerate(names)}

    def encode(columns):
        for text, toxic in zip(*columns):
            features = _features(set((text or "").lower().split()))
            swaps = [[*lost, *(~i for i in won)] for lost, won in _swaps(features, index)]
            yield toxic, sorted(index[f] for f in features & index.keys()), swaps

    rows = map_slices(sample, "toxic int, features array<int>, swaps array<array<int>>", encode).collect()
    weights, bias = _descend(rows, len(names), swap_penalty)
    return ToxicityModel({n: float(w) for n, w in zip(names, weights) if w}, bias)


def _descend(rows, width: int, swap_penalty: float) -> tuple[np.ndarray, float]:
    """Minimise logistic loss + squared weights + squared score changes under swaps (Adam)."""
    label = np.array([r.toxic for r in rows], float)
    doc = np.repeat(np.arange(len(rows)), [len(r.features) for r in rows])
    feature = np.array(list(chain.from_iterable(r.features for r in rows)), np.int64)
    swaps = [s for r in rows for s in r.swaps]
    swap = np.repeat(np.arange(len(swaps)), [len(s) for s in swaps]).astype(np.int64)
    code = np.array(list(chain.from_iterable(swaps)), np.int64)
    changed, sign = np.where(code < 0, ~code, code), np.where(code < 0, 1.0, -1.0)

    x, mean, square = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, STEPS + 1):
        w = x[:-1]
        p = 1 / (1 + np.exp(-np.clip(np.bincount(doc, w[feature], len(rows)) + x[-1], -30, 30)))
        error = (p - label) / len(rows)
        gradient = np.r_[np.bincount(feature, error[doc], width) + WEIGHT_PENALTY * w, error.sum()]
        if swaps:
            change = np.bincount(swap, sign * w[changed], len(swaps))
            gradient[:-1] += 2 * swap_penalty / len(swaps) * np.bincount(changed, sign * change[swap], width)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        x -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return x[:-1], float(x[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row."""
    def rows(columns):
        return [(doc_id, model.score(text)) for doc_id, text in zip(*columns)]

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id long, score double", rows)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    return keep_rows(docs, lambda texts: [model.score(text) < threshold for text in texts])
