"""Passages of benchmark items in training documents.

The benchmark's items form an inverted index with BM25 weights, scaled so that
an item scores 1 against itself. Every document is read in overlapping
passages, each a query that retrieves all items scoring at least
``MIN_SCORE``. As in block-max WAND, bounds skip what cannot get there: an
item needs one of its own key terms (the others alone stay below the
threshold), and a block of items is scored only if its highest weights for the
passage's terms reach the threshold. A retrieved item counts as leaked if the
passage also repeats most of its text word for word; where the benchmark has
answers of their own, most of the text and most of the answer.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstack.llm.batches import keep_rows, map_slices

K1, B = 1.2, 0.75
MIN_SCORE = 0.7
#: Words compared at once, and the share of an item's words that a passage must repeat. With three words at once,
#: an item is still found if one or two of its words are changed.
SHINGLE_WORDS = 3
MIN_OVERLAP = 0.8
#: Items whose highest weights are kept together.
BLOCK_ITEMS = 32
#: Characters of benchmark text indexed in one pass over the documents; a
#: larger benchmark is taken in several passes. Such an index takes about 200 MB.
INDEX_CHARS = 4_000_000

#: What separates words: ASCII marks and controls, and any other character that is no word character.
_ASCII_MARKS = bytes(c if chr(c).isalnum() or c > 127 or c == 95 else 32 for c in range(256))
_OTHER_MARKS = re.compile(r"[^\w\x00-\x7f]")


class Leak(NamedTuple):
    item_id: int
    score: float
    question_overlap: float
    answer_overlap: float


def split_words(text: str) -> list[bytes]:
    """Lower-case words in UTF-8."""
    if not text.isascii():
        text = _OTHER_MARKS.sub(" ", text)
    return text.lower().encode("utf-8", "surrogatepass").translate(_ASCII_MARKS).split()


def _shingles(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[i:] for i in range(size))))


class ItemIndex:
    """BM25 inverted index of benchmark items; picklable, so that tasks carry it along."""

    def __init__(self, items: list[tuple]):
        """``items`` are ids with a text, and with an answer (or None) where the text is only the question."""
        parts = [(item_id, split_words(text), split_words("".join(a or "" for a in answer)))
                 for item_id, text, *answer in items]
        parts = [p for p in parts if p[1] or p[2]]
        self.ids = [p[0] for p in parts]
        self.parts = [pair for _, *pair in parts]
        words = [question + answer for _, question, answer in parts]
        self.passage = 2 * max(map(len, words), default=1)  # each item is whole in one of two half-overlapping ones
        counts = [Counter(w) for w in words]
        found_in = Counter(term for c in counts for term in c)
        mean = sum(map(len, words)) / max(len(words), 1)
        weights: dict[bytes, dict[int, float]] = defaultdict(dict)
        key: dict[bytes, list[int]] = defaultdict(list)
        for item, c in enumerate(counts):
            long = K1 * (1 - B + B * len(words[item]) / mean)
            own = {t: np.log(1 + (len(words) - found_in[t] + 0.5) / (found_in[t] + 0.5)) * n * (K1 + 1) / (n + long)
                   for t, n in c.items()}
            total, missing = sum(own.values()), 0.0
            # Long words first: they are rare in the documents too, not just in the benchmark.
            for term, weight in sorted(own.items(), key=lambda x: (-len(x[0]), -x[1], x[0])):
                weights[term][item] = weight / total
                if missing <= 1 - MIN_SCORE:  # without any of these the rest can't reach the threshold
                    key[term].append(item)
                missing += weight / total
        self.terms = {term: i for i, term in enumerate(weights)}
        self.key_words = frozenset(key)
        self.key = {self.terms[term]: items for term, items in key.items()}
        self.weights = list(weights.values())
        self.highest = [{b: max(w for i, w in items.items() if i // BLOCK_ITEMS == b)
                         for b in {i // BLOCK_ITEMS for i in items}} for items in self.weights]

    def retrieve(self, terms: set[int]) -> list[tuple[int, float]]:
        """Items scoring at least ``MIN_SCORE`` for a passage's terms."""
        candidates = {item for term in terms & self.key.keys() for item in self.key[term]}
        if not candidates:
            return []
        bounds: dict[int, float] = dict.fromkeys({item // BLOCK_ITEMS for item in candidates}, 0.0)
        for term in terms:
            for block, weight in self.highest[term].items():
                if block in bounds:
                    bounds[block] += weight
        scores = {i: 0.0 for i in sorted(candidates) if bounds[i // BLOCK_ITEMS] >= MIN_SCORE - 1e-9}
        if scores:
            for term in sorted(terms):
                items = self.weights[term]
                for item in (scores.keys() & items.keys()):
                    scores[item] += items[item]
        return [(item, score) for item, score in scores.items() if score >= MIN_SCORE - 1e-9]

    def leaks(self, text: str | None) -> list[Leak]:
        """Items that some passage of the text repeats, best passage each."""
        words = split_words(text or "")
        if self.key_words.isdisjoint(words):
            return []
        terms = list(map(self.terms.get, words))
        found: dict[int, Leak] = {}
        step, done = self.passage // 2, -1
        for at in (i for i, term in enumerate(terms) if term in self.key):
            for start in (max(at // step - 1, 0) * step, at // step * step):
                if start <= done:
                    continue
                done = start
                passage = set(terms[start:start + self.passage])
                passage.discard(None)
                for item, score in self.retrieve(passage):
                    question, answer = (self._overlap(words[start:start + self.passage], part)
                                        for part in self.parts[item])
                    if min(question, answer) >= MIN_OVERLAP:
                        leak = Leak(self.ids[item], round(score, 6), question, answer)
                        found[item] = max(leak, found.get(item, leak))
        return [found[item] for item in sorted(found)]

    @staticmethod
    def _overlap(passage: list[bytes], item: list[bytes]) -> float:
        """Share of an item's words that stand in shingles it has in common with the passage."""
        size = min(SHINGLE_WORDS, len(item))
        if not size:
            return 1.0
        common = _shingles(passage, size)
        covered, upto = 0, 0
        for i, shingle in enumerate(zip(*(item[i:] for i in range(size)))):
            if shingle in common:
                covered += i + size - max(i, upto)
                upto = i + size
        return covered / len(item)


def _indexes(benchmark: DataFrame, index_chars: int) -> Iterator[ItemIndex]:
    """Indexes of parts of the benchmark, each of about ``index_chars`` characters at most."""
    texts = [c for c in ("text", "answer") if c in benchmark.columns]
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), *texts)
    parts = 1 + (items.agg(F.sum(F.length(F.concat_ws(" ", *texts)))).first()[0] or 0) // index_chars
    for n in range(parts):
        part = items.where(F.pmod(F.xxhash64("item_id", *texts), F.lit(parts)) == n)
        yield ItemIndex([tuple(row) for row in part.orderBy("item_id", *texts).collect()])


def find_leaks(docs: DataFrame, benchmark: DataFrame, index_chars: int = INDEX_CHARS) -> DataFrame:
    """One row per document and benchmark item it repeats.

    Columns: ``doc_id``, ``item_id``, ``score``, ``question_overlap`` and
    ``answer_overlap``. ``benchmark`` has ``item_id``, ``text`` and, if the text
    is only a question, ``answer``; without one, ``question_overlap`` is that of
    the whole text and ``answer_overlap`` is 1. Case and punctuation don't
    matter. Null and empty texts repeat nothing and are not repeated. Repeated
    items are each reported.
    """
    def search(index: ItemIndex) -> DataFrame:
        return map_slices(
            docs.select(F.col("doc_id").cast("long"), "text"),
            "doc_id long, item_id long, score double, question_overlap double, answer_overlap double",
            lambda columns: [(doc_id, *leak) for doc_id, text in zip(*columns) for leak in index.leaks(text)])

    return reduce(DataFrame.unionByName, map(search, _indexes(benchmark, index_chars)))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, index_chars: int = INDEX_CHARS) -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark item, with all their columns."""
    for index in _indexes(benchmark, index_chars):
        docs = keep_rows(docs, lambda texts, index=index: [not index.leaks(text) for text in texts])
    return docs
