"""Language identification by character models.

One interpolated Kneser-Ney model per language predicts each letter of a word
from the letters before it. All models share two sorted arrays of hashes, one
of letter sequences with each language's probability and one of contexts with
each language's share left for shorter contexts. Spark counts and smooths them,
and workers read the result from shared files. The language with the lowest
cross-entropy per letter wins.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstack.llm.batches import map_slices
from quillstack.session import stored_copy

#: Letters of a sequence: the longest context and the letter it predicts.
ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"
#: Share of training documents whose text the model may reject as none of its languages.
REJECTED_SHARE = 0.002
#: The limit of doubt is off by at most one in as many training documents.
LIMIT_ACCURACY = 100_000
#: Turns differences of cross-entropy (in nats per letter) into log odds.
SHARPNESS = 20.0

#: Words whose scores a worker remembers.
KNOWN_WORDS = 200_000

_WORD = re.compile(r"[^\W\d_]+")
EDGE = " "
#: A character that no language has seen is one of as many, all equally likely.
ANY_CHARACTER = 2000


def letter_words(text: str) -> list[str]:
    """The words of a text in lower case. Only letters count; signs such as a half or a square are none."""
    words = _WORD.findall(text.lower())
    if not words or "".join(words).isalpha():
        return words
    return "".join(c if c.isalpha() else " " for word in words for c in (*word, " ")).split()


def _hashes(codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` characters before and at each index of ``starts``."""
    out = np.full(len(starts), length, np.uint64)
    for back in range(length - 1, -1, -1):
        out = (out ^ codes[starts - back]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


def _gram_hashes(grams: list[str]) -> np.ndarray:
    """Hash of each sequence of at most ``ORDER`` characters; 0 for an empty one."""
    codes, sizes = _codes("".join(grams)), np.array([len(gram) for gram in grams])
    ends, out = np.cumsum(sizes) - 1, np.zeros(len(grams), np.uint64)
    for length in range(1, ORDER + 1):
        out[sizes == length] = _hashes(codes, ends[sizes == length], length)
    return out


def smoothed(counts: DataFrame, languages: list[str]) -> DataFrame:
    """Interpolated Kneser-Ney probabilities from ``lang``, ``gram`` (``ORDER`` characters) and ``n``.

    Returns ``gram``, ``context`` and ``shares``, one value per language: for a
    sequence its probability, for a context the share it leaves to its shorter
    one. Every sequence has a probability in all languages, those that lack it
    included. Sequences below ``ORDER`` count in how many characters they
    follow, not how often they occur.
    """
    each = range(len(languages))
    n, left, total, p, below = ([F.col(f"{name}{i}") for i in each] for name in ("n", "left", "total", "p", "below"))

    def named(columns, name):
        return [column.alias(f"{name}{i}") for i, column in enumerate(columns)]

    level = counts.groupBy("gram").agg(*named(
        [F.sum(F.when(F.col("lang") == language, F.col("n")).otherwise(0)) for language in languages], "n"))
    levels = [level]
    for length in range(ORDER - 1, 0, -1):
        level = level.groupBy(F.substring("gram", 2, length).alias("gram")).agg(*named([F.count_if(x > 0) for x in n], "n"))
        levels.insert(0, level)
    out, shorter = [], None
    for length, level in enumerate(levels, 1):
        level = level.withColumn("context", F.substring("gram", 1, length - 1))
        contexts = level.groupBy("context").agg(
            *named([F.when(F.sum(x) > 0, DISCOUNT * F.count_if(x > 0) / F.sum(x)).otherwise(1.0) for x in n], "left"),
            *named([F.sum(x) for x in n], "total"))
        joined = level.join(contexts, "context").withColumn("suffix", F.substring("gram", 2, length - 1))
        if shorter is None:
            joined = joined.select("*", *named([F.lit(1 / ANY_CHARACTER)] * len(languages), "below"))
        else:
            joined = joined.join(shorter.select(F.col("gram").alias("suffix"), *named(p, "below")), "suffix")
        seen = [F.when(n[i] > 0, (n[i] - DISCOUNT) / total[i]).otherwise(0.0) for i in each]
        shorter = stored_copy(joined.select("gram", *named([seen[i] + left[i] * below[i] for i in each], "p")),
                              "language-level")
        out += [shorter.select("gram", F.lit(False).alias("context"), F.array(*p).alias("shares")),
                contexts.select(F.col("context").alias("gram"), F.lit(True).alias("context"), F.array(*left).alias("shares"))]
    return reduce(DataFrame.unionByName, out)


@lru_cache(maxsize=1)
def _tables(files: tuple[str, ...]) -> tuple[np.ndarray, ...]:
    """Sorted hashes and logarithms of all sequences, then of all contexts, from the files of a model."""
    opened = [FileSystem.from_uri(file) for file in files]
    table = pa.concat_tables([pq.read_table(path, filesystem=system) for system, path in opened]).combine_chunks()
    out = []
    for context in (False, True):
        part = table.filter(pc.equal(table["context"], context)).combine_chunks()
        hashes = part["hash"].to_numpy().view(np.uint64)
        logs = pc.list_flatten(part["logs"]).to_numpy().reshape(len(hashes), -1)
        order = np.argsort(hashes)
        out += [hashes[order], logs[order]]
    return tuple(out)


class LanguageModel:
    """Scores words under every language at once.

    The probabilities stay in ``files`` on storage that all machines share.
    Tasks carry only their names, and each worker reads them once.
    """

    def __init__(self, languages: list[str], files: list[str]):
        self.languages, self.files = languages, tuple(files)
        self.known: dict[str, int] = {}
        self.scores = np.empty((0, len(languages)), np.float32)

    def _word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word, end included, in each language."""
        grams, logs, contexts, left = _tables(self.files)
        text = "".join(EDGE * (ORDER - 1) + word + EDGE for word in words)
        codes = _codes(text)
        sizes = np.array([len(word) + 1 for word in words])
        word = np.repeat(np.arange(len(words)), sizes)
        first = np.cumsum(sizes + ORDER - 1) - sizes
        at = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[word]
        out = np.zeros((len(at), len(self.languages)), np.float32)
        todo = np.arange(len(at))
        for length in range(ORDER, 0, -1):
            hashes = _hashes(codes, at[todo], length)
            place = np.minimum(np.searchsorted(grams, hashes), len(grams) - 1)
            hit = grams[place] == hashes
            out[todo[hit]] += logs[place[hit]]
            todo = todo[~hit]
            if not len(todo):
                break
            hashes = _hashes(codes, at[todo] - 1, length - 1) if length > 1 else np.zeros(len(todo), np.uint64)
            place = np.minimum(np.searchsorted(contexts, hashes), len(contexts) - 1)
            hit = contexts[place] == hashes
            out[todo[hit]] += left[place[hit]]
        out[todo] -= np.log(ANY_CHARACTER)
        return np.add.reduceat(out, np.cumsum(sizes) - sizes, axis=0)

    def entropies(self, texts: list[str | None]) -> np.ndarray:
        """Cross-entropy per letter of each text in each language; NaN without letters."""
        if len(self.known) > KNOWN_WORDS:
            self.known, self.scores = {}, self.scores[:0]
        split = [letter_words(text or "") for text in texts]
        new = list(dict.fromkeys(word for words in split for word in words if word not in self.known))
        if new:
            self.known.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.concatenate([self.scores, self._word_scores(new)])
        out = np.full((len(texts), len(self.languages)), np.nan)
        for i, words in enumerate(split):
            if words:
                rows = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
                out[i] = -self.scores[rows].sum(axis=0, dtype=np.float64) / (sum(map(len, words)) + len(words))
        return out

    def __getstate__(self):
        return self.__dict__ | {"known": {}, "scores": self.scores[:0]}


def fit(labelled: DataFrame) -> LanguageModel | None:
    """Learn every language in ``lang`` from ``text``.

    Letters are counted in all rows with a language and text. None if there is none.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text")

    def sequences(columns):
        found: dict[str, Counter] = defaultdict(Counter)
        for lang, text in zip(*columns):
            found[lang].update(letter_words(text))
        for lang, words in found.items():
            grams: Counter = Counter()
            for word, n in words.items():
                padded = EDGE * (ORDER - 1) + word + EDGE
                for i in range(len(word) + 1):
                    grams[padded[i:i + ORDER]] += n
            yield from ((lang, gram, n) for gram, n in grams.items())

    def stored(columns):
        grams, contexts, shares = columns
        return zip(_gram_hashes(grams).view(np.int64).tolist(), contexts, np.log(np.array(shares)).tolist())

    found = map_slices(known, "lang string, gram string, n long", sequences)
    counts = stored_copy(found.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-counts")
    languages = sorted(row.lang for row in counts.select("lang").distinct().collect())
    if not languages:
        return None
    tables = map_slices(smoothed(counts, languages), "hash long, context boolean, logs array<float>", stored)
    return LanguageModel(languages, sorted(stored_copy(tables, "language-model").inputFiles()))


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang``, ``score`` (0 to 1) and ``entropy`` of every row, and ``trained`` if ``docs`` has it.

    A null text or one without letters is ``UNKNOWN`` with score 0. ``entropy``
    is the text's cross-entropy per letter in its language, null without letters.
    """
    def rows(columns):
        ids, texts, trained = columns
        if model is None:
            return [(doc_id, UNKNOWN, 0.0, None, own) for doc_id, own in zip(ids, trained)]
        out = []
        for doc_id, own, entropy in zip(ids, trained, model.entropies(texts)):
            if np.isnan(entropy[0]):
                out.append((doc_id, UNKNOWN, 0.0, None, own))
                continue
            best = int(np.argmin(entropy))
            score = 1 / np.exp(SHARPNESS * (entropy[best] - entropy)).sum()
            out.append((doc_id, model.languages[best], float(score), float(entropy[best]), own))
        return out

    trained = F.col("trained") if "trained" in docs.columns else F.lit(None).cast("boolean").alias("trained")
    found = map_slices(docs.select(F.col("doc_id").cast("long"), "text", trained),
                       "doc_id long, lang string, score double, entropy double, trained boolean", rows)
    return found if "trained" in docs.columns else found.drop("trained")


def with_doubt(found: DataFrame) -> DataFrame:
    """Add ``in_doubt`` to identified texts, of which those marked ``trained`` taught the model.

    A text is in doubt if even its best language fits it worse than nearly all
    of the training texts, or if it has no letters. Its closest language stays named.
    """
    found = stored_copy(found, "languages")
    limit = found.where("trained").agg(F.percentile_approx("entropy", 1 - REJECTED_SHARE, LIMIT_ACCURACY)).first()[0]
    worse = F.lit(False) if limit is None else F.col("entropy") > limit
    return found.withColumn("in_doubt", F.col("entropy").isNull() | worse)
