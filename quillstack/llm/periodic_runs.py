"""Periodic runs: stretches of a text in which the same words come round again and again.

A run is a longest stretch of words in which each word equals the one a fixed
distance (the period) before it. Periods are sought at doubling scales: for
each scale the text is cut into blocks, and the squared differences between a
block and every place in the window after it are summed by one convolution of
exact integers. A sum of zero is a place where the block occurs again, and its
distance is a candidate period, which is then extended as far as it holds.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstack.llm.batches import map_slices

#: A run has at least this many words, and at least two periods.
LEAST_WORDS = 12

#: Words that recur at the distance of the period in any run: LEAST_WORDS less a period of up to half of them.
RECURRING = LEAST_WORDS // 2

#: Words searched together, unless one text has more, and numbers that one convolution holds.
BATCH_WORDS = 50_000
CONVOLVED = 1 << 19

WORD = re.compile("[^\x20\x09-\x0d]+")

# Convolutions are exact modulo a prime with roots of unity of order 2 ** 27; 31 generates all its residues.
PRIME = np.uint64(15 * 2**27 + 1)
GENERATOR = 31


def _modulo(x: np.ndarray) -> np.ndarray:
    return x - x // PRIME * PRIME  # division by a constant is faster than the remainder


@cache
def _root_powers(size: int, inverse: bool) -> np.ndarray:
    """The first ``size / 2`` powers of a root of unity of order ``size``, as a column."""
    prime = int(PRIME)
    root = pow(GENERATOR, (prime - 1) // size, prime)
    root = pow(root, -1, prime) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, _modulo(powers * np.uint64(pow(root, len(powers), prime)))])
    return powers[:, None]


def _transform(x: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each column; the results stand in bit-reversed order."""
    size, columns = x.shape
    half = size // 2
    while half:
        pairs = x.reshape(-1, 2, half, columns)
        low, high = pairs[:, 0], pairs[:, 1]
        x = np.stack([_modulo(low + high), _modulo((low + (PRIME - high)) * _root_powers(2 * half, False))], axis=1)
        half //= 2
    return x.reshape(size, columns)


def _restore(x: np.ndarray) -> np.ndarray:
    """Inverse of ``_transform``."""
    size, columns = x.shape
    half = 1
    while half < size:
        pairs = x.reshape(-1, 2, half, columns)
        low, high = pairs[:, 0], _modulo(pairs[:, 1] * _root_powers(2 * half, True))
        x = np.stack([_modulo(low + high), _modulo(low + (PRIME - high))], axis=1)
        half *= 2
    return _modulo(x.reshape(size, columns) * np.uint64(pow(size, -1, int(PRIME))))


def block_matches(words: np.ndarray, starts: np.ndarray, block: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that occur again at ``nearest`` to ``4 * block - 2`` words after themselves.

    ``words`` are numbers below ``PRIME``, with ``4 * block + nearest`` words
    of padding. Returns the index into ``starts`` and the distance of each
    match. A sum of squares that the prime divides can look like a match, so
    callers compare the words.
    """
    size = 4 * block
    far = np.arange(size)[:, None]
    inside = np.zeros((size, len(starts)), np.uint64)
    inside[-far[:block, 0] % size] = words[starts + far[:block]]  # turned round, so that the product correlates
    after = words[starts + nearest + far]
    products = _restore(_modulo(_transform(inside) * _transform(after)))
    own = _modulo(inside * inside).sum(axis=0)
    squares = np.zeros((size + 1, len(starts)), np.uint64)
    np.cumsum(_modulo(after * after), axis=0, out=squares[1:])
    offsets = size - 1 - nearest
    theirs = squares[block:block + offsets] - squares[:offsets]
    distance, at = np.nonzero(_modulo(own + theirs + 2 * (PRIME - products[:offsets])) == 0)
    return at, distance + nearest


def _recurring(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether the RECURRING words from each word on may come again later in the same text."""
    hashed = text.astype(np.uint64)
    for i in range(RECURRING):
        hashed = (hashed ^ words[i:len(text) + i]) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
    return pd.Series(hashed).duplicated(keep="last").to_numpy()


def _stretches(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest stretches with ``period`` that are long enough for a run."""
    same = np.zeros(len(words) - period + 2, np.int8)
    same[1:-1] = words[:-period] == words[period:]
    edges = np.diff(same)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + period
    long = end - start >= max(LEAST_WORDS, 2 * period)
    return start[long], end[long]


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """Start, length and smallest period of every run of each text, by start and period.

    Texts are arrays of word numbers from 1 to ``PRIME - 1``; equal words have equal numbers.
    """
    sizes = np.array([len(text) for text in texts], np.int64)
    first = np.cumsum(sizes) - sizes
    words = np.concatenate([*texts, np.zeros(4 * int(sizes.max(initial=0)) + 16, np.uint64)]).astype(np.uint64)
    recurs = _recurring(words, np.repeat(np.arange(len(texts)), sizes))
    worth = np.add.reduceat(recurs, first[sizes > 0]) > 0 if len(recurs) else np.zeros(0, bool)
    active = np.flatnonzero(sizes > 0)[worth]
    found: list[dict[tuple[int, int], int]] = [{} for _ in texts]

    block, nearest = 2, 1
    while len(active := active[sizes[active] >= max(LEAST_WORDS, 2 * nearest)]):
        count = (sizes[active] - block - nearest) // block + 1
        text = np.repeat(active, count)
        start = first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * block
        if block > RECURRING:  # every run then has a block whose first words recur
            text, start = text[recurs[start]], start[recurs[start]]
        step = max(1, CONVOLVED // (4 * block))
        candidates = set()
        for i in range(0, len(start), step):
            at, period = block_matches(words, start[i:i + step], block, nearest)
            at += i
            begin = start[at] - first[text[at]]
            inside = begin + period + block <= sizes[text[at]]
            candidates |= _unexplained(text[at][inside], begin[inside], period[inside], block, found)
        for which, period in sorted(candidates):
            for run in zip(*(x.tolist() for x in _stretches(texts[which], period))):
                found[which].setdefault(run, period)  # multiples of a period come after it
        block, nearest = 2 * block, 4 * block - 1
    return [sorted(((start, end - start, period) for (start, end), period in runs.items()), key=lambda r: (r[0], r[2]))
            for runs in found]


def _unexplained(text: np.ndarray, begin: np.ndarray, period: np.ndarray, block: int,
                 found: list[dict[tuple[int, int], int]]) -> set[tuple[int, int]]:
    """Text and distance of the matches that do not just go round a known run several times."""
    new = np.ones(len(text), bool)
    for which in np.unique(text).tolist():
        if found[which]:
            mine = np.flatnonzero(text == which)
            for (start, end), known in found[which].items():
                b, p = begin[mine], period[mine]
                new[mine[(b >= start) & (b + p + block <= end) & (p % known == 0)]] = False
    return set(zip(text[new].tolist(), period[new].tolist()))


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by single spaces, of each run only its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return " ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every run of every row of ``docs``, and its text with each run cut to its first period.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and
    repeated rows are searched each on their own. Columns: ``doc_id``,
    ``runs`` (``start`` and ``length`` in words, from 0, and the smallest
    ``period``, by start and period) and ``collapsed``. White space only
    separates words. A null or empty text has no runs and an empty
    ``collapsed``. Texts of any length are searched whole, by the task that
    reads them: nothing is shuffled.
    """
    def rows(columns):
        ids, texts = columns
        batch: list[tuple[int, list[str]]] = []
        held = 0
        for doc_id, text in zip(ids, texts):
            words = WORD.findall(text or "")
            if batch and held + len(words) > BATCH_WORDS:
                yield from searched(batch)
                batch, held = [], 0
            batch.append((doc_id, words))
            held += len(words)
        yield from searched(batch)

    def searched(batch):
        numbers, _ = pd.factorize(np.array([w for _, words in batch for w in words], object))
        ends = np.cumsum([len(words) for _, words in batch])
        runs = find_runs(np.split(numbers.astype(np.uint64) + np.uint64(1), ends[:-1]))
        for (doc_id, words), found in zip(batch, runs):
            yield doc_id, [{"start": s, "length": n, "period": p} for s, n, p in found], collapse(words, found)

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"),
                      "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string", rows)


def describe_runs(found: DataFrame) -> DataFrame:
    """One row per row of ``periodic_runs``: its number of runs, the longest run, and digests.

    Of equally long runs the first counts, then that of the smallest period;
    without runs its columns are null. ``runs_sha256`` covers a line
    ``start,length,period`` for each run, ``collapsed_sha256`` the collapsed text.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = found.select("*", longest.alias("top"))
    length = -F.col("top.shorter")
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"), length.alias("length"),
        F.col("top.period").alias("period"), F.floor(1000 * length / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
