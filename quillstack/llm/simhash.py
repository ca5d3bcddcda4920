"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents are linked when their fingerprints
differ in at most ``MAX_BITS`` bits, and linked documents form one group.

The fingerprints are joined with themselves as a binary trie: pairs of trie
nodes are walked down together, differing bits add up along the way, and a
pair is dropped once it exceeds the budget. To spread the trie over a cluster
the 64 bits are cut into five blocks. Two fingerprints within three bits agree
in at least two whole blocks, so the trie is dealt out ten times, once for
every two blocks, by the value of those blocks (about 26 bits). Links inside
one bucket shrink to a spanning forest before they leave the task, and the
forests of all buckets are merged by repeated neighbour minimum.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstack.llm.batches import map_slices
from quillstack.session import stored_copy

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 3

#: (lowest bit, width) of the blocks; any two fingerprints within MAX_BITS
#: bits agree in len(BLOCKS) - MAX_BITS of them.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))

#: Node pairs walked at once, and rows of whole buckets joined at once.
FRONTIER_ROWS = 1 << 18
BUCKET_ROWS = 1 << 16

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def text_fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(words_per_shingle))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    total, ones = 0, np.zeros(64, np.int64)
    while True:
        block = np.fromiter(islice(hashes, 1 << 15), np.uint64)
        if not len(block):
            break
        bits = np.unpackbits(block.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed 64-bit integer, of every row."""
    def rows(columns):
        for doc_id, text in zip(*columns):
            fp = text_fingerprint(text, words_per_shingle)
            yield doc_id, fp - (1 << 64) if fp >> 63 else fp

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id long, fp long", rows)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index of each of ``n`` nodes' component under the links (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def trie_links(keys: np.ndarray, values: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Component root of every fingerprint, linking those of one bucket within ``max_bits``.

    ``keys`` (bucket) and ``values`` (unsigned 64-bit) are sorted together. A
    trie node is a range of rows that share a bucket and leading bits.
    """
    n = len(values)
    root = np.arange(n)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    ends = np.r_[starts[1:], n]
    many = ends - starts > 1
    starts, ends = starts[many], ends[many]
    zero = np.zeros(len(starts), np.int64)
    # A node pair: rows [a, a_end) and [b, b_end), next bit, differing bits so far.
    stack = [(starts, ends, starts, ends, zero + 63, zero)]
    while stack:
        a, a_end, b, b_end, bit, cost = stack.pop()
        if len(a) > FRONTIER_ROWS:
            half = len(a) // 2
            stack += [tuple(x[half:] for x in (a, a_end, b, b_end, bit, cost)),
                      tuple(x[:half] for x in (a, a_end, b, b_end, bit, cost))]
            continue
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            i, j = a[single], b[single]
            near = np.bitwise_count(values[i] ^ values[j]) <= max_bits
            if near.any():
                root = _roots(n, root[i[near]], root[j[near]])[root]
            a, a_end, b, b_end, bit, cost = (x[~single] for x in (a, a_end, b, b_end, bit, cost))
        if not len(a):
            continue
        a_mid, b_mid = _split(values, a, a_end, bit), _split(values, b, b_end, bit)
        same = a == b
        children = [(a, a_mid, b, b_mid, cost), (a_mid, a_end, b_mid, b_end, cost), (a, a_mid, b_mid, b_end, cost + 1)]
        crossed = [x[~same] for x in (a_mid, a_end, b, b_mid, cost + 1)]
        next_bit = np.r_[bit - 1, bit - 1, bit - 1, (bit - 1)[~same]]
        a, a_end, b, b_end, cost = (np.concatenate([*(c[k] for c in children), crossed[k]]) for k in range(5))
        live = (a_end > a) & (b_end > b) & (cost <= max_bits) & ~((a == b) & (a_end - a == 1))
        if live.any():
            stack.append(tuple(x[live] for x in (a, a_end, b, b_end, next_bit, cost)))
    return root


def _split(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """First row of each range [lo, hi) whose ``bit`` is set (binary search, all ranges at once)."""
    lo, hi, shift = lo.copy(), hi.copy(), bit.astype(np.uint64)
    while (busy := lo < hi).any():
        mid = (lo + hi) // 2
        is_set = (values[np.minimum(mid, len(values) - 1)] >> shift & np.uint64(1)).astype(bool)
        hi = np.where(busy & is_set, mid, hi)
        lo = np.where(busy & ~is_set, mid + 1, lo)
    return lo


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spanning links of whole buckets, read in bucket order."""
    keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)

    def links(upto: int) -> pa.RecordBatch:
        root = trie_links(keys[:upto], values[:upto])
        linked = np.flatnonzero(root != np.arange(upto))
        return pa.RecordBatch.from_arrays(
            [pa.array(values[linked].view(np.int64)), pa.array(values[root[linked]].view(np.int64))], ["a", "b"])

    for batch in batches:
        keys = np.r_[keys, batch.column(0).to_numpy(zero_copy_only=False)]
        values = np.r_[values, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)]
        if len(keys) >= BUCKET_ROWS:
            upto = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on
            if upto:
                yield links(upto)
                keys, values = keys[upto:], values[upto:]
    if len(keys):
        yield links(len(keys))


def near_links(distinct_fps: DataFrame) -> DataFrame:
    """Links (a, b) whose components are those of all pairs within ``MAX_BITS`` bits.

    ``distinct_fps`` has one column ``fp`` without repeats.
    """
    def block(k):
        low, width = BLOCKS[k]
        return F.shiftrightunsigned("fp", low).bitwiseAND(F.lit((1 << width) - 1))

    pairs = list(combinations(range(len(BLOCKS)), len(BLOCKS) - MAX_BITS))
    keys = [F.shiftleft(F.shiftleft(block(i), 13).bitwiseOR(block(j)), 4).bitwiseOR(F.lit(n))
            for n, (i, j) in enumerate(pairs)]
    dealt = distinct_fps.select(F.explode(F.array(*keys)).alias("bucket"), "fp")
    # Unsigned order, as the trie needs it, is signed order with the top bit flipped.
    dealt = dealt.repartition("bucket").sortWithinPartitions(
        "bucket", F.col("fp").bitwiseXOR(F.lit(-(1 << 63))))
    return dealt.mapInArrow(_bucket_links, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, one per connected component, of every node in ``links`` (a, b).

    Each round every node points to one of its neighbours or itself, whichever
    comes first in an order drawn anew for the round, and links move to the
    nodes they point to. The random order makes the links shrink by a constant
    share even along chains. Once none is left the pointers are followed.
    """
    def placed(node: str):
        return F.struct(F.xxhash64(node, F.lit(len(rounds))).alias("place"), F.col(node).alias("node"))


    links = stored_copy(links.where("a <> b").distinct(), "links")
    rounds = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        points = stored_copy(both.groupBy("a").agg(F.min(placed("b")).alias("next"))
                        .select(F.col("a").alias("node"), F.least("next", placed("a"))["node"].alias("root")),
                        "pointers")
        rounds.append(points)
        moved = (links.join(points.toDF("a", "a_root"), "a").join(points.toDF("b", "b_root"), "b")
                 .where("a_root <> b_root")
                 .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")))
        links = stored_copy(moved.distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = rounds[0]
    for points in rounds[1:]:
        found = (found.join(points.toDF("root", "next"), "root", "left")
                 .select("node", F.coalesce("next", "root").alias("root")))
    return found


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` (smallest ``doc_id`` reachable) of every row.

    A null text counts as empty. Texts without words share fingerprint 0 and
    are linked like any others. Repeated rows stay repeated, in one group. A
    null ``doc_id`` is never the smallest one of a group, unless all are null.
    """
    marked = stored_copy(fingerprints(docs, words_per_shingle), "fingerprints")
    smallest = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    joined = components(near_links(smallest.select("fp")))
    grouped = smallest.join(joined.withColumnRenamed("node", "fp"), "fp", "left")
    grouped = grouped.select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(lowest, "root").select("fp", "component_id")
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with only the document of the smallest ``doc_id`` left of each group.

    A repeated row is the same document and stays with it. Rows without a
    ``doc_id`` stay.
    """
    groups = near_duplicate_groups(docs, words_per_shingle)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
