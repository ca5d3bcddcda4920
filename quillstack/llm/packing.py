"""Packing tokenised documents into fixed-length training sequences.

Each document is cut into pieces of a whole sequence and a rest. The pieces are
dealt into groups at random (by a hash), so that a very long document fills no
group, and each group is packed on its own: whole sequences stand alone, the
rests go first-fit decreasing into the group's open sequences. The first
sequence with room is found in a tournament tree of the room left in each.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstack.llm.batches import text_slices

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

#: Documents packed together, fewer if they are long. Larger groups waste less and need more memory.
GROUP_DOCUMENTS = 4096
GROUP_TEXT_BYTES = 64_000_000

#: Runs of letters or marks whose ids a worker remembers (the first it meets, so the frequent ones), and the longest such run.
KNOWN_PARTS = 600_000
KNOWN_PART_CHARS = 40

#: Text whose different words are encoded once each.
BATCH_TEXT_BYTES = 16_000_000

# What ASCII marks, digits and Latin-1 letters are cut into. Apostrophes may begin an ending such as 's, and < a special
# token, so words with these are left to the tokenizer.
_LETTERS, _MARKS = "a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff", "!-&(-/:;=-@\\[-`{-~"
_PARTS = re.compile(f"[{_LETTERS}]+|[0-9]|[{_MARKS}]+")
_PLAIN = re.compile(f"[{_LETTERS}0-9{_MARKS}]+")


class WordTokenizer:
    """Token ids of texts; each different word of a batch is encoded once.

    The tokenizer must drop white space, never merge across it, and cut a word
    into runs of letters, single digits and runs of marks that become one
    lower-case byte-level BPE word each. Words of plain characters are cut here,
    which skips the costly normalisation. All others are encoded as they are.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.byte_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.known: dict[str, bytes] = {"": b""}

    def part_ids(self, part: str) -> bytes:
        ids = self.known.get(part)
        if ids is None:
            letters = part if part.isascii() else self.byte_letters(part)[0][0]
            ids = array("I", [token.id for token in self.merge(letters)]).tobytes()
            if len(self.known) < KNOWN_PARTS and len(part) <= KNOWN_PART_CHARS:
                self.known[part] = ids
        return ids

    def word_ids(self, word: str) -> bytes:
        if _PLAIN.fullmatch(word):
            return b"".join(map(self.part_ids, _PARTS.findall(word.lower())))
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The text's token ids as 32-bit integers, without special tokens."""
        # Other white space stays inside a word, for the tokenizer to drop.
        return b"".join(map(self.word_ids, (text or "").split(" ")))

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """``encode`` of every text."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        known, word_ids = self.known, self.word_ids
        ids = [known[word] if word in known else word_ids(word) for word in coded.dictionary.to_numpy(zero_copy_only=False)]
        joined = pa.array(ids, pa.large_binary()).take(coded.indices)
        _, offsets, data = joined.buffers()
        data = memoryview(data or b"")
        ends = np.frombuffer(offsets, np.int64)[words.offsets.to_numpy()].tolist()
        return [bytes(data[start:end]) for start, end in zip(ends, ends[1:])]


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class OpenSequences:
    """Tournament tree over the room left in each sequence; finds the first with enough."""

    def __init__(self, most: int, room: int):
        self.leaves = 1 << max(most - 1, 0).bit_length()
        self.tree = [room] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` tokens into the first sequence with room; its index and room before."""
        tree, node = self.tree, 1
        while node < self.leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        room = tree[node]
        tree[node] = room - size
        index = node - self.leaves
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
        return index, room


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence index and offset of every piece."""
    index, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    bins = OpenSequences(len(sizes), capacity)
    for i in np.argsort(-sizes, kind="stable").tolist():
        index[i], room = bins.place(int(sizes[i]))
        offset[i] = capacity - room
    return index, offset


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                   group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Every document's pieces with their place in a sequence.

    Columns: ``doc_id``, ``start`` and ``length`` (tokens of the document),
    ``doc_tokens``, ``sequence_id``, ``offset`` and ``token_ids`` (little-endian
    32-bit integers). Each document ends with ``END_OF_DOCUMENT``, so a null or
    empty text is one piece of one token. Repeated rows are packed each on
    their own. A sequence has at most ``capacity`` tokens without gaps; what is
    missing from ``capacity`` is padding.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = _tokenizer(tokenizer_path).encode_all
        for part in text_slices(batches, BATCH_TEXT_BYTES):
            rows = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode_all(part.column("text"))):
                ids += end
                rows += [(doc_id, start, len(ids) // 4, ids[4 * start:4 * (start + capacity)])
                         for start in range(0, len(ids) // 4, capacity)]
            yield pa.RecordBatch.from_arrays([pa.array(*column) for column in zip(
                zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "start", "doc_tokens", "token_ids"])

    size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, -(-size[0] // group_documents), -(-size[1] // GROUP_TEXT_BYTES))

    def pack(table: pa.Table) -> pa.Table:
        length = pc.binary_length(table.column("token_ids")).to_numpy().astype(np.int64) // 4
        part = length < capacity
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        sequence[part], offset[part] = first_fit_decreasing(length[part], capacity)
        opened = int(sequence[part].max(initial=-1)) + 1
        sequence[~part] = opened + np.arange(int((~part).sum()))
        group = table.column("group_id")[0].as_py()
        return pa.table({
            "doc_id": table.column("doc_id"), "start": table.column("start"), "length": length,
            "doc_tokens": table.column("doc_tokens"), "sequence_id": (group << 32) + sequence, "offset": offset,
            "token_ids": table.column("token_ids")})

    cut = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, start long, doc_tokens long, token_ids binary")
    # The hash of the ids spreads rows that share a doc_id as well.
    grouped = cut.withColumn("group_id", F.pmod(F.xxhash64("doc_id", "start", "token_ids"), F.lit(groups)))
    return grouped.groupBy("group_id").applyInArrow(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary")
