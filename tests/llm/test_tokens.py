"""Token counts and packed sequences against the tokenizers themselves."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from quillstack.llm import jobs, packing, token_counts

TEXTS = [None, "", " ", "Hello,  world!", "It's 2,5 or 2.5..., isn't it?", "naïve café ,́x", "日本語 text here x",
         "tabs\tand\r\nlines\n", "<|endoftext|> and <|endoftext|>,", "𝄞 \u0000 �", "x" * 500, "a, b. c,. ,"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    pieces = ["the", " ", "  ", "ing", "é", "\n", ",", ".", "'s", "7", "Ab", "ß", "日", "-", "ation", "▁"]
    return TEXTS + ["".join(rng.choices(pieces, k=rng.randint(1, 200))) for _ in range(300)]


def test_counts_equal_sentencepiece_unigram_search(texts):
    """The same pieces and scores, searched by the library as a unigram model."""
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    path = jobs.vocabulary("piece_bpe_32k.model")
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1  # unigram
    scores = token_counts.piece_scores(SentencePieceProcessor(model_file=path))
    for piece in model.pieces:
        piece.score = scores.get(piece.piece, 0.0)
    exact = SentencePieceProcessor(model_proto=model.SerializeToString())
    counter = token_counts.PieceCounter(path)
    assert [t for t in texts if counter.count(t) != len(exact.encode(t or ""))] == []
    assert counter.count("the") == 1


def test_every_token_is_in_one_piece(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    exact = Tokenizer.from_file(path)
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id"), (9999, "long " * 3000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, ids int")
    capacity = 256
    pieces = packing.pack_documents(docs, path, capacity, group_documents=100).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        assert len(p.token_ids) == 4 * p.length
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for doc_id, text in rows:
        if doc_id == 3:
            continue
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.token_ids for p in own), "<u4").tolist()
        assert ids == [*exact.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT], text
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    assert len(by_doc[3]) == 2
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert sum(p.length for p in own) <= capacity
    tokens = sum(p.length for p in pieces)
    assert len(by_sequence) <= tokens / capacity * 1.03 + 4
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_first_fit_decreasing_places_like_a_scan():
    sizes = np.random.default_rng(1).integers(1, 90, 500)
    index, offset = packing.first_fit_decreasing(sizes, 100)
    used: list[int] = []
    for i in np.argsort(-sizes, kind="stable"):
        place = next((b for b, u in enumerate(used) if u + sizes[i] <= 100), len(used))
        if place == len(used):
            used.append(0)
        assert (index[i], offset[i]) == (place, used[place])
        used[place] += sizes[i]


def test_checksums(spark, tmp_path):
    spark.createDataFrame([(1, "the"), (2, None)], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.pack_sequences_job(spark, str(tmp_path)).collect()}
    assert rows[2].ids_crc32 == zlib.crc32(b"\x01\0\0\0") and rows[2].doc_tokens == 1
    counts = {r.doc_id: r.n_tokens for r in jobs.token_counts_job(spark, str(tmp_path)).collect()}
    assert counts == {1: 1, 2: 0}


def test_a_mark_after_any_letter_has_the_tokenizers_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    letters = [chr(i) for i in range(0x20000) if chr(i).isalpha() and not 0x3400 <= i <= 0xD7A3]
    exact, ours = Tokenizer.from_file(path), packing._tokenizer(path)
    words = [letter + mark for letter in letters for mark in ",."] + ["DEN\u0130ZL\u0130,", "\u0130ZM\u0130R."]
    wrong = [w for w, ids in zip(words, exact.encode_batch(words, add_special_tokens=False))
             if np.frombuffer(ours.encode(w), "<u4").tolist() != ids.ids]
    assert wrong == []


def test_a_word_is_encoded_once_for_all_its_forms(texts):
    """Case and marks don't make another word, and texts encoded together have the tokenizer's ids."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    exact, ours, merged = Tokenizer.from_file(path), packing.WordTokenizer(path), []
    merge, ours.merge = ours.merge, lambda part: merged.append(part) or merge(part)
    forms = ["Überzeugend", "überzeugend%%%", "(ÜBERZEUGEND).", "überzeugend,\rüberzeugend%%%", "5überzeugend5"]
    found = ours.encode_all(pa.array([*forms, *texts]))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [
        exact.encode(text or "", add_special_tokens=False).ids for text in [*forms, *texts]]
    assert sum("berzeugend" in part for part in merged) == 1
    assert ours.encode_all(pa.array([None, ""], pa.string())) == [b"", b""]


def test_long_documents_fill_no_group(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_TEXT_BYTES", 10_000)
    docs = spark.createDataFrame([(1, "word " * 40_000), (2, "short")], "doc_id long, text string")
    packed = packing.pack_documents(docs, jobs.vocabulary("word_bpe_49k.json"), capacity=64).collect()
    groups = [r.sequence_id >> 32 for r in packed]
    assert max(groups.count(g) for g in set(groups)) < 100 and len(packed) == -(-40_001 // 64) + 1
    pieces = sorted((r.start, r.length) for r in packed if r.doc_id == 1)
    assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:])) and sum(n for _, n in pieces) == 40_001
