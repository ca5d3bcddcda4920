"""The corpus pipeline on a small corpus with one case for each stage."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

WORDS = [f"{a}{b}" for a in ("ter", "lan", "mo", "sip", "ra", "ul") for b in ("din", "vel", "ka", "lo", "mes", "pur")]


def test_each_stage_decides(spark, tmp_path):
    rng = random.Random(1)

    def prose(n):
        return " ".join(rng.choices(WORDS, k=n))

    texts = [prose(80) for _ in range(300)]
    for i in range(0, 60, 2):
        texts[i] += " you blorgface"  # an invented insult
    passage, item = prose(60), "what is the name of the river here? it is the long blue river."
    texts[101], texts[102] = f"{texts[101]}\n{passage}", f"{texts[102]}\n{passage}\nend"
    texts[201] = texts[200].replace(" ", "  ")  # same words, another line
    texts[203] += f" {item} and more"
    texts[204:206] = ["", None]
    docs = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 60 and i % 2 == 0)) for i in range(0, 200)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
        assert docs.columns == columns
        ids.append({r.doc_id: r.text for r in docs.collect()})
    everything = set(range(300))
    assert ids[0].keys() == everything - set(range(0, 60, 2))
    assert ids[1].keys() == ids[0].keys()
    assert ids[1][101] == texts[101] and ids[1][102] == texts[102].replace(f"{passage}\n", "")
    assert ids[1].keys() - ids[2].keys() == {201, 205}
    assert ids[2].keys() - ids[3].keys() == {203}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == ids[3].keys()
