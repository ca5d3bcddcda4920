"""The text operators applied to the tables of a folder.

Each job takes the session and the folder that holds ``documents.parquet``
(and ``labels.parquet``, ``benchmark.parquet`` or ``pages.parquet`` where named) and covers every
document. Vocabulary files are read from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstack.llm import (
    decontaminate,
    language,
    line_dedup,
    packing,
    personal_data,
    quality,
    secrets,
    simhash,
    token_counts,
    toxicity,
    web_archive,
)
from quillstack.plans.inputs import read_table
from quillstack.session import checkpoint_dir, fresh_subdir, stored_copy


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(found: DataFrame, kinds: tuple[str, ...], base) -> DataFrame:
    """Counts per kind and a digest of the spans found by plain patterns, and all spans as text."""
    plain = F.filter("spans", base)
    found_kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(found_kinds) - F.size(F.array_remove(found_kinds, k))).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(_listed(plain).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"),
                        F.array_max(F.transform("spans", lambda s: s["score"])).alias("max_score"))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the plain spans, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    return _span_report(found, ("email", "ip", "card", "phone"), lambda s: s["plain"])


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts, a digest of the spans of known format, and all spans."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    return _span_report(found.withColumnRenamed("secrets", "spans"), ("assign", "access", "hex"),
                        lambda s: s["kind"] != "literal")


def pack_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens, with a checksum of their ids."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id in its group of near-duplicates."""
    grouped = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and how many lines went."""
    cut = line_dedup.remove_repeated_lines(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "text", "removed_lines")


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with each benchmark item it repeats."""
    return decontaminate.find_leaks(read_table(spark, tables_dir, "documents"),
                                    read_table(spark, tables_dir, "benchmark"))


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from three of four folds of the documents."""
    docs = read_table(spark, tables_dir, "documents").withColumn("trained", (_fold(4) != 2) & F.col("lang").isNotNull())
    found = language.with_doubt(language.identify_language(docs, language.fit(docs.where("trained"))))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), F.col("lang").alias("lang_pred"), "score",
                        "in_doubt")


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality counts, and whether the fixed and the learned rules keep it."""
    described = stored_copy(quality.describe(read_table(spark, tables_dir, "documents")), "described")
    rules = quality.learn_rules(described, read_table(spark, tables_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return described.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                            failed.alias("base_failed"), (~failed & quality.keep(rules)).alias("kept"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of four of five folds of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels").where(_fold(5) != 0))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def web_archive_job(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive every page as WARC files in ``archive_dir`` (default: a new shared folder), and list what they hold."""
    folder = archive_dir or fresh_subdir(checkpoint_dir(spark), "web-archive")
    web_archive.write_archive(read_table(spark, tables_dir, "pages"), folder)
    captures = web_archive.capture_histories(web_archive.read_archive(spark, folder))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "place")
