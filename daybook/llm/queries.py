"""One job per corpus operator: ``(spark, root)`` to a DataFrame over the tables below ``root``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from daybook.llm import (alignment, bpe, chat, decontamination, extraction, language, licenses, quality, resampling,
                         secrets, simhash, token_files, warc)
from daybook.llm.tables import read
from daybook.session import fresh_dir


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(read(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    found = quality.quality_verdicts(read(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "kept", "distance")


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = bpe.decode(bpe.encode(read(spark, root, "documents"), ranks), ranks)
    return found.select(F.col("id").alias("doc_id"),
                        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    found = decontamination.contained_items(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "n_shared", "n_shingles",
                        "containment")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets by kind and place, and how many look live."""
    found = secrets.find_secrets(read(spark, root, "documents"))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.span_list(F.col("spans"), base_only=True), 256).alias("base_sha256"),
                        secrets.span_list(F.col("spans")).alias("spans"), "n_live", "n_shared")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every document's licence phrases, and the labels of all licence wording in it."""
    found = licenses.scan_licenses(read(spark, root, "documents"))

    def joined(*labels):
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")

    phrase, span = F.col("phrases.label"), F.col("spans.label")
    return found.select(F.col("id").alias("doc_id"), "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min("phrases.start").alias("first_word"),
                        F.array_max("phrases.start").alias("last_word"),
                        joined(phrase).alias("base_labels"), joined(phrase, span).alias("labels"), "score")


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format plain conversations as chat text and digest what is read back from it."""
    turns = conversations.withColumn("parts", chat.text_parts(F.col("text")))
    return chat.conversation_digests(chat.format_turns(turns)).withColumnRenamed("conversation", "conv_id")


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text, its blocks joined by blank lines."""
    found = extraction.extract_text(read(spark, root, "pages"))
    text = F.array_join("blocks", "\n\n")
    return found.select(F.col("id").alias("page_id"), "url", text.alias("text"),
                        F.length(text).cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as it reads back from web archives written for this run."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(read(spark, root, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", F.col("payload_sha1").alias("payload_digest"), "record_type", "refers_to")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is held out from learning."""
    documents = read(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.learn_languages(documents.where(~held_out))
    found = language.identify_languages(documents, model)
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place, length and checksum in token files written for this run."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(read(spark, root, "documents"), path,
                                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    found = token_files.read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_files.token_starts(found, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def target_resampling(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark, and its rank if it is among the tenth drawn by it."""
    found = resampling.resample(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How every document's tokens of two tokenizers are grouped, and how common their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    found = alignment.align_tokens(read(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                   os.path.join(folder, "piece_bpe_32k.model"))
    return found.withColumnsRenamed({"id": "doc_id", "n_first": "n_a", "n_second": "n_b"})
