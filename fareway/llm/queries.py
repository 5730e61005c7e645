"""Reports that run each operator over the ``documents`` table of a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.decontamination import mark_contaminated
from fareway.llm.fingerprints import as_text, compare_with_edits
from fareway.llm.language_id import identify_languages, train_language_model
from fareway.llm.licenses import scan_licenses
from fareway.llm.lm_scoring import score_texts
from fareway.llm.mixing import mix_sources
from fareway.llm.ngram_join import similar_groups
from fareway.llm.secrets import KINDS, STRONG, count_kind, describe_spans, find_secrets
from fareway.llm.substring_dedup import remove_repeats
from fareway.llm.token_counts import count_tokens
from fareway.llm.warc import read_archives, write_archives
from fareway.session import shared_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def fold(folds: int):
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    docs = documents(spark, folder).select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of each document; the plain notices are the three most common ones."""
    plain = F.filter("places", lambda p: p["phrase"].isin("mit license", "apache license", "general public license"))
    starts = F.transform("base", lambda p: p["word"])
    return (scan_licenses(documents(spark, folder)).withColumn("base", plain)
            .select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
                    F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                    F.array_join(F.array_sort(F.array_distinct(F.transform("base", lambda p: p["label"]))), ",")
                    .alias("base_labels"),
                    F.array_join("labels", ",").alias("labels"), "score", "places", "expressions"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted languages; a fifth of the documents is never learned from."""
    docs = documents(spark, folder)
    model = train_language_model(docs.where(fold(5) != 0))
    predicted = identify_languages(docs, model)
    return predicted.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under the 32k piece vocabulary in the folder that TOKENIZER_DIR names."""
    return count_tokens(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document repeats from earlier text, and a digest of what is left."""
    return remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all texts under a model of nine tenths of them."""
    docs = documents(spark, folder)
    scored = score_texts(docs, fold(10) != 0)
    return scored.select("doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, and a digest of the strong ones."""
    found = find_secrets(documents(spark, folder).select("doc_id", "text"))
    strong = F.filter("secrets", lambda s: s["kind"] < len(STRONG))
    counts = [count_kind("secrets", kind).alias(f"n_{kind}") for kind in KINDS]
    return found.drop("text").select("doc_id", *counts[:len(STRONG)], F.sha2(describe_spans(strong), 256).alias("base_sha256"),
                                     describe_spans(F.col("secrets")).alias("spans"), *counts[len(STRONG):])


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how well they tell an edited copy from another text."""
    return compare_with_edits(documents(spark, folder)).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item found in a document: where, and with how many words edited."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    marked = mark_contaminated(documents(spark, folder).select("doc_id", "text"), items)
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").alias("item_id"), F.col("leak.start").alias("first_word"), F.col("leak.words").alias("n_words"),
        F.col("leak.edits").alias("n_edits"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles are the same to 85 percent or more."""
    return similar_groups(documents(spark, folder), words=4, percent=85)


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages written to archives in the shared folder, as the archives describe them."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    path = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, path).select(F.col("record_id").try_cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                             F.col("refers_to").try_cast(kind).alias("refers_to"))
