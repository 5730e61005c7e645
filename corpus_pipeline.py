"""Prepare a table of documents for language-model training.

Each stage takes what the one before it kept. ``run`` writes every stage's
result as a table in the cluster's shared folder and reads it again, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.decontamination import mark_contaminated
from fareway.llm.language_id import keep_identified, train_language_model
from fareway.llm.mixing import mix_sources
from fareway.llm.ngram_join import similar_groups
from fareway.llm.secrets import mask_secrets
from fareway.session import shared_dir

LEAST_LANGUAGE_SCORE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those whose language can't be told."""
    return keep_identified(docs, train_language_model(docs), LEAST_LANGUAGE_SCORE)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once; those without an id stay.

    Documents are told apart by id and text, so different texts under one id all stay.
    """
    own = docs.where("doc_id IS NOT NULL").select(F.xxhash64("doc_id", "text").alias("own_key"), F.struct(*docs.columns).alias("doc"))
    groups = (similar_groups(own.select(F.col("own_key").alias("doc_id"), "doc.text"))
              .select(F.col("doc_id").alias("own_key"), "component_id").distinct())
    first = (own.select("own_key", "doc.doc_id").join(groups, "own_key").groupBy("component_id")
             .agg(F.min(F.struct("doc_id", "own_key")).alias("first")).select("first.own_key"))
    kept = own.join(first, "own_key", "left_semi").dropDuplicates(["own_key"]).select("doc.*")
    return kept.unionByName(docs.where("doc_id IS NULL"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return mark_contaminated(docs, items).where(F.size("leaks") == 0).drop("leaks")


def mask_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts."""
    return mask_secrets(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write each document as many times as the mix takes it."""
    return mix_sources(docs).where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("credentials", mask_credentials),
    ("source mix", mix_to_targets),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    tables = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{tables}/{number}")
        docs = spark.read.parquet(f"{tables}/{number}")
    return docs
