"""Runnable jobs over a folder's document tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm import decontaminate, fuzzy_hash, jaccard, language, licenses, mixing, nearest, ngram_model, search, tokens, toxicity
from tripwise.llm.work import documents
from tripwise.session import new_run_id, work_dir


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return jaccard.near_duplicates(documents(spark, data_dir))


def token_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in newly written token shards."""
    shards = tokens.write_shards(documents(spark, data_dir), tokenizer_file(), f"{work_dir(spark)}/llm/tokens-{new_run_id()}")
    return tokens.document_spans(shards)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document by a classifier trained on the folder's labels."""
    docs = documents(spark, data_dir)
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
    return toxicity.scored(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)).alias("held_out"),
        F.col("toxicity_score").alias("score"), (F.col("toxicity_score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds: doc_id, item_id, start, distance."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = decontaminate.with_leaks(documents(spark, data_dir).select("doc_id", "text"), benchmark)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    mix = mixing.mix(documents(spark, data_dir).select("doc_id", "text", "source"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy fingerprint of every document, compared with an edited version and the next document."""
    return fuzzy_hash.fingerprints(documents(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.license_labels(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by its words."""
    docs = documents(spark, data_dir)
    found = language.with_language(docs.select("doc_id", "text"), language.train(docs))
    return found.select("doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out"),
                        F.col("language.name").alias("lang_pred"), F.col("language.share").alias("score"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stupid-backoff score of every document under the corpus's own counts."""
    return ngram_model.scores(documents(spark, data_dir))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return search.best(documents(spark, data_dir), benchmark)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty vectors with the largest inner products for every twentieth embedding, in steps of 1/64."""
    rows = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    vectors = rows.where(nearest.finite(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    return nearest.largest_products(vectors, vectors.where("id % 20 = 0"))
