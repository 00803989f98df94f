"""From raw documents to training tokens: safe, distinct, uncontaminated, mixed and encoded.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and returns a
DataFrame that is written as Parquet and read again as the next one's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.llm import decontaminate, jaccard, mixing, queries, tokens, toxicity
from tripwise.llm.work import documents, saved
from tripwise.session import new_run_id, work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier rejects go."""
    return toxicity.without_toxic(docs, _table(spark, data_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return jaccard.keep_one_per_component(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontaminate.without_leaks(docs, _table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources reach their target weights: documents are left out or repeated."""
    return mixing.mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token shards are written; the result says where each document lies in them."""
    shards = tokens.write_shards(docs, queries.tokenizer_file(), f"{work_dir(spark)}/llm/tokens-{new_run_id()}")
    return tokens.document_spans(shards)


STAGES = [
    ("remove_toxic", remove_toxic),
    ("remove_near_duplicates", remove_near_duplicates),
    ("remove_leaks", remove_leaks),
    ("mix_sources", mix_sources),
    ("write_tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
