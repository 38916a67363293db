"""Prepare the documents of a folder for language-model training, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, documents with
benchmark passages go, sources are mixed to their target weights, and what is left is
tokenized and stored. Each stage is a function of (spark, docs, data folder); its result is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skuflow.llm import decontamination, mixing, simhash, token_store, toxicity
from skuflow.llm.tables import in_training_part, stage
from skuflow.plans.pipeline import new_work_folder
from skuflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    labels = read_table(spark, data_dir, "labels").where(in_training_part("doc_id"))
    scored = toxicity.score_documents(docs, toxicity.train(docs, labels))
    return scored.where("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_leaked(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned so that sources reach their target weights."""
    return mixing.mix_sources(docs)


def store_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The stored token ids of each document: doc_id, start, n_tokens, ids_crc32."""
    path = new_work_folder(spark, "training_tokens")
    token_store.write_store(docs, path)
    return token_store.read_store(spark, path, with_ids=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("tokens", store_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), f"corpus_{name}")
    return docs
