"""The corpus operators applied to the landed tables of a folder.

Each function takes ``(spark, data_dir)``, reads whole tables (``documents``, ``labels``,
``benchmark``, ``embeddings`` or ``pages`` as Parquet) and returns one row per document or page, or per
match. Files that an operator writes on the way go to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuflow.llm import (
    decontamination, fill_in_middle, language, mixing, page_text, personal_data, search, simhash, token_counts,
    token_store, toxicity, vector_codes, warc,
)
from skuflow.llm.tables import in_training_part
from skuflow.plans.pipeline import new_work_folder
from skuflow.sources.tables import read_table

#: Every how manieth document asks for the documents most like it.
QUERY_EVERY = 20


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each document whose id is divisible by 20, by BM25: query_id, rank, doc_id, score."""
    docs, index = read_table(spark, data_dir, "documents"), new_work_folder(spark, "search_index")
    search.write_index(docs, index)
    asked = search.similar_queries(docs.where(F.col("doc_id") % QUERY_EVERY == 0))
    return search.search(spark, index, asked)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents into a store and read it back: doc_id, start, n_tokens and ids_crc32."""
    path = new_work_folder(spark, "token_store")
    token_store.write_store(read_table(spark, data_dir, "documents"), path)
    return token_store.read_store(spark, path, with_ids=False)


def found_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the pattern matches, and all spans."""
    return personal_data.span_report(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in documents: doc_id, item_id, where they lie, their length and matching words."""
    return decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled ones: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, data_dir, "documents")
    samples = language.language_samples(docs.where(in_training_part("doc_id")))
    found = language.identify_languages(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", (~in_training_part("doc_id")).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix at the target weights takes of each document: doc_id, size, source_size, target, taken."""
    planned = mixing.mixing_plan(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and read the archives back: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    path = new_work_folder(spark, "archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), path)
    records = warc.read_warc(spark, path).where(F.col("record_type").isin("response", "revisit"))
    digest = F.when(F.col("record_type") == "response", warc.base32_sha1(F.col("payload"))).otherwise(F.col("payload_digest"))
    return records.select(
        warc.page_of("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type",
        warc.page_of("refers_to").alias("refers_to"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learned from three quarters of the labels: doc_id, held_out, score, predicted, offending."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.train(docs, labels.where(in_training_part("doc_id")))
    scored = toxicity.score_documents(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (~in_training_part("doc_id")).alias("held_out"), "score", "predicted", "offending")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page without site templates: page_id, url, text, n_chars."""
    return page_text.extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by SimHash: doc_id, fingerprint, component_id."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding as a short code: vec_id, code, error, label_error and codebooks_sha256."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"), "label")
    coded, books = vector_codes.compress_vectors(vectors)
    return vector_codes.with_label_errors(coded).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of each document: doc_id, n_bytes, n_tokens and over_limit."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"))


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents rearranged to train infilling: doc_id, n, form, prefix_chars, middle_chars and digests of output and restored text."""
    return fill_in_middle.rearrange(read_table(spark, data_dir, "documents"))
