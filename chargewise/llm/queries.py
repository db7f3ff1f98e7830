"""The operators applied to whole tables of a folder, one function (spark, tables_dir) each.

Where an operator returns texts or spans, its query gives digests of them
beside the document's id, so that results of two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.llm.language_id import fit_language_model, predict_languages
from chargewise.llm.lattice import linked_vectors
from chargewise.llm.line_chunks import without_repeated_chunks
from chargewise.llm.merkle import spot_checked_manifest
from chargewise.llm.mixing import mixed
from chargewise.llm.neighbour_quality import fit_neighbours, predict_quality
from chargewise.llm.packing import packed_sequences
from chargewise.llm.quality_rules import rated, trusted_documents
from chargewise.llm.secrets import find_secrets
from chargewise.llm.shingle_join import similar_documents
from chargewise.llm.toxicity import fit_toxicity, predict_toxicity
from chargewise.llm.vector_codes import compressed


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, a source being an owner and a document a repository."""
    return find_secrets(_table(spark, tables_dir, "documents"))


def document_sequences(spark: SparkSession, tables_dir: str, tokenizer_json: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; tokenizer_json defaults to a file in TOKENIZER_DIR."""
    path = tokenizer_json or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_sequences(_table(spark, tables_dir, "documents"), path)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of documents: four-word shingles, Jaccard similarity 0.85 or more."""
    return similar_documents(_table(spark, tables_dir, "documents"), size=4, percent=85)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, learned from the labels of documents that aren't held out."""
    docs = _table(spark, tables_dir, "documents")
    return predict_quality(docs, fit_neighbours(docs, _table(spark, tables_dir, "labels")))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a training mix takes of every document, in the order in which training first reads them."""
    plan = mixed(_table(spark, tables_dir, "documents"))
    return plan.select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.size("_positions") * F.col("_size")).alias("taken"), F.get("_positions", F.lit(0)).alias("position"),
    ).orderBy(F.col("position").asc_nulls_last(), F.xxhash64("doc_id"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of embeddings, cosine 0.9 or more."""
    return linked_vectors(_table(spark, tables_dir, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the multi-line passages that stand in an earlier one."""
    return without_repeated_chunks(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality metrics of every document and whether it reads like documents labelled good."""
    return rated(_table(spark, tables_dir, "documents"), trusted_documents(_table(spark, tables_dir, "labels")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the languages of documents that aren't held out."""
    docs = _table(spark, tables_dir, "documents")
    return predict_languages(docs, fit_language_model(docs))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of documents that aren't held out."""
    docs = _table(spark, tables_dir, "documents")
    return predict_toxicity(docs, fit_toxicity(docs, _table(spark, tables_dir, "labels")))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as four bytes, with what the code loses."""
    return compressed(_table(spark, tables_dir, "embeddings"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof that it belongs to the dataset, checked against the root."""
    return spot_checked_manifest(_table(spark, tables_dir, "documents"))
