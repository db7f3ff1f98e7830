"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept and is written as a
table before the next one starts, so a stopped run resumes at the last table.
All stages but the last return the columns of documents.

    spark-submit corpus_pipeline.py TABLES_DIR
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.llm.line_chunks import without_repeated_chunks
from chargewise.llm.mixing import training_order
from chargewise.llm.packing import packed_sequences
from chargewise.llm.quality_rules import good_documents, trusted_documents
from chargewise.llm.shingle_join import similar_documents
from chargewise.llm.tables import saved


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs, trusted_documents(spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand in an earlier one; those left without a word go."""
    cleaned = without_repeated_chunks(docs)
    return cleaned.filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate component: the one with the smallest id; one without an id only if none has any.

    Rows are linked by a number of their own, so missing and repeated ids do no harm.
    The numbers are written first, as they could differ when rows are read again.
    """
    # The columns travel in one of their own, so that no name clashes with the number.
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")
    found = similar_documents(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
    firsts = rows.select("row", "doc.doc_id").join(found, "row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    return rows.join(firsts.select("first.row"), "row", "left_semi").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often and in the order that training reads them."""
    used = ["doc_id", "source", "text"]
    others = F.struct(F.lit(0), *[c for c in docs.columns if c not in used]).alias("others")
    mixed = training_order(docs.select(*used, others))
    return mixed.select(*[F.col(c) if c in used else F.col("others").getField(c).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces and their places in sequences of 2048 tokens."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; every stage's result is a table in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    from chargewise.session import builder

    run(builder("corpus").getOrCreate(), sys.argv[1]).groupBy().agg(F.countDistinct("sequence_id").alias("sequences")).show()
