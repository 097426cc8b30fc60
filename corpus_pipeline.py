"""Turn a table of documents into packed training sequences.

Each stage takes the documents that the one before it kept and writes what it
keeps, so a failed run loses one stage at most. Rows carry a key of their own
from the first stage on, so that missing or repeated ids decide nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.corpus import read, staged
from crease.llm.decontamination import SHORTEST, benchmark_leaks
from crease.llm.exact_dedup import exact_groups
from crease.llm.language import document_evidence, identify_languages
from crease.llm.packing import TOKENIZER_FILE, pack_documents
from crease.llm.simhash import near_duplicate_groups


ROW = "row_key"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, written down so that it stays the same."""
    if ROW in docs.columns:
        return docs
    return staged(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed-documents")


def named_by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with ids that are unique and keep their order, missing ones last."""
    return docs.withColumn("doc_id", F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents whose language is certain enough."""
    docs = keyed(docs)
    accepted = identify_languages(document_evidence(named_by_row(docs))).where("accepted")
    return docs.join(accepted.select(f"doc_id.{ROW}"), ROW, "left_semi")


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    docs = keyed(docs)
    dropped = exact_groups(named_by_row(docs)).where("not kept")
    return docs.join(dropped.select(f"doc_id.{ROW}"), ROW, "left_anti")


def no_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    docs = keyed(docs)
    dropped = near_duplicate_groups(named_by_row(docs)).where(f"doc_id.{ROW} <> component_id.{ROW}")
    return docs.join(dropped.select(f"doc_id.{ROW}"), ROW, "left_anti")


def no_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark, or much of a long one.

    Items too short to have edits are phrases that any document may use.
    """
    docs = keyed(docs)
    items = read(spark, tables_dir, "benchmark").where(F.octet_length("text") >= SHORTEST)
    leaked = benchmark_leaks(named_by_row(docs), items)
    return docs.join(leaked.select(f"doc_id.{ROW}"), ROW, "left_anti")


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", no_near_copies),
    ("benchmark items", no_benchmark_items),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
