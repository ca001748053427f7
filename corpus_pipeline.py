"""Clean a corpus of documents and pack it into training sequences.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
stage before it kept; ``folder`` holds the tables that stages consult.  All but
the last return documents with their columns.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrocast.llm import contamination, near_duplicates, packing, quality_rules, repeated_lines
from hydrocast.llm.jobs import table
from hydrocast.session import storage_root


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the learned quality rules accept."""
    return quality_rules.keep_good(docs, table(spark, folder, "labels"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has."""
    return repeated_lines.remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark questions or answers."""
    return contamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document with their place in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("repeated_passages", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is stored and read again."""
    root = f"{storage_root(spark)}/corpus-{uuid4().hex}"
    docs = table(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{root}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
