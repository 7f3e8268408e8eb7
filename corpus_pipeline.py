"""Training-data pipeline: raw documents to packed sequences of token ids.

Each stage takes the documents that the one before it kept, as a table with the
columns of ``documents``, and the folder of tables for what else it needs:

1. ``toxicity`` drops toxic documents.
2. ``line_dedup`` cuts passages of three lines or more that occurred before, and drops
   documents of which nothing is left.
3. ``near_dedup`` keeps the first document of each class of near-duplicates.
4. ``decontamination`` cuts passages of benchmark items, and drops documents that
   consist mostly of these.
5. ``packing`` packs the token ids of what is left into sequences of 1,024.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination as benchmarks
from ledgerlens.llm import line_dedup as lines
from ledgerlens.llm import near_duplicates, packing as sequences
from ledgerlens.llm import toxicity as toxic
from ledgerlens.session import materialize, table_path


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the toxic ones; the classifier learns from the labelled ones of all documents."""
    labels = toxic.label_categories(spark.read.parquet(table_path(tables_dir, "labels")))
    return toxic.drop_toxic(docs, toxic.train(docs, labels))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without line passages that occurred before; one that consists of such passages goes whole."""
    left = lines.remove_repeated_lines(docs)
    return left.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document, by id, of each class of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return benchmarks.decontaminate(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in sequences of token ids."""
    return sequences.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], sequences.VOCABULARY))


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each on the written result of the one before it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
