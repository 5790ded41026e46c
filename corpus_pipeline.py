"""Prepare a corpus for language-model training: filter, rank, deduplicate and pack documents.

Each stage takes the documents that the one before it kept.  Its result is written as
Parquet in the shared work folder and read again, so a lost executor never repeats an
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.llm import near_text, packing, pairwise_quality, quality_rules
from pagetables.session import work_path


def pass_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the threshold table of quality rules."""
    return quality_rules.keep_good(docs)


def rank_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the pairwise quality ranking prefers to its threshold.

    The ranking is learned from the labelled rows of the whole ``documents`` table: among
    the documents left here, hardly any poor ones remain to learn from.
    """
    everything, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    ranker = pairwise_quality.learn_quality(everything, labels, pairwise_quality.learns(F.col("doc_id")))
    return pairwise_quality.keep_preferred(docs, ranker)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, by shingles of five words."""
    return near_text.keep_one_of_each(docs, words=5)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 2,048 tokens."""
    return packing.pack_documents(spark, docs)


STAGES = [
    ("quality rules", pass_rules),
    ("quality ranking", rank_quality),
    ("near-duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packing of what is left."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, data_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
