"""From raw documents to a training mix, in five steps over whole tables.

1. Texts of low quality go.
2. Of exact copies one stays.
3. Of near copies (runs of five words, 80 % alike) one stays.
4. Documents that hold a benchmark item go.
5. Sources are mixed to their target weights; a document taken twice is
   there twice.

Each step takes (spark, docs, sf_dir), where ``sf_dir`` is the folder of the
input tables, and returns documents for the next.  ``run`` writes every step's
result to the shared folder, so a later step never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarmeld.llm import benchmark_leaks, exact_copies, quality, shingle_join, source_mixing
from solarmeld.llm.store import table, written

GOOD_ENOUGH = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text the quality model, trained on all labels, does not reject."""
    labels = table(spark, sf_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return quality.keep_good(docs, labels, GOOD_ENOUGH)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each different text: the one with the smallest id."""
    return exact_copies.drop_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return shingle_join.drop_similar(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return benchmark_leaks.drop_leaking(docs, table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix: a row each time a document is taken, numbered in ``copy``."""
    return source_mixing.take_mix(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_texts),
    ("n-gram Jaccard join", distinct_contents),
    ("benchmark decontamination", unseen_benchmarks),
    ("mixing sources to target weights", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the documents below ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
