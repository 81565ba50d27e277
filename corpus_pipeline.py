"""The corpus pipeline: from raw documents to a clean, mixed training corpus.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps;
the last adds each document's sampling rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import line_dedup, signature_join, soft_mixing, subword_classifier, template_decontamination
from shoplens.llm.tables import read, settled


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return subword_classifier.good_documents(docs, read(spark, data_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return line_dedup.without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return signature_join.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return template_decontamination.clean_documents(docs, read(spark, data_dir, "benchmark"))


def add_sampling_rates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return soft_mixing.with_rates(docs, soft_mixing.known_domains(docs, read(spark, data_dir, "labels")))


STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", add_sampling_rates),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
