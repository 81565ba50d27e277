"""Runnable jobs over the tables of a data folder: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import (
    anchor_dedup,
    collocations,
    embedding_whitening,
    host_reputation,
    host_rules,
    lattice_lm,
    license_scan,
    line_dedup,
    secret_automaton,
    signature_join,
    soft_mixing,
    subword_classifier,
    template_decontamination,
)
from shoplens.llm.tables import read


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return subword_classifier.quality_scores(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    return template_decontamination.contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def shingle_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return signature_join.similar_documents(read(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return lattice_lm.text_scores(read(spark, data_dir, "documents"))


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_rules.judged(read(spark, data_dir, "documents"))


def domain_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read(spark, data_dir, "documents")
    return soft_mixing.document_rates(docs, soft_mixing.known_domains(docs, read(spark, data_dir, "labels")))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_reputation.judged_pages(read(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return anchor_dedup.repeat_digest(read(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_dedup.line_digest(read(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return secret_automaton.find_secrets(read(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return embedding_whitening.whitened(read(spark, data_dir, "embeddings"))


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return license_scan.licences(read(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return collocations.collocations(read(spark, data_dir, "documents"))
