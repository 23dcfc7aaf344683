"""The corpus operators applied to whole tables, each as a function of (spark, source_dir).

``source_dir`` holds documents.parquet, labels.parquet, embeddings.parquet and
benchmark.parquet.
Vocabulary files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.decontamination import contamination_report
from tillwise.llm.filter_audit import audit_filters
from tillwise.llm.language_model import language_scores
from tillwise.llm.mixing import mix_sources
from tillwise.llm.near_duplicates import near_duplicate_groups
from tillwise.llm.neighbours import nearest_neighbours
from tillwise.llm.private_data import private_data_report
from tillwise.llm.quality_classifier import quality_scores
from tillwise.llm.quality_rules import quality_verdicts
from tillwise.llm.sentence_pieces import encode_documents
from tillwise.llm.token_files import token_file_round_trip


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def piece_encodings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every text as SentencePiece ids, with the three best segmentations and the round trip checked."""
    return encode_documents(_documents(spark, source_dir), vocabulary_file("piece_bpe_32k.model"))


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts and the combined quality verdict of every document."""
    return quality_verdicts(_documents(spark, source_dir))


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """All texts written to flat token files and read back, with each document's place and checksum."""
    return token_file_round_trip(_documents(spark, source_dir), vocabulary_file("word_bpe_49k.json"))


def text_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every text by unigram counts and by the log-bilinear model."""
    return language_scores(_documents(spark, source_dir))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """As many documents as there are, each source with the same expected share, in random order."""
    return mix_sources(_documents(spark, source_dir))


def learned_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document by a classifier trained on the labels."""
    return quality_scores(_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near-duplicates that each document belongs to: five-word shingles, Jaccard index of 0.8 or more."""
    return near_duplicate_groups(_documents(spark, source_dir))


def private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return private_data_report(_documents(spark, source_dir))


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(spark.read.parquet(f"{source_dir}/embeddings.parquet"))


def filter_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each of five quality filters removes at every step of every order, by language."""
    return audit_filters(_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and in which items."""
    return contamination_report(_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
