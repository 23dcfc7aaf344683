"""From raw documents to training tokens in five stages.

Poor texts go, one document of each group of near-duplicates stays, personal
data is masked, sources are mixed to equal shares, and texts are encoded. Each
stage is written as Parquet and read again by the next, so a failure repeats
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.mixing import mix_sources
from tillwise.llm.near_duplicates import near_duplicate_groups
from tillwise.llm.private_data import redact_private_data
from tillwise.llm.quality_rules import keep_good_documents
from tillwise.llm.queries import vocabulary_file
from tillwise.llm.sentence_pieces import encode_documents
from tillwise.operators.storage import checkpoint, scratch_path


def filter_by_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group. Documents without an id stay.

    Rows are told apart by doc_id and text, so rows that share a doc_id are
    judged each by its own text, and of equal ones a single row stays.
    """
    row_key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")).alias("row_key")
    keyed = docs.select(F.struct("*").alias("row"), row_key)
    known = keyed.filter("row_key is not null")
    groups = near_duplicate_groups(known.select(F.col("row_key").alias("doc_id"), "row.text"))
    groups = groups.groupBy(F.col("doc_id").alias("row_key")).agg(F.min("component_id").alias("component_id"), F.count("*").alias("copies"))
    groups = checkpoint(groups.join(known.select("row_key", F.col("row.doc_id").alias("id")).distinct(), "row_key"))
    first = groups.groupBy("component_id").agg(F.min(F.struct("id", "row_key", "copies")).alias("first")).select("first.*")
    dropped = groups.join(first, "row_key", "left_anti").select("row_key")
    repeated = first.filter("copies > 1").select("row_key")
    single = keyed.join(dropped.union(repeated), "row_key", "left_anti")
    return single.unionByName(keyed.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])).select("row.*")


def mask_private_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and their length counted again."""
    masked = redact_private_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated or dropped so that all sources have the same expected share."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return encode_documents(docs, vocabulary_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", filter_by_rules),
    ("near duplicates", drop_near_duplicates),
    ("private data", mask_private_data),
    ("source mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages on the documents table; returns what the last one wrote."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
