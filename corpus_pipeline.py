"""From raw documents to token ids, in stages that each write a table.

Every stage takes what the one before has kept.  The first four return the
columns of ``documents``; the last returns a row for each document with its
tokens' digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import line_alignment, quality_rules, simhash, spaced_seeds
from clickflow.llm.queries import token_digests, trusted_ids
from clickflow.llm.tokens import default_tokenizer
from clickflow.session import work_dir
from clickflow.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the given ids; rows without a doc_id stay."""
    gone = ids.select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality_rules.judged(docs, trusted_ids(spark, folder))
    return judged.where("_quality.kept").select(*docs.columns)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages that an earlier document holds, and documents of which
    nothing is left by that."""
    new = line_alignment.remove_repeated_lines(docs)
    new = new.where((F.col("_n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.when(F.col("_n_removed") == 0, F.col("n_chars"))
                             .otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return new.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    classes = simhash.near_duplicates(docs, shingle=3, radius=3)
    return _without(docs, classes.where("component_id != doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _without(docs, spaced_seeds.find_leaks(docs, read_table(spark, folder, "benchmark")))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts, decode them again and digest both."""
    return token_digests(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", delete_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again."""
    root = work_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
