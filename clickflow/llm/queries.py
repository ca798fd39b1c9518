"""The text operators over the tables of a data folder: ``documents`` (doc_id,
text, lang), ``pages`` (page_id, url, html), ``labels`` (doc_id, quality, toxic)
and ``benchmark`` (item_id, text).  Every job covers its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import (chunked_bpe, collocations, cross_entropy, filter_audit, jaccard_join,
                           line_alignment, packed_ids, quality_rules, rendezvous, simhash,
                           spaced_seeds, url_rules, warc)
from clickflow.llm.tokens import default_tokenizer
from clickflow.session import work_dir
from clickflow.sources.tables import read_table

#: Host and folder rules for crawled addresses.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}
#: Id that ends every document in the packed files.
END_ID = 2


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that people judged to be good."""
    return read_table(spark, folder, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures, the base rules' verdict and whether a document is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality_rules.judged(docs, trusted_ids(spark, folder)).select("doc_id", "_quality.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Texts without the passages that an earlier document holds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_alignment.remove_repeated_lines(docs).withColumnRenamed(
        "_n_removed", "n_removed_lines")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, with up to a few changed words."""
    return spaced_seeds.find_leaks(read_table(spark, folder, "documents"),
                                   read_table(spark, folder, "benchmark"))


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids and digest what the files hold."""
    target = work_dir(spark, "packed-ids")
    packed_ids.write_packed(read_table(spark, folder, "documents"), target,
                            default_tokenizer(), END_ID)
    return packed_ids.read_packed(spark, target).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document, named by its smallest id."""
    return simhash.near_duplicates(read_table(spark, folder, "documents")).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents over 16 equal shards, and where they go if one is added."""
    return rendezvous.assign_shards(read_table(spark, folder, "documents"), [1.0] * 16)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of each crawled page is allowed, and by which rule."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, normalise them and list their records."""
    crawled, target = work_dir(spark, "warc-crawl"), work_dir(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), crawled)
    warc.normalise_archives(spark, crawled, target)
    return warc.read_archives(spark, target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` (doc_id, text) encoded and decoded again: doc_id, n_tokens, and
    SHA-256 of the ids in decimal and of the decoded text."""
    ids = docs.select("doc_id", chunked_bpe.encode_ids(F.col("text"), tokenizer).alias("ids"))
    return ids.select("doc_id", "ids", chunked_bpe.decode_ids(F.col("ids"), tokenizer)
                      .alias("decoded")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of their decoding."""
    return token_digests(read_table(spark, folder, "documents"), default_tokenizer())


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document reads like the trusted ones than like all."""
    return cross_entropy.cross_entropy_difference(
        read_table(spark, folder, "documents"), trusted_ids(spark, folder))


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language, in every order."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"),
                                      read_table(spark, folder, "labels"))


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of every document under links of 85% equal four-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, folder, "documents"))
