"""Quality rules: plain text measures and a likelihood ratio of hashed n-grams.

Two multinomials over hashed word n-grams are counted, one over a sample of
trusted documents and one over the whole corpus.  A document's score is the
mean log-ratio of its n-grams' probabilities under the two: above zero it reads
like the trusted documents, below zero like the rest.  Target counts are
smoothed towards what the corpus leads to expect, so an n-gram that is too rare
to be seen in few trusted documents has a ratio near zero.  Tokens are runs of
letters and digits or runs of other signs, so that decoration and markup are
tokens of their own.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.expressions import SPACE, dense, free_name, let, total, words
from clickflow.session import checkpoint_root

TOKEN = r"[\p{L}\p{M}\p{N}_]+|[^\p{L}\p{M}\p{N}_\s]+"
#: Cells of the hashed n-gram table.
CELLS = 1 << 16
#: Trusted documents that the target model is counted on, at most.
TRUSTED_SAMPLE = 20_000
#: Smallest mean log-ratio of a document that is kept.
THRESHOLD = -0.3


def ngram_cells(text: Column, cells: int = CELLS) -> Column:
    """Table cells of all tokens and token pairs of a text."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))

    def cell(*parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(cells)).cast("int")

    return let(tokens, lambda t: F.concat(
        F.transform(t, lambda x: cell(x)),
        F.transform(F.slice(t, 2, F.greatest(F.size(t), F.lit(1))),
                    lambda x, i: cell(F.get(t, i), x))))


def log_ratios(docs: DataFrame, trusted: DataFrame, cells: int = CELLS,
               sample: int = TRUSTED_SAMPLE) -> Column:
    """Log-ratio of target and corpus probability for every table cell, as one
    array.  ``docs`` has (doc_id, text), ``trusted`` has doc_id.  The corpus
    model counts every document; the target model at most ``sample`` trusted
    documents, chosen by a hash of their ids.  Without trusted documents both
    models are the same and every ratio is 0."""
    checkpoint_root(docs.sparkSession)
    chosen = (trusted.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
              .withColumn("target", F.lit(1)))
    counts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
              .select("target", F.explode(ngram_cells(F.col("text"), cells)).alias("id"))
              .groupBy("id").agg(F.count("target").alias("target"),
                                 F.count(F.lit(1)).alias("corpus")).checkpoint())
    n_target, n_corpus = counts.agg(F.coalesce(F.sum("target"), F.lit(0)),
                                    F.coalesce(F.sum("corpus"), F.lit(0))).first()
    if not n_target:
        return dense(counts.select("id", F.lit(0.0).alias("value")), cells, 0.0)
    expected = F.col("corpus") * F.lit(n_target / n_corpus)
    ratio = F.log((F.col("target") + 1) / (expected + 1))
    return dense(counts.select("id", ratio.alias("value")), cells, 0.0)


def score(text: Column, ratios: Column, cells: int = CELLS) -> Column:
    """Mean log-ratio of a text's n-grams; 0 for a text without tokens."""
    return let(ngram_cells(text, cells), lambda ids: F.when(F.size(ids) == 0, 0.0).otherwise(
        F.aggregate(ids, F.lit(0.0), lambda acc, i: acc + F.get(ratios, i)) / F.size(ids)))


def repeated_words(ws: Column, width: int = 5) -> Column:
    """Words that lie in a window of ``width`` words which the text holds more
    than once.  Windows are sorted by hash, so equal ones become neighbours and
    the cost grows with n log n, however often a text repeats itself."""
    hashes = F.transform(F.slice(ws, width, F.size(ws)), lambda last, i: F.xxhash64(
        *[F.get(ws, i + k) for k in range(width - 1)], last))

    def covered(hs: Column) -> Column:
        ordered = F.sort_array(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda s: F.filter(s, lambda x, k: (
            F.get(s, k - 1)["h"].eqNullSafe(x["h"]) | F.get(s, k + 1)["h"].eqNullSafe(x["h"]))))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        return let(starts, lambda p: total(F.transform(p, lambda x, k: F.least(
            F.lit(width), F.coalesce(F.get(p, k + 1) - x, F.lit(width))).cast("long"))))

    return F.when(F.size(ws) <= width, F.lit(0).cast("long")).otherwise(
        let(hashes, lambda hs: F.when(F.size(F.array_distinct(hs)) == F.size(hs),
                                      F.lit(0).cast("long")).otherwise(covered(hs))))


def measures(text: Column) -> Column:
    """Struct of n_words, word_chars (code points in words), n_symbols (signs
    of markup and decoration), n_dup_lines (lines with a word that equal an
    earlier line) and n_repeat_words (words in repeated five-word windows)."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(words(text), lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls)))
        .cast("long").alias("n_dup_lines"),
        repeated_words(ws).alias("n_repeat_words")))


def verdict(text: Column, ratios: Column, threshold: float = THRESHOLD,
            cells: int = CELLS) -> Column:
    """Struct of the measures, base_failed (under ten words, or over a fifth of
    the words in repeated windows), log_ratio (null if base_failed) and kept.
    A null text counts as an empty one and fails."""
    def judged(m: Column) -> Column:
        failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
        return let(F.when(~failed, score(text, ratios, cells)), lambda s: F.struct(
            *[m[name].alias(name) for name in (
                "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            failed.alias("base_failed"),
            F.coalesce(s >= F.lit(threshold), F.lit(False)).alias("kept"),
            s.alias("log_ratio")))

    return let(measures(text), judged)


def judged(docs: DataFrame, trusted: DataFrame, cells: int = CELLS) -> DataFrame:
    """``docs`` with all its columns and a struct column ``_quality``: the
    verdict on every row's text.  ``trusted`` holds the ids of documents known
    to be good.  Other columns may have any name; one named ``_quality`` is
    replaced."""
    ratios = free_name("_log_ratios", docs)
    table = docs.select("*", log_ratios(docs, trusted, cells).alias(ratios))
    return table.select(
        *[table[f"`{c}`"] for c in docs.columns if c != "_quality"],
        verdict(F.col("text"), F.col(ratios), cells=cells).alias("_quality"))
