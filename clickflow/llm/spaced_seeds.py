"""Benchmark decontamination with spaced seeds.

A seed is a hash of some words of a short stretch; the fixed masks say which
positions count, so a changed word at an ignored position does not hide a
match.  The two masks together meet every stretch of 13 words in which up to
two words differ.  Documents and benchmark items that share a seed are then
compared word by word around it.

A table of bits over the benchmark's seeds, of fixed size, drops almost every
seed of the corpus where it is read; only the rest is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.expressions import bit_table, holds, let, probes, total
from clickflow.session import checkpoint_root

MASKS = ((0, 1, 2, 3, 5, 6), (0, 1, 2, 4, 7, 8))
#: Words of the stretch that is compared, and the share that has to agree.
WINDOW, AGREE = 13, 0.8
#: Size of the bit table, in 64-bit numbers.
LONGS = 1 << 16


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words (letters and digits) of a text."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))),
                                 F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    return F.transform(found, lambda w: F.xxhash64(w))


def seeds(ws: Column, mask: tuple[int, ...]) -> Column:
    """One seed for each place of the mask in an array of word hashes."""
    *first, last = mask
    return F.transform(F.slice(ws, last + 1, F.size(ws)), lambda x, i: F.xxhash64(
        F.lit(last), *[F.get(ws, i + k) for k in first], x))


def hits(ws: Column, keep, window: int) -> Column:
    """Structs (seed, at, near) of the seeds that ``keep`` accepts: the word at
    which each begins, and the words around it, null beyond the text."""
    def of(mask: tuple[int, ...]) -> Column:
        around = F.sequence(F.lit(1 - window), F.lit(window + max(map(max, MASKS))))
        return let(seeds(ws, mask), lambda s: F.transform(
            F.filter(F.transform(s, lambda _, i: i), lambda i: keep(F.get(s, i))),
            lambda i: F.struct(F.get(s, i).alias("seed"), i.alias("at"),
                               F.transform(around, lambda k: F.get(ws, i + k)).alias("near"))))

    return F.concat(*[of(mask) for mask in MASKS])


def agreement(a: Column, b: Column, window: Column) -> Column:
    """Most positions that agree in any ``window`` neighbouring ones."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce((x == y).cast("long"), F.lit(0).cast("long")))
    return let(same, lambda s: F.array_max(F.transform(
        F.sequence(F.lit(1), F.size(s) - window + 1), lambda i: total(F.slice(s, i, window)))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
               agree: float = AGREE) -> DataFrame:
    """Benchmark items in documents: one row (doc_id, item_id, matched_words,
    window, at_word) for each pair in which a stretch of ``window`` words, or
    the whole item if it is shorter, agrees in a share of ``agree`` words at
    equal places.  at_word is the place of the first such seed in the document.

    ``docs`` has (doc_id, text), ``benchmark`` (item_id, text); other columns
    are ignored.  Null and empty texts hold no words and match nothing; items
    under seven words have no seed and are not searched.  Repeated rows give
    one result row."""
    checkpoint_root(docs.sparkSession)
    items = (benchmark.select("item_id", word_hashes(F.col("text")).alias("ws"))
             .select("item_id", F.size("ws").alias("size"),
                     F.explode(hits(F.col("ws"), lambda s: F.lit(True), window)).alias("hit"))
             .select("item_id", "size", "hit.seed", F.col("hit.near").alias("item_near"))
             .checkpoint())
    bits = bit_table(items.select(F.explode(F.array(*probes(F.col("seed"), LONGS)))
                                  .alias("position")), LONGS)
    found = (docs.select("doc_id", "text", bits.alias("_bits"))
             .select("doc_id", let(F.col("_bits"), lambda b: let(
                 word_hashes(F.col("text")),
                 lambda ws: hits(ws, lambda s: holds(b, s, LONGS), window))).alias("hits"))
             .select("doc_id", F.explode("hits").alias("hit"))
             .select("doc_id", "hit.seed", "hit.at", "hit.near"))
    length = F.least(F.lit(window), F.col("size"))
    return (found.join(items, "seed")
            .select("doc_id", "item_id", "at", length.alias("window"),
                    agreement(F.col("near"), F.col("item_near"), length).alias("matched_words"))
            .where(F.col("matched_words") >= F.ceil(F.lit(agree) * F.col("window")))
            .groupBy("doc_id", "item_id")
            .agg(F.max("matched_words").alias("matched_words"), F.max("window").alias("window"),
                 F.min("at").alias("at_word")))
