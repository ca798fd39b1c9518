"""What each text filter removes, under every order of applying the filters.

A document's failures are one bit for each filter, so the corpus shrinks to a
few counts: one cell for each part of the corpus and each set of failures, 32
cells a part for five filters.  Each cell then folds over the array of all
orders, and the cells of a part are added up element by element.  Only that
first count reads the documents; the orders cost the same at any size.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.expressions import let, total, words


def _percent(share: int, count: Column) -> Column:
    return share * count.cast("long")


#: Name of the filter that rejects texts which an earlier document holds.
COPY = "E"
#: Filters by name: whether a text fails, given the text and its words.
TEXT_FILTERS: dict[str, Callable[[Column, Column], Column]] = {
    "A": lambda text, ws: F.size(ws) < 100,
    "B": lambda text, ws: _percent(80, F.size(ws)) > _percent(100, F.size(F.array_distinct(ws))),
    "C": lambda text, ws: (_percent(100, F.length(F.regexp_replace(text, "[^A-Z]+", "")))
                           > _percent(10, F.length(text))),
    "D": lambda text, ws: text.rlike("[#$%&*|]"),
}
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failure_cells(docs: DataFrame, labels: DataFrame,
                  filters: dict[str, Callable[[Column, Column], Column]]) -> DataFrame:
    """Counts by part and set of failures: part, mask (bit i: the i-th filter
    fails, the last bit: a copy), documents, good, toxic."""
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    failed = let(words(F.col("text")), lambda ws: sum(
        (F.when(fails(text, ws), 1 << i).otherwise(0) for i, fails in enumerate(filters.values())),
        F.lit(0)))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                       digest.alias("digest"), failed.alias("mask"))
    first = (docs.where("doc_id is not null").select("doc_id", digest.alias("digest"))
             .groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
             .select("doc_id", "digest", F.lit(True).alias("first")))
    judged = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                          F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(),
                  1 << len(filters)).otherwise(0)
    # Joined by document and not by text: a text may have any number of copies.
    return (rows.join(first, ["doc_id", "digest"], "left").join(judged, "doc_id", "left")
            .groupBy("part", (F.col("mask") + copy).alias("mask"))
            .agg(F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"),
                 F.count_if("toxic").alias("toxic")))


def fold(cell: Column, orders: Column) -> Column:
    """What a cell adds to every step of every order: an array of structs of
    MEASURES and ``filter``, the steps of the first order first."""
    def step(state: Column, which: Column) -> Column:
        fails = F.getbit(cell["mask"], which) == 1
        here = state["alive"] & fails

        def count(condition: Column, of: str = "documents") -> Column:
            return F.when(condition, cell[of]).otherwise(F.lit(0).cast("long"))

        values = (count(state["alive"] & ~fails), count(here), count(~state["alive"] & fails),
                  count(F.call_function("shiftleft", F.lit(1), which) == cell["mask"]),
                  count(here, "good"), count(here, "toxic"))
        added = F.struct(*[v.alias(n) for n, v in zip(MEASURES, values)], which.alias("filter"))
        return F.struct((state["alive"] & ~fails).alias("alive"),
                        F.concat(state["steps"], F.array(added)).alias("steps"))

    kind = "array<struct<" + ",".join(f"{n}:bigint" for n in MEASURES) + ",filter:int>>"
    start = F.struct(F.lit(True).alias("alive"), F.array().cast(kind).alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(
        order, start, step, lambda state: state["steps"])))


def _add(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.struct(
        *[(x[n] + y[n]).alias(n) for n in MEASURES], x["filter"].alias("filter")))


def audit_filters(docs: DataFrame, labels: DataFrame,
                  filters: dict[str, Callable[[Column, Column], Column]] | None = None) -> DataFrame:
    """One row for each part of the corpus, order of the filters and step.

    ``docs`` has (doc_id, text, lang), ``labels`` (doc_id, quality, toxic); other
    columns are ignored.  To the text filters comes ``COPY``, which fails a text
    that a document with a smaller doc_id holds.  Columns: part (the language),
    filter_order, step (from 1), and documents of the part that are ``kept`` after
    the step, ``removed`` by it, ``redundant`` (they fail it, but went before),
    ``unique_fails`` (they fail this filter only), ``good_lost`` and ``toxic_lost``
    (removed here and labelled so), and ``shapley``, what the filter removes, added
    up over all orders.

    A null text counts as an empty one, a null language as an empty string.
    Rows without doc_id are copies of nothing; repeated rows count each, and
    none is a copy of the other, as their doc_id is the same.  An empty table has
    no parts and gives no rows."""
    filters = TEXT_FILTERS if filters is None else filters
    names = [*filters, COPY]
    every = list(permutations(range(len(names))))
    orders = F.lit([list(order) for order in every])
    cells = failure_cells(docs, labels, filters).groupBy("part").agg(
        F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias("cells"))
    steps = cells.select("part", let(
        F.transform("cells", lambda cell: fold(cell, orders)),
        lambda folded: F.aggregate(F.slice(folded, 2, F.size(folded)), folded[0], _add))
        .alias("steps"))
    shares = F.transform(F.lit(list(range(len(names)))), lambda which: total(F.transform(
        F.filter("steps", lambda s: s["filter"] == which), lambda s: s["removed"])))
    place = F.floor(F.col("pos") / len(names)).cast("int")
    return (steps.select("part", shares.alias("shares"), F.posexplode("steps").alias("pos", "at"))
            .select("part", F.lit(["".join(names[i] for i in order) for order in every])[place]
                    .alias("filter_order"),
                    (F.col("pos") % len(names) + 1).cast("int").alias("step"),
                    *[F.col(f"at.{n}").alias(n) for n in MEASURES],
                    F.get("shares", F.col("at.filter")).alias("shapley")))
