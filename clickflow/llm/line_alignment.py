"""De-duplication of lines and sentences by aligning pairs of documents.

Texts are cut at line feeds and at the ends of sentences, so that a passage is
also found in running text; "line" stands for such a part below.

A document is compared with those earlier ones that first held one of its
passages: the shortest runs of whole lines with enough words, from each line on
and up to each line.  A passage names one earlier document whatever the number
of copies, so the pairs grow with the lines and not with the square of a group.
The lines of both documents are aligned as patience diff does: lines that both
hold once are anchors, their longest increasing run is kept, and matches grow
from there.  Passages that this leaves, as they are repeated or moved, are looked
up one by one.  Blocks with enough words are deleted from the later document, so
the first copy stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.expressions import SPACE, free_name, let
from clickflow.session import checkpoint_root

#: Words of an aligned block that is deleted.
BLOCK_WORDS = 20
#: What ends a part: a line feed, white space behind a full stop, question or
#: exclamation mark (also one with a closing quote), or a wide mark.
PART_END = r"""\n|[.!?…]["'”’»)]?[ \t]{1,4}(?![ \t\n])|[。！？](?![。！？”’」』\n])"""
#: Stands for the ends while a text is cut.
MARK = "\x01"


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest run of (i, j), sorted by i, in which j increases too."""
    tops: list[int] = []
    ends: list[int] = []
    before = []
    for k, (_, j) in enumerate(pairs):
        at = bisect_left(tops, j)
        before.append(ends[at - 1] if at else -1)
        tops[at:at + 1], ends[at:at + 1] = [j], [k]
    run, k = [], ends[-1] if ends else -1
    while k >= 0:
        run.append(pairs[k])
        k = before[k]
    return run[::-1]


def patience_matches(a: list, b: list) -> list[tuple[int, int]]:
    """Aligned places (i, j) of equal items, increasing in both."""
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        places = {x: j for j, x in enumerate(b[b0:b1], b0) if in_b[x] == 1}
        anchors = _increasing([(i, places[x]) for i, x in enumerate(a[a0:a1], a0)
                               if in_a[x] == 1 and x in places])
        if anchors:
            edges = [*anchors, (a1, b1)]
            todo.append((a0, anchors[0][0], b0, anchors[0][1]))
            for (i, j), (next_i, next_j) in zip(anchors, edges[1:]):
                todo.append((i, next_i, j, next_j))
    return sorted(found)


def passages(words: list[int], least: int = BLOCK_WORDS) -> set[tuple[int, int]]:
    """Places (start, end) of the shortest runs with at least ``least`` words,
    from each item with words on and up to each such item."""
    at = [i for i, w in enumerate(words) if w]
    found, first, last, held = set(), 0, 0, 0
    for first, i in enumerate(at):
        while held < least and last < len(at):
            held += words[at[last]]
            last += 1
        if held < least:
            break
        found.add((i, at[last - 1] + 1))
        held -= words[i]
    first = held = 0
    for j in at:
        held += words[j]
        while held - words[at[first]] >= least:
            held -= words[at[first]]
            first += 1
        if held >= least:
            found.add((at[first], j + 1))
    return found


def shared_lines(a: list, b: list, words: list[int], least: int = BLOCK_WORDS) -> list[int]:
    """Places in ``a`` of aligned blocks that hold at least ``least`` words.
    ``words`` counts the words of each item of ``a``."""
    held = set(b)
    if sum(w for x, w in zip(a, words) if x in held) < least:
        return []
    out, block, last = set(), [], None
    for i, j in [*patience_matches(a, b), (None, None)]:
        if last is None or (i, j) != (last[0] + 1, last[1] + 1):
            if sum(words[k] for k in block) >= least:
                out.update(block)
            block = []
        block.append(i)
        last = (i, j) if i is not None else last
    # Items that only b holds are in no shared run, whatever they count.
    size = dict(zip(a, words))
    known = {tuple(b[i:j]) for i, j in passages([size.get(x, least) for x in b], least)}
    for i, j in passages(words, least):
        if tuple(a[i:j]) in known:
            out.update(range(i, j))
    return sorted(out)


def _lines(text: Column) -> Column:
    """Parts of a text, each with the line feed or white space that ends it."""
    text = F.coalesce(text, F.lit(""))
    # Looking back from every character takes twice as long as marking the ends.
    marked = F.split(F.regexp_replace(text, PART_END, "$0" + MARK), MARK)
    return F.when(F.contains(text, F.lit(MARK)), F.split(text, f"(?<={PART_END})")).otherwise(marked)


def repeated_lines(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Documents that lose lines: doc_id and drop, an array that tells for each
    part of the text whether it goes.  ``docs`` has (doc_id, text)."""
    checkpoint_root(docs.sparkSession)
    trimmed = F.transform(_lines(F.col("text")), lambda line: F.btrim(line, F.lit(" \n")))
    profile = (docs.where("doc_id is not null and text is not null").select("doc_id", let(
        trimmed, lambda lines: F.struct(
            F.transform(lines, lambda x: F.xxhash64(x)).alias("hashes"),
            F.transform(lines, lambda x: F.when(x == "", 0).otherwise(
                F.size(F.split(x, SPACE)))).alias("words"))).alias("p"))
        .select("doc_id", "p.*").checkpoint())

    @F.arrow_udf("array<long>")
    def leads(hashes: pa.Array, words: pa.Array) -> pa.Array:
        return pa.array([list({hash(tuple(a[i:j])) for i, j in passages(n, block_words)})
                         for a, n in zip(hashes.to_pylist(), words.to_pylist())],
                        pa.list_(pa.int64()))

    lines = profile.select("doc_id", F.explode(leads("hashes", "words")).alias("hash"))
    first = (lines.groupBy("hash").agg(F.min("doc_id").alias("earlier"),
                                       F.max("doc_id").alias("last"))
             .where("last > earlier").select("hash", "earlier").checkpoint())
    pairs = (lines.join(first, "hash").where("doc_id > earlier")
             .select("doc_id", "earlier").distinct().checkpoint())

    def align(batches):
        for batch in batches:
            ids, drops = [], []
            columns = [batch[c].to_pylist() for c in ("doc_id", "hashes", "words", "others")]
            for doc_id, a, words, b in zip(*columns):
                if drop := shared_lines(a, b, words, block_words):
                    ids.append(doc_id)
                    drops.append(drop)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(drops, pa.list_(pa.int32()))],
                ["doc_id", "places"])

    @F.arrow_udf("array<boolean>")
    def mask(places: pa.Array, size: pa.Array) -> pa.Array:
        out = []
        for drop, n in zip(places.to_pylist(), size.to_pylist()):
            flags = [False] * n
            for i in drop:
                flags[i] = True
            out.append(flags)
        return pa.array(out, pa.list_(pa.bool_()))

    others = profile.select(F.col("doc_id").alias("earlier"), F.col("hashes").alias("others"))
    dropped = (pairs.join(profile, "doc_id").join(others, "earlier")
               .select("doc_id", "hashes", "words", "others")
               .mapInArrow(align, "doc_id long, places array<int>")
               .groupBy("doc_id").agg(F.flatten(F.collect_list("places")).alias("places")))
    return dropped.select("doc_id", mask("places", F.array_max("places") + 1).alias("drop"))


def remove_repeated_lines(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with all its columns, with the repeated lines taken out of
    ``text``, and the long column ``_n_removed``, the number of lines and sentences
    taken out.

    Later documents are those with a larger doc_id.  Rows without doc_id or text
    stay as they are.  Rows that share a doc_id lose the same lines by place, so
    they should be equal.  An empty table gives an empty one.  Other columns may
    have any name; one named ``_n_removed`` is replaced."""
    drop = free_name("_drop", docs)
    drops = repeated_lines(docs, block_words).select(
        F.col("doc_id").alias("_id"), F.col("drop").alias(drop)).checkpoint()

    def rest(lines: Column) -> Column:
        kept = F.array_join(F.filter(
            lines, lambda _, i: ~F.coalesce(F.get(F.col(drop), i), F.lit(False))), "")
        # What stood before a deleted end no longer needs its separator.
        return F.when(F.size(lines) == F.size(drop),
                      F.regexp_replace(kept, r"[ \t\n]\z", "")).otherwise(kept)

    text = F.when(F.col(drop).isNull(), F.col("text")).otherwise(let(_lines(F.col("text")), rest))
    removed = F.coalesce(F.size(F.filter(drop, lambda x: x)), F.lit(0)).cast("long")
    return (docs.join(drops, docs["doc_id"] == drops["_id"], "left")
            .select(*[text.alias(c) if c == "text" else docs[f"`{c}`"] for c in docs.columns
                      if c != "_n_removed"],
                    F.when(F.col(drop).isNull(), 0).otherwise(removed).cast("long")
                    .alias("_n_removed")))
