"""Similarity join of documents on their sets of word shingles.

A set's prefix are its rarest shingles, as many as it takes for any two similar
sets to share one.  Documents with equal sets count as one, and sets of equal size
and prefix form a group that goes through the search once.

The groups that share a shingle of their prefixes are compared by sketches: a
sketch has the parity of a set's shingles in each cell, so it differs in no more
cells than the sets do in shingles, and what it rules out is ruled out for good.
Of the pairs left only those are verified that connect the groups of a list, the
nearest first; a list of thousands of near copies yields thousands of pairs, not
millions.  Where verified links leave a list in several components, its groups are
expanded and every pair of members between two components that the sketches allow
is verified too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.expressions import bit_table, holds, probes
from clickflow.llm.hashing import mixed, text_hashes
from clickflow.operators.graphs import component_labels
from clickflow.session import cut

#: Cells in which shingles are counted, to tell rare ones from frequent ones.
CELLS = 1 << 20
#: Cells of a sketch.
SKETCH = 2048
#: Members of a list that are compared at once.
BLOCK = 2048
#: Size of the bit tables that keep rows without a partner from being sent, in
#: 64-bit numbers.
LONGS = 1 << 16
#: Distance of sets that cannot be similar.
FAR = 1 << 40


def shingle_set(text: bytes | None, width: int = 4) -> np.ndarray:
    """Sorted hashes of the distinct word shingles of a text, A-Z as a-z.  A text
    with fewer words is one shingle; one without words has none."""
    ids = text_hashes((text or b"").lower())
    width = min(width, len(ids))
    if not width:
        return ids
    count = len(ids) - width + 1
    keys = ids[:count]
    for k in range(1, width):
        keys = mixed(keys) + ids[k:k + count]
    return np.unique(mixed(keys))


def shingle_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """Documents by cell of a shingle's hash, over all ``docs`` (text)."""
    parts = 16

    def count(batches):
        cells = np.zeros(CELLS, np.uint32)
        for batch in batches:
            for text in batch["text"].to_pylist():
                np.add.at(cells, shingle_set(text, width) >> np.uint64(44), np.uint32(1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(parts), pa.int32()),
             pa.array([x.tobytes() for x in np.split(cells, parts)])], ["part", "cells"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells in zip(batch["part"].to_pylist(), batch["cells"].to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(cells, np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
            ["part", "cells"])

    found = (docs.mapInArrow(count, "part int, cells binary").repartitionById(parts, "part")
             .mapInArrow(add, "part int, cells binary").toArrow().to_pydict())
    out = np.zeros((parts, CELLS // parts), np.int64)
    for part, cells in zip(found["part"], found["cells"]):
        out[part] = np.frombuffer(cells, np.int64)
    return out.ravel()


def _profiles(docs: DataFrame, width: int, share: int) -> DataFrame:
    """doc_id, n_shingles, and of its set: digest, prefix, key of size and prefix,
    and sketch; null for an empty set."""
    shared = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, width))

    def profile(batches):
        from xxhash import xxh3_128_digest
        often = shared.value
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                found = shingle_set(text, width)
                size = len(found)
                if not size:
                    rows.append((0, None, None, None, None))
                    continue
                order = np.lexsort((found, often[found >> np.uint64(44)]))
                prefix = found[order[:size - -(-share * size // 100) + 1]].view(np.int64)
                cells = np.bincount(found % np.uint64(SKETCH), minlength=SKETCH) & 1
                rows.append((size, xxh3_128_digest(found.tobytes()), prefix,
                             xxh3_128_digest(np.append(np.sort(prefix), size).tobytes()),
                             np.packbits(cells.astype(bool)).tobytes()))
            kinds = pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.binary()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array([r[k] for r in rows], kind)
                                    for k, kind in enumerate(kinds)]],
                ["doc_id", "n_shingles", "digest", "prefix", "alike", "sketch"])

    return docs.mapInArrow(profile, "doc_id long, n_shingles long, digest binary, "
                                    "prefix array<long>, alike binary, sketch binary")


def _distances(sizes: np.ndarray, sketches: np.ndarray, i: int, share: int) -> np.ndarray:
    """Cells in which sketch i differs from each, FAR if too many."""
    differ = np.bitwise_count(sketches ^ sketches[i]).sum(axis=1, dtype=np.int64)
    both = sizes + sizes[i]
    # The sets differ in all that the larger has more, too.
    least = np.maximum(differ, np.abs(sizes - sizes[i]))
    return np.where((100 + share) * least <= (100 - share) * both, differ, FAR)


def nearest_links(sizes: np.ndarray, sketches: np.ndarray, share: int) -> list[tuple[int, int]]:
    """Pairs that connect all sets which sketches may link, the nearest first."""
    left = np.ones(len(sizes), bool)
    best, near = np.full(len(sizes), FAR), np.zeros(len(sizes), np.int64)
    links, at = [], 0
    for _ in range(len(sizes) - 1):
        left[at] = False
        found = _distances(sizes, sketches, at, share)
        closer = found < best
        best[closer], near[closer] = found[closer], at
        at = int(np.where(left, best, FAR + 1).argmin())
        if best[at] < FAR:
            links.append((at, int(near[at])))
    return links


def open_links(sizes: np.ndarray, sketches: np.ndarray, components: np.ndarray,
               share: int) -> list[tuple[int, int]]:
    """All pairs between two components that the sketches allow."""
    links = []
    for i in range(len(sizes) - 1):
        near = (_distances(sizes, sketches, i, share) < FAR) & (components != components[i])
        links += [(i, j) for j in np.flatnonzero(near[i + 1:]) + i + 1]
    return links


def _known(key: Column, table: DataFrame) -> Column:
    """Whether ``key`` may be in the one column of ``table``: never false for one
    that is, so that other rows need not be sent to a join."""
    held = table.select(F.explode(F.array(*probes(F.xxhash64(table.columns[0]), LONGS)))
                        .alias("position"))
    return holds(bit_table(held, LONGS), F.xxhash64(key), LONGS)


def _candidates(entries: DataFrame, sets: DataFrame, share: int, expand: bool) -> DataFrame:
    """Pairs (a, b) of sets to verify.  ``entries`` has the members of all lists:
    key, id and component.  Lists with equal members are searched once."""
    half = BLOCK // 2
    lists = cut(entries.groupBy("key").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("id")).alias("members"),
        F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high").groupBy("size", "members").agg(F.min("key").alias("key"))
        .select("key", F.when(F.col("size") > BLOCK, F.ceil(F.col("size") / half))
                .otherwise(1).alias("parts")))
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = (entries.where(_known(F.col("key"), lists.select("key"))).join(lists, "key").select("key", "id", "component", own.alias("own"),
                                               other.alias("other"))
             .select("id", "component", F.xxhash64(
                 "key", F.least("own", "other"), F.greatest("own", "other")).alias("key"))
             .join(sets.select("id", "n_shingles", "sketch"), "id"))

    def compare(batches):
        held = None
        for batch in [*batches, None]:
            new = batch and pa.Table.from_batches([batch])
            rows = pa.concat_tables([x for x in (held, new) if x]) if held or new else None
            if not rows:
                continue
            keys = rows["key"].to_numpy()
            end = int(np.searchsorted(keys, keys[-1])) if batch else len(keys)
            held = rows.slice(end)
            keys = keys[:end]
            edges = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), end)
            ids, sizes, components = (rows[c].to_numpy() for c in ("id", "n_shingles", "component"))
            sketches = np.frombuffer(b"".join(rows["sketch"].slice(0, end).to_pylist()),
                                     np.uint64).reshape(end, -1)
            links = []
            for first, last in zip(edges.tolist(), edges[1:].tolist()):
                if last - first > 1:
                    part = slice(first, last)
                    more = (open_links(sizes[part], sketches[part], components[part], share)
                            if expand else nearest_links(sizes[part], sketches[part], share))
                    links += [(ids[first + i], ids[first + j]) for i, j in more]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)),
                                              pa.array(np.maximum(a, b))], ["a", "b"])

    return (dealt.repartition("key").sortWithinPartitions("key")
            .select("key", "id", "component", "n_shingles", "sketch")
            .mapInArrow(compare, "a long, b long").distinct())


def _verified(pairs: DataFrame, docs: DataFrame, width: int, share: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar."""
    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for texts in zip(a.to_pylist(), b.to_pylist()):
            x, y = (shingle_set(t, width) for t in texts)
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= share * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    pairs = cut(pairs)
    a, b = (docs.where(_known(F.col("doc_id"), pairs.select(side))).select(
        F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")) for side in ("a", "b"))
    return cut(pairs.join(a, "a").join(b, "b").where(similar("text_a", "text_b"))
            .select("a", "b"))


def similar_documents(docs: DataFrame, width: int = 4, share: int = 85) -> DataFrame:
    """Documents with their class: doc_id, n_shingles (distinct shingles of
    ``width`` words) and component_id, the smallest doc_id that links reach.  Two
    documents link if ``share`` percent of their shingles together are in both.

    ``docs`` has (doc_id, text); other columns are ignored.  Null and blank texts
    have no shingles and link nothing.  Rows that share a doc_id are one document
    for the links; rows without one take the class of an equal set, or null."""
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = cut(_profiles(texts, width, share))
    sets = cut(rows.where("doc_id is not null and digest is not null").groupBy("digest")
            .agg(F.min("doc_id").alias("id"), *[F.any_value(c).alias(c) for c in (
                "n_shingles", "prefix", "alike", "sketch")]))
    groups = (sets.groupBy("alike").agg(F.min("id").alias("leader"), F.max("id").alias("last")))
    grouped = sets.join(groups, "alike")
    entries = (grouped.where("id = leader").select(F.explode("prefix").alias("key"), "id")
               .union(grouped.where("leader < last").select(F.xxhash64("alike"), "id")))
    links = _verified(_candidates(entries.withColumn("component", F.col("id")), sets, share, False),
                      texts, width, share)
    found = cut(component_labels(links, "a", "b"))
    members = (sets.join(found, sets["id"] == found["node"], "left")
               .select(F.explode("prefix").alias("key"), "id",
                       F.coalesce("component", "id").alias("component")))
    more = _verified(_candidates(members, sets, share, True), texts, width, share)
    classes = component_labels(links.union(more), "a", "b")
    named = cut(sets.join(classes, sets["id"] == classes["node"], "left")
             .select("digest", F.coalesce("component", "id").alias("component_id")))
    return rows.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
