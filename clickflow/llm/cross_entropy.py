"""Cross-entropy difference of two bigram language models.

The target model is counted on chosen documents, the background model on all;
both share one vocabulary, all words of the corpus, and one smoothing, and the
background counts are scaled to the target's size.  A document's score is the
mean over its words of (target loss - background loss): the lower, the more it
reads like the target.  A document's own words are taken out of the counts
first, so those that a model was counted on gain nothing from it.

    loss = -ln((c(v, w) + A) / (c(v) + A * V))

Words are told apart by 64-bit hashes, and pairs by a hash made of both.
Counts of the most frequent words and of their pairs have a fixed bound and are
sent to every task.  All other words and pairs are dealt by their hash to tasks
that hold every occurrence of one, packed into arrays, so the exchange carries
a few bytes for a word and no frequent pair lands in one task.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.hashing import text_hashes
from clickflow.session import checkpoint_root

#: Stands before every document; no UTF-8 text holds this byte.
BEGIN = b"\xff"
#: Most frequent words, whose counts and pairs are kept in tables of fixed size.
FREQUENT = 1024
#: Rows whose words are sent together; a place and three flags fit into 16 bits.
BLOCK_ROWS = 5 << 10
#: Smoothing: occurrences added to every pair.
ADDED = 0.5
#: What a sent key stands for: a pair, a word before another, the last word.
PAIR, BEFORE, LAST = range(3)
#: Keys whose counts a task holds before it sends them on.
HELD = 1 << 20
#: Compressed bytes of texts that are taken apart at once.
PART_BYTES = 1 << 20
#: Keys whose occurrences are looked at together.
KEYS_AT_ONCE = 1 << 19


def pair_ids(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Ids of pairs of words."""
    return (before ^ before >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + after


def log_odds(target: np.ndarray, every: np.ndarray, own: np.ndarray, in_target: np.ndarray,
             scale: float, added: float | np.ndarray) -> np.ndarray:
    """ln of background over target count, without the document's own."""
    return np.log(((every - own) * scale + added) / (target - own * in_target + added))


def _blocks(batches):
    """The batches, in parts of at most BLOCK_ROWS rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def _parts(batch: pa.RecordBatch):
    """First rows and slices of a batch, each with few bytes besides its first text."""
    at = np.cumsum(pc.binary_length(batch["packed"]).to_numpy()) // PART_BYTES
    edges = [0, *(np.flatnonzero(np.diff(at)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        yield start, batch.slice(start, end - start)


def _unpack(batch: pa.RecordBatch):
    """Row numbers, target flags, places of the rows, and the ids of the words of a
    batch, with one for the beginning of each text."""
    texts = [zlib.decompress(x) for x in batch["packed"].to_pylist()]
    ids = text_hashes(b"".join(b" %b %b" % (BEGIN, text) for text in texts))
    return (batch["row"].to_numpy(zero_copy_only=False),
            batch["target"].to_numpy(zero_copy_only=False).astype(np.int64),
            np.cumsum(ids == text_hashes(BEGIN)) - 1, ids)


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of keys in a sorted table, -1 for those that it lacks."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers.  Their high bytes lie together: most are 0."""
    return zlib.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _numbers(packed: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Steps between sorted keys."""
    return _pack(np.diff(keys, prepend=np.uint64(0)).astype("<u8"))


def _keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_numbers(packed, "<u8"), dtype=np.uint64)


def _by_bucket(keys: np.ndarray, span: int, buckets: int):
    """Buckets of sorted keys below ``span``, each with its part of them."""
    bucket = np.minimum(keys / span * buckets, buckets - 1).astype(np.int64)
    edges = np.searchsorted(bucket, np.arange(buckets + 1))
    for k in np.flatnonzero(np.diff(edges)).tolist():
        yield k, slice(edges[k], edges[k + 1])


def _by_ranges(odds_of, held: list[tuple], at_once: int = KEYS_AT_ONCE) -> list[np.ndarray]:
    """``odds_of`` for blocks of marks, sorted keys and own counts.  It gets all
    occurrences of a key together, and those of a range of keys at a time."""
    step = min(256, at_once)
    sample = np.sort(np.concatenate([keys[::step] for _, keys, _ in held]))
    bounds = np.unique(sample[::at_once // step])[1:]
    edges = [[0, *np.searchsorted(keys, bounds).tolist(), len(keys)] for _, keys, _ in held]
    odds = [np.empty(len(keys)) for _, keys, _ in held]
    for n in range(len(bounds) + 1):
        parts = [slice(*e[n:n + 2]) for e in edges]
        found = odds_of(*[np.concatenate([x[i][part] for x, part in zip(held, parts)])
                          for i in range(3)])
        ends = np.cumsum([part.stop - part.start for part in parts])[:-1]
        for out, part, values in zip(odds, parts, np.split(found, ends)):
            out[part] = values
    return odds


def _sums(keys: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """Each key once, in order, with the sums of its counts."""
    found, at = np.unique(keys, return_inverse=True)
    # Sums of whole numbers in doubles are exact up to 2 ** 53.
    return [found, *[np.bincount(at, x, len(found)).astype(np.int64) for x in counts]]


def _leading(counts: DataFrame, frequent: int) -> DataFrame:
    """The most frequent keys of each part of ``counts``, with size 0, and a row
    without key for the part's number of keys and its sums."""
    def lead(batches):
        size, sums, best = 0, np.zeros(2, np.int64), np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.array([batch[n].to_numpy() for n in ("key", "target", "every")])
            size, sums = size + batch.num_rows, sums + rows[1:].sum(axis=1)
            best = np.concatenate([best, rows], axis=1)
            best = best[:, np.lexsort((best[0], -best[2]))[:frequent]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([*best[0].tolist(), None], pa.int64()), pa.array([*best[1], sums[0]]),
             pa.array([*best[2], sums[1]]), pa.array([0] * best.shape[1] + [size])],
            ["key", "target", "every", "size"])

    return counts.mapInArrow(lead, "key long, target long, every long, size long")


def _count(rows: DataFrame, pick, span: int) -> DataFrame:
    """Occurrences by key in the target and in all documents.  ``pick`` gives
    places and keys, below ``span``, of a batch."""
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def message(sums: list[np.ndarray]) -> pa.RecordBatch:
        keys, *counts = sums
        parts = list(_by_bucket(keys, span, buckets))
        return pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in parts], pa.int32()),
             pa.array([_pack_keys(keys[part]) for _, part in parts], pa.binary()),
             *[pa.array([_pack(x[part]) for _, part in parts], pa.binary()) for x in counts]],
            ["p", "keys", "target", "every"])

    def count(batches):
        held = []
        for batch in _blocks(batches):
            for _, part in _parts(batch):
                _, target, place, ids = _unpack(part)
                place, keys = pick(place, ids)
                held.append(_sums(keys.astype(np.uint64), target[place], np.ones(len(keys))))
            held = [_sums(*map(np.concatenate, zip(*held)))]
            if len(held[0][0]) > HELD:
                yield message(held.pop())
        if held:
            yield message(held.pop())

    def add(batches):
        held = [[_keys(a), _numbers(b, "<i8"), _numbers(c, "<i8")] for batch in batches
                for a, b, c in zip(*[batch[n].to_pylist() for n in ("keys", "target", "every")])]
        if held:
            key, target, every = _sums(*map(np.concatenate, zip(*held)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(target), pa.array(every)],
                ["key", "target", "every"])

    return (rows.select("row", "packed", "target")
            .mapInArrow(count, "p int, keys binary, target binary, every binary")
            .repartitionById(buckets, F.col("p"))
            .mapInArrow(add, "key long, target long, every long"))


def _sorted_table(counts: DataFrame, kind: type) -> list[np.ndarray]:
    """Keys, target and corpus counts of a small table, in order of the keys."""
    found = counts.toArrow()
    key = found["key"].to_numpy().astype(kind)
    order = np.argsort(key)
    return [key[order], *[found[name].to_numpy()[order] for name in ("target", "every")]]


def cross_entropy_difference(docs: DataFrame, target: DataFrame, added: float = ADDED,
                             frequent: int = FREQUENT) -> DataFrame:
    """Score of every row of ``docs`` (doc_id, text): doc_id, n_words and
    loss_difference, null for a text without words.  ``target`` holds the ids
    of the documents that the target model is counted on.  Repeated rows are
    counted and scored each; other columns are ignored."""
    spark = docs.sparkSession
    checkpoint_root(spark)

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([zlib.compress((t or "").encode("utf-8")) for t in texts.to_pylist()],
                        pa.binary())

    # Dealt by id at every size, which also spreads a source of long texts.
    chosen = target.select("doc_id").where("doc_id is not null").distinct().hint("merge")
    rows = (docs.select("doc_id", pack("text").alias("packed"))
            .join(chosen.withColumn("target", F.lit(True)), "doc_id", "left")
            .select(F.monotonically_increasing_id().alias("row"), "doc_id", "packed",
                    F.coalesce("target", F.lit(False)).alias("target")).checkpoint())

    words = _leading(_count(rows, lambda place, ids: (place, ids), 1 << 64), frequent).checkpoint()
    size, n_target, n_every = words.where("key is null").agg(
        *[F.coalesce(F.sum(c), F.lit(0)) for c in ("size", "target", "every")]).first()
    vocabulary = max(1, size - 1)
    scale = float(n_target / max(1, n_every))
    top = _sorted_table(words.where("key is not null").orderBy(F.desc("every"), "key")
                        .limit(frequent), np.uint64)

    def frequent_pairs(place, ids):
        rank = _find(top[0], ids)
        both = (place[1:] == place[:-1]) & (rank[1:] >= 0) & (rank[:-1] >= 0)
        return place[1:][both], (rank[:-1] * frequent + rank[1:])[both]

    pairs = _sorted_table(_count(rows, frequent_pairs, frequent ** 2), np.int64)
    shared = spark.sparkContext.broadcast((*top, *pairs))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def own_counts(place, keys):
        """Each document's keys once: where one stands, and their number."""
        order = np.lexsort((keys, place))
        place, keys = place[order], keys[order]
        new = (place[1:] != place[:-1]) | (keys[1:] != keys[:-1])
        first = np.flatnonzero(np.append(True, new)[:len(keys)])
        return order[first], np.diff(np.append(first, len(keys)))

    def message(block: int, bucket: int, *parts: bytes | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([bucket], pa.int32()),
             *[pa.array([x], pa.binary()) for x in parts]], list("kpabcd"))

    def frequent_odds(batch, start):
        """Sums by row over the counts at hand, and marks, keys and own counts
        of all other keys.  ``start`` is the place of the first row."""
        word, word_target, word_every, key, pair_target, pair_every = shared.value
        row, target, place, ids = _unpack(batch)
        rank = _find(word, ids)
        follows = np.flatnonzero(place[1:] == place[:-1])
        last = np.flatnonzero(np.append(place[1:] != place[:-1], True) & (rank < 0))
        before, own_before = own_counts(place[follows], ids[follows])
        before = follows[before]
        near = rank[before] >= 0
        at, own = before[near], own_before[near]
        sums = -np.bincount(place[at], own * log_odds(
            word_target[rank[at]], word_every[rank[at]], own, target[place[at]], scale,
            added * vocabulary), len(row))
        far = [(BEFORE, place[before[~near]], ids[before[~near]], own_before[~near]),
               (LAST, place[last], ids[last], np.ones(len(last), np.int64))]
        keys = pair_ids(ids[follows], ids[follows + 1])
        at, own = own_counts(place[follows], keys)
        keys, at = keys[at], follows[at]
        near = (rank[at] >= 0) & (rank[at + 1] >= 0)
        far.append((PAIR, place[at[~near]], keys[~near], own[~near]))
        at, own = at[near], own[near]
        found = np.searchsorted(key, rank[at] * frequent + rank[at + 1])
        sums += np.bincount(place[at], own * log_odds(
            pair_target[found], pair_every[found], own, target[place[at]], scale, added),
            len(row))
        marks = np.concatenate([((start + p) * 2 + target[p]) * 4 + kind for kind, p, *_ in far])
        keys, own = (np.concatenate([x[i] for x in far]) for i in (2, 3))
        return sums, marks.astype("<u2"), keys, own.astype("<u4")

    def score_frequent(batches):
        """Sums over counts at hand, and all other keys packed by bucket.  Row
        numbers of a block follow each other, so a key carries its place."""
        for batch in _blocks(batches):
            sums, marks, keys, own = map(np.concatenate, zip(
                *[frequent_odds(part, start) for start, part in _parts(batch)]))
            block = batch["row"][0].as_py()
            yield message(block, block % buckets, np.arange(len(sums), dtype="<u2").tobytes(),
                          sums.tobytes(), None, None)
            order = np.argsort(keys, kind="stable")
            marks, keys, own = marks[order], keys[order], own[order]
            del order
            for k, part in _by_bucket(keys, 1 << 64, buckets):
                found, times = np.unique(keys[part], return_counts=True)
                yield message(block, k, marks[part].tobytes(), _pack_keys(found),
                              _pack(times.astype("<u4")), _pack(own[part]))

    def sums_of(block: int, place: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([place.astype("<u2").tobytes()], pa.binary()),
             pa.array([sums.astype("<f4").tobytes()], pa.binary())], list("kab"))

    def rest_odds(marks: np.ndarray, keys: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Share of every occurrence in its text's sum, from all those of its key."""
        chosen, kind, own = marks >> 2 & 1, marks & 3, own.astype(np.int32)
        _, at = np.unique(keys, return_inverse=True)
        odds = own * log_odds(np.bincount(at, own * chosen)[at], np.bincount(at, own)[at], own,
                              chosen, scale, np.where(kind == PAIR, added, added * vocabulary))
        return odds * np.array([1, -1, 0])[kind]

    def score_rest(batches):
        """All occurrences of each key of a bucket: sums by block and place."""
        blocks, held = [], []
        for batch in batches:
            for k, a, b, c, d in zip(*[batch[n].to_pylist() for n in "kabcd"]):
                if c is None:
                    yield sums_of(k, np.frombuffer(a, "<u2"), np.frombuffer(b, "<f8"))
                    continue
                blocks.append(k)
                held.append((np.frombuffer(a, "<u2"), np.repeat(_keys(b), _numbers(c, "<u4")),
                             _numbers(d, "<u4")))
        if not held:
            return
        for k, (marks, *_), found in zip(blocks, held, _by_ranges(rest_odds, held)):
            place, at = np.unique(marks >> 3, return_inverse=True)
            yield sums_of(k, place, np.bincount(at, found))

    def add_up(batches):
        """Sums of all buckets for the rows of each block."""
        total: dict[int, np.ndarray] = {}
        size: dict[int, int] = {}
        for batch in batches:
            for k, a, b in zip(*[batch[n].to_pylist() for n in "kab"]):
                place = np.frombuffer(a, "<u2")
                sums = total.setdefault(k, np.zeros(BLOCK_ROWS))
                size[k] = max(size.get(k, 0), int(place[-1]) + 1)
                sums[place] += np.frombuffer(b, "<f4")
        for k, sums in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(k, k + size[k])), pa.array(sums[:size[k]])], ["row", "odds"])

    @F.arrow_udf("long")
    def count_words(packed: pa.Array) -> pa.Array:
        return pa.array([len(zlib.decompress(x).split()) for x in packed.to_pylist()], pa.int64())

    sums = (rows.select("row", "packed", "target").mapInArrow(
        score_frequent, "k long, p int, a binary, b binary, c binary, d binary")
        .repartitionById(buckets, F.col("p")).mapInArrow(score_rest, "k long, a binary, b binary")
        .repartition("k").mapInArrow(add_up, "row long, odds double"))
    return (rows.select("row", "doc_id", count_words("packed").alias("n_words"))
            .join(sums, "row", "left")
            .select("doc_id", "n_words",
                    (F.col("odds") / F.nullif("n_words", F.lit(0))).alias("loss_difference")))
