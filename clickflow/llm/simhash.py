"""SimHash near-duplicates by bit-sliced comparison.

Every distinct fingerprint is dealt to groups that agree in some of its bits,
chosen so that any two fingerprints within the distance share a group.  Within
a block of groups all fingerprints are compared at once: bit k of 64 of them
lies in one machine word, differences are added up in bitwise counters with
carry-save steps, and fingerprints whose distances have all passed the radius
are dropped on the way.  Groups larger than a block are cut up, and every two
parts of them meet in a task of their own.

Links of a block are reduced to a chain for each set of linked fingerprints
before they leave the task, so a group of thousands yields thousands of links
and not millions; components over all links follow.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.operators.graphs import component_labels
from clickflow.session import checkpoint_root

#: Fingerprints that are compared at once.
BLOCK = 1024


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of a text, as a signed 64-bit number.

    Words lie between ASCII white space, A-Z in lower case; shingles are hashed
    with XXH64 (seed 42) and count as often as they occur; a text of fewer words
    is one shingle.  A bit is set if it is set in over half of the hashes.  A
    null text or one without words has fingerprint 0."""
    from xxhash import xxh64_intdigest
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(shingle, len(words))
    starts = np.concatenate([[0], ends])[:len(words) - width + 1].tolist()
    stops = (ends[width - 1:] - 1).tolist()
    hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, map(slice, starts, stops)),
                             repeat(42)), ">u8", len(starts))
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        part = hashes[i:i + 4096].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())

    return of(text)


def near_matrix(fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within ``radius``: rows (indexes of fingerprints with a later
    match) and, for each, the bits of the later fingerprints that match it."""
    n = len(fps)
    words = -(-n // 64)
    bits = np.unpackbits(fps.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)
    padded = np.zeros((64, words * 64), np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    later = np.arange(words * 64)[None, :] > np.arange(n)[:, None]
    later[:, n:] = False
    over = ~np.packbits(later, axis=1, bitorder="little").view("<u8")
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    rows = np.arange(n)
    counters = [np.zeros_like(over) for _ in range(radius.bit_length())]
    for k in range(64):
        carry = planes[k][None, :] ^ np.where(bits[rows, k], full, np.uint64(0))[:, None]
        for counter in counters:
            carry, counter[...] = counter & carry, counter ^ carry
        over |= carry
        if k % 8 == 7:
            above, equal = np.zeros_like(over), np.full_like(over, full)
            for j in reversed(range(len(counters))):
                if radius >> j & 1:
                    equal &= counters[j]
                else:
                    above |= equal & counters[j]
                    equal &= ~counters[j]
            over |= above
            alive = (over != full).any(axis=1)
            if not alive.all():
                rows, over = rows[alive], over[alive]
                counters = [c[alive] for c in counters]
            if not len(rows):
                break
    return rows, ~over


def chains(fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of indexes that connect what links within ``radius`` connect."""
    rows, near = near_matrix(fps, radius)
    label = np.arange(len(fps))
    for row, bits in zip(rows.tolist(), near):
        found = np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))
        roots = np.unique(np.append(label[found], label[row]))
        if len(roots) > 1:
            label[np.isin(label, roots)] = roots[0]
    order = np.argsort(label, kind="stable")
    same = label[order[1:]] == label[order[:-1]]
    return order[:-1][same], order[1:][same]


def shared_bits(radius: int) -> list[int]:
    """Masks of which any two fingerprints within ``radius`` agree in one: a
    part of the bits cut into radius + 1, with a part of the other bits."""
    parts, masks = radius + 1, []
    for outer in range(parts):
        own = [b for b in range(64) if b * parts // 64 == outer]
        rest = [b for b in range(64) if b not in own]
        for inner in range(parts):
            bits = own + [b for i, b in enumerate(rest) if i * parts // len(rest) == inner]
            mask = sum(1 << b for b in bits)
            masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def _compare(radius: int):
    """Task over rows (group, id, fp), all rows of a group together: links."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(ids: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        a, b = chains(fps.view(np.uint64), radius)
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], schema=schema)

    def run(batches):
        held = np.empty((0, 3), np.int64)
        for batch in batches:
            new = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in ("grp", "id", "fp")], 1)
            held = np.concatenate([held, new])
            last = int(np.searchsorted(held[:, 0], held[-1, 0])) if len(held) else 0
            done, held = held[:last], held[last:]
            yield from blocks(done)
        yield from blocks(held)

    def blocks(rows: np.ndarray):
        if len(rows) < 2:
            return
        first = np.append(True, rows[1:, 0] != rows[:-1, 0])
        alone = first & np.append(first[1:], True)
        rows, first = rows[~alone], first[~alone]
        edges = np.append(np.flatnonzero(first), len(rows))
        start = 0
        for end, after in zip(edges[1:], np.append(edges[2:], len(rows) + BLOCK)):
            if after - start > BLOCK:
                yield links(rows[start:end, 1], rows[start:end, 2])
                start = end

    return run


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Documents with their class: doc_id, fingerprint (long) and component_id,
    the smallest doc_id that links of at most ``radius`` differing bits reach.

    ``docs`` has (doc_id, text); other columns are ignored.  Rows that share a
    doc_id are one document for the links; rows without one take the class of
    equal fingerprints, or null, and link nothing."""
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fp")).checkpoint()
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("id")).checkpoint()
    masks = F.explode(F.array(*[F.struct(F.lit(i).alias("t"), F.lit(m).alias("m"))
                                for i, m in enumerate(shared_bits(radius))])).alias("mask")
    members = (distinct.where("id is not null").select("id", "fp", masks)
               .select("id", "fp", F.xxhash64("mask.t", F.col("fp").bitwiseAND(F.col("mask.m")))
                       .alias("grp")))
    half = BLOCK // 2
    large = (members.groupBy("grp").count().where(F.col("count") > BLOCK)
             .select("grp", F.ceil(F.col("count") / half).alias("parts")).checkpoint())
    own = F.pmod(F.xxhash64("fp"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = (members.join(large, "grp", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .select("id", "fp", "grp", "parts", own.alias("own"), other.alias("other"))
             .select("id", "fp", F.when(F.col("parts") == 1, F.col("grp")).otherwise(
                 F.xxhash64("grp", F.least("own", "other"), F.greatest("own", "other"))).alias("grp")))
    links = (dealt.repartition("grp").sortWithinPartitions("grp")
             .mapInArrow(_compare(radius), "a long, b long"))
    classes = component_labels(links, "a", "b")
    named = (distinct.join(classes, distinct["id"] == classes["node"], "left")
             .select("fp", F.coalesce("component", "id").alias("component_id")).checkpoint())
    return rows.join(named, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")
