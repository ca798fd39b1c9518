"""Frequent phrases of a corpus, scored by how much their words belong together.

Phrases are found in two passes.  The first sums up every hash partition of the
n-grams in a Misra-Gries summary: when it holds too many counters, all are
lowered and those at zero go.  Lowering takes a share of the partition's mass each
time, so with more counters than mass / threshold no frequent n-gram can be lost.
Only n-grams whose inner parts may be frequent are sent: words come first, then
pairs, then all longer ones.  The second pass counts the survivors exactly, by
their text: a task sends its counts in one packed table for each part of the phrases,
and every part is added up by one task.

Survivors reach the tasks as a table of bits of fixed size.  Were it ever too
full, more n-grams would be counted than needed, with the same result.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.hashing import mixed, text_hashes
from clickflow.session import checkpoint_root

#: Signs that end a piece; no phrase goes beyond one.
PIECE_END = b".,;:!?\n\x0b\x0c\r"
#: Words that are counted at once, and the bytes of text that are hashed for them.
BLOCK, TEXT = 1 << 19, 1 << 22
#: Counters of a summary, and the n-gram occurrences that a partition may bring.
COUNTERS = 1 << 17
#: Phrases whose exact counts a task holds before it sends or adds them up.
HELD = 500_000
PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("size", pa.int32()),
                     ("n", pa.int64())])
#: Size of the table of survivors, in bits.
BITS = 1 << 26

_CAPITALS = bytes(range(65, 91))
_FOLD = bytes.maketrans(_CAPITALS + PIECE_END, _CAPITALS.lower() + b"\n" * len(PIECE_END))
#: Stand between pieces and behind a text; no UTF-8 text holds this byte.
_BREAK, _END = b"\xff", b"\xff\xff"


def _blocks(batches, longest: int, spelled: bool = False):
    """Hashes of words and of breaks, which of them are words, a language number for
    each, the languages' names, how many belong to the block itself (the rest begin
    the next one) and, if ``spelled``, the words."""
    texts, langs, size = [], [], 0
    piece, stop = text_hashes(_BREAK + b" " + _END)

    def cut():
        whole = b" ".join(texts)
        ids = text_hashes(whole)
        ends = np.flatnonzero(ids == stop)
        names = sorted(set(langs))
        numbers = np.repeat([names.index(x) for x in langs], np.diff(ends, prepend=-1))
        spoken, words = (ids != piece) & (ids != stop), whole.split() if spelled else []
        for start in range(0, len(ids), BLOCK):
            part = slice(start, start + BLOCK + longest - 1)
            yield ids[part], spoken[part], numbers[part], names, BLOCK, words[part]

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts += text.translate(_FOLD).replace(b"\n", b" \xff "), _END
            langs.append(lang)
            size += len(text) + 1
            if size >= TEXT:
                yield from cut()
                texts, langs, size = [], [], 0
    if texts:
        yield from cut()


def _ngrams(ids, spoken, numbers, names, own, longest: int, bits, known: int):
    """(length, places, keys) of the n-grams of a block.  Those of up to
    ``known`` words are left out unless ``bits`` has them, and so are longer ones
    that contain one left out."""
    from xxhash import xxh64_intdigest
    salts = np.array([xxh64_intdigest(x, 1) for x in names], np.uint64)
    keys, may = mixed(ids ^ salts[numbers]), spoken.copy()
    for length in range(1, longest + 1):
        if length > 1:
            keys = mixed(keys[:-1]) + ids[length - 1:]
            may = may[:-1] & may[1:]
        at = np.flatnonzero(may)
        if length <= known:
            found = _holds(bits, keys[at])
            may[at[~found]] = False
            at = at[found]
        at = at[at < own]
        yield length, at, keys[at]


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two bits of the survivors' table for each key."""
    keys = mixed(keys)
    return keys % np.uint64(BITS), (keys >> np.uint64(32)) % np.uint64(BITS)


def _holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    found = np.ones(len(keys), bool)
    for place in _places(keys):
        found &= bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1
    return found


class Summary:
    """Misra-Gries counts of keys that can be merged.  A key's true count is at
    most ``error`` above its counter, and ``error`` stays below ``least``."""

    def __init__(self, least: int, counters: int = COUNTERS):
        self.least, self.counters, self.error = least, counters, 0
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, at = np.unique(np.concatenate([self.keys, keys]), return_inverse=True)
        # Sums of whole numbers in doubles are exact up to 2 ** 53.
        self.counts = np.bincount(at, np.concatenate([self.counts, counts]),
                                  len(self.keys)).astype(np.int64)
        if len(self.keys) > self.counters:
            over = np.partition(self.counts, -self.counters - 1)[-self.counters - 1]
            lower = min(int(over), self.least - 1 - self.error)
            self.error += lower
            left = self.counts > lower
            self.keys, self.counts = self.keys[left], self.counts[left] - lower

    def survivors(self) -> np.ndarray:
        """All keys that may have occurred ``least`` times."""
        return self.keys[self.counts + self.error >= self.least]


def _parts(spark, mass: int, lengths: int, least: int) -> int:
    """Parts of the n-grams that bring a summary no more occurrences than it can take."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")),
               -(-mass * lengths // (COUNTERS * least)))


def _packed(counts: Counter, parts: int):
    """The counts of each part as a compressed table."""
    langs, sizes, phrases = zip(*counts)
    table = pa.table([langs, phrases, sizes, list(counts.values())], schema=PHRASES)
    part = np.array([zlib.crc32(x or b"") % parts for x in phrases])
    order = np.argsort(part, kind="stable")
    table, part = table.take(order), part[order]
    for k in np.unique(part).tolist():
        first, end = np.searchsorted(part, [k, k + 1])
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, PHRASES, options=pa.ipc.IpcWriteOptions(
                compression="zstd")) as stream:
            stream.write_table(table.slice(first, end - first))
        yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array(
            [out.getvalue().to_pybytes()], pa.binary())], ["part", "counts"])


def _added(tables: list[pa.Table]) -> pa.Table:
    keys = ["lang", "phrase", "size"]
    return (pa.concat_tables(tables).group_by(keys, use_threads=False).aggregate([("n", "sum")])
            .select([*keys, "n_sum"]).rename_columns(PHRASES.names))


def _survivors(docs: DataFrame, shortest: int, end: int, least: int, bits, mass: int):
    """Bits of the n-grams of ``shortest`` to ``end`` words that may be
    frequent, added to those of the shorter ones."""
    spark = docs.sparkSession
    parts = _parts(spark, mass, end - shortest + 1, least)
    shared = spark.sparkContext.broadcast(bits)

    def count(batches):
        for *block, _ in _blocks(batches, end):
            found = [keys for length, _, keys in _ngrams(
                *block, end, shared.value, shortest - 1) if length >= shortest]
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            edges = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            some = np.flatnonzero(np.diff(edges))
            # Steps between sorted keys: their high bytes are mostly 0.
            steps = np.diff(keys, prepend=np.uint64(0))
            steps[edges[some]] = keys[edges[some]]
            planes = [steps[edges[k]:edges[k + 1]].view(np.uint8).reshape(-1, 8).T.tobytes()
                      for k in some]
            yield pa.RecordBatch.from_arrays(
                [pa.array(some, pa.int32()), pa.array(planes, pa.binary()),
                 pa.array([counts[edges[k]:edges[k + 1]].astype("<u4").tobytes() for k in some],
                          pa.binary())], ["part", "keys", "counts"])

    def summarise(batches):
        sums: dict[int, Summary] = {}
        for batch in batches:
            for k, keys, counts in zip(*[batch[c].to_pylist() for c in ("part", "keys", "counts")]):
                steps = np.frombuffer(keys, np.uint8).reshape(8, -1).T
                sums.setdefault(k, Summary(least)).merge(
                    np.cumsum(np.ascontiguousarray(steps).view("<u8").ravel(), dtype=np.uint64),
                    np.frombuffer(counts, "<u4"))
        for found in sums.values():
            place = np.unique(np.concatenate(_places(found.survivors()))).astype(np.int64)
            at, first = np.unique(place >> 5, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(at), pa.array(np.bitwise_or.reduceat(1 << (place & 31), first)
                                        if len(at) else at)], ["at", "bits"])

    new = (docs.mapInArrow(count, "part int, keys binary, counts binary")
           .repartitionById(parts, "part").mapInArrow(summarise, "at long, bits long")
           .groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow())
    table = bits.view("<u4").copy()
    table[new["at"].to_numpy()] |= new["bits"].to_numpy().astype("<u4")
    shared.unpersist()
    return table.view(np.uint8)


def phrase_counts(docs: DataFrame, longest: int = 5, least: int = 100) -> DataFrame:
    """All phrases of 1 to ``longest`` words with at least ``least`` occurrences
    in a language: lang, phrase, size, n; and a row without phrase for the number
    of words of each language.  ``docs`` has (lang, text)."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # Words and the signs between them take two bytes at least.
    mass = (texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) // 2 + 1
    bits = np.zeros(BITS // 8, np.uint8)
    for shortest, end in ((1, 1), (2, 2), (3, longest)):
        if shortest <= end <= longest:
            bits = _survivors(texts, shortest, end, least, bits, mass)
    shared = spark.sparkContext.broadcast(bits)

    parts = _parts(spark, mass, longest, least)

    def count(batches):
        counts = Counter()
        for *block, words in _blocks(batches, longest, spelled=True):
            _, spoken, numbers, names, own = block
            for k, n in enumerate(np.bincount(numbers[:own][spoken[:own]]).tolist()):
                counts[names[k], 0, None] += n
            for length, at, keys in _ngrams(*block, longest, shared.value, longest):
                _, first, n = np.unique(keys, return_index=True, return_counts=True)
                starts = at[first]
                for i, k, found in zip(starts.tolist(), numbers[starts].tolist(), n.tolist()):
                    counts[names[k], length, b" ".join(words[i:i + length])] += found
            if len(counts) > HELD:
                yield from _packed(counts, parts)
                counts = Counter()
        if counts:
            yield from _packed(counts, parts)

    def add(batches):
        total, new = PHRASES.empty_table(), []
        for batch in batches:
            for packed in batch["counts"].to_pylist():
                new.append(pa.ipc.open_stream(packed).read_all())
                if sum(map(len, new)) > max(HELD, len(total)):
                    total, new = _added([total, *new]), []
        total = _added([total, *new])
        yield from total.filter((pc.field("n") >= least) | pc.field("phrase").is_null()).to_batches()

    return (texts.mapInArrow(count, "part int, counts binary").repartitionById(parts, "part")
            .mapInArrow(add, "lang string, phrase binary, size int, n long")
            .select("lang", F.col("phrase").cast("string").alias("phrase"), "size", "n"))


def _part(words: Column, start: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, cover: int = 100,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of every language, by score.

    A phrase that occurs ``a`` times is cut in two at each place; with ``l`` and
    ``r`` occurrences of the parts and ``n`` words in the language, the cut scores
    floor(1000 * a * n / (l * r)).  The lowest score counts, of equal ones the first
    cut's.  A phrase goes if a longer one around it occurs in ``cover`` percent of its
    places or more.  Returns lang, rank, phrase, a, l, r, n and score, ordered by
    score, a and phrase.

    ``docs`` has (lang, text); other columns are ignored.  A-Z count as a-z; words
    lie between spaces and tabs, phrases between punctuation or line ends.  A null
    text counts as an empty one, a null language as ``und``; repeated rows count
    each; an empty table gives no rows."""
    counts = phrase_counts(docs, longest, least).checkpoint()
    phrases = counts.where("size >= 2").select(
        "lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    known = counts.where("size >= 1")
    cuts = phrases.select("lang", "phrase", "a", "size", "words", F.explode(
        F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part(F.col("words"), 1, F.col("k")).alias("left"),
        _part(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))

    def wide(*factors: Column) -> Column:
        """A product of longs with 38 digits."""
        out = F.lit(1).cast("decimal(38,0)")
        for factor in factors:
            out = (out * factor.cast("decimal(20,0)")).cast("decimal(38,0)")
        return out

    score = F.call_function("div", wide(F.lit(1000), F.col("a"), F.col("n")),
                            wide(F.col("l"), F.col("r")))
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")),
                        ["lang", "left"])
              .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")),
                    ["lang", "right"])
              .join(counts.where("phrase is null").select("lang", "n"), "lang")
              .groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    inner = phrases.where("size >= 3").select("lang", "a", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
            F.sequence(F.lit(1), F.col("size") - size + 1),
            lambda start: _part(F.col("words"), start, size))))).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(around, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < cover * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
