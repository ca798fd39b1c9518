"""Token ids in binary files of fixed bit width.

Every id takes as many bits as the vocabulary needs.  A file holds blocks of
65,536 ids, each from a new byte on, then an index, then a footer of fixed size:

    blocks | doc_ids int64 | null int8 | starts uint64, and the end | block
    offsets uint64, and the end | bits, ids per block, documents, ids, blocks
    uint64 | magic

All numbers are little-endian.  One block or a few can be read and unpacked
with numpy alone.  Documents stand in ascending order of their ids over all
files; a Parquet manifest lists the files with their order and sizes.  A task
that is repeated writes a new file, and only files in the manifest count.
"""

from __future__ import annotations

import uuid
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.manifests import file_tasks
from clickflow.llm.tokens import load_tokenizer, piece_encoder
from clickflow.sources.files import filesystem, qualified

MAGIC = b"PACKIDS1"
BLOCK = 1 << 16
FOOTER = 5 * 8 + len(MAGIC)


def bit_width(vocabulary: int) -> int:
    """Bits that tell ``vocabulary`` ids from each other."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as ``bits`` bits each, the lowest first, without gaps."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return raw[:, :bits // 8].tobytes()
    return np.packbits(np.unpackbits(raw, axis=1, count=bits, bitorder="little"),
                       bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a block."""
    out = np.zeros((count, 4), np.uint8)
    if bits % 8 == 0:
        out[:, :bits // 8] = np.frombuffer(data, np.uint8, count * bits // 8).reshape(count, -1)
    elif count:
        flat = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little")
        packed = np.packbits(flat.reshape(count, bits), axis=1, bitorder="little")
        out[:, :packed.shape[1]] = packed
    return out.view("<u4").ravel()


class PackedWriter:
    """Writes one file as documents arrive; keeps a block and the index."""

    def __init__(self, stream, bits: int):
        self.stream, self.bits = stream, bits
        self.rest = np.empty(0, "<u4")
        self.doc_ids, self.starts, self.offsets = [], [0], [0]

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.starts.append(self.starts[-1] + len(ids))
        self.rest = np.concatenate([self.rest, ids])
        while len(self.rest) >= BLOCK:
            self._block(self.rest[:BLOCK])
            self.rest = self.rest[BLOCK:]

    def _block(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self.stream.write(data)
        self.offsets.append(self.offsets[-1] + len(data))

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        n = len(self.doc_ids)
        for values, kind in (([d or 0 for d in self.doc_ids], "<i8"),
                             ([d is None for d in self.doc_ids], "i1"),
                             (self.starts, "<u8"), (self.offsets, "<u8"),
                             ([self.bits, BLOCK, n, self.starts[-1], len(self.offsets) - 1], "<u8")):
            self.stream.write(np.array(values, kind).tobytes())
        self.stream.write(MAGIC)


class PackedReader:
    """Random access to one file; reads the index at first."""

    def __init__(self, file, size: int):
        self.file = file
        tail = self._read(size - FOOTER, FOOTER)
        if tail[-len(MAGIC):] != MAGIC:
            raise ValueError("not a file of packed ids")
        self.bits, self.block, docs, self.n_ids, blocks = np.frombuffer(tail, "<u8", 5).tolist()
        length = docs * 9 + (docs + 1) * 8 + (blocks + 1) * 8
        index, at = self._read(size - FOOTER - length, length), docs * 9
        missing = np.frombuffer(index, "i1", docs, docs * 8)
        self.doc_ids = pa.array(np.frombuffer(index, "<i8", docs), mask=missing.astype(bool))
        self.starts = np.frombuffer(index, "<u8", docs + 1, at).astype(np.int64)
        self.offsets = np.frombuffer(index, "<u8", blocks + 1, at + (docs + 1) * 8).tolist()

    def _read(self, start: int, length: int) -> bytes:
        self.file.seek(start)
        return self.file.read(length)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file, from their blocks alone."""
        if stop <= start:
            return np.empty(0, "<u4")
        first, last = start // self.block, (stop - 1) // self.block
        data = self._read(self.offsets[first], self.offsets[last + 1] - self.offsets[first])
        parts = []
        for b in range(first, last + 1):
            count = min(self.block, self.n_ids - b * self.block)
            parts.append(unpack(data[self.offsets[b] - self.offsets[first]:
                                     self.offsets[b + 1] - self.offsets[first]], self.bits, count))
        return np.concatenate(parts)[start - first * self.block:stop - first * self.block]


def write_packed(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text), end each with ``end_id`` and write the
    ids below ``folder``, which must be new.  A null text counts as an empty
    one; null ids come first; repeated rows are all written; other columns are
    ignored; an empty table gives a manifest without files."""
    root = qualified(docs.sparkSession, folder)

    def write(batches):
        from pyspark import TaskContext
        vocabulary = load_tokenizer(tokenizer).get_vocab_size(with_added_tokens=True)
        encoder, end = piece_encoder(tokenizer), array("I", [end_id]).tobytes()
        store, base = filesystem(root)
        name, writer, stream = f"ids-{uuid.uuid4().hex}.bin", None, None
        for batch in batches:
            found = encoder.encode_all([t or "" for t in batch["text"].to_pylist()])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), found):
                if writer is None:
                    store.create_dir(base, recursive=True)
                    stream = store.open_output_stream(f"{base}/{name}", compression=None)
                    writer = PackedWriter(stream, bit_width(max(vocabulary, end_id + 1)))
                writer.add(doc_id, np.frombuffer(ids + end, "<u4"))
        if writer:
            writer.close()
            stream.close()
            yield pa.RecordBatch.from_pylist([{
                "part": TaskContext.get().partitionId(), "file": name,
                "n_docs": len(writer.doc_ids), "n_ids": writer.starts[-1]}])

    (docs.select("doc_id", "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, "part long, file string, n_docs long, n_ids long")
     .write.parquet(f"{root}/manifest"))


def read_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder: doc_id, start (ids of all documents before it) and
    ids (32-bit little-endian numbers in binary)."""
    root = qualified(spark, folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = (spark.read.parquet(f"{root}/manifest")
             .select("part", "file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base")))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def read(batches):
        store, base = filesystem(root)
        for batch in batches:
            for name, first in zip(batch["file"].to_pylist(), batch["base"].to_pylist()):
                path = f"{base}/{name}"
                with store.open_input_file(path) as file:
                    reader = PackedReader(file, file.size())
                    edges = reader.starts
                    low = 0
                    while low < len(edges) - 1:
                        high = max(low + 1, int(np.searchsorted(edges, edges[low] + 16 * BLOCK)) - 1)
                        ids = reader.ids(int(edges[low]), int(edges[high])).astype("<u4").tobytes()
                        cuts = ((edges[low:high + 1] - edges[low]) * 4).astype(np.int32)
                        yield pa.RecordBatch.from_arrays([
                            reader.doc_ids[low:high], pa.array(edges[low:high] + first),
                            pa.Array.from_buffers(pa.binary(), high - low, [
                                None, pa.py_buffer(cuts.tobytes()), pa.py_buffer(ids)])],
                            schema=schema)
                        low = high

    return (file_tasks(files)
            .mapInArrow(read, "doc_id long, start long, ids binary"))
