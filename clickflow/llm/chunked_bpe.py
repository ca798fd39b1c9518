"""BPE encoding that reuses the chunks which documents share, and decoding.

A rolling hash over the text's bytes picks the places after which it is cut, so
equal passages are cut alike wherever they stand.  The cut itself falls on the
next space that begins a new piece, so no piece is torn and the ids of the
chunks, one after the other, equal those of the whole text.  A chunk is encoded
once for each task and kept; new chunks of many texts are encoded together.

Each task keeps its own chunks, of bounded size.  To share them between tasks,
the whole text would have to be shuffled.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.llm.tokens import load_tokenizer, piece_encoder

#: A cut falls on one place in so many, on average.
MEAN_CHUNK = 1024
#: Bytes of chunks kept by a task; beyond that, the store starts anew.
KEPT_BYTES = 64 << 20
#: Texts whose new chunks are encoded together.
TEXTS_AT_ONCE = 1024


def cut_places(data: bytes, mean: int = MEAN_CHUNK) -> list[int]:
    """Places where a hash of the 16 bytes before has its low bits at zero."""
    h = np.frombuffer(data, np.uint8).astype(np.uint32) * np.uint32(0x9E3779B1)
    h ^= h >> np.uint32(15)
    for step, factor in ((1, 0x01000193), (2, 0x85EBCA6B), (4, 0xC2B2AE35), (8, 0x27D4EB2F)):
        if len(h) <= step:
            return []
        h = h[:-step] * np.uint32(factor) + h[step:]
    h ^= h >> np.uint32(16)
    return (np.flatnonzero(h % np.uint32(mean) == 0) + 16).tolist()


def cut(data: bytes) -> list[bytes]:
    """Chunks of whole pieces.  All but the first begin with a space that
    follows a visible ASCII sign."""
    chunks, start = [], 0
    for place in cut_places(data):
        if place <= start:
            continue
        end = data.find(b" ", place)
        while end > 0 and not 32 < data[end - 1] < 127:
            end = data.find(b" ", end + 1)
        if end < 0:
            break
        chunks.append(data[start:end])
        start = end
    return [*chunks, data[start:]]


class ChunkEncoder:
    def __init__(self, path: str):
        self.pieces = piece_encoder(path)
        self.chunks: dict[bytes, bytes] = {}
        self.size = 0

    def encode(self, text: str) -> bytes:
        """Ids of a text, as little-endian 32-bit numbers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text.  Their new chunks are encoded together."""
        cuts = [cut(text.encode("utf-8")) for text in texts]
        if self.size > KEPT_BYTES:
            self.chunks, self.size = {}, 0
        new = list({c: None for chunks in cuts for c in chunks if c not in self.chunks})
        for chunk, ids in zip(new, self.pieces.encode_all([c.decode("utf-8") for c in new])):
            self.chunks[chunk] = ids
            self.size += len(chunk) + len(ids) + 200
        return [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in cuts]


@lru_cache(maxsize=2)
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


@lru_cache(maxsize=2)
def _plain_tokens(path: str):
    """Token texts by id, if the tokenizer's decoding only joins them by a
    space; None if it does more."""
    tokenizer = load_tokenizer(path)
    if tokenizer.decoder is not None:
        return None
    size = max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1
    return pa.array([tokenizer.id_to_token(i) for i in range(size)], pa.large_string())


def encode_ids(text: Column, tokenizer: str) -> Column:
    """Token ids (array of int) of a text under a tokenizer file, without
    special tokens at its ends.  A null text counts as an empty one."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(tokenizer)
        parts = [ids for start in range(0, len(texts), TEXTS_AT_ONCE) for ids in encoder.encode_all(
            [t or "" for t in texts.slice(start, TEXTS_AT_ONCE).to_pylist()])]
        ends = np.cumsum([0, *[len(p) // 4 for p in parts]]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(parts), "<i4"))

    return encode(text)


def decode_ids(ids: Column, tokenizer: str) -> Column:
    """Text of token ids, special tokens included.  Null ids give null."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        tokens = _plain_tokens(tokenizer)
        if tokens is None:
            whole = load_tokenizer(tokenizer)
            return pa.array([None if x is None else whole.decode(x, skip_special_tokens=False)
                             for x in lists.to_pylist()], pa.string())
        words = pa.ListArray.from_arrays(lists.offsets, tokens.take(lists.values),
                                         mask=lists.is_null())
        return pc.binary_join(words, pa.scalar(" ", pa.large_string())).cast(pa.string())

    return decode(ids)
