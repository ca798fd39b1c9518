"""Encoding by pieces and by chunks against the tokenizer's own result, and
exact round trips of the packed files."""

import os
import random
import uuid
from io import BytesIO

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import chunked_bpe, packed_ids
from clickflow.llm.manifests import file_tasks
from clickflow.llm.tokens import PieceEncoder, load_tokenizer

# Signs made up for the tests: odd spaces, joined marks, special tokens, case.
PARTS = [" ", "  ", "\n", "\t", "a", "B", "é", "é", " ", "\x1c", "\x85", "'s", "'T",
         "<|endoftext|>", "text|>", "12", "%", "İ", "Σ", "漢字", "🙂", " ́", "\r\n", "word",
         "word.", " word,", " İ%", " क़.", "\x00", "≠"]


def texts(n=400):
    rng = random.Random(7)
    made = ["".join(rng.choices(PARTS, k=rng.randint(0, 60))) for _ in range(n)]
    return ["", " ", "x" * 3000 + " y", *made, *[m * 20 for m in made[:20]]]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_and_chunks_encode_like_the_library(name, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = load_tokenizer(path)
    pieces, chunks = PieceEncoder(path), chunked_bpe.ChunkEncoder(path)
    monkeypatch.setattr(chunked_bpe.cut_places, "__defaults__", (16,))
    for text in texts():
        ids = np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert pieces.encode(text) == ids
        assert chunks.encode(text) == ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_encoded_together_share_the_search_for_words(name, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole, chunks = load_tokenizer(path), chunked_bpe.ChunkEncoder(path)
    chunks.pieces = PieceEncoder(path)
    calls, learn = [], chunks.pieces._learn_words
    monkeypatch.setattr(chunks.pieces, "_learn_words", lambda w: (calls.append(len(w)), learn(w)))
    rng = random.Random(8)
    plain = [" ".join(rng.choices(["Word", "word.", "\u00e9t\u00e9,", "a\nb", "12", "x"], k=400)) for _ in range(40)]
    for made in (plain, [*texts(), *plain, "last "]):
        want = whole.encode_batch_fast(made, add_special_tokens=False)
        assert chunks.encode_all(made) == [np.array(e.ids, "<u4").tobytes() for e in want]
        if made is plain:
            assert len(calls) == 1 and calls[0] < 20


def test_words_that_differ_in_case_or_signs_are_looked_up_once(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, pieces, seen = load_tokenizer(path), PieceEncoder(path), []
    learn = pieces._learn_words
    monkeypatch.setattr(pieces, "_learn_words", lambda w: (seen.extend(w), learn(w)))
    text = "".join(f" {word}{signs}" for word in ("tree", "Tree", "TREE", "tr\u00e9", "Tr\u00e9")
                   for signs in ("", ",", ".", "!", "?)"))
    assert np.frombuffer(pieces.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert len(seen) <= 6


def test_capital_letters_with_marks_are_not_taken_for_small_ones():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, pieces = load_tokenizer(path), PieceEncoder(path)
    for text in ("J\u030c j\u030c Ab", "H\u0331 h\u0331", "\u0130% I\u0307, i\u0307", "<|ENDOFTEXT|> A"):
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(pieces.encode(text), "<u4").tolist() == ids


def test_words_in_use_stay_when_the_store_is_full(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr("clickflow.llm.tokens.KNOWN_PIECES", 20)
    whole, pieces = load_tokenizer(path), PieceEncoder(path)
    for n in range(8):
        text = " the tree" + "".join(f" {a}{b}" for a in "abc" for b in "defghijk"[n])
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(pieces.encode(text), "<u4").tolist() == ids
        assert " the" in pieces.known and len(pieces.known) <= 20


def test_encode_and_decode_columns(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = load_tokenizer(path)
    rows = [(i, t) for i, t in enumerate(texts(50))] + [(-1, None)]
    ids = spark.createDataFrame(rows, "n int, text string").select(
        "n", "text", chunked_bpe.encode_ids(F.col("text"), path).alias("ids"))
    for row in ids.select("*", chunked_bpe.decode_ids(F.col("ids"), path).alias("back")).collect():
        want = whole.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == want
        assert row.back == whole.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("bits", [1, 7, 8, 16, 17, 24, 32])
def test_packed_file_gives_any_range_back(bits):
    rng = np.random.default_rng(bits)
    docs = [rng.integers(0, 2**bits, n, dtype=np.uint64).astype("<u4")
            for n in (0, 5, 70_000, 1, 140_000, 0)]
    out = BytesIO()
    writer = packed_ids.PackedWriter(out, bits)
    for i, ids in enumerate(docs):
        writer.add(None if i == 1 else i, ids)
    writer.close()
    reader = packed_ids.PackedReader(out, len(out.getvalue()))
    everything = np.concatenate(docs)
    assert reader.doc_ids.to_pylist() == [0, None, 2, 3, 4, 5]
    for start, stop in [(0, 0), (0, 3), (65_535, 65_537), (70_000, 200_000), (0, len(everything))]:
        assert np.array_equal(reader.ids(start, stop), everything[start:stop])


def test_packed_table_round_trip(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = load_tokenizer(path)
    rows = [(i * 7 % 50, t, "x") for i, t in enumerate(texts(47))][:50] + [(None, "a b", "x"), (900, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    folder = f"{scratch}/{uuid.uuid4().hex}"
    packed_ids.write_packed(docs, folder, path, 2)
    found = sorted(packed_ids.read_packed(spark, folder).collect(), key=lambda r: r.start)
    at = 0
    for (doc_id, text, _), got in zip(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")),
                                      found, strict=True):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got.doc_id, got.start, np.frombuffer(got.ids, "<u4").tolist()) == (doc_id, at, ids)
        at += len(ids)


def test_packed_empty_table(spark, scratch):
    folder = f"{scratch}/{uuid.uuid4().hex}"
    empty = spark.createDataFrame([], "doc_id long, text string")
    packed_ids.write_packed(empty, folder, os.path.join(os.environ["TOKENIZER_DIR"],
                                                        "word_bpe_49k.json"), 2)
    assert packed_ids.read_packed(spark, folder).collect() == []


def test_each_listed_file_has_its_own_task(spark):
    files = spark.range(12).selectExpr("id as part", "concat('f', id) as file").coalesce(1)
    tasks = file_tasks(files).select(F.spark_partition_id().alias("task")).collect()
    assert sorted(r.task for r in tasks) == list(range(12))
    assert file_tasks(files.limit(0)).count() == 0
