"""Corpus operators against brute force on small rows made up for the tests."""

import hashlib
import random
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickflow.llm import (line_alignment, quality_rules, rendezvous, simhash, spaced_seeds,
                           url_rules, warc)

WORDS = [f"{a}{b}" for a in "bcdfghklmn" for b in ("ade", "ino", "ulu", "ewa", "opa", "iri")]


def sentence(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def test_measures_match_plain_python(spark):
    rng = random.Random(5)
    texts = [sentence(rng, n) for n in (0, 1, 4, 5, 6, 40, 300)]
    texts += ["a b c d e a b c d e", "x " * 50, "one\n\none\n one\n \n", "\t\x0b# <b> é\x1c ***", None, ""]
    texts += [texts[5] + " z " + texts[5], "p q r s t u p q r s t u v p q r s t"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    for row in rows.select("text", quality_rules.measures(F.col("text")).alias("m")).collect():
        text = row.text or ""
        words = text.encode().split()
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        twice = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if twice[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert tuple(row.m) == (
            len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside))


def test_quality_keeps_clean_and_rejects_decorated_texts(spark):
    rng = random.Random(6)
    clean = [(i, sentence(rng, 60), "x") for i in range(60)]
    junk = [(100 + i, " | ".join(f"{w}***" for w in rng.choices(WORDS, k=40)), "x") for i in range(12)]
    docs = spark.createDataFrame(clean + junk + [(None, None, "x")], "doc_id long, text string, kept string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 60, 2)], "doc_id long")
    got = quality_rules.judged(docs, trusted, cells=512).select("doc_id", "_quality.kept").collect()
    assert {r.doc_id for r in got if r.kept} == {i for i, *_ in clean}
    assert len(got) == 73
    assert quality_rules.judged(docs.limit(0), trusted).count() == 0


def test_quality_keeps_clean_texts_with_few_trusted_ones(spark):
    rng = random.Random(14)
    words = [a + b for a in WORDS for b in WORDS]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words, k=60))) for i in range(80)],
                                 "doc_id long, text string")
    trusted = docs.select("doc_id").where("doc_id < 8")
    assert quality_rules.judged(docs, trusted).where("_quality.kept").count() == 80


def test_leaks_with_changed_words(spark):
    rng = random.Random(8)
    items = [sentence(rng, 30) for _ in range(5)]
    changed = items[1].split()
    changed[4] = changed[11] = changed[20] = "other"
    docs = [(0, sentence(rng, 50) + " " + items[0].upper() + ", " + sentence(rng, 50)),
            (1, " ".join(changed)), (2, sentence(rng, 400)), (3, None), (4, ""),
            (5, " ".join(items[2].split()[:10])), (6, items[3]), (6, items[3])]
    found = spaced_seeds.find_leaks(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, seed int"),
        spark.createDataFrame([*enumerate(items), (9, None), (None, "")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (1, 1), (6, 3)}


@pytest.mark.parametrize("block", [1024, 8])
def test_near_duplicates_match_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(9)
    base = [sentence(rng, 60) for _ in range(12)]
    texts = [*base, None, "", " \n", "B", *[b + " end" for b in base], *base[:4], *[base[0]] * 9]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fp int")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    label = list(range(len(texts)))
    prints = [simhash.fingerprint(t) for t in texts]
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                    label[i] = label[j] = min(label[i], label[j])
    assert {i: r.component_id for i, r in got.items()} == dict(enumerate(label))


def test_repeated_passages_leave_the_later_document(spark):
    rng = random.Random(10)
    passage = [sentence(rng, 14) for _ in range(4)]
    own = [sentence(rng, 12) for _ in range(6)]
    docs = [(1, "\n".join([own[0], *passage, own[1]])), (2, "\n".join([own[2], *passage, own[3]])),
            (3, "\n".join(passage)), (4, "\n".join([own[4], own[0], own[5]])), (5, None), (6, ""),
            (None, "\n".join(passage))]
    got = {r.doc_id: (r.text, r._n_removed) for r in line_alignment.remove_repeated_lines(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, drop int")).collect()}
    assert got == {1: (docs[0][1], 0), 2: (f"{own[2]}\n{own[3]}", 4), 3: ("", 4), 4: (docs[3][1], 0),
                   5: (None, 0), 6: ("", 0), None: (docs[6][1], 0)}


def test_passages_of_lines_that_other_documents_held_first(spark):
    rng = random.Random(12)
    a, b = sentence(rng, 12), sentence(rng, 12)
    verse = [sentence(rng, 3) for _ in range(8)]
    own = [sentence(rng, 9) for _ in range(8)]
    docs = [(1, [a, own[0]]), (2, [own[1], b]), (3, [own[2], a, b, own[3]]), (4, [own[4], a, b, own[5]]),
            (5, [own[6], *verse]), (6, [*verse, own[7]])]
    got = {r.doc_id: r.text for r in line_alignment.remove_repeated_lines(spark.createDataFrame(
        [(i, "\n".join(x)) for i, x in docs], "doc_id long, text string")).collect()}
    assert got == {i: "\n".join(x) for i, x in docs} | {4: f"{own[4]}\n{own[5]}", 6: own[7]}


@pytest.mark.parametrize("later, earlier, want", [
    ("uPQv", "xPQyPQz", [1, 2]), ("uPQvPQw", "xPQy", [1, 2, 4, 5]), ("uPQvRSw", "xRSyPQz", [1, 2, 4, 5])])
def test_repeated_and_moved_passages_are_shared(later, earlier, want):
    assert line_alignment.shared_lines(list(later), list(earlier), [12] * len(later)) == want


def test_passages_within_running_text(spark):
    rng = random.Random(13)
    passage = " ".join(sentence(rng, 13) + end for end in (".", "?", '."'))
    own = [sentence(rng, 9) + "." for _ in range(4)]
    docs = [(1, f"{own[0]} {passage} {own[1]}"), (2, f"{own[2]}  {passage}\n{own[3]}\n"),
            (3, f"{own[3]} {passage}")]
    got = {r.doc_id: (r.text, r._n_removed) for r in line_alignment.remove_repeated_lines(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: (docs[0][1], 0), 2: (f"{own[2]}  {own[3]}\n", 3), 3: (own[3], 3)}


def test_a_new_shard_takes_rows_only_into_itself(spark):
    docs = spark.createDataFrame([(i, f"é{i % 7}", 0) for i in range(3000)] + [(None, None, 0)],
                                 "doc_id long, text string, shard int")
    rows = rendezvous.assign_shards(docs, [1.0, 1.0, 2.0]).collect()
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    count = Counter(r.shard for r in rows)
    assert abs(count[2] - 1500) < 150
    for shard in range(3):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(count[shard]))


@pytest.mark.parametrize("longs", [1 << 15, 1])
def test_longest_rule_wins_with_filters_and_joins(spark, longs, monkeypatch):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "org/a/b/": "block"}
    monkeypatch.setattr(url_rules, "LONGS", longs)
    urls = {"http://a.EXAMPLE.com/en/x?q": "example.com/en/", "https://www.example.com/en/": "www.example.com/en/",
            "http://example.com/EN/x": "com/", "http://com": None, "http://notexample.com/en/": "com/",
            "x.net/es/": None, "http://x.net/es": None, "ftp://x.net/es/?://y": "net/es/", None: None, "": None,
            "http://org/a/b/c/d": "org/a/b/", "http://org/a/b#/": None}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    for row, rule in zip(sorted(url_rules.judge_urls(pages, rules).collect(), key=lambda r: r.page_id),
                         urls.values(), strict=True):
        assert (row.rule, row.verdict) == (rule, rules.get(rule, "allow"))


def test_archives_give_the_payloads_back(spark, scratch):
    long = "ä" * 60 + "\r\n\r\nWARC/1.1"
    rows = [(5, "http://a/\r\nx: y", long), (3, None, long), (4, "u", "short"), (6, "u", "short"),
            (7, "u", None), (8, "u", long), (9, "u", "z" * 100_000)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, first int")
    source, target = (f"{scratch}/{uuid.uuid4().hex}" for _ in range(2))
    warc.write_archives(pages.repartition(2), source)
    warc.normalise_archives(spark, source, target)
    got = {r.page_id: r for r in warc.read_archives(spark, target).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        raw = (html or "").encode()
        row = got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        again = html == long and page_id != 3
        assert (row.record_type, row.refers_to) == (("revisit", 3) if again else ("response", None))
        assert row.payload == (None if again else raw)


def test_columns_of_any_name_are_kept(spark):
    passage = " ".join(f"w{i}" for i in range(25)) + "\n"
    rows = [(1, passage + "first", 1, "a", "x"), (2, "second\n" + passage, 2, "b", "y"),
            (3, None, 3, "c", None)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, _drop int, `dotted.name` string, _log_ratios string")
    cut = {r[0]: r for r in line_alignment.remove_repeated_lines(docs).collect()}
    assert cut[1] == (*rows[0], 0)
    assert cut[2] == (2, "second\n", 2, "b", "y", 1)
    assert cut[3] == (*rows[2], 0)
    judged = quality_rules.judged(docs, spark.createDataFrame([(1,)], "doc_id long"))
    assert judged.columns == [*docs.columns, "_quality"]
    assert sorted(tuple(r)[:5] for r in judged.collect()) == rows


def test_parts_are_cut_alike_with_and_without_the_mark(spark):
    texts = ['One. Two!" Three\n\nfour.   five.', "x。y。”z\n", "", " \n. a", "a$0. \\b? c"]
    rows = [(t, t + "\x01") for t in texts]
    parts = spark.createDataFrame(rows, "a string, b string").select(
        "a", line_alignment._lines(F.col("a")).alias("fast"),
        line_alignment._lines(F.col("b")).alias("slow")).collect()
    for row in parts:
        assert "".join(row.fast) == row.a
        assert "".join(row.slow) == row.a + "\x01"
        assert "".join(row.slow[:-1]) == "".join(row.fast[:-1])
