"""Phrase mining, the filter audit and the similarity join, against plain Python."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from clickflow.llm import collocations, filter_audit, jaccard_join

KIND = "doc_id long, text string, lang string, a int, key int"
WORD = "[^\x20\x09-\x0D]+"


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Rows made up for these tests: near and exact copies, odd and long texts."""
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(60)]
    base = rng.choice(vocabulary, 90).tolist()
    rows = [(0, None, "en"), (1, "", None), (2, " \n\t", "en"), (3, "one Two", "en"),
            (4, "ONE two", "de"), (5, "a b, a b; A B\x0bc\x85d e", None)]
    for i in range(6, 60):
        words = list(base)
        for at in rng.integers(0, 90, i % 7):
            words[at] = f"new{i}"
        rows.append((i, " ".join(words[:90 - i % 3]) + "." * (i % 2), "en"))
    rows += [(i, " ".join(rng.choice(vocabulary, 30 + i)), "fr") for i in range(60, 75)]
    rows += [(75, "Very long. " + "so it goes on $ " * 40_000, "de"), (76, rows[20][1], "fr"),
             (77, rows[20][1], "en"), (77, rows[20][1], "en"), (None, rows[20][1], "en")]
    return rows


@pytest.fixture
def docs(spark, texts):
    return spark.createDataFrame([(*r, 1, 2) for r in texts], KIND).repartition(3)


def test_phrases_equal_a_full_count(docs, texts):
    seen, words = Counter(), Counter()
    for _, text, lang in texts:
        for piece in re.split("[.,;:!?\x0A-\x0D]", fold(text)):
            ws = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(ws)
            seen.update((lang or "und", tuple(ws[i:i + k])) for k in range(1, 6)
                        for i in range(len(ws) - k + 1))
    frequent = {x: n for x, n in seen.items() if len(x[1]) > 1 and n >= 8}
    covered = {(lang, ws[i:j]) for (lang, ws), n in frequent.items() for i in range(len(ws))
               for j in range(i + 2, len(ws) + 1)
               if j - i < len(ws) and n >= frequent[lang, ws[i:j]]}
    by_lang = defaultdict(list)
    for (lang, ws), a in frequent.items():
        if (lang, ws) not in covered:
            score, k = min((1000 * a * words[lang] // (seen[lang, ws[:k]] * seen[lang, ws[k:]]), k)
                           for k in range(1, len(ws)))
            by_lang[lang].append((-score, -a, " ".join(ws).encode(), seen[lang, ws[:k]],
                                  seen[lang, ws[k:]]))
    expected = [(lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
                for lang, found in by_lang.items()
                for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:40], 1)]
    got = [tuple(r) for r in collocations.collocations(docs, least=8, top=40).collect()]
    assert len(got) > 40
    assert sorted(got) == sorted(expected)


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(1)
    summary, exact = collocations.Summary(least=50, counters=200), Counter()
    for _ in range(60):
        keys = np.append(rng.integers(100, 100_000, 150), rng.integers(0, 40, 60)).astype(np.uint64)
        exact.update(keys.tolist())
        summary.merge(*np.unique(keys, return_counts=True))
    frequent = {k for k, n in exact.items() if n >= 50}
    assert 0 < summary.error < 50
    assert frequent and frequent <= set(summary.survivors().tolist())
    assert len(summary.keys) <= max(200, sum(exact.values()) // 50)


def test_audit_equals_a_replay_of_every_order(spark, docs, texts):
    labels = [(i, int(i % 3 == 0), int(i % 5 == 0)) for i in range(0, 78, 2)] + [(None, 1, 1)]
    marks = {i: (good, toxic) for i, good, toxic in labels[:-1]}
    first = {}
    for i, text, _ in texts:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    rows = []
    for i, text, lang in texts:
        text = text or ""
        ws = re.findall(WORD, text)
        fails = {"A": len(ws) < 100, "B": 100 * len(set(ws)) < 80 * len(ws),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": i is not None and first[text] < i}
        rows.append((lang or "", {f for f, bad in fails.items() if bad}, *marks.get(i, (0, 0))))
    expected, removed = {}, Counter()
    for part in {r[0] for r in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [r[1:] for r in rows if r[0] == part]
            gone = []
            for step, name in enumerate(order, 1):
                here = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                expected[part, order, step] = (
                    len(left), len(here), sum(name in r[0] for r in gone),
                    sum({name} == r[0] for r in here + gone), sum(r[1] for r in here),
                    sum(r[2] for r in here))
                gone += here
                removed[part, name] += len(here)
    got = filter_audit.audit_filters(
        docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(got) == 4 * 600
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {
        key: (*values, removed[key[0], key[1][key[2] - 1]]) for key, values in expected.items()}


def classes_of(texts, width=4, share=85):
    sets = {}
    for i, text, _ in texts:
        ws = re.findall(WORD, fold(text))
        grams = [tuple(ws[k:k + width]) for k in range(len(ws) - width + 1)]
        sets[i] = frozenset(grams or ([tuple(ws)] if ws else []))
    root = {i: i for i in sets if i is not None}
    for a in root:
        for b in root:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= share * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), r) for i, r in root.items()}


@pytest.mark.parametrize("block", [2048, 8])
def test_similar_documents_equal_all_comparisons(docs, texts, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    expected = classes_of(texts)
    got = jaccard_join.similar_documents(docs).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: tuple(r)[1:] for r in got if r.doc_id is not None} == expected
    assert len({c for _, c in expected.values()}) < 60
    assert [r.component_id for r in got if r.doc_id is None] == [expected[20][1]]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert collocations.collocations(none).count() == 0
    assert filter_audit.audit_filters(none, labels).count() == 0
    assert jaccard_join.similar_documents(none).count() == 0


def test_texts_are_hashed_without_splitting():
    rows = pa.RecordBatch.from_pydict({"lang": ["en", "de"], "text": [b"A b, a", b"b"]})
    (ids, spoken, numbers, names, _, words), = collocations._blocks([rows], 5)
    assert words == [] and names == ["de", "en"]
    assert spoken.tolist() == [True, True, False, True, False, True, False]
    assert numbers.tolist() == [1] * 5 + [0] * 2
    assert ids[0] == ids[3] != ids[1] == ids[5]


def test_phrase_counts_travel_as_one_table_for_each_part():
    counts = Counter({("en", 1, b"word%d" % i): i + 1 for i in range(1000)})
    packed = list(collocations._packed(counts, 8))
    assert [x["part"].to_pylist() for x in packed] == [[k] for k in range(8)]
    tables = [pa.ipc.open_stream(x["counts"][0].as_py()).read_all() for x in packed]
    added = collocations._added(tables * 2).to_pylist()
    assert {(r["lang"], r["size"], r["phrase"]): r["n"] for r in added} == {
        k: 2 * n for k, n in counts.items()}
