"""Operators against brute-force versions on small rows built here."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from clickflow.operators import graphs, heavy_hitters, reports, sessions, uniques


def _events(spark, rows):
    return spark.createDataFrame(
        rows, "customer_id long, timestamp string, type string, page string, id long, "
              "correlation_id string")


def test_sessions_match_brute_force(spark):
    rng = random.Random(3)
    base = datetime(2026, 3, 2)
    rows = []
    for customer in [1, 2, 3, 7001]:
        n = 400 if customer == 7001 else 30
        t = base
        for _ in range(n):
            t += timedelta(seconds=rng.choice([1, 60, 1799, 1800, 1801, 3600, 7200, 0]))
            rows.append((customer, t))
    df = spark.createDataFrame(rows, "customer_id long, event_time timestamp")
    got = sorted((r.customer_id, r.session_start, r.session_end, r.events)
                 for r in sessions.sessionize(df, bucket_seconds=900).collect())
    expected = []
    by_customer = defaultdict(list)
    for c, t in rows:
        by_customer[c].append(t)
    for c, times in by_customer.items():
        times.sort()
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if (t - last).total_seconds() > 1800:
                expected.append((c, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        expected.append((c, start, last, n))
    assert got == sorted(expected)


def test_page_moves_and_pagerank(spark):
    rng = random.Random(5)
    pages = [f"p{i}" for i in range(6)]
    rows, t0 = [], datetime(2026, 3, 2)
    for customer in range(1, 6):
        t = t0
        for i in range(25):
            t += timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 60]))
            rows.append((customer, t, i, "c", rng.choice(pages)))
    df = spark.createDataFrame(rows, "customer_id long, event_time timestamp, id long, "
                                     "correlation_id string, page string")
    edges = sessions.page_moves(df, bucket_seconds=1200).collect()
    weights = Counter()
    by_c = defaultdict(list)
    for c, t, i, _, p in rows:
        by_c[c].append((t, i, p))
    for evs in by_c.values():
        evs.sort()
        for (t1, _, p1), (t2, _, p2) in zip(evs, evs[1:]):
            if p1 != p2 and (t2 - t1).total_seconds() <= 1800:
                weights[(p1, p2)] += 1
    assert {(e.src, e.dst): e.weight for e in edges} == dict(weights)
    ranks = {r.page: r.rank for r in graphs.pagerank(spark.createDataFrame(
        [(a, b, w) for (a, b), w in weights.items()], "src string, dst string, weight long"),
        tol=1e-12).collect()}
    nodes = sorted({p for e in weights for p in e})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    out = Counter()
    for (a, _), w in weights.items():
        out[a] += w
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        nr = np.full(n, 0.15 / n)
        dangling = sum(r[idx[p]] for p in nodes if out[p] == 0)
        nr += 0.85 * dangling / n
        for (a, b), w in weights.items():
            nr[idx[b]] += 0.85 * r[idx[a]] * w / out[a]
        r = nr
    for p in nodes:
        assert abs(ranks[p] - r[idx[p]]) < 1e-8
    assert abs(sum(ranks.values()) - 1.0) < 1e-9


def test_connected_components(spark):
    links = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d"), (6, "d"),
             (7, "e"), (1, "a")]
    df = spark.createDataFrame(links, "customer_id long, address string")
    got = {r.customer_id: (r.component, r.size) for r in graphs.connected_components(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 2), 6: (5, 2), 7: (7, 1)}


def test_heavy_hitters_bounds(spark):
    rng = random.Random(9)
    values = [1] * 3000 + [2] * 400 + [3] * 150 + [rng.randint(10, 5000) for _ in range(6000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "product long").repartition(7)
    got = {r.product: r.events for r in
           heavy_hitters.heavy_hitters(df, "product", support=0.01, error=0.001).collect()}
    truth = Counter(values)
    n = len(values)
    for item, count in truth.items():
        if count >= 0.01 * n:
            assert item in got
    for item, est in got.items():
        assert truth[item] >= 0.005 * n
        assert abs(est - truth[item]) <= 0.005 * n


def test_rolling_and_daily_uniques(spark):
    rows = []
    rng = random.Random(1)
    for _ in range(600):
        day = datetime(2026, 3, 1) + timedelta(days=rng.randint(0, 20))
        rows.append((rng.choice([None, 1, 2, 3, 4, 5, 6, 7001, 7001]),
                     day.strftime("%Y-%m-%dT10:00:00"), "page_view", None, 1, "c"))
    rows += [(8, "junk", "x", None, 1, "c"), (9, "2026-02-30T00:00:00", "x", None, 1, "c")]
    df = _events(spark, rows)
    got = {str(r.day): (r.users_7d, r.users_1d) for r in uniques.rolling_unique_users(df).collect()}
    per_day = defaultdict(set)
    for c, ts, *_ in rows:
        if c is not None and ts[:4] == "2026" and ts[:10] != "2026-02-30":
            per_day[ts[:10]].add(c)
    for d, custs in per_day.items():
        dd = datetime.strptime(d, "%Y-%m-%d")
        window = set()
        for k in range(7):
            window |= per_day.get((dd - timedelta(days=k)).strftime("%Y-%m-%d"), set())
        assert got[d] == (len(window), len(custs))
    assert set(got) == set(per_day)
    daily = {r.day: r.unique_users for r in uniques.daily_unique_users(df).collect()}
    assert daily["junk"] == 1 and daily["2026-02-30"] == 1


def test_top_pages_ties(spark):
    rows = [(1, "2026-03-02T00:00:00", "Page_View ", p, 1, "c")
            for p in ["b", "a", "a", "c", "c", "d", "é", "Z"]]
    rows += [(1, "2026-03-02T00:00:00", "click", "zz", 1, "c")]
    got = [(r.rank, r.page, r.views) for r in
           reports.top_pages_daily(_events(spark, rows), k=3).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "c", 2), (3, "Z", 1)]


def test_retention_cohorts(spark):
    rows = [(1, "2026-03-01T00:00:00", "v", None, 1, "c"), (1, "2026-03-03T00:00:00", "v", None, 1, "c"),
            (2, "2026-03-01T00:00:00", "v", None, 1, "c"), (3, "2026-03-02T00:00:00", "v", None, 1, "c"),
            (3, "2026-03-03T00:00:00", "v", None, 1, "c"), (None, "2026-03-01T00:00:00", "v", None, 1, "c")]
    got = sorted((str(r.cohort), r.n, r.active, r.cohort_size)
                 for r in reports.retention_cohorts(_events(spark, rows)).collect())
    assert got == [("2026-03-01", 0, 2, 2), ("2026-03-01", 2, 1, 2),
                   ("2026-03-02", 0, 1, 1), ("2026-03-02", 1, 1, 1)]


def test_ordinal_within_groups(spark):
    from clickflow.operators.ordinals import ordinal_within
    rng = random.Random(4)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), rng.randint(0, 10 ** 6), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k long, i long")
    got = {r.i: r.ordinal for r in ordinal_within(df, ["g"], ["k", "i"], partitions=6).collect()}
    by_group = defaultdict(list)
    for g, k, i in rows:
        by_group[g].append((k, i))
    for members in by_group.values():
        for pos, (_, i) in enumerate(sorted(members)):
            assert got[i] == pos
    whole = {r.i: r.ordinal for r in ordinal_within(df, [], ["i"], partitions=5).collect()}
    assert whole == {i: i for i in range(3000)}


def test_session_flags(spark):
    t0 = datetime(2026, 3, 2)
    rows = [(1, t0, False), (1, t0 + timedelta(minutes=10), True), (1, t0 + timedelta(hours=2), False),
            (2, t0, False), (2, t0 + timedelta(minutes=30), False)]
    df = spark.createDataFrame(rows, "customer_id long, event_time timestamp, ordered boolean")
    got = sorted((r.customer_id, r.events, r.ordered)
                 for r in sessions.sessionize(df, flags=("ordered",)).collect())
    assert got == [(1, 1, False), (1, 2, True), (2, 2, False)]


def test_a_long_chain_of_customers_is_one_component(spark):
    from clickflow.operators.graphs import connected_components
    links = spark.createDataFrame([(i, str(a)) for i in range(1, 151) for a in (i, i + 1)] + [(999, "z")],
                                  "customer_id long, address string")
    got = {r.customer_id: (r.component, r.size) for r in connected_components(links).collect()}
    assert got == {**{i: (1, 150) for i in range(1, 151)}, 999: (999, 1)}
