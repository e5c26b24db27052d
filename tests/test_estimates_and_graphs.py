"""Jobs whose result is an estimate or an iterative fixed point, checked against
brute-force versions computed here from the same rows."""

import datetime as dt
import json
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from relaylens.operators.dedup import first_copy_per_id
from relaylens.operators.flatten import flatten_events
from relaylens.plans import activity, engagement, graph, ingest, zaps
from relaylens.schemas import RAW_SCHEMA
from relaylens.sources.raw import read_raw


def _flat(spark, folder):
    return flatten_events(read_raw(spark, folder))


def _within(est, exact, rel=0.05):
    if exact == 0:
        return est == 0
    return abs(est - exact) <= rel * exact


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_daily_active_users_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    flat = _flat(spark, folder)
    got = {r.day: r for r in activity.run_approx_daily_active_users(spark, folder).collect()}
    user = F.coalesce("npub", "pubkey")
    exact = flat.where(user.isNotNull()).groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(user).alias("users")
    )
    rows = exact.collect()
    assert set(got) == {r.day for r in rows}
    for r in rows:
        assert got[r.day].deliveries == r.n
        assert _within(got[r.day].est_users, r.users)


def test_approx_network_daily_stats_exact_counts_and_close_estimates(spark, sf01):
    got = {r.activity_date: r for r in activity.run_approx_network_daily_stats(spark, sf01).collect()}
    exact = activity.daily_network_stats(_flat(spark, sf01)).collect()
    assert set(got) == {r.activity_date for r in exact}
    for r in exact:
        g = got[r.activity_date]
        for name in ("total_events", "notes_published", "reactions", "zaps"):
            assert g[name] == r[name]
        pairs = {
            "est_note_authors": r.unique_note_authors,
            "est_reactors": r.unique_reactors,
            "est_zappers": r.unique_zappers,
            "est_daily_active_users": r.daily_active_users,
        }
        for est, value in pairs.items():
            assert _within(g[est], value), (r.activity_date, est, g[est], value)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_unique_reactors(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.note_id: r for r in engagement.run_approx_unique_reactors(spark, folder).collect()}
    reactions = Counter()
    reactors: dict[str, set] = {}
    for r in _flat(spark, folder).where(F.col("kind") == 7).select("npub", "tags").collect():
        for tag in r.tags or []:
            if len(tag) > 1 and tag[0] == "e" and tag[1] is not None:
                reactions[tag[1]] += 1
                if r.npub is not None:
                    reactors.setdefault(tag[1], set()).add(r.npub)
    assert set(got) == set(reactions)
    for note, n in reactions.items():
        assert got[note].reactions == n
        assert _within(got[note].est_reactors, len(reactors.get(note, ())))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_top_hashtags_reports_heavy_hitters(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.hashtag: r.est_uses for r in engagement.run_approx_top_hashtags(spark, folder).collect()}
    notes = first_copy_per_id(_flat(spark, folder).where(F.col("kind") == 1)).select("tags").collect()
    uses = Counter()
    for r in notes:
        for tag in r.tags or []:
            if len(tag) > 1 and tag[0] == "t" and tag[1] is not None:
                h = tag[1].strip().lower()
                if h:
                    uses[h] += 1
    total = sum(uses.values())
    for h, n in uses.items():
        if n >= 0.01 * total:
            assert h in got
        if n < 0.005 * total:
            assert h not in got
    for h, est in got.items():
        assert abs(est - uses[h]) <= 0.001 * total


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_zap_amount_quantiles_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.day: r for r in zaps.run_zap_amount_quantiles(spark, folder).collect()}
    receipts = zaps.parse_receipts(first_copy_per_id(_flat(spark, folder).where(F.col("kind") == 9735)))
    per_day: dict[dt.date, list[int]] = {}
    for r in receipts.where(F.col("amount_msats").isNotNull()).select(
        F.to_date("received_at").alias("day"), "amount_msats"
    ).collect():
        per_day.setdefault(r.day, []).append(int(r.amount_msats))
    assert set(got) == set(per_day)
    for day, amounts in per_day.items():
        amounts.sort()
        n = len(amounts)
        assert got[day].priced == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            allowed = set(amounts[max(lo, 1) - 1 : min(hi, n)])
            assert got[day][col] in allowed, (day, col, got[day][col])


def test_follow_pagerank_matches_power_iteration(spark, sf01):
    flat = _flat(spark, sf01)
    got = {r.pubkey_hex: r.rank for r in graph.run_follow_pagerank(spark, sf01).collect()}
    as_of = read_raw(spark, sf01).agg(F.max("ingestion_date")).first()[0]
    edges = [(r.src, r.dst) for r in graph.key_edges(ingest.recent_events(flat, as_of)).collect()]
    nodes = sorted({v for e in edges for v in e})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[index[s]] += 1
    rank = np.full(n, 1.0 / n)
    for _ in range(10_000):
        incoming = np.zeros(n)
        for s, d in edges:
            incoming[index[d]] += rank[index[s]] / out[index[s]]
        dangling = rank[out == 0].sum()
        new = 0.15 / n + 0.85 * incoming + 0.85 * dangling / n
        if np.abs(new - rank).max() <= 1e-12:
            rank = new
            break
        rank = new
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - rank[index[v]]) <= 1e-6 * rank[index[v]]


def _note(note_id, parent=None, tags=None):
    # Made-up reply notes for the test.
    if tags is None:
        tags = [["e", parent]] if parent else []
    return {"id": note_id, "kind": 1, "npub": "npub_t", "createdAt": "2024-04-01T00:00:00Z", "tags": tags}


def _raw(spark, payloads):
    at = dt.datetime(2024, 4, 1, 12, 0, 0)
    rows = [(json.dumps(p), at, at.date()) for p in payloads]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _walk(parents, node):
    seen, depth, cur = {node}, 0, node
    while True:
        p = parents[cur]
        if p is None:
            return cur, depth, False
        if p not in parents:
            return cur, depth, True
        if p in seen:
            return None, None, False
        seen.add(p)
        depth += 1
        cur = p


def test_reply_thread_roots_against_walking_the_chains(spark):
    notes = [
        _note("a"),
        _note("b", "a"),
        _note("c", "b"),
        _note("d", "c"),
        _note("e", "gone"),  # parent never seen
        _note("f", "e"),
        _note("x", "y"),  # x <-> y form a cycle
        _note("y", "x"),
        _note("z", "x"),  # leads into the cycle
        _note("g", tags=[["p", "k"], ["e", None], ["e", "a"], ["e", "c"]]),  # first non-null e tag wins
        _note("b", "a"),  # a redelivered note counts once
    ]
    got = {r.note_id: r for r in graph.reply_thread_roots(flatten_events(_raw(spark, notes))).collect()}
    parents = {"a": None, "b": "a", "c": "b", "d": "c", "e": "gone", "f": "e", "x": "y", "y": "x", "z": "x", "g": "a"}
    assert set(got) == set(parents)
    for node in parents:
        root, depth, missing = _walk(parents, node)
        r = got[node]
        assert (r.root_note_id, r.depth, r.parent_missing) == (root, depth, missing), node


def test_influence_score_never_decreases_with_inputs(spark, sf01):
    rows = graph.run_influence_score(spark, sf01).collect()
    assert len({r.pubkey_hex for r in rows}) == len(rows)
    ordered = sorted(rows, key=lambda r: (r.follower_count, r.notes, r.engagement_total))
    for a in ordered:
        for b in ordered:
            if (
                b.follower_count >= a.follower_count
                and b.notes >= a.notes
                and b.engagement_total >= a.engagement_total
            ):
                assert b.influence_score >= a.influence_score - 1e-12


def test_reply_thread_sizes_against_walking_the_chains(spark):
    notes = [
        dict(_note("a"), npub="u1"),
        dict(_note("b", "a"), npub="u2"),
        dict(_note("c", "b"), npub="u1"),
        dict(_note("d", "a"), npub="u3"),
        dict(_note("e", "gone"), npub="u4"),  # thread whose root replies to a missing note
        dict(_note("f", "e"), npub="u4"),
        dict(_note("x", "y"), npub="u5"),  # cycle: no thread
        dict(_note("y", "x"), npub="u6"),
        dict(_note("b", "a"), npub="u2"),  # redelivered note counts once
    ]
    for n in notes:
        n["pubkey"] = None
    got = {r.root_note_id: (r.notes, r.replies, r.max_depth, r.participants)
           for r in graph.reply_thread_sizes(flatten_events(_raw(spark, notes))).collect()}
    parents = {"a": None, "b": "a", "c": "b", "d": "a", "e": "gone", "f": "e", "x": "y", "y": "x"}
    authors = {"a": "u1", "b": "u2", "c": "u1", "d": "u3", "e": "u4", "f": "u4", "x": "u5", "y": "u6"}
    want = {}
    for node in parents:
        root, depth, _ = _walk(parents, node)
        if root is None:
            continue
        n, r, m, people = want.get(root, (0, 0, 0, set()))
        want[root] = (n + 1, r + (depth > 0), max(m, depth), people | {authors[node]})
    assert got == {k: (n, r, m, len(p)) for k, (n, r, m, p) in want.items()}
