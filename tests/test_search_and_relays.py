"""The word index and the relays to read, against brute-force versions."""

import random
import re
from collections import defaultdict

import pytest

from relaylens.operators.flatten import flatten_events
from relaylens.plans import search
from relaylens.plans.compaction import compact_event_store
from relaylens.plans.relays import relay_reading_plan, written_relays
from tests.events import delivery, log_of
from tests.oracle import assert_same


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_index_matches_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(search.run_note_search_index(spark, folder), folder, search.NOTE_SEARCH_INDEX_SQL)


def test_search_finds_current_notes_and_reads_only_their_words(spark, tmp_path):
    notes = {"n1": "Owls, owls and OWLS!", "n2": "One owl and two owls in a very long note about birds", "n3": "Ça va? ça_va 12", "n4": "...", "n5": None, "n6": "owls again"}
    log = [delivery(1, "a", i, content=text) for i, text in notes.items()] + [delivery(5, "a", "d", 9, [("e", "n6")]), delivery(7, "b", "r", content="owls")]
    built = search.note_search_index(compact_event_store(flatten_events(log_of(spark, log + log[:3]))))
    index = search.write_search_index(built, str(tmp_path / "index"))
    rows = index.collect()
    assert {(r.word, r.occurrences, r.note_words) for r in rows if r.note_id == "n3"} == {("ça", 2, 5), ("va", 2, 5), ("12", 1, 5)}
    assert {r.note_id for r in rows} == {"n1", "n2", "n3"}
    found = search.search_notes(index, "OWLS?").collect()
    assert [r.note_id for r in found] == ["n1", "n2"] and found[0].score > found[1].score
    both = {r.note_id: r.score for r in search.search_notes(index, "owls birds").collect()}
    assert abs(both["n2"] - sum(r.weight for r in rows if r.note_id == "n2" and r.word in ("owls", "birds"))) < 1e-12
    plan = search.postings(index, ["owls"])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*bucket[^\]]* = \d+", plan) and "EqualTo(word,owls)" in plan
    assert search.search_notes(index, "?!").count() == 0
    assert search.note_search_index(compact_event_store(flatten_events(log_of(spark, log[3:5])))).count() == 0


def test_newest_relay_list_counts_and_addresses_are_normalised(spark):
    tags = [("r", " WSS://B.example/ "), ("r", "wss://a", "write"), ("r", "wss://c", "read"), ("r",), ("r", ""), ("r", "wss://a/"), ("p", "wss://d"), ("r", "wss://e", "")]
    log = [delivery(10002, "a", "l1", 1, [("r", "wss://old")]), delivery(10002, "a", "l2", 2, tags), delivery(10002, "b", "l3", 1, [("r", "wss://x")]),
           delivery(10002, "b", "l4", 2, [("r", "wss://x", "read")]), delivery(10002, None, "l5", 2, [("r", "wss://x")]), delivery(3, "c", "l6", 1, [("r", "wss://x")])]
    got = written_relays(flatten_events(log_of(spark, log * 2))).collect()
    assert list(map(tuple, got)) == [("a", ["wss://a", "wss://b.example", "wss://e"])]


def test_plans_match_choosing_each_relay_from_all(spark):
    rng = random.Random(5)
    accounts = [f"k{i:03}" for i in range(120)]
    relays = [f"wss://r{i}" for i in range(12)]
    written = {a: sorted(rng.sample(relays, rng.randrange(1, 5))) for a in accounts if rng.random() < 0.8}
    edges = {(a, b) for a in accounts for b in rng.sample(accounts, rng.randrange(0, 30)) if a != b} | {(a, "k000") for a in accounts[1:]}
    following, want = defaultdict(set), set()
    for a, b in edges:
        following[a].add(b)
    for account, followed in following.items():
        left, step = {b for b in followed if b in written}, 0
        while left:
            step += 1
            relay = min(relays, key=lambda r: (-sum(r in written[b] for b in left), r))
            new = {b for b in left if relay in written[b]}
            want.add((account, step, relay, len(new)))
            left -= new
    got = relay_reading_plan(
        spark.createDataFrame([*edges, *sorted(edges)[:50]], "src string, dst string").repartition(5),
        spark.createDataFrame(list(written.items()), "pubkey string, relays array<string>")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_words_are_counted_without_moving_them(spark, monkeypatch):
    plans = []

    def seen(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(search, "stored", seen)
    notes = spark.createDataFrame([("n1", 1, "one two two"), ("n2", 1, "two")], "id string, kind long, content string")
    got = {(r.word, r.note_id, r.occurrences) for r in search.note_search_index(notes).collect()}
    assert got == {("one", "n1", 1), ("two", "n1", 2), ("two", "n2", 1)}
    counting = plans[0].split("Generate")[0]
    assert "Aggregate" in counting and "Exchange" not in counting
