"""Notes with a like audience, against comparing all pairs."""

import random
from collections import defaultdict

from relaylens.operators.flatten import flatten_events
from relaylens.plans.related import note_audiences, related_notes
from tests.events import delivery, log_of


def test_related_notes_match_comparing_all_pairs(spark):
    rng = random.Random(11)
    readers = [f"k{i:03}" for i in range(60)]
    audiences = defaultdict(set)
    for i in range(220):
        audience = set(rng.sample(readers[12:], rng.randrange(5)))
        # ten accounts read a third of all notes each, and many notes have just these in common
        audience |= {r for r in readers[:10] if rng.random() < 0.33}
        audiences[f"n{i:04}"] = audience
    for i in range(40):  # a ring that always acts together
        audiences[f"ring{i:02}"] = set(readers[30:42])
        audiences[f"hubs{i:02}"] = {"k000", "k001"}
    want = set()
    for note, own in audiences.items():
        shared = [(len(own & other) / len(own | other), name, len(own & other)) for name, other in audiences.items() if name != note and len(own & other) > 1]
        best = sorted(shared, key=lambda s: (-s[0], s[1]))[:10]
        want |= {(note, name, common, similarity, rank) for rank, (similarity, name, common) in enumerate(best, 1)}
    rows = [(note, account) for note, audience in audiences.items() for account in audience]
    got = related_notes(spark.createDataFrame(rows + rows[:50], "note_id string, pubkey string").repartition(5)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_audiences_are_of_notes_in_the_log_without_zaps(spark):
    log = [delivery(1, "a", "n1"), delivery(1, "a", "n2", tags=[("e", "n1"), ("e", "n1"), ("e", "gone"), ("e",), ("p", "n2")]), delivery(7, "b", "r1", tags=[("e", "n1"), ("e", "r1")]),
           delivery(6, "c", "s1", tags=[("e", "n2")]), delivery(9735, "d", "z1", tags=[("e", "n1")]), delivery(7, None, "r2", tags=[("e", "n1")])]
    got = note_audiences(flatten_events(log_of(spark, log * 2))).collect()
    assert sorted(map(tuple, got)) == [("n1", "a"), ("n1", "b"), ("n2", "c")]


def test_no_audiences(spark):
    assert related_notes(spark.createDataFrame([], "note_id string, pubkey string")).collect() == []
