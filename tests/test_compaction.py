"""Which events stay when the log is reduced to what is current."""

import pytest

from relaylens.operators.flatten import flatten_events
from relaylens.plans.compaction import compact_event_store
from tests.events import delivery, log_of

CASES = {
    "newest profile": ([delivery(0, "a", "p1", 1), delivery(0, "a", "p2", 2), delivery(0, "b", "p3", 0)], {"p2", "p3"}),
    "equal times go by id": ([delivery(3, "a", "x", 1), delivery(3, "a", "y", 1)], {"y"}),
    "replaceable range": ([delivery(10_000, "a", "x", 1), delivery(10_000, "a", "y", 0), delivery(19_999, "a", "z"), delivery(9_999, "a", "v"), delivery(9_999, "a", "w")], {"x", "z", "v", "w"}),
    "one for each name": ([delivery(30_023, "a", "x", 1, [("d", "one")]), delivery(30_023, "a", "y", 2, [("d", "one"), ("d", "two")]), delivery(30_023, "a", "z", 0, [("d", "two")]),
                           delivery(30_023, "a", "v", 3, [("d",)]), delivery(30_023, "a", "w", 4)], {"y", "z", "w"}),
    "ephemeral events": ([delivery(20_000, "a", "x"), delivery(29_999, "a", "y"), delivery(1, "a", "z")], {"z"}),
    "deleted by the author": ([delivery(1, "a", "x", 5), delivery(1, "b", "y"), delivery(5, "a", "r", 0, [("e", "x"), ("e", "y"), ("e",)])], {"y", "r"}),
    "an older version stays away": ([delivery(0, "a", "p1", 1), delivery(0, "a", "p2", 2), delivery(5, "a", "r", 3, [("e", "p2")])], {"r"}),
    "requests can't be deleted": ([delivery(5, "a", "r", 0, [("e", "s")]), delivery(5, "a", "s", 1, [("e", "r")])], {"r", "s"}),
    "missing fields": ([delivery(1, None, "x"), delivery(None, "a", "y"), delivery(1, "a", None), delivery(1, "a", "z", createdAt="soon"), delivery(1, "a", "w")], {"w"}),
}


@pytest.mark.parametrize("name", CASES)
def test_only_current_events_stay(spark, name):
    deliveries, stay = CASES[name]
    got = compact_event_store(flatten_events(log_of(spark, deliveries + deliveries))).collect()
    assert sorted(r.id for r in got) == sorted(stay)


def test_the_copy_received_first_stays(spark):
    rows = [delivery(1, "a", "x", content="second", received=2), delivery(1, "a", "x", content="first", received=1)]
    assert compact_event_store(flatten_events(log_of(spark, rows))).first().content == "first"
