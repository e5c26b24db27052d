"""Streaming jobs over small made-up files that arrive one micro-batch at a time.

Each test stops the query after some files, adds more, and restarts from the same
checkpoint; the final tables must equal the batch jobs over all rows, with
nothing lost and nothing written twice.
"""

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from relaylens.operators.flatten import flatten_events
from relaylens.plans import activity, engagement, graph, profiles
from relaylens.schemas import RAW_SCHEMA
from relaylens.streaming import jobs
from relaylens.streaming.source import read_raw_stream
from tests.oracle import norm, spark_rows

T0 = dt.datetime(2024, 4, 20, 8, 0, 0, tzinfo=dt.timezone.utc)


def _event(eid, kind, npub, created, tags=(), content=""):
    # Made-up relay events for the test.
    return {
        "id": eid,
        "kind": kind,
        "npub": npub,
        "pubkey": None if npub is None else "hex_" + npub,
        "createdAt": created.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "content": content,
        "tags": [list(t) for t in tags],
    }


def _write_file(folder, name, rows):
    """rows: (payload dict or raw text or None, received_at)"""
    payloads = [None if p is None else (p if isinstance(p, str) else json.dumps(p)) for p, _ in rows]
    received = [t for _, t in rows]
    table = pa.table(
        {
            "payload": pa.array(payloads, pa.string()),
            "received_at": pa.array(received, pa.timestamp("us", tz="UTC")),
            "ingestion_date": pa.array([t.date() for t in received], pa.date32()),
        }
    )
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    # The file source takes files in modification-time order; space them out so
    # the micro-batches follow the order in which the test wrote them.
    _write_file.count += 1
    stamp = 1_700_000_000 + 10 * _write_file.count
    os.utime(path, (stamp, stamp))


_write_file.count = 0


def _batch_flat(spark, folder):
    return flatten_events(spark.read.schema(RAW_SCHEMA).parquet(folder))


def _run(spark, folder, start, root):
    stream = read_raw_stream(spark, folder, "*.parquet", max_files_per_trigger=1)
    jobs.await_all(start(stream, root, os.path.join(root, "_checkpoint")))


def _same(a, b):
    assert Counter(spark_rows(a)) == Counter(spark_rows(b))


def test_ingest_resumes_without_loss_or_repeats(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    first = _event("e1", 1, "alice", T0)
    _write_file(src, "a.parquet", [(first, T0), (first, T0), (None, T0), ("{not json", T0)])
    _write_file(src, "b.parquet", [(_event("e2", 7, "bob", T0), T0 + dt.timedelta(days=1))])
    begin, read = jobs._file_sink(jobs.start_ingest, "flat_events")
    _run(spark, src, begin, out)
    _run(spark, src, begin, out)  # a restart with nothing new changes nothing
    _write_file(src, "c.parquet", [(_event("e3", 3, "carol", T0), T0 + dt.timedelta(days=2))])
    _run(spark, src, begin, out)
    got = read(spark, out)
    _same(got, _batch_flat(spark, src))
    assert got.count() == 6
    assert {r.ingestion_date for r in got.select("ingestion_date").collect()} == {
        T0.date(),
        T0.date() + dt.timedelta(days=1),
        T0.date() + dt.timedelta(days=2),
    }


def _first_copies_brute_force(rows, window=dt.timedelta(hours=72)):
    kept, last = [], {}
    for r in sorted(rows, key=lambda r: (r.received_at, r.raw_payload or "")):
        if r.id is None:
            kept.append(r)
            continue
        if r.id not in last or r.received_at - last[r.id] > window:
            kept.append(r)
            last[r.id] = r.received_at
    return Counter(tuple(norm(x) for x in r) for r in kept)


def test_first_copy_dedup_against_brute_force(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    a = _event("A", 1, "alice", T0)
    h = dt.timedelta(hours=1)
    _write_file(src, "1.parquet", [(a, T0), (a, T0), (a, T0 + h), (None, T0), (_event(None, 1, "x", T0), T0)])
    _write_file(src, "2.parquet", [(a, T0 + 72 * h), (a, T0 + 73 * h), (_event("B", 7, "bob", T0), T0 + 73 * h)])
    _write_file(src, "3.parquet", [(a, T0 + 145 * h), (a, T0 + 146 * h), (None, T0 + 146 * h)])
    begin, read = jobs._file_sink(jobs.start_first_copies, "first_copies")
    _run(spark, src, begin, out)
    got = Counter(spark_rows(read(spark, out)))
    want = _first_copies_brute_force(_batch_flat(spark, src).collect())
    assert got == want
    ids = [r[0] for r in got.elements()]
    assert ids.count("A") == 3 and ids.count("B") == 1 and ids.count(None) == 3


def test_first_copy_state_expires_and_late_copies_are_still_known(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    day = dt.timedelta(days=1)
    for i, days in enumerate([4, 2, 20]):  # the second file comes two days late
        _write_file(src, f"{i}.parquet", [(_event("A", 1, "alice", T0), T0 + days * day), (_event(f"n{i}", 1, "bob", T0), T0 + days * day)])
    begin, read = jobs._file_sink(jobs.start_first_copies, "first_copies")
    _run(spark, src, begin, out)
    kept = sorted(r.received_at for r in read(spark, out).where("id = 'A'").collect())
    assert [(t - kept[0]).days for t in kept] == [0, 16]
    (state,) = [os.path.join(d, x) for d, names, _ in os.walk(out) for x in names if x.endswith("_state")]
    assert sorted(x for x in os.listdir(state) if x.startswith("batch=")) == ["batch=2"]


def _mart_case(spark, files, start, read, batch):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    for i, rows in enumerate(files[:-1]):
        _write_file(src, f"{i}.parquet", rows)
    _run(spark, src, start, out)
    _write_file(src, f"{len(files) - 1}.parquet", files[-1])
    _run(spark, src, start, out)
    _run(spark, src, start, out)
    _same(read(spark, out), batch(_batch_flat(spark, src)))


def test_network_daily_stats_across_restarts(spark):
    d = dt.timedelta(days=1)
    files = [
        [(_event("n1", 1, "alice", T0), T0), (_event("r1", 7, "bob", T0, [("e", "n1")]), T0)],
        [(_event("r2", 7, "bob", T0, [("e", "n1")]), T0 + dt.timedelta(hours=2)), (_event("z", 9735, None, T0), T0)],
        [(_event("n2", 1, "carol", T0), T0 + d), (_event("p", 0, "alice", T0), T0 + d)],
    ]
    _mart_case(spark, files, jobs.start_network_daily_stats, jobs.read_network_daily_stats, activity.daily_network_stats)


def test_user_activity_takes_late_events_onto_their_creation_day(spark):
    old = T0 - dt.timedelta(days=30)
    files = [
        [(_event("n1", 1, "alice", T0), T0), (_event("x", 6, None, T0), T0)],
        [(_event("n2", 1, "alice", T0), T0)],
        [(_event("late", 1, "alice", old), T0 + dt.timedelta(days=2)), (_event("n3", 7, "alice", T0), T0)],
    ]
    _mart_case(spark, files, jobs.start_user_activity, jobs.read_user_activity, activity.activity_counts)


def test_latest_profiles_ignore_an_older_profile_arriving_late(spark):
    newer = _event("p2", 0, "alice", T0, content=json.dumps({"name": "alice", "about": "new"}))
    older = _event("p1", 0, "alice", T0 - dt.timedelta(days=9), content=json.dumps({"name": "al", "about": "old"}))
    other = _event("p3", 0, None, T0, content="not json")
    files = [[(newer, T0)], [(other, T0)], [(older, T0 + dt.timedelta(days=1))]]
    _mart_case(spark, files, jobs.start_latest_profiles, jobs.read_latest_profiles, profiles.latest_profiles)


def test_content_engagement_counts_credits_arriving_before_the_note(spark):
    zap_request = json.dumps({"tags": [["amount", "21000"]]})
    files = [
        [(_event("r1", 7, "bob", T0, [("e", "n1")]), T0), (_event("r2", 7, None, T0, [("e", "n1")]), T0)],
        [(_event("z1", 9735, "carol", T0, [("e", "n1"), ("description", zap_request)]), T0)],
        [(_event("n1", 1, "alice", T0, content="hello"), T0), (_event("y", 1, "dave", T0, [("e", "n1")]), T0)],
    ]
    _mart_case(spark, files, jobs.start_content_engagement, jobs.read_content_engagement, engagement.engagement)


def test_unfollows_revised_when_a_list_arrives_late_between_two_lists(spark):
    def lst(eid, when, keys):
        return _event(eid, 3, "alice", when, [("p", k) for k in keys])

    d = dt.timedelta(days=1)
    files = [
        [(lst("l1", T0, ["k1", "k2", "k3"]), T0)],
        [(lst("l3", T0 + 2 * d, ["k1"]), T0 + 2 * d), (_event("b1", 3, None, T0, [("p", "k9")]), T0)],
        [(lst("l2", T0 + d, ["k1", "k2"]), T0 + 3 * d), (_event("b2", 3, None, T0 + d, []), T0 + 3 * d)],
    ]
    _mart_case(
        spark,
        files,
        jobs.start_unfollows,
        jobs.read_unfollows,
        lambda flat: graph.unfollows_daily(flat, None, None),
    )


def test_a_log_of_several_files_is_read_whole(spark, tmp_path):
    table = tmp_path / "relay_events.parquet"
    table.mkdir()
    _write_file(str(table), "part-0.parquet", [(_event("e1", 1, "alice", T0), T0), (None, T0)])
    _write_file(str(table), "part-1.snappy.parquet", [(_event("e1", 1, "alice", T0), T0 + dt.timedelta(hours=1)), (_event("p1", 0, "bob", T0), T0)])
    _same(jobs.run_streaming_ingest(spark, str(tmp_path)), _batch_flat(spark, str(table)))
    assert jobs.run_streaming_dedup_first_copy(spark, str(tmp_path)).count() == 3
    assert jobs.run_streaming_latest_profiles(spark, str(tmp_path)).count() == 1


def test_a_log_without_rows_gives_empty_tables(spark, tmp_path):
    _write_file(str(tmp_path), "relay_events.parquet", [])
    assert jobs.run_streaming_ingest(spark, str(tmp_path)).count() == 0
    assert jobs.run_streaming_dedup_first_copy(spark, str(tmp_path)).count() == 0
