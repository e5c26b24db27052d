"""Parsing of envelopes, tags and profiles on made-up malformed deliveries."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from relaylens.operators.flatten import flatten_events, flatten_with_reason
from relaylens.operators.graph import bfs_hops
from relaylens.plans.engagement import top_authors
from relaylens.plans.warehouse import warehouse_build
from relaylens.session import run_folder

DAY = dt.date(2024, 3, 1)
GOOD = {"id": "a", "kind": 1, "createdAt": "2024-03-01T00:00:00Z"}


def _raw(spark, *payloads):
    rows = [(p if isinstance(p, str) or p is None else json.dumps(p), dt.datetime(2024, 3, 1), DAY) for p in payloads]
    return spark.createDataFrame(rows, "payload string, received_at timestamp, ingestion_date date")


def test_only_one_whole_json_object_is_an_envelope(spark):
    good = json.dumps(GOOD)
    behind = [" more", "," + good, "]", "] more", "}", ', {"id": "a"}] more', ' "a"', ": 1}"]
    payloads = [good, *[good + b for b in behind], "{'id': 'a'}", "[]", '"text"', good[:-5], "", None, f" {good}\n"]
    got = [r.reason for r in flatten_with_reason(_raw(spark, *payloads)).select("reason").collect()]
    assert got == [None, *["bad_json"] * 13, "null_payload", None]


def test_tags_keep_only_arrays(spark):
    tags = ['[["p","a"],null]', '["[\\"p\\",\\"x\\"]",["e","b",null,1]]', '[["t","x"],5,{"a":1}]', "[]", "x"]
    got = [r.tags for r in flatten_events(_raw(spark, *[GOOD | {"tags": t} for t in tags])).collect()]
    assert got == [[["p", "a"]], [["e", "b", None, "1"]], [["t", "x"]], [], None]


@pytest.mark.parametrize("bad", [{"createdAt": "2024-13-45T99:99:99Z"}, {"kind": 2**70}, {"kind": "x"}])
def test_strict_parsing_fails_on_impossible_values(spark, bad):
    with pytest.raises(Exception, match="malformed"):
        flatten_events(_raw(spark, GOOD | bad), strict=True).collect()


def test_equal_totals_tie_by_author(spark):
    rows = [("b", 0.1), ("b", 0.2), ("a", 0.3)]
    counts = "0L reaction_count, 0L repost_count, 0L reply_count, 0L zap_count, 0L total_zap_msats".replace("0L ", "cast(0 as bigint) ")
    frame = spark.createDataFrame(rows, "author_pubkey string, engagement_score double").selectExpr("*", *counts.split(", "))
    assert [r.author_pubkey for r in top_authors(frame).collect()] == ["a", "b"]


def test_hops_follow_a_chain_to_its_end(spark):
    edges = spark.range(14).selectExpr("id src", "id + 1 dst")
    assert bfs_hops(edges, spark.createDataFrame([(0,)], "node long")).agg(F.max("hops")).first()[0] == 14


def test_a_failing_data_test_fails_the_build_after_all_models_are_written(spark):
    raw = _raw(spark, {"id": "a", "kind": 1, "npub": "n", "pubkey": "p", "content": "a note without date"})
    root = run_folder(spark, "warehouse")
    with pytest.raises(Exception, match="not-null tests failed"):
        warehouse_build(raw, DAY, root, fail_on_test=True)
