"""Mutual zapping between accounts, over small made-up receipts."""

import datetime as dt
import json

from pyspark.sql import functions as F

from relaylens.operators.flatten import flatten_events
from relaylens.plans.zaps import zap_reciprocity
from relaylens.schemas import RAW_SCHEMA

AT = dt.datetime(2024, 4, 28, 9, 0, 0)


def _receipt(rid, payer, payee, msats, request=None):
    # Made-up zap receipts for the test; the request JSON names the payer.
    if request is None:
        request = json.dumps({"pubkey": payer, "tags": [["relays", "x"], ["amount", str(msats)]]})
    doc = {
        "id": rid,
        "kind": 9735,
        "pubkey": "service",
        "createdAt": "2024-04-28T09:00:00Z",
        "tags": [["p", payee], ["description", request]],
    }
    return json.dumps(doc)


def test_pairs_that_zapped_each_other(spark):
    payloads = [
        _receipt("r1", "alice", "bob", 1000),
        _receipt("r1", "alice", "bob", 1000),  # a redelivered receipt counts once
        _receipt("r2", "alice", "bob", 2000),
        _receipt("r3", "bob", "alice", 500),
        _receipt("r4", "carol", "bob", 700),  # one way only
        _receipt("r5", "dave", "dave", 900),  # self-zap
        _receipt("r6", None, "alice", 100, request=json.dumps({"pubkey": 42, "tags": []})),
        _receipt("r7", None, "alice", 100, request="{broken"),
        _receipt("r8", "erin", "carol", 300),
        _receipt("r9", "carol", "erin", 0, request=json.dumps({"pubkey": "carol", "tags": [["amount", "x"]]})),
    ]
    raw = spark.createDataFrame([(p, AT, AT.date()) for p in payloads], RAW_SCHEMA)
    got = {tuple(r) for r in zap_reciprocity(flatten_events(raw)).collect()}
    assert got == {
        ("alice", "bob", 2, 3000, 1, 500),
        ("carol", "erin", 1, 0, 1, 300),
    }


def test_reciprocity_is_symmetric_in_its_inputs(spark):
    payloads = [_receipt(f"z{i}", a, b, 10 * i) for i, (a, b) in enumerate([("x", "y"), ("y", "x"), ("y", "x")])]
    raw = spark.createDataFrame([(p, AT, AT.date()) for p in payloads], RAW_SCHEMA)
    rows = zap_reciprocity(flatten_events(raw)).where(F.col("account_a") == "x").collect()
    assert [(r.zaps_a_to_b, r.zaps_b_to_a) for r in rows] == [(1, 2)]
