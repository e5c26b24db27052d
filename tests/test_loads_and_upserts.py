"""Loads of the stored flat table, quarantine, strict parsing and keyed replacement,
over small made-up rows."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from relaylens.operators.flatten import flatten_events
from relaylens.operators.upsert import replace_rows, table_exists
from relaylens.schemas import RAW_SCHEMA
from relaylens.session import remove_own_folder, run_folder
from tests.oracle import spark_rows

DAY = dt.date(2024, 4, 29)


def _payload(eid="e1", kind=1, created="2024-04-28T10:00:00Z", **extra):
    # Made-up envelopes for the test.
    doc = {"id": eid, "kind": kind, "npub": "npub_t", "createdAt": created, "tags": [["t", "x"]]}
    doc.update(extra)
    return json.dumps(doc)


def _raw(spark, rows):
    return spark.createDataFrame(
        [(p, dt.datetime.combine(d, dt.time(12)), d) for p, d in rows], RAW_SCHEMA
    )


def test_strict_flatten_fails_on_malformed_kind_and_lenient_nulls_it(spark):
    raw = _raw(spark, [(_payload(kind="seven"), DAY), (_payload("e2"), DAY)])
    with pytest.raises(Exception, match="malformed kind"):
        flatten_events(raw, strict=True).collect()
    lenient = {r.id: r.kind for r in flatten_events(raw).collect()}
    assert lenient == {"e1": None, "e2": 1}


def test_strict_flatten_fails_on_epoch_seconds_created_at(spark):
    raw = _raw(spark, [(_payload(created="1714300000"), DAY)])
    with pytest.raises(Exception, match="malformed createdAt"):
        flatten_events(raw, strict=True).collect()


def test_strict_flatten_passes_clean_rows(spark):
    raw = _raw(spark, [(_payload(kind="7"), DAY), (None, DAY), ("[1, 2]", DAY)])
    assert spark_rows(flatten_events(raw, strict=True)) == spark_rows(flatten_events(raw))


def test_replace_rows_handles_null_keys_and_keeps_other_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="table-"), "t")
    schema = "k string, p int, v int"
    replace_rows(spark.createDataFrame([("a", 0, 1), (None, 0, 2), ("b", 1, 3)], schema), path, ["k"], "p")
    replace_rows(spark.createDataFrame([(None, 0, 20), ("c", 1, 30)], schema), path, ["k"], "p")
    replace_rows(spark.createDataFrame([(None, 0, 20), ("c", 1, 30)], schema), path, ["k"], "p")
    got = sorted((r.k or "", r.v) for r in spark.read.parquet(path).collect())
    assert got == [("", 20), ("a", 1), ("b", 3), ("c", 30)]


def test_replacing_works_out_the_new_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(x):
        seen.add(1)
        return x

    root = run_folder(spark, "upsert")
    for value in ("old", "new"):
        rows = spark.range(10).select(F.udf(count, "long")("id").alias("id"), F.lit(value).alias("value"), (F.col("id") % 2).alias("part"))
        replace_rows(rows, f"{root}/table", ["id"], "part")
    assert seen.value == 20
    assert [r.value for r in spark.read.parquet(f"{root}/table").collect()] == ["new"] * 10


def test_only_folders_of_this_run_are_removed(spark, tmp_path):
    given, own = str(tmp_path / "given"), run_folder(spark, "own")
    for path in (given, own):
        spark.range(3).write.parquet(path)
        remove_own_folder(spark, path)
    assert table_exists(spark, given) and not table_exists(spark, own)
