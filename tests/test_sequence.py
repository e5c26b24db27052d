"""Positions and previous rows per key when one key holds most rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from relaylens.operators.sequence import running_total, sequence_number, with_previous_value


def _rows():
    rng = random.Random(7)
    rows = [("hot", rng.randrange(10_000), f"v{i}") for i in range(3_000)]
    rows += [(f"k{i % 40}", rng.randrange(10_000), f"w{i}") for i in range(400)]
    rows += [(None, rng.randrange(10_000), f"n{i}") for i in range(50)]
    # distinct order values so positions are unambiguous
    seen, out = set(), []
    for k, t, v in rows:
        if (k, t) not in seen:
            seen.add((k, t))
            out.append((k, t, v))
    return out


def test_positions_and_previous_values_match_sorting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = with_previous_value(
        sequence_number(df, ["k"], [F.col("t")], "pos"), ["k"], [F.col("t")], "v", "prev"
    ).collect()
    by_key = {}
    for k, t, v in rows:
        by_key.setdefault(k, []).append((t, v))
    want = {}
    for k, items in by_key.items():
        items.sort()
        for i, (t, v) in enumerate(items):
            want[(k, t)] = (i + 1, items[i - 1][1] if i else None)
    assert {(r.k, r.t): (r.pos, r.prev) for r in got} == want


def test_hot_key_is_spread_over_several_ranges(spark):
    df = spark.createDataFrame(_rows(), "k string, t int, v string")
    ranged = df.repartitionByRange(8, F.col("k").asc_nulls_first(), F.col("t"))
    pieces = ranged.where(F.col("k") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    assert pieces > 1


def test_no_row_is_lost_when_ranges_are_merged_at_run_time(spark):
    # wide rows and a hot key make adaptive execution merge and cut the ranges unevenly
    n = 200_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id") % 500)).alias("k"),
        F.xxhash64("id").alias("t"),
        F.repeat(F.sha2(F.col("id").cast("string"), 256), 4).alias("wide"),
    )
    got = with_previous_value(sequence_number(df, ["k"], [F.col("t")], "pos"), ["k"], [F.col("t")], "t", "prev")
    window = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.row_number().over(window).alias("pos"), F.lag("t").over(window).alias("prev"))
    assert got.count() == n
    both = got.select("k", "t", F.col("pos").cast("int"), "prev").exceptAll(want)
    assert both.isEmpty()


def test_running_total_without_keys(spark):
    df = spark.createDataFrame([(3, 5), (1, 2), (2, 10)], "o int, v int")
    got = running_total(df, [], [F.col("o")], F.col("v"), "before").collect()
    assert {(r.o, r.before) for r in got} == {(1, 0), (2, 2), (3, 12)}
