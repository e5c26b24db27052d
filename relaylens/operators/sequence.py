"""Running totals, row numbers and previous rows per key that stay distributed when one key is huge.

A window ``partitionBy(key).orderBy(...)`` sorts every row of a key in one task.
Here the rows are range-partitioned by (key, order) instead, so a key holding a
third of all rows is spread over many contiguous ranges.  Each range adds up its
own rows; adding the totals of the key's earlier ranges (one small row per
(key, range)) gives the exact running total.  The previous row is then an
equi-join on (key, position - 1), which spreads a hot key by position.

Range boundaries are sampled anew each time a plan runs, and adaptive execution
may merge ranges differently, so the ranged rows are written once (under the
shared work folder) and both the totals and the rows are read back from there.

Keys compare null-safely: rows with a null key form one sequence, as SQL window
partitions do.  Rows with equal key and order values are numbered arbitrarily,
exactly as with ``row_number``.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relaylens.session import run_folder

_PID = "_range"
_LOCAL = "_local"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared work folder and read back, so that every
    later use sees the same rows and a lost executor costs no earlier step."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _same(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    return functools.reduce(lambda a, b: a & b, [left[a].eqNullSafe(right[b]) for a, b in pairs])


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows before this one within its key by ``order``."""
    added = _running(df, keys, order, value.cast("bigint"), F.sum, name)
    parts = [F.coalesce(F.col(f"{name}.{part}"), F.lit(0)) for part in ("near", "earlier")]
    return added.select(*df.columns, (parts[0] + parts[1]).alias(name))


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column, name: str) -> DataFrame:
    """Adds ``name``: the greatest ``value`` of the rows before this one within its key by ``order``; null if none has one."""
    added = _running(df, keys, order, value, F.max, name)
    return added.select(*df.columns, F.greatest(f"{name}.near", f"{name}.earlier").alias(name))


def _running(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column, fold: Callable[[str], Column], name: str
) -> DataFrame:
    """Adds ``name``: ``fold`` of ``value`` over the key's rows ``near`` (before this one in its range) and in ``earlier`` ranges."""
    key_order = [F.col(k).asc_nulls_first() for k in keys]
    ranged = stored(
        df.withColumn("_value", value).repartitionByRange(*key_order, *order)
        .withColumn(_PID, F.spark_partition_id()),
        "ranges",
    )
    before = Window.partitionBy(*keys, _PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn(_LOCAL, fold("_value").over(before))
    earlier = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(*keys, _PID).agg(fold("_value").alias("_n"))
        .select(
            *[F.col(k).alias(f"_ok{i}") for i, k in enumerate(keys)],
            F.col(_PID).alias("_opid"),
            fold("_n").over(earlier).alias("_offset"),
        )
    )
    on = _same(local, offsets, [(k, f"_ok{i}") for i, k in enumerate(keys)]) if keys else F.lit(True)
    joined = local.join(offsets, on & (local[_PID] == offsets["_opid"]), "inner")
    found = F.struct(local[_LOCAL].alias("near"), offsets["_offset"].alias("earlier"))
    return joined.select(*[local[c] for c in df.columns], found.alias(name))


def sequence_number(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Adds ``name``: the 1-based position of each row within its key by ``order``."""
    return running_total(df, keys, order, F.lit(1), name).withColumn(name, F.col(name) + 1)


def with_previous_value(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, prev: str
) -> DataFrame:
    """Adds ``prev``: ``value`` of the row before within the same key (null for the first)."""
    numbered = stored(sequence_number(df, keys, order, "_seq"), "numbered")
    before = numbered.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                             (F.col("_seq") + 1).alias("_next"), F.col(value).alias(prev))
    on = _same(numbered, before, [(k, f"_k{i}") for i, k in enumerate(keys)])
    joined = numbered.join(before, on & (numbered["_seq"] == before["_next"]), "left")
    return joined.select(*[numbered[c] for c in df.columns], before[prev])
