"""Replacing rows by key in a partitioned Parquet table.

Stored marts that change a few keys at a time (a streaming sink, a merge of late
arrivals) rewrite only the partitions that hold those keys: the surviving old
rows of each touched partition plus the new rows.  The result is first written
to a staging folder, because a table cannot be overwritten while it is being
read, and then moved into place with a dynamic partition overwrite.

Replacing is idempotent: given the full new value of every replaced key, a rerun
(for instance a replayed micro-batch) writes the same table.  Keys compare
null-safely, so a null key is replaced like any other.  Plain Parquet overwrites
are not atomic; one writer per table is assumed.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaylens.session import remove_own_folder, run_folder

BUCKET = "bucket"


def bucket_of(*cols: str | Column, buckets: int) -> Column:
    """A stable hash bucket in ``[0, buckets)`` for partitioning a table by key."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stored table read with its declared schema; a table with no rows (or none
    written yet) reads as empty instead of failing schema inference."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    return functools.reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def _in_partitions(keys: DataFrame, partition_col: str) -> Column:
    """Condition for the partitions that hold ``keys``, with literal values, so that the
    scan of the stored table lists and reads no other folder.

    Only partition values (days or buckets) reach the driver, never keys.
    """
    values = [r[0] for r in keys.select(partition_col).distinct().collect()]
    found = F.col(partition_col).isin([v for v in values if v is not None])
    return found | F.col(partition_col).isNull() if None in values else found


def replace_rows(
    new_rows: DataFrame,
    table_path: str,
    keys: Sequence[str],
    partition_col: str,
    replaced_keys: DataFrame | None = None,
) -> None:
    """Replaces every row whose ``keys`` appear in ``replaced_keys`` (by default the
    keys of ``new_rows``) with ``new_rows``; other rows stay as stored.

    ``replaced_keys`` must carry ``partition_col`` beside the keys, and a key always
    lives in the same partition.  A missing table is created from ``new_rows``.
    ``new_rows`` are worked out once, which for a micro-batch means one pass over its state.
    """
    spark, columns, schema = new_rows.sparkSession, new_rows.columns, new_rows.schema
    new_path, merged_path = run_folder(spark, "new-rows"), run_folder(spark, "merged-rows")
    new_rows.write.parquet(new_path)
    new_rows = spark.read.schema(schema).parquet(new_path).select(*columns)
    if replaced_keys is None:
        replaced_keys = new_rows.select(*keys, partition_col)
    replaced_keys = replaced_keys.select(*keys, partition_col).distinct()
    if table_exists(spark, table_path):
        stored = read_table(spark, table_path, new_rows.schema).select(*columns)
        in_touched = stored.where(_in_partitions(replaced_keys, partition_col))
        kept = in_touched.join(replaced_keys, _null_safe_on(in_touched, replaced_keys, keys), "left_anti")
        merged = kept.unionByName(new_rows)
    else:
        merged = new_rows
    merged.write.parquet(merged_path)
    (
        spark.read.schema(new_rows.schema).parquet(merged_path)
        .select(*columns)
        .hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(table_path)
    )
    remove_own_folder(spark, merged_path)
    remove_own_folder(spark, new_path)
