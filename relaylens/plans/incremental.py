"""Incremental refreshes of stored marts from newly arrived rows.

Rather than rebuilding a mart from all history, these jobs read the stored table,
recompute only the keys the new rows touch, and replace those keys in place
(``replace_rows``).  Both are idempotent: a rerun with the same arrivals writes
the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaylens.operators.dedup import latest_per_key
from relaylens.operators.flatten import flatten_events
from relaylens.operators.upsert import BUCKET, bucket_of, replace_rows
from relaylens.plans.activity import NETWORK_COLUMNS, NETWORK_DAILY_STATS_SQL, AS_OF_SQL, daily_network_stats
from relaylens.plans.profiles import LATEST_PROFILES_SQL, PROFILE_COLUMNS, latest_profiles
from relaylens.session import run_folder, use_utc
from relaylens.sources.raw import ARRIVALS_TABLE, read_raw, read_raw_union

DEFAULT_BUCKETS = 64


def _keyed_profiles(profiles: DataFrame, buckets: int) -> DataFrame:
    key = F.coalesce("pubkey_hex", "npub")
    return profiles.select(key.alias("user_key"), bucket_of(key, buckets=buckets).alias(BUCKET), *PROFILE_COLUMNS)


def write_profile_table(flat: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Stores current profiles keyed by ``coalesce(pubkey_hex, npub)``, in hash buckets."""
    (
        _keyed_profiles(latest_profiles(flat), buckets)
        .hint("rebalance", BUCKET)
        .write.mode("overwrite")
        .partitionBy(BUCKET)
        .parquet(path)
    )


def merge_latest_profiles(arrived: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Upserts the newest arrived profile per user into the stored table.

    An arrived profile replaces the stored one only when it is newer by (created_at,
    then id); new users are inserted; users without arrivals are not rewritten.
    """
    spark = arrived.sparkSession
    candidates = _keyed_profiles(latest_profiles(arrived), buckets)
    stored = spark.read.parquet(path).select(*candidates.columns)
    touched = candidates.select("user_key")
    current = stored.join(touched, stored["user_key"].eqNullSafe(touched["user_key"]), "left_semi")
    winners = latest_per_key(current.unionByName(candidates), ["user_key"], [F.col("created_at"), F.col("event_id")])
    replace_rows(winners, path, ["user_key"], BUCKET)
    return spark.read.parquet(path).select(*PROFILE_COLUMNS)


def write_daily_stats_table(flat: DataFrame, path: str) -> None:
    """Stores daily network statistics for every arrival day, partitioned by day."""
    daily_network_stats(flat).write.mode("overwrite").partitionBy("activity_date").parquet(path)


def merge_network_daily_stats(all_rows: DataFrame, arrived: DataFrame, path: str) -> DataFrame:
    """Recomputes the statistics of every arrival day present in ``arrived`` from all
    rows received that day, and replaces those days in the stored table.

    ``all_rows`` holds every delivery (stored and arrived).  Its ingestion day is
    never before the arrival day, so the earliest touched day also bounds the
    ingestion days read, which prunes a day-partitioned table.
    """
    spark = arrived.sparkSession
    days = arrived.select(F.to_date("received_at").alias("activity_date")).distinct()
    first_day = days.agg(F.min("activity_date")).first()[0]
    if first_day is None:
        return spark.read.parquet(path).select(*NETWORK_COLUMNS)
    rows = all_rows.where(F.col("ingestion_date") >= F.lit(first_day)).withColumn(
        "_day", F.to_date("received_at")
    )
    on_days = rows.join(days, rows["_day"] == days["activity_date"], "left_semi").drop("_day")
    replace_rows(daily_network_stats(on_days), path, ["activity_date"], "activity_date")
    return spark.read.parquet(path).select(*NETWORK_COLUMNS)


# ---------------------------------------------------------------------------------
# Entry points: store the mart from relay_events, then merge relay_arrivals.


def run_merge_latest_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    root = run_folder(spark, "merge-profiles")
    path = os.path.join(root, "latest_profiles")
    write_profile_table(flatten_events(read_raw(spark, tables_dir)), path)
    arrived = flatten_events(read_raw(spark, tables_dir, ARRIVALS_TABLE))
    return merge_latest_profiles(arrived, path)


def run_merge_network_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    root = run_folder(spark, "merge-network")
    path = os.path.join(root, "network_daily_stats")
    write_daily_stats_table(flatten_events(read_raw(spark, tables_dir)), path)
    all_rows = flatten_events(read_raw_union(spark, tables_dir))
    arrived = read_raw(spark, tables_dir, ARRIVALS_TABLE)
    return merge_network_daily_stats(all_rows, arrived, path)


def _over_union(sql: str) -> str:
    return sql.replace("FROM relay_events", "FROM (SELECT * FROM relay_events UNION ALL SELECT * FROM relay_arrivals)")


# Reference SQL (DuckDB): after the merge, each table equals its mart over the log
# and the arrivals together.
MERGE_LATEST_PROFILES_SQL = _over_union(LATEST_PROFILES_SQL)
MERGE_NETWORK_DAILY_STATS_SQL = _over_union(
    NETWORK_DAILY_STATS_SQL.replace(f"WHERE CAST(received_at AS DATE) >= {AS_OF_SQL} - 3", "")
)
