"""Warehouse runs: loading the stored flat table, quarantine, and the full build."""

from __future__ import annotations

import datetime as dt
import functools
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaylens.operators.flatten import REASON, flatten_events, flatten_with_reason
from relaylens.operators.sequence import stored
from relaylens.plans import activity, engagement, graph, ingest, profiles, quality, zaps
from relaylens.plans.ingest import FLAT_EVENTS_SQL, FLAT_UNION_SQL
from relaylens.schemas import FLAT_COLUMNS
from relaylens.session import remove_own_folder, run_folder, use_utc
from relaylens.sources.flat_table import load_full, load_incremental, read_flat_table, replace_partitions, table_folder
from relaylens.sources.raw import read_raw, read_raw_union, resolve_as_of

log = logging.getLogger(__name__)

QUARANTINE_COLUMNS = ["raw_payload", "received_at", "ingestion_date", "reason"]


class RowCountMismatch(RuntimeError):
    """Raised when valid plus quarantined rows do not account for every input row."""


def validate_and_quarantine(raw: DataFrame, flat_path: str, quarantine_path: str) -> DataFrame:
    """Writes valid rows as the flat table and rejected rows, with a reason, to a
    quarantine table, then checks that together they account for every input row.

    The deliveries are parsed and classified once into a staging table, which both
    writes read; the written staging table also cuts the lineage, so a lost
    executor re-reads files instead of re-parsing the log.  Returns the quarantine.
    """
    spark = raw.sparkSession
    staging_path = run_folder(spark, "classified")
    flatten_with_reason(raw).write.parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    valid = staged.where(F.col(REASON).isNull()).select(*FLAT_COLUMNS)
    (
        valid.hint("rebalance", "ingestion_date")
        .sortWithinPartitions("ingestion_date", "kind")
        .write.mode("overwrite")
        .partitionBy("ingestion_date")
        .parquet(flat_path)
    )
    rejected = staged.where(F.col(REASON).isNotNull()).select(*QUARANTINE_COLUMNS)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    remove_own_folder(spark, staging_path)

    counts = raw.agg(F.count(F.lit(1))).first()[0]
    n_valid = read_flat_table(spark, flat_path).count()
    quarantine = spark.read.parquet(quarantine_path)
    n_rejected = quarantine.count()
    if n_valid + n_rejected != counts:
        raise RowCountMismatch(f"{n_valid} valid + {n_rejected} quarantined != {counts} input rows")
    log.info("validated %d rows: %d valid, %d quarantined", counts, n_valid, n_rejected)
    return quarantine


# ---------------------------------------------------------------------------------
# The whole build.

# Models the build writes, in dependency order; each reads the stored flat table.
BUILD_MODELS = (
    "recent_events",
    "latest_profiles",
    "latest_contact_lists",
    "zap_receipts",
    "follows",
    "unfollows_daily",
    "network_daily_stats",
    "user_activity",
    "content_engagement",
    "top_engaged_notes",
    "follower_counts",
    "profile_frequency",
    "impersonator_flags",
)


def build_models(flat: DataFrame, history: DataFrame, as_of, model_root: str) -> dict[str, DataFrame]:
    """Writes every derived model under ``model_root`` and returns them read back.

    ``flat`` is the stored (windowed) flat table; ``history`` is the whole flattened
    log, which current profiles need to see users who last edited long ago.

    Models that feed others (recent events, contact lists, follows, profiles,
    follower counts) are read back from their written folders, so each later model
    starts from files rather than recomputing the chain.
    """
    spark = flat.sparkSession
    built: dict[str, DataFrame] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(model_root, name)
        df.write.mode("overwrite").parquet(path)
        built[name] = spark.read.parquet(path)
        return built[name]

    recent = store("recent_events", ingest.recent_events(flat, as_of))
    current_profiles = store("latest_profiles", profiles.latest_profiles(history))
    lists = store("latest_contact_lists", graph.latest_contact_lists(recent))
    store("zap_receipts", zaps.zap_receipts(flat, as_of))
    edges = store("follows", graph.follows(lists))
    store("unfollows_daily", graph.unfollows_daily(flat, as_of))
    store("network_daily_stats", activity.network_daily_stats(flat, as_of))
    store("user_activity", activity.user_activity(flat, as_of))
    store("content_engagement", engagement.content_engagement(flat, as_of))
    store("top_engaged_notes", engagement.top_engaged_notes(flat, as_of))
    counts = store("follower_counts", graph.follower_counts(edges))
    store("profile_frequency", profiles.profile_frequency(current_profiles))
    store("impersonator_flags", profiles.impersonator_flags(current_profiles, counts))
    return built


def warehouse_build(raw: DataFrame, as_of, root: str, lookback_days: int = 90, fail_on_test: bool = True) -> DataFrame:
    """Loads the stored flat table, writes every model, runs the not-null tests.

    Returns the test rows.  With ``fail_on_test`` a failed test raises after every
    model has been written, so the run's output can be inspected.
    """
    flat_path = table_folder(root, "flat_events")
    history = flatten_events(raw)
    flat = load_full(history, flat_path, as_of, lookback_days)
    built = build_models(flat, history, as_of, table_folder(root, "models"))
    tests = quality.not_null_audit({m: built[m] for m in quality.NOT_NULL_TESTS})
    audit_path = table_folder(root, "not_null_audit")
    tests.write.mode("overwrite").parquet(audit_path)
    audit = raw.sparkSession.read.parquet(audit_path)
    if fail_on_test:
        quality.raise_on_failure(audit)
    return audit


def refresh_report(built: dict[str, DataFrame], audit: DataFrame) -> DataFrame:
    """One row per model: its rows, and the nulls that its data tests found (null for a model without tests)."""
    counts = functools.reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(model).alias("model"), "row_count") for model, df in built.items()])
    nulls = audit.groupBy("model").agg(F.sum("null_count").alias("null_count"))
    return counts.join(nulls, "model", "left").select(
        "model", "row_count", "null_count", (F.coalesce("null_count", F.lit(0)) == 0).alias("passed"))


def nightly_refresh(raw: DataFrame, as_of, root: str) -> DataFrame:
    """The scheduled run of an existing warehouse under ``root``; returns the report, one row per model.

    Newly arrived partitions of ``raw`` are loaded into the stored flat table, every model is built
    from that table alone (the raw log is parsed only for the new partitions), and the data tests
    run when all models are written.  A failed test is logged and reported; it keeps no model from
    being written.  Running it again, also after a run that broke off, gives the same tables.
    """
    stored_events = load_incremental(flatten_events(raw), table_folder(root, "flat_events"), as_of)
    built = build_models(stored_events, stored_events, as_of, table_folder(root, "models"))
    audit = quality.not_null_audit({m: built[m] for m in quality.NOT_NULL_TESTS})
    report_path = table_folder(root, "refresh_report")
    refresh_report(built, audit).write.mode("overwrite").parquet(report_path)
    report = raw.sparkSession.read.parquet(report_path)
    for failed in report.where(~F.col("passed")).collect():
        log.error("data tests of %s found %d nulls", failed.model, failed.null_count)
    return report


def partitions_out_of_date(raw: DataFrame, flat: DataFrame, since) -> list[dt.date]:
    """Ingestion days from ``since`` on whose stored rows are not those of the log, repeats counted.

    Days are compared by two sums of row checksums, so only one row per day is shuffled.
    """
    sums = [F.sum(h.cast("decimal(38,0)")) for h in (F.xxhash64("payload", "received_at"), F.xxhash64("received_at", "payload"))]
    state = lambda rows, name: rows.groupBy("ingestion_date").agg(F.struct(F.count(F.lit(1)), *sums).alias(name))
    now = state(raw.where(F.col("ingestion_date") >= F.lit(since)), "now")
    kept = state(flat.where(F.col("ingestion_date") >= F.lit(since)).withColumnRenamed("raw_payload", "payload"), "kept")
    changed = now.join(kept, "ingestion_date", "left").where(~F.col("now").eqNullSafe(F.col("kept")))
    return sorted(r.ingestion_date for r in changed.select("ingestion_date").collect())


def _daily_figures(flat: DataFrame, days: list[dt.date], name: str) -> DataFrame:
    """The daily network statistics of some arrival days, one row per figure."""
    stats = activity.daily_network_stats(flat.where(F.to_date("received_at").isin(days)))
    return stats.unpivot("activity_date", [c for c in stats.columns if c != "activity_date"], "figure", name)


def repair_partitions(raw: DataFrame, root: str, since) -> DataFrame:
    """Replaces stored partitions that differ from the log and returns every daily figure that this changes.

    Incremental loads only look from their newest day on, so deliveries for earlier days are
    missing until this runs.  Partitions that agree with the log are not touched, and a second run
    finds none to replace.  Returns ``activity_date, figure, old_value, new_value``, also written
    as the table ``restated_figures``; a day that had no rows has null old values.
    """
    spark, path = raw.sparkSession, table_folder(root, "flat_events")
    flat = read_flat_table(spark, path)
    stale = partitions_out_of_date(raw, flat, since)
    arrived = lambda rows: rows.where(F.col("ingestion_date").isin(stale)).select(F.to_date("received_at").alias("day"))
    days = [r.day for r in arrived(raw).union(arrived(flat)).distinct().collect()]
    before = stored(_daily_figures(flat, days, "old_value"), "figures-before")
    if stale:
        replace_partitions(flatten_events(raw.where(F.col("ingestion_date").isin(stale))), path)
        log.info("replaced %d partitions from %s to %s", len(stale), stale[0], stale[-1])
    after = _daily_figures(read_flat_table(spark, path), days, "new_value")
    changed = after.join(before, ["activity_date", "figure"], "full").where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    report_path = table_folder(root, "restated_figures")
    changed.select("activity_date", "figure", "old_value", "new_value").write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)


# ---------------------------------------------------------------------------------
# Entry points over a folder of tables.  Each run writes under a new folder of the
# session's shared work folder.


def run_validate_and_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    root = run_folder(spark, "validate")
    return validate_and_quarantine(
        read_raw(spark, tables_dir),
        table_folder(root, "flat_events"),
        table_folder(root, "quarantine"),
    )


def run_load_events_full(spark: SparkSession, tables_dir: str, as_of=None, full_refresh_lookback_days: int = 90) -> DataFrame:
    """Full load of relay_events into a fresh stored table; returns the table read back."""
    use_utc(spark)
    raw = read_raw(spark, tables_dir)
    as_of = resolve_as_of(raw, as_of)
    path = table_folder(run_folder(spark, "flat-events"), "flat_events")
    return load_full(raw, path, as_of, full_refresh_lookback_days, parse=flatten_events)


def _incremental_after_full(spark: SparkSession, tables_dir: str, as_of, lookback_days: int) -> tuple[str, DataFrame]:
    raw = read_raw(spark, tables_dir)
    as_of = resolve_as_of(raw, as_of)
    path = table_folder(run_folder(spark, "flat-events"), "flat_events")
    load_full(raw, path, as_of, lookback_days, parse=flatten_events)
    return path, load_incremental(read_raw_union(spark, tables_dir), path, parse=flatten_events)


def run_load_events_incremental(spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int = 90) -> DataFrame:
    """Full load of the log, then an incremental load of log plus later arrivals."""
    use_utc(spark)
    _, table = _incremental_after_full(spark, tables_dir, as_of, lookback_days)
    return table


def run_load_events_full_refresh_late(spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int = 90) -> DataFrame:
    """After the incremental load, a full refresh over log plus arrivals picks up the
    late partitions the incremental load skipped."""
    use_utc(spark)
    path, _ = _incremental_after_full(spark, tables_dir, None, lookback_days)
    union_raw = read_raw_union(spark, tables_dir)
    as_of = resolve_as_of(union_raw, as_of)
    return load_full(union_raw, path, as_of, lookback_days, parse=flatten_events)


def run_warehouse_build(spark: SparkSession, tables_dir: str, as_of=None, fail_on_test: bool = False) -> DataFrame:
    """The whole build over a folder of tables; returns the data-test rows.

    A failed test is reported in the log (and in the returned rows' ``passed``);
    pass ``fail_on_test=True`` to make the run raise instead, as a scheduled
    pipeline that must stop on bad data would.
    """
    use_utc(spark)
    raw = read_raw(spark, tables_dir)
    as_of = resolve_as_of(raw, as_of)
    audit = warehouse_build(raw, as_of, run_folder(spark, "warehouse"), fail_on_test=fail_on_test)
    try:
        quality.raise_on_failure(audit)
    except quality.DataTestFailure as failure:
        log.error("warehouse build finished with failed data tests: %s", failure)
    return audit


def run_repair_skipped_partitions(spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int = 90) -> DataFrame:
    """After an incremental load: brings in the late partitions it skipped and returns the restated daily figures."""
    use_utc(spark)
    path, _ = _incremental_after_full(spark, tables_dir, as_of, lookback_days)
    first_load = resolve_as_of(read_raw(spark, tables_dir), as_of) - dt.timedelta(days=lookback_days)
    return repair_partitions(read_raw_union(spark, tables_dir), os.path.dirname(path), first_load)


def run_nightly_refresh(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """A warehouse loaded from the log, then refreshed with the later arrivals; returns the refresh report."""
    use_utc(spark)
    raw = read_raw(spark, tables_dir)
    union = read_raw_union(spark, tables_dir)
    root = run_folder(spark, "warehouse")
    load_full(flatten_events(raw), table_folder(root, "flat_events"), resolve_as_of(raw, None))
    return nightly_refresh(union, resolve_as_of(union, as_of), root)


VALIDATE_AND_QUARANTINE_SQL = f"""
WITH f AS ({FLAT_EVENTS_SQL})
SELECT raw_payload, received_at, ingestion_date,
  CASE WHEN raw_payload IS NULL THEN 'null_payload'
       WHEN json_type(try_cast(raw_payload AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
       WHEN id IS NULL OR id = '' THEN 'missing_id'
       WHEN kind IS NULL THEN 'bad_kind'
       WHEN created_at IS NULL THEN 'bad_created_at' END AS reason
FROM f
WHERE raw_payload IS NULL OR json_type(try_cast(raw_payload AS JSON)) IS DISTINCT FROM 'OBJECT'
   OR id IS NULL OR id = '' OR kind IS NULL OR created_at IS NULL
"""

LOAD_EVENTS_FULL_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL})
SELECT * FROM flat WHERE ingestion_date >= (SELECT max(ingestion_date) FROM relay_events) - 90
"""

LOAD_EVENTS_INCREMENTAL_SQL = f"""
WITH flat AS ({FLAT_UNION_SQL}), m AS (SELECT max(ingestion_date) AS d FROM relay_events)
SELECT * FROM flat WHERE ingestion_date >= (SELECT d FROM m)
UNION ALL
SELECT * FROM ({FLAT_EVENTS_SQL})
WHERE ingestion_date >= (SELECT d FROM m) - 90 AND ingestion_date < (SELECT d FROM m)
"""

LOAD_EVENTS_FULL_REFRESH_LATE_SQL = f"""
WITH flat AS ({FLAT_UNION_SQL})
SELECT * FROM flat WHERE ingestion_date >= (SELECT max(ingestion_date) FROM flat) - 90
"""

# The build returns its data tests, whose values follow from the models.
WAREHOUSE_BUILD_SQL = quality.NOT_NULL_AUDIT_SQL

__all__ = [
    "BUILD_MODELS",
    "QUARANTINE_COLUMNS",
    "build_models",
    "validate_and_quarantine",
    "warehouse_build",
]
