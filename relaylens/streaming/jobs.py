"""Structured Streaming versions of the ingest and the marts.

Every job reads the raw log as a stream, keeps its progress in a checkpoint, and
writes to a sink that stays exactly-once across restarts:

* ``ingest`` appends to Parquet through the file sink, whose commit log ignores
  files from a batch that did not commit;
* ``first_copies`` writes one folder per micro-batch and keeps each id's last
  kept arrival as a day-partitioned state table (overwritten on replay);
* the marts keep the first of their two aggregation steps as streaming state
  (update mode), and each micro-batch replaces the changed keys in a stored
  table (``replace_rows``).  Update mode emits the full current value of a key,
  so a replayed batch writes the same rows again;
* ``unfollows`` keeps each user's contact lists as a stored table (one folder per
  batch, overwritten on replay) and recomputes only the users a batch touched.

``start_*`` functions return the running query.  ``run_*`` functions process
everything available (``availableNow``) and return the stored result read back.
"""

from __future__ import annotations

import datetime as dt
import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relaylens.operators.flatten import flatten_events
from relaylens.operators.dedup import first_per_key
from relaylens.operators.upsert import BUCKET, bucket_of, read_table, replace_rows
from relaylens.plans.activity import (
    AS_OF_SQL,
    NETWORK_COLUMNS,
    NETWORK_DAILY_STATS_SQL,
    USER_ACTIVITY_SQL,
    activity_from_partials,
    activity_partials,
    network_from_partials,
    network_partials,
)
from relaylens.plans.engagement import (
    CREDIT_KINDS,
    CONTENT_ENGAGEMENT_SQL,
    credit_partials,
    engagement_from,
    metrics_from_partials,
    notes_of,
)
from relaylens.plans.graph import UNFOLLOWS_DAILY_SQL, changes_per_key, list_changes
from relaylens.plans.ingest import FLAT_EVENTS_SQL
from relaylens.plans.profiles import LATEST_PROFILES_SQL, PROFILE_COLUMNS, parse_profiles, user_key
from relaylens.schemas import FLAT_COLUMNS, FLAT_SCHEMA, KIND_CONTACTS, KIND_PROFILE
from relaylens.session import own_folder, remove_own_folder, run_folder, use_utc, work_dir
from relaylens.streaming.source import read_table_stream

# Hash buckets of the stored tables keyed by user or note; a micro-batch rewrites
# only the buckets its keys fall in.
DEFAULT_BUCKETS = 64


def _writer(df: DataFrame, checkpoint: str, mode: str = "append"):
    return df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def _empty_flat(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FLAT_SCHEMA)


# ---------------------------------------------------------------------------------
# Ingest: parse and append.


def start_ingest(raw_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Appends every delivery, parsed leniently, to a table partitioned by ingestion day."""
    writer = _writer(flatten_events(raw_stream), checkpoint).format("parquet").partitionBy("ingestion_date")
    return _trigger(writer, available_now, interval).start(table_path)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested table through the file sink's commit log (committed files only); empty if nothing arrived yet."""
    return read_table(spark, table_path, FLAT_SCHEMA).select(*FLAT_COLUMNS)


# ---------------------------------------------------------------------------------
# First-copy deduplication within a 72-hour window.

_KEPT_SCHEMA = "id string, last_kept timestamp, kept_day date"


def next_copies(rows: DataFrame, bounds: DataFrame, window: str, first: bool) -> DataFrame:
    """Per id, the earliest arrival more than ``window`` after the id's bound: ``id, received_at``.

    In the ``first`` round an id without a bound gives its earliest arrival; in later
    rounds its chain has ended.
    """
    joined = rows.select("id", "received_at").join(bounds, "id", "left" if first else "inner")
    later = F.col("bound").isNull() | (F.col("received_at") > F.col("bound") + F.expr(f"INTERVAL {window}"))
    return joined.where(later).groupBy("id").agg(F.min("received_at").alias("received_at"))


def first_copies_of_batch(rows: DataFrame, prior: DataFrame, window_hours: int = 72) -> DataFrame:
    """The kept rows of one batch: per id, follow the chain of kept arrivals (each
    more than ``window_hours`` after the previous kept one, starting from ``prior``'s
    ``last_kept``); at each kept instant the row with the smallest payload.  Rows
    without an id all pass.

    Each round is one join and one ``min`` aggregate, combined map-side, so an id
    with a huge number of copies never gathers in one task.  The rounds stop when
    no id has a further kept copy (the longest chain in the batch, usually 1 or 2).
    """
    window = f"{window_hours} HOURS"
    keyed = rows.where(F.col("id").isNotNull())
    bounds = prior.select("id", F.col("last_kept").alias("bound"))
    kept_times = None
    while True:
        step = _materialise(next_copies(keyed, bounds, window, first=kept_times is None))
        if step.isEmpty():
            break
        kept_times = step if kept_times is None else kept_times.unionByName(step)
        bounds = step.select("id", F.col("received_at").alias("bound"))
    if kept_times is None:
        return rows.where(F.col("id").isNull())
    at_kept = keyed.join(kept_times, ["id", "received_at"], "left_semi")
    firsts = first_per_key(at_kept, ["id", "received_at"], [F.col("raw_payload")])
    return firsts.select(*FLAT_COLUMNS).unionByName(rows.where(F.col("id").isNull()).select(*FLAT_COLUMNS))


def _materialise(df: DataFrame) -> DataFrame:
    """Cuts the lineage of one round with a reliable checkpoint in the shared folder."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def start_first_copies(raw_stream: DataFrame, table_path: str, checkpoint: str, window_hours: int = 72, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Appends the kept copies of each micro-batch to ``table_path`` (one folder per
    batch) and records each id's last kept arrival in a state table beside it.

    The state is bounded by ``received_at``: a batch reads only the state of days
    within ``window_hours`` of its earliest arrival (partition pruning by
    ``kept_day``).  State folders that this run wrote are removed once their newest
    arrival is more than twice ``window_hours`` older than a later batch's earliest, so
    rows that come up to ``window_hours`` late are still judged exactly.  Folders of
    earlier runs stay, unread.  A batch reads only state written by earlier batches
    and overwrites its own folders, so a replayed batch writes the same rows.
    """
    finished: dict[str, dt.datetime] = {}
    state_path = table_path.rstrip("/") + "_state"
    flat = flatten_events(raw_stream).select(*FLAT_COLUMNS)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = run_folder(spark, "first-copies")
        batch.write.parquet(staged)
        rows = spark.read.schema(FLAT_SCHEMA).parquet(staged)
        earliest, newest_arrival = rows.agg(F.min("received_at"), F.max("received_at")).first()
        if earliest is None:
            remove_own_folder(spark, staged)
            return
        horizon = F.lit(earliest) - F.expr(f"INTERVAL {window_hours} HOURS")
        state = read_table(spark, state_path, _KEPT_SCHEMA + ", batch long")
        prior = (
            state.where((F.col("kept_day") >= F.to_date(horizon)) & (F.col("batch") < batch_id))
            .groupBy("id")
            .agg(F.max("last_kept").alias("last_kept"))
        )
        kept = first_copies_of_batch(rows, prior, window_hours)
        kept.write.mode("overwrite").parquet(os.path.join(table_path, f"batch={batch_id}"))
        written = spark.read.schema(FLAT_SCHEMA).parquet(os.path.join(table_path, f"batch={batch_id}"))
        delta = written.where(F.col("id").isNotNull()).groupBy("id").agg(F.max("received_at").alias("last_kept"))
        own_state = own_folder(spark, os.path.join(state_path, f"batch={batch_id}"))
        (
            delta.select("id", "last_kept", F.to_date("last_kept").alias("kept_day"))
            .write.mode("overwrite")
            .partitionBy("kept_day")
            .parquet(own_state)
        )
        remove_own_folder(spark, staged)
        oldest_needed = earliest - 2 * dt.timedelta(hours=window_hours)
        for folder in [f for f, newest in finished.items() if newest < oldest_needed - dt.timedelta(days=1)]:
            remove_own_folder(spark, folder)
            del finished[folder]
        finished[own_state] = newest_arrival

    writer = _writer(flat, checkpoint).foreachBatch(process)
    return _trigger(writer, available_now, interval).start()


# ---------------------------------------------------------------------------------
# Daily network statistics.


def start_network_daily_stats(raw_stream: DataFrame, root: str, checkpoint: str, lateness: str = "3 days", available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keeps per (arrival day, user) kind counts as state and, per micro-batch,
    refreshes the stored statistics of the days that changed.

    The watermark is on ``received_at``: a day's state is dropped once arrivals are
    ``lateness`` past its end, and rows arriving later than that are not counted.
    """
    flat = flatten_events(raw_stream).withWatermark("received_at", lateness)
    partials = network_partials(flat, day=F.window("received_at", "1 day"))
    partials_path = os.path.join(root, "user_day_counts")
    stats_path = os.path.join(root, "network_daily_stats")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("activity_date", F.to_date("activity_date.start"))
        replace_rows(rows, partials_path, ["activity_date", "npub"], "activity_date")
        spark = batch.sparkSession
        days = rows.select("activity_date").distinct()
        stored = read_table(spark, partials_path, rows.schema).join(days, "activity_date", "left_semi")
        replace_rows(network_from_partials(stored), stats_path, ["activity_date"], "activity_date")

    writer = _writer(partials, checkpoint, "update").foreachBatch(refresh)
    return _trigger(writer, available_now, interval).start()


def read_network_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    schema = network_from_partials(network_partials(_empty_flat(spark))).schema
    return read_table(spark, os.path.join(root, "network_daily_stats"), schema).select(*NETWORK_COLUMNS)


# ---------------------------------------------------------------------------------
# Per-user daily activity.


def start_user_activity(raw_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keeps per (user, creation day) kind counts as state; a late event updates the
    row of its creation day however old.  Without an event-time bound on the key,
    the state is as large as the result table itself."""
    counts = activity_partials(flatten_events(raw_stream))
    table = os.path.join(root, "user_activity_counts")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        replace_rows(batch, table, ["npub", "activity_date"], "activity_date")

    writer = _writer(counts, checkpoint, "update").foreachBatch(refresh)
    return _trigger(writer, available_now, interval).start()


def read_user_activity(spark: SparkSession, root: str) -> DataFrame:
    schema = activity_partials(_empty_flat(spark)).schema
    return activity_from_partials(read_table(spark, os.path.join(root, "user_activity_counts"), schema))


# ---------------------------------------------------------------------------------
# Current profiles.


def newest_profile_state(flat_stream: DataFrame) -> DataFrame:
    """Per user key, the newest kind-0 row by (created_at, id), ties by the whole row,
    as one state row per user; arrival order does not matter."""
    rows = flat_stream.where(F.col("kind") == KIND_PROFILE)
    ordered = F.struct(F.col("created_at").alias("_o0"), F.col("id").alias("_o1"), F.struct(*FLAT_COLUMNS).alias("row"))
    return rows.groupBy(user_key().alias("user_key")).agg(F.max(ordered).alias("_pick"))


def profile_rows(picked: DataFrame, buckets: int) -> DataFrame:
    """Stored profile rows: parsed winners with their user key and bucket."""
    parsed = parse_profiles(picked.select("_pick.row.*"))
    key = F.coalesce("pubkey_hex", "npub")
    return parsed.select(key.alias("user_key"), bucket_of(key, buckets=buckets).alias(BUCKET), *PROFILE_COLUMNS)


def start_latest_profiles(raw_stream: DataFrame, root: str, checkpoint: str, buckets: int = DEFAULT_BUCKETS, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Upserts the newest profile per user into a stored table keyed by user.

    The state holds one winning row per user, so an older profile arriving late
    never replaces a newer one; only changed users reach the sink.
    """
    state = newest_profile_state(flatten_events(raw_stream))
    table = os.path.join(root, "latest_profiles")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        replace_rows(profile_rows(batch, buckets), table, ["user_key"], BUCKET)

    writer = _writer(state, checkpoint, "update").foreachBatch(refresh)
    return _trigger(writer, available_now, interval).start()


def read_latest_profiles(spark: SparkSession, root: str) -> DataFrame:
    schema = profile_rows(newest_profile_state(_empty_flat(spark)), DEFAULT_BUCKETS).schema
    return read_table(spark, os.path.join(root, "latest_profiles"), schema).select(*PROFILE_COLUMNS)


# ---------------------------------------------------------------------------------
# Content engagement.


def start_content_engagement(raw_stream: DataFrame, root: str, checkpoint: str, buckets: int = DEFAULT_BUCKETS, available_now: bool = True, interval: str | None = None) -> list[StreamingQuery]:
    """Two queries over one stream: note rows appended to a notes table, and per
    (note, kind, user) credit counts kept as state and upserted by note bucket.

    A credit may arrive before or after its note; the result joins both tables
    when read, so every credit counts whenever it arrived.
    """
    flat = flatten_events(raw_stream)
    notes = notes_of(flat, 280)
    notes_writer = _writer(notes, os.path.join(checkpoint, "notes")).format("parquet")
    notes_query = _trigger(notes_writer, available_now, interval).start(os.path.join(root, "notes"))

    partials = credit_partials(flat, CREDIT_KINDS, with_amounts=True)
    table = os.path.join(root, "note_credits")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(BUCKET, bucket_of("note_id", buckets=buckets))
        replace_rows(rows, table, ["note_id", "kind", "npub"], BUCKET)

    credits_writer = _writer(partials, os.path.join(checkpoint, "credits"), "update").foreachBatch(refresh)
    credits_query = _trigger(credits_writer, available_now, interval).start()
    return [notes_query, credits_query]


def read_content_engagement(spark: SparkSession, root: str) -> DataFrame:
    empty = _empty_flat(spark)
    notes = read_table(spark, os.path.join(root, "notes"), notes_of(empty, 280).schema)
    credits_schema = credit_partials(empty, CREDIT_KINDS, with_amounts=True).withColumn(BUCKET, F.lit(0)).schema
    credits = read_table(spark, os.path.join(root, "note_credits"), credits_schema).drop(BUCKET)
    return engagement_from(notes, metrics_from_partials(credits, CREDIT_KINDS, with_amounts=True))


# ---------------------------------------------------------------------------------
# Unfollows.


def start_unfollows(raw_stream: DataFrame, root: str, checkpoint: str, buckets: int = DEFAULT_BUCKETS, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Stores each arriving contact list and recomputes the touched users' list
    changes from their whole stored history.

    A list arriving late but created between two known lists changes which list is
    previous for its successor, so a touched user's changes are all replaced.
    """
    lists = flatten_events(raw_stream).where(F.col("kind") == KIND_CONTACTS).select(*FLAT_COLUMNS)
    history = os.path.join(root, "contact_lists")
    changes = os.path.join(root, "unfollow_changes")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = os.path.join(history, f"batch={batch_id}")
        batch.write.mode("overwrite").parquet(arrived)
        batch = spark.read.schema(FLAT_SCHEMA).parquet(arrived)
        stored = read_table(spark, history, FLAT_SCHEMA).select(*FLAT_COLUMNS)
        touched = batch.select("npub").distinct()
        mine = stored.join(touched, stored["npub"].eqNullSafe(touched["npub"]), "left_semi")
        rows = list_changes(mine, None, added=False).withColumn(BUCKET, bucket_of("follower", buckets=buckets))
        replaced = touched.select(F.col("npub").alias("follower"), bucket_of("npub", buckets=buckets).alias(BUCKET))
        replace_rows(rows, changes, ["follower"], BUCKET, replaced_keys=replaced)

    writer = _writer(lists, checkpoint).foreachBatch(refresh)
    return _trigger(writer, available_now, interval).start()


def read_unfollows(spark: SparkSession, root: str) -> DataFrame:
    schema = list_changes(_empty_flat(spark), None, added=False).withColumn(BUCKET, F.lit(0)).schema
    changes = read_table(spark, os.path.join(root, "unfollow_changes"), schema).drop(BUCKET)
    return changes_per_key(changes, "unfollows", "unfollowed_by")


# ---------------------------------------------------------------------------------
# Running to completion over a folder of tables.


def await_all(queries: StreamingQuery | list[StreamingQuery]) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def _run(spark: SparkSession, tables_dir: str, name: str, start, read, table: str = "relay_events") -> DataFrame:
    use_utc(spark)
    root = run_folder(spark, name)
    raw = read_table_stream(spark, tables_dir, table)
    await_all(start(raw, root, os.path.join(root, "_checkpoint")))
    return read(spark, root)


def _file_sink(start, folder: str):
    def begin(raw: DataFrame, root: str, checkpoint: str):
        return start(raw, os.path.join(root, folder), checkpoint)

    def read(spark: SparkSession, root: str) -> DataFrame:
        return read_ingested(spark, os.path.join(root, folder))

    return begin, read


def run_streaming_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "stream-ingest", *_file_sink(start_ingest, "flat_events"))


def run_streaming_dedup_first_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "stream-first-copies", *_file_sink(start_first_copies, "first_copies"))


def run_streaming_network_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "stream-network", start_network_daily_stats, read_network_daily_stats)


def run_streaming_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "stream-activity", start_user_activity, read_user_activity)


def run_streaming_latest_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "stream-profiles", start_latest_profiles, read_latest_profiles)


def run_streaming_content_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "stream-engagement", start_content_engagement, read_content_engagement)


def run_streaming_unfollows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "stream-unfollows", start_unfollows, read_unfollows)


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB): each streaming job, once all input is processed, equals
# its batch job over the whole table instead of the three-day arrival window.


def _whole_table(sql: str, window: str) -> str:
    if window not in sql:
        raise ValueError("window predicate not found in the batch SQL")
    return sql.replace(window, "")


_WINDOW = f"CAST(received_at AS DATE) >= {AS_OF_SQL} - 3"

STREAMING_INGEST_SQL = FLAT_EVENTS_SQL

STREAMING_NETWORK_DAILY_STATS_SQL = _whole_table(NETWORK_DAILY_STATS_SQL, f"WHERE {_WINDOW}")
STREAMING_USER_ACTIVITY_SQL = _whole_table(USER_ACTIVITY_SQL, f"WHERE {_WINDOW}")
STREAMING_LATEST_PROFILES_SQL = LATEST_PROFILES_SQL
STREAMING_CONTENT_ENGAGEMENT_SQL = _whole_table(CONTENT_ENGAGEMENT_SQL, f"WHERE {_WINDOW}")
STREAMING_UNFOLLOWS_SQL = _whole_table(UNFOLLOWS_DAILY_SQL, f"AND {_WINDOW}")

# First copies: per id the earliest arrival is kept, then each next arrival more
# than 72 hours after the last kept one; one row per kept instant (smallest
# payload); rows without an id all pass.
STREAMING_DEDUP_FIRST_COPY_SQL = f"""
WITH RECURSIVE flat AS ({FLAT_EVENTS_SQL}),
c AS (SELECT id, received_at FROM flat WHERE id IS NOT NULL GROUP BY id, received_at),
kept(id, t) AS (
  SELECT id, min(received_at) FROM c GROUP BY id
  UNION ALL
  SELECT k.id, (SELECT min(c.received_at) FROM c WHERE c.id = k.id AND c.received_at > k.t + INTERVAL 72 HOUR)
  FROM kept k WHERE k.t IS NOT NULL
),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, received_at ORDER BY raw_payload NULLS FIRST) AS rn
    FROM flat WHERE id IS NOT NULL) WHERE rn = 1)
SELECT f.* FROM firsts f JOIN kept k ON f.id = k.id AND f.received_at = k.t
UNION ALL
SELECT * FROM flat WHERE id IS NULL
"""
