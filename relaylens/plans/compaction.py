"""The events a relay would serve today: no copies, no replaced versions, nothing deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaylens.functions.tags import first_tag_value, present_tag_values
from relaylens.operators.dedup import first_copy_per_id, latest_per_key
from relaylens.operators.flatten import flatten_events
from relaylens.operators.sequence import stored
from relaylens.plans.ingest import FLAT_EVENTS_SQL
from relaylens.schemas import KIND_CONTACTS, KIND_DELETION, KIND_PROFILE
from relaylens.session import use_utc
from relaylens.sources.raw import read_raw

STORED_COLUMNS = ["id", "kind", "pubkey", "created_at", "content", "sig", "tags"]


def _is_replaceable(kind: Column) -> Column:
    """Kinds of which an author has one current event."""
    return kind.isin(KIND_PROFILE, KIND_CONTACTS) | kind.between(10_000, 19_999)


def _is_addressable(kind: Column) -> Column:
    """Kinds of which an author has one current event for each name in its ``d`` tag."""
    return kind.between(30_000, 39_999)


def _is_ephemeral(kind: Column) -> Column:
    """Kinds that are passed on and never stored."""
    return kind.between(20_000, 29_999)


def current_versions(events: DataFrame) -> DataFrame:
    """Of replaceable and addressable events the newest by creation time, then id; of the others all that are stored."""
    kind = F.col("kind")
    versioned = _is_replaceable(kind) | _is_addressable(kind)
    address = F.when(_is_addressable(kind), F.coalesce(first_tag_value(F.col("tags"), "d"), F.lit(""))).otherwise("")
    newest = latest_per_key(events.where(versioned), ["pubkey", "kind", address], [F.col("created_at"), F.col("id")])
    return events.where(~versioned & ~_is_ephemeral(kind)).unionByName(newest)


def without_deleted(events: DataFrame, requests: DataFrame) -> DataFrame:
    """``events`` without those that a deletion request of the same author names; the requests themselves stay.

    Both join keys are spread by event id, so one author with very many events fills no task.
    """
    named = requests.where(F.col("kind") == KIND_DELETION).select(
        F.col("pubkey").alias("_by"), F.explode(present_tag_values(F.col("tags"), "e")).alias("_target")).distinct()
    named = named.withColumn("_is_request", F.lit(False))
    is_request = F.col("kind") == KIND_DELETION
    same = (events["id"] == named["_target"]) & (events["pubkey"] == named["_by"]) & (is_request == named["_is_request"])
    return events.join(named, same, "left_anti")


def compact_event_store(flat: DataFrame) -> DataFrame:
    """Reduces the log to what is still current, one row per event.

    Rows without id, kind, author or creation time are left out, and of copies the one
    received first stays.  Versions are replaced before deletions apply, so deleting the newest
    version does not bring back an older one.
    """
    whole = F.col("kind").isNotNull() & F.col("pubkey").isNotNull() & F.col("created_at").isNotNull()
    # several steps read the events, so the first copies are found once
    events = stored(first_copy_per_id(flat.where(whole), *STORED_COLUMNS), "first-copies")
    return without_deleted(current_versions(events), events)


def run_compact_event_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the current events as a table clustered by kind and returns it."""
    use_utc(spark)
    current = compact_event_store(flatten_events(read_raw(spark, tables_dir)))
    return stored(current.repartitionByRange("kind", "id").sortWithinPartitions("kind", "id"), "current-events")


COMPACT_EVENT_STORE_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
events AS (SELECT *, kind IN (0, 3) OR kind BETWEEN 10000 AND 19999 AS replaceable, kind BETWEEN 30000 AND 39999 AS addressable
  FROM flat WHERE id IS NOT NULL AND kind IS NOT NULL AND pubkey IS NOT NULL AND created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, raw_payload) = 1),
named AS (SELECT *, CASE WHEN addressable THEN coalesce(list_filter(tags, lambda t: t[1] = 'd')[1][2], '') ELSE '' END AS d FROM events),
versions AS (SELECT *, row_number() OVER (PARTITION BY pubkey, kind, d ORDER BY created_at DESC, id DESC) AS version FROM named),
deleted AS (SELECT DISTINCT pubkey, t[2] AS id FROM (SELECT pubkey, unnest(tags) AS t FROM events WHERE kind = 5) WHERE t[1] = 'e')
SELECT id, kind, pubkey, created_at, content, sig, tags FROM versions v
WHERE NOT (kind BETWEEN 20000 AND 29999) AND (version = 1 OR NOT (replaceable OR addressable))
  AND (kind = 5 OR NOT EXISTS (SELECT 1 FROM deleted d WHERE d.id = v.id AND d.pubkey = v.pubkey))
"""
