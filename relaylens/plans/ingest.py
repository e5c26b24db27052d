"""Ingest jobs: flatten the raw log, deduplicate recent events, label kinds, index tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaylens.operators.dedup import latest_per_key
from relaylens.operators.flatten import flatten_events, window_start
from relaylens.schemas import FLAT_COLUMNS
from relaylens.session import use_utc
from relaylens.sources.raw import read_kinds, read_raw, resolve_as_of

# Reference SQL (DuckDB) for the lenient flatten of relay_events: the same typed
# columns, computed with DuckDB's own JSON functions.
FLAT_EVENTS_SQL = r"""
SELECT
  json_extract_string(j, '$.id') AS id,
  CASE WHEN regexp_full_match(json_extract_string(j, '$.kind'), '[+-]?[0-9]+')
       THEN try_cast(json_extract_string(j, '$.kind') AS BIGINT) END AS kind,
  json_extract_string(j, '$.npub') AS npub,
  json_extract_string(j, '$.pubkey') AS pubkey,
  CASE WHEN regexp_full_match(json_extract_string(j, '$.createdAt'),
            '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
       THEN timezone('UTC', try_cast(json_extract_string(j, '$.createdAt') AS TIMESTAMPTZ)) END AS created_at,
  json_extract_string(j, '$.content') AS content,
  json_extract_string(j, '$.relayUrl') AS relay_url,
  json_extract_string(j, '$.sig') AS sig,
  CASE WHEN json_type(tj) = 'ARRAY' THEN
    list_transform(
      list_filter(json_extract(tj, '$[*]'), lambda x: json_type(x) = 'ARRAY'),
      lambda x: list_transform(json_extract(x, '$[*]'),
             lambda y: CASE json_type(y) WHEN 'VARCHAR' THEN json_extract_string(y, '$')
                                    WHEN 'NULL' THEN NULL
                                    ELSE CAST(y AS VARCHAR) END))
  END AS tags,
  payload AS raw_payload,
  timezone('UTC', received_at) AS received_at,
  ingestion_date
FROM (
  SELECT *,
         CASE json_type(j, '$.tags')
              WHEN 'VARCHAR' THEN try_cast(json_extract_string(j, '$.tags') AS JSON)
              WHEN 'ARRAY' THEN json_extract(j, '$.tags') END AS tj
  FROM (
    SELECT payload, received_at, ingestion_date,
           CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS j
    FROM relay_events
  )
)
"""

# The same flatten over the log and the later arrivals together.
FLAT_UNION_SQL = FLAT_EVENTS_SQL.replace(
    "FROM relay_events", "FROM (SELECT * FROM relay_events UNION ALL SELECT * FROM relay_arrivals)"
)

# Reference SQL for recent_events: three-day window on ingestion day, newest copy per id.
RECENT_EVENTS_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id
                               ORDER BY ingestion_date DESC, received_at DESC, raw_payload DESC) AS rn
  FROM flat
  WHERE ingestion_date >= (SELECT max(ingestion_date) FROM relay_events) - 3
) WHERE rn = 1
"""

WITH_KIND_NAMES_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL})
SELECT flat.*, k.kind_name FROM flat LEFT JOIN event_kinds k ON flat.kind = k.kind
"""

EVENT_TAG_INDEX_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL})
SELECT id AS event_id, kind, ingestion_date, CAST(pos - 1 AS INTEGER) AS position,
       tag[1] AS tag_name, tag[2] AS tag_value, tag[3:] AS tag_extra
FROM (SELECT id, kind, ingestion_date, unnest(tags) AS tag, generate_subscripts(tags, 1) AS pos FROM flat)
"""


def recent_events(flat: DataFrame, as_of, lookback_days: int = 3) -> DataFrame:
    """Events ingested in the last ``lookback_days`` (+ today), one row per id.

    The kept copy has the greatest ingestion day, then arrival time, then payload
    text.  Rows without an id collapse into one row, as grouping treats null as a key.
    """
    window = flat.where(F.col("ingestion_date") >= window_start(as_of, lookback_days))
    return latest_per_key(
        window,
        keys=["id"],
        order=[F.col("ingestion_date"), F.col("received_at"), F.col("raw_payload")],
    ).select(*FLAT_COLUMNS)


def with_kind_names(events: DataFrame, kinds: DataFrame) -> DataFrame:
    """Adds ``kind_name``; unknown or null kinds get null.

    The lookup is a fixed, tiny dimension (one row per kind number), so it is
    broadcast and the event side never shuffles.
    """
    lookup = kinds.select("kind", "kind_name").dropDuplicates(["kind"])
    return events.join(lookup, "kind", "left").select(*events.columns, "kind_name")


def event_tag_index(flat: DataFrame) -> DataFrame:
    """One row per tag of every event, with name, value and the remaining elements."""
    exploded = flat.select(
        F.col("id").alias("event_id"), "kind", "ingestion_date", F.posexplode("tags").alias("position", "tag")
    )
    return exploded.select(
        "event_id",
        "kind",
        "ingestion_date",
        F.col("position").cast("int").alias("position"),
        F.get("tag", 0).alias("tag_name"),
        F.get("tag", 1).alias("tag_value"),
        F.coalesce(F.slice("tag", 3, F.greatest(F.size("tag") - 2, F.lit(0))), F.array().cast("array<string>")).alias(
            "tag_extra"
        ),
    )


# ---------------------------------------------------------------------------------
# Entry points over a folder of tables.


def load_flat(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    use_utc(spark)
    return flatten_events(read_raw(spark, tables_dir), strict=strict)


def run_flatten_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_flat(spark, tables_dir, strict=True)


def run_flatten_events_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_flat(spark, tables_dir, strict=False)


def run_recent_events(spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int = 3) -> DataFrame:
    use_utc(spark)
    raw = read_raw(spark, tables_dir)
    as_of = resolve_as_of(raw, as_of)
    return recent_events(flatten_events(raw), as_of, lookback_days)


def run_with_kind_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_kind_names(load_flat(spark, tables_dir), read_kinds(spark, tables_dir))


def run_event_tag_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_tag_index(load_flat(spark, tables_dir))


__all__ = [
    "FLAT_EVENTS_SQL",
    "FLAT_UNION_SQL",
    "event_tag_index",
    "recent_events",
    "with_kind_names",
]
