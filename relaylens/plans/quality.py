"""Data quality: the not-null data tests and audits of the raw feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from relaylens.functions.envelope import (
    integer_or_null,
    timestamp_or_null,
    with_parsed,
)
from relaylens.operators.flatten import flatten_events
from relaylens.plans.activity import USER_ACTIVITY_SQL, user_activity
from relaylens.plans.engagement import CONTENT_ENGAGEMENT_SQL, content_engagement
from relaylens.plans.ingest import FLAT_EVENTS_SQL
from relaylens.schemas import ENVELOPE_SCHEMA, TAGS_TYPE
from relaylens.session import use_utc
from relaylens.sources.raw import read_raw, resolve_as_of

# The warehouse's data tests: columns that must never be null in each model.
NOT_NULL_TESTS = {
    "user_activity": ["npub", "activity_date"],
    "content_engagement": ["note_id", "published_at"],
}


class DataTestFailure(RuntimeError):
    """Raised when a data test finds nulls in a column that must be filled."""


def not_null_counts(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """One aggregate pass over ``df``: ``model, column_name, null_count, passed``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns])
        ).alias("t")
    )
    return stacked.select(
        F.lit(model).alias("model"),
        "t.column_name",
        F.col("t.null_count").cast("bigint").alias("null_count"),
        (F.col("t.null_count") == 0).alias("passed"),
    )


def not_null_audit(models: dict[str, DataFrame]) -> DataFrame:
    """The data tests over the given model outputs, one row per (model, column)."""
    parts = [not_null_counts(models[m], m, cols) for m, cols in NOT_NULL_TESTS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raise_on_failure(audit: DataFrame) -> None:
    """Fails the run when any data test failed (the audit has at most a few rows)."""
    failed = audit.where(~F.col("passed")).select("model", "column_name", "null_count").collect()
    if failed:
        detail = ", ".join(f"{r.model}.{r.column_name}: {r.null_count} nulls" for r in failed)
        raise DataTestFailure(f"not-null tests failed: {detail}")


def payload_quality_audit(raw: DataFrame) -> DataFrame:
    """Per ingestion day: how many deliveries fail or bend each envelope rule."""
    # as a variant the tags tell whether they came as a list or as text
    fields = [StructField(f.name, VariantType() if f.name == "tags" else f.dataType) for f in ENVELOPE_SCHEMA.fields]
    raw = with_parsed(raw, "payload", StructType(fields), "_env")
    env = F.col("_env")
    obj = env.isNotNull()
    tags_text = F.try_variant_get(env["tags"], "$", "string")
    tags_shape = F.schema_of_variant(env["tags"])
    tag_list = F.from_json(tags_text, TAGS_TYPE)
    created = timestamp_or_null(env["createdAt"])
    checks = {
        "missing_id": env["id"].isNull() | (env["id"] == ""),
        "bad_kind": env["kind"].isNull() | integer_or_null(env["kind"]).isNull(),
        "bad_created_at": env["createdAt"].isNull() | created.isNull(),
        "missing_npub": env["npub"].isNull(),
        "missing_pubkey": env["pubkey"].isNull(),
        "tags_missing": tags_text.isNull(),
        "tags_native": F.startswith(tags_shape, F.lit("ARRAY")),
        "tags_bad_element": tags_text.isNotNull() & F.coalesce(F.exists(tag_list, lambda e: e.isNull()), F.lit(True)),
        "created_ahead": created > F.col("received_at"),
        "created_late": F.col("received_at") > created + F.expr("INTERVAL 1 DAY"),
    }
    return raw.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("payload").isNull()).alias("null_payload"),
        F.count_if(F.col("payload").isNotNull() & ~obj).alias("bad_json"),
        *[F.count_if(obj & F.coalesce(c, F.lit(False))).alias(name) for name, c in checks.items()],
    )


def duplicate_delivery_audit(flat: DataFrame) -> DataFrame:
    """Event ids delivered more than once: copies, distinct payloads, relays and days."""
    per_id = flat.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("raw_payload").alias("distinct_payloads"),
        F.count_distinct("relay_url").alias("distinct_relays"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count_distinct("ingestion_date").alias("ingestion_days"),
    )
    return per_id.where(F.col("deliveries") > 1)


def arrival_lag_profile(flat: DataFrame) -> DataFrame:
    """Arrival lag (received minus created) per ingestion day and kind, in buckets."""
    lag = F.unix_micros("received_at") - F.unix_micros("created_at")
    minute, hour, day = 60_000_000, 3_600_000_000, 86_400_000_000
    buckets = {
        "ahead": lag < 0,
        "under_1m": (lag >= 0) & (lag < minute),
        "under_1h": (lag >= minute) & (lag < hour),
        "under_1d": (lag >= hour) & (lag < day),
        "under_7d": (lag >= day) & (lag < 7 * day),
        "older": lag >= 7 * day,
    }
    rows = flat.where(F.col("created_at").isNotNull())
    return rows.groupBy("ingestion_date", "kind").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(n) for n, c in buckets.items()]
    )


def normalise_relay(url):
    """Lower-cased, surrounding white space removed, one trailing '/' dropped."""
    trimmed = F.regexp_replace(F.lower(url), r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, "/$", "")


def relay_rollup_hourly(flat: DataFrame) -> DataFrame:
    """Deliveries, distinct events and authors per normalised relay and hour of arrival."""
    return _relay_traffic(flat, F.date_trunc("hour", "received_at").alias("hour"))


def relay_daily_traffic(flat: DataFrame) -> DataFrame:
    """Deliveries, distinct events and authors per normalised relay and arrival day."""
    return _relay_traffic(flat, F.to_date("received_at").alias("day"))


def _relay_traffic(flat: DataFrame, period: Column) -> DataFrame:
    return flat.groupBy(period, normalise_relay(F.col("relay_url")).alias("relay")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("id").alias("events"),
        F.count_distinct(F.coalesce("pubkey", "npub")).alias("authors"),
    )


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB).

PAYLOAD_QUALITY_AUDIT_SQL = r"""
WITH p AS (
  SELECT ingestion_date, payload, timezone('UTC', received_at) AS received_at,
         CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS j
  FROM relay_events),
q AS (
  SELECT *, json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.kind') AS k,
         json_extract_string(j, '$.createdAt') AS c,
         json_type(j, '$.tags') AS tt,
         CASE json_type(j, '$.tags') WHEN 'VARCHAR' THEN try_cast(json_extract_string(j, '$.tags') AS JSON)
                                     WHEN 'ARRAY' THEN json_extract(j, '$.tags') END AS tj
  FROM p),
r AS (
  SELECT *, CASE WHEN regexp_full_match(c, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
                 THEN timezone('UTC', try_cast(c AS TIMESTAMPTZ)) END AS created
  FROM q)
SELECT ingestion_date, count(*) AS rows,
  count_if(payload IS NULL) AS null_payload,
  count_if(payload IS NOT NULL AND j IS NULL) AS bad_json,
  count_if(j IS NOT NULL AND (id IS NULL OR id = '')) AS missing_id,
  count_if(j IS NOT NULL AND (k IS NULL OR NOT regexp_full_match(k, '[+-]?[0-9]+'))) AS bad_kind,
  count_if(j IS NOT NULL AND created IS NULL) AS bad_created_at,
  count_if(j IS NOT NULL AND json_extract_string(j, '$.npub') IS NULL) AS missing_npub,
  count_if(j IS NOT NULL AND json_extract_string(j, '$.pubkey') IS NULL) AS missing_pubkey,
  count_if(j IS NOT NULL AND (tt IS NULL OR tt = 'NULL')) AS tags_missing,
  count_if(j IS NOT NULL AND tt = 'ARRAY') AS tags_native,
  count_if(j IS NOT NULL AND tt IS NOT NULL AND tt <> 'NULL'
           AND (tj IS NULL OR json_type(tj) <> 'ARRAY'
                OR len(list_filter(json_extract(tj, '$[*]'), lambda x: json_type(x) <> 'ARRAY')) > 0)) AS tags_bad_element,
  count_if(j IS NOT NULL AND created > received_at) AS created_ahead,
  count_if(j IS NOT NULL AND received_at > created + INTERVAL 1 DAY) AS created_late
FROM r GROUP BY ingestion_date
"""

DUPLICATE_DELIVERY_AUDIT_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL})
SELECT id, count(*) AS deliveries, count(DISTINCT raw_payload) AS distinct_payloads,
       count(DISTINCT relay_url) AS distinct_relays, min(received_at) AS first_received,
       max(received_at) AS last_received, count(DISTINCT ingestion_date) AS ingestion_days
FROM flat WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

ARRIVAL_LAG_PROFILE_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
l AS (SELECT ingestion_date, kind, epoch_us(received_at) - epoch_us(created_at) AS lag FROM flat
      WHERE created_at IS NOT NULL)
SELECT ingestion_date, kind, count(*) AS rows,
  count_if(lag < 0) AS ahead,
  count_if(lag >= 0 AND lag < 60000000) AS under_1m,
  count_if(lag >= 60000000 AND lag < 3600000000) AS under_1h,
  count_if(lag >= 3600000000 AND lag < 86400000000) AS under_1d,
  count_if(lag >= 86400000000 AND lag < 604800000000) AS under_7d,
  count_if(lag >= 604800000000) AS older
FROM l GROUP BY ALL
"""

RELAY_DAILY_TRAFFIC_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL})
SELECT CAST(received_at AS DATE) AS day,
       regexp_replace(regexp_replace(lower(relay_url), '^\\s+|\\s+$', '', 'g'), '/$', '') AS relay,
       count(*) AS deliveries, count(DISTINCT id) AS events, count(DISTINCT coalesce(pubkey, npub)) AS authors
FROM flat GROUP BY ALL
"""


RELAY_ROLLUP_HOURLY_SQL = RELAY_DAILY_TRAFFIC_SQL.replace("CAST(received_at AS DATE) AS day", "date_trunc('hour', received_at) AS hour")

NOT_NULL_AUDIT_SQL = f"""
WITH ua AS ({USER_ACTIVITY_SQL}), ce AS ({CONTENT_ENGAGEMENT_SQL}),
t AS (
  SELECT 'user_activity' AS model, 'npub' AS column_name, count(*) FILTER (WHERE npub IS NULL) AS n FROM ua
  UNION ALL SELECT 'user_activity', 'activity_date', count(*) FILTER (WHERE activity_date IS NULL) FROM ua
  UNION ALL SELECT 'content_engagement', 'note_id', count(*) FILTER (WHERE note_id IS NULL) FROM ce
  UNION ALL SELECT 'content_engagement', 'published_at', count(*) FILTER (WHERE published_at IS NULL) FROM ce
)
SELECT model, column_name, CAST(n AS BIGINT) AS null_count, n = 0 AS passed FROM t
"""


# ---------------------------------------------------------------------------------
# Entry points over a folder of tables.


def run_not_null_audit(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The data tests as rows; use ``raise_on_failure`` to fail a build on them."""
    use_utc(spark)
    raw = read_raw(spark, tables_dir)
    flat = flatten_events(raw)
    as_of = resolve_as_of(raw, as_of)
    return not_null_audit(
        {"user_activity": user_activity(flat, as_of), "content_engagement": content_engagement(flat, as_of)}
    )


def run_payload_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return payload_quality_audit(read_raw(spark, tables_dir))


def run_duplicate_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return duplicate_delivery_audit(flatten_events(read_raw(spark, tables_dir)))


def run_arrival_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return arrival_lag_profile(flatten_events(read_raw(spark, tables_dir)))


def run_relay_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return relay_daily_traffic(flatten_events(read_raw(spark, tables_dir)))


def run_relay_rollup_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return relay_rollup_hourly(flatten_events(read_raw(spark, tables_dir)))
