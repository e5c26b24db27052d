"""Flattening raw deliveries into the typed flat event table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaylens.functions.envelope import (
    integer_or_null,
    parse_tags,
    timestamp_or_null,
    with_parsed,
)
from relaylens.schemas import ENVELOPE_SCHEMA, FLAT_COLUMNS

_ENV = "_env"


def _with_envelope(raw: DataFrame) -> DataFrame:
    return with_parsed(raw, "payload", ENVELOPE_SCHEMA, _ENV)


def _field(name: str) -> Column:
    return F.col(f"{_ENV}.{name}")


def _flat_columns() -> list[Column]:
    return [
        _field("id").alias("id"),
        integer_or_null(_field("kind")).alias("kind"),
        _field("npub").alias("npub"),
        _field("pubkey").alias("pubkey"),
        timestamp_or_null(_field("createdAt")).alias("created_at"),
        _field("content").alias("content"),
        _field("relayUrl").alias("relay_url"),
        _field("sig").alias("sig"),
        parse_tags(_field("tags")).alias("tags"),
        F.col("payload").alias("raw_payload"),
        F.col("received_at"),
        F.col("ingestion_date"),
    ]


def flatten_events(raw: DataFrame, strict: bool = False) -> DataFrame:
    """One typed row per raw delivery, repeats kept.

    ``strict=True`` mirrors strict casts: the job fails when any present ``kind`` is
    not an integer or any present ``createdAt`` is not an ISO-8601 date-time with
    zone.  ``strict=False`` turns such values into nulls.  A null or unparseable
    payload gives null parsed fields either way.
    """
    df = _with_envelope(raw)
    if strict:
        kind_text = _field("kind")
        created_text = _field("createdAt")
        bad_kind = kind_text.isNotNull() & integer_or_null(kind_text).isNull()
        bad_created = created_text.isNotNull() & timestamp_or_null(created_text).isNull()
        df = df.where(
            F.when(bad_kind, F.raise_error(F.concat(F.lit("malformed kind: "), kind_text)))
            .when(bad_created, F.raise_error(F.concat(F.lit("malformed createdAt: "), created_text)))
            .otherwise(F.lit(True))
        )
    return df.select(*_flat_columns())


REASON = "reason"


def flatten_with_reason(raw: DataFrame) -> DataFrame:
    """The lenient flat columns plus ``reason``: the first envelope rule a delivery
    breaks, or null for a valid event.  The envelope is parsed once for both.

    Rules in order: ``null_payload``; ``bad_json`` (not one JSON object);
    ``missing_id`` (absent or empty); ``bad_kind`` (absent or not an integer);
    ``bad_created_at`` (absent or not an ISO-8601 date-time with zone).  Malformed
    tags never reject a row.
    """
    df = _with_envelope(raw)
    reason = (
        F.when(F.col("payload").isNull(), "null_payload")
        .when(F.col(_ENV).isNull(), "bad_json")
        .when(_field("id").isNull() | (_field("id") == ""), "missing_id")
        .when(integer_or_null(_field("kind")).isNull(), "bad_kind")
        .when(timestamp_or_null(_field("createdAt")).isNull(), "bad_created_at")
    )
    return df.select(*_flat_columns(), reason.alias(REASON))


def received_since(flat: DataFrame, since: Column) -> DataFrame:
    """Rows whose UTC arrival day is on or after ``since``.

    The ingestion day is never earlier than the arrival day, so the same bound on
    ``ingestion_date`` is implied; stating it lets a day-partitioned table prune.
    """
    return flat.where((F.col("ingestion_date") >= since) & (F.to_date("received_at") >= since))


def window_start(as_of, days: int) -> Column:
    """First day of an N-day lookback: ``as_of - N`` (so N + 1 calendar days, no upper bound)."""
    return F.date_sub(F.lit(as_of).cast("date"), days)


__all__ = ["FLAT_COLUMNS", "REASON", "flatten_events", "flatten_with_reason", "received_since", "window_start"]
