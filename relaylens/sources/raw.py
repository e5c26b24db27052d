"""Reading the raw relay log and the kind lookup with declared schemas (never inferred)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaylens.schemas import KIND_LOOKUP_SCHEMA, RAW_SCHEMA

RAW_TABLE = "relay_events"
ARRIVALS_TABLE = "relay_arrivals"
KINDS_TABLE = "event_kinds"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, tables_dir: str, table: str = RAW_TABLE) -> DataFrame:
    """The raw deliveries ``payload, received_at, ingestion_date`` of one log table."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(tables_dir, table))


def read_raw_union(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = (RAW_TABLE, ARRIVALS_TABLE)) -> DataFrame:
    """Several log tables as one stream of deliveries (repeats kept)."""
    frames = [read_raw(spark, tables_dir, t) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(KIND_LOOKUP_SCHEMA).parquet(table_path(tables_dir, KINDS_TABLE))


def newest_ingestion_day(raw: DataFrame) -> dt.date:
    """The newest ingestion day of a log: the warehouse's 'today' when none is given."""
    value = raw.agg(F.max("ingestion_date")).first()[0]
    if value is None:
        raise ValueError("the raw log is empty; pass as_of explicitly")
    return value


def resolve_as_of(raw: DataFrame, as_of: dt.date | str | None) -> dt.date:
    if as_of is None:
        return newest_ingestion_day(raw)
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of
