"""Declared schemas of the raw log, the parsed envelope and the flat event table."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw log as the warehouse receives it: one JSON envelope per delivery.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("payload", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("ingestion_date", T.DateType()),
    ]
)

KIND_LOOKUP_SCHEMA = T.StructType(
    [T.StructField("kind", T.LongType()), T.StructField("kind_name", T.StringType())]
)

# Envelope keys, all read as text and cast afterwards, so that a kind written as
# "7" survives and a native tags array comes back as its JSON text.
ENVELOPE_KEYS = ["id", "kind", "npub", "pubkey", "createdAt", "content", "relayUrl", "sig", "tags"]
ENVELOPE_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in ENVELOPE_KEYS]
)

TAGS_TYPE = T.ArrayType(T.ArrayType(T.StringType()))

FLAT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("kind", T.LongType()),
        T.StructField("npub", T.StringType()),
        T.StructField("pubkey", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
        T.StructField("relay_url", T.StringType()),
        T.StructField("sig", T.StringType()),
        T.StructField("tags", TAGS_TYPE),
        T.StructField("raw_payload", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("ingestion_date", T.DateType()),
    ]
)
FLAT_COLUMNS = [f.name for f in FLAT_SCHEMA.fields]

# Event kinds the marts read.
KIND_PROFILE = 0
KIND_NOTE = 1
KIND_CONTACTS = 3
KIND_DELETION = 5
KIND_REPOST = 6
KIND_REACTION = 7
KIND_ZAP = 9735
KIND_RELAY_LIST = 10002
