"""Made-up deliveries for tests."""

import datetime as dt
import json

START = dt.datetime(2024, 3, 1, 12)


def delivery(kind, pubkey, event_id, created=0, tags=(), content="", received=0, **more):
    """One delivery; ``created`` in minutes and ``received`` in days from the start."""
    at = START + dt.timedelta(minutes=created)
    envelope = {"id": event_id, "kind": kind, "pubkey": pubkey, "npub": f"n{pubkey}", "createdAt": at.strftime("%Y-%m-%dT%H:%M:%SZ"),
                "content": content, "tags": json.dumps([list(t) for t in tags])} | more
    arrived = START + dt.timedelta(days=received)
    return json.dumps({k: v for k, v in envelope.items() if v is not None}), arrived, arrived.date()


def log_of(spark, deliveries):
    return spark.createDataFrame(deliveries, "payload string, received_at timestamp, ingestion_date date").repartition(3)
