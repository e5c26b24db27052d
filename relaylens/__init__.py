"""relaylens: Spark jobs that turn a raw relay event log into an analytics warehouse.

The raw log holds one JSON envelope per delivery of a signed social-network event.
The jobs flatten it into typed columns, load a day-partitioned table, and derive
deduplicated events, current profiles, the follow graph, payment receipts, daily
activity, engagement rankings, impersonation flags and data-quality audits.

Layout:
    sources/    reading the raw log and writing the stored flat table
    functions/  column expressions (envelope parsing, tag lookups, rounding)
    operators/  reusable DataFrame -> DataFrame building blocks
    plans/      the named jobs, as pure transforms plus ``run_*`` entry points
    streaming/  Structured Streaming versions of the ingest and the marts
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
