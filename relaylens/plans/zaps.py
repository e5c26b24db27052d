"""Zap (Lightning payment receipt) jobs: parsed receipts, flows, totals and amount audits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaylens.functions.envelope import is_integer_text
from relaylens.functions.tags import first_tag_value
from relaylens.functions.zaps import (
    has_amount_tag,
    is_request_with_tags,
    named_amount_msats,
    named_amount_text,
    positional_amount_msats,
    zap_request_json,
    zap_sender,
)
from relaylens.operators.dedup import first_copy_per_id
from relaylens.operators.flatten import flatten_events, received_since, window_start
from relaylens.plans.ingest import FLAT_EVENTS_SQL
from relaylens.schemas import KIND_ZAP
from relaylens.session import use_utc
from relaylens.sources.raw import read_raw, resolve_as_of

RECEIPT_COLUMNS = [
    "event_id", "zapper_pubkey", "created_at", "recipient_pubkey", "zap_request_event_id", "zapped_event_id",
    "bolt11_invoice", "zap_request_json", "amount_msats", "content", "raw_payload",
]


def parse_receipts(rows: DataFrame, amount: Callable[[Column], Column] = positional_amount_msats) -> DataFrame:
    """Kind-9735 rows as receipts: parties, zapped note, invoice, request and amount.

    Each field is element 1 of the first tag with that exact name.  The amount is
    positional (the request's second tag), so a request listing its amount first
    has a null amount; with ``amount=named_amount_msats`` it is found by its name.  Extra columns ``received_at`` and ``ingestion_date`` ride
    along for the daily rollups and are dropped by ``zap_receipts``.
    """
    tags = F.col("tags")
    request = zap_request_json(tags)
    return rows.where(F.col("kind") == KIND_ZAP).select(
        F.col("id").alias("event_id"),
        F.col("pubkey").alias("zapper_pubkey"),
        "created_at",
        first_tag_value(tags, "p").alias("recipient_pubkey"),
        first_tag_value(tags, "P").alias("zap_request_event_id"),
        first_tag_value(tags, "e").alias("zapped_event_id"),
        first_tag_value(tags, "bolt11").alias("bolt11_invoice"),
        request.alias("zap_request_json"),
        amount(request).alias("amount_msats"),
        "content",
        "raw_payload",
        "received_at",
        "ingestion_date",
    )


def zap_receipts(
    flat: DataFrame, as_of, lookback_days: int = 30, amount: Callable[[Column], Column] = positional_amount_msats
) -> DataFrame:
    """Receipts that arrived in the last ``lookback_days``; one row per raw row.  ``amount`` as in ``parse_receipts``."""
    return parse_receipts(received_since(flat, window_start(as_of, lookback_days)), amount).select(*RECEIPT_COLUMNS)


def _distinct_receipts(receipts: DataFrame) -> DataFrame:
    """One receipt per non-null event id (copies carry the same fields)."""
    return first_copy_per_id(receipts.withColumnRenamed("event_id", "id")).withColumnRenamed("id", "event_id")


def zap_flows(receipts: DataFrame) -> DataFrame:
    """Daily zaps and millisatoshis per (signing key, recipient), by creation day."""
    dedup = _distinct_receipts(receipts).where(F.col("created_at").isNotNull())
    return dedup.groupBy(F.to_date("created_at").alias("day"), "zapper_pubkey", "recipient_pubkey").agg(
        F.count(F.lit(1)).alias("zap_count"),
        F.try_sum("amount_msats").alias("total_msats"),
        F.count_if(F.col("amount_msats").isNull()).alias("unpriced_count"),
    )


def top_zap_recipients(receipts: DataFrame, limit: int = 100) -> DataFrame:
    """Accounts that received the most millisatoshis."""
    dedup = _distinct_receipts(receipts).where(F.col("recipient_pubkey").isNotNull())
    totals = dedup.groupBy("recipient_pubkey").agg(
        F.count(F.lit(1)).alias("zap_count"),
        F.coalesce(F.try_sum("amount_msats"), F.lit(0).cast("bigint")).alias("total_msats"),
        F.count_distinct("zapped_event_id").alias("distinct_notes"),
    )
    order = [F.col("total_msats").desc(), F.col("zap_count").desc(), F.col("recipient_pubkey").asc()]
    return totals.orderBy(*order).limit(limit)


def zap_daily_totals(flat: DataFrame) -> DataFrame:
    """Network-wide zap volume per arrival day over the whole log, one receipt per id."""
    receipts = parse_receipts(first_copy_per_id(flat.where(F.col("kind") == KIND_ZAP)))
    return receipts.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.coalesce(F.try_sum("amount_msats"), F.lit(0).cast("bigint")).alias("total_msats"),
        F.count_distinct("recipient_pubkey").alias("recipients"),
        F.count_distinct("zapped_event_id").alias("zapped_notes"),
        F.count_if(F.col("amount_msats").isNull()).alias("unpriced"),
    )


def zap_reciprocity(flat: DataFrame) -> DataFrame:
    """Pairs of accounts that zapped each other over the whole log, with the number of
    zaps and millisatoshis in each direction.

    One receipt per event id; the payer is the zap request's ``pubkey`` and the
    payee the receipt's ``p`` tag; self-zaps are left out.  Directed totals are
    aggregated first (combined map-side, so a heavily zapped account is one row
    per payer), then the two directions of each pair meet in one equi-join.
    ``account_a`` sorts before ``account_b``.
    """
    receipts = parse_receipts(first_copy_per_id(flat.where(F.col("kind") == KIND_ZAP)))
    directed = (
        receipts.select(zap_sender(F.col("zap_request_json")).alias("payer"), F.col("recipient_pubkey").alias("payee"), "amount_msats")
        .where(F.col("payer").isNotNull() & F.col("payee").isNotNull() & (F.col("payer") != F.col("payee")))
        .groupBy("payer", "payee")
        .agg(
            F.count(F.lit(1)).alias("zaps"),
            F.coalesce(F.try_sum("amount_msats"), F.lit(0).cast("bigint")).alias("msats"),
        )
    )
    forward = directed.where(F.col("payer") < F.col("payee")).select(
        F.col("payer").alias("account_a"), F.col("payee").alias("account_b"),
        F.col("zaps").alias("zaps_a_to_b"), F.col("msats").alias("msats_a_to_b"),
    )
    backward = directed.where(F.col("payer") > F.col("payee")).select(
        F.col("payee").alias("account_a"), F.col("payer").alias("account_b"),
        F.col("zaps").alias("zaps_b_to_a"), F.col("msats").alias("msats_b_to_a"),
    )
    return forward.join(backward, ["account_a", "account_b"])


def creator_income_monthly(flat: DataFrame) -> DataFrame:
    """Monthly zap income per recipient, and how many supporters are new.

    One receipt per event id; amounts are read by tag name, and the supporter is who sent the
    zap request.  Receipts are first added up per recipient, supporter and month, so that even
    a recipient of a third of all zaps is spread over its supporters; the first month of each
    pair tells who is new.
    """
    receipts = parse_receipts(first_copy_per_id(flat.where(F.col("kind") == KIND_ZAP)), named_amount_msats)
    months = receipts.where(F.col("recipient_pubkey").isNotNull()).groupBy(
        "recipient_pubkey", zap_sender(F.col("zap_request_json")).alias("supporter"), F.trunc("received_at", "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("zaps"), F.sum(F.col("amount_msats").cast("decimal(38,0)")).alias("msats"),
          F.count_if(F.col("amount_msats").isNull()).alias("unpriced"))
    first = F.min("month").over(Window.partitionBy("recipient_pubkey", "supporter"))
    known = F.col("supporter").isNotNull()
    return months.withColumn("first", first).groupBy("recipient_pubkey", "month").agg(
        F.sum("zaps").alias("zaps"),
        F.coalesce(F.sum("msats"), F.lit(0)).cast("decimal(38,0)").alias("total_msats"),
        F.sum("unpriced").alias("unpriced"),
        F.count_if(known).alias("supporters"),
        F.count_if(known & (F.col("first") == F.col("month"))).alias("new_supporters"))


def zap_amount_audit(flat: DataFrame) -> DataFrame:
    """Positional versus named zap amount per receipt, with a status.

    Status, first that applies: no_request, no_amount, not_integer, not_second, ok.
    """
    receipts = parse_receipts(first_copy_per_id(flat.where(F.col("kind") == KIND_ZAP)))
    request = F.col("zap_request_json")
    named_text = named_amount_text(request)
    status = (
        F.when(request.isNull() | ~F.coalesce(is_request_with_tags(request), F.lit(False)), "no_request")
        .when(~F.coalesce(has_amount_tag(request), F.lit(False)), "no_amount")
        .when(named_text.isNull() | ~is_integer_text(named_text), "not_integer")
        .when(F.col("amount_msats").isNull(), "not_second")
        .otherwise("ok")
    )
    return receipts.select(
        "event_id",
        F.col("amount_msats").alias("positional_msats"),
        named_amount_msats(request).alias("named_msats"),
        status.alias("status"),
    )


def zap_amount_quantiles(flat: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily median, 90th and 99th percentile of priced zap amounts.

    ``percentile_approx`` keeps a mergeable quantile sketch per day; with
    ``accuracy`` 10,000 the rank error is at most n / 10,000, well inside 1%.
    """
    receipts = parse_receipts(first_copy_per_id(flat.where(F.col("kind") == KIND_ZAP)))
    priced = receipts.where(F.col("amount_msats").isNotNull())
    q = F.percentile_approx("amount_msats", [0.5, 0.9, 0.99], accuracy)
    daily = priced.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("priced"), q.alias("q")
    )
    return daily.select(
        "day",
        "priced",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB).

AS_OF_SQL = "(SELECT max(ingestion_date) FROM relay_events)"

_RECEIPTS_SELECT = """
SELECT id AS event_id, pubkey AS zapper_pubkey, created_at,
  list_filter(tags, lambda t: t[1] = 'p')[1][2] AS recipient_pubkey,
  list_filter(tags, lambda t: t[1] = 'P')[1][2] AS zap_request_event_id,
  list_filter(tags, lambda t: t[1] = 'e')[1][2] AS zapped_event_id,
  list_filter(tags, lambda t: t[1] = 'bolt11')[1][2] AS bolt11_invoice,
  list_filter(tags, lambda t: t[1] = 'description')[1][2] AS zap_request_json,
  content, raw_payload, received_at
FROM src WHERE kind = 9735
"""

_AMOUNT = """
CASE WHEN json_valid(zap_request_json)
      AND regexp_full_match(json_extract_string(zap_request_json, '$.tags[1][1]'), '[+-]?[0-9]+')
     THEN try_cast(json_extract_string(zap_request_json, '$.tags[1][1]') AS BIGINT) END
"""

ZAP_RECEIPTS_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
src AS (SELECT * FROM flat WHERE CAST(received_at AS DATE) >= {AS_OF_SQL} - 30),
r AS ({_RECEIPTS_SELECT})
SELECT event_id, zapper_pubkey, created_at, recipient_pubkey, zap_request_event_id, zapped_event_id,
       bolt11_invoice, zap_request_json, {_AMOUNT} AS amount_msats, content, raw_payload
FROM r
"""

_DISTINCT_RECEIPTS = f"""
d AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, raw_payload) AS rn
  FROM (SELECT *, {_AMOUNT} AS amount_msats FROM r) WHERE event_id IS NOT NULL) WHERE rn = 1)
"""

ZAP_FLOWS_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
src AS (SELECT * FROM flat WHERE CAST(received_at AS DATE) >= {AS_OF_SQL} - 30),
r AS ({_RECEIPTS_SELECT}),
{_DISTINCT_RECEIPTS}
SELECT CAST(created_at AS DATE) AS day, zapper_pubkey, recipient_pubkey, count(*) AS zap_count,
       CAST(sum(amount_msats) AS BIGINT) AS total_msats, count_if(amount_msats IS NULL) AS unpriced_count
FROM d WHERE created_at IS NOT NULL GROUP BY ALL
"""

TOP_ZAP_RECIPIENTS_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
src AS (SELECT * FROM flat WHERE CAST(received_at AS DATE) >= {AS_OF_SQL} - 30),
r AS ({_RECEIPTS_SELECT}),
{_DISTINCT_RECEIPTS}
SELECT recipient_pubkey, count(*) AS zap_count, CAST(coalesce(sum(amount_msats), 0) AS BIGINT) AS total_msats,
       count(DISTINCT zapped_event_id) AS distinct_notes
FROM d WHERE recipient_pubkey IS NOT NULL GROUP BY ALL
ORDER BY total_msats DESC, zap_count DESC, recipient_pubkey ASC LIMIT 100
"""

ZAP_DAILY_TOTALS_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
src AS (SELECT * FROM flat),
r AS ({_RECEIPTS_SELECT}),
{_DISTINCT_RECEIPTS}
SELECT CAST(received_at AS DATE) AS day, count(*) AS receipts,
       CAST(coalesce(sum(amount_msats), 0) AS BIGINT) AS total_msats,
       count(DISTINCT recipient_pubkey) AS recipients, count(DISTINCT zapped_event_id) AS zapped_notes,
       count_if(amount_msats IS NULL) AS unpriced
FROM d GROUP BY ALL
"""

ZAP_RECIPROCITY_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
src AS (SELECT * FROM flat),
r AS ({_RECEIPTS_SELECT}),
{_DISTINCT_RECEIPTS},
p AS (SELECT CASE WHEN json_valid(zap_request_json) AND json_type(zap_request_json, '$.pubkey') = 'VARCHAR'
                  THEN json_extract_string(zap_request_json, '$.pubkey') END AS payer,
             recipient_pubkey AS payee, amount_msats FROM d),
g AS (SELECT payer, payee, count(*) AS zaps, CAST(coalesce(sum(amount_msats), 0) AS BIGINT) AS msats
      FROM p WHERE payer IS NOT NULL AND payee IS NOT NULL AND payer <> payee GROUP BY ALL)
SELECT f.payer AS account_a, f.payee AS account_b, f.zaps AS zaps_a_to_b, f.msats AS msats_a_to_b,
       b.zaps AS zaps_b_to_a, b.msats AS msats_b_to_a
FROM g f JOIN g b ON f.payer = b.payee AND f.payee = b.payer
WHERE f.payer < f.payee
"""

ZAP_AMOUNT_AUDIT_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
src AS (SELECT * FROM flat),
r AS ({_RECEIPTS_SELECT}),
{_DISTINCT_RECEIPTS},
j AS (SELECT *, CASE WHEN json_valid(zap_request_json) THEN CAST(zap_request_json AS JSON) END AS rq FROM d),
a AS (SELECT *,
        json_type(rq) = 'OBJECT' AND json_type(rq, '$.tags') = 'ARRAY' AS has_tags,
        list_filter(json_extract(rq, '$.tags[*]'), lambda t: json_extract_string(t, '$[0]') = 'amount') AS amt
      FROM j),
b AS (SELECT *, CASE WHEN len(amt) > 0 THEN json_extract_string(amt[1], '$[1]') END AS named_text FROM a)
SELECT event_id, amount_msats AS positional_msats,
       CASE WHEN regexp_full_match(named_text, '[+-]?[0-9]+') THEN try_cast(named_text AS BIGINT) END AS named_msats,
       CASE WHEN zap_request_json IS NULL OR NOT coalesce(has_tags, false) THEN 'no_request'
            WHEN coalesce(len(amt), 0) = 0 THEN 'no_amount'
            WHEN named_text IS NULL OR NOT regexp_full_match(named_text, '[+-]?[0-9]+') THEN 'not_integer'
            WHEN amount_msats IS NULL THEN 'not_second'
            ELSE 'ok' END AS status
FROM b
"""

CREATOR_INCOME_MONTHLY_SQL = f"""
WITH named AS ({ZAP_AMOUNT_AUDIT_SQL}), flat AS ({FLAT_EVENTS_SQL}),
src AS (SELECT * FROM flat),
r AS (SELECT id AS event_id, received_at, raw_payload, list_filter(tags, lambda t: t[1] = 'p')[1][2] AS recipient_pubkey,
             list_filter(tags, lambda t: t[1] = 'description')[1][2] AS request
      FROM src WHERE kind = 9735 AND id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, raw_payload) = 1),
z AS (SELECT recipient_pubkey, CAST(date_trunc('month', received_at) AS DATE) AS month, named_msats,
             CASE WHEN json_valid(request) AND json_type(request, '$.pubkey') = 'VARCHAR' THEN json_extract_string(request, '$.pubkey') END AS supporter
      FROM r JOIN named USING (event_id) WHERE recipient_pubkey IS NOT NULL),
f AS (SELECT *, min(month) OVER (PARTITION BY recipient_pubkey, supporter) AS first FROM z)
SELECT recipient_pubkey, month, count(*) AS zaps, coalesce(sum(named_msats), 0) AS total_msats, count(*) FILTER (named_msats IS NULL) AS unpriced,
  count(DISTINCT supporter) AS supporters, count(DISTINCT supporter) FILTER (first = month) AS new_supporters
FROM f GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------------
# Entry points over a folder of tables.


def _flat_and_as_of(spark: SparkSession, tables_dir: str, as_of):
    use_utc(spark)
    raw = read_raw(spark, tables_dir)
    return flatten_events(raw), resolve_as_of(raw, as_of)


def run_zap_receipts(spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int = 30) -> DataFrame:
    flat, as_of = _flat_and_as_of(spark, tables_dir, as_of)
    return zap_receipts(flat, as_of, lookback_days)


def run_zap_flows(spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int = 30) -> DataFrame:
    flat, as_of = _flat_and_as_of(spark, tables_dir, as_of)
    return zap_flows(parse_receipts(received_since(flat, window_start(as_of, lookback_days))))


def run_top_zap_recipients(spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int = 30, limit: int = 100) -> DataFrame:
    flat, as_of = _flat_and_as_of(spark, tables_dir, as_of)
    return top_zap_recipients(parse_receipts(received_since(flat, window_start(as_of, lookback_days))), limit)


def run_zap_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return zap_daily_totals(flatten_events(read_raw(spark, tables_dir)))


def run_zap_amount_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return zap_amount_audit(flatten_events(read_raw(spark, tables_dir)))


def run_creator_income_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return creator_income_monthly(flatten_events(read_raw(spark, tables_dir)))


def run_zap_reciprocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return zap_reciprocity(flatten_events(read_raw(spark, tables_dir)))


def run_zap_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return zap_amount_quantiles(flatten_events(read_raw(spark, tables_dir)))
