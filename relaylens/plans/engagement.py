"""Content engagement: per-note interaction metrics, leaderboards, reach and topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaylens.functions.scores import rounded_ratio
from relaylens.functions.sketches import DEFAULT_LG_K, approx_distinct
from relaylens.functions.zaps import positional_amount_msats, zap_request_json
from relaylens.operators.credits import e_credits
from relaylens.operators.dedup import first_copy_per_id
from relaylens.operators.flatten import flatten_events, received_since, window_start
from relaylens.plans.ingest import FLAT_EVENTS_SQL, recent_events
from relaylens.schemas import KIND_NOTE, KIND_REACTION, KIND_REPOST, KIND_ZAP
from relaylens.session import use_utc
from relaylens.sources.raw import read_raw, resolve_as_of

# Weights of the engagement score: reactions, reposts, replies, zaps, and points per sat.
ENGAGEMENT_WEIGHTS = {"reaction": 1, "repost": 3, "reply": 2, "zap": 1}
POINTS_PER_SAT = 0.1
# Weights of the integer leaderboard score (replies and amounts are ignored).
LEADERBOARD_WEIGHTS = {"reaction": 1, "repost": 3, "zap": 10}

ENGAGEMENT_COLUMNS = [
    "note_id", "author_npub", "author_pubkey", "published_at", "published_date", "content_preview",
    "reaction_count", "unique_reactors", "repost_count", "unique_reposters", "zap_count", "unique_zappers",
    "total_zap_msats", "total_zap_sats", "reply_count", "unique_repliers", "engagement_score",
]

CREDIT_KINDS = {"reaction": KIND_REACTION, "repost": KIND_REPOST, "zap": KIND_ZAP, "reply": KIND_NOTE}


def notes_of(rows: DataFrame, preview_chars: int) -> DataFrame:
    """One row per kind-1 row (a redelivered note gives two), with its preview."""
    return rows.where(F.col("kind") == KIND_NOTE).select(
        F.col("id").alias("note_id"),
        F.col("npub").alias("author_npub"),
        F.col("pubkey").alias("author_pubkey"),
        F.col("created_at").alias("published_at"),
        F.to_date("created_at").alias("published_date"),
        F.left(F.col("content"), F.lit(preview_chars)).alias("content_preview"),
    )


def credit_partials(rows: DataFrame, kinds: dict[str, int], with_amounts: bool) -> DataFrame:
    """Per (credited note, kind, crediting user): number of credits and zapped msats.

    The first of two aggregation steps; it spreads a viral note over its many users
    and combines map-side.  Streaming keeps these rows as its state.
    """
    keep = ["kind", "npub"]
    if with_amounts:
        amount = F.when(F.col("kind") == KIND_ZAP, positional_amount_msats(zap_request_json(F.col("tags"))))
        keep.append(amount.cast("decimal(38,0)").alias("msats"))
    credits = e_credits(rows, kinds.values(), keep)
    per_user_aggs = [F.count(F.lit(1)).alias("n")]
    if with_amounts:
        per_user_aggs.append(F.sum("msats").alias("msats"))
    return credits.groupBy("note_id", "kind", "npub").agg(*per_user_aggs)


def metrics_from_partials(per_user: DataFrame, kinds: dict[str, int], with_amounts: bool) -> DataFrame:
    """Per credited note: credit counts and distinct crediting users per kind (the
    number of non-null users with a credit)."""
    aggs: list[Column] = []
    for label, kind in kinds.items():
        is_kind = F.col("kind") == kind
        aggs.append(F.coalesce(F.sum(F.when(is_kind, F.col("n"))), F.lit(0)).alias(f"{label}_n"))
        aggs.append(F.count_if(is_kind & F.col("npub").isNotNull()).alias(f"{label}_users"))
    if with_amounts:
        aggs.append(F.coalesce(F.sum(F.when(F.col("kind") == KIND_ZAP, F.col("msats"))), F.lit(0)).alias("msats"))
    return per_user.groupBy("note_id").agg(*aggs)


def note_metrics(rows: DataFrame, kinds: dict[str, int], with_amounts: bool) -> DataFrame:
    """Per credited note: credit counts and distinct crediting users per kind."""
    return metrics_from_partials(credit_partials(rows, kinds, with_amounts), kinds, with_amounts)



def engagement_from(notes: DataFrame, metrics: DataFrame) -> DataFrame:
    """Joins note rows with their metrics and scores them.

    Score = reactions + 3 reposts + 2 replies + zaps + 0.1 point per sat, computed
    exactly in ten-thousandths of a point; rows with a score above zero are kept,
    highest first.  Notes without any credit score zero, so the join is inner.
    """
    w = ENGAGEMENT_WEIGHTS
    counts = sum(F.col(f"{k}_n") * F.lit(w[k]) for k in ("reaction", "repost", "reply", "zap"))
    # One point per 10,000 msats (0.1 point per sat).
    units = counts.cast("decimal(38,0)") * F.lit(10000) + F.col("msats")
    joined = notes.join(metrics, "note_id")
    out = joined.where(units > 0).select(
        "note_id", "author_npub", "author_pubkey", "published_at", "published_date", "content_preview",
        F.col("reaction_n").alias("reaction_count"),
        F.col("reaction_users").alias("unique_reactors"),
        F.col("repost_n").alias("repost_count"),
        F.col("repost_users").alias("unique_reposters"),
        F.col("zap_n").alias("zap_count"),
        F.col("zap_users").alias("unique_zappers"),
        F.col("msats").try_cast("bigint").alias("total_zap_msats"),
        rounded_ratio(F.col("msats"), 1000).alias("total_zap_sats"),
        F.col("reply_n").alias("reply_count"),
        F.col("reply_users").alias("unique_repliers"),
        rounded_ratio(units, 10000).alias("engagement_score"),
    )
    return out.orderBy(F.col("engagement_score").desc())


def engagement(rows: DataFrame) -> DataFrame:
    """Per note row: reactions, reposts, zaps with amounts, replies, distinct users, score."""
    return engagement_from(notes_of(rows, 280), note_metrics(rows, CREDIT_KINDS, with_amounts=True))


def content_engagement(flat: DataFrame, as_of, lookback_days: int = 3) -> DataFrame:
    """Engagement of notes that arrived in the window, from interactions that did too.

    Raw rows: a redelivered note appears twice and a redelivered reaction counts
    twice (``content_engagement_dedup`` counts each event once).
    """
    return engagement(received_since(flat, window_start(as_of, lookback_days)))


def content_engagement_dedup(recent: DataFrame) -> DataFrame:
    """Engagement over deduplicated recent events: each event counts once."""
    return engagement(recent)


def top_engaged_notes(flat: DataFrame, as_of, lookback_days: int = 1, limit: int = 100) -> DataFrame:
    """Leaderboard by ``reactions + 3 reposts + 10 zaps`` over the last day of arrivals."""
    rows = received_since(flat, window_start(as_of, lookback_days))
    kinds = {"reaction": KIND_REACTION, "repost": KIND_REPOST, "zap": KIND_ZAP}
    metrics = note_metrics(rows, kinds, with_amounts=False)
    w = LEADERBOARD_WEIGHTS
    score = sum(F.col(f"{k}_n") * F.lit(w[k]) for k in ("reaction", "repost", "zap")).cast("bigint")
    joined = notes_of(rows, 200).join(metrics, "note_id").withColumn("engagement_score", score)
    out = joined.where(F.col("engagement_score") > 0).select(
        "note_id", "author_pubkey", "published_at", "content_preview",
        F.col("reaction_n").alias("reaction_count"),
        F.col("reaction_users").alias("unique_reactors"),
        F.col("repost_n").alias("repost_count"),
        F.col("zap_n").alias("zap_count"),
        "engagement_score",
    )
    order = [F.col("engagement_score").desc(), F.col("note_id").asc(), F.col("published_at").asc_nulls_last()]
    return out.orderBy(*order).limit(limit)


def trending_notes(engagement_rows: DataFrame, as_of, days: int = 1, limit: int = 20) -> DataFrame:
    """The best-scoring notes created in the last ``days``, from content engagement."""
    recent = engagement_rows.where(F.col("published_date") >= window_start(as_of, days))
    order = [F.col("engagement_score").desc(), F.col("note_id").asc(), F.col("published_at").asc_nulls_last()]
    return recent.orderBy(*order).limit(limit).select(
        "note_id", "author_npub", "content_preview", "engagement_score",
        "reaction_count", "repost_count", "zap_count", "total_zap_sats",
    )


def top_authors(engagement_rows: DataFrame, limit: int = 100) -> DataFrame:
    """Authors ranked by the total engagement score of their notes."""
    totals = engagement_rows.where(F.col("author_pubkey").isNotNull()).groupBy("author_pubkey").agg(
        F.count(F.lit(1)).alias("notes"),
        # added up as decimals, so that equal totals tie
        F.sum(F.col("engagement_score").cast("decimal(28,6)")).cast("double").alias("total_score"),
        F.sum("reaction_count").alias("reactions"),
        F.sum("repost_count").alias("reposts"),
        F.sum("reply_count").alias("replies"),
        F.sum("zap_count").alias("zaps"),
        F.sum("total_zap_msats").alias("total_zap_msats"),
    )
    return totals.orderBy(F.col("total_score").desc(), F.col("author_pubkey").asc()).limit(limit)


def author_reach(flat: DataFrame, as_of, lookback_days: int = 3) -> DataFrame:
    """Per author of recent notes: notes, interactions received and distinct users reached.

    Credits are first reduced to (note, user) counts, so a viral note is one row
    per distinct user before it meets the notes.
    """
    rows = first_copy_per_id(received_since(flat, window_start(as_of, lookback_days)), "id", "kind", "npub", "pubkey", "tags")
    notes = rows.where((F.col("kind") == KIND_NOTE) & F.col("pubkey").isNotNull()).select(
        F.col("id").alias("note_id"), F.col("pubkey").alias("author_pubkey")
    )
    credits = e_credits(rows, [KIND_NOTE, KIND_REPOST, KIND_REACTION, KIND_ZAP], ["npub"])
    per_user = credits.groupBy("note_id", "npub").agg(F.count(F.lit(1)).alias("n"))
    received = per_user.join(notes, "note_id").groupBy("author_pubkey", "npub").agg(F.sum("n").alias("n"))
    reach = received.groupBy("author_pubkey").agg(
        F.sum("n").alias("interactions"), F.count("npub").alias("reach")
    )
    counts = notes.groupBy("author_pubkey").agg(F.count(F.lit(1)).alias("notes"))
    out = counts.join(reach, "author_pubkey", "left")
    return out.select(
        "author_pubkey",
        "notes",
        F.coalesce("interactions", F.lit(0)).cast("bigint").alias("interactions"),
        F.coalesce("reach", F.lit(0)).cast("bigint").alias("reach"),
    )


def daily_top_notes(flat: DataFrame, per_day: int = 10) -> DataFrame:
    """For every arrival day, the notes with the highest same-day engagement.

    ``row_number() <= k`` per day lets Spark keep a partial top-k per map task
    before the shuffle, so a busy day never ships all its notes to one task.
    """
    rows = first_copy_per_id(flat, "id", "kind", "received_at", "tags")
    credits = e_credits(rows, [KIND_REACTION, KIND_REPOST, KIND_ZAP], ["kind", F.to_date("received_at").alias("day")])
    counts = credits.groupBy("day", "note_id").agg(
        F.count_if(F.col("kind") == KIND_REACTION).alias("reactions"),
        F.count_if(F.col("kind") == KIND_REPOST).alias("reposts"),
        F.count_if(F.col("kind") == KIND_ZAP).alias("zaps"),
    )
    w = LEADERBOARD_WEIGHTS
    scored = counts.withColumn(
        "score", (F.col("reactions") * w["reaction"] + F.col("reposts") * w["repost"] + F.col("zaps") * w["zap"]).cast("bigint")
    ).where(F.col("score") > 0)
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("score").desc(), F.col("note_id").asc()))
    return scored.withColumn("rank", rank).where(F.col("rank") <= per_day).select(
        "day", "note_id", "reactions", "reposts", "zaps", "score", F.col("rank").cast("int").alias("rank")
    )


def orphan_references(flat: DataFrame) -> DataFrame:
    """Notes that interactions point at but that never appear in the log.

    Credits are counted per (target, kind) first; the anti-join then meets one row
    per target instead of every credit.
    """
    credits = e_credits(flat, [KIND_NOTE, KIND_REPOST, KIND_REACTION, KIND_ZAP], ["kind", "received_at"])
    per_target = credits.groupBy(F.col("note_id").alias("target_note_id"), "kind").agg(
        F.count(F.lit(1)).alias("credits"), F.min("received_at").alias("first_received")
    )
    known = flat.where((F.col("kind") == KIND_NOTE) & F.col("id").isNotNull()).select(
        F.col("id").alias("target_note_id")
    ).distinct()
    return per_target.join(known, "target_note_id", "left_anti")


def approx_unique_reactors(flat: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per reacted note: exact reaction credits and a sketched count of distinct reactors."""
    credits = e_credits(flat, [KIND_REACTION], ["npub"])
    return credits.groupBy("note_id").agg(
        F.count(F.lit(1)).alias("reactions"),
        approx_distinct("npub", lg_k).alias("est_reactors"),
    )


def _hashtag_uses(flat: DataFrame) -> DataFrame:
    notes = first_copy_per_id(flat.where(F.col("kind") == KIND_NOTE), "id", "npub", "pubkey", "received_at", "tags")
    topics = F.filter(F.col("tags"), lambda t: (F.get(t, 0) == F.lit("t")) & F.get(t, 1).isNotNull())
    exploded = notes.select("id", "npub", "pubkey", "received_at", F.explode(topics).alias("tag"))
    hashtag = F.lower(F.regexp_replace(F.get("tag", 1), r"^\s+|\s+$", ""))
    return exploded.withColumn("hashtag", hashtag).where(F.col("hashtag") != "")


def hashtag_trends(flat: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` topic tags per arrival day by number of notes, case-insensitively."""
    uses = _hashtag_uses(flat)
    per_day = uses.groupBy(F.to_date("received_at").alias("day"), "hashtag").agg(
        F.count_distinct("id").alias("notes"),
        F.count_distinct(F.coalesce("pubkey", "npub")).alias("authors"),
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("notes").desc(), F.col("hashtag").asc()))
    return per_day.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)


def approx_top_hashtags(flat: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Heavy-hitter topic tags: every tag with at least ``min_share`` of all uses.

    Uses are counted exactly with a map-side-combined group-by (well inside the
    allowed error); the share threshold compares with the total as a scalar
    subquery, so nothing passes through the driver.
    """
    uses = _hashtag_uses(flat)
    counts = uses.groupBy("hashtag").agg(F.count(F.lit(1)).alias("est_uses"))
    total = uses.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_uses") >= F.lit(min_share) * total)


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB).

AS_OF_SQL = "(SELECT max(ingestion_date) FROM relay_events)"

_ZAP_AMOUNT_SQL = """
CASE WHEN kind = 9735 AND json_valid(list_filter(tags, lambda t: t[1] = 'description')[1][2])
     AND regexp_full_match(json_extract_string(list_filter(tags, lambda t: t[1] = 'description')[1][2], '$.tags[1][1]'), '[+-]?[0-9]+')
     THEN try_cast(json_extract_string(list_filter(tags, lambda t: t[1] = 'description')[1][2], '$.tags[1][1]') AS BIGINT) END
"""


def _engagement_sql(src: str) -> str:
    return f"""
notes AS (SELECT id AS note_id, npub AS author_npub, pubkey AS author_pubkey, created_at AS published_at,
                 CAST(created_at AS DATE) AS published_date, left(content, 280) AS content_preview
          FROM {src} WHERE kind = 1),
cr AS (SELECT kind, npub, {_ZAP_AMOUNT_SQL} AS msats, t[2] AS note_id
       FROM (SELECT *, unnest(tags) AS t FROM {src} WHERE kind IN (1, 6, 7, 9735))
       WHERE t[1] = 'e' AND t[2] IS NOT NULL),
m AS (SELECT note_id,
        count_if(kind = 7) AS r, count(DISTINCT CASE WHEN kind = 7 THEN npub END) AS ur,
        count_if(kind = 6) AS p, count(DISTINCT CASE WHEN kind = 6 THEN npub END) AS up,
        count_if(kind = 9735) AS z, count(DISTINCT CASE WHEN kind = 9735 THEN npub END) AS uz,
        coalesce(sum(CASE WHEN kind = 9735 THEN msats END), 0) AS ms,
        count_if(kind = 1) AS y, count(DISTINCT CASE WHEN kind = 1 THEN npub END) AS uy
      FROM cr GROUP BY note_id),
s AS (SELECT notes.*, m.*, (r + 3 * p + 2 * y + z) * 10000 + ms AS units FROM notes JOIN m USING (note_id))
SELECT note_id, author_npub, author_pubkey, published_at, published_date, content_preview,
  CAST(r AS BIGINT) AS reaction_count, ur AS unique_reactors, CAST(p AS BIGINT) AS repost_count,
  up AS unique_reposters, CAST(z AS BIGINT) AS zap_count, uz AS unique_zappers,
  CAST(ms AS BIGINT) AS total_zap_msats, sign(ms) * ((abs(ms) + 5) // 10) / 100.0 AS total_zap_sats,
  CAST(y AS BIGINT) AS reply_count, uy AS unique_repliers,
  sign(units) * ((abs(units) + 50) // 100) / 100.0 AS engagement_score
FROM s WHERE units > 0
"""


CONTENT_ENGAGEMENT_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
w AS (SELECT * FROM flat WHERE CAST(received_at AS DATE) >= {AS_OF_SQL} - 3),
{_engagement_sql("w")}
"""

CONTENT_ENGAGEMENT_DEDUP_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
w AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id
                                     ORDER BY ingestion_date DESC, received_at DESC, raw_payload DESC) AS rn
        FROM flat WHERE ingestion_date >= {AS_OF_SQL} - 3) WHERE rn = 1),
{_engagement_sql("w")}
"""

TRENDING_NOTES_SQL = f"""
WITH ce AS ({CONTENT_ENGAGEMENT_SQL})
SELECT note_id, author_npub, content_preview, engagement_score, reaction_count, repost_count, zap_count,
       total_zap_sats
FROM ce WHERE published_date >= {AS_OF_SQL} - 1
ORDER BY engagement_score DESC, note_id ASC, published_at ASC NULLS LAST LIMIT 20
"""

TOP_AUTHORS_SQL = f"""
WITH ce AS ({CONTENT_ENGAGEMENT_DEDUP_SQL})
SELECT author_pubkey, count(*) AS notes, sum(engagement_score) AS total_score,
       CAST(sum(reaction_count) AS BIGINT) AS reactions, CAST(sum(repost_count) AS BIGINT) AS reposts,
       CAST(sum(reply_count) AS BIGINT) AS replies, CAST(sum(zap_count) AS BIGINT) AS zaps,
       CAST(sum(total_zap_msats) AS BIGINT) AS total_zap_msats
FROM ce WHERE author_pubkey IS NOT NULL GROUP BY author_pubkey
ORDER BY total_score DESC, author_pubkey ASC LIMIT 100
"""

TOP_ENGAGED_NOTES_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
w AS (SELECT * FROM flat WHERE CAST(received_at AS DATE) >= {AS_OF_SQL} - 1),
cr AS (SELECT kind, npub, t[2] AS note_id
       FROM (SELECT *, unnest(tags) AS t FROM w WHERE kind IN (6, 7, 9735))
       WHERE t[1] = 'e' AND t[2] IS NOT NULL),
m AS (SELECT note_id, count_if(kind = 7) AS r, count(DISTINCT CASE WHEN kind = 7 THEN npub END) AS ur,
             count_if(kind = 6) AS p, count_if(kind = 9735) AS z FROM cr GROUP BY note_id)
SELECT id AS note_id, pubkey AS author_pubkey, created_at AS published_at, left(content, 200) AS content_preview,
       CAST(r AS BIGINT) AS reaction_count, ur AS unique_reactors, CAST(p AS BIGINT) AS repost_count,
       CAST(z AS BIGINT) AS zap_count, CAST(r + 3 * p + 10 * z AS BIGINT) AS engagement_score
FROM w JOIN m ON w.id = m.note_id
WHERE w.kind = 1 AND r + 3 * p + 10 * z > 0
ORDER BY engagement_score DESC, note_id ASC, published_at ASC NULLS LAST LIMIT 100
"""

_FIRST_COPY = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, raw_payload) AS rn
  FROM flat WHERE id IS NOT NULL) WHERE rn = 1
"""

AUTHOR_REACH_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
d AS ({_FIRST_COPY.replace("FROM flat WHERE", "FROM flat WHERE CAST(received_at AS DATE) >= " + AS_OF_SQL + " - 3 AND")}),
notes AS (SELECT id AS note_id, pubkey AS author_pubkey FROM d WHERE kind = 1 AND pubkey IS NOT NULL),
cr AS (SELECT npub, t[2] AS note_id FROM (SELECT *, unnest(tags) AS t FROM d WHERE kind IN (1, 6, 7, 9735))
       WHERE t[1] = 'e' AND t[2] IS NOT NULL)
SELECT n.author_pubkey, n.notes, coalesce(c.interactions, 0) AS interactions, coalesce(c.reach, 0) AS reach
FROM (SELECT author_pubkey, count(*) AS notes FROM notes GROUP BY 1) n
LEFT JOIN (SELECT author_pubkey, count(*) AS interactions, count(DISTINCT npub) AS reach
           FROM cr JOIN notes USING (note_id) GROUP BY 1) c USING (author_pubkey)
"""

DAILY_TOP_NOTES_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
d AS ({_FIRST_COPY}),
cr AS (SELECT kind, CAST(received_at AS DATE) AS day, t[2] AS note_id
       FROM (SELECT *, unnest(tags) AS t FROM d WHERE kind IN (6, 7, 9735)) WHERE t[1] = 'e' AND t[2] IS NOT NULL),
c AS (SELECT day, note_id, count_if(kind = 7) AS reactions, count_if(kind = 6) AS reposts,
             count_if(kind = 9735) AS zaps FROM cr GROUP BY ALL),
s AS (SELECT *, reactions + 3 * reposts + 10 * zaps AS score FROM c)
SELECT * FROM (
  SELECT day, note_id, CAST(reactions AS BIGINT) AS reactions, CAST(reposts AS BIGINT) AS reposts,
         CAST(zaps AS BIGINT) AS zaps, CAST(score AS BIGINT) AS score,
         CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, note_id ASC) AS INTEGER) AS rank
  FROM s WHERE score > 0) WHERE rank <= 10
"""

ORPHAN_REFERENCES_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
cr AS (SELECT kind, received_at, t[2] AS note_id
       FROM (SELECT *, unnest(tags) AS t FROM flat WHERE kind IN (1, 6, 7, 9735)) WHERE t[1] = 'e' AND t[2] IS NOT NULL)
SELECT note_id AS target_note_id, kind, count(*) AS credits, min(received_at) AS first_received
FROM cr WHERE note_id NOT IN (SELECT id FROM flat WHERE kind = 1 AND id IS NOT NULL)
GROUP BY ALL
"""

HASHTAG_TRENDS_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
d AS ({_FIRST_COPY}),
u AS (SELECT id, npub, pubkey, received_at, lower(regexp_replace(t[2], '^\\s+|\\s+$', '', 'g')) AS hashtag
      FROM (SELECT *, unnest(tags) AS t FROM d WHERE kind = 1) WHERE t[1] = 't' AND t[2] IS NOT NULL),
c AS (SELECT CAST(received_at AS DATE) AS day, hashtag, count(DISTINCT id) AS notes,
             count(DISTINCT coalesce(pubkey, npub)) AS authors FROM u WHERE hashtag <> '' GROUP BY ALL)
SELECT * FROM (
  SELECT day, hashtag, notes, authors,
         CAST(row_number() OVER (PARTITION BY day ORDER BY notes DESC, hashtag ASC) AS INTEGER) AS rank FROM c)
WHERE rank <= 10
"""


# ---------------------------------------------------------------------------------
# Entry points over a folder of tables.


def _flat_and_as_of(spark: SparkSession, tables_dir: str, as_of):
    use_utc(spark)
    raw = read_raw(spark, tables_dir)
    return flatten_events(raw), resolve_as_of(raw, as_of)


def run_content_engagement(spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int = 3) -> DataFrame:
    flat, as_of = _flat_and_as_of(spark, tables_dir, as_of)
    return content_engagement(flat, as_of, lookback_days)


def run_content_engagement_dedup(spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int = 3) -> DataFrame:
    flat, as_of = _flat_and_as_of(spark, tables_dir, as_of)
    return content_engagement_dedup(recent_events(flat, as_of, lookback_days))


def run_top_engaged_notes(spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int = 1, limit: int = 100) -> DataFrame:
    flat, as_of = _flat_and_as_of(spark, tables_dir, as_of)
    return top_engaged_notes(flat, as_of, lookback_days, limit)


def run_trending_notes(spark: SparkSession, tables_dir: str, as_of=None, days: int = 1, limit: int = 20) -> DataFrame:
    flat, as_of = _flat_and_as_of(spark, tables_dir, as_of)
    return trending_notes(content_engagement(flat, as_of), as_of, days, limit)


def run_top_authors(spark: SparkSession, tables_dir: str, as_of=None, limit: int = 100) -> DataFrame:
    flat, as_of = _flat_and_as_of(spark, tables_dir, as_of)
    return top_authors(content_engagement_dedup(recent_events(flat, as_of)), limit)


def run_author_reach(spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int = 3) -> DataFrame:
    flat, as_of = _flat_and_as_of(spark, tables_dir, as_of)
    return author_reach(flat, as_of, lookback_days)


def run_daily_top_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return daily_top_notes(flatten_events(read_raw(spark, tables_dir)))


def run_orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return orphan_references(flatten_events(read_raw(spark, tables_dir)))


def run_approx_unique_reactors(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return approx_unique_reactors(flatten_events(read_raw(spark, tables_dir)))


def run_hashtag_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return hashtag_trends(flatten_events(read_raw(spark, tables_dir)))


def run_approx_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return approx_top_hashtags(flatten_events(read_raw(spark, tables_dir)))
