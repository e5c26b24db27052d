"""Network and user activity: daily statistics, per-user activity, active-user trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaylens.functions.sketches import DEFAULT_LG_K, approx_distinct
from relaylens.operators.flatten import flatten_events, received_since, window_start
from relaylens.plans.ingest import FLAT_EVENTS_SQL, recent_events
from relaylens.schemas import (
    KIND_CONTACTS,
    KIND_NOTE,
    KIND_PROFILE,
    KIND_REACTION,
    KIND_REPOST,
    KIND_ZAP,
)
from relaylens.session import use_utc
from relaylens.sources.raw import read_kinds, read_raw, resolve_as_of

# Kinds that count as user activity, with their weight in the activity score.
ACTIVITY_WEIGHTS = {
    KIND_NOTE: 2,
    KIND_REACTION: 1,
    KIND_REPOST: 3,
    KIND_ZAP: 5,
    KIND_PROFILE: 1,
    KIND_CONTACTS: 1,
}

ACTIVITY_COUNTS = [
    ("notes_published", KIND_NOTE),
    ("reactions_sent", KIND_REACTION),
    ("reposts_made", KIND_REPOST),
    ("zaps_sent_count", KIND_ZAP),
    ("profile_updates", KIND_PROFILE),
    ("contact_list_updates", KIND_CONTACTS),
]

NETWORK_COUNTS = [
    ("profile_updates", KIND_PROFILE),
    ("notes_published", KIND_NOTE),
    ("contact_list_updates", KIND_CONTACTS),
    ("reposts", KIND_REPOST),
    ("reactions", KIND_REACTION),
    ("zaps", KIND_ZAP),
]

NETWORK_DISTINCTS = [
    ("unique_profile_updates", KIND_PROFILE),
    ("unique_note_authors", KIND_NOTE),
    ("unique_contact_updaters", KIND_CONTACTS),
    ("unique_reactors", KIND_REACTION),
    ("unique_zappers", KIND_ZAP),
]

NETWORK_COLUMNS = (
    ["activity_date"]
    + [n for n, _ in NETWORK_COUNTS]
    + ["total_events"]
    + [n for n, _ in NETWORK_DISTINCTS]
    + ["daily_active_users", "total_zap_events"]
)


def _kind_is(kind: int) -> Column:
    return F.col("kind") == F.lit(kind)


def network_partials(rows: DataFrame, day: Column | None = None) -> DataFrame:
    """Per (arrival day, npub): counts per tracked kind and of all rows.

    The first of the two aggregation steps of the daily statistics; it combines
    map-side, so a spam account becomes one row per map task.  Streaming keeps
    these rows as its state.
    """
    day = F.to_date("received_at") if day is None else day
    return rows.groupBy(day.alias("activity_date"), F.col("npub")).agg(
        *[F.count_if(_kind_is(k)).alias(f"c{k}") for k in sorted({k for _, k in NETWORK_COUNTS})],
        F.count(F.lit(1)).alias("c_all"),
    )


def network_from_partials(per_user: DataFrame) -> DataFrame:
    """Per day from the per-user partials: a user counts for a kind when their count
    is above zero, and towards daily active users when the user is known."""
    has_user = F.col("npub").isNotNull()
    out = per_user.groupBy("activity_date").agg(
        *[F.sum(f"c{k}").alias(name) for name, k in NETWORK_COUNTS],
        F.sum("c_all").alias("total_events"),
        *[F.count_if(has_user & (F.col(f"c{k}") > 0)).alias(name) for name, k in NETWORK_DISTINCTS],
        F.count_if(has_user).alias("daily_active_users"),
    )
    return out.withColumn("total_zap_events", F.col("zaps")).select(*NETWORK_COLUMNS)


def daily_network_stats(rows: DataFrame) -> DataFrame:
    """Per arrival day: events per kind, distinct ``npub`` per kind, daily active users.

    Two aggregation steps instead of six ``count(distinct)``: first per (day, npub)
    with per-kind counts, then per day.  This avoids the row-multiplying expand of
    several distinct aggregates.
    """
    return network_from_partials(network_partials(rows))


def network_daily_stats(flat: DataFrame, as_of, lookback_days: int = 3) -> DataFrame:
    """Daily network statistics for arrivals in the lookback window, newest day first."""
    rows = received_since(flat, window_start(as_of, lookback_days))
    return daily_network_stats(rows).orderBy(F.col("activity_date").desc())


def activity_partials(rows: DataFrame) -> DataFrame:
    """Per (user, creation day) counts of the six tracked kinds; the user is
    ``coalesce(npub, pubkey)``.  Streaming keeps these rows as its state."""
    tracked = rows.where(F.col("kind").isin(list(ACTIVITY_WEIGHTS)))
    return tracked.groupBy(
        F.coalesce("npub", "pubkey").alias("npub"), F.to_date("created_at").alias("activity_date")
    ).agg(*[F.count_if(_kind_is(k)).alias(name) for name, k in ACTIVITY_COUNTS])


def activity_from_partials(grouped: DataFrame) -> DataFrame:
    """Adds the weighted score; a null user or day keeps its row with zero counts."""
    keyed = F.col("npub").isNotNull() & F.col("activity_date").isNotNull()
    zeroed = [F.when(keyed, F.col(name)).otherwise(F.lit(0).cast("bigint")).alias(name) for name, _ in ACTIVITY_COUNTS]
    out = grouped.select("npub", "activity_date", *zeroed)
    score = sum(F.col(name) * F.lit(ACTIVITY_WEIGHTS[k]) for name, k in ACTIVITY_COUNTS)
    return out.withColumn("activity_score", score.cast("bigint"))


def activity_counts(rows: DataFrame) -> DataFrame:
    """Per (user, creation day) counts of the six tracked kinds and the weighted score.

    A null user or day still yields its (null-keyed) row, with every count and the
    score forced to 0, so the data tests can see it.
    """
    return activity_from_partials(activity_partials(rows))


def user_activity(flat: DataFrame, as_of, lookback_days: int = 3) -> DataFrame:
    """Per-user daily activity for events that arrived in the lookback window.

    The window is on arrival; the grouping day is the creation day, so late events
    land on old days.  Redeliveries count again (see ``user_activity_dedup``).
    """
    return activity_counts(received_since(flat, window_start(as_of, lookback_days)))


def user_activity_dedup(recent: DataFrame) -> DataFrame:
    """User activity over deduplicated recent events, so a redelivery counts once."""
    return activity_counts(recent)


def top_active_users(activity: DataFrame, as_of, days: int = 7, limit: int = 10) -> DataFrame:
    """The most active users of the last ``days`` by summed activity score."""
    recent = activity.where(F.col("activity_date") >= window_start(as_of, days))
    totals = recent.groupBy("npub").agg(
        F.sum("activity_score").alias("total_activity_score"),
        F.sum("notes_published").alias("total_notes"),
        F.sum("zaps_sent_count").alias("total_zaps"),
    )
    return totals.orderBy(F.col("total_activity_score").desc(), F.col("npub").asc_nulls_last()).limit(limit)


def dau_trend(activity: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Distinct active users per creation day over the last ``days``, newest first.

    Activity rows are unique per (npub, day), so counting non-null npub is exact.
    """
    recent = activity.where(F.col("activity_date").isNotNull() & (F.col("activity_date") >= window_start(as_of, days)))
    return recent.groupBy("activity_date").agg(F.count("npub").alias("dau")).orderBy(F.col("activity_date").desc())


def kind_daily_counts(flat: DataFrame, kinds: DataFrame) -> DataFrame:
    """Deliveries, distinct events and distinct authors per ingestion day and kind."""
    counts = flat.groupBy("ingestion_date", "kind").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("id").alias("events"),
        F.count_distinct(F.coalesce("pubkey", "npub")).alias("authors"),
    )
    lookup = kinds.select("kind", "kind_name").dropDuplicates(["kind"])
    joined = counts.join(lookup, "kind", "left")
    return joined.select("ingestion_date", "kind", "kind_name", "deliveries", "events", "authors")


def _user_days(flat: DataFrame, day: Column) -> DataFrame:
    user = F.coalesce("npub", "pubkey")
    return flat.where(user.isNotNull()).select(user.alias("user"), day.alias("day")).distinct()


def rolling_active_users(flat: DataFrame) -> DataFrame:
    """Daily, 7-day and 30-day distinct active users for every arrival day of the log.

    Exact without a per-day fan-out: each user's active days, ordered, give
    non-overlapping coverage intervals ``[day, min(day + W, next active day))``.
    Counting intervals that cover a day is a +1/-1 difference per interval end,
    summed per day and accumulated over the calendar (one row per day).
    """
    pairs = _user_days(flat, F.to_date("received_at"))
    nxt = F.lead("day").over(Window.partitionBy("user").orderBy("day"))
    pairs = pairs.withColumn("next_day", nxt)

    def interval_ends(width: int, name: str) -> list[Column]:
        end = F.least(F.date_add("day", width), F.coalesce("next_day", F.date_add("day", width)))
        return [
            F.struct(F.col("day").alias("d"), F.lit(name).alias("metric"), F.lit(1).alias("v")),
            F.struct(end.alias("d"), F.lit(name).alias("metric"), F.lit(-1).alias("v")),
        ]

    # All three widths from one pass over the (user, day) pairs.
    ends = interval_ends(1, "dau") + interval_ends(7, "wau") + interval_ends(30, "mau")
    deltas = pairs.select(F.explode(F.array(*ends)).alias("e")).select(
        F.col("e.d").alias("day"), F.col("e.metric").alias("metric"), F.col("e.v").alias("v")
    )
    per_day = deltas.groupBy("day").pivot("metric", ["dau", "wau", "mau"]).agg(F.sum("v"))
    span = flat.agg(F.min(F.to_date("received_at")).alias("lo"), F.max(F.to_date("received_at")).alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    # A running sum over the calendar: one row per day, so the single window partition stays small.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = calendar.join(per_day, "day", "left")
    return joined.select(
        "day",
        *[F.sum(F.coalesce(F.col(m), F.lit(0))).over(running).cast("bigint").alias(m) for m in ("dau", "wau", "mau")],
    )


def user_cohort_retention(flat: DataFrame) -> DataFrame:
    """Weekly retention: users first seen in a week, and how many are active later.

    Weeks start on Monday (``date_trunc('week')``).  The (user, week) pairs are
    distinct before any per-user step, so even a very active user is one row per week.
    """
    pairs = _user_days(flat, F.date_trunc("week", "received_at").cast("date"))
    cohort = pairs.withColumn("cohort_week", F.min("day").over(Window.partitionBy("user")))
    sizes = cohort.groupBy("cohort_week").agg(F.count_distinct("user").alias("cohort_size"))
    active = cohort.groupBy(
        "cohort_week", (F.datediff("day", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    out = active.join(sizes, "cohort_week")
    return out.select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def growth_accounting_weekly(flat: DataFrame) -> DataFrame:
    """Explains each week's active users: new, retained from the week before, returning after a break, or lost.

    A user's active weeks (Mondays) are gathered once, a set bounded by the calendar, and
    each week then only looks at its neighbours in that list.  Weeks without anyone appear too.
    """
    user, week = F.coalesce("npub", "pubkey"), F.date_trunc("week", "received_at").cast("date")
    weeks = flat.where(user.isNotNull()).groupBy(user.alias("user")).agg(F.sort_array(F.collect_set(week)).alias("weeks"))
    active = weeks.select(F.posexplode("weeks").alias("i", "week"), "weeks")
    before, after = F.get("weeks", F.col("i") - 1), F.get("weeks", F.col("i") + 1)
    since = F.datediff("week", before)
    steps = active.select("week", before.isNull().alias("new"), (since == 7).alias("retained"), (since > 7).alias("returning"),
                          (after.isNull() | (F.datediff(after, "week") > 7)).alias("leaves"))
    names = ["new", "retained", "returning"]
    counts = steps.groupBy("week").agg(
        F.count(F.lit(1)).alias("active_users"), *[F.count_if(n).alias(f"{n}_users") for n in names], F.count_if("leaves").alias("leaves"))
    lost = counts.select(F.date_add("week", 7).alias("week"), F.col("leaves").alias("lost_users"))
    calendar = counts.agg(F.min("week").alias("lo"), F.max("week").alias("hi")).where("lo is not null").select(
        F.explode(F.expr("sequence(lo, hi, interval 7 days)")).alias("week"))
    joined = calendar.join(counts.drop("leaves"), "week", "left").join(lost, "week", "left")
    return joined.select("week", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["active_users", *[f"{n}_users" for n in names], "lost_users"]])


def approx_daily_active_users(flat: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Deliveries and a sketched estimate of distinct users per arrival day; rows without user don't count.

    Sketches merge map-side, so cost does not depend on how skewed the users are.
    """
    user = F.coalesce("npub", "pubkey")
    return flat.where(user.isNotNull()).groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        approx_distinct(user, lg_k).alias("est_users"),
    )


def approx_network_daily_stats(flat: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Whole-log daily network statistics with exact counts and sketched distinct users."""

    def est(kind: int | None) -> Column:
        value = F.col("npub") if kind is None else F.when(_kind_is(kind), F.col("npub"))
        return approx_distinct(value, lg_k)

    return flat.groupBy(F.to_date("received_at").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(_kind_is(KIND_NOTE)).alias("notes_published"),
        F.count_if(_kind_is(KIND_REACTION)).alias("reactions"),
        F.count_if(_kind_is(KIND_ZAP)).alias("zaps"),
        est(KIND_NOTE).alias("est_note_authors"),
        est(KIND_REACTION).alias("est_reactors"),
        est(KIND_ZAP).alias("est_zappers"),
        est(None).alias("est_daily_active_users"),
    )


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the exact jobs, over views named after the tables.

AS_OF_SQL = "(SELECT max(ingestion_date) FROM relay_events)"

NETWORK_DAILY_STATS_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL})
SELECT CAST(received_at AS DATE) AS activity_date,
  CAST(count_if(kind = 0) AS BIGINT) AS profile_updates,
  CAST(count_if(kind = 1) AS BIGINT) AS notes_published,
  CAST(count_if(kind = 3) AS BIGINT) AS contact_list_updates,
  CAST(count_if(kind = 6) AS BIGINT) AS reposts,
  CAST(count_if(kind = 7) AS BIGINT) AS reactions,
  CAST(count_if(kind = 9735) AS BIGINT) AS zaps,
  CAST(count(*) AS BIGINT) AS total_events,
  count(DISTINCT CASE WHEN kind = 0 THEN npub END) AS unique_profile_updates,
  count(DISTINCT CASE WHEN kind = 1 THEN npub END) AS unique_note_authors,
  count(DISTINCT CASE WHEN kind = 3 THEN npub END) AS unique_contact_updaters,
  count(DISTINCT CASE WHEN kind = 7 THEN npub END) AS unique_reactors,
  count(DISTINCT CASE WHEN kind = 9735 THEN npub END) AS unique_zappers,
  count(DISTINCT npub) AS daily_active_users,
  CAST(count_if(kind = 9735) AS BIGINT) AS total_zap_events
FROM flat
WHERE CAST(received_at AS DATE) >= {AS_OF_SQL} - 3
GROUP BY 1 ORDER BY 1 DESC
"""

_ACTIVITY_SELECT = """
SELECT coalesce(npub, pubkey) AS npub, CAST(created_at AS DATE) AS activity_date,
  CAST(count_if(kind = 1) AS BIGINT) AS n1, CAST(count_if(kind = 7) AS BIGINT) AS n7,
  CAST(count_if(kind = 6) AS BIGINT) AS n6, CAST(count_if(kind = 9735) AS BIGINT) AS n9735,
  CAST(count_if(kind = 0) AS BIGINT) AS n0, CAST(count_if(kind = 3) AS BIGINT) AS n3
FROM src WHERE kind IN (0, 1, 3, 6, 7, 9735) GROUP BY 1, 2
"""

_ACTIVITY_OUTER = """
SELECT npub, activity_date,
  CASE WHEN k THEN n1 ELSE 0 END AS notes_published,
  CASE WHEN k THEN n7 ELSE 0 END AS reactions_sent,
  CASE WHEN k THEN n6 ELSE 0 END AS reposts_made,
  CASE WHEN k THEN n9735 ELSE 0 END AS zaps_sent_count,
  CASE WHEN k THEN n0 ELSE 0 END AS profile_updates,
  CASE WHEN k THEN n3 ELSE 0 END AS contact_list_updates,
  CASE WHEN k THEN 2 * n1 + n7 + 3 * n6 + 5 * n9735 + n0 + n3 ELSE 0 END AS activity_score
FROM (SELECT *, npub IS NOT NULL AND activity_date IS NOT NULL AS k FROM agg)
"""

USER_ACTIVITY_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
src AS (SELECT * FROM flat WHERE CAST(received_at AS DATE) >= {AS_OF_SQL} - 3),
agg AS ({_ACTIVITY_SELECT})
{_ACTIVITY_OUTER}
"""

USER_ACTIVITY_DEDUP_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
src AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
                                 ORDER BY ingestion_date DESC, received_at DESC, raw_payload DESC) AS rn
    FROM flat WHERE ingestion_date >= {AS_OF_SQL} - 3) WHERE rn = 1),
agg AS ({_ACTIVITY_SELECT})
{_ACTIVITY_OUTER}
"""

TOP_ACTIVE_USERS_SQL = f"""
WITH ua AS ({USER_ACTIVITY_SQL})
SELECT npub, CAST(sum(activity_score) AS BIGINT) AS total_activity_score,
       CAST(sum(notes_published) AS BIGINT) AS total_notes, CAST(sum(zaps_sent_count) AS BIGINT) AS total_zaps
FROM ua WHERE activity_date >= {AS_OF_SQL} - 7
GROUP BY npub ORDER BY total_activity_score DESC, npub ASC NULLS LAST LIMIT 10
"""

DAU_TREND_SQL = f"""
WITH ua AS ({USER_ACTIVITY_SQL})
SELECT activity_date, count(DISTINCT npub) AS dau FROM ua
WHERE activity_date IS NOT NULL AND activity_date >= {AS_OF_SQL} - 30
GROUP BY 1 ORDER BY 1 DESC
"""

KIND_DAILY_COUNTS_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL})
SELECT f.ingestion_date, f.kind, k.kind_name, f.deliveries, f.events, f.authors FROM (
  SELECT ingestion_date, kind, count(*) AS deliveries, count(DISTINCT id) AS events,
         count(DISTINCT coalesce(pubkey, npub)) AS authors
  FROM flat GROUP BY ALL) f
LEFT JOIN event_kinds k ON f.kind = k.kind
"""

ROLLING_ACTIVE_USERS_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
ud AS (SELECT DISTINCT coalesce(npub, pubkey) AS u, CAST(received_at AS DATE) AS d FROM flat
       WHERE coalesce(npub, pubkey) IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(CAST(received_at AS DATE)), max(CAST(received_at AS DATE)),
                                           INTERVAL 1 DAY)) AS DATE) AS day FROM flat)
SELECT day,
  (SELECT count(DISTINCT u) FROM ud WHERE d = day) AS dau,
  (SELECT count(DISTINCT u) FROM ud WHERE d BETWEEN day - 6 AND day) AS wau,
  (SELECT count(DISTINCT u) FROM ud WHERE d BETWEEN day - 29 AND day) AS mau
FROM cal
"""

GROWTH_ACCOUNTING_WEEKLY_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
a AS (SELECT DISTINCT coalesce(npub, pubkey) AS u, CAST(date_trunc('week', received_at) AS DATE) AS w FROM flat WHERE coalesce(npub, pubkey) IS NOT NULL),
c AS (SELECT CAST(unnest(generate_series((SELECT min(w) FROM a), (SELECT max(w) FROM a), INTERVAL 7 DAY)) AS DATE) AS week)
SELECT week, (SELECT count(*) FROM a WHERE w = week) AS active_users,
  (SELECT count(*) FROM a WHERE w = week AND NOT EXISTS (SELECT 1 FROM a b WHERE b.u = a.u AND b.w < week)) AS new_users,
  (SELECT count(*) FROM a WHERE w = week AND EXISTS (SELECT 1 FROM a b WHERE b.u = a.u AND b.w = week - 7)) AS retained_users,
  (SELECT count(*) FROM a WHERE w = week AND EXISTS (SELECT 1 FROM a b WHERE b.u = a.u AND b.w < week)
                            AND NOT EXISTS (SELECT 1 FROM a b WHERE b.u = a.u AND b.w = week - 7)) AS returning_users,
  (SELECT count(*) FROM a WHERE w = week - 7 AND NOT EXISTS (SELECT 1 FROM a b WHERE b.u = a.u AND b.w = week)) AS lost_users
FROM c
"""

USER_COHORT_RETENTION_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
uw AS (SELECT DISTINCT coalesce(npub, pubkey) AS u, CAST(date_trunc('week', received_at) AS DATE) AS w FROM flat
       WHERE coalesce(npub, pubkey) IS NOT NULL),
c AS (SELECT u, min(w) AS cw FROM uw GROUP BY u),
sz AS (SELECT cw, count(*) AS n FROM c GROUP BY cw)
SELECT c.cw AS cohort_week, CAST(datediff('day', c.cw, uw.w) // 7 AS INTEGER) AS week_offset, sz.n AS cohort_size,
       count(*) AS active_users, count(*) / sz.n AS retention
FROM uw JOIN c USING (u) JOIN sz ON sz.cw = c.cw
GROUP BY c.cw, week_offset, sz.n
"""


# ---------------------------------------------------------------------------------
# Entry points over a folder of tables.


def _flat_and_as_of(spark: SparkSession, tables_dir: str, as_of):
    use_utc(spark)
    raw = read_raw(spark, tables_dir)
    return flatten_events(raw), resolve_as_of(raw, as_of)


def run_network_daily_stats(spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int = 3) -> DataFrame:
    flat, as_of = _flat_and_as_of(spark, tables_dir, as_of)
    return network_daily_stats(flat, as_of, lookback_days)


def run_user_activity(spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int = 3) -> DataFrame:
    flat, as_of = _flat_and_as_of(spark, tables_dir, as_of)
    return user_activity(flat, as_of, lookback_days)


def run_user_activity_dedup(spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int = 3) -> DataFrame:
    flat, as_of = _flat_and_as_of(spark, tables_dir, as_of)
    return user_activity_dedup(recent_events(flat, as_of, lookback_days))


def run_top_active_users(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7, limit: int = 10) -> DataFrame:
    flat, as_of = _flat_and_as_of(spark, tables_dir, as_of)
    return top_active_users(user_activity(flat, as_of), as_of, days, limit)


def run_dau_trend(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    flat, as_of = _flat_and_as_of(spark, tables_dir, as_of)
    return dau_trend(user_activity(flat, as_of), as_of, days)


def run_kind_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return kind_daily_counts(flatten_events(read_raw(spark, tables_dir)), read_kinds(spark, tables_dir))


def run_rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return rolling_active_users(flatten_events(read_raw(spark, tables_dir)))


def run_user_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return user_cohort_retention(flatten_events(read_raw(spark, tables_dir)))


def run_growth_accounting_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return growth_accounting_weekly(flatten_events(read_raw(spark, tables_dir)))


def run_approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return approx_daily_active_users(flatten_events(read_raw(spark, tables_dir)))


def run_approx_network_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return approx_network_daily_stats(flatten_events(read_raw(spark, tables_dir)))
