"""Follow graph: contact lists, current edges, follows and unfollows over time, rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaylens.functions.tags import present_tag_values, tag_values, tags_named
from relaylens.operators.dedup import first_copy_per_id, latest_per_key
from relaylens.operators.flatten import flatten_events, received_since, window_start
from relaylens.operators.graph import bfs_hops, pagerank, resolve_roots
from relaylens.operators.listdiff import added_values, dropped_values, with_previous
from relaylens.operators.sequence import sequence_number
from relaylens.plans.engagement import content_engagement_dedup
from relaylens.plans.ingest import FLAT_EVENTS_SQL, recent_events
from relaylens.schemas import KIND_CONTACTS, KIND_NOTE
from relaylens.session import use_utc
from relaylens.sources.raw import read_raw, resolve_as_of

LIST_COLUMNS = ["npub", "event_id", "created_at", "content", "tags", "relay_url"]


def latest_contact_rows(recent: DataFrame) -> DataFrame:
    """Newest kind-3 row per ``npub`` (null npub is one group), all columns kept."""
    lists = recent.where(F.col("kind") == KIND_CONTACTS)
    return latest_per_key(lists, ["npub"], [F.col("created_at"), F.col("id")])


def latest_contact_lists(recent: DataFrame) -> DataFrame:
    """The current contact list of each user seen in the recent window."""
    return latest_contact_rows(recent).select(
        "npub", F.col("id").alias("event_id"), "created_at", "content", "tags", "relay_url"
    )


def _contact_tags(lists: DataFrame) -> DataFrame:
    entries = F.filter(tags_named(F.col("tags"), "p"), lambda t: F.get(t, 1).isNotNull())
    return lists.select("*", F.explode(entries).alias("tag"))


def follows(lists: DataFrame) -> DataFrame:
    """One edge per ``p`` tag with a value in each current list (repeats and self-follows kept)."""
    return _contact_tags(lists).select(
        "npub",
        F.get("tag", 1).alias("followed_pubkey_hex"),
        F.get("tag", 2).alias("relay_hint"),
        F.col("event_id").alias("source_event_id"),
        "created_at",
        F.to_date("created_at").alias("created_date"),
    )


def follower_counts(follow_edges: DataFrame) -> DataFrame:
    """Distinct non-null follower ``npub`` per followed key (exact key match)."""
    return follow_edges.groupBy(F.col("followed_pubkey_hex").alias("pubkey_hex")).agg(
        F.count_distinct("npub").alias("follower_count")
    )


def contact_details(lists: DataFrame, flat: DataFrame) -> DataFrame:
    """Each current contact with relay hint, petname and an observed bech32 identity.

    ``contact_npub`` is the smallest ``npub`` ever seen signing with the followed
    hex key; the identity table has one row per key, so a widely followed key is
    a skewed key on one side only, which adaptive execution splits.
    """
    identity = flat.where(F.col("pubkey").isNotNull() & F.col("npub").isNotNull()).groupBy(
        F.col("pubkey").alias("pubkey_hex")
    ).agg(F.min("npub").alias("contact_npub"))
    contacts = _contact_tags(lists).select(
        "npub",
        F.get("tag", 1).alias("pubkey_hex"),
        F.get("tag", 2).alias("relay_url"),
        F.get("tag", 3).alias("petname"),
        "created_at",
    )
    return contacts.join(identity, "pubkey_hex", "left").select(
        "npub", "pubkey_hex", "contact_npub", "relay_url", "petname", "created_at"
    )


def contact_list_sizes(lists: DataFrame) -> DataFrame:
    """Entries, distinct keys and malformed (value-less) entries of each current list."""
    p_tags = tags_named(F.col("tags"), "p")
    values = present_tag_values(F.col("tags"), "p")
    return lists.select(
        "npub",
        "event_id",
        F.size(values).cast("bigint").alias("entries"),
        F.size(F.array_distinct(values)).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.size(F.filter(p_tags, lambda t: F.get(t, 1).isNull())), F.lit(0)).cast("bigint").alias(
            "short_entries"
        ),
    )


def key_edges(recent: DataFrame) -> DataFrame:
    """Distinct hex-key edges ``src -> dst`` of the current lists (self-edges dropped)."""
    rows = latest_contact_rows(recent).where(F.col("pubkey").isNotNull())
    exploded = rows.select(F.col("pubkey").alias("src"), F.explode(present_tag_values(F.col("tags"), "p")).alias("dst"))
    return exploded.where(F.col("src") != F.col("dst")).distinct()


def follow_degrees(edges: DataFrame) -> DataFrame:
    """Followers (in-degree) and following (out-degree) of every key on an edge."""
    ins = edges.groupBy(F.col("dst").alias("pubkey_hex")).agg(F.count(F.lit(1)).alias("followers"))
    outs = edges.groupBy(F.col("src").alias("pubkey_hex")).agg(F.count(F.lit(1)).alias("following"))
    both = ins.join(outs, "pubkey_hex", "full_outer")
    return both.select(
        "pubkey_hex",
        F.coalesce("followers", F.lit(0)).cast("bigint").alias("followers"),
        F.coalesce("following", F.lit(0)).cast("bigint").alias("following"),
    )


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Unordered pairs that follow each other, as ``key_a < key_b``.

    One equi-join of the edges with their reversal; only the pair's two edges meet.
    """
    forward = edges.where(F.col("src") < F.col("dst")).select(F.col("src").alias("key_a"), F.col("dst").alias("key_b"))
    backward = edges.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("key_a"), F.col("src").alias("key_b"))
    return forward.join(backward, ["key_a", "key_b"])


def _list_sequence(flat: DataFrame, since: Column | None) -> DataFrame:
    rows = flat.where(F.col("kind") == KIND_CONTACTS)
    if since is not None:
        rows = received_since(rows, since)
    return rows.select("npub", "id", "created_at", tag_values(F.col("tags"), "p").alias("cur"))


def list_changes(flat: DataFrame, since: Column | None, added: bool) -> DataFrame:
    lists = _list_sequence(flat, since)
    order = [F.col("created_at").asc_nulls_first(), F.col("id").asc_nulls_first()]
    lists = with_previous(lists, "npub", order, "cur", "prev").where(F.col("prev").isNotNull())
    diff = added_values(F.col("prev"), F.col("cur")) if added else dropped_values(F.col("prev"), F.col("cur"))
    return lists.select(
        F.to_date("created_at").alias("date"), F.col("npub").alias("follower"), F.explode(diff).alias("key")
    )


def changes_per_key(changes: DataFrame, count_name: str, by_name: str) -> DataFrame:
    # Distinct followers per (date, key) are found by a grouping step first, so the
    # final collect only gathers each follower once.
    per_follower = changes.groupBy("date", "key", "follower").agg(F.count(F.lit(1)).alias("n"))
    out = per_follower.groupBy("date", F.col("key").alias("npub")).agg(
        F.sum("n").alias(count_name), F.sort_array(F.collect_list("follower")).alias(by_name)
    )
    return out.orderBy(F.col("date").desc(), F.col(count_name).desc())


def unfollows_daily(flat: DataFrame, as_of=None, lookback_days: int | None = 3) -> DataFrame:
    """Per day and key: how often it was dropped between consecutive lists, and by whom.

    Lists are compared with the user's previous list (by creation time, then id);
    repeats count, a null in the newer list suppresses its unfollows, and an empty
    list drops everything.  ``lookback_days=None`` compares over the whole log.
    """
    since = None if lookback_days is None else window_start(as_of, lookback_days)
    return changes_per_key(list_changes(flat, since, added=False), "unfollows", "unfollowed_by")


def new_follows_daily(flat: DataFrame, as_of=None, lookback_days: int | None = 3) -> DataFrame:
    """Per day and key: how often it was added between consecutive lists, and by whom."""
    since = None if lookback_days is None else window_start(as_of, lookback_days)
    return changes_per_key(list_changes(flat, since, added=True), "follows", "followed_by")


def social_graph_history(flat: DataFrame) -> DataFrame:
    """Follow edges with the interval during which successive lists contained them.

    Gaps and islands: lists get a per-user sequence number; an edge's memberships
    are numbered per (user, key); sequence minus that number is constant along a
    run of consecutive lists, so each run is one group.  The run ends at the next
    list of the user, which lacks the key.
    """
    rows = first_copy_per_id(flat.where(F.col("kind") == KIND_CONTACTS), "id", "npub", "created_at", "tags").where(
        F.col("npub").isNotNull() & F.col("created_at").isNotNull()
    )
    lists = sequence_number(
        rows.select("npub", "id", "created_at", present_tag_values(F.col("tags"), "p").alias("keys")),
        ["npub"],
        [F.col("created_at"), F.col("id")],
        "seq",
    )
    members = lists.select("npub", "seq", F.explode(F.array_distinct("keys")).alias("key"))
    member_seq = sequence_number(members, ["npub", "key"], [F.col("seq")], "member_seq")
    run = F.col("seq") - F.col("member_seq")
    runs = member_seq.withColumn("run", run).groupBy("npub", "key", "run").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
    starts = lists.select("npub", F.col("seq").alias("first_seq"), F.col("created_at").alias("valid_from"), F.col("id").alias("source_event_id"))
    ends = lists.select("npub", (F.col("seq") - 1).alias("last_seq"), F.col("created_at").alias("valid_to"))
    out = runs.join(starts, ["npub", "first_seq"]).join(ends, ["npub", "last_seq"], "left")
    return out.select(
        "npub", F.col("key").alias("followed_pubkey_hex"), "valid_from", "valid_to", "source_event_id"
    )


def net_follower_change_daily(history: DataFrame) -> DataFrame:
    """Followers gained, lost and net per key and day, from the follow intervals."""
    gained = history.select(
        F.to_date("valid_from").alias("day"), F.col("followed_pubkey_hex").alias("pubkey_hex"),
        F.lit(1).alias("g"), F.lit(0).alias("l"),
    )
    lost = history.where(F.col("valid_to").isNotNull()).select(
        F.to_date("valid_to").alias("day"), F.col("followed_pubkey_hex").alias("pubkey_hex"),
        F.lit(0).alias("g"), F.lit(1).alias("l"),
    )
    out = gained.unionByName(lost).groupBy("day", "pubkey_hex").agg(
        F.sum("g").cast("bigint").alias("gained"), F.sum("l").cast("bigint").alias("lost")
    )
    return out.withColumn("net", F.col("gained") - F.col("lost")).where((F.col("gained") > 0) | (F.col("lost") > 0))


def influence_score(counts: DataFrame, engagement_rows: DataFrame) -> DataFrame:
    """Influence per key from followers and the engagement its notes earned.

    influence = 2 ln(1 + followers) + ln(1 + engagement) + 0.5 ln(1 + notes), which
    never decreases when any input grows.
    """
    earned = engagement_rows.where(F.col("author_pubkey").isNotNull()).groupBy(
        F.col("author_pubkey").alias("pubkey_hex")
    ).agg(F.count(F.lit(1)).alias("notes"), F.sum("engagement_score").alias("engagement_total"))
    both = counts.join(earned, "pubkey_hex", "full_outer").select(
        "pubkey_hex",
        F.coalesce("follower_count", F.lit(0)).cast("bigint").alias("follower_count"),
        F.coalesce("notes", F.lit(0)).cast("bigint").alias("notes"),
        F.coalesce("engagement_total", F.lit(0.0)).cast("double").alias("engagement_total"),
    )
    score = (
        F.lit(2.0) * F.log1p("follower_count")
        + F.log1p(F.greatest(F.col("engagement_total"), F.lit(0.0)))
        + F.lit(0.5) * F.log1p("notes")
    )
    return both.withColumn("influence_score", score)


def follow_pagerank(edges: DataFrame) -> DataFrame:
    """PageRank (damping 0.85) of every key over the current follow graph."""
    return pagerank(edges).select(F.col("node").alias("pubkey_hex"), "rank")


def trust_hops_from_seeds(edges: DataFrame, counts: DataFrame, seeds: int = 5) -> DataFrame:
    """Fewest follow hops from the most-followed keys to every reachable key."""
    top = counts.orderBy(F.col("follower_count").desc(), F.col("pubkey_hex").asc()).limit(seeds)
    hops = bfs_hops(edges, top.select(F.col("pubkey_hex").alias("node")))
    return hops.select(F.col("node").alias("pubkey_hex"), F.col("hops").cast("int").alias("hops"))


def reply_thread_roots(flat: DataFrame) -> DataFrame:
    """Root and depth of every note's reply thread, following first ``e`` tags."""
    notes = first_copy_per_id(flat.where(F.col("kind") == KIND_NOTE), "id", "tags")
    parent = F.get(F.get(F.filter(tags_named(F.col("tags"), "e"), lambda t: F.get(t, 1).isNotNull()), 0), 1)
    resolved = resolve_roots(notes.select(F.col("id").alias("node"), parent.alias("parent")))
    return resolved.select(
        F.col("node").alias("note_id"),
        F.col("root").alias("root_note_id"),
        F.col("depth").cast("int").alias("depth"),
        F.col("missing").alias("parent_missing"),
    )


def reply_thread_sizes(flat: DataFrame) -> DataFrame:
    """Per reply thread (keyed by its root note): notes in it, replies, the deepest
    reply level and distinct participants, largest threads first.

    Built on ``reply_thread_roots``; notes on a reply cycle belong to no thread.
    Participants are ``coalesce(pubkey, npub)`` of the thread's notes.  The
    per-thread distinct count is combined map-side, so a viral thread holding a
    third of all notes is pre-aggregated before its single reducer.
    """
    notes = first_copy_per_id(flat.where(F.col("kind") == KIND_NOTE), "id", "npub", "pubkey").select(
        F.col("id").alias("note_id"), F.coalesce("pubkey", "npub").alias("author")
    )
    roots = reply_thread_roots(flat).where(F.col("root_note_id").isNotNull())
    members = roots.join(notes, "note_id")
    sizes = members.groupBy("root_note_id").agg(
        F.count(F.lit(1)).alias("notes"),
        F.count_if(F.col("depth") > 0).alias("replies"),
        F.max("depth").alias("max_depth"),
        F.count_distinct("author").alias("participants"),
    )
    return sizes.orderBy(F.col("notes").desc(), F.col("root_note_id").asc())


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB).

AS_OF_SQL = "(SELECT max(ingestion_date) FROM relay_events)"

_RECENT = f"""
recent AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id
                               ORDER BY ingestion_date DESC, received_at DESC, raw_payload DESC) AS rn
  FROM flat WHERE ingestion_date >= {AS_OF_SQL} - 3) WHERE rn = 1),
lists AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY npub ORDER BY created_at DESC NULLS LAST, id DESC NULLS LAST) AS rn
  FROM recent WHERE kind = 3) WHERE rn = 1)
"""

LATEST_CONTACT_LISTS_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}), {_RECENT}
SELECT npub, id AS event_id, created_at, content, tags, relay_url FROM lists
"""

FOLLOWS_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}), {_RECENT}
SELECT npub, t[2] AS followed_pubkey_hex, t[3] AS relay_hint, id AS source_event_id, created_at,
       CAST(created_at AS DATE) AS created_date
FROM (SELECT *, unnest(tags) AS t FROM lists) WHERE t[1] = 'p' AND t[2] IS NOT NULL
"""

FOLLOWER_COUNTS_SQL = f"""
WITH f AS ({FOLLOWS_SQL})
SELECT followed_pubkey_hex AS pubkey_hex, count(DISTINCT npub) AS follower_count FROM f GROUP BY 1
"""

CONTACT_DETAILS_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}), {_RECENT},
ident AS (SELECT pubkey, min(npub) AS contact_npub FROM flat WHERE pubkey IS NOT NULL AND npub IS NOT NULL GROUP BY 1)
SELECT c.npub, c.t[2] AS pubkey_hex, i.contact_npub, c.t[3] AS relay_url, c.t[4] AS petname, c.created_at
FROM (SELECT *, unnest(tags) AS t FROM lists) c LEFT JOIN ident i ON i.pubkey = c.t[2]
WHERE c.t[1] = 'p' AND c.t[2] IS NOT NULL
"""

CONTACT_LIST_SIZES_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}), {_RECENT}
SELECT npub, id AS event_id,
  CAST(len(list_filter(coalesce(tags, []), lambda t: t[1] = 'p' AND t[2] IS NOT NULL)) AS BIGINT) AS entries,
  CAST(len(list_distinct(list_transform(list_filter(coalesce(tags, []), lambda t: t[1] = 'p' AND t[2] IS NOT NULL),
                                        lambda t: t[2]))) AS BIGINT) AS distinct_keys,
  CAST(len(list_filter(coalesce(tags, []), lambda t: t[1] = 'p' AND t[2] IS NULL)) AS BIGINT) AS short_entries
FROM lists
"""

_EDGES = f"""
edges AS (SELECT DISTINCT pubkey AS src, t[2] AS dst
          FROM (SELECT *, unnest(tags) AS t FROM lists WHERE pubkey IS NOT NULL)
          WHERE t[1] = 'p' AND t[2] IS NOT NULL AND t[2] <> pubkey)
"""

FOLLOW_DEGREES_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}), {_RECENT}, {_EDGES}
SELECT coalesce(i.k, o.k) AS pubkey_hex, coalesce(i.n, 0) AS followers, coalesce(o.n, 0) AS following
FROM (SELECT dst AS k, count(*) AS n FROM edges GROUP BY 1) i
FULL OUTER JOIN (SELECT src AS k, count(*) AS n FROM edges GROUP BY 1) o ON i.k = o.k
"""

MUTUAL_FOLLOWS_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}), {_RECENT}, {_EDGES}
SELECT a.src AS key_a, a.dst AS key_b FROM edges a JOIN edges b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""


def _changes_sql(added: bool, count_name: str, by_name: str) -> str:
    old, new = ("cur", "prev") if added else ("prev", "cur")
    return f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
l AS (SELECT npub, id, created_at,
             list_transform(list_filter(coalesce(tags, []), lambda t: t[1] = 'p'), lambda t: t[2]) AS cur
      FROM flat WHERE kind = 3 AND CAST(received_at AS DATE) >= {AS_OF_SQL} - 3),
s AS (SELECT *, lag(cur) OVER (PARTITION BY npub ORDER BY created_at ASC NULLS FIRST, id ASC NULLS FIRST) AS prev
      FROM l),
d AS (SELECT CAST(created_at AS DATE) AS date, npub AS follower, unnest({old}) AS v, {new} AS other
      FROM s WHERE prev IS NOT NULL)
SELECT date, v AS npub, count(*) AS {count_name},
       coalesce(list_sort(list_distinct(list(follower) FILTER (WHERE follower IS NOT NULL))), []::VARCHAR[]) AS {by_name}
FROM d
WHERE v IS NOT NULL AND NOT list_contains(other, v)
  AND NOT coalesce(list_bool_or(list_transform(other, lambda o: o IS NULL)), false)
GROUP BY ALL
"""


UNFOLLOWS_DAILY_SQL = _changes_sql(False, "unfollows", "unfollowed_by")
NEW_FOLLOWS_DAILY_SQL = _changes_sql(True, "follows", "followed_by")

SOCIAL_GRAPH_HISTORY_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
d AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, raw_payload) AS rn
  FROM flat WHERE id IS NOT NULL AND kind = 3) WHERE rn = 1 AND npub IS NOT NULL AND created_at IS NOT NULL),
l AS (SELECT npub, id, created_at, row_number() OVER (PARTITION BY npub ORDER BY created_at, id) AS seq,
             list_distinct(list_filter(list_transform(list_filter(coalesce(tags, []), lambda t: t[1] = 'p'),
                                                      lambda t: t[2]), lambda v: v IS NOT NULL)) AS ks FROM d),
m AS (SELECT npub, seq, unnest(ks) AS k FROM l),
r AS (SELECT npub, k, seq - row_number() OVER (PARTITION BY npub, k ORDER BY seq) AS run, seq FROM m),
g AS (SELECT npub, k, min(seq) AS a, max(seq) AS b FROM r GROUP BY npub, k, run)
SELECT g.npub, g.k AS followed_pubkey_hex, s.created_at AS valid_from, e.created_at AS valid_to,
       s.id AS source_event_id
FROM g JOIN l s ON s.npub = g.npub AND s.seq = g.a LEFT JOIN l e ON e.npub = g.npub AND e.seq = g.b + 1
"""

NET_FOLLOWER_CHANGE_DAILY_SQL = f"""
WITH h AS ({SOCIAL_GRAPH_HISTORY_SQL}),
u AS (SELECT CAST(valid_from AS DATE) AS day, followed_pubkey_hex AS pubkey_hex, 1 AS g, 0 AS l FROM h
      UNION ALL
      SELECT CAST(valid_to AS DATE), followed_pubkey_hex, 0, 1 FROM h WHERE valid_to IS NOT NULL)
SELECT day, pubkey_hex, CAST(sum(g) AS BIGINT) AS gained, CAST(sum(l) AS BIGINT) AS lost,
       CAST(sum(g) - sum(l) AS BIGINT) AS net
FROM u GROUP BY ALL HAVING sum(g) > 0 OR sum(l) > 0
"""

TRUST_HOPS_FROM_SEEDS_SQL = f"""
WITH RECURSIVE flat AS ({FLAT_EVENTS_SQL}), {_RECENT}, {_EDGES},
f AS (SELECT t[2] AS k, npub FROM (SELECT *, unnest(tags) AS t FROM lists) WHERE t[1] = 'p' AND t[2] IS NOT NULL),
fc AS (SELECT k, count(DISTINCT npub) AS c FROM f GROUP BY k),
seeds AS (SELECT k FROM fc ORDER BY c DESC, k ASC LIMIT 5),
walk(k, hops) AS (
  SELECT k, 0 FROM seeds
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.k WHERE w.hops < (SELECT count(*) FROM edges)
)
SELECT k AS pubkey_hex, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY k
"""


# ---------------------------------------------------------------------------------
# Entry points over a folder of tables.


def _flat_and_as_of(spark: SparkSession, tables_dir: str, as_of):
    use_utc(spark)
    raw = read_raw(spark, tables_dir)
    return flatten_events(raw), resolve_as_of(raw, as_of)


def _recent(spark: SparkSession, tables_dir: str, as_of):
    flat, as_of = _flat_and_as_of(spark, tables_dir, as_of)
    return flat, recent_events(flat, as_of), as_of


def run_latest_contact_lists(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    _, recent, _ = _recent(spark, tables_dir, as_of)
    return latest_contact_lists(recent)


def run_follows(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    _, recent, _ = _recent(spark, tables_dir, as_of)
    return follows(latest_contact_lists(recent))


def run_follower_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    _, recent, _ = _recent(spark, tables_dir, as_of)
    return follower_counts(follows(latest_contact_lists(recent)))


def run_contact_details(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    flat, recent, _ = _recent(spark, tables_dir, as_of)
    return contact_details(latest_contact_lists(recent), flat)


def run_contact_list_sizes(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    _, recent, _ = _recent(spark, tables_dir, as_of)
    return contact_list_sizes(latest_contact_lists(recent))


def run_follow_degrees(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    _, recent, _ = _recent(spark, tables_dir, as_of)
    return follow_degrees(key_edges(recent))


def run_mutual_follows(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    _, recent, _ = _recent(spark, tables_dir, as_of)
    return mutual_follows(key_edges(recent))


def run_unfollows_daily(spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int = 3) -> DataFrame:
    flat, as_of = _flat_and_as_of(spark, tables_dir, as_of)
    return unfollows_daily(flat, as_of, lookback_days)


def run_new_follows_daily(spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int = 3) -> DataFrame:
    flat, as_of = _flat_and_as_of(spark, tables_dir, as_of)
    return new_follows_daily(flat, as_of, lookback_days)


def run_social_graph_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return social_graph_history(flatten_events(read_raw(spark, tables_dir)))


def run_net_follower_change_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return net_follower_change_daily(social_graph_history(flatten_events(read_raw(spark, tables_dir))))


def run_influence_score(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    _, recent, _ = _recent(spark, tables_dir, as_of)
    counts = follower_counts(follows(latest_contact_lists(recent)))
    return influence_score(counts, content_engagement_dedup(recent))


def run_follow_pagerank(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    _, recent, _ = _recent(spark, tables_dir, as_of)
    return follow_pagerank(key_edges(recent))


def run_trust_hops_from_seeds(spark: SparkSession, tables_dir: str, as_of=None, seeds: int = 5) -> DataFrame:
    _, recent, _ = _recent(spark, tables_dir, as_of)
    counts = follower_counts(follows(latest_contact_lists(recent)))
    return trust_hops_from_seeds(key_edges(recent), counts, seeds)


def run_reply_thread_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return reply_thread_sizes(flatten_events(read_raw(spark, tables_dir)))


def run_reply_thread_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return reply_thread_roots(flatten_events(read_raw(spark, tables_dir)))
