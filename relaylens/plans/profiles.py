"""Profiles: current profile per user, shared names, impersonation flags, identities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaylens.functions.profile import PROFILE_FIELDS, with_profile_fields
from relaylens.operators.dedup import first_copy_per_id, latest_per_key
from relaylens.operators.flatten import flatten_events
from relaylens.operators.sequence import running_max, stored, with_previous_value
from relaylens.plans.graph import follower_counts, follows, latest_contact_lists
from relaylens.plans.ingest import FLAT_EVENTS_SQL, recent_events
from relaylens.schemas import KIND_NOTE, KIND_PROFILE
from relaylens.session import use_utc
from relaylens.sources.raw import read_raw, resolve_as_of

PROFILE_COLUMNS = ["npub", "pubkey_hex", "event_id", "created_at", *PROFILE_FIELDS]


def user_key() -> Column:
    return F.coalesce("pubkey", "npub")


def latest_profile_events(flat: DataFrame) -> DataFrame:
    """Newest kind-0 row per ``coalesce(pubkey, npub)`` (null created_at ranks last,
    ties by greater id); rows with neither key form one group."""
    return latest_per_key(flat.where(F.col("kind") == KIND_PROFILE), [user_key()], [F.col("created_at"), F.col("id")])


def parse_profiles(events: DataFrame) -> DataFrame:
    """Profile rows from kind-0 events; only these rows' content is parsed."""
    keyed = events.select("npub", F.col("pubkey").alias("pubkey_hex"), F.col("id").alias("event_id"), "created_at", "content")
    return with_profile_fields(keyed).drop("content")


def latest_profiles(flat: DataFrame) -> DataFrame:
    """Current profile per user over the given history.

    The newest event wins before its content is parsed, so a malformed newest
    profile hides an older valid one.  Feed it the whole log (not a windowed
    table) to see users who last edited their profile long ago.
    """
    return parse_profiles(latest_profile_events(flat))


def _frequency(profiles: DataFrame, column: str) -> DataFrame:
    return (
        profiles.where(F.col(column) != "")
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(f"{column}_frequency"), F.max("follower_count").alias(f"{column}_top"))
    )


def _with_frequencies(profiles: DataFrame) -> DataFrame:
    # read three times below, so the log behind them is only parsed once
    out = profiles = stored(profiles, "profiles")
    for column in ("username", "description"):
        # One row per distinct identifier on the right, so a widely copied name is
        # skewed on the profile side only, which adaptive skew-join handling splits.
        out = out.join(_frequency(profiles, column), column, "left").withColumn(
            f"{column}_frequency", F.coalesce(F.col(f"{column}_frequency"), F.lit(0)).cast("bigint")
        )
    return out


def profile_frequency(profiles: DataFrame) -> DataFrame:
    """How many current profiles share each profile's exact username and description.

    Matching is exact (case, spaces, Unicode form); the empty string counts 0.
    """
    withf = _with_frequencies(profiles.withColumn("follower_count", F.lit(0)))
    return withf.select("npub", "pubkey_hex", "username", "description", "username_frequency", "description_frequency")


def impersonator_flags(
    profiles: DataFrame,
    counts: DataFrame,
    username_frequency_threshold: int = 5,
    description_frequency_threshold: int = 3,
    follower_ratio_threshold: float = 0.10,
) -> DataFrame:
    """Flags accounts sharing an identifier with many others but with few followers
    relative to the most-followed account using it.

    ratio = followers / max followers among profiles with the identical non-empty
    identifier (null for '' or a zero maximum); a flag needs frequency >= its
    threshold and ratio <= ``follower_ratio_threshold``.  risk_score sums
    (1 - ratio) over the raised flags.
    """
    fc = counts.select("pubkey_hex", "follower_count")
    base = profiles.join(fc, "pubkey_hex", "left").withColumn(
        "follower_count", F.coalesce("follower_count", F.lit(0)).cast("bigint")
    )
    withf = _with_frequencies(base)
    thresholds = {"username": username_frequency_threshold, "description": description_frequency_threshold}
    cols = []
    risk = F.lit(0.0)
    for column, threshold in thresholds.items():
        top = F.col(f"{column}_top")
        ratio = F.when((F.col(column) != "") & (top > 0), F.col("follower_count") / top)
        flag = F.coalesce((F.col(f"{column}_frequency") >= threshold) & (ratio <= follower_ratio_threshold), F.lit(False))
        cols += [ratio.alias(f"{column}_follower_ratio"), flag.alias(f"{column}_flag")]
        risk = risk + F.when(flag, F.lit(1.0) - ratio).otherwise(F.lit(0.0))
    out = withf.select("*", *cols).withColumn("risk_score", risk)
    return out.select(
        "npub", "pubkey_hex", "username", "description", "follower_count", "username_frequency",
        "description_frequency", "username_follower_ratio", "description_follower_ratio", "username_flag",
        "description_flag", "risk_score",
    )


def identity_pairs(flat: DataFrame) -> DataFrame:
    """Observed (hex key, bech32 identity) pairings with usage and conflicts."""
    pairs = flat.where(F.col("pubkey").isNotNull() & F.col("npub").isNotNull()).groupBy("pubkey", "npub").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    per_key = pairs.groupBy("pubkey").agg(F.count(F.lit(1)).alias("npubs"))
    per_npub = pairs.groupBy("npub").agg(F.count(F.lit(1)).alias("pubkeys"))
    out = pairs.join(per_key, "pubkey").join(per_npub, "npub")
    return out.select(
        "pubkey", "npub", "rows", "first_received", "last_received",
        ((F.col("npubs") > 1) | (F.col("pubkeys") > 1)).alias("conflict"),
    )


def profile_history(flat: DataFrame) -> DataFrame:
    """Every profile version per user in time order with the previous username."""
    events = first_copy_per_id(flat.where(F.col("kind") == KIND_PROFILE), "id", "pubkey", "npub", "created_at", "content").where(user_key().isNotNull())
    keyed = events.select(user_key().alias("user_key"), F.col("id").alias("event_id"), "created_at", "content")
    rows = with_profile_fields(keyed, "username").drop("content")
    order = [F.col("created_at").asc_nulls_first(), F.col("event_id").asc()]
    with_prev = with_previous_value(rows, ["user_key"], order, "username", "previous_username")
    return with_prev.withColumn(
        "name_changed", F.coalesce(F.col("previous_username") != F.col("username"), F.lit(False))
    )


def notes_with_author_profile(flat: DataFrame) -> DataFrame:
    """Every note with the profile its author had when writing it; null columns where there was none yet.

    Notes and profiles of an author are put in order of creation and each note takes the newest
    profile before it, whenever that arrived.  The order is kept over many tasks, so an author of a
    third of all notes doesn't fill one, and only profile ids travel with the notes.
    """
    used = ["id", "kind", "pubkey", "created_at"]
    notes = first_copy_per_id(flat.where(F.col("kind") == KIND_NOTE), *used)
    dated = flat.where((F.col("kind") == KIND_PROFILE) & F.col("pubkey").isNotNull() & F.col("created_at").isNotNull())
    versions = stored(first_copy_per_id(dated, *used, "content"), "profile-versions")
    is_note = F.col("kind") == KIND_NOTE
    version = F.when(~is_note, F.struct("created_at", "id"))
    # of equal times the profile comes first
    order = [F.col("created_at").asc_nulls_first(), is_note.asc(), F.col("id").asc()]
    dated_notes = running_max(notes.unionByName(versions.select(*used)), ["pubkey"], order, version, "version").where(is_note)
    fields = with_profile_fields(versions.select(F.col("id").alias("profile_event_id"), "content"), "username", "display_name", "picture", "nip05")
    named = dated_notes.select(F.col("id").alias("note_id"), F.col("pubkey").alias("pubkey_hex"), F.col("created_at").alias("published_at"), F.col("version.id").alias("profile_event_id"))
    return named.join(fields.drop("content"), "profile_event_id", "left").select(
        "note_id", "pubkey_hex", "published_at", "profile_event_id", "username", "display_name", "picture", "nip05")


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB).


def _field_sql(key: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{key}') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL "
        f"ELSE json_extract_string(doc, '$.{key}') END"
    )


_DOC = "CASE WHEN json_type(try_cast(content AS JSON)) = 'OBJECT' THEN try_cast(content AS JSON) END"

LATEST_PROFILES_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
p AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY coalesce(pubkey, npub)
                               ORDER BY created_at DESC NULLS LAST, id DESC NULLS LAST) AS rn
  FROM flat WHERE kind = 0) WHERE rn = 1),
d AS (SELECT *, {_DOC} AS doc FROM p)
SELECT npub, pubkey AS pubkey_hex, id AS event_id, created_at,
  coalesce({_field_sql("name")}, '') AS username, coalesce({_field_sql("about")}, '') AS description,
  {_field_sql("display_name")} AS display_name, {_field_sql("picture")} AS picture, {_field_sql("nip05")} AS nip05
FROM d
"""

NOTES_WITH_AUTHOR_PROFILE_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
n AS (SELECT * FROM flat WHERE kind = 1 AND id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, raw_payload) = 1),
p AS (SELECT *, {_DOC} AS doc FROM (SELECT * FROM flat WHERE kind = 0 AND id IS NOT NULL AND pubkey IS NOT NULL AND created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, raw_payload) = 1))
SELECT n.id AS note_id, n.pubkey AS pubkey_hex, n.created_at AS published_at, p.id AS profile_event_id,
  CASE WHEN p.id IS NOT NULL THEN coalesce({_field_sql("name")}, '') END AS username,
  {_field_sql("display_name")} AS display_name, {_field_sql("picture")} AS picture, {_field_sql("nip05")} AS nip05
FROM n LEFT JOIN p ON p.pubkey = n.pubkey AND p.created_at <= n.created_at
QUALIFY row_number() OVER (PARTITION BY n.id ORDER BY p.created_at DESC NULLS LAST, p.id DESC) = 1
"""

PROFILE_FREQUENCY_SQL = f"""
WITH lp AS ({LATEST_PROFILES_SQL})
SELECT npub, pubkey_hex, username, description,
  CASE WHEN username = '' THEN 0 ELSE count(*) OVER (PARTITION BY username) END AS username_frequency,
  CASE WHEN description = '' THEN 0 ELSE count(*) OVER (PARTITION BY description) END AS description_frequency
FROM lp
"""

_FOLLOWER_COUNTS = """
fc AS (SELECT t[2] AS pubkey_hex, count(DISTINCT npub) AS follower_count
       FROM (SELECT *, unnest(tags) AS t FROM lists) WHERE t[1] = 'p' AND t[2] IS NOT NULL GROUP BY 1)
"""

IMPERSONATOR_FLAGS_SQL = f"""
WITH pf AS ({PROFILE_FREQUENCY_SQL}),
flat AS ({FLAT_EVENTS_SQL}),
recent AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id
                               ORDER BY ingestion_date DESC, received_at DESC, raw_payload DESC) AS rn
  FROM flat WHERE ingestion_date >= (SELECT max(ingestion_date) FROM relay_events) - 3) WHERE rn = 1),
lists AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY npub ORDER BY created_at DESC NULLS LAST, id DESC NULLS LAST) AS rn
  FROM recent WHERE kind = 3) WHERE rn = 1),
{_FOLLOWER_COUNTS},
b AS (SELECT pf.*, coalesce(fc.follower_count, 0) AS follower_count FROM pf LEFT JOIN fc USING (pubkey_hex)),
m AS (SELECT *,
        CASE WHEN username <> '' THEN max(follower_count) OVER (PARTITION BY username) END AS utop,
        CASE WHEN description <> '' THEN max(follower_count) OVER (PARTITION BY description) END AS dtop
      FROM b),
r AS (SELECT *,
        CASE WHEN utop > 0 THEN follower_count / utop END AS ur,
        CASE WHEN dtop > 0 THEN follower_count / dtop END AS dr FROM m),
f AS (SELECT *, coalesce(username_frequency >= 5 AND ur <= 0.10, false) AS uf,
                coalesce(description_frequency >= 3 AND dr <= 0.10, false) AS df FROM r)
SELECT npub, pubkey_hex, username, description, follower_count, username_frequency, description_frequency,
  ur AS username_follower_ratio, dr AS description_follower_ratio, uf AS username_flag, df AS description_flag,
  (CASE WHEN uf THEN 1 - ur ELSE 0 END) + (CASE WHEN df THEN 1 - dr ELSE 0 END) AS risk_score
FROM f
"""

IDENTITY_PAIRS_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
p AS (SELECT pubkey, npub, count(*) AS rows, min(received_at) AS first_received, max(received_at) AS last_received
      FROM flat WHERE pubkey IS NOT NULL AND npub IS NOT NULL GROUP BY 1, 2)
SELECT *, count(*) OVER (PARTITION BY pubkey) > 1 OR count(*) OVER (PARTITION BY npub) > 1 AS conflict FROM p
"""

PROFILE_HISTORY_SQL = f"""
WITH flat AS ({FLAT_EVENTS_SQL}),
d AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, raw_payload) AS rn
  FROM flat WHERE id IS NOT NULL AND kind = 0) WHERE rn = 1 AND coalesce(pubkey, npub) IS NOT NULL),
u AS (SELECT coalesce(pubkey, npub) AS user_key, id AS event_id, created_at,
             coalesce({_field_sql("name")}, '') AS username FROM (SELECT *, {_DOC} AS doc FROM d)),
l AS (SELECT *, lag(username) OVER (PARTITION BY user_key ORDER BY created_at ASC NULLS FIRST, event_id ASC)
                AS previous_username FROM u)
SELECT *, coalesce(previous_username <> username, false) AS name_changed FROM l
"""


# ---------------------------------------------------------------------------------
# Entry points over a folder of tables.


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return flatten_events(read_raw(spark, tables_dir))


def run_latest_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_profiles(_flat(spark, tables_dir))


def run_profile_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_frequency(latest_profiles(_flat(spark, tables_dir)))


def run_impersonator_flags(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    use_utc(spark)
    raw = read_raw(spark, tables_dir)
    flat = flatten_events(raw)
    as_of = resolve_as_of(raw, as_of)
    counts = follower_counts(follows(latest_contact_lists(recent_events(flat, as_of))))
    return impersonator_flags(latest_profiles(flat), counts)


def run_identity_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity_pairs(_flat(spark, tables_dir))


def run_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_history(_flat(spark, tables_dir))


def run_notes_with_author_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notes_with_author_profile(_flat(spark, tables_dir))
