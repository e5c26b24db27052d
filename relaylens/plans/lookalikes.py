"""Accounts whose name imitates that of a far more followed one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaylens.operators.flatten import flatten_events
from relaylens.operators.sequence import stored
from relaylens.plans.graph import follower_counts, follows, latest_contact_lists
from relaylens.plans.ingest import recent_events
from relaylens.plans.profiles import latest_profiles
from relaylens.session import use_utc
from relaylens.sources.raw import read_raw, resolve_as_of


def _key(kind: str, text: Column, place: Column | int = 0) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.lit(place).cast("int").alias("place"), text.alias("text"))


def _shorter(name: Column, key) -> Column:
    """``key(name without one character, its place)`` for each character."""
    without = lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))
    return F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: key(without(i), i))


def _keys(name: Column, longer: str, shorter: str) -> Column:
    """Keys that a name shares exactly with those one edit away: a character replaced leaves the
    same rest at the same place, and a character more leaves the whole other name."""
    replaced = _shorter(name, lambda text, i: _key("replaced", text, i))
    dropped = _shorter(name, lambda text, i: _key(shorter, text))
    return F.array_distinct(F.concat(replaced, dropped, F.array(_key(longer, name))))


def _best(df: DataFrame, *keys: str) -> DataFrame:
    """The two most followed ``account`` of each group: whoever asks is at most one of them."""
    order = Window.partitionBy(*keys).orderBy("account")
    return df.withColumn("_n", F.row_number().over(order)).where("_n <= 2").drop("_n")


def lookalike_accounts(profiles: DataFrame, counts: DataFrame, min_name: int = 4, max_ratio: float = 0.10) -> DataFrame:
    """Profiles named like a far more followed one, but for letter case, outer spaces or one character.

    For each profile the original is the most followed one that looks like it (then the smaller
    key); it is returned when it has at most ``max_ratio`` of the original's followers.  Names are
    joined by what one edit leaves of them, so no two names are compared that don't match, and
    of each group only the two most followed accounts go on: a name that a third of all accounts
    share costs one join of these accounts with two rows.
    """
    followed = counts.select("pubkey_hex", "follower_count")
    name = F.regexp_replace(F.lower("username"), r"(?U)^\s+|\s+$", "")
    rows = profiles.where(F.col("pubkey_hex").isNotNull()).join(followed, "pubkey_hex", "left").select(
        "pubkey_hex", "username", F.coalesce("follower_count", F.lit(0)).cast("bigint").alias("follower_count"), name.alias("name"))
    rows = stored(rows.where(F.length("name") >= min_name), "names")
    # in the order of this struct the best original comes first
    account = F.struct((-F.col("follower_count")).alias("less"), "pubkey_hex", "username").alias("account")
    originals = stored(_best(rows.where("follower_count > 0").select("name", account), "name"), "originals")
    offered = originals.groupBy("name").agg(F.min("account").alias("account")).select(
        F.col("name").alias("original"), "account", F.explode(_keys(F.col("name"), "with one less", "with one more")).alias("key"))
    asked = rows.select("name").distinct().select("name", F.explode(_keys(F.col("name"), "with one more", "with one less")).alias("key"))
    near = asked.join(_best(offered, "key"), "key").where("name != original").groupBy("name").agg(F.min("account").alias("account"))
    found = rows.join(near.unionByName(originals), "name").where("pubkey_hex != account.pubkey_hex")
    best = found.groupBy("pubkey_hex", "username", "follower_count").agg(F.min("account").alias("account"))
    original = -F.col("account.less")
    return best.where(F.col("follower_count") <= F.lit(max_ratio) * original).select(
        "pubkey_hex", "username", "follower_count", F.col("account.pubkey_hex").alias("original_pubkey"),
        F.col("account.username").alias("original_username"), original.alias("original_follower_count"))


def run_lookalike_accounts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    use_utc(spark)
    raw = read_raw(spark, tables_dir)
    flat = flatten_events(raw)
    counts = follower_counts(follows(latest_contact_lists(recent_events(flat, resolve_as_of(raw, as_of)))))
    return lookalike_accounts(latest_profiles(flat), counts)
