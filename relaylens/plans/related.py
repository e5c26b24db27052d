"""What to read next: for every note the notes whose audience is most alike."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaylens.functions.tags import present_tag_values
from relaylens.operators.flatten import flatten_events
from relaylens.operators.graph import numbered
from relaylens.operators.sequence import stored
from relaylens.plans.ingest import FLAT_EVENTS_SQL
from relaylens.schemas import KIND_NOTE, KIND_REACTION, KIND_REPOST
from relaylens.session import use_utc
from relaylens.sources.raw import read_raw

#: Accounts in the most audiences; two audiences that share nothing else are never joined on them.
HUBS = 8
_TWO_HUBS = [1 << a | 1 << b for a, b in itertools.combinations(range(HUBS), 2)]


def note_audiences(flat: DataFrame) -> DataFrame:
    """Distinct ``note_id, pubkey``: who replied to, reposted or reacted to a note of the log."""
    notes = flat.where((F.col("kind") == KIND_NOTE) & F.col("id").isNotNull()).select(F.col("id").alias("note_id")).distinct()
    reactions = flat.where(F.col("kind").isin(KIND_NOTE, KIND_REPOST, KIND_REACTION) & F.col("pubkey").isNotNull())
    targets = F.explode(F.array_distinct(present_tag_values(F.col("tags"), "e"))).alias("note_id")
    return reactions.select(targets, "pubkey").distinct().join(notes, "note_id", "left_semi")


def related_notes(audiences: DataFrame, limit: int = 10) -> DataFrame:
    """For every note the ``limit`` notes most alike by audience, of those that share two accounts or more.

    Similarity is the number of shared accounts divided by the accounts in either audience;
    ties go to the smaller id.  An account that reacts to a third of all notes, or a ring of
    accounts that all react to the same ones, would relate almost every note to every other:

    - Notes with the same audience are compared once, and only the first of them are offered.
    - The accounts in the most audiences (``HUBS``) are bits of a number.  Audiences that have
      only such accounts in common are the more alike the smaller they are, so the smallest
      few for each set of bits hold all that can be among the best.
    """
    edges, keys = numbered(audiences.select(F.col("note_id").alias("src"), F.col("pubkey").alias("dst")))
    most = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "dst").limit(HUBS).collect()
    hub = F.coalesce(*[F.when(F.col("dst") == r.dst, F.lit(1 << i)) for i, r in enumerate(most)], F.lit(0))
    # a set of accounts is told by its size and 128 bits of hashes, whatever their order
    notes = stored(edges.groupBy(F.col("src").alias("note")).agg(
        F.count(F.lit(1)).alias("size"), F.bit_or(hub).alias("hubs"),
        F.bit_xor(F.xxhash64("dst")).alias("h1"), F.bit_xor(F.xxhash64("dst", F.lit(1))).alias("h2")).where("size > 1"), "audiences")
    same = ["size", "hubs", "h1", "h2"]
    # an audience goes by its first note
    sets = stored(notes.groupBy(*same).agg(F.min("note").alias("audience")), "distinct-audiences")
    members = stored(notes.join(sets, same).select("note", "audience"), "audience-notes")

    alike = _most_alike(edges.where(hub == 0), sets.select("audience", "size", "hubs"), limit)
    itself = sets.select("audience", F.col("audience").alias("other"), F.col("size").alias("common"), F.lit(1.0).alias("similarity"))
    # one more than wanted, as a note is not related to itself
    first = _best(members, limit + 1, ["audience"], "note").select(F.col("audience").alias("other"), F.col("note").alias("related"))
    offered = _best(alike.unionByName(itself).join(first, "other"), limit + 1, ["audience"], F.desc("similarity"), "related")
    order = Window.partitionBy("note").orderBy(F.desc("similarity"), "related")
    found = members.join(offered, "audience").where("note != related").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    names = lambda n, key: keys.select(F.col("n").alias(n), F.col("key").alias(key))
    return found.join(names("note", "note_id"), "note").join(names("related", "related_note_id"), "related").select(
        "note_id", "related_note_id", "common", "similarity", "rank")


def _best(rows: DataFrame, n: int, keys: list[str], *order: Column | str) -> DataFrame:
    """The first ``n`` rows of each key; every task cuts its own rows before they are shuffled."""
    return rows.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("_place") <= n).drop("_place")


def _most_alike(edges: DataFrame, sets: DataFrame, limit: int) -> DataFrame:
    """``audience, other, common, similarity``: the ``limit`` most similar of the other audiences for each.

    ``edges`` leads from an audience (``src``) to its accounts other than hubs.
    """
    one = F.struct("audience", "size", "hubs")
    by_account = stored(edges.join(sets, F.col("src") == F.col("audience")).select("dst", one.alias("a")), "audience-accounts")
    met = by_account.join(by_account.withColumnRenamed("a", "b"), "dst").where("a.audience < b.audience").select("a", "b", F.lit(1).alias("n"))
    by_hubs = _smallest_sharing_hubs(sets, limit + 1)
    near = sets.join(F.broadcast(by_hubs), "hubs").select(one.alias("a"), "b").where("a.audience != b.audience").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.lit(0).alias("n"))
    pairs = met.unionByName(near).selectExpr("a.audience a", "b.audience b", "a.size + b.size total", "bit_count(a.hubs & b.hubs) in_hubs", "n")
    counted = pairs.groupBy("a", "b", "total", "in_hubs").agg((F.sum("n") + F.col("in_hubs")).alias("common")).where("common > 1")
    way = lambda a, b: F.struct(F.col(a).alias("audience"), F.col(b).alias("other"))
    scored = counted.select(F.explode(F.array(way("a", "b"), way("b", "a"))).alias("way"), "common", (F.col("common") / (F.col("total") - F.col("common"))).alias("similarity"))
    return _best(scored.select("way.*", "common", "similarity"), limit, ["audience"], F.desc("similarity"), "other")


def _smallest_sharing_hubs(sets: DataFrame, n: int) -> DataFrame:
    """For each set of hubs (``hubs``) and number of them shared, the ``n`` smallest audiences ``b``.

    At most 2 ** HUBS sets times HUBS numbers times ``n`` rows, however many audiences there are.
    """
    two = F.explode(F.filter(F.array(*map(F.lit, _TWO_HUBS)), lambda t: F.col("hubs").bitwiseAND(t) == t)).alias("two")
    smallest = stored(_best(sets.where("bit_count(hubs) > 1"), n, ["hubs"], "size", "audience"), "smallest-audiences")
    others = smallest.select(F.struct("audience", "size", "hubs").alias("b"), two)
    sharing = smallest.select("hubs").distinct().select("hubs", two).join(others, "two").select("hubs", "b").distinct()
    return _best(sharing.withColumn("shared", F.expr("bit_count(hubs & b.hubs)")), n, ["hubs", "shared"], "b.size", "b.audience").drop("shared")


def run_related_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return related_notes(note_audiences(flatten_events(read_raw(spark, tables_dir))))


# Reference SQL (DuckDB).
RELATED_NOTES_SQL = f"""
WITH flat AS MATERIALIZED ({FLAT_EVENTS_SQL}),
audience AS MATERIALIZED (
  SELECT DISTINCT t[2] AS note, pubkey FROM (SELECT pubkey, unnest(tags) AS t FROM flat WHERE kind IN (1, 6, 7) AND pubkey IS NOT NULL)
  WHERE t[1] = 'e' AND t[2] IN (SELECT id FROM flat WHERE kind = 1 AND id IS NOT NULL)),
sizes AS (SELECT note, count(*) AS size FROM audience GROUP BY 1),
pairs AS (SELECT a.note, b.note AS other, count(*) AS common FROM audience a JOIN audience b ON a.pubkey = b.pubkey AND a.note <> b.note
          GROUP BY 1, 2 HAVING count(*) > 1)
SELECT p.note AS note_id, other AS related_note_id, common, common / (s.size + o.size - common) AS similarity,
  row_number() OVER (PARTITION BY p.note ORDER BY common / (s.size + o.size - common) DESC, other) AS rank
FROM pairs p JOIN sizes s ON s.note = p.note JOIN sizes o ON o.note = other QUALIFY rank <= 10
"""
