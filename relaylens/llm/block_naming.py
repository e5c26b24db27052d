"""Exact duplicates by deterministic block naming, with Spark's built-in functions only.

Every text is cut into blocks of a fixed number of bytes.  Sorting the blocks gives
each distinct block an integer name, then neighbouring names are paired and each
distinct pair gets a name, and so on until one name is left for a document.  Equal
lengths and equal last names mean equal texts: names compare content, never hashes,
so two texts cannot collide.

A block shared by a large part of all rows would be named in one task.  Blocks (or
pairs) above a fair share of the rows are therefore dealt over several tasks; each
names its own part, and the few names a hot block then has are merged by content.
"""

from __future__ import annotations

import functools
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relaylens.llm.tables import step

BLOCK_BYTES = 4096
#: Tasks over which a hot block's rows are dealt.
DEALT = 32


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _name(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Replaces ``keys`` by ``name``: one integer for each distinct value of the keys."""
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("_hash", F.xxhash64(*keys))
    total = rows.agg(F.count(F.lit(1))).scalar()
    # at most one key for each shuffle partition can hold more than that share of the rows
    hot = (
        rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > F.greatest(total / parts, F.lit(DEALT)))
        .select("_hash", F.lit(True).alias("_hot"))
    )
    part = F.when(F.col("_hot"), F.pmod(F.xxhash64("doc_id", "text_sha256"), F.lit(DEALT))).otherwise(0)
    places = [*keys, "_part"]
    kept = [c for c in rows.columns if c not in (*keys, "_hash")]
    named = (
        rows.join(F.broadcast(hot), "_hash", "left").withColumn("_part", part)
        .repartition(*places).sortWithinPartitions(*places)
        .withColumn("_place", F.monotonically_increasing_id())
        .withColumn("_name", F.min("_place").over(Window.partitionBy(*places)))
        .select(*kept, "_name",
                F.when(F.col("_hot") & (F.col("_place") == F.col("_name")), F.struct(*keys)).alias("_content"))
    )
    named = step(named, f"names-{name}")
    # one row for each hot key and task: merge their names by content
    merged = named.where(F.col("_content").isNotNull()).select(
        "_name", F.min("_name").over(Window.partitionBy("_content")).alias("_merged")
    )
    return named.drop("_content").join(F.broadcast(merged), "_name", "left").select(
        *kept, F.coalesce("_merged", "_name").alias(name)
    )


def text_identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``doc_id, text_sha256, n_bytes, name``.

    Rows have equal texts (null counting as empty, A-Z as a-z) exactly when
    ``n_bytes`` and ``name`` are equal.
    """
    content = F.encode(ascii_lower(F.coalesce("text", F.lit(""))), "utf-8")
    texts = docs.select("doc_id", content.alias("_bytes")).select(
        "doc_id", "_bytes", F.sha2("_bytes", 256).alias("text_sha256"), F.octet_length("_bytes").alias("n_bytes")
    )
    last = F.greatest(F.ceil(F.col("n_bytes") / block_bytes) - 1, F.lit(0)).cast("int")
    blocks = texts.withColumn("place", F.explode(F.sequence(F.lit(0), last))).select(
        "doc_id", "text_sha256", "n_bytes", "place", F.lit(1).alias("copies"),
        F.substring(F.col("_bytes"), F.col("place") * block_bytes + 1, F.lit(block_bytes)).alias("block"),
    )
    names = _name(blocks, ["block"], "name")
    single = F.col("n_bytes") <= F.lit(block_bytes).cast("bigint")
    finished = [names.where(single)]
    names, span = names.where(~single), block_bytes
    # a pair of names covers twice the bytes; documents leave once one name covers them
    while not names.isEmpty():
        span *= 2
        odd = F.col("place") % 2 == 1
        pairs = names.groupBy("doc_id", "text_sha256", "n_bytes", F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
            # repeated rows have the same blocks: their number goes along
            (F.sum(F.when(~odd, F.col("copies"))) if span == 2 * block_bytes else F.max("copies")).cast("int").alias("copies"),
            F.max(F.when(~odd, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(-1)).alias("right"),
        )
        names = _name(pairs, ["left", "right"], "name")
        covered = F.col("n_bytes") <= F.lit(span).cast("bigint")
        finished.append(names.where(covered))
        names = names.where(~covered)
    return (
        functools.reduce(DataFrame.unionByName, finished)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("doc_id", "text_sha256", "n_bytes", "name")
    )


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which documents repeat another's text, one row per row of ``docs`` (``doc_id, text``).

    Texts are equal when identical after lower-casing A-Z only; a null text counts as
    empty.  The row with the largest doc_id of a group stays (a null id is smaller than
    any other; of repeated rows with that id exactly one stays).  Other columns of
    ``docs`` are ignored, and no rows give no rows.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    rows = step(
        text_identities(docs.select("doc_id", "text"), block_bytes).withColumn("_row", F.monotonically_increasing_id()),
        "identities",
    )
    # written first, so that adaptive execution can split a large group's side of the join
    groups = step(
        rows.groupBy("n_bytes", "name").agg(
            F.max(F.struct("doc_id", "_row")).alias("_keep"), F.count(F.lit(1)).alias("group_size")
        ),
        "groups",
    )
    return rows.join(groups, ["n_bytes", "name"]).select(
        "doc_id", F.col("_keep.doc_id").alias("keep_id"), "group_size",
        (F.col("_keep._row") == F.col("_row")).alias("kept"), "text_sha256",
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; of each group of equal texts exactly one."""
    kept = exact_duplicates(docs).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha")
    )
    sha = F.sha2(F.encode(ascii_lower(F.coalesce("text", F.lit(""))), "utf-8"), 256)
    marked = docs.withColumn("_text_sha", sha)
    # rows repeated with the same id and text are alike: any one of them stands for all
    return (
        marked.join(kept, marked["doc_id"].eqNullSafe(kept["_id"]) & (marked["_text_sha"] == kept["_sha"]), "left_semi")
        .dropDuplicates(["doc_id", "_text_sha"]).select(*docs.columns)
    )
