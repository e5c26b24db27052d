"""Iterative graph algorithms over edge DataFrames: PageRank, BFS hops, pointer jumping.

Each round is a join plus an aggregate; the loop on the driver only decides when
to stop (from a one-number aggregate) and cuts the lineage with ``checkpoint()``
into the cluster's checkpoint folder, so long runs neither re-compute nor grow
their plans.  The edge table is hash-partitioned by its join key once and
persisted, so rounds reuse that partitioning instead of re-shuffling the edges.
"""

from __future__ import annotations

import itertools

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylens.operators.sequence import sequence_number, stored
from relaylens.session import work_dir


def _cut(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)  # make sure a checkpoint folder exists
    return df.checkpoint(eager=True)


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    max_rounds: int = 500,
    check_every: int = 5,
    partitions: int | None = None,
) -> DataFrame:
    """PageRank over distinct directed edges ``src -> dst``; nodes are all endpoints.

    rank(v) = (1 - d) / N + d * sum(rank(u) / out(u) for u -> v) + d * dangling / N,
    iterated until no rank moves by more than ``tolerance`` of itself, so that the
    accuracy doesn't depend on the number of nodes.  Raises an error if that takes more
    than ``max_rounds``.  Returns ``node, rank``.
    """
    spark = edges.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.select("src", "dst").distinct()
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    out_deg = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_deg"))
    nodes = _cut(nodes.join(out_deg, "node", "left").fillna(0, ["out_deg"]).repartition(n_parts, "node"))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    links = edges.repartition(n_parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    ranks = nodes.select("node", "out_deg", F.lit(1.0 / n).alias("rank"))
    for i in range(1, max_rounds + 1):
        dangling = ranks.where(F.col("out_deg") == 0).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        shares = links.join(
            ranks.where(F.col("out_deg") > 0).select(
                F.col("node").alias("src"), (F.col("rank") / F.col("out_deg")).alias("share")
            ),
            "src",
        )
        incoming = shares.groupBy(F.col("dst").alias("node")).agg(F.sum("share").alias("incoming"))
        new = (
            ranks.select("node", "out_deg", F.col("rank").alias("old"))
            .join(incoming, "node", "left")
            .select(
                "node",
                "out_deg",
                "old",
                (
                    F.lit((1.0 - damping) / n)
                    + F.lit(damping) * F.coalesce("incoming", F.lit(0.0))
                    + F.lit(damping) * dangling / F.lit(n)
                ).alias("rank"),
            )
        )
        new = _cut(new)
        if i % check_every == 0 or i == max_rounds:
            delta = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0]
            ranks = new.drop("old")
            if delta is not None and delta <= tolerance:
                break
        else:
            ranks = new.drop("old")
    else:
        raise RuntimeError(f"ranks still move after {max_rounds} rounds")
    links.unpersist()
    return ranks.select("node", "rank")


def bfs_hops(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Fewest directed hops from any seed (``node``) to every reachable node.

    Frontier expansion: each round joins the newly reached nodes with the edges and
    keeps targets not reached before.  Returns ``node, hops`` (seeds have 0).
    """
    spark = edges.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = edges.select("src", "dst").distinct().repartition(n_parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    reached = _cut(seeds.select("node").distinct().withColumn("hops", F.lit(0)))
    frontier = reached
    for hop in itertools.count(1):
        step = frontier.select(F.col("node").alias("src")).join(links, "src").select(F.col("dst").alias("node"))
        fresh = _cut(step.distinct().join(reached.select("node"), "node", "left_anti").withColumn("hops", F.lit(hop)))
        if fresh.isEmpty():
            break
        reached = _cut(reached.unionByName(fresh))
        frontier = fresh
    links.unpersist()
    return reached


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` links from every ``node`` to the end of its chain.

    Pointer jumping: each round every unresolved node jumps to its pointer's
    pointer, so a chain of length L resolves in about log2(L) rounds.  A chain ends
    at a node without parent (``missing`` false) or at a parent that is not a node
    (``missing`` true).  Nodes on or leading into a cycle never resolve; they come
    back with null ``root`` and ``depth`` (and ``missing`` false).  Returns ``node, root, depth, missing``.
    """
    base = nodes.select("node", "parent")
    known = base.select(F.col("node").alias("parent"), F.lit(True).alias("parent_known"))
    state = base.join(known, "parent", "left").select(
        "node",
        F.when(F.col("parent_known").isNotNull(), F.col("parent")).alias("ptr"),
        F.when(F.col("parent_known").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        F.col("parent_known").isNull().alias("done"),
        F.when(F.col("parent_known").isNull(), F.col("node")).alias("root"),
        F.when(F.col("parent_known").isNull(), F.lit(0)).alias("depth"),
        (F.col("parent").isNotNull() & F.col("parent_known").isNull()).alias("missing"),
    )
    state = _cut(state)
    pending = state.where(~F.col("done")).count()
    while pending:
        target = state.select(
            F.col("node").alias("ptr"),
            F.col("ptr").alias("t_ptr"),
            F.col("dist").alias("t_dist"),
            F.col("done").alias("t_done"),
            F.col("root").alias("t_root"),
            F.col("depth").alias("t_depth"),
            F.col("missing").alias("t_missing"),
        )
        todo = state.where(~F.col("done")).join(target, "ptr", "left")
        finished = F.col("t_done")
        stepped = todo.select(
            "node",
            F.when(finished, F.lit(None)).otherwise(F.col("t_ptr")).alias("ptr"),
            F.when(finished, F.col("dist")).otherwise(F.col("dist") + F.col("t_dist")).alias("dist"),
            finished.alias("done"),
            F.when(finished, F.col("t_root")).alias("root"),
            F.when(finished, F.col("dist") + F.col("t_depth")).alias("depth"),
            F.when(finished, F.col("t_missing")).otherwise(F.lit(False)).alias("missing"),
        )
        state = _cut(state.where(F.col("done")).unionByName(stepped))
        still = state.where(~F.col("done")).count()
        if still == pending:
            break
        pending = still
    return state.select(
        "node",
        F.when(F.col("done"), F.col("root")).alias("root"),
        F.when(F.col("done"), F.col("depth")).alias("depth"),
        F.when(F.col("done"), F.col("missing")).otherwise(F.lit(False)).alias("missing"),
    )


def numbered(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct edges with numbers in place of keys, and the accounts as ``key, n``.

    Numbers follow the order of the keys, start at 1 and leave no gaps.  They take an eighth
    of the room of a 64-digit key, which every later shuffle of the graph saves.
    """
    edges = stored(edges.select("src", "dst").distinct(), "edges")
    keys = edges.select(F.col("src").alias("key")).union(edges.select("dst")).distinct()
    nodes = stored(sequence_number(keys, [], [F.col("key")], "n"), "accounts")
    end = lambda side: nodes.select(F.col("key").alias(side), F.col("n").alias(f"{side}_n"))
    both = edges.join(end("src"), "src").join(end("dst"), "dst")
    return stored(both.select(F.col("src_n").alias("src"), F.col("dst_n").alias("dst")), "numbered-edges"), nodes


def count_triangles(edges: DataFrame) -> DataFrame:
    """For every node its ``links`` (nodes on an edge with it, in either direction) and the ``triangles`` it is part of.

    Each link points from the node with fewer links to the one with more, so that even a hub points
    to few nodes (at most the square root of twice the number of links), and every triangle is
    found once, where the lists of a link's two ends overlap.  Returns ``n, links, triangles``.
    """
    both = edges.select("src", "dst").union(edges.select("dst", "src")).where("src != dst").distinct()
    degrees = stored(both.groupBy(F.col("src").alias("n")).agg(F.count(F.lit(1)).alias("links")), "links")
    end = lambda side: degrees.select(F.col("n").alias(side), F.struct("links", "n").alias(f"{side}_rank"))
    up = both.where("src < dst").join(end("src"), "src").join(end("dst"), "dst")
    ends = F.struct(F.least("src_rank", "dst_rank").alias("low"), F.greatest("src_rank", "dst_rank").alias("high"))
    up = stored(up.select(ends.alias("e")).select(F.col("e.low.n").alias("low"), F.col("e.high.n").alias("high")), "directed-links")
    lists = up.groupBy("low").agg(F.collect_list("high").alias("above"))
    third = F.array_intersect("above", "above_high").alias("third")
    found = up.join(lists, "low").join(lists.select(F.col("low").alias("high"), F.col("above").alias("above_high")), "high")
    found = found.select("low", "high", third).where(F.size("third") > 0)
    one = F.transform("third", lambda n: F.struct(n.alias("n"), F.lit(1).alias("t")))
    ends = F.array(*[F.struct(F.col(c).alias("n"), F.size("third").alias("t")) for c in ("low", "high")])
    counts = found.select(F.inline(F.concat(ends, one))).groupBy("n").agg(F.sum("t").alias("triangles"))
    return degrees.join(counts, "n", "left").select("n", "links", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))


def spread_labels(links: DataFrame, max_rounds: int) -> DataFrame:
    """Label propagation over links that stand in both directions (``src, dst``); returns ``node, label``.

    Every node starts with its own label.  In each round all nodes at once take the label most
    frequent among their neighbours' and their own, of equally frequent ones the smallest.  It
    ends with the first round that changes nothing, at the latest after ``max_rounds``.
    """
    links = stored(links.select("src", "dst").distinct(), "links")
    labels = _cut(links.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")))
    for _ in range(max_rounds):
        heard = links.join(labels.withColumnRenamed("node", "dst"), "dst").select(F.col("src").alias("node"), "label")
        # counted per label first, so a node with very many neighbours is added up before the shuffle
        votes = heard.union(labels).groupBy("node", "label").agg(F.count(F.lit(1)).alias("votes"))
        chosen = votes.groupBy("node").agg(F.min(F.struct(-F.col("votes"), "label")).alias("best")).select("node", F.col("best.label").alias("new"))
        after = _cut(labels.join(chosen, "node"))
        labels = after.select("node", F.col("new").alias("label"))
        if after.where("label != new").isEmpty():
            break
    return labels
