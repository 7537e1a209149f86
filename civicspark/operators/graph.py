"""Iterative graph algorithms on DataFrames: PageRank, connected components, tree walks.

Each step joins the links with the current node values and groups the result; a small aggregate
decides when to end. The lineage is cut with a reliable ``checkpoint()``, so long runs neither grow
their plans nor lose progress to a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.session import checkpoint_dir

STEPS_PER_JOB = 10


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-8) -> DataFrame:
    """PageRank with dangling-node mass spread evenly: the unique ranks summing to 1 with
    ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/W(u) + sum_{u dangling} r(u)/N)``.

    ``nodes``: column ``id``; ``edges``: ``src, dst, w`` (positive weights). Up to scale the ranks
    solve ``x(v) = 1 + d * sum_u x(u) w(u,v)/W(u)``, which needs no totals between steps, so
    ``STEPS_PER_JOB`` steps run in one job. Ends when no rank can still change by more than ``tol``
    of its value.
    """
    checkpoint_dir(nodes.sparkSession)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("total_w"))
    links = edges.join(out_w, "src").select("src", "dst", (damping * F.col("w") / F.col("total_w")).alias("p")).checkpoint()
    reached = links.select(F.col("dst").alias("src"), F.lit(1.0).alias("x")).distinct().checkpoint()
    left = damping**STEPS_PER_JOB / (1 - damping**STEPS_PER_JOB)
    while True:
        after = reached
        for _ in range(STEPS_PER_JOB):
            given = links.join(after, "src", "left").select("dst", (F.col("p") * F.coalesce("x", F.lit(1.0))).alias("part"))
            after = given.groupBy(F.col("dst").alias("src")).agg((1 + F.sum("part")).alias("x"))
        after = after.checkpoint()
        change = after.join(reached.withColumnRenamed("x", "old"), "src").agg(F.max((F.col("x") - F.col("old")) / F.col("x"))).first()[0]
        reached = after
        if not change or change * left < tol:
            break
    values = nodes.select("id").distinct().join(reached.withColumnRenamed("src", "id"), "id", "left")
    values = values.select("id", F.coalesce("x", F.lit(1.0)).alias("x"))
    total = values.agg(F.sum("x")).first()[0] or 1.0
    return values.select("id", (F.col("x") / total).alias("rank"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest id of its connected component.

    ``nodes``: column ``id``; ``edges``: ``a, b`` (undirected). Alternates two contractions until
    the links stop changing: every node hands its smallest neighbour first to its larger, then to
    its smaller neighbours. Each component shrinks to a star around its smallest id in a number
    of rounds that grows with the logarithm of its size, also for long chains.
    """
    checkpoint_dir(nodes.sparkSession)
    links = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
        .checkpoint()
    )
    seen = _fingerprint(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        nearest = both.groupBy("hi").agg(F.least(F.min("lo"), F.first("hi")).alias("root"))
        larger = (
            links.join(nearest.withColumnRenamed("hi", "lo"), "lo").select("hi", F.col("root").alias("lo")).distinct()
        )
        smallest = larger.groupBy("hi").agg(F.min("lo").alias("root"))
        links = (
            larger.join(smallest, "hi")
            .select(F.explode(F.array(F.struct("hi", "root"), F.struct(F.col("lo").alias("hi"), "root"))).alias("x"))
            .select(F.col("x.hi").alias("hi"), F.col("x.root").alias("lo"))
            .where(F.col("hi") != F.col("lo"))
            .distinct()
            .checkpoint()
        )
        before, seen = seen, _fingerprint(links)
        if seen == before:
            break
    roots = links.select(F.col("hi").alias("id"), F.col("lo").alias("root"))
    return nodes.select("id").distinct().join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("component"))


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    """Number of links and a sum of their hashes: equal when nothing changed."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
    return row[0], int(row[1] or 0)


def tree_roots(nodes: DataFrame) -> DataFrame:
    """Root and depth of every node of a forest given as ``id, parent_id`` (null parent = root).

    A parent that is not a node itself is the root of its children. Every round doubles the way
    each node has looked up, so chains of any depth end after a few rounds; nodes on or below a
    circle have no root and keep null.
    """
    checkpoint_dir(nodes.sparkSession)
    known = nodes.select(F.col("id").alias("parent_id"), F.lit(True).alias("known")).distinct()
    walk = nodes.join(known, "parent_id", "left").select(
        "id",
        "parent_id",
        F.coalesce("parent_id", "id").alias("anc"),
        F.when(F.col("parent_id").isNull(), 0).otherwise(1).cast("long").alias("depth"),
        (F.col("parent_id").isNull() | F.col("known").isNull()).alias("ended"),
    ).checkpoint()
    longest, seen = walk.count(), 1
    while seen <= longest and walk.where("not ended").limit(1).count():
        up = walk.select(F.col("id").alias("anc"), F.col("anc").alias("next"), F.col("depth").alias("more"), F.col("ended").alias("ends"))
        todo = walk.where("not ended").join(up, "anc")
        todo = todo.select("id", "parent_id", F.col("next").alias("anc"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("ended"))
        walk, seen = walk.where("ended").unionByName(todo).checkpoint(), 2 * seen
    root, depth = F.when(F.col("ended"), F.col("anc")), F.when(F.col("ended"), F.col("depth").cast("int"))
    return walk.select("id", "parent_id", root.alias("root_id"), depth.alias("depth"))
