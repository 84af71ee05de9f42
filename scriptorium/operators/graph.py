"""Iterative graph algorithms as DataFrame loops.

Each iteration is a join plus an aggregate with map-side partial results, so
hub nodes (a paper cited by a large share of all edges, a name on thousands
of papers) are combined before any shuffle.  State is checkpointed to the
shared checkpoint folder every iteration, which bounds the lineage and keeps a
lost executor from replaying earlier iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir, materialize


def _keep(df: DataFrame, key: str, parts: int, previous: DataFrame | None = None) -> DataFrame:
    """Iterated state: checkpointed to the shared folder (bounded lineage, and
    a lost executor does not replay earlier iterations), then hash-partitioned
    on ``key`` and persisted, so the next iteration's join on that key reuses
    the partitioning and never shuffles its other side (the edges)."""
    checkpoint_dir(df.sparkSession)
    out = df.checkpoint(eager=True).repartition(parts, key).persist()
    if previous is not None:
        previous.unpersist()
    return out


def connected_components(nodes: DataFrame, edges: DataFrame, max_iter: int = 100) -> DataFrame:
    """Label every node with the smallest node of its undirected component.

    ``nodes(node)``, ``edges(src, dst)``; labels compare as binary text.
    Min-label propagation with pointer jumping: a node takes the smallest
    label among itself and its neighbours, then the label of that label.

    Only the numbers of the nodes are iterated.  The nodes themselves, which may be
    long texts, are joined once before and once after the iterations.
    """
    parts = max(1, int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # written before use, so that a node keeps its number
    numbered = materialize(nodes.select("node").distinct().withColumn("i", F.monotonically_increasing_id()))
    src, dst = (numbered.select(F.col("node").alias(end), F.col("i").alias(f"{end}_i")) for end in ("src", "dst"))
    links = edges.select("src", "dst").where(F.col("src") != F.col("dst")).join(src, "src").join(dst, "dst")
    both = F.array(F.struct("src_i", "dst_i"), F.struct(F.col("dst_i").alias("src_i"), F.col("src_i").alias("dst_i")))
    # edges stay partitioned by source and labels by node: the join below
    # then moves only the labels' side, never the edge list
    und = _keep(links.select(F.inline(both).alias("src", "dst")).distinct(), "src", parts)
    labels = held = _keep(numbered.select("i", F.col("i").alias("label")), "i", parts)
    for _ in range(max_iter):
        offers = und.join(labels.withColumnRenamed("i", "src"), "src").groupBy(F.col("dst").alias("i")).agg(
            F.min("label").alias("offer")
        )
        merged = labels.join(offers, "i", "left").select(
            "i", F.col("label").alias("old"), F.least("label", "offer").alias("label")
        )
        jumped = merged.join(merged.select(F.col("i").alias("label"), F.col("label").alias("up")), "label").select(
            "i", "old", F.least("label", "up").alias("label")
        )
        held = _keep(jumped, "i", parts, previous=held)
        labels = held.drop("old")
        if held.where(F.col("label") != F.col("old")).isEmpty():
            break
    else:
        raise RuntimeError(f"components are still changing after {max_iter} iterations")
    found = numbered.join(labels, "i")
    smallest = found.groupBy("label").agg(F.min("node").alias("smallest"))
    out = materialize(found.join(smallest, "label").select("node", F.col("smallest").alias("label")))
    for cached in (und, held):
        cached.unpersist()
    return out


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             max_iter: int = 300) -> DataFrame:
    """Rank with uniform teleport and dangling mass spread over all nodes.

    ``nodes(node)``, ``edges(src, dst)`` distinct, no self loops.  Iterates
    until the L1 change falls below ``tol``.  Edges are checkpointed
    hash-partitioned by source with their weight 1/out-degree, and ranks are
    kept partitioned the same way, so each iteration shuffles only the
    contributions (combined per destination on the map side), never the edges.
    """
    nodes = materialize(nodes.select("node").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    parts = max(1, int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("k"))
    weighted = _keep(edges.join(deg, "src").select("src", "dst", (F.lit(1.0) / F.col("k")).alias("w")), "src", parts)
    out_deg = nodes.join(deg.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce("k", F.lit(0)).alias("k")
    )
    ranks = held = _keep(out_deg.select("node", "k", F.lit(1.0 / n).alias("rank")), "node", parts)
    dangling = ranks.where(F.col("k") == 0).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_iter):
        base = (1.0 - damping) / n + damping * dangling / n
        contrib = weighted.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        new = ranks.join(contrib, "node", "left").select(
            "node", "k", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("old"),
        )
        new = held = _keep(new, "node", parts, previous=held)
        s = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.coalesce(F.sum(F.when(F.col("k") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling"),
        ).first()
        ranks = new.drop("old")
        dangling = s.dangling
        if s.delta < tol:
            break
    else:
        raise RuntimeError(f"ranks are still changing by {s.delta} after {max_iter} iterations")
    out = materialize(ranks.select("node", "rank"))
    for cached in (weighted, held):
        cached.unpersist()
    return out


def reverse_reach(targets: DataFrame, edges: DataFrame, max_hops: int) -> DataFrame:
    """Nodes with a path of at most ``max_hops`` edges to each target.

    ``targets(target)``, ``edges(src, dst)`` directed src -> dst.  Returns
    ``(target, node, hops)`` with the fewest hops, the target itself excluded.
    """
    seen = targets.select("target", F.col("target").alias("node"), F.lit(0).alias("hops"))
    frontier = seen
    for hop in range(1, max_hops + 1):
        step = frontier.join(edges.select(F.col("dst").alias("node"), "src"), "node").select(
            "target", F.col("src").alias("node")
        ).distinct()
        fresh = step.join(seen.select("target", "node"), ["target", "node"], "left_anti").withColumn(
            "hops", F.lit(hop)
        )
        fresh = materialize(fresh)
        seen = materialize(seen.unionByName(fresh))
        frontier = fresh
        if fresh.limit(1).count() == 0:
            break
    return seen.where(F.col("hops") > 0)


def bipartite_distances(source: DataFrame, memberships: DataFrame, max_iter: int = 1000) -> DataFrame:
    """Fewest shared-group links from the source members to every reachable member.

    ``source(member)``; ``memberships(member, grp)``.  One level of the search
    goes member -> its groups -> their members, minus those already reached.
    """
    members = materialize(memberships.select("member", "grp").distinct())
    seen = materialize(source.select("member", F.lit(0).alias("distance")).distinct())
    frontier = seen
    used_groups = None
    for level in range(1, max_iter + 1):
        groups = frontier.join(members, "member").select("grp").distinct()
        if used_groups is not None:
            groups = groups.join(used_groups, "grp", "left_anti")
        groups = materialize(groups)
        used_groups = groups if used_groups is None else materialize(used_groups.unionByName(groups))
        reached = groups.join(members, "grp").select("member").distinct()
        fresh = materialize(reached.join(seen, "member", "left_anti").withColumn("distance", F.lit(level)))
        if fresh.limit(1).count() == 0:
            break
        seen = materialize(seen.unionByName(fresh))
        frontier = fresh
    else:
        raise RuntimeError(f"members are still being reached after {max_iter} levels")
    return seen
