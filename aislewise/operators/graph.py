"""Graph computations by iterated DataFrame joins: connected components and
weighted PageRank. Each round is a join and an aggregation; the state is
checkpointed to the shared checkpoint folder so that plans stay short and a
lost executor recomputes only from the last checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.session import cut_lineage

CHECKPOINT_EVERY = 5


def _attach_to_smallest(edges: DataFrame) -> DataFrame:
    """For each node, its neighbours and itself point at the smallest of them;
    ``edges`` lists each node's neighbours as (node, other).

    The smallest neighbours are keyed by an aggregate of the node, so that Spark
    shuffles them for the join. Only then can adaptive execution split the edges
    of a node with very many neighbours over several tasks."""
    smallest = edges.groupBy("node").agg(F.max("node").alias("same"), F.min("other").alias("low")).select(F.col("same").alias("node"), "low")
    return edges.join(smallest, "node").withColumn("low", F.least("node", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component, component_size) for every node of an undirected
    graph given as (src, dst) edges; component is the smallest node id
    reachable from the node.

    Alternates two steps until the edges stop changing: a node's larger
    neighbours move to its smallest neighbour, then its smaller neighbours and
    the node itself do. Every component shrinks to a star around its smallest
    node, in a number of rounds that grows with the logarithm of the graph,
    also on long chains.
    """
    edges = cut_lineage(edges.select("src", "dst").distinct())
    state = edges.filter("src != dst").select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other"))
    loops = edges.filter("src = dst").select(F.col("src").alias("node")).distinct()
    state, seen = cut_lineage(state.distinct()), None
    while True:
        mark = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        both = state.unionByName(state.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _attach_to_smallest(both).filter("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        small = _attach_to_smallest(large.distinct())
        state = cut_lineage(
            small.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
            .filter("node != other")
            .distinct()
        )
    stars = state.select("node", F.col("other").alias("component"))
    roots = stars.select(F.col("component").alias("node"), "component").distinct()
    labels = stars.unionByName(roots)
    labels = labels.unionByName(loops.join(labels, "node", "left_anti").select("node", F.col("node").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8,
                      max_rounds: int = 500) -> DataFrame:
    """(node, score) for an undirected graph of (src, dst, weight) edges.

    Each node passes its score to its neighbours in proportion to edge
    weight; the teleport is uniform and scores sum to 1. Iterates until the
    largest change of any score in one round is below ``tolerance`` times
    that score, which bounds its distance from the fixed point by about
    ``tolerance * damping / (1 - damping)``. Convergence is tested on the
    checkpoint rounds only, so most rounds add no job of their own.
    """
    edges = cut_lineage(edges.select("src", "dst", "weight"))
    sym = edges.unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    )
    out_weight = cut_lineage(sym.groupBy("src").agg(F.sum("weight").alias("_out")))
    transitions = cut_lineage(
        sym.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    )
    nodes = out_weight.select(F.col("src").alias("node"))
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(0.0))
    teleport = (1.0 - damping) / n
    # Without the teleport, a walk on an undirected graph settles in
    # proportion to weighted degree; starting there needs far fewer rounds.
    total = out_weight.agg(F.sum("_out")).first()[0]
    ranks = cut_lineage(out_weight.select(F.col("src").alias("node"), (F.col("_out") / F.lit(total)).alias("score")))
    for round_no in range(1, max_rounds + 1):
        received = transitions.join(ranks.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(
            F.sum(F.col("p") * F.col("score")).alias("_in")
        )
        new = nodes.join(received.withColumnRenamed("dst", "node"), "node", "left").select(
            "node", (F.lit(teleport) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("score")
        )
        # Rounds chain lazily; every few rounds the state is written to the
        # shared checkpoint folder, so the lineage never grows long, and the
        # change from the round before is measured.
        if round_no % CHECKPOINT_EVERY:
            ranks = new
            continue
        new = cut_lineage(new)
        delta = new.join(ranks.withColumnRenamed("score", "old"), "node").agg(
            F.max(F.abs(F.col("score") - F.col("old")) / F.col("score")).alias("d")
        ).first()["d"]
        ranks = new
        if delta is not None and delta < tolerance:
            return ranks
    raise RuntimeError(f"scores still change by over {tolerance} of themselves after {max_rounds} rounds")
