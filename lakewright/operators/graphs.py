"""Iterative graph algorithms built from joins and aggregations.

Each loop iteration is checkpointed to shared storage, which keeps query plans short and limits recomputation after
an executor loss to one iteration. Convergence metrics are collected during that write. There is no iteration limit:
every algorithm runs until it converges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from lakewright.operators.joins import lookup_join
from lakewright.session import estimate_task_count
from lakewright.workspace import store

RANK_CHECKPOINT_INTERVAL = 5


def _node_weights(edges: DataFrame) -> DataFrame:
    outgoing = edges.selectExpr("source AS node", "weight AS sent", "0 AS received")
    endpoints = outgoing.union(edges.selectExpr("target", "0", "weight"))
    return endpoints.groupBy("node").agg(
        F.sum("sent").alias("out_weight"), F.sum("received").alias("in_weight")
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each edge with its transition probability (`chance`), plus a zero-probability self-loop for each node.

    The self-loop carries the node, its weights and its previous score through every iteration, even if the node has
    no incoming edges.
    """
    transitions = edges.join(nodes, col("source") == col("node")).selectExpr(
        "source", "target", "weight / out_weight AS chance"
    )
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0D AS chance", "out_weight", "in_weight"
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _rank_step(
    transitions: DataFrame, ranks: DataFrame, damping: float, teleport: float
) -> DataFrame:
    contributions = transitions.join(
        ranks.selectExpr("node AS source", "score"), "source"
    )
    return contributions.groupBy(col("target").alias("node")).agg(
        F.max("out_weight").alias("out_weight"),
        F.max("in_weight").alias("in_weight"),
        expr("max(score) FILTER (WHERE out_weight IS NOT NULL)").alias("old_score"),
        (expr("sum(chance * score)") * damping + teleport).alias("score"),
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute PageRank for edges (source, target, weight) with positive weights, as (node, out_weight, in_weight, score).

    Scores sum to 1, and each has a relative error within `tolerance`. If every node receives j from teleportation
    and no score changed by more than c in an iteration, the relative error is at most c / j. Normalizing the scores
    at most doubles that bound.
    """
    edges = store(edges).rows
    nodes = store(_node_weights(edges), weight=F.sum("in_weight"))
    if not nodes.row_count:
        return nodes.rows.withColumn("score", lit(0.0))
    transitions = store(_build_transitions(edges, nodes.rows)).rows

    score = col("score")
    ranks = nodes.rows.withColumn("score", col("in_weight") / nodes.measures["weight"])
    dangling_mass = 0.0
    while True:
        teleport = (1 - damping + damping * dangling_mass) / nodes.row_count
        for _ in range(RANK_CHECKPOINT_INTERVAL):
            ranks = _rank_step(transitions, ranks, damping, teleport)
        checkpoint = store(
            ranks,
            total=F.sum(score),
            moved=F.max(F.abs(score - col("old_score"))),
            at_dead_ends=F.sum(when(col("out_weight") == 0, score).otherwise(0)),
        )
        total_score = checkpoint.measures["total"]
        ranks = checkpoint.rows.drop("old_score").withColumn(
            "score", score / total_score
        )
        if 2 * checkpoint.measures["moved"] / teleport < tolerance * (1 - tolerance):
            return ranks
        dangling_mass = checkpoint.measures["at_dead_ends"] / total_score


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute shortest paths between all reachable pairs of distinct nodes, as (source, target, cost, hops).

    `edges` has one row (source, target, cost) per pair, with non-negative integer costs. Ties on cost are broken by
    fewest hops. Each iteration extends only the paths that improved in the previous one.
    """
    stored_edges = store(
        edges.filter("source <> target"), sources=approx_count_distinct("source")
    )
    avg_out_degree = stored_edges.row_count / max(stored_edges.measures["sources"], 1)
    # Pack cost and hops into one number so that a plain min() orders by cost, then by hops.
    scale = stored_edges.row_count + 2
    packed_edges = stored_edges.rows.select(
        "source", "target", (col("cost") * scale + 1).alias("length")
    )
    next_edges = packed_edges.toDF("via", "target", "extra")

    paths = packed_edges.withColumn("improved", lit(True))
    improved_count = stored_edges.row_count
    while improved_count:
        extended_paths = (
            paths.filter("improved")
            .repartition(
                estimate_task_count(
                    edges.sparkSession, improved_count * avg_out_degree
                ),
                "source",
            )
            .withColumnRenamed("target", "via")
            .join(next_edges, "via")
            .filter("source <> target")
            .select("source", "target", (col("length") + col("extra")).alias("length"))
        )
        known_paths = paths.select(
            "source", "target", "length", col("length").alias("known")
        )
        best_paths = (
            extended_paths.unionByName(known_paths, allowMissingColumns=True)
            .groupBy("source", "target")
            .agg(
                F.min("length").alias("length"),
                (~F.min("length").eqNullSafe(F.min("known"))).alias("improved"),
            )
        )
        checkpoint = store(best_paths, improved=count_if("improved"))
        paths = checkpoint.rows
        improved_count = checkpoint.measures["improved"]
    return paths.selectExpr(
        "source",
        "target",
        f"length div {scale} AS cost",
        f"CAST(length % {scale} AS int) AS hops",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges (source, target) with its `component`, the smallest node it can reach.

    Those root nodes are omitted from the output. In each iteration, a node takes its smallest neighbour as its parent.
    The edge to the parent is shortcut to the grandparent, and all other edges are rewired to their endpoints' parents
    (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components"). The edge count never
    increases, and the number of iterations is logarithmic in the length of the longest chain.
    """
    high, low = col("high"), col("low")
    pairs = edges.filter("source <> target")
    links = store(
        pairs.select(
            greatest("source", "target").alias("high"),
            least("source", "target").alias("low"),
        )
    )
    while True:
        parents = store(links.rows.groupBy("high").agg(F.min(low).alias("parent")))
        joined = lookup_join(links.rows, parents, ["high"])
        joined = lookup_join(
            joined,
            parents.select(high.alias("low"), col("parent").alias("above")),
            ["low"],
            "left",
        )
        new_source = when(low == col("parent"), high).otherwise(col("parent"))
        new_target = coalesce("above", low)
        rewired = (
            joined.filter(new_source != new_target)
            .groupBy(
                greatest(new_source, new_target).alias("new_high"),
                least(new_source, new_target).alias("new_low"),
            )
            .agg(bool_or((new_source != high) | (new_target != low)).alias("moved"))
        )
        links = store(rewired.toDF("high", "low", "moved"), moved=count_if("moved"))
        if not links.measures["moved"]:
            return links.rows.select(high.alias("node"), low.alias("component"))


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve acyclic links (node, successor, value) to the terminal `value` and `length` of each node's chain.

    A null successor ends a chain. Pointer jumping doubles the distance covered in each iteration, so a chain of
    n nodes takes log2(n) iterations.
    """
    unresolved_count = count("successor")
    initial_chains = links.select(
        "node", "successor", "value", lit(1).cast("bigint").alias("length")
    )
    chains = store(initial_chains, unfinished=unresolved_count)
    while chains.measures["unfinished"]:
        successors = chains.select(
            col("node").alias("successor"),
            struct("successor", "value", "length").alias("rest"),
        )
        advanced = lookup_join(
            chains.rows.filter("successor IS NOT NULL"), successors, ["successor"]
        ).select(
            "node",
            "rest.successor",
            "rest.value",
            (col("length") + col("rest.length")).alias("length"),
        )
        chains = store(
            advanced.unionByName(chains.rows.filter("successor IS NULL")),
            unfinished=unresolved_count,
        )
    return chains.rows.drop("successor")
