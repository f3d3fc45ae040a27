"""Iterative graph algorithms that checkpoint and run to convergence, with no iteration limit."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from postlytics.operators.skew import (
    add_salt,
    join_salted,
    join_lookup,
    collect_salts,
    with_group_totals,
)
from postlytics.session import truncate_lineage, materialize_table

MAX_BROADCAST_NODES = 100_000
EDGES_PER_SHARD = 100_000
_STEPS_PER_CHECKPOINT = 5
_CONTRACTIONS_PER_DRAW = 8
_CHECKPOINTED_PASSES = 8


def _truncate_lineage(df: DataFrame, iteration: int) -> DataFrame:
    """Truncate the lineage of a DataFrame that the next iteration will self-join.

    A checkpoint inherits the planner's size estimate, and each self-join doubles the digits of
    that estimate until planning stalls. Later iterations write a table to reset it to a real size.
    """
    if iteration < _CHECKPOINTED_PASSES:
        return truncate_lineage(df)
    return materialize_table(df, "graph")


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Run PageRank on the distinct ``src, dst`` edges; return ``node, in_links, out_links, score``.

    Dangling nodes distribute their score evenly over all nodes, so the scores are
    proportional to the solution of ``rank = 1 + damping * inflow``. Each score has a
    relative error of at most ``tolerance``.

    Edges are not reshuffled between iterations. Ranks are broadcast for graphs of up to
    ``max_broadcast_nodes`` nodes. For larger graphs, edges are partitioned by source once,
    and a node with more than ``links_per_shard`` outgoing edges is sharded across tasks.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be in [0, 1) and tolerance above 0")
    edges = truncate_lineage(edges.select("src", "dst").distinct())
    nodes = truncate_lineage(_compute_node_degrees(edges, links_per_shard))
    node_count, max_shards = nodes.selectExpr("count(*)", "max(shards)").first()
    degrees = nodes.select("node", "in_links", "out_links")
    if not node_count:
        return degrees.withColumn("score", lit(0.0))

    join_keys = ["node", "shard"] if max_shards > 1 else ["node"]
    transitions = _build_transitions(edges, nodes, damping)
    if node_count <= max_broadcast_nodes:
        join_strategy = "broadcast"
        transitions = truncate_lineage(transitions)
    else:
        num_partitions = int(
            edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        join_strategy = "shuffle_hash"
        transitions = transitions.repartition(num_partitions, *join_keys).persist()
    try:
        ranks = nodes.selectExpr("node", "shards", "1D AS rank")
        step = partial(
            _spread_ranks, routes=transitions, keys=join_keys, strategy=join_strategy
        )
        return degrees.join(
            _iterate_until_converged(ranks, step, node_count, tolerance), "node"
        )
    finally:
        transitions.unpersist()


def _iterate_until_converged(
    ranks: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    node_count: int,
    tolerance: float,
) -> DataFrame:
    """Repeat ``step`` until every score is provably within ``tolerance`` of the solution.

    If the last step changed every rank by between ``min_delta <= 0`` and ``max_delta >= 0``,
    the relative error of each score is at most ``(max_delta - min_delta) / (1 - max_delta)``.

    Each checkpoint rescales the inflow to balance total rank, which more than halves the
    iterations on social graphs. Rescaling overshoots on layered graphs, so it is disabled once
    the L1 residual fails to halve between checkpoints.
    """
    should_rescale, prev_residual = True, math.inf
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            ranks = step(ranks)
        ranks = truncate_lineage(ranks)
        min_delta, max_delta, net_delta, residual, total_rank = ranks.selectExpr(
            "least(min(change), 0)",
            "greatest(max(change), 0)",
            "sum(change)",
            "sum(abs(change))",
            "sum(rank)",
        ).first()
        if max_delta - min_delta <= tolerance * (1 - max_delta):
            return ranks.select("node", (col("rank") / total_rank).alias("score"))
        should_rescale = should_rescale and residual <= prev_residual / 2
        prev_residual = residual
        if should_rescale:
            scale = node_count / (node_count - net_delta)
            ranks = ranks.withColumn("rank", 1 + (col("rank") - 1) * scale)


def _compute_node_degrees(edges: DataFrame, links_per_shard: int) -> DataFrame:
    endpoints = add_salt(edges, "dst").selectExpr(
        "*", "stack(2, src, 0, 1, dst, 1, 0) AS (node, incoming, outgoing)"
    )
    return endpoints.groupBy("node").agg(
        expr("sum(incoming) AS in_links"),
        expr("sum(outgoing) AS out_links"),
        expr(f"1 + sum(outgoing) DIV {links_per_shard} AS shards"),
        collect_salts(),
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return one row per edge with its damped transition weight, plus one self-loop per node.

    Self-loops have zero weight. They keep nodes without incoming edges in the result and carry
    each node's previous rank and shard count, which avoids a second join per iteration.
    """
    out_edges = add_salt(edges.withColumnRenamed("src", "node"), "dst")
    weighted_edges = join_salted(out_edges, nodes, ["node"]).selectExpr(
        "node",
        "pmod(hash(dst), shards) AS shard",
        "dst",
        f"{damping}D / out_links AS share",
        "0L AS own_shards",
    )
    return weighted_edges.union(nodes.selectExpr("node", "0L", "node", "0D", "shards"))


def _spread_ranks(
    ranks: DataFrame, routes: DataFrame, keys: list[str], strategy: str
) -> DataFrame:
    sharded_ranks = ranks.selectExpr(
        "node", "rank", "explode(sequence(0L, shards - 1)) AS shard"
    )
    return (
        routes.join(sharded_ranks.select(*keys, "rank").hint(strategy), keys)
        .groupBy(expr("dst AS node"))
        .agg(
            expr("max(own_shards) AS shards"),
            expr("1 + sum(share * rank) AS rank"),
            expr("1 + sum(share * rank) - sum(if(own_shards > 0, rank, 0)) AS change"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component, size``, identifying each component by its smallest node.

    The graph is contracted until no edges remain: each node is labelled with the lowest-hashing
    node among itself and its neighbours, and nodes with the same label are merged. The graph
    shrinks geometrically, so even a long chain needs only O(log n) contractions. See
    Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
    """
    edges = truncate_lineage(_to_undirected_edges(edges).distinct())
    label_mappings = []
    while not label_mappings or not edges.isEmpty():
        mapping, edges = _contract_graph(edges, len(label_mappings))
        label_mappings.append(mapping)

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        final_labels = labels.toDF("name", "final_name")
        resolved = join_lookup(
            mapping, final_labels, "name", spread_by="node", how="left"
        )
        labels = resolved.selectExpr("node", "coalesce(final_name, name) AS name")
    return with_group_totals(
        truncate_lineage(labels),
        "name",
        expr("min(node) AS component"),
        expr("count(*) AS size"),
        spread_by="node",
    ).select("node", "component", "size")


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("src != dst").selectExpr(
        "least(src, dst) AS a", "greatest(src, dst) AS b"
    )


def _contract_graph(edges: DataFrame, iteration: int) -> tuple[DataFrame, DataFrame]:
    """Contract once; return the node-to-label mapping and the edges between distinct labels."""
    endpoints = add_salt(
        edges.selectExpr("*", "stack(2, a, b, b, a) AS (node, other)"), "other"
    )
    seed = iteration // _CONTRACTIONS_PER_DRAW
    min_hash_node = f"if(xxhash64(other, {seed}) < xxhash64(node, {seed}), other, node)"
    labels = truncate_lineage(
        endpoints.groupBy("node").agg(
            expr(f"min_by({min_hash_node}, xxhash64({min_hash_node}, {seed})) AS name"),
            collect_salts(),
        )
    )
    relabelled_edges = (
        join_salted(endpoints, labels, ["node"])
        .groupBy("a", "b")
        .agg(expr("min(name) AS src"), expr("max(name) AS dst"))
    )
    return labels.select("node", "name"), _truncate_lineage(
        _to_undirected_edges(relabelled_edges).distinct(), iteration
    )


def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve ``node, parent`` rows to ``node, root, depth``. A root is a node without a row.

    Uses pointer jumping, which doubles the distance covered in each iteration. An acyclic chain
    has nodes at every smaller depth, so once an iteration resolves no nodes, the rest must lead
    into cycles. Those get a null root and depth.
    """
    paths = truncate_lineage(
        parents.selectExpr("node", "parent AS root", "1 AS depth", "false AS done")
    )
    resolved_paths: list[DataFrame] = []
    while True:
        pending_paths = paths.filter("NOT done")
        all_paths = reduce(DataFrame.union, resolved_paths, pending_paths)
        ancestors = all_paths.selectExpr(
            "node AS root", "struct(root, depth, done) AS ahead"
        )
        extended_paths = join_lookup(
            pending_paths, ancestors, "root", spread_by="node", how="left"
        ).selectExpr(
            "node",
            "coalesce(ahead.root, root) AS root",
            "try_add(depth, coalesce(ahead.depth, 0)) AS depth",
            "coalesce(ahead.done, true) AS done",
        )
        paths = _truncate_lineage(extended_paths, len(resolved_paths))
        resolved_paths.append(paths.filter("done"))
        resolved_count, pending_count = paths.selectExpr(
            "count_if(done)", "count_if(NOT done)"
        ).first()
        if not resolved_count or not pending_count:
            break
    cyclic_paths = paths.filter("NOT done").selectExpr("node", "NULL", "NULL", "done")
    return reduce(DataFrame.union, [*resolved_paths, cyclic_paths]).drop("done")
