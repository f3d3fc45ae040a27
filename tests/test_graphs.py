"""Tests comparing the iterative graph algorithms with exact reference solutions."""

import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from postlytics.operators import graphs
from postlytics.operators.graphs import connected_components, page_rank, find_roots
from postlytics.queries import network
from postlytics.sources.schemas import LONG, record
from tests.builders import make_df
from tests.comparing import connect, collect_rows


def make_links_df(spark, edges):
    rows = [{"src": src, "dst": dst} for src, dst in edges]
    return make_df(spark, rows, record(src=LONG, dst=LONG))


def mention_links(data_dir, condition="true"):
    sql = f"SELECT author, account_id FROM mentioned WHERE author <> account_id AND {condition}"
    with connect(data_dir) as connection:
        return connection.sql(f"{network.WITH_MENTIONS} {sql}").fetchall()


def assert_is_page_rank(result, edges, tolerance=0.01):
    edges = set(edges)
    node_index = {
        node: i
        for i, node in enumerate(sorted({node for edge in edges for node in edge}))
    }
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    rows = sorted(collect_rows(result))
    assert [row[:3] for row in rows] == [
        (node, in_degree[node], out_degree[node]) for node in node_index
    ]
    if not rows:
        return
    num_nodes = len(node_index)
    transition = np.zeros((num_nodes, num_nodes))
    transition[:, [i for node, i in node_index.items() if not out_degree[node]]] = (
        1 / num_nodes
    )
    for src, dst in edges:
        transition[node_index[dst], node_index[src]] = 1 / out_degree[src]
    exact = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition, np.full(num_nodes, 0.15 / num_nodes)
    )
    assert [row[3] for row in rows] == pytest.approx(exact, rel=tolerance)
    assert sum(row[3] for row in rows) == pytest.approx(1)


def reference_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def test_influence_rank_matches_exact_page_rank(spark, data_dir):
    assert_is_page_rank(
        network.mention_influence_rank(spark, data_dir), mention_links(data_dir)
    )


@pytest.mark.parametrize("max_broadcast_nodes", [0, 1000])
def test_page_rank_with_sharded_hub_rank_sink_and_long_chain(
    spark, max_broadcast_nodes
):
    hub = [(0, leaf) for leaf in range(1, 60)] + [(leaf, 0) for leaf in range(1, 40)]
    chain = [(node, node + 1) for node in range(59, 100)]
    edges = hub + chain + [(100, 101), (101, 100), (0, 1)]
    limits = {"max_broadcast_nodes": max_broadcast_nodes, "links_per_shard": 10}
    assert_is_page_rank(page_rank(make_links_df(spark, edges), **limits), edges)


def test_page_rank_converges_quickly_with_high_fan_in(spark, monkeypatch):
    edges = [(leaf, 1) for leaf in range(100, 600)] + [
        (node, node + 1) for node in range(1, 5)
    ]
    spread_ranks_spy = Mock(wraps=graphs._spread_ranks)
    monkeypatch.setattr(graphs, "_spread_ranks", spread_ranks_spy)
    assert_is_page_rank(page_rank(make_links_df(spark, edges)), edges)
    assert spread_ranks_spy.call_count <= 15


def test_page_rank_is_uniform_on_ring_graph(spark):
    ring = [(node, (node + 1) % 5) for node in range(5)]
    assert_is_page_rank(page_rank(make_links_df(spark, ring)), ring, tolerance=1e-9)


def test_communities_match_connected_components(spark, data_dir):
    actual = sorted(collect_rows(network.mention_communities(spark, data_dir)))
    assert actual == reference_components(mention_links(data_dir, "NOT is_rt"))


def test_long_chain_and_star_each_form_one_component(spark):
    edges = [(node, node + 1) for node in range(-300, 300)] + [
        (999, n) for n in range(400, 700)
    ]
    assert sorted(
        collect_rows(connected_components(make_links_df(spark, edges)))
    ) == reference_components(edges)


def test_find_roots_resolves_deep_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 1001)]
    cycle_with_tail = [(-1, -2), (-2, -3), (-3, -1), (-4, -3), (-5, -4), (-9, -9)]
    parents = chain + cycle_with_tail
    random.Random(1).shuffle(parents)
    roots = find_roots(make_links_df(spark, parents).toDF("node", "parent"))
    assert sorted(collect_rows(roots)) == [
        *((node, None, None) for node, _ in sorted(cycle_with_tail)),
        *((node, 0, node) for node, _ in chain),
    ]
