"""Tests for link resolution and connected components against pure-Python reference results."""

import random

from gameshelf.operators.graphs import connected_components, resolve_link_chains
from tests.helpers import sort_rows, collect_sorted_rows


def _walk(links, node):
    for hops in range(1, len(links) + 1):
        node = links[node]
        if node not in links:
            return node, hops
    return None, None


def test_resolve_link_chains_finds_terminal_nodes_and_detects_cycles(spark):
    rng = random.Random(5)
    long_chain = {node: node + 1 for node in range(600)}
    long_cycle = {1000 + step: 1000 + (step + 1) % 64 for step in range(64)}
    random_links = {node: rng.randrange(2000, 2220) for node in range(2000, 2200)}
    links = (
        long_chain
        | long_cycle
        | random_links
        | {3000: 1000, 3001: 3002, 3002: 3001, -(2**63): 0}
    )
    resolved_df = resolve_link_chains(
        spark.createDataFrame(list(links.items()), "node BIGINT, next BIGINT")
    )
    assert collect_sorted_rows(resolved_df) == sort_rows(
        (n, links[n], *_walk(links, n)) for n in links
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(300), 300)
    edges = list(zip(shuffled_nodes, shuffled_nodes[1:]))
    edges += [(node, node + 1) for node in range(1000, 1100)]
    edges += [(2500, node) for node in range(2000, 2500)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(150)
    ]
    edges += [(5000, 5000), (-1, -2), (-2, -1)]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]

    components_df = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    )
    assert collect_sorted_rows(components_df) == sort_rows(expected)
