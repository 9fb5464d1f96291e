import random

import pytest

from carrel.operators.components import connected_components, star_edges


def brute_force(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def run(spark, nodes, edges):
    node_df = spark.createDataFrame([(n,) for n in nodes], "node bigint")
    edge_df = spark.createDataFrame(edges or [], "src bigint, dst bigint")
    return {r["node"]: r["component"] for r in connected_components(node_df, edge_df).collect()}


def test_long_chain_in_shuffled_order(spark):
    nodes = list(range(1, 301))
    order = nodes[:]
    random.Random(7).shuffle(order)
    edges = list(zip(order, order[1:]))
    assert run(spark, nodes, edges) == {n: 1 for n in nodes}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_union_find(spark, seed):
    rng = random.Random(seed)
    nodes = rng.sample(range(1, 10_000), 200)
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(150)]
    edges.append((nodes[0], nodes[0]))
    assert run(spark, nodes, edges) == brute_force(nodes, edges)


def test_isolated_nodes_and_no_edges(spark):
    assert run(spark, [5, 3, 9], []) == {5: 5, 3: 3, 9: 9}


def test_star_edges_link_each_key_to_its_smallest_node(spark):
    members = spark.createDataFrame(
        [(4, "a"), (2, "a"), (9, "a"), (7, None), (8, "b")], "node bigint, key string"
    )
    got = sorted(tuple(r) for r in star_edges(members, "node", "key").collect())
    assert got == [(4, 2), (9, 2)]
