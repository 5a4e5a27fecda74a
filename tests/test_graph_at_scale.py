"""Test the correctness and shuffle cost of batched and graph-wide PageRank walks."""

import random
from collections import defaultdict

import pytest

from lexweave.operators.graph import batches, blocks, communities, local, pagerank
from lexweave.operators.graph.push import ConvergenceError, RandomWalk
from tests import brute_force, test_graph
from tests.compare import assert_rows, to_sorted_rows, total_shuffle_write_bytes
from tests.test_graph import BARBELL_GRAPH, make_adjacency_df


def make_random_graph(n_pages, n_targets=4):
    """Build a random graph with a hub, a self-loop, a duplicate edge and a dangling node."""
    rng = random.Random(0)
    pages = [f"page{i}" for i in range(n_pages)]
    targets = {page: rng.choices([*pages, "hub"], k=n_targets) for page in pages}
    return {**targets, "hub": [*pages, "hub", "page0", "leaf"]}


def compute_reference_pagerank(targets, start_nodes, walk):
    """Return each node's score ``p`` and residual ``r`` using a pure-Python push algorithm."""
    p = defaultdict(float)
    r = defaultdict(float, dict.fromkeys(start_nodes, 1.0))
    while frontier := {
        node: residual
        for node, residual in r.items()
        if node in targets and residual / len(targets[node]) > walk.threshold
    }:
        for node, residual in frontier.items():
            p[node], r[node] = p[node] + walk.alpha * residual, walk.stays * residual
        for node, residual in frontier.items():
            for target in targets[node]:
                r[target] += walk.leaves * residual / len(targets[node])
    return {node: (p[node], residual) for node, residual in r.items()}


def make_requests_df(spark, nodes):
    rows = [(request_id, node, None) for request_id, node in enumerate(nodes)]
    return spark.createDataFrame(
        rows, "request_id long, start_node string, max_volume long"
    )


def measure_shuffle_bytes(spark, run_query):
    bytes_before = total_shuffle_write_bytes(spark)
    to_sorted_rows(run_query())
    return total_shuffle_write_bytes(spark) - bytes_before


@pytest.fixture
def in_many_blocks(monkeypatch):
    monkeypatch.setattr(local, "FEW_NODES", 4)
    monkeypatch.setattr(blocks, "MESSAGES_PER_TASK", (1, 10**6))


def test_blockwise_label_propagation_matches_reference(
    spark, in_many_blocks, at_both_sizes
):
    targets = make_random_graph(40)
    walk = RandomWalk(epsilon=0.004)
    start_nodes_by_label = {
        "A": ["page1", "page2", "hub"],
        "B": ["page2", "page3", "unknown"],
    }
    pages = [
        (node, [label])
        for label, nodes in start_nodes_by_label.items()
        for node in nodes
    ]
    documents = spark.createDataFrame(pages, "doc_id string, labels array<string>")
    best_by_node = {}
    for label, nodes in start_nodes_by_label.items():
        for node, (p, _) in compute_reference_pagerank(targets, nodes, walk).items():
            if round(p, 9) > round(best_by_node.get(node, [0])[-1], 9):
                best_by_node[node] = (node, label, p)
    labelled = pagerank.propagate_labels(
        make_adjacency_df(spark, targets), documents, "AB", walk
    )
    assert_rows(labelled, best_by_node.values())


def test_batched_pagerank_matches_reference(spark, at_both_sizes):
    targets = make_random_graph(40)
    walk = RandomWalk(epsilon=0.004)
    start_nodes = [*targets, "leaf", "unknown"]
    expected = [
        (start, node, *score_and_residual)
        for start in start_nodes
        for node, score_and_residual in compute_reference_pagerank(
            targets, [start], walk
        ).items()
    ]
    adjacency = make_adjacency_df(spark, targets)
    requests = make_requests_df(spark, start_nodes * 2)
    assert_rows(pagerank.personalized_pagerank(adjacency, requests, walk), expected)


def test_batched_pagerank_max_steps_raises_only_if_not_converged(spark):
    adjacency = make_adjacency_df(spark, BARBELL_GRAPH)
    requests = make_requests_df(spark, "05")
    assert (
        pagerank.personalized_pagerank(
            adjacency, requests, RandomWalk(epsilon=0.01, max_steps=7)
        ).count()
        == 12
    )
    with pytest.raises(ConvergenceError):
        pagerank.personalized_pagerank(
            adjacency, requests, RandomWalk(epsilon=0.01, max_steps=6)
        )


def test_walks_exceeding_batch_limit_are_salted(spark, monkeypatch):
    monkeypatch.setattr(batches, "EDGES_PER_BATCH", 1)
    test_graph.test_a_page_behind_a_hub_is_salted_by_the_runs_that_reach_it(
        spark, monkeypatch
    )


def test_batched_sweep_matches_unbatched_with_fewer_shuffle_bytes(
    spark, as_if_large, monkeypatch
):
    targets = make_random_graph(60)
    adjacency = make_adjacency_df(spark, targets)
    requests = make_requests_df(spark, targets)
    sweeps = []

    def run_sweep():
        sweeps.append(
            communities.sweep_conductance(
                adjacency, requests, RandomWalk(epsilon=0.015)
            )
        )
        return sweeps[-1]

    batched_shuffle_bytes = measure_shuffle_bytes(spark, run_sweep)
    monkeypatch.setattr(batches, "EDGES_PER_BATCH", 1)
    assert batched_shuffle_bytes < measure_shuffle_bytes(spark, run_sweep) / 2
    assert_rows(sweeps[0], to_sorted_rows(sweeps[1]))


def test_multi_source_walk_preserves_state_when_switching_to_blocks(
    spark, in_many_blocks
):
    targets = make_random_graph(40)
    start_nodes = ["page1", "page2"]
    walk = RandomWalk(epsilon=0.004)
    adjacency = make_adjacency_df(spark, targets)
    requests = make_requests_df(spark, start_nodes)
    expected = {
        node: p
        for node, (p, _) in compute_reference_pagerank(
            targets, start_nodes, walk
        ).items()
        if p
    }
    scores, subgraph_edges = pagerank.sample_subgraph(adjacency, requests, walk)
    assert_rows(scores, expected.items())
    assert_rows(
        subgraph_edges,
        [(src, dst) for src in expected for dst in targets[src] if dst in expected],
    )
    with pytest.raises(ConvergenceError):
        pagerank.sample_subgraph(
            adjacency, requests, RandomWalk(epsilon=0.004, max_steps=3)
        )


def test_blockwise_global_pagerank_preserves_numeric_node_ids(
    spark, in_many_blocks, as_if_large
):
    targets = {0: list(range(1, 21)), **{node: [0, node + 1] for node in range(1, 20)}}
    adjacency = spark.createDataFrame(
        list(targets.items()), "src long, targets array<long>"
    )
    exact = brute_force.exact_pagerank(
        targets, dict.fromkeys(targets, 1 / len(targets))
    )
    scores = pagerank.global_pagerank(adjacency, RandomWalk())
    assert dict(scores.collect()) == pytest.approx(exact, rel=1e-3)
