import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from lexweave.operators.graph import communities, components, pagerank
from lexweave.operators.graph.links import PartitionedAdjacency
from lexweave.operators.graph.local import LocalWalks
from lexweave.operators.graph.push import ConvergenceError, PushSolver, RandomWalk
from lexweave.operators.graph.structure import edges
from lexweave.operators.skew import SALT, HotKeys
from lexweave.plans import graph, incremental
from lexweave.session import HOT_KEY_ROWS, settings_changed
from lexweave.sources import formats
from tests import brute_force
from tests.compare import assert_rows, get_executed_plan, total_shuffle_write_bytes
from tests.samples import LARGE_SCALE_CONF, read_table

# Two triangles joined by the edge between 2 and 3.
BARBELL_GRAPH = {"0": "12", "1": "02", "2": "013", "3": "245", "4": "35", "5": "34"}


def make_adjacency_df(spark, targets):
    rows = [(node, list(neighbours)) for node, neighbours in targets.items()]
    return spark.createDataFrame(rows, "src string, targets array<string>")


def make_start_node_df(spark, node):
    return spark.createDataFrame([(node,)], ["start_node"])


def run_barbell_sweep(spark, epsilon):
    adjacency = make_adjacency_df(spark, BARBELL_GRAPH)
    return communities.sweep_conductance(
        adjacency, make_start_node_df(spark, "0"), RandomWalk(epsilon=epsilon)
    )


def test_conductance_sweep_finds_triangle_community(spark):
    sweep = run_barbell_sweep(spark, epsilon=0.01)
    expected = [
        (1, "0", 0.529729, 2, 2),
        (2, "2", 0.180680, 3, 5),
        (3, "1", 0.166094, 1, 7),
        (4, "3", 0.022046, 2, 10),
    ]
    assert_rows(
        sweep.select("rank", "node", "p", "boundary", "volume"),
        expected,
        tolerance=1e-4,
    )
    assert_rows(communities.members(sweep).select("node"), "012")


def test_personalized_pagerank_preserves_active_session_and_config(spark):
    adjacency = make_adjacency_df(spark, BARBELL_GRAPH)
    start = make_start_node_df(spark, "0")
    conf_before = spark.conf.getAll
    assert (
        pagerank.personalized_pagerank(
            adjacency, start, RandomWalk(epsilon=0.2)
        ).sparkSession
        is spark
    )
    assert spark.getActiveSession() is spark and spark.conf.getAll == conf_before


def test_max_volume_limits_community_size(spark):
    sweep = run_barbell_sweep(spark, epsilon=1e-5)
    assert_rows(communities.members(sweep).select("node"), "012345")
    assert_rows(communities.members(sweep, max_volume=7).select("node"), "012")

    exact = brute_force.exact_pagerank(BARBELL_GRAPH, {"0": 1.0})
    for row in sweep.collect():
        assert 0 <= exact[row.node] - row.p <= 1e-5 * len(BARBELL_GRAPH[row.node])


def test_max_steps_raises_only_if_not_converged(spark):
    adjacency = make_adjacency_df(spark, BARBELL_GRAPH)
    start = make_start_node_df(spark, "0")
    state = pagerank.personalized_pagerank(
        adjacency, start, RandomWalk(epsilon=0.01, max_steps=7)
    ).collect()
    assert sum(row.p + row.r for row in state) == pytest.approx(1)
    with pytest.raises(ConvergenceError):
        pagerank.personalized_pagerank(
            adjacency, start, RandomWalk(epsilon=0.01, max_steps=6)
        )
    with pytest.raises(ConvergenceError):
        pagerank.global_pagerank(adjacency, RandomWalk(max_steps=3))


@pytest.mark.parametrize("wrong", [{"alpha": 0}, {"alpha": 1.1}, {"epsilon": -1}])
def test_random_walk_rejects_invalid_parameters(wrong):
    with pytest.raises(ValueError):
        RandomWalk(**wrong)


def test_push_step_shuffles_messages_but_not_adjacency(spark):
    adjacency = PartitionedAdjacency.of(make_adjacency_df(spark, BARBELL_GRAPH))
    initial_state = adjacency.rows.sparkSession.createDataFrame(
        [("0", 0.0, 1.0)], ["node", "p", "r"]
    )
    solver = PushSolver(adjacency, RandomWalk())
    plans = [
        get_executed_plan(solver.step(state))
        for state in (initial_state, solver.step(initial_state))
    ]
    assert [plan.count("Exchange") for plan in plans] == [2, 3]


def test_partitioned_adjacency_salts_only_hub_nodes(spark, as_if_large):
    spokes = [f"page{i}" for i in range(60)]
    adjacency = PartitionedAdjacency.of(
        make_adjacency_df(spark, {"hub": spokes, **dict.fromkeys(spokes, ["hub"])})
    )
    salt_counts = dict(
        adjacency.rows.groupBy("node").agg(F.count_distinct(SALT)).collect()
    )
    assert salt_counts.pop("hub") > 5
    assert set(salt_counts.values()) == {1}


def test_a_page_behind_a_hub_is_salted_by_the_runs_that_reach_it(spark, monkeypatch):
    bucket_sizes = defaultdict(list)
    original_split = HotKeys.split

    def spy_split(hot_keys, rows, by):
        salted = original_split(hot_keys, rows, by)
        for row in salted.groupBy(*hot_keys.keys, SALT).count().collect():
            bucket_sizes[row[0]].append(row["count"])
        return salted

    monkeypatch.setattr(HotKeys, "split", spy_split)
    spokes = [f"page{i}" for i in range(200)]
    adjacency = make_adjacency_df(
        spark, {**dict.fromkeys(spokes, ["hub"]), "hub": "x", "x": "y"}
    )
    start_nodes = spark.createDataFrame(spokes, "string").toDF("start_node")
    with settings_changed(spark, {**LARGE_SCALE_CONF, HOT_KEY_ROWS: "50"}):
        state = pagerank.personalized_pagerank(
            adjacency, start_nodes, RandomWalk(alpha=0.1, epsilon=0.25)
        )
    assert state.filter("node = 'x' AND p > 0").count() == 200
    assert max(bucket_sizes["hub"]) <= 100 and max(bucket_sizes["x"]) <= 100


def test_single_label_propagation_is_distributed_across_partitions(spark, monkeypatch):
    partition_sizes = []
    original_settle = LocalWalks.settle

    def spy_settle(walks, state):
        converged = original_settle(walks, state)
        partition_sizes.extend(
            n for _, n in converged.groupBy(F.spark_partition_id()).count().collect()
        )
        return converged

    monkeypatch.setattr(LocalWalks, "settle", spy_settle)
    ring = spark.range(20_000).selectExpr(
        "string(id) AS src", "array(string((id + 1) % 20000)) AS targets"
    )
    pages = ring.selectExpr("src AS doc_id", "array('A') AS labels")
    labelled = pagerank.propagate_labels(ring, pages, "A", RandomWalk(epsilon=0.3))
    assert_rows(labelled.select("label", F.round("p", 9)).distinct(), [("A", 0.7599)])
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 10_000


def test_unreachable_nodes_are_not_shuffled(spark):
    reachable = make_adjacency_df(spark, BARBELL_GRAPH)
    unreachable = spark.range(100, 200_000).selectExpr(
        "string(id)", "array(string(id + 1), uuid())"
    )
    shuffle_bytes = []
    for adjacency in (reachable, reachable.union(unreachable)):
        bytes_before = total_shuffle_write_bytes(spark)
        communities.sweep_conductance(
            adjacency, make_start_node_df(spark, "0"), RandomWalk(epsilon=0.01)
        )
        shuffle_bytes.append(total_shuffle_write_bytes(spark) - bytes_before)
    assert 0 < shuffle_bytes[1] < 1.5 * shuffle_bytes[0] < 100_000


def test_related_pages_topics_and_labels_match_worked_examples(spark):
    adjacency = make_adjacency_df(spark, BARBELL_GRAPH)
    walk = RandomWalk(epsilon=0.01)
    requests = spark.sql(
        "SELECT 7L AS request_id, '0' AS start_node, 100L AS max_volume"
    )
    related = pagerank.related_pages(adjacency, requests, walk, k=2)
    assert_rows(related, [(7, 1, "2", 0.180680), (7, 2, "1", 0.166094)], tolerance=1e-4)

    pages = [("0", ["A"]), ("0", ["A"]), ("1", ["A", "C"]), ("2", []), ("5", ["B"])]
    documents = spark.createDataFrame(pages, "doc_id string, labels array<string>")
    topics = communities.describe_communities(
        communities.find_communities(adjacency, requests, walk), documents
    )
    assert_rows(topics, [(7, "A", 2, 1.0), (7, "C", 1, 0.5)])

    labelled = pagerank.propagate_labels(
        adjacency, documents.filter("doc_id != '1'"), "AB", walk
    )
    scores = [0.529729, 0.166094, 0.180680]
    assert_rows(labelled, zip("012543", "AAABBB", scores * 2), tolerance=1e-4)


def test_components_ignore_direction_and_count_every_edge(spark):
    adjacency = make_adjacency_df(spark, {"b": "cc", "d": "ca", "x": "x", "y": "z"})
    expected = [(node, "a", 4, 4) for node in "abcd"]
    expected += [("x", "x", 1, 1), ("y", "y", 2, 1), ("z", "y", 2, 1)]
    assert_rows(components.describe_components(adjacency), expected)


def test_connected_components_match_brute_force_across_blocks(spark):
    rng = random.Random(0)
    edge_list = [
        *pairwise(range(200)),
        *((-1, n) for n in range(300, 420)),
        (7, 7),
        (3, 4),
    ]
    edge_list += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(130)]
    expected = brute_force.min_reachable_nodes(
        {node for edge in edge_list for node in edge}, edge_list
    )
    edges_df = spark.createDataFrame(edge_list, "a long, b long")
    actual = dict(
        components.connected_components(edges_df, block_links=40).frame.collect()
    )
    assert actual.keys() == expected.keys()
    assert all(
        expected[component_id] == expected[node]
        for node, component_id in actual.items()
    )
    assert len(set(actual.values())) == len(set(expected.values()))


def test_undirected_graph_writes_edges_in_both_directions(spark, odd_tables, tmp_path):
    neighbours = graph.undirected_graph(spark, odd_tables, str(tmp_path)).collect()
    written_edges = edges(formats.read_records(spark, str(tmp_path), formats.adjacency))
    assert_rows(
        written_edges,
        [(neighbour, row.node) for row in neighbours for neighbour in row.neighbours],
    )


@pytest.fixture(params=["small_tables", "odd_tables", "empty_tables"])
def data_dir(request):
    if request.param == "odd_tables":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def test_global_scores_match_exact_pagerank_within_tolerance(spark, data_dir):
    targets = brute_force.graph(data_dir)
    exact = brute_force.exact_pagerank(
        targets, {node: 1 / len(targets) for node in targets}
    )
    assert dict(graph.global_scores(spark, data_dir).collect()) == pytest.approx(
        exact, rel=1e-3
    )


def test_refreshed_ranking_satisfies_push_invariant_on_full_graph(spark, data_dir):
    targets = brute_force.graph(data_dir)
    imbalance = defaultdict(float)
    requests = sorted(
        read_table(data_dir, "community_requests"), key=lambda row: row["request_id"]
    )
    for request in requests[:1]:
        imbalance[request["start_node"]] = 0.3
    for node, p, r in incremental.refreshed_ranking(spark, data_dir).collect():
        neighbours = targets.get(node, [])
        assert abs(r) <= 1e-5 * len(neighbours) + 1e-12 if neighbours else p == 0
        imbalance[node] -= 0.65 * p + 0.3 * r
        for target in neighbours:
            imbalance[target] += 0.35 * p / len(neighbours)
    assert max(map(abs, imbalance.values()), default=0) < 1e-12
