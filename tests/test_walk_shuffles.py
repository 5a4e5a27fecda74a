"""Random walks must shuffle page names only a few times in total, not on every iteration."""

import pytest

from lexweave.operators.graph import pagerank
from lexweave.operators.graph.push import RandomWalk
from tests.compare import total_shuffle_write_bytes

N_PAGES, NAME_BYTES = 2500, 512


@pytest.fixture
def ring(spark):
    def name_sql(id_expr):
        return " || ".join(f"sha2(concat({id_expr}, '{salt}'), 512)" for salt in "abcd")

    dst_expr = name_sql(f"(id + 1) % {N_PAGES}")
    return spark.range(N_PAGES).selectExpr(
        f"{name_sql('id')} src", f"array({dst_expr}) targets"
    )


def measure_name_shuffle_ratio(spark, run):
    bytes_before = total_shuffle_write_bytes(spark)
    assert run().count() == N_PAGES
    return (total_shuffle_write_bytes(spark) - bytes_before) / (N_PAGES * NAME_BYTES)


def test_label_propagation_shuffle_is_bounded(spark, ring):
    pages = ring.selectExpr("src AS doc_id", "array('A') AS labels")
    walk = RandomWalk(epsilon=1e-4)

    def run():
        return pagerank.propagate_labels(ring, pages, "A", walk)

    assert measure_name_shuffle_ratio(spark, run) < 18


def test_related_pages_shuffle_is_bounded(spark, ring, as_if_large):
    requests = ring.selectExpr("xxhash64(src) AS request_id", "src AS start_node")

    def run():
        return pagerank.related_pages(ring, requests, RandomWalk(epsilon=0.1), k=1)

    assert measure_name_shuffle_ratio(spark, run) < 36


def test_subgraph_sampling_shuffle_is_bounded(spark, ring):
    def run():
        return pagerank.sample_subgraph(
            ring, ring.selectExpr("src AS start_node"), RandomWalk()
        )[0]

    assert measure_name_shuffle_ratio(spark, run) < 18


def test_global_pagerank_shuffle_is_bounded(spark, ring):
    def run():
        return pagerank.global_pagerank(ring, RandomWalk(), tolerance=1e-6)

    assert measure_name_shuffle_ratio(spark, run) < 18
