"""Connected components by iterative contraction. A task processes one block of edges at a time."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexweave.lineage import (
    SizedFrame,
    checkpoint_frame,
    pin_afresh,
    checkpoint_with_size,
)
from lexweave.operators.graph.structure import edges, out_degrees
from lexweave.operators.joins import lookup_join


def connected_components(links: DataFrame, block_links: int = 500_000) -> SizedFrame:
    """Return ``node`` and ``component`` for every node linked to another by an edge ``(a, b)``.

    A component is identified by one of its nodes. Each round sorts the edges by node, chunks them
    into blocks (splitting hubs), and contracts each component within a block to one randomly
    chosen node. This removes a constant fraction of the nodes, even on a long path.
    """
    levels = []
    node_type = links.schema["a"].dataType.simpleString()
    remaining = checkpoint_with_size(
        links.filter(F.col("a") != F.col("b")).select("a", "b")
    )
    while remaining.n_rows:
        symmetric = remaining.frame.union(remaining.frame.select("b", "a"))
        blocks = symmetric.orderBy("a", "b").coalesce(
            math.ceil(2 * remaining.n_rows / block_links)
        )
        priorities = {
            f"{endpoint}_lot": F.xxhash64(F.lit(len(levels)), endpoint)
            for endpoint in "ab"
        }
        contract = partial(_contract_blocks, block_links=block_links)
        schema = f"node {node_type}, root {node_type}, at_home boolean"
        roots = checkpoint_frame(
            blocks.withColumns(priorities).mapInArrow(contract, schema)
        )
        assignments = (
            roots.filter("at_home")
            .groupBy("node")
            .agg(F.min("root").alias("component"))
        )
        levels.append(checkpoint_with_size(assignments))
        contracted_edges = lookup_join(roots, levels[-1], ["node"]).select(
            F.least("root", "component").alias("a"),
            F.greatest("root", "component").alias("b"),
        )
        remaining, _ = pin_afresh(
            contracted_edges.filter(F.col("a") != F.col("b")).distinct()
        )

    components = levels.pop() if levels else remaining.renamed(a="node", b="component")
    for level in reversed(levels):
        final_mapping = components.view(lambda df: df.toDF("component", "final"))
        joined = lookup_join(level.frame, final_mapping, ["component"], "left")
        final_component = F.coalesce("final", "component").alias("component")
        components = checkpoint_with_size(joined.select("node", final_component))
    return components


def describe_components(adjacency: DataFrame) -> DataFrame:
    """Return each ``node``'s weakly connected ``component``, identified by its smallest node.

    ``n_nodes`` and ``volume`` are the component's node and edge counts.
    """
    components = connected_components(edges(adjacency).toDF("a", "b")).frame
    # A node with only self-loops has a degree but no component yet.
    nodes = components.join(out_degrees(adjacency), "node", "full")
    nodes = checkpoint_frame(
        nodes.select("node", F.coalesce("component", "node").alias("root"), "degree")
    )
    totals = nodes.groupBy("root").agg(
        F.min("node").alias("component"),
        F.count("*").alias("n_nodes"),
        F.sum("degree").alias("volume"),
    )
    return lookup_join(nodes.drop("degree"), totals, ["root"]).drop("root")


def local_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Map nodes 0 to ``n_nodes - 1`` to the smallest node connected to each by edges ``(a, b)``."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots


def _contract_blocks(
    batches: Iterator[pa.RecordBatch], block_links: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        while n_buffered >= block_links:
            links = pa.Table.from_batches(buffer)
            yield _contract(links[:block_links])
            buffer = links[block_links:].to_batches()
            n_buffered = n_buffered - block_links
    if n_buffered:
        yield _contract(pa.Table.from_batches(buffer))


def _contract(links: pa.Table) -> pa.RecordBatch:
    """Map each node to its root: the connected node with the lowest hash priority (``*_lot``)."""
    endpoints = pa.concat_arrays(
        links["a"].chunks + links["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priorities = np.empty(len(endpoints.dictionary), np.int64)
    priorities[codes] = np.concatenate([links["a_lot"], links["b_lot"]])
    order = np.argsort(priorities)
    nodes, (a, b) = endpoints.dictionary.take(order), np.argsort(order)[codes].reshape(
        2, -1
    )
    is_source = np.bincount(a, minlength=len(nodes)) > 0
    roots = nodes.take(local_roots(len(nodes), a, b))
    return pa.record_batch({"node": nodes, "root": roots, "at_home": is_source})
