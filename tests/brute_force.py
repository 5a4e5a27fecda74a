"""Brute-force reference implementations for validating the distributed algorithms."""

import math
import re
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from tests.samples import read_table


class Document(NamedTuple):
    line_id: int
    doc_id: str
    labels: list[str]
    text: str
    delivery: int = 1


DOCUMENT_SCHEMA = (
    "line_id long, doc_id string, labels array<string>, text string, delivery int"
)


def documents(data_dir: str, table: str) -> list[Document]:
    rows = [list(row.values()) for row in read_table(data_dir, table)]
    return [
        Document(
            line_id,
            doc_id,
            [label for label in labels.split(",") if label],
            text,
            delivery,
        )
        for line_id, doc_id, labels, text, delivery in (
            row for row in rows if None not in row
        )
    ]


def tokens(text: str) -> list[str]:
    words = (re.sub(r"(?a)\W", "", word) for word in re.split(r"(?a)\s", text))
    return [word for word in words if word]


def feature(token: str, n_buckets: int = 1_000_000) -> int:
    hash_code = sum(
        ord(char) * pow(31, power, 2**32) for power, char in enumerate(token[::-1])
    )
    return ((hash_code + 2**31) % 2**32 - 2**31) % n_buckets


def features(text: str, n_buckets: int = 1_000_000) -> list[int]:
    return sorted({feature(token, n_buckets) for token in tokens(text)})


def sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(-max(-20, min(20, margin))))


def margin(weights: dict[int, float], text: str) -> float:
    return sum(weights.get(idx, 0.0) for idx in features(text))


def probability(weights: dict[int, float], text: str) -> float:
    return sigmoid(margin(weights, text))


def sgd_pass(
    weights: dict, examples: list[tuple[list, bool]], lr: float, decay: float
) -> dict:
    """Run one label's SGD pass over ``(features, target)`` examples, with lazy weight decay."""
    weights, last_update = dict(weights), defaultdict(int)
    for step, (indices, y) in enumerate(examples, start=1):
        error = y - sigmoid(sum(weights[idx] for idx in indices))
        for idx in indices:
            weights[idx] = (
                weights[idx] * decay ** (step - last_update[idx]) + lr * error
            )
            last_update[idx] = step
    return {
        idx: w * decay ** (len(examples) - last_update[idx])
        for idx, w in weights.items()
    }


def averaged_sgd(
    corpus: list[Document],
    label: str,
    l2: float = 1e-4,
    epochs: int = 20,
    block_size: int = 1000,
) -> dict[int, float]:
    blocks = defaultdict(list)
    for document in sorted(corpus):
        example = features(document.text), label in document.labels
        blocks[document.line_id // block_size].append(example)
    weights = {
        idx: 0.0 for block in blocks.values() for indices, _ in block for idx in indices
    }
    for epoch in range(1, epochs + 1):
        lr = 0.5 / epoch**2
        models = [
            sgd_pass(weights, block, lr, 1 - 2 * lr * l2) for block in blocks.values()
        ]
        weights = {
            idx: sum(model[idx] for model in models) / len(models) for idx in weights
        }
    return weights


def graph(data_dir: str) -> dict[str, list[str]]:
    """Load the adjacency list of each node that has outgoing edges."""
    adjacency = defaultdict(list)
    for row in read_table(data_dir, "adjacency"):
        adjacency[row["src"]] += [target for target in row["targets"] or [] if target]
    return {node: targets for node, targets in adjacency.items() if node and targets}


def exact_pagerank(
    adjacency: dict[str, list[str]], restart: dict[str, float]
) -> dict[str, float]:
    """Compute lazy random walk PageRank with alpha 0.3 by solving the linear system."""
    node_index = {node: i for i, node in enumerate(adjacency)}
    matrix = 0.65 * np.eye(len(node_index))
    for node, targets in adjacency.items():
        for target in targets:
            if target in node_index:
                matrix[node_index[target], node_index[node]] -= 0.35 / len(targets)
    scores = np.linalg.solve(
        matrix, [0.3 * restart.get(node, 0.0) for node in node_index]
    )
    return dict(zip(node_index, scores.tolist()))


def min_reachable_nodes(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, by label propagation."""
    component, edges = {node: node for node in nodes}, list(edges)
    while active_edges := [(a, b) for a, b in edges if component[a] != component[b]]:
        for a, b in active_edges:
            component[a] = component[b] = min(component[a], component[b])
    return component
