"""Block-partitioned PageRank for walks that cover much of a graph. Edges are indexed once.

Nodes are hash-partitioned into blocks by name. A block stores its nodes' edges, which point to
ports: one outgoing slot per distinct target. In each step, a block sums its incoming messages,
pushes, and sends each port's total to the destination block. A step is therefore one shuffle of
about nine bytes per value, and neither node names nor edges are shuffled.

A hub's edges are stored in the blocks of their targets. The hub has one port per such block,
where a relay node with the same name forwards the value along those edges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexweave.lineage import checkpoint_frame, checkpoint_with_metrics
from lexweave.operators.graph.arrays import dictionary_encode, offsets, spans
from lexweave.operators.graph.links import (
    MESSAGES_PER_ROW,
    MESSAGES_PER_TASK,
    split_adjacency_rows,
)
from lexweave.operators.graph.push import (
    MAX_STEPS_PER_CHECKPOINT,
    ConvergenceError,
    RandomWalk,
    estimate_steps_per_checkpoint,
)
from lexweave.operators.skew import count_hot_keys
from lexweave.session import (
    get_hot_key_threshold,
    create_iterative_session,
    bind_to_session,
    choose_num_partitions,
)

ExcessFn = Callable[[int, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
"""Maps the step count, ``p``, ``r`` and ``|r|`` per edge to per-node error/tolerance ratios."""

# A block carries its state forward as messages to itself, using these two reserved sender IDs.
_SCORES, _RESIDUALS = -2, -1
_MAIL = "block int, run int, sender int, gaps binary, amounts binary"


class Block(NamedTuple):
    """One block's edges. Ports are sorted by destination, inlets (incoming slots) by sender."""

    degrees: np.ndarray
    row_nodes: np.ndarray
    edges_per_row: np.ndarray
    edge_ports: np.ndarray
    ports_per_block: np.ndarray
    inlets_per_block: np.ndarray
    inlet_nodes: np.ndarray
    relays: np.ndarray
    relay_targets: np.ndarray

    @classmethod
    def read(cls, row: pa.Table) -> Block:
        return cls(
            *(
                np.frombuffer(row[name][0].as_buffer(), np.uint32)
                for name in cls._fields
            )
        )

    def pressure(self, r: np.ndarray) -> np.ndarray:
        return np.divide(
            np.abs(r), self.degrees, out=np.zeros_like(r), where=self.degrees > 0
        )


@dataclass(frozen=True)
class BlockWalks:
    """Holds one checkpointed ``links`` row per block and the state that walks resume from."""

    links: DataFrame
    n_blocks: int
    state: DataFrame

    @classmethod
    def of(cls, adjacency: DataFrame, state: DataFrame, n_rows: int) -> BlockWalks:
        """Partition the graph into blocks.

        ``state`` has ``n_rows`` rows of ``node``, ``p``, ``r`` and an integer walk ID, ``run``.
        """
        spark = adjacency.sparkSession
        by_node = adjacency.withColumnRenamed("src", "node")
        hubs = count_hot_keys(
            by_node, ["node"], F.size("targets"), get_hot_key_threshold(spark)
        )
        n_messages = max(hubs.total_weight, n_rows * MESSAGES_PER_ROW)
        n_blocks = choose_num_partitions(spark, n_messages, *MESSAGES_PER_TASK)
        session = create_iterative_session(spark, n_blocks)

        def get_block_id(node: Column | str) -> Column:
            return F.pmod(F.xxhash64(node), F.lit(n_blocks)).cast("int")

        def partition_by_block(df: DataFrame) -> DataFrame:
            return df.repartitionById(n_blocks, "block")

        rows = bind_to_session(session, split_adjacency_rows(adjacency))
        node_type = rows.select(F.coalesce("node", F.col("targets")[0])).dtypes[0][1]
        rows = rows.select(
            F.col("node").cast(node_type), F.col("targets").cast(f"array<{node_type}>")
        )
        initial_state = bind_to_session(session, state).withColumn(
            "node", F.col("node").cast(node_type)
        )
        initial_state = initial_state.withColumn("block", get_block_id("node"))
        outgoing = hubs.without(rows).withColumns(
            {"degree": F.size("targets"), "homes": F.transform("targets", get_block_id)}
        )
        extra_nodes = initial_state.select(
            "block", "node", F.lit(None).cast(node_type).alias("target")
        )
        if hubs:
            edges = hubs.only(rows).select("node", F.explode("targets").alias("target"))
            edges = edges.withColumn("block", get_block_id("target"))
            is_relayed = F.col("block") != get_block_id("node")
            local = edges.filter(~is_relayed).select(
                "node", F.array("target"), F.lit(1), F.array("block")
            )
            remote = edges.filter(is_relayed).groupBy("node", "block").count()
            remote = remote.select("node", F.array("node"), "count", F.array("block"))
            outgoing = outgoing.union(local).union(remote)
            extra_nodes = extra_nodes.unionByName(edges.filter(is_relayed))

        array_fields = ", ".join(f"{name} binary" for name in Block._fields)
        schema = f"block int, names array<{node_type}>, {array_fields}"
        ports = (
            partition_by_block(outgoing.withColumn("block", get_block_id("node")))
            .groupBy("block")
            .applyInArrow(
                lambda group: _find_ports(group, n_blocks), f"{schema}, sender int"
            )
        )
        cogrouped = (
            partition_by_block(ports)
            .groupBy("block")
            .cogroup(partition_by_block(extra_nodes).groupBy("block"))
        )
        links = cogrouped.applyInArrow(
            lambda left, right: _index_block_nodes(left, right, n_blocks), schema
        )
        return cls(
            checkpoint_frame(partition_by_block(links).sortWithinPartitions("block")),
            n_blocks,
            initial_state,
        )

    def settle(
        self, walk: RandomWalk, excess: ExcessFn, steps_done: int = 0
    ) -> DataFrame:
        """Return the state once ``excess`` <= 1, or raise ``ConvergenceError`` at the step limit.

        ``steps_done`` counts the steps that produced the initial state. Nodes whose ``p`` and
        ``r`` are both 0 are omitted.
        """
        links = self.links.drop("names")
        names = self.links.select("block", "names")
        messages = self._deliver(names, self.state, _initial_messages)
        planned_steps = MAX_STEPS_PER_CHECKPOINT
        while True:
            for _ in range(min(planned_steps, walk.max_steps - steps_done)):
                messages = self._deliver(links, messages, partial(_push, walk))
                steps_done = steps_done + 1
            measure_fn = partial(_measure_excess, partial(excess, steps_done))
            with_excess = self._deliver(
                links, messages, measure_fn, f"{_MAIL}, excess double"
            )
            messages, metrics = checkpoint_with_metrics(
                with_excess, worst=F.max("excess")
            )
            if (metrics["worst"] or 0) <= 1:
                schema = f"run int, node {dict(self.state.dtypes)['node']}, p double, r double"
                return self._deliver(self.links, messages, _state_rows, schema)
            if steps_done >= walk.max_steps:
                raise ConvergenceError(
                    f"PageRank has not converged after {steps_done} steps"
                )
            planned_steps = estimate_steps_per_checkpoint(metrics["worst"])

    def _deliver(
        self, blocks: DataFrame, rows: DataFrame, handler: Callable, schema: str = _MAIL
    ) -> DataFrame:
        grouped = rows.repartitionById(self.n_blocks, "block").groupBy("block")
        cogrouped = blocks.groupBy("block").cogroup(grouped)
        return cogrouped.applyInArrow(
            lambda block, group: handler(block, group), schema
        )


def _find_ports(rows: pa.Table, n_blocks: int) -> pa.Table:
    """Return a row of the block's edges (null ``sender``) and the port names per destination."""
    names, (targets,) = dictionary_encode(pc.list_flatten(rows["targets"]))
    target_blocks = pc.list_flatten(rows["homes"]).to_numpy().astype(np.int64)
    ports, edge_ports = np.unique(
        target_blocks * len(names) + targets, return_inverse=True
    )
    counts = np.bincount(ports // len(names), minlength=n_blocks)
    blocks = np.flatnonzero(counts).astype(np.int32)
    port_names = pa.ListArray.from_arrays(
        offsets(counts[blocks]), names.take(ports % len(names))
    )
    outgoing = {
        "block": blocks,
        "names": port_names,
        "sender": pa.repeat(rows["block"][0], len(blocks)),
    }
    sources = pa.ListArray.from_arrays([0, len(rows)], rows["node"].combine_chunks())
    block_row = _serialize_arrays(
        **dict.fromkeys(Block._fields, np.empty(0))
    ) | _serialize_arrays(
        degrees=rows["degree"].to_numpy(),
        edges_per_row=pc.list_value_length(rows["targets"]).to_numpy(),
        edge_ports=edge_ports,
        ports_per_block=counts,
    )
    block_row = pa.table({"block": rows["block"][:1], "names": sources, **block_row})
    return pa.concat_tables([block_row, pa.table(outgoing)], promote_options="default")


def _index_block_nodes(
    ports: pa.Table, extra_nodes: pa.Table, n_blocks: int
) -> pa.Table:
    """Assign local indices to a block's nodes and return its serialized row.

    ``extra_nodes`` holds the state's nodes and, where ``target`` is set, relayed hub edges.
    """
    block_row = ports.filter(ports["sender"].is_null())
    inlets = ports.filter(ports["sender"].is_valid()).sort_by("sender")
    relayed = extra_nodes.filter(extra_nodes["target"].is_valid())
    name_arrays = [pc.list_flatten(rows["names"]) for rows in (block_row, inlets)]
    names, indices = dictionary_encode(
        extra_nodes["node"], *name_arrays, relayed["node"], relayed["target"]
    )
    _, row_nodes, inlet_nodes, relays, relay_targets = indices
    n_inlets = pc.list_value_length(inlets["names"]).to_numpy()
    block = (
        Block.read(block_row)
        if len(block_row)
        else Block(*(np.empty(0) for _ in Block._fields))
    )
    block = block._replace(
        degrees=np.bincount(row_nodes, block.degrees, len(names)),
        row_nodes=row_nodes,
        inlets_per_block=np.bincount(inlets["sender"].to_numpy(), n_inlets, n_blocks),
        inlet_nodes=inlet_nodes,
        relays=relays,
        relay_targets=relay_targets,
    )
    block_id = (ports if len(ports) else extra_nodes)["block"][:1]
    names = pa.ListArray.from_arrays([0, len(names)], names)
    return pa.table(
        {"block": block_id, "names": names, **_serialize_arrays(**block._asdict())}
    )


def _initial_messages(row: pa.Table, state: pa.Table) -> pa.Table:
    nodes = pc.index_in(state["node"], row["names"][0].values).to_numpy()
    runs, p, r = (state[name].to_numpy() for name in ("run", "p", "r"))
    order, messages = np.lexsort((nodes, runs)), []
    run_ids, run_offsets = np.unique(runs[order], return_index=True)
    for run, indices in zip(run_ids.tolist(), np.split(order, run_offsets[1:])):
        for sender, amounts in ((_SCORES, p), (_RESIDUALS, r)):
            messages.append(
                _encode_message(
                    row["block"][0].as_py(),
                    run,
                    sender,
                    nodes[indices],
                    amounts[indices],
                )
            )
    return _messages_to_table(messages)


def _push(walk: RandomWalk, row: pa.Table, mail: pa.Table) -> pa.Table:
    block = Block.read(row)
    block_id = row["block"][0].as_py()
    messages = []
    sizes = block.edges_per_row.astype(np.intp)
    edge_offsets = offsets(sizes)
    port_offsets = offsets(block.ports_per_block.astype(np.intp))
    for run, p, r in _iter_run_states(block, mail):
        active = np.flatnonzero(block.pressure(r) > walk.threshold)
        residuals, per_edge = r[active], np.zeros_like(r)
        per_edge[active] = walk.leaves * residuals / block.degrees[active]
        p[active] += walk.alpha * residuals
        r[active] = walk.stays * residuals
        messages += _state_messages(block_id, run, p, r)

        per_row = per_edge[block.row_nodes]
        rows = np.flatnonzero(per_row)
        edge_ports = block.edge_ports[spans(edge_offsets[rows], sizes[rows])]
        sums = np.bincount(edge_ports, per_row[rows].repeat(sizes[rows]))
        ports = np.flatnonzero(sums != 0)
        bounds = ports.searchsorted(port_offsets)
        for dst in np.flatnonzero(np.diff(bounds)).tolist():
            dst_ports = ports[bounds[dst] : bounds[dst + 1]]
            messages.append(
                _encode_message(
                    dst, run, block_id, dst_ports - port_offsets[dst], sums[dst_ports]
                )
            )
    return _messages_to_table(messages)


def _measure_excess(excess: Callable, row: pa.Table, mail: pa.Table) -> pa.Table:
    block = Block.read(row)
    messages = []
    max_excess = 0.0
    for run, p, r in _iter_run_states(block, mail):
        messages += _state_messages(row["block"][0].as_py(), run, p, r)
        max_excess = excess(p, r, block.pressure(r)).max(initial=max_excess)
    return _messages_to_table(messages).append_column(
        "excess", pa.array(np.full(len(messages), max_excess))
    )


def _state_rows(row: pa.Table, mail: pa.Table) -> pa.Table:
    names = row["names"][0].values

    def build_state_table(run: int, p: np.ndarray, r: np.ndarray) -> pa.Table:
        nodes = np.flatnonzero((p != 0) | (r != 0))
        runs = np.full(len(nodes), run, np.int32)
        return pa.table(
            {"run": runs, "node": names.take(nodes), "p": p[nodes], "r": r[nodes]}
        )

    tables = [
        build_state_table(*state) for state in _iter_run_states(Block.read(row), mail)
    ]
    return pa.concat_tables(tables or [build_state_table(0, np.empty(0), np.empty(0))])


def _iter_run_states(
    block: Block, mail: pa.Table
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(run, p, r)`` for each run, summing its messages in a deterministic order."""
    n_nodes = len(block.degrees)
    inlet_offsets = offsets(block.inlets_per_block.astype(np.intp))
    messages = sorted(
        zip(mail["run"].to_pylist(), mail["sender"].to_pylist(), range(len(mail)))
    )
    all_gaps = mail["gaps"]
    all_amounts = mail["amounts"]
    for run, run_messages in groupby(messages, key=lambda message: message[0]):
        p, r = np.zeros(n_nodes), np.zeros(n_nodes)
        for _, sender, row in run_messages:
            gaps = all_gaps[row].as_py()
            amounts = np.frombuffer(all_amounts[row].as_py())
            indices = np.frombuffer(gaps, f"u{len(gaps) // len(amounts)}").cumsum(
                dtype=np.intp
            )
            nodes = (
                indices
                if sender < 0
                else block.inlet_nodes[inlet_offsets[sender] + indices]
            )
            np.add.at(p if sender == _SCORES else r, nodes, amounts)
        np.add.at(r, block.relay_targets, r[block.relays])
        r[block.relays] = 0
        yield run, p, r


def _state_messages(block: int, run: int, p: np.ndarray, r: np.ndarray) -> list[tuple]:
    vectors = [
        (_SCORES, p, np.flatnonzero(p != 0)),
        (_RESIDUALS, r, np.flatnonzero(r != 0)),
    ]
    return [
        _encode_message(block, run, sender, idx, values[idx])
        for sender, values, idx in vectors
        if len(idx)
    ]


def _encode_message(
    block: int, run: int, sender: int, indices: np.ndarray, amounts: np.ndarray
) -> tuple:
    """Build a message, delta-encoding the ascending ``indices`` in the smallest dtype that fits."""
    gaps = indices.copy()
    gaps[1:] -= indices[:-1]
    packed_gaps = gaps.astype(np.min_scalar_type(gaps.max()))
    return block, run, sender, packed_gaps.tobytes(), amounts.tobytes()


def _messages_to_table(messages: list[tuple]) -> pa.Table:
    fields = [(name, pa.int32()) for name in ("block", "run", "sender")]
    fields += [(name, pa.binary()) for name in ("gaps", "amounts")]
    columns = pa.array(messages, pa.struct(fields)).flatten()
    return pa.table(columns, pa.schema(fields).names)


def _serialize_arrays(**arrays: np.ndarray) -> dict[str, list[bytes]]:
    return {name: [array.astype(np.uint32).tobytes()] for name, array in arrays.items()}
