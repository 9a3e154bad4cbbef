"""Iterative solver for sparse linear systems defined on a graph, such as PageRank.

Nodes are partitioned into blocks along with their outgoing edges. In each step, a block sends each other block
one array of partial sums. The node order is precomputed on both sides, so no node IDs are shuffled.
"""

import math
from collections.abc import Callable, Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from watchtally.distributed.blocks import deal, stage_blocks
from watchtally.distributed.joins import lookup_join
from watchtally.sources.workspace import release, restage, stage

_STEPS_PER_PASS = 8
_REMEMBERED_PASSES = 4
# A node with two sources becomes part of a chain if both resolve to the same node.
_MOST_SOURCES_IN_CHAINS = 2

_TERMS_PER_BLOCK = 2_000_000
_MIN_BLOCKS = 4
_BLOCK_ARRAYS = {
    "nodes": np.int64,
    "constants": np.float64,
    "inbound": np.int32,
    "sources": np.int32,
    "weights": np.float64,
    "opens_sum": np.bool_,
    "receivers": np.int64,
    "first_sums": np.int64,
}
_MESSAGES = "block LONG, sender LONG, numbers BINARY"
# Sentinel sender ID for block-local data: constants and the history of earlier passes.
_NOBODY = -1


def solve_linear_system(
    constants: DataFrame,
    terms: DataFrame,
    tolerance: float = 1e-7,
    max_passes: int | None = None,
    has_long_chains: bool = False,
) -> DataFrame:
    """Solve ``value[node] = constant[node] + sum(weight * value[source])`` for all nodes simultaneously.

    ``constants`` has one ``(node, value)`` row per node and ``terms`` has ``(node, source, weight)``.
    Inputs must be non-negative, and fixed-point iteration must converge. Each pass runs several steps and
    is staged; the next starts from a weighted combination of recent results (Anderson acceleration), which
    skips most of the slow geometric convergence. The solver stops when no value's relative change in a pass
    exceeds ``tolerance``. It raises ``RuntimeError`` if it has not converged within ``max_passes``, when given.

    Values propagate one edge per step. Set ``has_long_chains`` if they can propagate undamped along long
    chains. These are then contracted first, in a number of passes logarithmic in their length.
    """
    system = stage(_with_constants_as_terms(constants, terms), "linear-system")
    if has_long_chains:
        system = _contract_chains(system)
    blocks = stage_blocks(_build_blocks(system), "equations")
    release(system)
    state = blocks.select(
        "block", lit(_NOBODY).cast("long").alias("sender"), lit(b"").alias("numbers")
    )
    stale_states, mixing_weights = [], []
    for n_passes in islice(count(1), max_passes):
        state = stage_blocks(_run_iteration(blocks, state, mixing_weights), "solution")
        release(*stale_states)
        stale_states = [state]
        max_residual, mixing_weights = _compute_residual_and_weights(
            state, min(n_passes, _REMEMBERED_PASSES)
        )
        if max_residual <= tolerance:
            solution = restage(state, _get_latest_values(blocks, state), "solution")
            release(blocks)
            return solution
    raise RuntimeError(f"The values have not settled after {max_passes} passes")


def _with_constants_as_terms(constants: DataFrame, terms: DataFrame) -> DataFrame:
    """Express each constant as a multiple of a bias node with a null ID and a fixed value of 1."""
    bias_node = lit(None).cast("long")
    return (
        terms.select("node", "source", "weight")
        .union(constants.select("node", bias_node, "value"))
        .union(
            terms.sparkSession.range(1, numPartitions=1).select(
                bias_node, bias_node, lit(1.0)
            )
        )
        .hint("rebalance")
    )


def _is_edge() -> Column:
    return col("source").isNotNull() & (col("source") != col("node"))


def _contract_chains(system: DataFrame) -> DataFrame:
    """Contract chains of single-source nodes so that values propagate through them in one step.

    The resulting system is equivalent and no larger. Only nodes with a low in-degree can be part of a chain,
    so all other equations are excluded from pointer jumping.
    """
    system = restage(system, _without_loops(system), "linear-system")
    in_degrees = system.filter(_is_edge()).groupBy("node").count()
    chain_nodes = stage(
        in_degrees.filter(col("count") <= _MOST_SOURCES_IN_CHAINS).select("node"),
        "chain-nodes",
    )
    chains = _apply_pointer_jumping(
        stage(lookup_join(system, chain_nodes, "node", "left_semi"), "linear-system")
    )
    contracted = restage(
        system,
        lookup_join(system, chain_nodes, "node", "left_anti").union(chains),
        "linear-system",
    )
    release(chain_nodes, chains)
    return contracted


def _apply_pointer_jumping(system: DataFrame) -> DataFrame:
    """Substitute each single-source node's equation into its dependents until no such node depends on another.

    Substituting within a chain doubles the distance covered on each pass (pointer jumping). A cycle would never
    terminate, so the passes stop once they span all nodes. ``system`` must not contain self-loops.
    """
    for _ in range(system.count().bit_length()):
        single_source_nodes = (
            system.filter(_is_edge()).groupBy("node").count().filter(col("count") == 1)
        )
        substitutions = lookup_join(system, single_source_nodes, "node", "left_semi")
        if lookup_join(
            substitutions,
            single_source_nodes.withColumnRenamed("node", "source"),
            "source",
            "left_semi",
        ).isEmpty():
            break
        expanded = lookup_join(
            system, substitutions.toDF("source", "onward", "factor"), "source", "left"
        )
        source = when(col("factor").isNull(), col("source")).otherwise(col("onward"))
        weight = F.sum(col("weight") * coalesce("factor", lit(1.0))).alias("weight")
        system = restage(
            system,
            expanded.groupBy("node", source.alias("source")).agg(weight),
            "linear-system",
        )
        system = restage(system, _without_loops(system), "linear-system")
    return system


def _without_loops(system: DataFrame) -> DataFrame:
    """Eliminate self-loops with a weight below 1 by solving each affected equation for its own node."""
    is_self_loop = coalesce(
        (col("source") == col("node")) & (col("weight") < 1), lit(False)
    )
    self_loops = system.filter(is_self_loop).select("node", col("weight").alias("loop"))
    weight = col("weight") / (1 - coalesce("loop", lit(0.0)))
    return lookup_join(system.filter(~is_self_loop), self_loops, "node", "left").select(
        "node", "source", weight.alias("weight")
    )


def _build_blocks(system: DataFrame) -> DataFrame:
    """Partition the system into blocks, each serialized as one row of ``_BLOCK_ARRAYS``.

    Edges are sorted by receiver and node. ``inbound`` holds the local node index of each incoming partial sum.
    """
    n_blocks = max(_MIN_BLOCKS, math.ceil(system.count() / _TERMS_PER_BLOCK))
    receiver = deal(n_blocks, "node")
    sender = deal(n_blocks, "source")
    is_constant = isnull("source")
    terms = system.dropna(subset="node")
    outgoing = terms.filter(~is_constant).withColumns(
        {"block": sender, "receiver": receiver}
    )
    incoming = terms.withColumns(
        {"block": receiver, "sender": when(is_constant, _NOBODY).otherwise(sender)}
    )
    constant = F.sum(when(is_constant, col("weight")).otherwise(0.0)).alias("constant")

    def pack_block(edges: pa.Table, sums: pa.Table) -> pa.Table:
        edges = edges.sort_by(
            [(name, "ascending") for name in ("receiver", "node", "source")]
        )
        sums = sums.sort_by([(name, "ascending") for name in ("sender", "node")])
        sources = np.asarray(edges["source"])
        targets = np.asarray(edges["node"])
        nodes = np.union1d(np.asarray(sums["node"]), sources)
        node_indices = np.searchsorted(nodes, np.asarray(sums["node"]))
        is_segment_start = (targets != np.roll(targets, 1)) | (
            np.arange(len(targets)) == 0
        )
        receivers, receiver_offsets = np.unique(
            np.asarray(edges["receiver"])[is_segment_start], return_index=True
        )
        arrays = {
            "nodes": nodes,
            "constants": np.bincount(
                node_indices, np.asarray(sums["constant"]), len(nodes)
            ),
            "inbound": node_indices[np.asarray(sums["sender"]) != _NOBODY],
            "sources": np.searchsorted(nodes, sources),
            "weights": np.asarray(edges["weight"]),
            "opens_sum": is_segment_start,
            "receivers": receivers,
            "first_sums": receiver_offsets,
        }
        packed = {
            name: [arrays[name].astype(dtype).tobytes()]
            for name, dtype in _BLOCK_ARRAYS.items()
        }
        return pa.table({"block": (sums if len(sums) else edges)["block"][:1]} | packed)

    schema = ", ".join(["block LONG", *(f"{name} BINARY" for name in _BLOCK_ARRAYS)])
    return _cogroup_by_block(
        outgoing,
        incoming.groupBy("block", "sender", "node").agg(constant),
        pack_block,
        schema,
    )


def _cogroup_by_block(
    left_df: DataFrame, right_df: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Cogroup by block and apply ``func``. Columns are re-aliased because the two DataFrames share lineage."""
    left, right = (df.toDF(*df.columns).groupBy("block") for df in (left_df, right_df))
    return left.cogroup(right).applyInArrow(func, schema)


def _run_iteration(
    blocks: DataFrame, state: DataFrame, mixing_weights: Sequence[float]
) -> DataFrame:
    """Run one pass from a weighted sum of earlier results, and prepend its result and residual to the history."""

    def unpack_block(block: pa.Table, *names: str) -> list[np.ndarray]:
        return [
            np.frombuffer(block[name][0].as_py(), _BLOCK_ARRAYS[name]) for name in names
        ]

    def decode_payloads(inbox: pa.Table, from_history: bool) -> np.ndarray:
        selected = (
            msg
            for msg in inbox.sort_by("sender").to_pylist()
            if (msg["sender"] == _NOBODY) == from_history
        )
        return np.frombuffer(b"".join(msg["numbers"] for msg in selected))

    def restore_state(
        block: pa.Table, inbox: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return this pass's initial guess and the history of results and residuals, latest first."""
        (constants,) = unpack_block(block, "constants")
        history = decode_payloads(inbox, from_history=True).reshape(
            -1, 2, len(constants)
        )
        weighted_sum = sum(
            result * weight for result, weight in zip(history[:, 0], mixing_weights)
        )
        return np.maximum(weighted_sum, 0.0) if mixing_weights else constants, history

    def aggregate_messages(block: pa.Table, inbox: pa.Table) -> np.ndarray:
        constants, inbound = unpack_block(block, "constants", "inbound")
        return constants + np.bincount(
            inbound, decode_payloads(inbox, from_history=False), len(constants)
        )

    def build_messages(block: pa.Table, values: np.ndarray) -> pa.Table:
        sources, weights, is_segment_start = unpack_block(
            block, "sources", "weights", "opens_sum"
        )
        receivers, receiver_offsets = unpack_block(block, "receivers", "first_sums")
        sums = np.add.reduceat(
            weights * values[sources], np.flatnonzero(is_segment_start)
        )
        payloads = pa.array(
            [chunk.tobytes() for chunk in np.split(sums, receiver_offsets)[1:]],
            pa.binary(),
        )
        return pa.table(
            {
                "block": receivers,
                "sender": pa.repeat(block["block"][0], len(payloads)),
                "numbers": payloads,
            }
        )

    def update_state(block: pa.Table, inbox: pa.Table) -> pa.Table:
        (initial_guess, history), values = restore_state(
            block, inbox
        ), aggregate_messages(block, inbox)
        new_history = np.concatenate(
            [[[values, values - initial_guess]], history[: _REMEMBERED_PASSES - 1]]
        )
        residuals = np.divide(
            new_history[:, 1],
            values,
            out=np.zeros_like(new_history[:, 1]),
            where=values != 0,
        )
        differences = residuals[0] - residuals[1:]
        products = (differences @ np.vstack([differences, residuals[:1]]).T).ravel()
        metrics = {
            "largest_move": [np.abs(residuals[0]).max()],
            "products": pa.array([products], pa.list_(pa.float64())),
        }
        return pa.table(
            {
                "block": block["block"],
                "sender": [_NOBODY],
                "numbers": [new_history.tobytes()],
            }
            | metrics
        )

    history_df = state.select("block", "sender", "numbers")
    messages = _cogroup_by_block(
        blocks,
        history_df,
        lambda block, inbox: build_messages(block, restore_state(block, inbox)[0]),
        _MESSAGES,
    )
    for _ in range(_STEPS_PER_PASS - 1):
        messages = _cogroup_by_block(
            blocks,
            messages,
            lambda block, inbox: build_messages(
                block, aggregate_messages(block, inbox)
            ),
            _MESSAGES,
        )
    schema = f"{_MESSAGES}, largest_move DOUBLE, products ARRAY<DOUBLE>"
    return _cogroup_by_block(blocks, messages.union(history_df), update_state, schema)


def _compute_residual_and_weights(
    state: DataFrame, n_passes: int
) -> tuple[float, list[float]]:
    """Return the latest pass's maximum relative residual and the Anderson mixing weights.

    The weights sum to 1 and minimize the combined residual in the least-squares sense.
    """
    products = [F.sum(col("products")[i]) for i in range((n_passes - 1) * n_passes)]
    max_residual, *sums = state.agg(F.max("largest_move"), *products).first()
    normal_equations = np.reshape(sums, (n_passes - 1, n_passes))
    mixing_weights = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=None
    )[0].tolist()
    return max_residual or 0.0, [1.0 - sum(mixing_weights), *mixing_weights]


def _get_latest_values(blocks: DataFrame, state: DataFrame) -> DataFrame:
    def unpack_values(block: pa.Table, block_state: pa.Table) -> pa.Table:
        nodes = np.frombuffer(block["nodes"][0].as_py(), np.int64)
        return pa.table(
            {
                "node": nodes,
                "value": np.frombuffer(block_state["numbers"][0].as_py())[: len(nodes)],
            }
        )

    return _cogroup_by_block(
        blocks.select("block", "nodes"), state, unpack_values, "node LONG, value DOUBLE"
    )
