"""Executor-side conjugate gradient operations on a single block of nodes.

A block is a dictionary of arrays. Each edge is stored in one endpoint's block, where the other
endpoint is *remote*. Two blocks list their shared boundary nodes in the same order, so their
messages contain only values and no node ids.
"""

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BlockMessage = tuple[int, np.ndarray, np.ndarray]


def build(count: int, equations: pa.Table, edges: pa.Table) -> pa.Table:
    """Pack one of ``count`` blocks. A null neighbour marks an edge stored in block ``other``."""
    if not len(equations):
        return pa.schema({"block": pa.int32(), "arrays": pa.binary()}).empty_table()
    equations = equations.sort_by("node")
    block = {
        name: equations[name].to_numpy()
        for name in ("node", "diagonal", "margin", "target")
    }
    local_edges = edges.filter(edges["neighbour"].is_valid())
    local_edges = local_edges.sort_by(
        [("other", "ascending"), ("neighbour", "ascending")]
    )
    boundary_nodes = edges.filter(edges["neighbour"].is_null())
    boundary_nodes = boundary_nodes.sort_by(
        [("other", "ascending"), ("node", "ascending")]
    )
    neighbours = local_edges["neighbour"].to_numpy()
    block_ids = np.arange(count + 1)
    is_first = np.ones(len(local_edges), bool)
    is_first[1:] = neighbours[1:] != neighbours[:-1]
    block |= {
        "own_end": np.searchsorted(
            block["node"], local_edges["node"].to_numpy()
        ).astype(np.int32),
        "remote_end": (np.cumsum(is_first) - 1).astype(np.int32),
        "weight": local_edges["weight"].to_numpy(),
        "remote_bounds": np.searchsorted(
            local_edges["other"].to_numpy()[is_first], block_ids
        ),
        "lent": np.searchsorted(
            block["node"], boundary_nodes["node"].to_numpy()
        ).astype(np.int32),
        "lent_bounds": np.searchsorted(boundary_nodes["other"].to_numpy(), block_ids),
        "residual": block["margin"],
    }
    return pa.table({"block": equations["block"][:1], "arrays": [pickle.dumps(block)]})


def letters(numbered: tuple[int, dict]) -> Iterator[tuple[int, BlockMessage]]:
    """Yield a message per adjacent block: partial sums for its nodes and the values it needs."""
    block_id, block = numbered
    scaled_residual = block["residual"] / block["diagonal"]
    partial_sums = np.bincount(
        block["remote_end"], block["weight"] * scaled_residual[block["own_end"]]
    )
    sums_by_block = np.split(partial_sums, block["remote_bounds"][1:-1])
    values_by_block = np.split(
        scaled_residual[block["lent"]], block["lent_bounds"][1:-1]
    )
    for destination, payload in enumerate(zip(sums_by_block, values_by_block)):
        if any(map(len, payload)):
            yield destination, (block_id, *payload)


def receive(delivery: tuple[Iterable[dict], Iterable[BlockMessage]]) -> dict:
    """Add ``received``: for each node, the weighted sum of its neighbours' scaled residuals."""
    (block,), messages = delivery
    remote_offsets = block["remote_bounds"]
    boundary_offsets = block["lent_bounds"]
    received = np.zeros(len(block["node"]))
    remote_values = np.zeros(remote_offsets[-1])
    for sender, partial_sums, values in sorted(
        messages, key=lambda message: message[0]
    ):
        received[
            block["lent"][boundary_offsets[sender] : boundary_offsets[sender + 1]]
        ] += partial_sums
        remote_values[remote_offsets[sender] : remote_offsets[sender + 1]] = values
    contributions = block["weight"] * remote_values[block["remote_end"]]
    return block | {
        "received": received
        + np.bincount(block["own_end"], contributions, len(received))
    }


def start(block: dict) -> dict:
    """Return the initial solver state for a block that has received its neighbours' margins.

    Residuals equal to the margins change no solution by more than 1, and neither do residuals equal
    to the propagated margins. Using their mean scales a hub's residual tolerance with its degree.
    """
    zeros = dict.fromkeys(
        ("solution", "direction", "effect"), np.zeros(len(block["node"]))
    )
    allowance = (block["margin"] + block["received"]) / 2
    return block | zeros | {"allowance": allowance, "residual": block["target"]}


def measures(block: dict) -> tuple[float, float, float]:
    """Return the block's partial sums of the energy and curvature, and its error bound.

    For residual r and preconditioned residual z, energy is ``r^T z`` and curvature is ``z^T A z``.
    """
    residual = block["residual"]
    scaled_residual = block["residual"] / block["diagonal"]
    error_bound = np.max(np.abs(residual) / block["allowance"])
    return (
        np.sum(residual * scaled_residual),
        np.sum((residual - block["received"]) * scaled_residual),
        error_bound,
    )


def advance(momentum: float, step: float, block: dict) -> dict:
    """Step along the new search direction; ``effect`` is the matrix times that direction."""
    direction = block["residual"] / block["diagonal"] + momentum * block["direction"]
    matvec = block["residual"] - block["received"] + momentum * block["effect"]
    return block | {
        "solution": block["solution"] + step * direction,
        "residual": block["residual"] - step * matvec,
        "direction": direction,
        "effect": matvec,
    }
