"""Connected components by iterative local contraction.

Each task runs union-find on its partition of the edges. When tasks assign different leaders to a
node, those leaders are linked in a smaller graph, and the process repeats until no conflicts remain.
Duplicate clusters are mostly star graphs, which the first pass resolves.
"""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import union_components
from touchline.operators.connectivity import compose_merges
from touchline.operators.skew import HeavyKeys, estimate_task_count
from touchline.sources.scratch import (
    materialize,
    materialize_and_measure,
    scratch_scope,
)

_BATCHES_PER_CHUNK = 100


def find_connected_components(edges: DataFrame, edge_count: int) -> DataFrame:
    """Map each ``node`` to the ``leader`` that identifies its connected component.

    ``edges`` holds materialized ``(node, neighbour)`` pairs. Edges are partitioned by their
    higher-ranked endpoint, which merges all of that node's lower-ranked neighbours. The edge count
    therefore never grows, and a star graph takes two passes. After the first pass, nodes are ranked
    by a newly seeded hash each time, so that chains shrink by a constant factor.
    """
    if not edge_count:
        return edges.selectExpr("node", "neighbour AS leader")
    merges, max_nodes = [], 2 * edge_count
    with scratch_scope() as retain:
        while edge_count:
            candidates, metrics = materialize_and_measure(
                _propose_leaders(edges, edge_count, seed=len(merges)),
                surplus=F.sum(F.size("leaders") - 1),
            )
            merges.append(candidates.selectExpr("node", "leaders[0] AS leader"))
            edges = candidates.selectExpr(
                "explode(leaders) AS node", "leaders[0] AS neighbour"
            )
            edges, edge_count = edges.filter("node != neighbour"), metrics["surplus"]
        if len(merges) > 1:
            return retain(materialize(compose_merges(merges, max_nodes)))
        retain(candidates)
        return merges[0]


def with_component_leader(nodes: DataFrame, leaders: DataFrame) -> DataFrame:
    """Add the component ``leader`` of each ``node``; an isolated node is its own leader."""
    return nodes.join(leaders, "node", "left").withColumn(
        "leader", F.coalesce("leader", "node")
    )


def with_component_min(members: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` with its minimum per ``leader``, then drop ``leader``."""
    members = materialize(members)
    component_mins = materialize(
        members.groupBy("leader").agg(F.min(column).alias(column))
    )
    return members.drop(column).join(component_mins, "leader").drop("leader")


def _propose_leaders(edges: DataFrame, edge_count: int, seed: int) -> DataFrame:
    """Return the sorted candidate ``leaders`` of each ``node``, at most one per task."""

    def with_rank(node_col: str) -> Column:
        rank = F.xxhash64(F.lit(seed), node_col) if seed else F.col(node_col)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("id"))

    endpoints = with_rank("node"), with_rank("neighbour")
    edges = edges.select(
        F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
    )
    return (
        HeavyKeys.find(edges, ["high"], edge_count)
        .partition(edges, ["high"], estimate_task_count(edges.sparkSession, edge_count))
        .sortWithinPartitions("high.id", "low.id")
        .mapInArrow(_find_local_components, "node long, leader long")
        .groupBy("node")
        .agg(F.sort_array(F.collect_set("leader")).alias("leaders"))
    )


def _find_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = pa.concat_arrays(
            [batch[side] for side in ("low", "high") for batch in chunk]
        )
        ranks, ids = (field.to_numpy() for field in endpoints.flatten())
        nodes, first_indices, inverse = np.unique(
            ids, return_index=True, return_inverse=True
        )
        rank_order = np.argsort(ranks[first_indices], kind="stable")
        labels = union_components(
            np.arange(len(nodes)), *np.argsort(rank_order)[inverse].reshape(2, -1)
        )
        yield pa.record_batch(
            {"node": nodes[rank_order], "leader": nodes[rank_order][labels]}
        )
