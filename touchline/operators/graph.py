"""Graphs as DataFrames of edges from ``node`` to ``neighbour``, for iterative algorithms.

Node ids are 64-bit integers to keep shuffled rows small. Every algorithm checkpoints its state to
the shared scratch directory, which truncates lineage and limits recomputation on executor loss.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.skew import SALT_COLUMN, HeavyKeys, estimate_task_count

NODE_KEYS = ["node"]

# Even 10^11 keys give only a few hundred 64-bit hash collisions; any excess takes another attempt.
_COLLISIONS_PER_ATTEMPT = 1000


def build_node_id_mapper(
    nodes: DataFrame, keys: Sequence[str], hash_fn: Callable[..., Column] = F.xxhash64
) -> Callable[..., Column]:
    """Return a function that maps key columns to a unique id for each of the distinct ``nodes``.

    Ids are hashes, so edges can be mapped without a join. Colliding keys are detected here and
    rehashed.
    """
    collisions_by_attempt: list[list[int]] = []

    def to_node_id(*columns: str) -> Column:
        node_id = hash_fn(*columns)
        for attempt, colliding_ids in enumerate(collisions_by_attempt):
            node_id = F.when(
                node_id.isin(colliding_ids), hash_fn(F.lit(attempt), *columns)
            ).otherwise(node_id)
        return node_id

    while True:
        collisions = (
            nodes.groupBy(to_node_id(*keys))
            .count()
            .filter("count > 1")
            .take(_COLLISIONS_PER_ATTEMPT)
        )
        if not collisions:
            return to_node_id
        collisions_by_attempt.append([row[0] for row in collisions])


@dataclass(frozen=True)
class Graph:
    """An edge list that is cheap to rescan, with its approximate ``edge_count`` and hub nodes."""

    edges: DataFrame
    edge_count: int
    hubs: HeavyKeys

    @classmethod
    def of(cls, edges: DataFrame, edge_count: int) -> "Graph":
        """Build a graph from materialized ``edges`` and detect its hubs."""
        return cls(edges, edge_count, HeavyKeys.find(edges, NODE_KEYS, edge_count))

    def with_edges(self, edges: DataFrame) -> "Graph":
        """Return a copy with filtered or projected edges, reusing the edge count and hubs."""
        return Graph(edges, self.edge_count, self.hubs)

    def relabelled(self, leaders: DataFrame) -> DataFrame:
        """Return the edges with each endpoint replaced by its ``leader``."""
        edges = self.edges
        for _ in range(2):
            joined = self.hubs.join(edges, leaders.select("node", "leader"), NODE_KEYS)
            swapped_endpoints = {
                "node": F.col("neighbour"),
                "neighbour": F.col("leader"),
            }
            edges = joined.withColumns(swapped_endpoints).drop("leader")
        return edges

    @contextmanager
    def sending(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that joins the edges to a DataFrame of values on ``node``.

        The edges stay cached and partitioned by node, with hubs salted across several tasks,
        so each join shuffles only the values.
        """
        join_keys = self.hubs.salted(NODE_KEYS)
        num_partitions = estimate_task_count(self.edges.sparkSession, self.edge_count)
        cached_edges = (
            self.hubs.partition(self.edges, NODE_KEYS, num_partitions)
            .sortWithinPartitions(*join_keys)
            .persist()
        )
        try:
            yield lambda values: cached_edges.join(
                self.hubs.replicate(values, NODE_KEYS), join_keys
            ).drop(SALT_COLUMN)
        finally:
            cached_edges.unpersist()
