"""Solver for sparse linear systems with one equation per node of a weighted graph."""

import math
import pickle
from functools import partial

from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators import linear_blocks
from touchline.operators.graph import Graph
from touchline.operators.skew import estimate_task_count
from touchline.sources.scratch import materialize, release, scratch_scope

# Pickle the block functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(linear_blocks)

BLOCK_EDGES = 1_000_000

# Iterations between block checkpoints, which bounds recomputation on executor loss.
STEPS_PER_TABLE = 32

_PACKED_BLOCK_SCHEMA = "block int, arrays binary"


class ConvergenceError(RuntimeError):
    """Raised when an iterative method fails to converge within its tolerance."""


def solve(
    equations: DataFrame, graph: Graph, tolerance: float, max_iterations: int = 1000
) -> DataFrame:
    """Find the ``solution`` x of ``diagonal * x - sum(weight * x of neighbour) = target`` per node.

    Edges must be symmetric, and each diagonal must exceed its node's total weight by a positive
    ``margin``. Uses the Jacobi-preconditioned conjugate gradient method in the variant of
    Chronopoulos and Gear (1989), which computes all inner products in one pass.
    Stops once the residuals guarantee that every solution's error is at most ``tolerance``.

    Nodes and edges stay cached in blocks, and each iteration shuffles at most one value per edge.
    """
    spark = equations.sparkSession
    parallelism = min(
        estimate_task_count(spark, graph.edge_count),
        spark.sparkContext.defaultParallelism,
    )
    num_blocks = max(parallelism, math.ceil(graph.edge_count / BLOCK_EDGES))
    cached_rdds: list[RDD] = []

    def deserialize_blocks(df: DataFrame) -> RDD:
        return df.rdd.map(tuple).partitionBy(num_blocks).mapValues(pickle.loads)

    def exchange_messages(blocks: RDD) -> RDD:
        messages = blocks.flatMap(linear_blocks.letters).partitionBy(num_blocks)
        blocks = blocks.cogroup(messages, num_blocks).mapValues(linear_blocks.receive)
        cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        return blocks

    with scratch_scope() as keep:
        try:
            checkpoint = materialize(_pack_blocks(equations, graph, num_blocks))
            state = exchange_messages(deserialize_blocks(checkpoint)).mapValues(
                linear_blocks.start
            )
            energy, step_size = float("inf"), 1.0
            for iteration in range(1, max_iterations + 1):
                state = exchange_messages(state)
                metrics = state.values().map(linear_blocks.measures).collect()
                while len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
                if all(error_bound <= tolerance for *_, error_bound in metrics):
                    return keep(materialize(_unpack_solutions(state, equations)))
                new_energy, curvature, _ = map(math.fsum, zip(*metrics))
                momentum, energy = new_energy / energy, new_energy
                step_size = energy / (curvature - momentum * energy / step_size)
                state = state.mapValues(
                    partial(linear_blocks.advance, momentum, step_size)
                )
                if iteration % STEPS_PER_TABLE == 0:
                    packed = spark.createDataFrame(
                        state.mapValues(pickle.dumps), _PACKED_BLOCK_SCHEMA
                    )
                    previous_checkpoint, checkpoint = checkpoint, materialize(packed)
                    release(previous_checkpoint)
                    state = deserialize_blocks(checkpoint)
        finally:
            for blocks in cached_rdds:
                blocks.unpersist()
    raise ConvergenceError(f"not within {tolerance} after {max_iterations} iterations")


def _pack_blocks(equations: DataFrame, graph: Graph, count: int) -> DataFrame:
    """Hash-partition nodes into ``count`` blocks. A hub's edges go to its neighbours' blocks."""

    def get_block_id(endpoint: str) -> Column:
        return F.pmod(F.xxhash64(endpoint), F.lit(count)).cast("int")

    def rank_endpoint(endpoint: str, other_endpoint: str) -> Column:
        is_hub = graph.hubs.include([endpoint]) if graph.hubs else F.lit(False)
        tiebreaker = F.xxhash64(endpoint, other_endpoint)
        return F.struct(
            is_hub.alias("hub"), tiebreaker.alias("lot"), F.col(endpoint).alias("id")
        )

    node_rank = rank_endpoint("node", "neighbour")
    neighbour_rank = rank_endpoint("neighbour", "node")
    routing_cols = (
        get_block_id("node").alias("block"),
        get_block_id("neighbour").alias("other"),
        "node",
    )
    edges = graph.edges.selectExpr(
        "bigint(node) node", "bigint(neighbour) neighbour", "weight"
    )
    # Each stored edge applies in both directions, so halve self-loops to avoid double counting.
    weight = F.expr("double(weight) / IF(node = neighbour, 2, 1) AS weight")
    local_edges = edges.filter(node_rank <= neighbour_rank).select(
        *routing_cols, "neighbour", weight
    )
    boundary_nodes = (
        edges.filter(node_rank >= neighbour_rank).select(*routing_cols).distinct()
    )
    cast_exprs = [
        f"double({name}) AS {name}" for name in ("diagonal", "margin", "target")
    ]
    nodes = equations.selectExpr("bigint(node) AS node", *cast_exprs).select(
        "*", routing_cols[0]
    )
    edges_by_block = local_edges.unionByName(
        boundary_nodes, allowMissingColumns=True
    ).groupBy("block")
    return (
        nodes.groupBy("block")
        .cogroup(edges_by_block)
        .applyInArrow(
            lambda block_nodes, block_edges: linear_blocks.build(
                count, block_nodes, block_edges
            ),
            _PACKED_BLOCK_SCHEMA,
        )
    )


def _unpack_solutions(blocks: RDD, equations: DataFrame) -> DataFrame:
    arrays = blocks.values().map(
        lambda block: (block["node"].tolist(), block["solution"].tolist())
    )
    schema = "node array<long>, solution array<double>"
    packed = equations.sparkSession.createDataFrame(arrays, schema, verifySchema=False)
    solutions = packed.selectExpr("inline(arrays_zip(node, solution))")
    return solutions.withColumn(
        "node", F.col("node").cast(equations.schema["node"].dataType)
    )
