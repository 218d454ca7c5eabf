"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

Identical texts form one graph *node*, and nodes start from a balanced assignment. In each sweep, a
join looks up the shards of each node's neighbours and the node proposes the shard that minimizes
its edge cut. Moves are approved in order of gain as long as all shards stay within their size
bounds (Ugander and Backstrom, 2013). Only sums over bounded numbers of node buckets (``cell``) and
move buckets (``lot``) are collected to the driver.
"""

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.tables import (
    materialize_lookup_table,
    text_or_empty,
    temp_column_name,
    with_lookup,
)
from touchline.operators.graph import NODE_KEYS, Graph
from touchline.operators.skew import get_group_limit
from touchline.sources.scratch import (
    materialize,
    materialize_and_measure,
    materialize_counted,
    release,
    scratch_scope,
)

_MIN_PARAGRAPH_BYTES = 40
_BUCKETS_PER_GAIN = 64
_MAX_MOVE_BUCKETS = 100_000
_MIN_SLOT_RANGES = 256


def shard_documents(
    docs: DataFrame,
    shards: int,
    links: DataFrame | None = None,
    slack: float = 0.01,
    sweeps: int = 4,
) -> DataFrame:
    """Add ``size`` (text bytes plus one), ``shard``, and a contiguous 0-based ``slot`` per shard.

    ``links`` has two columns of document ids; null and unknown ids are ignored. By default, texts
    are linked if they have the same minimum paragraph hash, which is likely for near duplicates.
    Identical texts share a shard unless their total size exceeds one shard; null texts count as
    identical.

    Shards stay within ``slack`` of the mean size, unless groups or texts are too large to allow it.
    Slots follow a stable pseudo-random order. Duplicate rows share a shard and get separate slots,
    and rows with null ids are assigned like any others.
    """
    if shards < 1 or slack <= 0:
        raise ValueError("there must be a shard, and some slack")
    size = F.octet_length(text_or_empty()).cast("long") + 1
    text_hash = F.xxhash64("text")
    feature_cols = [
        text_hash.alias("text_hash"),
        size.alias("size"),
        _topic_hash().alias("topic"),
    ]
    features, totals = materialize_and_measure(
        docs.select("doc_id", *feature_cols), size=F.sum("size"), rows=F.count("*")
    )
    mean_size = (totals["size"] or 1) / shards
    groups = features.groupBy("text_hash").agg(F.sum("size").alias("size"))
    oversized = [
        row.text_hash for row in groups.filter(F.col("size") > mean_size).collect()
    ]

    def get_node_id(hash_value: Column) -> Column:
        """Return the node id, salting oversized groups (fewer than ``shards``) into many nodes."""
        salt = F.pmod(F.xxhash64("doc_id"), F.lit(math.ceil(shards / slack)))
        return F.when(
            hash_value.isin(oversized), F.xxhash64(hash_value, salt)
        ).otherwise(hash_value)

    doc_nodes = features.withColumn("node", get_node_id(F.col("text_hash")))
    with scratch_scope() as keep:
        aggregates = [F.sum("size").alias("size"), F.min("topic").alias("topic")]
        nodes = materialize(doc_nodes.groupBy("node").agg(*aggregates))
        graph = _build_graph(
            _build_topic_links(nodes)
            if links is None
            else _to_node_links(links, doc_nodes)
        )
        assignments, loads = _assign_initial_shards(nodes, shards, slack, mean_size)
        bounds = (1 - slack) * mean_size, (1 + slack) * mean_size
        assignments = _propagate_labels(assignments, graph, loads, bounds, sweeps)
        assignments = keep(materialize(assignments.select("node", "shard")))

    range_count = max(
        _MIN_SLOT_RANGES, totals["rows"] // get_group_limit(docs.sparkSession)
    )

    def get_slot_key(hash_value: Column, shard: Column) -> Column:
        order = F.xxhash64("doc_id", hash_value)
        slot_range = F.struct(
            shard.alias("shard"), F.pmod(order, F.lit(range_count)).alias("part")
        )
        return F.struct(slot_range.alias("range"), order.alias("order"))

    slot_keys = doc_nodes.join(assignments, "node").select(
        get_slot_key(F.col("text_hash"), F.col("shard"))
    )
    slot_offsets = materialize_lookup_table(
        _compute_slot_offsets(slot_keys.toDF("place"))
    )
    release(features)

    hash_col = temp_column_name()
    key_col = temp_column_name()
    slot_key = F.col(key_col)
    sharded = with_lookup(
        docs.withColumns({hash_col: text_hash, "size": size}),
        get_node_id(F.col(hash_col)),
        materialize_lookup_table(assignments),
        lambda row: {
            key_col: get_slot_key(F.col(hash_col), row["shard"]),
            "shard": row["shard"],
        },
    )
    release(assignments)
    row_num = F.row_number().over(
        Window.partitionBy(slot_key["range"]).orderBy(slot_key["order"])
    )
    with_slots = with_lookup(
        sharded,
        slot_key["range"],
        slot_offsets,
        lambda row: {"slot": row["slot"] + row_num - 1},
    )
    return with_slots.drop(hash_col, key_col)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write a new Parquet table partitioned by shard, with files and rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _topic_hash() -> Column:
    """Return the minimum hash of the text's paragraphs, ignoring short ones."""
    return F.array_min(
        F.transform(
            F.split("text", "\n"),
            lambda line: F.when(
                F.octet_length(line) >= _MIN_PARAGRAPH_BYTES, F.xxhash64(line)
            ),
        )
    )


def _build_topic_links(nodes: DataFrame) -> DataFrame:
    """Build a star graph per topic, so a widely shared paragraph adds only one link per text."""
    hubs = nodes.groupBy("topic").agg(
        F.min("node").alias("neighbour"), F.count("*").alias("nodes")
    )
    return nodes.join(materialize(hubs.filter("nodes > 1")), "topic")


def _to_node_links(links: DataFrame, doc_nodes: DataFrame) -> DataFrame:
    """Map document links to node links. An id with several texts maps to its smallest node id."""
    node_lookup = materialize(
        doc_nodes.groupBy("doc_id").agg(F.min("node").alias("node"))
    )
    joined = links.toDF("doc_id", "other_id").join(node_lookup, "doc_id")
    return joined.join(node_lookup.toDF("other_id", "neighbour"), "other_id")


def _build_graph(links: DataFrame) -> Graph:
    edges = links.filter("node != neighbour").selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    weighted = edges.groupBy("node", "neighbour").agg(F.count("*").alias("weight"))
    return Graph.of(*materialize_counted(weighted))


def _assign_initial_shards(
    nodes: DataFrame, shards: int, slack: float, mean_size: float
) -> tuple[DataFrame, list[int]]:
    """Greedily assign buckets of nodes to the least loaded shard, largest bucket first.

    Small nodes are hash-bucketed. Large nodes, of which there are fewer than ``shards / slack``,
    each get their own bucket. Returns the assignments and the shard sizes.
    """
    hash_bucket = F.pmod("node", F.lit(math.ceil(2 * shards / slack)))
    bucket = F.when(F.col("size") > slack * mean_size, F.col("node")).otherwise(
        hash_bucket
    )
    bucketed = nodes.select("node", "size", bucket.alias("cell"))
    buckets = bucketed.groupBy("cell").agg(F.sum("size").alias("size")).toArrow()
    buckets = buckets.sort_by([("size", "descending"), ("cell", "ascending")])
    load_heap = [(0, shard) for shard in range(shards)]
    loads = [0] * shards
    shard_ids = []
    for size in buckets["size"].to_pylist():
        shard = load_heap[0][1]
        loads[shard] += size
        shard_ids.append(shard)
        heapq.heapreplace(load_heap, (loads[shard], shard))
    bucket_shards = pa.table(
        {"cell": buckets["cell"], "shard": pa.array(shard_ids, pa.int32())}
    )
    bucket_shards = F.broadcast(nodes.sparkSession.createDataFrame(bucket_shards))
    return bucketed.join(bucket_shards, "cell").drop("cell"), loads


def _propagate_labels(
    assignments: DataFrame,
    graph: Graph,
    loads: list[int],
    bounds: tuple[float, float],
    sweeps: int,
) -> DataFrame:
    """Reassign nodes that have edges until convergence, for at most ``sweeps`` iterations."""
    with_edges = graph.edges.select("node").distinct()
    linked = materialize(assignments.join(with_edges, "node"))
    for sweep in range(sweeps):
        proposals, metrics = materialize_and_measure(
            _propose_moves(linked, graph, sweep), movers=F.count("lot")
        )
        if not metrics["movers"]:
            break
        buckets = (
            proposals.filter(
                F.isnotnull("lot") & _is_move_direction_allowed(len(loads), sweep)
            )
            .groupBy("lot", "shard", "target")
            .agg(F.sum("size").alias("granted"))
            .orderBy("lot", "shard", "target")
            .limit(_MAX_MOVE_BUCKETS)
        )
        approved = assignments.sparkSession.createDataFrame(
            _approve_moves(buckets.toArrow(), loads, bounds)
        )
        linked = proposals.join(
            F.broadcast(approved), ["lot", "shard", "target"], "left"
        ).selectExpr("node", "size", "IF(granted IS NULL, shard, target) AS shard")
    return assignments.join(with_edges, "node", "left_anti").unionByName(linked)


def _propose_moves(linked: DataFrame, graph: Graph, sweep: int) -> DataFrame:
    """Return each node with its best ``target`` shard.

    Moves with a positive gain also get a priority bucket, ``lot``; lower values gain more per byte.
    """
    votes = graph.hubs.join(graph.edges, linked.select("node", "shard"), NODE_KEYS)
    is_current_shard = F.isnotnull("size")
    weight = F.col("weight")
    tiebreaker = F.pmod(F.xxhash64("node", "shard"), F.lit(2**20)) / 2**20
    salt = F.pmod(F.xxhash64("node", F.lit(sweep)), F.lit(_BUCKETS_PER_GAIN))
    return (
        votes.selectExpr("neighbour AS node", "shard", "weight")
        .unionByName(linked.withColumn("weight", F.lit(0)), allowMissingColumns=True)
        .groupBy("node", "shard")
        .agg(F.sum("weight").alias("weight"), F.max("size").alias("size"))
        .groupBy("node")
        .agg(
            F.max("size").alias("size"),
            F.max(F.when(is_current_shard, F.col("shard"))).alias("shard"),
            F.max_by("shard", weight + tiebreaker).alias("target"),
            (F.max(weight) - F.max(F.when(is_current_shard, weight))).alias("gain"),
        )
        .withColumn(
            "lot",
            salt - _BUCKETS_PER_GAIN * F.floor(F.log2(F.col("gain") / F.col("size"))),
        )
    )


def _is_move_direction_allowed(shards: int, sweep: int) -> Column:
    """Allow one direction per shard pair in each sweep, so that neighbours do not swap shards."""
    doubled_offset = 2 * F.pmod(F.col("target") - F.col("shard"), F.lit(shards))
    is_forward = (doubled_offset < shards) | (
        (doubled_offset == shards) & (F.col("shard") < F.col("target"))
    )
    return is_forward if sweep % 2 == 0 else ~is_forward


def _approve_moves(
    buckets: pa.Table, loads: list[int], bounds: tuple[float, float]
) -> pa.Table:
    """Return the move buckets that keep shards within ``bounds``, updating ``loads`` in place."""
    moves = list(
        zip(*(buckets[name].to_pylist() for name in ("shard", "target", "granted")))
    )
    approved = np.zeros(len(moves), bool)
    changed = True
    while changed:
        changed = False
        for index in np.flatnonzero(~approved).tolist():
            shard, target, size = moves[index]
            if loads[shard] - size >= bounds[0] and loads[target] + size <= bounds[1]:
                loads[shard] -= size
                loads[target] += size
                approved[index] = changed = True
    return buckets.filter(approved)


def _compute_slot_offsets(slot_keys: DataFrame) -> DataFrame:
    """Compute the first ``slot`` of each range, so a shard's ranges can be numbered in parallel."""
    cumulative = Window.partitionBy("range.shard").orderBy("range.part")
    counts = slot_keys.groupBy("place.range").count()
    return counts.select(
        "range", (F.sum("count").over(cumulative) - F.col("count")).alias("slot")
    )
