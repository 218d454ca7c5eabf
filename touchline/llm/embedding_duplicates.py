"""Exact near-duplicate detection for embeddings, using a distributed cover tree.

The top level partitions the distinct vectors into *cells* around a bounded number of centres. Cells
are split into blocks, and one task builds the subtree for each block. Cell pairs whose covering
radii rule out a match are pruned; the remaining block pairs are compared by dual-tree traversal.
Each tree is materialized once and read on demand, so disk usage is linear in the input size.
Tasks emit link counts and one edge per vector instead of every matching pair.

Pruning effectiveness depends on the data. When vectors are spread uniformly over many dimensions,
the upper levels prune little, and any exact method is quadratic in the number of vectors.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import list_lengths, min_by_group, to_struct_array
from touchline.llm.components import find_connected_components, with_component_min
from touchline.llm.cover_tree import (
    CoverTree,
    chord,
    normalize_vectors,
    link_trees,
    select_farthest_centres,
)
from touchline.llm.tables import broadcast_model, with_lookup
from touchline.sources.scratch import materialize, materialize_counted, scratch_scope

BLOCK_VECTORS = 4096
MAX_CELLS = 1024

_SAMPLE_PER_CELL = 8
_ROUNDING_TOLERANCE = 1e-6


def find_near_duplicate_vectors(
    vectors_df: DataFrame, threshold: float = 0.9, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows with ``vec_id`` and ``embedding``.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``.
    ``component_id`` is the minimum id in the connected component; ``kept`` marks rows with that id.
    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links,
    and vectors of different lengths never link. Duplicate rows link to each other. A row with a
    null id is kept only if all ids in its component are null. ``block_vectors`` is the target
    block size, which controls the work per task.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must be between 0 and 1")
    distinct_df = (
        vectors_df.select(_vector_key().alias("key"), "vec_id", "embedding")
        .filter("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("weight"),
            F.first("embedding").alias("embedding"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    with scratch_scope() as keep:
        nodes_df, node_count = materialize_counted(distinct_df)
        links_df, link_count = materialize_counted(
            _links(nodes_df, node_count, threshold, block_vectors)
        )
        counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
        members_df = nodes_df.join(counts_df, "node").join(
            find_connected_components(links_df, link_count), "node"
        )
        members_df = members_df.select("key", "links", "leader", "first_id")
        lookup_df = keep(materialize(with_component_min(members_df, "first_id")))

    def build_output_columns(match: Column) -> dict[str, Column]:
        component_id = F.coalesce(match["first_id"], "vec_id").cast("long")
        return {
            "n_links": F.zeroifnull(match["links"]),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("vec_id")),
        }

    return with_lookup(vectors_df, _vector_key(), lookup_df, build_output_columns)


def _vector_key() -> Column:
    """Return a 128-bit hash of the embedding, or null unless it is a finite, non-zero vector."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    hashes = [
        F.xxhash64(F.lit(field), vector).alias(field) for field in ("high", "low")
    ]
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), F.struct(*hashes))


def _links(
    nodes_df: DataFrame, node_count: int, threshold: float, block_vectors: int
) -> DataFrame:
    """Return edges from ``node`` to a connected ``neighbour``, with partial ``links`` counts."""
    if not node_count:
        return nodes_df.selectExpr("node", "node AS neighbour", "0L AS links")
    centres = _select_cell_centres(nodes_df, node_count, block_vectors)
    assigned_df = materialize(_with_cell(nodes_df, centres))
    cell_stats = assigned_df.groupBy("cell").agg(
        F.count("*").alias("size"), F.max("distance").alias("reach")
    )
    cell_stats = cell_stats.toArrow()

    def build_tree(block: pa.Table) -> pa.Table:
        ids = block["node"].to_numpy()
        weights = block["weight"].to_numpy()
        tree = CoverTree.build(
            ids, weights, _to_matrix(block["embedding"]), chord(threshold) / 8
        )
        block_key = block.select(["length", "cell", "part"])[:1]
        return block_key.append_column("tree", pa.array([tree.to_bytes()]))

    spark = nodes_df.sparkSession
    block_index = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / block_vectors))
    neighbour_cells_df = spark.createDataFrame(
        _find_neighbour_cells(cell_stats, centres, threshold)
    )
    trees_df = materialize(
        assigned_df.join(F.broadcast(spark.createDataFrame(cell_stats)), "cell")
        .withColumns({"length": F.size("embedding"), "part": block_index})
        .groupBy("length", "cell", "part")
        .applyInArrow(build_tree, "length int, cell long, part long, tree binary")
        .join(F.broadcast(neighbour_cells_df), "cell")
    )
    return _get_candidate_tree_pairs(trees_df).mapInArrow(
        partial(_traverse_tree_pairs, threshold),
        "node long, neighbour long, links long",
    )


def _select_cell_centres(
    nodes_df: DataFrame, node_count: int, block_vectors: int
) -> np.ndarray:
    """Select centres from a bounded sample. The choice affects partitioning but not the result."""
    cell_count = min(math.ceil(node_count / block_vectors), MAX_CELLS)
    sample_size = _SAMPLE_PER_CELL * cell_count
    hash_bucket = F.pmod(F.col("key.high"), F.lit(node_count))
    sample_df = (
        nodes_df.filter(hash_bucket < 8 * sample_size)
        .orderBy(hash_bucket)
        .limit(sample_size)
        .select("embedding")
    )
    return select_farthest_centres(
        normalize_vectors(_to_matrix(sample_df.toArrow()["embedding"])), cell_count
    )


def _with_cell(nodes_df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Assign each node to the ``cell`` of its nearest centre and add the ``distance`` to it."""
    centres_bc = broadcast_model(nodes_df.sparkSession, centres)

    @F.arrow_udf("cell long, distance double")
    def find_nearest_centre(embeddings: pa.Array) -> pa.Array:
        unit_vectors = normalize_vectors(_to_matrix(embeddings))
        dims = min(unit_vectors.shape[1], centres_bc.value.shape[1])
        similarities = unit_vectors[:, :dims] @ centres_bc.value[:, :dims].T
        return to_struct_array(
            cell=similarities.argmax(axis=1), distance=chord(similarities.max(axis=1))
        )

    assigned_df = nodes_df.withColumn("nearest", find_nearest_centre("embedding"))
    return assigned_df.select("node", "weight", "embedding", "nearest.*")


def _find_neighbour_cells(
    cell_stats: pa.Table, centres: np.ndarray, threshold: float
) -> pa.Table:
    """For each cell (up to :data:`MAX_CELLS`), list in ``near`` those whose radii allow a match."""
    cell_ids = cell_stats["cell"].to_numpy()
    radii = cell_stats["reach"].to_numpy()
    lower_bounds = (
        chord(centres[cell_ids] @ centres[cell_ids].T) - radii - radii[:, None]
    )
    neighbours = [
        cell_ids[mask]
        for mask in lower_bounds <= chord(threshold) + _ROUNDING_TOLERANCE
    ]
    return pa.table({"cell": cell_ids, "near": neighbours})


def _get_candidate_tree_pairs(trees_df: DataFrame) -> DataFrame:
    """Return each unordered pair of stored trees that could contain a match.

    Uses a nested loop join, in which each task reads two splits of the table. An equi-join would
    shuffle a separate copy of a tree for every pair it appears in.
    """
    left_df = trees_df.selectExpr("struct(length, cell, part) AS block", "tree", "near")
    right_df = left_df.selectExpr("block AS other", "tree AS other_tree")
    join_condition = "block.length = other.length AND block <= other AND array_contains(near, other.cell)"
    pairs_df = left_df.join(
        right_df.hint("shuffle_replicate_nl"), F.expr(join_condition)
    )
    return pairs_df.selectExpr("tree", "other_tree", "block = other AS same")


def _traverse_tree_pairs(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for *serialized_trees, is_self_pair in zip(*batch.columns):
            left, right = (
                CoverTree.from_bytes(tree.as_py()) for tree in serialized_trees
            )
            link_counts, labels = link_trees(left, right, threshold)
            if is_self_pair.as_py():
                link_counts = link_counts[: len(left.ids)] - 1
            ids = np.concatenate([left.ids, right.ids])
            linked_idx = np.flatnonzero(link_counts > 0)
            min_ids = min_by_group(labels, ids)
            yield pa.record_batch(
                {
                    "node": ids[linked_idx],
                    "neighbour": min_ids[linked_idx],
                    "links": link_counts[linked_idx],
                }
            )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack embeddings as rows of a float64 matrix, right-padding shorter ones with zeros."""
    lengths = list_lengths(embeddings)
    matrix = np.zeros((len(lengths), lengths.max()))
    values = pc.list_flatten(embeddings).to_numpy()
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return matrix
