"""Detect near-duplicate documents with bottom-k MinHash (Broder, 1997).

A single hash function maps each document to a set of shingle hashes. The k smallest form its sketch.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Nodes are added to an inverted index on their sketch values. Prefix filtering avoids the longest
   posting lists: sketches that must overlap in t values can omit their t - 1 most frequent values
   and still share a list.
3. Within each list, the sketch of the union estimates similarity and yields candidate groups.
4. The candidates' texts are fetched, and their edges are verified with exact Jaccard similarity.

Steps 3 and 4 process bounded work units (*tiles*) and return one row per node, never per pair.
Posting lists too large for a tile are split rather than dropped. A first pass over random blocks
connects most of their near-duplicates. A second pass over block pairs covers the remaining
comparisons, between nodes in different components. Candidate groups of very long texts are also
verified in block pairs.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.arrays import map_slices
from touchline.llm.bottom_k import (
    SKETCH_TYPE,
    SimilarityConfig,
    confirmed_links,
    likely_groups,
    sketch,
)
from touchline.llm.components import (
    find_connected_components,
    with_component_min,
    with_component_leader,
)
from touchline.llm.tables import (
    ROW_BYTES,
    broadcast_if_small,
    materialize_lookup_table,
    row_key,
    temp_column_name,
    with_lookup,
)
from touchline.operators.ordered import first_row_per_group, top_n_per_group
from touchline.sources.scratch import (
    materialize,
    materialize_and_measure,
    materialize_counted,
    release,
    scratch_scope,
)

BLOCK_NODES = 256

# Shingle capacity per node in a block, giving 32 MB of hashes at the default block size.
_SHINGLES_PER_NODE = 1 << 14

# A few independent partitionings of a group into blocks are almost always enough to connect it.
_FIRST_PASS_LISTS = 3
_ROUNDING_TOLERANCE = 1e-6


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are compared after ASCII lowercasing. A text shorter than one shingle uses its whole word
    sequence as a single shingle. ``component_id`` is the smallest id in the connected component of
    near-duplicates, and rows with that id are marked ``kept``. Null texts and texts with no words
    never match. Duplicate rows get identical results, while rows that share only an id are
    evaluated independently. A row with a null id is matched normally, but is kept only if every id
    in its group is null. ``block_nodes`` controls the amount of work per tile.
    """
    component_id = F.col("first.doc_id")
    return _assign_duplicate_groups(docs, similarity, block_nodes).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    Exactly one row per group is kept, even with duplicate rows or ids. Rows with no words belong to
    no group and are always kept.
    """
    grouped = _assign_duplicate_groups(docs, similarity, block_nodes)
    duplicate_keys = materialize_lookup_table(
        grouped.filter("size > 0")
        .groupBy("key", F.expr("key = first AS is_first"))
        .count()
        .filter("count > 1 OR NOT is_first")
    )
    release(grouped)
    key_col = temp_column_name()
    is_first_col = temp_column_name()
    rank_col = temp_column_name()
    flagged = with_lookup(
        docs, row_key(), duplicate_keys, lambda row: {is_first_col: row["is_first"]}
    )
    deduplicated = flagged.filter(F.isnull(is_first_col))
    if not duplicate_keys.filter("is_first").isEmpty():
        tied_rows = flagged.filter(F.col(is_first_col)).withColumn(key_col, row_key())
        row_hash = F.xxhash64(F.struct("*").cast("string"))
        representatives = top_n_per_group(tied_rows, [key_col], [row_hash], 1, rank_col)
        deduplicated = deduplicated.union(representatives.drop(key_col, rank_col))
    return deduplicated.drop(is_first_col)


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return each row's ``key``, its shingle set ``size`` and its group's minimum key, ``first``."""

    @F.arrow_udf(SKETCH_TYPE)
    def compute_sketch(texts: pa.Array) -> pa.Array:
        return map_slices(partial(sketch, similarity), texts)

    texts = docs.select(row_key().alias("key"), "text")
    with scratch_scope() as keep:
        sketched = texts.select("key", compute_sketch("text").alias("set"))
        sketches = materialize(sketched.select("key", "set.*"))
        distinct_sets = first_row_per_group(
            sketches.filter("size > 0"), ["set_key"], ["key"]
        )
        nodes = materialize(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )
        members = _SimilaritySearch(texts, nodes, similarity, block_nodes).members()
        min_keys = with_component_min(
            members.selectExpr("leader", "set_key", "key first"), "first"
        )
        grouped = sketches.join(min_keys, "set_key", "left")
        return keep(
            materialize(
                grouped.selectExpr("key", "size", "coalesce(first, key) AS first")
            )
        )


class _SimilaritySearch:
    """Similarity self-join over an inverted index of sketch values.

    Each *posting* records that a ``node`` is in the posting ``list`` of one of its sketch values.
    """

    def __init__(
        self,
        texts: DataFrame,
        nodes: DataFrame,
        similarity: SimilarityConfig,
        block: int,
    ):
        self.texts = texts
        self.nodes = nodes
        self.similarity = similarity
        self.block = block

    def members(self) -> DataFrame:
        """Return each node with the ``leader`` of its connected component."""
        postings = materialize(self._postings())
        is_oversized = F.col("count") > self.block
        list_sizes, metrics = materialize_and_measure(
            postings.groupBy("list").count().filter("count > 1"),
            crowded=F.count_if(is_oversized),
        )
        block_id = F.pmod(F.xxhash64("list", "node"), self._blocks_for("count")).alias(
            "part"
        )
        first_pass = postings.join(list_sizes, "list").filter(
            ~is_oversized | F.col("is_commonest")
        )
        tiles = first_pass.select(
            "list", block_id, "node", "size", F.col("node").alias("leader")
        )
        edges_and_count = self._links(tiles, self.nodes)
        leaders = find_connected_components(*edges_and_count)
        members = with_component_leader(self.nodes, leaders)
        if not metrics["crowded"]:
            return members

        second_pass, posting_count = materialize_counted(
            with_component_leader(
                postings.join(list_sizes.filter(is_oversized), "list"), leaders
            )
        )
        tiles = self._block_pairs(
            second_pass.join(
                materialize(_find_multi_component_lists(second_pass)), "list"
            )
        )
        second_pass_nodes = broadcast_if_small(
            second_pass.select("node"), ROW_BYTES * posting_count
        )
        edges_and_count = self._links(
            tiles, self.nodes.join(second_pass_nodes, "node", "left_semi")
        )
        relabeled = members.drop("node").withColumnRenamed("leader", "node")
        return with_component_leader(
            relabeled, find_connected_components(*edges_and_count)
        )

    def _postings(self) -> DataFrame:
        """Build postings for shared sketch values, prefix-filtering out each node's most frequent."""
        sketch_length = F.least("size", F.lit(self.similarity.sketch_size))
        min_overlap = F.ceil(
            sketch_length * self.similarity.least_estimate() - _ROUNDING_TOLERANCE
        )
        postings = self.nodes.select("node", "size", F.explode("sketch").alias("list"))
        shared_values = materialize(
            postings.groupBy("list").count().filter("count > 1")
        )
        rank = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("count"), "list")
        )
        return (
            postings.join(shared_values, "list")
            .withColumn("place", rank - min_overlap)
            .filter("place >= 0")
            .selectExpr(
                "node", "size", "list", f"place < {_FIRST_PASS_LISTS} AS is_commonest"
            )
        )

    def _links(self, tiles: DataFrame, nodes: DataFrame) -> tuple[DataFrame, int]:
        """Return edges between leaders of near-duplicates in each list ``part``, and their count."""
        high_bits = F.transform(
            "sketch", lambda value: F.shiftright(value, 32).cast("int")
        )
        tiles = self._comparable(
            tiles.withColumn("tile", F.xxhash64("list", "part")).drop("list")
        )
        sketches = tiles.join(nodes.select("node", high_bits.alias("sketch")), "node")
        candidates = _partition_by_tile(sketches).mapInArrow(
            partial(likely_groups, self.similarity),
            "tile long, node long, leader long, size long",
        )
        candidates, candidate_count = materialize_counted(
            self._within_memory(candidates.distinct())
        )
        if not candidate_count:
            return candidates.selectExpr("node", "leader AS neighbour"), 0
        candidate_keys = nodes.join(candidates, "node", "left_semi").select(
            "key", "node"
        )
        candidate_keys = broadcast_if_small(candidate_keys, ROW_BYTES * candidate_count)
        texts = (
            self.texts.join(candidate_keys, "key")
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        return materialize_counted(
            _partition_by_tile(candidates.join(texts, "node")).mapInArrow(
                partial(confirmed_links, self.similarity), "node long, neighbour long"
            )
        )

    def _comparable(self, tiles: DataFrame) -> DataFrame:
        """Apply a length filter: drop nodes with no other similarly sized set in their tile."""
        size_window = Window.partitionBy("tile").orderBy("size")
        size = F.col("size")
        ratio = F.greatest(
            F.lag(size).over(size_window) / size, size / F.lead(size).over(size_window)
        )
        has_similar_size = (
            F.col("ratio") >= self.similarity.threshold - _ROUNDING_TOLERANCE
        )
        return tiles.withColumn("ratio", ratio).filter(has_similar_size).drop("ratio")

    def _within_memory(self, groups: DataFrame) -> DataFrame:
        """Split groups with too many shingles into blocks, and create one tile per block pair."""
        tile_window = Window.partitionBy("tile")
        shingle_offset = F.sum("size").over(tile_window.orderBy("node")) - F.col("size")
        tile_id = F.xxhash64(
            "tile", F.least("own", "other"), F.greatest("own", "other")
        )
        return (
            groups.withColumn(
                "own", F.floor(shingle_offset / (self.block * _SHINGLES_PER_NODE))
            )
            .withColumn("blocks", F.collect_set("own").over(tile_window))
            .withColumn("other", F.explode("blocks"))
            .filter("own != other OR size(blocks) = 1")
            .select(tile_id.alias("tile"), "node", "leader", "size")
        )

    def _block_pairs(self, postings: DataFrame) -> DataFrame:
        """Pair each block outside a list's main (largest) component with every other block.

        The main component's blocks are numbered last.
        """
        n_other_blocks = self._blocks_for("outsiders")
        n_main_blocks = self._blocks_for("insiders")
        is_main = F.col("leader") == F.col("main_leader")
        block_id = F.when(is_main, n_other_blocks + _block_id(n_main_blocks)).otherwise(
            _block_id(n_other_blocks)
        )
        n_paired_blocks = F.when(is_main, n_other_blocks).otherwise(
            n_other_blocks + n_main_blocks
        )
        pair_id = F.xxhash64(F.least("own", "other"), F.greatest("own", "other"))
        return (
            postings.withColumn("own", block_id)
            .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
            .filter("own != other")
            .select("list", pair_id.alias("part"), "node", "size", "leader")
        )

    def _blocks_for(self, count_col: str) -> Column:
        """Return the number of blocks needed, rounded up to a power of two.

        Rounding gives lists with nearly the same nodes nearly the same blocks.
        """
        exponent = F.ceil(F.log2(F.ceil(F.col(count_col) / self.block)))
        return F.pow(2, exponent).cast("long")


def _find_multi_component_lists(postings: DataFrame) -> DataFrame:
    """Return lists spanning several components, with node counts inside and outside the largest."""
    return (
        postings.groupBy("list", "leader")
        .count()
        .groupBy("list")
        .agg(
            F.max_by("leader", "count").alias("main_leader"),
            F.max("count").alias("insiders"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter("outsiders > 0")
    )


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "size", "node")
