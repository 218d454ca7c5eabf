"""Tests for near-duplicate document detection against brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    select_columns,
    replace_random_words,
    create_docs_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from touchline.llm import bottom_k, duckdb_sql, queries
from touchline.llm.arrays import rebatch_by_key
from touchline.llm.bottom_k import SimilarityConfig
from touchline.llm.components import find_connected_components
from touchline.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def test_sample_matches_duckdb(spark, sample_dir, sample_tables):
    expected = sample_tables.sql(duckdb_sql.NEAR_DUPLICATE_DOCUMENTS).fetchall()
    assert not all(is_kept for *_, is_kept in expected)
    assert_rows_equal(queries.near_duplicate_documents(spark, sample_dir), expected)


@pytest.mark.usefixtures("no_broadcasts")
def test_no_false_negatives_in_long_posting_lists_or_at_threshold(spark):
    rng = random.Random(1)
    base_text = generate_text(20, 100)
    texts = [replace_random_words(base_text, seed, seed % 14) for seed in range(70)]
    texts += [
        f"{generate_text(21, 60)} {generate_text(100 + seed, seed)}"
        for seed in range(40)
    ]
    texts += [" ".join(rng.choices("pqr", k=rng.randrange(1, 10))) for _ in range(60)]
    texts += ["a b c d e", "a b c d e f", "g h i j", "g h i j k"]
    for seed in range(12):
        texts.append(
            replace_random_words(texts[-1] if seed else generate_text(22, 100), seed, 4)
        )
    docs = EDGE_CASE_DOCS + [Doc(1000 - n, text) for n, text in enumerate(texts)]

    shingle_sets, groups = plain.find_near_duplicates(docs, width=2)
    min_ids = [
        plain.smallest_id(docs[index].doc_id for index in group) for group in groups
    ]
    expected = [
        (d.doc_id, len(s), i, d.doc_id == i)
        for d, s, i in zip(docs, shingle_sets, min_ids)
    ]
    docs_df = with_conflicting_columns(create_docs_df(spark, docs))
    assert_rows_equal(
        find_near_duplicate_groups(
            docs_df, SimilarityConfig(shingle_words=2), block_nodes=4
        ),
        expected,
    )


def test_long_documents_are_grouped_transitively_across_blocks(spark):
    words = generate_text(30, 60_000).split()
    # Adjacent documents have 82% Jaccard similarity, except for 76% at the one 4,000-word step.
    starts = [0, 3000, 6000, 9000, 12_000, 16_000, 19_000, 22_000, 25_000]
    docs = [Doc(start, " ".join(words[start : start + 30_000])) for start in starts]
    groups_df = find_near_duplicate_groups(create_docs_df(spark, docs), block_nodes=3)
    expected = [(start, 0 if start < 16_000 else 16_000) for start in starts]
    assert_rows_equal(groups_df.select("doc_id", "component_id"), expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    groups = {
        frozenset(group)
        for group in plain.find_near_duplicates(EDGE_CASE_DOCS, width=5)[1]
    }
    expected = [
        min(
            (EDGE_CASE_DOCS[index] for index in group),
            key=lambda d: (d.doc_id is None, d.doc_id or 0),
        )
        for group in groups
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS))
    )
    assert select_columns(
        check_and_drop_conflicting_columns(deduplicated_df), *Doc._fields
    ) == sort_rows(expected)


def test_jaccard_estimate_uses_bottom_k_of_union():
    texts = pa.array(
        [
            generate_text(1, 400),
            replace_random_words(generate_text(1, 400), 1, 60),
            "a b c d",
            "a b c e",
        ]
    )
    hashes, offsets = bottom_k.build_shingle_sets(texts, 2)
    shingle_sets = [
        set(doc_hashes.tolist()) for doc_hashes in np.split(hashes, offsets[1:-1])
    ]
    raw_sketches = (
        bottom_k.sketch(SimilarityConfig(shingle_words=2), texts)
        .field("sketch")
        .to_pylist()
    )
    high_bits = pa.array(
        [[value >> 32 for value in row] for row in raw_sketches], pa.list_(pa.int32())
    )
    sketches = bottom_k.to_sketch_matrix(high_bits, 64)

    union_sketch = set(sorted(shingle_sets[0] | shingle_sets[1])[:64])
    expected = [len(union_sketch & shingle_sets[0] & shingle_sets[1]) / 64, 2 / 4]
    assert bottom_k.estimate_jaccard(sketches[::2], sketches[1::2]).tolist() == expected


def test_estimate_cutoff_is_derived_from_false_negative_rate():
    assert 0.5 < SimilarityConfig().least_estimate() < 0.56
    assert SimilarityConfig(threshold=1).least_estimate() == 1


def test_rebatching_does_not_split_tiles():
    batches = [
        pa.record_batch({"tile": keys})
        for keys in ([1, 1], [1, 2], [2], [3], [3, 4, 5])
    ]
    tiles = [batch["tile"].to_pylist() for batch in rebatch_by_key(batches, "tile")]
    assert tiles == [[1, 1, 1], [2, 2], [3, 3, 4], [5]]


@pytest.mark.usefixtures("as_if_large")
def test_chain_and_star_components_merge_across_partitions(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(100, 160)]
        + [(200, 200)]
    )
    components_df = find_connected_components(
        spark.createDataFrame(edges, "node long, neighbour long"), len(edges)
    )
    summary_df = components_df.groupBy("leader").agg({"node": "min", "*": "count"})
    assert_rows_equal(
        summary_df.select("min(node)", "count(1)"), [(0, 61), (100, 60), (200, 1)]
    )
