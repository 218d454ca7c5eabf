"""Tests for sharding: balanced sizes, contiguous slots and few cross-shard edges."""

import random
import zlib
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    select_columns,
    create_docs_df,
    sort_rows,
    generate_text,
    read_corpus,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from touchline.llm import queries
from touchline.llm.sharding import shard_documents, write_shards


def assert_shards_balanced_and_contiguous(
    rows: list, num_shards: int, tolerance: float
) -> None:
    mean_size = sum(row["size"] for row in rows) / num_shards
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row["shard"] == shard]
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row["size"] for row in shard_rows) == pytest.approx(
            mean_size, rel=tolerance
        )


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, sample_dir):
    texts = {doc.doc_id: doc.text.encode() for doc in read_corpus(sample_dir)}
    rows = queries.balanced_shards(spark, sample_dir).collect()

    assert_shards_balanced_and_contiguous(rows, 8, 0.01)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert select_columns(rows, "doc_id", "size", "text_crc32") == sort_rows(expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


@pytest.mark.usefixtures("no_broadcasts", "as_if_large")
def test_handles_edge_cases_and_splits_oversized_group(spark):
    duplicate_text = generate_text(7, 300)
    header = "a paragraph that is long enough to link all texts\n"
    docs = EDGE_CASE_DOCS + [Doc(100 + n, duplicate_text) for n in range(400)]
    docs += [
        Doc(1000 + n, header + generate_text(n, 30).replace("\n", " ") * 9)
        for n in range(400)
    ]
    sharded_df = shard_documents(
        with_conflicting_columns(create_docs_df(spark, docs)), 4, sweeps=2
    )

    rows = check_and_drop_conflicting_columns(sharded_df)
    shards_by_text = defaultdict(set)
    assert select_columns(rows, *Doc._fields) == sort_rows(docs)
    assert_shards_balanced_and_contiguous(rows, 4, 0.01)
    for row in rows:
        shards_by_text[row["text"]].add(row["shard"])
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        duplicate_text
    ]


def test_label_propagation_reduces_edge_cut_in_written_shards(spark, tmp_path):
    rng = random.Random(1)
    edges = [(n, n - n % 4 + offset) for n in range(2000) for offset in range(n % 4)]
    edges += [(rng.randrange(2000), rng.randrange(2000)) for _ in range(50)]
    docs_df = create_docs_df(spark, [Doc(n, f"text {n:04d}") for n in range(2000)])
    edges_df = spark.createDataFrame(
        [*edges, (None, 1), (1, -7)], "first long, second long"
    )
    write_shards(
        shard_documents(docs_df, 4, edges_df, slack=0.03), str(tmp_path / "shards")
    )

    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_shards_balanced_and_contiguous(rows, 4, 0.03 + 1e-9)
    shard_by_doc_id = {row.doc_id: row.shard for row in rows}
    # Random assignment would cut about 75% of the edges.
    assert sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in edges) < 0.3 * len(
        edges
    )
