"""Tests for source mixing against reference targets and a full sort of each source."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    create_docs_df,
    read_corpus,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from touchline.llm import mixing, queries
from touchline.llm.mixing import mix_sources, plan_mix
from touchline.llm.tables import read_documents


def compute_default_targets(docs: list[Doc]) -> tuple[Counter, dict]:
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(plain.words(doc.text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return sizes, capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        capped_targets |= {source: 2 * sizes[source] for source in over_cap}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


def test_documents_are_selected_in_sampling_key_order(spark, sample_dir):
    sizes, targets = compute_default_targets(read_corpus(sample_dir))
    sampling_key = mixing._sampling_key(mixing.prose_ratio(), 0)
    keys = dict(
        read_documents(spark, sample_dir).select("doc_id", sampling_key).collect()
    )
    rows = sorted(
        queries.source_mix(spark, sample_dir).collect(),
        key=lambda row: keys[row.doc_id],
    )

    running_totals = Counter()
    assert len(rows) == len(keys)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        epochs, remainder = divmod(row.target, row.source_size)
        assert row.taken == row.size * (
            epochs + (running_totals[row.source] + row.size / 2 <= remainder)
        )
        running_totals[row.source] += row.size


@pytest.mark.usefixtures("no_broadcasts", "as_if_large")
def test_plan_handles_edge_case_rows_and_sources(spark):
    sources = ["\U0001f600", "～", "Z", "a", None]
    docs = EDGE_CASE_DOCS[:18] + [
        Doc(100 + n, "w " * (n % 7), source=sources[n % 5]) for n in range(400)
    ]
    docs.append(Doc(99, None, source="wordless"))
    _, targets = compute_default_targets(docs)
    plan_df = plan_mix(
        with_conflicting_columns(create_docs_df(spark, docs)), **queries.STANDARD_MIX
    )

    rows = check_and_drop_conflicting_columns(plan_df)
    assert len(rows) == len(docs)
    assert all(row["size"] == len(plain.words(row["text"])) for row in rows)
    assert all(row["copies"] <= (2 if row["size"] else 0) for row in rows)
    assert len({row["copies"] for row in rows if row["doc_id"] == 10}) == 1
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert source_rows[0]["target"] == pytest.approx(target)
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in source_rows)


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    docs_df = create_docs_df(
        spark,
        [Doc(n, "word", source="web" if n < 6000 else "spam") for n in range(8000)],
    )
    quality = F.when(F.col("doc_id") % 3 == 0, 3).when(F.col("doc_id") % 3 == 1, 1)
    sampled_rows = mix_sources(
        docs_df, {"web": 1}, budget=0.05, quality=quality
    ).collect()

    counts_by_quality = Counter(
        row.doc_id % 3 for row in sampled_rows if row.source == "web"
    )
    assert len(sampled_rows) == counts_by_quality[0] + counts_by_quality[1] == 400
    assert 2.3 < counts_by_quality[0] / counts_by_quality[1] < 3.6
    assert_rows_equal(
        mix_sources(docs_df.repartition(5), {"web": 1}, 0.05, quality=quality),
        sampled_rows,
    )
