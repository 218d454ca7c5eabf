"""Per-stage and end-to-end tests of the corpus pipeline, plus empty-input tests for all queries."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    replace_random_words,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
    write_corpus,
)
from tests.side_by_side import run_concurrently
from touchline.llm import queries
from touchline.sources.scratch import materialize

JOBS = [
    corpus_pipeline.run,
    queries.near_duplicate_documents,
    queries.balanced_shards,
    queries.near_duplicate_embeddings,
    queries.repeated_passage_removal,
    queries.personal_data_spans,
    queries.language_model_scores,
    queries.source_mix,
    queries.language_predictions,
    queries.piece_round_trip,
]


def test_each_stage_transforms_edge_case_docs(spark):
    clean_docs = [
        Doc(100 + n, generate_text(100 + n, 200), source=f"site {n % 4}")
        for n in range(80)
    ]
    near_duplicate = Doc(500, replace_random_words(clean_docs[0].text, 1, 1))
    df, results = (
        with_conflicting_columns(
            create_docs_df(spark, [*EDGE_CASE_DOCS, *clean_docs, near_duplicate])
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, df = df.dtypes, materialize(stage(spark, df, "unused"))
        assert df.dtypes == input_dtypes
        results.append([Doc(**row) for row in check_and_drop_conflicting_columns(df)])
    identified, deduplicated, redacted, mixed = results
    encoded = corpus_pipeline.encode_pieces(spark, df, "unused").collect()

    assert {*clean_docs, near_duplicate} <= set(identified) and not set(
        EDGE_CASE_DOCS[:3]
    ) & set(identified)
    assert set(clean_docs) <= set(deduplicated) and near_duplicate not in deduplicated
    assert len(deduplicated) == len(
        {min(group) for group in plain.find_near_duplicates(identified, 5)[1]}
    )
    assert len(redacted) == len(deduplicated) and not any(
        plain.find_pii_entities(doc.text) for doc in redacted
    )
    assert {doc.text for doc in clean_docs} <= {doc.text for doc in redacted}
    assert all(doc.n_chars == len(doc.text) for doc in redacted)
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2
    assert Counter(row.doc_id for row in encoded) == Counter(
        doc.doc_id for doc in mixed
    )
    assert all(row.lossless and row.n_tokens == len(row.ids) > 2 for row in encoded)


def test_pipeline_outputs_token_ids_of_redacted_text(spark, tmp_path):
    # The email address is synthetic.
    text = "please write to Quixby kim@example.org"
    repeated_text = "please write to " * 50
    docs = [Doc(1, text), Doc(2, text.upper()), Doc(3, "123"), Doc(4, repeated_text)]
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, docs))
    decoded_df = result_df.select(
        "doc_id", corpus_pipeline.Tokenizer(spark).decode("ids")
    )
    assert set(map(tuple, decoded_df.collect())) == {
        (1, "please write to [TERM] [EMAIL]"),
        (4, repeated_text),
    }


@pytest.fixture(scope="module")
def empty_results(spark, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    embedding_schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )
    pq.write_table(embedding_schema.empty_table(), empty_dir / "embeddings.parquet")
    data_dir = write_corpus(empty_dir, [])
    return run_concurrently(lambda job: job(spark, data_dir).collect(), JOBS)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_empty_result(empty_results, job):
    assert empty_results[job].result() == []
