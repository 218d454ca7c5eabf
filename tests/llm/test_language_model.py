"""Tests for the language model: exact counts, normalized probabilities and held-out performance."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_docs_df,
    read_corpus,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from touchline.llm import duckdb_sql, queries
from touchline.llm.language_model import score_documents, train_language_model
from touchline.llm.log_bilinear import (
    CLASS_COUNT,
    Scorer,
    Trainer,
    build_contexts,
    init_parameters,
)
from touchline.sources.scratch import materialize


def test_sample_counts_match_duckdb_and_held_out_scores_beat_baseline(
    spark, sample_dir, sample_tables
):
    ids = [doc.doc_id for doc in read_corpus(sample_dir)]
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in ids]
    sample_tables.register("folds", pa.table({"doc_id": ids, "held_out": held_out}))
    expected = sample_tables.sql(duckdb_sql.WORD_FREQUENCY_SCORES).fetchall()

    scores_df = materialize(queries.language_model_scores(spark, sample_dir))
    assert_rows_equal(scores_df.drop("score"), expected)
    held_out_rows = scores_df.filter("held_out").collect()
    assert sum(row.score > row.base_score for row in held_out_rows) > 0.9 * len(
        held_out_rows
    )


@pytest.mark.parametrize(
    "training", [EDGE_CASE_DOCS[::2] + EDGE_CASE_DOCS[8:12], []], ids=["some", "none"]
)
def test_scores_edge_cases_when_most_words_are_not_broadcast(spark, training):
    def tokenize(text: str | None) -> list[str]:
        return [*plain.words(text, lower=True), " "]

    counts = Counter(token for doc in training for token in tokenize(doc.text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    model = train_language_model(
        with_conflicting_columns(create_docs_df(spark, training)), broadcast_words=20
    )
    scores_df = score_documents(
        with_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS)), model
    )

    rows = check_and_drop_conflicting_columns(scores_df)
    assert (len(rows), model.token_count) == (len(EDGE_CASE_DOCS), counts.total())
    for row in rows:
        token_counts = [counts[token] for token in tokenize(row["text"])]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        unigram_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        assert row["base_score"] == pytest.approx(unigram_score, rel=1e-10, abs=1e-9)
        assert -math.inf < row["score"] < 0


def test_conditional_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    parameters = rng.normal(0, 0.2, len(init_parameters(0))).astype(np.float32)
    scorer = Scorer(parameters, rng.dirichlet(np.ones(CLASS_COUNT)))
    sequences = np.array([[5, 900, target, 0] for target in range(CLASS_COUNT)])
    scores = scorer.log10_probabilities(sequences.ravel()).reshape(sequences.shape)
    assert (10.0 ** scores[:, 2]).sum() == pytest.approx(1, abs=1e-5)


def test_noise_contrastive_estimation_learns_second_order_dependencies():
    classes = np.tile([1, 9, 2, 9, 3, 9, 4, 0], 100)
    frequencies = (np.bincount(classes, minlength=CLASS_COUNT) + 1e-9) / len(classes)
    trainer = Trainer(init_parameters(0), frequencies, [0])
    for _ in range(60):
        trainer.step(*build_contexts(classes), classes)
    scores = Scorer(trainer.parameters, frequencies).log10_probabilities(classes)
    assert 10 ** scores.min() > 0.9
