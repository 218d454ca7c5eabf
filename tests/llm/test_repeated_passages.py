"""Test repeated passage removal against a reference that indexes every sliding window."""

import random
from unittest.mock import patch

import pytest

from tests.comparing import assert_rows_equal
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    select_columns,
    create_docs_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from touchline.llm import duckdb_sql, queries, repeated_passages
from touchline.llm.repeated_passages import remove_repeated_passages


def test_sample_matches_reference_sql(spark, sample_dir, sample_tables):
    expected = sample_tables.sql(duckdb_sql.WORDS_AFTER_PASSAGE_REMOVAL).fetchall()
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_rows_equal(queries.repeated_passage_removal(spark, sample_dir), expected)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("window", [1, 7, 50])
def test_edge_cases_and_passages_near_window_size_match_reference(spark, window):
    rng = random.Random(window)
    texts = [
        f"{generate_text(n, n)} {generate_text(30, 48 + n % 5)}\t{generate_text(-n, n % 3)}"
        for n in range(40, 70)
    ]
    texts += (
        [generate_text(31, 49)] * 2
        + [generate_text(32, 50)] * 3
        + [f"{generate_text(33, 60)} " * 2]
    )
    texts += ["la " * count for count in (49, 120, 50, 51)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(30)]
    rng.shuffle(texts)
    docs = EDGE_CASE_DOCS + [Doc(100 + i, text) for i, text in enumerate(texts)]

    cleaned_df = remove_repeated_passages(
        with_conflicting_columns(create_docs_df(spark, docs)), window
    )
    actual = select_columns(
        check_and_drop_conflicting_columns(cleaned_df),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    assert actual == sort_rows(plain.without_repeats(docs, window))


def test_ngram_length_doubles_until_no_candidates_remain(spark):
    docs = [
        Doc(
            n,
            f"{generate_text(n, 40)} {generate_text(99, 25)} {generate_text(-n - 50, 40)}",
        )
        for n in range(1, 30)
    ]
    original_func = repeated_passages._repeated_runs
    with patch.object(repeated_passages, "_repeated_runs", wraps=original_func) as spy:
        cleaned_df = remove_repeated_passages(create_docs_df(spark, docs))
    assert [call.args[1] for call in spy.call_args_list] == [13, 26]
    assert cleaned_df.filter("n_removed > 0").isEmpty()
