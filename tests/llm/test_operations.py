"""Operational tests for the corpus jobs: executor loss, scratch table cleanup and the CLI."""

import pytest

from tests.comparing import assert_rows_equal
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_DOCS, create_docs_df, write_corpus
from tests.test_lost_executors import simulate_executor_loss
from touchline.llm import __main__ as command_line
from touchline.llm.repeated_passages import remove_repeated_passages
from touchline.sources import scratch


@pytest.mark.usefixtures("no_broadcasts")
def test_recovers_from_executor_loss_before_every_step(
    spark, monkeypatch, scratch_tables
):
    original_scratch_folder = scratch.scratch_folder

    def scratch_folder_with_executor_loss(*args) -> str:
        simulate_executor_loss(spark)
        return original_scratch_folder(*args)

    monkeypatch.setattr(scratch, "scratch_folder", scratch_folder_with_executor_loss)
    cleaned_df = remove_repeated_passages(create_docs_df(spark, EDGE_CASE_DOCS))
    result_df = cleaned_df.select("doc_id", "n_words", "n_removed", "text")
    result_df.collect()
    simulate_executor_loss(spark)
    assert_rows_equal(result_df, plain.without_repeats(EDGE_CASE_DOCS, 50))
    assert scratch_tables() == 1


def test_cli_writes_parquet_output(spark, tmp_path_factory, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), EDGE_CASE_DOCS[:5])
    output_dir = str(tmp_path_factory.mktemp("results") / "ids")
    command_line.main(["piece_round_trip", data_dir, output_dir])
    assert spark.read.parquet(output_dir).count() == 5
