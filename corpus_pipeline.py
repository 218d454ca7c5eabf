"""Pipeline that turns raw documents into token ids for a training mix.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
All stages accept an empty table, and extra columns pass through unchanged until the last stage.
Each stage's output is materialized to the shared scratch directory, so losing an executor never
requires recomputing more than one stage.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.language_id import filter_identified_documents, train_language_models
from touchline.llm.mixing import mix_sources
from touchline.llm.near_duplicates import drop_near_duplicates
from touchline.llm.personal_data import sanitise
from touchline.llm.piece_encoding import Tokenizer
from touchline.llm.queries import STANDARD_MIX
from touchline.llm.tables import read_documents, text_or_empty
from touchline.session import build_session
from touchline.sources.scratch import materialize, release, scratch_scope

# Spark's default 64 MB batches use too much memory, as several copies are held off-heap.
ARROW_BATCH_BYTES = "4m"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as a language learned from the ``lang`` labels.

    Drops null texts, texts without letters and evenly mixed-language texts. Documents with a null
    label are classified like any other. With no labels to train on, the result is empty.
    """
    _configure_arrow_batch_size(spark)
    return filter_identified_documents(docs, train_language_models(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the first per group.

    Duplicate rows collapse to one, null ids sort last, and texts without words pass through.
    """
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and the terms that disclose it, then recompute ``n_chars``.

    No rows are dropped, and null texts remain null.
    """
    return sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, with source weights cycling through 5, 2 and 1.

    A document sampled twice yields two identical rows. Null is treated as its own source, and
    texts without words are dropped.
    """
    return mix_sources(docs, **STANDARD_MIX)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ``ids`` and flag whether the round trip is lossless.

    A null text is treated as empty and yields only the BOS and EOS ids.
    """
    _configure_arrow_batch_size(spark)
    round_trip_col = Tokenizer(spark).round_trip("text").alias("trip")
    return docs.select("doc_id", "lang", "source", "text", round_trip_col).select(
        "doc_id",
        "lang",
        "source",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        "trip.ids",
        (F.col("trip.decoded") == text_or_empty()).alias("lossless"),
    )


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size. It is never restored, as stage results are evaluated lazily."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", remove_near_duplicates),
    ("pii", remove_personal_data),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope() as retain:
            previous_docs, docs = docs, retain(materialize(stage(spark, docs, sf_dir)))
        release(previous_docs)
    return docs


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(output_dir)
