"""Queries that run the corpus operators on a directory's ``documents`` or ``embeddings`` table.

Each returns one row per input row. Long outputs are reported as SHA-256 digests so that runs are
easy to compare; the underlying operators return the full texts, spans and ids.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.arrays import to_struct_array
from touchline.llm.bottom_k import SimilarityConfig
from touchline.llm.embedding_duplicates import find_near_duplicate_vectors
from touchline.llm.language_id import identify_languages, train_language_models
from touchline.llm.language_model import score_documents, train_language_model
from touchline.llm.mixing import plan_mix
from touchline.llm.near_duplicates import find_near_duplicate_groups
from touchline.llm.personal_data import SPAN_KINDS, PII_PATTERNS, find_personal_data
from touchline.llm.piece_encoding import Tokenizer
from touchline.llm.repeated_passages import remove_repeated_passages
from touchline.llm.sharding import shard_documents
from touchline.llm.tables import fold_id, read_documents, read_embeddings, text_or_empty

STANDARD_MIX = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2}


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 80% of their two-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with a cosine similarity of at least 0.9 and count each vector's links."""
    clusters = find_near_duplicate_vectors(read_embeddings(spark, data_dir))
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document and hash the remaining text."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document; ``spans`` also lists the terms that would disclose it."""
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_PATTERNS
        ),
        F.sha2(_format_spans(*PII_PATTERNS), 256).alias("base_sha256"),
        _format_spans(*SPAN_KINDS).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on a 90% split."""
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.filter(fold_id(10) != 0))
    return score_documents(docs, model).select(
        "doc_id",
        (fold_id(10) == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.token_count).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 5, 2, 1."""
    mix_plan = plan_mix(read_documents(spark, data_dir), **STANDARD_MIX)
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, co-locating duplicates.

    Assignments depend on the whole corpus, so the result of adding a ninth shard cannot be
    predicted and ``grown_shard`` is null.
    """
    docs = read_documents(spark, data_dir).withColumn(
        "text_crc32", F.crc32(text_or_empty())
    )
    return shard_documents(docs, shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on two thirds of the corpus."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_models(docs.filter(fold_id(3) != 1))
    )
    return predictions.select(
        "doc_id", (fold_id(3) == 1).alias("held_out"), "lang_pred", "score"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each document's SentencePiece ids (as little-endian uint32) and their decoded text."""

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids, decoded = batch.flatten()
            yield to_struct_array(
                n_tokens=pc.list_value_length(ids).cast(pa.int64()),
                ids_sha256=[
                    _sha256(row.values.to_numpy().astype("<u4")) for row in ids
                ],
                decoded_sha256=[_sha256(text.as_buffer()) for text in decoded],
            )

    digests = compute_digests(Tokenizer(spark).round_trip("text")).alias("digests")
    return (
        read_documents(spark, data_dir)
        .select("doc_id", digests)
        .select("doc_id", "digests.*")
    )


def _sha256(data) -> str:
    return hashlib.sha256(data).hexdigest()


def _filter_spans_by_kind(kind: str) -> Column:
    return F.filter("spans", lambda span: span["kind"] == kind)


def _format_spans(*kinds: str) -> Column:
    spans = F.concat(*map(_filter_spans_by_kind, kinds))
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")
