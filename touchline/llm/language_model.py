"""Document scoring with a neural language model trained on the corpus itself.

Texts are tokenized into ASCII-lowercased words plus an end token. Each token has a *class*: the end
token and most frequent words get their own, and other words are bucketed by their last two bytes.

    p(token | context) = p(class | previous two classes) * p(token | class)

The first factor is a log-bilinear model. Each task trains it on one partition of the corpus, and
Spark averages the parameters. The second uses exact counts of all words, stored in a table: counts
of frequent words are broadcast, and the rest are looked up with a join. Words are identified by
64-bit hashes.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    SLICE_BYTES,
    map_slices,
    mix64,
    parent_indices,
    slice_by_bytes,
    to_struct_array,
)
from touchline.llm.log_bilinear import (
    CLASS_COUNT,
    END_CLASS,
    Scorer,
    Trainer,
    build_contexts,
    init_parameters,
)
from touchline.llm.tables import broadcast_model, temp_column_name, with_lookup
from touchline.llm.words import WordSpans
from touchline.sources.scratch import materialize

# Pseudocount for additive smoothing; also the count of an out-of-vocabulary word.
SMOOTHING = 0.1
MAX_BROADCAST_WORDS = 1 << 19

_SHARED_CLASSES = 256
_END_TOKEN = 0
_BATCH_TOKENS = 1 << 16
_STEPS_PER_TRAINER = 128
_SUMS_TYPE = "tokens long, rare long, log_counts double, log_classes double"


@dataclass(frozen=True)
class LanguageModel:
    """Training token ``counts`` and their totals, with the broadcast vocabulary and scorer."""

    counts: DataFrame
    token_count: int
    distinct_count: int
    vocabulary: Broadcast
    scorer: Broadcast


def train_language_model(
    docs_df: DataFrame,
    epochs: int = 1,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    seed: int = 0,
) -> LanguageModel:
    """Train on all tokens in ``docs_df``, including duplicate rows. Null texts count as empty.

    Counts are broadcast for at most ``broadcast_words`` words. Training is deterministic for the
    same input files, but a different partitioning gives a slightly different model. If the input
    is empty, all classes are equally likely.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select("text")
    counts_df = materialize(
        texts_df.mapInArrow(_count_tokens, "token long, ending int, count long")
        .groupBy("token")
        .agg(F.min("ending").alias("ending"), F.sum("count").alias("count"))
    )
    magnitude = F.length(F.bin("count"))
    histogram = (
        counts_df.groupBy("ending", magnitude.alias("magnitude"))
        .agg(F.count("*").alias("distinct"), F.sum("count").alias("tokens"))
        .toArrow()
    )
    suffix_classes, magnitudes, distinct_counts, token_counts = (
        column.to_numpy() for column in histogram.columns
    )
    vocab_size_by_cutoff = np.cumsum(
        np.bincount(magnitudes, distinct_counts, 65)[::-1]
    )[::-1]
    frequent_tokens = counts_df.where(
        magnitude >= int(np.argmax(vocab_size_by_cutoff <= broadcast_words))
    ).toArrow()
    suffix_masses = np.bincount(
        suffix_classes, token_counts + SMOOTHING * distinct_counts, CLASS_COUNT
    ).astype(float)
    vocabulary = _Vocabulary(frequent_tokens, suffix_masses)
    token_count = int(token_counts.sum())

    vocabulary_bc = broadcast_model(spark, vocabulary)
    parameters = init_parameters(seed)
    for epoch in range(epochs if token_count else 0):
        parameters = _train_epoch(
            texts_df, token_count, vocabulary_bc, parameters, [seed, epoch]
        )
    scorer_bc = broadcast_model(spark, Scorer(parameters, vocabulary.frequencies))
    return LanguageModel(
        counts_df, token_count, int(distinct_counts.sum()), vocabulary_bc, scorer_bc
    )


def score_documents(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``score`` and ``base_score``.

    ``score`` is the text's log10 probability under the model, which reserves one unknown word per
    shared class. ``base_score`` is the same measure under a smoothed unigram baseline.
    ``n_known`` counts the tokens seen in training. A null or empty text has only the end token.
    Rows with null ids are scored normally, and duplicate rows get identical scores.
    """
    vocabulary = model.vocabulary
    scorer = model.scorer

    @F.arrow_udf(_SUMS_TYPE)
    def score_batch(texts: pa.Array) -> pa.Array:
        return map_slices(
            partial(_compute_partial_scores, vocabulary.value, scorer.value), texts
        )

    join_keys = [F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash")]
    rare_stats_df = materialize(
        docs_df.select(*join_keys, "text")
        .mapInArrow(
            partial(_extract_rare_tokens, vocabulary),
            "doc_id long, text_hash long, token long",
        )
        .join(model.counts.drop("ending"), "token", "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.count("*").alias("rare"),
            F.count("count").alias("known"),
            F.sum(F.log10(F.zeroifnull("count") + SMOOTHING)).alias("log_counts"),
        )
    ).select(
        F.struct("doc_id", "text_hash").alias("key"), "rare", "known", "log_counts"
    )

    temp_col = temp_column_name()
    partial_scores = F.col(temp_col)
    log_total = math.log10(model.token_count + SMOOTHING * (model.distinct_count + 1))

    def build_score_columns(rare_stats: Column) -> dict[str, Column]:
        rows_per_key = rare_stats["rare"] / partial_scores["rare"]
        known_rare_count = F.zeroifnull(rare_stats["known"] / rows_per_key).cast("long")
        log_counts = partial_scores["log_counts"] + F.zeroifnull(
            rare_stats["log_counts"] / rows_per_key
        )
        return {
            "n_tokens": partial_scores["tokens"],
            "n_known": partial_scores["tokens"]
            - partial_scores["rare"]
            + known_rare_count,
            "base_score": log_counts - partial_scores["tokens"] * log_total,
            "score": log_counts + partial_scores["log_classes"],
        }

    partial_scores_df = docs_df.withColumn(temp_col, score_batch("text"))
    return with_lookup(
        partial_scores_df, F.struct(*join_keys), rare_stats_df, build_score_columns
    ).drop(temp_col)


class _Tokens:
    """Tokenized texts: token ``hashes``, suffix classes (``endings``) and per-text ``offsets``."""

    def __init__(self, texts: pa.Array):
        words = WordSpans(pc.ascii_lower(texts))
        penultimate_bytes = words.data[np.maximum(words.ends - 2, words.starts)].astype(
            np.uint64
        )
        suffix_classes = 1 + mix64(
            penultimate_bytes << 8 | words.data[words.ends - 1]
        ) % (_SHARED_CLASSES - 1)
        self.hashes = np.insert(
            words.hashes().view(np.int64), words.offsets[1:], _END_TOKEN
        )
        self.endings = np.insert(
            suffix_classes.astype(np.int32), words.offsets[1:], END_CLASS
        )
        self.offsets = words.offsets + np.arange(len(words.offsets))


class _Vocabulary:
    """Lookup table of frequent tokens, with the smoothed count (*mass*) of every class."""

    def __init__(self, frequent_tokens: pa.Table, suffix_masses: np.ndarray):
        frequent_tokens = frequent_tokens.sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        smoothed_counts = frequent_tokens["count"].to_numpy() + SMOOTHING
        classes = frequent_tokens["ending"].to_numpy().copy()
        top_indices = np.flatnonzero(classes != END_CLASS)[
            : CLASS_COUNT - _SHARED_CLASSES
        ]
        masses = suffix_masses - np.bincount(
            classes[top_indices], smoothed_counts[top_indices], CLASS_COUNT
        )
        masses[1:_SHARED_CLASSES] += SMOOTHING
        classes[top_indices] = _SHARED_CLASSES + np.arange(len(top_indices))
        masses[classes[top_indices]] = smoothed_counts[top_indices]
        masses[END_CLASS] = max(masses[END_CLASS], SMOOTHING)
        masses = np.maximum(masses, np.finfo(np.float32).tiny)

        self.frequencies = masses / masses.sum()
        self.log_masses = np.log10(masses)
        self._index = pd.Index(frequent_tokens["token"].to_numpy())
        # Append sentinel entries for rare tokens, which are looked up at index -1.
        self._classes = np.append(classes, -1).astype(np.int16)
        self.log_counts = np.append(np.log10(smoothed_counts), 0)

    def places(self, tokens: _Tokens) -> np.ndarray:
        return self._index.get_indexer(tokens.hashes)

    def classes(self, tokens: _Tokens, vocab_indices: np.ndarray) -> np.ndarray:
        return np.where(
            vocab_indices < 0, tokens.endings, self._classes[vocab_indices]
        ).astype(np.int64)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for span in slice_by_bytes(batch["text"], 32 * SLICE_BYTES):
            texts = batch["text"][span]
            chunks = [_Tokens(texts[subspan]) for subspan in slice_by_bytes(texts)]
            codes, unique_tokens = pd.factorize(
                np.concatenate([chunk.hashes for chunk in chunks])
            )
            suffix_classes = np.empty(len(unique_tokens), np.int32)
            suffix_classes[codes] = np.concatenate([chunk.endings for chunk in chunks])
            yield pa.record_batch(
                {
                    "token": unique_tokens,
                    "ending": suffix_classes,
                    "count": np.bincount(codes),
                }
            )


def _train_epoch(
    texts: DataFrame,
    token_count: int,
    vocabulary: Broadcast,
    initial_parameters: np.ndarray,
    seed: list[int],
) -> np.ndarray:
    """Train each partition from the same parameters and return their token-weighted average."""
    batch_tokens = min(_BATCH_TOKENS, math.ceil(token_count / _STEPS_PER_TRAINER))

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, tokens_seen = vocabulary.value, 0
        trainer = Trainer(
            initial_parameters,
            vocab.frequencies,
            [*seed, TaskContext.get().partitionId()],
        )
        for batch in batches:
            for span in slice_by_bytes(batch["text"], 4 * SLICE_BYTES):
                tokens = _Tokens(batch["text"][span])
                classes = vocab.classes(tokens, vocab.places(tokens))
                examples = np.stack([*build_contexts(classes), classes])
                steps = math.ceil(len(classes) / batch_tokens)
                for step in range(steps):
                    trainer.step(*examples[:, step::steps])
                tokens_seen += len(classes)
        weighted_parameters = trainer.parameters.astype(np.float64) * (
            tokens_seen / token_count
        )
        yield pa.record_batch(
            {"place": np.arange(len(initial_parameters)), "value": weighted_parameters}
        )

    averages_df = (
        texts.coalesce(math.ceil(token_count / (batch_tokens * _STEPS_PER_TRAINER)))
        .mapInArrow(train_partition, "place long, value double")
        .groupBy("place")
        .agg(F.sum("value").alias("value"))
    )
    return averages_df.toArrow().sort_by("place")["value"].to_numpy().astype(np.float32)


def _extract_rare_tokens(
    vocabulary: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for span in slice_by_bytes(batch["text"]):
            tokens = _Tokens(batch["text"][span])
            rare_indices = np.flatnonzero(vocabulary.value.places(tokens) < 0)
            keys = (
                batch[span]
                .drop_columns("text")
                .take(parent_indices(tokens.offsets)[rare_indices])
            )
            yield keys.append_column("token", pa.array(tokens.hashes[rare_indices]))


def _compute_partial_scores(
    vocabulary: _Vocabulary, scorer: Scorer, texts: pa.Array
) -> pa.Array:
    """Compute the per-text score terms that do not require rare-word counts."""
    tokens = _Tokens(texts)
    vocab_indices = vocabulary.places(tokens)
    classes = vocabulary.classes(tokens, vocab_indices)
    starts = tokens.offsets[:-1]
    class_scores = scorer.log10_probabilities(classes) - vocabulary.log_masses[classes]
    return to_struct_array(
        tokens=np.diff(tokens.offsets),
        rare=np.add.reduceat(vocab_indices < 0, starts, dtype=np.int64),
        log_counts=np.add.reduceat(vocabulary.log_counts[vocab_indices], starts),
        log_classes=np.add.reduceat(class_scores, starts),
    )
