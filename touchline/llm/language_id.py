"""Language identification using unigram models over a shared, fixed subword vocabulary.

Each language has its own probability for each subword piece. A text's likelihood is the sum over
all its segmentations, which the forward algorithm computes without enumerating them. Probabilities
are fitted to this marginal likelihood by expectation-maximisation (Kudo, 2018); the vocabulary
itself is never trained. Texts are lowercased and stripped of ASCII digits and punctuation.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    SLICE_BYTES,
    add_affixes,
    from_bytes,
    map_slices,
    parent_indices,
    slice_by_bytes,
    to_struct_array,
    to_bytes,
)
from touchline.llm.pieces import Automaton, Lattice, read_vocabulary
from touchline.llm.tables import broadcast_model, with_derived_columns
from touchline.llm.words import SPACE
from touchline.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Fraction of each language's probability mass that is distributed uniformly over all pieces.
_SMOOTHING = 0.001


@dataclass(frozen=True)
class LanguageModels:
    """Language labels with the broadcast automaton and (piece, label) log-probability matrix."""

    languages: list[str]
    automaton: Broadcast
    log_probabilities: Broadcast


def train_language_models(
    docs_df: DataFrame,
    sample_size: int = 2000,
    iterations: int = 3,
    model_path: str | None = None,
) -> LanguageModels:
    """Train on ``text`` and ``lang``, using up to about ``sample_size`` documents per language.

    Sampling hashes the id and text, so it is deterministic. Rows with a null label or text are
    skipped. Raises ``ValueError`` if there are more than :data:`MAX_LANGUAGES` distinct labels.
    """
    spark = docs_df.sparkSession
    vocabulary = read_vocabulary(model_path)
    automaton = broadcast_model(
        spark, Automaton(vocabulary.pieces, vocabulary.size, vocabulary.unknown_id)
    )
    labelled_df = docs_df.filter("lang IS NOT NULL AND text IS NOT NULL")
    doc_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} different labels")

    shape = vocabulary.size, max(len(doc_counts), 1)
    log_probabilities = broadcast_model(spark, np.full(shape, -np.log(vocabulary.size)))
    if not doc_counts:
        return LanguageModels([UNDETERMINED], automaton, log_probabilities)
    label_index = (
        F.array_position(F.lit(list(doc_counts)), F.col("lang")).cast("int") - 1
    )
    hash_bucket = F.pmod(
        F.xxhash64("doc_id", "text"),
        F.get(F.lit(list(doc_counts.values())), label_index),
    )
    sample_df = labelled_df.filter(hash_bucket < sample_size)
    with scratch_scope():
        train_df = materialize(
            sample_df.select(label_index, F.make_valid_utf8("text")).toDF(
                "label", "text"
            )
        )
        for _ in range(iterations):
            e_step = partial(_compute_expected_counts, automaton, log_probabilities)
            sums = train_df.mapInArrow(e_step, "piece long, label long, count double")
            sums = (
                sums.groupBy("piece", "label")
                .agg(F.sum("count").cast("float"))
                .toArrow()
            )
            counts = np.zeros(shape)
            counts[sums["piece"].to_numpy(), sums["label"].to_numpy()] = sums[
                2
            ].to_numpy()
            probabilities = counts / np.maximum(counts.sum(axis=0), 1)
            log_probabilities.unpersist()
            smoothed = (1 - _SMOOTHING) * probabilities + _SMOOTHING / vocabulary.size
            log_probabilities = broadcast_model(spark, np.log(smoothed))
    return LanguageModels(list(doc_counts), automaton, log_probabilities)


def identify_languages(docs_df: DataFrame, models: LanguageModels) -> DataFrame:
    """Add each document's most likely language as ``lang_pred``, with a confidence ``score``.

    The score is the per-word likelihood normalised across languages to [0, 1]. It is near 1 for
    monolingual text of any length and lower for mixed-language text. Ties go to the first label.
    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the training
    set was empty. Predictions depend only on the text, so duplicate rows get the same result.
    """
    return with_derived_columns(
        docs_df, _predict_language(models), partial(_prediction_columns, models)
    )


def filter_identified_documents(
    docs_df: DataFrame, models: LanguageModels, min_score: float = 0.65
) -> DataFrame:
    """Keep rows that :func:`identify_languages` assigns a language with at least ``min_score``.

    No columns are added or modified.
    """
    prediction = _prediction_columns(models, _predict_language(models))
    return docs_df.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def compute_word_log_likelihoods(
    automaton: Automaton, log_probabilities: np.ndarray, words: pa.Array
) -> np.ndarray:
    """Return a (language, word) matrix of log-likelihoods marginalised over all segmentations."""
    chunks = []
    for span in slice_by_bytes(words, SLICE_BYTES // log_probabilities.shape[1]):
        lattice = Lattice(automaton, words[span])
        run_scores = _forward_pass(automaton, lattice, log_probabilities)[lattice.lasts]
        chunks.append(
            [
                np.bincount(lattice.words, scores, span.stop - span.start)
                for scores in run_scores.T
            ]
        )
    return np.hstack(chunks)


def _predict_language(models: LanguageModels) -> Column:
    automaton = models.automaton
    log_probabilities = models.log_probabilities
    slice_bytes = 16 * SLICE_BYTES // max(len(models.languages), 4)

    def predict_slice(texts: pa.Array) -> pa.Array:
        words, offsets = _extract_words(texts)
        word_scores = compute_word_log_likelihoods(
            automaton.value, log_probabilities.value, words.dictionary
        )
        text_indices = parent_indices(offsets)
        word_ids = words.indices.to_numpy().astype(np.int64)
        text_scores = np.array(
            [
                np.bincount(text_indices, row[word_ids], len(texts))
                for row in word_scores
            ]
        )
        likelihood_ratios = np.exp(
            (text_scores - text_scores.max(axis=0)) / np.maximum(np.diff(offsets), 1)
        )
        return to_struct_array(
            label=text_scores.argmax(axis=0), score=1 / likelihood_ratios.sum(axis=0)
        )

    @F.arrow_udf("label long, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        return map_slices(predict_slice, texts, size=slice_bytes)

    return predict_batch(F.make_valid_utf8("text"))


def _prediction_columns(models: LanguageModels, best: Column) -> dict[str, Column]:
    is_identifiable = F.col("text").rlike(r"\p{L}") & F.lit(
        models.languages != [UNDETERMINED]
    )
    language = F.get(F.lit(models.languages), best["label"].cast("int"))
    return {
        "lang_pred": F.when(is_identifiable, language).otherwise(UNDETERMINED),
        "score": F.when(is_identifiable, best["score"]).otherwise(0.0),
    }


def _extract_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded, space-prefixed words and their per-text offsets."""
    data, offsets = to_bytes(add_affixes(pc.utf8_lower(texts), before=" "))
    is_letter = (data >= ord("a")) & ((data <= ord("z")) | (data >= 0x80))
    precedes_word = ~is_letter & np.roll(is_letter, -1)
    starts = np.flatnonzero(precedes_word)
    word_bytes = data.copy()
    word_bytes[starts] = SPACE
    word_bytes = word_bytes[is_letter | precedes_word]
    word_offsets = np.append(np.flatnonzero(word_bytes == SPACE), len(word_bytes))
    return from_bytes(word_bytes, word_offsets).dictionary_encode(), np.searchsorted(
        starts, offsets
    )


def _forward_pass(
    automaton: Automaton, lattice: Lattice, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute log-likelihoods for every prefix of each run. The last row is the empty prefix."""
    forward = np.zeros((len(lattice) + 1, log_probabilities.shape[1]))
    for length, ends in lattice.prefixes():
        ends, arcs = _build_arcs(automaton, lattice, length, ends)
        log_scale = forward.take(ends - 1, 0) if length > 1 else forward.take(ends, 0)
        total = np.zeros_like(log_scale)
        for pieces, sources in arcs:
            path_scores = forward.take(sources, 0) + log_probabilities.take(pieces, 0)
            total[: len(pieces)] += np.exp(path_scores - log_scale[: len(pieces)])
        forward[ends] = log_scale + np.log(total)
    for end, pieces, sources in _iter_long_arcs(automaton, lattice):
        path_scores = forward.take(sources, 0) + log_probabilities.take(pieces, 0)
        forward[end] = np.logaddexp.reduce(path_scores)
    return forward


def _build_arcs(
    automaton: Automaton, lattice: Lattice, length: int, ends: np.ndarray
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the end positions sorted by descending match count, and their incoming arcs.

    The n-th arc entry holds each end position's n-th matching piece and its source position.
    """
    depths = automaton.depths[lattice.longest[ends]]
    ends = ends[np.argsort(-depths, kind="stable")]
    pieces, arcs = lattice.longest[ends], []
    for count in (len(ends) - np.cumsum(np.bincount(depths)))[:-1].tolist():
        pieces = pieces[:count]
        piece_lengths = automaton.lengths[pieces]
        arcs.append(
            (pieces, np.where(piece_lengths < length, ends[:count] - piece_lengths, -1))
        )
        pieces = automaton.shorter[pieces]
    return ends, arcs


def _iter_long_arcs(
    automaton: Automaton, lattice: Lattice, backwards: bool = False
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the end position, matching pieces and source positions for each long prefix."""
    get_matches = cache(lambda longest: np.array(automaton.matches(longest)))
    for end, longest in lattice.long_prefixes(backwards):
        pieces = get_matches(longest)
        yield end, pieces, end - automaton.lengths[pieces]


def _compute_expected_counts(
    automaton: Broadcast,
    log_probabilities: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's expected piece counts per label over all segmentations (E-step)."""
    counts = np.zeros(log_probabilities.value.shape)
    for batch in batches:
        for label in pc.unique(batch["label"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            label_log_probs = log_probabilities.value[:, [label]]
            for span in slice_by_bytes(texts):
                counts[:, label] += _compute_piece_counts(
                    automaton.value, label_log_probs, _extract_words(texts[span])[0]
                )
    pieces, labels = np.nonzero(counts)
    yield pa.record_batch(
        {"piece": pieces, "label": labels, "count": counts[pieces, labels]}
    )


def _compute_piece_counts(
    automaton: Automaton, log_probabilities: np.ndarray, words: pa.DictionaryArray
) -> np.ndarray:
    """Compute expected piece counts by propagating word counts backward using arc posteriors."""
    lattice = Lattice(automaton, words.dictionary)
    forward = _forward_pass(automaton, lattice, log_probabilities)[:, 0]
    label_log_probs = log_probabilities[:, 0]
    piece_counts = np.zeros(len(log_probabilities))
    node_counts = np.zeros(len(forward))
    node_counts[lattice.lasts] = np.bincount(words.indices.to_numpy())[lattice.words]

    def propagate_counts(
        ends: np.ndarray | int, pieces: np.ndarray, sources: np.ndarray
    ) -> None:
        arc_counts = node_counts[ends] * np.exp(
            forward[sources] + label_log_probs[pieces] - forward[ends]
        )
        np.add.at(piece_counts, pieces, arc_counts)
        np.add.at(node_counts, sources, arc_counts)

    for arc in _iter_long_arcs(automaton, lattice, backwards=True):
        propagate_counts(*arc)
    for length, ends in lattice.prefixes(backwards=True):
        ends, arcs = _build_arcs(automaton, lattice, length, ends)
        for pieces, sources in arcs:
            propagate_counts(ends[: len(pieces)], pieces, sources)
    return piece_counts
