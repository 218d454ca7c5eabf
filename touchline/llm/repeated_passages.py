"""Cross-document passage deduplication, in passes that double the compared length.

Every window starts as a *candidate*. Each pass compares segments (word n-grams) of one length, and
only candidates whose segment also occurs in another text advance to the next pass, which doubles
the length. The last pass compares whole windows; the search stops early if no candidates remain.

In each pass, a window is represented by its minimizer: the segment with the smallest hash. Equal
windows have equal minimizers, so there are no false negatives. Adjacent windows usually share a
minimizer, so the first pass over 50-word windows shuffles one row per twenty words. Exact
duplicates count as one text.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    SLICE_BYTES,
    interval_mask,
    map_slices,
    list_lengths,
    min_by_group,
    mix64,
    lengths_to_offsets,
    slice_by_bytes,
    to_struct_array,
)
from touchline.llm.tables import (
    ROW_BYTES,
    broadcast_if_small,
    materialize_lookup_table,
    text_digest,
    temp_column_name,
    with_derived_columns,
    with_lookup,
)
from touchline.llm.words import WordSpans, window_hashes
from touchline.operators.ordered import first_row_per_group
from touchline.sources.scratch import (
    materialize,
    materialize_and_measure,
    release,
    scratch_scope,
)

WINDOW_WORDS = 50

_SEGMENT_SCHEMA = "hash long, check int, rank long, digest binary, start int, end int"
_MAX_WORD_POSITION = 2**31 - 1


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``n_words`` and ``n_removed``.

    A word is removed if it lies in ``window`` consecutive words that also occur in a document with
    a smaller id. The remaining words are joined by spaces. Words are not normalized, and windows
    are compared by 96-bit hashes. A null text has no words and becomes empty. Repeats within a
    text, or among rows with the same id, are kept. Rows with a null id are unordered, so they have
    no words removed and cause no removals from other rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = docs.filter(
        F.isnotnull("doc_id") & (F.octet_length("text") >= 2 * window - 1)
    )
    texts = texts.select(text_digest().alias("digest"), "doc_id", "text")
    exact_duplicates = (
        texts.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id < last_id")
        .drop("last_id")
    )
    repeated = _find_duplicate_windows(texts, window)
    removals = materialize_lookup_table(
        repeated.join(exact_duplicates, "digest", "full"), _run_bytes()
    )
    release(repeated)

    @F.arrow_udf("text string, n_words long, n_removed long")
    def remove_windows_udf(
        text: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        return map_slices(partial(_remove_windows, window), text, starts, ends)

    lookup_col = temp_column_name()
    is_later_duplicate = F.col("doc_id") > F.col(lookup_col)["first_id"]
    runs = [
        F.when(is_later_duplicate, full_range).when(
            F.isnotnull("doc_id"), F.col(lookup_col)[bound]
        )
        for bound, full_range in _all_windows().items()
    ]
    return with_derived_columns(
        with_lookup(
            docs, text_digest(), removals, lambda matched: {lookup_col: matched}
        ),
        remove_windows_udf("text", *runs),
        lambda result: {
            field: result[field] for field in ("text", "n_words", "n_removed")
        },
    ).drop(lookup_col)


def _find_duplicate_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return, per ``digest``, the runs of windows also found in a text with a smaller first id.

    Run ``i`` covers the windows that start at word positions in ``[starts[i], ends[i])``.
    """
    candidates = texts.withColumns(_all_windows())
    length = math.ceil(window / 4)
    candidate_texts = None
    with scratch_scope() as keep:
        while True:
            is_last = length == window and candidate_texts is not None
            runs, metrics = materialize_and_measure(
                _repeated_runs(candidates, length, window, is_last),
                size=F.sum(ROW_BYTES + _run_bytes()),
            )
            if is_last or not metrics["size"]:
                return keep(runs)
            runs = broadcast_if_small(runs, metrics["size"])
            if candidate_texts is None:
                matched = texts.join(runs, "digest", "left_semi")
                candidate_texts = materialize(
                    first_row_per_group(matched, ["digest"], ["doc_id"])
                )
            candidates, length = candidate_texts.join(runs, "digest"), min(
                2 * length, window
            )


def _repeated_runs(
    candidates: DataFrame, length: int, window: int, is_last: bool
) -> DataFrame:
    """Run one pass and return the runs of candidates whose segment occurs in another text.

    The last pass ranks texts by id; earlier passes only need to distinguish them. Sorting keeps
    task retries deterministic: they form the same slices and so emit the same rows.
    """
    if is_last:
        rank = F.col("doc_id").cast("long")
        by_hash = Window.partitionBy("hash", "check")
        is_repeated = F.min("rank").over(by_hash) < F.col("rank")
    else:
        rank = F.xxhash64("digest")
        by_hash = Window.partitionBy("hash")
        is_repeated = F.min("rank").over(by_hash) < F.max("rank").over(by_hash)
    return (
        candidates.select("digest", rank.alias("rank"), "text", "starts", "ends")
        .sortWithinPartitions("digest")
        .mapInArrow(
            partial(_generate_segments, length, window, is_last), _SEGMENT_SCHEMA
        )
        .withColumn("repeated", is_repeated)
        .filter("repeated OR rank IS NULL")
        .groupBy("digest")
        .agg(F.collect_set("start").alias("starts"), F.collect_set("end").alias("ends"))
        .select(
            "digest",
            F.sort_array(F.array_except("starts", "ends")).alias("starts"),
            F.sort_array(F.array_except("ends", "starts")).alias("ends"),
        )
    )


def _generate_segments(
    length: int, window: int, is_last: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a row per run of candidates that share a minimizer, pre-aggregated within each slice.

    Within a slice, only the lowest-ranked text shuffles a segment under its real hash. Runs already
    confirmed as duplicates within the slice get a null rank and a salted hash, so that a common
    passage does not become a hot key.
    """
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], 4 * SLICE_BYTES):
            digest_codes = (
                batch["digest"][row_slice].dictionary_encode().indices.to_numpy()
            )
            unique_texts = batch[row_slice].take(
                np.unique(digest_codes, return_index=True)[1]
            )
            runs = _group_runs_by_segment(unique_texts, length, window)
            ranks = runs["rank"].to_numpy()
            hashes = runs["hash"].to_numpy()
            hash_codes = runs["hash"].dictionary_encode().indices.to_numpy()
            is_later = ranks > min_by_group(hash_codes, ranks)
            is_duplicate = (
                is_later
                if is_last
                else np.bincount(hash_codes, is_later)[hash_codes] > 0
            )
            salted_hashes = mix64((hashes ^ ranks)[is_duplicate].view(np.uint64)).view(
                np.int64
            )
            yield runs.filter(~is_later)
            yield (
                runs.filter(is_duplicate)
                .set_column(0, "hash", pa.array(salted_hashes))
                .set_column(2, "rank", pa.nulls(len(salted_hashes), pa.int64()))
            )


def _group_runs_by_segment(
    texts: pa.RecordBatch, length: int, window: int
) -> pa.RecordBatch:
    words = WordSpans(texts["text"])
    hashes = words.hashes()
    minimizers = _sliding_minimum(window_hashes(hashes, length), window - length + 1)
    runs = _to_global_positions(words, texts["starts"], texts["ends"], window)
    is_candidate = interval_mask(len(words), *runs)
    continues_run = (
        is_candidate & np.roll(is_candidate, 1) & (minimizers == np.roll(minimizers, 1))
    )
    continues_run[runs[0]] = False
    first = np.flatnonzero(is_candidate & ~continues_run)
    last = np.flatnonzero(is_candidate & ~np.roll(continues_run, -1))
    text_idx = np.searchsorted(words.offsets, first, "right") - 1
    checksums = np.zeros(len(first), np.int32)
    if length == window:
        prefix_sums = lengths_to_offsets(hashes.view(np.int64))
        checksums = (prefix_sums[first + window] - prefix_sums[first]).astype(np.int32)
    return pa.record_batch(
        {
            "hash": minimizers[first].view(np.int64),
            "check": checksums,
            "rank": texts["rank"].take(text_idx),
            "digest": texts["digest"].take(text_idx),
            "start": (first - words.offsets[text_idx]).astype(np.int32),
            "end": (last + 1 - words.offsets[text_idx]).astype(np.int32),
        }
    )


def _remove_windows(
    window: int, texts: pa.Array, starts: pa.Array, ends: pa.Array
) -> pa.Array:
    words = WordSpans(texts)
    run_starts, run_ends = _to_global_positions(words, starts, ends, window)
    is_removed = interval_mask(len(words), run_starts, run_ends + window - 1)
    return to_struct_array(
        text=words.joined(~is_removed),
        n_words=words.counts,
        n_removed=np.diff(lengths_to_offsets(is_removed)[words.offsets]),
    )


def _to_global_positions(
    words: WordSpans, starts: pa.Array, ends: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text runs to batch-wide word positions, dropping windows that overrun a text."""
    text_idx = np.repeat(np.arange(len(starts)), list_lengths(starts))
    start = pc.list_flatten(starts).to_numpy()
    stop = np.minimum(
        pc.list_flatten(ends).to_numpy(), words.counts[text_idx] - window + 1
    )
    is_valid = start < stop
    return (words.offsets[text_idx] + start)[is_valid], (
        words.offsets[text_idx] + stop
    )[is_valid]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return values
    half_minima = _sliding_minimum(values, (width + 1) // 2)
    return np.minimum(half_minima, np.roll(half_minima, -(width // 2)))


def _all_windows() -> dict[str, Column]:
    return {"starts": F.lit([0]), "ends": F.lit([_MAX_WORD_POSITION])}


def _run_bytes() -> Column:
    return 8 * F.zeroifnull(F.array_size("starts"))
