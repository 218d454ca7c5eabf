"""Shingle sets, bottom-k sketches and Jaccard comparisons within tiles of a few hundred sets."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import (
    SPLITMIX_GAMMA,
    from_bytes,
    to_list_array,
    list_lengths,
    min_by_group,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_by_bytes,
    to_struct_array,
    union_components,
    rebatch_by_key,
)
from touchline.llm.words import WordSpans, window_hashes

SKETCH_TYPE = "size long, set_key binary, sketch array<long>"

_PADDING_VALUE = np.iinfo(np.uint32).max
_PARITY_WORDS = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection with sketches of ``sketch_size`` hashes.

    ``miss`` bounds the false negative probability for a pair exactly at ``threshold``.
    More similar pairs are far less likely to be missed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss < 1):
            raise ValueError(
                "the threshold must be in (0, 1] and the miss probability in (0, 1)"
            )
        if min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError("shingles and sketches cannot be empty")

    def least_estimate(self) -> float:
        """Return the minimum estimated similarity that qualifies a pair for exact verification."""
        size = self.sketch_size
        return (
            max(
                n
                for n in range(size + 1)
                if self._chance_of_fewer(n, size) <= self.miss
            )
            / size
        )

    def is_reached(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Check ``intersection_size / union_size >= threshold`` using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator()
        return intersection_size * ratio.denominator >= union_size * ratio.numerator

    def _chance_of_fewer(self, successes: int, trials: int) -> float:
        p = self.threshold
        return sum(
            math.comb(trials, n) * p**n * (1 - p) ** (trials - n)
            for n in range(successes)
        )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes as flat values and offsets."""
    words = WordSpans(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than the shingle width still produces a shingle.
    padded_offsets = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    hashes = window_hashes(padded, width)[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


def sketch(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Build a :data:`SKETCH_TYPE` struct per text.

    ``set_key`` is a 128-bit hash of the full shingle set.
    """
    hashes, offsets = build_shingle_sets(texts, similarity.shingle_words)
    sizes = np.diff(offsets)
    prefix_sums = [
        np.cumsum(np.insert(lane, 0, 0))[offsets] for lane in (hashes, mix64(hashes))
    ]
    set_keys = np.diff(np.column_stack(prefix_sums), axis=0).ravel()
    sketch_sizes = np.minimum(sizes, similarity.sketch_size)
    return to_struct_array(
        size=sizes,
        set_key=from_bytes(set_keys.view(np.uint8), np.arange(len(offsets)) * 16),
        sketch=to_list_array(
            hashes[concat_ranges(offsets[:-1], sketch_sizes)].view(np.int64),
            lengths_to_offsets(sketch_sizes),
        ),
    )


def to_sketch_matrix(sketches: pa.Array, sketch_size: int) -> np.ndarray:
    """Pad sketches, given as the upper 32 bits of each retained hash, into a fixed-width matrix."""
    matrix = np.full((len(sketches), sketch_size), _PADDING_VALUE, np.uint32)
    matrix[np.arange(sketch_size) < list_lengths(sketches)[:, None]] = (
        sketches.flatten().to_numpy()
    )
    return matrix


def estimate_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity of each pair of sketch rows.

    The estimate is the fraction of the union's k smallest hashes that appear in both sketches.
    """
    sketch_size = left.shape[1]
    merged = np.sort(np.hstack([left, right]), axis=1)
    is_valid = merged != _PADDING_VALUE
    is_duplicate = is_valid[:, 1:] & (merged[:, 1:] == merged[:, :-1])
    rank = 1 + np.cumsum(~is_duplicate, axis=1, dtype=np.int32)
    sample_sizes = np.minimum(
        is_valid.sum(axis=1) - is_duplicate.sum(axis=1), sketch_size
    )
    return (is_duplicate & (rank <= sketch_size)).sum(axis=1) / np.maximum(
        sample_sizes, 1
    )


def likely_groups(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce tiles to candidate groups of sets connected by estimated Jaccard similarity.

    Each group becomes a new ``tile``, keyed by its minimum node and the ``part`` of its posting
    list. Variants of a group from that node's posting lists are therefore verified together, once.
    """
    min_estimate = similarity.least_estimate()
    for batch in rebatch_by_key(batches, "tile"):
        sketches = to_sketch_matrix(batch["sketch"], similarity.sketch_size)
        linked_rows, roots = _link_similar_rows(
            batch,
            similarity,
            lambda a, b: estimate_jaccard(sketches[a], sketches[b]) >= min_estimate,
        )
        members = batch.select(["part", "node", "leader", "size"]).take(linked_rows)
        min_node_hashes = mix64(
            min_by_group(roots, members["node"].to_numpy()).view(np.uint64)
            + SPLITMIX_GAMMA
        )
        tile_ids = min_node_hashes.view(np.int64) ^ members["part"].to_numpy()
        yield members.set_column(0, "tile", pa.array(tile_ids))


def confirmed_links(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges between the leaders of sets connected by exact Jaccard similarity in a tile."""
    for batch in rebatch_by_key(_shingle_batches(similarity, batches), "tile"):
        leaders, sizes = batch["leader"].to_numpy(), batch["size"].to_numpy()
        shingle_sets = np.split(
            batch["set"].flatten().to_numpy(), lengths_to_offsets(sizes)[1:-1]
        )
        parities = batch["parities"].flatten().to_numpy().reshape(-1, _PARITY_WORDS)

        def are_near_duplicates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            """Check the exact Jaccard similarity of row pairs against the threshold.

            Each differing parity bit implies an unshared hash. This bounds the overlap and
            prunes most pairs before their intersection is computed.
            """
            total_size = sizes[left] + sizes[right]
            min_unshared = np.bitwise_count(parities[left] ^ parities[right]).sum(
                axis=1, dtype=int
            )
            overlap = (total_size - min_unshared) // 2
            for i in np.flatnonzero(
                similarity.is_reached(overlap, total_size - overlap)
            ):
                overlap[i] = len(
                    np.intersect1d(shingle_sets[left[i]], shingle_sets[right[i]], True)
                )
            return similarity.is_reached(overlap, total_size - overlap)

        linked_rows, roots = _link_similar_rows(batch, similarity, are_near_duplicates)
        min_leaders = min_by_group(roots, leaders[linked_rows])
        edges = np.unique(
            np.stack([leaders[linked_rows], min_leaders])[
                :, leaders[linked_rows] != min_leaders
            ],
            axis=1,
        )
        yield pa.record_batch({"node": edges[0], "neighbour": edges[1]})


def _shingle_batches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its shingle ``set`` and the ``parities`` of its hash bucket counts."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            chunk = batch[rows]
            hashes, offsets = build_shingle_sets(
                chunk["text"], similarity.shingle_words
            )
            parities = np.zeros(len(chunk) * _PARITY_WORDS, np.uint64)
            parity_indices = parent_indices(offsets) * _PARITY_WORDS + (
                (hashes >> 6) % _PARITY_WORDS
            ).view("i8")
            np.bitwise_xor.at(parities, parity_indices, np.uint64(1) << (hashes & 63))
            parities = pa.FixedSizeListArray.from_arrays(parities, _PARITY_WORDS)
            yield (
                chunk.drop_columns("text")
                .append_column("set", to_list_array(hashes, offsets))
                .append_column("parities", parities)
            )


def _link_similar_rows(
    batch: pa.RecordBatch,
    similarity: SimilarityConfig,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows with a match in their tile, and each one's component root.

    Rows must be sorted by tile and size. Each is compared with subsequent rows until those are too
    large to match. Pairs that share a ``leader`` or are already connected are skipped, so a tile
    of near-duplicates costs one comparison per row. A component's root is its first row.
    """
    tiles, leaders, sizes = (
        batch[name].to_numpy() for name in ("tile", "leader", "size")
    )
    rows = np.arange(len(batch))
    labels = np.arange(len(batch))
    for offset in count(1):
        rows = rows[rows + offset < len(batch)]
        rows = rows[tiles[rows] == tiles[rows + offset]]
        rows = rows[similarity.is_reached(sizes[rows], sizes[rows + offset])]
        if not len(rows):
            linked_rows = np.flatnonzero(np.bincount(labels)[labels] > 1)
            return linked_rows, labels[linked_rows]
        other_rows = rows + offset
        candidates = rows[
            (leaders[rows] != leaders[other_rows])
            & (labels[rows] != labels[other_rows])
        ]
        if len(candidates):
            matched_rows = candidates[predicate(candidates, candidates + offset)]
            labels = union_components(labels, matched_rows, matched_rows + offset)
