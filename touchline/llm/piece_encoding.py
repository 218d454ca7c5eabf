"""SentencePiece encoding and decoding for BPE models, without running the merge loop on the text.

A piece sequence is the encoding of its text if and only if every adjacent pair is *compatible*:
encoding the pair's text alone yields the same two pieces. The encoding of a prefix is therefore the
encoding of a shorter prefix plus one final piece, and exactly one of the pieces ending there is
compatible with its predecessor. Dynamic programming finds that last piece for every prefix, and
backtracking recovers the token ids (van Antwerpen and Neubeck, 2024). Each distinct word in a batch
is encoded only once.
"""

import re
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    SLICE_BYTES,
    add_affixes,
    from_bytes,
    map_slices,
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    slice_by_bytes,
    to_struct_array,
    to_bytes,
)
from touchline.llm.pieces import (
    SPACE_MARKER,
    Automaton,
    Lattice,
    Vocabulary,
    read_vocabulary,
)
from touchline.llm.tables import broadcast_model
from touchline.llm.words import SPACE

_UNKNOWN_TEXT = " ⁇ "
_NO_MERGE_RANK = np.iinfo(np.int32).max
_CACHE_SLOTS = 2_097_143
_TEXT_BYTES = 2 * SLICE_BYTES
_WORD_BYTES = SLICE_BYTES // 4


class Tokenizer:
    """Column functions that produce the same token ids and text as the sentencepiece library.

    Rows are processed independently with no shuffle, so document ids, duplicate rows and other
    columns do not affect the result.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        self._codec = broadcast_model(spark, Codec(read_vocabulary(model_path)))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids wrapped in BOS and EOS. Null is treated as empty."""
        codec = self._codec

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return codec.value.encode(texts)

        return encode(F.make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text.

        A null array is treated as empty. Null and unknown ids decode to ``⁇``.
        """
        codec = self._codec

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            return codec.value.decode(ids)

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` and their ``decoded`` text, using a single UDF."""
        codec = self._codec

        @F.arrow_udf("ids array<int>, decoded string")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for batch_slice in slice_by_bytes(texts, _TEXT_BYTES):
                    ids = codec.value.encode(texts[batch_slice])
                    yield to_struct_array(ids=ids, decoded=codec.value.decode(ids))

        return round_trip(F.make_valid_utf8(text))


class Codec:
    """Encodes and decodes Arrow arrays on the executors."""

    def __init__(self, vocabulary: Vocabulary):
        self._merges = _MergeTable(vocabulary)
        self._automaton = Automaton(
            self._merges.reachable, vocabulary.size, vocabulary.unknown_id
        )
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self._size = vocabulary.size
        self._unknown_id = vocabulary.unknown_id
        self._frame = [vocabulary.begin_id, vocabulary.end_id]

        piece_bytes = {
            piece_id: piece.encode() for piece, piece_id in vocabulary.pieces.items()
        }
        stripped_bytes = {
            piece_id: text.removeprefix(b" ") for piece_id, text in piece_bytes.items()
        }
        fallback_bytes = {
            piece_id: bytes([value])
            for value, piece_id in enumerate(vocabulary.byte_ids)
        }
        fallback_bytes[vocabulary.unknown_id] = _UNKNOWN_TEXT.encode()
        # Two id-to-bytes tables: the regular form, then the start-of-text form (one space stripped).
        decode_tables = piece_bytes | fallback_bytes, stripped_bytes | fallback_bytes
        self._texts = pa.array(
            [table.get(i, b"") for table in decode_tables for i in range(self._size)]
        )
        self._is_visible = pc.binary_length(self._texts[: self._size]).to_numpy() > 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids wrapped in BOS and EOS."""
        return map_slices(self._encode_texts, texts, size=_TEXT_BYTES)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids, replacing each invalid UTF-8 byte with U+FFFD."""
        offsets = lengths_to_offsets(list_lengths(id_lists))
        ids = pc.list_flatten(id_lists)
        ids = ids.fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id)
        starts, ends = offsets[:-1], offsets[1:]
        while (active := starts < ends).any():
            starts, ends = starts[active], ends[active]
            is_visible = self._is_visible[ids[starts]]
            ids[starts[is_visible]] += self._size
            starts = starts[~is_visible] + 1
            ends = ends[~is_visible]
        texts = pc.binary_join(to_list_array(self._texts.take(ids), offsets), b"")
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [re.sub("[\udc80-\udcff]", "\ufffd", text) for text in escaped]
            )

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        normalized = pc.replace_substring(
            add_affixes(texts, before=" "), SPACE_MARKER, " "
        )
        data, offsets = to_bytes(pc.if_else(pc.equal(normalized, " "), "", normalized))
        is_space = np.append(data == SPACE, False)
        is_word_start = is_space & ~np.roll(is_space, 1)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = from_bytes(data, word_offsets).dictionary_encode()
        encoded = map_slices(self._encode_words, words.dictionary, size=_WORD_BYTES)
        encoded = encoded.take(words.indices)
        offsets = encoded.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        bos_eos_ids = np.tile(self._frame, len(texts))
        ids = np.insert(
            encoded.values.to_numpy(), np.repeat(offsets, 2)[1:-1], bos_eos_ids
        )
        return to_list_array(ids, offsets + 2 * np.arange(len(offsets)))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        lattice = Lattice(self._automaton, words)
        last_pieces = self._last_pieces(lattice)
        ids_by_char = np.full(len(lattice), -1, np.int32)
        starts, ends = lattice.firsts, lattice.lasts
        while len(ends):
            ids_by_char[ends] = pieces = last_pieces[ends]
            ends = ends - self._automaton.lengths[pieces]
            active = np.flatnonzero(ends >= starts)
            starts, ends = starts[active], ends[active]

        # Emit each piece at the first byte of its last character. Unknown pieces use byte fallback.
        is_first_byte = lattice.data & 0xC0 != 0x80
        ids_by_byte = ids_by_char[np.cumsum(is_first_byte) - 1]
        is_unknown = ids_by_byte == self._unknown_id
        ids_by_byte[is_unknown] = self._byte_ids[lattice.data[is_unknown]]
        emit_indices = np.flatnonzero(is_unknown | (is_first_byte & (ids_by_byte >= 0)))
        return to_list_array(
            ids_by_byte[emit_indices],
            np.searchsorted(emit_indices, lattice.byte_offsets),
        )

    def _last_pieces(self, lattice: Lattice) -> np.ndarray:
        """Compute the last piece of each prefix's encoding.

        Matches are tried longest first, and the final candidate needs no compatibility check.
        """
        lengths = self._automaton.lengths
        last_pieces = lattice.longest.copy()
        for prefix_length, ends in lattice.prefixes():
            pieces = last_pieces[ends]
            while len(ends):
                piece_lengths = lengths[pieces]
                to_check = np.flatnonzero(
                    (piece_lengths > 1) & (piece_lengths < prefix_length)
                )
                ends, pieces = ends[to_check], pieces[to_check]
                incompatible = self._merges.clashes(
                    last_pieces[ends - piece_lengths[to_check]], pieces
                )
                ends = ends[incompatible]
                pieces = self._automaton.shorter[pieces[incompatible]]
                last_pieces[ends] = pieces

        get_matches = cache(self._automaton.matches)
        is_compatible = cache(
            lambda *pair: not len(self._merges.clashes(*np.array(pair)[:, None]))
        )
        for end, longest in lattice.long_prefixes():
            *candidates, fallback = get_matches(longest)
            last_pieces[end] = next(
                (
                    p
                    for p in candidates
                    if is_compatible(last_pieces.item(end - lengths[p]), p)
                ),
                fallback,
            )
        return last_pieces


class _MergeTable:
    """BPE merge history of each piece, used to check whether two pieces can be adjacent.

    Each step stores the rank of the next merge and the leftmost and rightmost parts before it.
    """

    def __init__(self, vocabulary: Vocabulary):
        pieces = vocabulary.pieces
        self._size = vocabulary.size
        rank_by_id = np.unique(np.negative(vocabulary.scores), return_inverse=True)[
            1
        ].tolist()
        ranks = {piece: rank_by_id[piece_id] for piece, piece_id in pieces.items()}
        self._width = max(map(len, pieces))
        steps = np.full((self._size, self._width, 3), _NO_MERGE_RANK, np.int32)
        self.reachable, merge_ranks = {}, {}
        for piece, piece_id in pieces.items():
            for split in range(1, len(piece)):
                if piece[:split] in pieces and piece[split:] in pieces:
                    merge_ranks[
                        pieces[piece[:split]] * self._size + pieces[piece[split:]]
                    ] = ranks[piece]
            parts, history = list(piece), []
            while True:
                pair_ranks = [
                    *(ranks.get(a + b, _NO_MERGE_RANK) for a, b in pairwise(parts)),
                    _NO_MERGE_RANK,
                ]
                history.append((min(pair_ranks), pieces[parts[0]], pieces[parts[-1]]))
                if min(pair_ranks) == _NO_MERGE_RANK:
                    break
                merge_index = pair_ranks.index(min(pair_ranks))
                parts[merge_index : merge_index + 2] = [
                    parts[merge_index] + parts[merge_index + 1]
                ]
            if len(parts) == 1:
                self.reachable[piece] = piece_id
                steps[piece_id, : len(history)] = history
        self._next_ranks, self._heads, self._tails = steps.reshape(-1, 3).T.copy()
        self._joins = pd.Index(list(merge_ranks))
        self._join_ranks = np.array([*merge_ranks.values(), _NO_MERGE_RANK])
        self._answers = None

    def clashes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the indices of incompatible pairs. Results are memoized in a fixed-size cache."""
        if self._answers is None:
            self._answers = np.full(_CACHE_SLOTS, -1)
        pair_keys = left * self._size + right
        slots = pair_keys % _CACHE_SLOTS
        entries = self._answers[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = pair_keys[misses] << 1 | self._merge_across(
                left[misses], right[misses]
            )
            self._answers[slots[misses]] = entries[misses]
        return np.flatnonzero(entries & 1)

    def _merge_across(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs where a merge crosses the boundary between the two pieces.

        Both pieces' merges are replayed in rank order, with ties broken leftmost first.
        """
        has_boundary_merge = np.zeros(len(left), bool)
        pair_indices = np.arange(len(left))
        left = left * self._width
        right = right * self._width
        while len(pair_indices):
            left_rank = self._next_ranks[left]
            right_rank = self._next_ranks[right]
            boundary_keys = (
                self._tails[left].astype(np.int64) * self._size + self._heads[right]
            )
            boundary_rank = self._join_ranks[self._joins.get_indexer(boundary_keys)]
            has_boundary_merge[pair_indices] = crosses = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            active = ~crosses & (np.minimum(left_rank, right_rank) < _NO_MERGE_RANK)
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
        return has_boundary_merge
