"""SentencePiece vocabulary loading and an automaton for matching its pieces in words."""

import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from touchline.llm.arrays import lengths_to_offsets, concat_ranges, to_bytes

MODEL_NAME = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

_CODE_POINT_BITS = 21
# Longer than any piece. Segments that exceed this length are too rare to be worth vectorizing.
_MAX_VECTORIZED_LENGTH = 512


@dataclass(frozen=True)
class Vocabulary:
    """Piece-to-id mapping and special token ids. Keys of ``pieces`` use plain spaces."""

    size: int
    pieces: dict[str, int]
    scores: list[float]
    byte_ids: list[int]
    unknown_id: int
    begin_id: int
    end_id: int


def read_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Read a local model file, by default :data:`MODEL_NAME` in ``$TOKENIZER_DIR``.

    The model must use byte fallback and prepend a space to the text, with no other normalization.
    Its pieces must consist of in-vocabulary characters and may contain only leading spaces.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = list(range(model.get_piece_size()))
    special_flags = map(
        any, zip(model.is_byte(ids), model.is_control(ids), model.is_unknown(ids))
    )
    pieces = {
        piece.replace(SPACE_MARKER, " "): piece_id
        for piece_id, piece, is_special in zip(
            ids, model.id_to_piece(ids), special_flags
        )
        if not is_special
    }
    byte_ids = model.piece_to_id([f"<0x{value:02X}>" for value in range(256)])
    probe = " ﬁ  Ａ\n"
    if (
        not all(model.is_byte(byte_ids))
        or any(model.is_unused(ids))
        or model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARKER)
        or any(" " in piece.lstrip(" ") for piece in pieces)
        or not pieces.keys() >= set("".join(pieces))
    ):
        raise ValueError(f"this kind of SentencePiece model is not supported: {path}")
    special_ids = model.unk_id(), model.bos_id(), model.eos_id()
    return Vocabulary(len(ids), pieces, model.get_score(ids), byte_ids, *special_ids)


class Automaton:
    """Vectorized matcher that finds all pieces ending at each character of a batch.

    States are piece suffixes, and the input is scanned backwards for the longest match. Following
    the suffix links in ``shorter`` gives the other matches, down to a single character and then -1;
    ``depths`` holds the length of that chain. Out-of-vocabulary characters match ``unknown_id``.
    """

    def __init__(self, pieces: Mapping[str, int], size: int, unknown_id: int):
        states, transitions = {"": 0}, []
        self.lengths = np.ones(size, np.int64)
        self.shorter = np.full(size, -1)
        self.depths = np.ones(size, np.int8)
        self.unknown_id = unknown_id
        for piece, piece_id in pieces.items():
            suffixes = [piece[start:] for start in reversed(range(len(piece)))]
            for suffix in suffixes:
                if suffix not in states:
                    transitions.append(
                        states[suffix[1:]] << _CODE_POINT_BITS | ord(suffix[0])
                    )
                    states[suffix] = len(transitions)
            matches = [-1, *(pieces[suffix] for suffix in suffixes if suffix in pieces)]
            self.lengths[piece_id], self.shorter[piece_id] = len(piece), matches[-2]
            self.depths[piece_id] = len(matches) - 1
        self._moves = pd.Index(np.array(transitions, np.int64))
        self._matches = np.array([pieces.get(suffix, -1) for suffix in states])

    def matches(self, piece_id: int) -> list[int]:
        """Return the ids of the given piece and all pieces that are its suffixes, longest first."""
        return (
            [piece_id, *self.matches(int(self.shorter[piece_id]))]
            if piece_id >= 0
            else []
        )

    def longest_matches(
        self, code_points: np.ndarray, offsets_in_word: np.ndarray
    ) -> np.ndarray:
        """Return the id of the longest piece ending at each character, within its word."""
        longest_ids = np.full(len(code_points), self.unknown_id)
        ends = np.arange(len(code_points))
        states = np.zeros(len(code_points), np.int64)
        depth = 0
        while len(ends):
            transitions = states << _CODE_POINT_BITS | code_points[ends - depth]
            states = self._moves.get_indexer(transitions) + 1
            matches = self._matches[states]
            matched = np.flatnonzero(matches >= 0)
            longest_ids[ends[matched]] = matches[matched]
            active = np.flatnonzero((states > 0) & (offsets_in_word[ends] > depth))
            ends = ends[active]
            states = states[active]
            depth = depth + 1
        return longest_ids


class Lattice:
    """The ``longest`` matches in a batch of words, split into *segments* that no match crosses.

    Segments are independent, so a pass over prefixes is vectorized across them. They are sorted
    longest first and span ``firsts`` to ``lasts`` inclusive; ``words`` holds their word indices.
    """

    def __init__(self, automaton: Automaton, words: pa.Array):
        self.data, self.byte_offsets = to_bytes(words)
        code_points = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_counts = pc.utf8_length(words.cast(pa.string())).to_numpy()
        self.longest = automaton.longest_matches(
            code_points, concat_ranges(0, char_counts)
        )

        positions = np.arange(len(code_points))
        match_starts = positions + 1 - automaton.lengths[self.longest]
        starts = np.flatnonzero(
            np.minimum.accumulate(match_starts[::-1])[::-1] == positions
        )
        lengths = np.diff(starts, append=len(code_points))
        order = np.argsort(-lengths, kind="stable")
        self.words = (
            np.searchsorted(lengths_to_offsets(char_counts), starts, "right") - 1
        )[order]
        self.firsts = starts[order]
        self.lasts = (starts + lengths - 1)[order]
        self._longer = (len(starts) - np.cumsum(np.bincount(lengths)))[:-1].tolist()

    def __len__(self) -> int:
        return len(self.longest)

    def prefixes(self, backwards: bool = False) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each vectorized prefix length and the last positions of those segment prefixes."""
        lengths = range(1, min(len(self._longer), _MAX_VECTORIZED_LENGTH) + 1)
        for length in reversed(lengths) if backwards else lengths:
            yield length, self.firsts[: self._longer[length - 1]] + (length - 1)

    def long_prefixes(self, backwards: bool = False) -> Iterator[tuple[int, int]]:
        """Yield (last position, longest match) for each prefix too long for :meth:`prefixes`."""
        starts = self.firsts + _MAX_VECTORIZED_LENGTH
        ends = concat_ranges(starts, np.maximum(self.lasts + 1 - starts, 0))[
            :: -1 if backwards else 1
        ]
        return zip(map(int, ends), map(int, self.longest[ends]))
