"""Word tokenization on ASCII whitespace, and 64-bit word hashing."""

import numpy as np
import pyarrow as pa

from touchline.llm.arrays import (
    SPLITMIX_GAMMA,
    add_affixes,
    from_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_bytes,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SPACE = 0x20


class WordSpans:
    """Word byte ranges (``starts`` to ``ends``) for a batch of texts, with per-text ``offsets``."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = to_bytes(add_affixes(texts, after=" "))
        self.data = np.concatenate([data, np.full(8, SPACE, np.uint8)])
        in_word = (self.data != SPACE) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its 8-byte blocks."""
        lengths = self.ends - self.starts
        hashes = self._block_hashes(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        num_blocks = (lengths[long_idx] - 1) // 8
        starts = np.repeat(self.starts[long_idx], num_blocks) + 8 * concat_ranges(
            1, num_blocks
        )
        tail_hashes = self._block_hashes(
            starts, np.repeat(self.ends[long_idx], num_blocks) - starts
        )
        hashes[long_idx] = mix64(
            hashes[long_idx]
            + np.add.reduceat(tail_hashes, lengths_to_offsets(num_blocks)[:-1])
        )
        return hashes

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Join the words selected by ``keep_mask`` with single spaces, one string per text."""
        starts = self.starts[keep_mask]
        ends = self.ends[keep_mask]
        offsets = lengths_to_offsets(keep_mask)[self.offsets]
        buffer = self.data.copy()
        buffer[ends] = SPACE
        ends += 1
        ends[offsets[1:][np.diff(offsets) > 0] - 1] -= 1
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(buffer)
        )
        byte_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
        return from_bytes(
            buffer[byte_mask], lengths_to_offsets(ends - starts)[offsets]
        ).view(pa.string())

    def _block_hashes(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes from each start with the number of bytes left in the word."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)[starts]
        remaining = remaining.view(np.uint64)
        blocks <<= 64 - 8 * np.minimum(remaining, 8)
        return mix64(blocks + remaining * SPLITMIX_GAMMA)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-word window at each position by recursively combining its two halves."""
    if length == 1:
        return hashes
    half_hashes = window_hashes(hashes, (length + 1) // 2)
    return mix64(half_hashes * SPLITMIX_GAMMA + np.roll(half_hashes, -(length // 2)))
