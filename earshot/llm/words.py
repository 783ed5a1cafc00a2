"""Vectorized word tokenization and hashing, without allocating a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.llm.arrays import GOLDEN_GAMMA, mix64, offsets, concat_ranges, segment_sums

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """A batch of texts split into words, indexed across the batch. Null texts have no words.

    Word i is ``data[starts[i]:ends[i]]``. Text t spans word indices ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        # Pad the buffer so that an eight-byte read from any word start stays in bounds.
        self.data = b"".join([*delimited.to_pylist(), b" " * 8])
        codes = np.frombuffer(self.data, np.uint8)
        in_word = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(
            self.starts, offsets(pc.binary_length(delimited).to_numpy())
        )
        self.counts = np.diff(self.bounds)

    def passage(self, start: int, end: int) -> bytes:
        """Return the text from word ``start`` (inclusive) to word ``end`` (exclusive)."""
        return self.data[self.starts[start] : self.ends[end - 1]]

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed over all its bytes."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(self._eight_bytes(self.starts, lengths))
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, extra_chunks)
        byte_offsets = 8 * concat_ranges(1, extra_chunks)
        chunks = mix64(
            self._eight_bytes(
                self.starts[word_ids] + byte_offsets, lengths[word_ids] - byte_offsets
            )
        )
        hashes[long_words] += segment_sums(
            mix64(chunks + byte_offsets.view(np.uint64)), offsets(extra_chunks)
        )
        return hashes

    def _eight_bytes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]

    def window_counts(self, length: int) -> np.ndarray:
        return np.maximum(self.counts - length + 1, 0)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``length`` words within each text."""
        hashes, hashed_length = self.hashes, 1
        while hashed_length < length:
            step = min(hashed_length, length - hashed_length)
            hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
            hashed_length += step
        window_starts = concat_ranges(self.bounds[:-1], self.window_counts(length))
        return window_starts, hashes[window_starts]
