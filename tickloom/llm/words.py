"""Vectorized tokenization and word n-gram hashing over flat arrays, without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickloom.llm.runs import (
    lengths_to_offsets,
    to_binary_array,
    concat_ranges,
    flatten_text_bytes,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOWER_CASE = bytes(range(256)).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit ``values``."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words(NamedTuple):
    """A tokenized batch of texts: concatenated word bytes, byte offsets per word and word offsets per text."""

    letters: bytes
    word_bounds: np.ndarray
    text_bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.text_bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(self.letters, self.word_bounds)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.text_bounds[1:], self.counts()) - np.arange(
            self.text_bounds[-1]
        )

    def packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack each byte range given by ``starts`` and ``lengths`` into a uint64, truncating to eight bytes."""
        sliding_windows = np.ndarray(
            len(self.letters), "<u8", self.letters + bytes(8), strides=(1,)
        )
        return sliding_windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        starts = self.word_bounds[:-1]
        lengths = np.diff(self.word_bounds)
        hashes = mix64(
            self.packed(starts, lengths) + lengths.view(np.uint64) * _ODD_MULTIPLIER
        )
        long_ids = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_ids] - 1) // 8
        word_ids = np.repeat(long_ids, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_blocks = self.packed(
            starts[word_ids] + offsets, lengths[word_ids] - offsets
        )
        np.add.at(hashes, word_ids, mix64(mix64(tail_blocks) + offsets.view(np.uint64)))
        return hashes


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split ``texts`` into words on ASCII ``separators``, lowercasing ASCII letters only."""
    data, offsets = flatten_text_bytes(texts)
    data = data.tobytes()
    in_word = np.frombuffer(data.translate(_separator_mask_table(separators)), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return Words(
        data.translate(_LOWER_CASE, separators),
        lengths_to_offsets(ends + 1 - starts),
        starts.searchsorted(offsets),
    )


def _separator_mask_table(separators: bytes) -> bytes:
    """Build a translation table that maps separators to 0 and all other bytes to 1."""
    table = np.ones(256, np.uint8)
    table[np.frombuffer(separators, np.uint8)] = 0
    return table.tobytes()


def shingle_hashes(
    word_hashes: np.ndarray, remaining: np.ndarray, size: int
) -> np.ndarray:
    """Hash the ``size``-word shingle starting at each word, truncated to the ``remaining`` words in its text."""
    hashes = word_hashes.copy()
    for offset, multiplier in enumerate(
        np.cumprod(np.full(size - 1, _ODD_MULTIPLIER)), 1
    ):
        hashes[:-offset] += (
            word_hashes[offset:] * multiplier * (remaining[:-offset] > offset)
        )
    return mix64(hashes)
