"""MinHash signatures and exact overlap counts for sets of word n-grams (shingles)."""

import math
from typing import NamedTuple

import numpy as np

from tickloom.llm.runs import lengths_to_offsets, offsets_to_run_ids
from tickloom.llm.words import Words, mix64, shingle_hashes

_COLUMNS_PER_PRODUCT = 4096


class Banding(NamedTuple):
    """LSH banding parameters. Two sets are a candidate pair if they match on all ``rows`` of any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


class ShingleSets(NamedTuple):
    """The concatenated n-gram hashes of a batch of texts, including duplicates, and the offsets of each text."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, words: Words, word_hashes: np.ndarray, shingle_size: int
    ) -> "ShingleSets":
        """Build the shingle sets. A text shorter than ``shingle_size`` words, even an empty one, is a single n-gram."""
        remaining = words.remaining()
        n_words = words.counts()
        is_start = remaining >= np.repeat(np.minimum(n_words, shingle_size), n_words)
        n_shingles = np.maximum(n_words - shingle_size + 1, 1)
        hashes = np.zeros(n_shingles.sum(), np.uint64)
        hashes[np.repeat(n_words > 0, n_shingles)] = shingle_hashes(
            word_hashes, remaining, shingle_size
        )[is_start]
        return cls(hashes, lengths_to_offsets(n_shingles))

    def band_hashes(self, banding: Banding) -> np.ndarray:
        """Return one hash per text and band, combining the band index with its MinHash values."""
        multipliers = (
            mix64(np.arange(1, math.prod(banding) + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        values = self.hashes.astype(np.uint32)
        permuted = np.empty_like(values)
        signatures = np.stack(
            [
                np.minimum.reduceat(
                    np.multiply(values, factor, out=permuted), self.bounds[:-1]
                )
                for factor in multipliers
            ]
        )
        bands = mix64(np.arange(1, banding.bands + 1, dtype=np.uint64))[:, None]
        for row in signatures.reshape(banding.rows, banding.bands, -1):
            bands = mix64(bands + row)
        return bands.T.astype(np.int64)

    def overlaps(self, left: slice, right: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes between the ``left`` and ``right`` sets.

        Intersections are computed as a product of incidence matrices, restricted to n-grams that occur more than once.
        """
        n_texts = len(self.bounds) - 1
        order = np.argsort(self.hashes)
        sorted_hashes = self.hashes[order]
        text_ids = offsets_to_run_ids(self.bounds)[order]
        is_duplicate = np.concatenate(
            ([False], sorted_hashes[1:] == sorted_hashes[:-1], [False])
        )
        is_shared = is_duplicate[:-1] | is_duplicate[1:]
        set_sizes = np.bincount(text_ids[~is_shared], minlength=n_texts)
        text_ids = text_ids[is_shared]
        column_ids = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

        intersection = np.zeros((n_texts, n_texts), np.int64)[left, right]
        chunk_ids, column_ids = np.divmod(column_ids, _COLUMNS_PER_PRODUCT)
        split_points = np.flatnonzero(np.diff(chunk_ids)) + 1
        for rows, columns in zip(
            np.split(text_ids, split_points), np.split(column_ids, split_points)
        ):
            incidence = np.zeros((n_texts, columns.max(initial=0) + 1), np.float32)
            incidence[rows, columns] = 1
            set_sizes += incidence.sum(axis=1).astype(np.int64)
            intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
        return intersection, set_sizes[left, None] + set_sizes[right] - intersection
