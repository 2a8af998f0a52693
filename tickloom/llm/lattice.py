"""Segmentation lattices for words over an existing subword vocabulary (Kudo, 2018)."""

from collections.abc import Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tickloom.llm.runs import (
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    flatten_text_bytes,
)
from tickloom.llm.transitions import Transitions

# This byte never occurs in UTF-8. It terminates each word so that no piece matches across a word boundary.
_SENTINEL_BYTE = 0xFF


class Vocabulary(NamedTuple):
    """A byte-level trie of subword pieces, with the piece ending at each state and each piece's natural log weight."""

    symbols: np.ndarray
    targets: np.ndarray
    root: int
    piece_of_state: np.ndarray
    log_weights: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary from piece ``weights``, normalized to sum to 1. A space marks the start of a word."""
        edges, terminal_nodes = [{}], []
        for piece in weights:
            node = 0
            for symbol in piece:
                node = edges[node].setdefault(symbol, len(edges))
                if node == len(edges):
                    edges.append({})
            terminal_nodes.append(node)
        trie, states = Transitions.of(edges)
        piece_of_state = np.full(len(trie.targets), -1, np.int32)
        piece_of_state[states[terminal_nodes]] = np.arange(len(weights))
        raw_weights = np.array(list(weights.values()))
        return cls(
            *trie,
            int(states[0]),
            piece_of_state,
            np.log(raw_weights / raw_weights.sum())
        )

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load pieces and scores from a SentencePiece model, adding byte fallback so any text can be segmented.

        Unigram model scores are log probabilities. BPE model scores are negated merge ranks, which are
        detected by being whole numbers and converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        weights = (
            1 / (1 + np.minimum(-scores, len(ids)))
            if (scores == scores.round()).all()
            else np.exp(scores)
        )
        pieces = (
            model.id_to_piece(piece_id)
            .replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
            .encode()
            for piece_id in ids
        )
        subword_weights = {
            piece: weight
            for piece, weight in zip(pieces, weights)
            if b" " not in piece[1:]
        }
        return cls.of(
            {bytes([code]): weights.min() for code in range(_SENTINEL_BYTE)}
            | subword_weights
        )


class Lattice:
    """A segmentation lattice for a batch of words, with nodes at byte boundaries and one edge per piece occurrence.

    A node that no piece spans is a cut point: every path passes through it. The lattice is split at these nodes
    into independent sections, so even a long text without spaces needs few steps.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = flatten_text_bytes(words)
        word_offsets = lengths_to_offsets(np.diff(offsets) + 2)
        padded = np.full(word_offsets[-1], _SENTINEL_BYTE, np.uint8)
        padded[word_offsets[:-1]] = ord(" ")
        padded[concat_ranges(word_offsets[:-1] + 1, np.diff(offsets))] = data
        source, target, self._piece = map(
            np.concatenate, zip(*_find_piece_occurrences(padded, vocabulary))
        )

        span_starts, span_ends = (
            np.bincount(nodes, minlength=len(padded)) for nodes in (source + 1, target)
        )
        is_cut = np.cumsum(span_starts - span_ends) == 0
        cut_points = np.flatnonzero(is_cut)
        self._section = (np.cumsum(is_cut) - 1)[source]
        self._word = offsets_to_run_ids(word_offsets)[cut_points[:-1]]
        # Offset node IDs by the section index so that adjacent sections share no nodes.
        self._source, self._target = source + self._section, target + self._section
        self._firsts = cut_points[:-1] + np.arange(len(cut_points) - 1)
        self._lasts = self._firsts + np.diff(cut_points) * (
            padded[cut_points[:-1]] != _SENTINEL_BYTE
        )
        self._log_weights = vocabulary.log_weights

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over its segmentations."""
        return np.bincount(
            self._word,
            self._sweep(self._firsts, self._source, self._target)[self._lasts],
        )

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute each piece's expected count given ``word_counts``, using the forward-backward algorithm."""
        forward = self._sweep(self._firsts, self._source, self._target)
        backward = self._sweep(self._lasts, self._target, self._source)
        edge_log_probs = (
            forward[self._source]
            + self._log_weights[self._piece]
            + backward[self._target]
        )
        posterior = np.exp(edge_log_probs - forward[self._lasts][self._section])
        return np.bincount(
            self._piece,
            posterior * word_counts[self._word][self._section],
            len(self._log_weights),
        )

    def _sweep(
        self, origins: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute, in log space, the total weight of all paths to each node from its section's origin.

        Each step processes the edges whose source is at the same distance from the origin, vectorized across sections.
        """
        distance = np.abs(sources - origins[self._section])
        order = np.argsort(
            distance.astype(np.min_scalar_type(distance.max())), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        log_weights = self._log_weights[self._piece[order]]
        log_totals = np.full(self._lasts[-1] + 1, -np.inf)
        log_totals[origins] = 0
        for edges in starmap(
            slice, pairwise(lengths_to_offsets(np.bincount(distance)).tolist())
        ):
            nodes = targets[edges]
            log_totals[nodes] = np.logaddexp(
                log_totals[nodes], log_totals[sources[edges]] + log_weights[edges]
            )
        return log_totals


def _find_piece_occurrences(
    data: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Traverse the trie from all byte offsets at once, yielding (starts, ends, piece IDs) for each match length."""
    trie = Transitions(vocabulary.symbols, vocabulary.targets)
    starts = np.arange(len(data))
    states = np.full(len(data), vocabulary.root, np.int32)
    length = 0
    while len(starts):
        has_transition, states = trie.step(states, data[length:][starts])
        starts = starts[has_transition]
        states = states[has_transition]
        length = length + 1
        piece_ids = vocabulary.piece_of_state[states]
        matches = np.flatnonzero(piece_ids >= 0)
        yield starts[matches], starts[matches] + length, piece_ids[matches]
