"""Cross-parse texts into the longest phrases that occur in a sample text (Ziv and Merhav, 1993)."""

from typing import NamedTuple

import numpy as np

from tickloom.llm.runs import lengths_to_offsets, offsets_to_run_ids, concat_ranges
from tickloom.llm.transitions import Transitions

_SEGMENT_BYTES = 1024
_WARMUPS_PER_SEGMENT = 8
_WALKS = 3


class SuffixAutomaton(NamedTuple):
    """An automaton whose paths from ``root`` match exactly the substrings of a sample. ``end`` has no outgoing edges."""

    transitions: Transitions
    root: int
    end: int

    @classmethod
    def of(cls, sample: bytes) -> "SuffixAutomaton":
        """Build the automaton for ``sample`` incrementally in linear time (Blumer et al., 1985)."""
        edges = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        last = 0
        for symbol in sample:
            node, last = last, len(edges)
            edges.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[node] + 1)
            while node >= 0 and symbol not in edges[node]:
                edges[node][symbol] = last
                node = suffix_links[node]
            if node < 0:
                continue
            target = suffix_links[last] = edges[node][symbol]
            if max_lengths[target] > max_lengths[node] + 1:
                clone = len(edges)
                edges.append(dict(edges[target]))
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[node] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while node >= 0 and edges[node].get(symbol) == target:
                    edges[node][symbol] = clone
                    node = suffix_links[node]
        transitions, states = Transitions.of(edges)
        return cls(transitions, int(states[0]), int(states[last]))

    def count_phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the phrases in the greedy parse of each text delimited by ``offsets``.

        A byte that is not in the sample counts as one phrase.

        Segments of all texts are parsed in a vectorized pass, each from an entry state estimated by a short warm-up.
        A segment is reparsed if the previous one ended in a different state, which is rare because greedy parses
        synchronize quickly. Only periodic texts may never converge; they fall back to a sequential parse.
        """
        lengths = np.diff(offsets)
        counts = -(-lengths // _SEGMENT_BYTES)
        text_ids = offsets_to_run_ids(lengths_to_offsets(counts))
        segment_indices = concat_ranges(np.zeros_like(counts), counts)
        starts = offsets[text_ids] + segment_indices * _SEGMENT_BYTES
        sizes = np.minimum(offsets[text_ids + 1] - starts, _SEGMENT_BYTES)
        entry_states, exit_states, segment_phrases = (
            np.full(len(text_ids), self.root, np.int32) for _ in range(3)
        )
        entry_states[segment_indices == 0], non_initial = self.end, np.flatnonzero(
            segment_indices
        )
        warmup = np.full(len(non_initial), _SEGMENT_BYTES // _WARMUPS_PER_SEGMENT)
        entry_states[non_initial], _ = self._walk(
            data, starts[non_initial] - warmup, warmup, entry_states[non_initial]
        )
        pending = np.arange(len(text_ids))
        for _ in range(_WALKS):
            pending = pending[np.argsort(-sizes[pending], kind="stable")]
            exit_states[pending], segment_phrases[pending] = self._walk(
                data, starts[pending], sizes[pending], entry_states[pending]
            )
            pending = np.flatnonzero(
                (segment_indices > 0) & (entry_states != np.roll(exit_states, 1))
            )
            entry_states[pending] = exit_states[pending - 1]
        phrase_counts = np.bincount(text_ids, segment_phrases, len(lengths)).astype(
            np.int64
        )
        for text_id in np.unique(text_ids[pending]):
            phrase_counts[text_id] = self._parse(
                data[offsets[text_id] : offsets[text_id + 1]].tobytes()
            )
        return phrase_counts

    def _restarts(self) -> np.ndarray:
        """Return, for each byte value, the state reached by starting a new phrase with it."""
        is_known, next_states = self.transitions.step(self.root, np.arange(256))
        return np.where(is_known, next_states, np.int32(self.end))

    def _parse(self, text: bytes) -> int:
        symbols, targets, restart_states = map(
            memoryview, (*self.transitions, self._restarts())
        )
        state, phrase_count = self.end, 0
        for symbol in text:
            if symbols[state + symbol] == symbol:
                state = targets[state + symbol]
            else:
                state = restart_states[symbol]
                phrase_count = phrase_count + 1
        return phrase_count

    def _walk(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        states: np.ndarray,
    ) -> tuple:
        """Return each segment's exit state and number of new phrases. ``sizes`` must be in descending order."""
        restart_states = self._restarts()
        match_counts = np.zeros(len(starts), np.int32)
        for step, num_active in enumerate(
            (-sizes).searchsorted(-np.arange(sizes.max(initial=0)))
        ):
            symbols = data[step:].take(starts[:num_active])
            is_match, next_states = self.transitions.step(states[:num_active], symbols)
            states[:num_active] = np.where(
                is_match, next_states, restart_states.take(symbols)
            )
            match_counts[:num_active] += is_match
        return states, sizes - match_counts
