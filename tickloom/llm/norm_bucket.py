"""Exact inner-product search within a bucket of vectors with similar norms (Teflioudi, Gemulla and Mykytiuk, 2015)."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

_QUERIES_PER_PRODUCT = 256
_FOCUS_COORDINATES = 4
# Scoring one candidate by random access costs about as much as this many rows of a matrix product.
_SCATTER_COST = 30
# Widen bounds by this much so that floating-point error never prunes a true match.
_TOLERANCE = 1e-6

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class NormBucket:
    """Integer vectors sorted by descending norm, with a coordinate index built only when a query could benefit."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-norms, kind="stable")
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._norms = norms[order]

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int
    ) -> Iterator[Matches]:
        """Yield query ids, vector ids and scores for the top ``k`` matches per query, excluding self-matches.

        ``floors`` holds each query's minimum score, which implies a minimum cosine similarity (the local threshold).
        A low threshold only prunes vectors by norm. A high one also bounds each coordinate of a candidate's unit
        vector. Each query uses the cheaper pruning strategy.
        """
        norms = np.linalg.norm(queries, axis=1)
        max_scores = norms * self._norms[0]
        exact_dtype = np.float64 if max_scores.max() < 2**52 else np.int64
        vectors = self._vectors.astype(exact_dtype)
        queries = queries.astype(exact_dtype)
        min_cos = (
            np.divide(
                floors,
                max_scores,
                out=np.full(len(queries), -1.0),
                where=(floors > 0) & (max_scores > 0),
            )
            - _TOLERANCE
        )
        n_candidates = (-self._norms).searchsorted(
            -min_cos * self._norms[0], side="right"
        )

        prune_by_norm = np.ones(len(queries), bool)
        # Try coordinate pruning only when an interval excludes 0, which makes it selective enough.
        max_coord = np.abs(queries).max(axis=1, initial=0) / np.maximum(norms, 1)
        for i in np.flatnonzero(
            (min_cos > 0) & (min_cos**2 + max_coord**2 > 1) & (n_candidates > 0)
        ):
            rows = self._aligned(
                queries[i] / norms[i], min_cos[i], n_candidates[i] / _SCATTER_COST
            )
            if rows is not None:
                prune_by_norm[i], query_idx = False, [i]
                yield _best(
                    query_ids[query_idx],
                    self._ids[rows],
                    queries[query_idx] @ vectors[rows].T,
                    floors[query_idx],
                    k,
                )

        remaining = np.flatnonzero(prune_by_norm)[
            np.argsort(n_candidates[prune_by_norm], kind="stable")
        ]
        for start in range(0, len(remaining), _QUERIES_PER_PRODUCT):
            batch_idx = remaining[start : start + _QUERIES_PER_PRODUCT]
            rows = slice(n_candidates[batch_idx[-1]])
            yield _best(
                query_ids[batch_idx],
                self._ids[rows],
                queries[batch_idx] @ vectors[rows].T,
                floors[batch_idx],
                k,
            )

    @cached_property
    def _coordinate_index(self) -> tuple[np.ndarray, np.ndarray]:
        """The transposed unit vectors (one row per coordinate) and the sort indices of each row."""
        directions = np.ascontiguousarray(
            (self._vectors / np.maximum(self._norms, 1)[:, None]).T
        )
        return directions, directions.argsort(axis=1)

    def _aligned(
        self, direction: np.ndarray, min_cos: float, max_scan_rows: float
    ) -> np.ndarray | None:
        """Return rows whose focus coordinates are feasible for ``min_cos``, or None if the scan exceeds ``max_scan_rows``."""
        directions, order = self._coordinate_index
        focus_axes = np.argsort(-np.abs(direction))[:_FOCUS_COORDINATES]
        angles = np.arccos(np.clip(direction[focus_axes], -1, 1))
        max_angle = np.arccos(min(min_cos, 1))
        lower_bounds = np.cos(np.minimum(angles + max_angle, np.pi)) - _TOLERANCE
        upper_bounds = np.cos(np.maximum(angles - max_angle, 0)) + _TOLERANCE
        rows_per_axis = [
            order[axis][
                slice(*directions[axis].searchsorted(interval, sorter=order[axis]))
            ]
            for axis, *interval in zip(focus_axes, lower_bounds, upper_bounds)
        ]
        rows = min(rows_per_axis, key=len)
        if len(rows) > max_scan_rows:
            return None
        values = directions[np.ix_(focus_axes, rows)].T
        return rows[((lower_bounds <= values) & (values <= upper_bounds)).all(axis=1)]


def _best(
    query_ids: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    floors: np.ndarray,
    k: int,
) -> Matches:
    """Return each query's top ``k`` non-self matches that meet its minimum score, breaking ties by smaller id."""
    if scores.shape[1] > k:
        floors = np.maximum(floors, np.partition(scores, -k - 1, axis=1)[:, -k - 1])
    query_idx, vec_idx = np.nonzero(scores >= floors[:, None])
    not_self = query_ids[query_idx] != ids[vec_idx]
    query_idx = query_idx[not_self]
    vec_idx = vec_idx[not_self]
    order = np.lexsort((ids[vec_idx], -scores[query_idx, vec_idx], query_idx))
    top_k = order[np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < k]
    return (
        query_ids[query_idx[top_k]],
        ids[vec_idx[top_k]],
        scores[query_idx[top_k], vec_idx[top_k]].astype(np.int64),
    )
