"""Pairwise moments of two blocks of time series with missing values, accumulated chunk by chunk."""

from typing import NamedTuple

import numpy as np

# A centred sum of squares below this fraction of the raw sum of squares has lost precision to cancellation.
_CANCELLATION_TOLERANCE = 1e-6
_PAIR_BATCH_SIZE = 2048


class Moments(NamedTuple):
    """Count, means and centred sums of products for each pair of left and right series, over their shared periods."""

    common: np.ndarray
    mean_x: np.ndarray
    mean_y: np.ndarray
    xx: np.ndarray
    yy: np.ndarray
    xy: np.ndarray

    @classmethod
    def of(cls, left: np.ndarray, right: np.ndarray) -> "Moments":
        """Compute moments from two series-by-period matrices using six matrix products. NaN marks missing values."""
        (x, mask_x), (y, mask_y) = (
            (np.nan_to_num(block), np.isfinite(block).astype(float))
            for block in (left, right)
        )
        common = mask_x @ mask_y.T
        sum_x = x @ mask_y.T
        sum_y = mask_x @ y.T
        sum_sq_x = x**2 @ mask_y.T
        sum_sq_y = mask_x @ (y**2).T
        count = np.maximum(common, 1)
        centred_sums = (
            sum_sq_x - sum_x**2 / count,
            sum_sq_y - sum_y**2 / count,
            x @ y.T - sum_x * sum_y / count,
        )
        moments = cls(common, sum_x / count, sum_y / count, *centred_sums)

        is_unstable = (moments.xx < _CANCELLATION_TOLERANCE * sum_sq_x) | (
            moments.yy < _CANCELLATION_TOLERANCE * sum_sq_y
        )
        unstable_pairs = np.argwhere(is_unstable & (common > 1))
        for start in range(0, len(unstable_pairs), _PAIR_BATCH_SIZE):
            left_indices, right_indices = unstable_pairs[
                start : start + _PAIR_BATCH_SIZE
            ].T
            for matrix, values in zip(
                moments, cls._of_pairs(left[left_indices], right[right_indices])
            ):
                matrix[left_indices, right_indices] = values
        return moments

    @classmethod
    def _of_pairs(cls, x: np.ndarray, y: np.ndarray) -> "Moments":
        """Compute row-wise moments from shifted values: accurate for near-constant series, exact for constant ones."""
        shared_values = np.where(np.isfinite(x + y), [x, y], np.nan)
        shift = np.nanmin(shared_values, axis=2, keepdims=True)
        shifted_mean = np.nanmean(shared_values - shift, axis=2, keepdims=True)
        dx, dy = shared_values - shift - shifted_mean
        return cls(
            np.isfinite(dx).sum(axis=1),
            *(shift + shifted_mean)[..., 0],
            *np.nansum([dx**2, dy**2, dx * dy], axis=2)
        )

    def merge(self, other: "Moments") -> "Moments":
        """Combine the moments of two disjoint sets of periods (Chan, Golub and LeVeque, 1979)."""
        common = self.common + other.common
        weight = other.common / np.maximum(common, 1)
        dx = other.mean_x - self.mean_x
        dy = other.mean_y - self.mean_y
        delta_products = (dx**2, dy**2, dx * dy)
        centred_sums = (
            sum_a + sum_b + self.common * weight * product
            for sum_a, sum_b, product in zip(self[3:], other[3:], delta_products)
        )
        return Moments(
            common, self.mean_x + weight * dx, self.mean_y + weight * dy, *centred_sums
        )

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation coefficients, with NaN where a series is constant."""
        scale = np.sqrt(self.xx * self.yy)
        return np.minimum(
            np.divide(self.xy, scale, out=np.full_like(scale, np.nan), where=scale > 0),
            1.0,
        )
