"""A Bloom filter of bounded size that spares a join the rows without a partner."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_CELLS = 2**22
# Which six bits of a hash choose each of its bits within a cell.
_SHIFTS = (40, 46, 52, 58)


class BloomFilter(NamedTuple):
    """Each 64-bit hash sets a few bits of one 64-bit cell. Beyond 32 MB the filter only lets more through."""

    cells: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "BloomFilter":
        """The filter of the hashes in ``column``, built by an aggregation."""
        cells = np.zeros(
            min(2 ** (2 * rows.count()).bit_length(), _MAX_CELLS), np.int64
        )
        bits = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
                for shift in _SHIFTS
            )
        )
        numbers, values = (
            rows.groupBy(F.col(column).bitwiseAND(len(cells) - 1))
            .agg(F.bit_or(bits))
            .toArrow()
            .columns
        )
        cells[numbers.to_numpy()] = values.to_numpy()
        return cls(cells)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The positions of the signed ``hashes`` that may have been added; none that were is missed."""
        cells = self.cells.take(hashes & (len(self.cells) - 1))
        found = np.flatnonzero((cells >> ((hashes >> _SHIFTS[0]) & 63)) & 1)
        for shift in _SHIFTS[1:]:
            found = found[(cells[found] >> ((hashes[found] >> shift) & 63)) & 1 == 1]
        return found
