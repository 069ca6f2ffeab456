"""A size-bounded Bloom filter that prunes non-matching rows before a join's shuffle.

The filter is purely an optimization. Exceeding its capacity raises the false positive rate but does
not change the result of the downstream join.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At most 2 ** 22 64-bit cells. A hash's high bits select the cell, and the 6-bit fields at these
# shifts select the bits within it.
_MAX_CELL_BITS = 22
_PROBE_SHIFTS = (0, 6, 12, 18)


class BloomFilter:
    """Bloom filter over the 64-bit ``hash_col`` values of a materialized ``keys_df``."""

    def __init__(self, keys_df: DataFrame, hash_col: Column, bits_per_key: int = 16):
        target_cell_count = keys_df.count() * bits_per_key // 64
        self._cell_bits = min(max(target_cell_count.bit_length(), 1), _MAX_CELL_BITS)
        self._cells = keys_df.groupBy(self._cell(hash_col).alias("filter_cell")).agg(
            F.bit_or(_build_probe_mask(hash_col)).alias("filter_bits")
        )

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches without shuffling it."""
        all_bits_set = F.col("filter_bits").bitwiseAND(
            _build_probe_mask(hash_col)
        ) == _build_probe_mask(hash_col)
        might_contain = (self._cell(hash_col) == F.col("filter_cell")) & all_bits_set
        cells = F.broadcast(self._cells)
        return df.join(cells, might_contain, "left_semi"), df.join(
            cells, might_contain, "left_anti"
        )

    def as_array(self) -> np.ndarray:
        """Collect all cells into a dense array for ``probe_bloom_filter``."""
        populated_cells = self._cells.toArrow()
        cells = np.zeros(2**self._cell_bits, np.int64)
        cells[populated_cells["filter_cell"].to_numpy()] = populated_cells[
            "filter_bits"
        ].to_numpy()
        return cells

    def _cell(self, hash_col: Column) -> Column:
        return F.shiftrightunsigned(hash_col, 64 - self._cell_bits)


def probe_bloom_filter(hashes: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the indices of the unsigned hashes that the filter might contain."""
    signed_hashes = hashes.view(np.int64)
    cell_values = cells.take((hashes >> 65 - len(cells).bit_length()).view(np.int64))
    indices = np.flatnonzero(cell_values != 0)
    for shift in _PROBE_SHIFTS:
        indices = indices[
            cell_values[indices] >> (signed_hashes[indices] >> shift & 63) & 1 == 1
        ]
    return indices


def _build_probe_mask(hash_col: Column) -> Column:
    bit_positions = [
        F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in _PROBE_SHIFTS
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
        for pos in bit_positions
    ]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
