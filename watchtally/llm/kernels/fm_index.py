"""A compressed full-text index over sequences of integers (Ferragina and Manzini, 2000)."""

import numpy as np

from watchtally.llm.kernels.arrays import lengths_to_offsets

SEPARATOR = 0


class WaveletTree:
    """Stores a sequence as one bit vector per symbol bit, in the pointer-free wavelet matrix layout.

    Uses 1.5 bits per symbol per level, including the precomputed counts for rank queries.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            blocks = np.packbits(
                np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
            ).view("<u8")
            block_ranks = lengths_to_offsets(np.bitwise_count(blocks)).astype(np.uint32)
            self._levels.append((blocks, block_ranks, len(bits) - int(block_ranks[-1])))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))

    @property
    def nbytes(self) -> int:
        return sum(
            blocks.nbytes + block_ranks.nbytes
            for blocks, block_ranks, _ in self._levels
        )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position, plus all occurrences of smaller symbols.

        Levels run from the least to the most significant bit, so traversing them amounts to an LSD radix sort.
        """
        for level, (blocks, block_ranks, n_zeros) in enumerate(self._levels):
            block_ids = positions >> 6
            prefix_mask = (
                np.uint64(1) << (positions & 63).view(np.uint64)
            ) - np.uint64(1)
            n_ones = block_ranks[block_ids] + np.bitwise_count(
                blocks[block_ids] & prefix_mask
            )
            positions = np.where(
                symbols >> level & 1, n_ones + np.int64(n_zeros), positions - n_ones
            )
        return positions


class FMIndex:
    """Counts pattern occurrences in a collection of texts without storing the original texts.

    ``symbols`` holds the texts encoded as positive integers, each text terminated by ``SEPARATOR``.
    """

    def __init__(self, symbols: np.ndarray):
        self._size = len(symbols)
        self.transform = WaveletTree(symbols[_build_suffix_array(symbols) - 1])

    def matching_statistics(
        self,
        query: np.ndarray,
        ends: np.ndarray,
        min_counts: np.ndarray,
        max_length: int,
    ) -> np.ndarray:
        """For each end, return the length of the longest suffix of ``query[:end]`` with at least ``min_counts`` matches.

        Backward search narrows a suffix array interval by one symbol per step, vectorised over all ends.
        It stops at a separator or after ``max_length`` symbols. The query must also end with a separator.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        bounds = np.repeat([[0], [self._size]], len(ends), axis=1)
        for length in range(1, max_length + 1):
            symbols = query[ends[active] - length]
            bounds = self.transform.sorted_rank(symbols, bounds)
            is_match = (bounds[1] - bounds[0] >= min_counts[active]) & (
                symbols != SEPARATOR
            )
            active = active[is_match]
            bounds = bounds.compress(is_match, axis=1)
            if not len(active):
                break
            lengths[active] = length
        return lengths


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Separators get distinct ranks, so comparisons stop at text boundaries."""
    is_separator = symbols == SEPARATOR
    ranks = np.where(
        is_separator, np.cumsum(is_separator) - 1, symbols + is_separator.sum()
    )
    prefix_length = 1
    while True:
        keys = ranks << 32
        keys[:-prefix_length] |= ranks[prefix_length:]
        order = np.argsort(keys)
        is_new_rank = np.diff(keys[order]) != 0
        if is_new_rank.all():
            return order
        ranks[order] = lengths_to_offsets(is_new_rank)
        prefix_length *= 2
