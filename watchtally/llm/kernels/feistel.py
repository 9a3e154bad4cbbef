"""A keyed pseudorandom permutation of any size. Each position is computed independently, with no lookup table."""

import hashlib
from collections.abc import Callable

import numpy as np

from watchtally.llm.kernels.arrays import mix64

_ROUNDS = 8


class FeistelPermutation:
    """A permutation of ``0 .. size - 1`` using a Feistel network with cycle-walking (Black and Rogaway, 2002).

    The network permutes integers of an even bit width. It is reapplied to out-of-range results, fewer than
    four times on average, until they are in range. Suitable for shuffling, but not cryptographically secure.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._round_keys = np.frombuffer(
            hashlib.shake_256(key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(
            indices, lambda values: self._network(values, self._round_keys)
        )

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(
            positions, lambda values: self._network(values, self._round_keys[::-1])
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        mask = (1 << self._half_bits) - 1
        left = values >> self._half_bits
        right = values & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        return right << self._half_bits | left

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"Only numbers from 0 to {self._size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)
