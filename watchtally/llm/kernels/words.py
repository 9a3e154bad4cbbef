"""Vectorised word splitting for batches of texts. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from watchtally.llm.kernels.arrays import (
    split_at_offsets,
    lengths_to_offsets,
    texts_to_bytes,
    mix64,
)

_SPACE = ord(" ")


class Words:
    """The words of a batch, indexed across all texts: text ``t`` spans word indices ``[first[t], first[t + 1])``."""

    def __init__(self, texts: pa.Array):
        self.texts = texts_to_bytes(texts)
        self._text_offsets = lengths_to_offsets([len(text) + 1 for text in self.texts])
        raw = np.frombuffer(b" ".join([*self.texts, b""]), np.uint8)
        in_word = (raw != _SPACE) & ((raw < ord("\t")) | (raw > ord("\r")))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self._raw_begins = boundaries[::2]
        raw_ends = boundaries[1::2]

        # Store each word with a single trailing space so that equal word sequences have identical bytes.
        normalised = raw.copy()
        normalised[raw_ends] = _SPACE
        in_word[raw_ends] = True
        self._data = normalised[in_word].tobytes()
        self._offsets = lengths_to_offsets(raw_ends - self._raw_begins + 1)
        self.first = np.searchsorted(self._raw_begins, self._text_offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self._raw_begins)

    def owners(self) -> np.ndarray:
        """Return the text index of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def characters(self) -> np.ndarray:
        """Return the number of code points in each word."""
        continuation_bytes = np.flatnonzero(
            np.frombuffer(self._data, np.uint8) >> 6 == 0b10
        )
        word_indices = (
            np.searchsorted(self._offsets, continuation_bytes, side="right") - 1
        )
        return (
            np.diff(self._offsets) - 1 - np.bincount(word_indices, minlength=len(self))
        )

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based ids, which are only valid within this batch."""
        return (
            split_at_offsets(self._data, self._offsets)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )

    def hashes(self) -> np.ndarray:
        """Hash each word's length and its first and last eight bytes. The result is deterministic across tasks."""
        byte_windows = np.ndarray(
            len(self._data) + 1, "<u8", self._data + bytes(8), strides=1
        )
        lengths = np.diff(self._offsets) - 1
        hash_inputs = byte_windows[self._offsets[:-1]] << (
            8 * np.maximum(8 - lengths, 0)
        ).view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        hash_inputs[long_words] ^= mix64(
            byte_windows[self._offsets[long_words + 1] - 9]
        )
        return mix64(hash_inputs + lengths.view(np.uint64))

    def joined(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Join the words in each range with single spaces. Ranges must be non-empty."""
        data = self._data
        return [
            data[a:b]
            for a, b in zip(
                self._offsets[starts].tolist(), (self._offsets[ends] - 1).tolist()
            )
        ]

    def digests(self, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
        """Return the XXH64 digest of each :meth:`joined` range of words."""
        return np.array(
            [xxh64_intdigest(words, seed) for words in self.joined(starts, ends)],
            np.uint64,
        )

    def byte_position(self, text_index: int, word_index: int) -> int:
        """Convert a word index within a text to a byte offset in it. One past the last word gives the text's length."""
        if word_index == self.counts[text_index]:
            return len(self.texts[text_index])
        return int(
            self._raw_begins[self.first[text_index] + word_index]
            - self._text_offsets[text_index]
        )
