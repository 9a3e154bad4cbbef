"""Per-text repetition metrics based on duplicate lines and word n-grams."""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchtally.llm.kernels.arrays import (
    ROLLING_BASE,
    lengths_to_offsets,
    mix64,
    sum_by_group,
    text_slices,
)
from watchtally.llm.kernels.words import Words

# Characters typical of leftover markup and template syntax.
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3


def measure_repetition(
    top_ngram_sizes: Collection[int], dup_ngram_sizes: Collection[int], texts: pa.Array
) -> pa.Array:
    """Compute the counts and ratios documented in :func:`watchtally.llm.repetition.with_repetition_metrics`."""
    return pa.concat_arrays(
        [
            _compute_metrics(texts[rows], top_ngram_sizes, dup_ngram_sizes)
            for rows in text_slices(texts)
        ]
    )


def _compute_metrics(
    texts: pa.Array, top_ngram_sizes: Collection[int], dup_ngram_sizes: Collection[int]
) -> pa.Array:
    words = Words(texts)
    text_indices = words.owners()
    char_offsets = lengths_to_offsets(words.characters())
    word_chars = np.diff(char_offsets[words.first])
    n_lines, n_dup_lines, dup_line_chars = _line_counts(words.texts)
    divisor = np.maximum(word_chars, 1)

    top_shares, dup_shares = {}, {}
    for n, starts, ngram_ids in _find_duplicate_ngrams(
        words, max([_REPEAT_WINDOW, *top_ngram_sizes, *dup_ngram_sizes])
    ):
        if n == _REPEAT_WINDOW:
            ends = _ends_without_overlap(starts, n, text_indices[starts])
            n_repeat_words = sum_by_group(
                text_indices[starts], ends - starts, len(texts)
            )
        if n in dup_ngram_sizes:
            dup_starts = np.delete(starts, np.unique(ngram_ids, return_index=True)[1])
            covered_chars = (
                char_offsets[
                    _ends_without_overlap(dup_starts, n, text_indices[dup_starts])
                ]
                - char_offsets[dup_starts]
            )
            dup_shares[n] = (
                sum_by_group(text_indices[dup_starts], covered_chars, len(texts))
                / divisor
            )
        if n in top_ngram_sizes:
            top_shares[n] = (
                _top_ngram_coverage(
                    starts, ngram_ids, n, text_indices, char_offsets, len(texts)
                )
                / divisor
            )

    columns = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in words.texts],
            np.int64,
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "dup_line_share": n_dup_lines / np.maximum(n_lines, 1),
        "dup_line_char_share": dup_line_chars / divisor,
        **{f"top_{n}gram_share": top_shares[n] for n in top_ngram_sizes},
        **{f"dup_{n}gram_share": dup_shares[n] for n in dup_ngram_sizes},
    }
    return pa.record_batch(columns).to_struct_array()


def _find_duplicate_ngrams(
    words: Words, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each n from 2 to ``max_n``, yield n and the start positions and ids of n-grams repeated within a text.

    A polynomial rolling hash is extended by one word per iteration. An n-gram can repeat only if its first
    n - 1 words do, so each iteration checks only the duplicates found by the previous one.
    """
    text_indices = words.owners()
    word_hashes = mix64(
        (text_indices.astype(np.uint64) + 1) << 32 | words.ids().astype(np.uint64)
    )
    words_left = words.first[1:][text_indices] - np.arange(len(words))
    starts = np.arange(len(words))
    hashes = word_hashes
    for n in range(2, max_n + 1):
        in_bounds = words_left[starts] >= n
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * ROLLING_BASE + word_hashes[starts + n - 1]
        ngram_ids = pc.dictionary_encode(hashes).indices.to_numpy()
        is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_duplicate]
        hashes = hashes[is_duplicate]
        yield n, starts, ngram_ids[is_duplicate]


def _ends_without_overlap(starts: np.ndarray, n: int, groups: np.ndarray) -> np.ndarray:
    """Return n-gram end positions, clipped to the next start in the same group to avoid double-counting words."""
    ends = starts + n
    ends[:-1] = np.where(
        groups[1:] == groups[:-1], np.minimum(ends[:-1], starts[1:]), ends[:-1]
    )
    return ends


def _top_ngram_coverage(
    starts: np.ndarray,
    ngram_ids: np.ndarray,
    n: int,
    text_indices: np.ndarray,
    char_offsets: np.ndarray,
    n_texts: int,
) -> np.ndarray:
    """Return, per text, the maximum number of characters covered by the occurrences of a single duplicate n-gram."""
    order = np.argsort(ngram_ids, kind="stable")
    starts = starts[order]
    ngram_ids = ngram_ids[order]
    covered_chars = (
        char_offsets[_ends_without_overlap(starts, n, ngram_ids)] - char_offsets[starts]
    )
    max_coverage = np.zeros(n_texts)
    np.maximum.at(
        max_coverage,
        text_indices[starts],
        np.bincount(ngram_ids, covered_chars)[ngram_ids],
    )
    return max_coverage


def _line_counts(texts: list[bytes]) -> np.ndarray:
    """Count the non-blank lines, duplicate lines and word characters in duplicate lines for each text."""
    counts = np.zeros((3, len(texts)), np.int64)
    for row, text in enumerate(texts):
        seen, duplicates = set(), []
        for line in text.split(b"\n"):
            if line in seen:
                duplicates.append(line)
            elif line.strip():
                seen.add(line)
        dup_word_bytes = b"".join(b" ".join(duplicates).split())
        counts[:, row] = (
            len(seen) + len(duplicates),
            len(duplicates),
            len(dup_word_bytes.decode(errors="replace")),
        )
    return counts
