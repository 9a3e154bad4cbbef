"""Encode texts as hypervectors of their letter trigrams (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1, stored as packed bits. A trigram *binds* its letters by
rotating their vectors according to position and multiplying them. A text *bundles* its trigrams by summing them.
"""

import hashlib
import unicodedata
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchtally.llm.kernels.arrays import (
    code_points,
    decode_texts,
    lengths_to_offsets,
    split_batches,
    text_slices,
)

UNDETERMINED = "und"

_GAP = 0
_TEXTS_PER_BLOCK = 512
_TRIGRAMS_PER_BLOCK = 512
# Size limit for the group-by-trigram count matrix, in cells per input trigram.
_CELLS_PER_TRIGRAM = 8


def language_sums(
    n_languages: int, dimensions: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bundle a partition's texts into one ``vector`` per ``language`` id."""
    sums = np.zeros((n_languages, dimensions), np.int64)
    for batch in split_batches(batches):
        sums += bundle(
            decode_texts(batch["text"]),
            batch["language"].to_numpy(),
            n_languages,
            dimensions,
        )
    language_ids = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {
            "language": language_ids,
            "vector": pa.array(list(sums[language_ids]), pa.list_(pa.int64())),
        }
    )


def predict_languages(
    languages: Sequence[str], prototypes: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Return the language of each text's nearest prototype (``lang_pred``) and its cosine similarity (``score``)."""
    predictions, scores = [], []
    for row_slice in text_slices(texts):
        decoded = decode_texts(texts[row_slice])
        for start in range(0, len(decoded), _TEXTS_PER_BLOCK):
            block = decoded[start : start + _TEXTS_PER_BLOCK]
            for text, similarities in zip(
                block, _cosine_similarities(block, prototypes)
            ):
                can_classify = len(languages) > 0 and any(map(str.isalpha, text))
                predictions.append(
                    languages[similarities.argmax()] if can_classify else UNDETERMINED
                )
                scores.append(similarities.max() if can_classify else 0.0)
    # Round off floating-point noise: summation order depends on the other texts in the block.
    columns = {
        "lang_pred": pa.array(predictions, pa.string()),
        "score": np.clip(scores, 0.0, 1.0).round(9),
    }
    return pa.record_batch(columns).to_struct_array()


def _cosine_similarities(texts: Sequence[str], prototypes: np.ndarray) -> np.ndarray:
    text_vectors = bundle(
        texts, np.arange(len(texts)), len(texts), prototypes.shape[1]
    ).astype(np.float64)
    return (
        text_vectors
        @ prototypes.T
        / np.maximum(np.linalg.norm(text_vectors, axis=1, keepdims=True), 1)
    )


def letter_vector(letter: str, dimensions: int) -> np.ndarray:
    """Hash a letter from any script to a deterministic bit-packed vector. A set bit represents -1."""
    return np.frombuffer(
        hashlib.shake_128(letter.encode()).digest(dimensions // 8), np.uint8
    )


def bundle(
    texts: Sequence[str], group_ids: np.ndarray, n_groups: int, dimensions: int
) -> np.ndarray:
    """Sum the trigram vectors of the texts in each group.

    Texts are lowercased and space-padded. Runs of characters other than letters and marks collapse to one space.
    """
    padded = [f" {text.lower()} " for text in texts]
    offsets = lengths_to_offsets([len(text) for text in padded])
    alphabet, symbols = _build_alphabet(code_points("".join(padded)))
    keep_mask = symbols != _GAP
    keep_mask[1:] |= symbols[:-1] != _GAP
    keep_mask[offsets[:-1]] = True
    symbols = symbols[keep_mask]
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))[
        keep_mask
    ]

    is_within_text = text_ids[:-2] == text_ids[2:]
    trigrams = (symbols[:-2].astype(np.int64) * len(alphabet) + symbols[1:-1]) * len(
        alphabet
    ) + symbols[2:]
    letter_vectors = np.array(
        [letter_vector(letter, dimensions) for letter in alphabet]
    )
    rotated = [np.roll(letter_vectors, shift, axis=1) for shift in (2, 1, 0)]
    return _sum_trigram_vectors(
        trigrams[is_within_text],
        group_ids[text_ids[2:][is_within_text]],
        n_groups,
        rotated,
    )


def _build_alphabet(char_codes: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Return the alphabet (a space, then the observed letters) and each character's index in it."""
    distinct_codes = np.flatnonzero(np.bincount(char_codes))
    letters = [
        code for code in distinct_codes if unicodedata.category(chr(code))[0] in "LM"
    ]
    code_to_index = np.full(distinct_codes[-1] + 1, _GAP, np.int32)
    code_to_index[letters] = np.arange(1, len(letters) + 1)
    return [" ", *map(chr, letters)], code_to_index[char_codes]


def _sum_trigram_vectors(
    trigrams: np.ndarray,
    group_ids: np.ndarray,
    n_groups: int,
    rotated: list[np.ndarray],
) -> np.ndarray:
    """Bind each distinct trigram once, then sum the vectors per group by multiplying with a count matrix.

    If the matrix would be too sparse, as in scripts with thousands of letters, recursively split the groups in half.
    """
    encoded = pc.dictionary_encode(trigrams)
    distinct = encoded.dictionary.to_numpy()
    if n_groups * len(distinct) > _CELLS_PER_TRIGRAM * len(trigrams):
        mid = n_groups // 2
        is_left = group_ids < mid
        left_sums = _sum_trigram_vectors(
            trigrams[is_left], group_ids[is_left], mid, rotated
        )
        return np.vstack(
            [
                left_sums,
                _sum_trigram_vectors(
                    trigrams[~is_left],
                    group_ids[~is_left] - mid,
                    n_groups - mid,
                    rotated,
                ),
            ]
        )

    flat_indices = (
        group_ids.astype(np.int64) * len(distinct) + encoded.indices.to_numpy()
    )
    counts = np.bincount(flat_indices, minlength=n_groups * len(distinct)).reshape(
        n_groups, len(distinct)
    )
    exact_dtype = np.float32 if len(trigrams) < 2**24 else np.float64
    n_letters, packed_width = rotated[0].shape
    negative_counts = np.zeros((n_groups, packed_width * 8), exact_dtype)
    for start in range(0, len(distinct), _TRIGRAMS_PER_BLOCK):
        block = slice(start, start + _TRIGRAMS_PER_BLOCK)
        first, second, third = np.unravel_index(distinct[block], (n_letters,) * 3)
        trigram_bits = np.unpackbits(
            rotated[0][first] ^ rotated[1][second] ^ rotated[2][third], axis=1
        )
        negative_counts += counts[:, block].astype(exact_dtype) @ trigram_bits.astype(
            exact_dtype
        )
    return counts.sum(axis=1, keepdims=True) - 2 * negative_counts.astype(np.int64)
