"""SimHash fingerprints of texts (Charikar, 2002)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchtally.llm.kernels.arrays import ranges, text_slices
from watchtally.llm.kernels.words import Words

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def fingerprint_texts(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Compute the SimHash ``fingerprint`` of each text as a signed 64-bit integer."""
    fingerprints = [
        _compute_fingerprints(Words(pc.ascii_lower(texts[rows])), shingle_words)
        for rows in text_slices(texts)
    ]
    return pa.record_batch(
        {"fingerprint": np.concatenate(fingerprints)}
    ).to_struct_array()


def _compute_fingerprints(words: Words, shingle_words: int) -> np.ndarray:
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts, text_indices = ranges(words.first[:-1], words.first[:-1] + n_shingles)
    hashes = words.digests(
        starts, np.minimum(starts + shingle_words, words.first[1:][text_indices]), _SEED
    )

    # A histogram of each byte's values gives the votes for eight bits at once.
    bin_offsets = text_indices * 256
    fingerprint_bytes = []
    for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T:
        votes = (
            np.bincount(bin_offsets + byte, minlength=256 * len(n_shingles)).reshape(
                -1, 256
            )
            @ _BYTE_TO_BITS
        )
        fingerprint_bytes.append(np.packbits(2 * votes > n_shingles[:, None], axis=1))
    return np.hstack(fingerprint_bytes).view("<i8").ravel()
