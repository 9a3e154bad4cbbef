"""Pre-tokenization: split texts into segments whose boundaries no token can cross."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from watchtally.llm.kernels.arrays import (
    code_points,
    split_at_offsets,
    decode_texts,
    lengths_to_offsets,
    split_batches,
    sum_by_group,
)

_LETTER, _DIGIT, _OTHER, _BLANK = range(4)
# English contraction suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SLICE_BYTES = 2 << 20

SplitResult = tuple[pa.Array, np.ndarray, np.ndarray]


class PreTokenizer(ABC):
    """Base class for counting pre-tokens in document batches. Subclasses implement tokenizer-specific splitting."""

    @abstractmethod
    def split(self, texts: pa.Array) -> SplitResult:
        """Return all pre-tokens as UTF-8, the text index of each, and the number of added tokens per text."""

    @abstractmethod
    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of tokens that each pre-token encodes to."""

    def corpus_frequencies(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial counts: each distinct ``pre_token`` and its ``frequency`` per batch slice."""
        for batch in split_batches(batches, _SLICE_BYTES):
            counts = pc.value_counts(self.split(batch["text"])[0])
            yield pa.record_batch(
                [counts.field(0).cast(pa.binary()), counts.field(1)],
                ["pre_token", "frequency"],
            )

    def document_frequencies(
        self, common: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Join per-document pre-token frequencies to the ``common`` lookup table, passing unmatched ones through.

        Yields one row per document with its ``n_bytes`` and, in ``frequency``, its partial token count, plus one
        row per document and unmatched ``pre_token`` with its ``frequency`` in that document.
        """
        for batch in split_batches(batches, _SLICE_BYTES):
            pre_tokens, text_indices, n_added = self.split(batch["text"])
            encoded = pre_tokens.dictionary_encode()
            pairs, frequencies = np.unique(
                text_indices << 32 | encoded.indices.to_numpy(), return_counts=True
            )
            rows, codes = pairs >> 32, pairs & 0xFFFFFFFF
            distinct = encoded.dictionary.cast(pa.binary())
            n_pieces = (
                common["pieces"]
                .take(pc.index_in(distinct, common["pre_token"]))
                .fill_null(0)
                .to_numpy()[codes]
            )
            unmatched = np.flatnonzero(n_pieces == 0)
            partial_counts = n_added + sum_by_group(
                rows, frequencies * n_pieces, len(batch)
            )
            n_bytes = pc.binary_length(batch["text"]).fill_null(0).cast(pa.int64())
            names = ["key", "pre_token", "frequency", "n_bytes"]
            yield pa.record_batch(
                [
                    batch["key"],
                    pa.nulls(len(batch), pa.binary()),
                    partial_counts,
                    n_bytes,
                ],
                names,
            )
            unmatched_columns = [
                batch["key"].take(rows[unmatched]),
                distinct.take(codes[unmatched]),
                frequencies[unmatched],
            ]
            yield pa.record_batch(
                [*unmatched_columns, pa.nulls(len(unmatched), pa.int64())], names
            )


def load_pre_tokenizer(path: str) -> PreTokenizer:
    """Load a ``tokenizers`` ``.json`` file or a SentencePiece ``.model``.

    Raises ``ValueError`` if the token counts of individual pre-tokens would not sum to the count for the full text.
    """
    if Path(path).suffix == ".model":
        return SentencePiecePreTokenizer(path)
    if Path(path).suffix != ".json":
        raise ValueError(f"{path} is not a .json or .model file")
    tokenizer = Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if pre_tokenizer is None:
        raise ValueError(f"{path} does not cut text into pre-tokens")
    prefixes_first_word = b'"prepend_scheme":"first"' in pre_tokenizer.__getstate__()
    if prefixes_first_word or any(
        token.lstrip or token.rstrip or token.single_word for token in added_tokens
    ):
        raise ValueError(
            f"The added tokens of {path} change the pre-tokens around them"
        )
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    return (
        ByteLevelPreTokenizer(tokenizer)
        if is_plain_byte_level and not tokenizer.normalizer
        else LibraryPreTokenizer(tokenizer)
    )


class LibraryPreTokenizer(PreTokenizer):
    """Normalises and splits each text with ``tokenizer``. Added tokens are matched before or after normalisation."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._raw_token = _compile_alternation(
            token.content for token in added_tokens if not token.normalized
        )
        self._normalised_token = _compile_alternation(
            self._normalise(token.content) for token in added_tokens if token.normalized
        )

    def split(self, texts: pa.Array) -> SplitResult:
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        text_segments = [
            self._between_added_tokens(text) for text in decode_texts(texts)
        ]
        pre_tokens = [
            [
                pre_token
                for segment in segments
                if segment
                for pre_token, _ in pre_tokenize(segment)
            ]
            for segments in text_segments
        ]
        return *_flatten_pre_tokens(pre_tokens), np.array(
            [len(segments) - 1 for segments in text_segments]
        )

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        return pa.array(
            [len(tokenize(text)) for text in decode_texts(pre_tokens)], pa.int64()
        )

    def _normalise(self, text: str) -> str:
        return (
            self._tokenizer.normalizer.normalize_str(text)
            if self._tokenizer.normalizer
            else text
        )

    def _between_added_tokens(self, text: str) -> list[str]:
        normalised = map(self._normalise, self._raw_token.split(text))
        return [
            segment
            for part in normalised
            for segment in self._normalised_token.split(part)
        ]


class SentencePiecePreTokenizer(PreTokenizer):
    """Splits normalised text into words with their leading whitespace, which SentencePiece represents as ▁."""

    def __init__(self, path: str):
        self._processor = SentencePieceProcessor(model_file=path)
        if any(
            "▁" in self._processor.id_to_piece(piece_id).lstrip("▁")
            for piece_id in range(len(self._processor))
        ):
            raise ValueError(
                f"{path} has pieces that span words, so it has no pre-tokens"
            )

    def split(self, texts: pa.Array) -> SplitResult:
        words = [
            re.findall("▁+[^▁]*|[^▁]+", self._processor.normalize(text))
            for text in decode_texts(texts)
        ]
        return *_flatten_pre_tokens(words), np.zeros(len(texts), np.int64)

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        return pa.array(
            [self._count_word(word) for word in decode_texts(pre_tokens)], pa.int64()
        )

    def _count_word(self, word: str) -> int:
        """Count a word's tokens. A dummy prefix stops SentencePiece from adding to or stripping its leading spaces."""
        prefix = "a" if word.startswith("▁") else ""
        return len(self._processor.encode(prefix + word)) - len(
            self._processor.encode(prefix)
        )


class ByteLevelPreTokenizer(PreTokenizer):
    """Vectorised splitter for a byte-level ``tokenizer`` with no normaliser. Avoids creating a string per pre-token."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._added_token = _compile_alternation(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._kinds: dict[int, int] = {}

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        to_byte_level = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        return pa.array(
            [
                len(tokenize(to_byte_level(text)[0][0]))
                for text in decode_texts(pre_tokens)
            ],
            pa.int64(),
        )

    def split(self, texts: pa.Array) -> SplitResult:
        text_segments = [self._added_token.split(text) for text in decode_texts(texts)]
        n_segments = np.array([len(segments) for segments in text_segments])
        offsets = lengths_to_offsets(
            [len(segment) for segments in text_segments for segment in segments]
        )
        joined = "".join(segment for segments in text_segments for segment in segments)
        starts = np.flatnonzero(self._boundaries(code_points(joined), offsets))

        data = joined.encode()
        character_offsets = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) >> 6 != 0b10
        )
        n_pre_tokens = np.diff(
            np.searchsorted(starts, offsets[lengths_to_offsets(n_segments)])
        )
        text_indices = np.repeat(np.arange(len(texts)), n_pre_tokens)
        return (
            split_at_offsets(data, character_offsets[starts]),
            text_indices,
            n_segments - 1,
        )

    def _boundaries(self, char_codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token start positions, with a final entry for the end. Texts start at ``offsets``.

        A pre-token is a contraction or a run of one character class. The last whitespace character before
        non-whitespace is split off: a space joins the next pre-token, and any other becomes its own pre-token.
        """
        is_text_boundary = np.zeros(len(char_codes) + 1, bool)
        is_text_boundary[offsets] = True
        char_classes = self._kinds_of(char_codes)
        is_last_whitespace = (
            (char_classes[:-1] == _BLANK)
            & (char_classes[1:] != _BLANK)
            & ~is_text_boundary[1:-1]
        )
        is_start = is_text_boundary.copy()
        is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & ~(
            is_last_whitespace & (char_codes[:-1] == ord(" "))
        )
        is_start[:-2] |= is_last_whitespace

        apostrophes = np.flatnonzero((char_codes == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[char_codes[matches + offset] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start

    def _kinds_of(self, char_codes: np.ndarray) -> np.ndarray:
        """Classify each character by probing the tokenizer, since its Unicode tables may differ from Python's."""
        distinct_codes = pc.unique(char_codes).to_pylist()
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for code in set(distinct_codes) - self._kinds.keys():
            probes = {_LETTER: "a", _DIGIT: "0", _OTHER: "!"}
            matches = [
                char_class
                for char_class, probe in probes.items()
                if len(pre_tokenize(probe + chr(code))) == 1
            ]
            self._kinds[code] = matches[0] if matches else _BLANK
        lookup = np.zeros(max(distinct_codes, default=0) + 1, np.uint8)
        lookup[distinct_codes] = [self._kinds[code] for code in distinct_codes]
        return lookup[char_codes]


def _compile_alternation(strings: Iterable[str]) -> re.Pattern:
    """Compile a regex that matches any of ``strings``, longest first. It never matches if ``strings`` is empty."""
    return re.compile(
        "|".join(map(re.escape, sorted(strings, key=len, reverse=True))) or "(?!)"
    )


def _flatten_pre_tokens(pre_tokens: list[list[str]]) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of all texts as a flat UTF-8 array, along with the text index of each."""
    flat = pa.array(
        [pre_token for row in pre_tokens for pre_token in row], pa.large_binary()
    )
    return flat, np.repeat(np.arange(len(pre_tokens)), [len(row) for row in pre_tokens])
