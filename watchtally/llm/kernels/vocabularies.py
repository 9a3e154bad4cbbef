"""A common interface to tiktoken, Hugging Face ``tokenizers`` and SentencePiece vocabulary files."""

import base64
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

# The byte-level BPE pre-tokenization regex, with possessive quantifiers. Rank files do not include it.
_RANK_FILE_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
_END_OF_TEXT = "<|endoftext|>"
_MAX_WHITESPACE_RUN = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """A loaded vocabulary. ``encode`` treats special tokens as plain text, so documents cannot inject ``end_id``."""

    encode: Callable[[str], Sequence[int]]
    size: int
    end_id: int


def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``.tiktoken`` rank file, a ``tokenizers`` ``.json`` file or a SentencePiece ``.model``."""
    suffix = Path(path).suffix
    if suffix == ".tiktoken":
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            path, pat_str=_RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        end_id = max(ranks.values()) + 1
        return Vocabulary(partial(_encode_by_ranks, encoding), end_id + 1, end_id)
    if suffix == ".json":
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if tokenizer.token_to_id(_END_OF_TEXT) is None:
            raise ValueError(f"{path} has no {_END_OF_TEXT} token")

        def encode(text: str) -> list[int]:
            # Set here because the setting does not survive pickling.
            tokenizer.encode_special_tokens = True
            return tokenizer.encode(text, add_special_tokens=False).ids

        return Vocabulary(
            encode, tokenizer.get_vocab_size(), tokenizer.token_to_id(_END_OF_TEXT)
        )
    if suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return Vocabulary(
            lambda text: processor.encode(text, num_threads=1),
            len(processor),
            processor.eos_id(),
        )
    raise ValueError(f"{path} is not a .tiktoken, .json or .model file")


def _encode_by_ranks(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Encode ``text`` with tiktoken, splitting very long whitespace runs that would overflow its regex engine."""
    step = _MAX_WHITESPACE_RUN
    offsets = [
        0,
        *(
            pos
            for pos in range(step, len(text), step)
            if text[pos - step : pos + 1].isspace()
        ),
        len(text),
    ]
    return np.concatenate(
        [
            encoding.encode_to_numpy(text[a:b], disallowed_special=())
            for a, b in pairwise(offsets)
        ]
    )
