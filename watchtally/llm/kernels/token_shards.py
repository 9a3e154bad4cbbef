"""Token shard files: headerless, contiguous, fixed-length sequences of token ids in training order."""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard

from watchtally.llm.kernels.arrays import (
    decode_texts,
    lengths_to_offsets,
    split_batches,
)
from watchtally.llm.kernels.feistel import FeistelPermutation
from watchtally.llm.kernels.files import new_file, open_file
from watchtally.llm.kernels.vocabularies import Vocabulary

_LAYOUT_FILE = "layout.json"
_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class Layout:
    """Metadata needed to compute the file offset of any slot and map it back to its position in the corpus."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes

    @property
    def permutation(self) -> FeistelPermutation:
        """The permutation that maps a sequence index to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)

    def save(self, folder: str) -> None:
        with new_file(folder, _LAYOUT_FILE) as file:
            file.write(json.dumps(asdict(self), indent=2).encode())

    @classmethod
    def load(cls, folder: str) -> "Layout":
        with open_file(f"{folder}/{_LAYOUT_FILE}") as file:
            return cls(**json.loads(file.read()))


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def encode_documents(
    vocabulary: Vocabulary, dtype: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's ``tokens`` with the end id appended, ``n_tokens``, and token ``offset`` within the task."""
    eos_bytes = np.array([vocabulary.end_id], dtype).tobytes()
    next_offset = 0
    for batch in split_batches(batches):
        tokens = [
            np.asarray(vocabulary.encode(text), dtype).tobytes() + eos_bytes
            for text in decode_texts(batch["text"])
        ]
        offsets = next_offset + lengths_to_offsets(
            [len(doc_tokens) // len(eos_bytes) for doc_tokens in tokens]
        )
        next_offset = offsets[-1]
        columns = {
            "offset": offsets[:-1],
            "n_tokens": np.diff(offsets),
            "tokens": pa.array(tokens, pa.binary()),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **columns})


def cut_sequences(
    layout: Layout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split the token stream at sequence boundaries into chunks with a ``slot``, ``offset`` and ``packed`` tokens.

    Most chunks are full sequences. They are compressed here because the shuffle codec compresses token ids poorly.
    """
    sequence_length = layout.sequence_length
    token_bytes = layout.token_bytes
    compressor = zstandard.ZstdCompressor()
    for offset, data in (
        run for batch in batches for run in _iter_contiguous_runs(batch, token_bytes)
    ):
        if offset + len(data) // token_bytes == layout.n_tokens:
            data += np.full(
                -layout.n_tokens % sequence_length, layout.end_id, layout.dtype
            ).tobytes()
        sequences = np.arange(
            offset // sequence_length,
            (offset + len(data) // token_bytes - 1) // sequence_length + 1,
        )
        starts = np.maximum(sequences * sequence_length, offset)
        byte_offsets = [*(starts - offset) * token_bytes, len(data)]
        compressed = pa.array(
            [
                compressor.compress(data[start:end])
                for start, end in pairwise(byte_offsets)
            ],
            pa.binary(),
        )
        yield pa.record_batch(
            {
                "slot": layout.permutation.forward(sequences),
                "offset": starts,
                "packed": compressed,
            }
        )


def _iter_contiguous_runs(
    batch: pa.RecordBatch, token_bytes: int
) -> Iterator[tuple[int, bytearray]]:
    """Yield the offset and tokens of each run of documents that are contiguous in the stream, one block at a time."""
    start, data = 0, bytearray()
    for offset, tokens in zip(batch["offset"].to_pylist(), batch["tokens"]):
        if offset != start + len(data) // token_bytes or len(data) >= _BLOCK_BYTES:
            if data:
                yield start, data
            start, data = offset, bytearray()
        data += tokens.as_buffer()
    if data:
        yield start, data


def write_shards(
    layout: Layout, folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream the sorted chunks of complete shards to their files. A shard of the wrong size is never committed."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(batch["shard"].to_pylist(), batch["packed"])
    )
    for shard, shard_chunks in groupby(chunks, key=lambda chunk: chunk[0]):
        n_sequences = min(
            layout.sequences_per_shard,
            layout.n_sequences - shard * layout.sequences_per_shard,
        )
        with new_file(folder, shard_name(shard)) as file:
            if (
                sum(
                    file.write(decompress(compressed.as_py()))
                    for _, compressed in shard_chunks
                )
                != n_sequences * layout.stride
            ):
                raise RuntimeError(
                    f"Shard {shard} did not receive {n_sequences} whole sequences"
                )
        yield pa.record_batch({"shard": [shard]})


def read_slots(
    layout: Layout, folder: str, start: int, end: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Read slots ``[start, end)`` in blocks, yielding each block's first slot and an array with a row per sequence."""
    while start < end:
        shard, index_in_shard = divmod(start, layout.sequences_per_shard)
        shard_end = min(end, (shard + 1) * layout.sequences_per_shard)
        with open_file(f"{folder}/{shard_name(shard)}") as file:
            file.seek(index_in_shard * layout.stride)
            while start < shard_end:
                n_rows = min(shard_end - start, max(1, _BLOCK_BYTES // layout.stride))
                block = np.frombuffer(file.read(n_rows * layout.stride), layout.dtype)
                yield start, block.reshape(n_rows, layout.sequence_length)
                start += n_rows


def read_ranges(
    layout: Layout, folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``slot``, ``sequence`` index and raw ``tokens`` for every slot in each ``[begin, end)`` range."""
    for slot_range in (row for batch in batches for row in batch.to_pylist()):
        for first_slot, block in read_slots(
            layout, folder, slot_range["begin"], slot_range["end"]
        ):
            slots = np.arange(first_slot, first_slot + len(block))
            tokens = pa.array([row.tobytes() for row in block], pa.binary())
            yield pa.record_batch(
                {
                    "slot": slots,
                    "sequence": layout.permutation.backward(slots),
                    "tokens": tokens,
                }
            )
