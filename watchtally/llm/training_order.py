"""Write and read shards of token ids stored in training order.

Documents are terminated with the EOS token, concatenated into one stream and split into fixed-length sequences. A
keyed permutation assigns each sequence a global slot, and each range of slots is written as one fixed-stride file.
A trainer reads the files sequentially and needs only its next slot number to resume.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, least, lit, spark_partition_id

from watchtally.llm.documents import broadcast_with_code
from watchtally.llm.kernels.token_shards import (
    Layout,
    cut_sequences,
    encode_documents,
    read_ranges,
    read_slots,
    write_shards,
)
from watchtally.llm.kernels.vocabularies import load_vocabulary
from watchtally.sources import storage
from watchtally.sources.workspace import release, stage

_DOCUMENT_INDEX = "doc_id BIGINT, offset BIGINT, n_tokens BIGINT"
_PIECES = "slot BIGINT, offset BIGINT, packed BINARY"


def write_training_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    key: str,
    sequence_length: int = 8192,
    sequences_per_shard: int = 2048,
) -> Layout:
    """Tokenize all documents once and write the sequences, shuffled by ``key``, to a new or empty ``folder``.

    Writes ``shard-*.bin`` files of little-endian token ids (two bytes each if the vocabulary fits), an index of
    document offsets in the stream, and finally ``layout.json``, which is required to read the output.
    The stream follows input row order, so sort the input first to get identical files regardless of partitioning.

    All rows are included, even duplicates and rows with null ids. Null or empty text yields only the EOS token, long
    text spans multiple sequences, and the last sequence is padded with EOS tokens. Other columns are not read. Empty
    input produces a layout with no shards. ``tokenizer_path`` only needs to be readable from the driver.
    """
    if sequence_length < 1 or sequences_per_shard < 1:
        raise ValueError(
            "A sequence holds at least one token, and a shard at least one sequence"
        )
    spark = documents.sparkSession
    vocabulary = load_vocabulary(tokenizer_path)
    folder = storage.make_empty_folder(spark, folder)
    dtype = "<u2" if vocabulary.size <= 1 << 16 else "<u4"
    broadcast_vocab = broadcast_with_code(spark, vocabulary)
    encoded = documents.select(
        col("doc_id").cast("long"), col("text").cast("string")
    ).mapInArrow(
        lambda batches: encode_documents(broadcast_vocab.value, dtype, batches),
        f"{_DOCUMENT_INDEX}, tokens BINARY",
    )
    encoded = stage(
        encoded.withColumn("task", spark_partition_id()), "tokens", compression="zstd"
    )

    stream, n_tokens = _with_global_offsets(encoded)
    layout = Layout(
        n_tokens, sequence_length, sequences_per_shard, dtype, vocabulary.end_id, key
    )
    chunks = stream.select("offset", "tokens").mapInArrow(
        partial(cut_sequences, layout), _PIECES
    )
    sorted_chunks = _partition_and_sort_by_slot(chunks, layout)
    if (
        sorted_chunks.mapInArrow(
            partial(write_shards, layout, folder), "shard BIGINT"
        ).count()
        != layout.n_shards
    ):
        raise RuntimeError(f"Not all {layout.n_shards} shards were written")
    stream.select("doc_id", "offset", "n_tokens").write.parquet(f"{folder}/documents")
    layout.save(folder)
    release(encoded)
    return layout


def iterate_sequences(folder: str, from_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order starting at ``from_slot``, without Spark. Earlier slots are not read."""
    layout = Layout.load(folder)
    for _, block in read_slots(layout, folder, from_slot, layout.n_sequences):
        yield from block


def iterate_batches(
    folder: str, batch_size: int, rank: int = 0, world_size: int = 1, from_slot: int = 0
) -> Iterator[np.ndarray]:
    """Yield batches for one data-parallel ``rank``, with one row per sequence. Only that rank's slots are read.

    Each step consumes the next ``world_size * batch_size`` slots, so a run can resume at ``from_slot`` with a
    different world size and still see every sequence exactly once. All ranks get the same number of batches, and
    the last batch may be partial or empty.
    """
    if batch_size < 1 or not 0 <= rank < world_size or from_slot < 0:
        raise ValueError(
            "A batch holds at least one sequence, and ranks and slots count from 0"
        )
    layout = Layout.load(folder)
    empty_batch = np.empty((0, layout.sequence_length), layout.dtype)
    for step_slot in range(from_slot, layout.n_sequences, world_size * batch_size):
        batch_start = step_slot + rank * batch_size
        blocks = read_slots(
            layout,
            folder,
            batch_start,
            min(batch_start + batch_size, layout.n_sequences),
        )
        yield np.concatenate([empty_batch, *(block for _, block in blocks)])


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``slot`` with its ``shard``, ``byte_offset``, ``sequence`` number, ``n_tokens`` and raw ``tokens``.

    ``n_tokens`` excludes the padding in the last sequence.
    """
    folder = storage.qualify_path(spark, folder)
    layout = Layout.load(folder)
    sequences_per_shard = layout.sequences_per_shard
    sequence_length = layout.sequence_length
    end_slot = least(col("id") + sequences_per_shard, lit(layout.n_sequences))
    shards = spark.range(
        0, layout.n_sequences, sequences_per_shard, _get_num_partitions(spark, layout)
    )
    sequences = shards.select(
        col("id").alias("begin"), end_slot.alias("end")
    ).mapInArrow(
        partial(read_ranges, layout, folder),
        "slot BIGINT, sequence BIGINT, tokens BINARY",
    )
    return sequences.select(
        "slot",
        expr(f"slot div {sequences_per_shard}").alias("shard"),
        (col("slot") % sequences_per_shard * layout.stride).alias("byte_offset"),
        "sequence",
        least(
            layout.n_tokens - col("sequence") * sequence_length, lit(sequence_length)
        ).alias("n_tokens"),
        "tokens",
    )


def read_document_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``doc_id`` with its starting ``offset`` in the token stream and its ``n_tokens``, including EOS."""
    return spark.read.schema(_DOCUMENT_INDEX).parquet(f"{folder}/documents")


def _with_global_offsets(encoded: DataFrame) -> tuple[DataFrame, int]:
    """Make partition-local offsets global, and also return the total token count. Collects one count per partition."""
    totals = (
        encoded.groupBy("task")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .toArrow()
        .sort_by("task")
    )
    token_counts = totals["n_tokens"].to_numpy()
    partition_offsets = pa.table(
        {
            "task": totals["task"].combine_chunks(),
            "shift": token_counts.cumsum() - token_counts,
        }
    )
    joined = encoded.join(
        broadcast(encoded.sparkSession.createDataFrame(partition_offsets)), "task"
    )
    return joined.withColumn("offset", col("offset") + col("shift")), int(
        token_counts.sum()
    )


def _partition_and_sort_by_slot(chunks: DataFrame, layout: Layout) -> DataFrame:
    """Range-partition chunks by shard and sort by slot. Slots are dense, so balanced ranges need no sampling."""
    n_partitions = _get_num_partitions(chunks.sparkSession, layout)
    return (
        chunks.withColumn("shard", expr(f"slot div {layout.sequences_per_shard}"))
        .repartitionById(
            n_partitions,
            expr(f"int(shard * {n_partitions} div {max(layout.n_shards, 1)})"),
        )
        .sortWithinPartitions("slot", "offset")
        .select("shard", "packed")
    )


def _get_num_partitions(spark: SparkSession, layout: Layout) -> int:
    return max(
        1, min(layout.n_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
