"""Exact token counts without materializing token ids. Each distinct pre-token in the corpus is tokenized once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, length, when

from watchtally.llm.documents import (
    KEY_TYPE,
    broadcast_with_code,
    keyed_texts,
    make_arrow_udf,
)
from watchtally.llm.kernels.pre_tokens import load_pre_tokenizer
from watchtally.sources.workspace import stage

_MAX_COMMON_BYTES = 64


def count_tokens(
    documents: DataFrame, tokenizer_path: str, max_broadcast_rows: int = 1 << 18
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document.

    ``tokenizer_path`` is a ``tokenizers`` ``.json`` file or a SentencePiece ``.model``, and only needs to be readable
    from the driver. Counts match the library's output on the full text, with no special tokens added. A special token
    that appears literally in the text counts as one token with ``tokenizers`` and as plain text with SentencePiece.

    Null text is treated as empty. Rows with the same id and text are collapsed into one row and counted once.
    Other columns are not read, and empty input produces empty output.

    To avoid skew, the join between piece counts and frequencies is split in two, which does not affect the result.
    The ``max_broadcast_rows`` most frequent pre-tokens of up to 64 bytes are broadcast for a map-side join. This
    covers the hot keys and most rows, so only the long tail is shuffled.
    """
    spark = documents.sparkSession
    pre_tokenizer = broadcast_with_code(spark, load_pre_tokenizer(tokenizer_path))
    texts = keyed_texts(documents)

    count_pieces_udf = make_arrow_udf(
        lambda pre_tokens: pre_tokenizer.value.count_pieces(pre_tokens), "long"
    )
    frequencies = texts.select("text").mapInArrow(
        lambda batches: pre_tokenizer.value.corpus_frequencies(batches),
        "pre_token BINARY, frequency BIGINT",
    )
    totals = frequencies.groupBy("pre_token").agg(F.sum("frequency").alias("total"))
    vocabulary = stage(
        totals.withColumn("pieces", count_pieces_udf("pre_token")), "pre-tokens"
    )

    hot_keys = _select_most_frequent(
        vocabulary.filter(length("pre_token") <= _MAX_COMMON_BYTES), max_broadcast_rows
    )
    hot_key_lookup = spark.sparkContext.broadcast(
        hot_keys.select("pre_token", "pieces").toArrow().combine_chunks()
    )
    terms = texts.mapInArrow(
        lambda batches: pre_tokenizer.value.document_frequencies(
            hot_key_lookup.value, batches
        ),
        f"key {KEY_TYPE}, pre_token BINARY, frequency BIGINT, n_bytes BIGINT",
    )
    # Rows resolved map-side have a null pre-token. Salt their join key with the document hash to avoid skew.
    is_resolved = col("n_bytes").isNotNull()
    salted = terms.withColumn(
        "pre_token", coalesce("pre_token", F.hash("key").cast("string").cast("binary"))
    )
    token_count = col("frequency") * when(is_resolved, 1).otherwise(col("pieces"))
    document_totals = (
        salted.join(vocabulary, "pre_token", "left")
        .groupBy("key")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.sum(token_count).alias("tokens"),
            count("n_bytes").alias("repeats"),
        )
    )
    return document_totals.select(
        "key.doc_id", "n_bytes", expr("tokens div repeats").alias("n_tokens")
    )


def _select_most_frequent(vocabulary: DataFrame, max_rows: int) -> DataFrame:
    """Filter on the lowest ``total`` threshold that leaves at most ``max_rows`` rows, avoiding a single-task sort."""
    histogram = (
        vocabulary.groupBy("total")
        .count()
        .orderBy(desc("total"))
        .limit(max_rows + 1)
        .toArrow()
    )
    exceeds_limit = histogram["count"].to_numpy().cumsum() > max_rows
    return vocabulary.filter(
        col("total") > int(histogram["total"].to_numpy()[exceeds_limit].max(initial=0))
    )
