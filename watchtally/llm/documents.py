"""Shared helpers for identifying documents and attaching operator results to their rows."""

import os
import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

KEY_TYPE = "STRUCT<doc_id: BIGINT, digest: BIGINT>"
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# About 100 MB as a hash table, for rows with a few numeric columns.
BROADCAST_ROWS = 1_000_000


def document_key(documents: DataFrame, *content_cols: str) -> Column:
    """Build a composite key from the id and a hash of the text and ``content_cols``.

    The key distinguishes documents with duplicate or null ids. It is never null, and null ids compare equal.
    """
    columns = [documents[name] for name in ("text", *content_cols)]
    digest = xxhash64(*columns, *(column.isNull() for column in columns))
    # Match the stored key type exactly: a cast in the join would shuffle the texts a second time.
    return struct(documents["doc_id"], digest).cast(KEY_TYPE)


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``key`` and ``text`` of each document."""
    return documents.select(
        document_key(documents).alias("key"), col("text").cast("string")
    )


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"[^{WHITESPACE_CHARS}]+")), lit(0)).cast(
        "long"
    )


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``BROADCAST_ROWS`` rows. Assumes fixed-width rows.

    This triggers a count unless ``n_rows`` is given, so ``df`` should be materialised. Larger tables fall
    back to a shuffle join, as do all tables when the session has broadcast joins disabled.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return df
    return (
        broadcast(df)
        if (df.count() if n_rows is None else n_rows) <= BROADCAST_ROWS
        else df
    )


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join documents against the ``key`` column of ``exclusions``, which should be materialised."""
    keys = broadcast_if_small(exclusions.select("key"))
    return documents.join(keys, document_key(documents) == keys["key"], "left_anti")


def make_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Wrap ``func`` in a UDF that processes Arrow batches."""

    def process_batch(values: pa.Array) -> pa.Array:
        return func(values)

    return arrow_udf(process_batch, return_type)


class _PickledWithCode:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a kernel object, such as a tokenizer, so it is sent once per Python worker instead of per task."""
    return spark.sparkContext.broadcast(_PickledWithCode(value))


def with_text_metrics(
    documents: DataFrame,
    compute_metrics: Callable[[pa.Array], pa.Array],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``compute_metrics`` to each text and add or overwrite the columns in ``schema_ddl``.

    Only the text column is sent to Python.
    """
    schema = StructType.fromDDL(schema_ddl)
    # Spark would inline a deterministic UDF into every filter on its result and evaluate it twice.
    metrics_udf = make_arrow_udf(compute_metrics, schema).asNondeterministic()
    struct_col = schema.names[0]
    metrics_df = documents.withColumn(
        struct_col, metrics_udf(col("text").cast("string"))
    )
    return metrics_df.withColumns(
        {name: col(struct_col)[name] for name in schema.names}
    )


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
