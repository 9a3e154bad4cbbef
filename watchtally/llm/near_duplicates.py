"""Near-duplicate detection with SimHash. Grouping shuffles only keys and fingerprints."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct

from watchtally.distributed.components import connected_components
from watchtally.distributed.joins import lookup_join
from watchtally.llm.documents import (
    broadcast_if_small,
    document_key,
    keyed_texts,
    with_text_metrics,
    exclude_documents,
)
from watchtally.llm.kernels.simhash import fingerprint_texts
from watchtally.llm.vantage_trees import SHARD_SIZE, find_spanning_edges
from watchtally.sources.workspace import stage


def with_fingerprint(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add the 64-bit SimHash of the full text as ``fingerprint``, replacing any existing column of that name.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words is joined with spaces and hashed with
    XXH64. A bit is set if it is set in more than half of the shingle hashes, counting duplicates. Text shorter than
    a shingle is treated as one shingle. Text that is null or has no words gets fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    return with_text_metrics(
        documents, partial(fingerprint_texts, shingle_words), "fingerprint BIGINT"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``key``, ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id)
    and ``keeper`` (the key of that canonical document). Texts with no words are linked like any others. A document
    with a null id is canonical only if all ids in its group are null. Other columns are not read, and empty input
    produces empty output.

    Fingerprints are deduplicated first, so exact duplicates count as a single point in the search.
    """
    fingerprints = stage(
        with_fingerprint(keyed_texts(documents), shingle_words).drop("text"),
        "fingerprints",
    )
    components = connected_components(
        find_spanning_edges(fingerprints, max_distance, shard_size)
    )

    sort_key = struct(isnull("key.doc_id").alias("has_no_id"), "key")
    min_keys = fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    labeled = lookup_join(
        min_keys,
        components.select(col("node").alias("fingerprint"), "component"),
        "fingerprint",
        "left",
    )
    labeled = stage(
        labeled.withColumn("component", coalesce("component", "fingerprint")),
        "components",
    )
    canonical_keys = labeled.groupBy("component").agg(
        F.min("first").key.alias("keeper")
    )
    key_lookup = stage(
        lookup_join(labeled, canonical_keys, "component").select(
            "fingerprint", "keeper"
        ),
        "keepers",
    )
    grouped = lookup_join(fingerprints, key_lookup, "fingerprint")
    return grouped.select(
        "key",
        "key.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        "keeper",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return exactly one canonical row per group from :func:`near_duplicate_groups`, with its original columns."""
    groups = near_duplicate_groups(documents, shingle_words, max_distance, shard_size)
    is_canonical = col("key") == col("keeper")
    keys_to_drop = stage(
        groups.groupBy("key", "keeper")
        .count()
        .filter(~is_canonical | (col("count") > 1)),
        "surplus",
    )
    retained = exclude_documents(documents, keys_to_drop)
    keys_to_restore = keys_to_drop.filter(is_canonical).select("key")
    if keys_to_restore.isEmpty():
        return retained
    # Identical rows share a key, so drop all copies of a duplicated canonical row and add one back.
    keyed_records = documents.select(
        document_key(documents).alias("key"), struct("*").alias("record")
    )
    duplicates = keyed_records.join(
        broadcast_if_small(keys_to_restore), "key", "left_semi"
    )
    return retained.union(duplicates.dropDuplicates(["key"]).select("record.*"))
