"""Corpus-wide exact substring deduplication of long word sequences, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the data is sharded by content. The *anchor* of a
window is its minimizer (Roberts et al., 2004): the smallest hash of any eight consecutive words in it. Identical
windows share an anchor, as do most adjacent windows. Consecutive windows with the same anchor form a *passage*.
Passages are partitioned by anchor, so all occurrences of a window land in the same shard and each passage is
looked up in only one index.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from watchtally.distributed.joins import lookup_join
from watchtally.llm.documents import KEY_TYPE, keyed_texts
from watchtally.llm.kernels.passages import Windows, cut_passages, remove_spans
from watchtally.sources.workspace import restage, stage

_PASSAGE_KEY = ["anchor", "content"]
_PASSAGE_KEY_SCHEMA = "anchor BIGINT, content BIGINT"
# Caps the broadcast at 8 MB. Affects shard balance only, never the result.
_MAX_HOT_ANCHORS = 1 << 20


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = 35,
    shard_words: int = 1 << 19,
    crowd_size: int = 1_000,
) -> DataFrame:
    """Remove every window of ``window_words`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, within or across documents, including overlapping ones. Duplicates are detected
    on the original input. Words are compared exactly, ignoring the whitespace between them.

    Returns one row per document: ``doc_id``, the remaining ``text`` with its original whitespace, ``n_words``,
    ``n_removed`` and the removed ``spans`` as word ranges ``[begin, end)``. Null text stays null, and text shorter
    than a window is unchanged. Rows with the same id and text count as repeats of each other and are collapsed
    into one row. Other columns are not read, and empty input produces empty output.

    Each index holds at most about ``shard_words`` words, and identical passages are indexed once. To limit skew,
    the windows of a hot anchor (one with more than ``crowd_size`` distinct passages, such as boilerplate) are
    distributed across all shards. Neither setting affects the result.
    """
    if window_words < 1 or shard_words < 1:
        raise ValueError("A window and a shard hold at least one word")
    windows = Windows(window_words)
    texts = keyed_texts(documents)
    occurrences = _passages_with_shared_anchors(texts, windows, crowd_size)
    # Both joins below reuse this shuffle of the texts.
    distinct_texts = texts.dropDuplicates(["key"])

    n_words = occurrences.agg(F.sum(col("end") - col("begin"))).first()[0] or 1
    intervals = (
        distinct_texts.join(_select_representative_occurrences(occurrences), "key")
        .mapInArrow(cut_passages, f"{_PASSAGE_KEY_SCHEMA}, copies BIGINT, text BINARY")
        .withColumn(
            "shard", pmod(xxhash64("anchor"), lit(math.ceil(n_words / shard_words)))
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: windows.repeated_intervals(shard),
            f"{_PASSAGE_KEY_SCHEMA}, first INT, last INT",
        )
    )
    span = struct(
        (col("begin") + col("first")).alias("begin"),
        (col("begin") + col("last")).alias("end"),
    )
    matched = lookup_join(occurrences, intervals, _PASSAGE_KEY)
    spans = matched.groupBy("key").agg(sort_array(collect_set(span)).alias("spans"))
    return distinct_texts.join(spans, "key", "left").mapInArrow(
        remove_spans,
        "doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT, spans ARRAY<STRUCT<begin: INT, end: INT>>",
    )


def _passages_with_shared_anchors(
    texts: DataFrame, windows: Windows, crowd_size: int
) -> DataFrame:
    """Locate candidate passages that may contain a duplicate window, without shuffling their text."""
    hot_anchors = texts.sparkSession.sparkContext.broadcast(
        _find_hot_anchors(texts, windows, crowd_size)
    )
    schema = f"key {KEY_TYPE}, begin INT, end INT, {_PASSAGE_KEY_SCHEMA}, overlaps_itself BOOLEAN"
    passages = stage(
        texts.mapInArrow(
            lambda batches: windows.passages(hot_anchors.value, batches), schema
        ),
        "passages",
    )
    is_shared = (count("*") > 1) | bool_or("overlaps_itself")
    shared_anchors = (
        passages.groupBy("anchor")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
        .select("anchor")
    )
    return restage(
        passages,
        lookup_join(passages.drop("overlaps_itself"), shared_anchors, "anchor"),
        "passages",
    )


def _find_hot_anchors(
    texts: DataFrame, windows: Windows, crowd_size: int
) -> np.ndarray:
    counts = texts.mapInArrow(windows.shared_anchors, "anchor BIGINT, passages BIGINT")
    totals = counts.groupBy("anchor").agg(F.sum("passages").alias("passages"))
    hot_anchors = (
        totals.filter(col("passages") > crowd_size)
        .orderBy(desc("passages"))
        .limit(_MAX_HOT_ANCHORS)
    )
    return np.sort(hot_anchors.toArrow()["anchor"].to_numpy())


def _select_representative_occurrences(occurrences: DataFrame) -> DataFrame:
    """Select one occurrence of each distinct passage, collected into a ``wanted`` array per document ``key``."""
    first_occurrence = F.min(struct("key", "begin", "end")).alias("first")
    distinct_passages = occurrences.groupBy(*_PASSAGE_KEY).agg(
        count("*").alias("copies"), first_occurrence
    )
    representatives = collect_list(
        struct(*_PASSAGE_KEY, "copies", "first.begin", "first.end")
    )
    return distinct_passages.groupBy(col("first.key").alias("key")).agg(
        representatives.alias("wanted")
    )
