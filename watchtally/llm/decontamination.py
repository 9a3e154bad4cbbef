"""Detect benchmark contamination using SimHash over item-sized sliding windows. Runs entirely in the JVM.

Texts are compared as multisets of shingles (word n-grams), ignoring case and non-word characters.
Shingles are weighted by inverse document frequency (IDF) across benchmark items, so shared instructions
and templates contribute little. Shingles absent from the benchmark get the maximum weight.

1. Scan the documents once for shingles that occur in the benchmark.
2. Slide a window with as many shingles as an item over them, with a stride of one word. Prune windows
   with too few hits to reach the threshold for any item; this does not affect recall.
3. Compute each window's SimHash and use multi-index hashing (Norouzi et al., 2012) to find every item
   of that length within the Hamming radius.
4. Verify each candidate pair by its weighted Jaccard similarity.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_remove,
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    floor,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log1p,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from watchtally.distributed.joins import lookup_join, get_shuffle_partitions
from watchtally.functions.columns import with_columns_evaluated_once
from watchtally.functions.numbers import bit_mask
from watchtally.llm.documents import (
    BROADCAST_ROWS,
    broadcast_if_small,
    document_key,
    keyed_texts,
    exclude_documents,
)
from watchtally.sources.workspace import stage

_WORD = r"[a-z\p{L}\p{M}\p{N}]+"
_FULL_WEIGHT = 1000
# Gives a Bloom filter false positive rate of about 1% with ten million benchmark shingles.
_FILTER_CELL_BITS = 21


@dataclass(frozen=True)
class MatchRule:
    """Parameters for matching a document window to a benchmark item.

    At a similarity of 0.8, the Hamming distance between fingerprints averages 7 and exceeds 14 for about
    1 in 400 pairs; it is 0 for exact copies. More ``blocks`` make the index smaller and less selective.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 14
    blocks: int = 5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
            or self.radius < 0
            or not 2 <= self.blocks <= 64
        ):
            raise ValueError(f"{self} cannot be searched for")


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    The output has ``key``, ``doc_id``, ``item_id``, and the ``similarity``, ``first_word`` and ``n_words`` of
    the best window, with ties broken by earliest position. A document shorter than an item is compared whole.
    Documents and items that are null or shorter than one shingle never match. Items with the same words are
    deduplicated to their smallest id, and duplicate documents are reported once. Other columns are not read,
    and the result is empty if either input is empty.
    """
    item_shingles = stage(_weighted_item_shingles(benchmark, rule), "item-shingles")
    item_bag = collect_list(struct("shingle", "weight", "count")).alias("item_bag")
    by_item = item_shingles.groupBy("item", "item_id", "length")
    items = _with_simhash(by_item, col("weight") * col("count"), item_bag)
    items = stage(
        items.withColumnsRenamed({"print": "item_print", "weight": "item_weight"}),
        "items",
    )
    vocabulary = stage(
        item_shingles.select("shingle", "length", "weight").distinct(), "vocabulary"
    )

    hits = _match_shingles(
        _explode_shingles(keyed_texts(documents).select("key", _words()), rule),
        vocabulary,
    )
    windows = _with_simhash(
        _group_candidate_windows(hits, rule),
        col("weight"),
        collect_list("shingle").alias("bag"),
    )
    candidates = lookup_join(
        _join_within_radius(windows, items, rule),
        items.drop("length", "item_print"),
        "item",
    )

    scored_window = struct(
        _weighted_jaccard().alias("similarity"),
        (-col("start")).alias("earliness"),
        (col("span") + rule.shingle_words - 1).alias("n_words"),
    )
    best_matches = candidates.groupBy("key", "item", "item_id").agg(
        F.max(scored_window).alias("best")
    )
    verified = best_matches.filter(col("best.similarity") >= rule.min_similarity)
    first_word = (-col("best.earliness")).alias("first_word")
    return verified.select(
        "key", "key.doc_id", "item_id", "best.similarity", first_word, "best.n_words"
    )


def with_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Add a summary of :func:`find_leaks` to every row, overwriting columns with the same names.

    ``contaminated`` and ``n_items`` are never null. ``item_id`` and ``similarity`` describe the most similar
    item, with ties broken by smallest id, and are null for uncontaminated documents.
    """
    closest_item_id = min_by("item_id", struct(-col("similarity"), "item_id"))
    aggregates = {
        "n_items": F.count("*"),
        "item_id": closest_item_id,
        "similarity": F.max("similarity"),
    }
    leaks = (
        find_leaks(documents, benchmark, rule)
        .groupBy("key")
        .agg(*(aggregates[name].alias(name) for name in aggregates))
    )
    leaks = broadcast_if_small(stage(leaks, "leaks"))
    joined = (
        documents.drop(*aggregates)
        .join(leaks, document_key(documents) == leaks["key"], "left")
        .drop(leaks["key"])
    )
    return joined.withColumns(
        {"n_items": coalesce("n_items", lit(0)), "contaminated": isnotnull("n_items")}
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Remove the documents flagged by :func:`find_leaks`, preserving the input schema."""
    return exclude_documents(
        documents, stage(find_leaks(documents, benchmark, rule), "leaks")
    )


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD), 0).alias("words")


def _explode_shingles(texts: DataFrame, rule: MatchRule) -> DataFrame:
    """Explode ``words`` into one row per ``shingle``, with its ``position`` and the text's ``n_shingles``."""
    n_shingles = size("words") - (rule.shingle_words - 1)
    positions = when(n_shingles > 0, sequence(lit(0), n_shingles - 1))
    # Unlike a higher-order function, this compiles to a single loop that reads the words in place.
    shingle = xxhash64(
        *(
            get("words", col("position") + offset)
            for offset in range(rule.shingle_words)
        )
    )
    exploded = texts.withColumn("position", explode(positions))
    return exploded.withColumns({"shingle": shingle, "n_shingles": n_shingles}).drop(
        "words"
    )


def _weighted_item_shingles(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Compute the ``count``, IDF ``weight`` and item ``length`` for each ``item`` and ``shingle``."""
    texts = benchmark.select("item_id", _words()).filter(
        size("words") >= rule.shingle_words
    )
    items = (
        texts.groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", xxhash64("words"))
    )
    counts = (
        _explode_shingles(items, rule)
        .groupBy("item", "item_id", col("n_shingles").alias("length"), "shingle")
        .count()
    )
    n_items = lit(max(items.count(), 1))
    weight = ceil(log1p(n_items / F.count("*")) / log1p(n_items) * _FULL_WEIGHT)
    return lookup_join(
        counts, counts.groupBy("shingle").agg(weight.alias("weight")), "shingle"
    )


def _match_shingles(shingles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join shingles to the benchmark vocabulary, giving one row per matching item ``length``, with its ``weight``.

    If the vocabulary is too large to broadcast, prefilter the shingles with a fixed-size broadcast Bloom filter
    to reduce the shuffle. The filter is a table of 64-bit cells, and each shingle sets three bits in one cell.
    """
    n_rows = vocabulary.count()
    if n_rows > BROADCAST_ROWS:
        cell = shiftrightunsigned("shingle", 64 - _FILTER_CELL_BITS)
        first_bit, second_bit, third_bit = (
            bit_mask(shiftright("shingle", shift).bitwiseAND(63))
            for shift in (0, 6, 12)
        )
        bits = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
        bloom_filter = vocabulary.groupBy(cell.alias("cell")).agg(
            bit_or(bits).alias("bits")
        )
        might_contain = (cell == col("cell")) & (col("bits").bitwiseAND(bits) == bits)
        shingles = shingles.join(broadcast(bloom_filter), might_contain, "left_semi")
    return shingles.join(broadcast_if_small(vocabulary, n_rows), "shingle")


def _group_candidate_windows(hits: DataFrame, rule: MatchRule) -> GroupedData:
    """Group hits into the windows (``start``, ``span``) that could match an item of the given ``length``.

    A hit never weighs more than a miss, so a window's hit ratio is an upper bound on its similarity. Each
    window is generated once, from its first hit. No group is larger than one document.
    """
    # Set the partition count explicitly, or AQE would coalesce partitions that look small before the explode.
    repartitioned = hits.repartition(
        get_shuffle_partitions(hits.sparkSession), "key", "length"
    )
    hit = struct("position", "shingle", "weight")
    grouped = repartitioned.groupBy("key", "n_shingles", "length").agg(
        sort_array(collect_set(hit)).alias("hits")
    )
    span = least("length", "n_shingles")
    min_hits = greatest(floor(span * rule.min_similarity).cast("int"), lit(1))

    def hit_position(index: Column) -> Column:
        return get("hits", index).position

    first_hit = col("first")
    min_start = greatest(
        lit(0),
        hit_position(first_hit - 1) + 1,
        hit_position(first_hit + min_hits - 1) - span + 1,
    )
    max_start = least(hit_position(first_hit), col("n_shingles") - span)
    return (
        grouped.filter(size("hits") >= min_hits)
        .withColumn("first", explode(sequence(lit(0), size("hits") - min_hits)))
        .filter(min_start <= max_start)
        .withColumns(
            {
                "hits": F.slice("hits", first_hit + 1, span),
                "span": span,
                "earliest": min_start,
                "latest": max_start,
            }
        )
        .select(
            "key",
            "length",
            "span",
            "hits",
            explode(sequence("earliest", "latest")).alias("start"),
        )
        .select("key", "length", "span", "start", inline("hits"))
        .filter(col("position") < col("start") + col("span"))
        .groupBy("key", "length", "span", "start")
    )


def _with_simhash(shingles: GroupedData, weight: Column, bag: Column) -> DataFrame:
    """Aggregate each group to its ``bag``, total ``weight`` and SimHash ``print`` (a weighted majority per bit)."""
    # Each 64-bit sum packs the votes for two bit positions, one in each 32-bit half.
    packed_sums = [
        F.sum(shiftrightunsigned("shingle", bit).bitwiseAND(2**32 + 1) * weight)
        for bit in reversed(range(32))
    ]
    aggregated = shingles.agg(
        bag, F.sum(weight).alias("weight"), array(packed_sums).alias("sums")
    )
    upper_votes = transform("sums", lambda packed: shiftright(packed, 32))
    lower_votes = transform("sums", lambda packed: packed % 2**32)

    def append_bit(bits: Column, votes: Column) -> Column:
        return shiftleft(bits, 1).bitwiseOR((2 * votes > col("weight")).cast("long"))

    fingerprint = aggregate(
        concat(upper_votes, lower_votes), lit(0).cast("long"), append_bit
    )
    return with_columns_evaluated_once(aggregated, print=fingerprint).drop("sums")


def _join_within_radius(
    windows: DataFrame, items: DataFrame, rule: MatchRule
) -> DataFrame:
    """Join each window once to every ``item`` of the same length whose fingerprint is within the Hamming radius.

    Such fingerprints differ by at most ``radius // blocks`` bits in at least one block. Items are indexed
    under all block values within that distance, so a window needs one equi-join lookup per block.
    """
    block_radius = rule.radius // rule.blocks
    offsets = [64 * block // rule.blocks for block in range(rule.blocks + 1)]
    widths = [end - start for start, end in zip(offsets, offsets[1:])]

    def split_blocks(bits: Column | str) -> list[Column]:
        return [
            shiftrightunsigned(bits, start).bitwiseAND(2**width - 1)
            for start, width in zip(offsets, widths)
        ]

    flip_masks = [_bit_flip_masks(width, block_radius) for width in widths]
    masks_by_block = from_json(lit(str(flip_masks)), "ARRAY<ARRAY<BIGINT>>")
    index = (
        items.select(
            "*", posexplode(array(split_blocks("item_print"))).alias("block", "bits")
        )
        .withColumn("flip", explode(get(masks_by_block, "block")))
        .select(
            "item",
            "length",
            "item_print",
            "block",
            col("bits").bitwiseXOR(col("flip")).alias("bits"),
        )
    )
    probes = windows.select(
        "*", posexplode(array(split_blocks("print"))).alias("block", "bits")
    )
    candidates = probes.join(
        broadcast_if_small(index, items.count() * sum(map(len, flip_masks))),
        ["length", "block", "bits"],
    )

    differing_bits = col("print").bitwiseXOR(col("item_print"))
    block_matches = array(
        [bit_count(bits) <= block_radius for bits in split_blocks(differing_bits)]
    )
    first_matching_block = array_position(block_matches, True) - 1
    return candidates.filter(
        (bit_count(differing_bits) <= rule.radius)
        & (col("block") == first_matching_block)
    )


def _bit_flip_masks(width: int, max_flips: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``max_flips`` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for count in range(max_flips + 1)
        for bits in combinations(range(width), count)
    ]


def _weighted_jaccard() -> Column:
    """Compute the weighted Jaccard similarity of a window and an item: intersection weight over union weight."""

    def add_overlap(acc: Column, entry: Column) -> Column:
        count_in_window = size("bag") - size(array_remove("bag", entry.shingle))
        return acc + entry.weight * least(entry["count"], count_in_window)

    intersection_weight = aggregate("item_bag", lit(0).cast("long"), add_overlap)
    window_weight = col("weight") + (col("span") - size("bag")) * _FULL_WEIGHT
    return intersection_weight / (
        col("item_weight") + window_weight - intersection_weight
    )
