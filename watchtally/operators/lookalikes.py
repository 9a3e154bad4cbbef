"""Set similarity join that finds accounts with similar viewing histories.

Each history yields a few signatures, and similar histories are guaranteed to share one, so only those accounts
are compared. When a small catalog makes a signature a hot key, its accounts are paired by MinHash LSH banding
instead, which misses a few percent of the matches right at the threshold and fewer above it.
"""

import math
import random
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from watchtally.distributed.blocks import deal
from watchtally.distributed.joins import lookup_join, get_shuffle_partitions
from watchtally.distributed.ranking import top_rows_per
from watchtally.functions.numbers import bit_mask
from watchtally.sources.workspace import stage

MIN_HISTORY_TITLES = 10
MIN_JACCARD = Fraction(1, 2)

_NUM_MINHASHES = 96
# Expected number of band collisions for a pair right at the similarity threshold.
_EXPECTED_BANDS = 5

_PARITY_WORDS = 16
_TITLES_PER_TASK = 500_000


def similar_viewers(plays: DataFrame, crowd_size: int = 32) -> DataFrame:
    """Return pairs of accounts, with ten or more titles each, whose histories have a Jaccard similarity of 0.5 or more.

    A signature is a pair of rare titles (Wang et al., 2016). With titles sorted by ascending frequency, similar
    histories share ``g + 1`` titles in their prefixes; hashed into ``g`` buckets, two of those must collide.
    Popular titles sort last and appear in no signature, so they generate no candidate pairs.
    A pair can be missed only if every signature it shares belongs to more than ``crowd_size`` accounts.
    """
    histories = stage(rank_titles_by_rarity(plays), "histories")
    is_ordered = array("shorter_size", "shorter") < array("longer_size", "longer")
    candidates = (
        generate_candidate_pairs(histories, crowd_size)
        .filter(is_ordered & _is_similar(col("room")))
        .drop("room")
        .distinct()
    )
    watched = histories.select("user_id", "movie_id")
    titles_to_check = lookup_join(
        _prune_candidates(candidates, histories),
        watched.toDF("shorter", "movie_id"),
        "shorter",
    )
    overlap = col("common_titles")
    return (
        lookup_join(
            titles_to_check,
            watched.toDF("longer", "movie_id"),
            ["longer", "movie_id"],
            "left_semi",
        )
        .groupBy(candidates.columns)
        .agg(count("*").alias("common_titles"))
        .filter(_is_similar(overlap))
        .select(
            least("shorter", "longer").alias("user_a"),
            greatest("shorter", "longer").alias("user_b"),
            overlap,
            (overlap / _union_size(overlap)).alias("jaccard"),
        )
    )


def _prune_candidates(candidates: DataFrame, histories: DataFrame) -> DataFrame:
    """Prune candidate pairs with a bitmap filter that has no false negatives (Sandes et al., 2020).

    Each title flips one bit of an account's parity bitmap, so the Hamming distance between two bitmaps is a
    lower bound on the number of titles in which the accounts differ.
    """
    word_index = deal(_PARITY_WORDS, lit("word"), "movie_id")
    bit = bit_mask(deal(64, lit("bit"), "movie_id").cast("int"))
    bitmap = array(
        [bit_xor(when(word_index == i, bit).otherwise(0)) for i in range(_PARITY_WORDS)]
    )
    user_bitmaps = stage(
        histories.groupBy("user_id").agg(bitmap.alias("words")), "parities"
    )
    pairs = candidates
    for side in ("longer", "shorter"):
        pairs = lookup_join(pairs, user_bitmaps.toDF(side, f"{side}_words"), side)
    hamming_distance = sum(
        expr(f"bit_count(shorter_words[{i}] ^ longer_words[{i}])")
        for i in range(_PARITY_WORDS)
    )
    max_overlap = (col("shorter_size") + col("longer_size") - hamming_distance) / 2
    return pairs.filter(_is_similar(max_overlap)).select(candidates.columns)


def generate_candidate_pairs(histories: DataFrame, crowd_size: int) -> DataFrame:
    """Return one account pair per signature or band match, with history sizes and the overlap upper bound ``room``."""
    signatures = _compute_signatures(histories)
    # crowd_size + 1 rows identify a hot signature, whose accounts are all looked up below, so no task need emit more.
    by_signature = top_rows_per(
        signatures, "signature", ["user_id"], crowd_size + 1
    ).groupBy("signature")
    postings = by_signature.agg(
        collect_list(struct("user_id", "size", "room", "as_shorter")).alias("holders")
    )
    shared = stage(postings.filter(size("holders") > 1), "shared-signatures")
    is_hot = size("holders") > crowd_size
    columns = ["shorter", "longer", "shorter_size", "longer_size"]
    exact_pairs = (
        shared.filter(~is_hot)
        .withColumn("one", explode("holders"))
        .filter("one.as_shorter")
        .withColumn("two", explode("holders"))
        .select(
            "one.user_id",
            "two.user_id",
            "one.size",
            "two.size",
            least("one.room", "two.room"),
        )
        .toDF(*columns, "room")
    )
    hot_signatures = stage(
        shared.filter(is_hot).select("signature"), "crowded-signatures"
    )
    if hot_signatures.isEmpty():
        return exact_pairs

    lsh_users = (
        lookup_join(signatures, hot_signatures, "signature", "left_semi")
        .select("user_id")
        .distinct()
    )
    bands = _compute_minhash_bands(
        lookup_join(histories, lsh_users, "user_id", "left_semi")
    )
    lsh_pairs = lookup_join(
        bands.toDF("band", "longer", "longer_size"),
        bands.toDF("band", "shorter", "shorter_size"),
        "band",
    )
    return exact_pairs.union(lsh_pairs.select(*columns, "shorter_size"))


def _compute_minhash_bands(histories: DataFrame) -> DataFrame:
    """Compute each account's MinHash bands. Band width grows with the account count to keep random collisions rare."""
    minhashes = array(
        [F.min(xxhash64(lit(seed), "movie_id")) for seed in range(_NUM_MINHASHES)]
    )
    sketches = stage(
        histories.groupBy("user_id", "size").agg(minhashes.alias("minima")), "minhashes"
    )
    band_width = max(3, math.ceil(math.log10(sketches.count())))
    n_bands = math.ceil(_EXPECTED_BANDS / MIN_JACCARD**band_width)
    hash_indices = [
        random.Random(band).sample(range(_NUM_MINHASHES), band_width)
        for band in range(n_bands)
    ]
    per_band = sketches.withColumn(
        "choice", explode(from_json(lit(str(hash_indices)), "ARRAY<ARRAY<INT>>"))
    )
    band_hash = xxhash64(*(get("minima", get("choice", i)) for i in range(band_width)))
    return per_band.select(band_hash, "user_id", "size")


def _union_size(overlap: Column) -> Column:
    return col("shorter_size") + col("longer_size") - overlap


def _is_similar(overlap: Column) -> Column:
    return (
        overlap * MIN_JACCARD.denominator
        >= _union_size(overlap) * MIN_JACCARD.numerator
    )


def rank_titles_by_rarity(plays: DataFrame) -> DataFrame:
    """Return one row per account and title, with the history's ``size`` and its number of ``rarer`` titles.

    Histories shorter than ``MIN_HISTORY_TITLES`` are dropped. The window runs over the distinct viewer counts
    of an account's titles, so its partitions stay small.
    """
    watched = plays.select("user_id", "movie_id").distinct()
    with_viewers = lookup_join(
        watched,
        watched.groupBy("movie_id").agg(count("*").alias("viewers")),
        "movie_id",
    )
    user_window = Window.partitionBy("user_id")
    ranks = (
        with_viewers.groupBy("user_id", "viewers")
        .count()
        .withColumn("size", F.sum("count").over(user_window))
        .withColumn(
            "rarer", F.sum("count").over(user_window.orderBy("viewers")) - col("count")
        )
        .filter(col("size") >= MIN_HISTORY_TITLES)
    )
    return lookup_join(with_viewers, ranks, ["user_id", "viewers"]).select(
        "user_id", "movie_id", "size", "rarer"
    )


def _compute_signatures(histories: DataFrame) -> DataFrame:
    """Compute each account's signatures, with its history size and an overlap upper bound for each.

    Both accounts in a pair must use the same bucket count, which depends on the shorter history's size.
    The longer history is at most twice as long, so it is bucketed for its own size class and the one below.
    All signatures apply when an account is the longer side; ``as_shorter`` marks those that apply to both sides.
    """

    def meets_min_overlap(overlap: Column, min_fraction: Fraction) -> Column:
        return (
            overlap * min_fraction.denominator >= col("size") * min_fraction.numerator
        )

    n_buckets = F.pow(2, length(F.bin("size")) - 3).cast("long")
    max_overlap = least(col("size") - col("rarer") + col("hands"), "size")
    # Set the partition count explicitly, since AQE would coalesce partitions that look small before the explode.
    n_partitions = max(
        get_shuffle_partitions(histories.sparkSession),
        math.ceil(histories.count() / _TITLES_PER_TASK),
    )
    buckets = (
        histories.withColumn(
            "hands", explode(array(n_buckets, (n_buckets / 2).cast("long")))
        )
        .filter(meets_min_overlap(max_overlap, MIN_JACCARD))
        .withColumn("hand_no", deal(col("hands"), "movie_id"))
        .repartition(n_partitions, "user_id", "hand_no")
        .groupBy("user_id", "size", "hands", "hand_no")
        .agg(collect_list(struct("movie_id", max_overlap.alias("room"))).alias("hand"))
    )
    pair_max_overlap = least("one.room", "two.room")
    as_shorter = (col("hands") == n_buckets) & meets_min_overlap(
        pair_max_overlap, 2 * MIN_JACCARD / (1 + MIN_JACCARD)
    )
    signature = xxhash64("hands", "one.movie_id", "two.movie_id").alias("signature")
    return (
        buckets.withColumn("one", explode("hand"))
        .withColumn("two", explode("hand"))
        .filter(col("one.movie_id") < col("two.movie_id"))
        .select(
            signature,
            "user_id",
            "size",
            pair_max_overlap.alias("room"),
            as_shorter.alias("as_shorter"),
        )
    )
