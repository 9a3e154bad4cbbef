"""Approximate aggregations using mergeable sketches, for metrics whose exact computation would shuffle every id."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    substring,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from watchtally.distributed.joins import lookup_join
from watchtally.distributed.ordered import with_global_running_totals
from watchtally.operators.catalog import count_genre_listings
from watchtally.operators.plays import get_timed_plays

# Distinct-count sketches have 2^14 buckets: a standard error under 1%, and near exact at low cardinality.
_SKETCH_LG_K = 14
# Quantiles have a rank error of at most 0.1%.
_QUANTILE_ACCURACY = 1_000
# Frequent-item counts have an error of at most about 0.02% of the total row count.
_MAX_TRACKED_IDS = 10_000
_MERGE_GROUPS = 256

GAP_PERCENTILES = (10, 25, 50, 75, 90)
ROLLUP_GRAINS = ("day", "week", "month", "year")


def _audience_sketch() -> Column:
    return hll_sketch_agg("user_id", _SKETCH_LG_K).alias("audience")


def _estimate_merged_audience() -> Column:
    return hll_sketch_estimate(hll_union_agg("audience")).alias("approx_viewers")


def approx_genre_reach(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return exact enriched play counts and estimated distinct viewers per genre and catalog country."""
    per_title = plays.groupBy("movie_id").agg(
        count("*").alias("plays"), _audience_sketch()
    )
    return (
        lookup_join(per_title, count_genre_listings(catalog, "country"), "movie_id")
        .groupBy("genre", "country")
        .agg(
            F.sum(col("plays") * col("listings")).alias("plays"),
            _estimate_merged_audience(),
        )
    )


def build_daily_audience_summaries(plays: DataFrame) -> DataFrame:
    """Return an exact ``plays`` count and an ``audience`` HLL sketch of at most about 16 KB per ``play_date``."""
    return (
        get_timed_plays(plays)
        .groupBy("play_date")
        .agg(count("*").alias("plays"), _audience_sketch())
    )


def approx_reach_rollup(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries into play counts and estimated distinct viewers per day, week, month and year."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            (col("play_date") if grain == "day" else trunc("play_date", grain)).alias(
                "period_start"
            ),
        )
        for grain in ROLLUP_GRAINS
    ]
    return (
        summaries.select(inline(array(*periods)), "plays", "audience")
        .groupBy("grain", "period_start")
        .agg(F.sum("plays").alias("plays"), _estimate_merged_audience())
    )


def approx_audience_overlap(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the number of viewers shared by each pair of watched genres.

    To avoid a self-join on viewers, each genre is aggregated into a theta sketch and each result row intersects two.
    """
    per_title = plays.groupBy("movie_id").agg(
        theta_sketch_agg("user_id", _SKETCH_LG_K).alias("audience")
    )
    per_genre = (
        lookup_join(per_title, count_genre_listings(catalog), "movie_id")
        .groupBy("genre")
        .agg(theta_union_agg("audience", _SKETCH_LG_K).alias("audience"))
    )
    indexed = with_global_running_totals(per_genre, ["genre"], number=lit(1)).select(
        "genre", "audience", "number"
    )
    preceding_indices = explode(sequence(lit(1), col("number") - 1))
    exploded = indexed.filter(col("number") > 1).withColumn("number", preceding_indices)
    pairs = lookup_join(
        exploded.toDF("genre_b", "b", "number"),
        indexed.toDF("genre_a", "a", "number"),
        "number",
    )
    overlap = theta_sketch_estimate(theta_intersection("a", "b"))
    return pairs.select("genre_a", "genre_b", overlap.alias("approx_common"))


def approx_gap_quantiles(gaps: DataFrame) -> DataFrame:
    """Estimate percentiles of the positive gaps in ``play_gaps``, by the hour of day of the later play."""
    fractions = [pct / 100 for pct in GAP_PERCENTILES]
    start_hour = substring("played_at", len("yyyy-MM-dd ") + 1, 2).cast("int")
    quantiles = percentile_approx("gap_minutes", fractions, _QUANTILE_ACCURACY)
    return (
        gaps.filter(col("gap_minutes") > 0)
        .groupBy(start_hour.alias("start_hour"))
        .agg(
            count("*").alias("gaps"),
            map_from_arrays(lit(list(GAP_PERCENTILES)), quantiles).alias("by_pct"),
        )
        .select(
            "start_hour", "gaps", explode("by_pct").alias("pct", "approx_gap_minutes")
        )
        .select("start_hour", "pct", "gaps", "approx_gap_minutes")
    )


def approx_heavy_hitters(plays: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the users and titles that account for at least ``min_share`` of plays, in one pass and bounded memory.

    Ids slightly below the threshold may be included to avoid false negatives. The per-task
    frequent-item sketches are merged in two levels, since there can be very many of them.
    """
    id_columns = {"user": "user_id", "movie": "movie_id"}
    share_threshold = 0.9 * min_share
    top_k = lit(math.ceil(1 / share_threshold))
    max_tracked = lit(_MAX_TRACKED_IDS)
    by_merge_group = plays.withColumn(
        "merge_group", spark_partition_id() % _MERGE_GROUPS
    ).groupBy("merge_group")
    partial_sketches = by_merge_group.agg(
        count("*").alias("n"),
        *(
            _call_approx_top_k("accumulate", col(name), max_tracked).alias(kind)
            for kind, name in id_columns.items()
        ),
    )
    # Group by a constant so that tasks with no input emit no rows. Spark fails on an empty combined sketch.
    merged_sketches = partial_sketches.groupBy(lit("all")).agg(
        F.sum("n").alias("n"),
        *(
            _call_approx_top_k("combine", col(kind), max_tracked).alias(kind)
            for kind in id_columns
        ),
    )
    frequent_items = [
        struct(
            lit(kind).alias("kind"),
            _call_approx_top_k("estimate", col(kind), top_k).alias("top"),
        )
        for kind in id_columns
    ]
    return (
        merged_sketches.select("n", inline(array(*frequent_items)))
        .select("kind", "n", inline("top"))
        .filter(col("count") >= col("n") * share_threshold)
        .select("kind", col("item").alias("id"), col("count").alias("approx_plays"))
    )


def _call_approx_top_k(step: str, *args: Column) -> Column:
    """Call one of Spark's ``approx_top_k`` SQL functions, which have no Python wrappers."""
    return call_function(f"approx_top_k_{step}", *args)
