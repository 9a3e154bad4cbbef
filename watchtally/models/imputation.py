"""Genre imputation for titles with a missing genre."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct

from watchtally.distributed.joins import lookup_join
from watchtally.operators.title_traits import title_traits
from watchtally.sources.workspace import stage

# Relative to a weight of 1 for a title's entire audience. Titles in a series nearly always share a genre.
_SERIES_VOTE_WEIGHT = 2.0


def genre_imputation(
    raw_catalog: DataFrame, plays: DataFrame, hold_out_every: int = 5
) -> DataFrame:
    """Return a ``predicted_genre`` for titles with no main genre and for a holdout set of labeled titles.

    Ids divisible by ``hold_out_every`` are held out so that accuracy can be measured against
    ``known_genre``. Labels propagate from the remaining titles to other titles in the same series and to
    other titles watched by the same viewers.
    """
    title_attributes = stage(title_traits(raw_catalog), "title-traits")
    is_target = col("main_genre").isNull() | (col("movie_id") % hold_out_every == 0)
    target_titles = title_attributes.filter(is_target)
    labels = title_attributes.filter(~is_target).select(
        "movie_id", col("main_genre").alias("genre")
    )

    series_votes = _compute_genre_votes(
        title_attributes.select("series", "movie_id").dropna(),
        "series",
        labels,
        target_titles,
    )
    audience_votes = _compute_genre_votes(
        plays.select("user_id", "movie_id").distinct(), "user_id", labels, target_titles
    )
    predictions = (
        audience_votes.unionByName(
            series_votes.withColumn("vote", col("vote") * _SERIES_VOTE_WEIGHT)
        )
        .groupBy("movie_id", "genre")
        .agg(F.sum("vote").alias("vote"))
        .groupBy("movie_id")
        .agg(min_by("genre", struct(-col("vote"), "genre")).alias("winner"))
    )
    most_common_genre = (
        labels.groupBy("genre")
        .count()
        .agg(min_by("genre", struct(-col("count"), "genre")))
        .scalar()
    )
    return target_titles.join(predictions, "movie_id", "left").select(
        col("movie_id").alias("id"),
        col("main_genre").alias("known_genre"),
        coalesce("winner", most_common_genre).alias("predicted_genre"),
    )


def _compute_genre_votes(
    edges: DataFrame, voter_col: str, labels: DataFrame, target_titles: DataFrame
) -> DataFrame:
    """Compute each genre's share of each voter's labeled titles, then average over each target title's voters."""
    genre_counts = (
        lookup_join(edges, labels, "movie_id").groupBy(voter_col, "genre").count()
    )
    profiles = genre_counts.withColumn(
        "labelled", F.sum("count").over(Window.partitionBy(voter_col))
    )
    target_edges = lookup_join(edges, target_titles.select("movie_id"), "movie_id")
    share_sums = (
        lookup_join(target_edges, profiles, voter_col)
        .groupBy("movie_id", "genre")
        .agg(F.sum(col("count") / col("labelled")).alias("shares"))
    )
    voter_counts = target_edges.groupBy("movie_id").agg(count("*").alias("voters"))
    return lookup_join(share_sums, voter_counts, "movie_id").select(
        "movie_id", "genre", (col("shares") / col("voters")).alias("vote")
    )
