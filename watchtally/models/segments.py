"""Viewer segmentation by genre preference."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from watchtally.distributed.joins import lookup_join
from watchtally.distributed.ordered import with_global_running_totals
from watchtally.functions.numbers import narrow_to_long
from watchtally.operators.genres import aggregate_genre_totals
from watchtally.sources.workspace import stage


def viewer_segments(
    plays: DataFrame, catalog: DataFrame, k: int = 8, restarts: int = 3
) -> DataFrame:
    """Assign each viewer to one of ``k`` segments by k-means on their shares of watch time per genre.

    ``distance`` is the Euclidean distance from the viewer's shares to the segment centroid.
    K-means can converge to a poor local optimum, so it runs ``restarts`` times and the lowest-cost model is used.
    """
    genre_totals = aggregate_genre_totals(
        plays.filter(col("duration_minutes") > 0), catalog, "user_id"
    ).drop("plays")
    viewer_totals = genre_totals.groupBy("user_id").agg(
        F.sum("minutes").alias("genre_minutes")
    )
    share = col("minutes").cast("double") / col("genre_minutes").cast("double")
    genre_shares = stage(
        lookup_join(genre_totals, viewer_totals, "user_id").withColumn("share", share),
        "tastes",
    )
    return _with_centroid_distances(
        genre_shares, stage(_cluster_viewers(genre_shares, k, restarts), "segments")
    )


def _cluster_viewers(genre_shares: DataFrame, k: int, restarts: int) -> DataFrame:
    """Run k-means with one dimension per genre. Vectors are sparse, so only the centroids grow with the genre count."""
    genres = with_global_running_totals(
        genre_shares.select("genre").distinct(), ["genre"], place=lit(1)
    )
    entries = sort_array(
        collect_list(struct((col("place") - 1).alias("index"), "share"))
    )
    # Spark has no function to construct a sparse vector, so build one from VectorUDT's internal fields.
    vector_fields = {
        "type": lit(0),
        "size": F.max("place_overall"),
        "indices": entries["index"],
        "values": entries["share"],
    }
    vector_struct = struct(
        *(value.alias(name) for name, value in vector_fields.items())
    )
    parsed = from_json(
        to_json(struct(vector_struct.alias("features"))),
        StructType().add("features", VectorUDT()),
    )
    by_viewer = lookup_join(genre_shares, stage(genres, "genres"), "genre").groupBy(
        "user_id"
    )
    vectors = stage(
        by_viewer.agg(parsed["features"].alias("features")), "taste-vectors"
    )
    if vectors.isEmpty():
        return genre_shares.select("user_id", lit(0).alias("segment"))
    models = (
        KMeans(k=k, seed=seed, maxIter=100, tol=1e-3).fit(vectors)
        for seed in range(restarts)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).select(
        "user_id", col("prediction").alias("segment")
    )


def _with_centroid_distances(genre_shares: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute each viewer's distance to their segment centroid.

    Uses |x - m|^2 = |m|^2 + sum(x * (x - 2m)), which needs only the genres that a viewer has watched.
    """
    share, mean = col("share"), col("mean")
    members = lookup_join(genre_shares, segments, "user_id")
    share_sums = members.groupBy("segment", "genre").agg(F.sum(share).alias("share"))
    centroids = lookup_join(
        share_sums, segments.groupBy("segment").count(), "segment"
    ).select("segment", "genre", (share / col("count")).alias("mean"))
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(mean * mean).alias("mean_squared")
    )
    viewer_terms = (
        lookup_join(members, centroids, ["segment", "genre"])
        .groupBy("user_id", "genre_minutes", "segment")
        .agg(F.sum(share * (share - 2 * mean)).alias("own_part"))
    )
    distance = sqrt(greatest(col("mean_squared") + col("own_part"), lit(0.0)))
    return lookup_join(viewer_terms, squared_norms, "segment").select(
        "user_id",
        narrow_to_long(col("genre_minutes")).alias("genre_minutes"),
        "segment",
        distance.alias("distance"),
    )
