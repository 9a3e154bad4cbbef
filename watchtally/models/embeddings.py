"""Title embeddings learned from viewers' play sequences."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    signum,
    sqrt,
    transform,
    when,
    xxhash64,
)

from watchtally.distributed.blocks import deal
from watchtally.distributed.joins import lookup_join, get_shuffle_partitions
from watchtally.distributed.matrix import SparseMatrix
from watchtally.functions.columns import with_columns_evaluated_once
from watchtally.functions.numbers import zero_if_null
from watchtally.operators.binge_paths import sequenced_plays
from watchtally.sources.workspace import release, stage

# Back-to-back plays are a stronger similarity signal than plays that are days apart.
_BINGE_STEP_WEIGHT = 3.0


def title_embeddings(
    plays: DataFrame, dimensions: int = 64, hops: int = 3
) -> DataFrame:
    """Return the ``plays`` count and a unit-length ``embedding`` for each played ``movie_id``.

    The dot product of two embeddings is their cosine similarity, which is high for titles that are played
    consecutively or share neighbors. Each vector is initialized with random signs hashed from the title's id, then
    repeatedly combined with those of the titles played just before and after it (FastRP; Chen et al., 2019).
    Unlike word2vec, this keeps the vectors in a DataFrame, so the catalog need not fit on a single machine.
    """
    weight = when(col("continued"), _BINGE_STEP_WEIGHT).otherwise(1.0)
    transitions = sequenced_plays(plays).groupBy("movie_id", "next_movie_id")
    transitions = stage(
        transitions.agg(count("*").alias("n"), F.sum(weight).alias("strength")),
        "successions",
    )
    titles = stage(_index_titles(transitions), "titles")
    matrix_size = titles.agg(zero_if_null(F.max("row") + 1)).first()[0]
    adjacency = SparseMatrix(
        _build_normalized_adjacency(transitions, titles),
        2 * transitions.count() + matrix_size,
        matrix_size,
        dimensions,
    )
    release(transitions)

    random_signs = transform(
        sequence(lit(1), lit(dimensions)), lambda dim: signum(xxhash64("movie_id", dim))
    )
    vectors = titles.select("row", random_signs.alias("embedding"))
    for _ in range(hops):
        vectors = _propagate_embeddings(adjacency, vectors)
    return titles.join(vectors.hint("merge"), "row").select(
        "movie_id", "plays", "embedding"
    )


def _index_titles(transitions: DataFrame) -> DataFrame:
    """Return each title's ``plays`` count, weighted ``degree`` and a nearly contiguous matrix ``row`` index."""
    edge_weight = when(col("movie_id") != col("next_movie_id"), col("strength")).alias(
        "strength"
    )
    incoming = transitions.dropna(subset="next_movie_id").select(
        "next_movie_id", lit(0), edge_weight
    )
    endpoints = transitions.select("movie_id", "n", edge_weight).union(incoming)
    title_stats = endpoints.groupBy("movie_id").agg(
        F.sum("n").alias("plays"), F.sum("strength").alias("degree")
    )
    n_partitions = get_shuffle_partitions(transitions.sparkSession)
    local_index = (
        row_number().over(Window.partitionBy("part").orderBy("movie_id")).cast("long")
        - 1
    )
    partitioned = title_stats.withColumn("part", deal(n_partitions, "movie_id"))
    return partitioned.select(
        *title_stats.columns, (local_index * n_partitions + col("part")).alias("row")
    )


def _build_normalized_adjacency(transitions: DataFrame, titles: DataFrame) -> DataFrame:
    """Build the adjacency matrix as (``row``, ``column``, ``weight``) entries, including self-loops.

    Normalizing by the square root of both titles' degrees keeps popular titles from making all vectors similar.
    """
    endpoint_cols = ("movie_id", "next_movie_id")
    title_changes = transitions.filter(col("movie_id") != col("next_movie_id"))
    edges = (
        title_changes.groupBy(least(*endpoint_cols), greatest(*endpoint_cols))
        .agg(F.sum("strength"))
        .toDF("a", "b", "strength")
    )
    for side in ("a", "b"):
        edges = lookup_join(
            edges,
            titles.select("movie_id", "row", "degree").toDF(
                side, f"{side}_row", f"{side}_degree"
            ),
            side,
        )
    weight = col("strength") / sqrt(col("a_degree") * col("b_degree"))
    directed_edges = edges.withColumn("row", explode(array("a_row", "b_row")))
    entries = directed_edges.select(
        "row", col("a_row") + col("b_row") - col("row"), weight
    )
    return entries.union(titles.select("row", "row", lit(0.25))).toDF(
        "row", "column", "weight"
    )


def _propagate_embeddings(adjacency: SparseMatrix, vectors: DataFrame) -> DataFrame:
    products = with_columns_evaluated_once(
        adjacency.times(vectors.toDF("column", "vector")),
        length=_l2_norm(col("product")),
    )
    unit_vector = transform("product", lambda x: (x / col("length")).cast("float"))
    return products.select("row", unit_vector.alias("embedding"))


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(1e-300), lambda acc, x: acc + x * x))
