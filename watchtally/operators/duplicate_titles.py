"""Fuzzy duplicate detection for titles with minor spelling differences.

Blocking keys avoid pairwise name comparisons. Each row has an ``id``, a ``text`` and a ``context``; two rows
match if their contexts are equal and their texts are within edit distance 1. Initially the context is the
year and the text is the title name. Each step hashes most of the remaining text into the context.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    lit,
    lower,
    overlay,
    sequence,
    sha2,
    substring,
    trim,
    unhex,
)

from watchtally.distributed.components import connected_components
from watchtally.distributed.joins import lookup_join
from watchtally.operators.catalog import has_valid_year
from watchtally.sources.workspace import stage

_NUM_SEGMENTS = 4
# Generating a key for every position is quadratic in text length, so longer texts are narrowed further first.
_SHORT_TEXT_LENGTH = 128


def duplicate_title_groups(catalog: DataFrame) -> DataFrame:
    """Transitively group ids that share a release year and have names within edit distance 1."""
    names = (
        catalog.filter(col("id").isNotNull() & has_valid_year())
        .select(
            "id",
            col("year").cast("binary").alias("context"),
            lower(trim("title")).alias("text"),
        )
        .filter(col("text") != "")
    )
    distinct_names = names.groupBy("context", "text").agg(F.min("id").alias("id"))
    candidates = stage(_narrow_to_differing_segments(distinct_names), "similar-names")
    length = F.length("text")
    while not candidates.filter(length > _SHORT_TEXT_LENGTH).isEmpty():
        # A text exactly at the limit can match a shorter or a longer one, so include it in both branches.
        narrowed = _narrow_to_differing_segments(
            candidates.filter(length >= _SHORT_TEXT_LENGTH)
        )
        candidates = stage(
            candidates.filter(length <= _SHORT_TEXT_LENGTH).unionByName(narrowed),
            "similar-names",
        )

    edges = _build_star_edges(names, "context", "text").unionByName(
        _build_star_edges(_generate_single_edit_keys(candidates), "context")
    )
    return connected_components(edges).toDF("id", "group_id", "group_size")


def _split_text_and_context(df: DataFrame, offset: Column, width: Column) -> DataFrame:
    """Keep ``width`` characters after ``offset`` as the text and hash the remainder into the context."""
    remainder = concat_ws(" ", offset, overlay("text", lit(""), offset + 1, width))
    digest = unhex(sha2(concat("context", remainder.cast("binary")), 256))
    return df.select(
        "id",
        digest.alias("context"),
        substring("text", offset + 1, width).alias("text"),
    )


def _narrow_to_differing_segments(df: DataFrame) -> DataFrame:
    """Split each text into segments and keep those whose surrounding context is shared with another id.

    Segment boundaries are based on the shorter text of a pair, so each text is split twice: once at its
    own length, and once as the longer text, with an ``extra`` character in the segment.
    """
    part, extra = col("part"), col("extra")
    start, end = (
        ((F.length("text") - extra) * index / _NUM_SEGMENTS).cast("int")
        for index in (part, part + 1)
    )
    splits = df.withColumn("extra", explode(lit([0, 1]))).withColumn(
        "part", explode(lit([*range(_NUM_SEGMENTS)]))
    )
    segments = _split_text_and_context(splits, start, end - start + extra)
    shared_contexts = (
        segments.groupBy("context")
        .agg((F.min("id") < F.max("id")).alias("is_shared"))
        .filter("is_shared")
    )
    return lookup_join(
        segments, stage(shared_contexts, "shared-contexts"), "context", "left_semi"
    )


def _generate_single_edit_keys(df: DataFrame) -> DataFrame:
    """Generate a context key per character and insertion point, so rows sharing a key are within one edit."""
    width = col("width")
    edit_positions = (
        df.withColumn("width", explode(lit([0, 1])))
        .filter(F.length("text") >= width)
        .withColumn("offset", explode(sequence(lit(0), F.length("text") - width)))
    )
    return _split_text_and_context(edit_positions, col("offset"), width)


def _build_star_edges(df: DataFrame, *keys: str) -> DataFrame:
    """Build an edge from each id to the minimum id with the same ``keys``, avoiding all-pairs edges."""
    groups = df.groupBy(*keys).agg(
        F.min("id").alias("b"), F.max("id").alias("greatest")
    )
    return lookup_join(df, groups.filter(col("b") < col("greatest")), keys).select(
        col("id").alias("a"), "b"
    )
