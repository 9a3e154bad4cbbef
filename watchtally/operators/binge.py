"""Binge watching: starting a play shortly after the previous one ended.

A viewer's rows are ordered by ``played_at`` as text, then duration, then title. A row is a binge if
the pause since the end of the row before it is strictly between zero and the limit. A row with an
invalid time keeps its position, and neither it nor the row after it is a binge.

The functions take enriched plays, or the leaner result of ``listed_plays``, in which each row stands
for ``copies`` equal rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    lag,
    lead,
    lit,
    struct,
    substring,
    try_subtract,
    when,
)

from watchtally.distributed.expansion import repeat_rows
from watchtally.distributed.ordered import with_lag_lead
from watchtally.distributed.ranking import top_rows
from watchtally.functions.numbers import zero_if_null
from watchtally.functions.times import MINUTE_S
from watchtally.operators.plays import PLAY_COLUMNS, with_time_columns
from watchtally.schemas import PLAYS

# A pause must be shorter than this to count as a binge.
MAX_GAP_MINUTES = 20
SWEEP_THRESHOLDS_MINUTES = (5, 10, 20, 30, 60, 120)

_PLAY_ORDER = ("played_at", "duration_minutes", "movie_id")


def is_binge_gap(minutes: Column, max_gap_minutes: int = MAX_GAP_MINUTES) -> Column:
    """Whether a pause is strictly between zero and the limit; false for an unknown pause."""
    return coalesce((minutes > 0) & (minutes < max_gap_minutes), lit(False))


def gap_in_minutes(end_s: Column, next_start_s: Column) -> Column:
    """The minutes from an end to the next start: negative for an overlap, null on overflow."""
    return try_subtract(next_start_s, end_s) / MINUTE_S


def _day_bucket() -> Column:
    """The day on which a play starts. Cut from the text, it follows the order of invalid times too."""
    return substring("played_at", 1, len("yyyy-MM-dd"))


def ten_day_bucket() -> Column:
    """The part of the month in which a play starts: at most 864,000 different seconds."""
    return substring("played_at", 1, len("yyyy-MM-d"))


def _copy_count(plays: DataFrame) -> Column:
    return col("copies") if "copies" in plays.columns else lit(1)


def play_gaps(plays: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES) -> DataFrame:
    """Give every row its end, the end of the viewer's previous row, the pause between them and a flag.

    Equal rows travel through the sort as one; all but the first of them follow their own end.
    """
    distinct = with_time_columns(
        plays.groupBy(*PLAY_COLUMNS).agg(F.sum(_copy_count(plays)).alias("copies"))
    )
    # Always true, but it makes both branches ask for the same aggregate, which is then computed only once.
    firsts = distinct.filter(col("copies") > 0)
    repeats = repeat_rows(distinct, col("copies") - 1, "repeat").withColumn(
        "prev_end_s", col("end_s")
    )
    return (
        with_lag_lead(firsts, "user_id", _PLAY_ORDER, _day_bucket(), previous=["end_s"])
        .withColumnRenamed("previous_end_s", "prev_end_s")
        .unionByName(repeats, allowMissingColumns=True)
        .withColumn("gap_minutes", gap_in_minutes(col("prev_end_s"), col("start_s")))
        .withColumn("is_binge", is_binge_gap(col("gap_minutes"), max_gap_minutes))
        .select(*PLAYS.names, "end_s", "prev_end_s", "gap_minutes", "is_binge")
    )


def binge_counts(plays: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES) -> DataFrame:
    """The ``binge_count`` of every viewer who has any. Three plays with two short pauses score 2.

    Rows are summarised per start time, those per stretch of ten days and those per viewer, so no sort
    sees more than one row per second of a stretch, however busy the account is.
    """
    moments = aggregate_by_start_time(plays, max_gap_minutes)
    return count_binges(
        summarise_time_buckets(moments, max_gap_minutes), max_gap_minutes
    )


def _ends_just_before_start(max_gap_minutes: int) -> Column:
    """A slightly negative duration, which makes a binge of a following row with the same start."""
    return (col("duration_minutes") < 0) & (col("duration_minutes") > -max_gap_minutes)


def aggregate_by_start_time(
    plays: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """One row per viewer and start time: the duration of its last row and its ``early_ends``."""
    early_ends = when(
        _ends_just_before_start(max_gap_minutes), _copy_count(plays)
    ).otherwise(0)
    return merge_start_aggregates(plays.withColumn("early_ends", early_ends))


def merge_start_aggregates(moments: DataFrame) -> DataFrame:
    """Combine start moments that were computed from separate parts of the plays."""
    return moments.groupBy("user_id", "played_at").agg(
        F.max("duration_minutes").alias("duration_minutes"),
        F.sum("early_ends").alias("early_ends"),
    )


def summarise_time_buckets(
    moments: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Per viewer and ``stretch``: the ``binges`` inside it, its first ``start_s`` and its last ``end_s``."""
    followed_at_once = col("early_ends") - _ends_just_before_start(
        max_gap_minutes
    ).cast("int")
    pieces = with_time_columns(moments).withColumns(
        {
            "stretch": ten_day_bucket(),
            "binges": when(col("start_s").isNotNull(), followed_at_once).otherwise(0),
        }
    )
    return _merge_segments(pieces, ["user_id", "stretch"], "played_at", max_gap_minutes)


def count_binges(
    stretches: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Turn all stretch summaries of some viewers into their binge counts."""
    viewers = _merge_segments(stretches, ["user_id"], "stretch", max_gap_minutes)
    return viewers.filter(col("binges") > 0).select(
        "user_id", col("binges").alias("binge_count")
    )


def _merge_segments(
    pieces: DataFrame, keys: Sequence[str], order: str, max_gap_minutes: int
) -> DataFrame:
    """Join consecutive pieces of a viewer's sequence into one, counting the binges at the seams."""
    sequence = Window.partitionBy(*keys).orderBy(order)
    seam = is_binge_gap(
        gap_in_minutes(lag("end_s").over(sequence), col("start_s")), max_gap_minutes
    )
    return (
        pieces.select(
            *keys,
            (col("binges") + seam.cast("int")).alias("binges"),
            when(lag(order).over(sequence).isNull(), col("start_s")).alias("start_s"),
            when(lead(order).over(sequence).isNull(), col("end_s")).alias("end_s"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("binges").alias("binges"),
            F.max("start_s").alias("start_s"),
            F.max("end_s").alias("end_s"),
        )
    )


def top_binge_watchers(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` viewers with the highest binge counts, ties in order of id."""
    return top_rows(counts, [desc("binge_count"), "user_id"], k)


def binge_threshold_sweep(
    gaps: DataFrame, limits: Sequence[int] = SWEEP_THRESHOLDS_MINUTES
) -> DataFrame:
    """Binges and bingeing viewers under each pause limit, from one pass over :func:`play_gaps`."""
    gap = col("gap_minutes")
    per_viewer = (
        gaps.filter(is_binge_gap(gap, max(limits)))
        .groupBy("user_id")
        .agg(*(count_if(gap < limit).alias(f"under_{limit}") for limit in limits))
    )
    figures = [
        struct(
            lit(limit).alias("max_gap_minutes"),
            zero_if_null(F.sum(f"under_{limit}")).alias("binges"),
            count_if(col(f"under_{limit}") > 0).alias("binge_users"),
        )
        for limit in limits
    ]
    return per_viewer.agg(array(*figures).alias("figures")).select(inline("figures"))
