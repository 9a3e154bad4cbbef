"""Tests for the point-in-time join of rows to their title's validity periods."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql.functions import col

from tests.support import frame, rows, settings
from watchtally.operators.enrichment import join_validity_periods


def test_joins_correct_period_for_titles_with_few_or_many_versions(spark):
    days = [datetime(2026, 1, day) for day in range(1, 26)]
    titles = (0, 2, 8, 9, 20)
    records = [
        (n, version, *span)
        for n in titles
        for version, span in enumerate(pairwise([None, *days[1:][:n], None]))
    ]
    periods = frame(
        spark,
        records,
        "movie_id LONG, version LONG, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ",
    )
    plays = frame(
        spark,
        [(n, day) for n in (*titles, 99) for day in days],
        "movie_id LONG, day TIMESTAMP_NTZ",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = rows(
            join_validity_periods(plays, periods, col("day"), are_stored=True).select(
                "movie_id", "day", "version"
            )
        )
    assert joined == [
        (n, day, min(n, day_index))
        for n in titles
        for day_index, day in enumerate(days)
    ]
