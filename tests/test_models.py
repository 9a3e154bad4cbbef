"""Model tests covering deterministic output columns, holdout accuracy and data leakage."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import assert_same_rows, catalog_frame, plays_frame, rows, run_sql
from watchtally.models.churn import build_viewer_snapshots
from watchtally.models.continuation import binge_prediction
from watchtally.models.durations import watch_duration_prediction
from watchtally.models.forecast import genre_demand_forecast
from watchtally.models.imputation import genre_imputation
from watchtally.models.segments import viewer_segments
from watchtally.plans.core_sql import CATALOG_PIECES_SQL
from watchtally.plans.inputs import Inputs
from watchtally.plans.viewing_sql import TIMED_ARCHIVE_SQL
from watchtally.sources.workspace import stage

CUTOFF = date(2025, 11, 1)
DATED_PLAYS_SQL = (
    f"(SELECT *, started::DATE - DATE '{CUTOFF}' AS day FROM ({TIMED_ARCHIVE_SQL}))"
)
GENRE_JOIN_SQL = (
    f"JOIN ({CATALOG_PIECES_SQL}) ON movie_id = id WHERE duration_minutes > 0"
)


@pytest.fixture
def run(spark, data_dir):
    return lambda model: stage(model(spark, data_dir), "predictions")


@pytest.fixture
def ask(data_dir):
    return lambda query: run_sql(data_dir, query).to_pandas()


@pytest.fixture
def is_learnable(data_dir, awkward_dir, empty_dir):
    """Return whether accuracy checks apply. The edge-case and empty datasets have no signal to learn from."""
    return data_dir not in (awkward_dir, empty_dir)


def area_under_roc(labels, scores):
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_imputation_ignores_genres_of_held_out_titles(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    masked_genres = when(col("id") % 5 == 0, "Decoy").otherwise(col("genres"))
    baseline_rows, masked_rows = (
        rows(genre_imputation(catalog, inputs.archive).drop("known_genre"))
        for catalog in (
            inputs.raw_catalog,
            inputs.raw_catalog.withColumn("genres", masked_genres),
        )
    )
    assert_same_rows(baseline_rows, masked_rows)


def days_from_cutoff(days):
    return f"{CUTOFF + timedelta(days)} 12:00:00"


def test_segments_separate_viewers_by_rare_genres_at_high_cardinality(spark):
    catalog = [
        (8, "", "|".join(f"common {n}" for n in range(300))),
        *((n, "", f"taste {n}") for n in range(8)),
    ]
    plays = [
        play
        for user in range(200)
        for play in [(user, 8, 1, ""), (user, user % 8, 900, "")]
    ]
    actual = rows(
        viewer_segments(plays_frame(spark, plays), catalog_frame(spark, catalog))
    )
    assert (
        len({segment for _, _, segment, _ in actual}) == 8
        and max(distance for *_, distance in actual) < 1e-6
    )


def test_duration_prediction_handles_multi_day_plays(spark):
    plays = plays_frame(
        spark, [(user, 1, 3_000, days_from_cutoff(-user)) for user in range(20)]
    )
    predicted = watch_duration_prediction(
        plays, catalog_frame(spark, [(1, "Marathon")])
    )
    assert rows(predicted.select("predicted_minutes")) == [(3_000.0,)]


def test_forecast_tracks_steep_trend_and_includes_inactive_genres(spark):
    plays = [
        (1, 1, round(10_000 * 1.15 ** (day / 7)), days_from_cutoff(day))
        for day in range(-140, 0)
    ]
    catalog = catalog_frame(spark, [(1, "", "rising"), (2, "", "old")])
    forecast = genre_demand_forecast(
        plays_frame(spark, [*plays, (1, 2, 60, days_from_cutoff(-120))]), catalog
    )
    minutes = {
        (genre, (day - CUTOFF).days): value for genre, day, _, value in rows(forecast)
    }
    assert minutes["rising", 13] / minutes["rising", 6] > 1.1 and minutes[
        "rising", 0
    ] == pytest.approx(10_000, rel=0.1)
    assert 0 < minutes["old", 0] < 1


def test_churn_training_data_includes_every_snapshot_with_plays(spark):
    plays = plays_frame(
        spark, [(1, 1, 5, days_from_cutoff(days)) for days in (-400, -380)]
    )
    snapshots = build_viewer_snapshots(plays, CUTOFF).select(
        "lookback", "recent_plays", "earlier_days", "churned"
    )
    assert rows(snapshots) == [(364, 1, 1, True), (378, 2, 0, True), (392, 1, 0, False)]


def test_binge_prediction_distinguishes_multi_day_durations(spark):
    records = []
    for user in range(60):
        month = "2025-10" if user < 50 else "2025-11"
        # Two-day plays are followed by another play five minutes later; four-day plays are not.
        records.append((user, 1, 2_880 if user % 2 else 5_760, f"{month}-10 00:00:00"))
        if user % 2:
            records.append((user, 1, 5_760, f"{month}-12 00:05:00"))
    predicted = binge_prediction(
        plays_frame(spark, records), catalog_frame(spark, [(1, "long")])
    )
    outcomes = rows(
        predicted.select(
            "duration_minutes", "continued", F.round("probability")
        ).distinct()
    )
    assert outcomes == [(2_880, True, 1.0), (5_760, False, 0.0)]
