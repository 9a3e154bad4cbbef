"""Playback analytics on Spark: build rankings and a warehouse from raw server logs and a title catalog."""

from watchtally.jobs.etl import build_warehouse, run_etl
from watchtally.operators.binge import binge_counts, play_gaps, top_binge_watchers
from watchtally.operators.catalog import clean_catalog
from watchtally.operators.enrichment import enrich_plays
from watchtally.operators.genres import (
    enriched_genre_watch_time,
    genre_watch_time,
    top_genres,
)
from watchtally.operators.plays import parse_plays
from watchtally.sources.files import read_catalog, read_logs
from watchtally.sources.warehouse import read_partition, read_warehouse, write_warehouse

__all__ = [
    "binge_counts",
    "build_warehouse",
    "clean_catalog",
    "enrich_plays",
    "enriched_genre_watch_time",
    "genre_watch_time",
    "parse_plays",
    "play_gaps",
    "read_catalog",
    "read_logs",
    "read_partition",
    "read_warehouse",
    "run_etl",
    "top_binge_watchers",
    "top_genres",
    "write_warehouse",
]
