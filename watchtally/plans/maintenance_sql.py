"""DuckDB reference queries for ``maintenance``, except compaction, whose file counts are unspecified."""

from watchtally.plans.catalog_sql import CATALOG_UPSERT_SQL
from watchtally.plans.core_sql import (
    CATALOG_PIECES_SQL,
    CLEAN_CATALOG_SQL,
    ENRICH_PLAYS_SQL,
    MINUTES_SQL,
    PARSE_PLAYS_SQL,
    PLAY_LINES_SQL,
    cleaned_sql,
    enriched_sql,
    timed_sql,
)


def stored_sql(query: str) -> str:
    """Wrap a query to convert empty partition values to null, as a warehouse round trip does."""
    return f"SELECT * REPLACE (nullif(year, '') AS year, nullif(country, '') AS country) FROM ({query})"


_TOTALS_SQL = f"count(*) AS n_rows, {MINUTES_SQL} AS total_minutes"

WAREHOUSE_ROUNDTRIP_SQL = stored_sql(ENRICH_PLAYS_SQL)

WAREHOUSE_PRUNED_READ_SQL = (
    f"SELECT * FROM ({ENRICH_PLAYS_SQL}) WHERE year = '2025' AND country = 'ES'"
)

WAREHOUSE_OVERWRITE_SQL = f"""
SELECT year, country, {_TOTALS_SQL} FROM ({WAREHOUSE_ROUNDTRIP_SQL}) WHERE country = 'ES' GROUP BY year, country"""

WAREHOUSE_INCREMENTAL_LOAD_SQL = stored_sql(f"""
SELECT user_id, movie_id, duration_minutes, played_at, title, genres, year, country,
    date_trunc('month', received_at)::DATE AS load_month
FROM ({PLAY_LINES_SQL}) JOIN ({CLEAN_CATALOG_SQL}) ON movie_id = id""")

_EDITED_CATALOG_SQL = cleaned_sql(f"({CATALOG_UPSERT_SQL})")

_RESTATED_SQL = stored_sql(
    enriched_sql(f"({PARSE_PLAYS_SQL})", f"({_EDITED_CATALOG_SQL})")
)

WAREHOUSE_RESTATE_SQL = f"SELECT movie_id, title, genres, year, country, {_TOTALS_SQL} FROM ({_RESTATED_SQL}) GROUP BY ALL"

WAREHOUSE_AUDIT_SQL = f"""
SELECT year, country, sum(stored)::BIGINT AS stored_rows, sum(expected)::BIGINT AS expected_rows,
    CASE WHEN stored_rows = 0 THEN 'missing' WHEN expected_rows = 0 THEN 'surplus'
        WHEN bool_or(stored <> expected) THEN 'differs' ELSE 'ok' END AS status
FROM (SELECT * EXCLUDE (is_stored), count(*) FILTER (is_stored) AS stored, count(*) FILTER (NOT is_stored) AS expected
    FROM (SELECT *, true AS is_stored FROM ({WAREHOUSE_ROUNDTRIP_SQL}) UNION ALL SELECT *, false FROM ({_RESTATED_SQL}))
    GROUP BY ALL)
GROUP BY year, country"""

_NOT_ERASED_PREDICATE = (
    "user_id NOT IN (SELECT user_id FROM erasure_requests WHERE user_id IS NOT NULL)"
)

VIEWER_ERASURE_SQL = f"""
SELECT 'warehouse' AS store, * FROM ({WAREHOUSE_ROUNDTRIP_SQL}) WHERE {_NOT_ERASED_PREDICATE}
UNION ALL BY NAME SELECT 'archive' AS store, * FROM play_archive WHERE {_NOT_ERASED_PREDICATE}"""

WAREHOUSE_LIFECYCLE_SQL = f"""
WITH stages(stage, is_erased, is_edited, is_whole) AS (VALUES
    ('loaded', false, false, false), ('compacted', false, false, false), ('erased', true, false, false),
    ('restated', true, true, false), ('extended', true, true, true), ('retried', true, true, true)),
catalogs AS (
    SELECT false AS is_edited, * FROM ({CLEAN_CATALOG_SQL}) UNION ALL SELECT true, * FROM ({_EDITED_CATALOG_SQL}))
SELECT stage, nullif(year, '') AS year, nullif(country, '') AS country, count(*) AS n_rows,
    count(DISTINCT user_id) AS viewers, {MINUTES_SQL} AS total_minutes
FROM ({PLAY_LINES_SQL}) JOIN catalogs ON movie_id = id JOIN stages USING (is_edited)
WHERE (NOT is_erased OR {_NOT_ERASED_PREDICATE})
    AND (is_whole OR received_at < (SELECT date_trunc('month', max(received_at)) FROM playback_logs))
GROUP BY ALL"""

ARCHIVE_MERGE_SQL = f"""
SELECT played_at, user_id, movie_id, coalesce(logged, archived) AS duration_minutes,
    CASE WHEN archived IS NULL THEN 'inserted' WHEN logged <> archived THEN 'updated' ELSE 'unchanged' END AS outcome
FROM (SELECT played_at, user_id, movie_id, max(duration_minutes) AS archived FROM play_archive GROUP BY ALL)
FULL JOIN (
    SELECT played_at, user_id, movie_id, last(duration_minutes ORDER BY received_at, duration_minutes) AS logged
    FROM ({PLAY_LINES_SQL}) GROUP BY ALL
) USING (played_at, user_id, movie_id)"""

GENRE_DAILY_INCREMENTAL_SQL = f"""
SELECT started::DATE AS play_date, genre, count(*) AS plays, {MINUTES_SQL} AS total_minutes
FROM ({timed_sql(f"({PARSE_PLAYS_SQL})")}) JOIN ({CATALOG_PIECES_SQL}) ON movie_id = id GROUP BY ALL"""
