"""DuckDB reference queries for the reports in ``catalog``."""

from watchtally.plans.core_sql import PARSE_PLAYS_SQL, cleaned_sql, timed_sql
from watchtally.plans.quality_sql import CSV_CATALOG_SQL

_RECORD_COLUMNS = "id, title, genres, subscription_price, release_date, country"

CATALOG_UPSERT_SQL = f"""
SELECT {_RECORD_COLUMNS} FROM movie_catalog ANTI JOIN catalog_changes USING (id)
UNION ALL
SELECT {_RECORD_COLUMNS} FROM catalog_changes WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT is_deleted"""

CATALOG_HISTORY_SQL = f"""
SELECT *, (SELECT min(changed_at) FROM catalog_changes c
    WHERE c.id = v.id AND (valid_from IS NULL OR changed_at > valid_from)) AS valid_to
FROM (
    SELECT {_RECORD_COLUMNS}, NULL::TIMESTAMP AS valid_from FROM movie_catalog
    UNION ALL
    SELECT {_RECORD_COLUMNS}, changed_at FROM catalog_changes
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1 AND NOT is_deleted
) v WHERE id IS NOT NULL"""

ENRICH_PLAYS_AS_OF_SQL = f"""
SELECT user_id, movie_id, duration_minutes, played_at, title, genres, year, country, subscription_price
FROM ({timed_sql(f"({PARSE_PLAYS_SQL})")}) JOIN ({cleaned_sql(f"({CATALOG_HISTORY_SQL})")}) ON movie_id = id
WHERE coalesce(valid_from <= started, true) AND coalesce(started < valid_to, true)"""

PRICE_CHANGE_IMPACT_SQL = f"""
WITH versions AS ({cleaned_sql(f"({CATALOG_HISTORY_SQL})")}),
repricings AS (
    SELECT id AS movie_id, valid_from AS changed_at,
        (SELECT min(subscription_price) FROM versions o WHERE o.id = v.id AND o.valid_to = v.valid_from) AS old_price,
        subscription_price AS new_price
    FROM versions v),
plays AS (
    SELECT DISTINCT user_id, movie_id, started
    FROM ({timed_sql(f"({PARSE_PLAYS_SQL} UNION ALL BY NAME FROM play_archive)")})),
days AS (SELECT DISTINCT started::DATE AS day FROM plays)
SELECT *, (SELECT count(*) FROM days WHERE changed_at::DATE - day BETWEEN 1 AND 7) AS days_before,
    (SELECT count(*) FROM days WHERE day - changed_at::DATE BETWEEN 1 AND 7) AS days_after
FROM (SELECT repricings.*, count(*) FILTER (changed_at::DATE - started::DATE BETWEEN 1 AND 7) AS plays_before,
        count(*) FILTER (started::DATE - changed_at::DATE BETWEEN 1 AND 7) AS plays_after
    FROM repricings LEFT JOIN plays USING (movie_id) WHERE old_price <> new_price GROUP BY ALL)"""


def _record_sets_sql(catalog: str) -> str:
    fields = "list_transform([title, genres, subscription_price, release_date, country], lambda t: coalesce(t, ''))"
    return f"""SELECT id, count(*) AS n, list_sort(list(DISTINCT {fields})) AS records
        FROM {catalog} WHERE id IS NOT NULL GROUP BY id"""


CATALOG_SNAPSHOT_DIFF_SQL = f"""
SELECT id, CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed' ELSE 'changed' END AS status,
    coalesce(a.n, 0) AS old_rows, coalesce(b.n, 0) AS new_rows
FROM ({_record_sets_sql("movie_catalog")}) a FULL JOIN ({_record_sets_sql(f"({CSV_CATALOG_SQL})")}) b USING (id)
WHERE a.records IS DISTINCT FROM b.records"""
