"""DuckDB reference queries for the reports in ``core``, plus SQL fragments shared by the other queries."""


def parse_number_sql(expr: str) -> str:
    """Build an expression that parses a logged number as BIGINT, truncating any fractional part."""
    padding = r"[\x00-\x20\x7F]*"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '{padding}[+-]?[0-9]+(\.[0-9]*)?{padding}')
            THEN TRY_CAST(regexp_extract({expr}, '[+-]?[0-9]+') AS BIGINT)
        WHEN regexp_full_match({expr}, '{padding}[+-]?\.[0-9]*{padding}') THEN 0 END"""


def parse_timestamp_sql(expr: str) -> str:
    """Build an expression that parses a timestamp in the exact log format, returning null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}(-[0-9][0-9]){{2}} ([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}')
        AND NOT starts_with({expr}, '0000') THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"""


def timed_sql(plays: str) -> str:
    """Build a query for plays with a valid timestamp, adding the start time as ``started`` and ``start_s``."""
    return f"""SELECT *, epoch(started)::BIGINT AS start_s
        FROM (SELECT *, {parse_timestamp_sql("played_at")} AS started FROM {plays}) WHERE started IS NOT NULL"""


def cleaned_sql(catalog: str) -> str:
    """Build a query that cleans a raw catalog relation, passing other columns through unchanged."""
    return f"""SELECT * REPLACE (
            coalesce(replace(genres, '|', ','), 'Unknown') AS genres,
            TRY_CAST(replace(subscription_price, '$', '') AS DOUBLE) AS subscription_price,
            replace(release_date, 'invalid-date', 'ERROR') AS release_date),
        string_split(replace(release_date, 'invalid-date', 'ERROR'), '-')[1] AS year
        FROM {catalog}"""


def enriched_sql(plays: str, catalog: str) -> str:
    """Build a query that inner joins plays to a cleaned catalog."""
    return f"""SELECT user_id, movie_id, duration_minutes, played_at, title, genres, year, country
        FROM {plays} JOIN {catalog} ON movie_id = id"""


def raw_fields_sql(logs: str) -> str:
    """Build a query that adds the four raw string fields of a play to each log line."""
    return f"""SELECT *, substr(value, 8, 19) AS played_at,
        string_split(string_split(value, '|')[2], ':')[2] AS user_text,
        string_split(string_split(value, '|')[3], '_')[2] AS movie_text,
        string_split(string_split(value, '|')[4], ':')[2] AS duration_text
        FROM {logs}"""


def parsed_lines_sql(logs: str) -> str:
    """Build a query that adds the parsed play columns and an ``is_play`` flag to each log line."""
    return f"""SELECT *, starts_with(value, '[INFO]')
            AND user_id IS NOT NULL AND movie_id IS NOT NULL AND duration_minutes IS NOT NULL AS is_play
        FROM (SELECT *, {parse_number_sql("user_text")} AS user_id,
                {parse_number_sql("movie_text")} AS movie_id, {parse_number_sql("duration_text")} AS duration_minutes
            FROM ({raw_fields_sql(logs)}))"""


MINUTES_SQL = "TRY_CAST(sum(duration_minutes) AS BIGINT)"

LINE_PIECES_SQL = raw_fields_sql("playback_logs")

LINE_NUMBERS_SQL = parsed_lines_sql("playback_logs")

PLAY_LINES_SQL = f"SELECT * FROM ({LINE_NUMBERS_SQL}) WHERE is_play"

FILTER_LOG_LEVEL_SQL = (
    "SELECT value FROM playback_logs WHERE starts_with(value, '[INFO]')"
)

EXTRACT_LOG_FIELDS_SQL = f"""
SELECT played_at, user_text AS user_id, movie_text AS movie_id, duration_text AS duration_minutes
FROM ({LINE_PIECES_SQL}) WHERE starts_with(value, '[INFO]')"""

PARSE_PLAYS_SQL = (
    f"SELECT played_at, user_id, movie_id, duration_minutes FROM ({PLAY_LINES_SQL})"
)

CLEAN_CATALOG_SQL = cleaned_sql("movie_catalog")

CATALOG_PRICE_SQL = f"SELECT id, subscription_price FROM ({CLEAN_CATALOG_SQL})"

CATALOG_GENRES_SQL = f"SELECT id, genres FROM ({CLEAN_CATALOG_SQL})"

CATALOG_RELEASE_YEAR_SQL = f"SELECT id, release_date, year FROM ({CLEAN_CATALOG_SQL})"

CATALOG_PIECES_SQL = f"SELECT id, country, unnest(string_split(genres, ',')) AS genre FROM ({CLEAN_CATALOG_SQL})"

TITLE_GENRES_SQL = f"SELECT DISTINCT id, genre FROM ({CATALOG_PIECES_SQL})"

ENRICH_PLAYS_SQL = enriched_sql(f"({PARSE_PLAYS_SQL})", f"({CLEAN_CATALOG_SQL})")

FILTER_PLAY_PERIOD_SQL = (
    f"SELECT * FROM ({ENRICH_PLAYS_SQL}) WHERE starts_with(played_at, '2026')"
)

EXPLODE_GENRES_SQL = f"""
SELECT user_id, movie_id, duration_minutes, played_at, unnest(string_split(genres, ',')) AS genre
FROM ({FILTER_PLAY_PERIOD_SQL})"""

GENRE_WATCH_TIME_SQL = f"SELECT genre, {MINUTES_SQL} AS total_minutes FROM ({EXPLODE_GENRES_SQL}) GROUP BY genre"

TOP_GENRES_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_minutes DESC NULLS LAST, genre))::INT AS place, genre, total_minutes
FROM ({GENRE_WATCH_TIME_SQL}) QUALIFY place <= 10"""

PLAY_END_TIME_SQL = f"""
SELECT user_id, movie_id, duration_minutes, played_at, start_s,
    TRY_CAST(start_s::HUGEINT + TRY_CAST(duration_minutes::HUGEINT * 60 AS BIGINT) AS BIGINT) AS end_s
FROM (SELECT *, epoch({parse_timestamp_sql("played_at")})::BIGINT AS start_s FROM ({ENRICH_PLAYS_SQL}))"""

PLAY_GAPS_SQL = f"""
SELECT user_id, movie_id, duration_minutes, played_at, end_s, prev_end_s,
    TRY_CAST(start_s::HUGEINT - prev_end_s AS BIGINT) / 60 AS gap_minutes,
    coalesce(gap_minutes > 0 AND gap_minutes < 20, false) AS is_binge
FROM (SELECT *, lag(end_s) OVER (PARTITION BY user_id ORDER BY played_at, duration_minutes, movie_id) AS prev_end_s
    FROM ({PLAY_END_TIME_SQL}))"""

PREVIOUS_PLAY_END_SQL = f"SELECT user_id, movie_id, duration_minutes, played_at, prev_end_s FROM ({PLAY_GAPS_SQL})"

BINGE_COUNTS_SQL = f"SELECT user_id, count(*) AS binge_count FROM ({PLAY_GAPS_SQL}) WHERE is_binge GROUP BY user_id"

TOP_BINGE_WATCHERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY binge_count DESC, user_id))::INT AS place, user_id, binge_count
FROM ({BINGE_COUNTS_SQL}) QUALIFY place <= 10"""

BINGE_THRESHOLD_SWEEP_SQL = f"""
SELECT max_gap_minutes, count(user_id) AS binges, count(DISTINCT user_id) AS binge_users
FROM (SELECT unnest([5, 10, 20, 30, 60, 120]) AS max_gap_minutes)
LEFT JOIN ({PLAY_GAPS_SQL}) ON gap_minutes > 0 AND gap_minutes < max_gap_minutes
GROUP BY max_gap_minutes"""
