"""DuckDB SQL equivalents of the reports in ``quality``."""

from watchtally.plans.core_sql import (
    CLEAN_CATALOG_SQL,
    LINE_NUMBERS_SQL,
    MINUTES_SQL,
    PARSE_PLAYS_SQL,
    PLAY_LINES_SQL,
    parsed_lines_sql,
    timed_sql,
)

CSV_RECORDS_SQL = r"""
SELECT *, fields[1] IS NOT NULL AND id IS NULL AS is_malformed
FROM (
    SELECT file_name, line_no,
        list_transform(
            regexp_extract_all(value || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
            lambda f: nullif(if(starts_with(f, '"'), regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f), '')
        ) AS fields
    FROM catalog_csv WHERE regexp_matches(value, '[^\x00-\x20]')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1
), LATERAL (
    SELECT CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END AS id)"""

CSV_CATALOG_SQL = f"""
SELECT id, fields[2] AS title, fields[3] AS genres, fields[4] AS subscription_price, fields[5] AS release_date,
    fields[6] AS country
FROM ({CSV_RECORDS_SQL}) WHERE NOT is_malformed"""

LOG_QUARANTINE_SQL = f"""
SELECT value, server, received_at, CASE
    WHEN NOT starts_with(value, '[INFO]') THEN 'not_info'
    WHEN len(string_split(value, '|')) < 4 THEN 'missing_field'
    WHEN user_id IS NULL THEN 'bad_user'
    WHEN movie_id IS NULL THEN 'bad_movie'
    ELSE 'bad_duration' END AS reason
FROM ({LINE_NUMBERS_SQL}) WHERE NOT is_play"""

_REPAIRED_LINES_SQL = rf"""
SELECT * REPLACE (value
    .regexp_replace('(?i)^\s*\[info\]', '[INFO]')
    .regexp_replace('\|+', '|', 'g')
    .regexp_replace('\|(User|Dur)[:=]\pZ*', '|\1:', 'g')
    .regexp_replace('\|Play:Movie(\d)', '|Play:Movie_\1', 'g')
    .regexp_replace('(\|Dur:[+-]?\d+) ?min(\||$)', '\1\2', 'g') AS value)
FROM (SELECT * REPLACE (unnest(value.regexp_replace('(\d)(\[[A-Z]+\] )', '\1' || chr(10) || '\2', 'g')
    .string_split(chr(10))) AS value) FROM ({LOG_QUARANTINE_SQL}))"""

RECOVERED_PLAYS_SQL = f"""
SELECT played_at, user_id, movie_id, duration_minutes, server, received_at, reason
FROM ({parsed_lines_sql(f"({_REPAIRED_LINES_SQL})")}) WHERE is_play"""

DAILY_LOAD_RECONCILIATION_SQL = f"""
SELECT received_at::DATE AS received_on, count(*) AS n_lines, count(*) FILTER (NOT is_play) AS rejected,
    count(*) FILTER (is_play) AS plays, count(*) FILTER (is_play AND pairs = 0) AS orphans,
    sum(greatest(pairs - 1, 0))::BIGINT AS multiplied, sum(pairs)::BIGINT AS enriched
FROM (SELECT *, if(is_play, (SELECT count(*) FROM movie_catalog WHERE id = movie_id), 0) AS pairs
    FROM ({LINE_NUMBERS_SQL}))
GROUP BY received_on"""

LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT server, count(*) AS plays, count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 48 * 3600) AS late,
    quantile_disc(delay, 0.5) FILTER (delay >= 0) AS p50_delay_s,
    quantile_disc(delay, 0.99) FILTER (delay >= 0) AS p99_delay_s
FROM (SELECT server, floor(epoch(received_at))::BIGINT - start_s AS delay FROM ({timed_sql(f"({PLAY_LINES_SQL})")}))
GROUP BY server"""

SERVER_ERROR_BURSTS_SQL = """
WITH daily AS (
    SELECT server, received_at::DATE AS received_on, count(*) AS n_lines,
        count(*) FILTER (starts_with(value, '[ERROR]')) AS errors,
        count(*) FILTER (starts_with(value, '[WARN]')) AS warnings
    FROM playback_logs GROUP BY ALL)
SELECT d.*, sum(e.errors) / sum(e.n_lines) AS baseline_rate,
    coalesce(d.errors >= 3 AND d.errors * sum(e.n_lines) > 3 * sum(e.errors) * d.n_lines, false) AS is_burst
FROM daily d LEFT JOIN daily e
    ON d.server IS NOT DISTINCT FROM e.server AND d.received_on - e.received_on BETWEEN 1 AND 7
GROUP BY d.server, d.received_on, d.n_lines, d.errors, d.warnings"""

TITLE_ERROR_RATES_SQL = f"""
SELECT movie_id, n - errors AS plays, errors, errors / n AS error_rate,
    coalesce((errors - n * overall) / nullif(sqrt(n * overall * (1 - overall)), 0), 0) AS deviations,
    errors >= 5 AND deviations > 4 AS is_faulty
FROM (SELECT movie_id, count(*) AS n, count(*) FILTER (NOT is_play) AS errors,
        sum(errors) OVER () / sum(n) OVER () AS overall
    FROM ({LINE_NUMBERS_SQL})
    WHERE is_play OR starts_with(value, '[ERROR]') AND user_id IS NOT NULL AND movie_id IS NOT NULL
    GROUP BY movie_id)"""

REPEATED_PLAY_INFLATION_SQL = f"""
SELECT started::DATE AS play_date, count(*) AS n_lines, count(*) FILTER (nth_line = 1) AS plays,
    count(*) FILTER (nth_line > 1 AND nth_copy = 1) AS second_reports, count(*) FILTER (nth_copy > 1) AS redeliveries,
    {MINUTES_SQL} AS logged_minutes,
    TRY_CAST(sum(duration_minutes) FILTER (nth_line = 1) AS BIGINT) AS true_minutes
FROM (SELECT *, row_number() OVER reports AS nth_line, nth_line - rank() OVER reports + 1 AS nth_copy
    FROM ({timed_sql(f"({PARSE_PLAYS_SQL})")})
    WINDOW reports AS (PARTITION BY user_id, movie_id, played_at ORDER BY duration_minutes DESC))
GROUP BY play_date"""

CATALOG_CSV_AUDIT_SQL = f"""
SELECT file_name, line_no, CASE
    WHEN is_malformed THEN 'bad_id'
    WHEN len(fields) < 6 THEN 'too_few_fields'
    WHEN len(fields) > 6 THEN 'too_many_fields'
    WHEN id IS NULL THEN 'missing_id' END AS problem, len(fields)::INT AS n_fields
FROM ({CSV_RECORDS_SQL}) WHERE problem IS NOT NULL"""

_CATALOG_RULES = {
    "missing_id": "id IS NULL",
    "repeated_id": "id IN (SELECT id FROM movie_catalog GROUP BY id HAVING count(*) > 1)",
    "missing_title": "coalesce(trim(title, ' '), '') = ''",
    "unknown_genres": "genres IN ('Unknown', '')",
    "bad_price": "coalesce(subscription_price < 0, true)",
    "bad_year": "NOT regexp_full_match(coalesce(year, ''), '[0-9]{4}')",
    "bad_country": "NOT regexp_full_match(coalesce(country, ''), '[A-Z]{2}')",
}

CATALOG_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS rule_name, count(*) FILTER (broken) AS n_rows, avg(broken::INT) AS share
    FROM (SELECT coalesce({rule}, false) AS broken FROM ({CLEAN_CATALOG_SQL}))"""
    for name, rule in _CATALOG_RULES.items()
)

ORPHAN_PLAYS_SQL = f"""
SELECT movie_id, count(*) AS plays, count(DISTINCT user_id) AS viewers, {MINUTES_SQL} AS total_minutes
FROM ({PARSE_PLAYS_SQL}) ANTI JOIN movie_catalog ON movie_id = id GROUP BY movie_id"""

REPEATED_ID_INFLATION_SQL = f"""
SELECT id, catalog_rows, versions, count(movie_id) AS plays, count(movie_id) * (catalog_rows - 1) AS extra_plays,
    TRY_CAST(coalesce(sum(duration_minutes), 0) * (catalog_rows - 1) AS BIGINT) AS extra_minutes
FROM (SELECT id, count(*) AS catalog_rows, count(DISTINCT movie_catalog) AS versions
    FROM movie_catalog WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
LEFT JOIN ({PARSE_PLAYS_SQL}) ON movie_id = id GROUP BY id, catalog_rows, versions"""

DELIVERY_OUTAGES_SQL = """
WITH deliveries AS (
    SELECT server, received_at, count(*) AS n FROM playback_logs WHERE server IS NOT NULL GROUP BY ALL),
silences AS (
    SELECT server, received_at AS silent_from, lead(received_at) OVER own AS resumed_at,
        coalesce(lead(n) OVER own, 0) AS backlog_lines, sum(n) OVER (PARTITION BY server) AS own_lines
    FROM deliveries WINDOW own AS (PARTITION BY server ORDER BY received_at)),
measured AS (
    SELECT *, (epoch_us(until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
    FROM (SELECT *, coalesce(resumed_at, (SELECT max(received_at) FROM playback_logs)) AS until FROM silences))
SELECT server, silent_from, resumed_at, silent_seconds, lines_elsewhere,
    lines_elsewhere * own_lines / nullif((SELECT count(*) FROM playback_logs) - own_lines, 0) AS expected_lines,
    backlog_lines
FROM (SELECT *,
        (SELECT count(*) FROM playback_logs WHERE received_at > silent_from AND received_at < until) AS lines_elsewhere
    FROM measured WHERE silent_seconds >= 4 * 3600)"""
