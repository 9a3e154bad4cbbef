"""DuckDB SQL equivalents of the reports in ``viewing``."""

from watchtally.plans.core_sql import (
    CATALOG_PIECES_SQL,
    CLEAN_CATALOG_SQL,
    MINUTES_SQL,
    PARSE_PLAYS_SQL,
    TITLE_GENRES_SQL,
    parse_timestamp_sql,
    timed_sql,
)

TIMED_ARCHIVE_SQL = timed_sql("play_archive")


GENRE_MONTHLY_TREND_SQL = f"""
WITH monthly AS (
    SELECT date_trunc('month', started)::DATE AS play_month, genre, {MINUTES_SQL} AS total_minutes
    FROM ({TIMED_ARCHIVE_SQL}) JOIN ({CATALOG_PIECES_SQL}) ON movie_id = id GROUP BY ALL)
SELECT m.*, (rank() OVER (PARTITION BY m.play_month ORDER BY m.total_minutes DESC))::INT AS month_rank,
    m.total_minutes - p.total_minutes AS change_minutes
FROM monthly m LEFT JOIN monthly p ON m.genre = p.genre AND m.play_month = p.play_month + INTERVAL 1 MONTH"""

GENRE_APPORTIONED_HOURS_SQL = f"""
WITH tidy AS (
    SELECT id, coalesce(list(DISTINCT lower(trim(genre, ' '))) FILTER (trim(genre, ' ') <> ''), ['unknown']) AS names
    FROM ({CATALOG_PIECES_SQL}) GROUP BY id)
SELECT genre, sum(minutes) / 60 AS hours
FROM (SELECT unnest(names) AS genre, duration_minutes / len(names) AS minutes
    FROM (SELECT DISTINCT * FROM ({PARSE_PLAYS_SQL})) JOIN tidy ON movie_id = id
    WHERE starts_with(played_at, '2026') AND duration_minutes > 0)
GROUP BY genre"""

TOP_TITLES_PER_COUNTRY_SQL = f"""
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY {MINUTES_SQL} DESC, movie_id))::INT AS place,
    movie_id,
    {MINUTES_SQL} AS total_minutes, count(DISTINCT user_id) AS viewers
FROM play_archive JOIN (SELECT DISTINCT id, country FROM movie_catalog) ON movie_id = id
GROUP BY country, movie_id QUALIFY place <= 10"""

WATCH_TIME_CUBE_SQL = f"""
SELECT ['year_country', 'year', 'country', 'all'][grouping(year, country) + 1] AS grain, year, country,
    count(*) AS plays, count(DISTINCT user_id) AS viewers, {MINUTES_SQL} AS total_minutes
FROM play_archive JOIN ({CLEAN_CATALOG_SQL}) ON movie_id = id GROUP BY CUBE (year, country) HAVING count(*) > 0"""

TITLE_SCORECARD_SQL = f"""
SELECT id, title, count(movie_id) AS plays, count(DISTINCT user_id) AS viewers,
    count(DISTINCT user_id) FILTER (starts > 1) AS repeat_viewers, if(plays = 0, 0, {MINUTES_SQL}) AS total_minutes,
    median(duration_minutes) AS median_minutes
FROM (SELECT id, min(title) AS title FROM movie_catalog WHERE id IS NOT NULL GROUP BY id)
LEFT JOIN (SELECT *, count(DISTINCT played_at) OVER (PARTITION BY user_id, movie_id) AS starts
    FROM (SELECT DISTINCT * FROM play_archive)) ON movie_id = id
GROUP BY id, title"""

TRENDING_TITLES_SQL = f"""
WITH weekly AS (
    SELECT date_trunc('week', started)::DATE AS week_start, movie_id, count(DISTINCT user_id) AS viewers
    FROM ({TIMED_ARCHIVE_SQL}) GROUP BY ALL)
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY viewers - previous_viewers DESC, movie_id))::INT AS place,
    movie_id, viewers, previous_viewers
FROM (SELECT w.*, coalesce(p.viewers, 0) AS previous_viewers
    FROM weekly w LEFT JOIN weekly p ON w.movie_id = p.movie_id AND w.week_start = p.week_start + 7)
WHERE viewers > previous_viewers QUALIFY place <= 10"""

PRICE_BAND_ENGAGEMENT_SQL = f"""
SELECT CASE WHEN price IS NULL THEN 'unknown' WHEN price < 5 THEN 'under_5' WHEN price < 10 THEN '5_to_10'
        WHEN price < 15 THEN '10_to_15' ELSE '15_up' END AS price_band,
    count(DISTINCT id) AS titles, count(movie_id) AS plays, count(DISTINCT user_id) AS viewers,
    if(plays = 0, 0, {MINUTES_SQL}) AS total_minutes
FROM (SELECT id, min(subscription_price) FILTER (isfinite(subscription_price) AND subscription_price >= 0) AS price
    FROM ({CLEAN_CATALOG_SQL}) WHERE id IS NOT NULL GROUP BY id)
LEFT JOIN play_archive ON movie_id = id GROUP BY price_band"""

RELEASE_AGE_CURVE_SQL = f"""
SELECT floor((started::DATE - released::DATE) / 7)::INT AS age_weeks, count(DISTINCT movie_id) AS titles,
    count(*) AS plays, {MINUTES_SQL} AS total_minutes
FROM ({TIMED_ARCHIVE_SQL})
JOIN (SELECT id, min({parse_timestamp_sql("release_date || ' 00:00:00'")}) AS released FROM movie_catalog GROUP BY id)
    ON movie_id = id
WHERE released IS NOT NULL GROUP BY age_weeks"""

TITLE_CONCENTRATION_SQL = f"""
SELECT movie_id, TRY_CAST(exact AS BIGINT) AS total_minutes, row_number() OVER ranking AS place,
    sum(exact) OVER ranking / sum(exact) OVER () AS running_share
FROM (SELECT movie_id, sum(duration_minutes) AS exact FROM play_archive WHERE duration_minutes > 0 GROUP BY movie_id)
WINDOW ranking AS (ORDER BY exact DESC, movie_id)"""

SERIES_DROP_OFF_SQL = r"""
WITH episodes AS (
    SELECT id, trim(parts.series, ' ') AS series, TRY_CAST(parts.number AS INT) AS number
    FROM (SELECT id, regexp_extract(lower(trim(title, ' ')), '^([^:]*?)(?: (\d+))?(?::|$)', ['series', 'number']) parts
        FROM movie_catalog WHERE id IS NOT NULL)
    WHERE series <> '' QUALIFY count(number) OVER (PARTITION BY series) > 0),
seen AS (
    SELECT DISTINCT user_id, series, coalesce(number, 1) AS episode FROM episodes JOIN play_archive ON movie_id = id)
SELECT series, episode, next_episode, count(*) AS viewers,
    CASE WHEN next_episode IS NOT NULL THEN count(*) FILTER (next_seen = next_episode) END AS went_on,
    went_on / viewers AS carry_over
FROM (SELECT *, lead(episode) OVER (PARTITION BY user_id, series ORDER BY episode) AS next_seen,
        (SELECT min(coalesce(number, 1)) FROM episodes e
            WHERE e.series = seen.series AND coalesce(number, 1) > episode) AS next_episode
    FROM seen)
GROUP BY series, episode, next_episode"""

VIEWER_PROFILES_SQL = f"""
WITH plays AS (SELECT DISTINCT *, started::DATE AS play_date FROM ({TIMED_ARCHIVE_SQL})),
days AS (SELECT DISTINCT user_id, play_date FROM plays),
streaks AS (
    SELECT user_id, max(length) AS longest_streak
    FROM (SELECT a.user_id, b.play_date - a.play_date + 1 AS length
        FROM days a JOIN days b ON a.user_id = b.user_id AND a.play_date <= b.play_date
        QUALIFY row_number() OVER (PARTITION BY a.user_id, a.play_date ORDER BY b.play_date) = length)
    GROUP BY user_id),
favourites AS (
    SELECT user_id, genre AS top_genre FROM plays JOIN ({TITLE_GENRES_SQL}) ON movie_id = id GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sum(duration_minutes) DESC, genre) = 1)
SELECT user_id, count(*) AS plays, count(DISTINCT movie_id) AS titles, {MINUTES_SQL} AS total_minutes,
    count(DISTINCT play_date) AS active_days, max(play_date) AS last_day, longest_streak, top_genre
FROM plays JOIN streaks USING (user_id) LEFT JOIN favourites USING (user_id) GROUP BY ALL"""

ROLLING_ACTIVE_VIEWERS_SQL = f"""
WITH days AS (SELECT DISTINCT user_id, started::DATE AS active_on FROM ({TIMED_ARCHIVE_SQL}))
SELECT play_date, count(DISTINCT user_id) FILTER (play_date = active_on) AS viewers_1d,
    count(DISTINCT user_id) FILTER (play_date - active_on < 7) AS viewers_7d, count(DISTINCT user_id) AS viewers_28d
FROM (SELECT DISTINCT active_on AS play_date FROM days) JOIN days ON active_on BETWEEN play_date - 27 AND play_date
GROUP BY play_date"""

COHORT_RETENTION_SQL = f"""
WITH weeks AS (SELECT user_id, date_trunc('week', started)::DATE AS week_start FROM ({TIMED_ARCHIVE_SQL})),
members AS (
    SELECT user_id, min(week_start) AS cohort_week, count(*) OVER (PARTITION BY min(week_start)) AS cohort_size
    FROM weeks GROUP BY user_id)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_since, count(DISTINCT user_id) AS viewers,
    cohort_size, count(DISTINCT user_id) / cohort_size AS retention
FROM weeks JOIN members USING (user_id) GROUP BY cohort_week, weeks_since, cohort_size"""

HOURLY_CONCURRENCY_SQL = f"""
WITH plays AS (
    SELECT DISTINCT *, start_s + 60 * duration_minutes AS end_s FROM ({TIMED_ARCHIVE_SQL})
    WHERE duration_minutes BETWEEN 1 AND 1440),
parts AS (
    SELECT hour_s, greatest(start_s, hour_s) AS from_s, least(end_s, hour_s + 3600) AS to_s
    FROM (SELECT *, unnest(range(floor(start_s / 3600)::BIGINT * 3600, end_s, 3600)) AS hour_s FROM plays)),
running AS (
    SELECT hour_s, count(*) AS streams
    FROM (SELECT DISTINCT hour_s, from_s AS instant FROM parts) JOIN parts USING (hour_s)
    WHERE from_s <= instant AND instant < to_s GROUP BY hour_s, instant)
SELECT make_timestamp(hour_s * 1000000) AS hour_start, peak_streams, sum(to_s - from_s)::BIGINT AS streamed_seconds
FROM parts JOIN (SELECT hour_s, max(streams) AS peak_streams FROM running GROUP BY hour_s) USING (hour_s)
GROUP BY ALL"""

OVERLAPPING_STREAMS_SQL = f"""
WITH plays AS (
    SELECT user_id, start_s, start_s + 60 * max(duration_minutes)::HUGEINT AS end_s FROM ({TIMED_ARCHIVE_SQL})
    WHERE duration_minutes > 0 GROUP BY user_id, movie_id, start_s),
spans AS (
    SELECT user_id, sum(sum(change)) OVER timeline AS streams, lead(instant) OVER timeline - instant AS seconds
    FROM (SELECT user_id, start_s AS instant, 1 AS change FROM plays UNION ALL SELECT user_id, end_s, -1 FROM plays)
    GROUP BY user_id, instant WINDOW timeline AS (PARTITION BY user_id ORDER BY instant))
SELECT user_id, max(streams)::BIGINT AS peak_streams,
    TRY_CAST(sum(seconds) FILTER (streams >= 1) AS BIGINT) AS active_seconds,
    TRY_CAST(sum(seconds) FILTER (streams >= 2) AS BIGINT) AS overlap_seconds
FROM spans GROUP BY user_id HAVING peak_streams >= 2"""

TITLE_ACQUISITION_SQL = f"""
WITH plays AS (
    SELECT *, start_s - lag(start_s) OVER history AS pause_s, row_number() OVER history AS number
    FROM (SELECT DISTINCT * FROM ({TIMED_ARCHIVE_SQL}))
    WINDOW history AS (PARTITION BY user_id ORDER BY start_s, duration_minutes, movie_id)),
openers AS (SELECT user_id, number, movie_id FROM plays WHERE coalesce(pause_s >= 28 * 86400, true))
SELECT o.movie_id, count(*) FILTER (pause_s IS NULL) AS new_viewers,
    count(*) FILTER (pause_s >= 28 * 86400) AS comebacks, count(*) AS spell_plays, {MINUTES_SQL} AS spell_minutes
FROM plays p ASOF JOIN openers o ON p.user_id = o.user_id AND p.number >= o.number GROUP BY o.movie_id"""
