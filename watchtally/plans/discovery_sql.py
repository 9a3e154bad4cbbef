"""DuckDB reference queries for the reports in ``discovery``, except those that iterate until convergence."""

from watchtally.plans.core_sql import CLEAN_CATALOG_SQL, MINUTES_SQL, TITLE_GENRES_SQL
from watchtally.plans.viewing_sql import TIMED_ARCHIVE_SQL


def _connected_components_sql(
    edges_sql: str, node_col: str, component_col: str, size_col: str
) -> str:
    return f"""
WITH RECURSIVE links(a, b) AS ({edges_sql}),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached(origin, node) AS (SELECT a, a FROM edges UNION SELECT origin, b FROM reached JOIN edges ON node = a)
SELECT origin AS {node_col}, min(node) AS {component_col}, count(*) AS {size_col} FROM reached GROUP BY origin"""


SEQUENCED_PLAYS_SQL = f"""
SELECT *, lead(movie_id) OVER timeline AS next_movie_id,
    coalesce(start_s - lag(end_s) OVER timeline BETWEEN 1 AND 1199, false) AS continues,
    coalesce(lead(start_s) OVER timeline - end_s BETWEEN 1 AND 1199, false) AS continued
FROM (SELECT DISTINCT *, start_s + 60 * duration_minutes::HUGEINT AS end_s FROM ({TIMED_ARCHIVE_SQL}))
WINDOW timeline AS (PARTITION BY user_id ORDER BY start_s, duration_minutes, movie_id)"""

TITLE_TRANSITIONS_SQL = f"""
SELECT movie_id, next_movie_id, count(*) AS n_steps, count(*) / sum(count(*)) OVER (PARTITION BY movie_id) AS share
FROM ({SEQUENCED_PLAYS_SQL}) WHERE continued AND movie_id <> next_movie_id GROUP BY movie_id, next_movie_id"""

BINGE_SESSIONS_SQL = f"""
SELECT user_id, session_no, min(played_at) AS first_played_at, max(played_at) AS last_played_at, count(*) AS plays,
    count(DISTINCT movie_id) AS titles, {MINUTES_SQL} AS total_minutes
FROM (SELECT *, count(*) FILTER (NOT continues)
        OVER (PARTITION BY user_id ORDER BY start_s, duration_minutes, movie_id) AS session_no
    FROM ({SEQUENCED_PLAYS_SQL}) WHERE continues OR continued)
GROUP BY user_id, session_no"""

NEXT_TITLE_AFTER_BINGE_SQL = f"""
SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY n_steps DESC, next_movie_id))::INT AS place,
    next_movie_id, n_steps, share
FROM ({TITLE_TRANSITIONS_SQL}) QUALIFY place <= 5"""

GENRE_BINGE_TRANSITIONS_SQL = f"""
SELECT a.genre AS from_genre, b.genre AS to_genre, count(*) AS n_steps,
    count(*) / sum(count(*)) OVER (PARTITION BY a.genre) AS share
FROM ({SEQUENCED_PLAYS_SQL})
JOIN ({TITLE_GENRES_SQL}) a ON movie_id = a.id JOIN ({TITLE_GENRES_SQL}) b ON next_movie_id = b.id
WHERE continued GROUP BY a.genre, b.genre"""

FRANCHISE_CLUSTERS_SQL = _connected_components_sql(
    f"SELECT movie_id, next_movie_id FROM ({TITLE_TRANSITIONS_SQL}) WHERE n_steps >= 2 AND share >= 0.5",
    "movie_id",
    "cluster_id",
    "cluster_size",
)

CO_WATCHED_TITLES_SQL = """
WITH watched AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n FROM (SELECT DISTINCT user_id, movie_id FROM play_archive))
SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY jaccard DESC, other_movie_id))::INT AS place,
    other_movie_id, common_viewers, jaccard
FROM (SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS common_viewers,
        count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM watched a JOIN watched b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.n, b.n HAVING count(*) >= 2)
QUALIFY place <= 10"""

SIMILAR_VIEWERS_SQL = """
WITH watched AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM (SELECT DISTINCT user_id, movie_id FROM play_archive)
    QUALIFY n >= 10)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS common_titles, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM watched a JOIN watched b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n, b.n HAVING jaccard >= 0.5"""

# DuckDB's levenshtein counts bytes, not characters. Two names are one character edit apart if, after
# their common prefix, removing a character from either or both leaves the same suffix.
DUPLICATE_TITLE_GROUPS_SQL = _connected_components_sql(
    f"""WITH names AS (
        SELECT id, year, lower(trim(title, ' ')) AS name FROM ({CLEAN_CATALOG_SQL})
        WHERE regexp_full_match(year, '[0-9]{{4}}') AND name <> '')
    SELECT a.id, b.id FROM names a JOIN names b ON a.year = b.year AND a.id <> b.id
    WHERE CASE WHEN length(a.name) - length(b.name) NOT IN (0, 1) THEN false
        WHEN levenshtein(a.name, b.name) > 4 THEN false
        ELSE list_bool_or(list_transform(range(length(a.name)), lambda i:
            a.name[:i] = b.name[:i] AND a.name[i + 2:] IN (b.name[i + 1:], b.name[i + 2:]))) END""",
    "id",
    "group_id",
    "group_size",
)
