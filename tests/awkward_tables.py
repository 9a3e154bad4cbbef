"""Generators for small, random edge-case tables. All content, including the corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from tests.support import arrow_table, play_line
from watchtally.sources.tables import TABLE_SCHEMAS

GUEST_USER_ID = 500
USERS = [GUEST_USER_ID] * 6 + [-3, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 2**40]
MOVIES = [1] * 10 + list(range(2, 25)) + [-1, 2**41]
DURATIONS = [
    -25,
    -20,
    -19,
    -5,
    0,
    5,
    10,
    20,
    20,
    30,
    30,
    40,
    40,
    60,
    60,
    90,
    1440,
    1441,
    4000,
]
GAPS_S = [
    -1800,
    -600,
    0,
    0,
    1,
    300,
    300,
    600,
    600,
    600,
    1199,
    1200,
    1201,
    3600,
    7200,
    86400,
    8 * 86400,
]
DELAYS_S = [-1, 0, 60, 3600, 3600, 7200, 7200, 86400, 172800, 172800.5, 172801, 900000]
INVALID_TIMESTAMPS = [
    "2026-02-30 10:00:00",
    "2026-01-01 24:00:00",
    "2026-01-01 00:61:00",
    "2026-01-01T10:00:00",
    "2026-1-1 10:00:00",
    "0000-00-00 00:00:00",
    "????-??-?? ??:??:??",
    "1969-12-31 23:50:00",
    "2037-01-01 00:00:00",
]
NOISE_LINES = [
    "",
    "   ",
    "[WARN] clock drift of 7 ms",
    "[ERROR] worker pool exhausted",
    "[INFO] 2026-01-01 00:00:00 heartbeat ok",
    "[info] 2026-01-01 00:00:00|User:1|Play:Movie_1|Dur:5",
    "[INFO] 2026-01-01 00:00:00|User:x|Play:Movie_1|Dur:5",
    "[INFO] 2026-01-01 00:00:00|User:1|Play:Movie1|Dur:5",
    "[INFO] 2026-01-01 00:00:00|User:1|Play:Movie_1|Dur:5m",
    "[INFO] 2026-01-01 00:00:00|User: 1\t|Play:Película_+02_hd|Dur:.5|📺",
    "[INFO]|||",
    " [INFO] 2026-01-01 00:00:00||User=1|Play:Movie_1|Dur:5min",
]
NAMES = [
    "Alpha",
    "alpha ",
    "Alphas",
    "Alpxa",
    "lpha",
    "Beta, The",
    'Say "B"',
    "Bet😀",
    "Bet",
    "A",
    "B",
    " ",
    "",
    None,
]
NAMES += ["Alpha 2: Return", "alpha 3", "Alpha 5", "Bet: Cut"]
GENRES = [
    "Drama",
    "Drama|Action",
    "Action|Comedy",
    "Drama,Drama",
    "drama| Drama|",
    "Acción",
    "😀|￥",
    "|",
    "",
    None,
]
PRICES = [
    "$4.99",
    "$5.00",
    "10",
    " $15 ",
    "$$1e1",
    "-$1.00",
    "free",
    "$1,049.00",
    "",
    None,
]
DATES = [
    "2025-12-30",
    "2025-01-20",
    "2025-02-30",
    "2024-03-15",
    "2024",
    "01/01/2019",
    "invalid-date",
    "",
    None,
]
COUNTRIES = ["ES", "ES", "ES", "US", "es", " US", "", None]
HEADER = "id,title,genres,subscription_price,release_date,country"


def _plays(rng, count, base_time):
    """Yield ``(start, record)`` pairs, with gaps between each user's plays at and around the thresholds."""
    last_end_by_user, last_movie = {}, {}
    for _ in range(count):
        user = rng.choice(USERS)
        start = last_end_by_user.get(user, base_time) + timedelta(
            seconds=rng.choice(GAPS_S)
        )
        follows_series = last_movie.get(user, 0) % 4 and rng.random() < 0.7
        movie = last_movie[user] = (
            last_movie[user] + 1 if follows_series else rng.choice(MOVIES)
        )
        minutes = rng.choice(DURATIONS)
        played_at = (
            rng.choice(INVALID_TIMESTAMPS) if rng.random() < 0.06 else str(start)
        )
        last_end_by_user[user] = (
            start + timedelta(minutes=minutes)
            if start < base_time + timedelta(days=60)
            else base_time
        )
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            yield start, (user, movie, minutes, played_at)
        if rng.random() < 0.15:
            yield start, (
                user,
                rng.choice([movie, 1]),
                rng.choice(DURATIONS),
                played_at,
            )


def _generate_logs(rng, count):
    for start, (user, movie, minutes, played_at) in _plays(
        rng, count, datetime(2025, 12, 27, 22)
    ):
        failed_at = start + timedelta(
            seconds=rng.choice([-1, 0, 1, 600, 4000, minutes * 60 - 1, minutes * 60])
        )
        lines = [
            (play_line(played_at, user, movie, minutes), start),
            (f"[ERROR] {failed_at}|User:{user}|Play:Movie_{movie}", failed_at),
            (rng.choice(NOISE_LINES), start),
        ]
        for line, event_time in lines[: rng.choice([1, 1, 2, 3])]:
            yield line, rng.choice(["a", "a", "A", "", None]), event_time + timedelta(
                seconds=rng.choice(DELAYS_S)
            )


def _random_catalog_record(rng):
    movie = rng.choice(MOVIES[8:] + [None, 90, 95])
    return (
        movie,
        *(rng.choice(values) for values in (NAMES, GENRES, PRICES, DATES, COUNTRIES)),
    )


def _format_csv_field(rng, value):
    text = "" if value is None else str(value)
    if "," in text or '"' in text or rng.random() < 0.2:
        return '"' + text.replace('"', '\\"') + '"'
    return text


def _generate_catalog_lines(rng, count):
    for file_name in ("first.csv", "second export.csv")[:count]:
        lines = ["", " ", HEADER]
        for _ in range(count):
            fields = [
                _format_csv_field(rng, value) for value in _random_catalog_record(rng)
            ]
            if rng.random() < 0.2:
                fields[0] = rng.choice(["mv12", "12.0", "+0012", " 7", "9" * 20, '""'])
            line = ",".join(
                (fields + ["surplus", ""])[: rng.choice([1, 3, 6, 6, 6, 6, 7, 8])]
            )
            lines.append(
                rng.choice([line] * 12 + ["", " \t", HEADER, '3,"back\\\\",Drama'])
            )
        yield from (
            (file_name, line_no, value) for line_no, value in enumerate(lines, start=1)
        )


def _generate_catalog_changes(rng, count):
    for change_id in range(count):
        changed_at = datetime(2025, 12, 27, 22) + timedelta(
            days=rng.choice([0, 0, 1, 9, 30]), hours=rng.randrange(2)
        )
        is_deleted = rng.random() < 0.25
        record = _random_catalog_record(rng)
        change = (
            change_id,
            changed_at,
            is_deleted,
            *(record[:1] + (None,) * 5 if is_deleted else record),
        )
        yield from [change] * rng.choice([1, 1, 2])


def _generate_boundary_rows(rng):
    """Return rows with 64-bit limits, extreme dates and extreme field values, keyed by table name."""
    max_long = 2**63 - 1
    ids = [max_long, ~max_long, 0, 1, GUEST_USER_ID]
    durations = [max_long, ~max_long, max_long // 61, -max_long // 61, 5, 10, 10]
    days = [
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
        "2025-10-20",
        "2025-11-03",
        "2026-01-05",
        "😀",
    ]
    timestamps = [f"{day} 10:{minute}:00" for day in days for minute in (10, 25)] + [""]
    plays = [
        tuple(rng.choice(values) for values in (ids, ids, durations, timestamps))
        for _ in range(150)
    ]
    lines = [
        play_line(played_at, user, movie, minutes)
        for user, movie, minutes, played_at in plays
    ] + ["\x00"]
    catalog_rows = [
        (max_long, "Max", "Drama", "NaN", "0001-01-01", "ES"),
        (~max_long, "Max", "Action", "Infinity", "9999-12-31", "US"),
        (0, "Max 2147483648", ",", "1e300", "-5", "%"),
        (GUEST_USER_ID, "x" * 3_000, "Drama", "-0", " ", " "),
    ]
    csv_lines = {
        ~max_long: HEADER,
        0: "#1,a",
        1: f"{max_long},a",
        2: "1" + "," * 30_000,
        10**9: ",,,,,",
        max_long: '""',
    }
    return {
        "playback_logs": [(line, "a", datetime(2026, 1, 5, 12)) for line in lines],
        "play_archive": plays,
        "movie_catalog": catalog_rows,
        "catalog_csv": [("limits.csv", *line) for line in csv_lines.items()],
        "catalog_changes": [
            (
                max_long - i,
                datetime(2026, 1, 5, 10, 10, 0, i),
                False,
                *catalog_rows[i % 4],
            )
            for i in range(8)
        ],
    }


def write_edge_case_tables(output_dir, seed, size=50, with_extremes=False):
    """Write all six tables to ``output_dir`` and return its path. ``size=0`` produces empty tables."""
    rng = random.Random(seed)
    tables = {
        "playback_logs": list(_generate_logs(rng, 12 * size)),
        "play_archive": [
            record for _, record in _plays(rng, 16 * size, datetime(2025, 9, 20, 22))
        ],
        "movie_catalog": [
            record
            for _ in range(size * 3 // 4)
            for record in [_random_catalog_record(rng)] * rng.choice([1, 1, 2])
        ],
        "catalog_csv": list(_generate_catalog_lines(rng, size // 2)),
        "catalog_changes": list(_generate_catalog_changes(rng, size * 3 // 4)),
        "erasure_requests": [
            (user, datetime(2026, 1, 1))
            for user in (2, 2, 7, None, 404, 2**63 - 1)[:size]
        ],
    }
    boundary_rows = _generate_boundary_rows(rng) if with_extremes else {}
    for name, records in tables.items():
        records += boundary_rows.get(name, [])
        rng.shuffle(records)
        pq.write_table(
            arrow_table(records, TABLE_SCHEMAS[name]), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)
