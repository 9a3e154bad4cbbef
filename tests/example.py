"""Example inputs and expected results, small enough to verify by hand. All lines, even malformed ones, are synthetic."""

LOG_LINES = [
    "[INFO] 2026-01-10 18:00:00|User:1|Play:Movie_1|Dur:40",
    "[INFO] 2026-01-10 18:50:00|User:1|Play:Movie_2|Dur:30",  # 600-second gap: counts as a binge
    "[INFO] 2026-01-10 19:20:00|User:1|Play:Movie_3|Dur:20",  # 0-second gap
    "[INFO] 2026-01-10 20:00:00|User:1|Play:Movie_4|Dur:60",  # 1200-second gap
    "[INFO] 2026-01-10 21:19:59|User:1|Play:Movie_1|Dur:10",  # 1199-second gap: counts as a binge
    "[INFO] 2026-01-10 21:25:00|User:1|Play:Movie_5|Dur:15",  # Overlaps the previous play
    "[INFO] 2025-12-31 23:00:00|User:2|Play:Movie_2|Dur:60",
    "[INFO] 2026-01-01 00:00:01|User:2|Play:Movie_2|Dur:25",  # Replay after 1 second, across years: counts as a binge
    "[INFO] 2026-02-01 10:00:00|User:3|Play:Movie_1|Dur:30",
    "[INFO] 2026-02-01 10:35:00|User:3|Play:Movie_99|Dur:30",  # Not in the catalog, so it cannot link plays into a binge
    "[INFO] 2026-02-01 11:10:00|User:3|Play:Movie_2|Dur:30",
    "[INFO] not-a-timestamp-xxx|User:4|Play:Movie_1|Dur:50",
    "[INFO] 2026-02-30 10:00:00|User:4|Play:Movie_5|Dur:5",  # Invalid date, but the year is still read as 2026
    "[INFO] 2026-03-01 09:00:00|Acct:5|Stop:Show_3_hd|Len:12.9|extra",
    "[ERROR] 2026-01-10 18:00:00|User:6|Play:Movie_1|Dur:40",
    "[WARN] buffer underrun",
    "[info] 2026-01-10 18:00:00|User:6|Play:Movie_1|Dur:40",
    "[INFO] 2026-01-10 18:00:00|User:6|Play:Movie_1",
    "[INFO] 2026-01-10 18:00:00|User:abc|Play:Movie_1|Dur:40",
    "[INFO] 2026-01-10 18:00:00|User:6|Play:Movie1|Dur:40",
]

CATALOG_LINES = [
    "id,title,genres,subscription_price,release_date,country",
    "1,Alpha,Action|Sci-Fi,$9.99,2024-03-15,ES",
    "2,Beta,Drama,$12.50,2025-07-01,US",
    "3,Gamma,,$5.00,invalid-date,US",
    '4,"Delta, The",Action|Drama,free,,ES',
    "5,Epsilon,Comedy,7,2025-01-20",
    "6,Unplayed,Horror,$1.00,2024-10-31,US,surplus",
    "abc,Bad Id,Drama,$1.00,2024-01-01,ES",
    ",No Id,Drama,$1.00,2024-01-01,ES",
]

TOP_GENRES = [
    (1, "Drama", 145),
    (2, "Action", 140),
    (3, "Sci-Fi", 80),
    (4, "Unknown", 32),
    (5, "Comedy", 20),
]
TOP_BINGE_WATCHERS = [(1, 1, 2), (2, 2, 1)]
STAGE_COUNTS = {
    "plays": 14,
    "catalog": 7,
    "enriched": 13,
    "genres": 5,
    "binge_users": 2,
}
ROWS_PER_PARTITION = {
    ("2024", "ES"): 4,
    ("2025", "US"): 4,
    ("2025", None): 2,
    ("ERROR", "US"): 2,
    (None, "ES"): 1,
}
