"""Tests for analysing and repairing rejected log lines. All lines, including malformed ones, are synthetic."""

from tests.support import delivered_lines_frame, lines_frame, play_line, rows, sql_rows
from watchtally.operators.log_quality import title_error_rates
from watchtally.operators.log_repair import recover_plays
from watchtally.operators.log_templates import log_message_templates
from watchtally.operators.plays import get_rejected_lines
from watchtally.plans import quality
from watchtally.plans.quality_sql import LOG_QUARANTINE_SQL

NOON = "2026-01-10 12:00:00"


def test_templates_group_message_variants_and_flag_new_messages(spark):
    hosts = ["ash", "birch", "cedar", "elm", "fir", "larch", "oak", "pine"]
    old_lines = [
        f"[ERROR] {NOON} origin {host} refused {n} requests"
        for n, host in enumerate(hosts)
    ]
    old_lines += [
        f"[WARN] {time} drift of -7 ms"
        for time in (NOON, "2026-01-10T12:00:00", "10/1/2026 12:00:00.5")
    ]
    old_lines += [
        f"[ERROR] {NOON} dump " + ">".join(f"hop{n}" for n in range(hops))
        for hops in (3, 5_000)
    ]
    lines = [(line, NOON) for line in [*old_lines, play_line(NOON, 1, 1, 1)]] + [
        (f"[INFO] {NOON} v2;7;9", "2026-02-01")
    ]

    templates = log_message_templates(delivered_lines_frame(spark, lines))
    assert rows(templates.select("template", "n_lines", "odd_times", "is_new")) == [
        ("[ERROR] <TIME> dump hop<N>>...", 2, 0, False),
        ("[ERROR] <TIME> origin <*> refused <N> requests", 8, 0, False),
        ("[INFO] <TIME> v<N>;<N>;...", 1, 0, True),
        ("[WARN] <TIME> drift of <N> ms", 3, 2, False),
    ]


def test_templates_allow_wildcard_as_first_token(spark):
    names = [first + second for first in "abcde" for second in "uvwxyz"]
    lines = [f"[ERROR] {NOON} {host} refused the connection" for host in names]
    lines += [f"[WARN] {NOON} {host} was reset by {host[::-1]}" for host in names]
    lines += [f"[INFO] {NOON} {name} {name}ing" for name in names[:9]]
    templates = log_message_templates(
        delivered_lines_frame(spark, [(line, NOON) for line in lines])
    )
    line_counts = dict(rows(templates.select("template", "n_lines")))
    assert line_counts.pop("[ERROR] <TIME> <*> refused the connection") == 30
    assert line_counts.pop("[WARN] <TIME> <*> was reset by <*>") == 30
    assert len(line_counts) == 9


def test_templates_account_for_every_rejected_line(spark, data_dir):
    per_reason = (
        quality.log_message_templates(spark, data_dir).groupBy("reason").sum("n_lines")
    )
    assert rows(per_reason) == sql_rows(
        data_dir, f"SELECT reason, count(*) FROM ({LOG_QUARANTINE_SQL}) GROUP BY ALL"
    )


def test_recover_plays_repairs_only_unambiguous_lines(spark):
    recoverable = [
        f"  [info] {NOON}|User:1|Play:Movie_7|Dur:40",
        f"[INFO] {NOON}||User=2|Play:Movie7|Dur=40",
        f"[INFO] {NOON}|User:3|Play:Movie_7|Dur:\xa040 min",
        play_line(NOON, 4, 7, 40) + play_line(NOON, 5, 7, 40) + f"[INFO] {NOON}|User:9",
    ]
    unrecoverable = [
        play_line(NOON, 9, 7, "40s"),
        play_line(NOON, "null", 7, 40),
        play_line(NOON, 9, "trailer_7", 40),
    ]
    well_formed = [
        play_line(NOON, 9, 7, 40),
        play_line(NOON, 9, 7, 40).replace("INFO", "WARN"),
    ]
    recovered = recover_plays(
        get_rejected_lines(
            lines_frame(spark, recoverable + unrecoverable + well_formed)
        )
    )
    assert rows(recovered) == [(NOON, user, 7, 40) for user in range(1, 6)]


def test_flags_only_titles_with_significantly_high_error_rate(spark):
    lines = []
    for movie, n_plays, n_errors in [(1, 1_000, 10), (2, 20, 20), (3, 0, 2)]:
        lines += [play_line(NOON, 1, movie, 5)] * n_plays + [
            f"[ERROR] {NOON}|User:1|Play:Movie_{movie}"
        ] * n_errors
    assert rows(
        title_error_rates(lines_frame(spark, lines))
        .filter("is_faulty")
        .select("movie_id")
    ) == [(2,)]
