"""Detect periods in which a server delivered no logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, try_divide

from watchtally.distributed.joins import lookup_join
from watchtally.distributed.ordered import with_lag_lead, with_running_totals
from watchtally.functions.numbers import zero_if_null
from watchtally.functions.times import HOUR_S
from watchtally.sources.workspace import stage


def delivery_outages(lines: DataFrame, min_gap_s: int = 4 * HOUR_S) -> DataFrame:
    """Return each server's delivery gaps of at least ``min_gap_s`` seconds.

    A gap runs to the server's next delivery or, with ``resumed_at`` null, to the end of the logs.
    ``lines_elsewhere`` counts the lines received during the gap. ``expected_lines`` estimates what the server
    would have added at its usual share, which distinguishes an outage from low traffic. ``backlog_lines`` counts
    the lines in the first delivery after the gap.

    To avoid a range join between gaps and lines, a running total of all lines is read at both ends of each gap.
    """
    deliveries = stage(
        lines.groupBy("server", "received_at").agg(count("*").alias("lines")),
        "deliveries",
    )
    day = col("received_at").cast("date")
    n_lines = col("lines")
    per_timestamp = deliveries.groupBy("received_at").agg(F.sum("lines").alias("lines"))
    running_totals = with_running_totals(
        per_timestamp, [], ["received_at"], day, through=n_lines
    )
    line_offsets = stage(
        running_totals.withColumn("before", col("through") - n_lines).drop("lines"),
        "line-clock",
    )
    log_end = line_offsets.agg(F.max(struct("received_at", "before"))).scalar()

    server_deliveries = deliveries.dropna(subset="server")
    lead_columns = ["received_at", "before", "lines"]
    intervals = with_lag_lead(
        lookup_join(server_deliveries, line_offsets, "received_at"),
        "server",
        ["received_at"],
        day,
        following=lead_columns,
    )
    gap_s = (
        coalesce("next_received_at", log_end["received_at"]) - col("received_at")
    ).cast("long")
    lines_elsewhere = coalesce("next_before", log_end["before"]) - col("through")
    server_totals = server_deliveries.groupBy("server").agg(F.sum("lines").alias("own"))
    traffic_ratio = try_divide("own", col("through_overall") - col("own"))
    return lookup_join(
        intervals.filter(gap_s >= min_gap_s), server_totals, "server"
    ).select(
        "server",
        col("received_at").alias("silent_from"),
        col("next_received_at").alias("resumed_at"),
        gap_s.alias("silent_seconds"),
        lines_elsewhere.alias("lines_elsewhere"),
        (lines_elsewhere * traffic_ratio).alias("expected_lines"),
        zero_if_null("next_lines").alias("backlog_lines"),
    )
