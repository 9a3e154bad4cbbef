"""Data quality metrics for log parsing and delivery. Input lines include ``server`` and ``received_at``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from watchtally.distributed.joins import lookup_join
from watchtally.distributed.ranking import percentile_of, ranked_histogram
from watchtally.functions.numbers import (
    exact_sum,
    narrow_to_long,
    zero_if_null,
    widen_to_decimal,
)
from watchtally.functions.times import HOUR_S, date_from_epoch, epoch_seconds
from watchtally.operators.catalog import listings
from watchtally.operators.plays import (
    ERROR,
    WARN,
    classify_lines,
    has_level,
    parse_plays,
    get_timed_plays,
)
from watchtally.sources.workspace import stage

# A line is late if it arrives more than this many seconds after its event time.
LATE_AFTER_S = 48 * HOUR_S

# A burst is a day with at least this many errors and an error rate above this multiple of the trailing baseline.
BURST_MIN_ERRORS = 3
BURST_FACTOR = 3
BASELINE_DAYS = 7

# A title is faulty if it has at least this many errors and is over this many standard deviations above expected.
FAULTY_MIN_ERRORS = 5
FAULTY_DEVIATIONS = 4


def _received_on() -> Column:
    return col("received_at").cast("date").alias("received_on")


def daily_load_reconciliation(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reconcile row counts from raw lines to enriched plays for each delivery date.

    ``n_lines = rejected + plays`` and ``enriched = plays - orphans + multiplied``, where ``orphans`` are
    plays with no catalog match and ``multiplied`` are the extra join rows caused by duplicate catalog ids.
    """
    played_movie_id = when(col("reason").isNull(), col("movie_id")).alias("movie_id")
    per_title = (
        classify_lines(lines)
        .groupBy(_received_on(), played_movie_id)
        .agg(count("*").alias("n"))
    )
    n = col("n")
    is_play = col("movie_id").isNotNull()
    n_listings = col("listings")
    metrics = {
        "n_lines": n,
        "rejected": when(~is_play, n),
        "plays": when(is_play, n),
        "orphans": when(is_play & n_listings.isNull(), n),
        "multiplied": n * (n_listings - 1),
        "enriched": n * n_listings,
    }
    return (
        lookup_join(per_title, listings(catalog), "movie_id", "left")
        .groupBy("received_on")
        .agg(
            *(
                zero_if_null(F.sum(metric)).alias(name)
                for name, metric in metrics.items()
            )
        )
    )


def late_arrival_profile(lines: DataFrame) -> DataFrame:
    """Return total, early and late play counts and exact delay percentiles for each server.

    Only plays with a valid timestamp count. The percentiles exclude early plays, which indicate clock skew.
    """
    delay = col("delay_s")
    occurrences = col("occurrences")
    plays = get_timed_plays(parse_plays(lines, "server", "received_at"))
    by_delay = plays.groupBy(
        "server", (epoch_seconds(col("received_at")) - col("start_s")).alias("delay_s")
    )
    histogram = stage(by_delay.agg(count("*").alias("occurrences")), "delays")
    counts = histogram.groupBy("server").agg(
        F.sum(occurrences).alias("plays"),
        zero_if_null(F.sum(when(delay < 0, occurrences))).alias("early"),
        zero_if_null(F.sum(when(delay > LATE_AFTER_S, occurrences))).alias("late"),
    )
    percentiles = (
        ranked_histogram(histogram.filter(delay >= 0), "server", "delay_s")
        .groupBy("server")
        .agg(
            percentile_of("delay_s", 50).alias("p50_delay_s"),
            percentile_of("delay_s", 99).alias("p99_delay_s"),
        )
    )
    return lookup_join(counts, percentiles, "server", "left")


def server_error_bursts(lines: DataFrame) -> DataFrame:
    """Count lines, errors and warnings per server and day, flagging error rate spikes against the previous week."""
    daily_counts = lines.groupBy("server", _received_on()).agg(
        count("*").alias("n_lines"),
        count_if(has_level(ERROR)).alias("errors"),
        count_if(has_level(WARN)).alias("warnings"),
    )
    baseline_window = (
        Window.partitionBy("server")
        .orderBy(unix_date("received_on"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    errors = col("errors")
    n_lines = col("n_lines")
    baseline_errors = F.sum(errors).over(baseline_window)
    baseline_lines = F.sum(n_lines).over(baseline_window)
    # Cross-multiply so that floating-point error cannot flag a rate of exactly three times the baseline.
    is_spike = (
        widen_to_decimal(errors) * baseline_lines
        > widen_to_decimal(baseline_errors) * n_lines * BURST_FACTOR
    )
    return daily_counts.withColumns(
        {
            "baseline_rate": baseline_errors / baseline_lines,
            "is_burst": coalesce((errors >= BURST_MIN_ERRORS) & is_spike, lit(False)),
        }
    )


def repeated_play_inflation(plays: DataFrame) -> DataFrame:
    """Measure, per play date, how much duplicate lines inflate the metrics that every ranking is based on.

    A play is keyed by user, title and valid start time. ``n_lines = plays + second_reports + redeliveries``:
    a second report has the same key but a different duration, and a redelivery is an exact duplicate.
    ``true_minutes`` counts each play once, using its maximum duration.
    """
    n_lines = col("n_lines")
    reports = col("reports")
    return (
        get_timed_plays(plays)
        .groupBy("user_id", "movie_id", "start_s")
        .agg(
            count("*").alias("n_lines"),
            count_distinct("duration_minutes").alias("reports"),
            exact_sum("duration_minutes").alias("logged"),
            F.max("duration_minutes").alias("duration_minutes"),
        )
        .groupBy(date_from_epoch(col("start_s")).alias("play_date"))
        .agg(
            F.sum(n_lines).alias("n_lines"),
            count("*").alias("plays"),
            F.sum(reports - 1).alias("second_reports"),
            F.sum(n_lines - reports).alias("redeliveries"),
            narrow_to_long(F.sum("logged")).alias("logged_minutes"),
            narrow_to_long(exact_sum("duration_minutes")).alias("true_minutes"),
        )
    )


def title_error_rates(lines: DataFrame) -> DataFrame:
    """Count play lines and error lines per title, flagging titles with an anomalously high error rate.

    ``deviations`` is the binomial z-score of the error count given the overall error rate, so that a broken
    encode stands out and a single failure of a rarely played title does not.
    """
    is_play = col("reason").isNull()
    is_error = (
        has_level(ERROR) & col("user_id").isNotNull() & col("movie_id").isNotNull()
    )
    by_title = classify_lines(lines).filter(is_play | is_error).groupBy("movie_id")
    counts = stage(
        by_title.agg(
            count_if(~is_error).alias("plays"), count_if(is_error).alias("errors")
        ),
        "errors",
    )

    errors = col("errors")
    attempts = col("plays") + col("errors")
    overall_rate = counts.agg(F.sum(errors) / F.sum(attempts)).scalar()
    z_score = try_divide(
        errors - attempts * overall_rate,
        sqrt(attempts * overall_rate * (1 - overall_rate)),
    )
    is_faulty = (errors >= FAULTY_MIN_ERRORS) & (col("deviations") > FAULTY_DEVIATIONS)
    error_rates = counts.withColumns(
        {"error_rate": errors / attempts, "deviations": zero_if_null(z_score)}
    )
    return error_rates.withColumn("is_faulty", is_faulty)
