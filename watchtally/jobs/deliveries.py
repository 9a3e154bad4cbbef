"""Incremental jobs. A *delivery* is the log lines received in one calendar month, identified by its first day."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    concat,
    inline,
    lit,
    struct,
    trunc,
)

from watchtally.functions.numbers import narrow_to_long
from watchtally.jobs.audit import compare_partitions
from watchtally.jobs.ledger import LoadLedger
from watchtally.operators.enrichment import enrich_plays
from watchtally.operators.genres import aggregate_genre_totals
from watchtally.operators.plays import parse_plays, get_timed_plays
from watchtally.schemas import ENRICHED_PLAYS, STORED_PLAYS
from watchtally.sources import warehouse
from watchtally.sources.snapshots import SnapshotTable
from watchtally.sources.workspace import release, stage

_DAILY_TOTALS_SCHEMA = """play_date DATE, genre STRING, plays BIGINT, total_minutes BIGINT,
    by_delivery ARRAY<STRUCT<delivery: DATE, plays: BIGINT, minutes: DECIMAL(38, 0)>>"""


def list_delivery_months(lines: DataFrame) -> list[date]:
    """Return the distinct delivery months in ``lines``, oldest first."""
    months = lines.select(trunc(col("received_at").cast("date"), "month")).distinct()
    return sorted(month for (month,) in months.collect())


def delivery(lines: DataFrame, month: date) -> DataFrame:
    """Filter ``lines`` to one delivery, using a range predicate that is pushed down to the scan."""
    if month.day != 1:
        raise ValueError(
            f"A delivery is named by the first day of its month, not by {month}"
        )
    start, end = (
        add_months(lit(month), offset).cast("timestamp_ntz") for offset in (0, 1)
    )
    return lines.filter((col("received_at") >= start) & (col("received_at") < end))


def load_delivery(lines: DataFrame, catalog: DataFrame, month: date, path: str) -> None:
    """Load one delivery's enriched plays into the warehouse at ``path``; see :func:`load_plays`."""
    load_plays(
        parse_plays(delivery(lines, month)),
        catalog,
        month.isoformat().removesuffix("-01"),
        path,
    )


def load_plays(plays: DataFrame, catalog: DataFrame, load_id: str, path: str) -> None:
    """Enrich ``plays`` and load them into the warehouse under ``load_id``, preserving all other rows.

    A new load only appends files. A rerun, after a success or a crash, compares the load's stored rows with
    the expected rows and rewrites only the partitions that differ. Reruns create no duplicates, even after
    compaction or catalog changes that move titles between partitions. Erased accounts are excluded.
    """
    spark = plays.sparkSession
    ledger = LoadLedger(plays.sparkSession, path)
    plays = stage(ledger.without_erased(plays), "plays")
    enriched = warehouse.normalize_partition_values(
        enrich_plays(plays, catalog, are_stored=True)
    ).withColumn("load_id", lit(load_id))
    if ledger.has_begun(load_id):
        warehouse.recover_interrupted_appends(spark, path)
        _repair_load(
            enriched, warehouse.read_warehouse(spark, path, STORED_PLAYS), load_id, path
        )
    else:
        rebalanced = warehouse.rebalance_for_write(enriched)
        ledger.begin(load_id)
        warehouse.append_files(rebalanced, path)
    release(plays)


def _repair_load(
    expected: DataFrame, stored: DataFrame, load_id: str, path: str
) -> None:
    is_current_load = col("load_id").eqNullSafe(load_id)
    mismatched_partitions = warehouse.collect_partitions(
        compare_partitions(stored.filter(is_current_load), expected).filter(
            col("status") != "ok"
        )
    )
    repaired = (
        stored.filter(~is_current_load)
        .unionByName(expected)
        .filter(warehouse.build_partition_filter(mismatched_partitions))
    )
    warehouse.rewrite_partitions(repaired, path, mismatched_partitions)


def read_loads(spark: SparkSession, path: str) -> DataFrame:
    """Read all warehouse rows with their delivery's ``load_month``, or null for rows not loaded from a delivery."""
    load_month = concat("load_id", lit("-01")).try_cast("date").alias("load_month")
    return warehouse.read_warehouse(spark, path, STORED_PLAYS).select(
        *ENRICHED_PLAYS.names, load_month
    )


@dataclass(frozen=True)
class DailyGenreTotals:
    """Aggregate table at ``path`` with plays and minutes per day and genre.

    Each row also stores per-delivery subtotals. Reapplying a delivery replaces its subtotals,
    so updates are idempotent and deliveries can be applied in any order.
    """

    spark: SparkSession
    path: str

    def apply(self, lines: DataFrame, catalog: DataFrame, month: date) -> None:
        """Upsert one delivery's totals. Late-arriving plays update the totals for their play date."""
        plays = get_timed_plays(parse_plays(delivery(lines, month)))
        delivery_totals = aggregate_genre_totals(
            plays, catalog, "play_date"
        ).withColumn("delivery", lit(month))
        stored = self._table.read().select("play_date", "genre", inline("by_delivery"))
        self._table.publish(
            delivery_totals.unionByName(stored.filter(col("delivery") != month))
            .groupBy("play_date", "genre")
            .agg(
                F.sum("plays").alias("plays"),
                narrow_to_long(F.sum("minutes")).alias("total_minutes"),
                collect_list(struct("delivery", "plays", "minutes")).alias(
                    "by_delivery"
                ),
            )
        )

    def read(self) -> DataFrame:
        """Read the current totals."""
        return self._table.read().drop("by_delivery")

    @property
    def _table(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path, _DAILY_TOTALS_SCHEMA)
