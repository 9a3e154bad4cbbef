"""Playback analytics on Spark: run the batch job, a report, a maintenance job or a stream."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchtally.jobs.archive import PlayArchive
from watchtally.jobs.audit import audit_warehouse
from watchtally.jobs.compaction import TARGET_FILE_BYTES, compact_warehouse
from watchtally.jobs.deliveries import DailyGenreTotals, load_delivery
from watchtally.jobs.erasure import erase_viewers
from watchtally.jobs.etl import run_etl
from watchtally.jobs.quarantine import quarantine_logs
from watchtally.jobs.restatement import restate_warehouse
from watchtally.operators.binge import MAX_GAP_MINUTES
from watchtally.operators.catalog import clean_catalog
from watchtally.operators.genres import DEFAULT_PERIOD
from watchtally.plans.inputs import Inputs
from watchtally.plans.registry import REPORTS
from watchtally.session import create_session
from watchtally.sources.files import read_catalog
from watchtally.streaming.binge import BingeCounts
from watchtally.streaming.catalog import CatalogUpsert
from watchtally.streaming.errors import PlayErrors
from watchtally.streaming.ingest import PlayDeduplication, WarehouseIngest
from watchtally.streaming.orphans import OrphanRelease
from watchtally.streaming.rankings import GenreWatchTime, TrendingTitles
from watchtally.streaming.sessions import ViewingSessions
from watchtally.streaming.sources import (
    catalog_change_stream,
    delivered_line_stream,
    log_file_stream,
)

logger = logging.getLogger(__name__)

# Maps each streaming command to its job class and source reader.
_STREAMS_WITH_CATALOG = {
    "stream-warehouse": (WarehouseIngest, log_file_stream),
    "stream-genres": (GenreWatchTime, log_file_stream),
    "stream-binges": (BingeCounts, log_file_stream),
    "stream-catalog": (CatalogUpsert, catalog_change_stream),
}
_STREAMS = _STREAMS_WITH_CATALOG | {
    "stream-dedupe": (PlayDeduplication, delivered_line_stream),
    "stream-trending": (TrendingTitles, delivered_line_stream),
    "stream-sessions": (ViewingSessions, delivered_line_stream),
    "stream-errors": (PlayErrors, delivered_line_stream),
}


def month(text: str) -> date:
    """Parse a ``yyyy-MM`` string into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


_ARGUMENTS = {
    "logs": {"help": "file or folder of playback logs"},
    "catalog": {"help": "file or folder of catalog CSV"},
    "warehouse": {"help": "folder of the warehouse"},
    "tables": {"help": "folder of the input tables"},
    "folder": {"help": "folder in which the job keeps its results"},
    "inbox": {"help": "folder into which files arrive"},
    "edits": {"help": "folder into which files of catalog edits arrive"},
    "name": {
        "choices": REPORTS,
        "metavar": "name",
        "help": "one of the names that 'reports' lists",
    },
    "month": {
        "type": month,
        "help": "month in which the lines were received, as yyyy-MM",
    },
    "--period": {
        "default": DEFAULT_PERIOD,
        "help": "how the play times of the genre ranking begin",
    },
    "--max-gap-minutes": {
        "type": int,
        "default": MAX_GAP_MINUTES,
        "help": "a shorter pause is a binge",
    },
    "--top": {"type": int, "default": 10, "help": "length of the rankings"},
    "--broadcast-bytes": {
        "type": int,
        "help": "largest catalog that is joined without shuffling the plays",
    },
    "--history": {"help": "folder of the stored play history"},
    "--output": {
        "help": "new folder for the whole result as Parquet; without it the first rows are shown"
    },
    "--target-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "file size to aim for",
    },
    "--interval": {
        "help": "keep running with a batch this often, such as '1 minute'; else catch up and end"
    },
}


def _run_etl(spark: SparkSession, args: Namespace) -> None:
    """Rank genres and binge watchers from the raw files, and overwrite the warehouse."""
    options = {
        "period": args.period,
        "max_gap_minutes": args.max_gap_minutes,
        "k": args.top,
    }
    result = run_etl(
        spark,
        args.logs,
        args.catalog,
        args.warehouse,
        broadcast_bytes=args.broadcast_bytes,
        **options,
    )
    result.top_genres.show(args.top, truncate=False)
    result.top_binge_watchers.show(args.top, truncate=False)


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made report."""
    _write_or_show(REPORTS[args.name](spark, args.tables), args.output)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load one month's delivery into the warehouse."""
    inputs = Inputs(spark, args.tables)
    load_delivery(inputs.logs, inputs.catalog, args.month, args.warehouse)


def _run_daily_genres(spark: SparkSession, args: Namespace) -> None:
    """Merge one month's delivery into the stored daily totals per genre."""
    inputs = Inputs(spark, args.tables)
    DailyGenreTotals(spark, args.folder).apply(inputs.logs, inputs.catalog, args.month)


def _run_restate(spark: SparkSession, args: Namespace) -> None:
    """Apply catalog edits to the warehouse."""
    inputs = Inputs(spark, args.tables)
    rewritten = restate_warehouse(
        inputs.received_plays, inputs.edited_catalog, inputs.changes, args.warehouse
    )
    logger.info("Rewrote %d partitions", len(rewritten))


def _run_audit(spark: SparkSession, args: Namespace) -> None:
    """List the partitions that differ from a full rebuild with the edited catalog."""
    inputs = Inputs(spark, args.tables)
    audit_df = audit_warehouse(
        inputs.received_plays, inputs.edited_catalog, args.warehouse
    )
    _write_or_show(audit_df.filter("status != 'ok'"), args.output)


def _run_erase(spark: SparkSession, args: Namespace) -> None:
    """Delete the plays of closed accounts from the warehouse and the play history."""
    requests = Inputs(spark, args.tables).erasure_requests
    logger.info("Rewrote %d partitions", len(erase_viewers(requests, args.warehouse)))
    if args.history:
        PlayArchive(spark, args.history).erase(requests)


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the warehouse's small files."""
    _write_or_show(
        compact_warehouse(spark, args.warehouse, args.target_bytes), args.output
    )


def _run_archive(spark: SparkSession, args: Namespace) -> None:
    """Merge the logs into the stored play history, which is initialised from the archive table."""
    inputs = Inputs(spark, args.tables)
    archive = PlayArchive(spark, args.folder)
    archive.initialise(inputs.archive)
    archive.merge(inputs.logs).groupBy("outcome").count().show()


def _run_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split the logs into accepted plays and rejected lines."""
    quarantine_logs(
        Inputs(spark, args.tables).logs,
        f"{args.folder}/plays",
        f"{args.folder}/rejected",
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    job_cls, read_stream = _STREAMS[args.command]
    options = (
        {"catalog": clean_catalog(read_catalog(spark, args.catalog))}
        if "catalog" in args
        else {}
    )
    job_cls(spark, args.folder, interval=args.interval, **options).run(
        read_stream(spark, args.inbox)
    )


def _run_stream_orphans(spark: SparkSession, args: Namespace) -> None:
    catalog = read_catalog(spark, args.catalog)
    edits = catalog_change_stream(spark, args.edits, files_per_batch=None)
    job = OrphanRelease(spark, args.folder, catalog, edits, interval=args.interval)
    job.run(delivered_line_stream(spark, args.inbox))


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def _get_doc_summary(obj: Callable) -> str:
    return obj.__doc__.splitlines()[0].replace("``", "")


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed arguments expose the subcommand's handler as ``run``."""
    parser = ArgumentParser(prog="watchtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(
        name: str,
        handler: Callable,
        *arguments: str,
        doc_source: Callable | None = None,
    ) -> None:
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(doc_source or handler),
            description=_get_doc_summary(doc_source or handler),
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    add_command(
        "etl",
        _run_etl,
        "logs",
        "catalog",
        "warehouse",
        "--period",
        "--max-gap-minutes",
        "--top",
        "--broadcast-bytes",
    )
    subparsers.add_parser("reports", help="List the ready-made reports.")
    add_command("report", _run_report, "name", "tables", "--output")
    add_command("load", _load, "tables", "month", "warehouse")
    add_command("daily-genres", _run_daily_genres, "tables", "month", "folder")
    add_command("restate", _run_restate, "tables", "warehouse")
    add_command("audit", _run_audit, "tables", "warehouse", "--output")
    add_command("erase", _run_erase, "tables", "warehouse", "--history")
    add_command("compact", _run_compact, "warehouse", "--target-bytes", "--output")
    add_command("archive", _run_archive, "tables", "folder")
    add_command("quarantine", _run_quarantine, "tables", "folder")
    for name, (job_cls, _) in _STREAMS.items():
        inputs = ["inbox", "catalog"] if name in _STREAMS_WITH_CATALOG else ["inbox"]
        add_command(
            name, _run_stream, *inputs, "folder", "--interval", doc_source=job_cls
        )
    add_command(
        "stream-orphans",
        _run_stream_orphans,
        "inbox",
        "edits",
        "catalog",
        "folder",
        "--interval",
        doc_source=OrphanRelease,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 0 for success, 1 for a failed job. Usage errors exit with 2."""
    args = build_parser().parse_args(argv)
    if args.command == "reports":
        for name, report in REPORTS.items():
            print(f"{name:28}{_get_doc_summary(report)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("watchtally").setLevel(logging.INFO)
    with create_session(f"watchtally-{args.command}") as spark:
        try:
            args.run(spark, args)
        except Exception:
            logger.exception("The %s command failed", args.command)
            return 1
    return 0
