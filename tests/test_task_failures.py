"""Tests that retrying partially completed tasks does not change the results."""

from pyspark import TaskContext

from tests.support import assert_matches_sql, settings
from watchtally import (
    binge_counts,
    enrich_plays,
    parse_plays,
    read_warehouse,
    write_warehouse,
)
from watchtally.plans.core_sql import BINGE_COUNTS_SQL
from watchtally.plans.inputs import Inputs
from watchtally.plans.maintenance_sql import WAREHOUSE_ROUNDTRIP_SQL
from watchtally.sources.warehouse import overwrite_partitions
from watchtally.sources.workspace import stage


def fail_first_attempt(df, failures_dir):
    """Wrap ``df`` so that each task's first attempt emits all of its rows and then fails."""

    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (failures_dir / str(TaskContext.get().taskAttemptId())).touch()
            raise OSError("executor lost, as made up for the test")

    return df.mapInArrow(fail_after_last_batch, df.schema)


def test_task_retries_do_not_lose_or_duplicate_rows(
    spark, awkward_dir, folder, tmp_path_factory
):
    inputs = Inputs(spark, awkward_dir)
    failures_dir = tmp_path_factory.mktemp("deaths")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plays = stage(
            parse_plays(fail_first_attempt(inputs.logs.repartition(3), failures_dir)),
            "plays",
        )
        enriched = enrich_plays(fail_first_attempt(plays, failures_dir), inputs.catalog)
        assert_matches_sql(binge_counts(enriched), awkward_dir, BINGE_COUNTS_SQL)
        write_warehouse(enriched, folder)
        overwrite_partitions(
            fail_first_attempt(read_warehouse(spark, folder), failures_dir), folder
        )

    assert_matches_sql(
        read_warehouse(spark, folder), awkward_dir, WAREHOUSE_ROUNDTRIP_SQL
    )
    assert len(list(failures_dir.iterdir())) >= 10
