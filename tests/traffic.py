"""Helpers for measuring a workload's I/O from the task metrics in Spark's event log."""

import contextlib
import json
import tempfile
from pathlib import Path
from types import SimpleNamespace

from pyspark.sql.functions import col, floor, lit, pmod, timestamp_seconds, xxhash64

from tests.support import settings


@contextlib.contextmanager
def traffic(spark, parent_dir):
    """Yield metrics populated on exit: ``disk`` (shuffle, spill and output bytes) and ``driver`` (task result bytes)."""
    log_dir = Path(tempfile.mkdtemp(dir=parent_dir))
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = sc.conf().clone().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    metrics = SimpleNamespace(disk=0, driver=0)
    sc.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open() as events:
        for task in filter(
            None, (json.loads(event).get("Task Metrics") for event in events)
        ):
            metrics.disk += (
                task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
                + task["Disk Bytes Spilled"]
            )
            metrics.disk += task["Output Metrics"]["Bytes Written"]
            metrics.driver += task["Result Size"]
    assert metrics.driver, "No task was logged"


def disk_bytes_per_play(spark, parent_dir, report, n_users, plays_each, n_titles):
    """Return the disk bytes ``report`` writes per play with automatic broadcast joins disabled.

    The input is synthetic plays of random titles, grouped into binges of four.
    """
    play_index = col("id") % plays_each
    played_at = timestamp_seconds(
        1_735_689_600 + floor(play_index / 4) * 7_200 + play_index % 4 * 900
    ).cast("string")
    plays = spark.range(n_users * plays_each, numPartitions=4).select(
        floor(col("id") / plays_each).alias("user_id"),
        pmod(xxhash64("id"), lit(n_titles)).alias("movie_id"),
        lit(10).cast("long").alias("duration_minutes"),
        played_at.alias("played_at"),
    )
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides), traffic(spark, parent_dir) as metrics:
        report(plays).write.format("noop").mode("overwrite").save()
    return metrics.disk / (n_users * plays_each)
