"""Base class for streaming jobs, covering the storage path, trigger and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores checkpoints and results under ``path``, which must be on shared storage.

    With a trigger ``interval`` such as ``'1 minute'`` it runs until stopped. Without one it processes the
    available files and terminates. Restarting with the same path resumes from the checkpoint.
    """

    spark: SparkSession
    path: str
    _: KW_ONLY
    interval: str | None = None

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's configured stream writers, keyed by name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results as of the last completed batch."""

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        """Start all queries in the background. If one fails to start, stop those already started."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        queries = []
        with ExitStack() as cleanup_stack:
            for name, writer in self.writers(stream).items():
                queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=f"{self.path}/progress/{name}"
                    )
                )
                cleanup_stack.callback(queries[-1].stop)
            cleanup_stack.pop_all()
        return queries

    def run(self, stream: DataFrame) -> None:
        """Run the job to completion. If one of its queries fails, stop the others and raise its error."""
        queries = active_queries = self.start(stream)
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a batch. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
