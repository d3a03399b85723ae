"""File stream reader, shared helpers and the base class for streaming jobs.

Rows can arrive more than a year late and must not be dropped, so no job sets a watermark. State is
kept either in RocksDB, which spills to disk, or in the job's own stored table.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardmill.session import temporary_settings
from wardmill.sources.schemas import SCHEMAS

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

ROWS_PER_TASK = 100_000


def read_feed(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, using the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
        .parquet(input_dir)
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate across all micro-batches, keeping the first row for each key."""
    return deduplicate_locally(stream, keys).dropDuplicates(list(keys))


def deduplicate_locally(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys`` within each Arrow batch, without a shuffle or any state.

    Stateful operators other than aggregates have no map-side combine, so a row that is duplicated
    millions of times would otherwise overload one task.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", pa.arange(0, len(batch))
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def sized_shuffle_partitions(df: DataFrame) -> AbstractContextManager:
    """Count ``df`` and return a context manager that sizes its session's shuffle partitions to fit.

    A stream keeps the partition count from its first start, regardless of later batch sizes.
    Adaptive query execution only coalesces partitions, based on their compressed size, which for
    narrow rows greatly underestimates the memory used by sorts and aggregates. A micro-batch's
    session is private to its stream, so other queries are unaffected.
    """
    spark = df.sparkSession
    num_tasks = ceil(df.count() / ROWS_PER_TASK)
    if num_tasks <= 1:
        return nullcontext()
    settings = {
        "spark.sql.shuffle.partitions": str(
            max(num_tasks, spark.sparkContext.defaultParallelism)
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return temporary_settings(spark, settings)


@dataclass(frozen=True)
class StreamingJob(ABC):
    """Base class for resumable jobs that store their tables and checkpoint in ``output_dir``.

    With a trigger ``interval`` such as ``"5 minutes"``, the job runs until stopped. Otherwise it
    processes the available data and exits, which suits scheduled runs. ``partitions`` overrides the
    session's shuffle partition count, which is fixed for the state store on the first start.
    Steps under :func:`sized_shuffle_partitions` set their own count for large batches.
    """

    spark: SparkSession
    output_dir: str
    interval: str | None = None
    partitions: int | None = None

    # Upstream table names, in the order their streams are passed to ``start``.
    feeds = ()

    @abstractmethod
    def start(self, *streams: DataFrame) -> StreamingQuery:
        """Start or resume the job."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.output_dir}/checkpoint")
        conf = self.spark.conf
        settings = {
            name: conf.get(name, default) for name, default in _STATE_SETTINGS.items()
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        # A query copies the session's settings when it starts, so they can be restored afterwards.
        with temporary_settings(self.spark, settings):
            return writer.trigger(**trigger).start()
