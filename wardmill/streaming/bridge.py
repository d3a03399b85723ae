"""Maintain each patient's latest bridge enrollment status."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from wardmill.history.bridge import STATE_COLUMNS
from wardmill.session import cached
from wardmill.sources.schemas import DATE, INTEGER, TEXT, TIME, schema_of
from wardmill.sources.stored_table import StoredTable
from wardmill.streaming.feeds import StreamingJob

SCHEMA = schema_of(
    pat_id=TEXT,
    enroll_status_name=TEXT,
    enroll_start_dt=TIME,
    enroll_end_dt=TIME,
    first_seen=DATE,
    last_seen=DATE,
    bucket=INTEGER,
)


@dataclass(frozen=True)
class BridgeCurrentStatus(StreamingJob):
    """Upsert bridge enrollment snapshots into a table with one row per patient ever seen.

    The table is the only state. It holds only min and max aggregates, so batches are idempotent and
    can be applied in any order. Patients are hashed into ``buckets`` partitions; the bucket count
    must not change once the table exists.
    """

    buckets: int = 8

    feeds = ("bridge_snapshots",)

    def start(self, snapshots: DataFrame) -> StreamingQuery:
        enrollments = snapshots.where(col("pat_id").isNotNull()).withColumns(
            {
                "first_seen": col("loaded_at"),
                "last_seen": col("loaded_at"),
                "bucket": pmod(xxhash64("pat_id"), lit(self.buckets)),
            }
        )
        return self._launch(enrollments.writeStream.foreachBatch(self._apply))

    def result(self) -> DataFrame:
        return self._table.read().drop("bucket")

    @property
    def _table(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.output_dir}/current_status", SCHEMA, "bucket"
        )

    def _apply(self, enrollments: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_per_patient(enrollments)) as updates:
            existing = self._table.read_for_update().join(
                updates, ["bucket", "pat_id"], "left_semi"
            )
            merged = _aggregate_per_patient(existing.unionByName(updates))
            self._table.merge(remove=updates.select("pat_id", "bucket"), add=merged)


def _aggregate_per_patient(enrollments: DataFrame) -> DataFrame:
    return (
        enrollments.groupBy("pat_id", "bucket")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max(struct("last_seen", *STATE_COLUMNS)).alias("latest"),
        )
        .select("pat_id", "bucket", "first_seen", "latest.*")
    )
