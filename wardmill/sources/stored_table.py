"""A partitioned Parquet table with crash-safe merges."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from wardmill.functions.rules import all_of
from wardmill.sources.folders import Folder
from wardmill.sources.sinks import (
    NULL_PARTITION,
    empty_table,
    overwrite,
    read_stored_or_empty,
    replace_files,
)

_METADATA_FILE = "_note.json"
_STAGING_PATH = "_merge/rows"


@dataclass(frozen=True)
class StoredTable:
    """A single-writer Parquet table partitioned by the ``partition`` column.

    If ``month_of`` is set, the table is subpartitioned by the month of that column, so a
    late-arriving row only requires rewriting one month.

    Multiple partitions cannot be swapped atomically, so an interrupted merge could lose or
    duplicate a row that moves between them. A merge therefore stages the new partitions once under
    ``_merge`` and writes a metadata file to mark staging as complete. Only then are they committed
    by renaming them into place. If the commit was never marked as done, the next writer completes
    it. Replaced partitions are archived under ``_replaced``, which readers ignore.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str
    month_of: str | None = None

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the table as currently stored, or return an empty DataFrame if it does not exist.

        ``predicate`` filters on the partition column and ``month``; other partitions are pruned.
        """
        month_fields = [StructField(name, IntegerType()) for name in self._levels[1:]]
        df = read_stored_or_empty(
            self.spark, self.path, StructType([*self.schema, *month_fields])
        )
        return (df if predicate is None else df.where(predicate)).select(
            *self.schema.names
        )

    def read_for_update(self, predicate: Column | None = None) -> DataFrame:
        """Complete any interrupted merge, then read the table. Only the writer may call this."""
        self._finish_merge()
        return self.read(predicate)

    def is_new(self) -> bool:
        """Return whether the table has no data and no recorded merge.

        Completes any interrupted merge first, so only the writer may call this.
        """
        return (
            self._finish_merge() is None
            and not Folder(self.spark, self.path).data_names()
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        replace_files(
            self._filed(df.select(*self.schema.names)), self.path, self._levels
        )

    def merge(
        self, remove: DataFrame, add: DataFrame, batch_id: int | None = None
    ) -> None:
        """Delete rows that match a row of ``remove`` on all its columns, then insert ``add``.

        Both DataFrames must include the columns that determine the partition; only affected
        partitions are rewritten. Each is evaluated twice, so cache expensive inputs. If the table
        :meth:`is_new`, ``add`` is evaluated once and ``remove`` is ignored. ``batch_id`` is
        recorded for callers that need idempotent writes; see :meth:`has_merged`.
        """
        partitions = (
            self._stage_first(add)
            if self.is_new()
            else self._stage_changes(remove, add)
        )
        if not partitions:
            return
        staging_dir = Folder(self.spark, f"{self.path}/{_STAGING_PATH}")
        has_rows = {name: staging_dir.holds(name) for name in partitions}
        metadata = {"id": uuid.uuid4().hex, "folders": has_rows, "batch_id": batch_id}
        staging_dir.add_file(_METADATA_FILE, json.dumps(metadata))
        self._finish_merge()

    def has_merged(self, batch_id: int) -> bool:
        """Return whether this batch was the last merged, to detect replay on stream restart."""
        metadata = self._finish_merge()
        return metadata is not None and metadata["batch_id"] == batch_id

    @property
    def _levels(self) -> list[str]:
        return [self.partition, "month"] if self.month_of else [self.partition]

    def _filed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("month", F.month(self.month_of)) if self.month_of else df

    def _folder_name(self) -> Column:
        values = [
            coalesce(col(c).cast("string"), lit(NULL_PARTITION)) for c in self._levels
        ]
        return format_string(
            "/".join(f"{column}=%s" for column in self._levels), *values
        )

    def _stage_first(self, add: DataFrame) -> list[str]:
        """Stage the initial load and return the relative paths of the partitions it created."""
        self._stage(empty_table(self.spark, self.schema), add)
        staging_path = f"{self.path}/{_STAGING_PATH}"
        names = Folder(self.spark, staging_path).data_names()
        if not self.month_of:
            return names
        months = {
            name: Folder(self.spark, f"{staging_path}/{name}").data_names()
            for name in names
        }
        return [f"{name}/{month}" for name in names for month in months[name]]

    def _stage_changes(self, remove: DataFrame, add: DataFrame) -> list[str]:
        """Stage the partitions affected by deletes or inserts and return their relative paths."""
        path_col = self._folder_name()
        paths_df = (
            self._filed(remove)
            .select(path_col)
            .union(self._filed(add).select(path_col))
        )
        partitions = [name for (name,) in paths_df.distinct().collect()]
        if not partitions:
            return []
        existing_df = self.read_for_update(path_col.isin(partitions))
        deletes_df = remove.toDF(*[f"_{c}" for c in remove.columns])
        join_condition = all_of(col(c).eqNullSafe(col(f"_{c}")) for c in remove.columns)
        self._stage(existing_df.join(deletes_df, join_condition, "left_anti"), add)
        return partitions

    def _stage(self, retained_df: DataFrame, add: DataFrame) -> None:
        merged_df = retained_df.union(add.select(*self.schema.names))
        overwrite(self._filed(merged_df), f"{self.path}/{_STAGING_PATH}", self._levels)

    def _finish_merge(self) -> dict | None:
        """Commit the staged merge if it is still pending, and return its metadata, if any."""
        table_dir = Folder(self.spark, self.path)
        if not table_dir.holds(f"{_STAGING_PATH}/{_METADATA_FILE}"):
            return None
        metadata = json.loads(table_dir.read_text(f"{_STAGING_PATH}/{_METADATA_FILE}"))
        if (
            not table_dir.holds("_merge/done")
            or table_dir.read_text("_merge/done") != metadata["id"]
        ):
            pending = [
                name
                for name in metadata["folders"]
                if table_dir.holds(f"{_STAGING_PATH}/{name}")
            ]
            emptied = [
                name for name, has_rows in metadata["folders"].items() if not has_rows
            ]
            for name in filter(table_dir.holds, pending + emptied):
                table_dir.move(name, f"_replaced/{metadata['id']}/{name}")
            _install(table_dir, pending)
            table_dir.write_text("_merge/done", metadata["id"])
            self.spark.catalog.refreshByPath(self.path)
        return metadata


def _install(table_dir: Folder, partitions: list[str]) -> None:
    for name in partitions:
        table_dir.move(f"{_STAGING_PATH}/{name}", name)
