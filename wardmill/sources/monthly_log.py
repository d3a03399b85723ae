"""An append-only Parquet table, partitioned by month so readers scan only the months they need."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardmill.functions.clock import month_start
from wardmill.sources.folders import Folder
from wardmill.sources.sinks import empty_table


@dataclass(frozen=True)
class MonthlyLog:
    """A table partitioned by the month of ``dated_by``, with each file sorted by that column.

    A retried append may write its rows twice, so readers must tolerate duplicates.
    """

    spark: SparkSession
    path: str
    schema: StructType
    dated_by: str

    def append(self, df: DataFrame) -> None:
        """Append rows without reading or modifying existing files."""
        month_df = df.select(
            *self.schema.names, month_start(self.dated_by).alias("month")
        )
        sorted_df = month_df.hint("rebalance", "month").sortWithinPartitions(
            "month", self.dated_by
        )
        sorted_df.write.parquet(self.path, mode="append", partitionBy="month")

    def read(self, months: Iterable[date]) -> DataFrame:
        """Read the partitions for the given month start dates, without listing files in others."""
        requested = {f"month={month}" for month in months}
        names = [
            name for name in Folder(self.spark, self.path).names() if name in requested
        ]
        if not names:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{n}" for n in names]
        )


def distinct_months(df: DataFrame, date_col: Column | str) -> list[date]:
    """Return the distinct month start dates. One row per month is small enough to collect."""
    return [month for (month,) in df.select(month_start(date_col)).distinct().collect()]
