"""Readers for upstream tables stored as Parquet in a single directory."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, year

from wardmill.functions.clock import midnight
from wardmill.sources.extract import Extract
from wardmill.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


@dataclass(frozen=True)
class ParquetFolder:
    """A Parquet upstream source. ``delivered_by`` excludes rows loaded after that date."""

    data_dir: str
    delivered_by: date | None = None

    reads_by_year = False

    def read(self, spark: SparkSession, extract: Extract) -> DataFrame:
        """Read the requested extract with its declared schema."""
        df = read_table(spark, self.data_dir, extract.table)
        if self.delivered_by and "loaded_at" in df.columns:
            df = df.where(col("loaded_at") <= self.delivered_by)
        if extract.condition:
            df = df.where(extract.condition)
        if extract.years:
            # Parquet predicate pushdown works on a timestamp range, but not on year().
            timestamp = expr(extract.dated_by)
            df = df.where(
                (timestamp >= midnight(date(min(extract.years), 1, 1)))
                & (timestamp < midnight(date(max(extract.years) + 1, 1, 1)))
                & year(timestamp).isin(*extract.years)
            )
        return df.select(*extract.schema.names)
