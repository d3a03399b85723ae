"""Register tables and views in the Spark SQL catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardmill.sources.folders import Folder


@dataclass(frozen=True)
class Catalog:
    """A database in the session catalog. With a metastore, its entries persist across sessions."""

    spark: SparkSession
    database: str

    def create(self, location: str) -> None:
        """Create the database if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} LOCATION :location",
            {"location": Folder(self.spark, location).qualified_path},
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def add_table(
        self, name: str, path: str, schema: StructType, partition: str | None = None
    ) -> None:
        """Register or refresh an external Parquet table without modifying its data files."""
        table = self.qualified(name)
        sql_args = {"location": Folder(self.spark, path).qualified_path}
        partition_ddl = f"PARTITIONED BY ({partition})" if partition else ""
        if self.spark.catalog.tableExists(table):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION :location", sql_args)
        else:
            columns = schema.toNullable().toDDL()
            self.spark.sql(
                f"CREATE TABLE {table} ({columns}) USING parquet {partition_ddl} LOCATION :location",
                sql_args,
            )
        if partition:
            self.spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(table)

    def add_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a non-materialized view and return it as a DataFrame."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return self.spark.table(self.qualified(name))


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
