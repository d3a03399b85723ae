"""Source-agnostic extract requests used to ingest upstream data into the landing layer."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardmill.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Extract:
    """A column projection and row filter for one upstream table.

    ``condition`` and ``dated_by`` are standard SQL, so both Spark and a database can evaluate them.
    ``years`` limits the extract to rows whose ``dated_by`` timestamp falls in one of those years.
    """

    table: str
    columns: Sequence[str] | None = None
    condition: str | None = None
    dated_by: str | None = None
    years: Sequence[int] | None = None

    @property
    def schema(self) -> StructType:
        """The declared schema of the requested columns."""
        table_schema = SCHEMAS[self.table]
        return StructType(
            [table_schema[name] for name in self.columns or table_schema.names]
        )


class Upstream(Protocol):
    """A source system for the registry's tables.

    ``reads_by_year`` means each year is fetched separately, so rows arrive grouped by year.
    """

    reads_by_year: bool

    def read(self, spark: SparkSession, extract: Extract) -> DataFrame:
        """Read the requested extract with its declared schema."""
