"""Entry point for ingesting a source's tables into ``<root>/<source>/<table>``."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when
from pyspark.sql.types import StructType

from wardmill.ingest.progress import BackfillCheckpoint
from wardmill.ingest.tables import (
    SUBSTANCE_USE_REGISTRY,
    CopiedTable,
    RawTable,
    get_source_tables,
)
from wardmill.operators.groups import union_all
from wardmill.session import run_concurrently
from wardmill.settings import FIRST_YEAR
from wardmill.sources.extract import Upstream
from wardmill.sources.folders import Folder
from wardmill.sources.sinks import (
    SUCCESS_MARKER,
    empty_table,
    read_stored,
    replace_partitions,
    replace_table,
)
from wardmill.sources.year_folders import read_files_by_name, read_year_folders

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingZone:
    """The root directory of the raw tables.

    A backfill checkpoints each completed table and each batch of ``years_per_write`` years. The
    default batch is one year for databases, and all years for files, where each write costs a scan.
    A failed multi-year batch is retried at half the size, so the years before the failing one are
    still saved. Existing files are left untouched until their replacement is complete. Up to
    ``tables_at_once`` tables are ingested concurrently.
    """

    spark: SparkSession
    root: str
    first_year: int = FIRST_YEAR
    years_per_write: int | None = None
    tables_at_once: int = 6

    def ingest(
        self,
        upstream: Upstream,
        source: str,
        table: str | None = None,
        *,
        run_date: date,
        current_year_only: bool = True,
        resume: bool = True,
    ) -> None:
        """Ingest one or all of a source's tables.

        By default, this overwrites the current year of encounters, medications and flowsheets, and
        fully reloads all other tables. With ``current_year_only=False`` it backfills every year. An
        interrupted backfill continues from its checkpoint unless ``resume`` is false.
        """
        specs = get_source_tables(source, table)
        if run_date.year < self.first_year:
            raise ValueError(f"The run date {run_date} lies before the first year")
        checkpoint = None
        if not current_year_only:
            checkpoint = BackfillCheckpoint(
                self.spark, self._record_path(source, table), resume
            )

        def ingest_table(spec: RawTable) -> None:
            path = self.path(source, spec.name)
            if checkpoint is None:
                self._refresh(upstream, spec, path, run_date)
            elif spec.yearly:
                self._backfill_years(upstream, spec, path, run_date, checkpoint)
            elif not checkpoint.has_table(spec.name):
                self._refresh(upstream, spec, path, run_date)
                checkpoint.add_table(spec.name)
            log.info("Landed %s of %s in %s", spec.name, source, path)

        run_concurrently(self.spark, ingest_table, specs, self.tables_at_once)
        if checkpoint is not None:
            checkpoint.complete()

    def refresh_each(
        self, upstream: Upstream, source: str, run_date: date
    ) -> dict[str, Exception]:
        """Refresh each table independently and return any errors by table name.

        Tables that fail keep their last successful load.
        """
        failures = {}

        def refresh_table(spec: RawTable) -> None:
            try:
                self.ingest(upstream, source, spec.name, run_date=run_date)
            except Exception as error:
                log.error("Kept the last load of %s: %.300s", spec.name, error)
                failures[spec.name] = error

        run_concurrently(
            self.spark, refresh_table, get_source_tables(source), self.tables_at_once
        )
        return failures

    def refresh_and_report(self, upstream: Upstream, run_date: date) -> DataFrame:
        """Refresh each registry table and return the inventory with each table's ``status``."""
        failures = self.refresh_each(upstream, SUBSTANCE_USE_REGISTRY, run_date)
        status = when(col("table_name").isin(*failures), "failed").otherwise(
            "refreshed"
        )
        return self.inventory().withColumn("status", status)

    def replace_years(
        self, upstream: Upstream, spec: CopiedTable, years: list[int], run_date: date
    ) -> None:
        """Overwrite the given partitions of a yearly table, clearing any with no source rows."""
        df = spec.rows(self.spark, upstream, run_date, years)
        path = self.path(SUBSTANCE_USE_REGISTRY, spec.name)
        replace_partitions(df, path, "year", years, gather=not upstream.reads_by_year)

    def path(self, source: str, table: str) -> str:
        """Return the directory of a raw table."""
        return f"{self._folder(source)}/{table}"

    def read(self, source: str, table: str) -> DataFrame:
        """Read a raw table whose files may come from other loaders and have different schemas."""
        (spec,), path = get_source_tables(source, table), self.path(source, table)
        folder = Folder(self.spark, path)
        if not (folder.holds(SUCCESS_MARKER) or folder.data_names()):
            raise FileNotFoundError(f"{table} has not been landed in {path}")
        if not spec.partition:
            return read_files_by_name(self.spark, path, spec.schema)
        file_schema = StructType(
            [field for field in spec.schema if field.name != spec.partition]
        )
        return read_year_folders(self.spark, path, file_schema).select(
            *spec.schema.names
        )

    def read_own(self, source: str, table: str) -> DataFrame:
        """Read a table written entirely by this class, which needs no Parquet footer checks."""
        (spec,) = get_source_tables(source, table)
        return read_stored(self.spark, self.path(source, table), spec.schema)

    def inventory(self) -> DataFrame:
        """Return row and patient counts and the latest ``loaded_at`` by registry table and year."""
        all_rows = union_all(
            self.read_own(SUBSTANCE_USE_REGISTRY, spec.name).select(
                lit(spec.name).alias("table_name"),
                *[
                    name
                    for name in ("year", "pat_id", "loaded_at")
                    if name in spec.schema.names
                ],
            )
            for spec in get_source_tables(SUBSTANCE_USE_REGISTRY)
        )
        return all_rows.groupBy("table_name", "year").agg(
            count("*").alias("row_count"),
            count_distinct("pat_id").alias("patient_count"),
            F.max("loaded_at").alias("loaded_at"),
        )

    def _folder(self, source: str) -> str:
        return f"{self.root}/{source.replace(' ', '_')}"

    def _record_path(self, source: str, table: str | None = None) -> str:
        return f"{self._folder(source)}/_backfills/{table or 'all'}"

    def _refresh(
        self, upstream: Upstream, spec: RawTable, path: str, run_date: date
    ) -> None:
        if spec.yearly:
            self.replace_years(upstream, spec, [run_date.year], run_date)
        else:
            replace_table(
                spec.rows(self.spark, upstream, run_date), path, spec.partition
            )

    def _backfill_years(
        self,
        upstream: Upstream,
        spec: CopiedTable,
        path: str,
        run_date: date,
        checkpoint: BackfillCheckpoint,
    ) -> None:
        retained_years = list(range(self.first_year, run_date.year + 1))
        pending_years = sorted(set(retained_years) - checkpoint.years_of(spec.name))
        batch_size = self.years_per_write or (
            1 if upstream.reads_by_year else len(retained_years)
        )
        while pending_years:
            years = pending_years[:batch_size]
            try:
                if years == retained_years:
                    replace_table(
                        spec.rows(self.spark, upstream, run_date, years), path, "year"
                    )
                else:
                    self.replace_years(upstream, spec, years, run_date)
            except Exception:
                if len(years) == 1:
                    raise
                log.warning(
                    "Could not land %s of %s; trying fewer years", years, spec.name
                )
                batch_size = (len(years) + 1) // 2
                continue
            checkpoint.add_years(spec.name, years)
            pending_years = pending_years[len(years) :]
        existing_years = {
            name.partition("=")[2] for name in Folder(self.spark, path).data_names()
        }
        if years_to_drop := existing_years - set(map(str, retained_years)):
            replace_partitions(
                empty_table(self.spark, spec.schema), path, "year", years_to_drop
            )
