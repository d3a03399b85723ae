"""Ingestion jobs for a directory of upstream tables. Each reads back and returns its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardmill.ingest import repair
from wardmill.ingest.landing import LandingZone
from wardmill.ingest.tables import GLOBAL_REGISTRY, SUBSTANCE_USE_REGISTRY
from wardmill.session import output_folder
from wardmill.settings import RUN_DATE
from wardmill.sources.parquet import ParquetFolder


def ingest_registry_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Backfill all six registry tables and return counts by table and year."""
    return _backfill(spark, data_dir, output_dir, run_date).inventory()


def ingest_current_year_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Refresh the current year of the raw registry and return counts by table and year."""
    zone = LandingZone(spark, output_folder(spark, output_dir, "raw"))
    zone.ingest(ParquetFolder(data_dir), SUBSTANCE_USE_REGISTRY, run_date=run_date)
    return zone.inventory()


def ingest_keep_last_good_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Refresh each readable registry table and report which kept their last successful load."""
    zone = LandingZone(spark, output_folder(spark, output_dir, "raw"))
    return zone.refresh_and_report(ParquetFolder(data_dir), run_date)


def repair_stale_years(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Reload year partitions in ``output_dir`` with late-arriving, updated or deleted rows."""
    zone = LandingZone(spark, output_folder(spark, output_dir, "raw"))
    return repair.repair_stale_years(zone, ParquetFolder(data_dir), run_date)


def land_encounters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Ingest encounters for all retained years, partitioned by the year of the contact date."""
    return _land_table(spark, data_dir, output_dir, run_date, "encounters")


def land_diagnoses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Ingest each diagnosis once, into its year partition or the partition for undated rows."""
    return _land_table(spark, data_dir, output_dir, run_date, "diagnoses")


def land_medications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Ingest medication orders for all retained years, partitioned by the year they took effect."""
    return _land_table(spark, data_dir, output_dir, run_date, "medications")


def land_flowsheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Ingest the flowsheet scores that the registry uses, partitioned by year."""
    return _land_table(spark, data_dir, output_dir, run_date, "flowsheets")


def land_patients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Ingest demographics, excluding medical record numbers because they identify patients."""
    return _land_table(spark, data_dir, output_dir, run_date, "patients")


def land_bridge_enrollment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Ingest the bridge clinic's enrollment list."""
    return _land_table(spark, data_dir, output_dir, run_date, "bridge_enrollment")


def land_providers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Ingest all providers, active or not, into the global registry's landing zone."""
    return _land_table(
        spark, data_dir, output_dir, run_date, "providers", GLOBAL_REGISTRY
    )


def _backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_date: date,
    table: str | None = None,
    source: str = SUBSTANCE_USE_REGISTRY,
) -> LandingZone:
    zone = LandingZone(spark, output_folder(spark, output_dir, "raw"))
    zone.ingest(
        ParquetFolder(data_dir),
        source,
        table,
        run_date=run_date,
        current_year_only=False,
    )
    return zone


def _land_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_date: date,
    table: str,
    source: str = SUBSTANCE_USE_REGISTRY,
) -> DataFrame:
    return _backfill(spark, data_dir, output_dir, run_date, table, source).read_own(
        source, table
    )
