"""Staging jobs over a folder of upstream tables. Written tables are read back and returned."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardmill.session import output_folder
from wardmill.settings import RUN_DATE
from wardmill.sources.parquet import read_table
from wardmill.sources.sinks import replace_table
from wardmill.staging import encounter_substances as tagging
from wardmill.staging import models


def stage_patients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Rebuild the staged patients: age and categorized sex, race, language and relationship."""
    staged = models.stage_patients(read_table(spark, data_dir, "patients"), run_date)
    return replace_table(staged, output_folder(spark, output_dir, "stage_patients"))


def stage_encounters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the staged encounters with calendar, length-of-stay and classification columns."""
    staged = models.stage_encounters(read_table(spark, data_dir, "encounters"))
    return replace_table(staged, output_folder(spark, output_dir, "stage_encounters"))


def stage_diagnoses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the staged diagnoses: one row per diagnosis and substance."""
    staged = models.stage_diagnoses(read_table(spark, data_dir, "diagnoses"))
    return replace_table(staged, output_folder(spark, output_dir, "stage_diagnoses"))


def stage_medication_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the staged medication orders, keeping only the valid orders the marts may count."""
    staged = models.stage_medication_orders(read_table(spark, data_dir, "medications"))
    return replace_table(
        staged, output_folder(spark, output_dir, "stage_medication_orders")
    )


def encounter_substances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's distinct substances, ignoring case, and flag poisoning codes."""
    return tagging.encounter_substances(read_table(spark, data_dir, "diagnoses"))
