"""Mart jobs that read upstream tables from a directory. Persisted tables are re-read on return."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardmill.ingest.denominators import clinic_denominators
from wardmill.marts import clinic_population, patients, prior_events, treatment
from wardmill.session import output_folder
from wardmill.settings import RUN_DATE
from wardmill.sources.parquet import read_table, read_tables
from wardmill.sources.sinks import replace_table
from wardmill.staging import models


def opioid_treatment_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Rebuild the mart of appointments that follow an emergency visit and a buprenorphine order."""
    mart = treatment.build_mart_from_raw(
        *read_tables(spark, data_dir, *treatment.RAW_INPUTS), run_date
    )
    return replace_table(
        mart, output_folder(spark, output_dir, "opioid_treatment_mart")
    )


def treatment_mart_all_appointments(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Enrich every treatment appointment, with nulls where there is no prior visit or order."""
    tables = read_tables(spark, data_dir, *treatment.RAW_INPUTS)
    return treatment.build_mart_from_raw(*tables, run_date, keep_unmatched=True)


def emergency_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all emergency encounters, identified by admission time or department."""
    return treatment.emergency_encounters(read_table(spark, data_dir, "encounters"))


def prior_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and orders before each appointment over 30 days, one year and all time."""
    tables = read_tables(spark, data_dir, "encounters", "medications")
    return prior_events.prior_event_counts(*tables)


def clinic_patient_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the denominators and publish their cube as the view ``clinic_patient_cube``."""
    denominators = clinic_denominators(read_table(spark, data_dir, "clinic_visits"))
    stored_df = replace_table(
        denominators, output_folder(spark, output_dir, "clinic_denominators")
    )
    stored_df.createOrReplaceTempView("clinic_denominators")
    query = clinic_population.patient_cube_query("clinic_denominators")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW clinic_patient_cube AS {query}")
    return spark.table("clinic_patient_cube")


def clinic_distinct_patient_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clinic cube with a distinct patient count for every subtotal.

    The published cube instead counts a patient once per clinic and year.
    """
    denominators = clinic_denominators(read_table(spark, data_dir, "clinic_visits"))
    return clinic_population.distinct_patient_cube(denominators)


def patient_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart that aggregates all registry tables to one row per patient."""
    summary = patients.patient_summary(
        *read_tables(spark, data_dir, "patients", "encounters"),
        models.stage_diagnoses(read_table(spark, data_dir, "diagnoses")),
        *read_tables(spark, data_dir, "medications", "flowsheets", "bridge_enrollment"),
    )
    return replace_table(summary, output_folder(spark, output_dir, "patient_summary"))


def patient_substance_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's first diagnosis dates, pivoted to one column per substance."""
    staged_diagnoses = models.stage_diagnoses(read_table(spark, data_dir, "diagnoses"))
    return patients.substance_onsets(staged_diagnoses)
