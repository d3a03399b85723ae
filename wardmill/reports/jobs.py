"""Operational report jobs that read from a directory of upstream tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardmill.marts.treatment import RAW_INPUTS, build_mart_from_raw
from wardmill.reports import hospital_flow, providers, volumes
from wardmill.settings import RUN_DATE
from wardmill.sources.parquet import read_table, read_tables


def payer_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the registry's payer mix by year.

    Shifts between insurance classes affect the hospital's expected reimbursement.
    """
    return volumes.payer_mix_by_year(read_table(spark, data_dir, "encounters"))


def telehealth_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each specialty's monthly share of telehealth (phone or video) visits."""
    return volumes.telehealth_share_by_month(read_table(spark, data_dir, "encounters"))


def clinic_monthly_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly visit volume and panel growth for each primary-care clinic."""
    return volumes.clinic_monthly_patients(read_table(spark, data_dir, "encounters"))


def top_visit_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five most common visit reasons per specialty and year."""
    return volumes.top_visit_reasons(read_table(spark, data_dir, "encounters"))


def treatment_attendance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up treatment no-shows by year, insurance class and race.

    Disparities between groups suggest barriers such as cost or transportation.
    """
    mart = build_mart_from_raw(*read_tables(spark, data_dir, *RAW_INPUTS), RUN_DATE)
    return volumes.attendance_rollup(mart)


def length_of_stay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report typical and extreme lengths of stay for each department."""
    return hospital_flow.length_of_stay_summary(
        read_table(spark, data_dir, "encounters")
    )


def left_before_roomed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wait times and walkouts by hour of the week.

    Identifies the hours that need more staff.
    """
    return hospital_flow.left_before_roomed_by_hour(
        read_table(spark, data_dir, "encounters")
    )


def hospital_daily_census(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report daily inpatient, admission and discharge counts for each department."""
    return hospital_flow.daily_census(
        read_table(spark, data_dir, "encounters"), run_date
    )


def inpatient_readmissions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the 30-day readmission rate by year, counting transfers as one hospitalization."""
    return hospital_flow.readmissions(
        read_table(spark, data_dir, "encounters"), run_date
    )


def specialty_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the registry's caseload by provider specialty and role."""
    return providers.specialty_caseload(
        *read_tables(spark, data_dir, "encounters", "providers")
    )


def provider_handoff_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score providers by their centrality in the patient handoff graph.

    Practice changes by the most central providers reach the most patients.
    """
    return providers.handoff_rank(
        *read_tables(spark, data_dir, "encounters", "providers")
    )
