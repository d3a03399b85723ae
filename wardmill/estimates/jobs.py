"""Estimation and sampling jobs that read from a directory of upstream tables."""

from pyspark.sql import DataFrame, SparkSession

from wardmill.estimates import distinct_patients, distributions, sampling
from wardmill.session import output_folder
from wardmill.sources.parquet import read_table
from wardmill.sources.sinks import replace_table
from wardmill.staging.models import stage_diagnoses


def approx_clinic_patient_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients by department, encounter type and year, with all subtotals."""
    return distinct_patients.estimate_patient_cube(
        read_table(spark, data_dir, "encounters")
    )


def approx_rolling_active_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches per specialty and estimate trailing 12-month distinct patients."""
    sketches = distinct_patients.monthly_sketches(
        read_table(spark, data_dir, "encounters")
    )
    stored_sketches = replace_table(
        sketches, output_folder(spark, output_dir, "monthly_sketches")
    )
    return distinct_patients.estimate_rolling_patients(stored_sketches)


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of encounter charges by specialty and year.

    Outliers skew the mean, making it unsuitable for budgeting.
    """
    return distributions.estimate_charge_quantiles(
        read_table(spark, data_dir, "encounters")
    )


def approx_frequent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent ICD-10 codes in the diagnosis lists.

    This is a cheap check for coding drift that could affect the substance classification rules.
    """
    return distributions.estimate_frequent_codes(
        read_table(spark, data_dir, "diagnoses")
    )


def chart_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of 20 encounters per substance and year for chart review."""
    return sampling.sample_for_chart_review(
        stage_diagnoses(read_table(spark, data_dir, "diagnoses"))
    )
