"""Data quality jobs that run on a directory of upstream tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardmill.clinical.vocabulary import ENCOUNTER_RULES, PATIENT_RULES
from wardmill.ingest import tables as raw
from wardmill.linkage.deaths import LINKAGE_INPUTS, link_deaths
from wardmill.operators.groups import union_all
from wardmill.quality import audits, data_tests, deliveries, profile, time_faults
from wardmill.session import output_folder
from wardmill.settings import RUN_DATE
from wardmill.sources.parquet import read_table, read_tables
from wardmill.staging.models import stage_patients


def run_data_tests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run all declared data tests, save the report and log any failures.

    If ``strict`` is set, failures also raise :class:`ChecksFailed`.
    """
    report = data_tests.failure_report(_build_tested_tables(spark, data_dir))
    return _save_and_check_report(
        report, output_folder(spark, output_dir, "data_tests"), strict
    )


def data_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that caused each data test failure.

    The output is intended for the owners of the upstream tables.
    """
    return data_tests.offending_values(_build_tested_tables(spark, data_dir))


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    max_age_days: int = 30,
    strict: bool = False,
) -> DataFrame:
    """Check the freshness of each registry table and log any that are stale.

    If ``strict`` is set, stale tables also raise :class:`ChecksFailed`.
    """
    report = data_tests.freshness_report(
        _read_registry_tables(spark, data_dir), run_date, max_age_days
    )
    return _save_and_check_report(
        report, output_folder(spark, output_dir, "freshness"), strict
    )


def landing_reconciliation(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the rows of year-partitioned tables ingested routinely, only by backfill, or never."""
    return union_all(
        audits.landing_outcomes(
            read_table(spark, data_dir, table.name), table, run_date
        )
        for table in raw.get_source_tables(raw.SUBSTANCE_USE_REGISTRY)
        if table.yearly
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foreign key values with no matching patient, encounter or provider.

    Inner joins silently drop these rows.
    """
    providers = read_table(spark, data_dir, "providers")
    return audits.orphan_references(
        {**_read_registry_tables(spark, data_dir), "providers": providers}
    )


def encounter_time_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag encounters with inconsistent timestamps or overlapping inpatient stays.

    These cause negative lengths of stay and double-counted bed occupancy.
    """
    return time_faults.encounter_time_faults(read_table(spark, data_dir, "encounters"))


def encounter_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, blanks and distinct values per encounter column and year.

    A sharp year-over-year change usually means that the upstream system changed.
    """
    return profile.column_profile(
        read_table(spark, data_dir, "encounters"), "contact_date"
    )


def rule_case_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the labels assigned by strict and relaxed rules.

    Use this to assess the impact before switching the staging models to ``relaxed``.
    """
    return union_all(
        audits.rule_case_audit(read_table(spark, data_dir, table), rules)
        for table, rules in (
            ("patients", PATIENT_RULES),
            ("encounters", ENCOUNTER_RULES),
        )
    )


def delivery_lag_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from event time to load time, by year, for each table with an event date."""
    return union_all(
        deliveries.delivery_lags(read_table(spark, data_dir, table.name), table)
        for table in raw.get_source_tables(raw.SUBSTANCE_USE_REGISTRY)
        if table.dated_by
    )


def encounter_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns are filled, cleared or changed by encounter updates."""
    return deliveries.encounter_corrections(read_table(spark, data_dir, "encounters"))


def patient_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List diagnoses, orders and scores whose patient ID differs from their encounter's."""
    tables = _read_registry_tables(spark, data_dir)
    child_tables = {
        name: tables[name] for name in ("diagnoses", "medications", "flowsheets")
    }
    return deliveries.patient_mismatches(tables["encounters"], child_tables)


def _read_registry_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    names = [table.name for table in raw.get_source_tables(raw.SUBSTANCE_USE_REGISTRY)]
    return {name: read_table(spark, data_dir, name) for name in names}


def _build_tested_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "stage_patients": stage_patients(
            read_table(spark, data_dir, "patients"), RUN_DATE
        ),
        "death_index_linkage": link_deaths(
            *read_tables(spark, data_dir, *LINKAGE_INPUTS)
        ),
        "bridge_enrollment": read_table(spark, data_dir, "bridge_enrollment"),
    }


def _save_and_check_report(report: DataFrame, path: str, strict: bool) -> DataFrame:
    result = data_tests.save_report(report, path)
    if strict and not result.passed:
        raise data_tests.ChecksFailed(
            f"Some checks did not pass; the report is in {path}"
        )
    return result.report
