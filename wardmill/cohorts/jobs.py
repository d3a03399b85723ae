"""Cohort study jobs that read from a directory of upstream tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardmill.cohorts import (
    bridge,
    buprenorphine,
    case_control,
    emergency,
    mortality,
    overdose,
    panel,
    population,
    screening,
    treatment,
    withdrawal,
)
from wardmill.ingest.denominators import clinic_denominators
from wardmill.linkage.deaths import LINKAGE_INPUTS, get_death_dates, link_deaths
from wardmill.session import output_folder
from wardmill.settings import DEATH_INDEX_END, RUN_DATE
from wardmill.sources.parquet import read_table, read_tables
from wardmill.sources.sinks import replace_table
from wardmill.staging.models import stage_diagnoses, stage_patients


def emergency_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag emergency revisits within 72 hours and 30 days of discharge.

    A revisit within 72 hours suggests a premature discharge, and one within 30 days an unmet need.
    """
    return emergency.flag_revisits(read_table(spark, data_dir, "encounters"))


def emergency_index_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the index emergency visits that start a 30-day study period.

    This keeps outcome studies from counting repeat visits for one crisis as separate events.
    """
    return emergency.select_index_visits(read_table(spark, data_dir, "encounters"))


def emergency_follow_up(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count opioid-related emergency visits with timely treatment follow-up, by quarter.

    Follow-up within 7 and 30 days is the standard quality measure for this care transition.
    """
    return emergency.count_follow_ups(
        *read_tables(spark, data_dir, "encounters", "diagnoses"), run_date
    )


def naloxone_after_overdose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opioid overdoses followed by a naloxone or buprenorphine order, by year.

    An overdose with neither order in the next 30 days indicates a gap in care.
    """
    tables = read_tables(spark, data_dir, "diagnoses", "medications")
    return emergency.count_naloxone_after_overdose(*tables)


def buprenorphine_episodes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge buprenorphine orders into continuous treatment episodes.

    Refills can overlap or be late, so individual orders are a poor measure of treatment duration.
    """
    return buprenorphine.build_treatment_episodes(
        read_table(spark, data_dir, "medications"), run_date
    )


def buprenorphine_days_covered(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the proportion of days covered (PDC) in a patient's first 180 days on buprenorphine.

    A PDC of 80% or more is considered adherent.
    """
    return buprenorphine.compute_days_covered(
        read_table(spark, data_dir, "medications"), run_date
    )


def treatment_retention_cohorts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute monthly cohort retention for the year after the first treatment visit.

    Comparing intake cohorts shows when patients drop out and whether retention is improving.
    """
    return treatment.compute_cohort_retention(
        read_table(spark, data_dir, "encounters"), run_date
    )


def opioid_care_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many diagnosed patients reach each stage of opioid care.

    The largest drop-off across booking, attendance, medication and retention is the top priority.
    """
    tables = read_tables(spark, data_dir, "diagnoses", "encounters", "medications")
    return treatment.compute_care_cascade(*tables)


def bridge_before_after(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare emergency visits in the six months before and after each bridge contact.

    This is an unadjusted comparison by status. ``bridge_effect_estimate`` adjusts for selection.
    """
    tables = read_tables(spark, data_dir, "bridge_enrollment", "encounters")
    return bridge.compare_pre_post_visits(*tables, run_date)


def withdrawal_score_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest withdrawal score at or before each buprenorphine order.

    Buprenorphine given too early worsens withdrawal, so a low or missing score warrants review.
    """
    return withdrawal.get_latest_score_before_order(
        *read_tables(spark, data_dir, "medications", "flowsheets")
    )


def withdrawal_score_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each encounter's withdrawal scores as first, peak, last and mean values.

    This shows whether withdrawal was brought under control before the patient left.
    """
    return withdrawal.summarize_score_trajectory(
        read_table(spark, data_dir, "flowsheets")
    )


def registry_entry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each patient's registry entry date from clinical evidence.

    Also identifies members without evidence and qualifying patients missing from the registry.
    """
    return population.registry_entry_dates(
        read_table(spark, data_dir, "patients"),
        _load_staged_diagnoses(spark, data_dir),
        *read_tables(spark, data_dir, "medications", "encounters"),
    )


def clinic_substance_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of substance diagnoses among each primary-care clinic's patients.

    Rates, unlike counts, can be compared between clinics, years and population groups.
    """
    denominators = clinic_denominators(read_table(spark, data_dir, "clinic_visits"))
    return population.clinic_prevalence(
        denominators, _load_staged_diagnoses(spark, data_dir)
    )


def diagnosis_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of diagnosis categories that co-occur in patients.

    Itemsets with high lift indicate conditions that should be screened for and treated together.
    """
    return population.diagnosis_code_sets(read_table(spark, data_dir, "diagnoses"))


def mortality_by_substance(
    spark: SparkSession, data_dir: str, study_end: date = DEATH_INDEX_END
) -> DataFrame:
    """Compute annual mortality rates by substance from person-time at risk.

    Person-time keeps rates comparable as the registry grows from year to year.
    """
    return mortality.compute_mortality_by_substance(
        _load_staged_diagnoses(spark, data_dir),
        _load_death_dates(spark, data_dir),
        study_end,
    )


def survival_after_opioid_diagnosis(
    spark: SparkSession, data_dir: str, study_end: date = DEATH_INDEX_END
) -> DataFrame:
    """Estimate Kaplan-Meier curves for the opioid-only and polysubstance cohorts.

    Recently diagnosed patients are included, right-censored at the end of follow-up.
    """
    return mortality.estimate_survival_after_opioid_diagnosis(
        _load_staged_diagnoses(spark, data_dir),
        _load_death_dates(spark, data_dir),
        study_end,
    )


def overdose_weekly_surges(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Flag weeks in which opioid overdoses far exceed the trailing 26-week baseline."""
    return overdose.detect_weekly_surges(
        read_table(spark, data_dir, "diagnoses"), run_date
    )


def overdose_rates_by_treatment_phase(
    spark: SparkSession, data_dir: str, study_end: date = DEATH_INDEX_END
) -> DataFrame:
    """Compare overdose rates on buprenorphine, in the four weeks after stopping, and later."""
    tables = read_tables(spark, data_dir, "diagnoses", "medications")
    return overdose.compute_rates_by_treatment_phase(
        *tables, _load_death_dates(spark, data_dir), study_end
    )


def opioid_risk_screening_outcomes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count patients with a first opioid diagnosis within a year of screening, by risk band."""
    tables = read_tables(spark, data_dir, "flowsheets", "diagnoses")
    return screening.count_screening_outcomes(*tables, run_date)


def patient_month_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study_end: date = DEATH_INDEX_END,
) -> DataFrame:
    """Rebuild the patient-month panel table of treatment, emergency visits and deaths."""
    patient_months = panel.patient_month_panel(
        registry_entry_dates(spark, data_dir),
        _load_death_dates(spark, data_dir),
        *read_tables(spark, data_dir, "encounters", "diagnoses", "medications"),
        study_end,
    )
    return replace_table(
        patient_months, output_folder(spark, output_dir, "patient_month_panel")
    )


def death_case_control_sets(
    spark: SparkSession, data_dir: str, study_end: date = DEATH_INDEX_END
) -> DataFrame:
    """Match each death to four living controls from the registry to compare recent treatment."""
    return case_control.build_matched_sets(
        registry_entry_dates(spark, data_dir),
        _load_death_dates(spark, data_dir),
        stage_patients(read_table(spark, data_dir, "patients"), study_end),
        read_table(spark, data_dir, "medications"),
        study_end,
    )


def _load_staged_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_diagnoses(read_table(spark, data_dir, "diagnoses"))


def _load_death_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_death_dates(link_deaths(*read_tables(spark, data_dir, *LINKAGE_INPUTS)))
