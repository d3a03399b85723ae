"""Mortality rates and survival. Follow-up is censored at the end of death index coverage."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    least,
    lit,
    make_date,
    product,
    sequence,
    when,
    year,
)

from wardmill.clinical.substances import NICOTINE, OPIOID
from wardmill.functions.clock import calendar_year, midnights_crossed

DAYS_PER_1000_YEARS = 365_250


def compute_mortality_by_substance(
    staged_diagnoses: DataFrame, deaths: DataFrame, study_end: date
) -> DataFrame:
    """Compute deaths per 1,000 person-years by substance and calendar year.

    A patient contributes person-time to each of their substances from its first diagnosis.
    """
    first_diagnoses = (
        staged_diagnoses.where(col("pat_id").isNotNull())
        .groupBy("pat_id", "substance_type")
        .agg(F.min("dx_date").alias("start"))
    )
    years = sequence(calendar_year("start"), calendar_year("end"))
    year_start = make_date(col("year").cast("int"), lit(1), lit(1))
    days_at_risk = datediff(
        least(col("end") + 1, add_months(year_start, 12)), greatest("start", year_start)
    )
    rate = col("death_count") * DAYS_PER_1000_YEARS / col("person_days")
    return (
        _with_follow_up_end(first_diagnoses, deaths, study_end)
        .withColumn("year", explode(years))
        .groupBy("substance_type", "year")
        .agg(
            count("*").alias("patient_count"),
            F.sum(days_at_risk).alias("person_days"),
            count_if(col("died") & (year("end") == col("year"))).alias("death_count"),
        )
        .withColumn("deaths_per_1000_years", rate)
    )


def estimate_survival_after_opioid_diagnosis(
    staged_diagnoses: DataFrame, deaths: DataFrame, study_end: date
) -> DataFrame:
    """Estimate Kaplan-Meier curves from the first opioid diagnosis.

    A patient is ``polysubstance`` if another substance except nicotine was diagnosed by that date.
    The curve is computed from counts by duration, so each cohort has at most one row per day.
    """

    def first_dx_date(condition: Column) -> Column:
        return F.min(when(condition, col("dx_date")))

    substance = col("substance_type")
    opioid_dx_date = first_dx_date(substance == OPIOID.name)
    other_dx_date = first_dx_date(~substance.isin(OPIOID.name, NICOTINE.name))
    cohort = when(other_dx_date <= opioid_dx_date, "polysubstance").otherwise(
        "opioid_only"
    )
    patients = (
        staged_diagnoses.where(col("pat_id").isNotNull())
        .groupBy("pat_id")
        .agg(opioid_dx_date.alias("start"), cohort.alias("cohort"))
    )
    cohort_window = Window.partitionBy("cohort")
    at_risk = F.sum("leaving").over(cohort_window.orderBy(desc("duration_days")))
    conditional_survival = 1 - col("death_count") / col("at_risk")
    return (
        _with_follow_up_end(patients, deaths, study_end)
        .groupBy("cohort", midnights_crossed("start", "end").alias("duration_days"))
        .agg(count("*").alias("leaving"), count_if("died").alias("death_count"))
        .select("cohort", "duration_days", at_risk.alias("at_risk"), "death_count")
        .where(col("death_count") > 0)
        .withColumn(
            "survival",
            product(conditional_survival).over(cohort_window.orderBy("duration_days")),
        )
    )


def _with_follow_up_end(
    start_dates: DataFrame, deaths: DataFrame, study_end: date
) -> DataFrame:
    """Add the follow-up ``end`` date and ``died`` flag, keeping rows where ``start <= end``."""
    return (
        start_dates.join(deaths, "pat_id", "left")
        .withColumn("end", least("death_date", lit(study_end)))
        .withColumn("died", col("death_date") <= study_end)
        .where(col("start") <= col("end"))
    )
