"""Opioid overdose surge detection and rates by treatment phase."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    sqrt,
    to_date,
    trunc,
    when,
)

from wardmill.clinical.events import flag_opioid_overdoses, aggregate_patient_days
from wardmill.cohorts.buprenorphine import build_supply_periods
from wardmill.cohorts.mortality import DAYS_PER_1000_YEARS
from wardmill.operators.groups import union_all


def detect_weekly_surges(
    diagnoses: DataFrame,
    run_date: date,
    baseline_weeks: int = 26,
    threshold: float = 3.0,
) -> DataFrame:
    """Compare each complete week that had overdoses with a trailing baseline.

    Weeks start on Monday. The baseline ends two weeks earlier so a surge does not inflate its own
    baseline, and counts weeks without overdoses as zero. ``is_surge`` is true when the z-score is
    at least ``threshold``, using a minimum standard deviation of 1. If the baseline starts before
    the week of the first diagnosis, it is null and the week is not flagged.
    """
    weekly_counts = (
        aggregate_patient_days(flag_opioid_overdoses(diagnoses))
        .groupBy(trunc("day", "week").alias("week"))
        .count()
    )
    lag, count = col("lag"), col("count")
    baseline_count = when(lag > 0, count).otherwise(0)
    first_week = diagnoses.agg(trunc(to_date(F.min("contact_date")), "week")).scalar()
    has_full_baseline = col("week_start") - 7 * (baseline_weeks + 1) >= first_week
    mean = F.sum(baseline_count) / baseline_weeks
    variance = (
        F.sum(baseline_count * baseline_count) - F.sum(baseline_count) * mean
    ) / (baseline_weeks - 1)
    overdose_count = F.max(when(lag == 0, count))
    z_score = (overdose_count - mean) / sqrt(greatest(variance, lit(1.0)))
    return (
        weekly_counts.withColumn(
            "lag", explode(lit([0, *range(2, baseline_weeks + 2)]))
        )
        .groupBy(date_add("week", lag * 7).alias("week_start"))
        .agg(
            overdose_count.alias("overdose_count"),
            mean.alias("baseline_mean"),
            z_score.alias("excess"),
        )
        .where(col("overdose_count") > 0)
        .where(col("week_start") <= run_date - timedelta(days=6))
        .withColumns(
            {c: when(has_full_baseline, col(c)) for c in ("baseline_mean", "excess")}
        )
        .withColumn("is_surge", coalesce(col("excess") >= threshold, lit(False)))
    )


def compute_rates_by_treatment_phase(
    diagnoses: DataFrame,
    medications: DataFrame,
    deaths: DataFrame,
    study_end: date,
    risk_days: int = 28,
) -> DataFrame:
    """Compute overdoses per 1,000 person-years by ``phase`` after the first buprenorphine supply.

    A day is ``supplied``, ``just_stopped`` if supply ended within ``risk_days``, or else ``off``.
    Exposure is lagged by one day so an overdose is not attributed to the order it prompted.
    Follow-up ends at death or ``study_end``. The timeline has one row per phase change, which
    avoids exploding to daily rows or joining overdoses to supply periods.
    """
    episodes = (
        build_supply_periods(medications, study_end, max_gap_days=0)
        .groupBy("pat_id", "run_no")
        .agg(
            (F.min("first_day") + 1).alias("supplied"),
            (F.max("last_day") + 2).alias("just_stopped"),
        )
    )
    next_start = lead("supplied").over(Window.partitionBy("pat_id").orderBy("run_no"))
    off_start = col("just_stopped") + risk_days
    phase_changes = episodes.withColumn(
        "off", when(next_start.isNull() | (off_start < next_start), off_start)
    )
    timeline = union_all(
        [
            phase_changes.unpivot(
                "pat_id", ["supplied", "just_stopped", "off"], "phase", "day"
            ),
            aggregate_patient_days(flag_opioid_overdoses(diagnoses)),
        ]
    )
    patient_window = Window.partitionBy("pat_id").orderBy(
        "day", asc_nulls_first("overdose")
    )
    follow_up_end = least("death_date", lit(study_end))
    duration_days = datediff(
        coalesce(lead("day").over(patient_window), follow_up_end + 1), "day"
    )
    rate = col("overdose_count") * DAYS_PER_1000_YEARS / col("person_days")
    return (
        timeline.join(deaths, "pat_id", "left")
        .where(col("day") <= follow_up_end)
        .withColumns(
            {
                "phase": last("phase", ignorenulls=True).over(patient_window),
                "lasts": duration_days,
            }
        )
        .where(col("phase").isNotNull())
        .groupBy("phase")
        .agg(
            count_distinct("pat_id").alias("patient_count"),
            F.sum("lasts").alias("person_days"),
            F.count("overdose").alias("overdose_count"),
        )
        .withColumn("overdoses_per_1000_years", rate)
    )
