"""Patient-month panel, the base table for longitudinal studies."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    to_date,
    when,
    zeroifnull,
)

from wardmill.clinical import events
from wardmill.clinical.vocabulary import INSURANCE_CLASS
from wardmill.cohorts.buprenorphine import build_supply_periods
from wardmill.functions.clock import month_start
from wardmill.functions.rules import all_not_null
from wardmill.operators.groups import union_all

COUNT_COLUMNS = ("covered_days", "overdose_days", "emergency_count", "attended_count")


def patient_month_panel(
    entry_dates: DataFrame,
    deaths: DataFrame,
    encounters: DataFrame,
    diagnoses: DataFrame,
    medications: DataFrame,
    study_end: date,
) -> DataFrame:
    """Build one row per patient and month from ``entry_date`` to death or ``study_end``.

    Supply, overdoses, emergency visits and attendances are counted only during follow-up. Insurance
    class is forward-filled from the latest encounter, with no lookback limit. Events are aggregated
    by day before the join to follow-up periods, which bounds the number of rows per patient.
    """
    start = col("entry_date")
    end = col("exit_date")
    day = col("day")
    follow_up = (
        entry_dates.join(deaths, "pat_id", "left")
        .select("pat_id", start, "death_date", least("death_date", lit(study_end)))
        .toDF("pat_id", "entry_date", "death_date", "exit_date")
        .where(start <= end)
    )
    supply_periods = build_supply_periods(medications, study_end).select(
        "pat_id", greatest("first_day", col("reach") + 1).alias("day"), "last_day"
    )
    facts = union_all(
        [_aggregate_daily_events(encounters, diagnoses), supply_periods]
    ).join(follow_up, "pat_id")
    # Supply periods can span months. Events before entry are assigned to the first panel month.
    clipped_start = greatest(day, start)
    clipped_end = least("last_day", end)
    is_supply = all_not_null("last_day")
    monthly_facts = (
        facts.where((day <= end) & (~is_supply | (clipped_start <= clipped_end)))
        .withColumn(
            "panel_month",
            _explode_months(
                clipped_start, when(is_supply, clipped_end).otherwise(clipped_start)
            ),
        )
        .select(
            "pat_id",
            "panel_month",
            "insurance",
            when(is_supply, _overlap_days_in_month(clipped_start, clipped_end)).alias(
                "covered_days"
            ),
            *[when(day >= start, col(name)).alias(name) for name in COUNT_COLUMNS[1:]],
        )
    )
    month_spine = follow_up.withColumn(
        "panel_month", _explode_months(start, end)
    ).select(
        "pat_id",
        "panel_month",
        _overlap_days_in_month(start, end).alias("followed_days"),
        ((col("death_date") == end) & (month_start(end) == col("panel_month"))).alias(
            "died"
        ),
    )
    cumulative_window = Window.partitionBy("pat_id").orderBy("panel_month")
    sum_cols = ["followed_days", *COUNT_COLUMNS]
    return (
        union_all([month_spine, monthly_facts])
        .groupBy("pat_id", "panel_month")
        .agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in sum_cols],
            F.max("insurance").alias("insurance"),
            (count_if("died") > 0).alias("died"),
        )
        .withColumn(
            "insurance_class", F.max("insurance").over(cumulative_window)["label"]
        )
        .select("pat_id", "panel_month", *sum_cols, "insurance_class", "died")
    )


def _aggregate_daily_events(encounters: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return event counts and the last encounter's insurance for each patient-day with an event."""
    attended_at = when(events.is_treatment() & events.is_completed(), col("appt_time"))
    event_dates = array(*map(to_date, ("contact_date", "emer_adm_date", attended_at)))
    latest_encounters = events.current_encounters(
        encounters,
        "pat_id",
        event_dates.alias("days"),
        INSURANCE_CLASS.label().alias("label"),
    )
    encounter_events = latest_encounters.select(
        "*", posexplode("days").alias("role", "day")
    )
    is_contact, is_emergency, is_attendance = (col("role") == pos for pos in range(3))
    return (
        union_all([encounter_events, events.flag_opioid_overdoses(diagnoses)])
        .where(all_not_null("pat_id", "day"))
        .groupBy("pat_id", "day")
        .agg(
            least(count_if("overdose"), lit(1)).alias("overdose_days"),
            count_if(is_emergency).alias("emergency_count"),
            count_if(is_attendance).alias("attended_count"),
            F.max(when(is_contact, struct("day", "pat_enc_csn_id", "label"))).alias(
                "insurance"
            ),
        )
    )


def _explode_months(start: Column, end: Column) -> Column:
    return explode(
        sequence(month_start(start), month_start(end), expr("INTERVAL 1 MONTH"))
    )


def _overlap_days_in_month(start: Column, end: Column) -> Column:
    month = col("panel_month")
    return datediff(least(end, last_day(month)), greatest(start, month)) + 1
