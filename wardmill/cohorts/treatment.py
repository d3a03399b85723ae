"""Opioid treatment initiation and retention."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    lit,
    posexplode,
    to_date,
    when,
)

from wardmill.clinical import events
from wardmill.clinical.substances import OPIOID, diagnosed_with
from wardmill.functions.clock import calendar_year, month_start
from wardmill.functions.rules import all_not_null


def compute_cohort_retention(
    encounters: DataFrame, run_date: date, months: int = 12
) -> DataFrame:
    """Compute the share of each monthly intake cohort that attends in each subsequent month.

    A patient may miss a month and return. Months that begin after ``run_date`` are excluded.
    """
    is_attended = (
        events.is_treatment()
        & events.is_completed()
        & (to_date("appt_time") <= run_date)
    )
    active_months = (
        events.current_encounters(
            encounters,
            "pat_id",
            month_start("appt_time").alias("month"),
            where=is_attended & all_not_null("pat_id"),
        )
        .select("pat_id", "month")
        .distinct()
    )
    active_counts = [
        count_if(col("month") == add_months("cohort_month", offset))
        for offset in range(months + 1)
    ]
    cohort_size = col("active")[0]
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("pat_id"))
        )
        .groupBy("cohort_month")
        .agg(array(*active_counts).alias("active"))
        .select("*", posexplode("active").alias("months_since", "active_count"))
        .where(add_months("cohort_month", "months_since") <= run_date)
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_count",
            (col("active_count") / cohort_size).alias("retention"),
        )
    )


def compute_care_cascade(
    diagnoses: DataFrame, encounters: DataFrame, medications: DataFrame
) -> DataFrame:
    """Count patients who reached each stage of care, by year of first opioid diagnosis.

    ``booked`` requires a treatment appointment on or after diagnosis, and ``attended`` a completed
    one. ``medicated`` requires a buprenorphine order on or after attendance, and ``retained``
    another order 180 to 270 days later. Events are aggregated to one row per patient-day, then the
    stages are computed sequentially within a single shuffle.
    """
    appointments = events.current_encounters(
        encounters, "pat_id", "appt_time", "appt_status_nm", where=events.is_treatment()
    )
    is_attended = events.is_completed()
    patient_days = events.aggregate_patient_days(
        events.flag_event_days(
            diagnoses, "contact_date", diagnosis=diagnosed_with(OPIOID)
        ),
        events.flag_event_days(
            appointments, "appt_time", booking=lit(True), attendance=is_attended
        ),
        events.flag_event_days(
            medications, "order_inst", order=events.is_buprenorphine_order()
        ),
    )

    def first_event_date(condition: Column) -> Column:
        return F.min(when(condition, day)).over(Window.partitionBy("pat_id"))

    day = col("day")
    stage_conditions = {
        "diagnosed": col("diagnosis"),
        "booked": col("booking") & (day >= col("diagnosed")),
        "attended": col("attendance") & (day >= col("diagnosed")),
        "medicated": col("order") & (day >= col("attended")),
        "retained": col("order") & datediff(day, "medicated").between(180, 270),
    }
    for stage, stage_condition in stage_conditions.items():
        patient_days = patient_days.withColumn(stage, first_event_date(stage_condition))
    return (
        patient_days.where(day == col("diagnosed"))
        .groupBy(calendar_year("diagnosed").alias("diagnosis_year"))
        .agg(*[count(stage).alias(stage) for stage in stage_conditions])
    )
