"""Emergency care utilization before and after a patient's bridge clinic contact."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, to_date, when

from wardmill.cohorts.emergency import emergency_visits
from wardmill.functions.rules import all_not_null
from wardmill.operators.groups import max_row_per_key


def get_latest_bridge_contacts(
    bridge_enrollment: DataFrame, run_date: date, window_days: int
) -> DataFrame:
    """Return each patient's latest contact if it is more than ``window_days`` before ``run_date``.

    The output columns are ``pat_id``, ``enroll_status_name`` and ``start_day``.
    """
    valid_contacts = bridge_enrollment.where(all_not_null("pat_id", "enroll_start_dt"))
    return (
        max_row_per_key(
            valid_contacts, ["pat_id"], ["enroll_start_dt", "enroll_status_name"]
        )
        .select(
            "pat_id",
            "enroll_status_name",
            to_date("enroll_start_dt").alias("start_day"),
        )
        .where(col("start_day") < run_date - timedelta(days=window_days))
    )


def compare_pre_post_visits(
    bridge_enrollment: DataFrame,
    encounters: DataFrame,
    run_date: date,
    window_days: int = 180,
) -> DataFrame:
    """Compare emergency visit counts in the pre- and post-contact windows by enrollment status."""
    daily_visit_counts = (
        emergency_visits(encounters)
        .groupBy("pat_id", to_date("emer_adm_date").alias("day"))
        .count()
    )

    def count_visits_between(start_offset: int, end_offset: int) -> Column:
        in_window = datediff("day", "start_day").between(start_offset, end_offset)
        return F.sum(when(in_window, col("count")).otherwise(0))

    visits_before = col("before")
    visits_after = col("after")
    return (
        get_latest_bridge_contacts(bridge_enrollment, run_date, window_days)
        .join(daily_visit_counts, "pat_id", "left")
        .groupBy("pat_id", "enroll_status_name")
        .agg(
            count_visits_between(-window_days, -1).alias("before"),
            count_visits_between(1, window_days).alias("after"),
        )
        .groupBy("enroll_status_name")
        .agg(
            count("*").alias("patient_count"),
            F.sum(visits_before).alias("visits_before"),
            F.sum(visits_after).alias("visits_after"),
            count_if(visits_after < visits_before).alias("patients_fewer"),
            count_if(visits_after > visits_before).alias("patients_more"),
        )
    )
