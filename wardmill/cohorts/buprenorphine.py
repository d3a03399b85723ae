"""Buprenorphine supply periods, treatment episodes and adherence, derived from orders."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, greatest, least, lit, to_date

from wardmill.clinical.events import is_buprenorphine_order
from wardmill.operators.intervals import number_runs

# Assumed days' supply for an order with no end date.
DEFAULT_SUPPLY_DAYS = 30


def build_supply_periods(
    medications: DataFrame, run_date: date, max_gap_days: int = 30
) -> DataFrame:
    """Return one supply period per patient and start date, with incremental coverage and gaps.

    A period runs from ``first_day`` to ``last_day``, the earliest of its planned end date, its
    discontinuation date and ``run_date``. ``new_days`` counts its days not covered by an earlier
    period, and ``gap_days`` counts the uncovered days just before it. A gap longer than
    ``max_gap_days`` starts a new ``run_no``. Intervals are never exploded into daily rows.
    """
    first_day = to_date(coalesce("start_date", "order_inst"))
    planned_end = coalesce(to_date("end_date"), first_day + (DEFAULT_SUPPLY_DAYS - 1))
    last_day = least(planned_end, to_date("discon_time"), lit(run_date))
    periods = (
        medications.where(is_buprenorphine_order() & col("pat_id").isNotNull())
        .where(first_day <= last_day)
        .groupBy("pat_id", first_day.alias("first_day"))
        .agg(F.max(last_day).alias("last_day"))
    )
    first_new_day = greatest("first_day", col("reach") + 1)
    return number_runs(
        periods, ["pat_id"], "first_day", "last_day", max_gap_days + 2
    ).withColumns(
        {
            "new_days": greatest(datediff("last_day", first_new_day) + 1, lit(0)),
            "gap_days": greatest(datediff("first_day", "reach") - 1, lit(0)),
        }
    )


def build_treatment_episodes(
    medications: DataFrame, run_date: date, max_gap_days: int = 30
) -> DataFrame:
    """Merge each patient's orders into episodes, allowing gaps of up to ``max_gap_days``."""
    return (
        build_supply_periods(medications, run_date, max_gap_days)
        .groupBy("pat_id", col("run_no").alias("episode_no"))
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("new_days").alias("covered_days"),
        )
    )


def compute_days_covered(
    medications: DataFrame,
    run_date: date,
    period_days: int = 180,
    adherence_threshold_pct: int = 80,
) -> DataFrame:
    """Compute the proportion of days covered (PDC) in each patient's first treatment period.

    Patients whose period ends after ``run_date`` are excluded.
    """
    index_date = F.min("first_day").over(Window.partitionBy("pat_id"))
    supplies_in_period = (
        build_supply_periods(medications, run_date)
        .withColumn("index_date", index_date)
        .withColumn("period_end", col("index_date") + (period_days - 1))
        .where(
            (col("period_end") <= run_date) & (col("first_day") <= col("period_end"))
        )
    )
    # Coverage past the period end is contiguous because every supply here starts within the period.
    overrun_days = datediff(F.max("last_day"), F.max("period_end"))
    covered_days = F.sum("new_days") - greatest(overrun_days, lit(0))
    return supplies_in_period.groupBy("pat_id", "index_date").agg(
        covered_days.alias("covered_days"),
        (covered_days / period_days).alias("covered_share"),
        greatest(F.max("gap_days"), -overrun_days).cast("long").alias("longest_gap"),
        (covered_days * 100 >= period_days * adherence_threshold_pct).alias("adherent"),
    )
