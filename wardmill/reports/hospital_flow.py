"""Wait time, length of stay, census and readmission reports on each encounter's latest version."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    every,
    explode,
    greatest,
    hour,
    lead,
    least,
    lit,
    sequence,
    to_date,
    try_divide,
    when,
)

from wardmill.clinical.events import current_encounters, is_stay
from wardmill.functions import clock
from wardmill.functions.rules import all_not_null
from wardmill.operators.intervals import number_runs


def length_of_stay_summary(encounters: DataFrame) -> DataFrame:
    """Summarize length of stay by department and admission year, with exact percentiles.

    Percentiles come from a histogram with one-minute bins. Its size depends on the range of
    durations rather than the number of stays, so high-volume departments do not cause skew.
    """
    group_cols = ("department_name", "year")
    interval_cols = ("hosp_admsn_time", "hosp_disch_time")
    stays = current_encounters(
        encounters,
        "department_name",
        clock.calendar_year("hosp_admsn_time").alias("year"),
        clock.minutes_crossed(*interval_cols).alias("minutes"),
        clock.midnights_crossed(*interval_cols).alias("nights"),
        where=is_stay(),
    )
    group_window = Window.partitionBy(*group_cols)
    histogram = (
        stays.groupBy(*group_cols, "minutes")
        .agg(count("*").alias("stays"), F.sum("nights").alias("nights"))
        .withColumn("no_longer", F.sum("stays").over(group_window.orderBy("minutes")))
        .withColumn("total", F.sum("stays").over(group_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("no_longer") * 100 >= col("total") * percent, col("minutes"))
        )

    return histogram.groupBy(*group_cols).agg(
        F.sum("stays").alias("stay_count"),
        F.sum("nights").alias("total_nights"),
        (F.sum(col("minutes") * col("stays")) / F.sum("stays")).alias("mean_mins"),
        percentile(50).alias("median_mins"),
        percentile(90).alias("p90_mins"),
        F.max("minutes").alias("max_mins"),
    )


def left_before_roomed_by_hour(encounters: DataFrame) -> DataFrame:
    """Report arrivals never roomed and the mean wait for a room by department, weekday and hour."""
    arrivals = current_encounters(
        encounters,
        "department_name",
        "adt_arrival_time",
        "hosp_admsn_time",
        where=all_not_null("adt_arrival_time"),
    )
    wait_secs = when(
        col("hosp_admsn_time") >= col("adt_arrival_time"),
        clock.seconds_between("adt_arrival_time", "hosp_admsn_time"),
    )
    not_roomed_count = count_if(col("hosp_admsn_time").isNull())
    return arrivals.groupBy(
        "department_name",
        clock.weekday_name("adt_arrival_time").alias("day_of_week"),
        hour("adt_arrival_time").alias("arrival_hour"),
    ).agg(
        count("*").alias("arrival_count"),
        not_roomed_count.alias("left_count"),
        (not_roomed_count / count("*")).alias("left_share"),
        try_divide(F.sum(wait_secs).cast("double"), count(wait_secs) * 60).alias(
            "mean_wait_mins"
        ),
    )


def daily_census(encounters: DataFrame, run_date: date) -> DataFrame:
    """Return daily admissions, discharges and end-of-day inpatient census by department.

    The census is a running sum of admissions minus discharges, so the cost per stay is independent
    of its length. Days with no admissions or discharges are forward-filled in the last step.
    """
    stays = current_encounters(
        encounters,
        "department_name",
        to_date("inp_adm_date").alias("admitted"),
        to_date("hosp_disch_time").alias("discharged"),
        where=col("hosp_disch_time") >= col("inp_adm_date"),
    )
    dept_window = Window.partitionBy("department_name").orderBy("day")
    daily_counts = (
        stays.unpivot("department_name", ["admitted", "discharged"], "movement", "day")
        .groupBy("department_name", "day")
        .agg(
            count_if(col("movement") == "admitted").alias("admissions"),
            count_if(col("movement") == "discharged").alias("discharges"),
        )
        .withColumn(
            "census", F.sum(col("admissions") - col("discharges")).over(dept_window)
        )
        .withColumn("holds_until", coalesce(lead("day").over(dept_window) - 1, "day"))
        .where(col("day") <= run_date)
    )
    census_dates = sequence("day", least("holds_until", lit(run_date)))
    has_events = col("census_date") == col("day")
    return daily_counts.withColumn("census_date", explode(census_dates)).select(
        "department_name",
        "census_date",
        *[
            when(has_events, col(c)).otherwise(0).alias(c)
            for c in ("admissions", "discharges")
        ],
        "census",
    )


def readmissions(
    encounters: DataFrame, run_date: date, within_days: int = 30
) -> DataFrame:
    """Return the rate of readmission within ``within_days`` days, by discharge year.

    Inpatient stays that overlap or share a day are treated as transfers and merged into one
    hospitalization. Hospitalizations with incomplete follow-up at ``run_date`` are excluded.

    A stay whose discharge is null or precedes its admission still counts as a readmission, but its
    own hospitalization has no known end and is excluded from the denominator. It is not treated as
    ongoing, because the discharge may simply be unrecorded.
    """
    is_closed = coalesce(col("hosp_disch_time") >= col("inp_adm_date"), lit(False))
    stays = current_encounters(
        encounters,
        "pat_id",
        to_date("inp_adm_date").alias("admitted"),
        to_date(greatest("inp_adm_date", "hosp_disch_time")).alias("discharged"),
        is_closed.alias("is_closed"),
        where=all_not_null("pat_id", "inp_adm_date"),
    )
    end_aggs = [
        F.max("discharged").alias("discharged"),
        every("is_closed").alias("is_closed"),
    ]
    daily_stays = stays.groupBy("pat_id", "admitted").agg(*end_aggs)
    next_admission = lead("admitted").over(
        Window.partitionBy("pat_id").orderBy("run_no")
    )
    return (
        number_runs(daily_stays, ["pat_id"], "admitted", "discharged", split_at=1)
        .groupBy("pat_id", "run_no")
        .agg(F.min("admitted").alias("admitted"), *end_aggs)
        .withColumn("readmitted", datediff(next_admission, "discharged") <= within_days)
        .where(
            col("is_closed")
            & (col("discharged") <= run_date - timedelta(days=within_days))
        )
        .groupBy(clock.calendar_year("discharged").alias("year"))
        .agg(
            count("*").alias("hospitalization_count"),
            count_if("readmitted").alias("readmitted_count"),
        )
        .withColumn(
            "readmission_rate", col("readmitted_count") / col("hospitalization_count")
        )
    )
