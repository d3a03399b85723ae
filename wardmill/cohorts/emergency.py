"""Outcomes after emergency visits: revisits, treatment follow-up and medication orders."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    element_at,
    get,
    posexplode,
    size,
    sort_array,
    struct,
    to_date,
    trunc,
    unix_date,
    when,
)

from wardmill.clinical import events
from wardmill.clinical.substances import OPIOID, diagnosed_with
from wardmill.functions.clock import calendar_year
from wardmill.functions.rules import all_not_null, any_of
from wardmill.operators.timeline import asof_join


def emergency_visits(encounters: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest record of each emergency visit with a non-null patient ID."""
    required_cols = ("pat_id", "emer_adm_date")
    return events.current_encounters(
        encounters, *required_cols, *columns, where=all_not_null(*required_cols)
    )


def with_next_visit(visits: DataFrame) -> DataFrame:
    """Join each discharged visit to the patient's next admission and add revisit flags."""
    discharged = visits.where(col("hosp_disch_time") >= col("emer_adm_date"))
    admissions = visits.select("pat_id", "emer_adm_date", "pat_enc_csn_id")
    joined = asof_join(
        discharged,
        admissions,
        "pat_id",
        "hosp_disch_time",
        "emer_adm_date",
        "next",
        forward=True,
    )

    def has_revisit_within(limit: timedelta) -> Column:
        return (col("next.emer_adm_date") <= col("hosp_disch_time") + limit).eqNullSafe(
            True
        )

    return joined.select(
        *visits.columns,
        col("next.pat_enc_csn_id").alias("next_enc_id"),
        col("next.emer_adm_date").alias("next_adm_date"),
        has_revisit_within(timedelta(hours=72)).alias("within_72h"),
        has_revisit_within(timedelta(days=30)).alias("within_30d"),
    )


def flag_revisits(encounters: DataFrame) -> DataFrame:
    """Return discharged emergency visits with the next visit and 72-hour/30-day revisit flags."""
    return with_next_visit(emergency_visits(encounters, "hosp_disch_time")).drop(
        "emer_adm_date"
    )


def select_index_visits(encounters: DataFrame, period_days: int = 30) -> DataFrame:
    """Select the index visit that starts each study period and count revisits in that period.

    Each index visit depends on the earlier selections, so a patient's history must be processed
    sequentially. Visits are first aggregated to one entry per day to bound the array size.
    """
    visit_days = (
        emergency_visits(encounters)
        .groupBy("pat_id", to_date("emer_adm_date").alias("day"))
        .agg(
            F.min(struct("emer_adm_date", "pat_enc_csn_id")).alias("first"),
            count("*").alias("visits"),
        )
        .groupBy("pat_id")
        .agg(sort_array(collect_list(struct("day", "first", "visits"))).alias("days"))
    )

    def merge_day(acc: Column, day: Column) -> Column:
        last_period = element_at(acc, -1)
        updated_period = last_period.withField(
            "visits", last_period["visits"] + day["visits"]
        )
        return when(
            datediff(day["day"], last_period["day"]) > period_days,
            concat(acc, array(day)),
        ).otherwise(concat(F.slice(acc, 1, size(acc) - 1), array(updated_period)))

    periods = aggregate(
        F.slice("days", 2, size("days")), array(get("days", 0)), merge_day
    )
    return visit_days.select(
        "pat_id", posexplode(periods).alias("place", "period")
    ).select(
        "period.first.pat_enc_csn_id",
        "pat_id",
        "period.first.emer_adm_date",
        (col("place") + 1).cast("long").alias("index_no"),
        (col("period.visits") - 1).alias("return_count"),
    )


def count_follow_ups(
    encounters: DataFrame, diagnoses: DataFrame, run_date: date
) -> DataFrame:
    """Count opioid-related visits with treatment follow-up within 7 and 30 days, by quarter.

    Visits whose 30-day follow-up window has not elapsed by ``run_date`` are excluded.
    """
    is_attended = events.is_treatment() & events.is_completed()
    latest_encounters = events.current_encounters(
        encounters,
        "pat_id",
        "emer_adm_date",
        when(is_attended, col("appt_time")).alias("attended_at"),
        where=all_not_null("pat_id") & (events.is_emergency() | is_attended),
    )
    opioid_enc_ids = (
        diagnoses.where(diagnosed_with(OPIOID)).select("pat_enc_csn_id").distinct()
    )
    visits = (
        latest_encounters.where(
            to_date("emer_adm_date") <= run_date - timedelta(days=30)
        )
        .join(opioid_enc_ids, "pat_enc_csn_id", "left_semi")
        .select("pat_id", "emer_adm_date")
    )
    attendances = latest_encounters.select("pat_id", "attended_at")
    delay_days = datediff("next.attended_at", "emer_adm_date")
    return (
        asof_join(
            visits, attendances, "pat_id", "emer_adm_date", "attended_at", "next", True
        )
        .groupBy(trunc(to_date("emer_adm_date"), "quarter").alias("visit_quarter"))
        .agg(
            count("*").alias("visit_count"),
            count_if(delay_days <= 7).alias("followed_7d"),
            count_if(delay_days <= 30).alias("followed_30d"),
            (count_if(delay_days <= 30) / count("*")).alias("rate_30d"),
            avg(when(delay_days <= 30, delay_days)).alias("mean_delay_days"),
        )
    )


def count_naloxone_after_overdose(
    diagnoses: DataFrame, medications: DataFrame, within_days: int = 30
) -> DataFrame:
    """Count opioid overdoses followed by a naloxone or buprenorphine order, by year.

    An overdose is a patient-day with a poisoning code. Overdoses and orders are aggregated to one
    row per patient-day, then matched with a forward-looking range window.
    """
    drug_conditions = {
        "naloxone": events.is_naloxone_order(),
        "buprenorphine": events.is_buprenorphine_order(),
    }
    orders = events.flag_event_days(medications, "order_inst", **drug_conditions)
    lookahead_window = (
        Window.partitionBy("pat_id")
        .orderBy(unix_date("day"))
        .rangeBetween(0, within_days)
    )
    return (
        events.aggregate_patient_days(events.flag_opioid_overdoses(diagnoses), orders)
        .withColumns(
            {
                drug: count_if(drug).over(lookahead_window) > 0
                for drug in drug_conditions
            }
        )
        .where("overdose")
        .groupBy(calendar_year("day").alias("year"))
        .agg(
            count("*").alias("overdose_count"),
            count_distinct("pat_id").alias("patient_count"),
            *[count_if(drug).alias(f"with_{drug}") for drug in drug_conditions],
            count_if(~any_of(col(drug) for drug in drug_conditions)).alias(
                "with_neither"
            ),
        )
    )
