"""Encounter volume reports. Each encounter is counted once, using its latest version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from wardmill.clinical import vocabulary
from wardmill.clinical.events import (
    current_encounters,
    is_completed,
    is_no_show,
    visit_reasons,
)
from wardmill.functions.clock import calendar_year, month_start
from wardmill.functions.rules import all_not_null
from wardmill.operators.groups import top_per_group
from wardmill.operators.subtotals import count_with_subtotals


def payer_mix_by_year(encounters: DataFrame) -> DataFrame:
    """Aggregate encounters, patients and charges by year and insurance class."""
    latest_encounters = current_encounters(
        encounters,
        "pat_id",
        "tot_chgs",
        calendar_year("contact_date").alias("year"),
        vocabulary.INSURANCE_CLASS.label().alias("insurance_class"),
    )
    yearly_total = F.sum("encounter_count").over(Window.partitionBy("year"))
    return (
        latest_encounters.groupBy("year", "insurance_class")
        .agg(
            count("*").alias("encounter_count"),
            count_distinct("pat_id").alias("patient_count"),
            zeroifnull(F.sum("tot_chgs")).alias("total_charges"),
        )
        .withColumn("encounter_share", col("encounter_count") / yearly_total)
    )


def telehealth_share_by_month(encounters: DataFrame) -> DataFrame:
    """Compute the telehealth share of face-to-face encounters by month and specialty."""
    encounter_type = col("enc_type_nm")
    latest_encounters = current_encounters(
        encounters,
        month_start("contact_date").alias("contact_month"),
        "department_specialty",
        encounter_type.isin(*vocabulary.FACE_TO_FACE_TYPES).alias("face_to_face"),
        encounter_type.isin(*vocabulary.TELEHEALTH_TYPES).alias("telehealth"),
        where=all_not_null("contact_date"),
    )
    return (
        latest_encounters.groupBy("contact_month", "department_specialty")
        .agg(
            count("*").alias("encounter_count"),
            count_if("face_to_face").alias("face_to_face_count"),
            count_if("telehealth").alias("telehealth_count"),
        )
        .withColumn(
            "telehealth_share", try_divide("telehealth_count", "face_to_face_count")
        )
    )


def clinic_monthly_patients(encounters: DataFrame) -> DataFrame:
    """Count completed visits and distinct, new and cumulative patients per clinic and month.

    The cumulative count is a running sum of new patients, which avoids collecting sets of IDs.
    """
    visits = current_encounters(
        encounters,
        "pat_id",
        vocabulary.PARENT_CLINIC.label().alias("pcmh_parent"),
        month_start("contact_date").alias("contact_month"),
        where=is_completed() & all_not_null("pat_id", "contact_date"),
    ).where(all_not_null("pcmh_parent"))
    first_month = F.min("contact_month").over(
        Window.partitionBy("pcmh_parent", "pat_id")
    )
    cumulative_window = Window.partitionBy("pcmh_parent").orderBy("contact_month")
    return (
        visits.groupBy("pcmh_parent", "pat_id", "contact_month")
        .count()
        .withColumn("is_new", col("contact_month") == first_month)
        .groupBy("pcmh_parent", "contact_month")
        .agg(
            F.sum("count").alias("visit_count"),
            count("*").alias("patient_count"),
            count_if("is_new").alias("new_patient_count"),
        )
        .withColumn(
            "patients_to_date", F.sum("new_patient_count").over(cumulative_window)
        )
    )


def top_visit_reasons(encounters: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank the most common coded visit reasons per specialty and year.

    Shares are relative to encounters with at least one reason. Ties are broken alphabetically.
    """
    group_cols = ["department_specialty", "year"]
    latest_encounters = current_encounters(
        encounters,
        "department_specialty",
        calendar_year("contact_date").alias("year"),
        "rsn_for_visit_list",
        where=all_not_null("rsn_for_visit_list"),
    )
    reasons = array_distinct(visit_reasons())
    # Each list has exactly one reason at position 0, so counting those gives the encounter total.
    reason_counts = (
        latest_encounters.groupBy(*group_cols, "rsn_for_visit_list")
        .count()
        .select(*group_cols, "count", posexplode(reasons).alias("place", "reason"))
        .groupBy(*group_cols, "reason")
        .agg(
            F.sum("count").alias("encounter_count"),
            F.sum(when(col("place") == 0, col("count"))).alias("named_first"),
        )
    )
    order_by = [desc("encounter_count"), "reason"]
    totals = {"with_reason": F.sum("named_first")}
    share = col("encounter_count") / col("with_reason")
    return top_per_group(
        reason_counts, group_cols, order_by, top_n, "reason_rank", totals
    ).select(
        *group_cols,
        "reason_rank",
        "reason",
        "encounter_count",
        share.alias("encounter_share"),
    )


def attendance_rollup(treatment_mart: DataFrame) -> DataFrame:
    """Compute no-show rates by year, insurance class and race, with rollup subtotals.

    ``detail_level`` is the number of grouping dimensions. The rate's denominator is completed
    appointments plus no-shows.
    """
    dimensions = ("year", "insurance_class", "raceth")
    outcomes = {"completed_count": is_completed(), "no_show_count": is_no_show()}
    denominator = col("completed_count") + col("no_show_count")
    return count_with_subtotals(
        treatment_mart, dimensions, "pat_id", outcomes, nested=True
    ).select(
        (len(dimensions) - bit_count("subtotal_id")).alias("detail_level"),
        *dimensions,
        col("row_count").alias("appointment_count"),
        *outcomes,
        col("distinct_count").alias("patient_count"),
        try_divide("no_show_count", denominator).alias("no_show_rate"),
    )
