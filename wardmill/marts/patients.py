"""Marts with one row per patient."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, to_date, when

from wardmill.clinical.events import current_encounters, is_buprenorphine_order
from wardmill.clinical.substances import SUBSTANCES, Substance


def substance_onsets(
    staged_diagnoses: DataFrame, substances: Sequence[Substance] = SUBSTANCES
) -> DataFrame:
    """Return each patient's onset date per substance, first substance and first overdose date.

    Ties for the first substance are broken alphabetically.
    """
    substance_names = [substance.name for substance in substances]
    dx_date = col("dx_date")
    onsets = (
        staged_diagnoses.where(col("pat_id").isNotNull())
        .groupBy("pat_id")
        .agg(
            *[
                F.min(when(col("substance_type") == name, dx_date)).alias(name)
                for name in substance_names
            ],
            F.min(dx_date).alias("first_day"),
            F.min(when(col("overdose_yn") == "y", dx_date)).alias("first_overdose"),
        )
    )
    first_candidates = [
        when(col(name) == col("first_day"), name) for name in sorted(substance_names)
    ]
    return onsets.select(
        "pat_id",
        *substance_names,
        sum(col(name).isNotNull().cast("long") for name in substance_names).alias(
            "substance_count"
        ),
        coalesce(*first_candidates).alias("first_substance"),
        "first_overdose",
    )


def patient_summary(
    patients: DataFrame,
    encounters: DataFrame,
    staged_diagnoses: DataFrame,
    medications: DataFrame,
    flowsheets: DataFrame,
    bridge_enrollment: DataFrame,
) -> DataFrame:
    """Aggregate all registry tables to one row per patient in ``patients``.

    Each table is pre-aggregated by patient, so the joins are one-to-one and need no extra shuffle.
    """
    contact_day = to_date("contact_date").alias("day")
    encounter_stats = (
        current_encounters(
            encounters, "pat_id", "emer_adm_date", "tot_chgs", contact_day
        )
        .groupBy("pat_id")
        .agg(
            count("*").alias("encounter_count"),
            count("emer_adm_date").alias("emergency_count"),
            F.min("day").alias("first_contact"),
            F.max("day").alias("last_contact"),
            F.sum("tot_chgs").alias("total_charges"),
        )
    )
    orders = medications.where(is_buprenorphine_order())
    summary = patients.select("pat_id").where(col("pat_id").isNotNull()).distinct()
    for metrics_df in (
        encounter_stats,
        substance_onsets(staged_diagnoses).select("pat_id", "substance_count"),
        orders.groupBy("pat_id").agg(F.max("order_inst").alias("last_bup_order")),
        flowsheets.groupBy("pat_id").agg(F.max("recorded_time").alias("last_charted")),
        bridge_enrollment.select("pat_id")
        .distinct()
        .withColumn("in_bridge", lit(True)),
    ):
        summary = summary.join(metrics_df, "pat_id", "left")
    zero_fill_cols = [
        "encounter_count",
        "emergency_count",
        "total_charges",
        "substance_count",
    ]
    return summary.fillna(0, zero_fill_cols).fillna(False, ["in_bridge"])
