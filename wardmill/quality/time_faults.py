"""Timestamp consistency checks for encounters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, to_date, when

from wardmill.clinical.events import current_encounters
from wardmill.functions.rules import all_not_null, any_of
from wardmill.operators.timeline import fold_events


def encounter_time_faults(encounters: DataFrame) -> DataFrame:
    """Return one row per encounter and failed timestamp check. Equal or null timestamps pass.

    A stay overlaps another if it starts before the latest discharge among the patient's earlier
    admissions. A running maximum detects this without comparing every pair of stays.
    """
    checks = {
        "discharge_before_admission": col("hosp_disch_time") < col("hosp_admsn_time"),
        "admission_before_arrival": col("hosp_admsn_time") < col("adt_arrival_time"),
        "inpatient_after_discharge": col("inp_adm_date") > col("hosp_disch_time"),
        "appointment_on_other_day": to_date("appt_time") != to_date("contact_date"),
    }
    is_inpatient = all_not_null("pat_id", "inp_adm_date")
    latest_encounters = current_encounters(
        encounters,
        "pat_id",
        "inp_adm_date",
        "hosp_disch_time",
        array(*[when(is_invalid, name) for name, is_invalid in checks.items()]).alias(
            "faults"
        ),
        where=any_of([is_inpatient, *checks.values()]),
    )
    row_violations = latest_encounters.select(
        "pat_enc_csn_id", explode("faults").alias("fault"), "pat_id"
    ).where(col("fault").isNotNull())

    stays = latest_encounters.where(is_inpatient)
    overlapping_stays = fold_events(
        stays.select("pat_enc_csn_id", "pat_id", "inp_adm_date"),
        stays.withColumnRenamed("hosp_disch_time", "occupied_until"),
        "pat_id",
        "inp_adm_date",
        "inp_adm_date",
        {"occupied_until": F.max},
    ).where(col("inp_adm_date") < col("occupied_until"))
    return row_violations.union(
        overlapping_stays.select("pat_enc_csn_id", lit("overlapping_stay"), "pat_id")
    )
