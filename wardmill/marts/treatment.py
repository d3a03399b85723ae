"""The opioid treatment mart: treatment clinic appointments enriched with prior care events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_set, lit, struct, when

from wardmill.clinical import vocabulary
from wardmill.clinical.events import is_buprenorphine_order, is_emergency
from wardmill.functions.rules import all_not_null
from wardmill.functions.text import yes_no
from wardmill.operators.groups import max_row_per_key, union_all
from wardmill.operators.timeline import fold_events
from wardmill.session import materialize
from wardmill.staging.models import (
    stage_encounters,
    stage_medication_orders,
    stage_patients,
)

RAW_INPUTS = ("encounters", "medications", "patients", "bridge_enrollment")

APPOINTMENT_COLUMNS = (
    "day_of_week",
    "year",
    "appt_time",
    "appt_status_nm",
    "rsn_for_visit_list",
    "other_rsn_list",
    "insurance_class",
)
VISIT_DETAILS = (
    "emer_hospitalized_yn",
    "emer_disch_time",
    "emer_rsn_visit",
    "emer_rsn_other",
)
BRIDGE_COLUMNS = {
    "enroll_status_name": "bridge_status",
    "enroll_start_dt": "bridge_start_date",
    "enroll_end_dt": "bridge_end_date",
}
DEMOGRAPHICS = ("age_yrs", "sex", "raceth", "language_primary", "relationship_status")


def emergency_encounters(
    encounters: DataFrame, departments: Sequence[str] = vocabulary.EMERGENCY_DEPARTMENTS
) -> DataFrame:
    """Return encounters with an emergency admission or in an emergency department."""
    return encounters.where(
        is_emergency() | col("department_name").isin(*departments)
    ).select(
        "pat_id",
        "pat_enc_csn_id",
        "emer_adm_date",
        col("hosp_disch_time").alias("emer_disch_time"),
        col("rsn_for_visit_list").alias("emer_rsn_visit"),
        col("other_rsn_list").alias("emer_rsn_other"),
        yes_no(col("inp_adm_date").isNotNull()).alias("emer_hospitalized_yn"),
    )


def treatment_appointments(
    staged_encounters: DataFrame, clinic: str = vocabulary.TREATMENT_CLINIC
) -> DataFrame:
    """Return all versions of each appointment at the treatment clinic."""
    clinic_encounters = staged_encounters.where(col("department_name") == clinic)
    return clinic_encounters.select("pat_id", "pat_enc_csn_id", *APPOINTMENT_COLUMNS)


def patient_profiles(
    staged_patients: DataFrame, bridge_enrollment: DataFrame
) -> DataFrame:
    """Build each patient's ``profile`` from their max bridge contact and demographics structs."""
    contacts = bridge_enrollment.withColumnsRenamed(BRIDGE_COLUMNS)
    profile_dfs = [
        contacts.select("pat_id", struct(*BRIDGE_COLUMNS.values()).alias("bridge")),
        staged_patients.select("pat_id", struct(*DEMOGRAPHICS).alias("person")),
    ]
    return (
        union_all(profile_dfs)
        .groupBy("pat_id")
        .agg(F.max("bridge").alias("bridge"), F.max("person").alias("person"))
        .select("pat_id", struct("bridge.*", "person.*").alias("profile"))
    )


def treatment_mart(
    staged_encounters: DataFrame,
    staged_orders: DataFrame,
    staged_patients: DataFrame,
    bridge_enrollment: DataFrame,
    keep_unmatched: bool = False,
    store_events: bool = False,
) -> DataFrame:
    """Enrich treatment appointments with the latest prior visit and order and the patient profile.

    Appointments without both a prior emergency visit and a prior buprenorphine order are dropped,
    unless ``keep_unmatched`` is set, in which case the missing values are null. For
    ``store_events``, see :func:`enrich_appointments`.
    """
    return enrich_appointments(
        treatment_appointments(staged_encounters),
        care_events(staged_encounters, staged_orders),
        patient_profiles(staged_patients, bridge_enrollment),
        keep_unmatched,
        store_events,
    )


def build_mart_from_raw(
    encounters: DataFrame,
    medications: DataFrame,
    patients: DataFrame,
    bridge_enrollment: DataFrame,
    run_date: date,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Stage the raw tables and build :func:`treatment_mart` in a single query plan."""
    return treatment_mart(
        stage_encounters(encounters),
        stage_medication_orders(medications),
        stage_patients(patients, run_date),
        bridge_enrollment,
        keep_unmatched,
    )


def care_events(staged_encounters: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Union emergency visits and buprenorphine orders so one pass can find the latest of each."""
    visits = emergency_encounters(staged_encounters).select(
        "pat_id",
        col("emer_adm_date").alias("event_time"),
        struct("emer_adm_date", "pat_enc_csn_id", *VISIT_DETAILS).alias("visit"),
    )
    orders = staged_orders.where(is_buprenorphine_order()).select(
        "pat_id",
        col("order_inst").alias("event_time"),
        col("order_inst").alias("bup_previous_time"),
    )
    return union_all([visits, orders]).where(all_not_null("pat_id", "event_time"))


def enrich_appointments(
    appointments: DataFrame,
    events: DataFrame,
    profiles: DataFrame,
    keep_unmatched: bool = False,
    store_events: bool = False,
) -> DataFrame:
    """Build mart rows for the given appointments, deduplicated by encounter ID.

    Versions of an appointment are ranked by latest emergency visit, then latest order, then latest
    appointment time, then a status other than scheduled, with the max row as the final tie-breaker.

    The version and its visit are selected using only IDs and timestamps; free-text columns are
    joined at the end. Selection takes several passes over the events. ``store_events`` first
    materializes their IDs and timestamps in the shared directory, so that each pass does not
    rescan all encounters and orders.
    """
    is_not_scheduled = ~col("appt_status_nm").eqNullSafe(vocabulary.SCHEDULED)
    versions = appointments.withColumn("settled", is_not_scheduled)
    booking_cols = ["appt_time", "settled", "pat_id"]
    visit_key = when(
        all_not_null("visit"), struct("visit.emer_adm_date", "visit.pat_enc_csn_id")
    )
    keyed_events = events.withColumn("visit_key", visit_key)
    latest_aggs = {"visit_key": F.max, "bup_previous_time": F.max}
    event_times = keyed_events.select("pat_id", "event_time", *latest_aggs)
    if store_events:
        event_times = materialize(event_times, "care_events")
    candidates = versions.select("pat_enc_csn_id", *booking_cols).distinct()
    candidates = fold_events(
        candidates,
        event_times,
        "pat_id",
        "appt_time",
        "event_time",
        latest_aggs,
        constants=profiles,
    )
    if not keep_unmatched:
        candidates = candidates.where(all_not_null(*latest_aggs))

    # Group visits by the individual key columns but join on a struct of them. Both join sides then
    # come from a shuffle, so Spark can split a skewed visit that matches many appointments.
    visit_join_key = struct("pat_id", "visit_key").alias("which_visit")
    visits = max_row_per_key(
        keyed_events.where(all_not_null("visit")), ["pat_id", "visit_key"], ["visit"]
    )
    ranked_df = (
        candidates.select("*", visit_join_key)
        .join(visits.select(visit_join_key, "visit"), "which_visit", "left")
        .select(
            "pat_enc_csn_id",
            struct(*latest_aggs, *booking_cols, "visit", "profile").alias("winner"),
        )
    )
    version_struct = struct(
        struct(*booking_cols).alias("booking"), *appointments.columns
    ).alias("state")
    selected_booking = struct(*[f"winner.{name}" for name in booking_cols])
    return (
        union_all([ranked_df, versions.select("pat_enc_csn_id", version_struct)])
        .groupBy("pat_enc_csn_id")
        # collect_set is bounded: an appointment has at most one version per delivery date.
        .agg(F.max("winner").alias("winner"), collect_set("state").alias("states"))
        .where(all_not_null("winner"))
        .withColumn(
            "state",
            array_max(F.filter("states", lambda x: x["booking"] == selected_booking)),
        )
        .select(
            *[f"state.{name}" for name in appointments.columns],
            "winner.bup_previous_time",
            *[f"winner.visit.{name}" for name in ("emer_adm_date", *VISIT_DETAILS)],
            "winner.profile.*",
            lit(1).cast("long").alias("obot_appts_ed_seq"),
        )
    )
