"""Encounter, order, score and diagnosis code helpers shared by reports and studies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exists,
    max_by,
    struct,
    to_date,
    trim,
    upper,
    when,
)

from wardmill.clinical import vocabulary
from wardmill.functions.rules import all_not_null, any_of
from wardmill.functions.text import split_comma_separated, is_full_match
from wardmill.operators.groups import union_all

WITHDRAWAL_MEASURES = (vocabulary.OPIOID_WITHDRAWAL, vocabulary.ALCOHOL_WITHDRAWAL)


def current_encounters(
    encounters: DataFrame, *columns: Column | str, where: Column | None = None
) -> DataFrame:
    """Return ``pat_enc_csn_id`` and ``columns`` from the latest loaded version of each encounter.

    If ``where`` is given, only encounters whose latest version matches it are returned. Filtering
    before deduplication would expose older versions, so non-matching versions are instead shuffled
    with only their ID and load date. Versions of an encounter loaded on the same day are identical.
    """
    state = struct(*columns) if where is None else when(where, struct(*columns))
    return (
        encounters.where(col("pat_enc_csn_id").isNotNull())
        .select("pat_enc_csn_id", "loaded_at", state.alias("state"))
        .groupBy("pat_enc_csn_id")
        .agg(max_by("state", "loaded_at").alias("state"))
        .where(col("state").isNotNull())
        .select("pat_enc_csn_id", "state.*")
    )


def is_emergency() -> Column:
    """Whether an encounter has an emergency admission."""
    return col("emer_adm_date").isNotNull()


def is_treatment() -> Column:
    """Whether an encounter is at the opioid treatment clinic, regardless of appointment status."""
    return col("department_name") == vocabulary.TREATMENT_CLINIC


def is_completed() -> Column:
    """Whether the patient attended the appointment."""
    return col("appt_status_nm") == vocabulary.COMPLETED


def is_no_show() -> Column:
    """Whether the patient missed the appointment without canceling."""
    return col("appt_status_nm") == vocabulary.NO_SHOW


def is_stay() -> Column:
    """Whether an encounter has a discharge time at or after its admission time."""
    return col("hosp_disch_time") >= col("hosp_admsn_time")


def is_valid_order() -> Column:
    """Whether an order has a status and was not canceled."""
    return col("order_status_nm") != vocabulary.CANCELED


def is_buprenorphine_order() -> Column:
    """Whether a valid order is for buprenorphine, alone or in combination."""
    return is_valid_order() & col("atc_code").isin(*vocabulary.BUPRENORPHINE_CODES)


def is_naloxone_order() -> Column:
    """Whether a valid order is for naloxone."""
    return is_valid_order() & (col("atc_code") == vocabulary.NALOXONE_CODE)


def visit_reasons() -> Column:
    """Return an encounter's coded visit reasons as an uppercase array, primary reason first."""
    return split_comma_separated(upper("rsn_for_visit_list"))


def diagnosis_codes() -> Column:
    """Return the ICD-10 codes of a diagnosis as an uppercase array."""
    return split_comma_separated(upper("current_icd10_list"))


def flag_opioid_overdoses(diagnoses: DataFrame) -> DataFrame:
    """Flag the days on which a patient has an opioid poisoning code as ``overdose``."""
    prefixes = vocabulary.OPIOID_POISONING_CODES
    is_overdose = exists(
        diagnosis_codes(), lambda code: any_of(map(code.startswith, prefixes))
    )
    return flag_event_days(diagnoses, "contact_date", overdose=is_overdose)


def flag_event_days(df: DataFrame, time: str, **flags: Column) -> DataFrame:
    """Return ``pat_id``, the ``day`` of ``time`` and the flags for rows where any flag is true."""
    return df.where(any_of(flags.values())).select(
        "pat_id",
        to_date(time).alias("day"),
        *[flag.alias(name) for name, flag in flags.items()]
    )


def aggregate_patient_days(*flagged_dfs: DataFrame) -> DataFrame:
    """Aggregate :func:`flag_event_days` outputs to one row per patient and day, ORing each flag.

    This bounds a patient's row count by the number of calendar days, regardless of event volume,
    which limits skew in downstream windows and joins keyed on the patient.
    """
    events = union_all(flagged_dfs).where(all_not_null("pat_id", "day"))
    flag_cols = [name for name in events.columns if name not in ("pat_id", "day")]
    return events.groupBy("pat_id", "day").agg(
        *[(count_if(c) > 0).alias(c) for c in flag_cols]
    )


def extract_valid_scores(
    flowsheets: DataFrame, key_col: str, measures: Sequence[int] = WITHDRAWAL_MEASURES
) -> DataFrame:
    """Return ``key_col``, ``flo_meas_id``, ``recorded_time`` and ``score`` for valid scores.

    ``key_col`` is the patient or encounter ID column. A valid score has one or two digits; other
    charted values, such as ``refused`` or ``999``, are filtered out.
    """
    value = trim("meas_value")
    return flowsheets.where(
        col("flo_meas_id").isin(*measures)
        & all_not_null(key_col, "recorded_time")
        & is_full_match(value, "[0-9]{1,2}")
    ).select(
        key_col, "flo_meas_id", "recorded_time", value.try_cast("int").alias("score")
    )


def get_max_score_per_timestamp(scores: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``score``, keeping the highest score."""
    group_cols = [column for column in scores.columns if column != "score"]
    return scores.groupBy(*group_cols).agg(F.max("score").alias("score"))
