"""The four staging models. Each is one pass over its input, with no shuffle."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, to_date, when

from wardmill.clinical import vocabulary
from wardmill.clinical.events import is_valid_order
from wardmill.clinical.substances import SUBSTANCES, Substance, tag_substances
from wardmill.functions import clock
from wardmill.functions.rules import RuleSet
from wardmill.functions.text import yes_no
from wardmill.sources.schemas import SCHEMAS


def stage_patients(
    patients: DataFrame,
    run_date: date,
    rules: Mapping[str, RuleSet] = vocabulary.PATIENT_RULES,
    relaxed: bool = False,
) -> DataFrame:
    """Derive the age and demographic categories for each patient row.

    Age is the year of ``run_date`` minus the birth year. With ``relaxed``, the rules ignore case
    and extra spaces.
    """
    return patients.select(
        "pat_id",
        to_date("birth_date").alias("birth_date"),
        (run_date.year - clock.calendar_year("birth_date")).alias("age_yrs"),
        coalesce("pat_sex", lit("unknown")).alias("sex"),
        *[rule_set.label(relaxed).alias(name) for name, rule_set in rules.items()],
    )


def stage_encounters(
    encounters: DataFrame,
    rules: Mapping[str, RuleSet] = vocabulary.ENCOUNTER_RULES,
    relaxed: bool = False,
) -> DataFrame:
    """Derive the weekday, length of stay, flags, clinic and insurance class for each encounter row.

    Lengths of stay count the wall-clock minute, hour and day boundaries crossed. Flags are 1 or
    null. The insurance class replaces the product and payor columns. With ``relaxed``, the rules
    ignore case and extra spaces.
    """
    id_columns = ["pat_id", "hsp_account_id", "pat_enc_csn_id"]
    excluded_columns = {
        *id_columns,
        "contact_date",
        "product_type_nm",
        "payor_name",
        "loaded_at",
    }
    stay_columns = ("hosp_admsn_time", "hosp_disch_time")
    never_roomed = col("adt_arrival_time").isNotNull() & col("hosp_admsn_time").isNull()
    encounter_type = col("enc_type_nm")
    return encounters.select(
        *id_columns,
        to_date("contact_date").alias("contact_date"),
        clock.calendar_year("contact_date").alias("year"),
        *[name for name in SCHEMAS["encounters"].names if name not in excluded_columns],
        clock.weekday_name("contact_date").alias("day_of_week"),
        clock.minutes_crossed(*stay_columns).alias("hosp_los_mins"),
        clock.hours_crossed(*stay_columns).alias("hosp_los_hrs"),
        clock.midnights_crossed(*stay_columns).alias("hosp_los_days"),
        when(never_roomed, 1).alias("left_before_roomed_flag"),
        when(encounter_type.isin(*vocabulary.FACE_TO_FACE_TYPES), 1).alias(
            "face_to_face_flag"
        ),
        when(encounter_type.isin(*vocabulary.TELEHEALTH_TYPES), 1).alias(
            "telehealth_flag"
        ),
        *[rule_set.label(relaxed).alias(name) for name, rule_set in rules.items()],
    )


def stage_diagnoses(
    diagnoses: DataFrame,
    substances: Sequence[Substance] = SUBSTANCES,
    overdose_mark: str = "T.",
) -> DataFrame:
    """Return one row per diagnosis row and matching substance, excluding undated diagnoses.

    By default ``overdose_yn`` flags only legacy poisoning codes such as ``T.40``, matching the
    published tables. :mod:`wardmill.staging.encounter_substances` also flags the current codes.
    """
    dated = diagnoses.where(col("contact_date").isNotNull())
    return tag_substances(dated, "current_icd10_list", "dx_name", substances).select(
        "pat_id",
        "pat_enc_csn_id",
        "substance_type",
        col("current_icd10_list").alias("icd10"),
        to_date("contact_date").alias("dx_date"),
        yes_no(col("current_icd10_list").contains(overdose_mark)).alias("overdose_yn"),
    )


def stage_medication_orders(medications: DataFrame) -> DataFrame:
    """Keep non-canceled orders that have a status, and cast their start and end to dates."""
    return (
        medications.where(is_valid_order())
        .select(*[name for name in SCHEMAS["medications"].names if name != "loaded_at"])
        .withColumns({name: to_date(name) for name in ("start_date", "end_date")})
    )
