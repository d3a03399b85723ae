"""Risk models for appointment no-shows and emergency department return visits."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    hour,
    lit,
    log,
    log1p,
    to_date,
    weekday,
)

from wardmill.clinical import events, vocabulary
from wardmill.clinical.substances import ALCOHOL, OPIOID, SUBSTANCES, diagnosed_with
from wardmill.cohorts.emergency import emergency_visits, with_next_visit
from wardmill.functions import clock
from wardmill.functions.rules import all_not_null, any_of
from wardmill.learning import features
from wardmill.learning.evaluation import predict_risk
from wardmill.operators.groups import union_all
from wardmill.operators.skew import lookup
from wardmill.session import materialize

RETURN_PERIOD = timedelta(days=30)


def predict_no_show_risk(
    encounters: DataFrame, patients: DataFrame, split_date: date
) -> DataFrame:
    """Train on treatment appointments before ``split_date`` and score later ones for no-show risk.

    Features cover the appointment, the patient's demographics and their encounters on prior days.
    """
    is_treatment = events.is_treatment()
    event_flags = {
        "attended": is_treatment & events.is_completed(),
        "missed": is_treatment & events.is_no_show(),
        "missed_elsewhere": ~is_treatment & events.is_no_show(),
        "emergency": events.is_emergency(),
    }
    flagged_encounters = events.current_encounters(
        encounters,
        "pat_id",
        "appt_time",
        "enc_type_nm",
        vocabulary.INSURANCE_CLASS.label().alias("insurance_class"),
        to_date(coalesce("appt_time", "emer_adm_date", "contact_date")).alias("day"),
        *[flag.alias(name) for name, flag in event_flags.items()],
        where=all_not_null("pat_id") & any_of(event_flags.values()),
    )
    history = features.build_daily_history(
        flagged_encounters, {name: col(name) for name in event_flags}, 90
    )
    numeric_cols = features.scale_history_features(list(event_flags))
    for period in ("ever", "recent"):
        missed = col(f"missed_{period}")
        attended = col(f"attended_{period}")
        numeric_cols[f"log_odds_{period}"] = log((missed + 1) / (attended + 2))
    examples = (
        flagged_encounters.where(
            all_not_null("appt_time") & (col("attended") | col("missed"))
        )
        .transform(_with_history, history, patients)
        .withColumnRenamed("missed", "no_show")
        .withColumns({"weekday": weekday("appt_time"), "hour": hour("appt_time")})
    )
    categorical_cols = [
        "weekday",
        "hour",
        "enc_type_nm",
        "insurance_class",
        *features.DEMOGRAPHICS,
    ]
    output_cols = ["pat_enc_csn_id", "pat_id", "no_show"]
    examples = materialize(
        features.with_numeric_features(examples, numeric_cols).select(
            *output_cols, "day", *numeric_cols, *categorical_cols
        ),
        "no_show",
    )
    is_scored = col("day") >= split_date
    predictions = predict_risk(
        examples.where(~is_scored),
        examples.where(is_scored),
        "no_show",
        list(numeric_cols),
        categorical_cols,
    )
    return predictions.select(*output_cols, "risk")


def predict_emergency_return_risk(
    encounters: DataFrame,
    diagnoses: DataFrame,
    patients: DataFrame,
    split_date: date,
    run_date: date,
) -> DataFrame:
    """Predict at discharge whether an emergency patient will return within 30 days.

    Training ends 30 days before ``split_date``, so that no training outcome falls in the scoring
    period, and scoring ends 30 days before ``run_date``, so that every outcome is known. Features
    cover the visit, the patient's demographics and their visits and diagnoses on prior days.
    """
    visits = emergency_visits(
        encounters,
        "hosp_disch_time",
        "department_name",
        to_date("emer_adm_date").alias("day"),
        col("inp_adm_date").isNotNull().alias("hospitalized"),
        vocabulary.INSURANCE_CLASS.label().alias("insurance_class"),
        get(events.visit_reasons(), 0).alias("first_reason"),
    )
    other_substances = [
        substance for substance in SUBSTANCES if substance not in (OPIOID, ALCOHOL)
    ]
    substance_diagnoses = diagnoses.select(
        "pat_id",
        to_date("contact_date").alias("day"),
        diagnosed_with(OPIOID).alias("opioid"),
        diagnosed_with(ALCOHOL).alias("alcohol"),
        any_of(map(diagnosed_with, other_substances)).alias("other_substance"),
    ).where("opioid OR alcohol OR other_substance")
    event_types = ["visit", "opioid", "alcohol", "other_substance"]
    timeline = union_all(
        [visits.select("pat_id", "day", lit(True).alias("visit")), substance_diagnoses]
    )
    history = features.build_daily_history(
        timeline, {name: col(name) for name in event_types}, 180
    )
    numeric_cols = features.scale_history_features(event_types)
    numeric_cols["log_hours"] = log1p(
        clock.hours_crossed("emer_adm_date", "hosp_disch_time")
    )
    numeric_cols["log_visits"] = log1p("visit_recent")
    examples = (
        with_next_visit(visits)
        .transform(_with_history, history, patients)
        .withColumnRenamed("within_30d", "returned")
        .withColumn("left_on", to_date("hosp_disch_time"))
    )
    visit_cols = ["department_name", "hospitalized", "insurance_class", "first_reason"]
    categorical_cols = [*visit_cols, *features.DEMOGRAPHICS]
    output_cols = ["pat_enc_csn_id", "pat_id", "returned"]
    examples = materialize(
        features.with_numeric_features(examples, numeric_cols).select(
            *output_cols, "left_on", *numeric_cols, *categorical_cols
        ),
        "emergency_return",
    )
    discharge_date = col("left_on")
    train_df = examples.where(discharge_date < split_date - RETURN_PERIOD)
    scoring_df = examples.where(
        (discharge_date >= split_date) & (discharge_date < run_date - RETURN_PERIOD)
    )
    return predict_risk(
        train_df, scoring_df, "returned", list(numeric_cols), categorical_cols
    ).select(*output_cols, "risk")


def _with_history(
    examples: DataFrame, history: DataFrame, patients: DataFrame
) -> DataFrame:
    daily_features = features.with_demographics(history, patients, "day")
    return lookup(
        examples, daily_features, ["pat_id", "day"], ["pat_enc_csn_id"], how="inner"
    )
