"""Predictive performance of opioid risk screening."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    min_by,
    struct,
    to_date,
    try_divide,
    when,
)

from wardmill.clinical.events import extract_valid_scores
from wardmill.clinical.substances import OPIOID, diagnosed_with
from wardmill.clinical.vocabulary import OPIOID_RISK
from wardmill.operators.groups import union_all

# The Opioid Risk Tool's published cut-offs.
MODERATE_RISK_THRESHOLD = 4
HIGH_RISK_THRESHOLD = 8


def count_screening_outcomes(
    flowsheets: DataFrame, diagnoses: DataFrame, run_date: date, within_days: int = 365
) -> DataFrame:
    """Count patients newly diagnosed within ``within_days`` of their first screening, by risk band.

    Patients diagnosed on or before the screening date are counted separately and are not at risk.
    Screenings whose follow-up window has not elapsed by ``run_date`` are excluded.
    """
    scores = extract_valid_scores(flowsheets, "pat_id", [OPIOID_RISK])
    opioid_diagnoses = diagnoses.where(diagnosed_with(OPIOID)).select(
        "pat_id", "contact_date"
    )
    score = col("score")
    score_sort_key = when(score.isNotNull(), struct("recorded_time", -score))
    risk_band = when(score >= HIGH_RISK_THRESHOLD, "high").when(
        score >= MODERATE_RISK_THRESHOLD, "moderate"
    )
    days_to_diagnosis = datediff("diagnosed", "screened")
    at_risk = col("patient_count") - col("already_diagnosed")
    return (
        union_all([scores, opioid_diagnoses])
        .groupBy("pat_id")
        .agg(
            to_date(F.min("recorded_time")).alias("screened"),
            min_by(score, score_sort_key).alias("score"),
            F.min("contact_date").alias("diagnosed"),
        )
        .where(col("screened") <= run_date - timedelta(days=within_days))
        .groupBy(risk_band.otherwise("low").alias("risk_band"))
        .agg(
            count("*").alias("patient_count"),
            count_if(days_to_diagnosis <= 0).alias("already_diagnosed"),
            count_if(days_to_diagnosis.between(1, within_days)).alias(
                "newly_diagnosed"
            ),
        )
        .withColumn("incidence", try_divide("newly_diagnosed", at_risk))
    )
