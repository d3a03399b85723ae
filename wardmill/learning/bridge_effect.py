"""Effect of bridge clinic enrollment, estimated by propensity score weighting."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    lit,
    log1p,
    sqrt,
    to_date,
    try_divide,
    when,
)

from wardmill.clinical import events
from wardmill.clinical.substances import ALCOHOL, OPIOID, diagnosed_with
from wardmill.clinical.vocabulary import BRIDGE_STATUSES, ENROLLED_STATUSES
from wardmill.cohorts.bridge import get_latest_bridge_contacts
from wardmill.functions.rules import any_of
from wardmill.learning.evaluation import predict_risk
from wardmill.learning.features import DEMOGRAPHICS, with_demographics
from wardmill.operators.groups import union_all
from wardmill.session import materialize

OUTCOMES = (
    "any_treatment_visit",
    "treatment_visits",
    "any_emergency_visit",
    "emergency_visits",
)
COVARIATES = (
    "recent_emergency",
    "earlier_emergency",
    "recent_treatment",
    "earlier_treatment",
    "earlier_opioid",
    "earlier_alcohol",
    "years_ago",
)

# The 97.5th percentile of the normal distribution, for 95% confidence intervals.
_Z_CRITICAL_95 = 1.959964


def estimate_bridge_effect(
    bridge_enrollment: DataFrame,
    encounters: DataFrame,
    diagnoses: DataFrame,
    patients: DataFrame,
    run_date: date,
    window_days: int = 180,
) -> DataFrame:
    """Compare each outcome between enrolled patients and those approached but not enrolled.

    Both groups use the contact date as the index date, so follow-up starts at the same point in
    their care. Patients who later withdrew count as enrolled. The estimate adjusts only for
    observed confounders (prior care, diagnoses and demographics) and does not replace a trial.
    """
    cohort = build_study_cohort(
        bridge_enrollment, encounters, diagnoses, run_date, window_days
    )
    cohort = materialize(
        with_demographics(cohort, patients, "start_day"), "bridge_cohort"
    )
    # Overlap weights balance the covariates exactly, but only with minimal regularization.
    scored = predict_risk(
        cohort, cohort, "enrolled", COVARIATES, DEMOGRAPHICS, shrinkage=0.1
    )
    return compute_weighted_differences(scored)


def build_study_cohort(
    bridge_enrollment: DataFrame,
    encounters: DataFrame,
    diagnoses: DataFrame,
    run_date: date,
    window_days: int,
) -> DataFrame:
    """Return one row per patient with ``enrolled``, the ``COVARIATES`` and the ``OUTCOMES``.

    Events are deduplicated per day, so that a shared chart cannot dominate a mean.
    """
    attended = events.is_treatment() & events.is_completed()
    visits = events.current_encounters(
        encounters,
        "pat_id",
        to_date(coalesce("emer_adm_date", "appt_time")).alias("day"),
        events.is_emergency().alias("emergency"),
        attended.alias("treatment"),
        where=events.is_emergency() | attended,
    )
    dx_flags = {
        substance.name: diagnosed_with(substance) for substance in (OPIOID, ALCOHOL)
    }
    substance_diagnoses = diagnoses.where(any_of(dx_flags.values())).select(
        "pat_id",
        to_date("contact_date").alias("day"),
        *[flag.alias(name) for name, flag in dx_flags.items()],
    )
    daily_events = (
        union_all([visits, substance_diagnoses])
        .groupBy("pat_id", "day")
        .agg(
            *[
                bool_or(name).alias(name)
                for name in ("emergency", "treatment", *dx_flags)
            ]
        )
    )
    day_offset = datediff("day", "start_day")
    measures = {"years_ago": datediff(lit(run_date), "start_day") / 365.25}
    for event_type in ("emergency", "treatment", *dx_flags):
        measures[f"earlier_{event_type}"] = log1p(
            count_if(col(event_type) & (day_offset < 0))
        )
    for event_type in ("emergency", "treatment"):
        baseline_count = count_if(
            col(event_type) & day_offset.between(-window_days, -1)
        )
        follow_up_count = count_if(col(event_type) & day_offset.between(1, window_days))
        measures[f"recent_{event_type}"] = log1p(baseline_count)
        measures[f"{event_type}_visits"] = follow_up_count
        measures[f"any_{event_type}_visit"] = follow_up_count > 0
    status = col("enroll_status_name")
    return (
        get_latest_bridge_contacts(bridge_enrollment, run_date, window_days)
        .where(status.isin(*BRIDGE_STATUSES))
        .join(daily_events, "pat_id", "left")
        .groupBy(
            "pat_id", "start_day", status.isin(*ENROLLED_STATUSES).alias("enrolled")
        )
        .agg(*[value.cast("double").alias(name) for name, value in measures.items()])
    )


def compute_weighted_differences(scored: DataFrame) -> DataFrame:
    """Compare the groups using overlap weights (Li, Morgan and Zaslavsky, 2018).

    ``risk`` is the propensity score, and each patient is weighted by the probability of being in
    the other group. The weights are bounded and favor patients who could plausibly be in either
    group. Rows whose ``kind`` is ``outcome`` hold the effect estimates. ``covariate`` rows are
    balance checks: their adjusted difference should be near zero. Confidence intervals treat the
    weights as fixed.
    """
    enrolled = col("enrolled")
    value = col("value")
    weight = col("weight")

    def mean(group: Column) -> Column:
        return try_divide(
            F.sum(when(group, weight * value)), F.sum(when(group, weight))
        )

    def variance_of_mean(group: Column) -> Column:
        moments = [F.sum(when(group, weight**2 * value**power)) for power in range(3)]
        sum_of_squares = (
            moments[2] - 2 * mean(group) * moments[1] + mean(group) ** 2 * moments[0]
        )
        return try_divide(F.abs(sum_of_squares), F.sum(when(group, weight)) ** 2)

    crude_diff = avg(when(enrolled, value)) - avg(when(~enrolled, value))
    adjusted_diff = mean(enrolled) - mean(~enrolled)
    margin = _Z_CRITICAL_95 * sqrt(
        variance_of_mean(enrolled) + variance_of_mean(~enrolled)
    )
    kind = when(col("measure").isin(*OUTCOMES), "outcome").otherwise("covariate")
    return (
        scored.withColumn(
            "weight", when(enrolled, 1 - col("risk")).otherwise(col("risk"))
        )
        .unpivot(["enrolled", "weight"], [*OUTCOMES, *COVARIATES], "measure", "value")
        .groupBy(kind.alias("kind"), "measure")
        .agg(
            count_if(enrolled).alias("enrolled_count"),
            count_if(~enrolled).alias("comparison_count"),
            mean(enrolled).alias("enrolled_mean"),
            mean(~enrolled).alias("comparison_mean"),
            crude_diff.alias("crude_difference"),
            adjusted_diff.alias("adjusted_difference"),
            (adjusted_diff - margin).alias("interval_low"),
            (adjusted_diff + margin).alias("interval_high"),
        )
    )
