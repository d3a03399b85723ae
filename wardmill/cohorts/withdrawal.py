"""Withdrawal scores before medication orders and score trajectories within encounters."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
)

from wardmill.clinical.events import (
    extract_valid_scores,
    get_max_score_per_timestamp,
    is_buprenorphine_order,
)
from wardmill.clinical.vocabulary import OPIOID_WITHDRAWAL
from wardmill.functions.clock import seconds_between, whole_minutes_between
from wardmill.functions.rules import all_not_null
from wardmill.operators.timeline import latest_within, with_previous


def get_latest_score_before_order(
    medications: DataFrame,
    flowsheets: DataFrame,
    lookback: timedelta = timedelta(hours=12),
) -> DataFrame:
    """Join each buprenorphine order to the patient's latest opioid withdrawal score.

    Only scores within ``lookback`` of the order qualify, including those at the order time.
    Timestamp ties resolve to the highest score.
    """
    orders = (
        medications.where(
            is_buprenorphine_order() & all_not_null("pat_id", "order_inst")
        )
        .select("pat_id", "order_inst")
        .distinct()
    )
    scores = extract_valid_scores(flowsheets, "pat_id", [OPIOID_WITHDRAWAL]).drop(
        "flo_meas_id"
    )
    return (
        latest_within(
            orders, scores, "pat_id", "order_inst", "recorded_time", "latest", lookback
        )
        .select(
            *orders.columns,
            "latest.score",
            col("latest.recorded_time").alias("score_time")
        )
        .withColumn("minutes_before", whole_minutes_between("score_time", "order_inst"))
    )


def summarize_score_trajectory(flowsheets: DataFrame) -> DataFrame:
    """Summarize scores per encounter and measure: first, last, peak, largest rise and mean.

    ``weighted_mean`` is time-weighted, with each reading carried forward until the next one.
    """
    keys = ["pat_enc_csn_id", "flo_meas_id"]
    readings = get_max_score_per_timestamp(
        extract_valid_scores(flowsheets, "pat_enc_csn_id")
    )
    score = col("score")
    time = col("recorded_time")
    duration = seconds_between("previous.recorded_time", "recorded_time")
    weighted_sum = F.sum(col("previous.score").cast("decimal(2)") * duration)
    weighted_mean = coalesce(
        weighted_sum.cast("double") / F.sum(duration).cast("double"), F.max(score)
    )
    return (
        with_previous(readings, keys, ["recorded_time"], ["score"])
        .groupBy(*keys)
        .agg(
            count("*").alias("reading_count"),
            min_by(score, time).alias("first_score"),
            max_by(score, time).alias("last_score"),
            F.max(score).alias("peak_score"),
            min_by(time, struct(-score, time)).alias("peak_time"),
            greatest(F.max(score - col("previous.score")), lit(0)).alias(
                "largest_rise"
            ),
            weighted_mean.alias("weighted_mean"),
        )
    )
