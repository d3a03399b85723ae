"""Counts of emergency visits and medication orders before each treatment appointment."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from wardmill.clinical.events import (
    current_encounters,
    is_buprenorphine_order,
    is_emergency,
    is_treatment,
)
from wardmill.functions.rules import all_not_null
from wardmill.operators.groups import union_all
from wardmill.operators.timeline import fold_events


def prior_event_counts(
    encounters: DataFrame,
    medications: DataFrame,
    lookback_days: Sequence[int] = (30, 365),
) -> DataFrame:
    """Count the emergency visits and buprenorphine orders before each appointment.

    Returns one count per window in ``lookback_days`` plus an all-time count. Orders are
    deduplicated by patient and timestamp.
    """
    current_df = current_encounters(
        encounters,
        "pat_id",
        "emer_adm_date",
        when(is_treatment(), col("appt_time")).alias("appt_time"),
        where=col("pat_id").isNotNull() & (is_treatment() | is_emergency()),
    )
    appointments = current_df.where(all_not_null("appt_time")).drop("emer_adm_date")
    orders = (
        medications.where(is_buprenorphine_order())
        .select("pat_id", "order_inst")
        .distinct()
    )
    deltas = union_all(
        [
            _count_deltas(current_df, "emer_adm_date", "visits", lookback_days),
            _count_deltas(orders, "order_inst", "orders", lookback_days),
        ]
    )
    count_cols = [
        name for name in deltas.columns if name not in ("pat_id", "step_time")
    ]
    counts_df = fold_events(
        appointments,
        deltas,
        "pat_id",
        "appt_time",
        "step_time",
        dict.fromkeys(count_cols, F.sum),
    )
    return counts_df.fillna(0, count_cols)


def _count_deltas(
    events: DataFrame, time_col: str, prefix: str, lookback_days: Sequence[int]
) -> DataFrame:
    """Emit +1 for all counts at each event's time, and -1 for each lookback window as it expires.

    This turns sliding-window counts into running sums and avoids joining appointments to events.
    """
    count_cols = [f"{prefix}_{days}d" for days in lookback_days] + [f"{prefix}_ever"]
    offset_deltas = [(0, dict.fromkeys(count_cols, 1))]
    offset_deltas += [
        (days, {name: -1}) for days, name in zip(lookback_days, count_cols)
    ]
    delta_structs = [
        struct(
            (col(time_col) + timedelta(days=days)).alias("step_time"),
            *[lit(deltas.get(name, 0)).alias(name) for name in count_cols],
        )
        for days, deltas in offset_deltas
    ]
    return events.where(all_not_null(time_col)).select(
        "pat_id", inline(array(*delta_structs))
    )
