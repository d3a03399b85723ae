"""Feature engineering and encoding shared across models."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorSlicer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    explode,
    floor,
    unix_date,
    unwrap_udt,
    when,
    year,
    zeroifnull,
)

from wardmill.operators.groups import max_row_per_key
from wardmill.session import cached
from wardmill.staging.models import stage_patients

DEMOGRAPHICS = ("age_group", "sex", "raceth", "language_primary", "relationship_status")

HASH_BUCKETS = 2**18


def with_demographics(df: DataFrame, patients: DataFrame, date_col: str) -> DataFrame:
    """Add ``DEMOGRAPHICS`` as of ``date_col``. Expects at most one row per patient and day.

    Unmatched patients get nulls. ``age_group`` is also null for ages outside 0 to 105.
    """
    staged = stage_patients(patients, date.min)
    demographics = max_row_per_key(
        staged, ["pat_id"], ["birth_date", *DEMOGRAPHICS[1:]]
    )
    age = year(date_col) - year("birth_date")
    age_group = when(age.between(0, 105), floor(age / 10)).cast("string")
    return (
        df.join(demographics, "pat_id", "left")
        .withColumn("age_group", age_group)
        .drop("birth_date")
    )


def build_daily_history(
    events: DataFrame, event_flags: Mapping[str, Column], lookback_days: int
) -> DataFrame:
    """Compute prior-event features for each ``pat_id`` and ``day`` in ``events``.

    Each key of ``event_flags`` yields ``<key>_ever``, ``<key>_recent`` and ``<key>_days_ago``,
    the last of which is null if there is no prior event. The current day is excluded to prevent
    label leakage. Events are pre-aggregated by day to bound each patient's window partition.
    """
    patient_window = Window.partitionBy("pat_id").orderBy(unix_date("day"))
    prior_window = patient_window.rangeBetween(Window.unboundedPreceding, -1)
    pre_lookback_window = patient_window.rangeBetween(
        Window.unboundedPreceding, -lookback_days - 1
    )
    history_cols = []
    for event_type in event_flags:
        prior_count = zeroifnull(F.sum(event_type).over(prior_window))
        last_event_date = F.max(when(col(event_type) > 0, col("day"))).over(
            prior_window
        )
        history_cols += [
            prior_count.alias(f"{event_type}_ever"),
            (
                prior_count - zeroifnull(F.sum(event_type).over(pre_lookback_window))
            ).alias(f"{event_type}_recent"),
            datediff("day", last_event_date).alias(f"{event_type}_days_ago"),
        ]
    return (
        events.where(col("pat_id").isNotNull() & col("day").isNotNull())
        .groupBy("pat_id", "day")
        .agg(*[count_if(flag).alias(name) for name, flag in event_flags.items()])
        .select("pat_id", "day", *history_cols)
    )


def scale_history_features(event_types: Sequence[str]) -> dict[str, Column]:
    """Scale the columns of :func:`build_daily_history` to the range 0 to 1.

    The scaling saturates, so that the very long history of a shared chart is not an outlier.
    """
    scaled_cols = {}
    for event_type in event_types:
        for name, half_saturation in (
            (f"{event_type}_ever", 5),
            (f"{event_type}_recent", 2),
        ):
            scaled_cols[f"{name}_scaled"] = col(name) / (col(name) + half_saturation)
        scaled_cols[f"{event_type}_recency"] = 30 / (col(f"{event_type}_days_ago") + 30)
    return scaled_cols


def with_numeric_features(
    df: DataFrame, numeric_cols: Mapping[str, Column]
) -> DataFrame:
    """Add numeric features as doubles, filling nulls with 0."""
    return df.withColumns(
        {name: zeroifnull(value.cast("double")) for name, value in numeric_cols.items()}
    )


def fit_linear(
    estimator: Estimator,
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> PipelineModel:
    """Encode the features as sparse vectors and fit a linear estimator to ``label``.

    Categorical features are hashed, so no vocabulary is collected and a null or unseen category
    has no effect. Every observed category gets a coefficient, however rare it is. Only hash
    buckets that no training row uses are dropped before fitting.
    """
    hasher = FeatureHasher(
        inputCols=[*numeric_cols, *categorical_cols], numFeatures=HASH_BUCKETS
    )
    hasher.setCategoricalCols(list(categorical_cols)).setOutputCol("hashed")
    with cached(hasher.transform(train_df).select("label", "hashed")) as hashed:
        buckets = hashed.select(explode(unwrap_udt("hashed")["indices"])).distinct()
        used_buckets = sorted(bucket for (bucket,) in buckets.collect())
        slicer = VectorSlicer(
            inputCol="hashed", outputCol="features", indices=used_buckets or [0]
        )
        return PipelineModel([hasher, slicer, estimator.fit(slicer.transform(hashed))])
