"""Charge prediction for hospital stays."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    to_date,
)

from wardmill.clinical.events import current_encounters, is_stay
from wardmill.clinical.vocabulary import INSURANCE_CLASS
from wardmill.functions.clock import midnights_crossed, minutes_crossed
from wardmill.learning.features import fit_linear, with_numeric_features
from wardmill.session import materialize

_STAY_TIME_COLUMNS = ("hosp_admsn_time", "hosp_disch_time")


def predict_charges(encounters: DataFrame, split_date: date) -> DataFrame:
    """Train on stays admitted before ``split_date`` and predict the charge of each later stay.

    The target is the log charge, so effects are multiplicative, outliers have little influence and
    the prediction is a typical charge rather than a mean. Spark solves the normal equations in one
    pass, or uses a sparse iterative solver when there are thousands of categories. Predictions are
    clipped to the range of the training charges.
    """
    hours = minutes_crossed(*_STAY_TIME_COLUMNS) / 60
    numeric_cols = {
        "log_hours": log1p(hours),
        "log_days": log1p(hours / 24),
        "log_nights": log1p(midnights_crossed(*_STAY_TIME_COLUMNS)),
        "years_on": datediff("hosp_admsn_time", lit(split_date)) / 365.25,
        "inpatient": col("inp_adm_date").isNotNull(),
        "observed": col("op_adm_date").isNotNull(),
        "emergency": col("emer_adm_date").isNotNull(),
    }
    categorical_cols = [
        "department_name",
        "department_specialty",
        "enc_type_nm",
        "insurance_class",
    ]
    features_df = with_numeric_features(encounters, numeric_cols).withColumns(
        {
            "insurance_class": INSURANCE_CLASS.label(),
            "is_scored": to_date("hosp_admsn_time") >= split_date,
        }
    )
    stays = materialize(
        current_encounters(
            features_df,
            "tot_chgs",
            "is_scored",
            *numeric_cols,
            *categorical_cols,
            where=is_stay()
        ),
        "stays",
    )
    scoring_df = stays.where("is_scored")
    train_df = stays.where(~col("is_scored") & (col("tot_chgs") > 0))
    train_df = train_df.withColumn("label", log("tot_chgs"))
    label_stats = [agg_fn("label") for agg_fn in (count, F.stddev, F.min, F.max)]
    row_count, stddev, min_label, max_label = train_df.agg(*label_stats).first()
    if min_label == max_label:
        log_charge = lit(min_label or 0.0)
    else:
        # Spark divides regParam by the label stddev. This value halves a one-stay category's effect.
        regression = LinearRegression(
            regParam=stddev / row_count, maxIter=500, standardization=False
        )
        model = fit_linear(regression, train_df, list(numeric_cols), categorical_cols)
        scoring_df = model.transform(scoring_df)
        log_charge = least(greatest("prediction", lit(min_label)), lit(max_label))
    return scoring_df.select(
        "pat_enc_csn_id", "tot_chgs", exp(log_charge).alias("expected_charge")
    )


def evaluate_charge_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row of relative error metrics for stays with a positive charge."""
    charge = col("tot_chgs").cast("double")
    relative_error = F.abs(col("expected_charge") - charge) / charge
    return predictions.where(charge > 0).agg(
        count("*").alias("example_count"),
        percentile_approx(relative_error, 0.5).alias("median_relative_error"),
        percentile_approx(relative_error, 0.9).alias("p90_relative_error"),
    )
