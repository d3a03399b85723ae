"""Model training and out-of-time evaluation."""

import logging
from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from wardmill.learning.features import fit_linear
from wardmill.sources.sinks import replace_table

log = logging.getLogger(__name__)


def predict_risk(
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    shrinkage: float = 60.0,
) -> DataFrame:
    """Fit a logistic regression for the boolean ``label_col`` and add ``risk`` to ``scoring_df``.

    The solver uses sparse vectors and supports any number of categories. ``shrinkage`` is the
    number of examples at which regularization halves a category's effect. If either class is
    missing from the training data, every risk is the smoothed positive rate.
    """
    row_count, positive_count = train_df.agg(count("*"), count_if(label_col)).first()
    if positive_count in (0, row_count):
        return scoring_df.withColumn(
            "risk", lit((positive_count + 1) / (row_count + 2))
        )
    variance = positive_count * (row_count - positive_count) / row_count**2
    regression = LogisticRegression(
        regParam=shrinkage * variance / row_count, standardization=False, tol=1e-5
    )
    labeled = train_df.withColumn("label", col(label_col).cast("double"))
    model = fit_linear(regression, labeled, numeric_cols, categorical_cols)
    risk = vector_to_array(col("probability"))[1].alias("risk")
    return model.transform(scoring_df).select(*scoring_df.columns, risk)


def evaluate_risk_predictions(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the ROC AUC, calibration metrics and Brier score."""
    labeled = predictions.withColumn("label", col(label_col).cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labeled)
    return labeled.agg(
        count("*").alias("example_count"),
        when(F.min("label") < F.max("label"), auc).alias("area_under_curve"),
        avg("label").alias("observed_rate"),
        avg("risk").alias("mean_risk"),
        avg((col("risk") - col("label")) ** 2).alias("brier_score"),
    )


def write_predictions_and_metrics(
    predictions: DataFrame,
    evaluate_fn: Callable[[DataFrame], DataFrame],
    output_dir: str,
) -> DataFrame:
    """Overwrite the ``predictions`` and ``quality`` tables and return the saved predictions."""
    saved_predictions = replace_table(predictions, f"{output_dir}/predictions")
    metrics = replace_table(evaluate_fn(saved_predictions), f"{output_dir}/quality")
    log.info("Quality of %s: %s", output_dir, metrics.first().asDict())
    return saved_predictions
