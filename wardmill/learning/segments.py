"""Patient segmentation by healthcare utilization."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count_if, lit, log1p

from wardmill.clinical.events import current_encounters, is_emergency, is_treatment
from wardmill.functions.rules import all_not_null
from wardmill.learning.clustering import fit_clusters
from wardmill.session import materialize

COUNT_COLUMNS = (
    "emergency_count",
    "inpatient_count",
    "treatment_count",
    "outpatient_count",
)


def use_counts(encounters: DataFrame) -> DataFrame:
    """Count each patient's emergency, inpatient, treatment and other outpatient encounters."""
    conditions = (
        is_emergency(),
        all_not_null("inp_adm_date"),
        is_treatment(),
        all_not_null("appt_time") & ~is_treatment().eqNullSafe(True),
    )
    flag_cols = [
        condition.alias(name) for name, condition in zip(COUNT_COLUMNS, conditions)
    ]
    flagged_encounters = current_encounters(
        encounters, "pat_id", *flag_cols, where=all_not_null("pat_id")
    )
    return flagged_encounters.groupBy("pat_id").agg(
        *[count_if(name).alias(name) for name in COUNT_COLUMNS]
    )


def cluster_by_utilization(encounters: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster patients by k-means on log encounter counts. Segment 0 has the lowest utilization."""
    patient_counts = materialize(use_counts(encounters), "use_counts")
    log_counts = array(*[log1p(name) for name in COUNT_COLUMNS])
    return patient_counts.withColumn(
        "segment", fit_clusters(patient_counts, log_counts, lit(1), num_segments)
    )
