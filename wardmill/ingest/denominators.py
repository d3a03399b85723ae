"""The primary-care population used as the denominator for registry counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring_index, when

from wardmill.clinical.vocabulary import RACE_FLAGS
from wardmill.functions.text import null_if_missing


def clinic_denominators(visits: DataFrame) -> DataFrame:
    """Strip the time from each visit's date string and map its race flags to a single label."""
    race_labels = [when(col(flag) == 1, label) for flag, label in RACE_FLAGS.items()]
    return visits.select(
        null_if_missing(col("pat_id")).alias("pat_id"),
        "pat_enc_csn_id",
        substring_index(null_if_missing(col("contact_date")), " ", 1).alias(
            "contact_date"
        ),
        null_if_missing(col("department_name")).alias("department_name"),
        coalesce(*race_labels, lit("Unknown")).alias("raceth"),
    )
