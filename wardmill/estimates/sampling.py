"""Sampling for manual validation of the classification rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, least, lit, sha2

from wardmill.functions.clock import calendar_year
from wardmill.operators.groups import top_per_group


def sample_for_chart_review(
    staged_diagnoses: DataFrame, per_stratum: int = 20
) -> DataFrame:
    """Draw a sample of encounters stratified by substance and year, with sampling weights.

    Selects the lowest SHA-256 digests of substance and encounter ID. The sample is deterministic,
    and new encounters displace as few previously reviewed charts as possible.
    """
    stratum_cols = ["substance_type", "year"]
    candidates = (
        staged_diagnoses.where(col("pat_enc_csn_id").isNotNull())
        .select(
            "substance_type", calendar_year("dx_date").alias("year"), "pat_enc_csn_id"
        )
        .distinct()
    )
    digest = sha2(
        concat_ws(":", "substance_type", col("pat_enc_csn_id").cast("string")), 256
    )
    totals = {"population": count("*")}
    weight = col("population") / least("population", lit(per_stratum))
    return top_per_group(
        candidates, stratum_cols, [digest], per_stratum, "draw_no", totals
    ).select(
        *stratum_cols,
        "draw_no",
        "pat_enc_csn_id",
        "population",
        weight.alias("sample_weight")
    )
