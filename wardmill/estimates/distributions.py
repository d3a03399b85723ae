"""Approximate quantiles and frequent items from fixed-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
)

from wardmill.clinical.events import current_encounters, diagnosis_codes
from wardmill.functions.clock import calendar_year
from wardmill.functions.rules import all_not_null
from wardmill.sources.schemas import MONEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a rank error below 0.1%, and is exact for smaller groups.
QUANTILE_SKETCH_SIZE = 4096

# A frequent-items sketch of this size has a count error below 0.03% of all items.
MAX_TRACKED_CODES = 10_000

# Pre-merge per-partition sketches into this many groups so no single task receives them all.
MERGE_GROUPS = 256


def estimate_charge_quantiles(encounters: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of charges by specialty and year.

    The sketch stores integer cents, so every estimate is an observed charge, even for large values.
    """
    charges = current_encounters(
        encounters,
        "department_specialty",
        calendar_year("contact_date").alias("year"),
        (col("tot_chgs") * 100).cast("long").alias("cents"),
        where=all_not_null("tot_chgs"),
    )
    sketches = charges.groupBy("department_specialty", "year").agg(
        count("*").alias("charge_count"),
        kll_sketch_agg_bigint("cents", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    cents = {
        n: kll_sketch_get_quantile_bigint("sketch", lit(q))
        for n, q in QUANTILES.items()
    }
    amounts = {
        name: (value.cast("decimal(18)") / 100).cast(MONEY)
        for name, value in cents.items()
    }
    return sketches.withColumns(amounts).drop("sketch")


def estimate_frequent_codes(
    diagnoses: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find codes that account for at least ``min_share`` of all mentions, in a single pass.

    The threshold is 10% below ``min_share`` to avoid false negatives from sketch error, so codes
    slightly below that share may also be returned.
    """
    threshold = 0.9 * min_share
    merge_sql = f"approx_top_k_combine(sketch, {MAX_TRACKED_CODES})"
    top_codes = expr(f"approx_top_k_estimate(sketch, {math.ceil(1 / threshold)})")
    return (
        diagnoses.select(explode(diagnosis_codes()).alias("code"))
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(code, {MAX_TRACKED_CODES})").alias("sketch"),
            count("*").alias("mentions"),
        )
        .groupBy(lit("all"))
        .agg(expr(merge_sql).alias("sketch"), F.sum("mentions").alias("total_mentions"))
        .select(inline(top_codes).alias("code", "mention_estimate"), "total_mentions")
        .where(col("mention_estimate") >= col("total_mentions") * threshold)
    )
