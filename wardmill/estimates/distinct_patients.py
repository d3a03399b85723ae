"""Distinct patient estimates from HyperLogLog sketches, which unlike exact counts are mergeable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)

from wardmill.functions.clock import calendar_year, month_start
from wardmill.functions.rules import all_not_null

# 2 ** 14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def patient_sketch() -> Column:
    """Return an HLL sketch aggregate of ``pat_id``, hashed first so empty IDs are also counted."""
    return hll_sketch_agg(xxhash64("pat_id"), HLL_LG_CONFIG_K).alias("sketch")


def estimate_patient_cube(encounters: DataFrame) -> DataFrame:
    """Estimate distinct patients for every grouping set of department, encounter type and year.

    Sketches are built at the finest grain and merged to produce subtotals.
    ``subtotal_id`` is a bitmask: 4 for all departments, 2 for all types and 1 for all years.
    """
    dimensions = ("department_name", "enc_type_nm", "year")
    return (
        encounters.where(all_not_null("pat_id"))
        .withColumn("year", calendar_year("contact_date"))
        .groupBy(*dimensions)
        .agg(patient_sketch())
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("subtotal_id"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("patient_estimate"),
        )
        .select("subtotal_id", *dimensions, "patient_estimate")
    )


def monthly_sketches(encounters: DataFrame) -> DataFrame:
    """Return one ``sketch`` of patients per specialty and month."""
    return (
        encounters.where(all_not_null("pat_id", "contact_date"))
        .groupBy(
            "department_specialty", month_start("contact_date").alias("contact_month")
        )
        .agg(patient_sketch())
    )


def estimate_rolling_patients(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct patients from the monthly sketches."""
    month_offset = col("age")
    month_estimate = F.max(when(month_offset == 0, hll_sketch_estimate("sketch")))
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(11))))
        .groupBy(
            "department_specialty",
            add_months("contact_month", month_offset).alias("contact_month"),
        )
        .agg(
            month_estimate.alias("month_estimate"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("year_estimate"),
        )
        .where(all_not_null("month_estimate"))
    )
