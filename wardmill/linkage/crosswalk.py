"""Crosswalk between patient ids and medical record numbers (MRNs) across the three registries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit

from wardmill.functions.text import zero_pad
from wardmill.operators.groups import union_all

MRN_WIDTH = 7
MEMBERSHIP_COLUMNS = ("in_sud", "in_hcv", "in_hiv")


def union_registry_ids(patients: DataFrame, id_registry: DataFrame) -> DataFrame:
    """Union the ids of the substance use, hepatitis C and HIV registries, with membership flags."""
    id_cols = ("pat_id", "pat_mrn_id")
    flag_cols = [
        (col("registry") == name).alias(f"in_{name}") for name in ("hcv", "hiv")
    ]
    registries = [
        patients.select(*id_cols, lit(True).alias("in_sud")),
        id_registry.select(*id_cols, *flag_cols),
    ]
    return union_all(registries).fillna(False, list(MEMBERSHIP_COLUMNS))


def membership_aggregates() -> list[Column]:
    """Return aggregates that OR each membership flag of :func:`union_registry_ids` per group."""
    return [bool_or(name).alias(name) for name in MEMBERSHIP_COLUMNS]


def get_distinct_id_pairs(patients: DataFrame, id_registry: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``pat_id`` and ``pat_mrn_id``."""
    return (
        union_registry_ids(patients, id_registry)
        .select("pat_id", "pat_mrn_id")
        .distinct()
    )


def build_id_crosswalk(patients: DataFrame, id_registry: DataFrame) -> DataFrame:
    """Return each pair of patient id and zero-padded MRN, with its registry membership flags."""
    return (
        union_registry_ids(patients, id_registry)
        .groupBy("pat_id", "pat_mrn_id")
        .agg(*membership_aggregates())
        .select(
            "pat_id",
            zero_pad(col("pat_mrn_id"), MRN_WIDTH).alias("mrn"),
            *MEMBERSHIP_COLUMNS,
        )
    )
