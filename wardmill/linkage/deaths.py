"""Linking the death index's candidate matches to registry patients, and checking the links."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    to_date,
    when,
)

from wardmill.clinical.events import current_encounters, is_completed
from wardmill.functions.clock import midnights_crossed, try_parse_date
from wardmill.functions.text import null_if_missing
from wardmill.linkage.crosswalk import (
    MEMBERSHIP_COLUMNS,
    get_distinct_id_pairs,
    membership_aggregates,
    union_registry_ids,
)
from wardmill.operators.groups import max_row_per_key, union_all
from wardmill.operators.skew import lookup

LINKAGE_INPUTS = ("death_manifest", "patients", "id_registry")

# The status by which the death index marks a presumed match, and its mark for an exact one.
PRESUMED_MATCH = 1
EXACT_MATCH = "*"


def select_best_matches(manifest: DataFrame) -> DataFrame:
    """Return each record number's presumed match with the highest score; on a tie, the first."""
    year, month, day, exact = (
        null_if_missing(col(name))
        for name in (
            "ndi_year_death_full",
            "ndi_month_death",
            "ndi_day_death",
            "ndi_exact_match",
        )
    )
    presumed = manifest.where(col("ndi_status_code") == PRESUMED_MATCH).withColumns(
        {
            "ndi_death_date": concat(year, lit("/"), month, lit("/"), day),
            "ndi_exact_match": when(exact == EXACT_MATCH, "Y").otherwise(
                coalesce(exact, lit("N"))
            ),
        }
    )
    return max_row_per_key(
        presumed,
        ["pat_mrn_id"],
        ["line_no", "ndi_death_date", "ndi_exact_match", "ndi_prob_score"],
        by=[col("ndi_prob_score"), -col("line_no")],
    )


def link_deaths(
    manifest: DataFrame, patients: DataFrame, id_registry: DataFrame
) -> DataFrame:
    """Give the best match of each record number to every patient id that has the number.

    The record number itself is left out. The date stays the unchecked text of the manifest, and a
    patient with two numbers can have two rows, which the data tests report.
    """
    # The join would add this filter to only one of the lookup's two uses, and so compute both.
    pairs = get_distinct_id_pairs(patients, id_registry).where(
        col("pat_mrn_id").isNotNull()
    )
    linked = lookup(
        pairs, select_best_matches(manifest), "pat_mrn_id", ["pat_id"], how="inner"
    )
    return linked.select(
        "pat_id", "ndi_death_date", "ndi_exact_match", "ndi_prob_score"
    ).distinct()


def get_death_dates(links: DataFrame) -> DataFrame:
    """Return ``pat_id`` and ``death_date``, the earliest of a patient's readable dates."""
    dated = links.select(
        "pat_id", try_parse_date("ndi_death_date").alias("death_date")
    ).dropna()
    return dated.groupBy("pat_id").agg(F.min("death_date").alias("death_date"))


def classify_linkage_outcomes(
    manifest: DataFrame, patients: DataFrame, id_registry: DataFrame
) -> DataFrame:
    """Say for each manifest line what became of it, which line won and how many patients it has."""
    winners = select_best_matches(manifest).select(
        "pat_mrn_id", col("line_no").alias("winning_line")
    )
    numbers = (
        union_all([winners, get_distinct_id_pairs(patients, id_registry)])
        .groupBy("pat_mrn_id")
        .agg(
            F.max("winning_line").alias("winning_line"),
            count("pat_id").alias("patient_count"),
        )
    )
    outcome = (
        when(~col("ndi_status_code").eqNullSafe(PRESUMED_MATCH), "not_presumed")
        .when(col("winning_line") != col("line_no"), "outscored")
        .when(col("patient_count") == 0, "no_patient")
        .when(col("patient_count") == 1, "linked")
        .otherwise("shared_number")
    )
    return (
        lookup(manifest, numbers, "pat_mrn_id", spread_by=["line_no"])
        .fillna(0, ["patient_count"])
        .select("line_no", outcome.alias("outcome"), "winning_line", "patient_count")
    )


def find_activity_after_death(links: DataFrame, encounters: DataFrame) -> DataFrame:
    """Find patients who attended or were roomed on a day after their linked date of death."""
    days_seen = _get_attendance_days(encounters).groupBy("pat_id", "day").count()
    return (
        days_seen.join(get_death_dates(links), "pat_id")
        .where(col("day") > col("death_date"))
        .groupBy("pat_id", "death_date")
        .agg(
            F.sum("count").alias("encounter_count"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
        .withColumn("days_after", midnights_crossed("death_date", "last_seen"))
    )


def count_registry_overlap(
    manifest: DataFrame, patients: DataFrame, id_registry: DataFrame
) -> DataFrame:
    """Count the patients in each combination of registries, and those with a death match."""
    matched = link_deaths(manifest, patients, id_registry).select(
        "pat_id", lit(True).alias("matched")
    )
    return (
        union_all([union_registry_ids(patients, id_registry), matched])
        .where(col("pat_id").isNotNull())
        .groupBy("pat_id")
        .agg(*membership_aggregates(), bool_or("matched").alias("matched"))
        .groupBy(*MEMBERSHIP_COLUMNS)
        .agg(
            count("*").alias("patient_count"),
            count_if("matched").alias("death_match_count"),
        )
        .withColumn(
            "death_match_share", col("death_match_count") / col("patient_count")
        )
    )


def find_unknown_vital_status(
    links: DataFrame,
    patients: DataFrame,
    id_registry: DataFrame,
    encounters: DataFrame,
    alive_after: date,
) -> DataFrame:
    """List the registry members to send to the next death index search, which is paid per record.

    They have no usable date of death and were not seen after ``alive_after``. The search for each
    needs to go back only to ``last_seen``, which is null for those who were never seen.
    """
    evidence = [
        union_registry_ids(patients, id_registry),
        get_death_dates(links),
        _get_attendance_days(encounters).select("pat_id", "day"),
    ]
    return (
        union_all(evidence)
        .where(col("pat_id").isNotNull())
        .groupBy("pat_id")
        .agg(
            *membership_aggregates(),
            F.max("day").alias("last_seen"),
            F.min("death_date").alias("died")
        )
        .where(col("in_sud").isNotNull() & col("died").isNull())
        .where(col("last_seen").isNull() | (col("last_seen") <= alive_after))
        .drop("died")
    )


def _get_attendance_days(encounters: DataFrame) -> DataFrame:
    """The ``day`` of each encounter at which the patient attended or was roomed."""
    present = is_completed() | col("hosp_admsn_time").isNotNull()
    day = to_date("contact_date").alias("day")
    return current_encounters(encounters, "pat_id", day, where=present)
