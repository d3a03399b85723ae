"""Linkage jobs that read from a directory of upstream tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardmill.linkage import crosswalk, deaths, identity
from wardmill.settings import DEATH_INDEX_END
from wardmill.sources.parquet import read_table, read_tables


def patient_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the patient ids and zero-padded MRNs of all three registries."""
    return crosswalk.build_id_crosswalk(
        *read_tables(spark, data_dir, "patients", "id_registry")
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one person id to each group of patient ids linked by shared MRNs.

    This avoids double counting people with duplicate registrations.
    """
    return identity.build_identity_clusters(
        *read_tables(spark, data_dir, "patients", "id_registry")
    )


def death_linkage_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the linkage outcome of every line in the death manifest.

    Use it to find out why a known death is missing from the registry or is linked to several ids.
    """
    return deaths.classify_linkage_outcomes(
        *read_tables(spark, data_dir, *deaths.LINKAGE_INPUTS)
    )


def activity_after_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the death links against later attendance.

    A visit after the date of death suggests a false match to another person's record.
    """
    links = deaths.link_deaths(*read_tables(spark, data_dir, *deaths.LINKAGE_INPUTS))
    return deaths.find_activity_after_death(
        links, read_table(spark, data_dir, "encounters")
    )


def registry_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overlap of the substance use, hepatitis C and HIV registries, with death counts.

    Patients in multiple registries need coordinated care.
    """
    return deaths.count_registry_overlap(
        *read_tables(spark, data_dir, *deaths.LINKAGE_INPUTS)
    )


def death_index_search_list(
    spark: SparkSession, data_dir: str, cutoff_date: date = DEATH_INDEX_END
) -> DataFrame:
    """List the registry members with unknown vital status for the next death index search."""
    manifest, *registries = read_tables(spark, data_dir, *deaths.LINKAGE_INPUTS)
    links = deaths.link_deaths(manifest, *registries)
    encounters = read_table(spark, data_dir, "encounters")
    return deaths.find_unknown_vital_status(links, *registries, encounters, cutoff_date)
