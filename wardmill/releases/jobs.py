"""Jobs that write tables for release outside the hospital."""

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardmill.ingest.denominators import clinic_denominators
from wardmill.marts import treatment
from wardmill.marts.clinic_population import DIMENSIONS, with_contact_year
from wardmill.releases import pseudonyms, suppression
from wardmill.session import output_folder
from wardmill.settings import RUN_DATE
from wardmill.sources.parquet import read_table, read_tables
from wardmill.sources.sinks import replace_table


def research_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    key: str | None = None,
) -> DataFrame:
    """Export the treatment mart with pseudonyms, shifted dates, capped ages and no free text.

    The study's secret ``key`` defaults to the ``WARDMILL_STUDY_KEY`` environment variable.
    Raises ``ValueError`` if neither is set.
    """
    mart = treatment.build_mart_from_raw(
        *read_tables(spark, data_dir, *treatment.RAW_INPUTS), run_date
    )
    secret = os.environ.get("WARDMILL_STUDY_KEY") if key is None else key
    extract = pseudonyms.research_extract(mart, secret)
    return replace_table(extract, output_folder(spark, output_dir, "research_extract"))


def suppressed_clinic_cube(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_small: int = 10,
) -> DataFrame:
    """Publish the clinic cube with cell suppression, so small identifying counts cannot be derived.

    The ``is_small`` flag is in the returned DataFrame but is dropped from the published table.
    """
    visits = with_contact_year(
        clinic_denominators(read_table(spark, data_dir, "clinic_visits"))
    )
    cube = suppression.suppressed_cube(visits, DIMENSIONS, max_small)
    cube = cube.withColumnRenamed("count", "unique_patient_count")
    # Sort by dimension, because ordering by count would leak the approximate suppressed values.
    published = cube.drop("is_small").orderBy("subtotal_id", *DIMENSIONS)
    replace_table(published, output_folder(spark, output_dir, "suppressed_clinic_cube"))
    return cube
