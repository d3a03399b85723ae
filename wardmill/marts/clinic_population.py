"""Primary-care populations by clinic, race/ethnicity and year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardmill.functions.clock import try_parse_date_sql
from wardmill.operators.subtotals import count_with_subtotals

DIMENSIONS = ("department_name", "raceth", "contact_year")
_CONTACT_YEAR = f"CAST(year({try_parse_date_sql('contact_date')}) AS BIGINT)"


def with_contact_year(denominators: DataFrame) -> DataFrame:
    """Add ``contact_year``, which is null when ``contact_date`` is not a valid date."""
    return denominators.withColumn("contact_year", expr(_CONTACT_YEAR))


def patient_cube_query(denominators: str) -> str:
    """Return the SQL for the published cube over the named denominator table, for use in a view.

    The query counts rows, assuming one row per patient, clinic and year. An extra zero-weight row
    preserves the grand total when the table is empty.
    """
    dimensions = ", ".join(DIMENSIONS)
    return f"""
        WITH cells AS (
            SELECT department_name, raceth, {_CONTACT_YEAR} AS contact_year, count(*) AS weight
            FROM {denominators}
            GROUP BY ALL
            UNION ALL
            SELECT NULL, NULL, NULL, 0
        )
        SELECT {dimensions}, sum(weight) AS unique_patient_count
        FROM cells
        GROUP BY CUBE ({dimensions})
        HAVING sum(weight) > 0 OR grouping_id() = {2 ** len(DIMENSIONS) - 1}
        ORDER BY {", ".join(f"{name} NULLS LAST" for name in DIMENSIONS)}, unique_patient_count
    """


def distinct_patient_cube(denominators: DataFrame) -> DataFrame:
    """Count rows and distinct patients for every subset of the dimensions.

    ``subtotal_id`` is a bitmask that distinguishes subtotals from null dimension values: 4 means
    all clinics, 2 all races and 1 all years.
    """
    return count_with_subtotals(
        with_contact_year(denominators), DIMENSIONS, "pat_id"
    ).select(
        "subtotal_id",
        *DIMENSIONS,
        "row_count",
        col("distinct_count").alias("patient_count"),
    )
