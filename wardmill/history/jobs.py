"""Jobs that merge a directory of input batches into a table stored in ``output_dir``.

The input may be a full or an incremental load. The first run creates the table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardmill.history import bridge, encounters
from wardmill.history.treatment_mart import IncrementalMart
from wardmill.marts.treatment import RAW_INPUTS
from wardmill.session import output_folder
from wardmill.settings import RUN_DATE
from wardmill.sources.parquet import read_table, read_tables


def encounter_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming encounters into the current-state table and return its main columns."""
    table = encounters.get_encounter_table(
        spark, output_folder(spark, output_dir, "encounters")
    )
    encounters.upsert_encounters(table, read_table(spark, data_dir, "encounters"))
    return table.read().select(*encounters.MAIN_COLUMNS)


def bridge_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge newer bridge enrollment snapshots into the stored history and return it."""
    table = bridge.get_history_table(
        spark, output_folder(spark, output_dir, "bridge_history")
    )
    bridge.merge_snapshots(table, read_table(spark, data_dir, "bridge_snapshots"))
    return table.read()


def treatment_mart_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Merge a batch into the stored treatment mart and return the changed rows.

    The patients and bridge enrollment tables in ``data_dir`` must be full snapshots.
    """
    mart = IncrementalMart(
        spark, output_folder(spark, output_dir, "incremental_treatment_mart")
    )
    return mart.update(*read_tables(spark, data_dir, *RAW_INPUTS), run_date)
