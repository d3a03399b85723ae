"""A stored table of every encounter's current state, partitioned by year and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructField, StructType

from wardmill.clinical.events import current_encounters
from wardmill.functions.clock import calendar_year
from wardmill.session import cached
from wardmill.sources.schemas import INTEGER, SCHEMAS
from wardmill.sources.stored_table import StoredTable

SCHEMA = StructType([*SCHEMAS["encounters"], StructField("year", INTEGER)])
_ID_COLUMN = "pat_enc_csn_id"
MAIN_COLUMNS = (
    _ID_COLUMN,
    "pat_id",
    "year",
    "contact_date",
    "department_name",
    "appt_time",
    "appt_status_nm",
    "inp_adm_date",
    "hosp_disch_time",
    "tot_chgs",
    "loaded_at",
)


def get_encounter_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the current-state encounter table at ``path``."""
    return StoredTable(spark, path, SCHEMA, "year", month_of="contact_date")


def upsert_encounters(table: StoredTable, batch: DataFrame) -> None:
    """Insert new encounters and update those that have a newer state in the batch.

    Change detection reads only IDs and dates, and only within the batch's ID range. Only the month
    partitions that gain or lose a row are rewritten. Batches may arrive out of order or be
    replayed. The initial load skips change detection and reads the batch only once.
    """
    latest = _get_latest_states(batch)
    if table.is_new():
        table.merge(remove=latest.limit(0), add=latest)
        return
    min_id, max_id = batch.agg(F.min(_ID_COLUMN), F.max(_ID_COLUMN)).first()
    existing = (
        table.read_for_update()
        .where(col(_ID_COLUMN).between(min_id, max_id))
        .select(_ID_COLUMN, struct("loaded_at", "year", "contact_date").alias("stored"))
    )
    needs_upsert = col("stored").isNull() | (col("loaded_at") > col("stored.loaded_at"))
    with cached(
        latest.join(existing, _ID_COLUMN, "left").where(needs_upsert)
    ) as upserts:
        updates = upserts.where(col("stored").isNotNull())
        # Cache the keys separately so Spark knows their size. If they are small enough to
        # broadcast, it removes the old rows without shuffling the stored month partitions.
        with cached(
            updates.select(_ID_COLUMN, "stored.year", "stored.contact_date")
        ) as keys:
            table.merge(remove=keys, add=upserts)


def _get_latest_states(encounters: DataFrame) -> DataFrame:
    columns = [name for name in SCHEMAS["encounters"].names if name != _ID_COLUMN]
    return current_encounters(
        encounters, *columns, calendar_year("contact_date").alias("year")
    )
