"""Raw table definitions: the source, contents and partitioning of each table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from wardmill.clinical.vocabulary import (
    ALCOHOL_WITHDRAWAL,
    OPIOID_RISK,
    OPIOID_WITHDRAWAL,
)
from wardmill.functions.clock import calendar_year
from wardmill.ingest.denominators import clinic_denominators
from wardmill.linkage.deaths import LINKAGE_INPUTS, link_deaths
from wardmill.sources.extract import Extract, Upstream
from wardmill.sources.schemas import DATE, INTEGER, SCHEMAS, TEXT, cast_to, schema_of


@dataclass(frozen=True)
class CopiedTable:
    """An upstream table that is copied row for row, with ``loaded_at`` set to the run date.

    A table with ``dated_by`` is partitioned by year. If it is also ``yearly``, it is extracted by
    year, so a run can refresh a single year and rows outside the requested years are never loaded.
    """

    name: str
    dated_by: str | None = None
    yearly: bool = False
    condition: str | None = None
    withheld: tuple[str, ...] = ()
    as_dates: tuple[str, ...] = ()
    year_follows: str = "loaded_at"

    @property
    def job(self) -> str:
        """The name of the job that ingests the table."""
        return f"land_{self.name}"

    @property
    def partition(self) -> str | None:
        """The partition column, or ``None`` if the table is unpartitioned."""
        return "year" if self.dated_by else None

    @property
    def schema(self) -> StructType:
        """The schema of the table in the landing zone."""
        source_types = {field.name: field.dataType for field in self.extract().schema}
        columns = {}
        for name, data_type in {**source_types, "loaded_at": DATE}.items():
            columns[name] = DATE if name in self.as_dates else data_type
            if self.dated_by and name == self.year_follows:
                columns["year"] = INTEGER
        return schema_of(**columns)

    def extract(self, years: Sequence[int] | None = None) -> Extract:
        """Build the extract request. ``withheld`` columns are never read from upstream."""
        excluded_columns = (*self.withheld, "loaded_at")
        columns = [
            name for name in SCHEMAS[self.name].names if name not in excluded_columns
        ]
        return Extract(self.name, columns, self.condition, self.dated_by, years)

    def rows(
        self,
        spark: SparkSession,
        upstream: Upstream,
        run_date: date,
        years: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the upstream rows and conform them to the raw table's schema."""
        df = upstream.read(spark, self.extract(years)).withColumn(
            "loaded_at", lit(run_date)
        )
        if self.dated_by:
            df = df.withColumn("year", calendar_year(expr(self.dated_by)))
        return df.select(*cast_to(self.schema))


@dataclass(frozen=True)
class DerivedTable:
    """A table that is computed from full upstream tables during ingestion."""

    name: str
    inputs: tuple[str, ...]
    derive: Callable[..., DataFrame]
    schema: StructType
    yearly = False
    partition = None

    @property
    def job(self) -> str:
        """The name of the job that ingests the table."""
        return self.name

    def rows(
        self, spark: SparkSession, upstream: Upstream, run_date: date
    ) -> DataFrame:
        """Compute the rows to ingest. The inputs are one-off files, so no run date is added."""
        return self.derive(
            *[upstream.read(spark, Extract(name)) for name in self.inputs]
        )


RawTable = CopiedTable | DerivedTable

BRIDGE_ENROLLMENT = CopiedTable("bridge_enrollment")
DIAGNOSES = CopiedTable(
    "diagnoses", dated_by="contact_date", year_follows="pat_enc_csn_id"
)
ENCOUNTERS = CopiedTable(
    "encounters", dated_by="contact_date", yearly=True, year_follows="contact_date"
)
FLOWSHEETS = CopiedTable(
    "flowsheets",
    dated_by="recorded_time",
    yearly=True,
    condition=f"flo_meas_id IN ({OPIOID_RISK}, {OPIOID_WITHDRAWAL}, {ALCOHOL_WITHDRAWAL})",
)
# Medications that a patient was already taking are partitioned by start date, not order time.
MEDICATIONS = CopiedTable(
    "medications",
    dated_by="CASE WHEN start_date < order_inst THEN start_date ELSE order_inst END",
    yearly=True,
    as_dates=("start_date", "end_date"),
)
PATIENTS = CopiedTable("patients", withheld=("pat_mrn_id",))
PROVIDERS = CopiedTable("providers")
DENOMINATORS = DerivedTable(
    "clinic_denominators",
    ("clinic_visits",),
    clinic_denominators,
    schema_of(
        pat_id=TEXT,
        pat_enc_csn_id=INTEGER,
        contact_date=TEXT,
        department_name=TEXT,
        raceth=TEXT,
    ),
)
DEATH_MATCHES = DerivedTable(
    "death_index_linkage",
    LINKAGE_INPUTS,
    link_deaths,
    schema_of(
        pat_id=TEXT, ndi_death_date=TEXT, ndi_exact_match=TEXT, ndi_prob_score=INTEGER
    ),
)

SUBSTANCE_USE_REGISTRY = "substance use registry"
GLOBAL_REGISTRY = "global registry"
DEATH_INDEX = "ndi"

SOURCES: dict[str, tuple[RawTable, ...]] = {
    SUBSTANCE_USE_REGISTRY: (
        BRIDGE_ENROLLMENT,
        DIAGNOSES,
        ENCOUNTERS,
        FLOWSHEETS,
        MEDICATIONS,
        PATIENTS,
    ),
    GLOBAL_REGISTRY: (DENOMINATORS, PROVIDERS),
    DEATH_INDEX: (DEATH_MATCHES,),
}


def get_source_tables(source: str, table: str | None = None) -> list[RawTable]:
    """Return a source's tables, or only the named one. Raise ``ValueError`` for unknown names."""
    if source not in SOURCES:
        raise ValueError(f"Unknown source {source!r}; choose from {list(SOURCES)}")
    matches = [spec for spec in SOURCES[source] if table in (None, spec.name)]
    if not matches:
        valid_names = [spec.name for spec in SOURCES[source]]
        raise ValueError(
            f"Unknown table {table!r} of {source!r}; choose from {valid_names}"
        )
    return matches
