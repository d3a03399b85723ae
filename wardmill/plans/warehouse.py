"""Warehouse pipeline: ingest sources, build models and run data tests, together or separately."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, get, lit, posexplode, when

from wardmill.ingest.landing import LandingZone
from wardmill.ingest.tables import SOURCES, RawTable
from wardmill.marts.clinic_population import patient_cube_query
from wardmill.marts.treatment import treatment_mart
from wardmill.operators.groups import union_all
from wardmill.quality.data_tests import (
    REGISTRY_TESTS,
    Verdict,
    failure_report,
    save_report,
)
from wardmill.session import run_concurrently
from wardmill.sources.catalog import Catalog
from wardmill.sources.extract import Upstream
from wardmill.sources.sinks import replace_table
from wardmill.staging import models

log = logging.getLogger(__name__)


class BuildFailed(RuntimeError):
    """Raised when some relations fail to build. Relations independent of them are still built."""

    def __init__(self, errors: dict[str, Exception], skipped: list[str]):
        super().__init__(
            f"Failed: {sorted(errors)}; not built for that reason: {sorted(skipped)}"
        )
        self.errors = errors
        self.skipped = skipped


@dataclass(frozen=True)
class Relation:
    """A table or view in the build graph.

    ``make`` takes one DataFrame per entry in ``inputs``, stores the result and returns a DataFrame
    that reads it back.
    """

    name: str
    kind: str
    make: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ()


@dataclass
class Warehouse:
    """Manages raw tables in ``<root>/raw``, models in ``<root>/models`` and the data test report.

    Each relation is registered in the catalog ``database`` under its job name, and starts building
    as soon as its inputs are ready. If a relation fails, only its dependents are skipped, and
    :class:`BuildFailed` is raised at the end of the build.
    """

    spark: SparkSession
    root: str
    database: str = "registry"
    built: dict[str, tuple[Relation, DataFrame]] = field(
        default_factory=dict, init=False
    )

    def build(
        self,
        upstream: Upstream,
        run_date: date,
        current_year_only: bool = False,
        years_per_write: int | None = None,
    ) -> Verdict:
        """Ingest all sources, rebuild all models from the raw tables and run the data tests.

        Existing or partial output is overwritten. Data test failures are reported in the returned
        result and do not fail the build.
        """
        zone = LandingZone(self.spark, self._zone.root, years_per_write=years_per_write)
        ingest = partial(
            zone.ingest,
            run_date=run_date,
            current_year_only=current_year_only,
            resume=False,
        )

        def ingest_table(source: str, table: RawTable) -> DataFrame:
            ingest(upstream, source, table.name)
            is_incremental = current_year_only and table.yearly
            return (zone.read if is_incremental else zone.read_own)(source, table.name)

        failure = self._run(ingest_table, run_date)
        tables = {
            name.removeprefix("land_"): df for name, (_, df) in self.built.items()
        }
        check_result = self._test(tables)
        if failure:
            raise failure
        return check_result

    def build_models(self, run_date: date) -> None:
        """Rebuild all models from the existing raw tables, including externally written ones.

        Raw files are not modified.
        """
        if failure := self._run(
            lambda source, raw: self._zone.read(source, raw.name), run_date
        ):
            raise failure

    def test(self) -> Verdict:
        """Run the data tests on the stored tables, all of which must exist, and save the report."""
        sources = {
            table.name: source for source, tables in SOURCES.items() for table in tables
        }

        def read(name: str) -> DataFrame:
            if name in sources:
                return self._zone.read(sources[name], name)
            return self.spark.read.parquet(f"{self.root}/models/{name}")

        return self._test(
            {name: read(name) for name in {test.table for test in REGISTRY_TESTS}}
        )

    def inventory(self) -> DataFrame:
        """Return row and distinct patient counts for each relation in the last build."""
        count_dfs = []
        for relation, df in self.built.values():
            patient_count = (
                count_distinct("pat_id") if "pat_id" in df.columns else lit(None)
            )
            count_dfs.append(
                df.agg(
                    lit(relation.name).alias("relation_name"),
                    lit(relation.kind).alias("kind"),
                    count("*").alias("row_count"),
                    patient_count.cast("long").alias("patient_count"),
                )
            )
        return union_all(count_dfs)

    def completeness(self) -> DataFrame:
        """Return the row count and per-column non-null counts for each model in the last build."""

        def profile_model(name: str, df: DataFrame) -> DataFrame:
            counts = df.selectExpr(
                f"array(count(*), count({'), count('.join(df.columns)}))"
            )
            column_name = get(lit(df.columns), col("place") - 1)
            return (
                counts.toDF("all")
                .select(posexplode("all").alias("place", "amount"))
                .select(
                    lit(name).alias("table_name"),
                    column_name.alias("column_name"),
                    when(column_name.isNull(), "rows")
                    .otherwise("filled")
                    .alias("measure"),
                    "amount",
                )
            )

        built_models = [
            pair for pair in self.built.values() if pair[0].kind != "landed"
        ]
        return union_all(
            profile_model(relation.name, df) for relation, df in built_models
        )

    @property
    def _zone(self) -> LandingZone:
        return LandingZone(self.spark, f"{self.root}/raw")

    def _run(
        self, fetch: Callable[[str, RawTable], DataFrame], day: date
    ) -> BuildFailed | None:
        catalog = Catalog(self.spark, self.database)
        catalog.create(f"{self.root}/models")
        relations = [*self._raw_tables(catalog, fetch), *self._models(catalog, day)]
        done_events = {relation.name: Event() for relation in relations}
        self.built.clear()
        errors: dict[str, Exception] = {}
        skipped: list[str] = []

        def build_relation(relation: Relation) -> None:
            try:
                if all(
                    done_events[name].wait() and name in self.built
                    for name in relation.inputs
                ):
                    df = relation.make(
                        *[self.built[name][1] for name in relation.inputs]
                    )
                    self.built[relation.name] = (relation, df)
                else:
                    skipped.append(relation.name)
            except Exception as error:
                log.exception("Could not build %s", relation.name)
                errors[relation.name] = error
            finally:
                done_events[relation.name].set()

        run_concurrently(self.spark, build_relation, relations, at_once=len(relations))
        if not errors:
            return None
        failure = BuildFailed(errors, skipped)
        failure.__cause__ = next(iter(errors.values()))
        return failure

    def _raw_tables(
        self, catalog: Catalog, fetch: Callable[[str, RawTable], DataFrame]
    ) -> list[Relation]:
        def fetch_and_register(source: str, table: RawTable) -> DataFrame:
            df = fetch(source, table)
            path = self._zone.path(source, table.name)
            catalog.add_table(table.job, path, table.schema, table.partition)
            return df

        return [
            Relation(table.job, "landed", partial(fetch_and_register, source, table))
            for source, tables in SOURCES.items()
            for table in tables
        ]

    def _models(self, catalog: Catalog, run_date: date) -> list[Relation]:
        def table(
            name: str, model: Callable, *inputs: str, by: str | None = None
        ) -> Relation:
            def materialize(*input_dfs: DataFrame) -> DataFrame:
                path = f"{self.root}/models/{name}"
                # Each raw file holds one year, so partitioning the output by year needs no shuffle.
                stored_df = replace_table(model(*input_dfs), path, by, gather=False)
                catalog.add_table(name, path, stored_df.schema, by)
                return stored_df

            return Relation(name, "table", materialize, inputs)

        def view(name: str, build_query: Callable[[str], str], source: str) -> Relation:
            sql = build_query(catalog.qualified(source))
            return Relation(
                name, "view", lambda _: catalog.add_view(name, sql), (source,)
            )

        stage_patients = partial(models.stage_patients, run_date=run_date)
        build_mart = partial(treatment_mart, store_events=True)
        staging_tables = (
            "stage_encounters",
            "stage_medication_orders",
            "stage_patients",
        )
        return [
            table("stage_patients", stage_patients, "land_patients"),
            table(
                "stage_encounters",
                models.stage_encounters,
                "land_encounters",
                by="year",
            ),
            table("stage_diagnoses", models.stage_diagnoses, "land_diagnoses"),
            table(
                "stage_medication_orders",
                models.stage_medication_orders,
                "land_medications",
            ),
            view("clinic_patient_cube", patient_cube_query, "clinic_denominators"),
            table(
                "opioid_treatment_mart",
                build_mart,
                *staging_tables,
                "land_bridge_enrollment",
            ),
        ]

    def _test(self, tables: dict[str, DataFrame]) -> Verdict | None:
        tests = [test for test in REGISTRY_TESTS if test.table in tables]
        if not tests:
            return None
        return save_report(
            failure_report(tables, tests), f"{self.root}/reports/data_tests"
        )
