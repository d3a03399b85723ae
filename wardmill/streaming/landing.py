"""Streaming ingestion of encounter files into the landing table."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardmill.functions.clock import calendar_year
from wardmill.operators.groups import max_row_per_key
from wardmill.session import cached
from wardmill.settings import FIRST_YEAR, RUN_DATE
from wardmill.sources.folders import Folder
from wardmill.sources.monthly_log import MonthlyLog, distinct_months
from wardmill.sources.schemas import DATE, INTEGER, SCHEMAS, TEXT, schema_of
from wardmill.sources.sinks import overwrite, read_stored_or_empty
from wardmill.streaming.feeds import StreamingJob

_STATE_KEY = ["pat_enc_csn_id", "loaded_at"]
_KEY_SCHEMA = schema_of(pat_enc_csn_id=INTEGER, loaded_at=DATE, batch=INTEGER)
_PARTITION_SCHEMA = schema_of(area=TEXT, year=INTEGER, batch=INTEGER)
SCHEMA = StructType([*SCHEMAS["encounters"], *_PARTITION_SCHEMA])


@dataclass(frozen=True)
class EncounterLanding(StreamingJob):
    """Append each encounter version once, routed by year to ``area=landed`` or ``area=quarantine``.

    Years from ``first_year`` through the year of ``today`` are landed. ``today`` is evaluated for
    each batch, and future-dated rows are released from quarantine once their year begins. Each
    batch is deduplicated against a key table, reading only the monthly partitions that match its
    load dates. Within a year, each batch writes its own partition, which a retry overwrites.
    """

    first_year: int = FIRST_YEAR
    today: Callable[[], date] = lambda: RUN_DATE

    feeds = ("encounters",)

    def start(self, encounters: DataFrame) -> StreamingQuery:
        return self._launch(encounters.writeStream.foreachBatch(self._apply))

    def result(self) -> DataFrame:
        """Return all versions with ``destination``: ``landed``, ``undated`` or ``out_of_range``."""
        reason = when(col("year").isNull(), "undated").otherwise("out_of_range")
        destination = when(col("area") == "landed", "landed").otherwise(reason)
        return read_stored_or_empty(self.spark, self._path, SCHEMA).withColumn(
            "destination", destination
        )

    def landed(self) -> DataFrame:
        """Return the landed encounter versions."""
        return self.result().where(col("area") == "landed").drop("area", "destination")

    def quarantined(self) -> DataFrame:
        """Return the quarantined encounter versions, with the reason in ``destination``."""
        return self.result().where(col("area") == "quarantine").drop("area")

    @property
    def _path(self) -> str:
        return f"{self.output_dir}/encounters"

    def _apply(self, encounters: DataFrame, batch_id: int) -> None:
        last_year = self._last_year(batch_id)
        key_log = MonthlyLog(
            self.spark, f"{self.output_dir}/keys", _KEY_SCHEMA, "loaded_at"
        )
        seen_keys = key_log.read(distinct_months(encounters, "loaded_at")).where(
            col("batch") < batch_id
        )
        year = calendar_year("contact_date")
        area = when(year.between(self.first_year, last_year), "landed").otherwise(
            "quarantine"
        )
        value_columns = [name for name in encounters.columns if name not in _STATE_KEY]
        new_versions = (
            max_row_per_key(encounters, _STATE_KEY, value_columns)
            .join(seen_keys, _STATE_KEY, "left_anti")
            .withColumns(
                {"area": area, "year": year, "batch": lit(batch_id).cast(INTEGER)}
            )
        )
        with cached(new_versions):
            overwrite(new_versions, self._path, _PARTITION_SCHEMA.names, mode="dynamic")
            key_log.append(new_versions)
        self._release(last_year)

    def _last_year(self, batch_id: int) -> int:
        """Return the current year, persisted so a retry in a new year routes rows the same way."""
        metadata = Folder(self.spark, f"{self.output_dir}/last_year")
        if metadata.holds("batch") and metadata.read_text("batch") == str(batch_id):
            return int(metadata.read_text("year"))
        year = self.today().year
        metadata.write_text("year", str(year))
        metadata.write_text("batch", str(batch_id))
        return year

    def _release(self, last_year: int) -> None:
        valid_years = {f"year={year}" for year in range(self.first_year, last_year + 1)}
        table = Folder(self.spark, self._path)
        for year in valid_years.intersection(
            Folder(self.spark, f"{self._path}/area=quarantine").names()
        ):
            for batch in Folder(
                self.spark, f"{self._path}/area=quarantine/{year}"
            ).data_names():
                table.move(
                    f"area=quarantine/{year}/{batch}", f"area=landed/{year}/{batch}"
                )
