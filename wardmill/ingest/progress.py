"""Persistent checkpoints for resumable backfills."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from wardmill.sources.folders import Folder

_COMPLETE_MARKER = "complete"


def _get_latest_backfill_id(spark: SparkSession, path: str) -> int:
    return max(
        (int(name) for name in Folder(spark, path).names() if name.isdigit()), default=0
    )


class BackfillCheckpoint:
    """A numbered directory with one marker file per completed table or batch of years.

    If the latest backfill never completed and ``resume`` is set, its checkpoint is reused.
    Otherwise a new, empty checkpoint is created.
    """

    def __init__(self, spark: SparkSession, path: str, resume: bool = True):
        latest = _get_latest_backfill_id(spark, path)
        incomplete = latest > 0 and not Folder(spark, f"{path}/{latest}").holds(
            _COMPLETE_MARKER
        )
        self._markers = Folder(
            spark, f"{path}/{latest if incomplete and resume else latest + 1}"
        )
        if not self._markers.exists():
            self._markers.add_file("begun")

    def has_table(self, table: str) -> bool:
        """Return whether a full-load table is marked complete."""
        return self._markers.holds(table)

    def years_of(self, table: str) -> set[int]:
        """Return the completed years of a table that is ingested by year."""
        names = [name for name in self._markers.names() if name.startswith(f"{table}.")]
        return {
            int(year)
            for name in names
            for year in self._markers.read_text(name).split()
        }

    def add_table(self, table: str) -> None:
        """Mark a full-load table as complete."""
        self._markers.add_file(table)

    def add_years(self, table: str, years: Iterable[int]) -> None:
        """Mark the given years of a table as complete."""
        years = sorted(years)
        self._markers.add_file(
            f"{table}.{years[0]}-{years[-1]}", " ".join(map(str, years))
        )

    def complete(self) -> None:
        """Mark the backfill as complete, so that the next one starts from the beginning."""
        self._markers.add_file(_COMPLETE_MARKER)
