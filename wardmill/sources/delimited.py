"""Strict reader for TSV files with a header. A value of the wrong type fails the job."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from wardmill.functions.text import null_if_missing
from wardmill.operators.timeline import fold_preceding
from wardmill.sources.extract import Extract, Upstream

# Columns that must have a value in every row, by table.
REQUIRED_CELLS = {
    "death_manifest": ("pat_mrn_id",),
    "clinic_visits": ("pat_enc_csn_id",),
}


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Sequence[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read TSV files with a common header, matching columns to ``schema`` by name.

    A value that cannot be cast, or is missing from a ``required`` column, fails the task that reads
    it. Each row is fully validated before it is emitted, so a downstream filter cannot mask an
    invalid value.

    If ``line_no`` is in the schema but not the header, it is set to the row's position in its file.
    ``multi_line`` allows line breaks in quoted values, but makes files non-splittable.
    """
    raw_df = spark.read.csv(
        path,
        sep="\t",
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=multi_line,
    )
    missing = set(schema.names) - {name.lower() for name in raw_df.columns}
    if missing - {"line_no"}:
        raise ValueError(f"The header of {path} lacks {sorted(missing - {'line_no'})}")
    fields = [field for field in schema if field.name not in missing]
    bad_col = coalesce(
        *[when(_is_invalid(field, required), field.name) for field in fields]
    )
    # Omit the value from the error message because it may identify a patient.
    message = concat(
        lit(f"{path} has a cell that is missing or of the wrong type: "), bad_col
    )
    casts = [
        col(f.name) if f.name in missing else _cast_field(f).alias(f.name)
        for f in schema
    ]
    parsed = when(bad_col.isNull(), array(struct(*casts))).otherwise(
        raise_error(message)
    )
    return (number_lines(raw_df) if missing else raw_df).select(inline(parsed))


def number_lines(scan_df: DataFrame) -> DataFrame:
    """Add ``file_name`` and a 1-based ``line_no`` to a text file scan, computed block by block."""
    metadata_df = scan_df.withColumns(
        {
            "file_name": col("_metadata.file_path"),
            "_block": col("_metadata.file_block_start"),
            "_position": monotonically_increasing_id(),
            "line_no": lit(1).cast("long"),
        }
    )
    preceding_counts = fold_preceding(
        metadata_df,
        ["file_name"],
        col("_block"),
        [col("_position")],
        {"line_no": F.sum},
    )
    line_no = coalesce("line_no", lit(0)) + 1
    return preceding_counts.withColumn("line_no", line_no).drop("_block", "_position")


@dataclass(frozen=True)
class TsvOverlayUpstream:
    """A source that reads the tables in ``paths`` from TSV and delegates the rest to ``others``."""

    others: Upstream
    paths: Mapping[str, str]
    multi_line: bool = False

    @property
    def reads_by_year(self) -> bool:
        """Whether the delegate source reads one year per request."""
        return self.others.reads_by_year

    def read(self, spark: SparkSession, extract: Extract) -> DataFrame:
        """Read the requested extract with its declared schema."""
        if extract.table not in self.paths:
            return self.others.read(spark, extract)
        if extract.condition or extract.years:
            raise ValueError(
                f"{extract.table} is landed in parts and cannot come from a file"
            )
        required = REQUIRED_CELLS.get(extract.table, ())
        return read_tsv(
            spark, self.paths[extract.table], extract.schema, required, self.multi_line
        )


def _cast_field(field: StructField) -> Column:
    return null_if_missing(col(field.name)).try_cast(field.dataType)


def _is_invalid(field: StructField, required: Sequence[str]) -> Column:
    expects_value = null_if_missing(col(field.name)).isNotNull() | lit(
        field.name in required
    )
    return expects_value & _cast_field(field).isNull()
