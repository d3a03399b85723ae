"""Parse tab-delimited visit files using each file's header and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    get,
    left,
    length,
    size,
    split,
    transform,
    when,
)

from wardmill.functions.rules import any_of
from wardmill.functions.text import is_full_match, null_if_missing
from wardmill.operators.groups import union_all
from wardmill.operators.skew import lookup
from wardmill.session import cached
from wardmill.sources.delimited import number_lines
from wardmill.sources.schemas import INTEGER, SCHEMAS
from wardmill.sources.sinks import replace_table

VISIT_SCHEMA = SCHEMAS["clinic_visits"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name``, ``line_no`` and ``line_text``."""
    lines = number_lines(spark.read.text(path, lineSep="\n"))
    return lines.select("file_name", "line_no", col("value").alias("line_text"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line into typed columns, or set its ``reject_reason``.

    The reasons are ``bad_header`` (header missing or lacking a column), ``bad_width`` (field count
    differs from the header) and ``bad_integer`` (malformed integer or missing encounter id).
    Rejected lines keep their raw text and have null data columns. Quotes are treated as literal
    characters, and whitespace is not trimmed.
    """
    text = col("line_text")
    content = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    split_lines = lines.withColumn("cells", split(content, "\t"))
    positions = array(
        *[array_position("cells", name.upper()) for name in VISIT_SCHEMA.names]
    )
    headers = (
        split_lines.where(col("line_no") == 1)
        .select("file_name", size("cells").alias("width"), positions.alias("places"))
        .where(array_min("places") > 0)
    )
    data_lines = split_lines.where((col("line_no") > 1) & ~text.isin("", "\r"))
    ordered_values = transform(
        "places",
        lambda position: null_if_missing(get("cells", position.cast("int") - 1)),
    )
    values = {
        name: col("picked")[index] for index, name in enumerate(VISIT_SCHEMA.names)
    }
    malformed = [
        ~is_full_match(values[field.name], "-?[0-9]{1,18}")
        for field in VISIT_SCHEMA
        if field.dataType == INTEGER
    ]
    reason = (
        when(col("width").isNull(), "bad_header")
        .when(size("cells") != col("width"), "bad_width")
        .when(any_of([values["pat_enc_csn_id"].isNull(), *malformed]), "bad_integer")
    )
    is_valid = col("reject_reason").isNull()
    return (
        lookup(data_lines, headers, "file_name", spread_by=["line_no"])
        .withColumn("picked", ordered_values)
        .withColumn("reject_reason", reason)
        .select(
            "file_name",
            "line_no",
            *[
                when(is_valid, values[f.name].try_cast(f.dataType)).alias(f.name)
                for f in VISIT_SCHEMA
            ],
            "reject_reason",
            when(~is_valid, text).alias("line_text"),
        )
    )


def import_visit_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid lines to ``visits`` and rejects to ``quarantine``; read back and union both."""
    with cached(parse_lines(lines)) as parsed:
        valid = parsed.where(col("reject_reason").isNull()).drop(
            "reject_reason", "line_text"
        )
        rejected = parsed.where(col("reject_reason").isNotNull()).drop(
            *VISIT_SCHEMA.names
        )
        visits = replace_table(valid, f"{output_dir}/visits")
        quarantine = replace_table(rejected, f"{output_dir}/quarantine")
    return union_all([visits, quarantine.drop("line_text")])
