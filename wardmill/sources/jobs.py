"""Import jobs that read from a directory of upstream tables."""

from pyspark.sql import DataFrame, SparkSession

from wardmill.session import output_folder
from wardmill.sources.parquet import read_table
from wardmill.sources.visit_files import import_visit_lines


def visit_files_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the delivered visit files into typed records and quarantine malformed lines."""
    lines = read_table(spark, data_dir, "visit_file_lines")
    return import_visit_lines(lines, output_folder(spark, output_dir, "visit_files"))
