"""End-to-end pipelines over a directory of upstream tables."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardmill.plans.warehouse import Warehouse
from wardmill.session import work_folder
from wardmill.settings import RUN_DATE
from wardmill.sources.parquet import ParquetFolder


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Land all sources, build and test all models, and return counts for the stored tables."""
    database = "registry" if output_dir else f"trial_{uuid.uuid4().hex}"
    warehouse = Warehouse(
        spark, output_dir or work_folder(spark, "warehouse"), database
    )
    warehouse.build(ParquetFolder(data_dir), run_date)
    return warehouse.inventory()


def build_models_from_landed(
    spark: SparkSession,
    root: str,
    run_date: date = RUN_DATE,
    database: str = "registry",
) -> DataFrame:
    """Rebuild and test the models of the warehouse at ``root`` without re-extracting.

    This applies rule changes without adding load to the source systems. Returns failure counts per
    test, and row and populated-value counts per model, which reveal columns missing from the
    landed files.
    """
    warehouse = Warehouse(spark, root, database)
    warehouse.build_models(run_date)
    failures = warehouse.test().report.select(
        "table_name", "column_name", "test_name", "failures"
    )
    return warehouse.completeness().union(failures)
