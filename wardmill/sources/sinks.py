"""Full-table and partition-level writes of Snappy-compressed Parquet."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wardmill.sources.folders import Folder

# Spark's placeholder for null values in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Marker file indicating that a write completed, even if it produced no rows.
SUCCESS_MARKER = "_SUCCESS"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with all columns, including the partition column, in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_stored_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like :func:`read_stored`, but return an empty DataFrame if the path does not exist."""
    if Folder(spark, path).exists():
        return read_stored(spark, path, schema)
    return empty_table(spark, schema)


def replace_table(
    rows: DataFrame, path: str, partition: str | None = None, gather: bool = True
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back.

    Set ``gather=False`` to skip the shuffle if rows are already clustered by the partition column.
    """
    replace_files(rows, path, [partition] if partition else [], gather)
    return read_stored(rows.sparkSession, path, rows.schema)


def replace_files(
    rows: DataFrame, path: str, partition_by: Sequence[str], gather: bool = True
) -> None:
    """Overwrite a table, preserving the existing data if computing ``rows`` fails.

    Spark's overwrite clears the target before computing any rows. For an existing table, new files
    are therefore staged in a hidden sibling directory and moved in once the target is cleared.
    """
    spark = rows.sparkSession
    table_dir = Folder(spark, path)
    if not table_dir.exists():
        overwrite(rows, path, partition_by, gather)
        return
    parent, _, name = table_dir.qualified_path.rpartition("/")
    staging_path = f"{parent}/_{name}-{uuid.uuid4().hex}"
    staging_dir = Folder(spark, staging_path)
    try:
        overwrite(rows, staging_path, partition_by, gather)
    except Exception:
        staging_dir.discard()
        raise
    # Clear the target with an empty partitioned write, which produces no data files.
    overwrite(spark.range(0).withColumn("none", lit(0)), path, ["none"], gather=False)
    for entry in staging_dir.data_names():
        staging_dir.move(entry, f"{table_dir.qualified_path}/{entry}")
    staging_dir.discard()
    spark.catalog.refreshByPath(path)


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition: str,
    values: Iterable[object],
    gather: bool = True,
) -> None:
    """Overwrite the partitions for ``values`` with ``rows``, which must all belong to them.

    Target partitions change only after all rows are written; others are untouched. Spark's dynamic
    overwrite skips partitions that have no new rows or whose directory name differs in case, so any
    target partition that still contains an old file is truncated afterwards.
    """
    spark = rows.sparkSession
    table_dir = Folder(spark, path)
    target_names = {
        f"{partition}={NULL_PARTITION if v is None else v}".lower() for v in values
    }
    paths = [
        f"{path}/{name}" for name in table_dir.names() if name.lower() in target_names
    ]
    old_files = {
        partition_dir: Folder(spark, partition_dir).data_names()[:1]
        for partition_dir in paths
    }
    overwrite(rows, path, [partition], gather, "dynamic")
    for partition_dir, sample_files in old_files.items():
        if any(map(Folder(spark, partition_dir).holds, sample_files)):
            overwrite(empty_table(spark, rows.drop(partition).schema), partition_dir)
    if not table_dir.holds(SUCCESS_MARKER):
        table_dir.write_text(SUCCESS_MARKER, "")


def overwrite(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    gather: bool = True,
    mode: str = "static",
) -> None:
    """Write Parquet using Spark's native overwrite, partitioned by the ``partition_by`` columns."""
    if partition_by and gather:
        # Rebalance to produce well-sized files while still splitting large partitions across tasks.
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.option("partitionOverwriteMode", mode)
    writer.parquet(
        path,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        compression="snappy",
    )
