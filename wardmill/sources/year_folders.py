"""Read landing folders written by other loaders, whose Parquet files have inconsistent schemas."""

import re
from collections import defaultdict
from collections.abc import Collection

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    isnan,
    lit,
    pmod,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)

from wardmill.operators.groups import union_all
from wardmill.session import run_concurrently, work_folder
from wardmill.sources.folders import Folder
from wardmill.sources.schemas import DATE, INTEGER, TIME
from wardmill.sources.sinks import NULL_PARTITION, empty_table, read_stored

_YEAR_FOLDER = re.compile(rf"year=(?:(-?[0-9]+)|{NULL_PARTITION})", re.IGNORECASE)
MAX_CONCURRENT_FOOTER_READS = 16


def read_year_folders(
    spark: SparkSession,
    root: str,
    schema: StructType,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Read the ``year=<y>`` partitions under ``root`` as the ``schema`` columns plus ``year``.

    Columns are matched by name, ignoring case, and cast to the declared types. A column missing
    from a file is null for that file's rows only. The year comes from the partition path even if
    the files have a year column. If ``years`` is given, only those partitions are read.
    """
    if not Folder(spark, root).exists():
        raise FileNotFoundError(root)
    matches = filter(None, map(_YEAR_FOLDER.fullmatch, Folder(spark, root).names()))
    year_by_path = {
        f"{root}/{match[0]}": int(match[1]) if match[1] else None for match in matches
    }
    selected_paths = [
        path for path, year in year_by_path.items() if years is None or year in years
    ]
    parts = [
        (None, empty_table(spark, schema)),
        *_read_by_name(spark, selected_paths, schema),
    ]
    return union_all(
        df.withColumn("year", lit(year_by_path.get(path)).cast(INTEGER))
        for path, df in parts
    )


def read_files_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an unpartitioned folder, matching columns as :func:`read_year_folders` does."""
    parts = [df for _, df in _read_by_name(spark, [path], schema)]
    return union_all([empty_table(spark, schema), *parts])


def _read_by_name(
    spark: SparkSession, paths: list[str], schema: StructType
) -> list[tuple[str, DataFrame]]:
    """Return ``(folder path, DataFrame)`` pairs covering all rows, possibly several per folder.

    Schema merging on the executors is tried first. If types conflict, the footers are read
    individually so that files can be grouped by schema and each group scanned separately.
    """
    if not paths:
        return []
    try:
        merged_schema = spark.read.parquet(*paths, mergeSchema=True).schema
    except (PySparkException, Py4JJavaError):
        return _read_in_groups(spark, paths, schema)
    columns = _cast_columns(merged_schema, schema)
    return [
        (path, spark.read.schema(merged_schema).parquet(path).select(columns))
        for path in paths
    ]


def _read_in_groups(
    spark: SparkSession, paths: list[str], schema: StructType
) -> list[tuple[str, DataFrame]]:
    files = [
        (path, name) for path in paths for name in Folder(spark, path).data_names()
    ]
    folders = {path: Folder(spark, path) for path in paths}
    parquet_schemas = run_concurrently(
        spark,
        lambda file: folders[file[0]].parquet_schema(file[1]),
        files,
        MAX_CONCURRENT_FOOTER_READS,
    )
    files_by_schema = defaultdict(lambda: defaultdict(list))
    for (path, name), parquet_schema in zip(files, parquet_schemas):
        files_by_schema[parquet_schema][path].append(f"{path}/{name}")
    parts = []
    for parquet_schema, by_folder in files_by_schema.items():
        if "TIMESTAMP(NANOS" in parquet_schema:
            parts += [
                (path, _read_nanosecond_files(spark, group, schema))
                for path, group in by_folder.items()
            ]
            continue
        source_schema = spark.read.parquet(next(iter(by_folder.values()))[0]).schema
        reader, columns = spark.read.schema(source_schema), _cast_columns(
            source_schema, schema
        )
        parts += [
            (path, reader.parquet(*group).select(columns))
            for path, group in by_folder.items()
        ]
    return parts


def _read_nanosecond_files(
    spark: SparkSession, files: list[str], schema: StructType
) -> DataFrame:
    """Convert nanosecond-timestamp files in a separate session, as they require ``nanosAsLong``."""
    nanos_session = spark.newSession()
    converted_path = work_folder(spark, "converted")
    nanos_session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    df = nanos_session.read.parquet(*files)
    df.select(_cast_columns(df.schema, schema)).write.parquet(converted_path)
    return read_stored(spark, converted_path, schema)


def _cast_columns(source: StructType, target: StructType) -> list[Column]:
    by_name = {field.name.lower(): field for field in source}
    return [
        _cast_column(by_name.get(field.name), field.dataType).alias(field.name)
        for field in target
    ]


def _cast_column(source_field: StructField | None, target_type: DataType) -> Column:
    if source_field is None:
        return lit(None).cast(target_type)
    value = col(f"`{source_field.name}`")
    source_type = source_field.dataType
    if isinstance(source_type, (FloatType, DoubleType)):
        value = when(~isnan(value), value)
    if target_type in (TIME, DATE):
        if source_type == INTEGER:
            value = _micros_to_timestamp(
                call_function("div", value - pmod(value, 1000), lit(1000))
            )
        elif isinstance(source_type, TimestampType):
            value = _micros_to_timestamp(unix_micros(value))
        elif isinstance(source_type, NumericType):
            # All-null columns are stored as numeric, which Spark casts to date/time only via string.
            value = value.cast("string")
    return value.cast(target_type)


def _micros_to_timestamp(micros: Column) -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01'") + expr("INTERVAL 1 MICROSECOND") * micros
