"""Readers for the input tables.

Every job takes a *source*: either a folder that contains ``<table>.parquet`` for each table, or a
mapping from table names to DataFrames, for data stored in a catalog or a database.
"""

from collections.abc import Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from martkit.sources.schemas import INPUT_SCHEMAS, validate_schema

Source = str | PathLike | Mapping[str, DataFrame]


def read_table(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    """Read one input table; files are read with the table's declared schema."""
    if isinstance(source, Mapping):
        return source[table_name]
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        _table_path(source, table_name)
    )


def read_tables(
    spark: SparkSession, source: Source, *table_names: str
) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, source, table_name) for table_name in table_names]


def read_validated_table(
    spark: SparkSession, source: Source, table_name: str
) -> DataFrame:
    """Read one input table after validating its actual schema against the declared schema.

    Applying the declared schema alone would fill missing columns with nulls and ignore extra ones.
    """
    if isinstance(source, Mapping):
        actual_schema = source[table_name].schema
    else:
        actual_schema = spark.read.parquet(_table_path(source, table_name)).schema
    validate_schema(actual_schema, INPUT_SCHEMAS[table_name], table_name)
    return read_table(spark, source, table_name)


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream one table from the Parquet files that arrive in ``folder`` or its subfolders."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _table_path(folder: str | PathLike, table_name: str) -> str:
    return f"{str(folder).rstrip('/')}/{table_name}.parquet"
