"""Ingest deliveries of CSV or JSON files into the sales database.

A delivery is a folder with one subfolder of files per table. Valid records are appended to the
typed tables and malformed records to quarantine tables, so every input record is accounted for.
"""

from functools import partial, reduce
from hashlib import blake2b
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, length, lit, zeroifnull
from pyspark.sql.types import DecimalType, StringType

from martkit.functions.money import sum_or_zero
from martkit.operators.grouping import union_all
from martkit.session import run_concurrently
from martkit.sources.files import CORRUPT_RECORD_COLUMN, FileFormat
from martkit.sources.folders import Folder
from martkit.sources.inputs import Source, read_table
from martkit.sources.schemas import SALES_SCHEMAS, TEXT, schema_of
from martkit.sources.split_csv import SplittableCsvReader
from martkit.sources.tables import Database, Table, split_and_append
from martkit.streaming.running import start_batches

QUARANTINE_SCHEMA = schema_of(tabla=TEXT, archivo=TEXT, **{CORRUPT_RECORD_COLUMN: TEXT})


def ingest_delivery(
    spark: SparkSession,
    delivery: str,
    location: str,
    *,
    file_format: str = "csv",
    encoding: str = "UTF-8",
    separator: str = ",",
    line_end: str = "\n",
    split_files: bool = False,
) -> DataFrame:
    """Load a delivery of CSV or JSON files into the sales database, quarantining malformed records.

    Files are tracked by path and must not change once delivered. Rerunning a delivery, including
    after a failure, ingests only new files. Tables without a subfolder are skipped. See
    ``FileFormat`` for the format options. Set ``split_files`` for a few very large CSV files, so
    that ``SplittableCsvReader`` splits each across tasks.

    Returns the database's ``ingestion_report``.
    """
    folder = Folder(spark, delivery)
    table_names = [name for name in SALES_SCHEMAS if (folder / name).exists()]
    if not table_names:
        raise FileNotFoundError(f"{folder.uri} has no folder named like a sales table")
    layout = FileFormat(file_format, encoding, separator, line_end)
    reader = SplittableCsvReader(layout) if split_files else layout
    database = Database(spark, location)
    run_concurrently(
        spark, partial(_ingest_table, database, folder, reader), table_names
    )
    return ingestion_report(database)


def write_delivery(
    spark: SparkSession, source: Source, delivery: str, layout: FileFormat
) -> None:
    """Write the nine sales tables as a delivery that round-trips through ``ingest_delivery``."""

    def write_table(name: str) -> None:
        layout.write(read_table(spark, source, name), f"{delivery}/{name}")

    run_concurrently(spark, write_table, SALES_SCHEMAS)


def read_quarantined_records(database: Database) -> DataFrame:
    """Return all quarantined records: table (``tabla``), file (``archivo``) and text (``registro``)."""
    return union_all(quarantine_table(database, name).read() for name in SALES_SCHEMAS)


def ingestion_report(database: Database) -> DataFrame:
    """Return accepted (``aceptadas``) and rejected (``rechazadas``) record counts per ``tabla``.

    Also includes control totals over all columns of the accepted rows, for reconciliation with the
    upstream system: ``nulos`` counts nulls, ``caracteres`` counts code points in string columns,
    and ``suma`` sums the decimal columns.
    """

    def compute_table_metrics(name: str) -> DataFrame:
        schema = SALES_SCHEMAS[name]

        def sum_over_columns(data_type: type, metric_fn) -> Column:
            columns = [
                field.name for field in schema if isinstance(field.dataType, data_type)
            ]
            return sum_or_zero(
                reduce(add, (zeroifnull(metric_fn(c)) for c in columns), lit(0))
            )

        accepted_metrics = (
            database.table(name, schema)
            .read()
            .select(
                count("*").alias("aceptadas"),
                sum_over_columns(
                    object, lambda column: isnull(column).cast("int")
                ).alias("nulos"),
                sum_over_columns(StringType, length).alias("caracteres"),
                sum_over_columns(DecimalType, col).cast("decimal(38,4)").alias("suma"),
            )
        )
        rejected_metrics = (
            quarantine_table(database, name)
            .read()
            .select(count("*").alias("rechazadas"))
        )
        metrics = accepted_metrics.unionByName(
            rejected_metrics, allowMissingColumns=True
        )
        return metrics.withColumn("tabla", lit(name))

    metric_columns = ["aceptadas", "rechazadas", "nulos", "caracteres", "suma"]
    table_metrics = union_all(
        run_concurrently(database.spark, compute_table_metrics, SALES_SCHEMAS)
    )
    return table_metrics.groupBy("tabla").agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )


def quarantine_table(database: Database, name: str) -> Table:
    """Return a table's quarantine table. Each has its own so that tables can load concurrently."""
    return database.table(f"{name}_cuarentena", QUARANTINE_SCHEMA)


def _ingest_table(
    database: Database,
    delivery: Folder,
    reader: FileFormat | SplittableCsvReader,
    name: str,
) -> None:
    table = database.table(name, SALES_SCHEMAS[name])
    quarantine = quarantine_table(database, name)
    is_valid = col(CORRUPT_RECORD_COLUMN).isNull()
    reads_raw_lines = isinstance(reader, SplittableCsvReader)

    def process_batch(batch: DataFrame, tag: str) -> None:
        parsed = reader.records(batch, table.schema) if reads_raw_lines else batch
        records = parsed.withColumn("tabla", lit(name))
        split_and_append(records, is_valid, table, quarantine, tag=tag)

    if reads_raw_lines:
        stream = reader.stream_lines(database.spark, (delivery / name).uri)
    else:
        stream = reader.read_stream(database.spark, (delivery / name).uri, table.schema)
        stream = stream.withColumn("archivo", col("_metadata.file_path"))
    job_name = (
        f"ingest_{name}_{blake2b(delivery.uri.encode(), digest_size=8).hexdigest()}"
    )
    start_batches(stream, process_batch, database, job_name, None).awaitTermination()
