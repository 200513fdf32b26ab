"""Diagnose quarantined records and reprocess those that a repair rule can fix.

Each record is parsed twice: with every field as a string, and with the table's schema. If the first
parse fails, the record is structurally malformed and must be fixed upstream. Otherwise, its type
mismatches (the ``misfits`` column) are the fields with a string value but a null typed value.

Repaired records are first written to the table's repair log, then appended to the table, and
finally removed from quarantine. A run that finds logged records still in quarantine completes the
remaining steps, so a failure at any point causes no data loss or duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    forall,
    inline_outer,
    lit,
    min_by,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from martkit.mart.ingestion import ingestion_report, quarantine_table
from martkit.operators.grouping import prepare_for_skew_join, union_all
from martkit.session import run_concurrently
from martkit.sources.files import CORRUPT_RECORD_COLUMN, FileFormat
from martkit.sources.schemas import BIGINT, SALES_SCHEMAS, TEXT, schema_of
from martkit.sources.tables import Database, Table

BROKEN, MISFIT = "estructura", "valor"

# Safe as a join key: each file is ingested once and in full, and identical raw records in it are
# always handled the same way.
_RAW_RECORD_COLUMNS = ["archivo", CORRUPT_RECORD_COLUMN]


def diagnose_quarantine(
    spark: SparkSession,
    location: str,
    *,
    file_format: str = "csv",
    separator: str = ",",
) -> DataFrame:
    """Count a sales database's quarantined records by rejection reason.

    Returns one row per ``tabla``, ``motivo`` and ``columna``. For the reason ``valor``,
    ``registros`` counts the records with a type mismatch in that column, and ``ejemplo`` is the
    most frequent invalid value (the smallest in a tie). A record counts once per mismatched field.
    The reason ``estructura`` has no column or example: those records are truncated, have extra
    fields, or use a different format.
    """
    database = Database(spark, location)
    layout = FileFormat(file_format, separator=separator)

    def get_parse_errors(name: str) -> DataFrame:
        records = _parse_records(
            quarantine_table(database, name).read(), layout, SALES_SCHEMAS[name]
        )
        return records.select("tabla", inline_outer("misfits"))

    reason = when(col("columna").isNull(), BROKEN).otherwise(MISFIT)
    most_frequent_value = min_by("texto", struct(-col("count"), "texto"))
    return (
        union_all(run_concurrently(spark, get_parse_errors, SALES_SCHEMAS))
        .groupBy("tabla", "columna", "texto")
        .count()
        .groupBy("tabla", reason.alias("motivo"), "columna")
        .agg(F.sum("count").alias("registros"), most_frequent_value.alias("ejemplo"))
    )


def repair_quarantine(
    spark: SparkSession,
    location: str,
    *,
    file_format: str = "csv",
    separator: str = ",",
    null_texts: Sequence[str] = (),
    time_patterns: Sequence[str] = (),
) -> DataFrame:
    """Apply repair rules to quarantined records and move the repaired ones into their tables.

    An invalid value listed in ``null_texts``, such as ``n/d``, becomes null. Dates and timestamps
    are parsed with the first matching pattern in ``time_patterns``, such as ``dd/MM/yyyy``. Valid
    values and string columns never change, and a record stays quarantined unless all its type
    mismatches are fixed. Safe to rerun with the same or different rules, but not during ingestion.

    Returns the ``ingestion_report`` with the cumulative count of repaired records, ``reparadas``.
    """
    database = Database(spark, location)
    layout = FileFormat(file_format, separator=separator)

    def repair_table(name: str) -> DataFrame:
        quarantine = quarantine_table(database, name)
        repair_log = get_repair_log_table(database, name)
        repair_id = _resume_last_repair(database, name) + 1
        if quarantine.is_loaded() and not quarantine.read().isEmpty():
            records = _parse_records(quarantine.read(), layout, SALES_SCHEMAS[name])
            repaired_records = _apply_repair_rules(
                records, layout, null_texts, time_patterns
            )
            if not repaired_records.isEmpty():
                repair_log.append(
                    repaired_records.withColumn(
                        "reparacion", lit(repair_id).cast("bigint")
                    )
                )
                _resume_last_repair(database, name, just_logged=True)
        return repair_log.read().select(
            lit(name).alias("tabla"), count("*").alias("reparadas")
        )

    repair_counts = union_all(run_concurrently(spark, repair_table, SALES_SCHEMAS))
    return ingestion_report(database).join(repair_counts, "tabla")


def get_repair_log_table(database: Database, name: str) -> Table:
    """Return a table's repair log: each repaired row with its source file, raw text and repair ID."""
    lineage_schema = schema_of(
        archivo=TEXT, **{CORRUPT_RECORD_COLUMN: TEXT}, reparacion=BIGINT
    )
    return database.table(
        f"{name}_reparaciones", StructType([*SALES_SCHEMAS[name], *lineage_schema])
    )


def _parse_records(
    records: DataFrame, layout: FileFormat, schema: StructType
) -> DataFrame:
    """Add ``typed`` values and type mismatches (``misfits``, null if structurally malformed)."""
    string_schema = schema_of(**dict.fromkeys(schema.names, TEXT))
    raw_values = col("texts")
    typed_values = col("typed")
    type_mismatches = (
        when(
            raw_values[name].isNotNull() & typed_values[name].isNull(),
            struct(lit(name).alias("columna"), raw_values[name].alias("texto")),
        )
        for name in schema.names
    )
    parsed_columns = {
        "texts": layout.parse(CORRUPT_RECORD_COLUMN, string_schema),
        "typed": layout.parse(CORRUPT_RECORD_COLUMN, schema),
    }
    return records.withColumns(parsed_columns).withColumn(
        "misfits",
        when(
            raw_values[CORRUPT_RECORD_COLUMN].isNull(),
            array_compact(array(*type_mismatches)),
        ),
    )


def _apply_repair_rules(
    parsed_records: DataFrame,
    layout: FileFormat,
    null_texts: Sequence[str],
    time_patterns: Sequence[str],
) -> DataFrame:
    """Return the typed values, source file and raw text of records the rules can fully repair."""
    schema = StructType(parsed_records.schema["typed"].dataType.fields[:-1])
    fallback_columns = {
        f"typed_{i}": layout.parse(CORRUPT_RECORD_COLUMN, schema, pattern)
        for i, pattern in enumerate(time_patterns)
    }
    values = {
        name: coalesce(
            *(
                col(parsed_column)[name]
                for parsed_column in ("typed", *fallback_columns)
            )
        )
        for name in schema.names
    }
    non_null_columns = array(
        *(when(value.isNotNull(), name) for name, value in values.items())
    )

    def is_repaired(mismatch: Column) -> Column:
        return mismatch["texto"].isin(*null_texts) | array_contains(
            non_null_columns, mismatch["columna"]
        )

    return (
        parsed_records.withColumns(fallback_columns)
        .where((size("misfits") > 0) & forall("misfits", is_repaired))
        .select(
            *(value.alias(name) for name, value in values.items()), *_RAW_RECORD_COLUMNS
        )
    )


def _resume_last_repair(
    database: Database, name: str, *, just_logged: bool = False
) -> int:
    """Complete any pending steps of the last logged repair and return its ID, or 0 if there is none.

    Set ``just_logged`` when the repair is known to be incomplete, to skip the join that checks this.
    """
    quarantine = quarantine_table(database, name)
    repair_log = get_repair_log_table(database, name)
    if not repair_log.is_loaded():
        return 0
    repair_id = repair_log.read().agg(F.max("reparacion")).first()[0]
    repaired_records = repair_log.read().where(col("reparacion") == repair_id)
    repaired_keys = prepare_for_skew_join(
        repaired_records.select(*_RAW_RECORD_COLUMNS).distinct()
    )
    quarantined = quarantine.read()
    if (
        just_logged
        or not quarantined.join(
            repaired_keys, _RAW_RECORD_COLUMNS, "left_semi"
        ).isEmpty()
    ):
        table = database.table(name, SALES_SCHEMAS[name])
        table.append(
            repaired_records.select(*table.schema.names), tag=f"repair_{repair_id}"
        )
        quarantine.compact(
            quarantined.join(repaired_keys, _RAW_RECORD_COLUMNS, "left_anti")
        )
    return repair_id
