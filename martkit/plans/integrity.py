"""Key, referential integrity and reconciliation checks for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, when, year

from martkit.functions import any_null
from martkit.functions.money import line_amount, zero_if_null, sum_or_zero
from martkit.operators.bags import BagComparison, diff_row_counts
from martkit.operators.foreign_keys import ForeignKey, check_foreign_keys
from martkit.operators.grouping import prepare_for_skew_join, union_all
from martkit.plans.common import filter_dated_headers, deduplicate_headers
from martkit.sources.inputs import Source, read_table, read_tables
from martkit.sources.schemas import (
    CITIES,
    CUSTOMER_TYPES,
    PRIMARY_KEYS,
    LINE_KEY,
    PRODUCT_LINES,
    PURCHASING_SCHEMAS,
    SALE_KEY,
    SALES_SCHEMAS,
    STORES,
    SUPPLIERS,
)

_TABLE_FOREIGN_KEYS = (
    ForeignKey("detadoc", tuple(SALE_KEY), "documento"),
    ForeignKey("cronograma", tuple(SALE_KEY), "documento"),
    ForeignKey("detadoc", ("producto",), "producto"),
    ForeignKey("documento", ("cliente",), "cliente"),
    ForeignKey("documento", ("personal",), "personal"),
    ForeignKey("cliente", ("zona",), "zona"),
    ForeignKey("producto", ("marca",), "marca"),
)
_CODE_LIST_FOREIGN_KEYS = (
    ForeignKey("cliente", ("tipocliente",), CUSTOMER_TYPES, ("valor",)),
    ForeignKey("zona", ("idciudad",), CITIES, ("valor",)),
    ForeignKey("personal", ("idtienda",), STORES, ("valor",)),
    ForeignKey("marca", ("linea",), PRODUCT_LINES, ("valor",)),
    ForeignKey("marca", ("proveedor",), SUPPLIERS, ("valor",)),
)
_PURCHASING_FOREIGN_KEYS = (
    ForeignKey("ordenes_compra", ("personal_id",), "personal_hospital"),
    ForeignKey("detalle_ordenes_compra", ("orden_id",), "ordenes_compra"),
)


def check_input_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Check that primary keys are non-null and that rows sharing a key are exact duplicates.

    All other jobs assume this. ``filas`` is the table's row count and ``copias`` counts exact
    duplicates, which are harmless. ``sin_clave`` counts rows with a null key column, and
    ``claves_en_conflicto`` counts keys with conflicting rows; both should be 0. Sale lines have no
    primary key, so they never count as duplicates or conflicts; for them, ``sin_clave`` counts rows
    with a null in the sale key.
    """
    line_stats = read_table(spark, source, "detadoc").select(
        lit("detadoc").alias("tabla"),
        count("*").alias("filas"),
        lit(0).alias("copias"),
        count_if(any_null(*SALE_KEY)).alias("sin_clave"),
        lit(0).alias("claves_en_conflicto"),
    )
    return union_all(
        [
            *(
                _check_key_uniqueness(name, read_table(spark, source, name))
                for name in PRIMARY_KEYS
            ),
            line_stats,
        ]
    )


def _check_key_uniqueness(table: str, df: DataFrame) -> DataFrame:
    has_null_key = any_null(*PRIMARY_KEYS[table])
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy(*PRIMARY_KEYS[table])
        .agg(F.sum("count").alias("rows"), count("*").alias("variants"))
        .select(
            lit(table).alias("tabla"),
            sum_or_zero("rows").alias("filas"),
            sum_or_zero(col("rows") - col("variants")).alias("copias"),
            sum_or_zero(when(has_null_key, col("rows"))).alias("sin_clave"),
            count_if(~has_null_key & (col("variants") > 1)).alias(
                "claves_en_conflicto"
            ),
        )
    )


def check_sales_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned values for each of the twelve foreign keys in the sales tables."""
    tables = {name: read_table(spark, source, name) for name in SALES_SCHEMAS}
    for foreign_key in _CODE_LIST_FOREIGN_KEYS:
        tables[foreign_key.parent] = tables["multitabla"].where(
            col("tipo") == foreign_key.parent
        )
    results = check_foreign_keys(tables, _TABLE_FOREIGN_KEYS + _CODE_LIST_FOREIGN_KEYS)
    return results.select("relacion", "filas", "nulas", "huerfanas")


def check_purchasing_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders with unknown buyers and lines with unknown orders; report the first such id."""
    tables = {name: read_table(spark, source, name) for name in PURCHASING_SCHEMAS}
    results = check_foreign_keys(tables, _PURCHASING_FOREIGN_KEYS)
    return results.withColumn("primera", col("primera").cast("bigint"))


def reconcile_sale_lines(spark: SparkSession, source: Source) -> DataFrame:
    """List the sale lines that differ from the latest versions loaded into the central database.

    Lines are compared as multisets on all their values, so duplicates count. ``en_origen`` and
    ``en_llegadas`` are the row counts for a combination of values in the source and the target,
    and ``diferencia`` is target minus source. Sales whose lines were each loaded exactly once and
    unchanged are detected by checksum and excluded before the shuffle.
    """
    lines, ingested_lines = read_tables(spark, source, "detadoc", "detadoc_llegadas")
    value_cols = ["producto", "cantidad", "precunit"]
    comparison = BagComparison.of(
        lines.select(*SALE_KEY, *value_cols),
        ingested_lines,
        SALE_KEY,
        serial="nrolinea",
    )
    source_lines, versions = comparison.suspect_rows()
    latest = versions.groupBy(*LINE_KEY).agg(
        max_by(struct(*value_cols), "fechacarga").alias("latest")
    )
    return (
        diff_row_counts(source_lines, latest.select(*SALE_KEY, "latest.*"))
        .withColumnsRenamed({"in_left": "en_origen", "in_right": "en_llegadas"})
        .withColumn("diferencia", col("en_llegadas") - col("en_origen"))
    )


def shared_number_overcount(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the sales overcount caused by joining lines to headers on document number alone.

    Each document type has its own number sequence, so such a join matches both a header's own lines
    (``propias``) and lines of other document types (``ajenas``). The latter are computed as the
    totals per number minus the header's own totals, which avoids the join fan-out.
    """
    headers, lines = read_tables(spark, source, "documento", "detadoc")
    # Make the joins' implied null filter explicit so that both branches reuse one scan and shuffle.
    keyed_lines = lines.where(~any_null(*SALE_KEY))
    sale_totals = keyed_lines.groupBy(*SALE_KEY).agg(
        count("*").alias("own_lines"), sum_or_zero(line_amount()).alias("own_amount")
    )
    totals_by_number = sale_totals.groupBy("documento").agg(
        F.sum("own_lines").alias("all_lines"), F.sum("own_amount").alias("all_amount")
    )
    extra_line_count = col("all_lines") - zero_if_null("own_lines")
    return (
        deduplicate_headers(filter_dated_headers(headers), year("fecha").alias("anual"))
        .join(sale_totals, SALE_KEY, "left")
        .join(prepare_for_skew_join(totals_by_number), "documento")
        .groupBy("anual", "tipodoc")
        .agg(
            sum_or_zero("own_lines").alias("lineas_propias"),
            F.sum(extra_line_count).alias("lineas_ajenas"),
            sum_or_zero("own_amount").alias("venta_propia"),
            F.sum(col("all_amount") - zero_if_null("own_amount")).alias("venta_ajena"),
            count_if(extra_line_count > 0).alias("documentos_afectados"),
        )
    )
