"""Adapters that map a sales database with a different schema to a job source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martkit.sources.schemas import (
    CITIES,
    INPUT_SCHEMAS,
    PRODUCT_LINES,
    STORES,
    SUPPLIERS,
)

# Code lists that some databases store as separate tables: (list ID, code column, name column).
_CODE_LIST_TABLES = {
    "ciudad": (CITIES, "idciudad", "nombre"),
    "tienda": (STORES, "idtienda", "descripcion"),
    "linea": (PRODUCT_LINES, "linea", "descripcion"),
    "proveedor": (SUPPLIERS, "proveedor", "razonsocial"),
}

# Columns that may be missing. The operational reports and dimension loads do not require them.
_OPTIONAL_COLUMNS = {
    "documento": {"personal", "fechacarga"},
    "cliente": {"fechacarga"},
    "cronograma": {"documento", "tipodoc", "nrocuota", "importe", "fevence"},
}


def adapt_source(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Conform tables from a catalog or a relational database to the declared input schemas.

    Names are case-insensitive, values are cast to the declared types, extra columns are dropped
    and missing optional columns are filled with nulls. Separate city, store, product line and
    supplier tables are unioned into ``multitabla``.
    """
    input_tables = {name.lower(): df for name, df in tables.items()}
    source = {
        name: _cast_to_declared_schema(name, input_tables[name])
        for name in INPUT_SCHEMAS
        if name in input_tables
    }
    for name, (list_id, code_col, description_col) in _CODE_LIST_TABLES.items():
        if name in input_tables:
            entries = input_tables[name].select(lit(list_id), code_col, description_col)
            codes = _cast_to_declared_schema(
                "multitabla", entries.toDF(*INPUT_SCHEMAS["multitabla"].names)
            )
            source["multitabla"] = source.get("multitabla", codes.limit(0)).unionByName(
                codes
            )
    return source


def read_catalog_source(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Read the input tables that exist in a catalog database as a source for any job."""
    table_names = [*INPUT_SCHEMAS, *_CODE_LIST_TABLES]
    existing_tables = [
        name for name in table_names if spark.catalog.tableExists(f"{database}.{name}")
    ]
    return adapt_source(
        {name: spark.table(f"{database}.{name}") for name in existing_tables}
    )


def _cast_to_declared_schema(table_name: str, df: DataFrame) -> DataFrame:
    missing_columns = _OPTIONAL_COLUMNS.get(table_name, set()) - {
        name.lower() for name in df.columns
    }
    schema = INPUT_SCHEMAS[table_name]
    columns = [
        col(field.name).cast(field.dataType).alias(field.name) for field in schema
    ]
    return df.withColumns(dict.fromkeys(missing_columns, lit(None))).select(*columns)
