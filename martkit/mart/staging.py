"""Stage sales data for downstream consumers as catalog tables or a year-partitioned export."""

from collections.abc import Iterable
from functools import reduce
from operator import add
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from martkit.functions.dates import in_year
from martkit.functions.money import line_amount, sum_or_zero
from martkit.operators.grouping import prepare_for_skew_join, union_all
from martkit.plans.common import (
    filter_dated_headers,
    deduplicate_headers,
    get_latest_customers,
)
from martkit.session import run_concurrently
from martkit.sizing import bounded_tasks
from martkit.sources.folders import Folder, UniqueFolder
from martkit.sources.inputs import Source, read_validated_table, read_table, read_tables
from martkit.sources.schemas import SALE_KEY, SALES_SCHEMAS
from martkit.sources.scratch import materialize, make_unique_path
from martkit.sources.tables import Database, Table


def stage_sales_database(
    spark: SparkSession, source: Source, *, location: str | None = None
) -> DataFrame:
    """Copy the nine sales tables into a catalog database and return a data profile of each.

    Every input is validated against its declared schema before anything is written. Rerunning
    overwrites the staged tables. Other jobs can read them through ``read_catalog_source``.
    """
    # Counting distinct rows builds a hash table of all rows in a task, so limit the task size.
    with bounded_tasks(*read_tables(spark, source, *SALES_SCHEMAS)):
        tables = stage_tables(
            Database.open(spark, location, "ventas"), source, SALES_SCHEMAS
        )
        profiles = (
            _profile_table(table.name, spark.table(table.qualified_name))
            for table in tables
        )
        return materialize(union_all(profiles))


def stage_tables(
    database: Database, source: Source, table_names: Iterable[str]
) -> list[Table]:
    """Validate the schemas of the given sales tables and overwrite their copies in ``database``."""
    inputs = {
        name: read_validated_table(database.spark, source, name) for name in table_names
    }
    tables = [database.table(name, SALES_SCHEMAS[name]) for name in inputs]
    run_concurrently(
        database.spark, lambda table: table.replace(inputs[table.name]), tables
    )
    return tables


def bucket_sales(
    database: Database, source: Source, buckets: int
) -> dict[str, DataFrame]:
    """Save headers, lines and instalments as new tables bucketed by sale; return them as a source.

    Reports on that source can deduplicate, aggregate lines and join them to headers without a
    shuffle, which offsets the write cost after a few reports. Each bucket is read by one task,
    so avoid bucketing skewed data where a single sale can hold a large share of all lines.
    """
    spark = database.spark
    tables = {name: read_table(spark, source, name) for name in SALES_SCHEMAS}
    for name in ("documento", "detadoc", "cronograma"):
        qualified_name = f"`{database.name}`.{name}_por_venta"
        writer = (
            tables[name].hint("rebalance", buckets, *SALE_KEY).write.format("parquet")
        )
        writer.bucketBy(buckets, *SALE_KEY).sortBy(*SALE_KEY).saveAsTable(
            qualified_name
        )
        tables[name] = spark.table(qualified_name)
    return tables


def export_sales_detail(
    spark: SparkSession,
    source: Source,
    *,
    location: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Export the sales detail as Parquet partitioned by year, then read it back and return it.

    Each line appears once, joined to its header and the customer's latest name. Pass ``year`` to
    overwrite only that partition. A refreshed partition that no longer has rows is dropped.
    Partitions from earlier runs are not deleted but renamed to ``_replaced-*``, which readers ignore.
    """
    headers, lines, products, customers = read_tables(
        spark, source, "documento", "detadoc", "producto", "cliente"
    )
    headers = (
        filter_dated_headers(headers)
        if year is None
        else headers.where(in_year("fecha", year))
    )
    customer_names = prepare_for_skew_join(get_latest_customers(customers, "nombre"))
    sales = deduplicate_headers(headers, "cliente", "fecha").join(
        customer_names, "cliente"
    )
    sales_detail = (
        lines.join(sales, SALE_KEY)
        .join(products, "producto")
        .select(
            F.year("fecha").alias("anual"),
            *SALE_KEY,
            "producto",
            "descripcion",
            "cantidad",
            line_amount().alias("subtotal"),
            col("nombre").alias("cliente"),
            "fecha",
        )
    )
    export_dir = Folder(spark, location or make_unique_path(spark, "detalle_ventas"))
    _replace_year_partitions(
        export_dir, sales_detail, f"anual={'*' if year is None else int(year)}"
    )
    return (
        spark.read.schema(sales_detail.schema)
        .parquet(export_dir.uri)
        .select(*sales_detail.columns)
    )


def _replace_year_partitions(
    export_dir: Folder, df: DataFrame, partition_glob: str
) -> None:
    """Write all rows to a staging directory, then swap in the partitions matching the glob."""
    staging_dir = UniqueFolder(df.sparkSession, export_dir.uri, "_pending-")
    try:
        df.write.parquet(staging_dir.uri, mode="append", partitionBy="anual")
        old_partitions = export_dir.names(partition_glob)
        new_partitions = staging_dir.names(partition_glob)
        for name in sorted({*old_partitions, *new_partitions}):
            backup_dir = (
                export_dir / f"_replaced-{name.partition('=')[2]}-{uuid4().hex}"
            )
            if name in old_partitions:
                (export_dir / name).rename(backup_dir)
            if name in new_partitions:
                (staging_dir / name).rename(export_dir / name)
            backup_dir.remove_if_own()
    finally:
        staging_dir.remove_if_own()


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    """Count a table's rows, distinct rows and null values in a single pass."""
    nulls_per_row = reduce(add, (isnull(column).cast("int") for column in df.columns))
    return (
        df.groupBy(*df.columns)
        .count()
        .select(
            lit(name).alias("tabla"),
            sum_or_zero("count").alias("filas"),
            count("*").alias("filas_distintas"),
            sum_or_zero(col("count") * nulls_per_row).alias("nulos"),
        )
    )
