"""Operational sales reports.

These use the source tables as is: codes must match exactly, and duplicate headers and customer
versions are all counted. The reports in ``summaries`` deduplicate sales instead.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, month

from martkit.functions.dates import in_quarter, in_year, weekday_name
from martkit.functions.grades import rating_label
from martkit.functions.money import line_amount
from martkit.plans.common import get_code_list, has_credit_balance
from martkit.sources.inputs import Source, read_table, read_tables
from martkit.sources.schemas import CUSTOMER_TYPES, SALE_KEY


def filter_by_amount_band(
    lines: DataFrame, product: str, low: Decimal | int, high: Decimal | int
) -> DataFrame:
    """Add the amount ``montos`` and keep a product's lines with ``low < montos < high``.

    Supports both batch and streaming DataFrames.
    """
    return lines.withColumn("montos", line_amount()).where(
        (col("producto") == product) & (col("montos") > low) & (col("montos") < high)
    )


def lines_in_amount_band(
    spark: SparkSession,
    source: Source,
    *,
    product: str = "PR01",
    low: Decimal | int = Decimal(20_000),
    high: Decimal | int = Decimal(100_000),
) -> DataFrame:
    """List one product's sale lines whose amount is strictly between ``low`` and ``high``."""
    lines = filter_by_amount_band(
        read_table(spark, source, "detadoc"), product, low, high
    )
    return lines.select("cantidad", "documento", "producto", "precunit", "montos")


def customer_purchases_in_months(
    spark: SparkSession,
    source: Source,
    *,
    customer: str = "CL10",
    months: Sequence[int] = (1, 6, 12),
    match_doc_type: bool = False,
) -> DataFrame:
    """List one customer's purchases in the given months of any year, with name and tax ID.

    Unless ``match_doc_type`` is set, the join key is the document number alone, so a header also
    matches lines of other document types. Lines with unknown products are excluded.
    """
    customers, headers, lines, products = read_tables(
        spark, source, "cliente", "documento", "detadoc", "producto"
    )
    customer_versions = customers.where(col("cliente") == customer).select(
        "cliente", "nombre", "ruc"
    )
    purchases = headers.where(month("fecha").isin(list(months))).join(
        customer_versions, "cliente"
    )
    return (
        _join_lines(purchases, lines, match_doc_type)
        .join(products, "producto")
        .select("nombre", "ruc", "fecha", "producto")
    )


def yearly_sales_detail(
    spark: SparkSession,
    source: Source,
    *,
    year: int | str = 2009,
    match_doc_type: bool = False,
) -> DataFrame:
    """List one year's sale lines with product description, subtotal and customer name.

    Unless ``match_doc_type`` is set, the join key is the document number alone, so a header also
    matches lines of other document types. ``shared_number_overcount`` measures the overcount.
    """
    headers, lines, products, customers = read_tables(
        spark, source, "documento", "detadoc", "producto", "cliente"
    )
    sales = headers.where(in_year("fecha", year)).join(
        customers.select("cliente", "nombre"), "cliente"
    )
    return (
        _join_lines(sales, lines, match_doc_type)
        .join(products, "producto")
        .select(
            *SALE_KEY,
            "producto",
            "descripcion",
            "cantidad",
            line_amount().alias("subtotal"),
            col("nombre").alias("cliente"),
            "fecha",
        )
    )


def credit_customers_per_sale(spark: SparkSession, source: Source) -> DataFrame:
    """List credit customers with an outstanding balance, once per sale.

    ``nombre`` holds the customer code, as the report's consumers expect. For one row per
    customer, with the name, use ``distinct_credit_customers``.
    """
    customers, headers = read_tables(spark, source, "cliente", "documento")
    return (
        headers.select("cliente")
        .join(customers.where(has_credit_balance()), "cliente")
        .select(
            "cliente",
            col("cliente").alias("nombre"),
            "saldo",
            "calificacion",
            "credito",
        )
    )


def customer_classification(spark: SparkSession, source: Source) -> DataFrame:
    """Label the rating of each customer row that has a known zone and customer type."""
    customers, zones, codes = read_tables(
        spark, source, "cliente", "zona", "multitabla"
    )
    customer_types = get_code_list(codes, CUSTOMER_TYPES, "tipocliente", "tipo")
    return (
        customers.join(customer_types, "tipocliente", "left_semi")
        .join(zones, "zona")
        .select(
            col("nombre").alias("cliente"),
            col("descripcion").alias("zona"),
            col("cliente").alias("idcliente"),
            rating_label("calificacion").alias("calificacion"),
            "tipocliente",
        )
    )


def weekday_sales_above_threshold(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2006,
    quarter: int = 1,
    brand: str = "M1",
    threshold: Decimal | int = Decimal("491050.1368"),
) -> DataFrame:
    """Find the weekdays on which a brand's sales in a quarter exceed a threshold, largest first."""
    return _aggregate_weekday_sales(spark, source, year, quarter, brand).where(
        col("venta") > threshold
    )


def top_weekdays(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2006,
    quarter: int = 1,
    brand: str = "M1",
    count: int = 3,
) -> DataFrame:
    """Find a brand's top weekdays by sales in a quarter, breaking ties by weekday name."""
    return _aggregate_weekday_sales(spark, source, year, quarter, brand).limit(count)


def _join_lines(
    headers: DataFrame, lines: DataFrame, match_doc_type: bool
) -> DataFrame:
    if match_doc_type:
        return lines.join(headers, SALE_KEY)
    return lines.drop("tipodoc").join(headers, "documento")


def _aggregate_weekday_sales(
    spark: SparkSession, source: Source, year: int, quarter: int, brand: str
) -> DataFrame:
    """Sum a brand's sales by weekday for one quarter, in descending order of sales.

    Lines are counted once per duplicate header. Multiplying by the header count gives that result
    without the fan-out of joining every duplicate to every line.
    """
    headers, lines, products = read_tables(
        spark, source, "documento", "detadoc", "producto"
    )
    header_counts = (
        headers.where(in_quarter("fecha", year, quarter))
        .groupBy(*SALE_KEY, weekday_name("fecha").alias("diasemana"))
        .agg(F.count("*").alias("copies"))
    )
    # Use an inner join with products: Spark would push a semi join below the header join and
    # shuffle the lines of every quarter for it.
    return (
        lines.join(header_counts, SALE_KEY)
        .join(products.where(col("marca") == brand), "producto")
        .groupBy("diasemana")
        .agg(F.sum(line_amount() * col("copies")).alias("venta"))
        .orderBy(desc_nulls_last("venta"), "diasemana")
    )
