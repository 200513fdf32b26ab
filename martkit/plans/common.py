"""Transformations of the input tables that are shared across jobs.

They rely on three properties of the data. A sale has a composite key: document number *and* type.
Headers and instalments may be delivered more than once, as exact duplicates. Sale lines have no
primary key, so identical lines must not be deduplicated.

The joins here have no broadcast hints because customers, products and sellers grow with sales
volume. Spark broadcasts them only if their measured size allows it, and otherwise splits skewed
partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from martkit.functions import ColumnOrName
from martkit.functions.money import line_amount
from martkit.operators.grouping import (
    first_per_key,
    descending_time_key,
    prepare_for_skew_join,
)
from martkit.sources.schemas import FULLY_RECEIVED, PARTLY_RECEIVED, SALE_KEY


def get_code_list(
    codes: DataFrame, code_type: str, code_col: str, description_col: str
) -> DataFrame:
    """Return the lookup entries for ``code_type``, as ``code_col`` and ``description_col``."""
    return codes.where(col("tipo") == code_type).select(
        col("valor").alias(code_col), col("descripcion").alias(description_col)
    )


def filter_dated_headers(headers: DataFrame) -> DataFrame:
    """Return the headers with a non-null sale timestamp."""
    return headers.where(col("fecha").isNotNull())


def deduplicate_headers(headers: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per sale, with the sale key and ``columns``.

    Deduplicates on all selected columns rather than by key. A later join with the lines then needs
    its own shuffle, which lets adaptive query execution (AQE) split a sale with very many lines.
    """
    return headers.select(*SALE_KEY, *columns).distinct()


def of_same_sales(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``others`` by sale key, with no shuffle of ``rows`` if keys are few."""
    sale_keys = prepare_for_skew_join(others.select(*SALE_KEY).distinct())
    return prepare_for_skew_join(rows.join(sale_keys, SALE_KEY, "left_semi"))


def aggregate_line_totals(lines: DataFrame) -> DataFrame:
    """Aggregate priced lines by sale into a line count (``lineas``) and total (``venta``)."""
    return (
        filter_priced_lines(lines)
        .groupBy(*SALE_KEY)
        .agg(count("*").alias("lineas"), F.sum(line_amount()).alias("venta"))
    )


def filter_priced_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null quantity and price."""
    return lines.where(col("cantidad").isNotNull() & col("precunit").isNotNull())


def aggregate_sale_totals(
    headers: DataFrame, lines: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Return ``aggregate_line_totals`` for dated sales, joined with the header ``columns``.

    Lines are pre-aggregated, so both sides of the join have one row per sale and neither is skewed.
    Headers are deduplicated by the join key, so the join needs no additional shuffle.
    """
    sales = (
        filter_dated_headers(headers)
        .select(*SALE_KEY, *columns)
        .dropDuplicates(SALE_KEY)
    )
    return aggregate_line_totals(lines).join(sales, SALE_KEY)


def join_product_brand(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's brand as ``marca``, dropping lines with an unknown product or no brand."""
    brands = products.where(col("marca").isNotNull()).select("producto", "marca")
    return lines.join(brands, "producto")


def get_latest_customers(customers: DataFrame, *columns: str) -> DataFrame:
    """Return ``cliente`` and ``columns`` from the last loaded version of each customer code."""
    versions = customers.select("cliente", "fechacarga", *columns)
    return first_per_key(versions, "cliente", [descending_time_key("fechacarga")]).drop(
        "fechacarga"
    )


def has_credit_balance() -> Column:
    """Return a predicate matching customers with credit enabled and a positive balance."""
    return col("credito") & (col("saldo") > 0)


def filter_received_orders(orders: DataFrame) -> DataFrame:
    """Return the purchase orders that are partially or fully received."""
    return orders.where(col("estado").isin(PARTLY_RECEIVED, FULLY_RECEIVED))
