"""Sales aggregates along the mart's calendar, product and organization hierarchies.

Headers are deduplicated. Duplicate lines and negative amounts (returns) are included.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    row_number,
    trunc,
    try_divide,
    weekday,
    when,
    year,
)

from martkit.functions.dates import (
    month_label,
    quarter_label,
    semester_label,
    weekday_names,
    year_label,
)
from martkit.functions.money import line_amount, sum_or_zero
from martkit.functions.text import tidy_code
from martkit.operators.grouping import first_per_key
from martkit.operators.ordered import rank_descending
from martkit.plans.common import (
    join_product_brand,
    get_code_list,
    filter_dated_headers,
    deduplicate_headers,
    filter_priced_lines,
    aggregate_sale_totals,
)
from martkit.sources.inputs import Source, read_tables
from martkit.sources.schemas import PRODUCT_LINES, SALE_KEY, STORES, SUPPLIERS

_CALENDAR_LEVELS = {
    "anual": year_label,
    "semestre": semester_label,
    "trimestre": quarter_label,
    "mes": month_label,
}


def sales_by_calendar_level(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up sales and distinct customer counts by month, quarter, semester, year and overall."""
    headers, lines = read_tables(spark, source, "documento", "detadoc")
    # The rollup replicates its input once per level, so pre-aggregate to the coarsest grain that
    # still supports a distinct customer count.
    monthly_customer_sales = (
        aggregate_sale_totals(
            headers, lines, "cliente", trunc("fecha", "month").alias("month")
        )
        .groupBy("month", "cliente")
        .agg(
            F.count("*").alias("documentos"),
            F.sum("lineas").alias("lineas"),
            F.sum("venta").alias("venta"),
        )
    )
    totals = (
        monthly_customer_sales.withColumns(
            {
                level: label_func("month")
                for level, label_func in _CALENDAR_LEVELS.items()
            }
        )
        .rollup(*_CALENDAR_LEVELS)
        .agg(
            F.sum("documentos").alias("documentos"),
            count_distinct("cliente").alias("clientes"),
            F.sum("lineas").alias("lineas"),
            F.sum("venta").alias("venta"),
        )
    )
    levels_finest_first = list(reversed(_CALENDAR_LEVELS))
    level_names = [when(col(level).isNotNull(), level) for level in levels_finest_first]
    return totals.select(
        coalesce(*level_names, lit("total")).alias("nivel"),
        coalesce(*levels_finest_first, lit("TOTAL")).alias("periodo"),
        "documentos",
        "clientes",
        "lineas",
        "venta",
    )


def sales_by_product_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    """Report yearly sales per brand, with its share of the product line and prior-year sales.

    Brands without a known product line and supplier are excluded. ``venta_anterior`` is null
    unless the brand had sales in the previous calendar year; ``participacion`` is null if the
    product line's total is 0.
    """
    headers, lines, products, brands, codes = read_tables(
        spark, source, "documento", "detadoc", "producto", "marca", "multitabla"
    )
    sale_years = deduplicate_headers(
        filter_dated_headers(headers), year("fecha").alias("anual")
    )
    yearly_brand_sales = (
        join_product_brand(
            filter_priced_lines(lines).join(sale_years, SALE_KEY), products
        )
        .groupBy("anual", "marca")
        .agg(F.sum(line_amount()).alias("venta"))
        .join(brands, "marca")
        .join(get_code_list(codes, PRODUCT_LINES, "linea", "line_name"), "linea")
        .join(
            get_code_list(codes, SUPPLIERS, "proveedor", "supplier_name"), "proveedor"
        )
    )
    prior_year_window = (
        Window.partitionBy("marca").orderBy("anual").rangeBetween(-1, -1)
    )
    product_line_total = F.sum("venta").over(Window.partitionBy("anual", "linea"))
    return yearly_brand_sales.select(
        "anual",
        col("marca").alias("idmarca"),
        col("descripcion").alias("marca"),
        col("line_name").alias("linea"),
        col("supplier_name").alias("proveedor"),
        "venta",
        F.max("venta").over(prior_year_window).alias("venta_anterior"),
        try_divide(col("venta").cast("double"), product_line_total).alias(
            "participacion"
        ),
    )


def seller_ranking_by_store(spark: SparkSession, source: Source) -> DataFrame:
    """Rank sellers by yearly sales within each known store; ties get the same rank."""
    headers, lines, sellers, codes = read_tables(
        spark, source, "documento", "detadoc", "personal", "multitabla"
    )
    yearly_seller_sales = (
        aggregate_sale_totals(headers, lines, "personal", year("fecha").alias("anual"))
        .groupBy("anual", "personal")
        .agg(F.count("*").alias("documentos"), F.sum("venta").alias("venta"))
        .join(sellers, "personal")
        .join(get_code_list(codes, STORES, "idtienda", "sucursal"), "idtienda")
        .select(
            "anual",
            "idtienda",
            "sucursal",
            col("personal").alias("idpersonal"),
            col("nombre").alias("sectorista"),
            "documentos",
            "venta",
        )
    )
    ranked_sellers = rank_descending(
        yearly_seller_sales, "puesto", ["anual", "idtienda"], "venta", "idpersonal"
    )
    return ranked_sellers.withColumn("puesto", col("puesto").cast("int"))


def brand_weekday_totals(
    headers: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Count and sum the lines of dated sales per brand, quarter and weekday."""
    sales = deduplicate_headers(
        filter_dated_headers(headers),
        trunc("fecha", "quarter").alias("quarter"),
        weekday("fecha").alias("weekday"),
    )
    return (
        join_product_brand(filter_priced_lines(lines).join(sales, SALE_KEY), products)
        .groupBy("marca", "quarter", "weekday")
        .agg(F.count("*").alias("lineas"), F.sum(line_amount()).alias("venta"))
        .select(
            "marca",
            quarter_label("quarter").alias("trimestre"),
            weekday_names()[col("weekday")].alias("diasemana"),
            "lineas",
            "venta",
        )
    )


def top_weekdays_per_brand_quarter(
    spark: SparkSession, source: Source, *, count: int = 3
) -> DataFrame:
    """Find the top weekdays by sales for each brand and quarter, breaking ties by weekday name."""
    headers, lines, products = read_tables(
        spark, source, "documento", "detadoc", "producto"
    )
    rank_window = Window.partitionBy("marca", "trimestre").orderBy(
        desc("venta"), "diasemana"
    )
    return (
        brand_weekday_totals(headers, lines, products)
        .withColumn("puesto", row_number().over(rank_window))
        .where(col("puesto") <= count)
        .select("marca", "trimestre", "puesto", "diasemana", "venta")
    )


def brand_sales_with_tidy_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Sum sales per brand, joining on normalized codes that ignore case and trailing spaces.

    ``recuperadas`` counts the lines that match their product only after normalization. If several
    products share a normalized code, the one with the smallest original code is used.
    """
    lines, products, brands = read_tables(spark, source, "detadoc", "producto", "marca")
    totals_by_raw_code = lines.groupBy("producto").agg(
        F.count("*").alias("lineas"), F.sum(line_amount()).alias("venta")
    )
    normalized_products = products.select(
        tidy_code("producto").alias("code"),
        col("producto").alias("listed_as"),
        tidy_code("marca").alias("marca"),
    )
    recovered_line_count = when(col("producto") != col("listed_as"), col("lineas"))
    return (
        totals_by_raw_code.withColumn("code", tidy_code("producto"))
        .join(first_per_key(normalized_products, "code", ["listed_as"]), "code")
        .groupBy("marca")
        .agg(
            F.sum("lineas").alias("lineas"),
            sum_or_zero(recovered_line_count).alias("recuperadas"),
            sum_or_zero("venta").alias("venta"),
        )
        .join(brands.select(tidy_code("marca").alias("marca")), "marca", "left_semi")
    )
