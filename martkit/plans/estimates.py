"""Approximate reports on very large tables, using mergeable sketches and deterministic sampling."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
    year,
)

from martkit.functions.draws import SeededRandom
from martkit.functions.money import line_amount
from martkit.plans.common import (
    join_product_brand,
    filter_dated_headers,
    deduplicate_headers,
    filter_priced_lines,
)
from martkit.sources.inputs import Source, read_table, read_tables
from martkit.sources.schemas import SALE_KEY
from martkit.sources.scratch import materialize

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Pre-merge sketches in this many tasks, so that no single task reads a sketch from every scan task.
_MERGE_TASKS = 64


def approx_customers_per_brand(
    spark: SparkSession, source: Source, *, log_registers: int = 14
) -> DataFrame:
    """Estimate the number of distinct customers per brand and year.

    A HyperLogLog sketch with the default 2^14 registers has a standard error of 0.8%.
    """
    headers, lines, products = read_tables(
        spark, source, "documento", "detadoc", "producto"
    )
    buyers = deduplicate_headers(
        filter_dated_headers(headers).where(col("cliente").isNotNull()),
        year("fecha").alias("anual"),
        xxhash64("cliente").alias("buyer"),
    )
    return (
        join_product_brand(lines.join(buyers, SALE_KEY), products)
        .groupBy("marca", "anual")
        .agg(
            hll_sketch_estimate(hll_sketch_agg("buyer", log_registers)).alias(
                "clientes"
            )
        )
    )


def approx_line_amount_quantiles(
    spark: SparkSession, source: Source, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median and upper quantiles of line amounts per brand, to choose amount bands.

    Each estimate is an observed amount whose rank is within ``rank_error`` of the target rank, as a
    fraction of the brand's line count. Counts, minimums and maximums are exact.

    The sketch stores doubles, which have only 15 digits of precision. A second scan recovers the
    exact decimal values from the few lines whose amount rounds to an estimate.
    """
    lines, products = read_tables(spark, source, "detadoc", "producto")
    amounts = filter_priced_lines(lines).select(
        "producto", line_amount().alias("amount")
    )
    amounts = amounts.withColumn("rough", col("amount").cast("double"))
    quantiles = percentile_approx(
        "rough", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    summary = materialize(
        join_product_brand(amounts, products)
        .groupBy("marca")
        .agg(
            count("*").alias("lineas"),
            F.min("amount").alias("minimo"),
            F.max("amount").alias("maximo"),
            quantiles.alias("estimates"),
        )
        .select("*", posexplode("estimates").alias("which", "rough"))
    )
    candidates = amounts.join(summary, "rough", "left_semi").distinct()
    quantile_aggs = [
        F.min(when(col("which") == index, col("amount"))).alias(name)
        for index, name in enumerate(_QUANTILES)
    ]
    return (
        summary.join(join_product_brand(candidates, products), ["marca", "rough"])
        .groupBy("marca", "lineas", "minimo", "maximo")
        .agg(*quantile_aggs)
        .select("marca", "lineas", "minimo", *_QUANTILES, "maximo")
    )


def approx_most_sold_products(
    spark: SparkSession,
    source: Source,
    *,
    share: float = 0.005,
    tolerance: float = 0.001
) -> DataFrame:
    """Find the products that appear on at least ``share`` of sale lines, with estimated counts.

    There are no false negatives, and no product below ``share - tolerance`` is returned. A single
    pass builds a fixed-size frequent-items sketch per task, avoiding a shuffle by product.
    """
    if not 0 < tolerance < share:
        raise ValueError("tolerance must be positive and smaller than share")
    # Tracking m items keeps the error below 3/m of the input size, here half the tolerance.
    max_items_tracked = lit(math.ceil(6 / tolerance))
    top_k = lit(math.ceil(1 / (share - tolerance)))
    merged_sketch = (
        read_table(spark, source, "detadoc")
        .where(col("producto").isNotNull())
        .groupBy(spark_partition_id() % _MERGE_TASKS)
        .agg(
            call_function(
                "approx_top_k_accumulate", col("producto"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("lines"),
        )
        # Group by a constant so that empty input yields no rows; combining zero sketches fails.
        .groupBy(lit(True))
        .agg(
            call_function(
                "approx_top_k_combine", col("sketch"), max_items_tracked
            ).alias("sketch"),
            F.sum("lines").alias("lines"),
        )
    )
    top_products = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return (
        merged_sketch.select("lines", inline(top_products).alias("producto", "lineas"))
        .where(col("lineas") >= col("lines") * (share - tolerance / 2))
        .drop("lines")
    )


def sample_whole_sales(
    spark: SparkSession, source: Source, *, chance: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of sales, including all lines of each sampled sale.

    Sampling is based on a hash of the sale key, so both tables are filtered before any shuffle.
    A sampled sale without lines produces one row with null line columns.
    """
    headers, lines = read_tables(spark, source, "documento", "detadoc")
    is_sampled = SeededRandom(seed, "documento", *SALE_KEY).chance("sample", chance)
    sales = deduplicate_headers(headers.where(is_sampled), "cliente", "fecha")
    sampled_lines = lines.where(is_sampled).select(
        *SALE_KEY, "producto", "cantidad", "precunit"
    )
    # Spark can split a skewed sale key in an inner join, but not on the right side of a left join.
    sales_without_lines = sales.join(
        sampled_lines.select(*SALE_KEY).distinct(), SALE_KEY, "left_anti"
    )
    return sales.join(sampled_lines, SALE_KEY).unionByName(
        sales_without_lines, allowMissingColumns=True
    )
