"""Market basket analysis using level-wise frequent itemset mining.

An itemset is frequent only if its subsets are (the Apriori property), so each level extends only
the frequent itemsets of the previous one. The cost scales with the size of the result, and no step
depends on basket length.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
)

from martkit.operators.grouping import union_all
from martkit.sources.inputs import Source, read_table
from martkit.sources.schemas import SALE_KEY
from martkit.sources.scratch import IterationCheckpoint, materialize


def products_bought_together(
    spark: SparkSession,
    source: Source,
    *,
    min_baskets: int = 10,
    min_share: float = 0.001
) -> DataFrame:
    """Find every set of two or more products that often appear in the same sale.

    A basket is a sale's set of product codes. An itemset is reported if at least ``min_baskets``
    baskets, and at least ``min_share`` of all baskets, contain it. Counts are exact.
    """
    lines = read_table(spark, source, "detadoc").where(col("producto").isNotNull())
    basket_count = lines.select(*SALE_KEY).distinct().count()
    threshold = max(min_baskets, math.ceil(basket_count * Fraction(str(min_share))), 1)
    # Prune products that cannot be in a frequent itemset. At most lines / threshold products
    # remain, which does not grow with the table and bounds the size of every basket.
    frequent_products = (
        lines.groupBy("producto").count().where(col("count") >= threshold)
    )
    baskets = (
        lines.join(
            materialize(frequent_products.select("producto")), "producto", "left_semi"
        )
        .groupBy(*SALE_KEY)
        .agg(collect_set("producto").alias("items"))
    )
    return find_frequent_itemsets(baskets, threshold).select(
        array_join("items", "|").alias("productos"),
        size("items").alias("tamano"),
        col("freq").alias("canastas"),
        (col("freq") / max(basket_count, 1)).alias("soporte"),
    )


def find_frequent_itemsets(baskets: DataFrame, threshold: int) -> DataFrame:
    """Return sorted ``items`` and ``freq`` of 2+ item sets found in at least ``threshold`` baskets.

    A *branch* represents ``weight`` baskets that share a frequent prefix (``items``) and the same
    suffix (``rest``), whose items are the candidates for extending that prefix.
    """
    branches = baskets.select(
        F.slice("items", 1, 0).alias("items"),
        sort_array("items").alias("rest"),
        lit(1).alias("weight"),
    )
    checkpoint, levels = IterationCheckpoint(), []
    while not levels or not levels[-1].isEmpty():
        extensions = checkpoint.store(_expand_branches(branches)).withColumn(
            "item", explode("rest")
        )
        support_counts = extensions.groupBy("items", "item").agg(
            F.sum("weight").alias("freq")
        )
        levels.append(materialize(support_counts.where(col("freq") >= threshold)))
        branches = (
            extensions.join(levels[-1], ["items", "item"], "left_semi")
            .groupBy("branch", "items", "weight")
            .agg(sort_array(collect_list("item")).alias("rest"))
        )
    return union_all(levels).select(
        array_append("items", col("item")).alias("items"), "freq"
    )


def _expand_branches(branches: DataFrame) -> DataFrame:
    """Extend each branch's prefix with each item of its suffix.

    The shuffle merges identical branches and distributes long baskets across tasks.
    """
    suffix_length = size("rest") - col("place") - 1
    return (
        branches.select("*", posexplode("rest").alias("place", "item"))
        .where(suffix_length > 0)
        .groupBy(
            array_append("items", col("item")).alias("items"),
            F.slice("rest", col("place") + 2, suffix_length).alias("rest"),
        )
        .agg(F.sum("weight").alias("weight"))
        .withColumn("branch", monotonically_increasing_id())
    )
