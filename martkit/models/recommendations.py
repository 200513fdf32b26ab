"""Product recommendations based on clusters of customers with similar purchases.

Customers and products are clustered by label propagation over the purchase graph. Each customer is
then recommended the most popular products in their cluster. Every step is linear in the number of
purchases: there is no customer-product cross join and no pairwise product comparison.

Purchases are materialized once, bucketed by customer. Product-level data is joined onto them, so
each pass shuffles them only once, to assign products to clusters.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    inline,
    least,
    lit,
    log,
    max_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from martkit.operators.grouping import prepare_for_skew_join, union_all
from martkit.operators.ordered import OrderedGroups, count_before
from martkit.plans.common import deduplicate_headers
from martkit.session import session_settings
from martkit.sizing import bounded_tasks, broadcast_if_small
from martkit.sources.inputs import Source, read_tables
from martkit.sources.schemas import SALE_KEY
from martkit.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_bucketed,
)

# Weight of the global popularity prior in each cluster's ranking, in average customers.
_PRIOR_CUSTOMERS = 20

# The global popularity ranking is stored as an extra cluster that contains every customer.
_GLOBAL_GROUP = 0

_PLACES_PER_ROW = 100

# Products with more buyers than this are salted to spread their aggregation over several tasks.
_VOTERS_PER_PART = 100_000

# Allows data partitioned by customer to be joined on customer and product without a shuffle.
_BUCKETED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Prepares a lookup table for a join. The table must have no more rows than there are products.
_ProductLookupFn = Callable[[DataFrame], DataFrame]


def recommend_products(
    spark: SparkSession, source: Source, *, count: int = 10, passes: int = 4
) -> DataFrame:
    """Recommend to each customer with purchases the top catalog products they have not bought.

    ``puesto`` is the rank, from 1 to ``count``; ``puntaje`` estimates the share of similar
    customers who buy the product. More ``passes`` produce better-separated clusters.
    """
    headers, lines, products = read_tables(
        spark, source, "documento", "detadoc", "producto"
    )
    sale_customers = deduplicate_headers(
        headers.where(col("cliente").isNotNull()), "cliente"
    )
    product_count = products.count()

    def prepare_lookup(df: DataFrame) -> DataFrame:
        return broadcast_if_small(prepare_for_skew_join(df), product_count)

    purchase_counts = (
        lines.where(col("cantidad") > 0)
        .join(sale_customers, SALE_KEY)
        .groupBy("cliente", "producto")
        .agg(F.count("*").alias("times"))
        # Avoid a semi join: Spark would push it down to the lines and shuffle them all by product.
        .join(prepare_lookup(products.select("producto")), "producto")
    )
    with bounded_tasks(lines) as buckets:
        checkpoint = IterationCheckpoint()
        purchases = materialize_bucketed(
            checkpoint.store(purchase_counts), "cliente", buckets
        )
        checkpoint.free()
        customer_aggs = F.sum("times").alias("lines"), F.count("*").alias("owned")
        customers = materialize(purchases.groupBy("cliente").agg(*customer_aggs))
        customer_count, line_count = customers.agg(F.count("*"), F.sum("lines")).first()
        product_stats = materialize(
            _join_customers(purchases, customers)
            .groupBy("producto")
            .agg(
                F.sum(_customer_weight()).alias("all_say"), F.count("*").alias("buyers")
            )
        )
        clusters = _cluster_customers(
            purchases,
            customers,
            product_stats,
            prepare_lookup,
            customer_count,
            line_count or 1,
            passes,
        )
        rankings = _rank_products(
            purchases, clusters, product_stats, prepare_lookup, max(customer_count, 1)
        )
        cluster_sizes = clusters.groupBy("taste").agg(F.count("*").alias("members"))
        members = clusters.join(prepare_lookup(cluster_sizes), "taste")
        members = members.join(customers.drop("lines"), "cliente")
        rank_window = Window.partitionBy("cliente").orderBy(desc("support"), "producto")
        score = col("support") / (col("members") + _PRIOR_CUSTOMERS)
        with session_settings(spark, _BUCKETED_JOIN_CONF):
            return materialize(
                _generate_candidates(members, rankings, prepare_lookup, count, buckets)
                .join(purchases.hint("merge"), ["cliente", "producto"], "left_anti")
                .groupBy("cliente", "producto", "members")
                .agg(F.max("support").alias("support"))
                .withColumn("puesto", row_number().over(rank_window))
                .where(col("puesto") <= count)
                .select("cliente", "puesto", "producto", score.alias("puntaje"))
            )


def _join_customers(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Join a table with one row per customer to the bucketed purchases."""
    return purchases.join(customers.hint("shuffle_hash"), "cliente")


def _customer_weight() -> Column:
    """Weight a purchase; the square root stops a very large customer dominating every product."""
    return col("times") / sqrt("lines")


def _cluster_customers(
    purchases: DataFrame,
    customers: DataFrame,
    product_stats: DataFrame,
    prepare_lookup: _ProductLookupFn,
    customer_count: int,
    line_count: int,
    passes: int,
) -> DataFrame:
    """Return ``cliente``, ``lines`` and ``taste``, the customer's cluster label.

    Each customer is initially labelled by their highest TF-IDF product. Each pass assigns a product
    to the cluster whose share of its purchases most exceeds that cluster's share of all lines, then
    assigns a customer to the cluster whose products they buy most. Products that everyone buys
    therefore have little influence.
    """
    tf_idf = col("times") * log(customer_count / col("buyers"))
    initial_scores = (
        _join_customers(purchases, customers)
        .join(prepare_lookup(product_stats), "producto")
        .withColumns({"taste": xxhash64("producto"), "distinction": tf_idf})
    )
    checkpoint = IterationCheckpoint()
    clusters = checkpoint.store(_select_best_cluster(initial_scores, "distinction"))
    salt = pmod("taste", ceil(col("buyers") / _VOTERS_PER_PART)).alias("part")
    for _ in range(passes):
        cluster_shares = clusters.groupBy("taste").agg(
            (F.sum("lines") / line_count).alias("share")
        )
        product_clusters = (
            _join_customers(purchases, clusters)
            .join(prepare_lookup(product_stats), "producto")
            .select(
                "producto",
                salt,
                "taste",
                (_customer_weight() / col("all_say")).alias("say"),
            )
            .repartition("producto", "part")
            .groupBy("producto", "part", "taste")
            .agg(F.sum("say").alias("say"))
            .join(prepare_lookup(cluster_shares), "taste")
            .withColumn("excess", _round_for_determinism(col("say") - col("share")))
            .groupBy("producto", "part")
            .agg(F.max(struct("excess", "taste")).alias("best"))
            .groupBy("producto")
            .agg(F.max("best").alias("best"))
            .select("producto", "best.*")
        )
        affinity_scores = (
            _join_customers(purchases, customers)
            .join(prepare_lookup(product_clusters), "producto")
            .groupBy("cliente", "lines", "taste")
            .agg(F.sum(col("times") * col("excess")).alias("pull"))
        )
        clusters = checkpoint.store(_select_best_cluster(affinity_scores, "pull"))
    return clusters


def _select_best_cluster(scores: DataFrame, score_col: str) -> DataFrame:
    best_cluster = max_by(
        "taste", struct(_round_for_determinism(col(score_col)), "taste")
    )
    return scores.groupBy("cliente", "lines").agg(best_cluster.alias("taste"))


def _round_for_determinism(value: Column) -> Column:
    """Drop the low-order digits of a floating-point sum, which depend on summation order."""
    return value.cast("float")


def _rank_products(
    purchases: DataFrame,
    clusters: DataFrame,
    product_stats: DataFrame,
    prepare_lookup: _ProductLookupFn,
    customer_count: int,
) -> DataFrame:
    """Rank products by ``support`` per cluster and globally, adding ``ranking`` and ``place``.

    Support is a product's global popularity prior plus its buyer count in the cluster. The first
    buyer is not counted, since a single purchase may be noise.
    """
    global_support = product_stats.select(
        "producto", (col("buyers") * _PRIOR_CUSTOMERS / customer_count).alias("support")
    )
    cluster_support = (
        _join_customers(purchases, clusters)
        .groupBy(col("taste").alias("ranking"), "producto")
        .count()
        .where(col("count") > 1)
        .join(prepare_lookup(global_support), "producto")
        .select(
            "ranking", "producto", (col("support") + col("count") - 1).alias("support")
        )
    )
    combined_support = cluster_support.unionByName(
        global_support.withColumn("ranking", lit(_GLOBAL_GROUP))
    )
    ranked = OrderedGroups.of(
        combined_support, ["ranking"], [desc("support"), "producto"]
    )
    return ranked.with_running(place=count_before()).rows


def _generate_candidates(
    customers: DataFrame,
    rankings: DataFrame,
    prepare_lookup: _ProductLookupFn,
    count: int,
    buckets: int,
) -> DataFrame:
    """Pair each customer with the top products of their cluster's ranking and the global ranking.

    A customer has bought at most ``owned`` of the top ``owned + count`` products in a ranking, so
    those always include the ``count`` best new ones. Candidates are shuffled to the customer's
    bucket as short arrays and exploded into rows only afterwards.
    """
    rank = col("place")
    candidate_count = col("owned") + count
    page_offsets = sequence(lit(0), candidate_count - 1, lit(_PLACES_PER_ROW))
    page_requests = customers.withColumn("first", explode(page_offsets))
    sorted_entries = sort_array(collect_list(struct("place", "producto", "support")))
    pages = rankings.groupBy("ranking", (rank - rank % _PLACES_PER_ROW).alias("first"))
    pages = pages.agg(sorted_entries.alias("page"))
    pages = pages.select("ranking", "first", "page.producto", "page.support")
    cluster_pages = prepare_for_skew_join(pages.withColumnRenamed("ranking", "taste"))
    cluster_candidates = page_requests.join(cluster_pages, ["taste", "first"])
    global_candidates = page_requests.join(
        prepare_lookup(pages.where(col("ranking") == _GLOBAL_GROUP)), "first"
    )
    slice_length = least(candidate_count - col("first"), lit(_PLACES_PER_ROW)).cast(
        "int"
    )
    sliced_columns = [
        F.slice(name, 1, slice_length).alias(name) for name in ("producto", "support")
    ]
    return (
        union_all(
            df.select("cliente", "members", *sliced_columns)
            for df in (cluster_candidates, global_candidates)
        )
        .repartition(buckets, "cliente")
        .select("cliente", "members", inline(arrays_zip("producto", "support")))
    )
