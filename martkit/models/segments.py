"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
)

from martkit.functions.dates import days_between, in_period
from martkit.plans.common import aggregate_sale_totals
from martkit.sources.inputs import Source, read_tables
from martkit.sources.scratch import materialize


def customer_segments(
    spark: SparkSession,
    source: Source,
    *,
    since: date = date(2005, 1, 1),
    as_of: date = date(2010, 7, 1),
    segments: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster known customers by the recency, frequency and monetary value of their purchases.

    Uses sales from ``since`` (inclusive) to ``as_of`` (exclusive). K-means runs on the standardized
    days since the last sale, log sale count and log sales total. Segments are numbered from 0 in
    descending order of sales.
    """
    headers, lines, customers = read_tables(
        spark, source, "documento", "detadoc", "cliente"
    )
    rfm_df = materialize(
        aggregate_sale_totals(
            headers.where(in_period("fecha", since, as_of)), lines, "cliente", "fecha"
        )
        .groupBy("cliente")
        .agg(
            days_between(F.max("fecha"), lit(as_of)).alias("dias"),
            count("*").alias("documentos"),
            F.sum("venta").alias("venta"),
        )
        .join(customers.select("cliente").distinct(), "cliente", "left_semi")
    )
    log_sales = log1p(greatest(col("venta").cast("double"), lit(0.0)))
    features = _standardize_features(rfm_df, col("dias"), log("documentos"), log_sales)
    if not features:
        return rfm_df.withColumn("segmento", lit(0))
    features_df = rfm_df.withColumn("features", array_to_vector(array(*features)))
    model = KMeans(k=segments, seed=seed, maxIter=30, tol=0.01).fit(features_df)
    centroid_values = [centroid[-1] for centroid in model.clusterCenters()]
    ranked_clusters = sorted(
        range(len(centroid_values)), key=lambda cluster: -centroid_values[cluster]
    )
    cluster_to_segment = lit(
        [ranked_clusters.index(cluster) for cluster in range(len(centroid_values))]
    )
    return model.transform(features_df).select(
        *rfm_df.columns, cluster_to_segment[col("prediction")].alias("segmento")
    )


def _standardize_features(df: DataFrame, *features: Column) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant ones."""
    moments = df.agg(*(array(avg(c), stddev_pop(c)) for c in features)).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments)
        if stddev is not None and stddev > 1e-9
    ]
