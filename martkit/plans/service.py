"""Reports on delivery timeliness and customer satisfaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    percentile,
    trunc,
    when,
)

from martkit.functions.dates import quarter_label, semester_label
from martkit.functions.grades import (
    DELIVERY_GRADES,
    PROMOTER_CLASSES,
    valid_satisfaction_score,
    delivery_delay,
    delivery_grade,
    promoter_class,
)
from martkit.functions.money import sum_or_zero
from martkit.plans.common import filter_dated_headers, deduplicate_headers
from martkit.sources.inputs import Source, read_table, read_tables

UNKNOWN_DELAY = "SIN PLAZO"
ALL_GRADES = "TODOS"


def delivery_efficiency_by_store(spark: SparkSession, source: Source) -> DataFrame:
    """Count each store's deliveries per quarter by efficiency grade, with the median delay.

    The median is exact. It is computed from the frequency of each distinct delay, so memory use
    does not grow with a store's number of deliveries.
    """
    headers, sellers = read_tables(spark, source, "documento", "personal")
    deliveries = deduplicate_headers(
        filter_dated_headers(headers),
        "personal",
        trunc("fecha", "quarter").alias("quarter"),
        delivery_delay().alias("delay"),
    )
    delay_counts = (
        deliveries.join(sellers.where(col("idtienda").isNotNull()), "personal")
        .groupBy("idtienda", "quarter", "delay")
        .count()
    )
    grade = coalesce(delivery_grade("delay"), lit(UNKNOWN_DELAY))
    count_exprs = [
        sum_or_zero(when(grade == label, col("count"))).alias(
            label.lower().replace(" ", "_")
        )
        for label in (*DELIVERY_GRADES, UNKNOWN_DELAY)
    ]
    return delay_counts.groupBy(
        "idtienda", quarter_label("quarter").alias("trimestre")
    ).agg(*count_exprs, percentile("delay", 0.5, col("count")).alias("plazo_mediano"))


def net_promoter_score_by_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the net promoter score per semester, by delivery grade and across all grades.

    ``puntaje`` is the percentage of promoters minus the percentage of detractors, from -100 to
    100, among sales with a survey score of 0 to 10.
    """
    headers = read_table(spark, source, "documento")
    response_counts = (
        deduplicate_headers(
            filter_dated_headers(headers).where(valid_satisfaction_score().isNotNull()),
            "satisfaccion",
            trunc("fecha", "quarter").alias("quarter"),
            delivery_delay().alias("delay"),
        )
        .groupBy("quarter", "delay", "satisfaccion")
        .count()
    )
    grade = coalesce(delivery_grade("delay"), lit(UNKNOWN_DELAY))
    nps_class = promoter_class("satisfaccion")
    count_exprs = [
        sum_or_zero(when(nps_class == label, col("count"))).alias(label.lower())
        for label in PROMOTER_CLASSES
    ]
    return (
        response_counts.withColumn("tipoplazo", explode(array(grade, lit(ALL_GRADES))))
        .groupBy(semester_label("quarter").alias("semestre"), "tipoplazo")
        .agg(*count_exprs, F.sum("count").alias("all"))
        .withColumn(
            "puntaje", 100 * (col("promotores") - col("detractores")) / col("all")
        )
        .drop("all")
    )
