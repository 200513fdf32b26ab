"""Reports on the payment schedules of credit sales. Duplicate instalments are counted once."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    greatest,
    lit,
    when,
    year,
)

from martkit.functions.dates import to_calendar_date, month_name, weekday_name
from martkit.functions.money import zero_if_null, sum_or_zero
from martkit.operators.grouping import prepare_for_skew_join
from martkit.operators.intervals import Period, merge_periods, sum_overlapping
from martkit.plans.common import (
    filter_dated_headers,
    deduplicate_headers,
    aggregate_line_totals,
)
from martkit.sizing import bounded_tasks
from martkit.sources.inputs import Source, read_tables
from martkit.sources.schemas import INSTALMENT_KEY, SALE_KEY
from martkit.sources.scratch import materialize

_INSTALMENT_SUM_TYPE = "decimal(29,4)"


def daily_sales_and_collections(
    spark: SparkSession, source: Source, *, language: str = "es"
) -> DataFrame:
    """Aggregate sales and collected instalments by date, with year-to-date totals.

    Returns one row per date in the time dimension, that is, per date with a sale or a payment.
    """
    headers, lines, instalments = read_tables(
        spark, source, "documento", "detadoc", "cronograma"
    )
    sales = (
        deduplicate_headers(
            filter_dated_headers(headers), to_calendar_date("fecha").alias("idfecha")
        )
        .join(aggregate_line_totals(lines), SALE_KEY, "left")
        .select("idfecha", "venta")
    )
    payments = (
        instalments.where(col("fepago").isNotNull())
        .select(*INSTALMENT_KEY, to_calendar_date("fepago").alias("idfecha"), "importe")
        .distinct()
        .select("idfecha", "importe")
    )
    daily_totals = (
        sales.unionByName(payments, allowMissingColumns=True)
        .groupBy("idfecha")
        .agg(
            sum_or_zero("venta").alias("venta"), sum_or_zero("importe").alias("cobrado")
        )
    )
    ytd_window = Window.partitionBy(year("idfecha")).orderBy("idfecha")
    return daily_totals.select(
        "idfecha",
        month_name("idfecha", language).alias("mes"),
        weekday_name("idfecha", language).alias("diasemana"),
        "venta",
        "cobrado",
        F.sum("venta").over(ytd_window).alias("venta_acumulada"),
        F.sum("cobrado")
        .over(ytd_window)
        .cast(_INSTALMENT_SUM_TYPE)
        .alias("cobrado_acumulado"),
    )


def overdue_instalments_by_customer(
    spark: SparkSession, source: Source, *, as_of: date = date(2009, 12, 31)
) -> DataFrame:
    """Sum each customer's overdue instalments into aging buckets: 1-30, 31-90 and over 90 days.

    An instalment is overdue if it was due before ``as_of`` and still unpaid at the end of that day.
    """
    instalments, headers = read_tables(spark, source, "cronograma", "documento")
    is_unpaid = col("fepago").isNull() | (to_calendar_date("fepago") > as_of)
    overdue_instalments = (
        instalments.where(
            (col("fevence") < as_of) & is_unpaid & col("importe").isNotNull()
        )
        .select(
            *INSTALMENT_KEY, "importe", datediff(lit(as_of), "fevence").alias("age")
        )
        .distinct()
    )
    days_overdue = col("age")

    def sum_amount_if(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("importe")))

    return (
        overdue_instalments.join(deduplicate_headers(headers, "cliente"), SALE_KEY)
        .where(col("cliente").isNotNull())
        .groupBy("cliente")
        .agg(
            count("*").alias("cuotas"),
            sum_amount_if(days_overdue <= 30).alias("hasta_30"),
            sum_amount_if(days_overdue.between(31, 90)).alias("hasta_90"),
            sum_amount_if(days_overdue > 90).alias("mas_de_90"),
            F.max(days_overdue).alias("dias_maximo"),
        )
    )


def schedules_not_matching_sales(
    spark: SparkSession, source: Source, *, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find payment schedules whose total differs from the sale total by more than ``tolerance``."""
    instalments, lines = read_tables(spark, source, "cronograma", "detadoc")
    schedule_totals = (
        instalments.select(*INSTALMENT_KEY, "importe")
        .distinct()
        .groupBy(*SALE_KEY)
        .agg(count("*").alias("cuotas"), sum_or_zero("importe").alias("programado"))
    )
    return (
        schedule_totals.join(aggregate_line_totals(lines), SALE_KEY, "left")
        .select(*schedule_totals.columns, zero_if_null("venta").alias("venta"))
        .withColumn("diferencia", col("programado") - col("venta"))
        .where(F.abs("diferencia") > tolerance)
    )


def open_instalments_during_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Report the customer's open instalments during the delivery period of each delivered sale.

    An instalment is open from its sale date to its payment date. ``cuotas`` counts instalments of
    the customer's other sales that were open on any day between this sale and its delivery,
    ``importe`` sums their amounts, and ``vencidas`` counts those that were overdue on such a day.
    """
    headers, schedule = read_tables(spark, source, "documento", "cronograma")
    date_cols = (
        to_calendar_date(name).alias(name) for name in ("fecha", "fechaentrega")
    )
    sales = deduplicate_headers(
        filter_dated_headers(headers).dropna(subset="cliente"), "cliente", *date_cols
    )
    instalments = schedule.select(
        *INSTALMENT_KEY, "importe", "fevence", "fepago"
    ).distinct()
    sale_instalments = instalments.join(sales, SALE_KEY)

    delivery_period = Period("fecha", "fechaentrega")
    open_period = Period("fecha", "fepago")
    overdue_start = when(
        col("fevence").isNotNull(), greatest("fecha", date_add("fevence", 1))
    )
    metrics = {
        "cuotas": (open_period, lit(1)),
        "importe": (open_period, col("importe")),
        "vencidas": (Period(overdue_start, "fepago"), lit(1)),
    }
    all_sales_totals = sum_overlapping(
        sales.dropna(), delivery_period, sale_instalments, ["cliente"], **metrics
    )
    same_sale_totals = sale_instalments.groupBy(*SALE_KEY).agg(
        *(
            F.sum(when(period.overlaps(delivery_period), value)).alias(f"own_{name}")
            for name, (period, value) in metrics.items()
        )
    )
    other_sales_cols = {
        name: col(name) - zero_if_null(f"own_{name}") for name in metrics
    }
    with bounded_tasks(headers, schedule):
        return materialize(
            all_sales_totals.join(
                prepare_for_skew_join(same_sale_totals), SALE_KEY, "left"
            )
            .withColumns(
                other_sales_cols
                | {"importe": other_sales_cols["importe"].cast(_INSTALMENT_SUM_TYPE)}
            )
            .select(*SALE_KEY, "cliente", *metrics)
        )


def customer_arrears_periods(spark: SparkSession, source: Source) -> DataFrame:
    """List each customer's continuous arrears periods, with the peak overdue count and amount.

    An instalment is overdue from the day after its due date to its payment date. ``desde`` and
    ``hasta`` are the first and last of a run of consecutive days with an overdue instalment;
    ``hasta`` is null while the period is ongoing. ``cuotas`` counts the period's instalments;
    ``cuotas_maximo`` and ``importe_maximo`` are the maximum count and amount overdue on one day.
    """
    headers, schedule = read_tables(spark, source, "documento", "cronograma")
    overdue_period = Period(date_add("fevence", 1), "fepago")
    overdue_instalments = schedule.where(overdue_period.has_days).select(
        *INSTALMENT_KEY, "importe", "fevence", "fepago"
    )
    customer_instalments = overdue_instalments.distinct().join(
        deduplicate_headers(headers, "cliente"), SALE_KEY
    )
    arrears_periods = merge_periods(
        customer_instalments,
        overdue_period,
        ["cliente"],
        number=lit(1),
        amount="importe",
    )
    return arrears_periods.select(
        "cliente",
        col("first_day").alias("desde"),
        col("last_day").alias("hasta"),
        col("periods").alias("cuotas"),
        col("number").alias("cuotas_maximo"),
        col("amount").cast(_INSTALMENT_SUM_TYPE).alias("importe_maximo"),
    )
