"""Running totals. Each micro-batch is aggregated separately and merged into a small totals table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from martkit.functions.dates import to_calendar_date, month_label
from martkit.functions.grades import (
    valid_satisfaction_score,
    delivery_delay,
    promoter_class,
)
from martkit.operators.merge import add_to_totals
from martkit.operators.sale_lookup import WantedSales, cluster_by_sale
from martkit.plans.common import (
    filter_dated_headers,
    deduplicate_headers,
    of_same_sales,
)
from martkit.plans.summaries import brand_weekday_totals
from martkit.sources.inputs import Source, read_table
from martkit.sources.schemas import BIGINT, DATE, SALE_KEY, TEXT, TOTAL, schema_of
from martkit.sources.scratch import materialize
from martkit.sources.tables import Database, Table
from martkit.streaming.running import start_batches

WEEKDAY_SALES_SCHEMA = schema_of(
    marca=TEXT, trimestre=TEXT, diasemana=TEXT, lineas=BIGINT, venta=TOTAL
)
SERVICE_LEVELS_SCHEMA = schema_of(
    idfecha=DATE,
    documentos=BIGINT,
    puntuales=BIGINT,
    retrasados=BIGINT,
    detractores=BIGINT,
    promotores=BIGINT,
    tardios=BIGINT,
)
_SALE_DAYS_SCHEMA = schema_of(documento=TEXT, tipodoc=TEXT, fecha=DATE)
_COUNTED_SALES_SCHEMA = schema_of(mes=TEXT, documento=TEXT, tipodoc=TEXT)


def get_weekday_sales_table(database: Database) -> Table:
    """Return the table that ``keep_weekday_sales`` maintains."""
    return database.table("ventas_dia_semana", WEEKDAY_SALES_SCHEMA)


def get_service_levels_table(database: Database) -> Table:
    """Return the table that ``keep_service_levels`` maintains."""
    return database.table("servicio_diario", SERVICE_LEVELS_SCHEMA)


def keep_weekday_sales(
    lines: DataFrame,
    lookups: Source,
    database: Database,
    *,
    every: str | None = None,
    reload_headers: bool = False,
) -> StreamingQuery:
    """Maintain sales totals per brand, quarter and weekday from a stream of sale lines.

    ``lookups`` provides the ``documento`` and ``producto`` tables. Sale dates are copied from it
    once and clustered by sale key, so each batch reads only the dates it needs; restart with
    ``reload_headers`` after the headers change. Lines without a matching header are not counted;
    if headers can lag behind lines, use ``match_headers_and_lines`` first.
    """
    totals_table = get_weekday_sales_table(database)
    dates_table = database.table("ventas_dia_semana_fechas", _SALE_DAYS_SCHEMA)
    if reload_headers or not dates_table.is_loaded():
        headers = filter_dated_headers(read_table(database.spark, lookups, "documento"))
        dates_table.replace(
            cluster_by_sale(
                deduplicate_headers(headers, to_calendar_date("fecha").alias("fecha"))
            )
        )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        products_df = read_table(database.spark, lookups, "producto")
        sales_df = WantedSales.of(batch_df).among(dates_table.read())
        increments_df = brand_weekday_totals(sales_df, batch_df, products_df)
        add_to_totals(
            totals_table, increments_df, ["marca", "trimestre", "diasemana"], tag
        )

    return start_batches(lines, process_batch, database, "weekday_sales", every)


def keep_service_levels(
    headers: DataFrame, database: Database, *, every: str | None = None
) -> StreamingQuery:
    """Count on-time and delayed deliveries, detractors, promoters and late headers per sale date.

    ``tardios`` counts headers that arrived more than 24 hours after the sale. Resent headers are
    deduplicated with no time limit: the keys of counted sales are stored by month, and each batch
    reads only the months it contains.
    """
    totals_table = get_service_levels_table(database)
    counted_table = database.table("servicio_diario_ventas", _COUNTED_SALES_SCHEMA)
    delay = delivery_delay()
    nps_class = promoter_class(valid_satisfaction_score())
    flags = {
        "puntuales": delay <= 0,
        "retrasados": delay > 0,
        "detractores": nps_class == "DETRACTORES",
        "promotores": nps_class == "PROMOTORES",
        "tardios": col("fechacarga") - col("fecha") > expr("INTERVAL 24 HOURS"),
    }

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        # One value per calendar month, so the collected list stays small for any batch size.
        months = [month for (month,) in batch_df.select("mes").distinct().collect()]
        duplicates_df = of_same_sales(
            counted_table.read().where(col("mes").isin(months)), batch_df
        )
        new_df = materialize(
            batch_df.distinct().join(duplicates_df, SALE_KEY, "left_anti")
        )
        increments_df = new_df.groupBy("idfecha").agg(
            count("*").alias("documentos"),
            *(count_if(name).alias(name) for name in flags),
        )
        # Write the totals first: until the keys are stored, a retry identifies the same sales as new.
        add_to_totals(totals_table, increments_df, ["idfecha"], tag)
        counted_table.append(
            new_df.select("mes", *SALE_KEY).sortWithinPartitions("mes"), tag=tag
        )

    flagged_df = filter_dated_headers(headers).select(
        *SALE_KEY,
        to_calendar_date("fecha").alias("idfecha"),
        month_label("fecha").alias("mes"),
        *(flag.alias(name) for name, flag in flags.items()),
    )
    return start_batches(flagged_df, process_batch, database, "service_levels", every)
