"""Inventory reports for the hospital pharmacy."""

from datetime import date
from decimal import Decimal
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, when

from martkit.functions.dates import month_label
from martkit.functions.draws import SeededRandom
from martkit.functions.money import sum_or_zero
from martkit.operators.alias import AliasTable
from martkit.operators.grouping import union_all
from martkit.operators.intervals import Period, sum_overlapping, subtract_periods
from martkit.operators.sampling import Pool, numbered_range
from martkit.pharmacy.vocabulary import AVAILABLE, CANCELLED
from martkit.sources.inputs import Source, read_tables
from martkit.sources.scratch import materialize


def stock_value_by_expiry(
    spark: SparkSession, source: Source, *, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Aggregate stock value at cost by hospital unit and expiry month.

    ``vencimiento`` is the expiry month, ``VENCIDO`` if expired before ``as_of``, or ``SIN FECHA``
    if the date is null. ``disponibles`` is the quantity in lots marked as available, even if they
    have expired. ``sin_costo`` is the quantity excluded from ``valor`` because the lot, medicine or
    cost is unknown.
    """
    stock, lots, medicines = read_tables(
        spark, source, "stock", "lotes", "medicamentos"
    )
    quantity = col("units")
    cost = col("costo_unitario_ultima_compra")
    expiry_bucket = (
        when(col("fecha_vencimiento").isNull(), "SIN FECHA")
        .when(col("fecha_vencimiento") < as_of, "VENCIDO")
        .otherwise(month_label("fecha_vencimiento"))
    )
    # Pre-aggregate by unit and lot to reduce skew from hot or null lot ids and deduplicate lots.
    return (
        stock.where(col("organizacion_id").isNotNull() & (col("cantidad_actual") > 0))
        .groupBy("organizacion_id", "lote_id")
        .agg(F.sum("cantidad_actual").alias("units"))
        .join(lots.join(medicines, "medicamento_id", "left"), "lote_id", "left")
        .groupBy("organizacion_id", expiry_bucket.alias("vencimiento"))
        .agg(
            count("lote_id").alias("lotes"),
            F.sum(quantity).alias("unidades"),
            sum_or_zero(when(col("estado") == AVAILABLE, quantity)).alias(
                "disponibles"
            ),
            sum_or_zero(quantity * cost).cast("decimal(33,2)").alias("valor"),
            sum_or_zero(when(cost.isNull(), quantity)).alias("sin_costo"),
        )
    )


def sample_stock_for_audit(
    spark: SparkSession,
    source: Source,
    *,
    share: Decimal = Decimal("0.1"),
    seed: int = 42,
) -> DataFrame:
    """Select a value-weighted sample and a uniform sample of stock rows for a physical count.

    For each ``metodo``, the sample size is ``share`` of the stock row count, rounded up, and draws
    are numbered in ``extraccion``. ``valor`` samples with replacement, weighted by positive value
    at cost; ``simple`` samples without replacement. Results are deterministic for a given seed,
    regardless of partitioning.
    """
    if not 0 <= share <= 1:
        raise ValueError("the share must lie between 0 and 1")
    stock, lots, medicines = read_tables(
        spark, source, "stock", "lotes", "medicamentos"
    )
    value = (col("cantidad_actual") * col("costo_unitario_ultima_compra")).cast(
        "decimal(23,2)"
    )
    stock_with_cost = stock.join(
        lots.join(medicines, "medicamento_id"), "lote_id", "left"
    )
    stock_values = materialize(stock_with_cost.select("stock_id", value.alias("valor")))
    pool = Pool.of(stock_values, "stock_id")
    alias_table = AliasTable.of(stock_values, "stock_id", "valor")
    sample_size = ceil(pool.size * Decimal(str(share)))
    rng = SeededRandom(seed, "auditoria", "extraccion")
    samples = {
        "valor": alias_table.draw_for(
            numbered_range(spark, "extraccion", sample_size), rng
        ),
        "simple": pool.draw_distinct("extraccion", sample_size, rng),
    }
    return union_all(
        sample.select(lit(method).alias("metodo"), "extraccion", *stock_values.columns)
        for method, sample in samples.items()
    )


def medicine_supply_gaps(
    spark: SparkSession,
    source: Source,
    *,
    since: date = date(2024, 1, 1),
    until: date = date(2025, 12, 31),
) -> DataFrame:
    """Find the date ranges in which a catalog medicine has no unexpired lot.

    A lot covers the interval from its entry date to its expiry date (open-ended if null),
    regardless of its current status. Each gap spans ``desde`` to ``hasta`` inclusive, and ``dias``
    is its length in days. ``unidades_pedidas`` sums the positive quantities on order at any point
    in the gap. A non-cancelled order counts from its issue date to its expected delivery date, if
    it has one.
    """
    medicines, lots, orders, lines = read_tables(
        spark,
        source,
        "medicamentos",
        "lotes",
        "ordenes_compra",
        "detalle_ordenes_compra",
    )
    medicine_key = ["medicamento_id"]
    quantity = col("cantidad_solicitada")
    report_period = Period(lit(since), lit(until))
    lot_period = Period("fecha_ingreso", "fecha_vencimiento")
    gaps = materialize(
        subtract_periods(medicines, report_period, lots, lot_period, medicine_key)
    )
    non_cancelled_orders = orders.where(~col("estado").eqNullSafe(CANCELLED))
    order_lines = lines.where(quantity > 0).join(non_cancelled_orders, "orden_id")
    gap_period = Period("first_day", "last_day")
    order_period = Period("fecha_emision", "fecha_entrega_esperada")
    return sum_overlapping(
        gaps,
        gap_period,
        order_lines,
        medicine_key,
        unidades_pedidas=(order_period, quantity),
    ).select(
        *medicine_key,
        col("first_day").alias("desde"),
        col("last_day").alias("hasta"),
        (datediff("last_day", "first_day") + 1).alias("dias"),
        "unidades_pedidas",
    )
