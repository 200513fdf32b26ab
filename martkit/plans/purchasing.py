"""Reports on the hospital pharmacy's purchase orders."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from martkit.functions.money import zero_if_null
from martkit.plans.common import filter_received_orders
from martkit.sources.inputs import Source, read_tables

_HALF_CENT = Decimal("0.005")
_ORDER_SUM_TYPE = "decimal(22,2)"


def reconcile_purchase_estimates(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each purchase order's estimated total with its lines, and count suspicious lines.

    ``repetidas`` counts duplicate lines that differ only by id. ``incoherentes`` counts subtotals
    outside the rounding tolerance: the unit cost and the subtotal may each be off by half a cent.
    """
    orders, lines = read_tables(
        spark, source, "ordenes_compra", "detalle_ordenes_compra"
    )
    quantity = col("cantidad_solicitada")
    subtotal = col("subtotal")
    line_count = col("count")
    abs_error = F.abs(subtotal - quantity * col("costo_unitario_compra"))
    exceeds_tolerance = abs_error > (F.abs(quantity.cast("bigint")) + 1) * _HALF_CENT
    order_totals = (
        lines.groupBy(*lines.drop("detalle_orden_id").columns)
        .count()
        .groupBy("orden_id")
        .agg(
            F.sum(line_count).alias("lineas"),
            F.sum(subtotal * line_count).cast(_ORDER_SUM_TYPE).alias("total"),
            F.sum(line_count - 1).alias("repetidas"),
            F.sum(when(exceeds_tolerance, line_count)).alias("incoherentes"),
        )
    )
    return orders.join(order_totals, "orden_id", "left").select(
        "orden_id",
        zero_if_null("lineas").alias("lineas"),
        zero_if_null("total").alias("total_lineas"),
        (col("costo_total_estimado") - zero_if_null("total"))
        .cast(_ORDER_SUM_TYPE)
        .alias("diferencia"),
        zero_if_null("repetidas").alias("repetidas"),
        zero_if_null("incoherentes").alias("incoherentes"),
    )


def medicine_last_purchase_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each medicine's latest and quantity-weighted average cost from received orders.

    For the latest cost, ties on the order date are broken by the highest line id.
    """
    orders, lines = read_tables(
        spark, source, "ordenes_compra", "detalle_ordenes_compra"
    )
    quantity = col("cantidad_solicitada")
    cost = col("costo_unitario_compra")
    purchases = lines.where(
        col("medicamento_id").isNotNull() & cost.isNotNull() & (quantity > 0)
    ).join(
        filter_received_orders(orders).where(col("fecha_emision").isNotNull()),
        "orden_id",
    )
    last_cost = max_by(cost, struct("fecha_emision", "detalle_orden_id"))
    return purchases.groupBy("medicamento_id").agg(
        F.max("fecha_emision").alias("ultima_compra"),
        last_cost.alias("costo_unitario_ultima_compra"),
        F.sum(quantity).alias("unidades"),
        (F.sum(quantity * cost).cast("double") / F.sum(quantity)).alias("costo_medio"),
    )
