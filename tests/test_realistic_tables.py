"""Test weighted sampling and exact distinct-pair counts in generated tables."""

from collections import Counter
from itertools import product

from martkit.pharmacy.generator import PharmacyGenerator
from martkit.pharmacy.populate import (
    populate_exact_stock,
    populate_order_lines_by_demand,
)
from tests.support import (
    assert_consecutive_keys,
    assert_count_near_expected,
    collect_rows,
    fetch_sql_rows,
)


def test_order_lines_sample_costed_medicines_in_proportion_to_demand(spark, medium):
    demand = dict(
        fetch_sql_rows(
            """SELECT medicamento_id, count(*) FROM detalle_ordenes_compra
               JOIN medicamentos USING (medicamento_id)
               WHERE costo_unitario_ultima_compra IS NOT NULL GROUP BY ALL""",
            medium,
        )
    )
    lines = populate_order_lines_by_demand(spark, medium)
    sample_counts = Counter(
        medicine for (medicine,) in collect_rows(lines, "medicamento_id")
    )
    assert [(sample_counts.total(),)] == fetch_sql_rows(
        "SELECT 4 * count(*) FROM ordenes_compra", medium
    )
    assert sample_counts.keys() <= demand.keys()
    for medicine, weight in demand.items():
        assert_count_near_expected(
            sample_counts[medicine],
            sample_counts.total() * weight / sum(demand.values()),
        )
    assert_consecutive_keys(lines, "detalle_orden_id")


def test_weighted_prescription_lines_are_independent_of_partitioning(
    spark, many_partitions
):
    weights = [(1, 97.0), (2**40, 3.0), (3, 0.0), (4, None), (5, -1.0)]
    medicines = spark.createDataFrame(weights, "medicamento_id long, uso double")
    prescriptions = spark.range(1, 50).toDF("receta_id")
    single_partition_df, multi_partition_df = (
        PharmacyGenerator(spark).prescription_lines(
            prescriptions, df, 20_000, weight="uso"
        )
        for df in (medicines.coalesce(1), medicines.repartition(5))
    )
    assert collect_rows(single_partition_df) == collect_rows(multi_partition_df)
    sample_counts = dict(
        collect_rows(single_partition_df.groupBy("medicamento_id").count())
    )
    assert sample_counts.keys() == {1, 2**40} and sum(sample_counts.values()) == 20_000
    assert_count_near_expected(sample_counts[2**40], 600)


def test_exact_stock_distinct_pair_count_matches_source_row_count(spark, medium):
    stock = populate_exact_stock(spark, medium)
    valid_pairs_sql = """SELECT count(DISTINCT (lote_id, organizacion_id)) FROM drawn
                     JOIN lotes USING (lote_id) SEMI JOIN stock USING (organizacion_id)
                     WHERE estado = 'Disponible'
                       AND cantidad_actual BETWEEN 0 AND cantidad_inicial"""
    expected = fetch_sql_rows("SELECT count(*) FROM stock", medium)
    assert (
        fetch_sql_rows(valid_pairs_sql, medium, drawn=stock)
        == expected
        == [(stock.count(),)]
    )
    assert_consecutive_keys(stock, "stock_id")


def test_exact_stock_returns_all_pairs_when_fewer_than_requested(spark, tables):
    def make_lot(lot_id, quantity, status="Disponible"):
        return {"lote_id": lot_id, "cantidad_inicial": quantity, "estado": status}

    lots = [
        make_lot(1, 10),
        make_lot(2**40, 0),
        make_lot(3, None),
        make_lot(4, 10, "Vencido"),
    ]
    stock_rows = [(n, 1, [7, 9, None][n % 3], 1) for n in range(30)]
    stock = populate_exact_stock(spark, tables(lotes=lots, stock=stock_rows))
    assert collect_rows(stock, "lote_id", "organizacion_id") == list(
        product([1, 2**40], [7, 9])
    )
