"""Test that bitmap-based distinct buyer counts match a full scan, regardless of load history."""

import random
from collections import defaultdict
from itertools import product
from pathlib import Path

import pytest

from martkit.mart.buyers import BuyersCube, count_buyers, load_buyers_cube
from martkit.sources.tables import Database
from tests.small_shop import HEADERS, TABLES
from tests.support import collect_rows, fetch_sql_rows
from tests.volumes import count_shuffled_rows, collect_shuffle_metrics

REFERENCE_COUNT_SQL = """
    SELECT {by} count(DISTINCT cliente), count(*)
    FROM detadoc JOIN producto USING (producto)
    JOIN (SELECT DISTINCT documento, tipodoc, cliente, fecha FROM documento)
    USING (documento, tipodoc)
    JOIN (SELECT cliente, last(zona ORDER BY fechacarga) AS zona FROM cliente GROUP BY 1)
    USING (cliente)
    JOIN zona USING (zona)
    WHERE marca IN {brands} AND idciudad IN {cities}
      AND year(fecha) || '-T' || quarter(fecha) IN {quarters}
    GROUP BY ALL ORDER BY ALL
"""


def test_filtered_counts_use_only_the_summary_table(spark, medium, location):
    levels_df = load_buyers_cube(spark, medium, location=location)
    assert all("/cubo_compradores/" in path for path in levels_df.inputFiles())
    cities = [
        city
        for (city,) in collect_rows(levels_df.select("idciudad").dropna().distinct())
    ][::2]
    filters = {
        "brands": ["M1", "M2", "M7"],
        "cities": cities,
        "quarters": ["2006-T1", "2009-T3"],
    }
    for group_cols in [], ["marca"]:
        expected = fetch_sql_rows(
            REFERENCE_COUNT_SQL.format(by="marca," * len(group_cols), **filters), medium
        )
        assert expected[0][-2] > 0
        assert (
            collect_rows(count_buyers(spark, location, by=group_cols, **filters))
            == expected
        )
    assert collect_rows(count_buyers(spark, location, brands=[])) == [(0, 0)]


@pytest.mark.parametrize("table", ["cubo_pendiente", "cubo_compradores", "cubo_ventas"])
def test_interrupted_overlapping_and_repeated_loads_do_not_double_count(
    spark, shop, tables, location, crash, table
):
    cube = BuyersCube(Database(spark, location))
    cube.add(tables(**TABLES | {"documento": HEADERS[:2]}))
    files_before = set(Path(location, "cubo_compradores").rglob("*.parquet"))
    with crash(table):
        cube.add(tables(**TABLES | {"documento": HEADERS[1:5]}))
    for _ in range(2):
        BuyersCube(Database(spark, location)).add(shop)
    assert collect_rows(cube.buyers(by=["marca"])) == [("M1", 3, 5), ("M2", 2, 4)]
    assert collect_rows(cube.buyers()) == [(3, 9)]
    assert files_before < set(Path(location, "cubo_compradores").rglob("*.parquet"))


def test_retention_matches_python_sets_across_years_gaps_and_loads(spark, location):
    rng = random.Random(5)
    cube = BuyersCube(Database(spark, location))
    labels = {n: f"{n // 4}-T{n % 4 + 1}" for n in (7600, 8026, 8027, 8028, 8030, 8031)}
    buyers_by_quarter = {n: set(rng.choices(range(200), k=90)) for n in labels}
    bitmap_rows = [
        (rng.choice("AB"), "1", labels[n], buyer // 63, 1 << buyer % 63, 1)
        for n, buyers in buyers_by_quarter.items()
        for buyer in [*buyers] * 2
    ]
    cube.summary.append(spark.createDataFrame(bitmap_rows, cube.summary.schema))
    expected, seen = [], set()
    for n, current in buyers_by_quarter.items():
        previous = buyers_by_quarter.get(n - 1, set())
        expected.append(
            (
                labels[n],
                *map(
                    len,
                    (
                        current,
                        current - seen,
                        current & previous,
                        current & seen - previous,
                    ),
                ),
            )
        )
        seen |= current
    assert collect_rows(cube.retention()) == expected


def test_all_levels_shuffles_bitmaps_once_and_deduplicates_buyers_across_cities(
    spark, location
):
    rng = random.Random(6)
    cube = BuyersCube(Database(spark, location))
    bitmap_rows = []
    buyers_by_cell = defaultdict(list)
    for buyer in rng.choices(range(400), k=900):
        brand = rng.choice("AB")
        quarter = rng.choice(["2006-T1", "2006-T2", "2007-T1"])
        city = rng.choice("01") if buyer < 10 else str(buyer // 150)
        bitmap_rows.append((brand, city, quarter, buyer // 63, 1 << buyer % 63, 1))
        for cell in product(
            (brand, None), (city, None), (quarter, quarter[:4], "TOTAL")
        ):
            buyers_by_cell[cell].append(buyer)
    cube.summary.append(spark.createDataFrame(bitmap_rows, cube.summary.schema))
    expected = [
        (*cell, len(set(buyers)), len(buyers))
        for cell, buyers in buyers_by_cell.items()
    ]
    assert sorted(collect_rows(cube.all_levels()), key=str) == sorted(expected, key=str)
    assert count_shuffled_rows(
        collect_shuffle_metrics(cube.all_levels()), "palabra"
    ) == len(bitmap_rows)
