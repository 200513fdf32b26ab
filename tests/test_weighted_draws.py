"""Weighted sampling and sampling without replacement have correct probabilities under any partitioning."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations, product

import pytest
from pyspark.sql.functions import array

from martkit.functions.draws import SeededRandom
from martkit.operators.alias import AliasTable
from martkit.operators.sampling import Pool, sample_distinct_pairs, numbered_range
from martkit.plans.inventory import sample_stock_for_audit
from martkit.sources.inputs import read_table
from tests.small_shop import BIG_ID
from tests.support import (
    assert_consecutive_keys,
    assert_count_near_expected,
    get_physical_plan,
    collect_rows,
    fetch_sql_rows,
)

DRAWS = SeededRandom(1, "test", "n")

STOCK_VALUE_SQL = """
    SELECT stock_id, cantidad_actual * costo_unitario_ultima_compra, organizacion_id, medicamento_id
    FROM stock LEFT JOIN lotes USING (lote_id) LEFT JOIN medicamentos USING (medicamento_id)
"""


@pytest.mark.parametrize(
    "weights",
    [
        [random.Random(n).paretovariate(0.7) for n in range(500)],
        [1e9, *[1.0] * 300],
        [*[1e-9] * 3, *[1.0] * 300],
        [1.0, 3.0, 2.0] * 50,
        [5.0] * 40,
        [7.0],
    ],
    ids=["long tail", "one giant", "few dwarfs", "exact fits", "equal", "single"],
)
def test_alias_table_probabilities_match_weights(spark, many_partitions, weights):
    rows = list(enumerate([*weights, None, 0.0, -1.0, float("nan"), float("inf")]))
    alias_table = AliasTable.of(
        spark.createDataFrame(rows, "id long, weight double"), "id", "weight"
    )
    slots = collect_rows(alias_table.slots, "slot", "own.id", "share", "alias.id")
    probabilities = defaultdict(float)
    assert [slot for slot, *_ in slots] == list(range(len(weights)))
    for _, primary_id, share, alias_id in slots:
        assert 0 < share <= 1
        probabilities[primary_id] += share / len(weights)
        probabilities[alias_id] += (1 - share) / len(weights)
    assert probabilities.pop(None, 0) == 0
    expected = {n: weight / sum(weights) for n, weight in enumerate(weights)}
    assert probabilities == pytest.approx(expected, rel=1e-5, abs=0)


@pytest.mark.parametrize("size", [1, 2, 7, 64, 1009])
def test_distinct_integers_are_a_permutation(spark, size):
    sampled_df = numbered_range(spark, "n", size).select(
        DRAWS.distinct_integer("x", size).alias("x")
    )
    assert_consecutive_keys(sampled_df, "x")


def test_permutations_of_small_range_are_equally_likely(spark):
    permutation_columns = [DRAWS.distinct_integer(f"try {n}", 3) for n in range(600)]
    df = numbered_range(spark, "n", 3).select("n", array(*permutation_columns))
    counts = Counter(zip(*(positions for _, positions in collect_rows(df))))
    for permutation in permutations([1, 2, 3]):
        assert_count_near_expected(counts[permutation], 100)


def test_samples_exactly_n_distinct_pairs_without_shuffle_sort_or_aggregate(spark):
    left_pool, right_pool = (
        Pool.of(spark.range(5, 5 + n).toDF(f"of_{n}"), f"of_{n}") for n in (7, 9)
    )
    pairs_df = sample_distinct_pairs(left_pool, right_pool, "n", 63, DRAWS)
    assert collect_rows(pairs_df, "of_7", "of_9") == list(
        product(range(5, 12), range(5, 14))
    )
    assert (
        collect_rows(sample_distinct_pairs(left_pool, right_pool, "n", 20, DRAWS))
        == collect_rows(pairs_df)[:20]
    )
    assert not any(
        operator in get_physical_plan(pairs_df)
        for operator in ("Exchange", "Sort", "Aggregate")
    )
    with pytest.raises(ValueError, match="64 different"):
        sample_distinct_pairs(left_pool, right_pool, "n", 64, DRAWS)


def test_audit_sample_matches_expected_distribution(spark, large):
    stock_by_id = {row[0]: row for row in fetch_sql_rows(STOCK_VALUE_SQL, large)}
    audit_rows = collect_rows(sample_stock_for_audit(spark, large))
    sample_size = -(-len(stock_by_id) // 10)
    assert [row[:2] for row in audit_rows] == list(
        product(["simple", "valor"], range(1, sample_size + 1))
    )
    assert all(
        value == stock_by_id[stock_id][1] for _, _, stock_id, value in audit_rows
    )
    assert len({row[2] for row in audit_rows[:sample_size]}) == sample_size

    def get_buckets(row):
        stock_id, value, organization_id, medicine_id = row
        return enumerate(
            [stock_id // 5000, len(str(value)), organization_id, medicine_id]
        )

    for sample, weight_fn in (audit_rows[:sample_size], lambda row: 1), (
        audit_rows[sample_size:],
        lambda row: max(row[1] or 0, 0),
    ):
        total_weight = sum(map(weight_fn, stock_by_id.values()))
        expected = Counter()
        for row in stock_by_id.values():
            expected.update(
                dict.fromkeys(
                    get_buckets(row), float(sample_size * weight_fn(row) / total_weight)
                )
            )
        counts = Counter(
            bucket for row in sample for bucket in get_buckets(stock_by_id[row[2]])
        )
        for bucket in expected:
            assert_count_near_expected(counts[bucket], expected[bucket])
        assert all(weight_fn(stock_by_id[row[2]]) for row in sample)


def test_audit_sample_depends_on_seed_but_not_partitioning(spark, medium, configured):
    expected = collect_rows(sample_stock_for_audit(spark, medium))
    table_names = "stock", "lotes", "medicamentos"
    repartitioned_inputs = {
        name: read_table(spark, medium, name).repartition(5) for name in table_names
    }
    with configured(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    ):
        assert (
            collect_rows(sample_stock_for_audit(spark, repartitioned_inputs))
            == expected
        )
    assert collect_rows(sample_stock_for_audit(spark, medium, seed=1)) != expected


def test_stock_with_null_value_appears_only_in_uniform_sample(spark, tables):
    folder = tables(stock=[(1, None, 7, 4), (BIG_ID, 404, 7, -1)])
    audit_df = sample_stock_for_audit(spark, folder, share=Decimal("0.51"))
    assert collect_rows(audit_df.drop("extraccion")) == [
        ("simple", 1, None),
        ("simple", BIG_ID, None),
    ]
    assert audit_df.dtypes[1:] == [
        ("extraccion", "bigint"),
        ("stock_id", "bigint"),
        ("valor", "decimal(23,2)"),
    ]
