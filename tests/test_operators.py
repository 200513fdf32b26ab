"""Test operators against brute-force reference implementations on multi-partition data."""

from random import Random

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    least,
    lit,
    nullif,
    pmod,
    rank,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from martkit.operators import constraints
from martkit.operators.components import connected_components
from martkit.operators.foreign_keys import (
    ForeignKey,
    check_foreign_keys,
    compute_id_stats,
)
from martkit.operators.grouping import deduplicate_strict
from martkit.operators.ordered import (
    OrderedGroups,
    count_before,
    top_n_rows,
    max_before,
    min_after,
    number_rows,
    rank_descending,
)
from tests.support import collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

hypothesis_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows in group 0, including ties and nulls."""
    return spark.range(3000).select(
        when(col("id") % 3 == 0, 0).otherwise(F.hash("id") % 40).alias("group"),
        "id",
        nullif(pmod(xxhash64("id"), lit(900)), lit(7)).alias("value"),
    )


@hypothesis_settings
@given(st.sets(st.none() | st.text(max_size=3), max_size=60), st.integers(-5, 2**40))
@example({"Z", "a", "a ", "é", "￿", "😀", None}, 1)
def test_row_numbers_follow_code_point_order_from_any_start(spark, values, start):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    numbered = number_rows(df, "number", [asc_nulls_last("value")], start)
    sorted_values = sorted(values, key=lambda value: (value is None, value))
    assert collect_rows(numbered.rows) == list(enumerate(sorted_values, start))
    assert numbered.size == len(values)


def test_top_n_rows_output_spans_multiple_files(spark):
    top_df = top_n_rows(
        spark.range(10_000).repartition(3), "number", [desc("id")], 9000
    )
    assert collect_rows(top_df) == [
        (number, 10_000 - number) for number in range(1, 9001)
    ]
    assert len(top_df.inputFiles()) > 1


def test_running_aggregates_match_window_functions(skewed):
    groups = OrderedGroups.of(skewed, ["group"], ["id"]).where(col("id") % 5 != 0)
    result = groups.with_running(
        n=count_before(), high=max_before("value"), low=min_after("value")
    )
    window = Window.partitionBy("group").orderBy("id")
    expected = skewed.where(col("id") % 5 != 0).select(
        "*",
        row_number().over(window) - 1,
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min("value").over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert collect_rows(result.rows) == collect_rows(expected)


def test_ties_share_rank_across_partitions(skewed):
    df = skewed.withColumn("value", least(zeroifnull("value"), lit(100)))
    expected = rank().over(Window.partitionBy("group").orderBy(desc("value")))
    ranked = rank_descending(df, "rank", ["group"], "value", "id")
    assert collect_rows(ranked) == collect_rows(df.withColumn("rank", expected))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, spoke) for spoke in range(1000, 2000)),
        (9000, 9000),
    ]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(220)
    ] * 2

    component = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component[src] | component[dst]
        component.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in component.items() if node != min(nodes)
    ]

    result = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert collect_rows(result) == sorted(expected)


def test_foreign_key_check_handles_mixed_types_nulls_and_duplicate_parents(spark):
    children = [(1, "a"), (1, "b"), (1, "b"), (10, "a"), (9, None), (None, "a")]
    tables = {
        "child": spark.createDataFrame(children, "number int, kind string"),
        "parent": spark.createDataFrame(
            [(1, "a"), (1, "a"), (None, "b")], "id int, kind string"
        ),
    }
    tables["nothing"] = tables["child"].limit(0)
    keys = [
        ForeignKey("child", ("kind", "number"), "parent", ("kind", "id")),
        ForeignKey("child", ("number",), "parent", ("id",)),
        ForeignKey("nothing", ("number",), "nothing"),
    ]
    assert collect_rows(check_foreign_keys(tables, keys)) == [
        ("child.kind", 6, 2, 3, 2, "a"),
        ("child.number", 6, 1, 2, 2, "9"),
        ("nothing.number", 0, 0, 0, 0, None),
    ]


@hypothesis_settings
@given(st.lists(st.none() | st.integers(-130, 130) | st.integers(2**40, 2**40 + 3)))
@example([1, 1, 3])
@example([62, 63, 64, 65])
def test_id_stats_are_exact(spark, ids):
    stats = compute_id_stats(
        spark.createDataFrame([(x,) for x in ids], "id bigint"), "id"
    )
    distinct_ids = set(ids) - {None}
    assert stats == (
        len(ids),
        len(distinct_ids),
        min(distinct_ids, default=1),
        max(distinct_ids, default=0),
    )
    assert stats.has_gaps == any(
        x + 1 not in distinct_ids for x in sorted(distinct_ids)[:-1]
    )


def test_nulls_violate_only_not_null_constraint(spark):
    rows = [("😀😀", 0), ("ab ", 256), (None, None), ("😀😀", -1), ("", 255)]
    df = spark.createDataFrame(rows, "name string, score int")
    rules = [
        constraints.not_null("name"),
        constraints.max_length("name", 2),
        constraints.in_range("score", 0, 255),
    ]
    assert collect_rows(constraints.count_violations(df, rules)) == [
        ("name", "max_length", 1),
        ("name", "not_null", 1),
        ("score", "range", 2),
    ]
    assert collect_rows(constraints.count_duplicates(df, "name")) == [
        ("name", "unique", 1)
    ]
    assert collect_rows(
        df.where(constraints.violates_any(rules)),
        constraints.violated_rule_labels(rules),
    ) == [
        ("name:max_length,score:range",),
        ("name:not_null",),
        ("score:range",),
    ]


def test_deduplicate_strict_drops_exact_duplicates_and_fails_on_conflicts(spark):
    df = spark.createDataFrame(
        [(1, None), (1, None), (2, "x"), (2, None)], "key int, v string"
    )
    assert collect_rows(deduplicate_strict(df.where("key = 1"), "key")) == [(1, None)]
    with pytest.raises(Exception, match="key 2 has conflicting rows"):
        deduplicate_strict(df, "key").collect()
