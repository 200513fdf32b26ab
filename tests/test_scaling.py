"""Tests that physical plans scale to large and skewed data."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    format_string,
    lit,
    monotonically_increasing_id,
    pmod,
    timestamp_add,
    when,
    xxhash64,
)

from martkit.jobs import JOBS
from martkit.mart.staging import bucket_sales
from martkit.operators import sale_lookup
from martkit.operators.grouping import prepare_for_skew_join
from martkit.operators.sale_lookup import WantedSales, cluster_by_sale
from martkit.plans.common import of_same_sales, aggregate_sale_totals
from martkit.plans.summaries import brand_weekday_totals
from martkit.sources.inputs import read_table
from martkit.sources.schemas import INPUT_SCHEMAS, SALE_KEY
from martkit.sources.scratch import materialize
from martkit.sources.tables import Database
from tests.support import get_physical_plan, collect_rows

REPORTS = [job for job in JOBS.values() if job.__module__.startswith("martkit.plans")]

# Lower the size thresholds so that Spark treats the test tables as large.
LARGE_TABLE_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def get_skewed_join_keys(df):
    """Execute a DataFrame and return the first key of each join that AQE split for skew."""
    df.collect()
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", get_physical_plan(df)))


@pytest.fixture(scope="module")
def hot_sale(spark, medium, tmp_path_factory):
    """Return skewed source tables in which a third of all lines belong to one sale."""
    source = {name: read_table(spark, medium, name) for name in INPUT_SCHEMAS}
    sale = (
        source["documento"].where("fecha BETWEEN '2006-01-01' AND '2006-03-01'").first()
    )
    is_hot = monotonically_increasing_id() % 3 == 0
    skewed_key_cols = {
        name: when(is_hot, sale[name]).otherwise(col(name)) for name in SALE_KEY
    }
    path = str(tmp_path_factory.mktemp("hot") / "lines")
    source["detadoc"].withColumns(skewed_key_cols).repartition(8).write.parquet(path)
    return source | {"detadoc": spark.read.parquet(path)}


@pytest.mark.parametrize("job", REPORTS)
def test_reports_avoid_python_udfs_cross_joins_and_unpartitioned_windows(
    spark, tiny, job
):
    plan = get_physical_plan(job(spark, tiny))
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def test_predicate_pushdown_and_column_pruning(spark, tiny, configured):
    with configured({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(JOBS["top_weekdays"](spark, tiny))
    assert (
        "GreaterThanOrEqual(fecha,2006-01-01T00:00), LessThan(fecha,2006-04-01T00:00)"
        in plan
    )
    assert "EqualTo(marca,M1)" in plan
    assert (
        "ReadSchema: struct<documento:string,tipodoc:string,fecha:timestamp_ntz>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("top_weekdays", {}),
        ("yearly_sales_detail", {"year": 2006}),
        ("customer_purchases_in_months", {}),
        ("sales_by_product_hierarchy", {}),
        ("top_weekdays_per_brand_quarter", {}),
        ("approx_customers_per_brand", {}),
        ("sample_whole_sales", {"chance": 1.0}),
    ],
)
def test_hot_sale_key_triggers_skew_join(spark, hot_sale, configured, name, options):
    with configured(LARGE_TABLE_CONF):
        assert "documento" in get_skewed_join_keys(
            JOBS[name](spark, hot_sale, **options)
        )


def test_skew_join_with_aggregate_requires_prepare_for_skew_join(hot_sale, configured):
    lines_df = hot_sale["detadoc"]
    counts_df = lines_df.groupBy("documento").count()
    with configured(LARGE_TABLE_CONF):
        assert get_skewed_join_keys(lines_df.join(counts_df, "documento")) == set()
        assert get_skewed_join_keys(
            lines_df.join(prepare_for_skew_join(counts_df), "documento")
        ) == {"documento"}


@pytest.mark.parametrize(
    "look_up",
    [
        of_same_sales,
        lambda headers_df, lines_df: WantedSales.of(lines_df).among(headers_df),
    ],
)
def test_hot_sale_key_triggers_skew_join_in_micro_batch(hot_sale, configured, look_up):
    lines_df = hot_sale["detadoc"]
    with configured(LARGE_TABLE_CONF):
        headers_df = look_up(hot_sale["documento"], lines_df)
        totals_df = brand_weekday_totals(headers_df, lines_df, hot_sale["producto"])
        assert "documento" in get_skewed_join_keys(totals_df)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the final executed plan of each DataFrame written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        writer._df.collect()
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    ("name", "product", "customer", "split"),
    [
        ("load_fact_sales", "PR01", "CL10", {"idproducto", "idcliente"}),
        ("load_fact_sales", None, None, {"idproducto", "idcliente"}),
        ("export_sales_detail", "PR01", "CL10", {"producto", "cliente"}),
        ("export_sales_detail", None, None, set()),
    ],
)
def test_hot_and_null_dimension_keys_use_skew_join_or_are_filtered_before_shuffle(
    spark,
    medium,
    configured,
    many_partitions,
    written_plans,
    name,
    product,
    customer,
    split,
):
    source = {table: read_table(spark, medium, table) for table in INPUT_SCHEMAS}
    hot_keys = ("detadoc", "producto", product), ("documento", "cliente", customer)
    for table, column, value in hot_keys:
        skewed_col = when(pmod(xxhash64(*SALE_KEY), lit(2)) == 0, value).otherwise(
            col(column)
        )
        source[table] = materialize(
            source[table].withColumn(column, skewed_col).repartition(8)
        )
    with configured(LARGE_TABLE_CONF):
        JOBS[name](spark, source)
    assert set(re.findall(r"Join\(skew=true\) \[(\w+)#", written_plans[-1])) >= split
    assert split or all(
        f"isnotnull({key}#" in written_plans[-1] for key in ("producto", "cliente")
    )


def test_dimension_load_scans_source_once(spark, tiny, written_plans):
    JOBS["load_dim_efficiency"](spark, tiny, runs=1)
    assert sum("fechaentrega" in plan for plan in written_plans) == 1


def test_recommendations_aggregate_lines_before_shuffling_by_product(
    spark, tiny, many_partitions, written_plans
):
    JOBS["recommend_products"](spark, tiny, passes=0)
    final_plan = written_plans[0].partition("Initial Plan")[0]
    assert re.search(r"(?s)Join\S* \[producto#.*partial_count", final_plan)


def test_sale_totals_shuffle_each_table_once(hot_sale, many_partitions):
    totals_df = aggregate_sale_totals(
        hot_sale["documento"], hot_sale["detadoc"], "cliente", "fecha"
    )
    assert get_physical_plan(totals_df).count("Exchange") == 2


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_small_sale_lookup_avoids_full_history_scan(
    spark, configured, many_partitions, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(sale_lookup, "BROADCAST_SALES", broadcast_limit)
    document_id_col = format_string("%06d", col("id") * 7 % 100_000).alias("documento")
    sales_df = spark.range(100_000).select(document_id_col, lit("F").alias("tipodoc"))
    with configured({"spark.sql.shuffle.partitions": "20"}):
        history_df = materialize(cluster_by_sale(sales_df))
    matched_df = WantedSales.of(
        sales_df.where("documento IN ('000005', '099990')")
    ).among(history_df)
    with configured({"spark.sql.adaptive.enabled": "false"}):
        assert sorted(matched_df.collect()) == [("000005", "F"), ("099990", "F")]
    if broadcast_limit:
        plan = matched_df._jdf.queryExecution().executedPlan()
        scan = plan.collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() < 20_000
        assert "Exchange hashpartitioning" not in plan.toString()


@pytest.mark.parametrize(
    "last_day, share", [("2009-03-02", 0.002), ("2009-03-21", 0.02)]
)
def test_lookup_key_ranges_stay_selective_with_late_sales(
    spark, large, last_day, share
):
    headers_df = read_table(spark, large, "documento")
    arrivals_df = read_table(spark, large, "detadoc_llegadas")
    delivery_df = arrivals_df.where(
        col("fechacarga").cast("date").between("2009-03-02", last_day)
    )
    lookup = WantedSales.of(delivery_df)
    assert collect_rows(lookup.among(headers_df)) == collect_rows(
        headers_df.join(delivery_df, SALE_KEY, "left_semi")
    )
    assert 0 < headers_df.where(lookup._in_ranges).count() < share * headers_df.count()


def test_customer_with_many_versions_and_sales_avoids_join_explosion(
    spark, many_partitions
):
    n, offset_seconds = 200_000, col("id")
    timestamp_col = timestamp_add(
        "SECOND", offset_seconds, lit("2006-01-01").cast("timestamp_ntz")
    )
    base_df = spark.range(n).withColumns(
        {
            **dict.fromkeys(["cliente", "tipodoc", "zona"], lit("X")),
            **dict.fromkeys(["cantidad", "precunit"], lit(1)),
            **dict.fromkeys(["fecha", "fechacarga"], timestamp_col),
            "documento": offset_seconds.cast("string"),
            "calificacion": when(offset_seconds % 4 == 0, "a"),
        }
    )
    source = {
        "documento": base_df.select(*SALE_KEY, "cliente", "fecha"),
        "detadoc": base_df.select(*SALE_KEY, "cantidad", "precunit"),
        "cliente": base_df.select("cliente", "calificacion", "zona", "fechacarga"),
        "zona": spark.sql("SELECT 'X' AS zona, '1' AS idciudad"),
    }
    assert collect_rows(JOBS["sales_by_category_at_sale_time"](spark, source)) == [
        (2006, "1", "ALTA", 1, n / 4),
        (2006, "1", "NORMAL", 1, 3 * n / 4),
    ]
    periods_df = JOBS["customer_history"](spark, source)
    summary_df = periods_df.agg(
        count_distinct("periodo"), F.max("periodo"), count("hasta")
    )
    assert collect_rows(summary_df) == [(n / 2, n / 2, n / 2 - 1)]


def test_bucketed_sales_are_joined_without_a_shuffle(
    spark, tiny, location, many_partitions
):
    bucketed_source = bucket_sales(Database(spark, location), tiny, buckets=8)
    for name in (
        "top_weekdays",
        "sales_by_calendar_level",
        "schedules_not_matching_sales",
    ):
        result_df = JOBS[name](spark, bucketed_source)
        assert "Exchange hashpartitioning(documento" not in get_physical_plan(result_df)
        assert collect_rows(result_df) == collect_rows(JOBS[name](spark, tiny))
