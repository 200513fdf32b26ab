"""Jobs that buffer a task's rows in memory scale their partition count with the input size."""

import pytest

from martkit import sizing
from martkit.jobs import JOBS
from martkit.sources.inputs import read_table
from tests.volumes import collect_shuffle_metrics, written_shuffles


@pytest.mark.parametrize(
    "name, table",
    [
        ("stage_sales_database", "detadoc"),
        ("open_instalments_during_delivery", "documento"),
    ],
)
def test_partition_count_scales_with_row_count(
    spark, tiny, configured, monkeypatch, name, table
):
    monkeypatch.setattr(
        sizing, "ROWS_PER_TASK", read_table(spark, tiny, table).count() // 5
    )
    with configured(
        {"spark.sql.shuffle.partitions": "2"}
    ), written_shuffles() as shuffles:
        shuffles.update(collect_shuffle_metrics(JOBS[name](spark, tiny)))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    partition_counts = [
        num_partitions
        for columns, _, num_partitions in shuffles.values()
        if columns & {"documento", "cliente"}
    ]
    assert min(partition_counts) >= 5
