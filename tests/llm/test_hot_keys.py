"""Test that joins on a hot key (a line or window in most documents) are split across tasks."""

import re

import pytest

from martkit.llm import steps
from martkit.llm.decontamination import flag_contaminated
from martkit.llm.line_frequency import LineFrequencyRules, evaluate_line_frequency
from tests.llm.corpora import make_corpus, make_df, random_text
from tests.support import get_physical_plan

# Lower the AQE size thresholds so that only tables with a few rows count as small.
LARGE_TABLE_CONF = {
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "512",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
}


@pytest.fixture
def split_joins(monkeypatch, configured, many_partitions):
    """Record the keys of each join whose skewed partitions were split in a materialized step."""
    skew_join_keys = set()
    original_materialize = steps.materialize

    def spy_materialize(df):
        df.collect()
        for join_keys in re.findall(
            r"Join\(skew=true\) \[(.*?)\]", get_physical_plan(df)
        ):
            skew_join_keys.add(tuple(re.findall(r"(\w+)#", join_keys)))
        return original_materialize(df)

    monkeypatch.setattr(steps, "materialize", spy_materialize)
    with configured(LARGE_TABLE_CONF):
        yield skew_join_keys


def test_hot_line_uses_skew_join_with_few_hosts_and_many_frequent_lines(
    spark, split_joins
):
    texts = [
        f"{random_text(3, n)}\n{random_text(3, f'menu {n % 500}')}" + "\nhome" * 40
        for n in range(3000)
    ]
    result_df = evaluate_line_frequency(
        make_corpus(spark, texts), rules=LineFrequencyRules(max_host_percent=0)
    )
    assert result_df.where("n_removed_words = 43").count() == 3000
    assert ("host", "hash") in split_joins


def test_hot_benchmark_window_uses_skew_joins_on_hash_and_excerpt(spark, split_joins):
    items = [(n, random_text(8, n)) for n in range(100)]
    texts = [text for _, text in items] + [items[0][1]] * 10_000
    benchmark = make_df(spark, items, "item_id long, text string")
    flags = flag_contaminated(make_corpus(spark, texts), benchmark)
    assert flags.where("contaminated").count() == len(texts)
    assert split_joins >= {("hash",), ("excerpt",)}
