"""Test operators and stages on null ids, duplicate rows, column name conflicts and empty input."""

import pytest
from pyspark.sql.functions import create_map, lit

from corpus_pipeline import STAGES
from martkit.llm import queries
from tests.llm.corpora import make_df, random_text

TEXT = random_text(60, "text")
LONG_TEXT = random_text(150_000, "long")

CLEAN_ROWS = [(-7, TEXT, None), (2, None, None), (3, "", "a"), (2**40, LONG_TEXT, "a")]
EDGE_CASE_ROWS = [
    *CLEAN_ROWS,
    *CLEAN_ROWS[:3],
    (None, random_text(60, "no id"), "a"),
    (-7, "Lesser", None),
]

# Intermediate and output column names used by the operators.
CONFLICTING_COLUMN_NAMES = """
    row count key hash hits lines host content kept n_words spans starts start end position tokens
    template width secrets ids length piece offset number signature digest component part features
    strength score label item_id removed_lines first size turn lane skip doc_tokens
""".split()

KEYED_QUERIES = [
    queries.line_frequency_verdicts,
    queries.pairwise_quality_scores,
    queries.repeated_window_removals,
    queries.near_duplicate_groups,
    queries.benchmark_contamination,
    queries.stored_token_ids,
    queries.packed_pieces,
    queries.repeated_passage_removals,
    queries.online_packed_pieces,
]


def build_source_tables(spark, rows, *, cluttered=False):
    tables = {
        "documents": make_df(spark, rows),
        "labels": make_df(
            spark, [(-7, 1), (3, 0), (2, None), (None, 1)], "doc_id long, quality int"
        ),
        "benchmark": make_df(
            spark,
            [(1, random_text(30, "item")), (2, None)],
            "item_id long, text string",
        ),
    }
    return {
        name: add_conflicting_columns(df) if cluttered else df
        for name, df in tables.items()
    }


def add_conflicting_columns(df):
    names = [
        name for name in [*CONFLICTING_COLUMN_NAMES, "a.b"] if name not in df.columns
    ]
    return df.withColumns({name: create_map(lit(name), lit(1)) for name in names})


def collect_sorted(df):
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row["doc_id"], row.get("start"))
    )


@pytest.mark.parametrize("query", KEYED_QUERIES)
def test_queries_ignore_duplicates_null_ids_and_extra_columns(spark, query):
    expected = collect_sorted(query(spark, build_source_tables(spark, CLEAN_ROWS)))
    assert {row["doc_id"] for row in expected} == {-7, 2, 3, 2**40}
    assert (
        collect_sorted(
            query(spark, build_source_tables(spark, EDGE_CASE_ROWS, cluttered=True))
        )
        == expected
    )


@pytest.mark.parametrize("query", [*KEYED_QUERIES])
def test_empty_corpus_returns_no_rows(spark, query):
    assert query(spark, build_source_tables(spark, [])).collect() == []


@pytest.mark.parametrize(
    "stage, ids",
    [
        ("quality_rules", [-7, 2**40]),
        ("near_dedup", [-7, 2, 3, 2**40]),
        ("decontamination", [-7, 2, 3, 2**40]),
        ("secret_scan", [row[0] for row in EDGE_CASE_ROWS]),
    ],
)
def test_stages_preserve_all_columns_of_edge_case_rows(spark, stage, ids):
    source = build_source_tables(spark, EDGE_CASE_ROWS, cluttered=True)
    input_rows = source["documents"].toArrow().to_pylist()
    result_df = dict(STAGES)[stage](spark, source["documents"], source)
    assert result_df.dtypes == source["documents"].dtypes
    output_rows = result_df.toArrow().to_pylist()
    assert sorted(str(row["doc_id"]) for row in output_rows) == sorted(map(str, ids))
    assert all(row in input_rows for row in output_rows)


def test_packing_stage_handles_edge_case_rows(spark):
    source = build_source_tables(spark, EDGE_CASE_ROWS, cluttered=True)
    pieces_df = dict(STAGES)["packing"](spark, source["documents"], source)
    assert [row["doc_id"] for row in collect_sorted(pieces_df.where("piece = 0"))] == [
        -7,
        2,
        3,
        2**40,
    ]
