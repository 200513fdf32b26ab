"""Test the reports against their reference SQL and run the pipeline end to end."""

from zlib import crc32

import duckdb
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from martkit.expected import get_expected_sql
from martkit.llm import packing, queries
from martkit.llm.tokens import resolve_tokenizer_path
from tests.llm.corpora import (
    make_corpus,
    make_df,
    decode_token_ids,
    random_words,
    random_text,
)
from tests.support import assert_same_table, collect_rows

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.line_frequency_verdicts, None),
        (queries.near_duplicate_groups, None),
        (queries.repeated_window_removals, None),
        (queries.repeated_passage_removals, "repeated_window_removals"),
    ],
)
def test_reports_match_reference_sql(spark, medium, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium}/documents.parquet").create_view("documents")
        expected = pa.table(connection.sql(get_expected_sql(query, statement)))
    assert_same_table(query(spark, medium).toArrow(), expected)


def test_packing_report_checksums_match_placed_token_ids(spark, monkeypatch):
    placed_pieces = []
    original_place_pieces = packing.place_pieces

    def place_pieces_spy(pieces, **options):
        result_df = original_place_pieces(pieces, **options)
        placed_pieces.extend(result_df.collect())
        return result_df

    monkeypatch.setattr(packing, "place_pieces", place_pieces_spy)
    documents_df = make_corpus(
        spark, [random_text(3000, "long"), random_text(20, "short"), None]
    )
    report_df = queries.packed_pieces(spark, {"documents": documents_df})
    assert collect_rows(report_df, "sequence_id", "offset", "ids_crc32") == sorted(
        (piece["sequence_id"], piece["offset"], crc32(piece["ids"]))
        for piece in placed_pieces
    )


def test_each_pipeline_stage_consumes_previous_stage_output(spark):
    footer = "Copyright 2020 Made Up Press"
    question = random_text(25, "question")
    original = random_words(200, "original")
    clean_texts = {n: random_text(80, n) for n in range(8)} | {
        8: " ".join(original),
        9: random_text(3000, "long"),
    }
    # The password below is fake test data.
    texts = {doc_id: f"{text}\n{footer}" for doc_id, text in clean_texts.items()} | {
        10: "far too short",
        11: " ".join([*original[:100], "changed", *original[101:]]),
        12: " ".join(original).upper(),
        13: f"{random_text(60, 'leak')} {question}",
        14: f"{random_text(60, 'secret')} password=made-up-value",
    }
    source = {
        "documents": make_df(
            spark, [(doc_id, text, "site") for doc_id, text in texts.items()]
        ),
        "benchmark": make_df(spark, [(1, question)], BENCHMARK_SCHEMA),
    }
    ids_by_doc = {}
    for piece in (
        corpus_pipeline.run(spark, source).orderBy("doc_id", "piece").collect()
    ):
        assert piece["offset"] + piece["length"] <= 2048
        ids_by_doc.setdefault(piece["doc_id"], []).extend(
            decode_token_ids(piece["ids"])
        )
    decode = Tokenizer.from_file(resolve_tokenizer_path()).decode
    assert {
        doc_id: decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == clean_texts | {14: f"{random_text(60, 'secret')} password=[SECRET]"}


def test_pipeline_handles_empty_corpus(spark):
    source = {
        "documents": make_df(spark, []),
        "benchmark": make_df(spark, [], BENCHMARK_SCHEMA),
    }
    assert corpus_pipeline.run(spark, source).collect() == []
