"""Test spelling correction. All words and misspellings are synthetic test data."""

import random

from pyspark.sql.functions import lit

from martkit.llm.respelling import respell
from martkit.llm.spelling import group_spelling_variants, extract_letter_runs
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, make_df, random_words
from tests.support import collect_rows

VARIANTS_SCHEMA = "word string, form string, n long, form_n long"


def test_corrects_injected_typos_and_preserves_similar_valid_words(
    spark, many_partitions
):
    rng = random.Random(3)
    words = [f"{word}ñe" for word in random_words(20, 3)]
    valid_word_lists = [
        rng.choices(words, k=30) + ["house"] * 3 + ["horse"] for _ in range(100)
    ]
    texts = [
        " ".join(word_list + [words[i % 20]])
        for i, word_list in enumerate(valid_word_lists)
    ]
    documents_df = make_corpus(
        spark, [text[:-1] if i < 60 else text for i, text in enumerate(texts)]
    )
    corrected_df = respell(
        documents_df, group_spelling_variants(extract_letter_runs(documents_df))
    )
    assert collect_rows(corrected_df) == [
        (i, text, int(i < 60)) for i, text in enumerate(texts)
    ]


def test_replaces_only_whole_letter_runs_and_preserves_case(spark):
    tied_variants = [("huse", "muse", 1, 20), ("huse", "house", 1, 20)] * 2
    variants_df = make_df(
        spark,
        [*tied_variants, ("horse", "house", 2, 39), ("one",), ()],
        VARIANTS_SCHEMA,
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "Huse, HUSE;\n😀huse2 huses éhuse horse",
        "huse " * 200_000,
    ]
    rows = [*enumerate(texts), (None, "huse"), (len(texts) - 1, "a huse")]
    documents_df = make_df(spark, rows).withColumns(
        dict.fromkeys(["word", "forms"], lit(1))
    )
    assert [row[1:] for row in collect_rows(respell(documents_df, variants_df))] == [
        *((text, 0) for text in EDGE_CASE_TEXTS),
        ("House, HOUSE;\n😀house2 huses éhuse horse", 3),
        ("house " * 200_000, 200_000),
    ]
    assert respell(documents_df.limit(0), variants_df).isEmpty()
    assert collect_rows(
        respell(make_corpus(spark, ["huse"]), variants_df.limit(0))
    ) == [(0, "huse", 0)]
