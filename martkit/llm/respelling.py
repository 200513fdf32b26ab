"""Normalize texts to the canonical spellings found by ``group_spelling_variants``.

The variants table grows with the corpus, so it is joined rather than collected. Each document
receives only the replacements for its own words, and its text is shuffled once for that join.
"""

import re
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    length,
    lit,
    min_by,
    regexp_extract_all,
    struct,
    translate,
)

from martkit.llm.batches import Columns, map_texts
from martkit.llm.corpus import select_ids_and_texts, join_decisions
from martkit.llm.spelling import LETTERS
from martkit.llm.steps import store, stores_result

_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


@stores_result
def respell(
    documents: DataFrame,
    variants: DataFrame,
    *,
    min_ratio: float = 20,
    letters: str = LETTERS,
) -> DataFrame:
    """Replace each run of ``letters`` that is a rare variant with its canonical ``form``.

    Returns ``doc_id``, the new ``text`` and ``n_replaced``. A word is rare if its form is at least
    ``min_ratio`` times as frequent, so "horse" is not replaced by a slightly more frequent "house".
    Each word changes by at most one edit. All-caps and leading capitals are preserved, and the rest
    of the text is unchanged.

    Null and empty texts are returned as is, and long texts are not truncated. If a word has several
    forms, the most frequent is used, with ties going to the smallest. Rows with a null ``doc_id``
    are dropped, and the rest are deduplicated by ``doc_id``, keeping the maximum text. Other
    columns are ignored, and an empty corpus returns no rows.
    """
    documents = select_ids_and_texts(documents)
    rare_variants = variants.dropna(subset=["word", "form"]).where(
        col("form_n") >= min_ratio * col("n")
    )
    most_frequent_form = min_by("form", struct(-col("form_n"), "form")).alias("form")
    forms = store(rare_variants.groupBy("word").agg(most_frequent_form))
    min_length = forms.agg(F.min(length("word"))).first()[0] or 1
    lowercase_text = translate("text", ascii_uppercase, ascii_lowercase)
    words = regexp_extract_all(lowercase_text, lit(f"[{letters}]{{{min_length},}}"), 0)
    replacements = store(
        documents.select("doc_id", explode(array_distinct(words)).alias("word"))
        .join(forms, "word")
        .groupBy("doc_id")
        .agg(collect_list(array("word", "form")).alias("forms"))
    )
    return map_texts(
        join_decisions(documents, replacements, "left"),
        partial(_rewrite_batch, run=re.compile(f"([{letters}]+)")),
        "doc_id long, text binary, n_replaced long",
    ).withColumn("text", col("text").cast("string"))


def _rewrite_batch(
    texts: list[bytes], batch: pa.RecordBatch, run: re.Pattern
) -> Columns:
    rewritten = batch["text"].cast(pa.large_binary()).to_pylist()
    counts = [0] * len(texts)
    for row_idx, pairs in enumerate(batch["forms"].to_pylist()):
        if forms := dict(pairs or ()):
            parts = run.split(texts[row_idx].decode(errors="surrogateescape"))
            for i in range(1, len(parts), 2):
                if form := forms.get(parts[i].translate(_TO_LOWER)):
                    parts[i] = _match_case(parts[i], form)
                    counts[row_idx] += 1
            rewritten[row_idx] = "".join(parts).encode(errors="surrogateescape")
    return {"doc_id": batch["doc_id"], "text": rewritten, "n_replaced": counts}


def _match_case(word: str, form: str) -> str:
    if word.isupper():
        return form.upper()
    return form[0].upper() + form[1:] if word[0].isupper() else form
