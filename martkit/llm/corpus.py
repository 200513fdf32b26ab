"""Helpers for reading a corpus and applying per-document decisions to it.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators read only the
columns they reference, so there are no restrictions on the names of other columns.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, octet_length, struct, when

from martkit.sources.inputs import Source

_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<double>",
}

_TYPICAL_WORD_BYTES = 6


def read_corpus_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``conversations`` or ``embeddings``."""
    if isinstance(source, Mapping):
        return source[name]
    return spark.read.schema(_SCHEMAS[name]).parquet(
        f"{str(source).rstrip('/')}/{name}.parquet"
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the row with the maximum ``text`` for each ID.

    The ID column is checked first, so a corpus without duplicates avoids a full shuffle.
    """
    documents = documents.where(col("doc_id").isNotNull())
    if not documents.groupBy("doc_id").count().where(col("count") > 1).count():
        return documents
    row = col("row")
    max_row = max_by(row, struct(row["text"], row.cast("string")))
    return (
        nest_documents(documents)
        .groupBy("doc_id")
        .agg(max_row.alias("row"))
        .select("row.*")
    )


def select_ids_and_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id`` (as long), ``text`` and any ``extra_columns``, deduplicated by ID."""
    columns = col("doc_id").cast("long"), col("text").cast("string")
    return deduplicate_by_id(documents.select(*columns, *extra_columns))


def estimate_word_count(documents: DataFrame) -> int:
    """Estimate the total word count of the corpus. Only used to choose a bucket count."""
    return (
        documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _TYPICAL_WORD_BYTES


def join_decisions(
    documents: DataFrame, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents on ``doc_id`` to ``decisions``, which has at most one small row per document.

    Decisions grow with the corpus, so this uses a sort-merge join, not a broadcast or hash join.
    """
    return documents.join(decisions.hint("merge"), "doc_id", how)


def nest_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``row`` struct of all columns, to avoid column name collisions."""
    return documents.select("doc_id", struct("*").alias("row"))


def unnest_documents(nested_df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct with a new ``text``, updating ``n_chars`` where it changed."""
    row = col("row").withField("text", col("text"))
    row_schema = nested_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        is_unchanged = col("text").eqNullSafe(col("row.text"))
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
        )
    return (
        nested_df.select("row", text.alias("text"))
        .select(row.alias("row"))
        .select("row.*")
    )
