"""Synthetic documents and plain Python reference helpers for checking operator results."""

import random
import re
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a multi-partition DataFrame from tuples; omitted trailing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def make_corpus(spark, texts):
    """Create a documents DataFrame from an ID-to-text mapping or a list of texts numbered from 0."""
    return make_df(
        spark, texts.items() if isinstance(texts, dict) else enumerate(texts)
    )


def collect_by_id(df):
    """Collect rows as dicts keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def random_words(n, seed):
    """Generate ``n`` random words that are very unlikely to collide with those of another seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(5, 9))) for _ in range(n)
    ]


def random_text(n, seed):
    return " ".join(random_words(n, seed))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def decode_token_ids(content):
    return np.frombuffer(content, "<u4").tolist()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "no break wide \x1c\x85 ÉÑ 😀😀 日本語 \x00 end\n\n",
    "same " * 300,
    "same " * 120,
    "x" * 20_000,
]
