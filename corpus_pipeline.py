"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last return the columns of
``documents``; the last returns document chunks with their token ids and sequence positions.

The first stage drops rows with a null ``doc_id`` or with null or too-short text, and deduplicates
on ``doc_id``. Long texts are not truncated, extra columns are passed through to the last stage, and
an empty corpus yields an empty result. See each operator's docstring for how it handles these cases
when run standalone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from martkit.llm.corpus import read_corpus_table
from martkit.llm.decontamination import drop_contaminated
from martkit.llm.line_frequency import remove_frequent_lines
from martkit.llm.near_dedup import drop_near_duplicates
from martkit.llm.packing import pack_documents
from martkit.llm.secret_scan import redact_secrets
from martkit.llm.steps import stores_result


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or boilerplate-heavy docs."""
    return remove_frequent_lines(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document of each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping the documents that contain them."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 2,048-token sequences."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared folder and cleaned up once the
    next stage has consumed it.
    """

    @stores_result
    def run_stages(n_stages: int) -> DataFrame:
        _, stage = STAGES[n_stages - 1]
        if n_stages == 1:
            return stage(spark, read_corpus_table(spark, sf_dir, "documents"), sf_dir)
        return stage(spark, run_stages(n_stages - 1), sf_dir)

    return run_stages(len(STAGES))
