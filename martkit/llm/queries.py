"""Queries that run each operator on a full corpus with default settings and summarize the output.

A source is a folder, or a mapping to DataFrames, with the tables ``documents``, ``labels``,
``benchmark``, ``conversations`` and ``embeddings``. Texts, token ids and centroids are reported as
digests so that two runs can be compared cheaply; the operators themselves return the full outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from martkit.llm.clustering import cluster_embeddings
from martkit.llm.corpus import read_corpus_table
from martkit.llm.decontamination import flag_contaminated
from martkit.llm.line_frequency import evaluate_line_frequency
from martkit.llm.near_dedup import group_near_duplicates
from martkit.llm.online_packing import pack_online
from martkit.llm.packing import pack_documents
from martkit.llm.pairwise_ranking import rank_by_labels
from martkit.llm.perspectives import rotate_perspectives
from martkit.llm.suffix_dedup import remove_repeated_passages
from martkit.llm.token_store import read_token_store, write_token_store
from martkit.llm.window_dedup import remove_repeated_windows
from martkit.llm.words import WHITESPACE_PATTERN
from martkit.sources.folders import TemporaryFolder
from martkit.sources.inputs import Source
from martkit.sources.scratch import get_shared_folder


def line_frequency_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's text metrics, boilerplate statistics and quality filter result."""
    results = evaluate_line_frequency(read_corpus_table(spark, source, "documents"))
    n_removed_lines = size("removed_lines").cast("long")
    return results.withColumn("n_removed_lines", n_removed_lines).drop("removed_lines")


def pairwise_quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's quality ``score`` and ``predicted`` label.

    A quarter of the documents are ``held_out``: their labels are excluded from training so they
    can be used to evaluate the model.
    """
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    train_labels = read_corpus_table(spark, source, "labels").where(~held_out)
    scores = rank_by_labels(
        read_corpus_table(spark, source, "documents"),
        train_labels.select("doc_id", col("quality").alias("label")),
    )
    predicted = col("kept").cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def repeated_window_removals(spark: SparkSession, source: Source) -> DataFrame:
    """Count the words removed per document as 50-word windows seen in earlier documents."""
    return _summarize_removals(
        remove_repeated_windows(read_corpus_table(spark, source, "documents"))
    )


def near_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.75 on five-word shingles."""
    return group_near_duplicates(read_corpus_table(spark, source, "documents"))


def benchmark_contamination(spark: SparkSession, source: Source) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different slot values."""
    return flag_contaminated(
        read_corpus_table(spark, source, "documents"),
        read_corpus_table(spark, source, "benchmark"),
    )


def stored_token_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Write the corpus as token shards, then read back each document's location and checksum.

    The shards remain in the shared folder until Spark exits.
    """
    folder = TemporaryFolder(spark, get_shared_folder(spark)).uri
    write_token_store(read_corpus_table(spark, source, "documents"), folder)
    return _with_checksum(read_token_store(spark, folder))


def chat_perspectives(spark: SparkSession, source: Source) -> DataFrame:
    """Render each conversation once per participant, with its loss spans."""
    return rotate_perspectives(read_corpus_table(spark, source, "conversations"))


def packed_pieces(spark: SparkSession, source: Source) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = _with_checksum(
        pack_documents(read_corpus_table(spark, source, "documents"))
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def repeated_passage_removals(spark: SparkSession, source: Source) -> DataFrame:
    """Count the words removed per document as passages of 50+ words seen in earlier documents."""
    return _summarize_removals(
        remove_repeated_passages(read_corpus_table(spark, source, "documents"))
    )


def embedding_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Assign 64-dimensional vectors to 40 clusters and report squared distances and inertia."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    assignments, clusters = cluster_embeddings(embeddings, dimensions=64)
    inertia = clusters.agg(F.sum("cluster_inertia")).first()[0]
    components = col("centroid").cast("array<string>")
    digests = clusters.select(
        "cluster",
        "cluster_inertia",
        lit(inertia).cast("long").alias("inertia"),
        sha2(array_join(components, ","), 256).alias("centroid_sha256"),
    )
    return assignments.join(broadcast(digests), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def online_packed_pieces(spark: SparkSession, source: Source) -> DataFrame:
    """Return each piece's position in 1,024-token sequences under sum-of-squares bin packing."""
    pieces = _with_checksum(pack_online(read_corpus_table(spark, source, "documents")))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _summarize_removals(deduplicated_df: DataFrame) -> DataFrame:
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), WHITESPACE_PATTERN, " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        size("spans").cast("long").alias("n_spans"),
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
