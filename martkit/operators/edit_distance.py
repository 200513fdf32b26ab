"""Fuzzy string joins by edit distance, implemented as equi-joins on segments.

The filter is from Li, Deng, Wang and Feng, "Pass-Join" (2011). To allow k edits, split a string
into k + 1 segments. At least one segment is then unedited and appears at a nearby position in any
matching string, so pairs with no such segment in common can be pruned without losing matches.

Common segments such as "comercial" produce hot keys. Removing a shared segment keeps a matching
pair within the distance, so hot segments are removed and the filter is reapplied to the remainder.
"""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from martkit.operators.grouping import prepare_for_skew_join, union_all
from martkit.sources.scratch import materialize

# A segment shared by more than CROWD strings is a hot key and is refined up to NUM_FILTER_PASSES
# times. Both settings affect only performance, not results.
CROWD = 32
NUM_FILTER_PASSES = 3


def fuzzy_self_join(df: DataFrame, column: str, max_distance: int) -> DataFrame:
    """Return pairs of similar values in a column as ``one``, ``other`` and ``distance``.

    Uses Levenshtein distance over code points. Each pair of distinct values within
    ``max_distance`` appears once, with the smaller value as ``one``. Nulls never match; empty and
    long strings are compared in full.
    """
    smaller = least("text", "partner")
    larger = greatest("text", "partner")
    distance = levenshtein("text", "partner", max_distance)
    return (
        find_candidate_pairs(df, column, max_distance)
        .select(smaller.alias("one"), larger.alias("other"), distance.alias("distance"))
        .where(col("distance") > 0)
        .distinct()
    )


def fuzzy_join(
    left: DataFrame, right: DataFrame, column: str, max_distance: int
) -> DataFrame:
    """Like ``fuzzy_self_join``, with ``one`` from the left and ``other`` from the right.

    Exact matches are included. Values from the same side are never paired, so a small batch can be
    matched against a large reference table without the cost of self-joining that table.
    """
    distance = levenshtein("one", "other", max_distance)
    pairs_df = find_candidate_matches(left, right, column, max_distance).withColumn(
        "distance", distance
    )
    return pairs_df.where(col("distance") >= 0).distinct()


def find_candidate_pairs(df: DataFrame, column: str, max_distance: int) -> DataFrame:
    """Return the ``text`` and ``partner`` pairs that pass the filter, possibly with duplicates."""
    role_cols = {"key": lit(0), "seeking": lit(True), "sought": col("excess") == 0}
    candidates_df = _join_on_blocking_keys(
        _expand_length_differences(df, column, max_distance).withColumns(role_cols),
        max_distance,
    )
    is_canonical_order = (col("excess") > 0) | (col("text") > col("partner"))
    return candidates_df.where(is_canonical_order).select("text", "partner")


def find_candidate_matches(
    left: DataFrame, right: DataFrame, column: str, max_distance: int
) -> DataFrame:
    """Return candidate pairs of a left ``one`` and a right ``other``, possibly with duplicates."""
    left_expanded, right_expanded = (
        _expand_length_differences(df, column, max_distance) for df in (left, right)
    )
    is_same_length = col("excess") == 0

    def assign_role(df: DataFrame, left_probes: bool, is_probe: bool) -> DataFrame:
        flags = {"left_seeks": left_probes, "seeking": is_probe, "sought": not is_probe}
        columns = {name: lit(flag) for name, flag in flags.items()}
        return df.withColumns(columns | {"key": lit(int(left_probes))})

    # The longer string is the probe side and the shorter is the index side. At equal lengths, the
    # left string is the probe side.
    tagged_dfs = [
        *(
            assign_role(left_expanded, True, True),
            assign_role(right_expanded.where(is_same_length), True, False),
        ),
        *(
            assign_role(right_expanded.where(~is_same_length), False, True),
            assign_role(left_expanded.where(is_same_length), False, False),
        ),
    ]
    left_probes = col("left_seeks")
    text = col("text")
    partner = col("partner")
    return _join_on_blocking_keys(union_all(tagged_dfs), max_distance).select(
        when(left_probes, text).otherwise(partner).alias("one"),
        when(left_probes, partner).otherwise(text).alias("other"),
    )


def _expand_length_differences(
    df: DataFrame, column: str, max_distance: int
) -> DataFrame:
    """Return a row per distinct ``text`` and ``excess``, how much shorter a match could be."""
    if max_distance < 0:
        raise ValueError("a distance is not negative")
    texts_df = df.select(col(column).alias("text")).dropna().distinct()
    length_diff = explode(sequence(lit(0), least(length("text"), lit(max_distance))))
    return texts_df.select(
        "text", length_diff.alias("excess"), col("text").alias("rest")
    )


def _join_on_blocking_keys(pending_df: DataFrame, max_distance: int) -> DataFrame:
    """Join probe (``seeking``) rows to index (``sought``) rows by key, adding ``partner``."""
    resolved_dfs = []
    for remaining_passes in range(NUM_FILTER_PASSES, -1, -1):
        segments_df = _extract_segment_keys(pending_df, max_distance)
        counts = count_if("sought").alias("n"), count("*").alias("all")
        block_sizes_df = segments_df.groupBy("key").agg(
            *counts, bool_or("seeking").alias("wanted")
        )
        is_hot_key = (col("n") > CROWD) & (
            length("rest") - col("excess") > max_distance
        )
        matched_df = materialize(
            segments_df.join(
                prepare_for_skew_join(
                    block_sizes_df.where("wanted AND n > 0 AND all > 1")
                ),
                "key",
            )
            .withColumn("crowded", is_hot_key & lit(remaining_passes > 0))
            .drop("n", "all", "wanted")
        )
        resolved_dfs.append(matched_df.where(~col("crowded")))
        pending_df = matched_df.where("crowded")
        if pending_df.isEmpty():
            break
    blocks_df = union_all(resolved_dfs)
    index_df = blocks_df.where("sought").select("key", col("text").alias("partner"))
    return blocks_df.where("seeking").join(index_df, "key")


def _extract_segment_keys(df: DataFrame, max_distance: int) -> DataFrame:
    """Hash each substring that could be an unedited segment into ``key``, removing it from ``rest``.

    At least one unedited segment has no more edits than segments on either side of it, which
    bounds how far it can have shifted.
    """
    n_segments = max_distance + 1
    shifts_by_length_diff = [
        array(
            *(
                struct(lit(segment).alias("segment"), lit(shift).alias("shift"))
                for segment, shift in product(
                    range(n_segments), range(-max_distance, n_segments)
                )
                if abs(shift) <= segment
                and abs(length_diff - shift) <= max_distance - segment
            )
        )
        for length_diff in range(n_segments)
    ]
    segment, shift = col("segment"), col("shift")
    match_length = length("rest") - col("excess")
    start, end = (
        floor(match_length * i / n_segments) + shift for i in (segment, segment + 1)
    )
    substring = F.substring("rest", start + 1, end - start)
    return (
        df.select("*", inline(array(*shifts_by_length_diff)[col("excess")]))
        .where((start >= 0) & (end <= length("rest")))
        .where(col("seeking") | (shift == 0))
        .select(
            *df.drop("rest", "key", "sought").columns,
            concat(F.left("rest", start), substr("rest", end + 1)).alias("rest"),
            xxhash64("key", match_length, segment, substring).alias("key"),
            (col("sought") & (shift == 0)).alias("sought"),
        )
    )
