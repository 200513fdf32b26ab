"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

Documents with identical shingle sets are deduplicated first. The rest share a *bucket* when they
match on a ``MultiIndex`` key, which is guaranteed for close signatures. A cluster of near
duplicates fills hundreds of buckets with almost the same members, so buckets with the same first
member, their *hub*, are merged. Buckets are never expanded into all pairs:

1. Compare each document with a few of its hubs. This connects most of any cluster in linear time,
   regardless of its size. Hubs whose members end up in a single component are resolved.
2. Split the remaining oversized buckets by their members' rarest shingles (prefix filtering); any
   two similar documents share one of these. This breaks up buckets caused by a common passage or
   template.
3. Search the rest exhaustively, skipping comparisons within each hub's largest component.

Comparisons run in *tiles*: pairs of document blocks of bounded size. A tile holds only signatures.
Texts are joined in only for documents with a close signature in the tile, to verify those pairs.

Only the last step can be superlinear, which happens when many documents share even their rarest
shingles but fall below the similarity threshold.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from martkit.llm.arrays import run_start_mask, expand_group_counts
from martkit.llm.batches import Columns, map_groups, map_texts
from martkit.llm.census import map_shared_keys
from martkit.llm.corpus import (
    nest_documents,
    select_ids_and_texts,
    deduplicate_by_id,
    join_decisions,
)
from martkit.llm.signatures import MultiIndex, hamming_distances
from martkit.llm.steps import store, stores_result
from martkit.llm.words import Windows, HashedWords
from martkit.operators.components import connected_components
from martkit.operators.grouping import prepare_for_skew_join

# These settings control how the work is partitioned; they do not affect the result.
FIRST_TRIES = 3
CROWD = 64
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 200_000

_TILE_KEYS = ["hub", "row", "column"]


@stores_result
def group_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.75,
    index: MultiIndex = MultiIndex(),
) -> DataFrame:
    """Group documents into connected components of pairs with Jaccard >= ``similarity``.

    Each document is represented by its distinct shingles of ``shingle_words`` words, with A-Z
    lowercased; a shorter text is a single shingle. Returns one row per document with ``doc_id``,
    ``n_shingles``, ``component_id`` (the group's smallest ``doc_id``) and ``kept`` (true for that
    document). When lowering ``similarity``, choose an ``index`` whose ``miss_chance`` stays small.

    A null text or one without words has no shingles and forms its own group. Long texts are not
    truncated. Rows with a null ``doc_id`` are dropped, and duplicate ids keep the greatest text.
    Other columns are ignored, and an empty corpus returns no rows.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError("shingles need a word, and the similarity must lie in (0, 1]")
    matcher = _Matcher(shingle_words, Fraction(str(similarity)), index, CROWD)
    documents = select_ids_and_texts(documents)
    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    sketches = store(map_texts(documents, matcher.sketch, schema))
    unique_sketches = store(
        sketches.where(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    members = store(_build_bucket_members(unique_sketches, matcher))
    candidates = store(
        unique_sketches.drop("digest").join(members, "doc_id", "left_semi")
    )
    binary_documents = documents.withColumn("text", col("text").cast("binary"))
    texts = store(join_decisions(binary_documents, candidates.select("doc_id")))
    sizes = candidates.select("doc_id", "n_shingles")

    edges = _links_in(_build_hub_tiles(members, sizes), candidates, texts, matcher)
    roots = connected_components(edges, "node", "root")
    members = _split_oversized_buckets(
        _filter_unresolved_hubs(_with_component(members, roots)), sizes, texts, matcher
    )
    tiles = _tiles_across_components(
        store(_with_component(members.join(sizes, "doc_id"), roots))
    )
    edges = _links_in(tiles, candidates, texts, matcher)
    roots = connected_components(edges.unionByName(roots), "node", "root")

    groups = _with_component(unique_sketches, roots).select("digest", "component")
    component_id = coalesce("component", "doc_id")
    return sketches.join(groups, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the lowest ``doc_id`` in each ``group_near_duplicates`` group, with all its columns."""
    duplicate_ids = (
        group_near_duplicates(documents, **options).where(~col("kept")).select("doc_id")
    )
    return join_decisions(
        nest_documents(deduplicate_by_id(documents)), duplicate_ids, "left_anti"
    ).select("row.*")


@dataclass(frozen=True)
class _Matcher:
    """Sketching and matching logic that runs on the executors."""

    shingle_words: int
    similarity: Fraction
    index: MultiIndex
    crowd: int

    def hashed_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text, in ascending order."""
        words = HashedWords([text.lower() for text in texts])
        widths = np.clip(words.counts, 1, self.shingle_words)
        counts = words.counts - widths + 1
        doc_indices, positions = expand_group_counts(counts)
        hashes = words.hash(Windows(doc_indices, positions, widths[doc_indices]))
        sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
        return [doc_hashes[run_start_mask(doc_hashes)] for doc_hashes in sorted_hashes]

    def sketch(self, texts: list[bytes], batch: pa.RecordBatch) -> Columns:
        """Compute the size, digest and signature of each text's shingle set."""
        shingle_sets = self.hashed_sets(texts)
        signatures = iter(
            self.index.sign([hashes for hashes in shingle_sets if len(hashes)])
        )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(hashes) for hashes in shingle_sets],
            "digest": [xxh3_128_digest(hashes) for hashes in shingle_sets],
            "signature": [
                next(signatures) if len(hashes) else None for hashes in shingle_sets
            ],
        }

    def keys(self, signatures: list[bytes]) -> np.ndarray:
        """Return one row of bucket keys per signature."""
        return self.index.keys(self.index.symbols(signatures))

    def hubs(self, postings: np.ndarray) -> Columns:
        """Return each document's hubs, ranked by shared bucket count in a zero-based ``place``."""
        ids = postings["doc_id"]
        hubs = postings["hub"]
        is_oversized = postings["holders"] > self.crowd
        hub_counts = _counted(
            doc_id=ids, hub=hubs, crowded=is_oversized, own=ids == hubs
        ).sort_by(
            [
                (name, "descending" if name == "count_all" else "ascending")
                for name in ("doc_id", "own", "count_all", "hub", "crowded")
            ]
        )
        return {
            **{name: hub_counts[name] for name in ("doc_id", "hub", "crowded")},
            "in_a_crowd": np.isin(hub_counts["doc_id"], ids[is_oversized]),
            "place": expand_group_counts(
                np.unique(hub_counts["doc_id"], return_counts=True)[1]
            )[1],
        }

    def rare_hubs(self, postings: np.ndarray) -> Columns:
        """Return the hubs of the shingles that pass each document's prefix filter.

        A shingle passes if it could be the rarest one shared with a similar document. Such a pair
        shares nothing rarer, so enough more frequent shingles must follow it to reach the
        similarity threshold, even against the smallest set that contains it.
        """
        postings = postings[
            np.lexsort([postings[name] for name in ("hub", "holders", "doc_id")])
        ]
        n_shared = np.unique(postings["doc_id"], return_counts=True)[1]
        doc_indices, ranks = expand_group_counts(n_shared)
        max_overlap = n_shared[doc_indices] - ranks
        min_union = postings["size"] + np.maximum(postings["smallest"] - max_overlap, 0)
        prefix_postings = postings[
            max_overlap >= np.floor(min_union * float(self.similarity))
        ]
        hub_counts = _counted(
            doc_id=prefix_postings["doc_id"], hub=prefix_postings["hub"]
        )
        return {name: hub_counts[name] for name in ("doc_id", "hub")}

    def close_pairs(self, tile: pa.Table) -> Columns:
        """Find documents with a close signature in the tile's other block; list each pair once."""
        doc_ids, blocks, components = (
            tile[n].to_numpy() for n in ("doc_id", "block", "component")
        )
        symbols = self.index.symbols(tile["signature"].to_pylist())
        column_indices = np.flatnonzero(blocks == tile["column"][0].as_py())
        column_symbols = symbols[column_indices]
        partners = [[]] * len(tile)
        is_paired = np.zeros(len(tile), bool)
        for i in np.flatnonzero(blocks == tile["row"][0].as_py()).tolist():
            distances = hamming_distances(column_symbols, symbols[i])
            matches = column_indices[
                np.argsort(distances)[: np.sum(distances <= self.index.max_distance)]
            ]
            is_new_pair = (blocks[matches] != blocks[i]) | (matches > i)
            matches = matches[is_new_pair & (components[matches] != components[i])]
            if len(matches):
                partners[i], is_paired[i], is_paired[matches] = (
                    doc_ids[matches].tolist(),
                    True,
                    True,
                )
        paired_columns = {
            name: tile[name].filter(is_paired)
            for name in (*_TILE_KEYS, "doc_id", "component")
        }
        return paired_columns | {"partners": list(compress(partners, is_paired))}

    def confirm(self, tile: pa.Table) -> Columns:
        """Verify ``close_pairs`` by exact Jaccard similarity, merging components incrementally."""
        texts = tile["text"].to_pylist()
        components = tile["component"].to_numpy().copy()
        index_by_id = {
            doc_id: idx for idx, doc_id in enumerate(tile["doc_id"].to_pylist())
        }
        get_shingles = cache(lambda idx: self._shingles(texts[idx]))
        edges = {"node": [], "root": []}
        for i, partners in enumerate(tile["partners"].to_pylist()):
            for j in map(index_by_id.get, partners):
                component_i = components[i]
                component_j = components[j]
                if component_i != component_j and self._similar(
                    get_shingles(i), get_shingles(j)
                ):
                    components[components == component_i] = component_j
                    edges["node"].append(component_i)
                    edges["root"].append(component_j)
        return edges

    def _shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        width = min(len(words), self.shingle_words)
        return set(map(b" ".join, zip(*(words[shift:] for shift in range(width)))))

    def _similar(self, one: set[bytes], other: set[bytes]) -> bool:
        intersection = len(one & other)
        union = len(one) + len(other) - intersection
        return (
            intersection * self.similarity.denominator
            >= union * self.similarity.numerator
        )


def _counted(**columns: np.ndarray) -> pa.Table:
    """Group by all the given columns and return each group's row count as ``count_all``."""
    groups = pa.table(columns).group_by(list(columns), use_threads=False)
    return groups.aggregate([([], "count_all")])


def _build_bucket_members(unique_sketches: DataFrame, matcher: _Matcher) -> DataFrame:
    """Join signatures on their keys, returning one row per document, hub and ``crowded`` flag."""
    return map_shared_keys(
        unique_sketches.select("doc_id", col("signature").alias("text")),
        matcher.keys,
        matcher.hubs,
        expected=unique_sketches.count() * matcher.index.n_keys,
        schema="doc_id long, hub long, crowded boolean, in_a_crowd boolean, place int",
    )


def _build_hub_tiles(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Build tiles that pair each document with the few hubs it shares the most buckets with."""
    is_top_hub = (col("doc_id") != col("hub")) & (col("place") < FIRST_TRIES)
    hub_members = store(
        members.where(is_top_hub)
        .join(sizes, "doc_id")
        .select("doc_id", "hub", "n_shingles")
        .distinct()
    )
    hubs = hub_members.groupBy("hub").agg(_n_blocks(lit(True)).alias("n_blocks"))
    n_blocks, hub_block = col("n_blocks"), lit(-1)
    member_rows = hub_members.join(prepare_for_skew_join(hubs), "hub").select(
        "hub",
        "doc_id",
        _hash_bucket(n_blocks).alias("block"),
        _hash_bucket(n_blocks).alias("row"),
    )
    hub_rows = hubs.select(
        "hub", "hub", hub_block, explode(sequence(lit(0), n_blocks - 1))
    )
    return member_rows.union(hub_rows).withColumns(
        {"column": hub_block, "component": col("doc_id")}
    )


def _filter_unresolved_hubs(members: DataFrame) -> DataFrame:
    """Keep the members of each (``hub``, ``crowded``) group that spans multiple components.

    A group is flagged ``split`` if each of its members belongs to some oversized bucket.
    """
    spans_components = F.min("component") != F.max("component")
    hubs = (
        members.groupBy("hub", "crowded")
        .agg(spans_components.alias("mixed"), bool_and("in_a_crowd").alias("split"))
        .where("mixed")
    )
    unresolved = members.join(prepare_for_skew_join(hubs), ["hub", "crowded"])
    return store(unresolved.select("doc_id", "hub", "split"))


def _split_oversized_buckets(
    members: DataFrame, sizes: DataFrame, texts: DataFrame, matcher: _Matcher
) -> DataFrame:
    """Replace hubs flagged ``split`` with their members' ``rare_hubs``, without losing matches."""
    docs_to_split = store(sizes.join(members.where("split"), "doc_id", "left_semi"))
    unsplit_members = members.where(~col("split")).select("doc_id", "hub")
    if not (n_shingles := docs_to_split.agg(F.sum("n_shingles")).first()[0]):
        return unsplit_members
    split_members = map_shared_keys(
        join_decisions(texts, docs_to_split),
        matcher.hashed_sets,
        matcher.rare_hubs,
        expected=n_shingles,
        schema="doc_id long, hub long",
    )
    return unsplit_members.unionByName(split_members).distinct()


def _tiles_across_components(members: DataFrame) -> DataFrame:
    """Build tiles that cover every pair of a hub's members from different components.

    Members are hash-partitioned into blocks: outer blocks for those outside the largest component,
    then inner blocks for those in it. A tile pairs an outer block with itself or any later block.
    """
    largest_component = min_by("component", struct(-col("count"), "component"))
    hubs = (
        members.groupBy("hub", "component")
        .count()
        .groupBy("hub")
        .agg(largest_component.alias("hub_component"), count("*").alias("n_components"))
        .where(col("n_components") > 1)
    )
    hub_members = store(members.join(prepare_for_skew_join(hubs), "hub"))
    in_largest = col("component") == col("hub_component")
    block_counts = hub_members.groupBy("hub").agg(
        _n_blocks(~in_largest).alias("n_outer"), _n_blocks(in_largest).alias("n_inner")
    )
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    block = when(in_largest, n_outer + _hash_bucket(n_inner)).otherwise(
        _hash_bucket(n_outer)
    )
    paired_blocks = sequence(
        lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    return (
        hub_members.join(prepare_for_skew_join(block_counts), "hub")
        .select(
            "hub", "doc_id", "component", block.alias("block"), explode(paired_blocks)
        )
        .withColumns({"row": least("block", "col"), "column": greatest("block", "col")})
        .drop("col")
    )


def _links_in(
    tiles: DataFrame, candidates: DataFrame, texts: DataFrame, matcher: _Matcher
) -> DataFrame:
    with_signatures = tiles.join(candidates.select("doc_id", "signature"), "doc_id")
    schema = "hub long, row long, column long, doc_id long, component long, partners array<long>"
    # Materialize, because which document of a pair lists it depends on the tile's row order.
    close_pairs = store(
        map_groups(with_signatures, _TILE_KEYS, matcher.close_pairs, schema)
    )
    return map_groups(
        close_pairs.join(texts, "doc_id"),
        _TILE_KEYS,
        matcher.confirm,
        "node long, root long",
    )


def _n_blocks(condition: Column) -> Column:
    """Return the number of blocks needed for a group's documents that satisfy ``condition``."""
    scaled_size = greatest(col("n_shingles") * BLOCK_DOCUMENTS, lit(BLOCK_SHINGLES))
    return ceil(
        F.sum(when(condition, scaled_size)) / (BLOCK_DOCUMENTS * BLOCK_SHINGLES)
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _hash_bucket(n_buckets: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_buckets)
