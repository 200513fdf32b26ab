import random
from itertools import combinations

import numpy as np
import pytest

from martkit.llm import near_dedup
from martkit.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from martkit.llm.queries import near_duplicate_groups
from martkit.llm.signatures import MultiIndex, hamming_distances
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    random_words,
    random_text,
    split_words,
)


def reference_components(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - 4, 1)) if words else []
        shingles[doc_id] = {tuple(words[start : start + 5]) for start in starts}
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    component_ids = {doc_id: min(members) for doc_id, members in components.items()}
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": root,
            "kept": doc_id == root,
        }
        for doc_id, root in component_ids.items()
    }


def replace_random_words(words, n_edits, rng):
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return " ".join(
        str(rng.random()) if i in edit_positions else word
        for i, word in enumerate(words)
    )


@pytest.mark.parametrize(
    "index", [MultiIndex(3, 4, 1, 1), MultiIndex(4, 3, 0, 8), MultiIndex(2, 5, 2, 2)]
)
def test_signatures_within_max_distance_share_a_key(index):
    original = np.zeros((1, index.size), np.uint16)
    for positions in combinations(range(index.size), index.max_distance):
        modified = original.copy()
        modified[0, positions] = 1
        assert (index.keys(original) == index.keys(modified)).any()
    over_error_limit = np.tile(
        np.arange(index.chunk_size) <= index.chunk_errors, (1, index.chunks)
    )
    assert not (
        index.keys(original) == index.keys(over_error_limit.astype(np.uint16))
    ).any()


def test_signature_distances_are_binomial_as_miss_chance_assumes():
    index = MultiIndex()
    unions = np.random.default_rng(0).integers(0, 2**64, (3000, 80), np.uint64)
    sides = unions[:, :70], unions[:, 10:]
    distances = hamming_distances(
        *(index.symbols(index.sign(list(side))) for side in sides)
    )
    assert distances.mean() == pytest.approx(index.size / 4, abs=0.5)
    assert distances.var() == pytest.approx(index.size * 3 / 16, rel=0.1)
    assert index.miss_chance(0.75) < 3e-6 and index.miss_chance(0.8) < 1e-10


def test_grouping_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    a = random_words(104, "a")
    b = random_words(104, "b")
    chain = random_words(400, "chain")
    texts = [" ".join(words) for words in (a, a[:79], b, b[:78])]
    texts += [
        "Two Words",
        "two\nwords",
        "two words more",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(300, 0, -10)]
    actual = collect_by_id(group_near_duplicates(make_corpus(spark, texts)))
    assert actual == reference_components(dict(enumerate(texts)))
    assert [actual[doc_id]["component_id"] for doc_id in range(9)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
    ]
    assert actual[len(texts) - 1]["component_id"] == len(texts) - 30


@pytest.mark.parametrize("first_tries, crowd", [(0, 1), (0, 1000), (1, 20)])
def test_large_cluster_matches_reference_regardless_of_blocking(
    spark, many_partitions, monkeypatch, first_tries, crowd
):
    monkeypatch.setattr(near_dedup, "CROWD", crowd)
    overrides = {
        "FIRST_TRIES": first_tries,
        "BLOCK_DOCUMENTS": 30,
        "BLOCK_SHINGLES": 3000,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(near_dedup, name, value)
    rng = random.Random(0)
    original = random_words(150, "family")
    variants = [
        replace_random_words(original, rng.randint(1, 8), rng) for _ in range(120)
    ]
    texts = (
        variants + variants[:1] * 100 + [random_text(150, seed) for seed in range(20)]
    )
    texts = dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    assert collect_by_id(
        group_near_duplicates(make_corpus(spark, texts))
    ) == reference_components(texts)


def test_documents_sharing_only_a_passage_skip_pairwise_comparison(spark, monkeypatch):
    searched_ids = []
    original_search = near_dedup._tiles_across_components

    def search_spy(members_df):
        searched_ids.extend(collect_by_id(members_df.select("doc_id").distinct()))
        return original_search(members_df)

    monkeypatch.setattr(near_dedup, "_tiles_across_components", search_spy)
    texts = [
        f"{random_text(70, 'passage')} {random_text(30, seed)}" for seed in range(2000)
    ]
    actual = collect_by_id(
        group_near_duplicates(make_corpus(spark, [*texts, f"{texts[999]} more"]))
    )
    assert {
        doc_id: row["component_id"] for doc_id, row in actual.items() if not row["kept"]
    } == {2000: 999}
    assert sorted(searched_ids) == [999, 2000]


def test_tile_rows_scale_linearly_for_documents_built_from_shared_fragments(
    spark, monkeypatch
):
    tile_row_counts = []
    original_find_links = near_dedup._links_in

    def find_links_spy(tiles_df, *args):
        tile_row_counts[-1] += tiles_df.count()
        return original_find_links(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_links_in", find_links_spy)
    rng = random.Random(0)
    for n_docs in 2000, 4000:
        tile_row_counts.append(0)
        fragments = [random_text(10, seed) for seed in range(n_docs // 4)]
        texts = [
            " ".join([random_text(70, "passage"), *rng.sample(fragments, 3)])
            for _ in range(n_docs)
        ]
        near_duplicate_groups(spark, {"documents": make_corpus(spark, texts)})
    assert (
        tile_row_counts[0] < 10 * 2000 and tile_row_counts[1] < 2.2 * tile_row_counts[0]
    )


def test_drop_near_duplicates_keeps_lowest_doc_id_per_group(spark):
    texts = {5: "a b c d", 3: "a b c e", 9: "f g"}
    deduplicated_df = drop_near_duplicates(
        make_corpus(spark, texts),
        shingle_words=1,
        similarity=0.6,
        index=MultiIndex(60, 3),
    )
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_id(deduplicated_df).items()
    } == {3: "a b c e", 9: "f g"}
