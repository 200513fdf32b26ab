from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from martkit.expected import get_expected_sql
from martkit.llm.clustering import assign_to_clusters, cluster_embeddings
from martkit.llm.orchard import OrchardIndex
from martkit.llm.queries import embedding_clusters
from tests.llm.corpora import make_df
from tests.support import assert_same_table, collect_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"

grid_points = st.lists(
    st.tuples(st.integers(-4, 4), st.integers(-4, 4)), min_size=1, max_size=25
)


def pairwise_squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def reference_kmeans(rows, n_clusters, rounds):
    rows = sorted(
        rows, key=lambda row: (sha256(f"2:{row[0]}".encode()).hexdigest(), row[1])
    )
    points = np.floor(256 * np.array([vector for _, vector in rows])).astype(np.int64)
    centroids = points[:n_clusters].copy()
    for _ in range(rounds):
        nearest = pairwise_squared_distances(points, centroids).argmin(axis=1)
        for cluster in set(nearest):
            centroids[cluster] = points[nearest == cluster].sum(axis=0) // sum(
                nearest == cluster
            )
    distances = pairwise_squared_distances(points, centroids)
    assignments = zip(
        [vec_id for vec_id, _ in rows], distances.argmin(axis=1), distances.min(axis=1)
    )
    return sorted(assignments), list(enumerate(centroids.tolist()))


@settings(deadline=None, max_examples=500)
@given(grid_points, grid_points)
def test_nearest_matches_brute_force_including_ties(points, centroids):
    points = np.array(points)
    centroids = np.array(centroids)
    result = OrchardIndex(centroids).nearest(points)
    distances = pairwise_squared_distances(points, centroids)
    assert result.cluster.tolist() == distances.argmin(axis=1).tolist()
    assert result.distance.tolist() == distances.min(axis=1).tolist()


def test_centroid_at_exactly_twice_the_distance_is_not_pruned():
    result = OrchardIndex(np.array([[6], [0], [-7]])).nearest(np.array([[3]]))
    assert [field.tolist() for field in result] == [[0], [9], [2]]


def test_prunes_most_centroids_for_well_separated_clusters():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (500, 8))
    points = centroids[rng.integers(0, 500, 20_000)] + rng.integers(
        -20, 20, (20_000, 8)
    )
    result = OrchardIndex(centroids).nearest(points)
    assert (
        result.cluster[::40]
        == pairwise_squared_distances(points[::40], centroids).argmin(axis=1)
    ).all()
    assert result.n_measured.mean() < 50


@pytest.mark.parametrize("n_clusters, rounds", [(7, 5), (1, 1), (30, 0), (400, 2)])
def test_clusters_match_reference_kmeans(spark, many_partitions, n_clusters, rounds):
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-6, 6, (200, 3)) / 300).tolist() + [[0.5, -0.5, 0.0]] * 100
    rows = [(n * 2**33 - 5, vector) for n, vector in enumerate(vectors)]
    rows += rows[:9]
    invalid_vectors = [
        None,
        [],
        [1, 2],
        [1, 2, 3, 4],
        [1, None, 3],
        [np.nan, 1e300, 0],
        [-np.inf, 0, 0],
    ]
    embeddings = make_df(
        spark,
        [*rows, *enumerate(invalid_vectors), (None, [0, 0, 0])],
        EMBEDDINGS_SCHEMA,
    )
    extra_columns = dict.fromkeys(
        ["point", "cluster", "distance", "lot", "a.b"], lit("other")
    )
    assignments, clusters = cluster_embeddings(
        embeddings.withColumns(extra_columns),
        dimensions=3,
        n_clusters=n_clusters,
        rounds=rounds,
    )
    expected, centroids = reference_kmeans(rows, n_clusters, rounds)
    assert collect_rows(assignments, "vec_id", "cluster", "distance") == expected
    assert collect_rows(clusters) == [
        (cluster, centroid, len(member_distances), sum(member_distances))
        for cluster, centroid in centroids
        for member_distances in [
            [distance for _, label, distance in expected if label == cluster]
        ]
    ]


def test_stops_at_convergence_and_assigns_new_vectors(spark):
    rows = [(n, [n % 3 * 5.0, n % 2 / 8]) for n in range(30)]
    result = cluster_embeddings(
        make_df(spark, rows, EMBEDDINGS_SCHEMA),
        dimensions=2,
        n_clusters=3,
        rounds=10**9,
    )
    expected, centroids = reference_kmeans(rows, 3, 50)
    assert collect_rows(result.assignments, "vec_id", "cluster", "distance") == expected

    new_vectors = np.random.default_rng(2).integers(-8, 48, (60, 2)) / 4
    distances = pairwise_squared_distances(
        256 * new_vectors, np.array([centroid for _, centroid in centroids])
    )
    embeddings = make_df(
        spark,
        [*enumerate(new_vectors.tolist()), (99, [1.0]), (98, None)],
        EMBEDDINGS_SCHEMA,
    )
    assignments = assign_to_clusters(embeddings, result.clusters).drop("n_measured")
    assert collect_rows(assignments) == list(
        zip(range(60), distances.argmin(axis=1), distances.min(axis=1))
    )
    with pytest.raises(ValueError, match="without a gap"):
        assign_to_clusters(embeddings, result.clusters.where("cluster <> 1"))


def test_rejects_components_too_large_for_exact_arithmetic(spark):
    embeddings = make_df(
        spark, [(1, [5e6]), (2, [-5e6]), (3, [1e30])], EMBEDDINGS_SCHEMA
    )
    with pytest.raises(Exception, match="vector 3 is too large"):
        cluster_embeddings(embeddings, dimensions=1)
    result = cluster_embeddings(
        embeddings.where("vec_id < 3"), dimensions=1, n_clusters=1, rounds=0
    )
    assert collect_rows(result.assignments, "distance") == [(0,), ((256 * 10**7) ** 2,)]


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_clusters(
            spark, {"embeddings": make_df(spark, [], EMBEDDINGS_SCHEMA)}
        ).collect()
        == []
    )


def test_report_matches_reference_sql(spark, medium):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(connection.sql(get_expected_sql(embedding_clusters)))
    assert_same_table(embedding_clusters(spark, medium).toArrow(), expected)


def test_resumed_clustering_matches_uninterrupted_run(spark):
    rows = list(enumerate(np.random.default_rng(4).normal(size=(300, 3)).tolist()))
    embeddings = make_df(spark, rows, EMBEDDINGS_SCHEMA)
    initial_clusters = cluster_embeddings(
        embeddings, dimensions=3, n_clusters=9, rounds=1
    ).clusters
    resumed = cluster_embeddings(
        embeddings, dimensions=3, rounds=2, start_from=initial_clusters
    )
    assignments, centroids = reference_kmeans(rows, 9, 3)
    assert (
        collect_rows(resumed.assignments, "vec_id", "cluster", "distance")
        == assignments
    )
    assert collect_rows(resumed.clusters, "cluster", "centroid") == centroids
    unchanged = cluster_embeddings(
        embeddings.limit(0), dimensions=3, start_from=initial_clusters
    ).clusters
    assert collect_rows(unchanged, "cluster", "centroid") == collect_rows(
        initial_clusters, "cluster", "centroid"
    )
    with pytest.raises(ValueError, match="3 dimensions"):
        cluster_embeddings(embeddings, dimensions=4, start_from=initial_clusters)
