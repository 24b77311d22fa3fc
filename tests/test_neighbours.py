"""Test neighbour searches and distance summaries against a brute-force distance matrix."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from footfall.operators import distances, neighbours, proximity
from footfall.operators.cells import KDTree
from footfall.operators.joins import BROADCAST_SETTING
from footfall.operators.profiles import deduplicate_documents, with_features
from footfall.operators.rhythm import build_ngram_features
from footfall.queries import inputs, similarity
from footfall.session import override_setting
from tests.support import (
    assert_same_rows,
    get_data_dir,
    distance_matrix,
    gold_rows,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def vectors():
    """Return a shuffled mix of a sparse cluster, duplicates, two dense clusters, a grid with tied distances, a chain and outliers."""
    rng = np.random.default_rng(0)
    groups = [
        rng.normal(0.2, 0.01, (500, 5)),
        np.full((200, 5), 0.2),
        rng.normal(0.3, 0.0003, (300, 5)),
        rng.normal(0.3013, 0.0002, (100, 5)),
        0.1 + rng.integers(0, 3, (150, 5)) * 0.002,
        np.outer(np.arange(60), [0.003, 0, 0, 0, 0]),
        rng.uniform(-5, 5, (4, 5)),
    ]
    return rng.permutation(np.vstack(groups))


@pytest.fixture(scope="module")
def points(spark, vectors):
    return with_features(gold_rows(spark, vectors)).cache()


def reference_family_ids(vectors, radius):
    adjacency = distance_matrix(vectors, 1).round(9) <= radius
    component_ids = np.arange(len(vectors))
    while not np.array_equal(
        component_ids,
        min_ids := np.where(adjacency, component_ids, len(vectors)).min(axis=1),
    ):
        component_ids = min_ids
    return component_ids


@settings(deadline=None, database=None)
@given(
    arrays(
        float, st.tuples(st.integers(1, 40), st.just(3)), elements=st.integers(-4, 4)
    ),
    st.sampled_from([1, 2]),
)
def test_kd_tree_range_query_covers_all_points_within_radius(coords, norm):
    tree = KDTree.fit(coords, 3)
    candidate_cells = set(zip(*tree.within(coords, np.full(len(coords), 2.0), norm)))
    query_indices, neighbour_indices = np.nonzero(distance_matrix(coords, norm) <= 2)
    assert (
        set(zip(query_indices, tree.home(coords)[neighbour_indices])) <= candidate_cells
    )


def assert_nearest_is_exact(points, vectors, cell_points):
    matrix = distance_matrix(vectors, 2)
    np.fill_diagonal(matrix, np.inf)
    nearest_indices = np.argsort(matrix.round(9), axis=1, kind="stable")[:, :5].tolist()
    expected = [
        (i, rank + 1, j, matrix[i, j])
        for i, row in enumerate(nearest_indices)
        for rank, j in enumerate(row)
    ]
    assert_same_rows(
        collect_sorted_rows(
            neighbours.find_nearest_neighbours(points, 5, cell_points=cell_points)
        ),
        expected,
    )


@pytest.mark.parametrize("cell_points", [None, 40, 3])
def test_nearest_neighbours_match_brute_force(points, vectors, cell_points):
    assert_nearest_is_exact(points, vectors, cell_points)


def test_oversized_cells_are_split_again_after_sampling(points, vectors, monkeypatch):
    monkeypatch.setattr(proximity, "MAX_SAMPLE_VALUES", 500)
    cell_sizes_df = (
        proximity.SpatialIndex.fit(points, rotate=True, cell_points=40)
        .settle(points)
        .groupBy("cell")
        .count()
    )
    assert max(size for _, size in cell_sizes_df.collect()) < 100
    assert_nearest_is_exact(points, vectors, 40)


def test_near_duplicate_vectors_get_exact_neighbours_without_candidate_search(
    spark, monkeypatch
):
    rng, query_counts = np.random.default_rng(0), []
    boundary_point = 0.1 + neighbours.DENSE_BOX_WIDTH / 2 * np.eye(5)[0]
    dense_clusters = [
        0.2 + rng.uniform(0, 4e-10, (1000, 5)),
        boundary_point + rng.uniform(-3e-10, 3e-10, (1000, 5)),
    ]
    vectors = rng.permutation(
        np.vstack([*dense_clusters, rng.uniform(0, 0.3, (50, 5))])
    )

    def spy_nearest_candidates(points, *args):
        query_counts.append(points.filter("asks").count())
        return proximity.nearest_candidates(points, *args)

    monkeypatch.setattr(neighbours, "nearest_candidates", spy_nearest_candidates)
    assert_nearest_is_exact(with_features(gold_rows(spark, vectors)), vectors, None)
    assert query_counts == [50]


@pytest.mark.parametrize("n", [1, 3])
def test_returns_all_other_points_when_fewer_than_k(spark, n):
    neighbours_df = neighbours.find_nearest_neighbours(
        with_features(gold_rows(spark, np.eye(5)[:n])), 5
    )
    assert collect_sorted_rows(neighbours_df, "doc_id", "neighbour_id") == [
        (i, j) for i in range(n) for j in range(n) if i != j
    ]


@pytest.mark.parametrize("cell_points", [None, 40])
def test_close_pairs_match_brute_force(points, vectors, cell_points):
    matrix = distance_matrix(vectors, 1)
    close_pairs = np.argwhere(np.triu(matrix.round(9) <= 0.002, 1)).tolist()
    expected = [(a, b, matrix[a, b], a % 7 == b % 7) for a, b in close_pairs]
    assert_same_rows(
        collect_sorted_rows(neighbours.find_close_pairs(points, 0.002, cell_points)),
        expected,
    )


@pytest.mark.parametrize("cell_points", [None, 40])
def test_connected_components_include_transitive_neighbours(
    points, vectors, cell_points
):
    component_ids = reference_family_ids(vectors, 0.003).tolist()
    expected = [
        (i, component_id, component_ids.count(component_id))
        for i, component_id in enumerate(component_ids)
    ]
    assert (
        collect_sorted_rows(
            neighbours.find_connected_components(points, 0.003, cell_points)
        )
        == expected
    )


def test_two_clusters_linked_by_single_edge_form_one_component(spark):
    positions = [
        *np.linspace(0.0001, 0.0002, 10),
        0.0005,
        0.0035,
        *np.linspace(0.00355, 0.00358, 10),
    ]
    coords = np.zeros((len(positions), 5))
    coords[:, 4], coords[[10, 11], 0] = positions, 0.0001
    assert set(reference_family_ids(coords, 0.003)) == {0}
    components_df = neighbours.find_connected_components(
        with_features(gold_rows(spark, coords)), 0.003
    )
    assert collect_sorted_rows(
        components_df.select("family_id", "family_size").distinct()
    ) == [(0, len(positions))]


def test_approximate_neighbours_have_high_recall(spark):
    data_dir = get_data_dir("sf0.1")
    doc_ids, features = zip(
        *collect_sorted_rows(
            build_ngram_features(deduplicate_documents(inputs.silver(spark, data_dir)))
        )
    )
    matrix = distance_matrix(np.array(features), 2)
    index_by_doc_id = {doc_id: i for i, doc_id in enumerate(doc_ids)}
    np.fill_diagonal(matrix, np.inf)
    actual = collect_sorted_rows(similarity.approx_nearest_texts(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (doc_id, rank) for doc_id in doc_ids for rank in range(1, 6)
    ]
    assert len({(row[0], row[2]) for row in actual}) == len(actual)
    actual_distances = np.array([row[3] for row in actual])
    assert np.allclose(
        actual_distances,
        [matrix[index_by_doc_id[row[0]], index_by_doc_id[row[2]]] for row in actual],
        atol=1e-12,
    )
    assert (np.diff(actual_distances.reshape(-1, 5)) >= 0).all()
    assert (
        actual_distances.reshape(-1, 5) <= np.sort(matrix, axis=1)[:, [4]] + 1e-9
    ).mean() >= 0.95


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, 4096])
def test_distance_summary_matches_brute_force(spark, vectors, broadcast_bytes):
    matrix = distance_matrix(vectors, 1)
    expected = zip(
        range(len(vectors)), matrix.sum(axis=1) / (len(vectors) - 1), matrix.max(axis=1)
    )
    with override_setting(spark, BROADCAST_SETTING, broadcast_bytes):
        assert_same_rows(
            collect_sorted_rows(
                distances.summarize_distances(gold_rows(spark, vectors))
            ),
            list(expected),
        )


def test_distance_summary_handles_single_profile_and_duplicates(spark):
    assert collect_sorted_rows(
        distances.summarize_distances(gold_rows(spark, np.full((1, 5), 0.1)))
    ) == [(0, None, None)]
    assert collect_sorted_rows(
        distances.summarize_distances(gold_rows(spark, np.full((3, 5), 0.1)))
    ) == [(i, 0, 0) for i in range(3)]


def test_computes_distances_to_arbitrary_reference_set(spark, vectors):
    profiles_df = gold_rows(spark, vectors[:60])
    references_df = profiles_df.filter("doc_id >= 35").drop("batch_id", "title")
    manhattan = distance_matrix(vectors[:60], 1)
    euclidean = distance_matrix(vectors[:60], 2)
    expected = [
        (i, j, manhattan[i, j], euclidean[i, j])
        for i in range(60)
        for j in range(35, 60)
    ]
    assert_same_rows(
        collect_sorted_rows(
            distances.compute_reference_distances(
                profiles_df, references_df, bundle_rows=4
            )
        ),
        expected,
    )


@pytest.mark.parametrize("n", [0, 1, 2, 30, 1314])
def test_distance_distribution(spark, vectors, n):
    distribution = collect_sorted_rows(
        distances.estimate_distance_distribution(gold_rows(spark, vectors[:n] * 1.01))
    )
    assert [row[:2] for row in distribution] == [
        (m, r) for m in ("euclidean", "manhattan") for r in range(5, 51, 5)
    ]
    for metric, radius, fraction in distribution:
        pairwise_distances = distance_matrix(
            vectors[:n] * 1.01, 1 if metric == "manhattan" else 2
        )[np.triu_indices(n, 1)]
        assert fraction == (
            pytest.approx((pairwise_distances <= radius / 100).mean(), abs=0.005)
            if n > 1
            else None
        )
