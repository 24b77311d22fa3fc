"""Test embeddings by how well they preserve pairwise distances rather than by their coordinates."""

import numpy as np
import pytest

from footfall.functions.meter import FEET
from footfall.operators.maps import Projection, embed, embed_groups, project
from footfall.operators.scaling import quantize_vectors
from footfall.queries import inputs, maps
from tests import brute_force
from tests.support import distance_matrix, gold_rows, collect_sorted_rows

RECTANGLE = np.array(
    [
        [0, 0, 0, 0, 0],
        [0.3, 0, 0, 0, 0],
        [0, 0.4, 0, 0, 0],
        [0.3, 0.4, 0, 0, 0],
        [0, 0, 0, 0, 0],
    ]
)


def collect_matrix(df, *columns):
    return np.array(
        [row[1:] for row in collect_sorted_rows(df, "doc_id", *columns)]
    ).reshape(-1, len(columns))


def pca_projection(vectors, of=None):
    mean = vectors.mean(axis=0)
    axes = np.linalg.svd(vectors - mean, full_matrices=len(vectors) < 5)[2][:2]
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes])
    return ((vectors if of is None else of) - mean) @ axes.T


def embedding_error(coords, target_distances, stretch=False):
    embedded_distances = distance_matrix(coords, 2)
    scale_factor = (
        (embedded_distances * target_distances).sum()
        / (embedded_distances * embedded_distances).sum()
        if stretch
        else 1
    )
    return ((scale_factor * embedded_distances - target_distances) ** 2).sum() / 2


@pytest.mark.parametrize(
    "query, norm", [(maps.similarity_map, 2), (maps.embed_manhattan, 1)]
)
@pytest.mark.parametrize("folder", ["sample_dir", "larger_dir", "awkward_dir"])
def test_mds_outperforms_optimally_scaled_pca(spark, request, folder, query, norm):
    data_dir = request.getfixturevalue(folder)
    vectors = collect_matrix(inputs.read_profiles(spark, data_dir), *FEET)
    target_distances = distance_matrix(vectors, norm)
    baseline_error = embedding_error(
        pca_projection(vectors), target_distances, stretch=True
    )
    assert (
        embedding_error(
            collect_matrix(query(spark, data_dir), "x", "y"), target_distances
        )
        <= 0.8 * baseline_error
    )


def test_classical_mds_and_out_of_sample_projection_match_pca(spark, larger_dir):
    vectors = collect_matrix(inputs.read_profiles(spark, larger_dir), *FEET)
    coords = collect_matrix(maps.embed_euclidean(spark, larger_dir), "x", "y")
    assert np.allclose(coords, pca_projection(vectors), atol=1e-10)
    silver_rows = sorted(
        {
            (row["doc_id"], row["stress"])
            for row in brute_force.table(larger_dir, "silver_texts")
        }
    )
    new_vectors = np.array(
        [brute_force.compute_rates(stress) for _, stress in silver_rows if stress]
    )
    new_coords = collect_matrix(maps.place_new_texts(spark, larger_dir), "x", "y")
    assert np.allclose(new_coords, pca_projection(vectors, of=new_vectors), atol=1e-10)


@pytest.mark.parametrize(
    "scale", [embed, embed_groups, lambda df: project(df, Projection.fit(df))]
)
@pytest.mark.parametrize(
    "vectors", [RECTANGLE, RECTANGLE[:2], RECTANGLE[1:2], np.full((4, 5), 0.1)], ids=len
)
def test_embedding_of_planar_data_is_exact_and_centred(spark, scale, vectors):
    coords = collect_matrix(scale(gold_rows(spark, vectors)), "x", "y")
    assert np.allclose(
        distance_matrix(coords, 2), distance_matrix(vectors, 2), atol=1e-9
    )
    assert np.allclose(coords.mean(axis=0), 0, atol=1e-9)


def assert_batch_maps_beat_projections(vectors, batch_ids, coords):
    errors = []
    for batch_id in set(batch_ids):
        mask = np.array(batch_ids) == batch_id
        target_distances = distance_matrix(vectors[mask], 2)
        errors.append(
            (
                embedding_error(coords[mask], target_distances),
                embedding_error(pca_projection(vectors[mask]), target_distances),
            )
        )
        assert np.allclose(coords[mask].mean(axis=0), 0, atol=1e-12)
    assert all(
        actual_error <= baseline_error + 1e-9 for actual_error, baseline_error in errors
    )
    actual_error, baseline_error = np.sum(errors, axis=0)
    assert actual_error <= 0.7 * baseline_error


def test_batch_maps_outperform_pca(spark, larger_dir):
    profiles_df = inputs.read_profiles(spark, larger_dir)
    batch_ids = [
        batch_id
        for _, batch_id in collect_sorted_rows(profiles_df, "doc_id", "batch_id")
    ]
    coords = collect_matrix(maps.batch_maps(spark, larger_dir), "x", "y")
    assert_batch_maps_beat_projections(
        collect_matrix(profiles_df, *FEET), batch_ids, coords
    )


def test_embeds_batches_too_large_for_one_task(spark):
    rng = np.random.default_rng(0)
    gaussian_vectors = rng.normal(0.2, [0.08, 0.05, 0.03, 0.03, 0.01], (2700, 5))
    planar_vectors = rng.uniform(0, 0.3, (500, 2)) @ rng.uniform(0, 1, (2, 5))
    mostly_duplicates = np.vstack([np.zeros((900, 5)), gaussian_vectors[:6]])
    vectors = np.vstack([gaussian_vectors, planar_vectors, mostly_duplicates])
    batch_ids = ["large"] * 2690 + ["small"] * 10 + ["flat"] * 500 + ["copies"] * 906
    coords = collect_matrix(
        embed_groups(gold_rows(spark, vectors, batch_ids)), "x", "y"
    )
    assert_batch_maps_beat_projections(vectors, batch_ids, coords)


@pytest.mark.parametrize("scale", [embed, embed_groups])
def test_embedding_preserves_outliers_around_dense_cluster(spark, scale):
    rng = np.random.default_rng(0)
    vectors = np.vstack([rng.normal(0.1, 1e-6, (2500, 5)), rng.uniform(0, 0.5, (5, 5))])
    target_distances = distance_matrix(vectors, 2)
    coords = collect_matrix(scale(gold_rows(spark, vectors)), "x", "y")
    assert embedding_error(coords, target_distances) <= 0.5 * embedding_error(
        pca_projection(vectors), target_distances
    )


@pytest.mark.parametrize("scale", [embed, embed_groups])
def test_embeddings_do_not_depend_on_partitioning(spark, scale):
    profiles_df = gold_rows(
        spark,
        np.random.default_rng(0).uniform(0, 0.3, (900, 5)),
        ["a"] * 800 + ["b"] * 100,
    )
    single_partition_coords, multi_partition_coords = (
        collect_matrix(scale(profiles_df.repartition(n)), "x", "y") for n in (1, 7)
    )
    assert np.allclose(
        single_partition_coords, multi_partition_coords, rtol=0, atol=1e-14
    )


@pytest.mark.parametrize(
    "query",
    [
        maps.similarity_map,
        maps.embed_manhattan,
        maps.embed_euclidean,
        maps.place_new_texts,
        maps.batch_maps,
    ],
)
def test_empty_input_returns_empty_embedding(spark, empty_dir, query):
    result_df = query(spark, empty_dir)
    assert result_df.columns[-2:] == ["x", "y"] and result_df.isEmpty()


def test_quantization_preserves_total_weight_and_weighted_sum():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 5))
    weights = rng.uniform(1, 2, 3000)
    landmarks, landmark_weights = quantize_vectors(vectors, weights, 50)
    assert len(landmarks) == 50 and np.isclose(landmark_weights.sum(), weights.sum())
    assert np.allclose(landmark_weights @ landmarks, weights @ vectors)


def test_large_group_summaries_are_merged_in_multiple_rounds(spark, monkeypatch):
    monkeypatch.setattr("footfall.operators.maps.PARCEL_ROWS", 100)
    monkeypatch.setattr("footfall.operators.maps.MERGED_AT_ONCE", 3)
    vectors = np.random.default_rng(0).normal(0.2, 0.05, (1500, 5))
    batch_ids = ["large"] * 1480 + ["small"] * 20
    coords = collect_matrix(
        embed_groups(gold_rows(spark, vectors, batch_ids), landmarks=64), "x", "y"
    )
    assert_batch_maps_beat_projections(vectors, batch_ids, coords)
