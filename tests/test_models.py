"""Evaluate models on held-out data against simple baselines."""

import hashlib
import re
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException

from footfall.functions.meter import FEET
from footfall.models.clusters import cluster
from footfall.models.genres import GenreModel
from footfall.models.predictors import from_function, from_program
from footfall.operators.joins import BROADCAST_SETTING
from footfall.queries import classification, inputs, prediction
from footfall.session import override_setting
from tests import brute_force
from tests.support import get_data_dir, gold_rows, collect_sorted_rows

# Fake external predictor that logs each start and prints warnings to stdout. Certain words get no prediction, crash it or hang it.
PREDICTOR_SCRIPT = """
import sys, time
open(sys.argv[1], "a").write("started\\n")
for line in sys.stdin:
    word = line.strip()
    if word == "die":
        sys.exit(1)
    if word == "hang":
        time.sleep(60)
    print(f"warning 210: slow on {word}, retrying", flush=True)
    print(word + {"refuse": "", "hmm": ",", "w1": ",01"}.get(word, ",HH AH0 L OW1"), flush=True)
"""


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def test_stress_model_outperforms_most_common_stress_by_syllable_count(
    spark, larger_dir
):
    stress_counts_by_syllables = defaultdict(Counter)
    for word, stress in brute_force.StressScanner(larger_dir).entries.items():
        stress_counts_by_syllables[len(re.findall("[aeiouy]+", word))][stress] += 1
    most_common_stress = {
        n: counts.most_common(1)[0][0]
        for n, counts in stress_counts_by_syllables.items()
    }
    predictions = collect_sorted_rows(prediction.predict_stress(spark, larger_dir))
    assert all(re.fullmatch("[012]*", stress) for _, stress, _ in predictions)
    labelled_rows = [row for row in predictions if row[2] is not None]
    baseline_accuracy = np.mean(
        [
            most_common_stress.get(len(re.findall("[aeiouy]+", word))) == expected
            for word, _, expected in labelled_rows
        ]
    )
    assert (
        len(labelled_rows) > 300
        and np.mean([predicted == expected for _, predicted, expected in labelled_rows])
        > baseline_accuracy + 0.2
    )


def test_predicts_phonemes_for_held_out_words(spark, sample_dir):
    pronunciations = defaultdict(list)
    for row in brute_force.table(sample_dir, "pronunciations"):
        if phonemes := [
            phoneme for phoneme in row["phonemes"] or [] if phoneme is not None
        ]:
            pronunciations[re.sub(r"\(\d+\)$", "", row["headword"]).lower()].append(
                phonemes
            )
    held_out_words = sorted(
        word
        for word in pronunciations
        if hashlib.md5(word.encode()).hexdigest()[0] in "012"
    )
    train_phonemes = {
        phoneme
        for word in pronunciations.keys() - held_out_words
        for pronunciation in pronunciations[word]
        for phoneme in pronunciation
    }

    predictions = collect_sorted_rows(prediction.predict_phonemes(spark, sample_dir))
    assert [word for word, _, _ in predictions] == held_out_words
    assert all(
        set(predicted) <= train_phonemes
        and stress == re.sub("[^012]", "", "".join(predicted))
        for _, predicted, stress in predictions
    )
    error_rates = [
        min(
            edit_distance(predicted, expected) / len(expected)
            for expected in pronunciations[word]
        )
        for word, predicted, _ in predictions
    ]
    assert np.mean(error_rates) < 0.1


def test_function_predictor_isolates_failures_and_loads_model_once_per_task(spark):
    load_count = spark.sparkContext.accumulator(0)
    call_count = spark.sparkContext.accumulator(0)

    def load_model():
        def predict_phonemes(word):
            call_count.add(1)
            return {"w7": None}.get(word, ["AH0", "B", f"OW{1 // (word != 'w3')}"])

        load_count.add(1)
        return predict_phonemes

    words_df = spark.range(200).selectExpr("concat('w', id) AS word")
    predictions = dict(from_function(load_model)(words_df).collect())
    assert predictions == {f"w{i}": None if i in (3, 7) else "01" for i in range(200)}
    assert call_count.value == 200 and load_count.value <= max(
        8, spark.sparkContext.defaultParallelism
    )


def test_external_predictor_handles_missing_predictions_crashes_and_timeouts(
    spark, tmp_path
):
    valid_words = [f"w{i}" for i in range(300)]
    words_df = spark.createDataFrame(
        [(word,) for word in ["die", "hang", "refuse", "hmm", *valid_words]],
        "word STRING",
    )
    predictor = from_program(
        [sys.executable, "-c", PREDICTOR_SCRIPT, str(tmp_path / "starts")], timeout=3
    )
    predictions = dict(predictor(words_df).collect())
    assert predictions == {
        "die": None,
        "hang": None,
        "refuse": None,
        "hmm": "",
        **dict.fromkeys(valid_words, "01"),
    }
    assert (tmp_path / "starts").read_text().count("\n") <= max(
        8, spark.sparkContext.defaultParallelism
    ) + 2


def test_external_predictor_starts_once_per_task_and_supports_buffered_output(
    spark, tmp_path
):
    words_df = spark.range(60_000).selectExpr("concat('w', id) AS word")
    predictor = from_program(
        ["sh", "-c", f"echo >> {tmp_path}/starts; sed '/7/d; s/$/,10/'"], timeout=None
    )
    assert dict(predictor(words_df).collect()) == {
        f"w{i}": None if "7" in str(i) else "10" for i in range(60_000)
    }
    assert (tmp_path / "starts").read_text().count("\n") == max(
        8, spark.sparkContext.defaultParallelism
    )


def test_crash_with_buffered_output_affects_only_the_failing_word(spark):
    program = "import sys; print(*[f'{w},{1 // (w != \"w5\")}' for w in sys.stdin.read().split()], sep='\\n')"
    words_df = spark.range(100).selectExpr("concat('w', id) AS word")
    predictions = dict(
        from_program([sys.executable, "-c", program])(words_df).collect()
    )
    assert predictions == {f"w{i}": None if i == 5 else "1" for i in range(100)}
    with pytest.raises(PythonException, match="fails even without any word"):
        from_program("false")(words_df).collect()


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 20_000])
def test_genre_model_handles_high_cardinality_labels(spark, broadcast_bytes):
    rng = np.random.default_rng(0)
    vectors = np.tile(rng.uniform(0, 1, (100, 5)), (10, 1)) + rng.normal(
        0, 0.005, (1000, 5)
    )
    profiles_df = gold_rows(spark, vectors).selectExpr(
        "*", "string(doc_id % 100) AS genre"
    )
    with override_setting(spark, BROADCAST_SETTING, broadcast_bytes):
        predictions_df = GenreModel.fit(profiles_df.where("doc_id < 800")).predict(
            profiles_df.where("doc_id >= 800")
        )
    assert predictions_df.where("genre = predicted_genre").count() == 200


def test_clustering_cost_is_close_to_best_k_means_restart(spark, larger_dir):
    vectors = np.array(
        [
            row[1:]
            for row in collect_sorted_rows(
                inputs.read_profiles(spark, larger_dir), "doc_id", *FEET
            )
        ]
    )
    _, labels, actual_distances = map(
        np.array,
        zip(*collect_sorted_rows(classification.cluster_profiles(spark, larger_dir))),
    )
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4, 5, 6]

    def compute_centroid_distances(assignments):
        centroids = np.array(
            [
                vectors[assignments == label].mean(axis=0)
                for label in np.unique(assignments)
            ]
        )
        return np.linalg.norm(vectors[:, None] - centroids, axis=2)

    assert np.allclose(
        actual_distances,
        compute_centroid_distances(labels)[np.arange(len(vectors)), labels - 1],
        atol=1e-12,
    )
    assert (
        compute_centroid_distances(labels).argmin(axis=1) == labels - 1
    ).mean() >= 0.99
    costs = []
    for seed in range(10):
        assignments = np.random.default_rng(seed).integers(0, 6, len(vectors))
        for _ in range(100):
            assignments = compute_centroid_distances(assignments).argmin(axis=1)
        costs.append((compute_centroid_distances(assignments).min(axis=1) ** 2).sum())
    assert (actual_distances**2).sum() <= 1.1 * min(costs)


def test_clusters_do_not_depend_on_partitioning(spark):
    profiles_df = gold_rows(spark, np.random.default_rng(0).uniform(0, 0.3, (9000, 5)))
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(cluster(profiles_df.repartition(n)), "doc_id", "cluster_id")
        for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows


def test_one_cluster_per_distinct_vector_when_fewer_than_k(spark):
    vectors = np.eye(5)[[2] * 5000 + [0, 4, 0]] / 4
    actual = collect_sorted_rows(cluster(gold_rows(spark, vectors)))
    assert actual == [
        (i, cluster_id, 0) for i, cluster_id in enumerate([1] * 5000 + [2, 3, 2])
    ]


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_genre_model_outperforms_nearest_centroid(spark, name):
    data_dir = get_data_dir(name)
    predictions_pdf = (
        classification.genre_classifier(spark, data_dir)
        .join(inputs.read_profiles(spark, data_dir), "doc_id")
        .toPandas()
    )
    train_pdf = predictions_pdf[predictions_pdf.data_split == "train"]
    test_pdf = predictions_pdf[predictions_pdf.data_split == "test"]
    assert (test_pdf.doc_id % 5 == 0).all() and (train_pdf.doc_id % 5 != 0).all()
    assert (
        predictions_pdf.genre.isna() == (predictions_pdf.data_split == "unlabelled")
    ).all()
    assert set(predictions_pdf.predicted_genre) <= set(train_pdf.genre)
    centroids = train_pdf.groupby("genre")[list(FEET)].mean()
    nearest_indices = np.linalg.norm(
        test_pdf[list(FEET)].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (test_pdf.predicted_genre == test_pdf.genre).mean() > (
        centroids.index[nearest_indices] == test_pdf.genre
    ).mean() + 0.05


def test_verse_detector_outperforms_iamb_rate_baseline(spark):
    data_dir = get_data_dir("sf0.1")
    stress_by_doc_id = {
        row["doc_id"]: row["stress"]
        for row in brute_force.table(data_dir, "silver_texts")
    }
    predictions_pdf = classification.verse_detector(spark, data_dir).toPandas()
    assert (
        sorted(predictions_pdf.doc_id) == sorted(stress_by_doc_id)
        and predictions_pdf.score.between(0, 1).all()
    )
    test_pdf = predictions_pdf[predictions_pdf.data_split == "test"]

    def compute_roc_auc(scores):
        positive_scores = scores[test_pdf.is_poetry.astype(bool)]
        negative_scores = scores[~test_pdf.is_poetry.astype(bool)]
        return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2

    iamb_rates = np.array(
        [
            brute_force.compute_rates(stress_by_doc_id[doc_id])[-1] or 0
            for doc_id in test_pdf.doc_id
        ]
    )
    assert (
        compute_roc_auc(test_pdf.score.to_numpy()) > compute_roc_auc(iamb_rates) + 0.1
    )


@pytest.mark.parametrize(
    "query, column",
    [
        (prediction.predict_stress, "stress"),
        (prediction.predict_phonemes, "phonemes"),
        (classification.cluster_profiles, "distance"),
        (classification.genre_classifier, "predicted_genre"),
        (classification.verse_detector, "score"),
    ],
)
def test_models_handle_small_or_empty_training_sets(
    spark, awkward_dir, empty_dir, query, column
):
    assert (None,) not in collect_sorted_rows(query(spark, awkward_dir), column)
    assert collect_sorted_rows(query(spark, empty_dir), column) == []
