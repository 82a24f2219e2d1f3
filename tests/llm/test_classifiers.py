"""Tests for the toxicity and quality classifiers, including accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from shelfwise.llm import queries
from shelfwise.llm.documents import (
    is_held_out,
    sample_labelled_texts,
    select_training_labels,
)
from shelfwise.llm.kernels.network import calibrate_temperature, train_network
from shelfwise.llm.kernels.random_indexing import (
    build_index_vectors,
    build_word_vectors,
)
from shelfwise.llm.kernels.toxicity_features import extract_text_features
from shelfwise.llm.kernels.words import hash_strings
from shelfwise.llm.quality import fit_quality, fit_word_vectors
from shelfwise.llm.toxicity import fit_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import rows, table

LABELS_SCHEMA = "doc_id bigint, label int"


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_predicts_held_out_labels(spark, folders, query, label):
    scores = query(spark, folders["medium"]).toPandas()
    assert len(scores) == 10_000 and scores.score.between(0, 1).all()
    labels = spark.read.parquet(f"{folders['medium']}/labels.parquet").toPandas()
    held_out = scores[scores.held_out].merge(labels)
    recalls = (held_out.predicted == held_out[label]).groupby(held_out[label]).mean()
    assert recalls.min() >= 0.93
    assert ((held_out.score - held_out[label]) ** 2).mean() < 0.01


def test_training_excludes_held_out_labels(spark):
    labels = spark.range(400).select(col("id").alias("doc_id"), lit(1).alias("toxic"))
    training = select_training_labels(labels, "toxic")
    assert training.where(is_held_out()).isEmpty() and 280 < training.count() < 320


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    docs = documents(spark, ["a", "a", "b", "c", "d"])
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(0, 0), (1, 1), (2, 0), (2, 0), (3, None), (4, 7), (9, 1)],
    )
    sample, size, num_positive = sample_labelled_texts(docs, labels, 10, 5)
    assert (rows(sample, "text", "label"), size, num_positive) == (
        [("a", 1), ("b", 0)],
        2,
        1,
    )
    assert sample_labelled_texts(docs, labels, 1, 5)[1] == 1


def test_toxicity_model_learns_new_insult_and_detects_obfuscations(spark, odd):
    # "zorblat" is an insult made up for the test.
    texts = [
        generate_text(seed, 10 + seed % 40) + " zorblat" * (seed % 4 == 0)
        for seed in range(240)
    ]
    labels = table(
        spark, LABELS_SCHEMA, [(seed, int(seed % 4 == 0)) for seed in range(240)]
    )
    model = fit_toxicity(documents(spark, texts), labels, trees=5)
    suffixes = ["", "Zorblat!", "z0rbl4t", "z.o.r.b.l.a.t", "zooooorblat"]
    scores = rows(
        model.score(
            documents(
                spark, [f"{generate_text('new', 25)} {suffix}" for suffix in suffixes]
            )
        )
    )
    assert [score >= 0.3 for _, score in scores] == [False, True, True, True, True]

    scores = rows(model.score(odd))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.3 for _, score in scores
    )
    assert rows(model.drop_toxic(odd)) == rows(odd)


def test_pronoun_feature_requires_nearby_insult_in_same_text():
    texts = pa.array(
        ["you are a zorblat", "you a b c d zorblat", "you", "zorblat", "NO WAY!", ""]
    )
    features = np.array(
        extract_text_features(texts, pa.array(["zorblat"]), np.array([9.0])).to_pylist()
    )
    insult_density, pronoun_proximity, caps_ratio, exclamation_rate = features[
        :, [0, 10, 12, 13]
    ].T.tolist()
    assert insult_density == [1 / 4, 1 / 6, 0, 1, 0, 0]
    assert pronoun_proximity == [1 / 4, 0, 0, 0, 0, 0]
    assert (caps_ratio[4], exclamation_rate[4]) == (1, 1 / 2)


def test_quality_model_scores_all_edge_case_rows(spark, odd):
    texts = [
        generate_text(seed, 40).replace(" ", " | " if seed % 3 == 0 else " ")
        for seed in range(90)
    ]
    labels = table(
        spark, LABELS_SCHEMA, [(seed, int(seed % 3 > 0)) for seed in range(90)]
    )
    scores = rows(fit_quality(documents(spark, texts), labels).score(odd))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] and dict(scores)[4] > 0.7


def test_word_vectors_sum_contexts_across_documents(spark):
    texts = [generate_text(seed, seed) for seed in range(20)]
    indices, signs = build_index_vectors(64, 8)
    contexts = np.zeros((64, 8))
    for text in texts:
        slots = hash_strings(pa.array(text.split(), pa.string())) % 64
        for pos, slot in enumerate(slots):
            for neighbour in [*slots[max(pos - 2, 0) : pos], *slots[pos + 1 : pos + 3]]:
                contexts[slot, indices[:, neighbour]] += signs[:, neighbour]
    actual = fit_word_vectors(documents(spark, texts, 3), slots=64, dimensions=8)
    np.testing.assert_array_equal(actual, build_word_vectors(contexts))


def test_network_learns_nonlinear_boundary_and_calibrates_to_noisy_labels():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2_000, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    network = train_network(points[:1_000], labels[:1_000], hidden=16, steps=1_000)
    assert ((network.logits(points[1_000:]) > 0) == labels[1_000:]).mean() > 0.95
    noisy_labels = labels[1_000:] ^ (rng.random(1_000) < 0.2)
    assert calibrate_temperature(network, points[1_000:], noisy_labels).temperature > 2


@pytest.mark.parametrize(
    "fit, without_labels", [(fit_toxicity, 0.0), (fit_quality, 1.0)]
)
def test_handles_empty_input_and_few_labels(spark, empty, fit, without_labels):
    docs = documents(spark, ["one", "two"])
    assert fit(empty, table(spark, LABELS_SCHEMA, [(0, 1)])).score(empty).isEmpty()
    assert (
        rows(fit(docs, table(spark, LABELS_SCHEMA, [])).score(docs), "score")
        == [(without_labels,)] * 2
    )
    model = fit(docs, table(spark, LABELS_SCHEMA, [(0, 0), (1, 1)]))
    assert all(0 <= score <= 1 for _, score in rows(model.score(docs)))
    assert model.score(empty).isEmpty()
