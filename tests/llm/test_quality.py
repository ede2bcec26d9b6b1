import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paylens.llm import queries
from paylens.llm.byte_cnn import ByteCnn, train
from paylens.llm.quality import drop_low_quality, fit_quality, score_quality
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import assert_same_rows, column, table

# Synthetic noise used to simulate low-quality text.
JUNK = " $$$ ### !!! "


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = ByteCnn.untrained(rng).weights
    model = ByteCnn(
        {
            name: rng.normal(0, 0.3, initial_weights[name].shape)
            for name in initial_weights
        }
    )
    texts = pa.array([generate_text(1, 120), "short", None, "ab" * 300])
    labels = np.array([1.0, 0, 1, 0])

    def compute_loss():
        p = model.probabilities(texts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model.gradients(texts, labels).items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        loss_before = compute_loss()
        model.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-2
        ), name


def test_detects_noise_at_any_position():
    clean_texts = [generate_text(n, 30 + 4 * n) for n in range(60)]
    noisy_texts = [
        text[: 3 * n] + JUNK + text[3 * n :] for n, text in enumerate(clean_texts)
    ]
    model = train(
        pa.array(clean_texts + noisy_texts),
        np.repeat([1.0, 0.0], 60),
        steps=150,
        seed=0,
    )
    text = generate_text("unseen", 2000)
    variants = [
        text[:pos] + JUNK + text[pos:] for pos in (0, 235, 245, 5000, len(text))
    ]
    scores = model.probabilities(pa.array([text, *variants]))
    assert scores[0] > 0.5 > scores[1:].max()


def test_classifier_accuracy_on_held_out_documents(spark, medium_dir):
    scores_df = queries.quality_scores(spark, medium_dir).filter("held_out")
    labelled_df = scores_df.join(
        queries.read_input(spark, medium_dir, "labels"), "doc_id"
    )
    accuracy_expr = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    accuracy, majority_baseline = labelled_df.agg(
        accuracy_expr, F.avg("quality")
    ).first()
    assert accuracy > max(0.92, majority_baseline)


def test_training_on_edge_cases_is_independent_of_partitioning(spark):
    label_rows = [
        (9001, 0),
        (9002, None),
        (None, 1),
        (9004, 1),
        (9004, 1),
        (9005, 0),
        (9005, 1),
    ]
    labels_df = table(spark, "doc_id long, quality int", [*label_rows, (9007, 1)])
    results = []
    for n_partitions in (1, 4):
        docs = make_corpus(spark, EDGE_CASE_ROWS, n_partitions)
        model = fit_quality(docs, labels_df, max_bytes=5000, steps=20)
        results.append(score_quality(docs, model).select("doc_id", "quality.score"))
    assert_same_rows(*results)
    assert [0 < score < 1 for score in column(results[0], "score")] == [True] * len(
        EDGE_CASE_ROWS
    )


def test_keeps_all_rows_when_labels_are_empty(spark):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    model = fit_quality(docs, table(spark, "doc_id long, quality int", []))
    assert_same_rows(drop_low_quality(docs, model), docs)
