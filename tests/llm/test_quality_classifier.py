"""Test the label model on simulated votes and the quality classifier on held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    documents,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, get_sample_dir, make_df
from wardmill.llm import jobs
from wardmill.llm.quality_classifier import classify, drop_rejected, train
from wardmill.llm.weak_labels import ABSTAIN, BAD, GOOD, fit_label_model


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.65, 0.6, 0.55])
    is_good = rng.random(50_000) < 0.7
    is_good_vote = (rng.random((len(is_good), 5)) < accuracies) == is_good[:, None]
    votes = np.where(
        rng.random(is_good_vote.shape) < 0.3, ABSTAIN, np.where(is_good_vote, GOOD, BAD)
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    model_preds = model.posterior(votes) > 0.5
    majority_preds = votes.mean(axis=1) >= ABSTAIN
    assert np.mean(model_preds == is_good) > np.mean(majority_preds == is_good) + 0.05


def test_predictions_match_held_out_labels(spark):
    docs, labels = (
        jobs.read_table(spark, get_sample_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    held_out = col("doc_id") % 4 == 0
    model = train(docs.where(~held_out), labels.where(~held_out).drop("quality"))
    scored = classify(docs.where(held_out), model).join(labels, "doc_id").toPandas()
    is_good = scored.quality_score >= 0.5
    is_toxic = scored.toxicity_score >= 0.5
    assert (
        is_good[scored.quality == 1].mean() > 0.99
        and is_good[scored.quality == 0].mean() < 0.03
    )
    assert (
        is_toxic[scored.toxic == 1].mean() > 0.8
        and is_toxic[scored.toxic == 0].mean() < 0.01
    )


def test_handles_edge_case_rows(spark, capsys):
    low_quality_texts = [prose(seed).replace(" ", "$$ ") for seed in range(100, 130)]
    toxicity_labels = make_df(
        spark, "doc_id long, toxic int", [(1, None), (None, 1), (2, 0), (2, 0)]
    )
    corpus = documents(spark, [*map(prose, range(100)), *low_quality_texts, None, ""])
    model = train(
        with_conflicting_columns(corpus), toxicity_labels, sample_documents=100
    )
    text_with_noisy_suffix = f"{prose(1, 5000)} " + prose(2, 100_000).replace(
        " ", "$$ "
    )
    rows = [
        (0, None),
        (1, " "),
        (2, prose(200)),
        (2, prose(200)),
        (3, text_with_noisy_suffix),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (None, prose(201))]))
    assert (
        collect_sorted_rows(classify(docs.limit(2), model), "quality_score", "kept")
        == [(0.0, False)] * 2
    )
    filtered_docs = drop_rejected(docs, model)
    assert filtered_docs.columns == docs.columns
    assert collect_sorted_rows(filtered_docs, "doc_id", "kept") == [
        (None, "mine"),
        (2, "mine"),
        (2, "mine"),
    ]
    assert get_physical_plan(filtered_docs, capsys).count("annotations(") == 1

    untrained_model = train(docs.limit(0))
    assert drop_rejected(docs, untrained_model).count() == 4
    assert classify(docs.limit(0), untrained_model).count() == 0
