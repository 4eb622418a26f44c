"""Tests for the quality classifier on held-out texts. The low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from signalmill.llm import quality
from signalmill.llm.quality import fit_quality_model, score_quality
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(rng: random.Random) -> str:
    words = generate_text(rng, rng.randint(20, 80)).split()
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join([words[0]] * 30)]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        (
            generate_text(rng, rng.randint(5, 80))
            if doc_id % 3
            else generate_low_quality_text(rng)
        )
        for doc_id in range(4500)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(4500)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 0),
        (4, 1),
        (5, 7),
        (-1, 1),
        (-2, 0),
        (10**6, 0),
    ]
    docs = documents(spark, [*enumerate(texts), (-1, None), (-2, ""), (4, texts[4])])
    return fit_quality_model(
        docs,
        make_df(spark, labels + edge_case_labels, LABELS_SCHEMA),
        max_examples=4200,
    )


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(2)
    texts = [
        (
            generate_text(rng, rng.randint(5, 80))
            if doc_id % 2
            else generate_low_quality_text(rng)
        )
        for doc_id in range(400)
    ]
    scores = collect_sorted_rows(
        score_quality(documents(spark, enumerate(texts)), model)
    )
    assert sum((score >= 0.7) == doc_id % 2 for doc_id, score in scores) >= 396


def test_score_matches_softmax_of_mean_embedding_logits(spark, model):
    rng = random.Random(3)
    texts = [
        None,
        "",
        " \n",
        "a",
        "😀 é",
        "x" * 100_000,
        generate_text(rng, 50_000),
        generate_low_quality_text(rng),
    ]
    expected = []
    for text in texts:
        [(buckets, frequencies)] = quality._feature_frequencies(pa.array([text or ""]))
        logits = frequencies @ model.embeddings[buckets] @ model.output + model.bias
        expected += [
            np.exp(logits[1]) / np.exp(logits).sum() if len(buckets) else 0
        ] * 2
    scores = collect_sorted_rows(
        score_quality(documents(spark, [*enumerate(texts)] * 2 + [(None, "x")]), model)
    )
    assert [score for _, score in scores] == pytest.approx(expected, abs=1e-4)


def test_non_empty_text_scores_one_half_without_labels(spark):
    docs = documents(spark, [(1, "a text"), (2, None)])
    assert collect_sorted_rows(
        score_quality(docs, fit_quality_model(docs, make_df(spark, [], LABELS_SCHEMA)))
    ) == [(1, 0.5), (2, 0)]
