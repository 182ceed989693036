"""Tests for the language and quality classifiers, using synthetic languages and low-quality text."""

from __future__ import annotations

import random

import numpy as np
import pytest

from citeloom.llm import gru, language, quality
from tests.compare import collect_sorted_rows
from tests.llm.corpus import generate_words

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"

# The first two languages have identical letter frequencies, so only a sequence model can distinguish them.
SYLLABLES = {
    "up": ["abc", "de", "fgh"],
    "down": ["cba", "ed", "hgf"],
    "greek": ["αβ", "γδ", "ε"],
}


def _generate_text(rng, lang, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def test_backpropagation_agrees_with_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.GRUWeights(
        *(weights.astype(float) for weights in gru.init_weights(3, 4, 3, rng))
    )
    windows = rng.integers(4, size=(5, 7))
    labels = rng.integers(3, size=5)
    windows[0, 4:] = gru.PADDING

    def loss(weights):
        label_probs = gru.predict_proba(weights, windows)[:, labels, np.arange(5)]
        return -np.log(label_probs[windows.T != gru.PADDING]).mean()

    for name, gradient in (
        gru.compute_gradients(network, windows, labels)._asdict().items()
    ):
        step = rng.normal(size=gradient.shape) * 1e-6
        loss_plus, loss_minus = (
            loss(network._replace(**{name: getattr(network, name) + sign * step}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


@pytest.fixture(scope="module")
def language_model(cluttered):
    rng = random.Random(1)
    rows = [
        (None, _generate_text(rng, lang, 30), lang)
        for lang in ["up"] * 200 + ["down"] * 30 + ["greek"] * 10
    ]
    edge_cases = [(1, None, "up"), (2, "123", "digits"), (3, "abc", None)]
    return language.fit_language_model(
        cluttered(rows + edge_cases, LABELLED_SCHEMA),
        docs_per_language=50,
        n_updates=100,
    )


def test_identifies_language_of_held_out_texts(cluttered, language_model):
    rng = random.Random(2)
    rows = [
        (doc_id, _generate_text(rng, lang, rng.randint(3, 90)), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 50)
    ]
    result = (
        language.identify_languages(cluttered(rows, LABELLED_SCHEMA), language_model)
        .toArrow()
        .to_pandas()
    )
    assert (
        language_model.languages == ("down", "greek", "up")
        and (result.lang_pred == result.lang).mean() > 0.98
    )
    assert all(
        sum(dict(scores).values()) == pytest.approx(1) for scores in result.lang_scores
    )


def test_scores_reflect_full_text_and_texts_without_letters_are_undetermined(
    cluttered, language_model
):
    rng = random.Random(3)
    mixed_text = (
        _generate_text(rng, "up", 10_000) + " " + _generate_text(rng, "down", 20_000)
    )
    docs = cluttered(
        [(1, mixed_text), (1, mixed_text), (2, None), (3, ""), (None, "12 !?")]
    )
    result = collect_sorted_rows(
        language.identify_languages(docs, language_model).select(
            "doc_id", "lang_pred", "score"
        )
    )
    assert result == [
        *[(1, "down", pytest.approx(2 / 3, abs=0.08))] * 2,
        (2, "und", 0),
        (3, "und", 0),
        (None, "und", 0),
    ]
    filtered = language.filter_by_language(docs, language_model)
    assert (
        filtered.columns == docs.columns
        and collect_sorted_rows(filtered.select("doc_id", "row")) == [(1, "extra")] * 2
    )
    assert language.filter_by_language(docs, language_model, min_score=0.9).count() == 0
    assert (
        language.filter_by_language(docs, language_model, languages=["up"]).count() == 0
    )


def test_language_is_undetermined_without_training_labels(cluttered):
    model = language.fit_language_model(cluttered([], LABELLED_SCHEMA))
    result = language.identify_languages(cluttered([(1, "a")]), model)
    assert collect_sorted_rows(result.select("lang_pred", "score")) == [("und", 0)]
    assert collect_sorted_rows(language.identify_languages(cluttered([]), model)) == []
    assert collect_sorted_rows(
        language.filter_by_language(cluttered([(1, "a"), (2, "1")]), model).select(
            "doc_id"
        )
    ) == [(1,)]


def test_quality_model_generalises_and_scores_edge_cases(cluttered):
    rng = random.Random(4)
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(900)]
    rows = [
        (
            doc_id,
            (" " if label else "!! $$ ").join(
                generate_words(rng, rng.randint(30, 200))
            ),
        )
        for doc_id, label in labels
    ]
    edge_cases = [(900, None), (901, ""), (None, " ".join(generate_words(rng, 50_000)))]
    train_labels = cluttered(
        [
            *labels[:600],
            labels[0],
            (900, 1),
            (901, 0),
            (None, 1),
            (700, None),
            (701, 7),
        ],
        LABELS_SCHEMA,
    )
    model = quality.fit_quality_model(
        cluttered(rows + edge_cases), train_labels, docs_per_label=200
    )
    scores = dict(
        collect_sorted_rows(
            quality.score_quality(cluttered(rows + edge_cases), model).select(
                "doc_id", "score"
            )
        )
    )
    assert (
        np.mean([(scores[doc_id] - label) ** 2 for doc_id, label in labels[600:]])
        < 0.02
    )
    assert scores[900] == scores[901] and all(
        0 <= score <= 1 for score in scores.values()
    )


@pytest.mark.parametrize(
    "labels, low, high",
    [([], 0.5, 0.5), ([(doc_id, 1) for doc_id in range(6)], 0.6, 0.9)],
)
def test_quality_model_with_no_labels_or_single_class(cluttered, labels, low, high):
    docs = cluttered([(doc_id, "same text") for doc_id in range(6)])
    model = quality.fit_quality_model(docs, cluttered(labels, LABELS_SCHEMA))
    assert all(
        low <= score <= high
        for score, in collect_sorted_rows(
            quality.score_quality(docs, model).select("score")
        )
    )
    assert collect_sorted_rows(quality.score_quality(cluttered([]), model)) == []


def test_calibration_corrects_for_class_balanced_sampling():
    labels = np.repeat([0, 1], 20_000)
    margins = np.random.default_rng(5).normal(2 * labels - 1)
    curve = quality.fit_isotonic(margins, labels, np.where(labels, 9e6, 1e6))
    points = np.linspace(-2, 1, 7)
    assert np.interp(points, *curve) == pytest.approx(
        1 / (1 + np.exp(-2 * points) / 9), abs=0.06
    )
