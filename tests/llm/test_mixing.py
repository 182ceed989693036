from __future__ import annotations

import random

import pytest

from citeloom.llm import mixing
from tests.compare import assert_rows, collect_sorted_rows

ROWS_SCHEMA = "doc_id bigint, source string, lang string, topic int, n_tokens bigint"


def test_expected_and_sampled_marginals_match_targets(cluttered):
    rng, rows = random.Random(1), []
    for doc_id in range(20_000):
        source = rng.choice(["web", "web", "books", None, "spam"])
        lang = rng.choice(["en", "en", "de"] if source == "web" else ["en", "de"])
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.randrange(2 if lang == "de" else 3),
                rng.randrange(200),
            )
        )
    shares = {
        "source": {"web": 0.4, "books": 0.4, None: 0.2},
        "lang": {"en": 0.55, "de": 0.45},
    }
    result = (
        mixing.sample_mixture(
            cluttered(rows, ROWS_SCHEMA), {**shares, "topic": 0.0}, 0.4
        )
        .toArrow()
        .to_pandas()
    )
    budget = 0.4 * result.n_tokens[result.source != "spam"].sum()
    assert (
        result.probability.between(0, 1).all()
        and not result.selected[result.source == "spam"].any()
    )
    for column, targets in {**shares, "topic": dict.fromkeys(range(3), 1 / 3)}.items():
        for value, share in targets.items():
            stratum = result[
                result[column].isna() if value is None else result[column] == value
            ]
            assert stratum.n_tokens @ stratum.probability == pytest.approx(
                share * budget, rel=1e-4
            )
            assert stratum.n_tokens[stratum.selected].sum() == pytest.approx(
                share * budget, rel=0.08
            )


@pytest.mark.parametrize("max_local_cells", [0, mixing.MAX_LOCAL_CELLS])
def test_small_stratum_is_fully_sampled_and_shortfall_is_redistributed(
    cluttered, monkeypatch, max_local_cells
):
    monkeypatch.setattr(mixing, "MAX_LOCAL_CELLS", max_local_cells)
    token_counts = [
        ("a", 10),
        ("b", 100),
        ("b", 100),
        ("b", None),
        ("b", -5),
        ("c", 400),
        ("d", 0),
    ]
    rows = [
        (None, source, lang, 0, n_tokens)
        for source, n_tokens in token_counts
        for lang in ("en", "de")
    ]
    result = mixing.sample_mixture(
        cluttered(rows, ROWS_SCHEMA), {"lang": 1.0, "source": 0.0}, 210 / 610
    )
    probabilities = {
        source: round(probability, 6)
        for source, probability in collect_sorted_rows(
            result.select("source", "probability")
        )
    }
    assert probabilities == {"a": 1, "b": 0.5, "c": 0.25, "d": round(210 / 610, 6)}
    assert (
        result.count() == len(rows)
        and result.select("source", "selected", "cell").distinct().count() == 4
    )


def test_topic_is_derived_from_most_frequent_long_word(cluttered):
    texts = [
        "Compilers the the the compilers gardening",
        "compilers " * 9000,
        "a b",
        "",
        None,
        "gardening compilers",
    ]
    annotated = mixing.with_tokens_and_topic(cluttered(enumerate(texts)), 1000)
    result = collect_sorted_rows(annotated.select("doc_id", "n_tokens", "topic"))
    topic = result[0][2]
    assert_rows(
        result[:5],
        [(0, 6, topic), (1, 9000, topic), (2, 2, None), (3, 0, None), (4, 0, None)],
    )
    assert topic is not None and result[5][2] is not None


def test_empty_input_and_invalid_arguments(cluttered):
    assert (
        mixing.sample_mixture(cluttered([], ROWS_SCHEMA), {"source": 0.5}, 0.5).count()
        == 0
    )
    with pytest.raises(ValueError, match="share"):
        mixing.sample_mixture(cluttered([], ROWS_SCHEMA), {"source": 0.5}, 1.5)
