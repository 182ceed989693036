from __future__ import annotations

import numpy as np
import pytest

from citeloom.llm import embeddings
from tests.compare import collect_sorted_rows
from tests.llm.corpus import min_id_by_component

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def _normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("length", [1, 2, 64, 1500])
def test_cosine_upper_bound_holds_and_is_tight(length):
    unit_vectors = _normalize(
        np.random.default_rng(length).standard_t(3, (200, length))
    )
    quantised = embeddings.quantise(unit_vectors)
    slack = (
        embeddings.cosine_upper_bounds(quantised, quantised)
        - unit_vectors @ unit_vectors.T
    )
    assert (
        quantised.codes.dtype == np.int8
        and slack.min() >= 0
        and np.median(slack) < 0.08
    )


@pytest.mark.parametrize(
    "tile_size, tile_bytes", [(40, 3200), (2048, embeddings.MAX_TILE_BYTES)]
)
def test_matches_brute_force(cluttered, monkeypatch, tile_size, tile_bytes):
    monkeypatch.setattr(embeddings, "MAX_TILE_BYTES", tile_bytes)
    rng = np.random.default_rng(tile_size)
    vectors = rng.normal(size=(12, 16))[
        rng.integers(12, size=700) // 2 ** rng.integers(4, size=700)
    ]
    vectors += rng.normal(size=vectors.shape) * rng.choice(
        [0, 0.02, 0.3, 0.5], (700, 1)
    )
    ids = rng.permutation(700) - 9
    labels = rng.choice([0, 0, 1], 700)
    adjacency = (
        (_normalize(vectors) @ _normalize(vectors).T >= 0.93)
        & (labels == labels[:, None])
        & ~np.eye(700, dtype=bool)
    )
    roots = min_id_by_component(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    df = cluttered(zip(ids.tolist(), vectors.tolist(), labels.tolist()), VECTORS_SCHEMA)
    expected = sorted(
        (vec_id, n, roots[vec_id], vec_id == roots[vec_id])
        for vec_id, n in zip(ids.tolist(), adjacency.sum(axis=1))
    )
    assert (
        collect_sorted_rows(
            embeddings.find_near_duplicate_vectors(df, tile_size=tile_size)
        )
        == expected
    )


def test_large_tile_is_multiplied_in_chunks(cluttered):
    originals = np.random.default_rng(0).normal(size=(2500, 64))
    vectors = np.concatenate([originals, originals + 0.05]).tolist()
    df = cluttered(((n, vector, 0) for n, vector in enumerate(vectors)), VECTORS_SCHEMA)
    expected = [(n, 1, n % 2500, n < 2500) for n in range(5000)]
    assert (
        collect_sorted_rows(embeddings.find_near_duplicate_vectors(df, tile_size=5000))
        == expected
    )


def test_near_threshold_and_edge_case_vectors(cluttered):
    def make_unit_vector(cosine, sign):
        return [cosine, sign * (1 - cosine**2) ** 0.5]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ] * 2
    singletons = (
        [(vector, 0) for vector in invalid_vectors]
        + [([1.0, 0.0], None)] * 2
        + [([1.0, 0.0], 1), ([1.0, 0.0, 0.0], 0)]
    )
    rows = [
        (1, [1e300, 0.0], 0),
        (2, [1e-300, 0.0], 0),
        (3, make_unit_vector(0.93 + 1e-9, 1), 0),
        (4, make_unit_vector(0.93 - 1e-9, -1), 0),
    ]
    rows += [
        rows[0],
        (None, [1.0, 0.0], 0),
        *((vec_id, *row) for vec_id, row in enumerate(singletons, start=5)),
    ]
    assert collect_sorted_rows(
        embeddings.find_near_duplicate_vectors(
            cluttered(rows, VECTORS_SCHEMA), tile_size=1
        )
    ) == [
        *[(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)],
        *((vec_id, 0, vec_id, True) for vec_id in range(4, 5 + len(singletons))),
    ]


def test_empty_input(cluttered):
    assert (
        collect_sorted_rows(
            embeddings.find_near_duplicate_vectors(cluttered([], VECTORS_SCHEMA))
        )
        == []
    )
