"""Tests for tokenisation, fingerprints and the count-min sketch."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeloom.llm import arrays, count_min, documents, training
from citeloom.llm.words import split_words, window_hashes, word_hashes
from tests.compare import collect_sorted_rows
from tests.llm.corpus import generate_near_duplicate_docs, words_of


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("ab\x00 \t\n\x0b\x0c\r\x1c\x85\xa0é😀", max_size=40),
        max_size=6,
    )
)
def test_words_are_split_correctly_and_hashes_match_iff_words_match(texts):
    words = split_words(pa.array(texts, pa.string()))
    expected = [words_of(text) for text in texts]
    decoded = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert [
        decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == expected
    hashes = word_hashes(words).tolist()
    assert len(set(zip(decoded, hashes))) == len(set(decoded)) == len(set(hashes))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 5), max_size=6), max_size=6))
def test_sorted_deduplicated_lists_round_trip_through_packing(lists):
    flat = np.array([value for values in lists for value in values], np.uint64)
    packed = arrays.pack_lists(
        *arrays.sort_and_deduplicate_lists(
            flat, arrays.lengths_to_offsets(list(map(len, lists)))
        )
    )
    values, offsets = arrays.unpack_lists(packed, np.uint64)
    assert [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        sorted(set(original)) for original in lists
    ]


def test_window_hash_depends_on_word_order_but_not_position():
    hashes = arrays.mix64(np.arange(50_000) % 7)
    assert len(set(window_hashes(hashes, 7)[:-6].tolist())) == 7


@pytest.mark.parametrize(
    "direct_shards", [count_min.MAX_DIRECT_SHARDS, 1], ids=["direct", "relayed"]
)
@pytest.mark.parametrize("shard_bits, depth", [(23, 2), (16, 1)])
def test_sketch_never_underestimates_despite_collisions(
    cluttered, monkeypatch, shard_bits, depth, direct_shards
):
    monkeypatch.setattr(count_min, "_SHARD_BITS", shard_bits)
    monkeypatch.setattr(count_min, "MAX_DIRECT_SHARDS", direct_shards)
    rows = [
        *generate_near_duplicate_docs(1),
        (10**6, " ".join(map(str, range(200_000)))),
    ]

    def extract_keys(block):
        return word_hashes(split_words(block["text"]))

    def report_estimates(block, estimate):
        return pa.table(
            {
                "key": extract_keys(block).view(np.int64),
                "level": estimate(extract_keys(block)).astype(np.int64),
            }
        )

    blocks = documents.DocumentBlocks(cluttered(rows), block_bytes=100_000)
    result = count_min.map_blocks_with_counts(
        blocks, extract_keys, report_estimates, "key bigint, level bigint", depth, 0.01
    ).toArrow()
    keys = result["key"].to_pylist()
    estimates = count_min.LEVEL_COUNTS[result["level"].to_numpy()]
    counts = Counter(keys)
    true_counts = np.array([counts[key] for key in keys])
    assert (
        len(keys) == sum(len(words_of(text)) for _, text in rows)
        and (estimates >= true_counts).all()
    )
    false_positive_rate = (estimates[true_counts == 1] > 1).mean()
    assert false_positive_rate < 0.001 if depth == 2 else false_positive_rate > 0.01


def test_deduplication_keeps_one_row_per_id(cluttered):
    rows = [
        (1, "a", 1),
        (1, "b", 3),
        (1, "b", 2),
        (1, None, 0),
        (2, None, 0),
        (2, None, 0),
        (None, "c", 0),
    ]
    deduplicated = documents.deduplicate_by_id(
        cluttered(rows, "doc_id bigint, text string, n int")
    )
    assert collect_sorted_rows(deduplicated.select("doc_id", "text", "n", "place")) == [
        (1, "b", 2, "extra"),
        (2, None, 0, "extra"),
    ]


def test_sampling_caps_rows_per_label_and_keeps_all_rare_label_rows(spark):
    df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 3 THEN 'rare' WHEN id > 9 THEN 'common' END AS label"
    )
    sample = training.sample_per_label(
        df, training.deterministic_uniform("id", seed=0), 20
    )
    assert collect_sorted_rows(sample.groupBy("label", "n_rows").count()) == [
        ("common", 4990, 20),
        ("rare", 3, 3),
    ]
    low_cardinality_sample = training.sample_per_label(
        df, training.deterministic_uniform(df.id % 2, seed=0), 20
    )
    assert collect_sorted_rows(low_cardinality_sample.groupBy("label").count()) == [
        ("common", 2),
        ("rare", 2),
    ]
    with pytest.raises(ValueError, match="labels"):
        training.sample_per_label(
            df.selectExpr("id AS label"),
            training.deterministic_uniform("label", seed=0),
            20,
        )
