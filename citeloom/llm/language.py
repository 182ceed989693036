"""Language identification using a byte-level recurrent network.

Texts are split into 64-byte windows, so a task can process thousands of them in batches regardless of
text length. The network classifies every byte, and the probabilities are mean-pooled per document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, length, lit, struct

from citeloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    unpack_lists,
)
from citeloom.llm.documents import with_struct_fields
from citeloom.llm.gru import PADDING, GRUWeights, predict_proba, train
from citeloom.llm.training import sample_per_label, deterministic_uniform

UNDETERMINED = "und"
WINDOW_BYTES = 64

_LETTER = r"\p{L}"

# This batch size keeps the network's working arrays within a core's cache.
_BATCH_WINDOWS = 768


class LanguageModel(NamedTuple):
    """A trained network and its languages in label order. ``network`` is None if ``languages`` is empty."""

    languages: tuple[str, ...]
    network: GRUWeights | None


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = 1000,
    chars_per_doc: int = 400,
    n_hidden: int | None = None,
    n_updates: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``lang``, ignoring rows with no language or no letters.

    Training uses a bounded sample: a random passage of ``chars_per_doc`` characters from each of at
    most ``docs_per_language`` distinct texts per language. The result is deterministic for the same rows.
    By default, each direction has one hidden unit per language, with a minimum of eight.
    """
    labelled = docs.selectExpr(
        "CAST(lang AS string) AS label", "CAST(text AS string) AS text"
    )
    sampled_docs = sample_per_label(
        labelled.filter(col("text").rlike(_LETTER)),
        deterministic_uniform("text", seed=seed),
        docs_per_language,
    )
    start = deterministic_uniform("text", seed=seed + 1) * greatest(
        length("text") - chars_per_doc, lit(0)
    )
    passage = col("text").substr(start.cast("int") + 1, lit(chars_per_doc))
    sample = sampled_docs.select("label", "rk", passage.alias("text")).toArrow()
    if not len(sample):
        return LanguageModel((), None)
    sample = sample.sort_by([("label", "ascending"), ("rk", "ascending")])
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    text_indices, windows = map(
        np.concatenate, zip(*_iter_window_batches(sample["text"]))
    )
    network = train(
        windows,
        labels[text_indices],
        n_hidden or max(len(languages), 8),
        n_updates,
        seed,
    )
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its pooled probability ``score``, and per-language ``lang_scores`` to ``docs``.

    Each row is scored independently on its full ``text``, so duplicate rows and null ids need no special
    handling. Null texts and texts with no letters get 'und' with score 0, as does every text if the model
    has no languages. Ties are broken alphabetically. Existing columns with these three names are replaced.
    """
    language_codes = pa.array([*model.languages, UNDETERMINED])

    @arrow_udf("lang_pred string, score double, lang_scores map<string, double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        probs = _pooled_probabilities(model, pc.if_else(has_letter, texts, ""))
        padded_probs = np.column_stack([probs, np.zeros(len(probs))])
        scores = padded_probs.max(axis=1)
        predicted_labels = np.where(
            scores > 0, padded_probs.argmax(axis=1), len(model.languages)
        )
        map_sizes = np.full(len(probs), len(model.languages))
        lang_scores = pa.MapArray.from_arrays(
            lengths_to_offsets(map_sizes),
            language_codes.take(concat_ranges(0, map_sizes)),
            probs.ravel(),
        )
        return pa.StructArray.from_arrays(
            [language_codes.take(predicted_labels), scores, lang_scores],
            ["lang_pred", "score", "lang_scores"],
        )

    return with_struct_fields(
        docs,
        predict_language(col("text").cast("string")),
        "lang_pred",
        "score",
        "lang_scores",
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: all model languages) with at least ``min_score``.

    Rows are returned unchanged. If the model has no languages and none are requested, only texts with
    no letters are dropped, since there is no basis for rejecting the rest.
    """
    if not model.languages and languages is None:
        return docs.filter(col("text").rlike(_LETTER))
    predictions = identify_languages(
        docs.select(struct("*").alias("row"), "text"), model
    )
    is_target_language = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.filter(is_target_language & (col("score") >= min_score)).select(
        "row.*"
    )


def _iter_window_batches(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split ASCII-lowercased texts into padded byte windows and yield ``(text indices, windows)`` batches."""
    data, offsets = unpack_lists(pc.ascii_lower(texts), np.uint8)
    n_windows = -(-np.diff(offsets) // WINDOW_BYTES)
    text_indices = parent_indices(lengths_to_offsets(n_windows))
    starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(0, n_windows)
    ends = offsets[text_indices + 1]
    for batch_start in range(0, len(text_indices), _BATCH_WINDOWS):
        batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
        byte_indices = starts[batch, None] + np.arange(WINDOW_BYTES)
        yield text_indices[batch], np.where(
            byte_indices < ends[batch, None],
            data.take(byte_indices, mode="clip"),
            np.int16(PADDING),
        )


def _pooled_probabilities(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Mean-pool per-byte probabilities into a ``(text, language)`` array. Empty texts get all zeros."""
    sums = np.zeros((len(texts), len(model.languages)))
    for text_indices, windows in _iter_window_batches(texts) if model.network else ():
        byte_probs = predict_proba(model.network, windows)
        byte_probs *= (windows != PADDING).T[:, None]
        np.add.at(sums, text_indices, byte_probs.sum(axis=0, dtype=np.float64).T)
    return sums / np.maximum(sums.sum(axis=1, keepdims=True), np.finfo(float).tiny)
