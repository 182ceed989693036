"""Compression-based text quality classifier.

One zstandard dictionary is trained on good text and one on bad text. A text compresses better with
the dictionary trained on similar text. The difference in compressed size per input byte is its
*margin*, which isotonic regression calibrates to the probability that the text is good.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, greatest, length, lit

from citeloom.llm.documents import (
    select_texts_with_id,
    deduplicate_by_id,
    with_struct_fields,
)
from citeloom.llm.training import sample_per_label, deterministic_uniform
from citeloom.sources.scratch import materialize, release

_COMPRESSION_LEVEL = 3

# Compress in chunks; otherwise a long text would mostly back-reference its own content instead of the dictionary.
_CHUNK_BYTES = 1024


class QualityModel(NamedTuple):
    """The two compression dictionaries and the monotonic calibration curve used to interpolate scores."""

    bad: bytes
    good: bytes
    margins: np.ndarray
    probabilities: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_label: int = 3000,
    chars_per_doc: int = 2000,
    dictionary_bytes: int = 112_640,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the texts in ``docs`` and ``(doc_id, quality)`` rows in ``labels``, where 1 is good and 0 is bad.

    Samples at most ``docs_per_label`` documents per label. Two thirds each contribute a passage of
    ``chars_per_doc`` characters to dictionary training. The rest are held out to calibrate the
    score on their full texts, reweighted to the original label distribution. Null and other labels
    are ignored, and documents are deduplicated by id. With no labels, every text scores 0.5.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .selectExpr("doc_id", "quality AS label")
        .distinct()
    )
    sampled_labels = materialize(
        sample_per_label(
            valid_labels, deterministic_uniform("doc_id", seed=seed), docs_per_label
        )
    )
    sample = materialize(
        deduplicate_by_id(
            select_texts_with_id(docs).join(broadcast(sampled_labels), "doc_id")
        )
    )
    is_calibration = col("rk") % 3 == 0
    start = deterministic_uniform("doc_id", seed=seed + 1) * greatest(
        length("text") - chars_per_doc, lit(0)
    )
    passage = (
        col("text").substr(start.cast("int") + 1, lit(chars_per_doc)).cast("binary")
    )
    passages = sorted(
        sample.filter(~is_calibration & (col("text") != ""))
        .select("label", "rk", passage)
        .collect()
    )
    bad_dict, good_dict = (
        _train_dictionary(
            [bytes(text) for label, _, text in passages if label == target_label],
            dictionary_bytes,
        )
        for target_label in (0, 1)
    )
    uncalibrated = QualityModel(bad_dict, good_dict, np.zeros(1), np.full(1, 0.5))
    calibration_rows = (
        score_quality(sample.filter(is_calibration), uncalibrated)
        .select("margin", "label", "n_rows")
        .collect()
    )
    release(sampled_labels, sample)
    return (
        QualityModel(
            bad_dict, good_dict, *fit_isotonic(*np.array(calibration_rows, float).T)
        )
        if calibration_rows
        else uncalibrated
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add each text's ``margin`` and ``score``, the probability that it is good.

    Each row is scored only on its full ``text``, so duplicate rows and null ids need no special
    handling. A null or empty text has margin 0. Existing columns with these names are replaced.
    """

    @arrow_udf("margin double, score double")
    def score_texts(texts: pa.Array) -> pa.Array:
        contents = texts.fill_null(b"").to_pylist()
        bytes_saved = _compressed_sizes(contents, model.bad) - _compressed_sizes(
            contents, model.good
        )
        margins = bytes_saved / np.array([len(content) or 1 for content in contents])
        scores = np.interp(margins, model.margins, model.probabilities)
        return pa.StructArray.from_arrays([margins, scores], ["margin", "score"])

    return with_struct_fields(
        docs, score_texts(col("text").cast("binary")), "margin", "score"
    )


def _split_chunks(content: bytes) -> list[bytes]:
    return [
        content[start : start + _CHUNK_BYTES]
        for start in range(0, len(content), _CHUNK_BYTES)
    ]


def _train_dictionary(passages: list[bytes], size: int) -> bytes:
    chunks = [chunk for passage in passages for chunk in _split_chunks(passage)]
    try:
        return zstandard.train_dictionary(
            size, chunks, k=50, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on, so fall back to using the raw chunks as the dictionary.
        return b"".join(chunks)[:size]


def _compressed_sizes(contents: list[bytes], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    ).compress
    return np.array(
        [
            sum(len(compress(chunk)) for chunk in _split_chunks(content))
            for content in contents
        ],
        float,
    )


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray, label_counts: np.ndarray
) -> np.ndarray:
    """Fit an isotonic regression and return ascending margins with their calibrated probabilities.

    Samples are reweighted to ``label_counts``, the population count of each sample's label. Adjacent
    violators are pooled until the positive rate increases from each pool to the next. Additive
    smoothing (a pseudocount of 0.5 per label) keeps small pools from predicting exactly 0 or 1.
    """
    order = np.lexsort((-labels, margins))
    margins, labels = margins[order], labels[order]
    weights = label_counts[order] / np.where(
        labels == 1, labels.sum(), len(labels) - labels.sum()
    )
    cum_total, cum_positive = (
        np.concatenate([[0], np.cumsum(values)])
        for values in (weights, weights * labels)
    )

    def positive_rate(start: int, end: int) -> float:
        return (cum_positive[end] - cum_positive[start]) / (
            cum_total[end] - cum_total[start]
        )

    offsets = [0]
    for end in range(1, len(margins) + 1):
        while (
            len(offsets) > 1
            and positive_rate(offsets[-2], offsets[-1])
            > positive_rate(offsets[-1], end) - 1e-9
        ):
            offsets.pop()
        offsets.append(end)
    knots = [
        margins[idx] for start, end in pairwise(offsets) for idx in (start, end - 1)
    ]
    smoothed_rates = [
        (positive_rate(start, end) * (end - start) + 0.5) / (end - start + 1)
        for start, end in pairwise(offsets)
    ]
    return np.stack([knots, np.maximum.accumulate(smoothed_rates).repeat(2)])
