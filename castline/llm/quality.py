"""Compression-based quality classifier using zstandard dictionaries trained on good and bad examples.

Text that resembles the good examples compresses better with their dictionary. The bytes saved relative to the bad
dictionary, per byte of text, are converted to a probability by Platt scaling. Texts are compressed in windows, since
a long text would otherwise act as its own dictionary.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from castline.llm import samples, tasks

MIN_SCORE = 0.3

_COMPRESSION_LEVEL = 3
# Pin the parameters: by default zstandard derives them from dictionary size and would treat the two differently.
_COMPRESSION_PARAMS = zstandard.ZstdCompressionParameters.from_level(
    _COMPRESSION_LEVEL, write_dict_id=False
)
_WINDOW_BYTES = 1024
_N_FOLDS = 4
_L2_PENALTY = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """The (bad, good) compression dictionaries and the logistic regression coefficients for `_extract_features`."""

    dictionaries: tuple[bytes, bytes]
    coefficients: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        features = _extract_features(
            texts.cast(pa.large_binary()).to_pylist(), self.dictionaries
        )
        return pa.array(_sigmoid((features * self.coefficients).sum(axis=1)))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    *,
    max_rows: int = 6000,
    max_chars: int = 4000,
    dictionary_bytes: int = 2**18,
) -> QualityModel:
    """Train a classifier on the documents that `labels` marks as good (1) or bad (0).

    Samples at most `max_rows` documents, half per label, and an excerpt of at most `max_chars` characters from anywhere
    in each. Scores are calibrated on out-of-fold features to the overall fraction of good labels.
    Null ids, other label values and labels without a document are not sampled. Texts are deduplicated per label, so a
    document with both labels is an example of both. If either class has no examples, every text scores the smoothed
    fraction of good labels, which is 0.5 when there are no labels.
    """
    valid_labels = labels.select(
        col(id_col).alias("id"),
        col(label_col).alias("label"),
        xxhash64(id_col).alias("draw"),
    )
    valid_labels = valid_labels.filter(col("id").isNotNull() & col("label").isin(0, 1))
    counts = samples.label_counts(valid_labels)
    sampled_labels = samples.balanced_sample(valid_labels, counts, max_rows)
    examples = docs.select(col(id_col).alias("id"), col(text_col).alias("text")).join(
        broadcast(sampled_labels), "id"
    )
    rows = sorted(
        examples.groupBy("label", "draw")
        .agg(F.min(samples.sample_excerpt("text", max_chars)))
        .collect()
    )
    sample = dict.fromkeys((label, excerpt) for label, _, excerpt in rows)

    texts = np.array([excerpt.encode() for _, excerpt in sample], object)
    is_good = np.array([label == 1 for label, _ in sample], bool)
    log_odds = np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))
    if is_good.all() or not is_good.any():
        return QualityModel((b"", b""), np.array([log_odds, 0, 0]))

    def train_dictionaries(train_mask: np.ndarray) -> tuple[bytes, bytes]:
        return tuple(
            _train_dictionary(texts[train_mask & class_mask], dictionary_bytes)
            for class_mask in (~is_good, is_good)
        )

    folds = np.arange(len(texts)) % _N_FOLDS
    features = np.zeros((len(texts), 3))
    for fold in np.unique(folds):
        features[folds == fold] = _extract_features(
            texts[folds == fold], train_dictionaries(folds != fold)
        )
    return QualityModel(
        train_dictionaries(folds >= 0),
        _fit_platt_scaling(features, is_good, _sigmoid(log_odds)),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add a `score` column with the probability that each full text is good quality.

    Does not shuffle. A null text is scored as an empty one, which carries no evidence and gets the baseline probability
    of very short texts. All rows are kept, identical texts score the same, and an existing `score` column is replaced.
    """
    return docs.withColumn("score", _predict_quality(docs, model, text_col))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep the rows that score at least `min_score`, leaving the schema unchanged."""
    return docs.filter(_predict_quality(docs, model, text_col) >= min_score)


def _predict_quality(docs: DataFrame, model: QualityModel, text_col: str) -> Column:
    return tasks.apply_to_text(docs.sparkSession, model, text_col, "double")


def _split_windows(text: bytes) -> list[bytes]:
    return [
        text[start : start + _WINDOW_BYTES]
        for start in range(0, len(text), _WINDOW_BYTES)
    ]


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw text if there is too little training data."""
    windows = [window for text in texts for window in _split_windows(text)]
    try:
        return zstandard.train_dictionary(
            size, windows, k=200, d=6, split_point=0.95, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(windows)[-size:]


def _extract_features(
    texts: Sequence[bytes], dictionaries: tuple[bytes, bytes]
) -> np.ndarray:
    """Return each text's intercept term, length weight, and weighted, normalized difference in compressed size."""
    compress_bad, compress_good = (
        zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(data),
            compression_params=_COMPRESSION_PARAMS,
        ).compress
        for data in dictionaries
    )
    bytes_saved = np.array(
        [
            sum(
                len(compress_bad(window)) - len(compress_good(window))
                for window in _split_windows(text)
            )
            for text in texts
        ]
    )
    lengths = np.array([len(text) for text in texts])
    # Short texts carry less evidence: a one-window text gets half the weight of a very long one.
    weights = lengths / (lengths + _WINDOW_BYTES)
    # Dampen large differences, which add little information and would let outliers flatten the fit.
    difference = np.arcsinh(100 * bytes_saved / np.maximum(lengths, 1))
    return np.column_stack([np.ones(len(texts)), weights, weights * difference])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_platt_scaling(
    features: np.ndarray, is_good: np.ndarray, good_prior: float
) -> np.ndarray:
    """Fit a logistic regression on Platt's smoothed targets, reweighting the classes to match `good_prior`."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    weights = len(targets) * np.where(
        is_good, good_prior / n_good, (1 - good_prior) / n_bad
    )

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + _L2_PENALTY * coefficients @ coefficients / 2
        )

    coef = np.zeros(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ coef)
        gradient = features.T @ (weights * (probs - targets)) + _L2_PENALTY * coef
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + _L2_PENALTY * np.eye(len(coef))
        newton_step = np.linalg.solve(hessian, gradient)
        coef = min(
            (coef - newton_step * step_size for step_size in (1, 0.3, 0.1, 0.01, 0)),
            key=loss,
        )
    return coef
