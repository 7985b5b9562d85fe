"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (2017). It is trained with stochastic
gradient descent on a bounded sample, part of which is held out to calibrate rejection.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from castline.llm import samples, tasks

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_MAX_CHUNK_CHARS = 2**14
_HASH_FACTOR = np.uint32(0x9E3779B1)
_WORD_EDGE, _LETTER_FLAG = 1, 2**31

_STEPS_PER_LANGUAGE = 3000
_LEARNING_RATE = 1.0
_SNIPPET_CHARS = (12, 200)
_CALIBRATION_STRIDE = 5

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    `embeddings` has one row per hash bucket. Its last column is 1 for buckets seen during training.

    Logits for a text with n subwords are divided by `temperature * sqrt(1 + noise_length / n)`, because the average
    over a short text is noisier. A text is rejected if its score is below `min_score`, or if the fraction of its
    subwords seen during training is below `min_familiar`, e.g. for a script missing from the training sample.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    min_score: float
    temperature: float = 1.0
    noise_length: float = 0.0
    min_familiar: float = 0.0

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self.verdict(text) for text in texts.to_pylist()], _PREDICTION_TYPE
        )

    def verdict(self, text: str) -> tuple[str, float, bool]:
        logits, coverage, n_subwords = self.evidence(text)
        if not n_subwords or not self.languages:
            return UNDETERMINED, 0.0, not n_subwords
        probs = _softmax(
            logits / (self.temperature * np.sqrt(1 + self.noise_length / n_subwords))
        )
        score = float(probs.max())
        return (
            self.languages[probs.argmax()],
            score,
            score < self.min_score or coverage < self.min_familiar,
        )

    def evidence(self, text: str) -> tuple[np.ndarray, float, int]:
        """Return the full text's raw logits, the fraction of its subwords seen in training, and its subword count."""
        total = np.zeros(self.embeddings.shape[1])
        count = 0
        for buckets in _hash_subwords(text, len(self.embeddings)):
            total += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            count += len(buckets)
        average = total / max(count, 1)
        return average[:-1] @ self.weights, float(average[-1]), count


def train_language_model(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    *,
    max_rows: int = 10_000,
    max_chars: int = 2000,
    n_buckets: int = 2**17,
    width: int = 15,
    min_score: float = 0.5,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on the rows that have a language label.

    Samples up to `max_rows` rows, balanced across languages, and up to `max_chars` characters from any position in
    each. Duplicate rows count once, and texts with no letters are skipped. If no examples remain, the model has no
    languages: it predicts `und` with score 0 and rejects only texts with no letters. Raises ValueError if there are
    more than `samples.MAX_LABELS` languages.
    """
    labelled = docs.select(
        col(lang).cast("string").alias("label"),
        xxhash64(doc_id, text).alias("draw"),
        samples.sample_excerpt(text, max_chars).alias("text"),
    )
    sample = samples.balanced_sample(
        labelled, samples.label_counts(labelled), max_rows
    ).collect()
    texts: dict[str, list[str]] = {}
    for label, _, excerpt in sorted(sample):
        if any(map(str.isalpha, excerpt)):
            texts.setdefault(label, []).append(excerpt)

    n_holdout = [len(examples) // _CALIBRATION_STRIDE for examples in texts.values()]
    rng = np.random.default_rng(seed)
    embeddings, weights = _fit_sgd(
        [examples[n:] for examples, n in zip(texts.values(), n_holdout)],
        n_buckets,
        width,
        rng,
    )
    model = LanguageModel(tuple(texts), embeddings, weights, min_score)
    return (
        _calibrate(
            model, [examples[:n] for examples, n in zip(texts.values(), n_holdout)], rng
        )
        if any(n_holdout)
        else model
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add each full text's predicted language (`lang_pred`), calibrated probability (`score`) and `rejected` flag.

    Runs without a shuffle. Texts that are null or have no letters get `und` with score 0 and are rejected. Ties go to
    the language that sorts first. All rows are preserved, and existing columns with these names are overwritten.
    """
    prediction = _predict_language(docs, model, text)
    return docs.withColumns({name: prediction[name] for name in _PREDICTION_TYPE.names})


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Filter out the rows that the model rejects, leaving the schema unchanged."""
    return docs.filter(~_predict_language(docs, model, text)["rejected"])


def _predict_language(docs: DataFrame, model: LanguageModel, text: str) -> Column:
    return tasks.apply_to_text(
        docs.sparkSession,
        model,
        text,
        "lang_pred string, score double, rejected boolean",
    )


@cache
def _get_symbol_table() -> np.ndarray:
    """Return the shared lookup table from code point to symbol, which is populated lazily."""
    return np.zeros(sys.maxunicode + 1, np.uint32)


def _code_point_to_symbol(code_point: int) -> int:
    """Map a letter to its flagged code point, a combining mark to itself, and anything else to a word boundary."""
    return {"L": code_point | _LETTER_FLAG, "M": code_point}.get(
        unicodedata.category(chr(code_point))[0], _WORD_EDGE
    )


def _hash_subwords(text: str, n_buckets: int) -> Iterator[np.ndarray]:
    """Yield hash buckets for character 2- to 4-grams that contain a letter and lie within a word and its boundaries."""
    text = f" {text.lower()}{' ' * _MAX_SUBWORD_LENGTH}"
    table = _get_symbol_table()
    for start in range(0, len(text) - _MAX_SUBWORD_LENGTH, _MAX_CHUNK_CHARS):
        code_points = np.frombuffer(
            text[start : start + _MAX_CHUNK_CHARS + _MAX_SUBWORD_LENGTH].encode(
                "utf-32-le"
            ),
            "<u4",
        )
        symbols = table.take(code_points)
        if not symbols.all():
            uncached = np.unique(code_points[symbols == 0])
            table[uncached] = [
                _code_point_to_symbol(code_point) for code_point in uncached.tolist()
            ]
            symbols = table.take(code_points)

        n = len(symbols) - _MAX_SUBWORD_LENGTH
        is_letter = symbols >= _LETTER_FLAG
        in_word = symbols != _WORD_EDGE
        hashes = symbols[:n] * _HASH_FACTOR
        is_valid = is_letter[:n] | is_letter[1 : n + 1]
        ngram_hashes = []
        for offset in range(1, _MAX_SUBWORD_LENGTH):
            hashes = (hashes ^ symbols[offset : n + offset]) * _HASH_FACTOR
            ngram_hashes.append(hashes.compress(is_valid))
            is_valid &= in_word[offset : n + offset]
        yield np.concatenate(ngram_hashes).astype(np.int64) * n_buckets >> 32


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_snippet(text: str, rng: np.random.Generator) -> str:
    """Sample a random substring. Lengths are log-uniform to favor short snippets, which are harder to classify."""
    min_length, max_length = _SNIPPET_CHARS
    length = int(min_length * (max_length / min_length) ** rng.random())
    start = int(rng.random() * max(len(text) - length + 1, 1))
    return text[start : start + length]


def _fit_sgd(
    texts: list[list[str]], n_buckets: int, embedding_dim: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with SGD, using one snippet per step and cycling through the languages."""
    embeddings = np.zeros((n_buckets, embedding_dim + 1), np.float32)
    weights = rng.normal(size=(embedding_dim, len(texts)))
    n_steps = _STEPS_PER_LANGUAGE * len(texts)
    for step in range(n_steps):
        cycle, language = divmod(step, len(texts))
        snippet = _sample_snippet(texts[language][cycle % len(texts[language])], rng)
        buckets, counts = np.unique(
            next(_hash_subwords(snippet, n_buckets)), return_counts=True
        )
        vectors = embeddings[buckets]
        frequencies = counts / max(counts.sum(), 1)
        hidden = frequencies @ vectors[:, :-1]
        error = _softmax(hidden @ weights)
        error[language] -= 1
        error *= _LEARNING_RATE * (1 - step / n_steps)
        vectors[:, :-1] -= np.outer(frequencies, weights @ error)
        vectors[:, -1] = 1
        embeddings[buckets] = vectors
        weights -= np.outer(hidden, error)
    return embeddings, weights


def _calibrate(
    model: LanguageModel, texts: list[list[str]], rng: np.random.Generator
) -> LanguageModel:
    """Return the model with the temperature scaling that minimizes log loss on held-out texts and a snippet of each."""
    holdout = [
        (language, text) for language, examples in enumerate(texts) for text in examples
    ]
    n_full_texts = len(holdout)
    holdout += [(language, _sample_snippet(text, rng)) for language, text in holdout]
    logits, coverage, n_subwords = map(
        np.array, zip(*(model.evidence(text) for _, text in holdout))
    )
    # As in Platt scaling, smooth the targets based on the sample size to avoid overconfidence.
    smoothing = 1 / (len(holdout) + 2)
    targets = np.eye(len(texts))[[language for language, _ in holdout]] * (
        1 - smoothing
    ) + smoothing / len(texts)

    def loss(params: tuple[float, float]) -> float:
        temperature, noise_length = params
        scale = temperature * np.sqrt(1 + noise_length / np.maximum(n_subwords, 1))
        return -(targets * np.log(_softmax(logits / scale[:, None]) + 1e-300)).sum()

    temperature, noise_length = min(
        product(np.geomspace(0.1, 10, 25), (0, 10, 30, 100, 300)), key=loss
    )
    min_coverage = float(np.quantile(coverage[:n_full_texts], 0.01)) / 2
    return replace(
        model,
        temperature=temperature,
        noise_length=noise_length,
        min_familiar=min_coverage,
    )
