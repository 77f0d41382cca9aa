"""Text quality scoring based on which of two Zstandard dictionaries compresses a text better."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from blocktime.llm.arrays import make_text_udf
from blocktime.llm.corpus import sample_by_label, sanitize_text

COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 110 * 1024
# Compress in blocks of this size, because in a long text back-references outweigh the dictionary.
BLOCK_BYTES = 1024
# L2 regularization keeps the calibration coefficients finite when all margins are equal.
RIDGE_PENALTY = 1e-6


def _split_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    ]


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw text if there is too little to train on."""
    blocks = [block for text in texts for block in _split_blocks(text)]
    try:
        return zstandard.train_dictionary(
            size, blocks, k=200, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:DICTIONARY_BYTES]


@dataclass(frozen=True)
class _DictionaryPair:
    bad: bytes
    good: bytes

    @classmethod
    def of(cls, texts: np.ndarray, labels: np.ndarray) -> Self:
        """Train one dictionary per class, with equal sizes to avoid majority-class bias."""
        texts_by_class = [texts[labels == label] for label in (0, 1)]
        size = min(
            DICTIONARY_BYTES, *(sum(map(len, group)) // 2 for group in texts_by_class)
        )
        return cls(*(_train_dictionary(group, size) for group in texts_by_class))

    def margins(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the bytes that the good dictionary saves over the bad one, per byte of text."""
        sizes = []
        for content in (self.bad, self.good):
            dictionary = zstandard.ZstdCompressionDict(content)
            compress = zstandard.ZstdCompressor(
                COMPRESSION_LEVEL, dictionary, write_dict_id=False
            ).compress
            sizes.append(
                [
                    sum(len(compress(block)) for block in _split_blocks(text))
                    for text in texts
                ]
            )
        return np.subtract(*sizes) / np.maximum([len(text) for text in texts], 1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the Platt scaling slope and intercept using Newton's method with step halving."""
    num_neg, num_pos = np.bincount(labels, minlength=2)
    targets = np.where(labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    features = np.stack([margins, np.ones_like(margins)])

    def loss(coeffs: np.ndarray) -> float:
        logits = coeffs @ features
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + RIDGE_PENALTY / 2 * coeffs @ coeffs
        )

    coeffs = np.zeros(2)
    for _ in range(30):
        probs = _sigmoid(coeffs @ features)
        gradient = features @ (weights * (probs - targets)) + RIDGE_PENALTY * coeffs
        hessian = (
            features * weights * probs * (1 - probs)
        ) @ features.T + RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coeffs = min((coeffs - step / 2**halvings for halvings in range(8)), key=loss)
    return coeffs


@dataclass(frozen=True)
class CompressionClassifier:
    """An ensemble of dictionary pairs, each with coefficients that map its margin to log-odds."""

    judges: Sequence[tuple[_DictionaryPair, np.ndarray]]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality.

        Null or empty text has a margin of 0. The result is a column expression, so it works on any
        DataFrame and gives duplicate rows the same score.
        """
        return make_text_udf(self._score, "double")(sanitize_text(text))

    def _score(self, texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        logits = [
            np.polyval(coeffs, pair.margins(encoded)) for pair, coeffs in self.judges
        ]
        return pa.array(_sigmoid(np.mean(logits, axis=0)))


def fit_compression_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_docs: int = 4000,
    max_chars: int = 1000,
) -> CompressionClassifier:
    """Fit a classifier on at most ``max_docs`` excerpts of up to ``max_chars`` characters.

    ``labels_df`` maps a subset of ``doc_id`` values to a ``quality`` of 1 (good) or 0 (bad).
    The sample is split into two folds. Each fold trains a dictionary pair, which is calibrated on
    the other fold, weighted to match the class distribution of ``labels_df``. Rows with any other
    label or no text are ignored. If one class is missing, every text gets a constant score that
    favours the remaining class; if both are missing, the score is 0.5.
    """
    labels_df = labels_df.select("doc_id", "quality").filter("quality IN (0, 1)")
    samples = sample_by_label(docs_df, labels_df, max_docs, max_chars)
    rows = [
        (excerpt.encode(), label, sample.population / len(sample.excerpts))
        for label, sample in samples.items()
        for excerpt in sample.excerpts
    ]
    examples = np.array(rows, [("text", object), ("label", int), ("weight", float)])
    examples["weight"] *= len(examples) / max(examples["weight"].sum(), 1)
    calibrated_pairs = []
    for train, holdout in permutations([examples[::2], examples[1::2]]):
        pair = _DictionaryPair.of(train["text"], train["label"])
        margins = (
            pair.margins(holdout["text"])
            if len(samples) == 2
            else np.zeros(len(holdout))
        )
        calibrated_pairs.append(
            (pair, _fit_platt_scaling(margins, holdout["label"], holdout["weight"]))
        )
    return CompressionClassifier(calibrated_pairs)
