"""Text quality rules based on count heuristics and similarity to a trusted corpus.

Similarity is the log-likelihood ratio of two multinomials over hashed unigrams and bigrams, as in
Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Here the ratio
is length-normalized and thresholded instead of used for resampling, so filtering is deterministic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from blocktime.llm import arrays
from blocktime.llm.arrays import Batches
from blocktime.llm.corpus import settle, sanitize_text
from blocktime.llm.words import WordWindows, Words
from blocktime.operators.joins import broadcast_if_small

NUM_BUCKETS = 2**17
# Additive smoothing pseudocount for both multinomials, on the scale of the trusted corpus,
# so an n-gram that is rare in both has a log ratio near 0.
SMOOTHING = 20.0
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW = 8

ASSESSMENT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, base_failed boolean, kept boolean, log_ratio double"""


def _hash_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    has_next = words.remaining >= 2
    hashes = np.concatenate([words.hashes, words.ngrams(2)[has_next]])
    return (hashes & (NUM_BUCKETS - 1)).view(np.int64), np.append(
        words.text_of, words.text_of[has_next]
    )


def _count_features(batches: Batches) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_BUCKETS, np.int64)
    for batch in arrays.slice_text_batches(batches):
        counts += np.bincount(
            _hash_features(Words(batch["text"]))[0], minlength=NUM_BUCKETS
        )
    yield pa.record_batch({"bucket": np.arange(NUM_BUCKETS), "count": counts}).filter(
        counts > 0
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return distinct ``text`` values, comparing full texts only where their hashes match."""
    texts = docs.select(sanitize_text().alias("text")).withColumn(
        "digest", xxhash64("text")
    )
    duplicate_digests = (
        texts.groupBy("digest").count().filter("count > 1").select("digest")
    )
    duplicate_digests = broadcast_if_small(settle(duplicate_digests))
    deduplicated = (
        texts.join(duplicate_digests, "digest", "semi").select("text").distinct()
    )
    return (
        texts.join(duplicate_digests, "digest", "anti")
        .select("text")
        .union(deduplicated)
    )


def compute_feature_counts(docs: DataFrame) -> np.ndarray:
    """Count features per bucket over distinct texts. Each task emits at most one row per bucket.

    Without deduplication, a heavily duplicated text would make all others look rare and inflate
    their ratios.
    """
    partial = _deduplicate_texts(docs).mapInArrow(
        _count_features, "bucket long, count long"
    )
    totals = partial.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(NUM_BUCKETS, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def log_ratios(trusted: DataFrame, raw: DataFrame) -> np.ndarray:
    """Return per-bucket log frequency ratios of ``trusted`` to ``raw``; 0 if either is empty."""
    trusted_counts = compute_feature_counts(trusted)
    raw_counts = compute_feature_counts(raw)
    if not raw_counts.any():
        return np.zeros(NUM_BUCKETS)
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return np.log((trusted_counts + SMOOTHING) / (expected_counts + SMOOTHING))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    windows = WordWindows(words, REPEAT_WINDOW)
    pos = windows.at[np.bincount(windows.kind)[windows.kind] > 1]
    return arrays.row_sums(
        arrays.interval_mask(pos, pos + REPEAT_WINDOW, len(words)), words.bounds
    )


@dataclass(frozen=True)
class QualityRules:
    """A quality filter based on length, repetition and similarity to the trusted corpus.

    The default log-ratio threshold is slightly below 0, so a uniformly good corpus is kept in full.
    """

    log_ratios: np.ndarray
    min_log_ratio: float = -0.08
    min_words: int = 20
    max_repeat_percent: int = 30

    def assess(self, text: Column | str) -> Column:
        """Return a struct column of quality metrics and flags, usable on any DataFrame.

        - ``n_words``, ``word_chars``: number of words and of code points in them.
        - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
        - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
        - ``n_repeat_words``: words covered by an 8-gram that occurs more than once.
        - ``base_failed``: whether the text has too few words or too many repeated words.
        - ``kept``: whether the text passes the base rules and the log-ratio threshold.
        - ``log_ratio``: mean log ratio of the text's n-grams.

        Null text is treated as empty: all metrics are 0 and it is not kept.
        """
        return arrays.make_text_udf(self._assess, ASSESSMENT_SCHEMA)(
            sanitize_text(text)
        )

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        words = Words(texts)
        buckets, text_idx = _hash_features(words)
        log_ratio = np.bincount(text_idx, self.log_ratios[buckets], len(texts))
        log_ratio = log_ratio / np.maximum(2 * words.counts - 1, 1)
        repeat_counts = _count_repeated_words(words)
        is_repetitive = 100 * repeat_counts > self.max_repeat_percent * words.counts
        base_failed = (words.counts < self.min_words) | is_repetitive
        is_lead_byte = (words.data & 0xC0) != 0x80
        dup_line_counts = map(
            _count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist()
        )
        return arrays.to_struct(
            n_words=words.counts,
            word_chars=arrays.row_sums(words.in_word & is_lead_byte, words.text_bounds),
            n_symbols=arrays.row_sums(IS_SYMBOL[words.data], words.text_bounds),
            n_dup_lines=np.fromiter(dup_line_counts, np.int64),
            n_repeat_words=repeat_counts,
            base_failed=base_failed,
            kept=~base_failed & (log_ratio >= self.min_log_ratio),
            log_ratio=log_ratio,
        )
