"""Compute exact corpus token counts for any context limit from one document length histogram.

A corpus of t tokens has at most sqrt(2t) + 1 distinct lengths, so the histogram is small enough
to store and query repeatedly without re-tokenizing.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when, zeroifnull

from blocktime.llm.arrays import Batches, slice_text_batches
from blocktime.llm.byte_pairs import ByteBPETokenizer
from blocktime.llm.corpus import settle, sanitize_text
from blocktime.llm.word_cache import SLICE_BYTES
from blocktime.operators.ordering import compute_range_bounds, with_running_totals


def build_length_histogram(docs: DataFrame, tokenizer: ByteBPETokenizer) -> DataFrame:
    """Return one row per distinct encoded length ``n_tokens``, with its document count ``n_docs``.

    ``docs_at_least`` and ``tokens_at_least`` are totals over documents of that length or longer.
    ``truncated_tokens`` is the corpus size if every document is truncated to that length.
    All rows of ``docs`` are counted, including duplicates, and only ``text`` is read. Null text
    has length 0, and empty input returns an empty histogram.
    """

    def count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.start()
        for batch in slice_text_batches(batches, SLICE_BYTES):
            yield pa.record_batch({"n_tokens": encoder.count(batch["text"])})

    lengths = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_tokens, "n_tokens long"
    )
    agg_exprs = (count("*").alias("docs"), F.sum("n_tokens").alias("tokens"))
    bins = settle(lengths.groupBy("n_tokens").agg(*agg_exprs))
    cumulative = with_running_totals(
        bins, "n_tokens", compute_range_bounds(bins, "n_tokens"), ["docs", "tokens"]
    )
    return cumulative.selectExpr(
        "n_tokens",
        "docs AS n_docs",
        "running_docs AS docs_at_least",
        "running_tokens AS tokens_at_least",
        "total_tokens - running_tokens + n_tokens * running_docs AS truncated_tokens",
        "(total_docs - running_docs + docs) / total_docs AS share_at_most",
        "total_docs",
        "total_tokens",
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest ``n_tokens`` that covers each given ``share`` of the documents."""
    decimal_shares = [
        lit(Decimal(str(share))).cast("decimal(13, 12)") for share in probabilities
    ]
    return (
        histogram.withColumn("share", explode(array(*decimal_shares)))
        .filter("total_docs - docs_at_least + n_docs >= share * total_docs")
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the truncated documents and the tokens kept and lost for each ``context_limit``."""
    exceeds_limit = col("n_tokens") > col("context_limit")
    tokens_lost_expr = "tokens_over - context_limit * docs_cut"
    return (
        histogram.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<long>"))
        )
        .groupBy("context_limit", "total_tokens")
        .agg(
            zeroifnull(F.max(when(exceeds_limit, col("docs_at_least")))).alias(
                "docs_cut"
            ),
            zeroifnull(F.max(when(exceeds_limit, col("tokens_at_least")))).alias(
                "tokens_over"
            ),
        )
        .selectExpr(
            "context_limit",
            "docs_cut",
            f"total_tokens - ({tokens_lost_expr}) AS tokens_kept",
            f"{tokens_lost_expr} AS tokens_lost",
        )
    )
