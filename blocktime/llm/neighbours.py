"""Approximate nearest neighbour search using binary quantization with error bounds.

Based on Gao and Long, "RaBitQ" (2024). Each vector is centred, randomly rotated and quantized to
its sign bits. Two scalars per vector make the inner product with those signs an unbiased estimate
and bound its error. Exact distances are computed only for candidates the bound cannot prune.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from blocktime.llm import arrays
from blocktime.llm.arrays import Batches
from blocktime.llm.corpus import deduplicate_by_id
from blocktime.session import get_shuffle_partitions

# Each task holds one index shard and one query block, each with roughly this many values.
VALUES_PER_BLOCK = 2**22
MIN_SHARD_ROWS = 1024
# Lookup table from a code byte to the eight signs it encodes.
BYTE_SIGNS = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1

SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return one non-null, non-zero, finite ``embedding`` per ``vec_id``."""
    is_finite = "forall(embedding, value -> ifnull(abs(value) < double('inf'), false))"
    valid_vectors = rows.select(col("vec_id").cast("long"), "embedding").filter(
        f"{is_finite} AND exists(embedding, value -> value != 0)"
    )
    return deduplicate_by_id(valid_vectors, "vec_id", "embedding")


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)


def _partition_and_replicate(
    rows: DataFrame,
    partition_col: str,
    num_partitions: int,
    other: str,
    num_replicas: int,
) -> GroupedData:
    """Hash rows into ``partition_col`` buckets and replicate them for each value of ``other``."""
    return (
        rows.withColumn(partition_col, pmod(F.hash("vec_id"), lit(num_partitions)))
        .withColumn(other, explode(sequence(lit(0), lit(num_replicas - 1))))
        .groupBy("block", "shard")
    )


@dataclass(frozen=True)
class Quantizer:
    """Binary quantizer defined by a centre vector and a random rotation matrix."""

    centre: np.ndarray
    rotation: np.ndarray

    def _polar(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's distance from the centre and its rotated unit direction."""
        rotated = (vectors - self.centre) @ self.rotation
        radius = np.linalg.norm(rotated, axis=1)
        return radius, rotated / np.where(radius > 0, radius, 1)[:, None]

    def encode(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Add the packed sign bits, the radius, and the cosine between direction and signs."""
        for batch in batches:
            radius, direction = self._polar(_to_matrix(batch["embedding"]))
            alignment = np.abs(direction).sum(axis=1) / math.sqrt(len(self.centre))
            columns = {
                "vec_id": batch["vec_id"],
                "embedding": batch["embedding"],
                "code": [row.tobytes() for row in np.packbits(direction > 0, axis=1)],
                "radius": radius,
                "alignment": np.where(radius > 0, np.minimum(alignment, 1), 1),
            }
            yield pa.record_batch(columns)

    def estimates(
        self, queries: np.ndarray, shard: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield estimated squared distances and their standard error bounds for each query."""
        dimension = len(self.centre)
        codes = arrays.to_bytes(shard["code"].combine_chunks())[0].reshape(
            len(shard), -1
        )
        lookup_indices = np.ascontiguousarray(
            (codes + 256 * np.arange(codes.shape[1])).T
        )
        radius = shard["radius"].to_numpy()
        alignment = shard["alignment"].to_numpy()
        scale = 2 * radius / (alignment * math.sqrt(dimension))
        error = (
            2 * radius * np.sqrt((1 - alignment**2) / max(dimension - 1, 1)) / alignment
        )
        for query_radius, direction in zip(*self._polar(queries), strict=True):
            lookup_table = (
                np.pad(direction, (0, -dimension % 8)).reshape(-1, 8) @ BYTE_SIGNS.T
            )
            dot_products = lookup_table.take(lookup_indices).sum(axis=0)
            yield radius**2 + query_radius**2 - query_radius * scale * dot_products, query_radius * error

    def nearest(
        self, block: pa.Table, shard: pa.Table, k: int, confidence: float
    ) -> pa.Table:
        """Return the ``k`` nearest neighbours in ``shard`` for each query in ``block``."""
        if not len(block) or not len(shard):
            return SEARCH_RESULT_SCHEMA.empty_table()
        ids = shard["vec_id"].to_numpy()
        vectors = _to_matrix(shard["embedding"].combine_chunks())
        queries = _to_matrix(block["embedding"].combine_chunks())
        results = []
        for query_id, query, (estimate, error) in zip(
            block["vec_id"].to_numpy(),
            queries,
            self.estimates(queries, shard),
            strict=True,
        ):
            # Exact distances for the shortlist give an upper bound on the k-th neighbour's distance.
            shortlist = np.argpartition(estimate, min(4 * k, len(ids) - 1))[: 4 * k + 1]
            upper_bound = np.sort(np.square(vectors[shortlist] - query).sum(axis=1))[
                : k + 1
            ][-1]
            is_candidate = (
                estimate - confidence * error
                <= upper_bound + 1e-9 * np.abs(estimate).max()
            )
            is_candidate[shortlist] = True
            candidates = np.flatnonzero(is_candidate & (ids != query_id))
            distances = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
            top_k = np.lexsort((ids[candidates], distances))[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    distances[top_k],
                )
            )
        return pa.table(
            list(map(np.concatenate, zip(*results, strict=True))),
            schema=SEARCH_RESULT_SCHEMA,
        )


@dataclass(frozen=True)
class BitIndex:
    """Index of valid vectors and their binary codes. ``rows`` can be persisted and reused."""

    quantizer: Quantizer
    rows: DataFrame
    size: int

    def search(
        self, queries: DataFrame, k: int = 10, confidence: float = 3.0
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and exact Euclidean distance ``score``.

        A query never matches its own ``vec_id``, and ties go to the smaller id. A true neighbour
        is missed only if its distance is overestimated by ``confidence`` standard errors. Queries
        that are not valid for this index return no rows. Every query block is cogrouped with
        every index shard, so neither side has to fit on one machine.
        """
        quantizer = self.quantizer
        dimension = len(self.quantizer.centre)
        queries = filter_valid_vectors(queries).filter(F.size("embedding") == dimension)
        num_blocks = max(1, math.ceil(queries.count() * dimension / VALUES_PER_BLOCK))
        target_parallelism = min(
            get_shuffle_partitions(queries.sparkSession), self.size // MIN_SHARD_ROWS
        )
        num_shards = max(
            1, target_parallelism, math.ceil(self.size * dimension / VALUES_PER_BLOCK)
        )
        shard_results = (
            _partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
            .cogroup(
                _partition_and_replicate(
                    self.rows, "shard", num_shards, "block", num_blocks
                )
            )
            .applyInArrow(
                lambda block, shard: quantizer.nearest(block, shard, k, confidence),
                "query_id long, vec_id long, score double",
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return shard_results.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(f"rank <= {k}")


def build_index(rows: DataFrame, sample_size: int = 2000, seed: int = 0) -> BitIndex:
    """Index every row's ``embedding``, estimating the centre from up to ``sample_size`` rows.

    Vectors are dropped if they are null or zero, contain null or non-finite values, or do not have
    the most common dimension. Rows with a null ``vec_id`` are dropped, and duplicate ids resolve
    to the greatest vector. Other columns are ignored, and empty input produces an empty index.
    """
    vectors = filter_valid_vectors(rows)
    dimension_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    dimension, num_vectors = dimension_counts.orderBy(
        desc("count"), "length"
    ).first() or (1, 0)
    vectors = vectors.filter(F.size("embedding") == dimension)
    sample_key = pmod(xxhash64("vec_id"), lit(max(num_vectors, 1)))
    sample = (
        vectors.filter(sample_key < sample_size)
        .orderBy(sample_key, "vec_id")
        .take(sample_size)
    )
    centre = np.median(
        [row.embedding for row in sample] or np.zeros((1, dimension)), axis=0
    )
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimension, dimension))
    ).Q
    quantizer = Quantizer(centre, rotation)
    schema = f"{vectors.schema.toDDL()}, code binary, radius double, alignment double"
    return BitIndex(
        quantizer, vectors.mapInArrow(quantizer.encode, schema), num_vectors
    )
