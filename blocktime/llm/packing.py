"""Pack documents into training sequences with minimal padding and balanced compute cost."""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from blocktime.llm import arrays
from blocktime.llm.arrays import Batches
from blocktime.llm.byte_pairs import ByteBPETokenizer
from blocktime.llm.corpus import select_id_and_text, deduplicate_by_id
from blocktime.llm.word_cache import SLICE_BYTES
from blocktime.session import get_shuffle_partitions

PART_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary"
PIECE_SCHEMA = """doc_id long, start long, length long, ids binary, doc_tokens long,
    sequence_id long, offset long, cost double"""


@dataclass(frozen=True)
class SequencePacker:
    """Packs each document's token ids plus ``end_id`` into sequences of up to ``capacity`` tokens.

    Attention is limited to each segment, so a segment of n tokens costs
    n + ``attention_cost`` * n^2. The default assumes a transformer with hidden size 768, which
    uses 24 * 768^2 operations per token plus 2 * 768 * n for attention. Document chunks are
    hash-partitioned into pools of about ``pool_bytes`` of text. Each pool is packed independently
    and needs less than one sequence of padding.
    """

    tokenizer: ByteBPETokenizer
    capacity: int = 2048
    end_id: int = 1
    attention_cost: float = 1 / (12 * 768)
    pool_bytes: int = 4 * 2**20

    def pack(self, docs: DataFrame) -> DataFrame:
        """Return one row per segment with its token ``ids`` and its document and sequence offsets.

        ``ids`` holds little-endian uint32 values. Sequence ids are unique but not consecutive.
        Null text is treated as empty and produces only ``end_id``. Rows with a null ``doc_id`` are
        dropped, and duplicate ids resolve to the greatest text. Segments of equal length are
        assigned in document order. Other columns are ignored, and empty input produces no rows.
        """
        texts = select_id_and_text(deduplicate_by_id(docs))
        # Every token is at least one byte, so this bounds the token count without encoding twice.
        total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
        num_pools = math.ceil(total_bytes / self.pool_bytes)
        return (
            texts.mapInArrow(self._encode, PART_SCHEMA)
            .withColumn(
                "pool", pmod(xxhash64("doc_id", "start"), lit(num_pools)).cast("int")
            )
            .repartitionById(
                min(num_pools, get_shuffle_partitions(docs.sparkSession)), "pool"
            )
            .groupBy("pool")
            .applyInArrow(lambda pool: self._pack_pool(pool, num_pools), PIECE_SCHEMA)
        )

    def sequences(self, segments: DataFrame, pad_id: int = 0) -> DataFrame:
        """Return the segment ``lengths`` and concatenated token ``ids`` for each ``sequence_id``.

        A sequence is padded to ``capacity`` unless its length is a power of two.
        """
        sorted_segments = sort_array(collect_list(struct("offset", "length", "ids")))
        total_length = F.sum("length")
        pad_length = when(bit_count(total_length) == 1, 0).otherwise(
            self.capacity - total_length
        )
        padding = unhex(
            repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
        )
        token_ids = aggregate(
            sorted_segments["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        )
        return segments.groupBy("sequence_id").agg(
            sorted_segments["length"].alias("lengths"),
            concat(token_ids, padding).alias("ids"),
        )

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Estimate a segment's compute cost, in units of one token's non-attention cost."""
        return length + self.attention_cost * length**2

    def assign(
        self, lengths: Sequence[int]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Assign each chunk, longest first, to the lowest-cost sequence with enough free space.

        Uses the minimum number of sequences that can hold all tokens. A chunk that fits nowhere is
        split to fill the sequence with the most free space, and the remainder is requeued.
        Yields (chunk index, offset in chunk, length, sequence index, offset in sequence).
        """
        queue = [(-length, chunk_idx, 0) for chunk_idx, length in enumerate(lengths)]
        heapq.heapify(queue)
        num_sequences = math.ceil(sum(lengths) / self.capacity)
        costs = [0.0] * num_sequences
        seq_lengths = [0] * num_sequences
        cost_heap = [(0.0, seq_idx) for seq_idx in range(num_sequences)]
        deferred_heap = []
        while queue:
            negative_length, chunk_idx, chunk_offset = heapq.heappop(queue)
            max_offset = self.capacity + negative_length
            while deferred_heap and deferred_heap[0][0] <= max_offset:
                seq_idx = heapq.heappop(deferred_heap)[1]
                heapq.heappush(cost_heap, (costs[seq_idx], seq_idx))
            while cost_heap and seq_lengths[cost_heap[0][1]] > max_offset:
                seq_idx = heapq.heappop(cost_heap)[1]
                heapq.heappush(deferred_heap, (seq_lengths[seq_idx], seq_idx))
            seq_idx = heapq.heappop(cost_heap or deferred_heap)[1]
            length = min(-negative_length, self.capacity - seq_lengths[seq_idx])
            yield chunk_idx, chunk_offset, length, seq_idx, seq_lengths[seq_idx]
            seq_lengths[seq_idx] += length
            costs[seq_idx] += self.cost(length)
            heapq.heappush(cost_heap, (costs[seq_idx], seq_idx))
            if length < -negative_length:
                heapq.heappush(
                    queue, (negative_length + length, chunk_idx, chunk_offset + length)
                )

    @property
    def _shuffled_type(self) -> np.dtype:
        return np.dtype(
            "<u2" if max(self.tokenizer.largest_id, self.end_id) < 2**16 else "<u4"
        )

    def _encode(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Tokenize the documents and split them into chunks at multiples of ``capacity``."""
        encoder = self.tokenizer.start()
        for batch in arrays.slice_text_batches(batches, SLICE_BYTES):
            encoded = encoder.encode(batch["text"])
            token_ids = encoded.values.to_numpy().astype(self._shuffled_type)
            token_ids = np.insert(
                token_ids, encoded.offsets.to_numpy()[1:], self.end_id
            )
            token_counts = arrays.list_lengths(encoded).astype(np.int64) + 1
            chunk_counts = -(-token_counts // self.capacity)
            doc_idx = arrays.owners(chunk_counts)
            start = self.capacity * arrays.concat_ranges(
                np.zeros_like(chunk_counts), chunk_counts
            )
            offsets = np.append(
                arrays.lengths_to_offsets(token_counts)[doc_idx] + start, len(token_ids)
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": start,
                "doc_tokens": token_counts[doc_idx],
                "ids": arrays.to_binary(token_ids, offsets),
            }
            yield pa.record_batch(columns)

    def _pack_pool(self, pool: pa.Table, num_pools: int) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, byte_offsets = arrays.to_bytes(pool["ids"].combine_chunks())
        lengths = np.diff(byte_offsets) // self._shuffled_type.itemsize
        chunk_idx, chunk_offset, length, seq_idx, seq_offset = np.array(
            sorted(self.assign(lengths.tolist()))
        ).T
        token_ids = data.view(self._shuffled_type).astype("<u4")
        columns = {
            "doc_id": pool["doc_id"].take(chunk_idx),
            "start": pool["start"].to_numpy()[chunk_idx] + chunk_offset,
            "length": length,
            "ids": arrays.to_binary(token_ids, arrays.lengths_to_offsets(length)),
            "doc_tokens": pool["doc_tokens"].take(chunk_idx),
            "sequence_id": seq_idx * num_pools + pool["pool"][0].as_py(),
            "offset": seq_offset,
            "cost": self.cost(length.astype(float)),
        }
        return pa.table(columns)
