"""Distributed SentencePiece encoding that splits long documents across tasks, plus decoding.

A long text is split into fixed-size chunks. The state at a chunk boundary is the piece covering
the next character. Each chunk yields a max-plus transfer matrix holding the best path weight from
each entry state to each exit state. The matrix product is associative, so a tree reduction finds
the state at every boundary. Each chunk is then backtracked independently.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    length,
    lit,
    make_valid_utf8,
    replace,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from blocktime.llm import arrays
from blocktime.llm.arrays import Batches
from blocktime.llm.corpus import select_id_and_text, deduplicate_by_id
from blocktime.llm.lattice import LATTICE_CHARS, SPACE_MARK, PieceModel
from blocktime.llm.word_cache import SLICE_BYTES, WordCache

# A state packs a piece's extent: (chars before the boundary) * BEHIND + (chars after it).
BEHIND = 2**16
# Terminal state after the last chunk.
END = 0
# Matches from the first word boundary to the last. All paths segment this span identically.
WHOLE_WORDS = re.compile("(?<=[^ ]) .*[^ ](?= )", re.DOTALL)

# A chunk is ``text[opens:closes]``; the rest is context for pieces that cross its boundaries.
CHUNK_SCHEMA = (
    "doc_id long, checksum long, chunk long, text string, opens long, closes long"
)
MATRIX_SCHEMA = "doc_id long, chunk long, matrix array<struct<entry: long, exit: long, weight: double>>"
STATES_SCHEMA = "doc_id long, chunk long, entry long, exit long"
TOKEN_IDS_SCHEMA = "doc_id long, checksum long, chunk long, ids array<int>"

Matrix = dict[tuple[int, int], float]


def max_plus_product(
    left: Matrix, right: Matrix
) -> tuple[Matrix, dict[tuple[int, int], int]]:
    """Return the max-plus product of two sparse matrices and each cell's best middle state."""
    transitions = defaultdict(list)
    for (middle, dst), weight in right.items():
        transitions[middle].append((dst, weight))
    product, backpointers = {}, {}
    for (src, middle), weight in left.items():
        for dst, right_weight in transitions[middle]:
            if weight + right_weight > product.get((src, dst), -math.inf):
                product[src, dst], backpointers[src, dst] = (
                    weight + right_weight,
                    middle,
                )
    return product, backpointers


def find_best_states(matrices: Sequence[Matrix]) -> list[int]:
    """Return the best path's states: multiply adjacent pairs, recurse, then backtrack."""
    if len(matrices) == 1:
        return list(max(matrices[0], key=matrices[0].get))
    products = [
        max_plus_product(*pair)
        for pair in zip(matrices[::2], matrices[1::2], strict=False)
    ]
    outer_states = find_best_states(
        [*(product for product, _ in products), *matrices[2 * len(products) :]]
    )
    states = outer_states[:1]
    for i, endpoints in enumerate(pairwise(outer_states)):
        states += (
            [products[i][1][endpoints], endpoints[1]]
            if i < len(products)
            else [endpoints[1]]
        )
    return states


def _scan(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, chunks in zip(
            batch["doc_id"].to_pylist(), batch["matrices"], strict=True
        ):
            matrices = [
                {
                    (cell["entry"], cell["exit"]): cell["weight"]
                    for cell in chunk.as_py()
                }
                for chunk in chunks
            ]
            state_pairs = pairwise(find_best_states(matrices))
            rows += [(doc_id, chunk, *pair) for chunk, pair in enumerate(state_pairs)]
        yield pa.record_batch(
            list(np.array(rows).T), ["doc_id", "chunk", "entry", "exit"]
        )


def _collect_in_chunk_order(col_name: str) -> Column:
    """Aggregate a column's values into an array ordered by chunk index."""
    return sort_array(collect_list(struct("chunk", col_name)))[col_name]


@dataclass(frozen=True)
class PieceCodec:
    """Encodes texts in chunks of ``chunk_chars`` characters. Chunk size does not affect the ids."""

    model: PieceModel
    chunk_chars: int = 16_384

    def __post_init__(self):
        if self.chunk_chars < self.model.longest:
            raise ValueError(
                f"chunk_chars must be at least {self.model.longest}, a piece's most."
            )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``ids``, ``n_chunks`` and ``checksum`` (the text's ``xxhash64``) per ``doc_id``.

        Null text is treated as empty and yields no ids. Rows with a null ``doc_id`` are dropped,
        and duplicates of a ``doc_id`` resolve to the greatest text. Other columns are ignored, and
        empty input returns an empty result. As in SentencePiece, U+2581 is treated as a space.
        """
        normalized_text = concat(lit(" "), replace("text", lit(SPACE_MARK), lit(" ")))
        texts = select_id_and_text(deduplicate_by_id(docs)).select(
            "doc_id",
            xxhash64("text").alias("checksum"),
            when(col("text") != "", normalized_text).otherwise("").alias("text"),
            (length("text") >= self.chunk_chars).alias("is_long"),
        )
        # The join below infers this filter. Applying it here lets both branches reuse one shuffle.
        keys_not_null = "doc_id IS NOT NULL AND chunk IS NOT NULL"
        chunks = (
            texts.filter("is_long")
            .mapInArrow(self._split, CHUNK_SCHEMA)
            .filter(keys_not_null)
        )
        chunks = chunks.repartition("doc_id", "chunk")
        states = (
            chunks.mapInArrow(self._matrices, MATRIX_SCHEMA)
            .groupBy("doc_id")
            .agg(_collect_in_chunk_order("matrix").alias("matrices"))
            .mapInArrow(_scan, STATES_SCHEMA)
        )
        # Each chunk emits its entry piece; its exit piece is emitted by the next chunk.
        start = expr(f"opens - entry div {BEHIND}")
        end = expr(f"closes - exit div {BEHIND}")
        long_docs = (
            chunks.join(states, ["doc_id", "chunk"])
            .withColumn("text", substring("text", start + 1, end - start))
            .mapInArrow(self._trace, TOKEN_IDS_SCHEMA)
            .groupBy("doc_id", "checksum")
            .agg(
                flatten(_collect_in_chunk_order("ids")).alias("ids"),
                count("*").alias("n_chunks"),
            )
        )
        # Single-chunk texts have no boundaries to resolve, so they need no extra shuffle.
        short_docs = texts.filter("NOT is_long").withColumn(
            "chunk", lit(0).cast("long")
        )
        short_docs = (
            short_docs.mapInArrow(self._trace, TOKEN_IDS_SCHEMA)
            .withColumn("n_chunks", lit(1))
            .drop("chunk")
        )
        return long_docs.unionByName(short_docs).select(
            "doc_id", "ids", "n_chunks", "checksum"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array decodes to an empty string.

        Control ids are skipped, null and unknown ids become the model's unknown-piece marker, and
        invalid UTF-8 bytes become U+FFFD.
        """
        surfaces = self.model.surfaces
        unknown_id = self.model.unknown_id

        def decode_rows(rows: pa.ListArray) -> pa.Array:
            token_ids = rows.flatten().fill_null(unknown_id).to_numpy()
            valid_ids = np.where(
                (token_ids >= 0) & (token_ids < len(surfaces)), token_ids, unknown_id
            )
            data, offsets = arrays.to_bytes(surfaces.take(valid_ids))
            texts = arrays.to_binary(
                data, offsets[arrays.lengths_to_offsets(arrays.list_lengths(rows))]
            )
            stripped = pc.binary_replace_slice(texts, 0, 1, b"")
            return pc.if_else(pc.starts_with(texts, " "), stripped, texts)

        @arrow_udf("binary")
        def to_text(rows: pa.Array) -> pa.Array:
            slices = arrays.slice_by_size(arrays.list_lengths(rows), LATTICE_CHARS)
            return pa.concat_arrays([decode_rows(rows[part]) for part in slices])

        return make_valid_utf8(to_text(ids).cast("string"))

    def _split(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            rows = []
            for doc in batch.select(["doc_id", "checksum", "text"]).to_pylist():
                text = doc.pop("text")
                for chunk, start in enumerate(range(0, len(text), self.chunk_chars)):
                    context_start = max(start - self.model.longest + 1, 0)
                    end = min(start + self.chunk_chars, len(text))
                    context = text[context_start : end + self.model.longest]
                    offsets = {
                        "opens": start - context_start,
                        "closes": end - context_start,
                    }
                    rows.append({**doc, "chunk": chunk, "text": context, **offsets})
            yield pa.RecordBatch.from_pylist(rows)

    def _matrices(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Compute each chunk's transfer matrix, omitting the whole-word weight common to all cells.

        Identical chunks, as in a long run of one character, are deduplicated and computed once.
        """
        for batch in arrays.slice_text_batches(batches, SLICE_BYTES):
            unique_chunks, indices = {}, []
            for row in batch.select(["text", "opens", "closes"]).to_pylist():
                text, opens, closes = row.values()
                if whole_words := WHOLE_WORDS.search(text, opens + 1, closes + 1):
                    text = text[: whole_words.start()] + text[whole_words.end() :]
                    closes -= len(whole_words[0])
                indices.append(
                    unique_chunks.setdefault((text, opens, closes), len(unique_chunks))
                )
            texts, opens, closes = zip(*unique_chunks, strict=True)
            opens, closes = np.array(opens), np.array(closes)
            slices = arrays.slice_by_size((opens + 1) * closes, LATTICE_CHARS)
            matrices = [
                self._transfers(texts[part], opens[part], closes[part])
                for part in slices
            ]
            keys = batch.select(["doc_id", "chunk"])
            yield keys.append_column("matrix", pa.concat_arrays(matrices).take(indices))

    def _transfers(
        self, texts: Sequence[str], opens: np.ndarray, closes: np.ndarray
    ) -> pa.Array:
        """Compute the best path weight from each entry piece's start to each exit piece's end."""
        chunk_idx = arrays.owners(opens + 1)
        start = arrays.concat_ranges(np.zeros_like(opens), opens + 1)
        suffixes = pa.array(
            [texts[i][offset:] for i, offset in zip(chunk_idx, start, strict=True)]
        )
        paths = self.model.best_paths(suffixes)
        sync_points = np.flatnonzero(paths.is_joint)
        cum_weight = np.cumsum(np.append(0, paths.weight[sync_points[1:]]))

        boundary = paths.bounds[:-1] + closes[chunk_idx] - start
        is_last = boundary == paths.bounds[1:]
        n_exits = np.maximum(paths.bounds[1:] - boundary, 1)
        suffix_idx = arrays.owners(n_exits)
        exit_after = arrays.concat_ranges(np.where(is_last, 0, 1), n_exits)
        end = boundary[suffix_idx] + exit_after
        first_sync = np.searchsorted(sync_points, paths.bounds[suffix_idx])
        exit_before = np.where(
            is_last[suffix_idx], END, paths.last_length[end] - exit_after
        )
        entry_before = (opens[chunk_idx] - start)[suffix_idx]
        entry_after = (
            paths.first_length[np.minimum(end, sync_points[first_sync + 1])]
            - entry_before
        )
        weight = (
            cum_weight[np.searchsorted(sync_points, end) - 1]
            - cum_weight[first_sync]
            + paths.weight[end]
        )
        # The exit piece's score is counted in the next chunk.
        weight -= np.where(
            is_last[suffix_idx], 0, self.model.scores[paths.last_piece[end]]
        )

        cells = arrays.to_struct(
            entry=entry_before * BEHIND + entry_after,
            exit=exit_before * BEHIND + exit_after,
            weight=weight,
        )
        is_valid = (entry_after > 0) & (exit_before >= 0)
        cell_counts = np.bincount(chunk_idx[suffix_idx[is_valid]], minlength=len(texts))
        return arrays.to_lists(
            cells.filter(is_valid), arrays.lengths_to_offsets(cell_counts)
        )

    def _trace(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = WordCache(self.model.encode_words)
        for batch in arrays.slice_text_batches(batches, SLICE_BYTES):
            ids = encoder.encode(batch["text"])
            yield batch.select(["doc_id", "checksum", "chunk"]).append_column(
                "ids", ids
            )
