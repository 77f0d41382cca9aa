"""Remove passages duplicated from earlier documents using seed-and-extend matching.

1. Seed. In each window of ``min_words`` words, winnowing selects the n-gram with the smallest hash
   as an anchor (Schleimer, Wilkerson and Aiken, 2003). Identical windows select the same anchor.
2. Join. Each occurrence of an anchor is paired with its occurrence in the earliest document, so a
   passage in n documents produces n pairs. Pairs on the same diagonal are merged into chains.
3. Extend. The words around each chain are fetched from the earliest document, and the match is
   extended word by word in both directions. Maximal matches of at least ``min_words`` are repeats.
4. A window that shares its anchor with that document but does not fully match may still repeat a
   third document. Comparing these few unresolved windows with each other makes the result exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, min_by, struct, when

from blocktime.llm import arrays
from blocktime.llm.arrays import Batches
from blocktime.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    settle,
    sanitize_text,
    nest_columns,
)
from blocktime.llm.words import WordWindows, Words

# Chains are split at multiples of this many source words, so the excerpt data shuffled per source
# is bounded by its length, regardless of how many documents repeat it.
TILE_WORDS = 128
POSITION_MASK = 2**32 - 1

ANCHOR_SCHEMA = "anchor long, doc_id long, position long"
MATCH_SCHEMA = "doc_id long, start long, end long, anchor long, words long"
REMOVAL_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


def _fields(lists: pa.ListArray, *names: str) -> list[np.ndarray]:
    """Flatten lists of structs into each struct's row index followed by the named fields."""
    structs = lists.flatten()
    row_idx = arrays.owners(arrays.list_lengths(lists))
    return [row_idx, *(np.asarray(structs.field(name)) for name in names)]


@dataclass(frozen=True)
class _Winnowing:
    """The seed-and-extend steps that run on executors."""

    window: int
    anchor: int

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend past its anchor on either side."""
        return self.window - self.anchor

    def _anchors(
        self, words: Words, window_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each window's anchor."""
        ngram_hashes = words.ngrams(self.anchor)
        sort_keys = (ngram_hashes >> 32 << 32) | np.arange(len(words), dtype=np.uint64)
        for _ in range(self.reach):
            sort_keys = np.minimum(sort_keys[:-1], sort_keys[1:])
        anchor_starts = (sort_keys[window_starts] & POSITION_MASK).astype(np.intp)
        return anchor_starts, ngram_hashes[anchor_starts].view(np.int64)

    def seeds(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each document's anchors, skipping duplicate windows within a document."""
        for batch in arrays.slice_text_batches(batches):
            words = Words(batch["text"])
            windows = WordWindows(words, self.window)
            anchor_starts, anchors = self._anchors(words, windows.at[windows.leading])
            is_new = np.diff(anchor_starts, prepend=-1) != 0
            columns = {
                "anchor": anchors[is_new],
                "doc_id": batch["doc_id"].take(words.text_of[anchor_starts[is_new]]),
                "position": words.positions[anchor_starts[is_new]],
            }
            yield pa.record_batch(columns)

    def _surroundings(
        self, words: Words, chains: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each chain's context word indices, with offsets; -1 pads and terminates each."""
        text_idx, first, last = _fields(chains, "first", "last")
        lengths = last - first + self.anchor + 2 * self.reach + 1
        positions = arrays.concat_ranges(first - self.reach, lengths)
        text_idx = np.repeat(text_idx, lengths)
        offsets = arrays.lengths_to_offsets(lengths)
        in_bounds = (positions >= 0) & (positions < words.counts[text_idx])
        in_bounds[offsets[1:] - 1] = False
        return np.where(in_bounds, words.bounds[text_idx] + positions, -1), offsets

    def excerpts(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the word hashes around each source's requested ``tiles``, padded with 0."""
        for batch in arrays.slice_text_batches(batches):
            words = Words(batch["text"])
            context_idx, offsets = self._surroundings(words, batch["tiles"])
            source_idx, tile, first = _fields(batch["tiles"], "tile", "first")
            columns = {
                "source": batch["doc_id"].take(source_idx),
                "tile": tile,
                "tile_first": first,
                "excerpt": arrays.to_binary(
                    np.append(words.hashes, np.uint64(0))[context_idx], offsets
                ),
            }
            yield pa.record_batch(columns)

    def _matches(self, words: Words, chains: pa.ListArray) -> np.ndarray:
        """Return a mask of the words that start a window contained in an extended match."""
        context_idx, offsets = self._surroundings(words, chains)
        source_hashes = arrays.to_bytes(chains.flatten().field("excerpt"))[0].view(
            "<u8"
        )
        is_earlier = np.repeat(_fields(chains, "is_earlier")[1], np.diff(offsets))
        starts, ends = arrays.find_true_runs(
            is_earlier
            & (context_idx >= 0)
            & (words.hashes[context_idx] == source_hashes)
        )
        is_long_enough = ends - starts >= self.window
        first = context_idx[starts[is_long_enough]]
        last = context_idx[ends[is_long_enough] - self.window]
        return arrays.interval_mask(first, last + 1, len(words))

    def extend(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each document's confirmed repeats, plus its unresolved windows and their hashes."""
        for batch in arrays.slice_text_batches(batches):
            words = Words(batch["text"])
            chains = batch["chains"]
            windows = WordWindows(words, self.window)
            is_repeated = (
                np.bincount(windows.kind, self._matches(words, chains)[windows.at]) > 0
            )

            text_idx, first, last = _fields(chains, "first", "last")
            text_start = words.bounds[text_idx]
            in_chain = arrays.interval_mask(
                text_start + first, text_start + last + 1, len(words)
            )
            anchor_starts, anchors = self._anchors(words, windows.at)
            is_unresolved = (in_chain[anchor_starts[windows.leading]] & ~is_repeated)[
                windows.kind
            ]

            is_repeat_start = np.zeros(len(words), bool)
            is_repeat_start[windows.at] = is_repeated[windows.kind]
            starts, ends = arrays.find_true_runs(is_repeat_start)
            nulls = pa.nulls(len(starts), pa.int64())
            for span_starts, n_windows, anchor, hashes in (
                (starts, ends - starts, nulls, nulls),
                (
                    windows.at[is_unresolved],
                    1,
                    anchors[is_unresolved],
                    windows.hashes[is_unresolved].view(np.int64),
                ),
            ):
                columns = {
                    "doc_id": batch["doc_id"].take(words.text_of[span_starts]),
                    "start": words.positions[span_starts],
                    "end": words.positions[span_starts] + n_windows - 1 + self.window,
                    "anchor": anchor,
                    "words": hashes,
                }
                yield pa.record_batch(columns)


def _chain_anchors(seeds: DataFrame) -> DataFrame:
    """Pair each shared anchor with its earliest occurrence and merge pairs on the same diagonal."""
    earliest = seeds.groupBy("anchor").agg(
        F.min("doc_id").alias("source"),
        min_by("position", "doc_id").alias("origin"),
        F.max("doc_id").alias("latest"),
    )
    return (
        seeds.join(settle(earliest.filter("source < latest").drop("latest")), "anchor")
        .filter("doc_id != source OR position != origin")
        .groupBy(
            "doc_id",
            "source",
            expr(f"origin div {TILE_WORDS}").alias("tile"),
            expr("position - origin").alias("shift"),
        )
        .agg(F.min("origin").alias("first"), F.max("origin").alias("last"))
    )


def _extend_matches(
    texts: DataFrame, chains: DataFrame, winnowing: _Winnowing
) -> DataFrame:
    """Join each chain's source excerpt to its target document and extend the match."""
    requested_tiles = (
        chains.groupBy("source", "tile")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy(col("source").alias("doc_id"))
        .agg(collect_list(struct("tile", "first", "last")).alias("tiles"))
    )
    excerpts = texts.join(requested_tiles, "doc_id").mapInArrow(
        winnowing.excerpts, "source long, tile long, tile_first long, excerpt binary"
    )
    context_words = winnowing.anchor + 2 * winnowing.reach + 1
    chain = expr(f"""struct(
            first + shift AS first,
            last + shift AS last,
            source < doc_id AS is_earlier,
            substring(excerpt, 8 * (first - tile_first) + 1, 8 * (last - first + {context_words}))
                AS excerpt
        )""")
    chains_by_doc = (
        chains.join(excerpts, ["source", "tile"])
        .groupBy("doc_id")
        .agg(collect_list(chain).alias("chains"))
    )
    return texts.join(chains_by_doc, "doc_id").mapInArrow(
        winnowing.extend, MATCH_SCHEMA
    )


def _find_repeated_spans(texts: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Return ``repeats``, possibly overlapping word ranges, for each document that has any."""
    chains = settle(_chain_anchors(texts.mapInArrow(winnowing.seeds, ANCHOR_SCHEMA)))
    matches = settle(_extend_matches(texts, chains, winnowing))
    unresolved = matches.filter("words IS NOT NULL")
    earliest = unresolved.groupBy("anchor", "words").agg(
        F.min("doc_id").alias("source"), F.max("doc_id").alias("latest")
    )
    extra_matches = unresolved.join(
        settle(earliest.filter("source < latest")), ["anchor", "words"]
    )
    span_cols = ("doc_id", struct("start", "end").alias("span"))
    return settle(
        matches.filter("words IS NULL")
        .select(*span_cols)
        .union(extra_matches.filter("source < doc_id").select(*span_cols))
        .groupBy("doc_id")
        .agg(collect_list("span").alias("repeats"))
    )


def _remove_spans(texts: pa.Array, repeats: pa.ListArray) -> pa.StructArray:
    """Remove each span with its trailing whitespace, or leading whitespace if it ends the text."""
    words = Words(texts)
    text_idx, start, end = _fields(repeats, "start", "end")
    is_removed = arrays.interval_mask(
        words.bounds[text_idx] + start, words.bounds[text_idx] + end, len(words)
    )
    first = np.flatnonzero(
        is_removed & ((words.positions == 0) | ~np.roll(is_removed, 1))
    )
    last = np.flatnonzero(
        is_removed & ((words.remaining == 1) | ~np.roll(is_removed, -1))
    )

    text_idx = words.text_of[first]
    at_end = words.remaining[last] == 1
    prev_word_end = np.where(
        words.positions[first] > 0, words.ends[first - 1], words.text_bounds[text_idx]
    )
    byte_end = np.where(
        at_end, words.text_bounds[text_idx + 1], np.roll(words.starts, -1)[last]
    )
    byte_start = np.where(at_end, prev_word_end, words.starts[first])
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[arrays.concat_ranges(byte_start, byte_end - byte_start)] = False
    keep_mask[words.text_bounds[1:] - 1] = False
    offsets = arrays.lengths_to_offsets(arrays.row_sums(keep_mask, words.text_bounds))

    spans = arrays.to_struct(
        start=words.positions[first], end=words.positions[last] + 1
    )
    return arrays.to_struct(
        text=arrays.to_binary(words.data[keep_mask], offsets).view(pa.string()),
        n_words=words.counts,
        n_removed=arrays.row_sums(is_removed, words.bounds),
        spans=arrays.to_lists(spans, np.searchsorted(first, words.bounds)),
    )


def remove_repeats(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 20
) -> DataFrame:
    """Remove every run of ``min_words`` words also found in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. Repeats
    are detected in the original input, not in the text left after removal. ``anchor_words`` affects
    only performance: longer anchors match by chance less often, but more of them are selected.

    Returns ``doc_id``, the remaining ``text``, ``n_words`` (before removal), ``n_removed``, the
    maximal removed ``spans`` (zero-based word indices, end exclusive) and the input ``row`` as a
    struct. Null text has no words and stays null. Rows with a null ``doc_id`` are dropped, and
    duplicates of a ``doc_id`` resolve to the greatest text. Empty input returns an empty result.
    """
    if not 1 <= anchor_words < min_words:
        raise ValueError("anchor_words must be at least 1 and less than min_words.")
    docs = deduplicate_by_id(docs)
    repeats = _find_repeated_spans(
        select_id_and_text(docs), _Winnowing(min_words, anchor_words)
    )
    removal_result = arrays.make_text_udf(_remove_spans, REMOVAL_RESULT_SCHEMA)(
        sanitize_text("row.text"), "repeats"
    )
    text = when(col("row.text").isNotNull(), col("cut.text")).alias("text")
    joined = (
        nest_columns(docs)
        .join(repeats, "doc_id", "left")
        .withColumn("cut", removal_result)
    )
    return joined.select(
        "doc_id", text, "cut.n_words", "cut.n_removed", "cut.spans", "row"
    )
