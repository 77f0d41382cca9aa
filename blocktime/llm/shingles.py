"""Build shingle sets and sketches, and compare sketches to find near-duplicate candidates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from blocktime.llm import arrays
from blocktime.llm.arrays import Batches
from blocktime.llm.words import Words

SIGNATURE_LENGTH = 128
# One odd multiplier per MinHash function.
MULTIPLIERS = (
    arrays.mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(np.uint32)
    | 1
)
# Bitmap width is a power of two, with at least this many bits per shingle and 128 bits overall.
BITS_PER_SHINGLE = 2
# Bitmaps are compared in batches of this many 64-bit words.
WORDS_PER_STEP = 2**19

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, signature binary, bits long, bitmap binary"


def _hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    words = Words(pc.ascii_lower(texts))
    is_shingle_start = (words.remaining >= shingle_words) | (words.positions == 0)
    offsets = arrays.lengths_to_offsets(is_shingle_start)[words.bounds]
    sorted_hashes = map(
        np.sort, np.split(words.ngrams(shingle_words)[is_shingle_start], offsets[1:-1])
    )
    return [np.append(row[:1], row[1:][row[1:] != row[:-1]]) for row in sorted_hashes]


def build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``doc_id`` with its full set of hashed ``shingles``."""

    def shingle_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            shingle_sets = [
                row.view(np.int64)
                for row in _hash_shingles(batch["text"], shingle_words)
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": pa.array(shingle_sets)}
            )

    return texts.mapInArrow(shingle_batches, "doc_id long, shingles array<long>")


def _compute_minhash_signatures(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Return each set's MinHash signature, keeping the low 16 bits of each minimum."""
    hashes = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
    starts = arrays.lengths_to_offsets(sizes)[:-1][sizes > 0]
    signatures = np.zeros((len(shingle_sets), SIGNATURE_LENGTH), "<u2")
    min_hashes = [
        np.minimum.reduceat(hashes * multiplier, starts) for multiplier in MULTIPLIERS
    ]
    signatures[sizes > 0] = np.transpose(min_hashes)
    return signatures


def _build_bitmap(shingles: np.ndarray) -> bytes:
    """Build a parity bitmap. Hamming distance never exceeds the sets' symmetric difference."""
    width = max(128, 1 << (BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    bucket_counts = np.bincount(
        (shingles & (width - 1)).astype(np.intp), minlength=width
    )
    return np.packbits(bucket_counts & 1 == 1).tobytes()


def build_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's shingle count and four summaries of its shingle set.

    ``digest`` identifies the set and is null if it is empty. ``signature`` holds the MinHash
    values, and ``bits`` packs the lowest bit of the first 64. ``bitmap`` gives a lower bound on
    the size of the symmetric difference between two sets.
    """

    def sketch_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            shingle_sets = _hash_shingles(batch["text"], shingle_words)
            sizes = np.array([len(row) for row in shingle_sets])
            signatures = _compute_minhash_signatures(shingle_sets, sizes)
            digests = [
                xxhash.xxh3_128_digest(row) if len(row) else None
                for row in shingle_sets
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "signature": [row.tobytes() for row in signatures],
                "bits": np.packbits(signatures[:, :64] & 1).view("<i8"),
                "bitmap": [_build_bitmap(row) for row in shingle_sets],
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(sketch_batches, SKETCH_SCHEMA)


def _fold_bitmaps(bitmaps: pa.Array, width: int) -> np.ndarray:
    """XOR-fold each bitmap into a row of ``width`` 64-bit words."""
    data, offsets = arrays.to_bytes(bitmaps)
    segments = data.view("<u8").reshape(-1, width)
    return np.bitwise_xor.reduceat(segments, offsets[:-1] // (8 * width))


def find_candidate_edges(batches: Batches, percent: int) -> Iterator[pa.RecordBatch]:
    """Compare bitmaps for each pair of a row's ``members`` with different ``component`` values.

    Members must be sorted by size. Yields the pairs that may reach ``percent`` Jaccard similarity,
    with a lower bound on their ``distance``. There are no false negatives.
    """
    for batch in batches:
        members = batch["members"].flatten()
        ids, sizes, components = (
            members.field(name).to_numpy()
            for name in ("doc_id", "n_shingles", "component")
        )
        widths = pc.binary_length(members.field("bitmap")).to_numpy() // 8
        # Length filter: candidates are later members of the row small enough to meet the threshold.
        max_sizes = sizes * 100 // percent
        row_base = arrays.owners(arrays.list_lengths(batch["members"])) * (
            max_sizes.max() + 1
        )
        ends = np.searchsorted(row_base + sizes, row_base + max_sizes, "right")
        n_candidates = ends - np.arange(len(ids)) - 1
        for width in np.unique(widths[n_candidates > 0]):
            probe_idx = np.flatnonzero((widths == width) & (n_candidates > 0))
            is_needed = arrays.interval_mask(probe_idx, ends[probe_idx], len(ids))
            bitmaps = _fold_bitmaps(members.field("bitmap").filter(is_needed), width)
            bitmap_idx = np.cumsum(is_needed) - 1
            for part in arrays.slice_by_size(
                n_candidates[probe_idx] * width, WORDS_PER_STEP
            ):
                counts = n_candidates[probe_idx[part]]
                left = np.repeat(probe_idx[part], counts)
                right = arrays.concat_ranges(probe_idx[part] + 1, counts)
                is_cross_component = components[left] != components[right]
                left = left[is_cross_component]
                right = right[is_cross_component]
                diff_bits = bitmaps.take(bitmap_idx[left], axis=0) ^ bitmaps.take(
                    bitmap_idx[right], axis=0
                )
                hamming = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
                total_size = sizes[left] + sizes[right]
                pairs = {
                    "doc_id": ids[left],
                    "partner": ids[right],
                    "distance": hamming / total_size,
                }
                within_threshold = hamming * (100 + percent) <= total_size * (
                    100 - percent
                )
                yield pa.record_batch(pairs).filter(within_threshold)
