"""Tests for BPE tokenization, token counts and sequence packing."""

import math
from collections import defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from blocktime.llm import jobs, word_cache
from blocktime.llm.byte_pairs import ByteBPETokenizer
from blocktime.llm.corpus import read_tokenizer_file
from blocktime.llm.packing import SequencePacker
from blocktime.llm.token_counts import (
    build_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()]


def assert_contiguous(chunks, key_col: str, start_col: str) -> dict[int, int]:
    """Assert that each key's chunks are contiguous from 0 and return the total length per key."""
    end_offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk[start_col]):
        assert chunk[start_col] == end_offsets[chunk[key_col]] and chunk.length > 0
        end_offsets[chunk[key_col]] += chunk.length
    return end_offsets


def test_per_word_encoding_matches_full_text_encoding(
    tokenizer, library_ids, monkeypatch
):
    rng = Random(0)
    fragments = [
        *"the 's 're ' é 😀 中 12 . ! <|endoftext|> <| © ’".split(),
        *[" "] * 20,
        *WHITESPACE_CHARS,
    ]
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 50_000)
    encoder = tokenizer.start()
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)
        ]
        expected = list(map(library_ids, texts))
        assert encoder.encode(pa.array(texts)).to_pylist() == expected
        assert list(encoder.count(pa.array(texts))) == list(map(len, expected))
    assert encoder.encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBPETokenizer(read_tokenizer_file(None, "word_bpe_49k.json").decode())


def test_histogram_totals_quantiles_and_truncation_match_numpy(
    spark, medium_source, sample_docs, library_ids
):
    lengths = np.sort([len(library_ids(text)) for text in sample_docs.text])
    histogram = jobs.token_length_histogram(spark, medium_source)
    assert sorted(histogram.collect()) == [
        (
            *(n, sum(lengths == n), sum(lengths >= n), lengths[lengths >= n].sum()),
            *(
                np.minimum(lengths, n).sum(),
                np.mean(lengths <= n),
                len(lengths),
                lengths.sum(),
            ),
        )
        for n in np.unique(lengths)
    ]
    percentiles = [0, 7, 50, 99, 100]
    assert sorted(
        compute_length_quantiles(histogram, [p / 100 for p in percentiles]).collect()
    ) == [
        (p / 100, lengths[max(math.ceil(p * len(lengths) / 100) - 1, 0)])
        for p in percentiles
    ]
    limits = [0, int(lengths[500]), 2048, 10**10]
    assert sorted(compute_truncation_totals(histogram, limits).collect()) == [
        (
            n,
            sum(lengths > n),
            np.minimum(lengths, n).sum(),
            np.maximum(lengths - n, 0).sum(),
        )
        for n in limits
    ]


def test_histogram_handles_edge_case_rows(odd_docs, no_docs, tokenizer, library_ids):
    expected = sorted(len(library_ids(row.text)) for row in odd_docs.collect())
    bins = sorted(build_length_histogram(odd_docs, tokenizer).collect())
    assert [row.n_tokens for row in bins for _ in range(row.n_docs)] == expected
    assert build_length_histogram(no_docs, tokenizer).collect() == []


def test_packing_job_packs_each_token_once_with_minimal_padding(
    spark, medium_source, sample_docs, library_ids
):
    token_ids = {
        doc_id: np.array([*library_ids(text), 1], "<u4")
        for doc_id, text in sample_docs.text.items()
    }
    chunks = jobs.packed_sequences(spark, medium_source).collect()
    assert assert_contiguous(chunks, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in token_ids.items()
    }
    for chunk in chunks:
        assert chunk.ids_crc32 == crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
        assert chunk.doc_tokens == len(token_ids[chunk.doc_id])
    seq_lengths = assert_contiguous(chunks, "sequence_id", "offset").values()
    assert max(seq_lengths) == 2048 and len(seq_lengths) == math.ceil(
        sum(seq_lengths) / 2048
    )


def test_packs_edge_case_rows_across_multiple_pools(
    odd_docs, no_docs, tokenizer, library_ids
):
    packer = SequencePacker(tokenizer, capacity=512, end_id=70_000, pool_bytes=100_000)
    chunks = sorted(packer.pack(odd_docs).collect())
    token_ids = defaultdict(list)
    for chunk in chunks:
        token_ids[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert token_ids == {
        doc_id: [*library_ids(text), 70_000] for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    seq_lengths = assert_contiguous(chunks, "sequence_id", "offset").values()
    assert max(seq_lengths) == 512 and sum(seq_lengths) > 0.98 * 512 * len(seq_lengths)
    assert sorted(packer.pack(odd_docs.repartition(5)).collect()) == chunks
    assert packer.pack(no_docs).collect() == []


def test_assigns_chunk_to_lowest_cost_sequence_with_capacity(tokenizer):
    def pack_lengths(lengths: list[int], **settings) -> list[list[int]]:
        lengths_by_sequence = defaultdict(list)
        for _, _, length, sequence_id, _ in SequencePacker(
            tokenizer, **settings
        ).assign(lengths):
            lengths_by_sequence[sequence_id].append(length)
        return list(lengths_by_sequence.values())

    assert pack_lengths([2, 7, 4, 4], capacity=12, attention_cost=0) == [[7, 2], [4, 4]]
    assert pack_lengths([2, 7, 4, 4], capacity=12, attention_cost=1) == [[7], [4, 4, 2]]
    assert pack_lengths([2, 7, 4, 4], capacity=9, attention_cost=1) == [[7, 2], [4, 4]]
    assert pack_lengths([7, 6, 6], capacity=10) == [[7, 2], [6, 4]]


@pytest.mark.parametrize(("words", "padding"), [(1, 5), (2, 0), (3, 3), (6, 0)])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, tokenizer, library_ids, words, padding
):
    packer = SequencePacker(tokenizer, capacity=8)
    chunks = packer.pack(make_documents_df(spark, {1: None, 2: " a" * words}))
    [sequence] = packer.sequences(chunks, pad_id=300).collect()
    assert sequence.lengths == [words + 1, 1]
    expected = [*library_ids(" a" * words), 1, 1, *[300] * padding]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected
