"""Byte-level BPE tokenization using a ``tokenizers`` JSON file."""

import json
import os
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from blocktime.llm import arrays
from blocktime.llm.corpus import read_tokenizer_file
from blocktime.llm.word_cache import WordCache, ends_in_non_whitespace

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Uncached words are joined into lines of about LINE_BYTES and encoded in batches of LINES_PER_CALL.
LINE_BYTES, LINES_PER_CALL = 512, 64


class ByteBPETokenizer:
    """A byte-level BPE tokenizer that pre-tokenizes on word boundaries and does not normalize.

    No special tokens are added. One that appears literally in the text is encoded with its own id.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] or " " in token["content"]
                for token in config["added_tokens"]
            )
        ):
            raise ValueError(
                "The tokenizer must be byte-level, split at words and not normalize."
            )
        self._definition = definition
        lengths = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        lengths |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self._token_bytes = np.zeros(max(lengths) + 1, np.int32)
        self._token_bytes[list(lengths)] = list(lengths.values())

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        return cls(read_tokenizer_file(path, DEFAULT_TOKENIZER_FILE).decode())

    @property
    def largest_id(self) -> int:
        return len(self._token_bytes) - 1

    def start(self) -> WordCache:
        """Create a caching encoder for a single task."""
        # Disable tokenizer parallelism by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return WordCache(lambda words: self._encode_words(tokenizer, words))

    def _encode_words(self, tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, then map the token ids back to words by byte offset."""
        data, word_offsets = arrays.to_bytes(words)
        starts = word_offsets[:-1]
        joinable = (data[starts] == ord(" ")) & ends_in_non_whitespace(data, starts)
        is_line_start = ~joinable | (np.diff(starts // LINE_BYTES, prepend=-1) > 0)
        lines = arrays.to_binary(
            data, word_offsets[np.append(is_line_start, True)]
        ).view(pa.string())
        batches = (
            lines.slice(i, LINES_PER_CALL) for i in range(0, len(lines), LINES_PER_CALL)
        )
        encodings = chain.from_iterable(
            tokenizer.encode_batch_fast(batch.to_pylist(), add_special_tokens=False)
            for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        return arrays.to_lists(ids, np.searchsorted(token_offsets, word_offsets))
