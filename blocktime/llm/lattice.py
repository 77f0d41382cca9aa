"""SentencePiece segmentation by Viterbi search over a lattice of pieces.

A path's weight is the sum of its pieces' scores, which is exactly the unigram objective. BPE
scores only rank merges, so for BPE a transition between two pieces has weight minus infinity
unless encoding their concatenation yields those same two pieces. The only path with finite weight
is then the BPE encoding.

This module uses plain spaces where SentencePiece uses U+2581.
"""

import re
from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from blocktime.llm import arrays
from blocktime.llm.corpus import read_tokenizer_file

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
CODE_POINT_BITS = 21
# A lattice is built for about this many characters at a time.
LATTICE_CHARS = 2**18
# Number of slots (a prime) in each task's cache of piece-pair compatibility results.
PAIR_CACHE_SIZE = 1_000_003


class ViterbiPaths(NamedTuple):
    """The best path to every position in a batch of concatenated strings.

    ``is_joint`` marks cut points: positions that no piece spans. Every path passes through them,
    so the segments between them are solved in parallel, each starting from weight 0.
    """

    bounds: np.ndarray
    is_joint: np.ndarray
    weight: np.ndarray
    last_piece: np.ndarray
    last_length: np.ndarray
    first_length: np.ndarray


class MergeTable:
    """The BPE merge history of each piece: outermost symbols and next merge score per step."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        priority = {piece: float(scores[piece_id]) for piece, piece_id in ids.items()}
        self._size = size = len(scores) + 1
        # Step 0 is reserved for out-of-vocabulary characters, which never merge.
        steps = [(size - 1, size - 1, -np.inf)]
        self._first_step = np.zeros(size, np.int32)
        self.buildable = {}
        for piece, piece_id in ids.items():
            self._first_step[piece_id] = len(steps)
            symbols = list(piece)
            while True:
                pair_scores = [
                    priority.get(a + b, -np.inf) for a, b in pairwise(symbols)
                ]
                best_score = max(pair_scores, default=-np.inf)
                steps.append((ids[symbols[0]], ids[symbols[-1]], best_score))
                if best_score == -np.inf:
                    break
                pos = pair_scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            if len(symbols) == 1:
                self.buildable[piece] = piece_id
        self._steps = np.array(
            steps, [("leftmost", "i4"), ("rightmost", "i4"), ("next", "f4")]
        )
        merge_scores = {
            ids[piece[:split]] * size + ids[piece[split:]]: priority[piece]
            for piece in ids
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._joins = pd.Index(list(merge_scores), dtype=np.int64)
        self._join_scores = np.array([*merge_scores.values(), -np.inf], np.float32)

    @cached_property
    def _memory(self) -> tuple[np.ndarray, np.ndarray]:
        return np.full(PAIR_CACHE_SIZE, -1), np.zeros(PAIR_CACHE_SIZE, bool)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent piece pairs whose boundary BPE never merges across."""
        cache_keys, cache_values = self._memory
        pairs = left.astype(np.int64) * self._size + right
        slots = pairs % PAIR_CACHE_SIZE
        valid = cache_values[slots]
        misses = np.flatnonzero(cache_keys[slots] != pairs)
        if len(misses):
            codes, unique_pairs = pd.factorize(pairs[misses])
            valid[misses] = self._replay(unique_pairs)[codes]
            cache_keys[slots[misses]], cache_values[slots[misses]] = (
                pairs[misses],
                valid[misses],
            )
        return valid

    def _replay(self, pairs: np.ndarray) -> np.ndarray:
        leftmost, rightmost, next_merge = (
            self._steps[name] for name in self._steps.dtype.names
        )
        left = self._first_step[pairs // self._size]
        right = self._first_step[pairs % self._size]
        valid = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        while len(pending):
            boundary_pair = (
                rightmost[left].astype(np.int64) * self._size + leftmost[right]
            )
            boundary_score = self._join_scores[self._joins.get_indexer(boundary_pair)]
            l_score = next_merge[left]
            r_score = next_merge[right]
            # Break score ties in favour of the leftmost merge.
            merged = (boundary_score > l_score) & (boundary_score >= r_score)
            valid[pending[merged]] = False
            active = ~merged & (np.maximum(l_score, r_score) > -np.inf)
            left = (left + (l_score >= r_score))[active]
            right = (right + (l_score < r_score))[active]
            pending = pending[active]
        return valid


class PieceModel:
    """A SentencePiece model with byte fallback and no text normalization."""

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: np.ndarray,
        surfaces: pa.Array,
        byte_ids: np.ndarray,
        unknown_id: int,
        merges: MergeTable | None,
    ):
        self.scores = scores
        self.surfaces = surfaces
        self.unknown_id = unknown_id
        self.longest = max(map(len, ids))
        self._byte_ids, self._merges = byte_ids, merges
        nodes, branches = {"": 0}, []
        for prefix in (
            piece[:end] for piece in ids for end in range(1, len(piece) + 1)
        ):
            if prefix not in nodes:
                nodes[prefix] = len(nodes)
                branches.append(nodes[prefix[:-1]] << CODE_POINT_BITS | ord(prefix[-1]))
        self._trie = pd.Index(branches, dtype=np.int64)
        self._piece_of_node = np.array(
            [ids.get(prefix, unknown_id) for prefix in nodes], np.int32
        )

    def _edges(self, code_points: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and piece id of each edge. Unknown characters also get an edge."""
        string_ends = np.repeat(offsets[1:], np.diff(offsets))
        start = np.arange(len(code_points))
        node = np.zeros(len(code_points), np.int64)
        edges = []
        for length in range(1, self.longest + 1):
            branch = node << CODE_POINT_BITS | code_points[start + length - 1]
            node = self._trie.get_indexer(branch) + 1
            piece = self._piece_of_node[node]
            matches = np.flatnonzero((piece != self.unknown_id) | (length == 1))
            edges.append((start[matches], start[matches] + length, piece[matches]))
            active = np.flatnonzero((node > 0) & (start + length < string_ends[start]))
            start, node = start[active], node[active]
        return [np.concatenate(column) for column in zip(*edges, strict=True)]

    def best_paths(self, strings: pa.Array) -> ViterbiPaths:
        """Run the Viterbi forward pass, vectorized across all segments."""
        code_points, offsets = arrays.code_points(strings)
        starts, ends, pieces = self._edges(code_points, offsets)
        size = len(code_points) + 1
        is_cut_point = ~arrays.interval_mask(starts + 1, ends, size)
        depth = ends - np.maximum.accumulate(np.arange(size) * is_cut_point)[starts]
        by_depth = np.argsort(
            depth.astype(np.min_scalar_type(depth.max())), kind="stable"
        )
        best_weight = np.full(size, -np.inf)
        last_piece, last_length, first_length = np.zeros((3, size), np.int32)
        for edge in np.split(by_depth, np.cumsum(np.bincount(depth))[1:-1]):
            if self._merges:
                inner = np.flatnonzero(~is_cut_point[starts[edge]])
                prev = last_piece[starts[edge[inner]]]
                edge = np.delete(
                    edge, inner[~self._merges.stay_apart(prev, pieces[edge[inner]])]
                )
            start = starts[edge]
            end = ends[edge]
            piece = pieces[edge]
            weight = (
                np.where(is_cut_point[start], 0, best_weight[start])
                + self.scores[piece]
            )
            np.maximum.at(best_weight, end, weight)
            # Break ties in favour of the longest final piece.
            length = np.where(weight == best_weight[end], end - start, 0).astype(
                np.int32
            )
            np.maximum.at(last_length, end, length)
            selected = np.flatnonzero(length == last_length[end])
            start, end = start[selected], end[selected]
            last_piece[end] = piece[selected]
            first_length[end] = np.where(
                is_cut_point[start], end - start, first_length[start]
            )
        return ViterbiPaths(
            offsets, is_cut_point, best_weight, last_piece, last_length, first_length
        )

    def encode_words(self, strings: pa.Array) -> pa.ListArray:
        """Encode each string as token ids. All strings must be non-empty."""
        slices = arrays.slice_by_size(
            pc.binary_length(strings).to_numpy(), LATTICE_CHARS
        )
        return pa.concat_arrays(
            [self._trace_back(strings[batch_slice]) for batch_slice in slices]
        )

    def _trace_back(self, strings: pa.Array) -> pa.ListArray:
        paths = self.best_paths(strings)
        piece_by_end = np.full(len(paths.is_joint), -1, np.int32)
        pos = np.flatnonzero(paths.is_joint)[1:]
        while len(pos):
            piece_by_end[pos] = paths.last_piece[pos]
            pos = pos - paths.last_length[pos]
            pos = pos[~paths.is_joint[pos]]
        # Emit each piece at its last character's lead byte; unknown pieces emit one id per byte.
        data, offsets = arrays.to_bytes(strings)
        is_lead_byte = (data & 0xC0) != 0x80
        piece = piece_by_end[np.cumsum(is_lead_byte)]
        is_unknown = piece == self.unknown_id
        emit_mask = is_unknown | (is_lead_byte & (piece >= 0))
        ids = np.where(is_unknown, self._byte_ids[data], piece)[emit_mask]
        return arrays.to_lists(ids, arrays.lengths_to_offsets(emit_mask)[offsets])


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a BPE or unigram ``.model`` file, rejecting models that are not lossless."""
    proto = ModelProto.FromString(read_tokenizer_file(path, DEFAULT_MODEL_FILE))
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    types = ModelProto.SentencePiece
    ids = {}
    surfaces = []
    byte_ids = np.zeros(256, np.int32)
    for piece_id, entry in enumerate(proto.pieces):
        surface = trainer.unk_surface.encode() if entry.type == types.UNKNOWN else b""
        if entry.type == types.NORMAL:
            surface = entry.piece.replace(SPACE_MARK, " ").encode()
            ids[surface.decode()] = piece_id
        elif entry.type == types.BYTE:
            surface = bytes([int(entry.piece[1:-1], 16)])
            byte_ids[surface[0]] = piece_id
        surfaces.append(surface)
    if (
        trainer.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
        or not (trainer.byte_fallback and normalizer.add_dummy_prefix)
        or normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or any(
            entry.type in (types.USER_DEFINED, types.UNUSED) for entry in proto.pieces
        )
        or any(
            re.search("[^ ] ", piece) or not set(piece) <= ids.keys() for piece in ids
        )
    ):
        raise ValueError(
            "The model must split at words, fall back to bytes and not normalize."
        )
    scores = np.array([entry.score for entry in proto.pieces])
    merges = MergeTable(ids, scores) if trainer.model_type == TrainerSpec.BPE else None
    pieces = merges.buildable if merges else ids
    return PieceModel(
        pieces, scores, pa.array(surfaces), byte_ids, trainer.unk_id, merges
    )
