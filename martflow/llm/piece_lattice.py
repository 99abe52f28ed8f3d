"""Batched forward filtering and backward sampling over a SentencePiece vocabulary.

A text's lattice splits into independent segments wherever no piece contains two adjacent bytes.
The forward pass runs once per distinct segment. Each occurrence of a segment then samples its own
path backwards, using random numbers that depend only on its row's seed and its position.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from martflow.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    list_lengths,
    lengths_to_offsets,
    slice_by_size,
)
from martflow.llm.pre_tokens import SPACE_MARK, dummy_prefix, with_prefix

# Longer segments, such as one repeated letter, get a forced piece boundary at about this interval.
MAX_SEGMENT_BYTES = 2048

_LATTICE_BYTES = 600_000
# Log weight of an empty slot. Must be finite, as positions inside most characters have no pieces.
_LOG_ZERO = -1e30

# SplitMix64 generator constants.
_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


class Vocabulary:
    """Maps the piece ids of a SentencePiece model with byte fallback to their byte sequences."""

    def __init__(self, model_file: bytes):
        model = SentencePieceProcessor(model_proto=model_file)
        self.prefix = dummy_prefix(model)
        self.unknown = model.unk_id()
        self.byte_pieces = np.array(
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        )
        if self.unknown in self.byte_pieces:
            raise ValueError(
                "Only a model with byte fallback can encode every text without loss"
            )
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self.text_pieces = {
            piece_id: model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in reserved_checks)
        }
        bytes_by_id = {
            int(piece_id): bytes([b]) for b, piece_id in enumerate(self.byte_pieces)
        }
        bytes_by_id |= self.text_pieces | {self.unknown: "\ufffd".encode()}
        surfaces = [bytes_by_id.get(piece_id, b"") for piece_id in range(len(model))]
        self.surfaces = pa.array(surfaces, pa.large_binary())

        self.log_probabilities = np.array(
            [model.get_score(i) for i in range(len(model))]
        )
        if np.all(self.log_probabilities % 1 == 0):
            # BPE scores are merge ranks in id order, so approximate probabilities with Zipf's law.
            zipf = 1 / np.arange(1, len(model) + 1)
            self.log_probabilities = np.log(zipf / zipf.sum())

    def decode(self, piece_ids: pa.Array) -> pa.Array:
        """Decode each id list to bytes, skipping control ids and mapping unknown ids to U+FFFD."""
        ids = piece_ids.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown)
        data, offsets = flatten_to_bytes(self.surfaces.take(ids))
        texts = to_binary_array(
            data, offsets[lengths_to_offsets(list_lengths(piece_ids))]
        )
        without_prefix = pc.binary_replace_slice(texts, 0, len(self.prefix), "")
        texts = pc.if_else(pc.starts_with(texts, self.prefix), without_prefix, texts)
        return pc.if_else(piece_ids.is_valid(), texts, None)


class PieceSampler:
    """Samples segmentations in proportion to their probability raised to the power ``alpha``."""

    def __init__(self, vocabulary: Vocabulary, alpha: float):
        self._vocabulary = vocabulary
        # The last entry of both tables is for the padding id -1, which fills unused lattice slots.
        self._log_weights = np.append(alpha * vocabulary.log_probabilities, _LOG_ZERO)
        self._lengths = np.append(pc.binary_length(vocabulary.surfaces).to_numpy(), 0)

        pieces = vocabulary.text_pieces
        prefixes = {text[:n] for text in pieces.values() for n in range(len(text))}
        leaves = set(pieces.values()) - prefixes
        nodes = {
            text: node for node, text in enumerate(sorted(prefixes) + sorted(leaves))
        }
        # A trie in which 0, the root, also means "no child". Leaves come last and need no rows.
        self._children = np.zeros((len(prefixes), 256), np.min_scalar_type(len(nodes)))
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[text] for text in pieces.values()]] = list(pieces)
        self._holds_together = np.zeros((256, 256), bool)
        self._holds_together[:, _is_continuation_byte(np.arange(256))] = True
        for text, node in nodes.items():
            if text:
                self._children[nodes[text[:-1]], text[-1]] = node
            if len(text) > 1:
                self._holds_together[text[-2], text[-1]] = True

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> pa.Array:
        """Sample a list of piece ids per text, deterministic given the text and its 64-bit seed."""
        data, offsets = flatten_to_bytes(with_prefix(texts, self._vocabulary.prefix))
        cuts = self._segment(data, offsets)
        # Each RNG counter is the row's seed plus the byte position within the row.
        origins = seeds.view(np.uint64) - offsets[:-1].astype(np.uint64)
        origins = np.repeat(origins, np.diff(np.searchsorted(cuts, offsets)))

        piece_by_end = np.full(len(data), -1, np.int32)
        for chunk in slice_by_size(np.diff(cuts), _LATTICE_BYTES):
            self._sample_backward(
                data, cuts[chunk.start : chunk.stop + 1], origins[chunk], piece_by_end
            )
        ends = np.flatnonzero(piece_by_end >= 0)
        list_offsets = pa.array(np.searchsorted(ends, offsets), pa.int32())
        return pa.ListArray.from_arrays(
            list_offsets, piece_by_end[ends], mask=texts.is_null()
        )

    def _segment(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the segment boundaries, which no piece may span, including 0 and ``len(data)``."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._holds_together[data[:-1], data[1:]]
        is_boundary[offsets] = True
        cuts = np.flatnonzero(is_boundary)
        for i in np.flatnonzero(np.diff(cuts) > MAX_SEGMENT_BYTES):
            for pos in range(
                cuts[i] + MAX_SEGMENT_BYTES, cuts[i + 1], MAX_SEGMENT_BYTES
            ):
                is_boundary[
                    pos - np.argmin(_is_continuation_byte(data[pos : pos - 4 : -1]))
                ] = True
        return np.flatnonzero(is_boundary)

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the lattice: column ``i`` lists the pieces ending at byte ``i``, padded with -1."""
        entries = []
        slot_counts = np.zeros(len(data), np.int64)

        def add_pieces(end_positions: np.ndarray, pieces: np.ndarray) -> None:
            entries.append((slot_counts[end_positions], end_positions, pieces))
            slot_counts[end_positions] += 1

        char_starts = np.flatnonzero(~_is_continuation_byte(data))
        char_widths = np.diff(char_starts, append=len(data))
        has_piece = np.zeros(len(char_starts), bool)
        char_idx = np.arange(len(char_starts))
        limit = np.repeat(offsets[1:], np.diff(offsets))[char_starts]
        pos = char_starts
        node = np.zeros(len(char_starts), np.int64)
        length = 1
        while len(pos):
            node = self._children[node, data[pos]]
            matched = np.flatnonzero(self._piece_at[node] >= 0)
            add_pieces(pos[matched], self._piece_at[node[matched]])
            has_piece[char_idx[matched]] |= char_widths[char_idx[matched]] == length
            active = np.flatnonzero(
                (node > 0) & (node < len(self._children)) & (pos + 1 < limit)
            )
            pos = pos[active] + 1
            node = node[active]
            limit = limit[active]
            char_idx = char_idx[active]
            length += 1
        fallback_positions = np.flatnonzero(np.repeat(~has_piece, char_widths))
        add_pieces(
            fallback_positions, self._vocabulary.byte_pieces[data[fallback_positions]]
        )

        lattice = np.full((slot_counts.max(), len(data)), -1, np.int32)
        for slot, end_positions, pieces in entries:
            lattice[slot, end_positions] = pieces
        return lattice

    def _filter_forward(self, lattice: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each byte's cumulative slot probabilities, given that a piece ends there."""
        log_forward = np.zeros(lattice.shape[1])
        cdf = np.empty(lattice.shape, np.float32)
        pos, limit, depth = offsets[:-1], offsets[1:], 1
        while len(pos):
            pieces = lattice.take(pos, axis=1)
            lengths = self._lengths[pieces]
            prefix_scores = np.where(lengths < depth, log_forward[pos - lengths], 0)
            path_scores = prefix_scores + self._log_weights[pieces]
            max_score = path_scores.max(axis=0)
            mass = np.exp(path_scores - max_score).cumsum(axis=0)
            log_forward[pos], cdf[:, pos] = (
                max_score + np.log(mass[-1]),
                mass / mass[-1],
            )
            active = pos + 1 < limit
            pos = pos[active] + 1
            limit = limit[active]
            depth = depth + 1
        return cdf

    def _sample_backward(
        self,
        data: np.ndarray,
        cuts: np.ndarray,
        origins: np.ndarray,
        piece_by_end: np.ndarray,
    ) -> None:
        """Sample each segment backwards, storing each id at its last byte in ``piece_by_end``."""
        segments = to_binary_array(data, cuts).dictionary_encode()
        distinct_data, offsets = flatten_to_bytes(segments.dictionary)
        lattice = self._lattice(distinct_data, offsets)
        cdf = self._filter_forward(lattice, offsets)

        pos, starts = cuts[1:] - 1, cuts[:-1]
        column = offsets[1:][segments.indices.to_numpy()] - 1
        while len(pos):
            draw = _uniform(origins + pos.astype(np.uint64))
            pieces = lattice[(cdf.take(column, axis=1) <= draw).sum(axis=0), column]
            piece_by_end[pos] = pieces
            step = self._lengths[pieces]
            active = np.flatnonzero(pos - step >= starts)
            pos = (pos - step)[active]
            column = (column - step)[active]
            starts, origins = starts[active], origins[active]


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _uniform(counters: np.ndarray) -> np.ndarray:
    """Map each counter to a deterministic pseudorandom number in [0, 1)."""
    state = counters * np.uint64(_GAMMA)
    state = (state ^ state >> 30) * np.uint64(_MIX_1)
    state = (state ^ state >> 27) * np.uint64(_MIX_2)
    return (state >> 40).astype(np.float32) / (1 << 24)
