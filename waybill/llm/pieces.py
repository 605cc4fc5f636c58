"""SentencePiece encoding and decoding, using a suffix array to build the segmentation lattice.

The distinct words in a batch are concatenated and indexed. A binary search finds the occurrences of each vocabulary
piece, which form the edges of the lattice. Every path passes through any position that no edge spans, so the lattice
splits into independent segments at those positions, even within a word. Edges are sorted by end position within their
segment and relaxed in that order, vectorised across all segments.

Unigram models relax edges by score (Viterbi). BPE models have no additive score, but a sequence of pieces is the BPE
encoding if and only if re-encoding each adjacent pair yields the same pair. Only one edge into each position is
therefore compatible with the edge chosen at its start, and relaxation selects that edge.
"""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from waybill.llm.batches import (
    as_bytes,
    unflatten_bytes,
    flatten_bytes,
    counts_to_offsets,
    make_text_udf,
)
from waybill.llm.suffix_array import SuffixArray

SPACE = "▁"
MEMO_BITS = 22
BATCH_BYTES = 4 << 20
WORDS_PER_LATTICE = 1 << 15
BYTE_PIECES = [f"<0x{byte:02X}>" for byte in range(256)]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _find_split_points(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask over positions 0 to ``length`` that is true where no edge strictly spans the position."""
    return (
        np.cumsum(
            np.bincount(starts + 1, minlength=length + 1)
            - np.bincount(ends, minlength=length + 1)
        )
        == 0
    )


class _BpeCompatibilityCache:
    """Checks whether one piece can follow another under a BPE model, caching results in a fixed-size hash table."""

    def __init__(self, pieces: list[str], scores: np.ndarray):
        self.size = len(pieces)
        self.nothing = len(pieces) - 1
        ids = {piece: piece_id for piece_id, piece in enumerate(pieces) if piece}
        self.characters = pa.array(
            [
                [ids.get(character, self.nothing) for character in piece]
                for piece in pieces
            ]
        )
        merges = {
            ids[piece[:split]] * self.size + ids[piece[split:]]: piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self.pairs, self.products = np.array(
            [*sorted(merges.items()), (self.size**2, self.nothing)]
        ).T.copy()
        self.rank = np.append(
            np.unique(-scores[:-1], return_inverse=True)[1], self.size
        )
        self.memo = np.full(1 << MEMO_BITS, -1)

    def _survive(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return whether each pair re-encodes to itself, applying merges in rank order and leftmost first on ties."""
        char_ids = self.characters.take(np.column_stack([prev_ids, piece_ids]).ravel())
        symbols = char_ids.flatten().to_numpy().copy()
        pair_idx = char_ids.value_parent_indices().to_numpy() // 2
        is_compatible = np.zeros(len(piece_ids), bool)
        while len(symbols):
            is_last = np.append(pair_idx[1:] != pair_idx[:-1], True)
            pair_keys = np.where(
                is_last, -1, symbols * self.size + np.append(symbols[1:], 0)
            )
            merge_idx = np.searchsorted(self.pairs, pair_keys)
            merged_ids = np.where(
                self.pairs[merge_idx] == pair_keys,
                self.products[merge_idx],
                self.nothing,
            )
            last_idx = np.flatnonzero(is_last)
            first_idx = np.append(0, last_idx[:-1] + 1)
            best_idx = (
                np.minimum.reduceat(
                    self.rank[merged_ids] << 32 | np.arange(len(symbols)), first_idx
                )
                & 0xFFFFFFFF
            )
            active = pair_idx[last_idx]
            can_merge = merged_ids[best_idx] != self.nothing
            is_compatible[active] = (symbols[last_idx] == piece_ids[active]) & (
                last_idx - first_idx == (prev_ids[active] != self.nothing)
            )
            keep_mask = np.repeat(can_merge, last_idx - first_idx + 1)
            symbols[best_idx], keep_mask[best_idx[can_merge] + 1] = (
                merged_ids[best_idx],
                False,
            )
            symbols = symbols[keep_mask]
            pair_idx = pair_idx[keep_mask]
        return is_compatible

    def can_follow(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        pair_keys = prev_ids.astype(np.int64) * self.size + piece_ids
        slots = pair_keys * 0x2545F4914F6CDD1D >> 64 - MEMO_BITS
        entries = self.memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            self.memo[slots[misses]] = entries[misses] = (
                new_keys << 1 | self._survive(*np.divmod(new_keys, self.size))
            )[inverse]
        return entries & 1 > 0


class _Vocabulary:
    """A model's pieces indexed by id, plus a final sentinel id, ``nothing``, that marks the start of a word."""

    def __init__(self, processor: SentencePieceProcessor):
        ids = list(range(processor.vocab_size()))
        predicates = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        special_mask = np.any([predicate(ids) for predicate in predicates], axis=0)
        self.nothing = len(ids)
        self.spellings = [
            "" if is_special else piece
            for piece, is_special in zip(processor.id_to_piece(ids), special_mask)
        ] + [""]
        self.lengths = np.array(list(map(len, self.spellings)))
        self.points = (
            np.array(self.spellings).view(np.uint32).reshape(len(self.spellings), -1)
        )
        self.scores = np.array([*processor.get_score(ids), 0], np.float32)
        # Infer the model type: BPE scores are integer ranks, while unigram scores are log probabilities.
        self.merges = (
            _BpeCompatibilityCache(self.spellings, self.scores)
            if (self.scores % 1 == 0).all()
            else None
        )

    def edges(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the id and end position of every piece occurrence in ``code_points``."""
        is_present = np.bincount(code_points, minlength=self.points.max() + 1) > 0
        symbol_ids = np.cumsum(is_present, dtype=np.int32) - 1
        candidates = np.flatnonzero(
            is_present[self.points].all(axis=1) & (self.lengths > 0)
        )
        matches, starts = SuffixArray(
            symbol_ids[code_points], self.points.shape[1]
        ).occurrences(symbol_ids[self.points[candidates]])
        return candidates.astype(np.int32)[matches], (
            starts + self.lengths[candidates][matches]
        ).astype(np.int32)

    def best_paths(self, code_points: np.ndarray) -> np.ndarray:
        """Segment zero-delimited code points, returning the id of the piece ending at each position, or -1 if none."""
        pieces, ends = self.edges(code_points)
        is_split = _find_split_points(
            ends - self.lengths[pieces], ends, len(code_points)
        )
        positions = np.arange(len(is_split), dtype=np.int32)
        depth = 1 + positions - np.maximum.accumulate(positions * is_split)
        edge_depth = depth.astype(np.min_scalar_type(depth.max()))[ends - 1]
        edge_order = np.argsort(edge_depth, kind="stable")
        best_piece = np.full(len(code_points) + 1, self.nothing, np.int32)
        best_score = np.zeros(len(code_points) + 1, np.float32)
        for low, high in pairwise(counts_to_offsets(np.bincount(edge_depth))[1:]):
            piece = pieces[edge_order[low:high]]
            end = ends[edge_order[low:high]]
            start = end - self.lengths[piece]
            if self.merges:
                selected = self.merges.can_follow(
                    np.where(is_split[start], self.nothing, best_piece[start]), piece
                )
            else:
                candidate_score = (
                    best_score[start] * ~is_split[start] + self.scores[piece]
                )
                ranked = np.lexsort((start, -candidate_score, end))
                selected = ranked[np.diff(end[ranked], prepend=-1) > 0]
                best_score[end[selected]] = candidate_score[selected]
            best_piece[end[selected]] = piece[selected]

        path = np.full(len(code_points), -1, np.int32)
        cursors = np.flatnonzero(is_split & (best_piece != self.nothing))
        while len(cursors):
            path[cursors - 1] = best_piece[cursors]
            cursors = cursors - self.lengths[best_piece[cursors]]
            cursors = cursors[~is_split[cursors]]
        return path


class PieceModel:
    """A unigram or BPE SentencePiece model. User-defined symbols are not supported.

    The model file is read by the process that creates the instance. The ``sentencepiece`` package is used only to
    parse the model and normalise text, not to segment or decode it.
    """

    def __init__(self, model_file: str):
        self._definition = Path(model_file).read_bytes()

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    @cached_property
    def _vocabulary(self) -> _Vocabulary:
        return _Vocabulary(self._processor)

    @cached_property
    def _splits_at_spaces(self) -> bool:
        return not any(
            SPACE in piece.lstrip(SPACE) for piece in self._vocabulary.spellings
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The decoded bytes for each token id."""
        surfaces = [
            piece.replace(SPACE, " ").encode()
            for piece in self._vocabulary.spellings[:-1]
        ]
        for byte, piece_id in enumerate(self._processor.piece_to_id(BYTE_PIECES)):
            surfaces[piece_id] = bytes([byte])
        surfaces[self._processor.unk_id()] = " ⁇ ".encode()
        return pa.array(surfaces, pa.large_binary())

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode each word as a list of token ids.

        Out-of-vocabulary (OOV) characters use byte fallback if the model supports it. Otherwise, each run of them
        becomes a single unknown token.
        """
        vocabulary = self._vocabulary
        unk_id = self._processor.unk_id()
        code_points = _to_code_points("\0".join(["", *words.to_pylist(), ""]))
        separators = counts_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        is_oov = ~np.isin(
            code_points, vocabulary.points[vocabulary.lengths == 1, 0]
        ) | (code_points == 0)
        path = vocabulary.best_paths(code_points * ~is_oov)
        is_oov[separators] = False

        counts = (path >= 0).astype(np.int64)
        byte_ids = np.array(self._processor.piece_to_id(BYTE_PIECES))
        if byte_ids[0] == unk_id:
            counts[1:] += is_oov[1:] & ~is_oov[:-1]
            fallback = unk_id
        else:
            counts[is_oov] = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], code_points[is_oov], side="right"
            )
            fallback = byte_ids[
                np.frombuffer(
                    code_points[is_oov].tobytes().decode("utf-32-le").encode(), np.uint8
                )
            ]
        ids = np.repeat(path, counts)
        ids[ids < 0] = fallback
        return pa.LargeListArray.from_arrays(counts_to_offsets(counts)[separators], ids)

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        normalised = self._processor.normalize(
            [text.decode(errors="replace") for text in as_bytes(texts)]
        )
        data, offsets = flatten_bytes(pa.array(normalised, pa.large_string()))
        word_offsets = offsets
        if self._splits_at_spaces:
            first, second, third = SPACE.encode()
            spaces = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            word_offsets = np.sort(
                np.append(offsets, spaces[np.diff(spaces, prepend=-4) > 3])
            )
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        distinct = words.dictionary.cast(pa.large_string())
        chunks = (
            distinct.slice(start, WORDS_PER_LATTICE)
            for start in range(0, len(distinct), WORDS_PER_LATTICE)
        )
        ids_by_word = pa.concat_arrays(list(map(self._encode_words, chunks))).take(
            words.indices
        )
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
            ids_by_word.values,
        )

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        unk_id = self._processor.unk_id()
        row_offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        flat_ids = ids.flatten().fill_null(unk_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, unk_id
        )
        data, offsets = flatten_bytes(self._surfaces.take(flat_ids))
        # The dummy prefix space added during encoding is at the start of each text's first non-empty piece.
        leading_ids = np.append(flat_ids, unk_id)[
            np.searchsorted(offsets, offsets[row_offsets[:-1]], side="right") - 1
        ]
        has_dummy_prefix = self._processor.normalize("a").startswith(SPACE)
        texts = [
            text[
                has_dummy_prefix
                and self._vocabulary.spellings[piece_id].startswith(SPACE) :
            ].decode(errors="replace")
            for text, piece_id in zip(
                unflatten_bytes(data, offsets[row_offsets]).to_pylist(), leading_ids
            )
        ]
        return pa.array(texts, pa.string())

    def _round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode_batch(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(self.decode_batch(ids), texts)], ["ids", "lossless"]
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each row independently to token ids, including duplicates. Null or empty text yields an empty array."""
        return make_text_udf(self.encode_batch, "array<int>", BATCH_BYTES)(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text.

        A null or empty array yields an empty string. Null or out-of-range ids decode as the unknown token.
        """
        return arrow_udf(lambda batch: self.decode_batch(batch), "string")(ids)

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and a ``lossless`` flag that is true if they decode to the original text."""
        return make_text_udf(
            self._round_trip, "struct<ids array<int>, lossless boolean>", BATCH_BYTES
        )(text)
