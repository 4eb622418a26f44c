"""Viterbi decoding of the SentencePiece segmentation lattice in the max-plus semiring.

For a unigram model, a path's weight is the sum of its piece scores. Byte-pair encoding (BPE) uses the same solver:
its result is the unique path on which every adjacent pair of pieces encodes to itself in isolation
(Berglund and van der Merwe, 2023). A BPE edge therefore has weight 0 for a valid pair and minus infinity otherwise.

Decoding is vectorised across strings, one character per step. A plain space represents ``SPACE_MARK`` throughout.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"
NO_PIECE = -1
WORD_END = re.compile("[^ ](?= )")

# Sentinels outside the Unicode range, for end of string and out-of-vocabulary characters.
_END, _UNKNOWN = 0x110000, 0x110001
_CHARACTER_BITS = 21
_UNKNOWN_PENALTY = 10
_CACHED_PAIRS = 4_194_301


@dataclass(frozen=True)
class Vocabulary:
    """The ``ids`` and ``scores`` of a model's non-special pieces. If ``by_merges`` is set, scores rank BPE merges."""

    ids: dict[str, int]
    scores: dict[str, float]
    unknown_id: int
    byte_ids: list[int]
    by_merges: bool

    def __post_init__(self) -> None:
        if any(WORD_END.search(piece) for piece in self.ids):
            raise ValueError(
                "models with pieces that span several words are not supported"
            )

    @classmethod
    def of(cls, model: SentencePieceProcessor) -> "Vocabulary":
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        ids = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
        byte_ids = sorted(
            filter(model.is_byte, range(len(model))), key=model.id_to_piece
        )
        # BPE models store integer ranks, whereas unigram models store log-probabilities.
        return cls(
            ids,
            scores,
            model.unk_id(),
            byte_ids,
            all(score.is_integer() for score in scores.values()),
        )

    @cached_property
    def longest(self) -> int:
        """The maximum piece length, in characters."""
        return max(map(len, self.ids))


@dataclass(frozen=True)
class ViterbiPaths:
    """The ``weight`` and ``last`` piece of the best path ending at each position in a batch of strings."""

    origins: np.ndarray
    ends: np.ndarray
    characters: np.ndarray
    weight: np.ndarray
    last: np.ndarray


class Lattice:
    """A per-task Viterbi solver for one vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        ids = list(vocabulary.ids.values())
        self._lengths = np.ones(max(*ids, vocabulary.unknown_id) + 1, np.int64)
        self._lengths[ids] = list(map(len, vocabulary.ids))
        self._scores = np.full(
            len(self._lengths), min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        )
        self._scores[ids] = [vocabulary.scores[piece] for piece in vocabulary.ids]
        self._has_piece = np.zeros(_END, bool)
        self._has_piece[[ord(piece) for piece in vocabulary.ids if len(piece) == 1]] = (
            True
        )
        self._merges = _BpePairValidator(vocabulary) if vocabulary.by_merges else None

        # Build a trie in which transition i, keyed by (node, character), leads to node i + 1.
        transitions = {_UNKNOWN: 1}
        terminals = {1: vocabulary.unknown_id}
        for piece, piece_id in vocabulary.ids.items():
            node = 0
            for character in piece:
                node = transitions.setdefault(
                    node << _CHARACTER_BITS | ord(character), len(transitions) + 1
                )
            terminals[node] = piece_id
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.array(
            [terminals.get(node, NO_PIECE) for node in range(len(transitions) + 1)]
        )

    def forward(
        self,
        strings: Sequence[str],
        previous: Sequence[int] | int = NO_PIECE,
        limits: Sequence[int] | None = None,
    ) -> ViterbiPaths:
        """Run the Viterbi forward pass from each string's ``previous`` piece. Pieces must start before ``limits``."""
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        ends = np.cumsum(lengths + 1) - 1
        origins = ends - lengths
        characters = np.frombuffer(
            ("\0".join(strings) + "\0").encode("utf-32-le"), np.int32
        )
        symbols = np.where(self._has_piece[characters], characters, _UNKNOWN)
        symbols[ends] = _END
        weight = np.full(len(symbols), -np.inf)
        last_piece = np.full(len(symbols), NO_PIECE)
        weight[origins], last_piece[origins] = 0, previous

        cursor = origins
        stop = ends if limits is None else origins + limits
        start = pos = node = np.empty(0, np.int64)
        while len(cursor) or len(node):
            cursor, stop = cursor[cursor < stop], stop[cursor < stop]
            reachable = cursor[weight[cursor] > -np.inf]
            start, pos, node = (
                np.concatenate(parts)
                for parts in (
                    (reachable, start),
                    (reachable, pos),
                    (0 * reachable, node),
                )
            )
            node = self._steps.get_indexer(node << _CHARACTER_BITS | symbols[pos]) + 1
            active = np.flatnonzero(node)
            start, pos, node, cursor = (
                start[active],
                pos[active] + 1,
                node[active],
                cursor + 1,
            )

            matched = np.flatnonzero(self._piece_at[node] != NO_PIECE)
            piece = self._piece_at[node[matched]]
            source = start[matched]
            target = pos[matched]
            edge_weight = (
                self._merges.weights(last_piece[source], piece)
                if self._merges
                else self._scores[piece]
            )
            np.maximum.at(weight, target, weight[source] + edge_weight)
            is_best = weight[source] + edge_weight == weight[target]
            last_piece[target[is_best]] = piece[is_best]
        return ViterbiPaths(origins, ends, characters, weight, last_piece)

    def encode(self, strings: Sequence[str]) -> pa.ListArray:
        """Return the ids on each string's best path. Unknown characters use byte fallback if the model supports it."""
        paths = self.forward(strings)
        on_path = np.zeros(len(paths.last), bool)
        pos, origin = paths.ends, paths.origins
        while len(pos):
            pos, origin = pos[pos > origin], origin[pos > origin]
            on_path[pos] = True
            pos = pos - self._lengths[paths.last[pos]]
        piece_ends = np.flatnonzero(on_path)
        ids = paths.last[piece_ends]

        if self.vocabulary.byte_ids:
            is_unknown = ids == self.vocabulary.unknown_id
            utf8_bytes = [
                chr(code).encode()
                for code in paths.characters[piece_ends[is_unknown] - 1].tolist()
            ]
            repeats = np.ones(len(ids), np.int64)
            repeats[is_unknown] = list(map(len, utf8_bytes))
            ids, piece_ends, is_unknown = (
                np.repeat(values, repeats) for values in (ids, piece_ends, is_unknown)
            )
            ids[is_unknown] = np.take(
                self.vocabulary.byte_ids, np.frombuffer(b"".join(utf8_bytes), np.uint8)
            )
        offsets = np.append(np.searchsorted(piece_ends, paths.origins), len(ids))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))


class _BpePairValidator:
    """Checks whether one BPE piece can follow another, memoising the results in a fixed-size cache."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._scores = vocabulary.scores
        self._pieces = {piece_id: piece for piece, piece_id in vocabulary.ids.items()}
        self._histories: dict[int, list[tuple[float, str, str]]] = {}
        self._pairs = np.full(_CACHED_PAIRS, -1)
        self._answers = np.zeros(_CACHED_PAIRS, bool)

    def weights(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left - NO_PIECE) << 32 | right
        slots = pairs % _CACHED_PAIRS
        is_valid = self._answers[slots]
        is_cache_miss = self._pairs[slots] != pairs
        if is_cache_miss.any():
            new_pairs, inverse_idx = np.unique(
                pairs[is_cache_miss], return_inverse=True
            )
            results = np.array(
                [
                    self._fit((pair >> 32) + NO_PIECE, pair & 0xFFFFFFFF)
                    for pair in new_pairs.tolist()
                ]
            )
            is_valid[is_cache_miss] = results[inverse_idx]
            slots, first_idx = np.unique(new_pairs % _CACHED_PAIRS, return_index=True)
            self._pairs[slots], self._answers[slots] = (
                new_pairs[first_idx],
                results[first_idx],
            )
        return np.where(is_valid, 0, -np.inf)

    def _fit(self, left: int, right: int) -> bool:
        """Replay both pieces' merges in priority order and reject the pair if a cross-boundary merge applies first."""
        if right not in self._pieces:
            return True
        right_history = self._history(right)
        if not right_history or left not in self._pieces:
            return bool(right_history)
        left_history, i, j = self._history(left), 0, 0
        while left_history:
            (left_score, _, left_end), (right_score, right_start, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._scores.get(left_end + right_start, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                break
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)
        return False

    def _history(self, piece_id: int) -> list[tuple[float, str, str]]:
        """Return a piece's merge states as (next merge score, first symbol, last symbol); empty if unreachable."""
        if piece_id not in self._histories:
            symbols, states = list(self._pieces[piece_id]), []
            while True:
                merge_scores = [
                    self._scores.get(left + right, -math.inf)
                    for left, right in zip(symbols, symbols[1:], strict=False)
                ]
                best_score = max(merge_scores, default=-math.inf)
                states.append((best_score, symbols[0], symbols[-1]))
                if best_score == -math.inf:
                    break
                pos = merge_scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._histories[piece_id] = states if len(symbols) == 1 else []
        return self._histories[piece_id]
