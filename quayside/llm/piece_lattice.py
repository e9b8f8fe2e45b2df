"""Subword segmentation lattice with Viterbi and n-best decoding.

A forward Viterbi pass computes the exact score of the best path to each node. A backward A* search
then uses those scores as its heuristic to enumerate complete paths in score order (Soong and Huang,
1991; Nagata, 1994). Scores are integers, so ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pandas as pd

from quayside.llm.words import sizes_to_offsets

_CODE_POINT_BITS = 21
_NO_CHARACTER = (1 << _CODE_POINT_BITS) - 1
_NO_PIECE = -1
INFINITE_COST = 1 << 60


class Vocabulary:
    """A trie that maps reversed subword pieces to their ids, with a score for each id."""

    def __init__(
        self, piece_to_id: Mapping[str, int], scores: Sequence[int], unknown_id: int
    ):
        transitions: dict[int, int] = {}
        piece_by_state = [_NO_PIECE]
        for piece, piece_id in piece_to_id.items():
            state = 0
            for char in reversed(piece):
                state = transitions.setdefault(
                    state << _CODE_POINT_BITS | ord(char), len(piece_by_state)
                )
                if state == len(piece_by_state):
                    piece_by_state.append(_NO_PIECE)
            piece_by_state[state] = piece_id
        self._steps = pd.Index(np.array(list(transitions), np.int64))
        self._piece_at = np.array(piece_by_state, np.int32)
        self.scores = np.array([*scores, -INFINITE_COST], np.int64)
        self.unknown_id = unknown_id

    def pieces_ending(self, code_points: np.ndarray) -> np.ndarray:
        """Return a matrix where ``[n, i]`` is the id of the length ``n + 1`` piece ending at ``i``."""
        rows = []
        ends = np.flatnonzero(code_points != _NO_CHARACTER)
        states = np.zeros(len(ends), np.int64)
        while not rows or len(ends):
            keys = states << _CODE_POINT_BITS | code_points[ends - len(rows)]
            states = self._steps.get_indexer(keys) + 1
            ends = ends[states > 0]
            states = states[states > 0]
            rows.append(np.full(len(code_points), _NO_PIECE, np.int32))
            rows[-1][ends] = self._piece_at[states]
        rows[0][rows[0] == _NO_PIECE] = self.unknown_id
        return np.stack(rows)


class Lattice:
    """Lattices for a batch of words, with one node before each word and one after each character.

    Paths encode an out-of-vocabulary character as the bitwise complement (``~``) of its code point.
    """

    def __init__(self, vocabulary: Vocabulary, words: Sequence[str]):
        self._vocabulary = vocabulary
        lengths = np.array([len(word) for word in words], np.int64)
        self._starts = sizes_to_offsets(lengths + 1)[:-1]
        self._ends = self._starts + lengths
        utf32_bytes = "".join(f" {word}" for word in words).encode("utf-32-le")
        self._characters = np.frombuffer(utf32_bytes, "<i4").copy()
        self._characters[self._starts] = _NO_CHARACTER
        self._edges = vocabulary.pieces_ending(self._characters)

        self._forward = np.zeros(len(self._characters), np.int64)
        self._step = np.zeros(len(self._characters), np.int32)
        self._depth = np.zeros(len(self._characters), np.int32)
        margins = np.full(len(self._characters), INFINITE_COST)
        nodes, ends = self._starts, self._ends
        for position in range(1, lengths.max(initial=0) + 1):
            nodes, ends = nodes[nodes < ends] + 1, ends[nodes < ends]
            self._relax(nodes, min(position, len(self._edges)), margins)

        #: The score of each word's best path, and its margin over the second-best path.
        self.scores, self.margins = self._forward[self._ends], margins[self._ends]

    def best_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's best path as offsets and a flat array of piece ids."""
        offsets = sizes_to_offsets(self._depth[self._ends])
        path = np.empty(offsets[-1], np.int32)
        nodes, positions = self._ends, offsets[1:]
        while (is_active := self._depth[nodes] > 0).any():
            nodes = nodes[is_active]
            positions = positions[is_active] - 1
            piece_ids = self._edges[self._step[nodes] - 1, nodes]
            is_unknown = piece_ids == self._vocabulary.unknown_id
            path[positions] = np.where(is_unknown, ~self._characters[nodes], piece_ids)
            nodes = nodes - self._step[nodes]
        return offsets, path

    def ranked_paths(
        self, word_indices: Sequence[int]
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the paths through a sequence of words, best first, as the score gap to the best
        path and the piece ids of each word.

        A hypothesis is a partial path from some node to the end. Its priority is its own score plus
        the node's forward score, which is exactly the score of its best completion. Ties are broken
        in LIFO order to avoid expanding paths that are never yielded.
        """
        starts = self._starts[word_indices].tolist()
        ends = self._ends[word_indices].tolist()
        tiebreaker = count(0, -1)
        heap = [
            (0, next(tiebreaker), len(word_indices) - 1, ends[-1] if ends else 0, None)
        ]
        while heap:
            gap, _, word_pos, node, tail = heappop(heap)
            if word_pos < 0:
                paths: list[list[int]] = [[] for _ in word_indices]
                while tail:
                    word_pos, piece_id, tail = tail
                    paths[word_pos].append(piece_id)
                yield gap, paths
                continue
            for piece_id, prev, score in self._arrivals(node):
                next_state = (
                    (word_pos, prev)
                    if prev > starts[word_pos]
                    else (word_pos - 1, ends[word_pos - 1])
                )
                next_gap = (
                    gap + self._forward.item(node) - self._forward.item(prev) - score
                )
                heappush(
                    heap,
                    (
                        next_gap,
                        next(tiebreaker),
                        *next_state,
                        (word_pos, piece_id, tail),
                    ),
                )

    def _arrivals(self, node: int) -> Iterator[tuple[int, int, int]]:
        """Yield the piece id, start node and score of each incoming edge of ``node``."""
        for length, piece_id in enumerate(self._edges[:, node].tolist(), 1):
            if piece_id != _NO_PIECE:
                is_unknown = piece_id == self._vocabulary.unknown_id
                output_id = ~self._characters.item(node) if is_unknown else piece_id
                yield output_id, node - length, self._vocabulary.scores.item(piece_id)

    def _relax(
        self, nodes: np.ndarray, max_piece_length: int, margins: np.ndarray
    ) -> None:
        """Run one Viterbi step at the same character position in every word that is long enough."""
        candidate_scores = self._forward[
            nodes - np.arange(1, max_piece_length + 1)[:, None]
        ]
        candidate_scores += self._vocabulary.scores[
            self._edges[:max_piece_length, nodes]
        ]
        best_index = candidate_scores.argmax(axis=0), np.arange(len(nodes))
        best_scores = candidate_scores[best_index]
        prev_nodes = nodes - best_index[0] - 1
        candidate_scores[best_index] = -INFINITE_COST
        self._forward[nodes] = best_scores
        self._step[nodes] = best_index[0] + 1
        self._depth[nodes] = self._depth[prev_nodes] + 1
        margins[nodes] = np.minimum(
            margins[prev_nodes], best_scores - candidate_scores.max(axis=0)
        )
