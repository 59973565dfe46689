"""Vectorized marginalization over all segmentations of words into vocabulary pieces.

Under a unigram model (Kudo, 2018), a segmentation's probability is the product of its piece probabilities,
and a word's probability is the sum over its segmentations. To avoid underflow on long words, the forward
pass stores the ratio of each prefix's probability to that of the prefix one byte shorter.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passagework.llm.batches import slice_by_bytes

_NOWHERE, _ROOT = 0, 1
# Words are scored in batches of this many bytes so that the lattice fits in the CPU cache.
_LATTICE_BYTES = 1 << 19


@dataclass(frozen=True)
class Vocabulary:
    """A trie of vocabulary pieces, keyed by their bytes in reverse order. Every single byte is also a piece.

    Probabilities and counts are indexed by trie node.
    """

    parents: np.ndarray
    last_bytes: np.ndarray
    is_piece: np.ndarray

    @classmethod
    def of(cls, pieces: Iterable[str]) -> "Vocabulary":
        """Build the trie from the given pieces and all 256 single bytes."""
        edges, terminal_nodes = {}, []
        for piece in sorted(
            {piece.encode() for piece in pieces if piece}
            | {bytes([byte]) for byte in range(256)}
        ):
            node = _ROOT
            for byte in reversed(piece):
                node = edges.setdefault((node, byte), len(edges) + 2)
            terminal_nodes.append(node)
        parents, last_bytes = zip(*edges)
        is_piece = np.isin(np.arange(len(edges) + 2), terminal_nodes)
        return cls(
            np.array(parents, np.min_scalar_type(len(is_piece))),
            np.array(last_bytes, np.uint8),
            is_piece,
        )


class _Arcs(NamedTuple):
    """Lattice arcs with the same length and end position, weighted by their contribution to that position's ratio."""

    words: np.ndarray
    nodes: np.ndarray
    weights: np.ndarray


class Lattice:
    """Scores words using a matrix of piece probabilities with one row per trie node and one column per model."""

    def __init__(self, vocabulary: Vocabulary):
        num_nodes = len(vocabulary.is_piece)
        self._step = np.full((num_nodes, 256), _NOWHERE, vocabulary.parents.dtype)
        self._step[vocabulary.parents, vocabulary.last_bytes] = np.arange(2, num_nodes)

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Return the log-probability of each word under each model, marginalized over all segmentations."""
        result = np.zeros((len(words), probabilities.shape[1]))
        for word_indices, byte_columns in _batch_by_position(words):
            log_probs = np.zeros((len(word_indices), probabilities.shape[1]))
            for ratios, _ in self._forward(byte_columns, probabilities):
                log_probs[: len(ratios)] += np.log(ratios)
            result[word_indices] = log_probs
        return result

    def expected_counts(
        self, words: pa.Array, word_counts: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts under one model by propagating word counts backward through the lattice."""
        piece_counts = np.zeros(len(probabilities))
        for word_indices, byte_columns in _batch_by_position(words):
            forward = list(self._forward(byte_columns, probabilities[:, None]))
            boundary_counts = np.zeros((len(byte_columns) + 1, len(word_indices)))
            lengths = sum(
                np.arange(len(word_indices)) < len(column) for column in byte_columns
            )
            boundary_counts[lengths, np.arange(len(word_indices))] = word_counts[
                word_indices
            ]
            for end in range(len(byte_columns), 0, -1):
                ratios, arcs_by_length = forward[end - 1]
                for length, arcs in enumerate(arcs_by_length, 1):
                    arc_counts = (
                        boundary_counts[end, arcs.words]
                        * arcs.weights[:, 0]
                        / ratios[arcs.words, 0]
                    )
                    boundary_counts[end - length, arcs.words] += arc_counts
                    np.add.at(piece_counts, arcs.nodes, arc_counts)
        return piece_counts

    def _forward(
        self, byte_columns: list[np.ndarray], probabilities: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[_Arcs]]]:
        """For each byte position, yield the prefix ratios of words that long and the arcs ending there, by length."""
        previous_ratios = []
        for end, column in enumerate(byte_columns):
            word_indices = np.arange(len(column))
            nodes = self._step[_ROOT, column]
            arcs_by_length = [
                _Arcs(word_indices, nodes, probabilities.take(nodes, axis=0))
            ]
            ratios = arcs_by_length[0].weights.copy()
            ratio_product = np.ones_like(ratios)
            for start in range(end - 1, -1, -1):
                nodes = self._step[nodes, byte_columns[start].take(word_indices)]
                if not len(active := np.flatnonzero(nodes != _NOWHERE)):
                    break
                word_indices = word_indices.take(active)
                nodes = nodes.take(active)
                ratio_product = ratio_product.take(active, axis=0) * previous_ratios[
                    start
                ].take(word_indices, axis=0)
                arcs_by_length.append(
                    _Arcs(
                        word_indices,
                        nodes,
                        probabilities.take(nodes, axis=0) / ratio_product,
                    )
                )
                ratios[word_indices] = (
                    ratios.take(word_indices, axis=0) + arcs_by_length[-1].weights
                )
            previous_ratios.append(ratios)
            yield ratios, arcs_by_length


def _batch_by_position(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield batches of words, longest first, as `(indices into words, byte columns)`.

    Column i holds byte i of every word in the batch that is long enough to have one.
    """
    order = np.argsort(-pc.binary_length(words).to_numpy(), kind="stable")
    words = words.cast(pa.string()).take(order)
    _, offsets, data = words.buffers()
    bounds, data = np.frombuffer(offsets, np.int32, len(words) + 1), np.frombuffer(
        data, np.uint8
    )
    for row_slice in slice_by_bytes(words, _LATTICE_BYTES):
        starts, lengths = bounds[row_slice], bounds[1:][row_slice] - bounds[row_slice]
        words_per_position = np.searchsorted(-lengths, -np.arange(lengths[0]))
        yield order[row_slice], [
            data.take(starts[:count] + position)
            for position, count in enumerate(words_per_position)
        ]
