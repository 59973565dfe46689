"""Compute MinHash signatures of word shingles and verify LSH candidate pairs within a single task.

Verification follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Signatures are compared in
batches, and a pair is pruned as soon as the posterior probability that it meets the threshold falls
below a configured bound. The remaining pairs are verified against their full shingle sets.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passagework.llm.batches import between, hash_strings, split_words

# A signature stores 16 bits of each MinHash value.
HASH_BYTES = 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters that define near duplicates and control recall.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text's shingle set holds
    its distinct n-grams of `shingle_words` words. A shorter text is a single shingle, and a text
    with no words has an empty set. Two texts are near duplicates if their sets are non-empty and
    have a Jaccard similarity of at least `threshold`.

    There are no false positives. A pair exactly at the threshold shares no band with probability
    `(1 - threshold ** band_rows) ** bands`, 3e-6 by default. A candidate is pruned once its posterior
    probability of being a near duplicate, under a uniform prior, falls below `miss_probability`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    batch_hashes: int = 32
    miss_probability: float = 1e-6

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows, self.batch_hashes)
            < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and all counts be at least 1"
            )

    @property
    def hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.bands * self.band_rows

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle set size and MinHash signature of each text."""
        words = split_words(pc.ascii_lower(texts))
        word_hashes = hash_strings(words.distinct)[words.codes]
        multipliers = (
            np.random.default_rng(0).integers(
                1 << 32, size=(self.hashes, 1), dtype=np.uint32
            )
            | 1
        )
        sizes = np.zeros(len(texts), np.int64)
        min_hashes = np.full((len(texts), self.hashes), 0xFFFFFFFF, np.uint32)
        for i, word_slice in enumerate(between(words.bounds)):
            shingles = self._shingle_hashes(word_hashes[word_slice])
            sizes[i], seeds = len(shingles), (shingles >> 32).astype(np.uint32) | 1
            for offset in range(0, len(seeds), _SHINGLE_BATCH_SIZE):
                batch_min = (
                    multipliers * seeds[offset : offset + _SHINGLE_BATCH_SIZE]
                ).min(axis=1)
                np.minimum(min_hashes[i], batch_min, out=min_hashes[i])
        return sizes, (min_hashes >> 1).astype(np.uint16)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the full shingle set of a UTF-8 text."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def checkpoints(self) -> list[tuple[slice, int]]:
        """Return each batch of hashes with the minimum cumulative matches a pair needs to avoid pruning."""
        batches = between([*range(0, self.hashes, self.batch_hashes), self.hashes])
        return [(batch, self._fewest_matches(batch.stop)) for batch in batches]

    def _fewest_matches(self, num_compared: int) -> int:
        # After m matches in n hashes, P(similarity >= t) equals P(Binomial(n + 1, t) <= m).
        n, t = num_compared + 1, self.threshold
        posteriors = accumulate(
            math.comb(n, m) * t**m * (1 - t) ** (n - m) for m in range(num_compared)
        )
        return sum(posterior < self.miss_probability for posterior in posteriors)

    def _shingle_hashes(self, word_hashes: np.ndarray) -> np.ndarray:
        if not len(word_hashes):
            return word_hashes
        shingle_size = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - shingle_size + 1]
        for offset in range(1, shingle_size):
            hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER + word_hashes[
                offset : offset + len(hashes)
            ]
        hashes = np.sort(hashes)
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]


class Tile(NamedTuple):
    """The texts compared by one task. Texts with equal `labels` are already in the same connected component.

    If `bands` is set, the texts share an LSH bucket in that band. A pair is then tested only if this
    is the first band they share and their `homes` differ, since texts with the same `homes` value
    have already been compared.
    """

    labels: np.ndarray
    sizes: np.ndarray
    signatures: np.ndarray
    texts: Sequence[pa.Scalar]
    bands: np.ndarray | None = None
    homes: np.ndarray | None = None


class CandidateVerifier:
    """Finds near-duplicate pairs within tiles."""

    def __init__(self, minhash: MinHash):
        self.minhash = minhash
        self.checkpoints = minhash.checkpoints()
        self.least, self.of = (
            Fraction(minhash.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self.mixers = np.random.default_rng(0).integers(
            1 << 64, size=minhash.band_rows, dtype=np.uint64
        )

    def relabel(self, tile: Tile) -> np.ndarray:
        """Assign each text the minimum label in its connected component. Already connected pairs are skipped."""
        labels = tile.labels.copy()
        shingle_sets = _ShingleSets(tile.texts, self.minhash)
        band_keys = (
            tile.signatures.reshape(len(labels), self.minhash.bands, -1) @ self.mixers
        )
        for i in range(len(labels) - 1):
            candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            if len(candidates) and len(
                candidates := self.survivors(
                    tile, i, self._banded(tile, band_keys, i, candidates)
                )
            ):
                overlaps = shingle_sets.overlaps(i, candidates)
                duplicates = candidates[
                    self.of * overlaps
                    >= self.least * (tile.sizes[i] + tile.sizes[candidates] - overlaps)
                ]
                if len(duplicates):
                    merged_labels = np.append(labels[duplicates], labels[i])
                    labels[np.isin(labels, merged_labels)] = merged_labels.min()
        return labels

    def survivors(self, tile: Tile, text: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass every BayesLSH pruning checkpoint against the text at index `text`."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in self.checkpoints:
            if not len(candidates):
                break
            matches += (
                tile.signatures[candidates, batch] == tile.signatures[text, batch]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def _banded(
        self, tile: Tile, band_keys: np.ndarray, text: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that this tile is responsible for and that pass the Jaccard size filter."""
        text_size = tile.sizes[text]
        sizes = tile.sizes[candidates]
        candidates = candidates[
            self.of * np.minimum(text_size, sizes)
            >= self.least * np.maximum(text_size, sizes)
        ]
        if tile.bands is None:
            return candidates[(band_keys[candidates] == band_keys[text]).any(axis=1)]
        candidates = candidates[tile.homes[candidates] != tile.homes[text]]
        earlier_bands = slice(tile.bands[text])
        return candidates[
            (
                band_keys[candidates, earlier_bands] != band_keys[text, earlier_bands]
            ).all(axis=1)
        ]


class _ShingleSets(dict):
    """A lazy cache of a tile's full shingle sets, with each distinct shingle encoded as an integer id."""

    def __init__(self, texts: Sequence[pa.Scalar], minhash: MinHash):
        self.texts = texts
        self.minhash = minhash
        self.numbers = defaultdict(count().__next__)

    def __missing__(self, text: int) -> np.ndarray:
        shingles = self.minhash.shingles(self.texts[text].as_buffer().to_pybytes())
        return self.setdefault(
            text,
            np.fromiter(
                map(self.numbers.__getitem__, shingles), np.intp, len(shingles)
            ),
        )

    def overlaps(self, text: int, candidates: np.ndarray) -> np.ndarray:
        """Count the shingles that the text at index `text` shares with each candidate."""
        shingle_ids = self[text]
        candidate_sets = [self[candidate] for candidate in candidates.tolist()]
        in_text = np.zeros(len(self.numbers), bool)
        in_text[shingle_ids] = True
        offsets = [0, *accumulate(map(len, candidate_sets[:-1]))]
        return np.add.reduceat(
            in_text.take(np.concatenate(candidate_sets)), offsets, dtype=np.int64
        )
