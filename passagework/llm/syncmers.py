"""Document fingerprints made of closed syncmers (Edgar, 2021).

A k-mer is a run of k code points. It is a closed syncmer if, of all its runs of s code points, the
first or the last has the least hash. That depends on the k-mer alone, so a passage has the same
anchors in every text that holds it, and no k - s consecutive positions are without one. A
fingerprint lists the position and hash of each anchor; two are compared by lining those up.
"""

import base64
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_OUT_OF_BOUNDS_HASH = np.uint32(0xFFFFFFFF)
# In a fingerprint, an anchor is its distance from the one before and its hash.
_ANCHOR_DTYPE = np.dtype([("gap", "u1"), ("hash", "<u4")])


class Anchors(NamedTuple):
    """Where each chosen k-mer starts, in rising order, and its hash."""

    positions: np.ndarray
    hashes: np.ndarray


@dataclass(frozen=True)
class Syncmers:
    """Column functions that make and compare fingerprints. About 2 in k - s + 1 positions are anchors.

    K-mers may reach over either end of a text as long as s code points lie within it, so short
    texts have anchors too. A text under s code points, the empty one included, is one anchor as a
    whole. A null text is empty; a null fingerprint gives null. Equal texts have equal fingerprints.
    """

    k: int = 40
    s: int = 6

    def __post_init__(self):
        if not 0 < self.s < self.k <= self.s + 255:
            raise ValueError("s must be at least 1, and k from 1 to 255 more than s")

    def fingerprint(self, text: Column) -> Column:
        """The anchors of the whole text, as a Base64 string."""
        return _apply_arrow_udf(self._pack, "string", coalesce(text, lit("")))

    def likeness(self, one: Column, other: Column) -> Column:
        """The share of two fingerprints' anchors that line up, from 0 to 1."""

        def share(*fingerprints: str) -> float:
            left, right = map(self._unpack, fingerprints)
            return (
                2
                * len(_align_anchors(left, right)[0])
                / (len(left.hashes) + len(right.hashes))
            )

        return _apply_arrow_udf(share, "double", one, other)

    def shared_passages(self, one: Column, other: Column) -> Column:
        """The stretches that unbroken runs of lined-up anchors cover: `start`, `other_start` and `length`.

        They count code points from 0. A stretch at the end of both texts may reach up to k - s beyond it.
        """

        def passages(*fingerprints: str) -> list[tuple[int, int, int]]:
            left, right = map(self._unpack, fingerprints)
            at, shifts = _align_anchors(left, right)
            if not len(at):
                return []
            ends = np.flatnonzero((np.diff(at) != 1) | (np.diff(shifts) != 0))
            first = np.append(0, ends + 1)
            last = np.append(ends, len(at) - 1)
            starts = np.maximum(left.positions[at[first]], 0)
            lengths = left.positions[at[last]] + self.k - starts
            return list(
                zip(
                    starts.tolist(), (starts + shifts[first]).tolist(), lengths.tolist()
                )
            )

        return _apply_arrow_udf(
            passages,
            "array<struct<start: int, other_start: int, length: int>>",
            one,
            other,
        )

    def anchors(self, text: str) -> Anchors:
        """The closed syncmers of one text."""
        margin = self.k - self.s
        if len(text) < self.s:
            return Anchors(
                np.array([-margin]),
                np.array([xxhash.xxh32_intdigest(text.encode())], np.uint32),
            )
        inner = np.full(len(text) - self.s + 1 + 2 * margin, _OUT_OF_BOUNDS_HASH)
        inner[margin:-margin] = hash_smers(text, self.s)
        least = _window_minima(inner, margin + 1)
        chosen = np.flatnonzero(np.minimum(inner[:-margin], inner[margin:]) == least)
        # These runs of s cover the k-mer.
        parts = inner.take(chosen[:, None] + [*range(0, margin, self.s), margin])
        return Anchors(
            chosen - margin,
            parts
            @ np.cumprod(np.full(parts.shape[1], _HASH_MULTIPLIER), dtype=np.uint32),
        )

    def _pack(self, text: str) -> str:
        positions, hashes = self.anchors(text)
        stored = np.empty(len(hashes), _ANCHOR_DTYPE)
        stored["gap"][0], stored["gap"][1:] = (
            positions[0] + self.k - self.s,
            positions[1:] - positions[:-1],
        )
        stored["hash"] = hashes
        return base64.b64encode(stored.tobytes()).decode()

    def _unpack(self, fingerprint: str) -> Anchors:
        stored = np.frombuffer(base64.b64decode(fingerprint), _ANCHOR_DTYPE)
        return Anchors(
            stored["gap"].cumsum(dtype=np.int64) - (self.k - self.s), stored["hash"]
        )


def hash_smers(text: str, s: int) -> np.ndarray:
    """A 31-bit hash of every run of `s` code points."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    hashes = np.zeros(len(points) - s + 1, np.uint32)
    for at in range(s):
        hashes += points[at : at + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return (hashes ^ hashes >> 15) * _HASH_MULTIPLIER >> 1


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _align_anchors(left: Anchors, right: Anchors) -> tuple[np.ndarray, np.ndarray]:
    """Which anchors of `left` line up with one of `right`, and how much later that one stands.

    The n-th anchor with some hash is paired with the n-th such on the other side. A pair lines up if
    it has not moved, or has moved as far as a neighbouring pair; chance matches do neither.
    """
    (own, own_at), (others, others_at) = _sort_by_hash(left), _sort_by_hash(right)
    partners = others.searchsorted(own) + np.arange(len(own)) - own.searchsorted(own)
    paired = np.flatnonzero(
        (others.take(partners, mode="clip") == own) & (partners < len(others))
    )
    paired = paired[own_at[paired].argsort()]
    at = own_at[paired]
    shifts = right.positions[others_at[partners[paired]]] - left.positions[at]
    confirmed = shifts == 0
    as_next = shifts[1:] == shifts[:-1]
    confirmed[1:] |= as_next
    confirmed[:-1] |= as_next
    return at[confirmed], shifts[confirmed]


def _sort_by_hash(anchors: Anchors) -> tuple[np.ndarray, np.ndarray]:
    """The hashes in sorted order, and which anchor each belongs to; equal ones stay in text order."""
    keys = anchors.hashes.astype(np.int64) << 31 | np.arange(len(anchors.hashes))
    keys.sort()
    return keys >> 31, keys & (1 << 31) - 1


def _apply_arrow_udf(function, returns: str, *columns: Column) -> Column:
    """A plain Arrow UDF, so that several in one projection share a Python worker; it is never evaluated twice."""
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def on_rows(*arrays: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*arrays))
        return pa.array(
            (None if None in row else function(*row) for row in rows), arrow_type
        )

    return arrow_udf(on_rows, returns).asNondeterministic()(*columns)
