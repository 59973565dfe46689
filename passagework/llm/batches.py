"""Working on Arrow batches inside a task, in pieces of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# What a row counts besides its text, so that a stretch of empty texts is bounded too.
_ROW_BYTES = 64


class TokenizedTexts(NamedTuple):
    """The words of several texts: text `i` is `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Given a row of values for each distinct word, the sum over the words of each text."""
        count = len(self.bounds) - 1
        texts = np.repeat(np.arange(count), np.diff(self.bounds))
        return np.column_stack(
            [np.bincount(texts, column[self.codes], count) for column in values.T]
        ).astype(float)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split at ASCII white space; null has no words."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = lists.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    bounds = lists.offsets.to_numpy()
    blanks = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, blanks),
        bounds - np.searchsorted(blanks, bounds),
    )


def as_bytes(values: pa.Array) -> list[bytes]:
    """Strings or binary values as Python bytes."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(values)), np.uint64, len(values)
    )


def as_lists(values: np.ndarray, lengths: Iterable[int]) -> pa.ListArray:
    """Cut flat values into consecutive lists."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def between(bounds: Iterable[int]) -> Iterator[slice]:
    """The slices from each bound to the next."""
    return starmap(slice, pairwise(map(int, bounds)))


def slice_by_bytes(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Cut an array into stretches that hold at most `limit` bytes besides their first text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES)
    return slice_by_key(ends // limit)


def slice_by_key(keys: np.ndarray) -> Iterator[slice]:
    """The maximal runs of equal keys."""
    return between(
        [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)] if len(keys) else []
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by a non-null integer `key`, so that none ends inside a group."""
    held = []
    for batch in batches:
        keys = batch[key].to_numpy()
        continued = (
            np.searchsorted(keys, held[0][key][0].as_py(), "right") if held else 0
        )
        if continued:
            held.append(batch[:continued])
        if continued == len(keys):
            continue
        if held:
            yield pa.concat_batches(held)
        last = np.searchsorted(keys, keys[-1])
        if last > continued:
            yield batch[continued:last]
        held = [batch[last:]]
    if held:
        yield pa.concat_batches(held)
