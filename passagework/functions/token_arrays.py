"""Tokens of many texts at once, inside a task. Array operations do this several times faster than a regex."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_FIXED_WIDTH_ENCODING = "utf-32-le"


class Tokens(NamedTuple):
    """Token `i` is `distinct[which[i]]`, and stands in the text numbered `row[i]`."""

    distinct: list[str]
    which: np.ndarray
    row: np.ndarray


class Tokenizer:
    """Finds the maximal runs of Unicode letters and numbers. Make one per task."""

    def __init__(self):
        self._in_token = np.strings.isalnum(
            np.arange(0x110000, dtype="<u4").view("<U1")
        )

    def counts(self, texts: Sequence[str]) -> np.ndarray:
        """The number of tokens in each text."""
        return self._scan(texts)[-1]

    def lower_case_tokens(self, texts: Sequence[str]) -> Tokens:
        """The tokens of the lower-cased texts."""
        codes, inside, counts = self._scan([text.lower() for text in texts])
        spaced = (
            np.where(inside, codes, ord(" ")).tobytes().decode(_FIXED_WIDTH_ENCODING)
        )
        # The text starts and ends with a space, so the first and last pieces are empty.
        pieces = pc.ascii_split_whitespace(
            pa.array([spaced], pa.large_string())
        ).flatten()
        encoded = pieces.slice(1, counts.sum()).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return Tokens(
            distinct,
            encoded.indices.to_numpy(),
            np.repeat(np.arange(len(texts)), counts),
        )

    def _scan(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The code points of the joined texts, which of them lie in a token, and the tokens per text."""
        codes = np.frombuffer(
            " ".join(["", *texts, ""]).encode(_FIXED_WIDTH_ENCODING), "<u4"
        )
        inside = self._in_token.take(codes)
        starts = (inside[1:] > inside[:-1]).nonzero()[0]
        before = starts.searchsorted(np.cumsum([0, *(len(text) + 1 for text in texts)]))
        return codes, inside, before[1:] - before[:-1]
