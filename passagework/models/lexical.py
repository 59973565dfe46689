"""Bag-of-words models that require no weights or external service."""

import hashlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from passagework.functions.text import token_count, token_overlap
from passagework.functions.token_arrays import Tokenizer
from passagework.models.base import Embedder, PairScorer, TokenCounter


@dataclass(frozen=True)
class HashingEmbedder(Embedder):
    """Embeds texts using signed feature hashing of lowercased tokens (Weinberger et al., 2009).

    The first four bytes of a token's MD5 digest determine its feature index, and the fifth its sign.
    """

    dimension: int = 1024

    def open(self):
        tokenizer = Tokenizer()
        get_slot = _TokenSlotCache(self.dimension).__getitem__

        def embed(texts: list[str]) -> np.ndarray:
            tokens = tokenizer.lower_case_tokens(texts)
            slots = np.array(list(map(get_slot, tokens.distinct)), np.int64)[
                tokens.which
            ]
            vectors = np.zeros(len(texts) * self.dimension, np.float32)
            np.add.at(
                vectors,
                tokens.row * self.dimension + (slots >> 1),
                (1 - 2 * (slots & 1)).astype(np.float32),
            )
            return vectors.reshape(len(texts), self.dimension)

        return embed


class _TokenSlotCache(dict):
    """Bounded cache that maps each token to its slot: 2 * feature index, plus 1 if the sign is negative."""

    def __init__(self, dimension: int):
        self.dimension = dimension

    def __missing__(self, token: str) -> int:
        if len(self) >= 1 << 19:
            self.clear()
        digest = hashlib.md5(token.encode(), usedforsecurity=False).digest()
        self[token] = slot = (
            int.from_bytes(digest[:4], "big") % self.dimension * 2 + digest[4] % 2
        )
        return slot


@dataclass(frozen=True)
class TokenOverlapScorer(PairScorer):
    """Scores a question and passage by the fraction of distinct tokens they have in common."""

    def score(self, question: Column, passage: Column) -> Column:
        return token_overlap(question, passage)


@dataclass(frozen=True)
class WordCounter(TokenCounter):
    """Counts words, defined as maximal sequences of alphanumeric characters."""

    def open(self):
        tokenizer = Tokenizer()
        return lambda texts: tokenizer.counts(texts).tolist()

    def count(self, text: Column) -> Column:
        return token_count(text)
