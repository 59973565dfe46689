"""Interfaces for plugging in custom models.

A model is a frozen dataclass that holds only configuration, so it is cheap to send to executors and
can be serialized with an index or a chain. Expensive resources (weights, connections) are
initialized in `open`, which runs once per task.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column

from passagework.functions.batched import batched_udf
from passagework.models.settings import Recordable


class Request(NamedTuple):
    """A chat model request. `messages` are dicts with `role` and `content` keys; `attempt` is 1-based."""

    endpoint: str
    messages: Sequence[dict[str, str]]
    temperature: float | None = None
    max_tokens: int | None = None
    attempt: int = 1

    @property
    def prompt(self) -> str:
        """The text of the last message."""
        return self.messages[-1]["content"]


class Completion(NamedTuple):
    """A chat model's reply, or the error from its final attempt."""

    reply: str | None
    finish_reason: str | None = "stop"
    error: str | None = None


class ChatModel(Recordable, ABC):
    """Generates a text completion for a chat request."""

    default_endpoint = "default"
    attempts = 3
    # Initial delay in seconds for exponential backoff; doubles with each retry.
    retry_delay = 1.0
    # Maximum number of concurrent requests per task.
    concurrency = 1
    # Whether to deduplicate calls for nearby rows with the same prompt. Leave disabled if replies should vary.
    share_replies = False

    @abstractmethod
    def open(self) -> Callable[[Request], str | Completion]:
        """Return a function that completes a single request and raises on failure."""


class Embedder(Recordable, ABC):
    """Embeds texts as vectors of length `dimension`."""

    dimension: int
    # Maximum number of texts per request.
    batch_size = 150

    @abstractmethod
    def open(self) -> Callable[[list[str]], Sequence[Sequence[float]]]:
        """Return a function that embeds a batch of texts, preserving input order."""


class PairScorer(Recordable, ABC):
    """Scores how well a passage answers a question; higher is better."""

    @abstractmethod
    def score(self, question: Column, passage: Column) -> Column:
        """Return the relevance score as a double. Both inputs must be non-null."""


class BatchPairScorer(PairScorer):
    """A pair scorer that runs in Python, such as a cross-encoder."""

    batch_size = 64

    @abstractmethod
    def open(self) -> Callable[[list[str], list[str]], Sequence[float]]:
        """Return a function that scores a batch of question-passage pairs."""

    def score(self, question: Column, passage: Column) -> Column:
        return batched_udf(self.open, "double", self.batch_size)(question, passage)


class TokenCounter(Recordable, ABC):
    """Counts tokens using a model's tokenizer."""

    @abstractmethod
    def open(self) -> Callable[[list[str]], Sequence[int]]:
        """Return a function that counts the tokens of each text in a batch."""

    def count(self, text: Column) -> Column:
        """Return the token count of a non-null text."""
        return batched_udf(self.open, "int")(text)
