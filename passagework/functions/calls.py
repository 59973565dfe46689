"""Column expressions that call a chat model once per row, with retries and concurrency within each task."""

import random
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, struct, when

from passagework.functions.batched import batched_udf
from passagework.models.base import ChatModel, Completion, Request

COMPLETION_SCHEMA = "struct<reply: string, finish_reason: string, error: string>"


def message(role: str, content: Column) -> Column:
    """Build a chat message struct for a `messages` array."""
    return struct(lit(role).alias("role"), content.alias("content"))


def as_messages(prompt: Column) -> Column:
    """Wrap a prompt in an array containing a single user message. A null prompt returns null."""
    return when(prompt.isNotNull(), array(message("user", prompt)))


def complete(
    messages: Column,
    model: ChatModel,
    endpoint: str | None = None,
    *,
    temperature: float | None = None,
    max_tokens: int | None = None,
    record_errors: bool = False,
) -> Column:
    """Return the chat completion as a `COMPLETION_SCHEMA` struct. Null input returns null without a model call.

    If retries are exhausted, the job fails unless `record_errors` is set, in which case `error` is populated.
    """
    endpoint = endpoint or model.default_endpoint

    def make_batch_fn():
        send_batch = _create_request_sender(model, record_errors)
        return lambda chats: send_batch(
            [Request(endpoint, chat, temperature, max_tokens) for chat in chats]
        )

    return batched_udf(make_batch_fn, COMPLETION_SCHEMA)(messages)


def reply_udf(
    model: ChatModel, temperature: float | None = None, max_tokens: int | None = None
):
    """Create a UDF that takes a prompt and an endpoint (null for the model's default) and returns the reply text."""

    def build_request(prompt: str, endpoint: str | None) -> Request:
        messages = [{"role": "user", "content": prompt}]
        return Request(
            endpoint or model.default_endpoint, messages, temperature, max_tokens
        )

    def make_batch_fn():
        send_batch = _create_request_sender(model, record_errors=False)

        def get_replies(
            prompts: list[str], endpoints: list[str | None]
        ) -> list[str | None]:
            inputs = list(zip(prompts, endpoints))
            to_send = list(dict.fromkeys(inputs)) if model.share_replies else inputs
            replies = [
                completion.reply
                for completion in send_batch([build_request(*pair) for pair in to_send])
            ]
            return (
                replies
                if len(to_send) == len(inputs)
                else list(map(dict(zip(to_send, replies)).get, inputs))
            )

        return get_replies

    return batched_udf(make_batch_fn, "string")


def _create_request_sender(
    model: ChatModel, record_errors: bool
) -> Callable[[list[Request]], list[Completion]]:
    call_model = model.open()

    def send_with_retries(request: Request) -> Completion:
        while True:
            try:
                response = call_model(request)
                return response if isinstance(response, tuple) else Completion(response)
            except Exception as error:
                if request.attempt >= model.attempts:
                    if not record_errors:
                        raise
                    return Completion(None, None, f"{type(error).__name__}: {error}")
            if model.retry_delay:
                # Back off exponentially, with jitter so tasks throttled together do not all retry at once.
                time.sleep(
                    model.retry_delay
                    * 2 ** (request.attempt - 1)
                    * random.uniform(0.5, 1.5)
                )
            request = request._replace(attempt=request.attempt + 1)

    def send_batch(requests: list[Request]) -> list[Completion]:
        if model.concurrency <= 1:
            return [send_with_retries(request) for request in requests]
        with ThreadPoolExecutor(model.concurrency) as pool:
            return list(pool.map(send_with_retries, requests))

    return send_batch
