"""HTTP clients for model services that expose `/chat/completions` and `/embeddings`. Requires `requests`."""

import os
from collections.abc import Callable
from dataclasses import dataclass

from passagework.models.base import ChatModel, Completion, Embedder, Request


@dataclass(frozen=True, kw_only=True)
class _HttpService:
    base_url: str
    # Environment variable that holds the bearer token on the executors. The token itself is never serialized.
    token_variable: str | None = None
    timeout: float = 120.0

    def open_session(self, connections: int, retries: int):
        """Create the `requests` session for a task. Override this to customize authentication."""
        import requests
        from urllib3.util import Retry

        session = requests.Session()
        policy = Retry(
            retries,
            allowed_methods=None,
            backoff_factor=1,
            status_forcelist=(429, 500, 502, 503, 504),
        )
        session.mount(
            self.base_url,
            requests.adapters.HTTPAdapter(pool_maxsize=connections, max_retries=policy),
        )
        return session

    def _open_route(
        self, route: str, connections: int, retries: int
    ) -> Callable[[dict], dict]:
        session = self.open_session(connections, retries)
        if self.token_variable:
            session.headers["Authorization"] = (
                f"Bearer {os.environ[self.token_variable]}"
            )

        def post(body: dict) -> dict:
            response = session.post(
                f"{self.base_url.rstrip('/')}/{route}", json=body, timeout=self.timeout
            )
            response.raise_for_status()
            return response.json()

        return post


@dataclass(frozen=True, kw_only=True)
class HttpChatModel(_HttpService, ChatModel):
    """Client for a hosted chat model. The request's `endpoint` is sent as the model name."""

    default_endpoint: str = "default"
    concurrency: int = 8
    attempts: int = 3
    share_replies: bool = False

    def open(self):
        post = self._open_route("chat/completions", self.concurrency, retries=0)

        def complete(request: Request) -> Completion:
            options = {
                "temperature": request.temperature,
                "max_tokens": request.max_tokens,
            }
            overrides = {
                name: value for name, value in options.items() if value is not None
            }
            choice = post(
                {"model": request.endpoint, "messages": request.messages, **overrides}
            )["choices"][0]
            return Completion(
                choice["message"]["content"] or "", choice.get("finish_reason")
            )

        return complete


@dataclass(frozen=True, kw_only=True)
class HttpEmbedder(_HttpService, Embedder):
    """Client for a hosted embedding model."""

    endpoint: str
    dimension: int = 1024
    batch_size: int = 150

    def open(self):
        post = self._open_route("embeddings", connections=1, retries=2)

        def embed(texts: list[str]) -> list[list[float]]:
            items = post({"model": self.endpoint, "input": texts})["data"]
            return [
                item["embedding"]
                for item in sorted(items, key=lambda item: item["index"])
            ]

        return embed
