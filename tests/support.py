"""Test helpers for reading tables without Spark, comparing results and recording calls made in Spark tasks."""

import functools
import io
import json
import math
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from passagework.models.base import ChatModel, Embedder
from passagework.models.lexical import HashingEmbedder
from passagework.sources.datasets import SCHEMAS


class Tables:
    """A folder of Parquet tables, each exposed as a list of records, e.g. `tables.reviews`."""

    def __init__(self, folder: Path):
        self.folder = str(folder)

    @functools.cache
    def __getattr__(self, table: str) -> list[SimpleNamespace]:
        if table not in SCHEMAS:
            raise AttributeError(table)
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        ]

    def sql(self, statement: str) -> tuple[list[str], list[tuple]]:
        """Run a SQL statement in DuckDB and return the column names and rows."""
        with duckdb.connect() as connection:
            for table_path in Path(self.folder).glob("*.parquet"):
                connection.read_parquet(str(table_path)).create_view(table_path.stem)
            result = connection.sql(statement)
            return result.columns, result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order and allowing floats to differ by `tolerance`."""
    actual_rows = sorted(
        map(
            _normalize_value,
            actual.collect() if isinstance(actual, DataFrame) else actual,
        ),
        key=_sort_key,
    )
    expected_rows = sorted(map(_normalize_value, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert _close(
            left, right, tolerance
        ), f"got {left!r:.1500}, wanted {right!r:.1500}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return bytes(value) if isinstance(value, bytearray) else value


def _sort_key(value) -> str:
    if isinstance(value, tuple):
        return f"({','.join(map(_sort_key, value[:16]))})"
    return "" if isinstance(value, float) else repr(value)


def _close(left, right, tolerance: float) -> bool:
    if left == right:
        return True
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            left != left and right != right
        )
    return False


def write_files(folder: Path, contents: dict[str, bytes]) -> str:
    """Write the given files under `folder` and return the folder's path."""
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def fake_session(handler, session=None):
    """Return a `requests` session with HTTPS mocked; `handler` maps a request to (status, content type, body)."""
    import requests

    class FakeAdapter(requests.adapters.HTTPAdapter):
        def send(self, request, **_):
            response = requests.Response()
            response.status_code, response.headers["Content-Type"], body = handler(
                request
            )
            response.raw, response.request, response.url = (
                io.BytesIO(body),
                request,
                request.url,
            )
            return response

    session = session or requests.Session()
    session.mount("https://", FakeAdapter())
    return session


def note(folder: str, value) -> None:
    """Record a value from inside a Spark task by writing it to `folder` as JSON."""
    Path(folder, f"{uuid.uuid4().hex}.note").write_text(json.dumps(value))


def read_recorded_calls(folder: Path | str) -> list:
    """Return all values recorded in `folder`, in no particular order."""
    return [json.loads(path.read_text()) for path in Path(folder).glob("*.note")]


@dataclass(frozen=True)
class SpyEmbedder(Embedder):
    """Hashing embedder that records each request's texts and the ID of the `open()` call that served it."""

    folder: str
    dimension: int = 32

    def open(self):
        embed = HashingEmbedder(self.dimension).open()
        setup_id = uuid.uuid4().hex

        def record_and_embed(texts):
            note(self.folder, {"setup": setup_id, "texts": texts})
            if Path(self.folder, "broken").exists():
                raise ConnectionError("the embedder is down")
            return embed(texts)

        return record_and_embed

    def texts(self) -> list[str]:
        return sorted(
            text
            for request in read_recorded_calls(self.folder)
            for text in request["texts"]
        )


@dataclass(frozen=True)
class FixedModel(ChatModel):
    """Stub chat model that always returns the same reply."""

    reply: str

    def open(self):
        return lambda request: self.reply


@dataclass(frozen=True)
class EchoModel(ChatModel):
    """Stub chat model that returns the prompt wrapped in square brackets."""

    def open(self):
        return lambda request: f"[{request.prompt}]"
