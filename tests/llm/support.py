"""Synthetic text generation and assertion helpers shared by the LLM tests."""

import random
import re

import duckdb

from passagework.llm.inputs import SCHEMAS
from passagework.queries import load_expected_sql
from tests.support import assert_same_rows, get_physical_plan


def random_words(
    count: int, seed: int, syllables: str = "ka lo mi ren tus va zo pe di na"
) -> list[str]:
    """Generate random words of one to five syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 5)))
        for _ in range(count)
    ]


def assert_agrees_with_sql(spark, query, folder: str) -> None:
    """Assert that a query returns the same columns and rows as its DuckDB reference SQL."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(load_expected_sql(query))
        actual_df = query(spark, folder)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())


def assert_no_python_udfs(df) -> None:
    """Assert that the physical plan has no Python, pandas or Arrow operators."""
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))
