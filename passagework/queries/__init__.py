"""Predefined queries that run the library's jobs on a directory of Parquet tables with offline models.

Each takes `(spark, data_dir)`, returns a DataFrame and writes only to its own scratch schema or
directory. A file of the same name in `sql/` independently defines the expected result in DuckDB SQL.
"""

import inspect
import re
from collections.abc import Callable
from importlib import resources
from pathlib import Path


def load_expected_sql(query: Callable) -> str | None:
    """Load the DuckDB SQL for a query's expected result, if any. It is for tests and favors clarity over speed."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        expand_shared_sql(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )


def expand_shared_sql(sql: str) -> str:
    """Recursively replace each `{name}` at the start of a line with the contents of `sql/shared/<name>.sql`."""

    def load_fragment(match: re.Match) -> str:
        fragment_path = (
            resources.files(__name__) / "sql" / "shared" / f"{match.group(1)}.sql"
        )
        return expand_shared_sql(fragment_path.read_text(encoding="utf-8").rstrip())

    return re.sub(r"(?m)^\{(\w+)\}", load_fragment, sql)
