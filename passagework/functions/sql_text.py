"""Build safely escaped SQL fragments for statements and function bodies that do not support bind parameters."""

import re
import threading
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

_IDENTIFIER_PATTERN = re.compile(r"\w+(\.\w+){0,2}", re.ASCII)

# Function names and the current schema are shared by all threads in a session. Hold this lock from
# defining a function until the DataFrame that uses it is built, at which point the body has been inlined.
SESSION_NAMES_LOCK = threading.RLock()


def quote_identifier(name: str) -> str:
    """Validate and backtick-quote a schema, table or column name."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a valid name: use letters, digits and underscores"
        )
    return ".".join(f"`{part}`" for part in name.split("."))


def sql_literal(value: str | int) -> str:
    """Format a string or integer as a SQL literal, escaped so it parses back to the same value."""
    if isinstance(value, int):
        return str(value)
    # Escape "${" to prevent Spark SQL variable substitution.
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def sql_in(expression: str, values: Iterable[str | int]) -> str:
    """Build an `IN` predicate, or `false` if `values` is empty."""
    values_sql = ", ".join(map(sql_literal, values))
    return f"{expression} IN ({values_sql})" if values_sql else "false"


def sql_properties(properties: Mapping[str, str]) -> str:
    """Format the key-value list for a `TBLPROPERTIES` clause."""
    return (
        "("
        + ", ".join(
            f"{sql_literal(name)} = {sql_literal(value)}"
            for name, value in properties.items()
        )
        + ")"
    )


def define_function(
    spark: SparkSession, signature: str, return_type: str, body: str
) -> None:
    """Create or replace a temporary SQL function with a signature such as `f(n INT DEFAULT 5)`."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {return_type} RETURN {body}"
    )
