"""Parse free-text model replies into typed values. A malformed reply never fails the job.

Each Column function references the reply only once, so a model call passed as input is evaluated only once.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    get,
    lower,
    regexp_extract,
    regexp_replace,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from passagework.functions import prompts, strict_json
from passagework.functions.sql_text import sql_literal
from passagework.functions.text import JAVA_SPACE

# Characters that models add around short answers: whitespace, double quotes, periods and exclamation marks.
_PADDING_PATTERN = rf'[{JAVA_SPACE}".!]'
_TRIM_PATTERN = rf"\A{_PADDING_PATTERN}++|(?<!{_PADDING_PATTERN}){_PADDING_PATTERN}++\z"
_BOOLEAN_PATTERN = r"\A(?:true|t|yes|y|1|false|f|no|n|0)\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def bare(reply: Column) -> Column:
    """Lowercase the reply and strip leading and trailing padding characters."""
    return regexp_replace(lower(reply), _TRIM_PATTERN, "")


def as_boolean(reply: Column) -> Column:
    """Parse common spellings of yes and no as a boolean, returning null for anything else."""
    return regexp_extract(bare(reply), _BOOLEAN_PATTERN, 0).try_cast("boolean")


def as_integer(reply: Column) -> Column:
    """Parse the reply as a 64-bit integer, returning null if it is invalid or out of range."""
    return regexp_extract(bare(reply), _INTEGER_PATTERN, 0).try_cast("bigint")


def as_label(reply: Column, labels: Column) -> Column:
    """Return the element of `labels` that matches the reply, in its original spelling, or null if none matches."""
    return get(
        labels, (array_position(transform(labels, bare), bare(reply)) - 1).cast("int")
    )


def abstained(reply: Column, refusal: str = prompts.REFUSAL) -> Column:
    """Check whether the reply contains the refusal message, ignoring case."""
    return lower(reply).contains(refusal.lower())


def boolean_sql(reply: str) -> str:
    """Return the SQL equivalent of `as_boolean`, for use in a SQL function body."""
    return f"try_cast(regexp_extract({_normalize_reply_sql(reply)}, {sql_literal(_BOOLEAN_PATTERN)}, 0) AS BOOLEAN)"


def label_sql(reply: str, labels: str) -> str:
    """Return the SQL equivalent of `as_label`, for use in a SQL function body."""
    position = f"array_position(transform({labels}, label -> {_normalize_reply_sql('label')}), {_normalize_reply_sql(reply)})"
    return f"get({labels}, int({position} - 1))"


def json_sql(reply: str, schema: str) -> str:
    """Build SQL that parses the first JSON object or array in a reply as the struct or array type `schema`.

    Surrounding prose and code fences are ignored. The result is null if no complete JSON value starts
    at the opening bracket. Fields that are missing or have the wrong type are null.
    """
    dtype = DataType.fromDDL(schema)
    json_expr = strict_json.extract_json_sql(
        reply, "[" if isinstance(dtype, ArrayType) else "{"
    )
    return strict_json.bind(
        "parsed", json_expr, strict_json.cast_variant_sql("parsed", dtype)
    )


def as_type(reply: str, schema: str) -> Column:
    """Parse the column named by `reply` into `schema`: as JSON for structs and arrays, otherwise as a scalar."""
    dtype = DataType.fromDDL(schema)
    if isinstance(dtype, ArrayType | StructType):
        return expr(json_sql(reply, schema))
    if isinstance(dtype, StringType):
        return col(reply)
    if isinstance(dtype, BooleanType):
        return as_boolean(col(reply))
    if isinstance(dtype, IntegralType):
        return as_integer(col(reply)).try_cast(dtype)
    # Add a leading zero (".5" -> "0.5") so the decimal point is not stripped as padding.
    return bare(regexp_replace(reply, r"(?<![0-9])\.(?=[0-9])", "0.")).try_cast(dtype)


def _normalize_reply_sql(reply: str) -> str:
    return f"regexp_replace(lower({reply}), {sql_literal(_TRIM_PATTERN)}, '')"
