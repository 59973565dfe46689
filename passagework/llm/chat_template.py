"""Chat template formatting and parsing, implemented as native column expressions.

A turn is formatted as `<turn>role\\ntext</turn>\\n`. If a role or text contains either tag, the tag's
`<` is escaped as `&lt;`, and any `&` that could be mistaken for an escape becomes `&amp;`. This prevents
content from opening or closing a turn, round-trips losslessly, and leaves nearly all texts unchanged.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    transform,
)

OPEN, CLOSE = "<turn>", "</turn>\n"


def escape_text(text: Column) -> Column:
    """Escape anything in the text that would be parsed as template syntax."""
    return regexp_replace(
        regexp_replace(text, "&(?=amp;|lt;|#10;)", "&amp;"), "<(?=/?turn>)", "&lt;"
    )


def unescape_text(text: Column) -> Column:
    """Reverse `escape_text`."""
    for entity, char in (("&#10;", "\n"), ("&lt;", "<"), ("&amp;", "&")):
        text = replace(text, lit(entity), lit(char))
    return text


def header(role: Column) -> Column:
    """Build a turn header: the opening tag, the escaped role and a newline."""
    return concat(
        lit(OPEN), replace(escape_text(role), lit("\n"), lit("&#10;")), lit("\n")
    )


def parse_turns(conversation: Column) -> Column:
    """Parse a formatted conversation into an array of `(role, text)` structs."""

    def parse_turn(turn: Column) -> Column:
        parts = split(turn, "\n", 2)
        role = substr(parts[0], lit(len(OPEN) + 1))
        return struct(
            unescape_text(role).alias("role"), unescape_text(parts[1]).alias("text")
        )

    return transform(
        F.filter(split(conversation, CLOSE), lambda turn: turn != ""), parse_turn
    )


def extract_masked_texts(conversation_bytes: Column, loss_mask: Column) -> Column:
    """Extract and unescape the text of each loss mask span, given the formatted conversation as UTF-8 binary."""
    spans = transform(
        loss_mask,
        lambda span: substr(conversation_bytes, span.byte_start + 1, span.byte_length),
    )
    return transform(spans, lambda span: unescape_text(span.cast("string")))
