"""Tokenization, whitespace and page boilerplate rules shared by Spark expressions and Python tasks."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    size,
    split,
)

# The characters with the Unicode property White_Space.
_WHITESPACE_CODE_POINTS = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))
# A token is a maximal run of alphanumeric characters; a word is a maximal run of non-whitespace.
TOKEN = re.compile(r"[^\W_]+")
WORD = re.compile(f"[^{WHITE_SPACE}]+")

JAVA_SPACE = r"\p{IsWhite_Space}"
JAVA_TOKEN = r"[\p{L}\p{N}]+"

_TOC_LINE_PATTERN = rf"\.\.\. *+[0-9]++{JAVA_SPACE}*+\z"
_PAGE_NUMBER_PATTERN = (
    rf"(?i)\A{JAVA_SPACE}*+page [0-9]++(?: of [0-9]++)?{JAVA_SPACE}*+\z"
)


def tokens(text: Column) -> Column:
    """Lowercase and tokenize the text, preserving order; null yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(JAVA_TOKEN), 0)


def token_count(text: Column) -> Column:
    """Count the tokens in the text; 0 for null input."""
    return regexp_count(coalesce(text, lit("")), lit(JAVA_TOKEN))


def word_count(text: Column) -> Column:
    """Count the words in the text; null for null input."""
    return regexp_count(text, lit(f"[^{JAVA_SPACE}]+"))


def token_overlap(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two texts' token sets; 0 if both are empty."""
    left, right = tokens(left), tokens(right)
    return size(array_intersect(left, right)) / greatest(
        size(array_union(left, right)), lit(1)
    )


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(f"[^{JAVA_SPACE}]")


def lines(text: Column) -> Column:
    """Split the text on line feeds."""
    return split(text, "\n")


def is_page_boilerplate(line: Column) -> Column:
    """Check whether a line is a table of contents entry (`Intro ..... 3`) or a page number (`Page 2 of 9`)."""
    return line.rlike(_TOC_LINE_PATTERN) | line.rlike(_PAGE_NUMBER_PATTERN)
