"""Parse file contents into documents and pages, and clean the extracted text."""

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    forall,
    length,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from passagework.functions import paths, prompts, text
from passagework.functions.ai import ai_gen
from passagework.models.base import ChatModel
from passagework.models.readers import DocumentReader, PagedTextReader


def read_documents(
    files: DataFrame, reader: DocumentReader = PagedTextReader()
) -> DataFrame:
    """Parse `content` and replace it with `title`, `author`, `pages` (an array of strings) and `error`.

    Rows for empty or unreadable files are retained, with the reason in `error` and the other three columns null.
    """
    content = when(length("content") > 0, col("content"))
    parsed = files.withColumns(
        {"_read": reader.read(content), "_empty": content.isNull()}
    )
    parsed = parsed.withColumn(
        "error", when(col("_empty"), "empty").otherwise(col("_read.error"))
    )
    fields = {
        name: when(col("error").isNull(), col("_read")[name])
        for name in ("title", "author", "pages")
    }
    return parsed.withColumns(fields).select(
        *files.drop("content").columns, *fields, "error"
    )


def page_count() -> Column:
    """Return the page count of a `read_documents` row, or null if the document is unreadable."""
    return array_size("pages").cast("bigint")


def full_text() -> Column:
    """Return the pages of a `read_documents` row joined with newlines, or null if the document is unreadable."""
    return array_join("pages", "\n")


def verdict() -> Column:
    """Return the status of a `read_documents` row: `ok` if it has text, else its error, `no_pages` or `no_text`."""
    empty_reason = when(page_count() == 0, "no_pages").when(
        forall("pages", text.is_blank), "no_text"
    )
    return coalesce("error", empty_reason, lit("ok"))


def to_document_records(documents: DataFrame, key_col: str = "path") -> DataFrame:
    """Convert readable `read_documents` rows to the JSON storage schema, with file stem and numbered pages."""

    def to_page_struct(page: Column, index: Column) -> Column:
        return struct(
            (index + 1).cast("bigint").alias("page_number"), page.alias("text")
        )

    return documents.where(col("error").isNull()).select(
        key_col,
        paths.stem(col(key_col)).alias("filename"),
        "title",
        "author",
        page_count().alias("num_pages"),
        transform("pages", to_page_struct).alias("pages"),
    )


def explode_pages(
    documents: DataFrame, *keep_cols: Column | str, texts: str = "pages.text"
) -> DataFrame:
    """Return one row per page with `keep_cols`, a 1-based `page_idx` and a non-null `text`."""
    pages = documents.select(*keep_cols, posexplode(texts).alias("page_idx", "text"))
    return pages.withColumns(
        {
            "page_idx": (col("page_idx") + 1).cast("bigint"),
            "text": coalesce("text", lit("")),
        }
    )


def remove_page_boilerplate(pages: DataFrame) -> DataFrame:
    """Remove table-of-contents lines and page numbers from `text`, and count them in `removed`."""
    return (
        pages.withColumn("_lines", text.lines(col("text")))
        .withColumn(
            "_kept", F.filter("_lines", lambda line: ~text.is_page_boilerplate(line))
        )
        .withColumns(
            {
                "text": array_join("_kept", "\n"),
                "removed": size("_lines") - size("_kept"),
            }
        )
        .drop("_lines", "_kept")
    )


def extract_core_text(pages: DataFrame, model: ChatModel) -> DataFrame:
    """Extract the main content of `text` with a model and add `removed_chars`. Blank pages skip the model call."""
    page_text = when(~text.is_blank(col("text")), col("text"))
    cleaned = pages.withColumn(
        "_core", ai_gen(prompts.CLEAN_PAGE.fill(text=page_text), model)
    )
    content = coalesce("_core", "text")
    return cleaned.withColumns(
        {"text": content, "removed_chars": length("text") - length(content)}
    ).drop("_core")


def union_corpora(corpora: Mapping[str, DataFrame]) -> DataFrame:
    """Union the corpora by column name, tagging each row with its corpus name in `origin`."""
    columns_by_origin = {
        origin: sorted(corpus.columns) for origin, corpus in corpora.items()
    }
    if len(set(map(tuple, columns_by_origin.values()))) != 1:
        raise ValueError(
            f"The corpora must have the same columns, but have {columns_by_origin}"
        )
    tagged_corpora = (
        corpus.select(lit(origin).alias("origin"), "*")
        for origin, corpus in corpora.items()
    )
    return functools.reduce(lambda left, right: left.unionByName(right), tagged_corpora)
