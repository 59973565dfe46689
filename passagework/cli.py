"""The command line. Questions, reviews and customers may be tables or Parquet paths.

Models are given as JSON settings, such as
{"class": "passagework.models.http.HttpChatModel", "base_url": "https://models.example/v1"}.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from passagework.index.approximate import Effort
from passagework.index.spec import IndexSpec
from passagework.index.vector_index import VectorIndex
from passagework.models.readers import PagedTextReader, PdfReader
from passagework.models.settings import from_json
from passagework.operators.resumable import run_resumably
from passagework.plans.chains import AnswerChain, Retriever
from passagework.plans.preprocessing import embed_folder, site_to_chunks
from passagework.plans.reviews import annotate_and_answer
from passagework.queries.catalog import all_queries
from passagework.session import build_session
from passagework.sources import scratch, tables
from passagework.sources.web import LiveWeb

_READERS = {"pdf": PdfReader(), "paged-text": PagedTextReader()}


def queries() -> None:
    """List the ready-made queries, and what each returns."""
    for name, function in all_queries().items():
        print(f"{name:31}{function.__doc__}")


def query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of Parquet tables."""
    result = all_queries()[options.name](spark, options.data)
    if not options.output:
        return result
    result.write.parquet(options.output)
    return spark.read.parquet(options.output)


def scrape(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Download the documents that web pages link to, and overwrite a chunk table with them."""
    start_pages = tables.from_rows(spark, [(url,) for url in options.url], "url string")
    folders = options.downloads, options.json
    return site_to_chunks(
        start_pages,
        LiveWeb(pause=options.pause),
        *folders,
        options.table,
        _READERS[options.format],
    )


def embed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append the embedded chunks of a folder's documents to a table."""
    return embed_folder(
        spark, options.folder, options.table, options.embedder, _READERS[options.format]
    )


def index(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Create, sync or rebuild an index of a table's texts or, given their dimension, of its vectors."""
    source = options.table, options.key, options.column
    if options.dimension:
        spec = IndexSpec.of_vectors(
            *source, options.dimension, options.embedder, options.approximate
        )
    elif options.embedder:
        spec = IndexSpec.of_texts(*source, options.embedder, options.approximate)
    else:
        raise SystemExit(
            "Give --dimension for a vector column, or --embedder for a text column."
        )
    stored = VectorIndex(spark, options.index)
    action = stored.ensure(spec, if_exists=options.if_exists)
    return stored.describe().withColumn("action", lit(action))


def answer(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Answer a table of questions from an index. A second run answers only those still open."""
    retriever = Retriever(
        vector=options.vector, effort=options.recall and Effort(options.recall)
    )
    chain = AnswerChain(
        options.index, options.model, retriever, question_id=options.key
    )
    questions = _read_input(spark, options.questions).select(*chain.inputs)
    return run_resumably(
        questions, options.key, chain.run, options.table, options.instalments
    )


def reviews(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Annotate a table of reviews, and draft a reply to each unhappy customer."""
    written = _read_input(spark, options.reviews)
    customers = _read_input(spark, options.customers)
    tables.create_schema(spark, options.schema)
    return annotate_and_answer(written, customers, options.model, options.schema)


def parse(arguments: Sequence[str] | None) -> argparse.Namespace:
    """The options of a command line; `job` is the function that carries it out."""
    parser = argparse.ArgumentParser(prog="passagework", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(job, *positional: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        for name in positional:
            added.add_argument(name)
        return added

    command(queries)

    added = command(query)
    added.add_argument("name", choices=sorted(all_queries()), metavar="name")
    added.add_argument("data")
    added.add_argument("--output", help="a new folder for the whole result, as Parquet")

    added = command(scrape, "downloads", "json", "table")
    added.add_argument("url", nargs="+")
    added.add_argument(
        "--pause", type=float, default=1.0, help="seconds between one task's requests"
    )
    added.add_argument("--format", choices=_READERS, default="pdf")

    added = command(embed, "folder", "table")
    added.add_argument("--embedder", type=from_json, required=True)
    added.add_argument("--format", choices=_READERS, default="pdf")

    added = command(index, "index", "table", "key", "column")
    added.add_argument("--dimension", type=int)
    added.add_argument("--embedder", type=from_json)
    added.add_argument("--approximate", action="store_true")
    added.add_argument(
        "--if-exists", choices=("keep", "sync", "rebuild"), default="sync"
    )

    added = command(answer, "index", "questions", "table")
    added.add_argument("--model", type=from_json, required=True)
    added.add_argument("--key", default="query_id")
    added.add_argument(
        "--vector", help="the questions' embedding column, if the index has no embedder"
    )
    added.add_argument(
        "--recall", type=float, help="search approximately, aiming at this recall"
    )
    added.add_argument("--instalments", type=int, default=16)

    added = command(reviews, "reviews", "customers", "schema")
    added.add_argument("--model", type=from_json, required=True)
    return parser.parse_args(arguments)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = parse(arguments)
    if options.job is queries:
        queries()
        return
    spark = build_session()
    for table in filter(None, map(vars(options).get, ("table", "index"))):
        _create_parent_schema(spark, table)
    with scratch.temporary(spark):
        options.job(spark, options).show(truncate=60)


def _read_input(spark: SparkSession, name: str) -> DataFrame:
    """A Parquet file or folder if the name holds a slash, else a table."""
    if "/" in name:
        return spark.read.parquet(name)
    _create_parent_schema(spark, name)
    return tables.read(spark, name)


def _create_parent_schema(spark: SparkSession, table: str) -> None:
    tables.create_schema(
        spark, table.rpartition(".")[0] or spark.catalog.currentDatabase()
    )
