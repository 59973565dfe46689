"""Scratch space for intermediate results, kept on shared storage so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from passagework.sources.filesystem import get_hadoop_path
from passagework.sources.tables import create_schema

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class _ScratchSpace:
    """An isolated subfolder of the scratch root and the schemas created in it."""

    name: str = field(default_factory=lambda: f"passagework-{uuid.uuid4().hex}")
    schemas: list[str] = field(default_factory=list)


_current_space = ContextVar("scratch space", default=_ScratchSpace())


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; if that is unset, one in the warehouse, which is shared too."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/passagework-scratch"
    ).rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in scratch space."""
    return f"{get_scratch_root(spark)}/{_current_space.get().name}/{label}-{uuid.uuid4().hex[:12]}"


def create_scratch_schema(spark: SparkSession) -> str:
    """Create an empty schema located in scratch space and return its name."""
    schema = f"scratch_{uuid.uuid4().hex[:12]}"
    create_schema(spark, schema, new_scratch_path(spark, "tables"))
    _current_space.get().schemas.append(schema)
    return schema


def materialize(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write `df` to scratch space and read it back.

    This truncates the lineage, so upstream requests and model calls are never repeated, and it
    gives the planner an accurate size when it decides whether to broadcast the result.
    """
    return write_and_reload(df, new_scratch_path(df.sparkSession, label), *partition_by)


def materialize_job_result(
    spark: SparkSession, label: str, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step job and delete its intermediate scratch data."""
    path = new_scratch_path(spark, label)
    with temporary(spark):
        return write_and_reload(job(), path)


def write_and_reload(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `df` as Parquet and read it back, immediately cleaning up shuffle files that are no longer needed."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path, partitionBy=list(partition_by) or None)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch folder within a `with` block, deleting only that folder and its schemas on exit.

    Results may read from scratch space, so they must be consumed or saved inside the block. Scratch
    data written outside such a block remains until the scratch root is cleaned up.
    """
    scratch_space = _ScratchSpace()
    fs, hadoop_path = get_hadoop_path(
        spark, f"{get_scratch_root(spark)}/{scratch_space.name}"
    )
    fs.mkdirs(hadoop_path)
    token = _current_space.set(scratch_space)
    try:
        yield
    finally:
        _current_space.reset(token)
        for schema in scratch_space.schemas:
            spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")
        fs.delete(hadoop_path, True)
