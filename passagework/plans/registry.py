"""Chain registry that stores experiment runs and named chain versions in two small tables."""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from passagework.models.settings import from_json, to_json
from passagework.operators.ranking import latest_per_key
from passagework.plans.chains import Chain
from passagework.sources import tables


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run per `experiment_id` by `start_time`, breaking ties by highest `run_id`."""
    return latest_per_key(
        runs.where(col("experiment_id").isNotNull()),
        "experiment_id",
        "start_time",
        "run_id",
    )


@dataclass(frozen=True)
class SavedChain:
    """A chain loaded from the registry, with its saved signature and input example."""

    chain: Chain
    inputs: StructType
    outputs: StructType
    input_example: str | None

    def run(self, df: DataFrame) -> DataFrame:
        """Validate the schema of `df` against the input signature, then run the chain."""
        dtypes = dict(df.dtypes)
        if mismatches := [
            f.simpleString()
            for f in self.inputs
            if dtypes.get(f.name) != f.dataType.simpleString()
        ]:
            raise ValueError(
                f"The input does not fit the chain's signature: it lacks {', '.join(mismatches)}"
            )
        return self.chain.run(df)


class ChainRegistry:
    """An append-only registry of chains, stored in one schema that is created if it does not exist."""

    def __init__(self, spark: SparkSession, schema: str):
        tables.create_schema(spark, schema)
        self.spark = spark
        self._runs = f"{schema}.chain_runs"
        self._versions = f"{schema}.chain_versions"

    def log_run(self, experiment: str, chain: Chain, example: DataFrame) -> str:
        """Save a chain with a signature and sample row taken from `example`, and return the run ID."""
        inputs = example.select(
            *(name for name in chain.inputs if name in example.columns)
        )
        outputs = chain.run(inputs.limit(0))
        example_row = inputs.select(F.to_json(struct("*"))).first()
        run_id = uuid.uuid4().hex
        self._add(
            self._runs,
            experiment_id=experiment,
            run_id=run_id,
            start_time=datetime.now(UTC),
            chain=to_json(chain),
            inputs=inputs.schema.simpleString(),
            outputs=outputs.schema.simpleString(),
            input_example=lit(example_row and example_row[0]).cast("string"),
        )
        return run_id

    def newest_run(self, experiment: str) -> str:
        """Return the ID of the experiment's latest run."""
        runs = tables.read(self.spark, self._runs).where(
            col("experiment_id") == experiment
        )
        return _get_row_or_raise(
            get_latest_runs(runs), f"run of the experiment {experiment}"
        ).run_id

    def register(self, name: str, run_id: str) -> int:
        """Register a run as the next version of `name` and return the version number, starting at 1."""
        version = max(self.versions(name), default=0) + 1
        self._add(self._versions, name=name, version=version, run_id=run_id)
        return version

    def versions(self, name: str) -> dict[int, str]:
        """Return a mapping from each version of `name` to its run ID."""
        if not tables.exists(self.spark, self._versions):
            return {}
        registered = tables.read(self.spark, self._versions).where(col("name") == name)
        return dict(registered.select("version", "run_id").collect())

    def load(self, name: str, version: int | None = None) -> SavedChain:
        """Load the given version of a chain, defaulting to the latest."""
        versions = self.versions(name)
        run_id = versions.get(
            max(versions, default=None) if version is None else version
        )
        if run_id is None:
            raise LookupError(f"There is no such version of the chain {name}")
        run = _get_row_or_raise(
            tables.read(self.spark, self._runs).where(col("run_id") == run_id),
            f"run {run_id}",
        )
        return SavedChain(
            from_json(run.chain),
            *map(StructType.fromDDL, (run.inputs, run.outputs)),
            run.input_example,
        )

    def _add(self, table: str, **values) -> None:
        row = self.spark.range(1, numPartitions=1).select(
            *(lit(v).alias(name) for name, v in values.items())
        )
        tables.append(row, table)


def _get_row_or_raise(df: DataFrame, description: str):
    if row := df.first():
        return row
    raise LookupError(f"There is no {description}")
