"""Mix data sources into a single training order using time-varying sampling weights.

A schedule defines each source's weight at evenly spaced times from the start (0) to the end (1) of
training, with linear interpolation between them; a single weight is constant. The steps are:

1. Allocate each source a share of the token budget in proportion to the integral of its weights.
2. Shuffle its documents with a fixed seed and repeat them over epochs until that target is met.
3. Compute its cumulative token demand at time t as its target times the fraction of the integral
   before t. A document's position is the time at which the demand reaches the document's midpoint.
4. Interleave the sources with a range-partitioned sort on position.

Only native Spark expressions are used, and no task ever holds an entire source.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    floor,
    forall,
    get,
    greatest,
    least,
    lit,
    raise_error,
    sequence,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
)

from passagework.llm.columns import named, packed, unpack_row
from passagework.operators.partitioning import materialize_compactly
from passagework.operators.ranking import rank_all

# Split each source into at least 2 ** 8 hash buckets (`stretch`), or more if a bucket could exceed this many rows.
_MIN_STRETCH_BITS, _STRETCH_ROWS = 8, 50_000


def round_robin_schedule(
    docs: DataFrame, patterns: list[list[float]], source_column: str = "source"
) -> DataFrame:
    """Build a schedule that assigns `patterns` round-robin to the sources of `docs`, in code point order, nulls last."""
    sources = materialize_compactly(
        docs.select(named(source_column).alias("source")).distinct(), "sources"
    )
    ranked = rank_all(
        sources.withColumn("all", lit(0)), "all", [asc_nulls_last("source")]
    )
    pattern_array = array(
        *(lit([float(weight) for weight in pattern]) for pattern in patterns)
    )
    return ranked.select(
        "source", get(pattern_array, (col("rank") - 1) % len(patterns)).alias("weights")
    )


class Curriculum:
    """A weighted mix of `docs` that samples `budget` times their total size, capped at `max_epochs` per source.

    `schedule` has `source` and `weights` columns; weights must be finite and non-negative. If a
    source reaches its cap, the shortfall is redistributed among the others by weight. Documents are
    never split, so a source misses its target by at most half a document.

    Null is treated as a regular source. A source without weights is not sampled, and if a source has
    several schedule rows, the greatest is used. A null or negative size is treated as 0, and such
    documents are never sampled. Duplicate rows are separate documents. The mix is deterministic for
    a given `seed`.
    """

    def __init__(
        self,
        docs: DataFrame,
        schedule: DataFrame,
        size: Column,
        budget: float = 1.0,
        max_epochs: float = 1.0,
        id_column: str = "doc_id",
        source_column: str = "source",
        seed: int = 0,
    ):
        doc_key = coalesce(named(id_column).cast("string"), packed(docs).cast("string"))
        # Wrap the source in a struct to make it a null-safe join key.
        self._rows = docs.select(
            packed(docs),
            struct(named(source_column).alias("name")).alias("source"),
            greatest(size.cast("bigint"), lit(0)).alias("size"),
            xxhash64(lit(seed), doc_key).alias("draw"),
        )
        bucket_bits = max(
            _MIN_STRETCH_BITS, (docs.count() // _STRETCH_ROWS).bit_length()
        )
        self._rows = self._rows.withColumn(
            "stretch", shiftright("draw", 64 - bucket_bits)
        )
        bucket_sizes = self._rows.groupBy("source", "stretch").agg(
            F.sum("size").alias("stretch_size")
        )
        bucket_sizes = materialize_compactly(bucket_sizes, "stretch-sizes")
        self._sources = materialize_compactly(
            _with_targets(bucket_sizes, schedule, budget, max_epochs), "targets"
        )
        offset = _exclusive_cumsum(
            "stretch_size", Window.partitionBy("source").orderBy("stretch")
        ).alias("stretch_start")
        bucket_offsets = bucket_sizes.select("source", "stretch", offset).join(
            self._sources, "source"
        )
        self._stretches = materialize_compactly(bucket_offsets, "queues")

    def targets(self) -> DataFrame:
        """Return `(source, source_size, target)` for every source that has documents."""
        return self._sources.select(
            col("source.name").alias("source"), "source_size", "target"
        )

    def arranged(self) -> DataFrame:
        """Return the documents in training order, with one row for each time a document is sampled.

        Adds or replaces `epoch` (zero-based) and `position` (training progress, from 0 to 1).
        """
        window = Window.partitionBy("source", "stretch").orderBy(
            "draw", "size", xxhash64(col("row").cast("string"))
        )
        docs = self._rows.withColumn("ahead", _exclusive_cumsum("size", window)).join(
            self._stretches, ["source", "stretch"]
        )
        midpoint = col("stretch_start") + col("ahead") + col("size") / 2
        last_epoch = floor((col("target") - midpoint) / col("source_size")).cast("int")
        sampled = docs.where((col("size") > 0) & (midpoint <= col("target")))
        sampled = sampled.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        target_fraction = (midpoint + col("epoch") * col("source_size")) / col("target")
        positioned = _with_position(
            sampled.withColumn("demand", target_fraction)
        ).select("row", "source", "epoch", "position")
        return unpack_row(
            positioned.orderBy("position", "source"),
            {"epoch": col("epoch"), "position": col("position")},
        )


def _exclusive_cumsum(column: str, window) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Return each source's `weights` (at least two) and their cumulative trapezoidal integral as `areas`."""
    raw_weights = col("weights").cast("array<double>")
    is_valid = forall(
        raw_weights,
        lambda weight: coalesce((weight >= 0) & (weight < float("inf")), lit(False)),
    )
    validated_weights = when(is_valid, raw_weights).otherwise(
        raise_error("Weights must be finite and not negative")
    )
    sources = schedule.where(F.size("weights") > 0).groupBy(
        struct(col("source").alias("name")).alias("source")
    )
    weights = col("weights")
    sources = sources.agg(F.max(validated_weights).alias("weights"))
    sources = sources.withColumn(
        "weights",
        when(F.size(weights) > 1, weights).otherwise(concat(weights, weights)),
    )

    def append_area(areas: Column, i: Column) -> Column:
        return array_append(
            areas, areas[i] + (weights[i] + weights[i + 1]) / 2 / (F.size(weights) - 1)
        )

    segment_indices = sequence(lit(0), F.size(weights) - 2)
    return sources.withColumn(
        "areas",
        aggregate(segment_indices, lit([0.0]).cast("array<double>"), append_area),
    )


def _with_targets(
    bucket_sizes: DataFrame, schedule: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate targets by water-filling: raise the tokens per unit of weight until uncapped sources fill the budget."""
    sources = bucket_sizes.groupBy("source").agg(
        F.sum("stretch_size").alias("source_size")
    )
    sources = materialize_compactly(
        sources.join(_integrate_schedule(schedule), "source", "left"), "sources"
    )
    weight = coalesce(element_at("areas", -1), lit(0.0))
    capacity = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (capacity <= weight * scale)
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_scale := (budget * total_size - (capped_size or 0))
                / uncapped_weight
            )
            <= scale
        ):
            return sources.withColumn("target", least(capacity, weight * scale))
        scale = next_scale


def _with_position(df: DataFrame) -> DataFrame:
    """Add `position`, the time at which the integral of a source's weights reaches the fraction `demand` of its total."""
    num_segments = F.size("weights") - 1
    df = df.withColumn("area", least("demand", lit(1.0)) * element_at("areas", -1))
    df = df.withColumn(
        "segment", F.size(F.filter("areas", lambda area: area < col("area"))) - 1
    )
    left = get("weights", col("segment"))
    right = get("weights", col("segment") + 1)
    residual = (col("area") - get("areas", col("segment"))) * num_segments
    # Solve left * x + (right - left) * x ** 2 / 2 = residual, using the form that stays valid when left == right.
    segment_offset = (
        2
        * residual
        / (left + sqrt(greatest(left * left + 2 * (right - left) * residual, lit(0.0))))
    )
    return df.withColumn(
        "position", (col("segment") + least(segment_offset, lit(1.0))) / num_segments
    )
