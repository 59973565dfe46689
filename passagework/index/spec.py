"""The vector index specification, persisted alongside the index."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from passagework.functions import vectors
from passagework.functions.embeddings import embed_packed
from passagework.models.base import Embedder
from passagework.models.settings import Recordable


@dataclass(frozen=True)
class CellTrainingConfig(Recordable):
    """K-means settings for an approximate index. The same settings use the same algorithm at any data size.

    count: the number of cells; defaults to the square root of the number of vectors, rounded up.
    settled_share: training converges once this fraction of vectors keeps its cell between iterations.
    max_passes: the iteration limit; the build fails if training has not converged by then.
    warm_up_per_cell: if set, the initial centroids are trained on a sample of this many vectors per cell.
    regions_visited: if set, cell assignment is approximate; see `CentreFinder`.
    max_centre_bytes: the centroids are sent to every task, so the build fails if they exceed this size.
    """

    count: int | None = None
    settled_share: float = 0.85
    max_passes: int = 100
    warm_up_per_cell: int | None = None
    regions_visited: int | None = None
    max_centre_bytes: int = 192 << 20


@dataclass(frozen=True)
class IndexSpec(Recordable):
    """The source and build settings of an index. Create one with `of_vectors` or `of_texts`."""

    source_table: str
    primary_key: str
    source_column: str
    dimension: int
    embeds_text: bool
    embedder: Embedder | None
    approximate: bool
    training: CellTrainingConfig = CellTrainingConfig()
    # The column that searches will be scoped by, if any.
    scope_column: str | None = None

    @classmethod
    def of_vectors(
        cls,
        source_table: str,
        primary_key: str,
        vector_column: str,
        dimension: int,
        embedder: Embedder | None = None,
        approximate: bool = False,
    ) -> "IndexSpec":
        """Define an index over precomputed vectors. Pass the `embedder` that produced them to enable text queries."""
        return cls(
            source_table,
            primary_key,
            vector_column,
            dimension,
            False,
            embedder,
            approximate,
        )

    @classmethod
    def of_texts(
        cls,
        source_table: str,
        primary_key: str,
        text_column: str,
        embedder: Embedder,
        approximate: bool = False,
    ) -> "IndexSpec":
        """Define an index that embeds a text column, ignoring any `embedding` column in the source."""
        return cls(
            source_table,
            primary_key,
            text_column,
            embedder.dimension,
            True,
            embedder,
            approximate,
        )

    @property
    def vector_column(self) -> str:
        return "embedding" if self.embeds_text else self.source_column

    @property
    def cluster_by(self) -> str | None:
        """The column that entries are clustered by, so that searches can skip non-matching row groups."""
        return "cell" if self.approximate else self.scope_column

    def embedding(self, condition: Column | None = None) -> Column:
        """Embed the source text as a packed vector. Rows that fail `condition` get null without a model request."""
        text = col(self.source_column)
        return embed_packed(
            text if condition is None else when(condition, text), self.embedder
        )

    def defect(self) -> Column:
        """Return the reason a source row cannot be indexed, or null if it is valid."""
        source = col(self.source_column)
        return (
            when(source.isNull(), "missing")
            if self.embeds_text
            else vectors.defect(source, self.dimension)
        )
