"""An embedder trained on a corpus using latent semantic analysis (Deerwester et al., 1990).

The top singular vectors of the TF-IDF matrix are computed by randomised subspace iteration (Halko et al.,
2011). Each pass scans the corpus once and collects one matrix with a row per hash slot. Terms are
hashed into a fixed number of slots, which bounds the model size without dropping any term.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, crc32, explode, transform

from passagework.functions.text import tokens
from passagework.functions.token_arrays import Tokenizer
from passagework.functions.vectors import to_lists, to_matrix, normalize_rows
from passagework.models.base import Embedder
from passagework.operators.matrix_sums import sum_partition_matrices
from passagework.operators.partitioning import repartition_for_reuse
from passagework.sources.filesystem import get_arrow_filesystem, qualify_path

_OVERSAMPLING_DIMENSIONS = 8
_TEXT_BATCH_SIZE = 128


@dataclass(frozen=True)
class LatentEmbedder(Embedder):
    """Embeds a text as the weighted sum of its term vectors, which are stored at `path`."""

    path: str
    dimension: int
    slots: int

    def open(self):
        filesystem, model_dir = get_arrow_filesystem(self.path)
        model_table = pq.read_table(model_dir, filesystem=filesystem)
        vocabulary = _Vocabulary(
            self.slots, model_table["slot"].to_numpy(), model_table["idf"].to_numpy()
        )
        term_vectors = to_matrix(model_table["vector"], self.dimension)

        def embed(texts: list[str]) -> np.ndarray:
            rows, terms, weights = vocabulary.weigh(texts)
            # Compute one product per text so its embedding does not depend on the other texts in the batch.
            spans = pairwise(rows.searchsorted(np.arange(len(texts) + 1)).tolist())
            return normalize_rows(
                np.array(
                    [
                        weights[start:end] @ term_vectors[terms[start:end]]
                        for start, end in spans
                    ]
                )
            )

        return embed


def train_embedder(
    corpus: DataFrame,
    text_column: str,
    path: str,
    dimension: int = 64,
    slots: int = 1 << 17,
    passes: int = 2,
) -> LatentEmbedder:
    """Train a vector for each hash slot used by the corpus and save the vectors to a new directory."""
    spark = corpus.sparkSession
    texts = repartition_for_reuse(
        corpus.select(col(text_column).alias("text")).dropna()
    )
    term_slots = array_distinct(
        transform(tokens(texts.text), lambda term: crc32(term) % slots)
    )
    doc_frequencies = (
        texts.select(explode(term_slots).alias("slot"))
        .groupBy("slot")
        .count()
        .toArrow()
        .sort_by("slot")
    )
    used_slots = doc_frequencies["slot"].to_numpy()
    idf = np.log((1 + texts.count()) / doc_frequencies["count"].to_numpy())

    term_vectors = np.zeros((len(used_slots), dimension), np.float32)
    if len(used_slots):
        basis = np.random.default_rng(0).standard_normal(
            (len(used_slots), dimension + _OVERSAMPLING_DIMENSIONS)
        )
        for _ in range(passes):
            basis = np.linalg.svd(
                _gram_product(texts, (slots, used_slots, idf), basis),
                full_matrices=False,
            ).U
        term_vectors[:, : basis.shape[1]] = basis[:, :dimension]

    spark.createDataFrame(
        pa.table({"slot": used_slots, "idf": idf, "vector": to_lists(term_vectors)})
    ).write.parquet(path)
    return LatentEmbedder(qualify_path(spark, path), dimension, slots)


class _Vocabulary:
    def __init__(self, slots: int, used_slots: np.ndarray, idf: np.ndarray):
        self.positions = np.full(slots, -1)
        self.positions[used_slots] = np.arange(len(used_slots))
        self.idf, self.tokenizer = idf, Tokenizer()

    def weigh(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the TF-IDF matrix with L2-normalised rows in COO format: sorted row indices, term indices and weights."""
        tokenized = self.tokenizer.lower_case_tokens(texts)
        num_terms = max(len(self.idf), 1)
        hashes = np.array(
            [zlib.crc32(token.encode()) for token in tokenized.distinct], int
        )
        positions = self.positions[hashes % len(self.positions)][tokenized.which]
        flat_indices, counts = np.unique(
            (tokenized.row * num_terms + positions)[positions >= 0], return_counts=True
        )
        rows, terms = np.divmod(flat_indices, num_terms)
        weights = (1 + np.log(counts)) * self.idf[terms]
        return rows, terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _gram_product(
    texts: DataFrame, vocabulary_args: tuple, basis: np.ndarray
) -> np.ndarray:
    """Compute `X.T @ X @ basis`, where X is the TF-IDF matrix of the texts."""
    broadcast_state = texts.sparkSession.sparkContext.broadcast(
        (*vocabulary_args, basis.astype(np.float32))
    )

    def compute_partition_product(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        *local_vocabulary_args, local_basis = broadcast_state.value
        vocabulary = _Vocabulary(*local_vocabulary_args)
        total = np.zeros(local_basis.shape)
        for batch in batches:
            for start in range(0, len(batch), _TEXT_BATCH_SIZE):
                rows, terms, weights = vocabulary.weigh(
                    batch["text"].slice(start, _TEXT_BATCH_SIZE).to_pylist()
                )
                # Build a dense block of X for these texts, restricted to the terms they contain.
                used_terms, columns = np.unique(terms, return_inverse=True)
                block = np.zeros((_TEXT_BATCH_SIZE, len(used_terms)), np.float32)
                block[rows, columns] = weights
                total[used_terms] += block.T @ (block @ local_basis[used_terms])
        return total

    product = sum_partition_matrices(texts, basis.shape, compute_partition_product)
    broadcast_state.destroy()
    return product
