"""Functions for embedding text columns."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column

from passagework.functions.batched import batched_udf
from passagework.functions.vectors import normalize_rows
from passagework.models.base import Embedder


def embed(text: Column, embedder: Embedder) -> Column:
    """Embed text as `array<float>`. Nulls are skipped, and an embedder error fails the job."""

    def make_batch_fn():
        embed_batch = _open_validated_embedder(embedder)
        return lambda texts: list(embed_batch(texts))

    return batched_udf(
        make_batch_fn, "array<float>", embedder.batch_size, share_equal=True
    )(text)


def embed_packed(text: Column, embedder: Embedder) -> Column:
    """Embed text as `binary`, which Spark stores and transfers as one value rather than element by element."""

    def make_batch_fn():
        embed_batch = _open_validated_embedder(embedder)
        return lambda texts: [vector.tobytes() for vector in embed_batch(texts)]

    return batched_udf(make_batch_fn, "binary", embedder.batch_size, share_equal=True)(
        text
    )


def unpack_embedding(packed: Column) -> Column:
    """Decode a binary embedding from `embed_packed` into `array<float>`."""

    def to_arrays(vectors: list[bytes]) -> list[np.ndarray]:
        return [np.frombuffer(vector, "<f4") for vector in vectors]

    return batched_udf(lambda: to_arrays, "array<float>")(packed)


def similarity_udf(embedder: Embedder):
    """Create a UDF that returns the cosine similarity of two texts, or null if either is null.

    The embeddings stay local to the task.
    """

    def make_batch_fn():
        embed_batch = _open_validated_embedder(embedder)

        def compute_similarities(
            left_texts: list[str], right_texts: list[str | None]
        ) -> list[float | None]:
            pairs = list(zip(left_texts, right_texts))
            unique_texts = list(
                dict.fromkeys(
                    text for pair in pairs if pair[1] is not None for text in pair
                )
            )
            unit_vectors = {}
            for start in range(0, len(unique_texts), embedder.batch_size):
                batch = unique_texts[start : start + embedder.batch_size]
                unit_vectors.update(zip(batch, normalize_rows(embed_batch(batch))))
            return [
                None if right is None else unit_vectors[left] @ unit_vectors[right]
                for left, right in pairs
            ]

        return compute_similarities

    return batched_udf(make_batch_fn, "double")


def _open_validated_embedder(embedder: Embedder) -> Callable[[list[str]], np.ndarray]:
    embed_texts = embedder.open()

    def embed_batch(texts: list[str]) -> np.ndarray:
        vectors = np.asarray(embed_texts(texts), "<f4")
        if (
            vectors.shape != (len(texts), embedder.dimension)
            or not np.isfinite(vectors).all()
        ):
            raise ValueError(
                f"The embedder must return {embedder.dimension} finite numbers for each text"
            )
        return vectors

    return embed_batch
