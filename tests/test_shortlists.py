"""Test the similarity join's per-task top-k step on input sizes and near-ties that the Spark tests do not cover."""

import numpy as np
import pyarrow as pa
import pytest

from passagework.functions.metrics import METRICS
from passagework.functions.vectors import to_lists
from passagework.operators.shortlists import TopKAccumulator
from tests import brute_force


def exact_scores(metric, query, entries):
    query = query.astype(float)
    entries = entries.astype(float)
    if metric == "cosine":
        return brute_force.cosine_similarities(query, entries)
    return (
        (entries * query).sum(axis=1)
        if metric == "dot"
        else -np.linalg.norm(entries - query, axis=1)
    ).round(6)


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize(("dimension", "k"), [(3, 1), (64, 10), (1024, 40)])
def test_candidate_pruning_preserves_exact_top_k(metric, dimension, k):
    rng = np.random.default_rng(dimension)
    base_vector = rng.normal(size=dimension) * 50
    # Mix exact duplicates, near-duplicates whose cosine scores differ around the sixth decimal, and distant vectors.
    noise = rng.choice([0, 1e-3, 0.1, 100], size=(5000, 1)) * rng.normal(
        size=(5000, dimension)
    )
    entries = (base_vector + noise).astype(np.float32)
    entries[::97] = 0
    queries = np.vstack(
        [entries[:12], rng.normal(size=(6, dimension)).astype(np.float32)]
    )
    keys = rng.permutation(len(entries))
    scopes = rng.choice([0, 0, 0, 1, 2], len(entries))
    query_scopes = [rng.permutation(4)[:2].tolist() for _ in queries]
    excluded = [list(range(rng.integers(60))) for _ in queries]

    block = {
        "query": range(len(queries)),
        "vector": to_lists(queries),
        "scopes": query_scopes,
        "excluded": excluded,
    }
    accumulator = TopKAccumulator(
        pa.table(block), dimension, k, METRICS[metric], ["entry"]
    )
    batch = pa.record_batch(
        {
            "entry": keys,
            "vector": [vector.tobytes() for vector in entries],
            "scope": scopes,
        }
    )
    for start, size in ((0, 0), (0, 7), (7, 4500), (4507, 500)):
        accumulator.offer(batch.slice(start, size))

    expected = []
    for query_id, query in enumerate(queries):
        allowed_mask = np.isin(scopes, query_scopes[query_id]) & ~np.isin(
            keys, excluded[query_id]
        )
        ranked = sorted(
            zip(-exact_scores(metric, query, entries)[allowed_mask], keys[allowed_mask])
        )
        expected += [
            {"query": query_id, "entry": key, "gain": -neg_score}
            for neg_score, key in ranked[:k]
        ]
    assert pa.Table.from_batches(accumulator.result()).to_pylist() == expected
