"""Extract the main text of web pages with a conditional random field (CRF) over each page's DOM tree.

Each node is labeled as content or boilerplate; an element is content if any text inside it is. A
node has a unary potential for being content and a pairwise potential for both it and its parent
being content, each linear in its features. Sum-product message passing up and down the tree gives
exact marginals, so a short line inside the article is kept while a long comment below it is dropped.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from passagework.functions.batched import batched_udf
from passagework.llm.batches import as_bytes, slice_by_key
from passagework.llm.columns import named, packed, text_or_empty, unpack_row
from passagework.llm.fitting import minimize, sigmoid, softplus
from passagework.llm.page_tree import (
    NUM_FEATURE_VALUES,
    FEATURE_NAMES,
    Node,
    describe,
    parse,
)
from passagework.operators.partitioning import spread

# A potential sums one weight for each of these feature pairs.
_FEATURE_PAIRS = (
    "kind parent_kind, kind hint, kind size, kind links, kind title, kind lead, kind core, kind twins, kind named, "
    "hint title, hint lead, hint core, hint share, named lead, named core, links blocks, links core, share title, "
    "controls share, controls blocks, twins blocks, blocks lead, title core, lead core"
)
_FIRST, _SECOND = np.array(
    [
        [FEATURE_NAMES.index(name) for name in pair.split()]
        for pair in _FEATURE_PAIRS.split(",")
    ]
).T
_NUM_WEIGHTS = len(_FIRST) * NUM_FEATURE_VALUES**2
_PAGE_BATCH_SIZE = 256


class Forest:
    """A batch of page trees, with message passing vectorized across all trees one level at a time.

    Each tree is a matrix with one row per node: parent index (-1 for the root), depth, and features.
    """

    def __init__(self, trees: list[np.ndarray]):
        sizes = np.array([len(tree) for tree in trees])
        nodes = np.concatenate(trees)
        self.parents = nodes[:, 0] + np.repeat(sizes.cumsum() - sizes, sizes)
        order = np.argsort(nodes[:, 1], kind="stable")
        self.roots, *self.levels = (
            order[level] for level in slice_by_key(nodes[order, 1])
        )
        features = np.ascontiguousarray(nodes[:, 2:], np.uint8)
        # Many nodes have identical features, so compute potentials once per distinct feature row.
        _, unique_idx, self.looks = np.unique(
            features.view(f"V{features.shape[1]}")[:, 0],
            return_index=True,
            return_inverse=True,
        )
        features = features[unique_idx].astype(np.intp)
        self.features = (
            np.arange(len(_FIRST)) * NUM_FEATURE_VALUES + features[:, _FIRST]
        ) * NUM_FEATURE_VALUES + features[:, _SECOND]

    def potentials(self, weights: np.ndarray) -> np.ndarray:
        """Compute each node's log-potential for the given weights."""
        return weights.take(self.features).sum(axis=1)[self.looks]

    def by_weight(self, values: np.ndarray) -> np.ndarray:
        """For each weight, sum `values` over the nodes that use it."""
        feature_row_sums = np.bincount(self.looks, values)
        return np.bincount(
            self.features.ravel(),
            np.repeat(feature_row_sums, self.features.shape[1]),
            _NUM_WEIGHTS,
        )

    def infer(
        self, unary: np.ndarray, pairwise: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return P(node is content), P(node and parent are content), and the log partition function.

        `unary` and `pairwise` are the log-potentials of those two events.
        """
        subtree_logits = unary.copy()
        for level in reversed(self.levels):
            np.add.at(
                subtree_logits,
                self.parents[level],
                softplus(subtree_logits[level] + pairwise[level])
                - softplus(subtree_logits[level]),
            )
        node_probs = sigmoid(subtree_logits)
        edge_probs = np.zeros(len(subtree_logits))
        for level in self.levels:
            parent_probs = node_probs[self.parents[level]]
            edge_probs[level] = parent_probs * sigmoid(
                subtree_logits[level] + pairwise[level]
            )
            node_probs[level] = (
                edge_probs[level] + (1 - parent_probs) * node_probs[level]
            )
        return node_probs, edge_probs, softplus(subtree_logits).sum()


@dataclass(frozen=True)
class ContentModel:
    """CRF weights for the unary (`own`) and parent-child pairwise (`joint`) potentials."""

    own: np.ndarray
    joint: np.ndarray

    def blocks(self, pages: list[str]) -> list[list[tuple[str, float]]]:
        """Return each page's text blocks in order, as `(text, content probability)` pairs."""
        parsed = [parse(html) for html in pages]
        forest = Forest([_build_tree_matrix(nodes) for nodes in parsed])
        node_probs = iter(
            forest.infer(forest.potentials(self.own), forest.potentials(self.joint))[
                0
            ].tolist()
        )
        return [
            [(node.text, prob) for node, prob in zip(nodes, node_probs) if node.text]
            for nodes in parsed
        ]


def train(
    labeled_pages: DataFrame,
    html_column: str = "html",
    main_column: str = "main_text",
    max_pages: int = 3000,
) -> ContentModel:
    """Fit the model by maximum likelihood on a hash-based sample of at most `max_pages` labeled pages.

    A page's label is its main text, one block per line. Rows with no HTML or a null label are
    ignored. If no rows remain, the returned model extracts nothing.
    """
    labeled_df = labeled_pages.select(
        text_or_empty(html_column), named(main_column)
    ).toDF("html", "main")
    labeled_df = labeled_df.where((col("html") != "") & col("main").isNotNull())
    examples_df = labeled_df.mapInArrow(
        _build_training_examples, "tree binary, labels binary"
    )
    sample = examples_df.orderBy(xxhash64("tree", "labels")).limit(max_pages).toArrow()
    if not sample.num_rows:
        return ContentModel(np.zeros(_NUM_WEIGHTS), np.zeros(_NUM_WEIGHTS))

    trees = as_bytes(sample["tree"].combine_chunks())
    forest = Forest(
        [
            np.frombuffer(tree, np.int32).reshape(-1, 2 + len(FEATURE_NAMES))
            for tree in trees
        ]
    )
    labels = np.frombuffer(
        b"".join(as_bytes(sample["labels"].combine_chunks())), bool
    ).astype(float)
    edge_labels = labels * labels[forest.parents]
    edge_labels[forest.roots] = 0

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        unary, pairwise = map(forest.potentials, np.split(weights, 2))
        node_probs, edge_probs, log_partition = forest.infer(unary, pairwise)
        gradient = np.append(
            forest.by_weight(node_probs - labels),
            forest.by_weight(edge_probs - edge_labels),
        )
        return log_partition - unary @ labels - pairwise @ edge_labels, gradient

    return ContentModel(
        *np.split(minimize(loss, 2 * _NUM_WEIGHTS, penalty=1.0, steps=100), 2)
    )


def extract_main_text(
    pages: DataFrame,
    model: ContentModel,
    html_column: str = "html",
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace a `text` column with all blocks whose content probability exceeds `threshold`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order with single spaces. Null or empty HTML and pages with no content yield an empty
    string. Malformed markup is parsed on a best-effort basis.
    """

    def extract_batch(batch: list[str]) -> list[str]:
        return [
            " ".join(text for text, prob in blocks if prob > threshold)
            for blocks in model.blocks(batch)
        ]

    extract_udf = batched_udf(
        lambda: extract_batch, "string", _PAGE_BATCH_SIZE, share_equal=True
    )
    extracted_df = spread(pages).select(
        packed(pages), extract_udf(text_or_empty(html_column)).alias("text")
    )
    return unpack_row(extracted_df, {"text": col("text")})


def _build_tree_matrix(nodes: list[Node]) -> np.ndarray:
    depths = [0]
    for node in nodes[1:]:
        depths.append(depths[node.parent] + 1)
    features = np.frombuffer(b"".join(map(bytes, describe(nodes))), np.uint8).reshape(
        len(nodes), -1
    )
    return np.column_stack([[node.parent for node in nodes], depths, features]).astype(
        np.int32
    )


def _build_training_examples(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees, labels = [], []
        for html, main_text in zip(batch["html"], batch["main"]):
            nodes, main_blocks = parse(html.as_py()), {
                " ".join(line.split()) for line in main_text.as_py().split("\n")
            } - {""}
            is_content = [node.text in main_blocks for node in nodes]
            for i in range(len(nodes) - 1, 0, -1):
                is_content[nodes[i].parent] |= is_content[i]
            trees.append(_build_tree_matrix(nodes).tobytes())
            labels.append(bytes(is_content))
        yield pa.record_batch({"tree": trees, "labels": labels})
