"""Language identification using unigram models that marginalise over all segmentations.

The vocabulary is fixed and public. Per-language piece probabilities are trained by
expectation-maximisation (EM), and a text's likelihood is the sum over all of its segmentations into
pieces. Only lowercased runs of letters are scored, each prefixed with a word boundary marker.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from passagework.llm.batches import TokenizedTexts, split_words, slice_by_bytes
from passagework.llm.columns import named, packed, text_or_empty, unpack_row
from passagework.llm.piece_encoding import WORD_BOUNDARY_MARKER
from passagework.llm.piece_lattice import Lattice, Vocabulary
from passagework.operators.matrix_sums import sum_partition_matrices
from passagework.operators.partitioning import MIB, materialize_compactly, spread
from passagework.sources.tables import from_rows

UNDETERMINED = "und"
# Longer runs of letters are split into words of this length to bound the lattice depth.
MAX_WORD_LENGTH = 250
_TEXT_BATCH_BYTES = 8 * MIB


@dataclass(frozen=True)
class LanguageModel:
    """Expected piece counts, with one row per vocabulary trie node and one column per language."""

    languages: tuple[str, ...]
    vocabulary: Vocabulary
    counts: np.ndarray
    smoothing: float = 0.05

    def probabilities(self) -> np.ndarray:
        """Return smoothed piece probabilities, with an extra uniform column for unknown languages."""
        counts = np.column_stack([self.counts, np.zeros(len(self.counts))])
        counts += self.smoothing * self.vocabulary.is_piece[:, None]
        return counts / counts.sum(axis=0)


def train(
    docs: DataFrame,
    pieces: Iterable[str],
    text_column: str = "text",
    language_column: str = "lang",
    documents_per_language: int = 2000,
    max_languages: int = 256,
    passes: int = 3,
) -> LanguageModel:
    """Train on rows with a language label and non-empty text.

    Each language uses a hash-based sample of up to roughly `documents_per_language` rows. To bound the
    model size, more than `max_languages` languages raises a ValueError. Languages whose sample has no
    letters are dropped; if none remain, the model predicts `und` for every text.
    """
    normalized_pieces = (
        piece.lower().replace(WORD_BOUNDARY_MARKER, " ") for piece in pieces
    )
    vocabulary = Vocabulary.of(
        piece for piece in normalized_pieces if piece.removeprefix(" ").isalpha()
    )
    sample_hash = xxhash64(packed(docs).cast("string")) / 2.0**64 + 0.5
    labelled_docs = docs.select(
        named(language_column).cast("string"), text_or_empty(text_column), sample_hash
    )
    labelled_docs = labelled_docs.toDF("lang", "text", "draw").where(
        col("lang").isNotNull() & (col("text") != "")
    )
    doc_counts = sorted(
        labelled_docs.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"Column {language_column} holds more than {max_languages} languages"
        )

    sample_rates = [
        (language, i, documents_per_language / count)
        for i, (language, count) in enumerate(doc_counts)
    ]
    sample_rates = broadcast(
        from_rows(
            docs.sparkSession, sample_rates, "lang string, language bigint, rate double"
        )
    )
    sample = (
        labelled_docs.join(sample_rates, "lang")
        .where(col("draw") <= col("rate"))
        .select("language", "text")
        .distinct()
    )
    word_counts = spread(sample).mapInArrow(
        _count_words, "language bigint, word string, occurrences double"
    )
    word_counts = materialize_compactly(
        word_counts.groupBy("language", "word")
        .sum("occurrences")
        .toDF(*word_counts.columns),
        "words",
    )

    languages = tuple(language for language, _ in doc_counts)
    model = LanguageModel(
        languages,
        vocabulary,
        np.zeros((len(vocabulary.is_piece), len(languages)), np.float32),
    )
    for _ in range(passes if languages else 0):
        model = _run_em_step(model, word_counts)
    trained_indices = np.flatnonzero(model.counts.any(axis=0))
    return LanguageModel(
        tuple(languages[i] for i in trained_indices),
        vocabulary,
        model.counts[:, trained_indices],
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely trained language for the whole text, and `score`, its posterior probability.

    Only the text column is used. The score is near 0 for text that matches no trained language, such
    as text in another script. Null text or text without letters gets `und` with score 0. Ties are
    broken alphabetically. Existing `lang_pred` and `score` columns are overwritten.
    """

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = Lattice(model.vocabulary)
        probabilities = model.probabilities()
        labels = pa.array([*model.languages, UNDETERMINED])
        for texts in batches:
            chunk_results = [
                _predict_languages(texts[chunk], lattice, probabilities)
                for chunk in slice_by_bytes(texts, _TEXT_BATCH_BYTES)
            ]
            best_indices, scores = map(np.concatenate, zip(*chunk_results))
            yield pa.StructArray.from_arrays(
                [labels.take(best_indices), pa.array(scores)], ["language", "score"]
            )

    predict_udf = arrow_udf(
        predict_batches, "language string, score double"
    ).asNondeterministic()
    predictions = spread(docs).select(
        packed(docs), predict_udf(text_or_empty(text_column)).alias("guess")
    )
    return unpack_row(
        predictions, {"lang_pred": col("guess.language"), "score": col("guess.score")}
    )


def _predict_languages(
    texts: pa.Array, lattice: Lattice, probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language index (the last column if undetermined) and its posterior probability."""
    tokens = split_words(texts)
    unknown_index = probabilities.shape[1] - 1
    words = _extract_letter_runs(tokens.distinct)
    log_likelihoods = tokens.total(
        words.total(lattice.log_likelihoods(words.distinct, probabilities))
    )
    likelihood_ratios = np.exp(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    )
    best_indices = log_likelihoods[:, : max(unknown_index, 1)].argmax(axis=1)
    is_determined = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & (unknown_index > 0)
    return np.where(
        is_determined, best_indices, unknown_index
    ), is_determined * likelihood_ratios[
        np.arange(len(best_indices)), best_indices
    ] / likelihood_ratios.sum(
        axis=1
    )


def _extract_letter_runs(tokens: pa.Array) -> TokenizedTexts:
    """Extract the lowercased runs of letters from each token, prefixing each run with a space."""
    normalized_tokens = pc.utf8_lower(pc.ascii_trim(tokens, ".,;:!?"))
    needs_split = pc.or_(
        pc.invert(pc.utf8_is_alpha(normalized_tokens)),
        pc.greater(pc.binary_length(normalized_tokens), MAX_WORD_LENGTH),
    )
    delimited_runs = pc.replace_substring_regex(
        normalized_tokens.filter(needs_split), r"[^\pL\pM]+", " "
    )
    delimited_runs = pc.replace_substring_regex(
        delimited_runs, rf"[^ ]{{{MAX_WORD_LENGTH}}}", r"\0 "
    )
    words = split_words(
        pc.replace_with_mask(normalized_tokens, needs_split, delimited_runs)
    )
    return words._replace(
        distinct=pc.binary_join_element_wise("", words.distinct.cast(pa.string()), " ")
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"], _TEXT_BATCH_BYTES)
    ):
        for language in rows["language"].unique():
            tokens = split_words(
                rows["text"].filter(pc.equal(rows["language"], language))
            )
            words = _extract_letter_runs(tokens.distinct)
            weights = np.repeat(
                np.bincount(tokens.codes, minlength=len(tokens.distinct)),
                np.diff(words.bounds),
            )
            counts = np.bincount(words.codes, weights, len(words.distinct)).astype(
                float
            )
            columns = {
                "language": pa.repeat(language, len(counts)),
                "word": words.distinct,
                "occurrences": counts,
            }
            yield pa.record_batch(columns).filter(counts > 0)


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one expectation-maximisation step over the word counts."""

    def compute_partition_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        lattice = Lattice(model.vocabulary)
        probabilities = model.probabilities()
        counts = np.zeros(model.counts.shape)
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                language_rows = batch.filter(pc.equal(batch["language"], language))
                piece_probabilities = np.ascontiguousarray(probabilities[:, language])
                counts[:, language] += lattice.expected_counts(
                    language_rows["word"],
                    language_rows["occurrences"].to_numpy(),
                    piece_probabilities,
                )
        return counts

    counts = sum_partition_matrices(
        word_counts, model.counts.shape, compute_partition_counts
    )
    return LanguageModel(
        model.languages, model.vocabulary, counts.astype(np.float32), model.smoothing
    )
