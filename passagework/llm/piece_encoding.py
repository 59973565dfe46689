"""SentencePiece encoding using a lookup table of distinct chunks, and decoding.

A chunk is a word with its leading whitespace markers. If no piece in the model crosses a chunk
boundary, the token ids of a text are the concatenated ids of its chunks. Each distinct chunk in
the corpus is therefore segmented once, and its ids are joined back to every occurrence:

1. Each task splits its documents into blocks and deduplicates the chunks in each block.
2. The chunks are hash-partitioned, so that identical chunks are colocated, and then segmented.
3. Each block receives its rows of the lookup table and maps its chunks to token ids in order.

One row per word would make the shuffle several times the size of the corpus. Instead, a chunk is shuffled once per
block, which also avoids skew from frequent words, and a block's chunks are packed into one compressed value per bucket.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_first,
    lit,
    pmod,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from passagework.llm.batches import (
    as_bytes,
    as_lists,
    slice_by_key,
    hash_strings,
    slice_by_bytes,
)
from passagework.llm.columns import named
from passagework.operators.partitioning import (
    MIB,
    repartition_for_reuse,
    estimate_partition_count,
)

WORD_BOUNDARY_MARKER = "▁"
# Documents are shuffled in batches, numbered by the `parcel` column; this many batches form a block.
_BATCHES_PER_BLOCK = 16
_INPUT_BYTES_PER_TASK = 16 * MIB
_CHUNK_REFS_SCHEMA = "part int, block int, bucket int, chunks binary"
_SEGMENTED_SCHEMA = "part int, block int, chunks binary, lengths binary, ids binary"
_DOCUMENT_BATCH_SCHEMA = "part int, block int, parcel int, documents binary"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model, serialized with the job so that executors do not need the model file."""

    proto: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Read a `.model` file."""
        return cls(Path(path).read_bytes())

    def open(self) -> sentencepiece.SentencePieceProcessor:
        """Create a SentencePiece processor for this model."""
        return sentencepiece.SentencePieceProcessor(
            model_proto=self.proto, num_threads=1
        )

    def pieces(self) -> list[str]:
        """Return all vocabulary pieces, ordered by id."""
        processor = self.open()
        return processor.id_to_piece(list(range(processor.vocab_size())))

    def require_independent_chunks(self) -> None:
        """Raise `ValueError` unless a chunk's token ids are independent of its context."""
        if cross_word_pieces := [
            piece
            for piece in self.pieces()
            if WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
        ]:
            raise ValueError(
                f"Pieces such as {cross_word_pieces[0]!r} cross white space"
            )
        probe = " a  ﬁ\tB "
        if self.open().normalize(probe) != f" {probe}".replace(
            " ", WORD_BOUNDARY_MARKER
        ):
            raise ValueError(
                "The model must keep texts as they are, and mark their first word"
            )


def encode(
    docs: DataFrame,
    model: PieceModel,
    text_column: str = "text",
    ids_column: str = "ids",
    block_bytes: int = 32 * MIB,
) -> DataFrame:
    """Add the token ids that SentencePiece produces for each full text, without BOS or EOS ids.

    Null and empty texts get an empty array. All rows, including duplicates, are preserved along with
    their other columns. An existing column matching `ids_column` (case-insensitively) is replaced.
    """
    model.require_independent_chunks()
    columns = [name for name in docs.columns if name.lower() != ids_column.lower()]
    text_index = columns.index(text_column)
    batch_bytes = max(block_bytes // _BATCHES_PER_BLOCK, 1)
    input_df = repartition_for_reuse(
        docs.select(*(named(name).alias(f"c{i}") for i, name in enumerate(columns)))
    )
    schema = StructType(
        [*input_df.schema.toNullable(), StructField("ids", ArrayType(IntegerType()))]
    )
    num_partitions = estimate_partition_count(input_df, _INPUT_BYTES_PER_TASK)
    # All blocks of an input partition go to one task, so a retried task can safely use different block boundaries.
    input_df = input_df.withColumn("part", spark_partition_id())

    chunk_refs = input_df.mapInArrow(
        lambda batches: _list_chunks(
            _batch_documents(batches, text_index, batch_bytes),
            text_index,
            num_partitions,
        ),
        _CHUNK_REFS_SCHEMA,
    )
    segmented = chunk_refs.repartitionById(num_partitions, "bucket").mapInArrow(
        lambda batches: _segment_chunks(batches, model), _SEGMENTED_SCHEMA
    )
    doc_batches = input_df.mapInArrow(
        lambda batches: _serialize_batches(
            _batch_documents(batches, text_index, batch_bytes)
        ),
        _DOCUMENT_BATCH_SCHEMA,
    )
    return (
        doc_batches.unionByName(segmented, allowMissingColumns=True)
        .repartitionById(num_partitions, pmod("part", lit(num_partitions)))
        .sortWithinPartitions("part", "block", asc_nulls_first("parcel"))
        .mapInArrow(lambda batches: _join_token_ids(batches, model, text_index), schema)
        .toDF(*columns, ids_column)
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode each array of token ids to text, preserving nulls. An out-of-range id raises an error."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = model.open()
        for batch in batches:
            texts = (
                processor.decode(row.values.to_numpy()) or "" if row.is_valid else None
                for row in batch
            )
            yield pa.array(texts, pa.string(), size=len(batch))

    return arrow_udf(decode_batches, "string")(ids)


def split_chunks(texts: pa.Array) -> pa.ListArray:
    """Split each text into chunks, representing boundary markers as spaces. The first word also gets a marker."""
    normalized = pc.replace_substring(
        texts.cast(pa.string()).fill_null(""), WORD_BOUNDARY_MARKER, " "
    )
    prefixed = pc.binary_join_element_wise(
        pc.if_else(pc.equal(normalized, ""), "", " "), normalized, ""
    )
    _, offsets, data = prefixed.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(prefixed) + 1)
    is_space = np.frombuffer(data, np.uint8, bounds[-1]) == ord(" ")
    is_start = np.append(is_space, True)
    is_start[1:-1] &= ~is_space[:-1]
    is_start[bounds] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    chunks = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data)
    return as_lists(chunks, np.diff(np.searchsorted(starts, bounds)))


class _ChunkTable:
    """A task-local lookup table from distinct chunks to token ids."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        self.processor = processor
        self.id_type = np.min_scalar_type(processor.vocab_size())
        self.chunks, self.ids = [], []

    def extend(self, batch: pa.RecordBatch) -> None:
        """Decompress a shuffled batch of segmented chunks and append it to the table."""
        ids = b"".join(_decompress(batch["ids"]))
        lengths = b"".join(_decompress(batch["lengths"]))
        self.chunks.append(_unpack_chunks(batch["chunks"]).values)
        self.ids.append(
            as_lists(
                np.frombuffer(ids, self.id_type).astype(np.int32),
                np.frombuffer(lengths, np.int32),
            )
        )

    def ids_of(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk, segmenting and caching only those missing from the table."""
        num_cached = sum(map(len, self.chunks))
        encoded = pa.concat_arrays([*self.chunks, chunks]).dictionary_encode()
        codes = encoded.indices.to_numpy()
        first_new_code = codes[:num_cached].max(initial=-1) + 1
        row_by_code = np.arange(len(encoded.dictionary)) + num_cached - first_new_code
        row_by_code[codes[:num_cached]] = np.arange(num_cached)
        if len(new_chunks := encoded.dictionary[first_new_code:]):
            self.chunks.append(pa.concat_arrays([new_chunks]))
            self.ids += [
                self._segmented(new_chunks[row_slice])
                for row_slice in slice_by_bytes(new_chunks, MIB)
            ]
        if len(self.ids) != 1:
            self.ids = [
                pa.chunked_array(self.ids, pa.list_(pa.int32())).combine_chunks()
            ]
        return self.ids[0].take(row_by_code[codes[num_cached:]])

    def _segmented(self, chunks: pa.Array) -> pa.ListArray:
        # SentencePiece restores the stripped leading marker, unless the remaining input is empty.
        marker_ids = [self.processor.piece_to_id(WORD_BOUNDARY_MARKER)]
        encoded = self.processor.encode([chunk[1:] for chunk in as_bytes(chunks)])
        return pa.array([ids or marker_ids for ids in encoded], pa.list_(pa.int32()))


def _batch_documents(
    batches: Iterable[pa.RecordBatch], text_index: int, batch_bytes: int
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    """Split a task's documents into batches by text size, yielding `(batch key, rows)` pairs."""
    doc_batches = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(
            batch[text_index].cast(pa.string()), batch_bytes
        )
    )
    for batch_index, rows in enumerate(doc_batches):
        batch_key = {
            "part": rows["part"][0].as_py(),
            "block": batch_index // _BATCHES_PER_BLOCK,
            "parcel": batch_index,
        }
        yield batch_key, rows.drop_columns("part")


def _serialize_batches(
    keyed_batches: Iterable[tuple[dict, pa.RecordBatch]],
) -> Iterator[pa.RecordBatch]:
    for batch_key, rows in keyed_batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as stream:
            stream.write(rows)
        yield pa.record_batch(
            _repeated(batch_key, 1) | {"documents": _compress([sink.getvalue()])}
        )


def _list_chunks(
    keyed_batches: Iterable[tuple[dict, pa.RecordBatch]],
    text_index: int,
    num_buckets: int,
) -> Iterator[pa.RecordBatch]:
    for (partition_id, block_id), block_batches in groupby(
        keyed_batches, lambda item: (item[0]["part"], item[0]["block"])
    ):
        chunks = pa.concat_arrays(
            [
                split_chunks(rows[text_index]).values.unique()
                for _, rows in block_batches
            ]
        ).unique()
        bucket_ids = (hash_strings(chunks) % num_buckets).astype(np.int32)
        used_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
        packed = pc.binary_join(
            as_lists(chunks.take(np.argsort(bucket_ids)), bucket_sizes),
            WORD_BOUNDARY_MARKER,
        )
        key_columns = _repeated(
            {"part": partition_id, "block": block_id}, len(used_buckets)
        )
        yield pa.record_batch(
            key_columns
            | {"bucket": used_buckets, "chunks": _compress(as_bytes(packed))}
        )


def _segment_chunks(
    batches: Iterable[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    table = _ChunkTable(model.open())
    for chunk_refs in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["chunks"], 4 * MIB)
    ):
        chunks = _unpack_chunks(chunk_refs["chunks"])
        ids_by_row = [
            row.values
            for row in pa.ListArray.from_arrays(
                chunks.offsets, table.ids_of(chunks.values)
            )
        ]
        lengths = _compress(ids.value_lengths().to_numpy() for ids in ids_by_row)
        flat_ids = _compress(
            ids.flatten().to_numpy().astype(table.id_type) for ids in ids_by_row
        )
        yield chunk_refs.drop_columns("bucket").append_column(
            "lengths", lengths
        ).append_column("ids", flat_ids)


def _join_token_ids(
    batches: Iterable[pa.RecordBatch], model: PieceModel, text_index: int
) -> Iterator[pa.RecordBatch]:
    """Append token ids to the documents. Each block's lookup rows are expected before its document batches."""
    processor = model.open()
    block_slices = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_key(_block_keys(batch))
    )
    for _, block in groupby(block_slices, lambda rows: _block_keys(rows)[0]):
        table = _ChunkTable(processor)
        for rows in block:
            table.extend(rows[: rows["parcel"].null_count])
            for payload in _decompress(rows["documents"][rows["parcel"].null_count :]):
                documents = pa.ipc.open_stream(payload).read_next_batch()
                chunks = split_chunks(documents[text_index])
                ids = table.ids_of(chunks.values)
                ids_by_doc = pa.ListArray.from_arrays(
                    ids.offsets.take(chunks.offsets), ids.values
                )
                yield documents.append_column("ids", ids_by_doc)


def _block_keys(batch: pa.RecordBatch) -> np.ndarray:
    return batch["part"].to_numpy().astype(np.int64) << 32 | batch["block"].to_numpy()


def _repeated(values: dict[str, int], count: int) -> dict[str, np.ndarray]:
    return {name: np.full(count, value, np.int32) for name, value in values.items()}


def _unpack_chunks(values: pa.Array) -> pa.ListArray:
    return pc.split_pattern(
        pa.array(list(_decompress(values)), pa.string()), WORD_BOUNDARY_MARKER
    )


def _compress(values: Iterable) -> pa.Array:
    return pa.array(list(map(zstandard.ZstdCompressor().compress, values)), pa.binary())


def _decompress(values: pa.Array) -> Iterator[bytes]:
    decompressor = zstandard.ZstdDecompressor()
    return (decompressor.decompress(value.as_buffer()) for value in values)
