"""Compressed file format for token ids, using about 1.5 bytes per token.

Ids are mapped to their frequency rank in the corpus, so frequent tokens get small values. Each rank
takes one to four bytes, and the lengths of four ranks share a control byte stored separately from
the data (Lemire, Kurz and Rupp, "Stream VByte", 2018). Decoding uses a 256-row lookup table.

Directory layout (all integers are little-endian):

``ranks.bin``
    The token id for each rank, as unsigned 32-bit integers.
``tokens-*.svb``
    The documents; file names sort in document order. Each file is the magic bytes ``SVB1`` followed
    by blocks. A block has a header (document, token and data byte counts, 64 bits each), one record
    per document (id, id validity flag, token count), the control bytes and the data bytes.
``index``
    A Parquet table listing each file and its global token offset. It is written last.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spreadhouse.llm import files
from spreadhouse.llm.batches import (
    Batches,
    RaggedArray,
    map_batches,
    lengths_to_offsets,
    iter_runs,
    slices,
    sum_over_partitions,
)
from spreadhouse.llm.rows import doc_id, stored
from spreadhouse.llm.subwords import (
    LibraryTokenizer,
    to_token_ids_array,
    token_ids_type,
)
from spreadhouse.storage import qualify_path

_MAGIC = b"SVB1"
_BLOCK_HEADER = struct.Struct("<3Q")
_BLOCK_BYTES = 1 << 19
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_INDEX_SCHEMA = "file string, n_docs bigint, n_tokens bigint, start bigint"

# For each control byte, a mask of which of the 16 bytes in its four integers are stored.
_SIZE_CODES = np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3
_STORED_BYTE_MASKS = (np.arange(4) <= _SIZE_CODES[:, :, None]).reshape(256, 16)


def encode_stream_vbyte(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as control bytes and data bytes, padding to groups of four values."""
    groups = np.zeros((-(-len(values) // 4), 4), "<u4")
    groups.reshape(-1)[: len(values)] = values
    codes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control, groups.reshape(-1).view(np.uint8).take(
        _stored_byte_indices(control)
    )


def decode_stream_vbyte(
    control: np.ndarray, data: np.ndarray, count: int
) -> np.ndarray:
    """Decode the first ``count`` values from the output of :func:`encode_stream_vbyte`."""
    values = np.zeros(4 * len(control), "<u4")
    values.view(np.uint8)[_stored_byte_indices(control)] = data
    return values[:count]


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))


def write_token_files(
    docs: DataFrame, output_dir: str, tokenizer_path: str, *, end_id: int
) -> None:
    """Tokenize each text, append ``end_id`` and write to a new ``output_dir`` in ``doc_id`` order.

    A null or empty text is stored as just ``end_id``, and a text is never split across blocks.
    Null ids sort first. Rows with duplicate ids are all written, ordered by text hash. Other
    columns are ignored, and an empty input produces a directory with no token files.

    Texts are shuffled once and tokenized once. The driver collects only one count per token id.
    """
    spark = docs.sparkSession
    output_dir = files.create_output_dir(spark, output_dir)
    tokenizer = LibraryTokenizer(tokenizer_path)
    vocab_size = max(tokenizer.id_count, end_id + 1)
    id_dtype = "<u2" if vocab_size <= 1 << 16 else "<u4"

    tokenized = stored(_tokenize_in_order(docs, tokenizer, end_id, id_dtype))
    rank_to_id = np.argsort(-_count_ids(tokenized, vocab_size, id_dtype), kind="stable")
    with files.publishing(f"{output_dir}/ranks.bin") as stream:
        stream.write(rank_to_id.astype("<u4"))

    file_stats = _write_runs(
        tokenized, output_dir, np.argsort(rank_to_id).astype("<u4"), id_dtype
    )
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    file_stats.withColumn("start", start).write.parquet(f"{output_dir}/index")


def read_token_files(
    spark: SparkSession, input_dir: str, *, packed: bool = False
) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's global token offset. Token ids are returned as an array or, if
    ``packed``, as little-endian uint32 bytes. Corrupt or truncated files raise an error.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{input_dir}/index")
    input_dir = qualify_path(spark, input_dir)
    int_fields = dict.fromkeys(("doc_id", "start", "n_tokens"), pa.int64())
    schema = pa.schema({**int_fields, "token_ids": token_ids_type(packed)})

    def read_file(entry: dict, rank_to_id: np.ndarray) -> Batches:
        start = entry["start"]
        with files.open_input_stream(f"{input_dir}/{entry['file']}") as stream:
            for documents, ranks in _read_blocks(stream):
                ids = RaggedArray(
                    rank_to_id.take(ranks), lengths_to_offsets(documents["n_tokens"])
                )
                doc_ids = pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                )
                columns = [
                    doc_ids,
                    start + ids.offsets[:-1],
                    ids.lengths,
                    to_token_ids_array(ids, packed),
                ]
                yield pa.record_batch(columns, schema=schema)
                start += len(ranks)
        if start != entry["start"] + entry["n_tokens"]:
            raise ValueError(
                f"{entry['file']} does not hold the tokens that the index lists"
            )

    def read_partition(batches: Batches) -> Batches:
        with files.open_input_stream(f"{input_dir}/ranks.bin") as stream:
            rank_to_id = np.frombuffer(stream.read(), "<u4")
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_file(entry, rank_to_id)

    return map_batches(files.repartition_by_file(index), read_partition, schema)


def _tokenize_in_order(
    docs: DataFrame, tokenizer: LibraryTokenizer, end_id: int, id_dtype: str
) -> DataFrame:
    """Sort and tokenize documents, returning ``doc_id``, ``ids`` and ``place``.

    ``place`` is a row id that increases with ``doc_id`` and is consecutive within a partition.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = pa.schema({"doc_id": pa.int64(), "ids": pa.binary()})

    def tokenize(batches: Batches) -> Batches:
        for batch in slices(batches):
            ids, offsets = tokenizer_bc.value.encode(batch["text"])
            terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            ids = RaggedArray(terminated_ids, offsets + np.arange(len(offsets)))
            yield pa.record_batch([batch["doc_id"], ids.to_binary()], schema=schema)

    sort_keys = ["doc_id", "text_hash"]
    keyed_docs = docs.select(doc_id(), F.xxhash64("text").alias("text_hash"), "text")
    sorted_docs = keyed_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    tokenized = map_batches(sorted_docs, tokenize, schema)
    return tokenized.withColumn("place", F.monotonically_increasing_id())


def _count_ids(tokenized: DataFrame, vocab_size: int, id_dtype: str) -> np.ndarray:
    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slices(batches, "ids", _BLOCK_BYTES):
            ids = RaggedArray.from_binary(batch["ids"], id_dtype).values
            counts += np.bincount(ids, minlength=vocab_size)
        return counts

    return sum_over_partitions(tokenized.select("ids"), count_partition, vocab_size)


def _write_runs(
    tokenized: DataFrame, output_dir: str, ranks: np.ndarray, id_dtype: str
) -> DataFrame:
    """Write one file per run of consecutive documents in a task, named after its first ``place``."""
    ranks_bc = tokenized.sparkSession.sparkContext.broadcast(ranks)
    schema = pa.schema(
        {"file": pa.string(), "n_docs": pa.int64(), "n_tokens": pa.int64()}
    )

    def assign_blocks_to_files(
        batches: Batches,
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        file_name, expected_row_id = "", None
        for batch in slices(batches, "ids", _BLOCK_BYTES):
            row_ids = batch["place"].to_numpy()
            for start, end in iter_runs(row_ids - np.arange(len(row_ids))):
                if row_ids[start] != expected_row_id:
                    file_name = f"tokens-{row_ids[start]:016x}.svb"
                expected_row_id = row_ids[end - 1] + 1
                yield file_name, batch[start:end]

    def write_partition(batches: Batches) -> Batches:
        for file_name, blocks in groupby(
            assign_blocks_to_files(batches), itemgetter(0)
        ):
            n_docs = n_tokens = 0
            with files.publishing(f"{output_dir}/{file_name}") as stream:
                stream.write(_MAGIC)
                for _, block in blocks:
                    ids, offsets = RaggedArray.from_binary(block["ids"], id_dtype)
                    _write_block(
                        stream,
                        block["doc_id"],
                        RaggedArray(ranks_bc.value.take(ids), offsets),
                    )
                    n_docs, n_tokens = n_docs + len(block), n_tokens + len(ids)
            yield pa.record_batch([[file_name], [n_docs], [n_tokens]], schema=schema)

    return map_batches(tokenized, write_partition, schema)


def _write_block(stream: pa.NativeFile, doc_ids: pa.Array, ranks: RaggedArray) -> None:
    documents = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
    documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
    documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    documents["n_tokens"] = ranks.lengths
    control, data = encode_stream_vbyte(ranks.values)
    header = _BLOCK_HEADER.pack(len(documents), len(ranks.values), len(data))
    for part in (header, documents.tobytes(), control, data):
        stream.write(part)


def _read_blocks(stream: BinaryIO) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document records and decoded token ranks of each block."""

    def read_array(dtype: np.dtype, count: int) -> np.ndarray:
        return np.frombuffer(stream.read(count * dtype.itemsize), dtype, count)

    if stream.read(len(_MAGIC)) != _MAGIC:
        raise ValueError("not a token file")
    while header := stream.read(_BLOCK_HEADER.size):
        n_docs, n_tokens, data_bytes = _BLOCK_HEADER.unpack(header)
        documents = read_array(_DOCUMENT_DTYPE, n_docs)
        control = read_array(np.dtype("u1"), -(-n_tokens // 4))
        yield documents, decode_stream_vbyte(
            control, read_array(np.dtype("u1"), data_bytes), n_tokens
        )
