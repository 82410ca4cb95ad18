"""Read and write a tokenised corpus as binary files, encoding the most frequent tokens in one byte.

    folder/
      vocabulary/        Parquet: the token_id and count for each frequency rank (rank 0 is the most frequent)
      part-00000.svb     blocks of complete documents; files and blocks are sorted by ascending doc_id
      index/             Parquet, written last: each block's file, byte range, first doc_id and token offset

Each block contains a header, a document table, and the control and data bytes of the variable-byte encoded ranks.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from patronscope.llm import varbyte
from patronscope.llm.ordering import with_exclusive_prefix_sums
from patronscope.llm.tokenizing import ENCODING_CHUNK_BYTES, Encoder, TokenizerFile
from patronscope.llm.words import (
    to_binary_array,
    rechunk_batches,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
)
from patronscope.operators.groups import aggregate
from patronscope.runtime import ScratchSpace
from patronscope.sources.files import exists, replacing, get_qualified_uri

BLOCK_TOKENS = 2**17
TOKENS_PER_TASK = 2**24

_MAGIC = b"SVB1"
# Magic bytes, document count, token count, and CRC-32 of the block body.
_HEADER_FORMAT = "<4sIQI"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("lacks_id", "?"), ("tokens", "<u4")])
_BLOCK_INDEX_SCHEMA = "slice bigint, file string, place bigint, length bigint, first_doc_id bigint, tokens bigint"


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: TokenizerFile, end_id: int
) -> None:
    """Tokenise each document, append ``end_id``, and write the result to ``folder``, which must not exist.

    Tokens are ranked by corpus-wide frequency, with ties broken by ascending token ID. Null or empty text is
    encoded as just ``end_id``. Rows with a null ``doc_id`` sort first. Rows with duplicate IDs are all written,
    in an order determined by their tokens. Empty input produces an empty index. A retried task overwrites its
    entire file. Text is never truncated, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder!r} is not a new folder.")
    vocab_size = max(*tokenizer.load().get_vocab().values(), end_id) + 1
    id_dtype = np.min_scalar_type(vocab_size - 1)
    with ScratchSpace(spark) as scratch:
        encoded_df = scratch.table(
            _encode_documents(documents, tokenizer, end_id, id_dtype),
            compression="zstd",
        )
        vocabulary = _rank_vocabulary(encoded_df, vocab_size, id_dtype)
        spark.createDataFrame(vocabulary).coalesce(1).write.parquet(
            f"{folder}/vocabulary"
        )
        ranks = np.zeros(vocab_size, np.uint32)
        ranks[vocabulary["token_id"].to_numpy()] = vocabulary["rank"].to_numpy()
        num_tasks = _choose_task_count(spark, vocabulary["count"].to_numpy().sum())
        # Include a hash so that rows with duplicate or null IDs can be split across files.
        sort_keys = ["doc_id", xxhash64("ids")]
        sorted_df = encoded_df.repartitionByRange(
            num_tasks, *sort_keys
        ).sortWithinPartitions(*sort_keys, "ids")
        blocks_df = scratch.table(
            _write_blocks(sorted_df, get_qualified_uri(spark, folder), ranks, id_dtype)
        )
        index_df = (
            with_exclusive_prefix_sums(blocks_df, start="tokens")
            .withColumnRenamed("place", "offset")
            .drop("slice")
        )
        index_df.write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds the original token IDs as little-endian uint32 values. The read fails if a block is corrupt.
    """
    vocabulary = spark.read.parquet(f"{folder}/vocabulary").toArrow().sort_by("rank")
    token_ids = vocabulary["token_id"].to_numpy().astype("<u4")
    folder_uri = get_qualified_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder_uri)
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{block['file']}") as file:
                doc_ids, offsets, ranks = unpack_block(
                    file.read_at(block["length"], block["offset"])
                )
            doc_metadata = {
                "doc_id": doc_ids,
                "start": block["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(
                doc_metadata | {"ids": to_binary_array(token_ids[ranks], offsets)}
            )

    num_tasks = _choose_task_count(spark, vocabulary["count"].to_numpy().sum())
    index_df = (
        spark.read.parquet(f"{folder}/index")
        .repartitionByRange(num_tasks, "start")
        .sortWithinPartitions("start")
    )
    return index_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def pack_block(doc_ids: pa.Array, offsets: np.ndarray, ranks: np.ndarray) -> bytes:
    """Serialise documents into a block. ``offsets`` marks the document boundaries in the flat ``ranks`` array."""
    table = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
    table["doc_id"], table["lacks_id"], table["tokens"] = (
        doc_ids.fill_null(0),
        doc_ids.is_null(),
        np.diff(offsets),
    )
    body = b"".join(part.tobytes() for part in (table, *varbyte.encode(ranks)))
    return (
        struct.pack(_HEADER_FORMAT, _MAGIC, len(table), len(ranks), zlib.crc32(body))
        + body
    )


def unpack_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Validate and deserialise a block from :func:`pack_block`, returning ``(doc_ids, offsets, ranks)``."""
    magic, document_count, token_count, checksum = struct.unpack_from(
        _HEADER_FORMAT, block
    )
    body = np.frombuffer(block, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("A block of tokens is damaged.")
    table_size = document_count * _DOCUMENT_DTYPE.itemsize
    table, control, data = np.split(
        body, [table_size, table_size + varbyte.control_size(token_count)]
    )
    table = table.view(_DOCUMENT_DTYPE)
    doc_ids = pa.array(table["doc_id"].copy(), mask=table["lacks_id"].copy())
    return (
        doc_ids,
        lengths_to_offsets(table["tokens"]),
        varbyte.decode(control, data, token_count),
    )


def _encode_documents(
    documents: DataFrame, tokenizer: TokenizerFile, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in rechunk_batches(batches, limit=ENCODING_CHUNK_BYTES):
            encoder = encoder or Encoder(tokenizer)
            ids, offsets = encoder.encode(chunk["text"])
            ids_with_eos = to_binary_array(
                np.insert(ids.astype(id_dtype), offsets[1:], end_id),
                offsets + np.arange(len(offsets)),
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids_with_eos})

    texts_df = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return map_texts(texts_df, encode_partition, "doc_id bigint, ids binary")


def _rank_vocabulary(
    encoded_df: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> pa.Table:
    """Rank tokens by descending frequency, breaking ties by ascending token ID.

    Each task emits one partial count per token, and the collected totals are bounded by the vocabulary size.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in rechunk_batches(batches, "ids"):
            counts += np.bincount(
                flatten_bytes(chunk["ids"])[0].view(id_dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = map_texts(
        encoded_df.select("ids"), count_tokens, "token_id bigint, count bigint"
    )
    total_counts = aggregate(
        partial_counts_df, ["token_id"], count="sum(count)"
    ).toArrow()
    sorted_counts = total_counts.sort_by(
        [("count", "descending"), ("token_id", "ascending")]
    )
    return sorted_counts.add_column(0, "rank", pa.array(np.arange(len(sorted_counts))))


def _write_blocks(
    sorted_df: DataFrame, folder_uri: str, ranks: np.ndarray, id_dtype: np.dtype
) -> DataFrame:
    """Write one file per partition and return one index row per block."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder_uri)
        fs.create_dir(root)
        partition_id = TaskContext.get().partitionId()
        entries = []
        filename = f"part-{partition_id:05d}.svb"
        with replacing(fs, f"{root}/{filename}") as stream:
            for chunk in rechunk_batches(
                batches, "ids", BLOCK_TOKENS * id_dtype.itemsize
            ):
                data, offsets = flatten_bytes(chunk["ids"])
                ids = data.view(id_dtype)
                block_offset = stream.tell()
                length = stream.write(
                    pack_block(
                        chunk["doc_id"], offsets // id_dtype.itemsize, ranks[ids]
                    )
                )
                entry = [
                    [partition_id],
                    [filename],
                    [block_offset],
                    [length],
                    chunk["doc_id"].take([0]),
                    [len(ids)],
                ]
                entries.append(
                    pa.record_batch(
                        entry,
                        ["slice", "file", "place", "length", "first_doc_id", "tokens"],
                    )
                )
        yield from entries

    return map_texts(sorted_df, write_partition, _BLOCK_INDEX_SCHEMA)


def _choose_task_count(spark: SparkSession, tokens: int) -> int:
    """Return a task count that bounds task size and uses the cluster's parallelism, capped at the block count."""
    parallelism = min(spark.sparkContext.defaultParallelism, tokens // BLOCK_TOKENS)
    return int(max(math.ceil(tokens / TOKENS_PER_TASK), parallelism, 1))
