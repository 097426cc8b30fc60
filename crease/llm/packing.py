"""Concatenate tokenized documents and cut them into fixed-length sequences.

Two passes over partitions replace one pass over a single stream. The first
tokenizes every document, notes its place within its partition and writes the
ids. Prefix sums over the partitions' token totals, one row per partition, then
give every document its place in the whole stream, so the second pass can cut
each document at the sequence boundaries without seeing its neighbours.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.corpus import map_batches, read, staged, text_blocks
from crease.llm.tokens import column_tokenizer

SEQUENCE_LENGTH = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"


def _id_type(tokenizer_path: str, end_id: int) -> type[np.unsignedinteger]:
    """The narrowest of two types that holds every id."""
    largest = max(column_tokenizer(tokenizer_path).vocabulary - 1, end_id)
    return np.uint16 if largest < 1 << 16 else np.uint32


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write each document's ids, ``end_id`` last, and return the written table.

    Columns: ``doc_id``; ``ids``, 16-bit unsigned where the vocabulary allows,
    else 32-bit; ``doc_tokens``; ``part``, the partition, and ``before``, the
    tokens ahead of the document in it.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = column_tokenizer(tokenizer_path)
        id_type = _id_type(tokenizer_path, end_id)
        part, before = TaskContext.get().partitionId(), 0
        for block in text_blocks(batches, "text"):
            ids, starts = tokenizer.encode(block.column("text"))
            closed = np.insert(ids.astype(id_type), starts[1:], end_id)
            starts = starts + np.arange(len(starts))
            packed = pa.Array.from_buffers(
                pa.large_binary(),
                block.num_rows,
                [None, pa.py_buffer(starts * closed.itemsize), pa.py_buffer(closed)],
            )
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    packed.cast(pa.binary()),
                    pa.array(np.diff(starts)),
                    pa.array(np.full(block.num_rows, part, np.int32)),
                    pa.array(before + starts[:-1]),
                ],
                names=["doc_id", "ids", "doc_tokens", "part", "before"],
            )
            before += int(starts[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, ids binary, doc_tokens long, part int, before long"
    return staged(map_batches(docs.select("doc_id", "text"), encode, schema), "tokens")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH, end_id: int = 0
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of ``length`` tokens.

    Returns one row per piece of a document: ``doc_id``; ``start``, the
    document's ids before the piece; ``length``; ``doc_tokens``, all ids of the
    document with the closing ``end_id``; ``sequence_id`` and ``offset``, where
    the piece lies; and its ``ids`` as little-endian 32-bit unsigned integers.
    Only the last sequence can be short.

    A NULL or empty text is one ``end_id``. Repeated rows and ids are packed
    each on their own, a NULL id stays NULL, other columns are ignored, and an
    empty table gives no pieces.
    """
    tokens = tokenized(docs, tokenizer_path, end_id)
    id_type = _id_type(tokenizer_path, end_id)
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    placed = tokens.join(F.broadcast(firsts), "part").select(  # one row per partition
        "doc_id", "ids", "doc_tokens", (F.col("first") + F.col("before")).alias("at")
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "ids"):
            at, size = (block.column(c).to_numpy() for c in ("at", "doc_tokens"))
            first = at // length
            pieces = (at + size - 1) // length - first + 1
            row = np.repeat(np.arange(len(at)), pieces)
            sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = np.maximum(sequence * length, at[row])
            end = np.minimum((sequence + 1) * length, (at + size)[row])
            # A block's documents follow each other, so its pieces do as well.
            ids = np.frombuffer(b"".join(block.column("ids").to_pylist()), id_type).astype("<u4")
            edges = np.concatenate([[0], np.cumsum(end - begin)])
            packed = pa.Array.from_buffers(
                pa.large_binary(), len(row), [None, pa.py_buffer(edges * 4), pa.py_buffer(ids)]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id").take(pa.array(row)),
                    *(pa.array(x) for x in (begin - at[row], end - begin, size[row], sequence, begin % length)),
                    packed.cast(pa.binary()),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return map_batches(
        placed,
        cut,
        f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into 1,024-token sequences, one row per piece with
    the CRC-32 of its ids in place of the ids themselves."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read(spark, tables_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
