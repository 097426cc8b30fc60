"""Exact duplicates found by comparing lists of content-defined chunks.

A text is cut where its own bytes say so, so equal texts get equal chunks. Each
distinct chunk moves through one shuffle, in which its digest is verified to
stand for one content only. Documents are then compared by their recipes, the
ordered lists of chunk digests, and their texts never move again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.corpus import flat_bytes, map_batches, read, staged, text_blocks

CHUNK_BITS = 12  # a cut every 4,096 bytes on average
LONGEST_CHUNK = 1 << 16
DIGEST_BYTES = 16

_WINDOW = 16
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)


def one_space(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each run of ASCII white space within a text by one space."""
    space = _SPACES[data]
    keep = np.ones(len(data), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    starts = ends[:-1][ends[:-1] < len(data)]
    keep[starts] = True
    at = np.concatenate([[0], np.cumsum(keep)])
    return np.where(space, np.uint8(0x20), data)[keep], at[ends]


def chunk_edges(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Offsets that cut the texts into chunks; every text starts a new one.

    A cut follows any 16 bytes whose rolling hash has its top bits clear, and
    only bytes of the same text count. A text's first 16 bytes make no cut, so
    its chunks do not depend on where it lies.
    """
    edge = np.zeros(len(data) + 1, bool)
    if len(data) > _WINDOW:
        total = np.cumsum(_GEAR[data], dtype=np.uint32)
        rolling = total[_WINDOW:] - total[:-_WINDOW]  # of the 16 bytes up to each position
        rolling *= np.uint32(0x9E3779B1)
        edge[_WINDOW + 1 :] = rolling >> np.uint32(32 - CHUNK_BITS) == 0
        cuts = np.flatnonzero(edge)
        text = np.searchsorted(ends, cuts, "right") - 1
        edge[cuts[cuts - ends[text] <= _WINDOW]] = False
    edge[ends] = True
    edges = np.flatnonzero(edge)
    parts = -(-np.diff(edges) // LONGEST_CHUNK)
    if len(parts) and parts.max() > 1:
        more = [np.arange(a, b, LONGEST_CHUNK) for a, b in zip(edges[:-1], edges[1:]) if b - a > LONGEST_CHUNK]
        edges = np.unique(np.concatenate([edges, *more]))
    return edges


def _chunks(block: pa.RecordBatch, digest_bytes: int):
    """Normalised bytes, text offsets, chunk offsets and chunk digests of a block."""
    data, ends = one_space(*flat_bytes(block.column("text")))
    edges = chunk_edges(data, ends)
    view = memoryview(np.ascontiguousarray(data))
    digests = [
        hashlib.blake2b(view[a:b], digest_size=digest_bytes).digest()
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())
    ]
    return view, ends, edges, digests


def exact_groups(docs: DataFrame, digest_bytes: int = DIGEST_BYTES) -> DataFrame:
    """Group the documents (``doc_id``, ``text``) whose texts are equal.

    Texts are equal when they agree after replacing each run of ASCII white
    space by one space; the ends are not trimmed and NULL counts as empty.
    Returns one row per document: ``doc_id``; ``keep_id``, the smallest id of
    its group; ``group_size``; ``kept``; and ``text_sha256`` of the normalised
    text. Rows that repeat an id share its fate, NULL ids lose to any other and
    are kept only in a group without one. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")

    def recipes_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            view, ends, edges, digests = _chunks(block, digest_bytes)
            spans = zip(ends[:-1].tolist(), ends[1:].tolist())
            first = np.searchsorted(edges, ends).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array([hashlib.sha256(view[a:b]).hexdigest() for a, b in spans], pa.string()),
                    pa.ListArray.from_arrays(pa.array(first), pa.array(digests, pa.binary())),
                ],
                names=["doc_id", "text_sha256", "recipe"],
            )

    def contents_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            view, _, edges, digests = _chunks(block, digest_bytes)
            offsets = pa.py_buffer(edges.astype(np.int32))
            contents = pa.Array.from_buffers(pa.binary(), len(digests), [None, offsets, pa.py_buffer(view)])
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), contents], names=["digest", "content"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    recipes = staged(
        map_batches(docs, recipes_of, f"doc_id {kind}, text_sha256 string, recipe array<binary>"), "recipes"
    )
    shared = staged(
        map_batches(docs, contents_of, "digest binary, content binary")
        .groupBy("digest")
        .agg(F.min("content").alias("low"), F.max("content").alias("high"))
        .where("low <> high")
        .select("digest"),
        "shared-digests",
    )
    whole = F.lit("")
    if not shared.isEmpty():
        # A digest of several contents identifies nothing: its documents are
        # told apart by the digest of their whole text as well.
        unsure = (
            recipes.select("text_sha256", F.explode("recipe").alias("digest"))
            .join(shared, "digest", "left_semi")
            .select("text_sha256", F.col("text_sha256").alias("unsure"))
            .distinct()
        )
        recipes = recipes.join(unsure, "text_sha256", "left")
        whole = F.coalesce("unsure", F.lit(""))
    recipes = recipes.withColumn("whole", whole)
    groups = recipes.groupBy("recipe", "whole").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return recipes.join(groups, ["recipe", "whole"]).select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256"
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return exact_groups(read(spark, tables_dir, "documents"))
