"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints are searched by multi-index hashing. Each is cut into segments, and
a table holds every fingerprint once under each of its segments. Two fingerprints
that differ in few bits differ in fewer still in one of the segments, so a search
looks up the small Hamming ball around each segment and verifies the complete
distance to what it finds. Fingerprints in crowded buckets, such as those of a
text with very many near copies, are searched by both segments at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.components import connected_components
from crease.llm.corpus import map_batches, read, staged, text_blocks

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = 2
CROWDED = 64  # members above which a bucket is split by the other segment

_WIDTH = 64 // SEGMENTS

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_PART = 1 << 20


def shingle_hashes(text: bytes, words: int) -> Iterator[np.ndarray]:
    """XXH64 (seed 42) of all word shingles of a text, a part of it at a time.

    Letters A-Z are lower-cased and words are split at ASCII white space. A text
    with fewer words is one shingle, one without words has none.
    """
    import xxhash

    digest = partial(xxhash.xxh64_intdigest, seed=42)
    start, carried, found = 0, [], False
    while start < len(text):
        space = _SPACE.search(text, start + _PART)
        stop = space.start() if space else len(text)
        part = carried + text[start:stop].lower().split()
        if len(part) >= words:
            shingles = zip(*(part[i:] for i in range(words)))
            yield np.fromiter(map(digest, map(b" ".join, shingles)), np.uint64)
            found = True
        carried = part[max(0, len(part) - words + 1) :]
        start = stop
    if carried and not found:
        yield np.array([digest(b" ".join(carried))], np.uint64)


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64 bits that are set in over half of the shingle hashes."""
    total, count = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, words):
        for start in range(0, len(hashes), 1 << 16):
            some = hashes[start : start + (1 << 16)]
            bits = np.unpackbits(some.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
            total += np.add.reduce(bits, axis=0, dtype=np.int64)
        count += len(hashes)
    return int(np.packbits(2 * total > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of each document."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            texts = (text.as_buffer() if text.is_valid else b"" for text in block.column("text"))
            prints = np.array([fingerprint(bytes(text), words) for text in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), of, f"doc_id {kind}, fingerprint long")


def hamming_ball(width: int, radius: int) -> list[int]:
    """Masks that change up to ``radius`` of the lowest ``width`` bits, as signed longs."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(width), n)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _spread(prints: DataFrame) -> DataFrame:
    """Distinct fingerprints over all tasks.

    A fingerprint is eight bytes but becomes dozens of keys. Adaptive execution
    sizes tasks by the bytes before that, so the number of tasks is set here, by
    another hash than that of distinct(), whose own shuffle would be reused.
    """
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return prints.select("fingerprint").distinct().repartition(tasks, F.xxhash64("fingerprint"))


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints at most ``max_bits`` apart.

    Every link is of at most ``max_bits``. A close pair has a link of its own or,
    within a bucket of more than ``crowded`` members, is joined by several. Keys
    per fingerprint grow fast with ``max_bits``: 35 on average for two or three
    bits, over 500 from four on.
    """
    prints = _spread(prints)
    segments = [
        F.shiftrightunsigned("fingerprint", i * _WIDTH).bitwiseAND((1 << _WIDTH) - 1) + F.lit(i << _WIDTH)
        for i in range(SEGMENTS)
    ]
    entries = prints.select("fingerprint", F.explode(F.array(*segments)).alias("bucket"))
    full = entries.groupBy("bucket").count().where(F.col("count") > crowded).select("bucket")
    table = entries.join(full, "bucket", "left_anti").select("bucket", F.col("fingerprint").alias("match"))
    table = table.union(full.select("bucket", F.lit(None).cast("long")))  # one row for a crowded bucket

    # Of two neighbouring buckets, the lower one searches the higher one.
    ball = F.array(*map(F.lit, hamming_ball(_WIDTH, max_bits // SEGMENTS)))
    searches = entries.select("fingerprint", F.col("bucket").alias("own"), F.explode(ball).alias("mask"))
    searches = searches.select("fingerprint", "own", F.col("own").bitwiseXOR(F.col("mask")).alias("bucket"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("match")))
    # Spark takes the searches to be as small as the fingerprints they come from and
    # would broadcast them, so both sides are told to meet in a shuffle.
    found = staged(
        searches.where("bucket >= own")
        .select("fingerprint", "bucket")
        .join(table.hint("merge"), "bucket")
        .where(F.col("match").isNull() | ((F.col("fingerprint") != F.col("match")) & (distance <= max_bits)))
        .select("fingerprint", "match"),
        "matches",
    )
    links = found.where("match is not null").select(F.col("fingerprint").alias("a"), F.col("match").alias("b"))
    return links.union(links_in_crowds(found.where("match is null"), max_bits))


def links_in_crowds(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that join close fingerprints without comparing them in pairs.

    Each fingerprint goes to all points up to half of ``max_bits`` away, over all
    segments. Two close ones always meet at a point, and few fit around it however
    many near copies a text has: 65 for two bits. The members of a point link to
    the smallest of the nearer ones, to which all are close.
    """
    near, far = max_bits // 2, (max_bits + 1) // 2
    member, mask = F.col("fingerprint"), F.col("mask")
    ball = F.array(*map(F.lit, hamming_ball(64, far)))
    points = (
        _spread(prints)
        .select("fingerprint", F.explode(ball).alias("mask"))
        .groupBy(member.bitwiseXOR(mask).alias("point"))
        .agg(F.min(F.when(F.bit_count(mask) <= near, member)).alias("b"), F.collect_list(member).alias("members"))
    )
    links = points.where("size(members) > 1 and b is not null").select(F.explode("members").alias("a"), "b")
    return links.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def near_duplicate_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Group the documents (``doc_id``, ``text``) that near-duplicate links connect.

    Returns one row per document: ``doc_id``, its ``fingerprint`` as 16
    hexadecimal digits, and ``component_id``, the smallest id reachable from it.
    A NULL text counts as empty and texts without words share the fingerprint
    zero. Repeated rows stay; a NULL id is never a group's id unless it has no
    other. Other columns are ignored.
    """
    prints = staged(fingerprints(docs, words), "fingerprints")
    labels = connected_components(close_fingerprints(prints, max_bits))
    component = F.coalesce("component", "fingerprint")
    labelled = staged(
        prints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"))
        .join(labels, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "first_id", component.alias("component")),
        "components",
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(smallest, "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group: three-word
    shingles, fingerprints at most two bits apart."""
    return near_duplicate_groups(read(spark, tables_dir, "documents"))
