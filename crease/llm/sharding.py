"""Deal documents into a fixed number of shards of near equal size.

Equal texts form a group that should stay together. Sizes are packed best fit
first: the largest item enters the open shard with the least room that still
holds it, found in a balanced tree of the shards' remaining capacities. The
driver packs a bounded number of items whatever the input: groups too large to
mix come one by one, all others are first gathered into parcels.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.corpus import read, staged

SHARDS = 24
PARCELS_PER_SHARD = 256
PIECES_PER_SHARD = 64  # of a group too large for one shard
ROW_BYTES = 8


class _Node(NamedTuple):
    """A node of an AVL tree of (room, shard) pairs."""

    item: tuple[int, int]
    left: _Node | None
    right: _Node | None
    height: int


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _node(item: tuple[int, int], left: _Node | None, right: _Node | None) -> _Node:
    """A node over two trees whose heights differ by at most two, balanced."""
    if _height(left) > _height(right) + 1:
        if _height(left.left) < _height(left.right):
            inner = left.right
            left = _node(inner.item, _node(left.item, left.left, inner.left), inner.right)
        return _node(left.item, left.left, _node(item, left.right, right))
    if _height(right) > _height(left) + 1:
        if _height(right.right) < _height(right.left):
            inner = right.left
            right = _node(inner.item, inner.left, _node(right.item, inner.right, right.right))
        return _node(right.item, _node(item, left, right.left), right.right)
    return _Node(item, left, right, 1 + max(_height(left), _height(right)))


def _added(tree: _Node | None, item: tuple[int, int]) -> _Node:
    if tree is None:
        return _Node(item, None, None, 1)
    if item < tree.item:
        return _node(tree.item, _added(tree.left, item), tree.right)
    return _node(tree.item, tree.left, _added(tree.right, item))


def _removed(tree: _Node, item: tuple[int, int]) -> _Node | None:
    if item < tree.item:
        return _node(tree.item, _removed(tree.left, item), tree.right)
    if item > tree.item:
        return _node(tree.item, tree.left, _removed(tree.right, item))
    if tree.left is None or tree.right is None:
        return tree.left or tree.right
    after = tree.right
    while after.left:
        after = after.left
    return _node(after.item, tree.left, _removed(tree.right, after.item))


def _tightest(tree: _Node | None, size: int) -> tuple[int, int] | None:
    """The smallest (room, shard) whose room holds ``size``."""
    best = None
    while tree:
        if tree.item[0] >= size:
            best, tree = tree.item, tree.left
        else:
            tree = tree.right
    return best


def best_fit(sizes: Iterable[int], capacity: int) -> list[int]:
    """Best-fit-decreasing packing into as few bins of ``capacity`` as it finds.

    Returns the bin of each item. Raises when an item is larger than a bin.
    """
    sizes = list(sizes)
    bins, rooms, opened = [0] * len(sizes), None, 0
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        if size > capacity:
            raise ValueError(f"an item of {size} does not fit into {capacity}")
        found = _tightest(rooms, size)
        if found:
            rooms = _removed(rooms, found)
        else:
            found, opened = (capacity, opened), opened + 1
        bins[item] = found[1]
        rooms = _added(rooms, (found[0] - size, found[1]))
    return bins


def even_packing(sizes: list[int], bins: int) -> list[int]:
    """Best-fit packing into ``bins`` bins of the smallest capacity that suffices."""
    if not sizes:
        return []
    total, largest = sum(sizes), max(sizes)
    least = max(largest, -(-total // bins))
    enough = bisect_left(
        range(least, least + largest + 1), True, key=lambda room: max(best_fit(sizes, room)) < bins
    )
    return best_fit(sizes, least + enough)


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal ``docs`` (``doc_id``, ``text``) into ``shards`` shards near equal in bytes.

    A document's ``size`` is its text's UTF-8 bytes, NULL none, plus 8. Equal
    texts share a shard unless together they exceed its even share; only such a
    group, say a text that makes up a third of all rows, is dealt out in pieces
    of a small part of a shard. Returns one row per document: ``doc_id``,
    ``size``, ``text_crc32``, ``shard`` and ``slot``, the row's place in its
    shard without gaps from 0. Repeated rows and NULL ids are rows like others;
    other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = staged(
        docs.select(
            "doc_id",
            (F.length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("same"),
            F.monotonically_increasing_id().alias("row"),  # ids may be missing or repeated
        ),
        "sizes",
    )
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    parcels = shards * PARCELS_PER_SHARD
    limit, share = max(1, total // parcels), max(1, total // shards)

    # At most `parcels` groups exceed the limit, so both lists below are bounded.
    large = (
        rows.groupBy("same")
        .agg(F.sum("size").alias("bytes"))
        .where(F.col("bytes") > limit)
        .select("same", F.when(F.col("bytes") > share, F.ceil(F.col("bytes") * PIECES_PER_SHARD / share)).otherwise(1).alias("pieces"))
    )
    # Parcels grow from next to nothing to twice the mean: small ones fill gaps.
    place = (F.xxhash64("same").bitwiseAND((1 << 52) - 1) / F.lit(float(1 << 52))).cast("double")
    parcel = F.floor(F.sqrt(place) * parcels)
    piece = F.pmod("row", F.col("pieces"))  # in turn, so pieces are of one size
    held_together = F.struct(
        F.when(F.col("pieces").isNull(), parcel).alias("parcel"),
        F.when(F.col("pieces").isNotNull(), F.col("same")).alias("same"),
        piece.alias("piece"),
    )
    dealt = rows.join(F.broadcast(large), "same", "left").withColumn("item", F.xxhash64(held_together))
    items = dealt.groupBy("item").agg(F.sum("size").alias("bytes")).orderBy("item").collect()
    packed = even_packing([item["bytes"] for item in items], shards)
    where = rows.sparkSession.createDataFrame(
        [(item["item"], shard) for item, shard in zip(items, packed)], "item long, shard int"
    )
    # Slots: count rows per shard and bucket, then number within each bucket.
    bucket = F.pmod(F.xxhash64("row"), F.lit(max(1, count // 50_000))).alias("bucket")
    kept = staged(dealt.join(F.broadcast(where), "item").select("doc_id", "size", "text_crc32", "shard", bucket), "shards")
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        kept.groupBy("shard", "bucket")
        .count()
        .select("shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32"))
    return (
        kept.withColumn("within", within)
        .join(firsts, ["shard", "bucket"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("within") - 1).alias("slot"))
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in one of 24 shards whose sizes in bytes are near equal."""
    return shard_documents(read(spark, tables_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
