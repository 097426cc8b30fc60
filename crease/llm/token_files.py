"""Count the tokens of each document in flat token files that have no index.

A file is nothing but token ids, with an end-of-document id after each text.
Blocks of the files are searched for that id in parallel. A block does not know
where its first document began; a prefix scan over one row per block hands on
the last separator and the number of documents before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.corpus import map_batches, staged

BLOCK_BYTES = 16 << 20


def _opened(path: str) -> pa.NativeFile:
    """A file by the path that Spark gives it, on any file system pyarrow knows."""
    path = re.sub(r"^file:/+", "/", path)
    if "://" not in path:
        return fs.LocalFileSystem().open_input_file(path)
    system, path = fs.FileSystem.from_uri(path)
    return system.open_input_file(path)


def document_token_counts(
    spark: SparkSession, path: str, end_id: int, id_type: str = "<u2", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Token counts of the documents in the token files under ``path``.

    ``id_type`` is the ids' numpy type, such as ``<u2`` or ``<u4``. Returns one
    row per document: ``file``; ``document``, its number in the file from 0;
    ``start``, its first token's place; ``tokens`` without the separator; and
    ``closed``, false for tokens after a file's last separator. Documents
    without tokens count, an empty file has no documents, and bytes that do not
    make up a whole id at a file's end are ignored.
    """
    width = np.dtype(id_type).itemsize
    block = block_bytes // width
    files = spark.read.format("binaryFile").load(path).select("path", F.expr(f"length div {width}").alias("ids"))
    blocks = (
        files.where("ids > 0")
        .select("path", "ids", F.explode(F.sequence(F.lit(0), F.expr("ids - 1"), F.lit(block))).alias("start"))
        .select("path", "start", F.least(F.col("ids") - F.col("start"), F.lit(block)).alias("size"))
    )
    blocks = staged(blocks, "token-blocks")
    tasks = min(10_000, max(1, blocks.count()))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with _opened(row["path"]) as file:
                    data = file.read_at(row["size"] * width, row["start"] * width)
                ends = np.flatnonzero(np.frombuffer(data, id_type) == end_id) + row["start"]
                yield pa.RecordBatch.from_pylist([row | {"ends": pa.scalar(ends, pa.list_(pa.int64()))}], _FOUND)

    found = map_batches(
        blocks.repartition(tasks, "path", "start"), search, "path string, start long, size long, ends array<long>"
    )
    found = staged(found, "separators")
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # The scan carries two numbers a block, not its separators.
    carried = found.select("path", "start", "size", F.size("ends").alias("many"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    carried = carried.select(
        "path",
        "start",
        F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("begun"),
        F.coalesce(F.sum("many").over(earlier), F.lit(0)).alias("documents"),
        F.lead("start").over(Window.partitionBy("path").orderBy("start")).isNull().alias("is_last"),
    )
    joined = found.join(carried, ["path", "start"])
    after = F.transform("ends", lambda end: end + 1)
    begins = F.concat(F.array("begun"), after)
    stop = F.col("start") + F.col("size")
    # The last block closes with what follows its last separator, if anything does.
    open_end = F.when(F.col("is_last") & (F.element_at(begins, -1) < stop), F.array(stop)).otherwise(F.array().cast("array<long>"))
    documents = joined.select(
        "path",
        "documents",
        F.size("ends").alias("many"),
        F.posexplode(F.arrays_zip(F.slice(begins, 1, F.size("ends") + F.size(open_end)).alias("begin"), F.concat("ends", open_end).alias("end"))),
    )
    return documents.select(
        F.col("path").alias("file"),
        (F.col("documents") + F.col("pos")).alias("document"),
        F.col("col.begin").alias("start"),
        (F.col("col.end") - F.col("col.begin")).alias("tokens"),
        (F.col("pos") < F.col("many")).alias("closed"),
    )


_FOUND = pa.schema({"path": pa.string(), "start": pa.int64(), "size": pa.int64(), "ends": pa.list_(pa.int64())})
