"""Tables, staged results and flat text blocks shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crease.sources.scratch import work_dir
from crease.sources.tables import table_path

BLOCK_BYTES = 2 << 20
BATCH_BYTES = 8 << 20


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Scan ``<tables_dir>/<table>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, table))


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps start from files that every executor can read, so a lost
    executor costs only its running tasks, and nothing upstream runs twice.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, change: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``df.mapInArrow`` with this package sent along to the Python workers.

    Spark hands over 64 MB of text at a time, which both sides of every task
    hold in memory. A session that sets no limit of its own gets a lower one.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if df.sparkSession.conf.get(limit, None) is None:
        df.sparkSession.conf.set(limit, BATCH_BYTES)
    context = df.sparkSession.sparkContext
    if not any(path.endswith("/crease.zip") for path in context.listFiles):
        package = Path(__file__).parents[1]
        archive = f"{tempfile.mkdtemp(prefix='crease-')}/crease"
        context.addPyFile(shutil.make_archive(archive, "zip", package.parent, package.name))
    return df.mapInArrow(change, schema)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column laid end to end, and its n + 1 offsets.

    NULL counts as empty.
    """
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, ends, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str, most: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, or of one row."""
    for batch in batches:
        _, ends = flat_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + most, "right")) - 1
            stop = max(start + 1, stop)
            yield batch.slice(start, stop - start)
            start = stop
