"""Writers and read-back for the layered tables and dashboard files.

Writes replace their target in full (``overwrite``) unless asked to replace
only the partitions present in the new rows. Reads always declare the schema,
so ``match_id`` keeps its text form (leading zeros included), NULL partition
values come back as NULL, and an empty table still has its columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# On a local path without Hadoop's native library, each new folder and file starts a
# process that sets its permissions. The plain local file system leaves out the checksum
# file beside each file; Parquet pages hold checksums of their own. Other stores ignore this.
LOCAL_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


# A partitioned write takes its time by the folder, not by the byte. Rebalanced rows have
# one writer a folder anyway, so joining small shuffle partitions would save no file and
# leave a few long tasks, the last of which runs alone.
MANY_WRITERS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold while a write or a stream starts, and no longer."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def for_write(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """``df`` rebalanced on the partition columns, ready for a partitioned
    write (unchanged when there are none).

    All folders of a match go to one writer, which makes the match's own folder
    once and moves it into place whole."""
    if not partition_by:
        return df
    return df.hint("rebalance", *(["match_id"] if "match_id" in partition_by else partition_by))


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    touched_partitions_only: bool = False,
) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier contents.

    With ``partition_by`` the rows are first rebalanced by :func:`for_write`, so each
    partition folder gets a few large files instead of one small file per task;
    adaptive execution splits a hot partition value across several writers
    instead of sending it to one. With ``touched_partitions_only`` only the
    partition folders present in ``df`` are replaced and every other folder is
    left in place.
    """
    writer = for_write(df, partition_by).write.mode("overwrite").options(**LOCAL_FILES)
    if not partition_by:
        return writer.parquet(path)
    writer = writer.partitionBy(*partition_by)
    if touched_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    with settings(df.sparkSession, MANY_WRITERS):
        writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table written by :func:`write_table` (or a streaming file
    sink) with its declared schema, columns in schema order.

    Unless the session says otherwise, folders are listed by as many tasks as a shuffle
    has partitions; Spark would start one for each folder, up to 10,000."""
    tasks = spark.conf.get(_LISTING_TASKS, None) or spark.conf.get("spark.sql.shuffle.partitions")
    with settings(spark, {_LISTING_TASKS: tasks}):
        found = spark.read.schema(schema).parquet(path)
    return found.select(*schema.fieldNames())


def write_json_lines(df: DataFrame, path: str, nulls: bool = False) -> None:
    """Write one JSON object per row, replacing earlier contents. NULL fields
    are omitted from the objects unless ``nulls`` is set, which lets readers
    that infer the schema see a column without values."""
    df.write.mode("overwrite").option("ignoreNullFields", not nulls).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read JSON lines with a declared schema (columns in schema order, missing
    fields NULL), or with an inferred schema whose columns come back in
    alphabetical order when ``schema`` is None."""
    if schema is None:
        return spark.read.json(path)
    return spark.read.schema(schema).json(path).select(*schema.fieldNames())
