"""Remove passages that documents repeat, found as runs of three equal lines.

A long line is a passage by itself, and so is a whole text of fewer lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.corpus import read, staged

WINDOW_LINES = 3
LINE_WORDS = 50  # a line of more words is a passage by itself


def _windows(lines: Column, size: int) -> Column:
    """Two 64-bit hashes of every passage that has text, with its first line and ``size``.

    Passages are runs of ``size`` consecutive lines, lines of over ``LINE_WORDS``
    words, and whole texts of fewer than ``size`` lines.
    """

    starts = F.greatest(F.size(lines) - (size - 1), F.lit(0))
    runs = F.arrays_zip(*(F.slice(lines, i + 1, starts).alias(f"l{i}") for i in range(size)))

    def hashed(run: Column, at: Column) -> Column:
        trimmed = [F.trim(run[f"l{i}"]) for i in range(size)]
        return F.struct(
            (at + 1).alias("line"),
            F.lit(size).alias("size"),
            F.xxhash64(*trimmed).alias("h1"),
            F.xxhash64(F.lit(size), *trimmed).alias("h2"),
            (F.length(F.concat(*trimmed)) > 0).alias("has_text"),
        )

    def long_line(line: Column, at: Column) -> Column:
        trimmed = F.trim(line)
        words = F.when(F.length(trimmed) > 2 * LINE_WORDS, F.size(F.split(trimmed, r"\s+"))).otherwise(0)
        return F.struct(
            (at + 1).alias("line"),
            F.lit(1).alias("size"),
            F.xxhash64(F.lit("line"), trimmed).alias("h1"),
            F.xxhash64(F.lit("one line"), trimmed).alias("h2"),
            (words > LINE_WORDS).alias("has_text"),
        )

    every = F.transform(lines, lambda line: F.trim(line))
    whole = F.struct(
        F.lit(1).alias("line"),
        F.size(lines).alias("size"),
        F.xxhash64(F.lit("text"), F.size(lines), every).alias("h1"),
        F.xxhash64(F.lit("whole text"), F.size(lines), every).alias("h2"),
        ((F.size(lines) < size) & (F.length(F.array_join(every, "")) > 0)).alias("has_text"),
    )
    windows = F.concat(F.transform(runs, hashed), F.transform(lines, long_line), F.array(whole))
    return F.filter(windows, lambda window: window["has_text"])


def repeated_lines_removed(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """Drop from ``docs`` (``doc_id``, ``text``) every later copy of a repeated passage.

    A passage is a run of at least ``size`` lines, a line of over 50 words, or a
    whole text of fewer than ``size`` lines that equals another whole text. Lines
    are compared without the spaces around them, and blank passages do not
    count. Its first occurrence, by
    ``doc_id`` and then by line, stays. Returns one row per document:
    ``doc_id``, ``text`` with the remaining lines, ``lines`` it had and
    ``removed``, the runs of lines removed (``first``, ``last``), counted from 1.

    NULL text stays NULL with no lines. Rows that repeat an id are one document
    in the order of occurrences, so a repeated row with the same text keeps its
    lines; a NULL id comes before any other. Other columns are ignored.
    """
    lines = F.split("text", "\n", -1)
    doc = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    windows = staged(
        # The text is hashed before its windows become rows, not for each of them.
        docs.select(doc.alias("doc"), _windows(lines, size).alias("windows"))
        .select("doc", F.explode("windows").alias("w"))
        .select("doc", "w.line", "w.size", "w.h1", "w.h2"),
        "line-windows",
    )
    first = (
        windows.groupBy("h1", "h2")
        .agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    # A later copy that overlaps the first one spares the lines of the first.
    begin = F.when(
        F.col("doc").eqNullSafe(F.col("first.doc")), F.greatest("line", F.col("first.line") + F.col("size"))
    ).otherwise(F.col("line"))
    later = (
        windows.join(first, ["h1", "h2"])
        .where("not (doc <=> first.doc and line = first.line)")
        .select("doc", begin.alias("begin"), (F.col("line") + F.col("size") - 1).alias("end"))
        .where("begin <= end")
    )
    # Merge overlapping spans before gathering them: one row per removed run.
    before = Window.partitionBy("doc").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("doc").orderBy("begin", "end")
    merged = (
        later.withColumn("new", (F.col("begin") > F.coalesce(F.max("end").over(before), F.lit(-1)) + 1).cast("int"))
        .withColumn("run", F.sum("new").over(upto))
        .groupBy("doc", "run")
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    )
    covered = merged.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct(F.col("begin").alias("first"), F.col("end").alias("last")))).alias("runs")
    )
    marked = docs.select("doc_id", "text", doc.alias("doc")).join(covered, "doc", "left")

    # Marks for all lines, laid out run by run, so that lines and runs are walked once.
    last_before = F.slice(F.concat(F.array(F.lit(0)), F.col("runs")["last"]), 1, F.size("runs"))

    def marks(run: Column, before: Column) -> Column:
        return F.concat(
            F.array_repeat(F.lit(True), run["first"] - before - 1), F.array_repeat(F.lit(False), run["last"] - run["first"] + 1)
        )

    rest = F.size(lines) - F.element_at("runs", -1)["last"]
    stays = F.concat(F.flatten(F.zip_with("runs", last_before, marks)), F.array_repeat(F.lit(True), rest))
    kept = F.filter(F.zip_with(lines, stays, lambda line, stay: F.when(stay, line)), lambda line: line.isNotNull())
    return marked.select(
        "doc_id",
        F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.greatest(F.size(lines), F.lit(0)).alias("lines"),
        F.coalesce("runs", F.array().cast("array<struct<first:int,last:int>>")).alias("removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return repeated_lines_removed(read(spark, tables_dir, "documents"))
