"""How far the words of each source diverge from those of its language.

Words are counted once per source. Everything after that works on cells: all
words with the same count in a source and in its language have the same score,
so a score is worked out per cell, cells are ranked by how many words they
stand for, and only the cells that reach the wanted ranks are expanded again.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.corpus import map_batches, read, staged, text_blocks

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000

_HELD_TERMS = 400_000  # counted in a task's memory before they are passed on
_PART = 1 << 20
# Letters A-Z in lower case; all other ASCII characters part terms.
_TERM_BYTES = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def _count(text: bytes, occurrences: Counter, documents: Counter) -> None:
    text = text.translate(_TERM_BYTES)
    start, seen = 0, set()
    while start < len(text):
        stop = text.find(b" ", start + _PART)
        stop = len(text) if stop < 0 else stop
        terms = text[start:stop].split()
        occurrences.update(terms)
        seen.update(terms)
        start = stop
    documents.update(seen)


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def release() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in held.items():
            terms = pa.array(occurrences.keys(), pa.binary()).cast(pa.string())
            n = len(terms)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.repeat(pa.scalar(lang, pa.string()), n),
                    pa.repeat(pa.scalar(source, pa.string()), n),
                    terms,
                    pa.array(occurrences.values(), pa.int64()),
                    pa.array(map(documents.__getitem__, occurrences), pa.int64()),
                ],
                names=["lang", "source", "term", "n", "documents"],
            )
        held.clear()

    for batch in batches:
        for block in text_blocks([batch], "text"):
            texts = block.column("text").cast(pa.binary()).to_pylist()
            for lang, source, text in zip(block.column("lang").to_pylist(), block.column("source").to_pylist(), texts):
                _count(text, *held[lang, source])
            if sum(len(occurrences) for occurrences, _ in held.values()) > _HELD_TERMS:
                yield from release()
    yield from release()


def _share(count: str | Column, total: str) -> Column:
    """1 + floor(SCALE * (count + 1) / total), exact at any count."""
    count = F.col(count) if isinstance(count, str) else count
    scaled = (count + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", scaled, F.col(total).cast("decimal(20,0)")) + 1


def _score(p: str, q: str) -> Column:
    """floor((p - q)^2 / q)"""
    return F.call_function("div", (F.col(p) - F.col(q)) * (F.col(p) - F.col(q)), F.col(q))


def kept_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Terms in at least ``min_documents`` documents of their language: ``lang``,
    ``term``, ``lang_n`` and ``held``, its count in each source that has it."""
    counts = map_batches(docs, _counts, "lang string, source string, term string, n long, documents long")
    return (
        counts.repartition("lang", "term")  # serves both aggregations
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .groupBy("lang", "term")
        .agg(
            F.sum("n").alias("lang_n"),
            F.sum("documents").alias("documents"),
            F.sort_array(F.collect_list(F.struct("source", "n"))).alias("held"),
        )
        .where(F.col("documents") >= min_documents)
        .select("lang", "term", "lang_n", "held")
    )


def _top_terms(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms of each group that it uses more than its language does."""
    used = terms.select("lang", "term", "lang_n", F.inline("held"))
    group = ["lang", "source"]
    cells = (
        used.groupBy(*group, "n", "lang_n")
        .agg(F.count("*").alias("terms"))
        .join(groups, group)
        .withColumn("p", _share("n", "total"))
        .withColumn("q", _share("lang_n", "lang_total"))
        .where("p > q")
        .select(*group, "n", "lang_n", "terms", _score("p", "q").alias("value"))
    )
    # Cells of one value rank together. Each value stands for a term at least, so
    # the first `top` values are enough.
    down = Window.partitionBy(*group).orderBy(F.desc("value"))
    before = F.coalesce(F.sum("terms").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = (
        cells.groupBy(*group, "value")
        .agg(F.sum("terms").alias("terms"))
        .withColumn("place", F.row_number().over(down))
        .where(F.col("place") <= top)
        .withColumn("before", before)
        .where(F.col("before") < top)
        .select(*group, "value")
    )
    reached = cells.join(values, [*group, "value"]).select(*group, "n", "lang_n", "value")
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("value"), "term"))
    return (
        used.join(reached, [*group, "n", "lang_n"])
        .withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    )


def _source_pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Every source against every other one of its language, over all terms.

    Only terms that both sources use are looked at pair by pair. All others have
    the count 0 on one side, where the counts of the other side are enough; a
    term of both is first taken out of those.
    """
    one = groups.select("lang", "source", "total", "vocabulary", _share(F.lit(0), "total").alias("none"))
    this = one.select("lang", "source", F.col("total").alias("p_total"), F.col("none").alias("p0"), "vocabulary")
    other = one.select("lang", F.col("source").alias("item"), F.col("total").alias("q_total"), F.col("none").alias("q0"))
    pairs = this.join(other, "lang").where("source <> item")

    same_counts = terms.groupBy("lang", "held").agg(F.count("*").alias("terms"))
    both = (
        same_counts.select("lang", "terms", "held", F.inline("held"))
        .join(this, ["lang", "source"])
        .select("lang", "terms", "source", "p0", _share("n", "p_total").alias("p"), F.inline("held").alias("item", "m"))
        .where("source <> item")
        .join(other, ["lang", "item"])
        .withColumn("q", _share("m", "q_total"))
        .withColumn("sum", F.col("terms") * (_score("p", "q") - _score("p", "q0") - _score("p0", "q") + _score("p0", "q0")))
        .groupBy("lang", "source", "item")
        .agg(F.sum("sum").alias("sum"))
    )
    counts = (
        terms.select("lang", F.inline("held")).groupBy("lang", "source", "n").agg(F.count("*").alias("terms"))
    )
    ours = (
        counts.join(pairs, ["lang", "source"])
        .withColumn("p", _share("n", "p_total"))
        .withColumn("sum", F.col("terms") * (_score("p", "q0") - _score("p0", "q0")))
    )
    theirs = (
        counts.withColumnRenamed("source", "item")
        .join(pairs, ["lang", "item"])
        .withColumn("q", _share("n", "q_total"))
        .withColumn("sum", F.col("terms") * (_score("p0", "q") - _score("p0", "q0")))
    )
    unused = pairs.withColumn("sum", F.when(F.col("vocabulary") > 0, F.col("vocabulary") * _score("p0", "q0")).otherwise(0))
    columns = ["lang", "source", "item", "sum"]
    summed = (
        unused.select(columns)
        .union(ours.select(columns))
        .union(theirs.select(columns))
        .union(both.select(columns))
        .groupBy("lang", "source", "item")
        .agg(F.sum("sum").alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return summed.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Rank what sets each source of ``docs`` (``lang``, ``source``, ``text``) apart.

    A term is a run of letters A-Z, lower-cased, and non-ASCII characters; a
    language keeps those in at least ``min_documents`` of its documents. A
    source gives a term the share (n + 1) / (N + V) of a billion, with n its
    occurrences there, N those of all V kept terms; a language does so too. The
    score of shares p against q is (p - q)^2 / q, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:
    part ``pair`` compares a source with each other source of the language over
    all kept terms; part ``term`` has the ``top`` terms that it uses more than the
    language does. Equal values rank by item in UTF-8 order.

    NULL languages, sources and texts count as empty. A source without kept
    terms still has its pairs, a language with one source has none. Repeated
    rows are documents like others; other columns are ignored.
    """
    docs = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    terms = staged(kept_terms(docs, min_documents), "kept-terms")
    languages = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_n").alias("lang_n"))
    sizes = terms.select("lang", F.inline("held")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    vocabulary = F.coalesce("v", F.lit(0))
    groups = staged(
        docs.select("lang", "source")
        .distinct()
        .join(languages, "lang", "left")
        .join(sizes, ["lang", "source"], "left")
        .select(
            "lang",
            "source",
            vocabulary.alias("vocabulary"),
            # A language that keeps no term has nothing to divide; 1 keeps its rows.
            F.greatest(F.coalesce("n", F.lit(0)) + vocabulary, F.lit(1)).alias("total"),
            F.greatest(F.coalesce("lang_n", F.lit(0)) + vocabulary, F.lit(1)).alias("lang_total"),
        ),
        "source-sizes",
    )
    return _source_pairs(terms, groups).union(_top_terms(terms, groups, top))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What sets the sources of the documents table apart, by language."""
    return source_divergence(read(spark, tables_dir, "documents"))
