"""Identify the language of documents from several kinds of evidence.

Bayes' rule combines what a text looks like with what its markup declares and
with what else its host publishes. Host priors are counted over all documents
and smoothed towards the host's address suffix, and that towards the whole
corpus, so that a host with few documents says little.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.corpus import flat_bytes, map_batches, read, staged, text_blocks

LANGUAGES = ("de", "en", "es", "fr")
TRAINING_ROWS = 300
SURE = 0.5

# Neighbouring trigrams repeat each other's evidence; a third of their sum is
# closer to what independent ones would say.
_TEXT_WEIGHT = 1 / 3
_PRIOR_ROWS = 10.0
_COMMON_TRIGRAMS = 1000.0  # that a language's model starts from
_BUCKET_BITS = 16

_FOLDED = np.full(256, 0x20, np.uint8)  # everything but letters parts words
_FOLDED[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLDED[0x61:0x7B] = np.arange(0x61, 0x7B)
_FOLDED[0x80:] = np.arange(0x80, 0x100)


def trigram_buckets(data: np.ndarray) -> np.ndarray:
    """A hash bucket for each run of three bytes; 0 where it holds no letter."""
    data = _FOLDED[data].astype(np.uint32)
    code = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BUCKET_BITS)
    return np.where(code == 0x202020, np.uint32(0), np.maximum(bucket, np.uint32(1)))


def trigram_counts(sample: DataFrame) -> dict[str, np.ndarray]:
    """How often each trigram bucket occurs in the texts of ``sample`` by ``declared``
    language. Texts are counted where they lie; at most a row per language and
    bucket comes to the driver."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            data, ends = flat_bytes(block.column("text"))
            names = block.column("declared").to_pylist()
            for name in sorted(set(names)):
                total = np.zeros(1 << _BUCKET_BITS, np.int64)
                for row in (i for i, other in enumerate(names) if other == name and ends[i + 1] - ends[i] > 2):
                    total += np.bincount(trigram_buckets(data[ends[row] : ends[row + 1]]), minlength=len(total))
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(total[seen])],
                    names=["declared", "bucket", "n"],
                )

    rows = map_batches(sample, count, "declared string, bucket int, n long").where("bucket > 0")
    counts: dict[str, np.ndarray] = {}
    for name, bucket, n in rows.groupBy("declared", "bucket").agg(F.sum("n")).collect():
        counts.setdefault(name, np.zeros(1 << _BUCKET_BITS))[bucket] = n
    return counts


def trigram_model(counts: list[np.ndarray]) -> np.ndarray:
    """Log-probabilities of trigram buckets, a row per language, up to a constant.

    Each language is smoothed towards what all of them have in common, so that a
    trigram no one has seen speaks for none, however few texts one has.
    """
    shares = [row / row.sum() for row in counts]
    common = (sum(shares) / len(shares) + 1e-3 / len(shares[0])) / (1 + 1e-3)
    model = np.stack([np.log((row + _COMMON_TRIGRAMS * common) / (row.sum() + _COMMON_TRIGRAMS)) for row in counts])
    model -= np.log(common)
    model[:, 0] = 0
    return (model - model.mean(axis=0)).astype(np.float32)


def _text_evidence(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Adds ``letters``, the bytes of letters, and ``evidence``, the log-likelihood
    of each language up to a constant."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            data, ends = flat_bytes(block.column("text"))
            buckets = np.zeros(len(data) + 1, np.uint32)
            if len(data) > 2:
                buckets[: len(data) - 2] = trigram_buckets(data)
            for back in (1, 2):  # trigrams that run into the next text
                buckets[np.maximum(ends[1:] - back, 0)] = 0
            starts = np.minimum(ends[:-1], len(data))
            empty = np.diff(ends) == 0

            def total(values: np.ndarray) -> np.ndarray:
                return np.where(empty, 0, np.add.reduceat(values, starts)) if len(starts) else np.zeros(0)

            sums = np.stack([total(row[buckets].astype(np.float64)) for row in model], axis=1)
            offsets = np.arange(0, sums.size + 1, len(model), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    *(block.column(c) for c in ("doc_id", "declared", "host", "suffix")),
                    pa.array(total(np.append(_FOLDED[data] != 0x20, False).astype(np.int64)).astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(sums.ravel())),
                ],
                names=["doc_id", "declared", "host", "suffix", "letters", "evidence"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, declared string, host string, suffix string, letters long, evidence array<double>"
    return map_batches(docs, score, schema)


def _likeliest(scores: list[Column], languages: tuple[str, ...]) -> Column:
    return F.array_max(F.array(*(F.struct(score.alias("score"), F.lit(name).alias("name")) for score, name in zip(scores, languages))))["name"]


def identify_languages(
    docs: DataFrame,
    languages: tuple[str, ...] = LANGUAGES,
    training_rows: int = TRAINING_ROWS,
    sure: float = SURE,
) -> DataFrame:
    """Identify the language of ``docs``.

    ``docs`` has ``doc_id``, ``text``, ``declared`` (the language its markup
    declares), ``host`` and ``suffix`` (the last part of the host's address);
    the last three may be NULL or hold anything, and then say nothing. A text
    model is fitted on the ``training_rows`` documents of each language with the
    lowest hash among those that declare it; all counts behind declared languages
    and host priors are taken over all documents. One of ``languages`` that no
    document with letters declares can't be told from the others and is never
    returned; without any, no document is accepted.

    Returns one row per document: ``doc_id``; ``language``; ``confidence``, its
    posterior probability; and ``accepted``, false where the text has no letters
    to judge by, NULL and empty ones included, or where the confidence is under
    ``sure``. Without letters ``language`` is NULL. Repeated rows count each.
    """
    declared = F.lower(F.substring("declared", 1, 2))
    docs = docs.select("doc_id", "text", F.when(declared.isin(*languages), declared).alias("declared"), "host", "suffix")
    # Hashes are ranked before texts are read; equal ones all count.
    order = F.xxhash64("doc_id", "declared")
    labelled = docs.where("declared is not null")
    place = F.row_number().over(Window.partitionBy("declared").orderBy("order"))
    hashes = labelled.select("declared", order.alias("order")).withColumn("place", place).where(F.col("place") <= training_rows)
    lowest = {row["declared"]: row["last"] for row in hashes.groupBy("declared").agg(F.max("order").alias("last")).collect()}
    chosen = reduce(Column.__or__, ((F.col("declared") == name) & (order <= last) for name, last in lowest.items()), F.lit(False))
    counts_of = trigram_counts(labelled.where(chosen).select("declared", "text"))
    languages = tuple(name for name in languages if name in counts_of)
    if not languages:
        none = F.lit(None).cast("string").alias("language")
        return docs.select("doc_id", none, F.lit(0.0).alias("confidence"), F.lit(False).alias("accepted"))
    docs = docs.withColumn("declared", F.when(F.col("declared").isin(*languages), F.col("declared")))
    model = trigram_model([counts_of[name] for name in languages])
    scored = _text_evidence(docs, model)
    text = [F.col("evidence")[i] * _TEXT_WEIGHT for i in range(len(languages))]
    telling = F.array_min("evidence") < F.array_max("evidence") if len(languages) > 1 else F.col("letters") > 0
    scored = staged(scored.withColumn("seems", F.when(telling, _likeliest(text, languages))), "language-evidence")

    def counts(name: str) -> list[Column]:
        return [F.count(F.when(F.col("seems") == language, 1)).alias(f"{name}_{language}") for language in languages]

    # How often documents that read like one language declare another.
    claims = scored.where("declared is not null").groupBy("declared").agg(*counts("claim"))
    claims = {row["declared"]: row for row in claims.collect()}  # a row per language
    hosts = scored.groupBy("host", "suffix").agg(*counts("host"))
    suffixes = hosts.groupBy("suffix").agg(*(F.sum(f"host_{x}").alias(f"suffix_{x}") for x in languages))
    overall = hosts.agg(*(F.coalesce(F.sum(f"host_{x}"), F.lit(0)).alias(x) for x in languages)).first()
    rows = sum(overall)

    def smoothed(name: str, language: str, towards: Column) -> Column:
        seen = reduce(Column.__add__, (F.col(f"{name}_{x}") for x in languages))
        return (F.col(f"{name}_{language}") + _PRIOR_ROWS * towards) / (seen + _PRIOR_ROWS)

    base = {x: F.lit((overall[x] + 1) / (rows + len(languages))) for x in languages}
    suffixes = suffixes.select(
        F.col("suffix").alias("of_suffix"), *(smoothed("suffix", x, base[x]).alias(f"s_{x}") for x in languages)
    )
    priors = hosts.join(suffixes, F.col("suffix").eqNullSafe(F.col("of_suffix"))).select(
        F.col("host").alias("of_host"),
        F.col("suffix").alias("on_suffix"),
        *(smoothed("host", x, F.col(f"s_{x}")).alias(f"p_{x}") for x in languages),
    )

    def claim(language: str) -> Column:
        """log P(declared | language), 0 where nothing is declared."""
        total = sum(row[f"claim_{language}"] for row in claims.values())
        logs = F.lit(0.0)
        for name in languages:
            seen = claims[name][f"claim_{language}"] if name in claims else 0
            logs = F.when(F.col("declared") == name, float(np.log((seen + 1) / (total + len(languages))))).otherwise(logs)
        return logs

    same_host = F.col("host").eqNullSafe(F.col("of_host")) & F.col("suffix").eqNullSafe(F.col("on_suffix"))
    joined = scored.join(priors, same_host)
    fused = joined.select(
        "doc_id", "letters", *((text[i] + claim(x) + F.log(f"p_{x}")).alias(x) for i, x in enumerate(languages))
    )
    best = F.greatest(*languages) if len(languages) > 1 else F.col(languages[0])
    odds = reduce(Column.__add__, (F.exp(F.col(x) - best) for x in languages))
    has_text = F.col("letters") > 0
    return fused.select(
        "doc_id",
        F.when(has_text, _likeliest([F.col(x) for x in languages], languages)).alias("language"),
        F.when(has_text, 1 / odds).otherwise(0.0).alias("confidence"),
        (has_text & (1 / odds >= sure)).alias("accepted"),
    )


def document_evidence(docs: DataFrame) -> DataFrame:
    """Documents as ``identify_languages`` takes them; their source is the host."""
    return docs.select(
        "doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from its text, its declared language and its source."""
    return identify_languages(document_evidence(read(spark, tables_dir, "documents")))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, host and address suffix."""
    html = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&\w+;", " ")
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1))
    pages = read(spark, tables_dir, "pages").select(
        F.col("page_id").alias("doc_id"),
        html.alias("text"),
        F.regexp_extract("html", r"(?i)<html\b[^>]*\blang=[\"']?(\w+)", 1).alias("declared"),
        host.alias("host"),
        F.regexp_extract(host, r"\.(\w+)$", 1).alias("suffix"),
    )
    return identify_languages(pages).withColumnRenamed("doc_id", "page_id")
