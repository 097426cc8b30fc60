"""Find and remove personal data, and the terms that would give it away.

Addresses, card and phone numbers are found by their form. A word of the same
document can reveal them as well: where the documents with a word are those
with a certain number, the word points to the number. The corpus tells how
much uncertainty about the number a word leaves, in bits.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.corpus import map_batches, read, staged, text_blocks

KINDS = ("email", "ip", "card", "phone")
LEFT_BITS = 2.3  # a term that leaves less uncertainty about an entity discloses it
CONFIDENCE = 1.96  # standard deviations, for 95 %

_LOCAL_END = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"""[^\x20\x09-\x0D.,;:!?()\[\]"'|]{3,}""")
_TERM_BYTES = bytes(  # what parts terms becomes a space, letters A-Z lower case
    0x20 if chr(b) in "\t\n\x0b\x0c\r.,;:!?()[]\"'|" else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)
)
_HELD_TERMS = 400_000  # counted in a task's memory before they are passed on
_PART = 1 << 20


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def entity_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all entities, by kind in order and then by place.

    Within a kind matches are leftmost and do not overlap; one that fails its
    check (an address part over 255, a wrong check digit, too few or many
    digits) is dropped whole.
    """
    spans, last = [], 0
    for found in _DOMAIN.finditer(text) if "@" in text else ():
        start = found.start()
        while start > last and text[start - 1] in _LOCAL_END:
            start -= 1
        if start < found.start():
            spans.append(("email", start, found.end()))
            last = found.end()
    for found in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in found[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            spans.append(("ip", *found.span()))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 13:
            digits = found[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *found.span()))
    for found in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, found[0])) <= 15:
            spans.append(("phone", *found.span()))
    return spans


def _term_hash(term: bytes) -> int:
    """A signed 64-bit name for a term in lower case."""
    import xxhash

    value = xxhash.xxh64_intdigest(term)
    return value - (1 << 64) if value >> 63 else value


def plain_terms(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[int, int, int]]:
    """Hash, start and end of each term of three or more characters outside all spans."""
    starts, ends = [], []  # of the spans, merged where they overlap
    for start, end in sorted((start, end) for _, start, end in spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    terms = []
    for found in _TERM.finditer(text):
        a, b = found.span()
        after = bisect_right(ends, a)
        if after == len(ends) or b <= starts[after]:
            terms.append((_term_hash(found[0].encode().translate(_TERM_BYTES)), a, b))
    return terms


_TERMS = "array<struct<term:long,start:int,end:int>>"
_SPANS = "array<struct<kind:string,start:int,end:int>>"


def entities(docs: DataFrame) -> DataFrame:
    """Per document row: ``doc_id``; ``row``, a digest that names the row; its
    ``spans``; the digests of its distinct ``entities``; and, if it has any, the
    ``terms`` of its whole text."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            spans, held, terms, rows = [], [], [], []
            for doc_id, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist()):
                text = text or ""
                found = entity_spans(text)
                spans.append([dict(zip(("kind", "start", "end"), span)) for span in found])
                names = dict.fromkeys(f"{kind}:{text[start:end]}" for kind, start, end in found)
                held.append([hashlib.blake2b(name.encode(), digest_size=16).digest() for name in names])
                terms.append([dict(zip(("term", "start", "end"), term)) for term in (plain_terms(text, found) if found else ())])
                rows.append(hashlib.blake2b(f"{doc_id}:{text if found else ''}".encode(), digest_size=16).digest())
            span = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
            term = pa.struct({"term": pa.int64(), "start": pa.int32(), "end": pa.int32()})
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array(rows, pa.binary()),
                    pa.array(spans, pa.list_(span)),
                    pa.array(held, pa.list_(pa.binary())),
                    pa.array(terms, pa.list_(term)),
                ],
                names=["doc_id", "row", "spans", "entities", "terms"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, row binary, spans {_SPANS}, entities array<binary>, terms {_TERMS}"
    return map_batches(docs.select("doc_id", "text"), find, schema)


def term_documents(docs: DataFrame) -> DataFrame:
    """In how many documents each term occurs: ``term``, its hash, and ``n_term``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents: Counter = Counter()

        def counted() -> pa.RecordBatch:
            terms = [term for term in documents if len(term) > 2]
            hashes = np.fromiter(map(_term_hash, terms), np.int64, len(terms))
            numbers = np.fromiter(map(documents.get, terms), np.int64, len(terms))
            return pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(numbers)], names=["term", "n"])

        for block in text_blocks(batches, "text"):
            for text in block.column("text").cast(pa.binary()).to_pylist():
                text = (text or b"").translate(_TERM_BYTES)
                terms, start = set(), 0
                while start < len(text):
                    stop = text.find(b" ", start + _PART)
                    stop = len(text) if stop < 0 else stop
                    terms.update(text[start:stop].split())
                    start = stop
                documents.update(terms)
            if len(documents) > _HELD_TERMS:
                yield counted()
                documents.clear()
        yield counted()

    return map_batches(docs.select("text"), count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n_term"))


def disclosing_terms(docs: DataFrame, found: DataFrame, left_bits: float = LEFT_BITS) -> DataFrame:
    """Terms that give away an entity of their row: ``row`` and ``telling``, their hashes.

    Who knows a term still lacks -log2 p(entity given term) bits of the entity. A
    term that leaves at most ``left_bits`` discloses it, if it tells one bit at
    least. So that few documents do not count as certainty, the probability is
    the lower end of its 95 % confidence interval (Wilson's): 0.21 for a term and
    an entity that only one document has, 0.09 if another document has the term.

    Only hashes are shuffled. Terms in too many documents to tell anything leave
    before they are counted together with the entities.
    """
    mentions = found.select("row", F.explode("entities").alias("entity"))
    # Entities of the same documents have the same terms and are counted as one.
    place = [F.sum(F.xxhash64(F.lit(seed), "row").cast("decimal(20,0)")) for seed in (1, 2)]
    places = mentions.groupBy("entity").agg(F.count("*").alias("n_entity"), F.xxhash64(*place).alias("place"))
    held = staged(mentions.join(places, "entity").select("row", "place", "n_entity").distinct(), "entity-places")
    sure = 2.0**-left_bits
    own_terms = F.array_distinct(F.transform("terms", lambda term: term["term"]))
    rows = found.where(F.size("entities") > 0).select("row", own_terms.alias("terms"))
    both = (
        rows.join(held, "row")
        .select("place", "n_entity", F.explode("terms").alias("term"))
        .groupBy("place", "n_entity", "term")
        .agg(F.count("*").alias("n_both"))
    )
    share, spread = F.col("n_both") / F.col("n_term"), CONFIDENCE**2 / F.col("n_term")
    middle = share + spread / 2
    given_term = (middle - F.sqrt(spread * (share * (1 - share) + spread / 4))) / (1 + spread)
    telling = (
        both.join(term_documents(docs).where(F.col("n_term") > 0), "term")
        .where(F.col("n_both") >= sure * F.col("n_term"))
        .where((given_term >= sure) & (given_term * found.count() >= 2 * F.col("n_entity")))
        .select("place", "term")
    )
    return held.join(telling, "place").groupBy("row").agg(F.collect_set("term").alias("telling"))


def personal_spans(docs: DataFrame, left_bits: float = LEFT_BITS) -> DataFrame:
    """Spans of personal data in ``docs`` (``doc_id``, ``text``), whole texts.

    Returns one row per document: ``doc_id``, ``spans`` of the four kinds of
    entities (``kind``, ``start``, ``end``; characters, end exclusive) in the
    order of ``entity_spans``, and ``terms``, spans of the kind ``term`` that
    would disclose an entity of the same document, wherever they stand in it.
    NULL and empty texts have none. Repeated rows each get their spans; other
    columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    found = staged(entities(docs), "entities")
    none = F.array().cast(_SPANS)
    told = F.filter("terms", lambda term: F.array_contains("telling", term["term"]))
    terms = F.transform(told, lambda term: F.struct(F.lit("term").alias("kind"), term["start"], term["end"]))
    with_spans = found.where(F.size("spans") > 0).join(disclosing_terms(docs, found, left_bits), "row", "left")
    return with_spans.select("doc_id", "spans", F.coalesce(terms, none).alias("terms")).union(
        found.where(F.size("spans") == 0).select("doc_id", "spans", none)
    )


def sanitized(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` (unique ``doc_id``, ``text``) with all of ``personal_spans`` taken out.

    An entity is generalised to its kind, as in ``[email]``; a disclosing term
    is removed. Where spans overlap, the one that starts first covers both.
    """
    every = F.sort_array(F.transform(F.concat("spans", "terms"), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def cut(state, span):
        mark = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        gap = F.substring("text", state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        text = F.when(span["start"] >= state["at"], F.concat(state["done"], gap, mark)).otherwise(state["done"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), text.alias("done"))

    rest = F.aggregate("every", start, cut)
    text = F.concat(rest["done"], F.expr("substring(text, rest.at + 1)"))
    joined = docs.select("doc_id", "text").join(spans.select("doc_id", every.alias("every")), "doc_id")
    return joined.withColumn("rest", rest).select("doc_id", text.alias("text"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans as text."""

    def listed(spans: str):
        one = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(one, ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS
    ]
    return personal_spans(read(spark, tables_dir, "documents")).select(
        "doc_id",
        *counts,
        F.sha2(listed("spans").cast("binary"), 256).alias("base_sha256"),
        F.concat_ws(",", F.nullif(listed("spans"), F.lit("")), F.nullif(listed("terms"), F.lit(""))).alias("spans"),
    )
