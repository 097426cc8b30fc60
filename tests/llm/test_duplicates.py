"""Exact and near duplicates against brute force, on texts made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
import xxhash

from crease.llm import exact_dedup, simhash
from crease.llm.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint string, recipe int, component string"


def odd_documents():
    rng = random.Random(4)
    words = ["tree", "Stone", "río", "cloud", "path", "42"]
    long = " ".join(rng.choice(words) for _ in range(30_000))
    texts = [None, "", " ", "\n\t ", "one", "ONE", "a b", "a  b", "a\x0bb", "a b ", "a b", long, long.replace(" ", "\n"), long + "."]
    base = [rng.choice(words) for _ in range(400)]
    texts += [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 400, 10)] + ["x" * 200_000] * 2
    return [(i * 7 % 101, text, "clash", 1, "clash") for i, text in enumerate(texts)]


@pytest.mark.parametrize("digest_bytes", [16, 1])  # one byte makes digests clash
def test_exact_groups(spark, digest_bytes):
    rows = odd_documents()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    want = sorted(
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    )
    got = exact_dedup.exact_groups(spark.createDataFrame(rows, SCHEMA), digest_bytes)
    assert sorted(map(tuple, got.collect())) == want


def test_chunks_do_not_depend_on_the_place_of_a_text(spark):
    rng = random.Random(8)
    while True:  # an opening whose 16 bytes ask for a cut
        opening = "".join(rng.choices("abcdefghij", k=16))
        total = sum(exact_dedup._GEAR[list(opening.encode())].tolist()) * 0x9E3779B1 % (1 << 32)
        if total >> (32 - exact_dedup.CHUNK_BITS) == 0:
            break
    rows = [(1, opening + " and more"), (2, "another text"), (3, opening + " and more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {row.doc_id: (row.keep_id, row.group_size, row.kept) for row in exact_dedup.exact_groups(docs).collect()}
    assert found == {1: (1, 2, True), 2: (2, 1, True), 3: (1, 2, False)}


def brute_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of(prints, max_bits):
    """Smallest id reachable over links of at most ``max_bits``."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    group[a], changed = group[b], True
    return group


def test_near_duplicate_groups(spark):
    rows = [row for row in odd_documents() if len(row[1] or "") < 100_000]
    prints = {doc_id: brute_fingerprint(text) for doc_id, text, *_ in rows}
    want = {i: (f"{prints[i]:016x}", group) for i, group in components_of(prints, 2).items()}
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row.doc_id: (row.fingerprint, row.component_id) for row in got} == want


@pytest.mark.parametrize("crowded", [1, 8, 1000])  # all, some and no buckets are split
@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_close_fingerprints_lose_no_link(spark, max_bits, crowded):
    rng = random.Random(max_bits)
    prints = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(300):  # chains and clusters around them
        prints.append(rng.choice(prints) ^ 1 << rng.randrange(64) ^ (1 << rng.randrange(64) if rng.random() < 0.5 else 0))
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    links = simhash.close_fingerprints(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), max_bits, crowded)
    assert all(0 < ((row.a ^ row.b) % (1 << 64)).bit_count() <= max_bits for row in links.collect())
    labels = {row.node: row.component for row in connected_components(links).collect()}
    assert {s: labels.get(s, s) for s in signed} == components_of(signed, max_bits)


def test_searches_are_not_broadcast(spark, monkeypatch):
    plans = {}

    def noted(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return staged(df, purpose)

    staged = simhash.staged
    monkeypatch.setattr(simhash, "staged", noted)
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(20)], "doc_id long, text string")
    simhash.near_duplicate_groups(docs).collect()
    joins = [line for line in plans["matches"].splitlines() if "Join" in line and "Inner" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_groups(none).collect() == []
    assert simhash.near_duplicate_groups(none).collect() == []


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)] + [(5, 5), (None, 3)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1300)}
