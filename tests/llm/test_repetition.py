"""Periodic runs against a plain search over all periods, on texts made up here."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from crease.llm.repetition import collapse_runs, periodic_runs, run_summary


def plain_runs(words, shortest=24, periods=3):
    """Every maximal stretch per period; of one stretch the smallest period counts."""
    found = {}
    for period in range(1, len(words) // periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(shortest, periods * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def odd_texts(rng):
    """Periods within periods, runs that touch or overlap, near misses."""
    for _ in range(400):
        words = []
        while len(words) < rng.randrange(200):
            inner = [rng.choice("abc") for _ in range(rng.randrange(1, 12))]
            period = inner * rng.randrange(1, 4) + [rng.choice("abcd")] * rng.randrange(3)
            words += period * rng.randrange(1, 9) + period[: rng.randrange(len(period) + 1)]
            words += [rng.choice("abcdef") for _ in range(rng.randrange(4))]
        yield words


@pytest.mark.parametrize("shortest, periods", [(24, 3), (5, 2), (40, 4)])
def test_runs_of_odd_texts(shortest, periods):
    for words in odd_texts(random.Random(shortest)):
        runs = periodic_runs(np.array([ord(word) for word in words], np.int64), shortest, periods)
        assert runs == plain_runs(words, shortest, periods), words


def test_very_long_runs_take_little_time():
    assert periodic_runs(np.zeros(1_000_000, np.int64)) == [(0, 1_000_000, 1)]
    assert periodic_runs(np.tile(np.arange(70_000), 4)) == [(0, 280_000, 70_000)]


def test_collapsed_documents(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "ab " * 23, "ab " * 24, "\tx y\n" * 500, "é " * 30 + "end"]
    texts += [" ".join(words) for words in odd_texts(rng)][:60]
    rows = [(i % 50, text, "clash", 1) for i, text in enumerate(texts)]  # some ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    want = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(word for i, word in enumerate(words) if i not in gone)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in (listed, kept)]
        want.append((doc_id, len(runs), *best, runs and 1000 * best[1] // best[2] or None, *digests))
    assert sorted(map(tuple, run_summary(collapse_runs(docs)).collect()), key=str) == sorted(want, key=str)


def test_no_documents(spark):
    assert run_summary(collapse_runs(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
