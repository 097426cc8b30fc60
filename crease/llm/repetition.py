"""Find and collapse stretches of a text that repeat one period of words.

A run of period q repeats its words q places further on. Where it is long
enough, a certain number of neighbouring words must agree at that distance, so
some k-gram of a sparse grid occurs again exactly q words later. Those pairs of
occurrences are the seeds, each extended along its diagonal until words differ.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.corpus import map_batches, text_blocks

MIN_WORDS = 24
MIN_PERIODS = 3

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
RUNS = "array<struct<start:long,length:long,period:long>>"


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base % (1 << 64), np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


class _Grams:
    """Hashes of the k words from each position on, for any k."""

    _up = _powers(_BASE, 1 << 12)
    _down = _powers(pow(_BASE, -1, 1 << 64), 1 << 12)

    def __init__(self, words: np.ndarray):
        n = len(words)
        up, down = self._up, self._down
        if n > len(up):
            up, down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
        self._down_to = down[:n]
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum((words.astype(np.uint64) + np.uint64(1)) * up[:n], out=self._sums[1:])

    def of(self, k: int) -> np.ndarray:
        grams = (self._sums[k:] - self._sums[:-k]) * self._down_to[: len(self._sums) - k]
        return grams ^ grams >> np.uint64(32)


def _agreeing(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` and ``b`` on agree, going up or down by ``step``."""
    most = len(words) - b if step > 0 else a + 1
    done, width = 0, 32
    while done < most:
        width = min(width, most - done)
        if step > 0:
            differ = words[a + done : a + done + width] != words[b + done : b + done + width]
        else:
            differ = (words[a - done - width + 1 : a - done + 1] != words[b - done - width + 1 : b - done + 1])[::-1]
        if differ.any():
            return done + int(differ.argmax())
        done += width
        width *= 4
    return done


def _grid(least: int, shortest: int, periods: int) -> tuple[int, int]:
    """Spacing of the grid and k for runs with a period in ``[least, 2 * least)``.

    At least ``overlap`` neighbouring words of such a run agree with those one
    period on, so they cover a k-gram that starts on the grid.
    """
    overlap = min(max(shortest - lag, (periods - 1) * lag) for lag in range(least, min(2 * least, least + shortest)))
    spacing = max(1, overlap // 2)
    return spacing, overlap - spacing + 1


def _seeds(grams: np.ndarray, least: int, spacing: int) -> tuple[np.ndarray, np.ndarray]:
    """Lags in ``[least, 2 * least)`` and grid positions whose k-gram recurs at that lag.

    An index of all k-grams, sorted by content and position, lists the
    occurrences. There are at most about as many seeds as words.
    """
    order = np.argsort(grams, kind="stable")
    group = np.concatenate([[0], np.cumsum(grams[order[1:]] != grams[order[:-1]])])
    index = group * len(grams) + order
    own = np.empty(len(order), np.int64)
    own[order] = group
    anchors = np.arange(0, len(grams), spacing)
    group_end = (own[anchors] + 1) * len(grams)
    start = group_end - len(grams) + anchors
    low = np.searchsorted(index, np.minimum(start + least, group_end))
    high = np.searchsorted(index, np.minimum(start + 2 * least, group_end))
    counts = high - low
    anchor = np.repeat(anchors, counts)
    place = np.arange(len(anchor)) + np.repeat(low - np.cumsum(counts) + counts, counts)
    return order[place] - anchor, anchor


def periodic_runs(words: np.ndarray, shortest: int = MIN_WORDS, periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in a sequence of word numbers, by start, then period.

    A run is a stretch that its smallest period repeats, that no neighbouring
    word extends, of at least ``shortest`` words and ``periods`` periods.
    """
    runs: list[tuple[int, int, int]] = []
    known: set[tuple[int, int]] = set()
    if len(words) < max(shortest, periods):
        return runs
    grams = _Grams(words)
    classes = [1 << i for i in range((len(words) // periods).bit_length())]
    grids = {least: _grid(least, shortest, periods) for least in classes}
    fewest = np.sort(grams.of(min(k for _, k in grids.values())))
    if not (fewest[1:] == fewest[:-1]).any():
        return runs
    for least, (spacing, k) in grids.items():
        if k + least > len(words):
            continue
        lags, anchors = _seeds(grams.of(k), least, spacing)
        # What a shorter period repeats, its multiples repeat as well: no new run.
        for start, length, period in runs:
            if len(lags) and length > least:
                inside = (anchors >= start) & (anchors + lags <= start + length) & (lags % period == 0)
                lags, anchors = lags[~inside], anchors[~inside]
        order = np.lexsort((anchors, lags))
        lags, anchors = lags[order], anchors[order]
        at = 0
        while at < len(lags):
            lag, anchor = int(lags[at]), int(anchors[at])
            ahead = _agreeing(words, anchor, anchor + lag, 1)
            start = anchor - _agreeing(words, anchor - 1, anchor + lag - 1, -1) if anchor else 0
            length = anchor + ahead - start + lag
            if length >= max(shortest, periods * lag) and (start, length) not in known:
                known.add((start, length))
                runs.append((start, length, lag))
            # The diagonal is covered up to its first difference: go on behind it.
            last = np.searchsorted(lags, lag, "right")
            at += int(np.searchsorted(anchors[at:last], anchor + max(ahead, 1)))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repeated_words(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Marks the words that some run covers after its first period."""
    change = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:-1]) > 0


def collapse_runs(docs: DataFrame, shortest: int = MIN_WORDS, periods: int = MIN_PERIODS) -> DataFrame:
    """Find the periodic runs of ``docs`` (``doc_id``, ``text``) and keep one period of each.

    Words are what ASCII white space parts. Returns one row per document:
    ``doc_id``; ``runs`` with the ``start``, ``length`` and ``period`` of every
    run in words, by start and period; and ``text``, the words that no run
    repeats, joined by one space. Runs may overlap; a word goes if any run
    repeats it. NULL and empty texts have no runs and become empty. Repeated rows
    each get their result; other columns are ignored.
    """

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            found, kept = [], []
            for text in block.column("text").cast(pa.binary()).to_pylist():
                words = _WORD.findall(text or b"")
                number = {word: i for i, word in enumerate(words)}  # equal words get the same
                runs = periodic_runs(np.fromiter(map(number.get, words), np.int64, len(words)), shortest, periods)
                if runs:
                    words = [word for word, gone in zip(words, repeated_words(len(words), runs).tolist()) if not gone]
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                kept.append(b" ".join(words))
            run = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(found, pa.list_(run)), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "text"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), collapse, f"doc_id {kind}, runs {RUNS}, text string")


def run_summary(collapsed: DataFrame) -> DataFrame:
    """One row per document of ``collapse_runs``: how many runs, the one that
    repeats most often (ties: the first, then the shorter period) and digests of
    all runs and of the remaining text."""

    def more_often(best, run):
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    best = collapsed.withColumn("best", F.aggregate("runs", none, more_often))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
