"""Find benchmark passages in documents by the q-gram lemma.

An edit destroys at most q of a passage's q-grams, so a copy with few edits
still shares many of them, on nearly the same diagonal. Shared q-grams are
counted in overlapping diagonal bands; a band that reaches the lemma's bound is
verified by a banded alignment, all others are ruled out for certain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crease.llm.corpus import flat_bytes, map_batches, read, text_blocks

GRAM = 12
EDIT_RATE = 0.07
SHORTEST = 40  # bytes of an item that may have edits
LONG = 240  # bytes from which on a part of an item counts too
LONGEST_PART = 400
PAIRS = 2 << 20  # of equal q-grams counted at a time
BLOCK_ITEMS_BYTES = 4 << 20

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[0x41:0x5B] += 0x20
_FOLDED[0x09:0x0E] = 0x20
_FILTER_BITS = 22
_LETTERS = np.zeros(256, bool)  # folded bytes within a word
_LETTERS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class GramIndex(NamedTuple):
    """The q-grams of a block of benchmark items."""

    ids: list  # item ids, of items, then of parts, then of short items
    texts: list[np.ndarray]  # folded bytes
    whole: list[int]  # the item that each is or belongs to
    budget: np.ndarray  # edits allowed per item
    need: np.ndarray  # q-grams that a copy within the budget shares at least
    present: np.ndarray  # a bit table that most other q-grams miss
    grams: np.ndarray  # sorted codes of all q-grams
    item: np.ndarray  # the item of each
    place: np.ndarray  # and the place in it
    short: object | None  # finds the short items


def gram_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit code for each run of ``GRAM`` bytes."""
    count = len(data) - GRAM + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    tail = words[GRAM - 8 : GRAM - 8 + count] * np.uint64(0xC2B2AE3D27D4EB4F)
    return (words[:count] ^ (tail >> np.uint64(29)) ^ tail) * np.uint64(0x9E3779B97F4A7C15)


def _parts(text: np.ndarray) -> list[np.ndarray]:
    """Half-overlapping parts of a long item. A quote of half of it, or of 600 bytes,
    holds one whole."""
    size = min(len(text) // 3, LONGEST_PART)
    if len(text) < LONG:
        return []
    return [text[max(0, min(at, len(text) - size)) :][:size] for at in range(0, len(text) - size // 2, size // 2)]


def _finder(texts: list[np.ndarray], first: int) -> object | None:
    """An automaton that finds any of ``texts``, each named by its number from ``first`` on."""
    import ahocorasick

    found: dict[str, list[int]] = {}
    for number, text in enumerate(texts, first):
        found.setdefault(text.tobytes().decode("latin-1"), []).append(number)
    automaton = ahocorasick.Automaton()
    for text, numbers in found.items():
        automaton.add_word(text, (len(text), numbers))
    automaton.make_automaton()
    return automaton if found else None


def gram_index(items: list[tuple[object, str]], edit_rate: float) -> GramIndex:
    """Index ``(item_id, text)`` pairs. Blank texts are left out."""
    folded = [(item, _FOLDED[np.frombuffer(text.encode(), np.uint8)]) for item, text in items]
    entries = [(item, text, i) for i, (item, text) in enumerate(pair for pair in folded if len(pair[1]) >= SHORTEST)]
    entries += [(item, part, whole) for item, text, whole in entries for part in _parts(text)]
    brief = [(item, text.tobytes().strip()) for item, text in folded if len(text) < SHORTEST]
    brief = [(item, np.frombuffer(text, np.uint8)) for item, text in brief if text]
    texts = [text for _, text, _ in entries]
    sizes = np.array([len(text) for text in texts], np.int64)
    budget = np.minimum(sizes * edit_rate, (sizes - GRAM) / GRAM).astype(np.int64)
    codes = [gram_codes(text) for text in texts]
    grams = np.concatenate([np.zeros(0, np.uint64), *codes])
    order = np.argsort(grams, kind="stable")
    present = np.zeros(1 << _FILTER_BITS, bool)
    present[grams >> np.uint64(64 - _FILTER_BITS)] = True
    return GramIndex(
        [entry[0] for entry in (*entries, *brief)],
        texts + [text for _, text in brief],
        [whole for _, _, whole in entries] + list(range(len(entries), len(entries) + len(brief))),
        budget,
        sizes - GRAM + 1 - GRAM * budget,
        present,
        grams[order],
        np.repeat(np.arange(len(codes)), np.array([len(c) for c in codes], np.int64))[order],
        np.concatenate([np.zeros(0, np.int64), *(np.arange(len(c)) for c in codes)])[order],
        _finder([text for _, text in brief], len(entries)),
    )


def candidates(data: np.ndarray, index: GramIndex) -> tuple[np.ndarray, np.ndarray]:
    """Items and the diagonals at which ``data`` may hold a copy of them.

    A copy within the budget keeps to diagonals at most ``budget`` apart. Bands
    twice that wide start every ``budget`` diagonals, so one holds it whole.
    """
    codes = gram_codes(data)
    places = np.flatnonzero(index.present[codes >> np.uint64(64 - _FILTER_BITS)])
    first = np.searchsorted(index.grams, codes[places], "left")
    equal = np.searchsorted(index.grams, codes[places], "right") - first
    found, shared = np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Repetitive texts have very many equal q-grams, so they are counted in slices.
    cuts = np.unique(np.searchsorted(np.cumsum(equal), np.arange(0, equal.sum() + PAIRS, PAIRS)))
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(places)]):
        low, many = first[a:b], equal[a:b]
        at = np.repeat(places[a:b], many)
        gram = np.arange(len(at)) + np.repeat(low - np.cumsum(many) + many, many)
        item = index.item[gram]
        band = (at - index.place[gram] + len(data)) // np.maximum(index.budget[item], 1)
        keys, counts = _counted(item, band)
        found, which = np.unique(np.concatenate([found, keys, keys - 1]), return_inverse=True)
        shared = np.bincount(which, np.concatenate([shared, counts, counts]), len(found)).astype(np.int64)
    item, band = found >> 32, found & 0xFFFFFFFF
    enough = shared >= index.need[item]
    return item[enough], band[enough] * np.maximum(index.budget[item[enough]], 1) - len(data)


def _counted(item: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys ``item << 32 | band`` with their counts, without sorting where
    few items have most of the pairs."""
    if not len(item):
        return item, item
    items = np.flatnonzero(np.bincount(item))
    low, span = band.min(), int(band.max() - band.min()) + 1
    if len(items) * span > 4 * len(item):
        return np.unique(item << 32 | band, return_counts=True)
    rank = np.zeros(items[-1] + 1, np.int64)
    rank[items] = np.arange(len(items))
    counts = np.bincount(rank[item] * span + band - low)
    keys = np.flatnonzero(counts)
    return items[keys // span] << 32 | keys % span + low, counts[keys]


def aligned(text: np.ndarray, data: np.ndarray, diagonal: int, width: int, budget: int) -> tuple[int, int, int] | None:
    """Align ``text`` with any stretch of ``data`` on ``width`` diagonals.

    Returns the fewest edits with the stretch's start and end, or None when
    more than ``budget`` are needed.
    """
    far = len(text) + budget + 1
    shift = np.arange(width)
    columns = diagonal + shift  # data consumed before the first row, by diagonal
    cost = np.where((columns >= 0) & (columns <= len(data)), 0, far)
    start = columns.copy()
    padded = np.zeros(len(text) + width + 1, np.int16) - 1  # data under the band
    low, high = max(diagonal, 0), min(diagonal + len(padded), len(data))
    if high > low:
        padded[low - diagonal : high - diagonal] = data[low:high]
    for row, byte in enumerate(text):
        step = cost + (padded[row : row + width] != byte)  # same diagonal
        above = np.append(cost[1:] + 1, far)  # a byte of the text left out
        best = np.where(above < step, above, step)
        origin = np.where(above < step, np.append(start[1:], 0), start)
        # Extra bytes of the data: move right along the row at one edit each.
        level = (best - shift) * width + shift
        source = np.minimum.accumulate(level) % width
        cost = best[source] + shift - source
        start = origin[source]
        inside = (columns + row + 1 >= 0) & (columns + row + 1 <= len(data))
        cost = np.where(inside, cost, far)
        if cost.min() > budget:
            return None
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), int(columns[end] + len(text))


def leaks(data: np.ndarray, ends: np.ndarray, index: GramIndex) -> dict[tuple[int, int], tuple[int, int, int]]:
    """(edits, start, end) of the first copy by text and item, in texts laid end to end.

    Neighbouring bands may hold the same copy, so the best of them counts.
    Where a text does not hold a whole item, the longest stretch of a part counts.
    """
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    copy: dict[tuple[int, int], int] = {}  # the diagonal at which each was found first
    for item, diagonal in zip(*(x.tolist() for x in candidates(data, index))):
        text, budget = index.texts[item], int(index.budget[item])
        middle = min(max(diagonal + len(text) // 2 + budget, 0), len(data) - 1)
        row = int(np.searchsorted(ends, middle, "right")) - 1
        if item != index.whole[item] and (row, index.whole[item]) in best:
            continue
        if (row, item) in best and (best[row, item][0] == 0 or diagonal > copy[row, item] + 2 * max(budget, 1)):
            continue
        doc, band = data[ends[row] : ends[row + 1]], diagonal
        diagonal, width = diagonal - budget - int(ends[row]), 4 * max(budget, 1)
        near = max(diagonal, 0)
        same = doc[near : diagonal + width + len(text)].tobytes().find(text.tobytes())
        if same >= 0:  # nothing to align
            found = (0, near + same, near + same + len(text))
        else:
            found = aligned(text, doc, diagonal, width, budget)
        if found and ((row, item) not in best or found < best[row, item]):
            best[row, item] = found
            copy.setdefault((row, item), band)
    for end, (size, items) in index.short.iter(data.tobytes().decode("latin-1")) if index.short else ():
        start, end = end + 1 - size, end + 1
        row = int(np.searchsorted(ends, start, "right")) - 1
        a, b = int(ends[row]), int(ends[row + 1])
        if end <= b and not (start > a and _LETTERS[data[start - 1]] or end < b and _LETTERS[data[end]]):
            for item in items:
                best.setdefault((row, item), (0, start - a, end - a))
    held: dict[tuple[int, int], tuple[int, int, int]] = {}
    for (row, item), found in sorted(best.items()):  # whole items come before their parts
        key = row, index.whole[item]
        if key not in held or key not in best and found[2] - found[1] > held[key][2] - held[key][1]:
            held[key] = found
    return held


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """Find the items of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    An item is found where a stretch of a document equals it up to
    ``edit_rate`` edits per byte, ignoring the case of A-Z and the kind of white
    space. Returns one row per document row and item: ``doc_id``, ``item_id``,
    ``edits``, and ``start`` and ``end``, the UTF-8 bytes of the stretch.

    Of items of 240 bytes or more a part is enough: a third, 400 bytes at most.
    Items under 40 bytes have no edits and must stand between other than letters
    and digits; callers may want to leave such phrases out by their length. NULL
    and blank texts on either side match nothing. The benchmark is compared in blocks of 4 MB of text, each in
    one pass over all documents, so no broadcast grows with it. Other columns
    are ignored.
    """
    docs = docs.select("doc_id", "text")
    kind, item_kind = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {kind}, item_id {item_kind}, edits int, start long, end long"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(gram_index(items, edit_rate))

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for block in text_blocks(batches, "text"):
                data, ends = flat_bytes(block.column("text"))
                rows = [
                    (block.column("doc_id")[row].as_py(), index.ids[item], *place)
                    for (row, item), place in leaks(_FOLDED[data], ends, index).items()
                ]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([row[0] for row in rows], block.schema.field("doc_id").type),
                            pa.array([row[1] for row in rows]),
                            pa.array([row[2] for row in rows], pa.int32()),
                            pa.array([row[3] for row in rows], pa.int64()),
                            pa.array([row[4] for row in rows], pa.int64()),
                        ],
                        names=["doc_id", "item_id", "edits", "start", "end"],
                    )

        found = found.union(map_batches(docs, search, schema))
    return found


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    block, size = [], 0
    for item in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((item["item_id"], item["text"]))
        size += len(item["text"])
        if size >= BLOCK_ITEMS_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_leaks_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in every document, with its place and edits."""
    return benchmark_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
