"""Packing, sharding and token counts as exact round trips."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crease.llm.packing import TOKENIZER_FILE, pack_documents
from crease.llm.sharding import best_fit, even_packing, shard_documents
from crease.llm.token_files import document_token_counts
from crease.llm.tokens import column_tokenizer

TEXTS = [None, "", " ", "a  b\n\n c\n", "it's 12 3", "日本 語　x", "a  b", "x \x85 y", "\n" * 500, "<|endoftext|> b", "word " * 3000]
TEXTS += ["a <|endoftext|> b", "a  <|endoftext|>\n\nb", "x<|endoftext|>y", "<|endof", "text|>", "1<|endoftext|><|endoftext|>2\n"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@lru_cache
def plain_tokenizer(path):
    return Tokenizer.from_file(path)


def plain_ids(path, text):
    return plain_tokenizer(path).encode(text or "", add_special_tokens=False).ids


def test_column_tokenizer_equals_whole_texts(tokenizer_path):
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choice("aé 'st1.\n\t ") for _ in range(60)) for _ in range(300)]
    texts += ["".join(rng.choice(["a", " ", "\n", "1", ".", "é", "<|endoftext|>"]) for _ in range(12)) for _ in range(300)]
    ids, ends = column_tokenizer(tokenizer_path).encode(pa.array(texts))
    got = [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])]
    assert got == [plain_ids(tokenizer_path, text) for text in texts]


@pytest.mark.parametrize("length", [7, 1024])
def test_packed_ids_unpack_to_the_documents(spark, tokenizer_path, length):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)] + [(None, "no id", "clash")]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, part string"), tokenizer_path, length)
    found, place = defaultdict(list), 0
    for piece in sorted(pieces.collect(), key=lambda p: (p.sequence_id, p.offset)):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.sequence_id * length + piece.offset, len(ids)) == (place, piece.length)
        assert piece.offset + piece.length <= length and piece.start == len(found[piece.doc_id])
        found[piece.doc_id] += ids
        place += len(ids)
    assert found == {doc_id: plain_ids(tokenizer_path, text) + [0] for doc_id, text, _ in rows}


def test_pack_and_shard_nothing(spark, tokenizer_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(none, tokenizer_path).collect() == []
    assert shard_documents(none).collect() == []


def test_best_fit_takes_the_tightest_bin():
    assert best_fit([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]
    rng = random.Random(1)
    sizes = [rng.randrange(1, 100) for _ in range(2000)]
    bins = best_fit(sizes, 100)
    rooms = []  # the same rule, searching all bins
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [(room, b) for b, room in enumerate(rooms) if room >= sizes[item]]
        if not fits:
            rooms.append(100)
        chosen = min(fits)[1] if fits else len(rooms) - 1
        rooms[chosen] -= sizes[item]
        assert bins[item] == chosen
    with pytest.raises(ValueError):
        best_fit([11], 10)
    assert max(even_packing([5] * 9, 3)) == 2


def test_shards_are_even_and_keep_groups(spark):
    rng = random.Random(3)
    texts = ["w" * rng.randrange(300) for _ in range(1500)] + ["the hot text " * 5] * 700 + [None, ""]
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(None, "no id", 1), (3, texts[3], 1)]
    found = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, shard int"), 4).collect()
    assert sorted(str(row.doc_id) for row in found) == sorted(str(row[0]) for row in rows)
    loads, slots, groups = defaultdict(int), defaultdict(list), defaultdict(set)
    for row in found:
        loads[row.shard] += row.size
        slots[row.shard].append(row.slot)
        groups[row.text_crc32].add(row.shard)
    assert max(loads.values()) - min(loads.values()) < 0.01 * sum(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(len(shards) for shards in groups.values())[-2:] == [1, len(groups[max(groups, key=lambda g: len(groups[g]))])]


@pytest.mark.parametrize("block_bytes", [4, 40, 1 << 20])
def test_document_token_counts(spark, tmp_path, block_bytes):
    rng, want = np.random.default_rng(1), []
    for name, size in (("a", 0), ("b", 1), ("c", 500), ("d", 900)):
        ids = rng.integers(0, 9, size).astype("<u4")
        (tmp_path / name).write_bytes(ids.tobytes() + b"\x01" * (name == "d"))
        begin, number = 0, 0
        for end in np.flatnonzero(ids == 3).tolist():
            want.append((name, number, begin, end - begin, True))
            begin, number = end + 1, number + 1
        if begin < size:
            want.append((name, number, begin, size - begin, False))
    found = document_token_counts(spark, str(tmp_path), 3, "<u4", block_bytes).collect()
    assert sorted((row.file[-1], *row[1:]) for row in found) == want


@pytest.mark.parametrize("doc_id", [None, 7])
def test_copies_without_ids_of_their_own_are_dealt_evenly(spark, doc_id):
    rows = [(doc_id, "the same text again and again")] * 6000 + [(i, f"text {i}") for i in range(500)]
    dealt = shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for row in dealt:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert len(dealt) == len(rows) and len(sizes) == 24
    assert max(sizes.values()) < 1.1 * min(sizes.values())
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())
