"""Fast encoding of text columns with a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from crease.llm.corpus import flat_bytes

# Bytes that start a character which is never white space: ASCII from "!" to "~"
# and the lead bytes of all multi-byte characters but the four (C2, E1, E2, E3)
# under which Unicode has its other spaces.
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = True
_SOLID[0xC3:0xF5] = True
_SOLID[[0xE1, 0xE2, 0xE3]] = False

_SPACE, _NEWLINE = 0x20, 0x0A
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK = np.zeros(256, bool)  # visible ASCII characters other than letters
_MARK[0x21:0x7F] = ~_LETTER[0x21:0x7F]


def _byte_names() -> dict[int, str]:
    """The printable character by which a byte-level vocabulary writes each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


class ColumnTokenizer:
    """Encodes whole Arrow columns and tokenizes each distinct word once.

    A byte-level BPE tokenizer always starts a new word before a space that a
    visible character follows, after a line break between visible characters,
    and between a letter and an ASCII sign. Cutting there first leaves the ids unchanged and turns a block
    of prose into few distinct words. Tokenizers of another kind get whole texts.

    A text that spells out a special token gets that token's id, as from the
    tokenizer itself, so such a spelling is never cut, nor the space before it.
    """

    KEPT_WORDS = 500_000

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        kind = json.loads(self._tokenizer.to_str())
        split = kind["pre_tokenizer"] or {}
        self._by_word = (
            kind["normalizer"] is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split["add_prefix_space"]
        )
        self._special = [token["content"].encode() for token in kind["added_tokens"]]
        self._model = self._tokenizer.model
        self._names = _byte_names()
        self._known: dict[bytes, bytes] = {}  # int32 ids of the words met so far
        self.vocabulary = self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts laid end to end (int32), and their n + 1 offsets."""
        data, ends = flat_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(ends), np.int64)
        edge = np.zeros(len(data) + 1, bool)
        edge[ends] = True
        if self._by_word:
            before, after = data[:-1], data[1:]
            edge[:-2] |= (before == _SPACE) & _SOLID[after]
            line = (data[1:-1] == _NEWLINE) & _SOLID[data[2:]]
            edge[2:-1] |= line & (_LETTER | _MARK)[data[:-2]]
            edge[1:-1] |= _LETTER[before] & _MARK[after]
            self._join_special(data, edge)
            edge[ends] = True
        edges = np.flatnonzero(edge)
        words = pa.Array.from_buffers(
            pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)]
        ).dictionary_encode()
        ids = [self._known.get(word) or self._learn(word) for word in words.dictionary.to_pylist()]
        starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)])
        ids = np.frombuffer(b"".join(ids), np.int32)
        which = words.indices.to_numpy()
        lengths = np.diff(starts)[which]
        at = np.concatenate([[0], np.cumsum(lengths)])
        take = np.arange(at[-1])
        take += np.repeat(starts[which] - at[:-1], lengths)
        return ids[take], at[np.searchsorted(edges, ends)]

    def _join_special(self, data: np.ndarray, edge: np.ndarray) -> None:
        whole = data.tobytes()
        for token in self._special:
            at = whole.find(token)
            while at >= 0:
                edge[max(at - 1, 0)] = False
                edge[at + 1 : at + len(token)] = False
                at = whole.find(token, at + 1)

    def _learn(self, word: bytes) -> bytes:
        text = word.decode()
        if self._by_word and text.removeprefix(" ").isalpha():  # one word for certain
            named = word.decode("latin-1").translate(self._names)
            ids = [token.id for token in self._model.tokenize(named)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        ids = array("i", ids).tobytes()
        if len(word) <= 64 and len(self._known) < self.KEPT_WORDS:
            self._known[word] = ids
        return ids


@lru_cache(maxsize=2)
def column_tokenizer(path: str) -> ColumnTokenizer:
    """The tokenizer of a file, loaded once per Python process."""
    return ColumnTokenizer(path)
