"""Source divergence against a plain calculation in exact integers, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from crease.llm.divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long, value string"


def plain_divergence(rows, min_documents=3, top=200):
    documents, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in terms]
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
        sources[lang].add(source)
    found = set()
    for lang, names in sources.items():
        kept = [term for term, n in documents[lang].items() if n >= min_documents]

        def shares(count):
            total = sum(count[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (count[term] + 1) // total for term in kept}

        whole = shares(sum((counts[lang, name] for name in names), Counter()))
        own = {name: shares(counts[lang, name]) for name in names}
        for name, p in own.items():
            pairs = [
                (-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode(), other) for other, q in own.items() if other != name
            ]
            terms = [
                (-((p[t] - whole[t]) ** 2 // whole[t]), t.encode(), t)
                for t in kept
                if counts[lang, name][t] and p[t] > whole[t]
            ]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, name, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return found


def made_up_rows():
    rng = random.Random(3)
    words = ["tree", "Stone", "río", "RÍO", "cloud", "ﬁ", "𝒳y", "a-b", "don't", "x_y", "é e", "Z"] + [f"w{'abcdefgh'[i % 8]}{'xyz'[i // 8]}" for i in range(24)]
    rows = [(None, "en", "a"), ("", "en", "only empty"), ("tree tree", None, None), ("one two", "xx", "a"), ("one", "xx", "b")]
    for _ in range(400):
        source = rng.choice(["a", "a", "a", "b", "É", "z", None])
        text = " ".join(rng.choices(words, k=rng.randrange(40)))
        rows += [(text, rng.choice(["en", "en", "fr", None]), source)] * rng.choice([1, 1, 3])
    return rows + [("tree " * 400_000, "en", "long")]


def spark_rows(rows):
    return [(i, text, lang, source, "clash", 1, "clash") for i, (text, lang, source) in enumerate(rows)]


def test_source_divergence(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(spark_rows(rows), SCHEMA)
    for top in (200, 5):
        got = source_divergence(docs, top=top).collect()
        assert len(got) == len(set(got))
        assert set(map(tuple, got)) == plain_divergence(rows, top=top)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
