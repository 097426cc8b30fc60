"""Passages, personal data, benchmark items, languages and web pages.

All texts, names, numbers and pages are made up for these tests.
"""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np

from crease.llm import decontamination, language, personal_data
from crease.llm.html_text import article, main_texts
from crease.llm.line_dedup import repeated_lines_removed


def test_repeated_passages_keep_their_first_copy(spark):
    rows = [
        (1, "a\nb\nc\nd", 0),
        (2, "x\na\nb \nc\ny", 0),  # spaces around a line do not matter
        (3, "a\nb\nz", 0),  # two lines are no passage
        (4, "r\nr\nr\nr\nr", 0),  # overlaps its own first copy
        (5, "\n\n\n\n", 0),
        (6, "\n\n\n\n", 0),
        (7, None, 0),
        (8, "", 0),
    ]
    found = {r.doc_id: r for r in repeated_lines_removed(spark.createDataFrame(rows, "doc_id long, text string, line int")).collect()}
    assert {i: r.text for i, r in found.items()} == {
        1: "a\nb\nc\nd", 2: "x\ny", 3: "a\nb\nz", 4: "r\nr\nr", 5: "\n\n\n\n", 6: "\n\n\n\n", 7: None, 8: ""
    }
    assert [tuple(run) for run in found[2].removed] == [(2, 4)] and found[7].lines == 0


def test_long_lines_and_short_texts_are_passages(spark):
    long = " ".join(f"word{i}" for i in range(51))
    rows = [
        (1, f"{long}\nend"),
        (2, f"start\n{long} \nmiddle\nlast"),
        (3, f"{long[:-7]}\nb\nc"),
        (4, f"{long[:-7]}\nd\ne"),  # fifty words are no long line
        (5, "two\nlines"),
        (6, " two\nlines"),
        (7, "two\nlines\nand more"),  # not the same whole text
        (8, f"{long}\n{long}"),
        (9, None),
    ]
    found = {r.doc_id: r.text for r in repeated_lines_removed(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {**dict(rows), 2: "start\nmiddle\nlast", 6: "", 8: ""}


def test_very_many_removed_runs(spark):
    lines = [f"line {i}" for i in range(300_000)]
    copy = [line if i % 4 else f"new {i}" for i, line in enumerate(lines)]  # 75,000 runs of three lines
    rows = [(1, "\n".join(lines)), (2, "\n".join(copy))]
    found = {row.doc_id: row for row in repeated_lines_removed(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == rows[0][1] and len(found[2].removed) == 75_000
    assert found[2].text == "\n".join(copy[::4])


def test_no_lines(spark):
    assert repeated_lines_removed(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_passages_repeated_by_rows_without_an_id(spark):
    rows = [(1, "a\nb\nc\nx"), (None, "q\na\nb\nc"), (None, "own\na\nb\nc")]
    found = repeated_lines_removed(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = sorted((r.doc_id or 0, r.text) for r in found)
    # The rows without an id come first, in an order set by their texts.
    assert texts in ([(0, "own"), (0, "q\na\nb\nc"), (1, "x")], [(0, "own\na\nb\nc"), (0, "q"), (1, "x")])


def plain_spans(text):
    """The four patterns as they are stated, without any shortcut."""
    def digits(found):
        return [int(c) for c in found[0] if c.isdigit()]

    def luhn(ds):
        return sum(ds[::-1][::2] + [sum(divmod(2 * d, 10)) for d in ds[::-1][1::2]]) % 10 == 0

    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    )
    return [(kind, *m.span()) for kind, rule, good in rules for m in re.finditer(rule, text) if good(m)]


def test_entity_spans_equal_the_plain_patterns():
    rng = random.Random(1)
    texts = ["".join(rng.choice("aZ1234590.@-+ (%é") for _ in range(rng.randrange(45))) for _ in range(20_000)]
    texts += ["4111 1111 1111 1111, a@b.co@c.de 1.2.3.4.5.6.7.8 +1 (234) 567-8901 é@x.yz", "1." * 5000, "9" * 6000]
    assert [personal_data.entity_spans(text) for text in texts] == [plain_spans(text) for text in texts]


def test_terms_that_disclose_an_entity(spark):
    rows = [(i, f"the harpsichord desk: call +1 (234) 567-890{i % 2} or the office") for i in range(8) if i % 2]
    rows += [(i, "the plain office text without numbers") for i in range(10, 60)] + [(90, None), (91, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = personal_data.personal_spans(docs)
    found = {row.doc_id: row for row in spans.collect()}
    text = rows[0][1]
    assert {text[t.start : t.end] for t in found[1].terms} == {"harpsichord", "desk", "call"}
    assert len(found) == len(rows) and not any(found[i].terms or found[i].spans for i in (10, 90, 91))
    clean = {row.doc_id: row.text for row in personal_data.sanitized(docs, spans).collect()}
    assert clean[1] == "the  :  [phone] or the office" and clean[10] == rows[10][1] and clean[90] is None


def test_terms_anywhere_in_the_only_document_of_an_entity(spark):
    # Names, address and texts are made up for this test.
    text = "Ottoline Vane signed the note. " + "the plain office text " * 10 + "write to ov@mail.example and ask Ottoline"
    rows = [(1, text)] + [(i, "ask and write to the plain office text, signed note") for i in range(2, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row for row in personal_data.personal_spans(docs).collect()}
    assert [text[t.start : t.end] for t in found[1].terms] == ["Ottoline", "Vane", "Ottoline"]
    assert not any(found[i].terms for i in range(2, 60))


def plain_disclosures(texts, left_bits=2.3):
    """Places of disclosing terms per text, by counting over all pairs."""
    parts = r"""[^\x20\x09-\x0D.,;:!?()\[\]"'|]+"""
    spans = [personal_data.entity_spans(text or "") for text in texts]
    held = [{(kind, text[a:b]) for kind, a, b in found} for text, found in zip(texts, spans)]
    terms = [{term.lower() for term in re.findall(parts, text or "")} for text in texts]
    places = []
    for text, found, entities in zip(texts, spans, held):
        telling = []
        for place in re.finditer(parts, text or ""):
            a, b = place.span()
            if b - a < 3 or any(a < end and start < b for _, start, end in found):
                continue
            n = sum(place[0].lower() in t for t in terms)
            for entity in entities:
                n_entity = sum(entity in h for h in held)
                share = sum(entity in h and place[0].lower() in t for h, t in zip(held, terms)) / n
                z = 1.96
                low = (share + z * z / 2 / n - z * (share * (1 - share) / n + z * z / 4 / n / n) ** 0.5) / (1 + z * z / n)
                if low >= 2**-left_bits and low * len(texts) >= 2 * n_entity:
                    telling.append((a, b))
                    break
        places.append(telling)
    return places


def test_disclosing_terms_equal_a_plain_count(spark):
    rng = random.Random(9)
    entities = [f"+1 (234) 567-89{i:02}" for i in range(12)] + ["a@b.example", "c@d.example", "10.0.0.1"]
    texts = [None, "", " ", "Only10.0.0.2here", "word " * 5_000 + "10.0.0.3"]
    for _ in range(150):
        words = [f"Name{int(rng.paretovariate(0.4)) % 3000}" for _ in range(rng.randrange(30))]
        words += rng.sample(entities, rng.choice([0, 0, 1, 2]))
        rng.shuffle(words)
        texts += [rng.choice([" ", ", ", "\n"]).join(words)] * rng.choice([1, 1, 1, 3])
    rows = [(None if i % 9 == 0 else i // 2, text, "clash", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, term string, row int")
    got = personal_data.personal_spans(docs).collect()
    want = zip(rows, plain_disclosures(texts))
    assert sorted((row.doc_id or -1, [(t.start, t.end) for t in row.terms]) for row in got) == sorted(
        (row[0] or -1, places) for row, places in want
    )
    assert sum(len(row.terms) > 0 for row in got) > 30


def test_personal_data_of_no_documents(spark):
    assert personal_data.personal_spans(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(5)
    items = ["".join(rng.choice("abcdefg hij") for _ in range(rng.randrange(60, 400))) for _ in range(40)] + ["too short", None]
    index = decontamination.gram_index(list(enumerate(items[:40])), decontamination.EDIT_RATE)
    rows = [(1000, None), (1001, ""), (1002, "nothing of the kind " * 50)]
    for i, item in enumerate(items[:40]):
        copy = list(item.upper())
        for _ in range(int(index.budget[i])):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randrange(2)] = rng.choice(["x", "", "yy"][: 1 + rng.randrange(2)])
        rows.append((i, "é " * rng.randrange(50) + "".join(copy) + " end" * rng.randrange(50)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(i, i) for i in range(40)}
    assert all(row.edits <= index.budget[row.item_id] for row in found)


def test_short_items_and_parts_of_long_ones(spark):
    rng = random.Random(7)
    long = " ".join("".join(rng.choices("abcdefghijklm", k=6)) for _ in range(300))
    items = [(1, "Forty-two apples"), (2, long), (3, long[:500]), (4, " "), (5, None), (6, "é"), (6, "é")]
    rows = [
        (1, "He has forty-two\tapples."), (2, "forty-two applesauce"), (3, "x " * 50 + long[700:1350] + " y" * 50),
        (4, long), (5, long[100:350]), (6, "aé é"), (7, "forty-two"), (8, "apples"), (None, "forty-two apples"), (9, None), (10, ""),
    ]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, item_id int").coalesce(1)
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((row.doc_id or 0, row.item_id) for row in found) == [(0, 1), (1, 1), (3, 2), (4, 2), (4, 3), (5, 3), (6, 6), (6, 6)]
    places = {(row.doc_id, row.item_id): (row.edits, row.start, row.end) for row in found}
    assert places[4, 2] == (0, 0, len(long)) and places[4, 3] == (0, 0, 500) and places[1, 1] == (0, 7, 23)
    assert decontamination.benchmark_leaks(docs.limit(0), docs.select("item_id", "text")).collect() == []
    assert decontamination.benchmark_leaks(docs, docs.limit(0)).collect() == []


def test_repetitive_texts_need_little_memory():
    index = decontamination.gram_index([(i, " " * 300 + "end" * i) for i in range(2)] + [(2, "ab" * 100)], decontamination.EDIT_RATE)
    data = np.full(1 << 16, 0x20, np.uint8)  # 60 million pairs of equal q-grams
    tracemalloc.start()
    found = decontamination.leaks(data, np.array([0, len(data)]), index)
    assert tracemalloc.get_traced_memory()[1] < 300 << 20
    tracemalloc.stop()
    assert found[0, 0][0] == 0 and (0, 2) not in found


def edits(a, b):
    """Fewest edits between ``a`` and any stretch of ``b``."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return min(row)


def test_banded_alignment_counts_edits():
    rng = np.random.default_rng(2)
    for _ in range(200):
        a, b = rng.integers(0, 3, rng.integers(5, 12)), rng.integers(0, 3, rng.integers(5, 20))
        found = decontamination.aligned(a, b, -len(a), len(a) + len(b) + 1, len(a))
        assert found[0] == edits(a, b) and 0 <= found[1] <= found[2] <= len(b)


def test_languages(spark):
    rng = random.Random(6)
    words = {"en": "the then with thing other", "de": "der die schön nicht auch", "fr": "le être avec pour où", "es": "el niño más pero año"}
    rows = []
    for i in range(400):
        name = rng.choice(list(words))
        text = " ".join(rng.choices(words[name].split(), k=rng.randrange(5, 60)))
        declared = rng.choice([name, name, name, None, "xx", "en"])
        rows.append((i, text, declared, f"{name}.example", rng.choice([name, None]), name))
    rows += [(900, None, "en", "h", None, None), (901, "12 34 !", "de", None, None, None), (902, "", None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string, suffix string, language string")
    found = {row.doc_id: row for row in language.identify_languages(docs).collect()}
    assert len(found) == len(rows)
    assert sum(found[row[0]].language == row[5] for row in rows[:400]) > 395
    assert not any(found[i].accepted or found[i].language for i in (900, 901, 902))


def test_languages_that_nobody_declares_are_never_returned(spark):
    words = "the then with thing other was where they would have been after".split()
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words, k=30)), "en" if i % 2 else None, "host", None) for i in range(60)]
    rows += [(60, "unseen wxyz qqq kjh zzz", None, None, None), (61, None, "de", None, None)]
    schema = "doc_id long, text string, declared string, host string, suffix string"
    found = {row.doc_id: row for row in language.identify_languages(spark.createDataFrame(rows, schema)).collect()}
    assert {row.language for i, row in found.items() if i < 61} == {"en"} and found[61].language is None
    unlabelled = spark.createDataFrame([(*row[:2], None, None, None) for row in rows], schema)
    for docs, n in ((unlabelled, len(rows)), (unlabelled.limit(0), 0)):
        found = language.identify_languages(docs).collect()
        assert len(found) == n and not any(row.accepted or row.language for row in found)


def test_a_language_with_few_texts_does_not_win_unseen_ones(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(3000)]
    rows = [(i, " ".join(rng.choices(words, k=60)), "en" if i % 3 else None, None, None) for i in range(300)]
    rows += [(1000 + i, "qué niño más pequeño", "es", None, None) for i in range(2)]
    schema = "doc_id long, text string, declared string, host string, suffix string"
    found = language.identify_languages(spark.createDataFrame(rows, schema)).collect()
    assert all(row.language == ("en" if row.doc_id < 1000 else "es") for row in found)


PAGE = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div>
<div id="content" class="post-{n}"><h1>Title &amp; more</h1><p>First   para
with <a href=x>link</a> text.<p>Second<br>para</p><div class="sidebar"><p>side</p></div><ul><li>one<li>two</ul>
<p class="ad">buy<p>A last para.</p><form><p>search</p></form><script>var a = "<p>no</p>";</script>
<div class="comments"><p>{long}</p></div></div><footer>f</footer></body></html>"""
TEXT = "Title & more\nFirst para with link text.\nSecond para\none\ntwo\nA last para."


def test_article_leaves_out_what_stands_beside_it(spark):
    pages = [(n, f"http://a.example/{n}", PAGE.format(n=n, long="a reader's opinion " * 50)) for n in range(5)]
    # Its footer-like box is longer than the article; the host's path decides.
    odd = PAGE.format(n=9, long="").replace("</body>", "<div class='legal'><p>" + "small print " * 90 + "</p></div></body>")
    pages += [(9, "http://a.example/9", odd), (10, None, None), (11, "http://b.example", ""), (12, "x", "just text &lt; here")]
    found = {row.page_id: row.text for row in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {**{n: TEXT for n in range(5)}, 9: TEXT, 10: "", 11: "", 12: "just text < here"}


def test_wrappers_that_look_like_asides_keep_their_article():
    inner = "<nav><p>menu</p></nav><div class='post'><p>The text of the article.</p></div><footer>end</footer>"
    for page in (
        f"<body class='has-sidebar'>{inner}</body>",
        f"<body class='sidebar'>{inner}</body>",
        f"<body><div class='no-comments with-header'>{inner}</div></body>",
        f"<body><form action='/'>{inner}</form></body>",
        f"<body><div class='modal'><form>{inner}</form></div></body>",
    ):
        assert article(page, None) == "The text of the article."


def test_parts_beside_the_article_are_known_by_any_word_of_their_names():
    names = "comments-area comment-list reader-comments post-comments related-stories ad-slot cookie-bar widget-area"
    for name in names.split():
        page = f"<body><div class='post'><p>The text of the article.</p><div class='{name}'><p>beside it</p></div></div></body>"
        assert article(page, None) == "The text of the article."
    kept = "<div class='post with-comments'><div class='post-header'><h1>Head</h1></div><p>The text.</p></div>"
    assert article(f"<body>{kept}</body>", None) == "Head\nThe text."


def test_headline_and_introduction_outside_the_body():
    body = "<p>The long text of the article.</p>" * 9
    page = f"<body><p>site</p><div class='post'><h1>Head</h1><p>Intro</p><div class='body'>{body}</div><p><a>all posts</a></p></div></body>"
    want = ["Head", "Intro"] + ["The long text of the article."] * 9
    assert article(page, None).split("\n") == want and article(page, "body/div.post/div.body").split("\n") == want


def test_quoted_attributes_may_hold_any_signs():
    assert article("<div><p title='" + "<b>" * 50 + "'>text</p></div>", None) == "text"


def test_malformed_pages_take_linear_time():
    for page in ("<" * 100_000, "<div " * 20_000, "<div>" * 3000 + "x", '<a "' * 20_000, "<a \"'" * 20_000, "<!--" * 50_000):
        article(page, None)
