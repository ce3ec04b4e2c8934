"""Mixing, decontamination, fingerprints, page text, toxicity and licences on
small made-up rows."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from adlens.llm import toxicity
from adlens.llm.decontamination import contamination
from adlens.llm.fingerprints import RUN, WINDOW, compare_with_next, likeness, winnow
from adlens.llm.html_text import main_text, page_texts, text_blocks
from adlens.llm.licenses import TELLING, file_licenses, templates
from adlens.llm.mixing import mixed_documents, mixed_texts, permuted, words_taken


def test_permutation(spark):
    for n in (1, 2, 1000):
        got = spark.range(n).select(permuted(F.col("id"), F.lit(n), 3)).collect()
        assert sorted(r[0] for r in got) == list(range(n))


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i * 37 % 500), s) for i, s in enumerate(["a", "b", "b", "c", None, "d", "a"] * 20)] + [(900, None, "a"), (901, "", "e")]
    docs = spark.createDataFrame(rows + rows[5:6], "doc_id long, text string, source string")
    taken = words_taken(docs).collect()
    assert sorted(map(tuple, taken)) == sorted(map(tuple, words_taken(docs).collect()))
    assert len(taken) == len(rows) + 1 and all(r["taken"] <= 2 * r["size"] for r in taken)
    source = {i: s for i, _, s in rows}
    sums, target, size = Counter(), {}, Counter()
    for r in taken:
        s = source[r["doc_id"]]
        sums[s] += r["taken"]
        size[s] += r["size"]
        target[s] = (r["target"], r["source_size"])
    assert all(abs(sums[s] - t) <= 1 and n == size[s] and t <= 2 * n for s, (t, n) in target.items())
    assert abs(sum(sums.values()) - 1.5 * sum(size.values())) <= len(target)
    texts = mixed_texts(docs).collect()
    assert sum(len(r["text"].split()) for r in texts) == sum(sums.values())
    assert mixed_documents(docs).columns == docs.columns
    assert words_taken(docs.limit(0)).count() == 0


def _contamination(docs, items):
    def words(t):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    out = []
    for doc_id, text in docs:
        have, hit, ids = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            n = min(10, len(w))
            for a in range(len(w) - n + 1 if w else 0):
                for b in range(len(have) - n + 1):
                    if have[b: b + n] == w[a: a + n]:
                        hit |= set(range(b, b + n))
                        ids |= {str(item_id)} - {"None"}
        names = ",".join(sorted(ids))
        out.append((doc_id, len(have), len(hit), len(ids), sha256(names.encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize("short", [True, False])
def test_contamination(spark, short):
    long = "one two three four five six seven eight nine ten eleven twelve"
    items = [(1, long), (10, "five six seven eight nine ten eleven twelve thirteen fourteen"), (3, None), (4, "..."), (1, long)]
    items += [(2, "Short item"), (None, "aa bb")] if short else []
    docs = [(1, f"zero {long.upper()}, thirteen - fourteen"), (2, "a SHORT item, short item"), (None, "aa bb"), (3, ""), (4, None),
            (5, long[4:45]), (1, "short item"), (1, "short item"), (6, f"{long} é {long}"), (7, "x " * 3000 + long)]
    found = contamination(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_hit int"),
                          spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.drop("version").collect()), key=str) == _contamination(docs, items)


def test_winnowing_finds_long_matches():
    shared = "exactly this passage of eighty characters, which both of the texts here contain!!"[: RUN + WINDOW - 1]
    a, b = winnow("something before " * 9 + shared + "after"), winnow(shared + " and then other words follow " * 7)
    assert len(shared) == RUN + WINDOW - 1 and set(a[0]) & set(b[0])
    hashes, positions = winnow("a" * 300)
    assert len(set(hashes)) == 1 and positions[0] == WINDOW - 1  # ties: the rightmost


def test_short_texts_that_share_half_are_alike():
    words = "one table river winter seven copper lantern meadow paper signal garden velvet harbour thunder basket mirror".split()
    for size in (46, 60, 79, 100, 130):
        for k in range(len(words)):
            text = " ".join(words[k:] + words[:k]) * 2
            edited = text[: size - size // 2] + "0123456789" * 7
            assert likeness(winnow(text[:size])[0], winnow(edited[:size])[0]) > 0


def test_compare_with_next(spark):
    texts = {1: "first text " * 30, 2: None, 5: "x", 7: "déjà vu " * 40, 9: ""}
    docs = spark.createDataFrame([(i, t, "z") for i, t in texts.items()][::-1], "doc_id long, text string, fingerprint string")
    got = {r["doc_id"]: r for r in compare_with_next(docs).collect()}
    ids = sorted(texts)
    for i, after in zip(ids, ids[1:] + ids[:1]):
        own, other = texts[i] or "", texts[after] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + other[:half]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(own), sha256(edited.encode()).hexdigest())
    assert compare_with_next(docs.limit(0)).count() == 0


def _chosen(text):
    """Hashes and positions by looking at each window on its own."""
    length = min(RUN, len(text))
    hashes = [int(winnow(text[i:i + length])[0][0]) for i in range(len(text) - length + 1)] if text else []
    windows = [range(i, min(i + WINDOW, len(hashes))) for i in range(max(len(hashes) - WINDOW, 0) + 1)] if hashes else []
    at = sorted({min(w, key=lambda i: (hashes[i], -i)) for w in windows})
    return [hashes[i] for i in at], at


def test_fingerprints_match_window_by_window(spark):
    draw = random.Random(11)
    texts = ["".join(draw.choices("ab é😀", k=n)) for n in (0, 1, 7, 8, 9, 22, 23, 24, 40, 300, 2000)]
    texts += ["a" * 500, "ab" * 90, texts[-1], texts[-1][:900] + "and more", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in compare_with_next(docs).collect()}

    def shared(a, b):
        a, b = set(_chosen(a)[0]), set(_chosen(b)[0])
        return len(a & b) / max(len(a), len(b)) if a or b else 1.0

    for i, text in enumerate(texts):
        own, other = text or "", texts[(i + 1) % len(texts)] or ""
        edited = own[: len(own) - len(own) // 2] + other[: len(own) // 2]
        hashes, positions = _chosen(own)
        assert found[i]["fingerprint"] == "".join(f"{h:08x}" for h in hashes) and found[i]["positions"] == positions
        assert found[i]["edited_fingerprint"] == "".join(f"{h:08x}" for h in _chosen(edited)[0])
        assert found[i]["near_edited"] == pytest.approx(shared(own, edited))
        assert found[i]["near_next"] == pytest.approx(shared(own, other))


def test_page_text(spark):
    page = ("<html><body><div class='menu'><a href=/>Home</a></div><div class=story-{0}><h1>Title &amp; more</h1>"
            "<p>First  <b>para</b>\n graph<p>Second&nbsp;one<div class=\"comments\"><p>A reader's comment</div></div>"
            "<script>var x = '<p>no</p>';</script><form>Search</form><footer>End</footer></body></html>")
    rows = [(i, f"https://host.example/{i}", page.format(i), "t") for i in range(3)]
    rows += [(8, None, None, "t"), (9, "not a url", "", "t"), (10, "https://host.example/x", "plain text", "t")]
    found = {r["page_id"]: r for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    for i in range(3):
        assert found[i]["text"] == "Title & more\n\nFirst para graph\n\nSecond one"
    assert [found[i]["text"] for i in (8, 9, 10)] == ["", "", "plain text"] and found[10]["n_chars"] == 10


@pytest.mark.parametrize("around", ["article", "main", "div", "section"])
def test_page_text_in_several_containers(around):
    intro, body, other = "An introduction to it. " * 40, "The body of the text. " * 140, "What another page is about, in a sentence or two of text. " * 2
    page = (f"<html><body><div class=top><a href=/>Home</a></div><{around} class=page><h1>Title</h1><div class=intro>{intro}</div><div class=body><p>{body}</div></{around}>"
            + f"<div class=latest><h3><a href=/x>The heading of another page</a></h3><p>{other}</div>" * 4 + "<div>All rights reserved</div></body></html>")
    for path in (None, f">html>body>{around}.page>div.body"):
        assert main_text(text_blocks(page), path) == f"Title\n\n{intro.strip()}\n\n{body.strip()}"


@pytest.mark.parametrize("around", ["div class='content has-sidebar'", "form action=/page", "div class='sidebar'", "div id=share-price"])
def test_page_text_in_a_container_like_those_left_out(around):
    text, comment = "The text of the page. " * 20, "What a reader has to say about it. " * 90
    page = (f"<body><{around}><div class=site-nav>Home</div><div class=story><h1>Title</h1><p>{text}</div><div class=comment-list><p>{comment}</div>"
            f"<div class='post-comments wide'><p>{comment}</div></{around.split()[0]}><footer>{comment}</footer></body>")
    assert main_text(text_blocks(page), None) == f"Title\n\n{text.strip()}"


@pytest.mark.parametrize("mark", ["<svg/>", "<svg viewBox='0 0 9 9' />", "<svg-icon>", "<button-link>", "<svg><text>no</text></svg>", "<select><option>no</select>",
                                  "<script src=x></script>", "<button>no</button>", "<svg>", "<object>"])
def test_page_text_goes_on_after_small_elements(mark):
    text = "The text of the page. " * 9
    assert main_text(text_blocks(f"<body><article><p>{text}{mark}{text}</p><p>{text}</article>"), None) == f"{(text * 2).strip()}\n\n{text.strip()}"


def test_page_text_keeps_formulas():
    text = "A sentence with a formula in it. " * 5
    formula = "<math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math>"
    assert main_text(text_blocks(f"<body><p>{text}{formula}.</p></body>"), None) == f"{text}x=1."


@pytest.mark.parametrize("header", ["header", "header class=entry-header"])
def test_an_articles_own_header_stays(header):
    text = "The text of the page. " * 30
    page = f"<body><header><h1>Site</h1></header><article><{header}><h1>Title</h1></header><p>{text}</p><header>Tools</header></article></body>"
    assert main_text(text_blocks(page), None) == f"Title\n\n{text.strip()}"


def test_table_rows_without_end_tags_do_not_nest():
    page = "<body><table>" + "".join(f"<tr><td>{i}<td>Cell {i} has a sentence, which is long enough to be taken for running text in a page." for i in range(20000)) + "</table></body>"
    blocks = text_blocks(page)
    assert len(blocks) == 40000 and {b[0] for b in blocks} == {">body>table>tr>td"}
    assert main_text(blocks, None).count("\n\n") == 39999
    deep = text_blocks("<div>" * 20000 + "The innermost text. " * 9)
    assert len(deep) == 1 and len(deep[0][0]) < 1000


def test_toxicity_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    known = labels.where("doc_id % 4 != 0")
    scored = toxicity.severity(docs, *toxicity.train(docs, known)).drop("toxic").join(labels, "doc_id").where("doc_id % 4 = 0")
    rows = scored.select("severity", "toxic").collect()
    clean, bad = ([r["severity"] for r in rows if r["toxic"] == k] for k in (0, 1))
    better = sum((b > c) + (b == c) / 2 for b in bad for c in clean) / (len(bad) * len(clean))
    assert better > 0.85
    empty = toxicity.severity(docs.limit(2), *toxicity.train(docs, labels.limit(0)))
    assert [r["toxic"] for r in empty.collect()] == [False, False]


def test_licences(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "import x"), ("a/b/c/x.py", "import x"),
            ("a/b/y.py", "# Licensed under the Apache License, Version 2.0\nfoo"), ("z.py", None), (None, "x"), ("c/COPYING", "")]
    got = sorted(((r["path"], r["license"], r["license_from"]) for r in file_licenses(
        spark.createDataFrame([(*r, 5) for r in rows], "path string, text string, score int")).collect()), key=str)
    assert got == sorted([("a/LICENSE", "MIT", "a/LICENSE"), ("a/b/c/x.py", "MIT", "a/LICENSE"), ("a/b/c/x.py", "MIT", "a/LICENSE"),
                          ("a/b/y.py", "Apache-2.0", "a/b/y.py"), ("z.py", None, None), (None, None, None), ("c/COPYING", None, None)], key=str)


def test_licence_headers_and_texts(spark):
    def comment(text):
        return "#!/bin/sh\n# Copyright 2020 A. Person\n#\n# " + text.replace("\n", "\n# ") + "\n\nrun the program with care\n"

    assert all(re.search(TELLING, text) for _, text in templates())
    full = {license: text for license, text in templates() if len(text) > 500}
    rows = [(f"{k}/text", comment(text), license) for k, (license, text) in enumerate(full.items())]
    rows += [(f"header/{k}", comment(text), license) for k, (license, text) in enumerate([
        ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007"),
        ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999"),
        ("GPL-2.0", "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
                    "the Free Software Foundation; either version 2 of the License, or\n(at your option) any later version.\n\n"
                    "This program is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY; without even the implied warranty of\n"
                    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\nGNU General Public License for more details."),
        ("GPL-2.0", "under the terms of version 2 of the GNU General Public License"), ("GPL-3.0", "Licensed under GPLv3"),
        ("CC-BY-SA-4.0", "under a Creative Commons Attribution-ShareAlike 4.0 International License"),
        ("AGPL-3.0-or-later", "SPDX-License-Identifier: AGPL-3.0-or-later"),
        ("(MIT OR Apache-2.0) AND ISC", "SPDX-License-Identifier: (MIT OR Apache-2.0) AND ISC"),
        (None, "Permission to leave, and a licence to fish"), (None, "Unlike the MIT License")])]
    got = file_licenses(spark.createDataFrame([r[:2] for r in rows], "path string, text string")).collect()
    assert {r["path"]: r["license"] for r in got} == {path: license for path, _, license in rows}


def test_source_targets_follow_the_weights(spark):
    """Weights 5, 2, 1 by code point, NULL last; what a full source cannot take goes to the others."""
    size = {"B": 40, "a": 3000, "b": 900, "é": 50, None: 700, "漢": 0}
    rows = [(i, "w " * n, s) for i, (s, n) in enumerate(size.items())]
    found = {r["source_size"]: r["target"] for r in words_taken(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    order = sorted(s for s in size if s is not None) + [None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    left, open_, target = 1.5 * sum(size.values()), set(order), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * size[s]}
        target |= {s: 2.0 * size[s] for s in full} if full else share
        left -= sum(2 * size[s] for s in full)
        open_ = open_ - full if full else set()
    assert found == pytest.approx({size[s]: target[s] for s in size})
