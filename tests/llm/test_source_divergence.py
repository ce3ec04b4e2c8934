"""Differences between sources against brute force, on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from adlens.llm import source_divergence
from adlens.llm.source_divergence import DOCUMENT_SOURCES_SQL, divergence, document_sources, terms
from tests.compare import assert_same_rows


def _expected(rows, least, top):
    """Every pair of sources and every kept term, without cells."""
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
            for text, lang, source in rows]
    out = []
    for lang in {d[0] for d in docs}:
        held = Counter(t for d in docs if d[0] == lang for t in set(d[2]))
        kept = sorted(t for t, n in held.items() if n >= least)
        counts = {s: Counter() for x, s, _ in docs if x == lang}
        for x, s, words in docs:
            if x == lang:
                counts[s].update(t for t in words if t in kept)

        def shares(count):
            return {t: 1 + 10 ** 9 * (count[t] + 2) // (sum(count.values()) + 2 * len(kept)) for t in kept}

        whole = shares(sum(counts.values(), Counter()))
        own = {s: shares(c) for s, c in counts.items()}
        for s, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), o) for o, q in own.items() if o != s]
            telling = [(-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t) for t in kept if counts[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(telling)[:top])):
                out += [(lang, s, part, item, -value, rank + 1) for rank, (value, item) in enumerate(found)]
    return sorted(out)


def _rows():
    rng = random.Random(4)
    vocabulary = ["Alpha", "beta", "GAMMA", "delta", "épée", "Ünder", "漢字", "x"]
    rows = [(" ".join(rng.choices(vocabulary, range(1, 9), k=rng.randint(0, 12))) + ", 7!", rng.choice(["en", "de", None]), rng.choice("abcdefg"))
            for _ in range(150)]
    rows += rows[:5] + [(None, "en", "silent"), ("", "fr", "a"), ("one", "fr", None), ("...", None, None), ("beta " * 400, "en", "a")]
    return rows


@pytest.mark.parametrize("sources, kept", [(32, 2048), (2, 3)])
def test_divergence_is_that_of_brute_force(spark, monkeypatch, sources, kept):
    """With one cell for each language, and with many small cells."""
    monkeypatch.setattr(source_divergence, "SOURCES_IN_BLOCK", sources)
    monkeypatch.setattr(source_divergence, "TERMS_IN_BLOCK", kept)
    # More columns, named like those used inside, are ignored.
    docs = spark.createDataFrame([(*r, "t", 5, 6) for r in _rows()], "text string, lang string, source string, term string, n int, p int")
    assert sorted(tuple(r) for r in divergence(docs).collect()) == _expected(_rows(), 10, 10)


def test_no_documents(spark):
    assert divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_long_texts_are_read_in_parts(monkeypatch):
    monkeypatch.setattr(source_divergence, "PIECE", 10)
    text = "One two three four five-six seven " * 5 + "z" * 50
    assert sum(terms(text.encode()), []) == re.findall(rb"[a-z]+", text.lower().encode())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert assert_same_rows(document_sources(spark, base), base, DOCUMENT_SOURCES_SQL)
