"""Language prediction on held-out documents, and source divergence against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from docmart.llm import divergence, language

DOCS = "doc_id long, text string, lang string, source string, term string, n long, size long, score double"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, "x", 1, 2, 0.5) for i, (t, lang, s) in enumerate(rows)], DOCS)


def test_ngrams_of_a_whole_text(monkeypatch):
    text = "Été à la plage, l'été 2024 ; ab\U0001f600cd " * 9
    words = re.findall(r"[^\W\d_]+", text.lower())
    want = Counter()
    for w in words:
        want.update(w)
        padded = f" {w} "
        want.update(padded[i : i + 2] for i in range(len(padded) - 1))
        want.update(padded[i : i + 3] for i in range(len(padded) - 2))
    for piece in (10**6, 7, 1):
        monkeypatch.setattr(language, "PIECE", piece)
        keys, counts = language.ngrams(text)
        mask = (1 << language.BITS) - 1
        names = ["".join(chr(k >> s & mask) for s in (0, 21, 42) if k >> s & mask) for k in keys.tolist()]
        assert dict(zip(names, counts.tolist(), strict=True)) == want
        assert (np.diff(counts) <= 0).all()
    assert not len(language.ngrams("12 34 !?")[0]) and not len(language.ngrams("")[0])


def test_languages_of_held_out_documents(spark, small):
    got = language.document_languages(spark, small)
    known = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    rows = got.join(known, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 20
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_rows(spark):
    rows = [("the cat and the dog", "en", "a"), ("le chat et le chien", "fr", "a"), (None, "en", None), ("", "fr", ""), ("12 -- 7", "de", "b")]
    rows += [("the dog " * 200_000, None, "a"), ("THE CAT", None, "a"), ("日本語", None, "a")]
    df = docs(spark, rows)
    found = language.predictor(language.fit(df))
    got = [tuple(r.found) for r in df.select("doc_id", found("text").alias("found")).orderBy("doc_id").collect()]
    assert [g[0] for g in got[:7]] == ["en", "fr", "und", "und", "und", "en", "en"]
    assert got[7] == ("en", 0.0)  # equally far from both
    none = language.predictor(language.fit(df.limit(0)))
    assert {r.found.lang for r in df.select(none("text").alias("found")).collect()} == {"und"}


def brute_force(rows, least):
    docs_with, uses, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        groups.add((lang, source))
        docs_with[lang].update(set(words))
        uses[lang, source].update(words)
        uses[lang, None].update(words)
    kept = {lang: sorted(w for w, n in docs_with[lang].items() if n >= least) for lang, _ in groups}

    def rates(lang, source):
        n = uses[lang, source]
        total = sum(n[w] for w in kept[lang]) + 5 * len(kept[lang])
        return {w: 1 + 1_000_000_000 * (n[w] + 5) // total for w in kept[lang]}

    out = []
    for lang, source in sorted(groups):
        p, q = rates(lang, source), rates(lang, None)
        pairs = [
            (-sum(abs(p[w] - r) for w, r in rates(lang, other).items()), other.encode())
            for x, other in groups
            if x == lang and other != source
        ]
        terms = [(q[w] - p[w], w.encode()) for w in kept[lang] if uses[lang, source][w] and p[w] > q[w]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
            out += [(lang, source, part, item.decode(), -value, n + 1) for n, (value, item) in enumerate(found)]
    return sorted(out)


def test_divergence_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(divergence, "PIECE", 50)
    rng = random.Random(3)
    words = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(10)] + ["Été", "ÉTÉ", "x y", "日本", "A1b"]
    rows = []
    for i in range(300):
        start = rng.randrange(60)
        text = " ".join(rng.choice(words[start:]) for _ in range(rng.randrange(1, 60)))
        rows.append((text, rng.choice(["en", "fr", None]), rng.choice(["a", "b", "é", None, "Z"])))
    rows += [("copied words here wab", "en", s) for s in "aaaab" * 9] + [(None, "en", "a"), ("", "xx", "a"), ("lone", "xx", None), ("7", "yy", "b")]
    got = divergence.source_divergence(docs(spark, rows), least_docs=6)
    want = brute_force(rows, 6)
    assert {r[2] for r in want} == {"pair", "term"}
    assert sorted(map(tuple, got.collect())) == want
    assert not divergence.source_divergence(docs(spark, rows).limit(0)).count()


def test_pieces_end_between_words(monkeypatch):
    monkeypatch.setattr(divergence, "PIECE", 4)
    text = b"some words of text, and " + b"x" * 30
    parts = list(divergence._pieces(text))
    assert b"".join(parts) == text and len(parts) > 3
    assert [w for p in parts for w in divergence.TERM.findall(p)] == divergence.TERM.findall(text)
