"""Exact and near duplicates against brute force."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docmart.llm import simhash
from docmart.llm.embeddings import near_duplicate_vectors
from docmart.llm.exact import Trie, exact_duplicates
from docmart.llm.links import connected_components


def components(ids, linked):
    """Smallest reachable id by plain search."""
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if group[a] > group[b] and linked(a, b):
                    group[a], changed = group[b], True
    return group


@settings(max_examples=60, deadline=None)
@given(st.lists(st.binary(max_size=6), max_size=40), st.sampled_from([1, 500, 1 << 20]))
def test_trie_owns_every_string_even_when_it_spills(keys, budget):
    trie = Trie(budget)
    for n, key in enumerate(keys):
        trie.add(key, n)
    got = sorted(trie.entries())
    assert got == sorted((k, keys.index(k), keys.count(k)) for k in set(keys))


def test_trie_takes_strings_longer_than_its_budget():
    long = b"x" * 5000
    keys = [long, b"short", long, long + b"y" * 3000, long + b"z" * 3000, b"w" * 4000]
    for own in (keys[:1], keys):
        trie = Trie(budget=1000)
        for n, key in enumerate(own):
            trie.add(key, n)
        assert sorted(trie.entries()) == sorted((k, own.index(k), own.count(k)) for k in set(own))


def test_exact_duplicates_of_odd_rows(odd_docs, make_docs):
    texts = {(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in odd_docs.collect()}
    got = exact_duplicates(odd_docs).collect()
    assert len(got) == 9
    for r in got:
        text = next(t for i, t in texts if i == r.doc_id)
        assert r.text_sha256 == sha256(text.encode()).hexdigest()
        assert r.keep_id == min(i for i, t in texts if t == text) and r.kept == (r.keep_id == r.doc_id)
    assert {r.doc_id: r.group_size for r in got} == {1: 3, 2: 3, 3: 2, 4: 2, 5: 1, 6: 2, 7: 1, 8: 3}
    assert exact_duplicates(make_docs()).count() == 0


def test_golay_keys_are_shared_within_two_bits():
    patterns = simhash.error_patterns()
    rng = random.Random(3)
    for _ in range(300):
        a = rng.getrandbits(23)
        b = a ^ 1 << rng.randrange(23) ^ 1 << rng.randrange(23)
        keys, n = simhash.segment_keys(np.array([a, b]), patterns)
        assert set(keys[0, : n[0]].tolist()) & set(keys[1, : n[1]].tolist())


@pytest.mark.parametrize("block", [100_000, 30])
def test_fingerprints_within_four_bits_connect(spark, monkeypatch, block):
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    prints = seeds + [0, (1 << 64) - 1]
    for _ in range(260):  # chains of small changes, and one dense group
        base = rng.choice(prints) if rng.random() < 0.4 else seeds[0]
        for bit in rng.sample(range(64), rng.randrange(6)):
            base ^= 1 << bit
        prints.append(base)
    rows = [(n, int(np.uint64(p).view(np.int64))) for n, p in enumerate(prints)]
    marked = spark.createDataFrame(rows, "doc_id long, fp long")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, shingle: docs)
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(marked, block=block).collect()}
    assert got == components(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)


def test_simhash_of_odd_rows(odd_docs, make_docs):
    got = {r.doc_id: (r.fp, r.component_id) for r in simhash.near_duplicates(odd_docs).collect()}
    assert got[3] == got[4] == got[5] == (0, 3)
    assert got[1] == got[2] == got[8] and got[1][1] == 1
    assert simhash.near_duplicates(make_docs()).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 300)] + [(5, 5)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == dict.fromkeys(range(100, 161), 100) | dict.fromkeys([7, *range(200, 300)], 7)


@pytest.mark.parametrize(("block", "pivots"), [(8192, 32), (50, 32), (8192, 400), (8192, None)])
def test_vectors_near_the_threshold_are_found(spark, block, pivots):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 32))
    noise = rng.normal(size=(300, 32))
    near = base + noise * np.linalg.norm(base, axis=1, keepdims=True) / np.linalg.norm(noise, axis=1, keepdims=True) * 0.42
    rows = [v.tolist() for v in np.concatenate((base, near, base[:40]))]
    rows += [None, [], [0.0] * 32, [1.0, None] * 16, [float("nan")] * 32, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_duplicate_vectors(table, pivots=pivots, block=block).collect()}
    x = np.array(rows[:640])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    want = (x @ x.T >= 0.9).sum(1) - 1
    links = np.array([got[i].n_links for i in range(640)])
    assert (links <= want).all() and links.sum() >= 0.9 * want.sum()
    assert all(got[i].component_id == i and got[i].kept and not got[i].n_links for i in range(640, 646))
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_of_rare_lengths_and_huge_components_link(spark):
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(300, 16)).tolist()
    rows += [[1.0, 2.0, 3.0], [1.01, 2.0, 3.0], [-1.0, 2.0, 3.0], [1e200, 2e200], [1e-200, 2.01e-200]]
    rows += [[x * 1e200 for x in rows[0]]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table, pivots=32).collect()}
    assert [got[i] for i in (0, 300, 301, 302, 303, 304, 305)] == [(1, 0), (1, 300), (1, 300), (0, 302), (1, 303), (1, 303), (1, 0)]
