"""Laws of the byte shards and of the source mix."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest

from docmart.llm.mixing import MAX_REPEATS, mix, source_targets, words_taken
from docmart.llm.sharding import shard_by_bytes


def test_shards_are_gapless_and_near_equal_and_keep_copies_together(make_docs):
    rows = [(i, f"text {i % 190} " * (i % 190 % 7 + 1), "s") for i in range(2000)]
    got = shard_by_bytes(make_docs(*rows), shards=4).collect()
    slots, size, where = defaultdict(list), defaultdict(int), defaultdict(set)
    texts = {i: t for i, t, _ in rows}
    for r in got:
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
        where[texts[r.doc_id]].add(r.shard)
        assert r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) and r.size == len(texts[r.doc_id]) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) < 0.02 * sum(size.values())
    assert sum(len(s) > 1 for s in where.values()) <= 3  # only where a cut could not move


def test_odd_and_empty_tables_shard(odd_docs, make_docs):
    got = shard_by_bytes(odd_docs, shards=3).collect()
    assert len(got) == 9
    assert {(r.size, r.text_crc32) for r in got if r.doc_id in (3, 4)} == {(1, 0)}
    assert shard_by_bytes(make_docs()).count() == 0


def test_targets_share_by_weight_up_to_the_cap():
    assert source_targets([100, 100, 100], (5, 2, 1), 1.5, 2) == [200.0, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert source_targets([10, 0, 1000], (5, 2, 1), 1.5, 2) == [20.0, 0.0, 1495.0]
    assert source_targets([], (5,), 1.5, 2) == []


def test_mix_takes_each_target_exactly_and_spreads_sources(make_docs):
    rows = [(i, "w " * (i % 50 + 1), "abc"[min(2, i % 9)]) for i in range(3000)]
    docs = make_docs(*rows)
    got = words_taken(docs).collect()
    source = {i: s for i, _, s in rows}
    taken, target = defaultdict(int), {}
    for r in got:
        assert r.taken <= MAX_REPEATS * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) < 1 for s in "abc")
    mixed, _ = mix(docs, block_words=64)
    slots = sorted({(r.slot, source[r.doc_id]) for r in mixed.select("slot", "doc_id").collect()})
    share = target["c"] / sum(target.values())
    half = slots[: len(slots) // 2]
    assert abs(sum(s == "c" for _, s in half) / len(half) - share) < 0.02
    assert sorted(got) == sorted(words_taken(docs.repartition(5)).collect())


def test_odd_and_empty_tables_mix(odd_docs, make_docs):
    got = words_taken(odd_docs).collect()
    assert len(got) == 9 and all(r.taken == 0 for r in got if r.doc_id in (3, 4, 5))
    assert words_taken(make_docs()).count() == 0
