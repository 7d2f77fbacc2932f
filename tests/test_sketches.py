"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

from helpers import duck

from docmart.plans import reports


def test_distinct_members_within_bound(spark, small):
    got = {r.tag_id: r.approx_entities for r in reports.approx_tag_distinct_members(spark, small).collect()}
    _, exact = duck(small, "SELECT tag_id, count(DISTINCT entity_id) FROM entity_tag GROUP BY tag_id")
    assert set(got) == {t for t, _ in exact}
    for tag, n in exact:
        assert abs(got[tag] - n) <= 0.1 * n + 1


def test_quantiles_within_rank_bound(spark, small):
    _, amounts = duck(small, "SELECT metric_id, amount FROM entity_metric")
    by_metric = {}
    for m, a in amounts:
        by_metric.setdefault(m, []).append(a)
    rows = reports.approx_metric_amount_quantiles(spark, small).collect()
    assert {r.metric_id for r in rows} == set(by_metric)
    for r in rows:
        values = by_metric[r.metric_id]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_heavy_hitters_bound(spark, small):
    _, counts = duck(small, "SELECT tag_id, count(*) FROM entity_tag GROUP BY tag_id")
    total = sum(c for _, c in counts)
    got = {r.tag_id: r for r in reports.heavy_hitter_tags(spark, small).collect()}
    for tag, c in counts:
        if c >= 0.01 * total:
            assert tag in got and abs(got[tag].approx_rows - c) <= 0.001 * total
        if c < 0.005 * total:
            assert tag not in got
