"""Streaming jobs: restarts, idle triggers, overwritten paths and independent consumers."""

from __future__ import annotations

import datetime as dt
import os


from docmart.operators.shred import bridge_rows
from docmart.model import BRIDGES
from docmart.plans.ingest import staging_tables
from docmart.plans.load import accepted_dimension_rows
from docmart.sources.storage import Warehouse
from docmart.streaming import ingest, loads
from docmart.streaming.batches import append_batch, last_batch


def write(folder, name, body):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write(body)


def run_ingest(spark, land, staging, checkpoint):
    ingest.start_landing_ingest(spark, land, staging, checkpoint).awaitTermination()
    return sorted((r.stage, os.path.basename(r.filename), r.data) for r in staging_tables(Warehouse(spark, staging)).collect())


def test_landing_stream_loads_each_path_once(spark, scratch):
    land, staging, checkpoint = f"{scratch}/land", f"{scratch}/staging", f"{scratch}/ck"
    # Made-up slim documents; the landing folder exists before the stream starts (backfill).
    write(land, "c1/tag.json", '[{"id": 1, "name": "a", "learned_by": []}]')
    write(land, "c1/metric.json", '{"id": 7, "name": "aim"}')
    write(land, "c1/notes.txt", "crawl notes")
    first = run_ingest(spark, land, staging, checkpoint)
    assert first == [("stg_tag", "tag.json", '{"id":1,"name":"a","learned_by":[]}')]
    assert run_ingest(spark, land, staging, checkpoint) == first
    write(land, "c2/cohort.json", '[{"id": 2, "name": "w"}]')
    write(land, "c1/tag.json", '[{"id": 9, "name": "overwritten", "learned_by": []}]')
    now = dt.datetime.now().timestamp() + 5
    os.utime(os.path.join(land, "c1/tag.json"), (now, now))
    after = run_ingest(spark, land, staging, checkpoint)
    assert after == sorted(first + [("stg_cohort", "cohort.json", '{"id":2,"name":"w"}')])
    quarantine = Warehouse(spark, staging).appended("landing_quarantine").collect()
    assert [(os.path.basename(r.path), r.reason) for r in quarantine] == [("metric.json", "not_array")]


STAGED = "data string, stage string, filename string, amnd_user string, amnd_date timestamp, action string, is_update boolean, row_id string"


def feed_rows(spark, docs, day):
    # Made-up change-feed rows.
    t = dt.datetime(2026, 3, 1) + dt.timedelta(days=day)
    return spark.createDataFrame([(d, s, "f", "u", t, a, False, f"{day}-{i}") for i, (d, s, a) in enumerate(docs)], STAGED)


def test_consumers_match_batch_loads_across_restarts(spark, scratch):
    feed, ck = f"{scratch}/feed", f"{scratch}/ck"
    warehouse = Warehouse(spark, f"{scratch}/storage")
    chunks = [
        feed_rows(spark, [('{"id": 1, "name": "t", "learned_by": [{"id": 5}, {"id": 6}]}', "stg_tag", "INSERT"),
                          ('{"id": 2, "name": null}', "stg_tag", "INSERT"),
                          ('{"id": 3, "name": "m"}', "stg_metric", "DELETE")], 0),
        feed_rows(spark, [('{"id": 1, "name": "t", "learned_by": [{"id": 5}]}', "stg_tag", "INSERT"),
                          ('{"id": 4, "name": "e", "stats": [{"amount": 3, "metric": {"id": 1}}]}', "stg_entity", "INSERT")], 1),
    ]
    eager = tuple(c for c in loads.CONSUMERS if c.name in ("tag_dim", "entity_dim"))
    lagging = tuple(c for c in loads.CONSUMERS if c not in eager)
    for chunk in chunks:
        loads.write_feed(chunk, feed)
        loads.run_consumers(spark, feed, warehouse, ck, eager)
    loads.run_consumers(spark, feed, warehouse, ck, eager)
    loads.run_consumers(spark, feed, warehouse, ck, lagging)
    whole = chunks[0].unionByName(chunks[1])
    read = {r.consumer: r.rows_read for r in loads.consumed_rows(warehouse).collect()}
    assert read["tag_dim"] == 3 and read["tag_bridge"] == 3 and read["entity_dim"] == 1 and read["metric_dim"] == 0
    appended = {r.target: r.rows for r in loads.appended_rows(warehouse).collect()}
    assert appended["tag"] == accepted_dimension_rows(whole).where("dimension = 'tag'").count()
    assert appended["entity_tag"] == bridge_rows(whole, BRIDGES["entity_tag"]).count() == 3
    ids = [r.id for r in warehouse.appended("entity_tag").collect()]
    assert len(set(ids)) == len(ids)


def test_running_tag_counts_survive_restarts(spark, scratch):
    feed, table, ck = f"{scratch}/feed", f"{scratch}/counts", f"{scratch}/ck"
    docs = [
        [('{"id": 1, "learned_by": [{"id": 5}, {"id": 6}]}', "stg_tag", "INSERT")],
        [('{"id": 1, "learned_by": [{"id": 7}]}', "stg_tag", "INSERT"), ('{"id": 2, "learned_by": [{"id": 7}]}', "stg_tag", "INSERT")],
        [('{"id": 2, "learned_by": [{"id": 8}]}', "stg_tag", "DELETE")],
    ]
    for day, chunk in enumerate(docs):
        loads.write_feed(feed_rows(spark, chunk, day), feed)
        loads.start_tag_member_counts(spark, feed, table, ck).awaitTermination()
    loads.start_tag_member_counts(spark, feed, table, ck).awaitTermination()
    assert sorted(map(tuple, loads.tag_member_counts(spark, table).collect())) == [(1, 3), (2, 1)]


def test_reports_list_idle_consumers(spark, scratch):
    warehouse = Warehouse(spark, f"{scratch}/storage")
    loads.run_consumers(spark, f"{scratch}/feed", warehouse, f"{scratch}/ck", loads.CONSUMERS[:2])
    assert {r.consumer: r.rows_read for r in loads.consumed_rows(warehouse).collect()} == {c.name: 0 for c in loads.CONSUMERS}
    assert {r.target: r.rows for r in loads.appended_rows(warehouse).collect()}["entity_metric"] == 0


def test_bounded_batches_give_the_same_staging(spark, scratch):
    land = f"{scratch}/land"
    for i in range(5):
        write(land, f"c{i}/tag.json", f'[{{"id": {i}, "name": "t{i}", "learned_by": []}}]')
    one = run_ingest(spark, land, f"{scratch}/a", f"{scratch}/cka")
    ingest.start_landing_ingest(spark, land, f"{scratch}/b", f"{scratch}/ckb", max_files_per_trigger=2).awaitTermination()
    rows = staging_tables(Warehouse(spark, f"{scratch}/b")).collect()
    assert sorted((r.stage, os.path.basename(r.filename), r.data) for r in rows) == one
    assert Warehouse(spark, f"{scratch}/b").appended("stg_tag").select("batch_id").distinct().count() == 3


def test_streaming_merge_equals_batch_merge(spark, scratch):
    from docmart.plans.load import current_names, latest_dimension_changes, merge_latest

    feed, state, ck = f"{scratch}/feed", f"{scratch}/state", f"{scratch}/ck"
    chunks = [
        feed_rows(spark, [('{"id": 1, "name": "a"}', "stg_tag", "INSERT"), ('{"id": 2, "name": "b"}', "stg_metric", "INSERT")], 0),
        feed_rows(spark, [('{"id": 1, "name": "a2"}', "stg_tag", "INSERT"), ('{"id": 2}', "stg_metric", "DELETE")], 1),
        feed_rows(spark, [('{"id": 1, "name": "old"}', "stg_tag", "INSERT")], -5),
    ]
    for chunk in chunks:
        loads.write_feed(chunk, feed)
        loads.start_dimension_merge(spark, feed, state, ck).awaitTermination()
    loads.start_dimension_merge(spark, feed, state, ck).awaitTermination()
    whole = chunks[0].unionByName(chunks[1]).unionByName(chunks[2])
    batch = current_names(merge_latest(None, latest_dimension_changes(whole))).collect()
    streamed = current_names(loads.latest_state(spark, state)).collect()
    assert sorted(map(tuple, streamed)) == sorted(map(tuple, batch))
    assert [(r.dimension, r.id, r.name) for r in streamed] == [("tag", 1, "a2")]


def test_arrivals_load_each_path_once(spark, scratch):
    feed, ck = f"{scratch}/arrivals", f"{scratch}/ck"
    # Made-up arrivals: a path that comes three times, and one that is not an array.
    days = [
        [("s3://b/c1/tag.json", '[{"id": 1}]', 2), ("s3://b/c1/tag.json", '[{"id": 9}]', 3), ("s3://b/metric.json", "{}", 2)],
        [("s3://b/c1/tag.json", '[{"id": 8}]', 4), ("s3://b/c2/tag.json", '[{"id": 2}, {"id": 3}]', 4)],
        [("s3://b/c3/tag.json", "[]", 5)],
    ]
    batches = [
        spark.createDataFrame(d, "path string, body string, t long").selectExpr("path", "body", "timestamp_seconds(t) AS modified_at")
        for d in days
    ]
    for n, batch in enumerate(batches):
        assert append_batch(batch, feed) == n
        ingest.start_arrivals_ingest(spark, feed, f"{scratch}/a", ck).awaitTermination()
    ingest.start_arrivals_ingest(spark, feed, f"{scratch}/a", ck).awaitTermination()
    ingest.start_arrivals_ingest(spark, feed, f"{scratch}/b", f"{scratch}/ck2", batches_per_load=1).awaitTermination()
    for root in ("a", "b"):
        rows = staging_tables(Warehouse(spark, f"{scratch}/{root}")).collect()
        assert sorted((r.filename[-11:], r.data) for r in rows) == [("c1/tag.json", '{"id":1}'), ("c2/tag.json", '{"id":2}'), ("c2/tag.json", '{"id":3}')]
        assert [r.reason for r in Warehouse(spark, f"{scratch}/{root}").appended("landing_quarantine").collect()] == ["not_array"]


def test_only_finished_batches_count(scratch):
    for n in range(21):
        write(scratch, f"batch={n}/_SUCCESS", "")
    write(scratch, "batch=21/part-0.parquet", "")
    assert last_batch(scratch) == last_batch(scratch, 7) == last_batch(scratch, 20) == 20
    assert last_batch(f"{scratch}/none") == -1
