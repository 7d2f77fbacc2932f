"""The command-line runner lists and runs jobs."""

from __future__ import annotations

from docmart import cli


def test_lists_every_mart_and_load():
    names = set(cli.jobs())
    assert {"mart_category_gaps", "load_tag_bridge", "url_id_segment", "pipeline_end_to_end"} <= names


def test_runs_a_job_to_parquet(spark, small, scratch):
    assert cli.main(["mart_tag_gaps", small, "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
