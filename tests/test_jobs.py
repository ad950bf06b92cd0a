"""Jobs that write tables or answer for a single song or text, on rows made up for the tests."""

from __future__ import annotations

import json
import os

import builders as b
import pytest
from helpers import rows_of
from playlog.plans import sync
from playlog.sources.pages import PLAY_PAGE_KEY, dedupe_pages, play_items
from playlog.sources.tables import read_table, table_path


def test_partial_syncs_work_from_each_others_output(spark, sf001, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    sync.run_sync(spark, sf001, first, what="playlists")
    sync.run_sync(spark, first, second, what="listenings", pages_dir=sf001)
    for name, want in (
        ("songinplaylist", sync.sync_playlists(spark, sf001)),
        ("playlist", sync.upsert_playlists(spark, sf001)),
        ("listening", sync.sync_listenings(spark, sf001)),
    ):
        assert sorted(rows_of(read_table(spark, second, name)), key=str) == sorted(rows_of(want), key=str)


def test_append_rows_writes_to_the_table(spark, sf001, tmp_path):
    want = sorted(rows_of(sync.append_rows(spark, sf001)), key=str)
    read_table(spark, sf001, "listening").write.parquet(table_path(str(tmp_path), "listening"))
    sync.append_rows(spark, sf001, str(tmp_path))
    assert sorted(rows_of(read_table(spark, str(tmp_path), "listening")), key=str) == want


def test_duplicate_pages_are_found_without_moving_bodies(spark, sf001):
    """The join with the repeated keys is a broadcast although the pages are over the limit."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "16k")
    try:
        pages = dedupe_pages(read_table(spark, sf001, "play_pages"), PLAY_PAGE_KEY)
        plan = pages._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
