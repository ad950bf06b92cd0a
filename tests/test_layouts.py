"""Plays laid out by day and the stored search index."""

from __future__ import annotations

import pytest
from helpers import rows_of
from pyspark.sql import functions as F
from playlog.plans import sync, upkeep
from playlog.sources.days import read_days
from playlog.sources.tables import Store


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, sf001, odd):
    return odd if request.param == "odd" else sf001


def test_plays_by_day(spark, tables, tmp_path):
    s, folder = Store(spark, tables), str(tmp_path)
    got = {r.day: (r.stored, r.added) for r in upkeep.store_plays_by_day(spark, tables, folder).collect()}
    want = {}
    for at, rows in enumerate((s.listening, sync.new_plays_unseen(spark, tables))):
        for (played_at,) in rows_of(rows.select("played_at")):
            want.setdefault(f"{played_at:%Y-%m-%d}", [0, 0])[at] += 1
    assert got == {day: tuple(counts) for day, counts in want.items()}
    table = read_days(spark, folder)
    before = rows_of(s.listening)
    after = rows_of(table.select(*s.listening.columns))
    assert set(before) <= set(after) and len(after) == sum(map(sum, want.values()))
    fresh = table.join(s.listening, ["user_id", "listening_id"], "left_anti")
    assert fresh.count() == fresh.select("user_id", "listening_id").distinct().count() == sum(b for _, b in want.values())
    again = upkeep.store_plays_by_day(spark, tables, folder)
    assert again.where("added > 0").count() == 0 and again.count() == len(want)
    day = min(want)
    plan = read_days(spark, folder, first=day, last=day)
    assert plan.count() == sum(want[day])
    assert all(f"day={day}" in f for f in plan.select(F.input_file_name()).distinct().toPandas().iloc[:, 0])
    assert "PartitionFilters: [isnotnull(day" in plan._jdf.queryExecution().toString()
