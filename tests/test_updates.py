"""Updates of many batches are read whole, from few folders, also after a replay."""

from __future__ import annotations

from pyspark.sql import functions as F

from vendra.streaming.updates import MergedUpdates


def largest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def test_updates_are_merged_as_they_grow_old(spark, tmp_path):
    updates = MergedUpdates(spark, str(tmp_path / "latest"), "k string, v long", largest, fan_in=3)
    assert updates.read().count() == 0
    want: dict[str | None, int] = {}
    for batch in range(11):
        rows = [(f"k{batch % 4}", (batch * 7) % 11), (f"only{batch}", batch), (None, batch)]
        for key, value in rows:
            want[key] = max(value, want.get(key, value))
        for _ in range(2 if batch in (5, 8) else 1):  # a replayed batch also repeats its merges
            updates.write(spark.createDataFrame(rows, "k string, v long").coalesce(1), batch)
    assert {r.k: r.v for r in updates.read().collect()} == want
    assert len(updates.folders()) == 3  # nine batches in one folder, and two of their own


def test_batches_written_before_merging_are_still_read(spark, tmp_path):
    single = MergedUpdates(spark, str(tmp_path / "latest"), "k string, v long", largest, fan_in=100)
    for batch in range(4):
        single.write(spark.createDataFrame([(str(batch), batch)], "k string, v long").coalesce(1), batch)
    merged = MergedUpdates(spark, str(tmp_path / "latest"), "k string, v long", largest, fan_in=2)
    assert merged.read().count() == 4
