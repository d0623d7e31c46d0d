"""Published tables: replaced together, and never half."""

from __future__ import annotations

import pytest

from vendra.plans.outputs import Publication, PublishConflict, published_tables, read_published


def values(df):
    return sorted(r.n for r in df.collect())


def test_tables_appear_together(spark, tmp_path):
    folder = str(tmp_path)
    assert published_tables(spark, folder) == {}
    with Publication(spark, folder) as run:
        run.write(spark.range(3).toDF("n"), "a")
        run.write(spark.range(4).selectExpr("id AS n", "id % 2 AS part"), "b/c", ("part",))
        assert published_tables(spark, folder) == {}
    assert values(read_published(spark, folder, "a")) == [0, 1, 2]
    assert values(read_published(spark, folder, "b/c")) == [0, 1, 2, 3]
    with Publication(spark, folder) as run:
        run.write(spark.range(1).toDF("n"), "a")
        run.withdraw("never there")
    assert values(read_published(spark, folder, "a")) == [0]
    assert values(read_published(spark, folder, "b/c")) == [0, 1, 2, 3]
    with Publication(spark, folder) as run:
        run.withdraw("b/c")
    assert set(published_tables(spark, folder)) == {"a"}


def test_a_write_that_stops_leaves_the_old_tables(spark, tmp_path):
    folder = str(tmp_path)
    with Publication(spark, folder) as run:
        run.write(spark.range(3).toDF("n"), "a")
        run.write(spark.range(3).toDF("n"), "b")
    reader = read_published(spark, folder, "a")
    with pytest.raises(Exception, match="stops here"):
        with Publication(spark, folder) as run:
            run.write(spark.range(9).toDF("n"), "a")
            run.write(spark.range(9, numPartitions=4).selectExpr("IF(id < 8, id, raise_error('stops here')) AS n"), "b")
    assert values(reader) == values(read_published(spark, folder, "a")) == values(read_published(spark, folder, "b")) == [0, 1, 2]


def test_of_two_runs_at_once_one_is_told(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    first, second = Publication(spark, folder), Publication(spark, folder)
    first.write(spark.range(1).toDF("n"), "a")
    second.write(spark.range(2).toDF("n"), "a")
    from vendra.plans.outputs import _Listings
    first.publish()
    monkeypatch.setattr(_Listings, "newest", lambda self: 0)  # what the second run saw before the first was done
    with pytest.raises(PublishConflict):
        second.publish()
    monkeypatch.undo()
    assert values(read_published(spark, folder, "a")) == [0]
