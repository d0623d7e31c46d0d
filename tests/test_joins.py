"""Salted joins return exactly what the plain joins return, hot keys included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff
from vendra.operators import joins as J
from vendra.sources import sheets as S


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_salted_join_matches_plain_join(spark):
    # One key holds most rows, as a dominant partner would.
    big = spark.range(0, 5000).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 10 < 7, F.lit("HOT")).otherwise(F.concat(F.lit("K"), (F.col("id") % 50).cast("string"))).alias("k"),
        (F.col("id") * 3).alias("v"))
    small = spark.createDataFrame([("HOT", 1.0)] + [(f"K{i}", float(i)) for i in range(0, 50, 2)],
                                  "k string, w double")
    for how in ("inner", "left", "left_semi", "left_anti"):
        expected = rows(big.join(small, ["k"], how))
        assert not diff(rows(J.salted_join(big, small, ["k"], how)), expected)
        assert not diff(rows(J.salted_join(big, small, ["k"], how, hot=J.hot_keys(big, ["k"], 1000))), expected)


def test_only_hot_keys_are_copied(spark):
    big = spark.range(0, 9000).select(
        F.col("id").alias("row_id"), F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.col("id").cast("string")).alias("k"))
    keys = big.select("k").distinct()
    hot = J.hot_keys(big, ["k"], 1000)
    assert hot == [r[0] for r in spark.sql("SELECT xxhash64('HOT')").collect()]
    assert J.hot_keys(big, ["k"]) == [] and J.hot_keys(big.limit(0), ["k"]) == []
    copies = J.salted_join(keys.select("k"), keys, ["k"], spread_by="k", hot=hot)
    assert copies.count() == keys.count()
    assert "Generate" not in J.salted_join(big, keys, ["k"], hot=[])._jdf.queryExecution().toString()


def test_keys_of_different_types_are_refused(spark):
    with pytest.raises(ValueError):
        J.salted_join(spark.range(3), spark.range(3).select(F.col("id").cast("int")), ["id"], spread_by="id")


def test_sheet_binding_with_and_without_broadcast(spark, small_data):
    sheet_rows = spark.read.parquet(f"{small_data}/catalog_sheet.parquet")
    expected = rows(S.column_mapping(sheet_rows))
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        for name in names:
            spark.conf.set(name, "-1")
        assert not diff(rows(S.column_mapping(sheet_rows)), expected)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
