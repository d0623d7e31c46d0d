"""The priority merge against a direct, row-by-row statement of its rule."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vendra.operators import merge as M

SCHEMA = "src_rank int, path string, row_no long, aliases array<string>"


def sequential(rows):
    """Keep every rank-0 row; keep a later row only if no kept row shares a name."""
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    claimed, kept = set(), []
    for rank, path, row_no, names in ordered:
        if rank == 0 or not (set(names) & claimed):
            kept.append((rank, path, row_no))
            claimed |= set(names)
    return kept


def blockers(rows, kept):
    """For each dropped row: the earliest earlier kept row sharing a name, and the smallest such name."""
    key = {(r[0], r[1], r[2]): r[3] for r in rows}
    kept_sorted = sorted(kept)
    out = {}
    for k, names in key.items():
        if k in kept or k[0] == 0:
            continue
        for cand in kept_sorted:
            shared = set(key[cand]) & set(names)
            if cand < k and shared:
                out[k] = (cand, min(shared))
                break
    return out


def frame(spark, rows):
    df = spark.createDataFrame([(r, p, n, list(a)) for r, p, n, a in rows], SCHEMA)
    return df.withColumn("ord", M.order_key()).withColumn(
        "source", F.when(F.col("src_rank") == 0, "main").when(F.col("src_rank") == 1, "fallback")
        .otherwise("wing")).withColumn("client", F.lit(None).cast("string")).withColumn(
        "seller", F.lit("s"))


def run_merge(spark, rows):
    df = frame(spark, rows)
    kept = M.merge(df)
    return sorted((r.src_rank, r.path, r.row_no) for r in kept.collect()), df, kept


def test_rejected_rows_claim_nothing(spark):
    rows = [(1, "p", 1, ["A"]), (1, "p", 2, ["A", "B"]), (1, "p", 3, ["B"])]
    kept, _, _ = run_merge(spark, rows)
    assert kept == [(1, "p", 1), (1, "p", 3)]


def test_main_duplicates_all_kept(spark):
    rows = [(0, "m", 1, ["A"]), (0, "m", 2, ["A"]), (1, "f", 1, ["A"]), (2, "w", 1, [])]
    kept, _, _ = run_merge(spark, rows)
    assert kept == [(0, "m", 1), (0, "m", 2), (2, "w", 1)]


def test_long_chain(spark):
    # A chain where each row shares one name with the next: needs many rounds.
    rows = [(1, "p", i, [f"N{i:03d}", f"N{i + 1:03d}"]) for i in range(40)]
    kept, _, _ = run_merge(spark, rows)
    assert kept == sequential(rows)


names = st.lists(st.sampled_from(["A", "B", "C", "D", "E", "F"]), max_size=3, unique=True)
row = st.tuples(st.integers(0, 2), st.sampled_from(["p1", "p2"]), st.integers(1, 6), names)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=12, unique_by=lambda r: (r[0], r[1], r[2])))
def test_merge_equals_sequential_rule(spark, rows):
    rows = [(r, p, n, sorted(a)) for r, p, n, a in rows]
    kept, df, kept_df = run_merge(spark, rows)
    assert kept == sorted(sequential(rows))
    got = {(r.source, r.path, r.row_no): (r.blocked_by_path, r.blocked_by_row_no, r.shared_alias)
           for r in M.rejects(df, kept_df).collect()}
    want = blockers(rows, set(kept))
    rank_name = {0: "main", 1: "fallback", 2: "wing"}
    assert got == {(rank_name[k[0]], k[1], k[2]): (b[1], b[2], n) for k, (b, n) in want.items()}


def test_only_rows_that_may_be_dropped_are_looked_up(spark):
    odd = [(0, "p", 1, ["A"]), (0, "p", 1, ["A"]), (0, None, None, []), (1, None, None, ["B"]), (1, None, None, []),
           (1, "p", 1, ["A"]), (2, "p", 2, ["C"]), (2, "p", 2, ["C"]), (2, "p", 3, None)]
    df = frame(spark, [(r, p, n, names or []) for r, p, n, names in odd])
    positions = df.filter("row_no IS NULL OR row_no < 2").filter("src_rank < 2").select("ord")
    kept = M.kept_rows(df, positions)
    expected = df.join(positions, "ord", "left_semi")
    assert kept.columns == expected.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, expected.collect()))
    main_rows, others = kept._jdf.queryExecution().optimizedPlan().toString().split("\n+- ", 1)
    assert main_rows.startswith("Union") and "Join" not in main_rows
    assert "Join LeftSemi" in others
