"""Priority merge of the cleaned catalogs.

Rows are ordered main, fallback, wing; then by path and row number.  Every
main row is kept.  A later row is kept only when none of its names is a name
of a row *already kept*; a rejected row claims nothing.  So of the rows
{a}, {a, b}, {b} the first and third survive, which a single "first row per
name" pass gets wrong.

The sequential rule is a greedy maximal independent set, and it is computed
in rounds (Blelloch, Fineman and Shun, SPAA 2012):

1. accept all main rows and all rows without a name;
2. reject undecided rows sharing a name with a row accepted in the last round;
3. accept every undecided row that comes first, among undecided rows, on
   *each* of its names — all its earlier rivals were rejected, so the
   sequential rule keeps it too;
4. repeat until no row is undecided.

The first undecided row always wins, so every round makes progress and no
round limit is needed.  Each round is checkpointed to the shared checkpoint
folder, so lineage stays short and a lost executor only repeats one round.
Joins are keyed on ``(alias, ord)`` or ``ord``, which keeps a name shared by
a large share of rows from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendra import policy
from vendra.functions import normalize as N
from vendra.operators.joins import hot_keys, salted_join
from vendra.session import checkpoint_dir


def order_key():
    """Merge position of a row: source rank, then path, then row number."""
    return F.struct("src_rank", "path", "row_no")


def with_aliases(cleaned: DataFrame) -> DataFrame:
    """Add ``aliases`` (the row's match keys) and ``ord`` (its merge position)."""
    return (cleaned.withColumn("aliases", N.alias_keys("client", "fiscal_name", "alt_name"))
            .withColumn("ord", order_key()))


def _explode(df: DataFrame) -> DataFrame:
    return df.select("ord", F.explode("aliases").alias("alias"))


def kept_positions(rows: DataFrame) -> DataFrame:
    """Merge positions (``ord``) of the rows the priority merge keeps.

    ``rows`` must carry ``ord``, ``src_rank`` and ``aliases`` as added by
    :func:`with_aliases`.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    keyed = rows.select("ord", "src_rank", "aliases")
    sure = (F.col("src_rank") == 0) | (F.size("aliases") == 0)
    kept_parts = [keyed.filter(sure).select("ord")]
    claimed = _explode(keyed.filter(sure)).select("alias").distinct()
    undecided = keyed.filter(~sure).select("ord", "aliases").checkpoint(eager=True)
    hot = hot_keys(_explode(undecided), ["alias"])  # later rounds only have fewer rows per name

    while True:
        blocked = (salted_join(_explode(undecided), claimed, ["alias"], "left_semi",
                               spread_by="ord", hot=hot)
                   .select("ord").distinct())
        undecided = undecided.join(blocked, "ord", "left_anti").checkpoint(eager=True)
        if undecided.isEmpty():
            break
        named = _explode(undecided)
        first_on_name = named.groupBy("alias").agg(F.min("ord").alias("ord"))
        wins = (named.join(first_on_name, ["alias", "ord"], "left_semi")
                .groupBy("ord").agg(F.count(F.lit(1)).alias("won")))
        winners = (undecided.join(wins, "ord")
                   .filter(F.col("won") == F.size("aliases"))
                   .select("ord", "aliases")
                   .checkpoint(eager=True))
        kept_parts.append(winners.select("ord"))
        claimed = _explode(winners).select("alias").distinct()
        undecided = undecided.join(winners.select("ord"), "ord", "left_anti")

    kept = kept_parts[0]
    for part in kept_parts[1:]:
        kept = kept.unionByName(part)
    return kept


def kept_rows(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """The ``rows`` at the kept ``positions``, with all their columns.

    Main rows are always kept, so only the others are looked up and shuffled.
    """
    others = rows.filter(F.col("src_rank") > 0).join(
        positions.filter(F.col("ord.src_rank") > 0), "ord", "left_semi")
    return rows.filter(F.col("src_rank") == 0).select(others.columns).unionByName(others)


def merge(rows: DataFrame) -> DataFrame:
    """Kept rows of the priority merge, with all their columns."""
    return kept_rows(rows, kept_positions(rows))


def rejects(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Fallback and wing rows the merge dropped, each with the kept row that blocked it.

    The blocker is the earliest kept row sharing a name with the rejected
    row and coming before it.  For every name, the earliest kept row holding
    it is found by aggregation; the earliest of those that precede the
    rejected row is its blocker, and the names it was found through are
    exactly the names the two rows share.
    """
    first_holder = _explode(kept).groupBy("alias").agg(F.min("ord").alias("holder"))
    dropped = rows.join(kept.select("ord"), "ord", "left_anti").filter(F.col("src_rank") > 0)
    blocked_by = (salted_join(_explode(dropped), first_holder, ["alias"], spread_by="ord")
                  .filter(F.col("holder") < F.col("ord"))
                  .groupBy("ord").agg(F.min(F.struct("holder", "alias")).alias("b")))
    source_of = (F.when(F.col("b.holder.src_rank") == 0, F.lit(policy.SOURCE_MAIN))
                 .when(F.col("b.holder.src_rank") == 1, F.lit(policy.SOURCE_FALLBACK))
                 .otherwise(F.lit(policy.SOURCE_WING)))
    return dropped.join(blocked_by, "ord").select(
        "source", "path", "row_no", "client", "seller",
        source_of.alias("blocked_by_source"),
        F.col("b.holder.path").alias("blocked_by_path"),
        F.col("b.holder.row_no").alias("blocked_by_row_no"),
        F.col("b.alias").alias("shared_alias"),
    )
