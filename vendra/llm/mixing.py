"""Mixing sources to target weights by repeating or thinning their documents.

Words are counted per source, a target per source follows from the weights, and
target over size is the source's repetition rate.  Every document is taken
``floor(rate)`` times, and once more with a probability equal to the fraction.
The draws come from hashes, so reruns and retried tasks take the same copies.
Documents of like size get evenly spread draws: independent ones would leave a
source of few documents far from its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendra.llm.numbering import bucket_count
from vendra.llm.staging import staged
from vendra.llm.words import word_count

GOLDEN = 0.6180339887498949  # its multiples, modulo 1, spread evenly


def source_targets(sizes: DataFrame, weights: Sequence[int], most_repeats: int = 3) -> DataFrame:
    """Words that each source gives to a mix as large as all sources together.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources take
    ``weights`` in turn, ordered by code point with null last.  No target
    exceeds ``most_repeats`` times its source; the excess is shared among the
    others by weight until none is above.  That fixed point gives each source
    the smaller of its limit and its weight times one common level: sources are
    filled up in order of limit per weight, and the level is found where the
    rest can take all that is left.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1)
    limits = sizes.select("source", "source_size", weight.alias("weight"),
                          (F.col("source_size") * float(most_repeats)).alias("limit"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = limits.withColumn("level", left / open_weight)
    holds = F.col("level") <= F.col("limit") / F.col("weight")
    common = levels.withColumn("common", F.min(F.when(holds, F.struct(
        F.col("limit") / F.col("weight"), F.col("level").alias("level")))).over(everything)["level"])
    return common.select("source", "source_size", F.least(
        F.col("limit"), F.col("weight") * F.coalesce("common", F.lit(float("inf")))).alias("target"))


def _with_draws(docs: DataFrame, size: str, key: str, source: str, seed: int) -> DataFrame:
    """Add ``_draw``, uniform in [0, 1).

    Rows are dealt to buckets by a hash of their key, so that no source is
    sorted in one task.  Inside a bucket's part of a source, ordered by size,
    draws step by the golden ratio from a start that a hash sets.
    """
    buckets = bucket_count(docs)
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(buckets))
    docs = docs.withColumn("_bucket", bucket)
    place = F.row_number().over(Window.partitionBy(source, "_bucket").orderBy(size, F.xxhash64(key, F.lit(seed)), key))
    start = F.pmod(F.xxhash64(source, "_bucket", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return docs.withColumn("_draw", (start + place * GOLDEN) % 1.0).drop("_bucket")


def with_copies(docs: DataFrame, weights: Sequence[int], size: str, key: str = "doc_id",
                source: str = "source", most_repeats: int = 3, seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` (both its source's) and ``copies``, the
    number of times the mix takes the document.

    ``docs`` is read twice and should be a stored table.  Null sources form one
    source.  A source without words has target 0 and gives no copies.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    targets = staged(source_targets(sizes, weights, most_repeats).withColumnRenamed("source", "_source"))
    rate = F.least(F.lit(float(most_repeats)), F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0)))
    docs = docs.drop("source_size", "target", "copies")
    docs = _with_draws(docs, size, key, source, seed)
    taken = F.floor(rate) + (F.col("_draw") < rate - F.floor(rate)).cast("int")
    return docs.join(targets, docs[source].eqNullSafe(targets["_source"])).withColumn(
        "copies", taken.cast("int")).drop("_source", "_draw")


def mixed(docs: DataFrame, weights: Sequence[int], key: str = "doc_id", source: str = "source",
          text: str = "text", most_repeats: int = 3, seed: int = 17) -> DataFrame:
    """The mixed documents themselves: every row of ``docs`` as often as taken."""
    sized = staged(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"),
                               F.col(f"`{key}`").alias("_key"), F.col(f"`{source}`").alias("_source_name"),
                               word_count(F.col(f"`{text}`")).alias("_size")))
    taken = with_copies(sized, weights, "_size", "_key", "_source_name", most_repeats, seed)
    return taken.where("copies > 0").select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("_row.*")
