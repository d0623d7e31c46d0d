"""Cleaning and packing a training corpus, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it leaves,
with the columns it got; the last returns packed pieces.  Stages are written to
the shared checkpoint folder in between, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendra.llm import mixing, packing, quality, repeats, simhash
from vendra.llm.jobs import END_ID, SOURCE_WEIGHTS
from vendra.llm.staging import staged
from vendra.llm.tokens import tokenizer_path
from vendra.sources.tables import read_table


HELD_PIECES = 1 << 17  # of tokenized text, so that workers leave memory to the stages


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents stored as ``doc``, with ``row``, a number of each row's own:
    ``doc_id`` may be null, or shared by rows with equal or different texts."""
    return staged(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject.

    The verdict follows from text, language and source alone, so these name the
    rejected rows, by two hashes."""
    judged = F.struct(F.xxhash64("text", "lang", "source").alias("a"), F.xxhash64("source", "lang", "text").alias("b"))
    measured = quality.with_measures(docs.select(judged.alias("judged"), "text", "lang", "source")).drop("text")
    measured = staged(measured)
    verdicts = quality.with_verdicts(measured, staged(quality.group_limits(measured)))
    rejected = staged(verdicts.where("NOT kept").select(F.col("judged").alias("_rejected")).distinct())
    return docs.join(rejected, judged == F.col("_rejected"), "left_anti")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, a
    null id only where no other is there."""
    rows = _numbered(docs)
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    groups = simhash.near_duplicates(rows.select(order.alias("order"), "doc.text"), "order")
    copies = staged(groups.where("order != component_id").select("order.row"))
    return rows.join(copies, "row", "left_anti").select("doc.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out long strings that occur again; drop documents with nothing left.

    Characters that a cut goes through are removed whole."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))  # apart from the operator's own columns
    left = repeats.without_repeats(docs.select("doc_id", "text", others.alias("others")), whole_characters=True)
    text = F.col("kept").cast("string")
    changed = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return left.where("n_removed = 0 OR length(kept) > 0").select(
        *(changed.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin documents until sources have their weights."""
    return mixing.mixed(docs, SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mix into sequences of 2048 tokens, copies of a document apart."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"), END_ID, most_pieces=HELD_PIECES,
                        order=F.xxhash64("doc_id", F.monotonically_increasing_id()))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_of_near_copies),
    ("repeated text", cut_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
