"""Training-text jobs over the tables in one folder.

Each job takes ``(spark, folder)``, reads ``<folder>/<table>.parquet`` and
returns one row per document, page or vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendra.llm import (
    alignment,
    idfiles,
    mixing,
    packing,
    pivots,
    quality,
    repeats,
    scoring,
    secrets,
    sharding,
    simhash,
    warc,
    whitening,
)
from vendra.llm.staging import staged, staging_path
from vendra.llm.tokens import tokenizer_path
from vendra.llm.words import word_count
from vendra.sources.tables import read_table

SHARDS = 8
ORDER = 3  # words: with pairs alone, scrambled text of common pairs scores like fluent text
SOURCE_WEIGHTS = (5, 2, 1)
END_ID = 1
COMPONENTS = 8
STEPS = 1024  # per unit, when entries of vectors are rounded down to whole steps
ZERO_STEP = 100_000
LARGEST_ENTRY = 2.0 ** 31
CAPTURED = "2025-01-01T00:00:00Z"  # the page table names no capture time


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into eight shards of nearly equal bytes, copies together."""
    shards = sharding.shard_by_bytes(read_table(spark, folder, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with set source weights takes of every document."""
    docs = staged(read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixing.with_copies(docs, SOURCE_WEIGHTS, "size").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document, and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    measured = staged(quality.with_measures(docs).drop("text"))
    verdicts = quality.with_verdicts(measured, staged(quality.group_limits(measured)))
    return verdicts.select("doc_id", *quality.MEASURES, "base_failed", "kept")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files, and describe what they hold."""
    path = staging_path(spark)
    idfiles.write_ids(read_table(spark, folder, "documents"), path, tokenizer_path("word_bpe_49k.json"), END_ID)
    return idfiles.read_ids(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "padded_length")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, and describe the records read back from them."""
    path = staging_path(spark)
    warc.write_pages(read_table(spark, folder, "pages"), path, CAPTURED)
    return warc.read_records(spark, path).withColumnRenamed("id", "page_id")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between vectors with a cosine of at least 0.95, and their groups."""
    return pivots.near_duplicates(read_table(spark, folder, "embeddings"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 200-byte strings that occur again."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeats.without_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size(F.coalesce("spans", F.array())).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document's words are after each other, by all other text."""
    return scoring.scores(read_table(spark, folder, "documents"), ORDER)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Eight whitened coordinates of every vector, counted in steps of 1/1024.

    Left out are vectors that are null, hold a null, non-finite or absurdly large
    entry (2^31 or more), or have another length than most.  ``deviation``, the exact
    squared distance from the mean times n squared, is null beyond the range of a
    long.  Where vectors vary in fewer than eight directions, there are fewer rows for
    each; equal vectors and an empty table give none."""
    table = read_table(spark, folder, "embeddings")
    whole = table.where(F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST_ENTRY)))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + ZERO_STEP)
    vectors = whitening.of_common_length(staged(whole.select("vec_id", steps.alias("vector"))))
    fitted = whitening.fit(vectors)
    shape = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame([], shape)
    explained = (fitted.variances / fitted.total_variance)[:COMPONENTS].tolist()
    whitened = staged(fitted.apply(vectors, COMPONENTS))
    error = whitening.identity_error(whitened, len(explained))
    distances = F.zip_with("vector", F.lit(fitted.sums), lambda x, s: x.cast("decimal(19)") * fitted.n - s)
    deviation = F.aggregate(distances, F.lit(0).cast("decimal(38)"), lambda total, d: F.try_add(
        total, F.try_multiply(d.cast("decimal(38)"), d.cast("decimal(38)"))).cast("decimal(38)"))
    return whitened.withColumn("deviation", deviation.try_cast("long")).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(explained), "place").alias("explained"), F.lit(error).alias("identity_error"))


def tokenizer_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers are linked in every document.

    ``groups_sha256`` is empty where a document has no tokens; an empty table gives
    no rows."""
    aligned = alignment.align(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"),
                              tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    stored = staged(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return alignment.with_counts(stored).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of each kind, and where.

    ``spans`` lists ``kind:start:end`` of all; ``base_sha256`` is the digest of that
    list without the kind ``new``."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.kind != "new")
    return secrets.secrets(read_table(spark, folder, "documents")).select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), number("new"))
