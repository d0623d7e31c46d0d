"""Web archives: writing pages as WARC records, and reading records back.

A record starts with a version line and names its own length, so only a reader
that comes from the start of a file knows where records lie; the version line
may also occur inside a payload.  To read one file in many tasks, every
occurrence is taken as a candidate, with the offset where its record would end.
Candidates that follow each other without a gap form runs.  Pointer jumping over
these runs, from the start of the file, keeps exactly the reachable records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendra.llm.staging import staged

MAGIC = "WARC/1."
LINE = "\r\n"
BLANK = LINE + LINE
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PAGE_URN = "<urn:page:%s>"
UNNAMED = "unnamed:"  # and a random id, for a page without a key


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1: 40 bits at a time, which are eight digits."""
    digits = F.concat(*(F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def write_pages(pages: DataFrame, path: str, captured: str, key: str = "page_id", url: str = "url",
                html: str = "html", least_revisit_bytes: int = 0) -> None:
    """Write one record per page to WARC 1.1 files in the folder ``path``.

    Of pages with equal payloads the one with the largest key is stored as a
    response and the others as revisits of it, unless the payload is shorter than
    ``least_revisit_bytes``.  A null page has an empty payload; a null address is
    left out; a page with a null key gets a record id of its own.  ``captured`` is the capture time, as in 2025-01-31T00:00:00Z.
    """
    rows = pages.select(F.col(f"`{key}`").alias("id"), F.regexp_replace(F.col(f"`{url}`"), r"[\x00-\x20\x7F]", "").alias("url"),
                        F.coalesce(F.col(f"`{html}`"), F.lit("")).alias("html"))
    size, digest = F.octet_length("html"), base32_sha1(F.col("html").cast("binary"))
    keepers = staged(rows.where(size >= least_revisit_bytes).select(digest.alias("digest"), "id")
                     .groupBy("digest").agg(F.max("id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.withColumn("digest", digest).join(keepers, "digest", "left")
    revisit = F.col("keeper").isNotNull() & ~F.col("keeper").eqNullSafe(F.col("id")) & (size >= least_revisit_bytes)
    name = F.coalesce(F.col("id").cast("string"), F.concat(F.lit(UNNAMED), F.expr("uuid()")))
    http = F.concat(F.lit(LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])),
                    size.cast("string"), F.lit(BLANK))
    content = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    fields = [
        F.lit(f"{MAGIC}1"), F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.format_string(f"WARC-Record-ID: {PAGE_URN}", name), F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.format_string(f"WARC-Refers-To: {PAGE_URN}", "keeper")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("content").cast("string"))]
    records = rows.withColumn("content", content).select(F.concat(F.concat_ws(LINE, *fields), F.lit(BLANK), "content"))
    records.write.option("lineSep", BLANK).text(path)  # a blank line ends every record


def _with_fields(pieces: DataFrame) -> DataFrame:
    """Read the record that begins at the start of ``value``, just after the magic."""
    head = F.substring_index("value", BLANK, 1)
    heads = F.octet_length(F.substring_index("value", BLANK, 2))

    def field(name: str, pattern: str, of: Column = head) -> Column:
        return F.regexp_extract(of, rf"(?i)\r\n{name}: *{pattern}\r?(\n|$)", 1)

    http = F.substring_index(F.substring_index("value", BLANK, 2), BLANK, -1)
    content = field("Content-Length", r"(\d+)").try_cast("long")
    payload = F.col("value").cast("binary").substr(heads + 5, (F.octet_length(head) + content - heads).cast("int"))
    return pieces.select(
        *(c for c in pieces.columns if c != "value"), F.octet_length("value").cast("long").alias("size"),
        (F.octet_length(head) + content + 8).alias("record_size"), field("WARC-Type", r"(\S+)").alias("record_type"),
        field("WARC-Record-ID", r"<urn:page:(-?\d+)>").try_cast("long").alias("id"),
        (field("WARC-Record-ID", rf"<urn:page:(-?\d+|{UNNAMED}[0-9a-f-]+)>") != "").alias("is_page"),
        field("WARC-Refers-To", r"<urn:page:(-?\d+)>").try_cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", r"sha1:(\w+)").alias("told_digest"),
        field("Content-Length", r"(\d+)", http).try_cast("long").alias("told_bytes"),
        F.octet_length(payload).cast("long").alias("bytes"), base32_sha1(payload).alias("digest"))


def _with_offsets(pieces: DataFrame) -> DataFrame:
    """Add ``at``, where a piece's magic starts in its file: the sizes of all
    pieces before it, summed by split first so that long files take many tasks."""
    whole = F.col("size") + len(MAGIC)
    splits = pieces.groupBy("file", "split").agg(F.sum(whole).alias("all"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "split", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("split_at"))
    inside = Window.partitionBy("file", "split").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    rows = pieces.withColumn("inside", F.coalesce(F.sum(whole).over(inside), F.lit(0)))
    return rows.join(starts, ["file", "split"]).withColumn("at", F.col("split_at") + F.col("inside") - len(MAGIC)).where("at >= 0")


def _reachable(runs: DataFrame) -> DataFrame:
    """Runs (``file``, ``run``: their first offset) on the chain from offset 0.

    ``exit`` is where a run's last record ends.  Each round doubles the length of
    the jumps, so a chain of n runs takes about log2(n) rounds.
    """
    jumps = runs.select("file", "run", "exit").join(
        runs.select("file", F.col("run").alias("exit")), ["file", "exit"]).select("file", "run", F.col("exit").alias("to"))
    reached, found = staged(runs.where("run = 0").select("file", "run")), -1
    while (count := reached.count()) != found:
        found, jumps = count, staged(jumps)
        more = reached.join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"))
        reached = staged(reached.unionAll(more).distinct())
        onward = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("next"))
        jumps = jumps.join(onward, ["file", "to"]).select("file", "run", F.col("next").alias("to"))
    return reached


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the page records of all WARC files in a folder.

    Returns ``id`` (null for a page written without a key), ``payload_bytes``, ``payload_digest`` (of the payload as read,
    or as named by a revisit), ``record_type`` and ``refers_to``.  Bytes that no
    chain of whole records reaches are skipped.
    """
    pieces = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), F.xxhash64("value").alias("text"), "value")
    found = staged(_with_offsets(staged(_with_fields(pieces))))
    in_file = Window.partitionBy("file").orderBy("at")
    end = F.col("at") + F.col("record_size") + len(MAGIC)
    linked = found.select("file", "at", "text", end.alias("end")).withColumn("next", F.lead("at").over(in_file))
    targets = linked.where("end != next").select("file", F.col("end").alias("at"), F.lit(True).alias("target")).distinct()
    first = F.coalesce(F.lag("end").over(in_file) != F.col("at"), F.lit(True)) | F.col("target").isNotNull()
    linked = linked.join(targets, ["file", "at"], "left").withColumn("first", first)
    linked = staged(linked.withColumn("run", F.last(F.when(F.col("first"), F.col("at")), ignorenulls=True).over(in_file)))
    reached = _reachable(staged(linked.groupBy("file", "run").agg(F.max_by("end", "at").alias("exit"))))
    owner = F.last(F.when(F.col("reached"), F.col("at")), ignorenulls=True).over(in_file)
    owned = linked.join(reached.withColumn("reached", F.lit(True)), ["file", "run"], "left").select(
        "file", "at", "text", "reached", owner.alias("owner"))
    inner = owned.where("reached IS NULL").select("file", "owner").distinct()
    split = staged(owned.join(inner, ["file", "owner"]).select("file", "owner", "text", "at"))
    whole = found.join(owned.where("reached").select("file", "at"), ["file", "at"]).join(
        split.select("file", F.col("owner").alias("at")).distinct(), ["file", "at"], "left_anti")
    # The files are read again for the text of cut records.  It is found by its hash, since
    # Spark may cut the files at other places this time.
    texts = pieces.select("text", "value").join(split.select("text").distinct(), "text", "left_semi").groupBy(
        "text").agg(F.first("value").alias("value"))
    joined = split.join(texts, "text").groupBy("file", "owner").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("at", "value")))["value"], MAGIC).alias("value"))
    records = whole.unionByName(_with_fields(joined), allowMissingColumns=True)
    revisit = F.col("record_type") == "revisit"
    return records.where("is_page").select(
        "id", F.when(revisit, F.col("told_bytes")).otherwise(F.col("bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("told_digest")).otherwise(F.col("digest")).alias("payload_digest"), "record_type", "refers_to")
