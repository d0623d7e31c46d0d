"""Where jobs publish tables, and how they write them.

Each input folder gets its own output space below the output root, so two
datasets never share reports or resume markers.  Tables are Parquet.

Published tables are never overwritten.  A :class:`Publication` writes each table to
a new folder, and then a listing that names the present folder of every table.  The
newest listing counts.  It appears whole or not at all, so readers see all tables of
a run or none, and a run that stops midway leaves the earlier tables as they were.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from vendra.session import output_root

LISTINGS = "_published"


def output_space(spark: SparkSession, root: str) -> str:
    """Output folder for jobs over the input tables in ``root``."""
    digest = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{digest}"


def replace_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as the whole content of the table at ``path``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Write ``df``, replacing only the partitions it contains."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


class PublishConflict(RuntimeError):
    """Another run published to the same folder at the same moment."""


class _Listings:
    """The numbered listings of a folder, through Hadoop's file system API."""

    def __init__(self, spark: SparkSession, folder: str):
        self.path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.folder = self.path_of(f"{folder}/{LISTINGS}")
        self.files = self.folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def newest(self) -> int:
        """Number of the newest listing; 0 if there is none."""
        if not self.files.exists(self.folder):
            return 0
        names = (status.getPath().getName() for status in self.files.listStatus(self.folder))
        return max((int(name) for name in names if name.isdigit()), default=0)

    def read(self, number: int) -> dict[str, str]:
        if not number:
            return {}
        stream = self.files.open(self.path_of(self.folder, f"{number:010d}"))
        try:
            return json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
        finally:
            stream.close()

    def add(self, number: int, tables: dict[str, str]) -> None:
        """Write listing ``number`` under another name, and give it its own when complete."""
        draft = self.path_of(self.folder, f"draft-{uuid.uuid4().hex}")
        stream = self.files.create(draft, False)
        stream.write(bytearray(json.dumps(tables, indent=1, sort_keys=True).encode("utf-8")))
        stream.close()
        target = self.path_of(self.folder, f"{number:010d}")
        if self.files.exists(target) or not self.files.rename(draft, target):
            self.files.delete(draft, False)
            raise PublishConflict(f"{target.toString()} was published by another run")


def published_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Present path of every table published in ``folder``, by name."""
    listings = _Listings(spark, folder)
    return {name: f"{folder}/{path}" for name, path in listings.read(listings.newest()).items()}


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The present version of a published table."""
    return spark.read.parquet(published_tables(spark, folder)[name])


class Publication:
    """Tables of one run, which replace those published before when it is done.

    As a context manager it publishes what was written, unless an error left the
    block.  Tables of other names stay published.  Earlier versions stay in their
    folders, for readers that still use them and for comparison."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.version = spark, folder, uuid.uuid4().hex
        self.written: dict[str, str | None] = {}

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write the new version of a table and read it back."""
        path = f"{name}/version-{self.version}"
        df.write.partitionBy(*partition_by).parquet(f"{self.folder}/{path}")
        self.written[name] = path
        return self.spark.read.parquet(f"{self.folder}/{path}")

    def withdraw(self, name: str) -> None:
        """Publish no table of this name any more."""
        self.written[name] = None

    def publish(self) -> None:
        listings = _Listings(self.spark, self.folder)
        newest = listings.newest()
        tables = listings.read(newest) | self.written
        listings.add(newest + 1, {name: path for name, path in tables.items() if path})

    def __enter__(self) -> Publication:
        return self

    def __exit__(self, kind: type | None, *_: object) -> None:
        if kind is None:
            self.publish()
