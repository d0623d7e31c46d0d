"""Keyed updates of a stream's batches, merged as they grow old.

Every batch writes the rows it changed to a folder of its own.  Whenever a run of
``fan_in`` batches is complete, it is merged into one folder, ``fan_in`` of these
into a larger one, and so on.  The state after n batches then lies in at most
``fan_in - 1`` folders per level, with as many levels as n has digits to that base,
and each row is rewritten once per level.  Merged folders stay, unread.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vendra.session import list_dirs, path_exists

FAN_IN = 16
BATCH = "batch_id="


class MergedUpdates:
    """The updates below ``folder``; ``merge`` reduces several updates of a key to one."""

    def __init__(self, spark: SparkSession, folder: str, schema: str,
                 merge: Callable[[DataFrame], DataFrame], fan_in: int = FAN_IN):
        self.spark, self.folder, self.schema = spark, folder, schema
        self.merge, self.fan_in = merge, fan_in

    def _path(self, level: int, number: int) -> str:
        """Folder of the ``number``-th run of ``fan_in ** level`` batches."""
        return f"{self.folder}/{BATCH}{number}" if level == 0 else f"{self.folder}_merged/{level}/{number}"

    def _parts(self, level: int, number: int) -> list[str]:
        """The fewest folders that hold a run: its own, or those of the runs it consists of."""
        if path_exists(self.spark, self._path(level, number)):
            return [self._path(level, number)]
        return [] if level == 0 else self._inner(level, number)

    def _inner(self, level: int, number: int) -> list[str]:
        first = number * self.fan_in
        return [path for n in range(first, first + self.fan_in) for path in self._parts(level - 1, n)]

    def _merged(self, paths: list[str]) -> DataFrame:
        return self.merge(self.spark.read.schema(self.schema).parquet(*paths))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch and merge the runs it completes.  A replayed batch replaces its own output."""
        batch.write.mode("overwrite").parquet(self._path(0, batch_id))
        level, done = 1, batch_id + 1
        while done % self.fan_in == 0:
            done //= self.fan_in
            inner = self._inner(level, done - 1)
            self._merged(inner).write.mode("overwrite").parquet(self._path(level, done - 1))
            level += 1

    def folders(self) -> list[str]:
        """The folders that hold the present state."""
        names = list_dirs(self.spark, self.folder)
        left = 1 + max((int(name.removeprefix(BATCH)) for name in names if name.startswith(BATCH)), default=-1)
        found, level = [], 0
        while left:
            whole = left // self.fan_in
            for number in range(whole * self.fan_in, left):
                found += self._parts(level, number)
            left, level = whole, level + 1
        return found

    def read(self) -> DataFrame:
        """One merged row per key; none before the first batch."""
        paths = self.folders()
        return self._merged(paths) if paths else self.spark.createDataFrame([], self.schema)
