"""Keyed tables that take batches and keep one row for each key.

A merge writes only its batch, as a run of rows reduced by key. Reading reduces the runs together. Runs of about the same
age are merged into longer ones now and then, so that a table of many batches has few runs to read and each row is
rewritten a few times at most. The columns are made by aggregates that do not care in which order, or in how many steps, rows come
together (greatest value, sum), and a named batch counts once; so merging batches in any order or again gives the same table.

A run counts once it is complete, and nothing is ever replaced: a merge that fails leaves the table as it was. One
writer at a time may merge into a table. Runs are grouped into parts; a new part starts with the whole table, so that readers
look at the last part only and older ones can be removed by whoever owns the folder.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce as fold

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Runs of the same age that are merged into one.
FANOUT = 8
#: Merges in a part. A repeated batch is recognised while fewer than this many came after it.
PART = 1000

_RUN = re.compile(r"store_run=(\d+)-(\d+)-(.+)")


@dataclass(frozen=True, order=True)
class _Run:
    """The batches ``first`` to ``last``; a single batch has its name."""

    first: int
    last: int
    name: str = field(compare=False)
    path: str = field(compare=False)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, root = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []


def _complete(spark: SparkSession, run: _Run) -> bool:
    fs, marker = _fs(spark, f"{run.path}/_SUCCESS")
    return fs.exists(marker)


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table in the folder ``path``.

    ``schema`` declares all columns, and ``reduce()`` gives an aggregate for each that is neither a key nor in ``folders``.
    Rows lie in a folder for each value of the columns ``folders``, which the key must determine, so that a
    reader who filters by them opens only those.
    """

    path: str
    schema: str | StructType
    keys: tuple[str, ...]
    reduce: Callable[[], list[Column]]
    folders: tuple[str, ...] = ()

    def _runs(self, spark: SparkSession) -> list[_Run]:
        found = []
        for part in sorted(n for n in _names(spark, self.path) if n.startswith("store_part="))[-2:]:
            for name in _names(spark, f"{self.path}/{part}"):
                if match := _RUN.fullmatch(name):
                    found.append(_Run(int(match[1]), int(match[2]), match[3], f"{self.path}/{part}/{name}"))
        return sorted(found)

    def _current(self, spark: SparkSession) -> list[_Run]:
        """The longest complete runs that together hold every batch once, oldest first."""
        chosen, done = [], 0
        for run in sorted(self._runs(spark), key=lambda r: (r.first, -r.last)):
            if run.first > done and _complete(spark, run):
                chosen.append(run)
                done = run.last
        return chosen

    def _read(self, spark: SparkSession, runs: list[_Run]) -> DataFrame:
        if not runs:
            return spark.createDataFrame([], self.schema)
        reader = spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*[run.path for run in runs]).drop("store_part", "store_run")

    def _reduced(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.folders, *self.keys).agg(*self.reduce())

    def _write(self, rows: DataFrame, first: int, last: int, name: str) -> _Run:
        path = f"{self.path}/store_part={last // PART:06d}/store_run={first:09d}-{last:09d}-{name}"
        if self.folders:
            rows = rows.hint("rebalance", *self.folders)
        rows.write.partitionBy(*self.folders).parquet(path)
        return _Run(first, last, name, path)

    def _named(self, spark: SparkSession, name: str) -> list[_Run]:
        return [r for r in self._runs(spark) if r.first == r.last and r.name == name and _complete(spark, r)][:1]

    def scan(self, spark: SparkSession) -> DataFrame:
        """The rows of all runs as they are stored; a key may have several."""
        return self._read(spark, self._current(spark))

    def rows(self, spark: SparkSession) -> DataFrame:
        """The table: one row for each key."""
        return self._reduced(self.scan(spark))

    def merge(self, batch: DataFrame, name: str | None = None) -> None:
        """Merge ``batch``, which has the table's columns; nothing happens if a batch of this ``name`` is in the table."""
        spark = batch.sparkSession
        if name and self._named(spark, name):
            return
        runs, current = self._runs(spark), self._current(spark)
        number = max((run.last for run in runs), default=0) + 1
        if current and f"store_part={number // PART:06d}/" not in current[0].path:
            whole = self._reduced(self._read(spark, current))
            current = [self._write(whole, current[0].first, number, uuid.uuid4().hex)]
            number += 1
        current.append(self._write(self._reduced(batch), number, number, name or uuid.uuid4().hex))
        self._compact(spark, current)

    def _compact(self, spark: SparkSession, runs: list[_Run]) -> None:
        """Merge the newest runs while there are ``FANOUT`` of them that are no longer than the latest, by order of magnitude."""
        while len(runs) >= FANOUT:
            limit = FANOUT
            while runs[-1].last - runs[-1].first + 1 >= limit:
                limit *= FANOUT
            same = 0
            while same < len(runs) and runs[-1 - same].last - runs[-1 - same].first + 1 < limit:
                same += 1
            if same < FANOUT:
                break
            merged = self._reduced(self._read(spark, runs[-same:]))
            runs[-same:] = [self._write(merged, runs[-same].first, runs[-1].last, uuid.uuid4().hex)]

    def add_new(self, batch: DataFrame, name: str) -> DataFrame:
        """Merge the rows of ``batch`` whose key the table does not have yet, and return them, each key once.

        Only the folders that the batch has rows for are searched. A repeated batch gives the rows that were new
        when it first came, so what is made from them can be made again after a failure.
        """
        spark = batch.sparkSession
        if not self._named(spark, name):
            known = self.scan(spark)
            if self.folders:
                places = batch.select(*self.folders).distinct().collect()
                wanted = [F.col(c).isin([place[c] for place in places]) for c in self.folders]
                known = known.where(fold(Column.__and__, wanted))
            new = batch.join(known.select(*self.keys), list(self.keys), "left_anti").select(*batch.columns)
            self.merge(new, name)
        return self._read(spark, self._named(spark, name))
