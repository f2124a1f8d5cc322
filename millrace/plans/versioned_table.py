"""Tables kept as files in hash buckets, with a log that names the current ones.

Layout: ``<root>/data/<write>/bucket=B/part-*.parquet`` and ``<root>/log/entry=N``.
Every entry lists the folder of each bucket. A reader takes the last entry and
so sees one whole version, whatever is being written meanwhile. Folders are
never changed once an entry names them, so older versions stay readable, and
going back to one only adds an entry. One job at a time may write to a table.

Several merges that are known at once are written once: their rows carry the
steps from and until which they are current, and an entry also names its step.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.columns import col, descending_nulls_lowest
from millrace.operators.versioning import deduplicate_latest

BUCKET = "__bucket"
LOG_FIELDS = "entry int, version int, folders string"
SINCE, UNTIL = "__since", "__until"

# A bucket's folder, and the step to read of it; None for a folder of one state.
Folder = tuple[str, int | None]


def _folders(entry: Row) -> dict[int, Folder]:
    return {int(bucket): tuple(folder) for bucket, folder in json.loads(entry.folders).items()}


@dataclass
class VersionedTable:
    """A table of rows with ``schema`` in ``buckets`` hash buckets of ``key``.

    Take enough buckets that one holds about as much as a task should read.
    The number must stay the same for the life of a table. ``new`` starts an empty
    table at a ``root`` that holds none; otherwise the table there is opened.
    """

    spark: SparkSession
    root: str
    schema: T.StructType
    key: str
    buckets: int = 16
    new: bool = False

    def __post_init__(self) -> None:
        self.entry, self.version, self.newest = 0, 0, 0
        self.folders: dict[int, Folder] = {}
        if not self.new:
            last = self._log()[-1]
            self.entry, self.version, self.folders = last.entry, last.version, _folders(last)
            self.newest = max(self.versions())

    def _log(self) -> list[Row]:
        """All entries, oldest first."""
        rows = self.spark.read.schema(LOG_FIELDS).parquet(f"{self.root}/log").collect()
        return sorted(rows, key=lambda r: r.entry)

    def _entry_of(self, version: int) -> Row:
        found = [r for r in self._log() if r.version == version]
        if not found:
            raise ValueError(f"the table has no version {version}")
        return found[0]

    def _commit(self, *versions: tuple[int, Mapping[int, Folder]]) -> None:
        """Add an entry for each version and its folders; the last becomes current.
        An entry is one file, which appears whole or not at all."""
        rows = [(self.entry + n, version, json.dumps(folders)) for n, (version, folders) in enumerate(versions, 1)]
        # A stopped attempt may have left an entry's folder behind, but no file in it.
        # The first entry must find nothing, lest a new table mixes with an old one.
        entries = self.spark.createDataFrame(rows, LOG_FIELDS).coalesce(1)
        entries.write.mode("append" if self.entry else "error").partitionBy("entry").parquet(f"{self.root}/log")
        version, folders = versions[-1]
        self.entry, self.version, self.folders = self.entry + len(rows), version, dict(folders)
        self.newest = max(self.newest, *(v for v, _ in versions))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(col(self.key)), F.lit(self.buckets)).cast("int")

    def _write(self, rows: DataFrame) -> str:
        """Write rows that carry their bucket to a new folder."""
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        rows.withColumnRenamed(BUCKET, "bucket").write.partitionBy("bucket").parquet(folder)
        return folder

    def _read(self, folders: Iterable[Folder]) -> DataFrame:
        by_step: dict[int | None, list[str]] = {}
        for path, step in folders:
            by_step.setdefault(step, []).append(path)
        parts = []
        for step, paths in by_step.items():
            if step is None:
                parts.append(self.spark.read.schema(self.schema).parquet(*paths))
                continue
            steps = T.StructType([*self.schema.fields, T.StructField(SINCE, T.IntegerType()), T.StructField(UNTIL, T.IntegerType())])
            rows = self.spark.read.schema(steps).parquet(*paths)
            current = (F.col(SINCE) <= step) & (F.col(UNTIL).isNull() | (F.col(UNTIL) > step))
            parts.append(rows.where(current).drop(SINCE, UNTIL))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], self.schema)

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of the current version, or of an earlier one by its number."""
        if version is None or version == self.version:
            return self._read(self.folders.values())
        return self._read(_folders(self._entry_of(version)).values())

    def versions(self) -> list[int]:
        return sorted({r.version for r in self._log()})

    def switch(self, version: int) -> None:
        """Make an earlier version current again. No row is copied or computed."""
        self._commit((version, _folders(self._entry_of(version))))

    def touched_buckets(self, rows: DataFrame) -> set[int]:
        if self.buckets == 1:
            return {0}
        return {r[0] for r in rows.select(self._bucket().alias(BUCKET)).distinct().collect()}

    def replace(self, rows: DataFrame) -> int:
        """Publish ``rows`` as the whole content of a new version; returns its number."""
        columns = [col(f.name) for f in self.schema.fields]
        placed = rows.select(*columns, self._bucket().alias(BUCKET)).repartitionById(self.buckets, BUCKET)
        seen = Observation("buckets")
        folder = self._write(placed.observe(seen, F.collect_set(BUCKET).alias("buckets")))
        self._commit((self.newest + 1, {b: (f"{folder}/bucket={b}", None) for b in seen.get["buckets"] or []}))
        return self.version

    def merge(self, updates: DataFrame, order: Sequence[str] = ()) -> int:
        """Insert or replace rows by key and return how many rows changed.

        With ``order``, a row replaces the stored one only if it is greater in these
        columns, descending with NULL lowest; give an order that is total over the
        schema. Without one, the row given always wins, and ``updates`` must hold a key
        once. NULL is a key like any other. Only buckets that hold a key of ``updates``
        are read and written. Merging the same rows again changes nothing and
        publishes no version. ``updates`` is read twice.
        """
        touched = self.touched_buckets(updates)
        if not touched:
            return 0
        stored = self._read(self.folders[b] for b in touched if b in self.folders)
        names = [f.name for f in self.schema.fields]
        both = updates.select(*map(col, names), F.lit(not order).alias("__first"), F.lit(True).alias("__new")).unionByName(
            stored.select(*map(col, names), F.lit(bool(order)).alias("__first"), F.lit(False).alias("__new"))
        )
        # One shuffle serves the choice per key and the files per bucket, each in a task of its own if all are touched.
        placed = both.withColumn(BUCKET, self._bucket()).repartitionById(len(touched), BUCKET)
        latest = deduplicate_latest(placed, [BUCKET, self.key], [*order, "__first"])
        seen = Observation("changes")
        changed = F.coalesce(F.sum(F.col("__new").cast("long")), F.lit(0)).alias("rows")
        folder = self._write(latest.observe(seen, changed).drop("__first", "__new"))
        rows = int(seen.get["rows"])
        if rows:
            self._commit((self.newest + 1, {**self.folders, **{b: (f"{folder}/bucket={b}", None) for b in touched}}))
        return rows

    def merge_steps(self, updates: DataFrame, step: Column, steps: int, order: Sequence[str]) -> list[int]:
        """Merge the rows of step 1, then those of step 2, and so on up to ``steps``, as
        :meth:`merge` with ``order`` would; returns how many rows each step changed.

        ``step`` gives a row's step. Every step that changes something publishes its
        own version, but the stored rows are read and written once for all of them.
        """
        touched = self.touched_buckets(updates)
        if not touched:
            return [0] * steps
        stored = self._read(self.folders[b] for b in touched if b in self.folders)
        names = [f.name for f in self.schema.fields]
        both = updates.select(*map(col, names), step.cast("int").alias(SINCE)).unionByName(
            stored.select(*map(col, names), F.lit(0).alias(SINCE))
        )
        placed = both.withColumn(BUCKET, self._bucket()).repartitionById(len(touched), BUCKET)
        # A row becomes current if it is greater than all before it; of one step, the greatest comes first.
        by_key = Window.partitionBy(BUCKET, col(self.key)).orderBy(SINCE, *descending_nulls_lowest(order))
        rank = F.struct(*map(col, order))
        best = F.max(rank).over(by_key.rowsBetween(Window.unboundedPreceding, -1))
        current = placed.withColumn("__best", best).where(F.col("__best").isNull() | (rank > F.col("__best")))
        folder = self._write(current.withColumn(UNTIL, F.lead(SINCE).over(by_key)).drop("__best"))
        written = self.spark.read.schema(f"{SINCE} int").parquet(folder)
        counts = {r[0]: r[1] for r in written.groupBy(SINCE).count().collect()}
        changed = [counts.get(n, 0) for n in range(1, steps + 1)]
        versions = [
            {**self.folders, **{b: (f"{folder}/bucket={b}", n) for b in touched}} for n, rows in enumerate(changed, 1) if rows
        ]
        if versions:
            self._commit(*enumerate(versions, self.newest + 1))
        return changed
