"""Stream inputs, and tables that streams maintain as a log of changes.

Each micro-batch writes its rows into a folder of its own and is then entered in
the table's list of folders. Nothing is rewritten in place: a batch costs what it
changes, and a stop at any point leaves all earlier rows readable. A batch that is
replayed after a stop enters again, and its last entry counts.

Readers take a whole table and the changes after it, the last one for each key.
Compaction writes their result as a new whole table, so that readers stay fast.
Folders that are no longer read stay until whoever owns the storage removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

ENTRY = "batch long, number long, folder string, whole boolean"
BATCH = "_batch"
DELETED = "_deleted"
LONG_LOG = 20  # changes after which a table is compacted


def stream_feed(spark: SparkSession, location: str, name: str, schema: StructType) -> DataFrame:
    """Stream the files of one feed, ``<location>/<name>.parquet`` (a file or a folder of files).

    A run takes all files that have arrived since the last one as one micro-batch, however
    many they are. Each micro-batch has a cost of its own (a commit for each partition of the
    state, a look at the log of earlier lines), so a batch for each file would make a backlog
    of many files slow.
    """
    path = f"{location.rstrip('/')}/{name}.parque[t]"
    return spark.readStream.schema(schema).parquet(path)


class BatchLog:
    """Rows that batches have added, each batch once. The driver only keeps one short entry for each."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def append(self, rows: DataFrame, batch: int, whole: bool = False) -> None:
        """Add a batch, in place of earlier entries of the same one. A `whole` table takes the place of all up to it."""
        folder = f"{self.path}/batch-{batch}-{uuid.uuid4().hex}"
        rows.select(self.schema.names).write.parquet(folder)
        entry = self.spark.createDataFrame([(batch, time.time_ns(), folder, whole)], ENTRY)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/entries")

    def entries(self) -> list:
        """The entries that count, by batch: the last whole table first, if there is one."""
        try:
            found = self.spark.read.schema(ENTRY).parquet(f"{self.path}/entries").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        base = max((e for e in found if e.whole), key=lambda e: (e.batch, e.number), default=None)
        last = {e.batch: e for e in sorted(found, key=lambda e: e.number) if not e.whole and (base is None or e.batch > base.batch)}
        return [*([base] if base else []), *(last[batch] for batch in sorted(last))]

    def rows(self, entries: Iterable | None = None) -> DataFrame:
        folders = [e.folder for e in (self.entries() if entries is None else entries)]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)


class MaintainedTable:
    """A table with one row for each key, kept as a whole table and a log of changes."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType):
        self.key, self.columns = key, schema.names
        logged = StructType([*schema.fields, StructField(BATCH, LongType()), StructField(DELETED, BooleanType())])
        self._log = BatchLog(spark, path, logged)

    def exists(self) -> bool:
        return bool(self._log.entries())

    def replace(self, rows: DataFrame, batch: int = -1) -> None:
        """Make the rows the whole table as of a batch."""
        self._log.append(rows.withColumns({BATCH: F.lit(batch).cast("long"), DELETED: F.lit(False)}), batch, whole=True)

    def upsert(self, batch: int, updates: DataFrame, deletes: DataFrame | None = None) -> None:
        """Insert or replace the rows of `updates`, at most one for each key, and remove the keys in `deletes`."""
        changes = updates.select(*self.columns, F.lit(False).alias(DELETED))
        if deletes is not None:
            gone = deletes.select(self.key, F.lit(True).alias(DELETED))
            changes = changes.unionByName(gone, allowMissingColumns=True)
        self._log.append(changes.withColumn(BATCH, F.lit(batch).cast("long")), batch)

    def read(self) -> DataFrame:
        """The current rows. The whole table isn't shuffled while the changes are few."""
        return self._read(self._log.entries())

    def _read(self, entries: list) -> DataFrame:
        base, changes = [e for e in entries if e.whole], [e for e in entries if not e.whole]
        rows = self._log.rows(base)
        if not changes:
            return rows.select(self.columns)
        last = self._log.rows(changes)
        if len(changes) > 1:  # within one batch, a key changes once
            others = F.struct(*[c for c in (*self.columns, DELETED) if c != self.key])
            last = last.groupBy(self.key).agg(F.max_by(others, BATCH).alias("last")).select(self.key, "last.*")
        kept = rows.join(last.select(self.key), self.key, "left_anti")
        return kept.select(self.columns).unionByName(last.where(f"not {DELETED}").select(self.columns))

    def compact(self, rows: DataFrame | None = None) -> None:
        """Write the table, with further `rows` of new keys, as a whole one.

        The last batch stays a change, since a stopped stream may still replay it.
        """
        entries = self._log.entries()
        settled = entries[: max(len(entries) - 1, 1)]
        whole = self._read(settled)
        self.replace(whole.unionByName(rows.select(self.columns)) if rows is not None else whole, settled[-1].batch)

    def compact_if_long(self) -> None:
        if len(self._log.entries()) > LONG_LOG:
            self.compact()
