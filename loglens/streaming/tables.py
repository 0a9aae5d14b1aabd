"""Exactly-once outputs for ``foreachBatch`` sinks.

A micro-batch can be replayed after a failure (its output written, its
offsets not yet committed).  These tables record, per batch id, a commit
marker that is created only after the batch's data is fully written; a
replayed batch finds its marker and does nothing, and readers only follow
markers.  Nothing is deleted: superseded versions stay for audit.

* :class:`BatchTable` keeps a whole table per version (small maintained
  results: counts per referer, per day, per window).
* :class:`KeyedTable` keeps the latest row of each key, split into parts by a
  hash of the key; a batch rewrites only the parts its keys fall in.
* :class:`BatchLog` appends one folder of rows per batch (growing data such
  as visitor-day pairs), optionally partitioned for pruning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import storage

COMMITS = "_commits"


def _marker_name(batch_id: int) -> str:
    return f"{batch_id:012d}"


class BatchTable:
    """A table replaced as a whole by each committed micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _commits(self) -> list[int]:
        names = storage.list_names(self.spark, os.path.join(self.root, COMMITS))
        return sorted(int(n) for n in names if n.isdigit())

    def latest_batch(self) -> int:
        commits = self._commits()
        return commits[-1] if commits else -1

    def read(self) -> DataFrame | None:
        batch = self.latest_batch()
        if batch < 0:
            return None
        folder = storage.read_small_text(self.spark, os.path.join(self.root, COMMITS, _marker_name(batch)))
        return self.spark.read.parquet(os.path.join(self.root, folder.strip()))

    def commit(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as the version of ``batch_id``; False when already committed."""
        if batch_id <= self.latest_batch():
            return False
        folder = f"batch={batch_id}"
        df.write.mode("overwrite").parquet(os.path.join(self.root, folder))
        storage.write_marker(self.spark, os.path.join(self.root, COMMITS, _marker_name(batch_id)), folder)
        return True


class KeyedTable:
    """The latest row of each key, in ``parts`` parts that are replaced one by one.

    A commit names the folder of every part, so readers always see whole
    batches.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], parts: int = 64):
        self.spark, self.root, self.keys, self.parts = spark, root, keys, parts
        self.batches = BatchTable(spark, root)

    def folders(self) -> dict[int, str]:
        """The folder that holds each part."""
        last = self.batches.latest_batch()
        if last < 0:
            return {}
        text = storage.read_small_text(self.spark, os.path.join(self.root, COMMITS, _marker_name(last)))
        return {int(part): folder for part, folder in (line.split("\t") for line in text.split("\n") if line)}

    def read(self, parts: set[int] | None = None) -> DataFrame | None:
        """All rows, or those of some parts; None while nothing is committed."""
        folders = [os.path.join(self.root, f) for part, f in self.folders().items() if parts is None or part in parts]
        return self.spark.read.parquet(*folders) if folders else None

    def upsert(self, rows: DataFrame, batch_id: int) -> bool:
        """Put ``rows``, one per key, in the place of those with the same keys; False when already committed."""
        if batch_id <= self.batches.latest_batch():
            return False
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
        folder = f"batch={batch_id}"
        fresh = rows.persist()
        touched = {row[0] for row in fresh.select(part).distinct().collect()}
        before = self.read(touched)
        merged = fresh
        if before is not None:
            merged = before.join(fresh.select(*self.keys), self.keys, "left_anti").unionByName(fresh)
        if touched:
            merged.withColumn("part", part).repartition("part").write.mode("overwrite").partitionBy("part").parquet(os.path.join(self.root, folder))
        fresh.unpersist()
        held = self.folders() | {p: f"{folder}/part={p}" for p in touched}
        marker = os.path.join(self.root, COMMITS, _marker_name(batch_id))
        storage.write_marker(self.spark, marker, "\n".join(f"{p}\t{f}" for p, f in sorted(held.items())))
        return True


class BatchLog:
    """Rows appended per committed micro-batch, stored as ``<part>=<v>/batch=<id>/``."""

    def __init__(self, spark: SparkSession, root: str, partition_col: str | None = None):
        self.spark = spark
        self.root = root
        self.partition_col = partition_col

    def committed(self) -> list[int]:
        names = storage.list_names(self.spark, os.path.join(self.root, COMMITS))
        return sorted(int(n) for n in names if n.isdigit())

    def is_committed(self, batch_id: int) -> bool:
        return storage.exists(self.spark, os.path.join(self.root, COMMITS, _marker_name(batch_id)))

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Add the rows of ``batch_id``; False when that batch is already committed."""
        if self.is_committed(batch_id):
            return False
        out = df.withColumn("batch", F.lit(batch_id))
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        cols = [self.partition_col, "batch"] if self.partition_col else ["batch"]
        writer.partitionBy(*cols).parquet(os.path.join(self.root, "data"))
        storage.write_marker(self.spark, os.path.join(self.root, COMMITS, _marker_name(batch_id)), "data")
        return True

    def read(self, before: int | None = None) -> DataFrame | None:
        """Rows of committed batches (those below ``before`` when given)."""
        # Batches commit in order, so only one behind the last can be half written.
        last = max((b for b in self.committed() if before is None or b < before), default=None)
        if last is None:
            return None
        df = self.spark.read.parquet(os.path.join(self.root, "data"))
        return df.filter(F.col("batch") <= last).drop("batch")
