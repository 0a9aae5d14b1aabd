"""Boilerplate lines: drop lines that many documents share, keeping counts in sorted runs.

Line keys are counted batch by batch.  Every batch writes a run, a table of
keys sorted by hash with the number of documents each was found in.  Runs of a
level are merged into one run of the next level when enough have gathered, so
a key lies in few runs however many batches came before.  As soon as a key has
been found in enough documents it goes to a run of common keys; the next batch
first anti-joins those runs and adds only what is still undecided.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import BLANKS, let, lower_ascii
from loglens.session import saved_table

# Runs of one level that are merged into one run of the next.
FANOUT = 4

# Parts by which documents and keys meet, so that a line in a third of all
# documents is spread over several tasks.
SALTS = 16

KEY = ["h1", "h2"]


class LineRuns:
    """Document counts per line key, held in levelled sorted runs."""

    def __init__(self, min_docs: int, fanout: int = FANOUT):
        self.min_docs, self.fanout = min_docs, fanout
        self.counts: dict[int, list[DataFrame]] = defaultdict(list)
        self.common: dict[int, list[DataFrame]] = defaultdict(list)

    def add(self, keys: DataFrame) -> None:
        """Add a batch: ``(h1, h2)``, one row for each document that has the key."""
        batch = keys.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
        for run in self.runs(self.common):
            batch = batch.join(run.select(*KEY), KEY, "left_anti")
        batch = saved_table(batch.sortWithinPartitions(*KEY), "line-run-0")
        # Only keys of this batch can have become common with it.
        counted = [run.withColumn("new", F.lit(run is batch)) for run in (*self.runs(self.counts), batch)]
        total = reduce(DataFrame.unionByName, counted).groupBy(*KEY).agg(F.sum("n").alias("n"), F.bool_or("new").alias("new"))
        reached = total.filter((F.col("n") >= self.min_docs) & F.col("new")).drop("new")
        self.put(self.common, saved_table(reached.sortWithinPartitions(*KEY), "common-run-0"))
        self.put(self.counts, batch)

    def runs(self, levels: dict[int, list[DataFrame]]) -> list[DataFrame]:
        return [run for level in levels.values() for run in level]

    def put(self, levels: dict[int, list[DataFrame]], run: DataFrame, level: int = 0) -> None:
        """Add a written run, then merge its level into one run of the next if it is full."""
        levels[level].append(run)
        if len(levels[level]) < self.fanout:
            return
        merged = self.merged(levels.pop(level))
        if levels is self.counts:  # common keys have runs of their own by now
            merged = merged.filter(F.col("n") < self.min_docs)
        self.put(levels, saved_table(merged.sortWithinPartitions(*KEY), f"line-run-{level + 1}"), level + 1)

    def merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*KEY).agg(F.sum("n").alias("n"))

    def common_keys(self) -> DataFrame:
        """Every key found in at least ``min_docs`` documents so far, once."""
        return reduce(DataFrame.unionByName, self.runs(self.common)).select(*KEY)


def line_keys(docs: DataFrame, text: str, batches: int) -> DataFrame:
    """Every line with a key: its document ``(r1, r2)``, batch, place and the key's hashes ``(h1, h2)``."""
    lines = F.split(lower_ascii(F.coalesce(F.col(text), F.lit(""))), "\n")
    keyed = docs.select("r1", "r2", F.posexplode(lines).alias("place", "line")).withColumn("line", F.btrim("line", F.lit(BLANKS)))
    return keyed.filter("line != ''").select(
        "r1", "r2", "place", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"),
        F.pmod("r1", F.lit(batches)).cast("int").alias("batch"),
    )


def kept_lines(lines: Column, dropped: Column) -> Column:
    """The lines between the dropped places (ascending, from 0)."""
    before, after = F.concat(F.array(F.lit(-1)), dropped), F.concat(dropped, F.array(F.size(lines)))
    return F.flatten(F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1)))


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, batches: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Drop every line whose key is found in at least ``min_docs`` documents, in all of them.

    Returns the columns of ``docs`` with the remaining lines, joined by
    newlines, in ``text``, and the new columns ``n_lines`` (before dropping)
    and ``n_dropped``, which replace columns of these names.  A line's key is
    the line without white space at its ends and with A-Z lower-cased; lines
    with an empty key stay.  A null text is one empty line and comes back
    empty.  Rows equal in ``key`` and ``text`` are one document; all of them
    come back.  Documents are counted in ``batches`` parts, which changes no
    result.
    """
    named = docs.select(
        F.struct("*").alias("doc"), F.col(f"`{text}`").alias("text"),
        F.xxhash64(f"`{key}`", f"`{text}`").alias("r1"), F.hash(f"`{text}`", f"`{key}`").alias("r2"),
    )
    lines = saved_table(line_keys(named, "text", batches), "line-keys", "batch")
    runs = LineRuns(min_docs)
    for batch in range(batches):
        runs.add(lines.filter(F.col("batch") == batch).select("r1", "r2", *KEY).distinct())
    common = runs.common_keys().withColumn("salt", F.explode(F.array(*map(F.lit, range(SALTS)))))
    dropped = (
        lines.withColumn("salt", F.pmod("r1", F.lit(SALTS)).cast("int"))
        .join(common, [*KEY, "salt"])
        .groupBy("r1", "r2")
        .agg(F.sort_array(F.collect_set("place")).alias("dropped"))
    )
    found = named.join(dropped, ["r1", "r2"], "left")
    whole = F.coalesce("text", F.lit(""))
    rest = let(F.split(whole, "\n"), lambda lines: F.array_join(kept_lines(lines, F.col("dropped")), "\n"))
    new = {
        text: F.when(F.col("dropped").isNull(), whole).otherwise(rest),
        "n_lines": F.size(F.split(whole, "\n")).cast("long"),
        "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long"),
    }
    old = {c: F.col(f"doc.`{c}`") for c in docs.columns}
    return found.select(*(column.alias(name) for name, column in (old | new).items()))
