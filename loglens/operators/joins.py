"""Join helpers: broadcasts behind an explicit size check, and joins on keys that many rows share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped to every task.  A lookup
# row here is a few short strings, so this stays well under the memory a
# broadcast hash relation may use; above it the join shuffles both sides
# and adaptive execution splits skewed keys.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check runs ``limit(max_rows + 1).count()``, so it never scans more
    than the bound needs.  Larger inputs are returned unchanged and join by
    shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_spread(rows: DataFrame, names: DataFrame, on: list[str], spread_by: str, parts: int = 64) -> DataFrame:
    """Left join ``rows`` to ``names``, which has one row per key, where many rows may share a key.

    Rows of one key are dealt into ``parts`` by a hash of ``spread_by``.  First
    the parts that occur are joined, at most ``parts`` for each key, and then
    the rows to their part, so no task gets all rows of a key.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    named = dealt.select(*on, "_part").distinct().join(names, on)
    return dealt.join(named, [*on, "_part"], "left").drop("_part")
