"""Location history on a stream: where an address was said to be, as of any day.

Location files arrive while logs stream in.  Every line of them is kept with
the day it is valid from, so the table of any day can be told at any time:
files that arrive late or in another order, restarts and repeated batches
change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators import cleaning
from loglens.operators.joins import broadcast_if_small
from loglens.plans.state import location_lines
from loglens.streaming.jobs import line_stream, start_writer
from loglens.streaming.tables import BatchLog

HISTORY, HITS = "locations", "hits"


def start_location_history_stream(
    spark: SparkSession, geo_landing: str, root: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Keep every location line that arrives, with the day of its file."""
    history = BatchLog(spark, os.path.join(root, HISTORY))

    def commit(batch: DataFrame, batch_id: int) -> None:
        history.append(location_lines(batch), batch_id)

    return start_writer(line_stream(spark, geo_landing, files_per_batch).writeStream.foreachBatch(commit), checkpoint, available_now).start()


def start_address_hits_stream(
    spark: SparkSession, landing: str, root: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Keep how many cleaned lines each address has on each log day."""
    hits = BatchLog(spark, os.path.join(root, HITS), partition_col="log_date")
    kept = cleaning.kept_access_lines(line_stream(spark, landing, files_per_batch)).select("log_date", "ip")

    def commit(batch: DataFrame, batch_id: int) -> None:
        hits.append(batch.groupBy("log_date", "ip").agg(F.count(F.lit(1)).alias("hits")), batch_id)

    return start_writer(kept.writeStream.foreachBatch(commit), checkpoint, available_now).start()


def place_versions(history: DataFrame) -> DataFrame:
    """One row per address and place it had: ``(ip, place, since, until)``.

    ``since`` is null for the place in the base files, ``until`` (excluded) is
    null for the present one.  On any day the last line counts, by path and
    line number, of the base files and the updates dated until then.
    """
    line = F.struct("path", "line_no", F.struct("province", "city").alias("place"))
    per_day = history.groupBy("ip", F.col("file_date").alias("since")).agg(F.max(line).alias("line"))
    by_day = Window.partitionBy("ip").orderBy(F.asc_nulls_first("since"))
    versions = per_day.select(
        "ip", "since", F.max("line").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("line"),
        F.lead("since").over(by_day).alias("until"),
    )
    return versions.select("ip", "line.place", "since", "until")


def update_effects(hits: DataFrame, history: DataFrame) -> DataFrame:
    """Per log day, what the location updates until then changed: ``(log_date, lines, changed, newly_placed)``.

    ``hits`` is ``(log_date, ip, hits)``.  ``changed`` lines have another place
    than the base files give, ``newly_placed`` ones have an address that the
    base files lack.
    """
    versions = broadcast_if_small(place_versions(history)).alias("v")
    start = broadcast_if_small(place_versions(history.filter(F.col("file_date").isNull())).select("ip", F.col("place").alias("first_place")))
    per_day = hits.groupBy("log_date", "ip").agg(F.sum("hits").alias("hits")).alias("h")
    valid = (
        (F.col("h.ip") == F.col("v.ip"))
        & (F.col("v.since").isNull() | (F.col("v.since") <= F.col("h.log_date")))
        & (F.col("v.until").isNull() | (F.col("v.until") > F.col("h.log_date")))
    )
    placed = per_day.join(versions, valid, "left").select("h.*", "v.place").join(start, "ip", "left")
    changed = ~F.col("place").eqNullSafe(F.col("first_place"))
    counted = lambda condition: F.sum(F.when(condition, F.col("hits")).otherwise(0))
    return placed.groupBy("log_date").agg(
        F.sum("hits").alias("lines"), counted(changed).alias("changed"), counted(changed & F.col("first_place").isNull()).alias("newly_placed"))


def read_update_effects(spark: SparkSession, root: str) -> DataFrame:
    """:func:`update_effects` of all that has streamed in so far."""
    hits, history = (BatchLog(spark, os.path.join(root, name)).read() for name in (HITS, HISTORY))
    if hits is None:
        hits = spark.createDataFrame([], "log_date date, ip string, hits bigint")
    if history is None:
        history = location_lines(spark.createDataFrame([], "path string, line_no bigint, line string"))
    return update_effects(hits.filter(F.col("log_date").isNotNull()), history)
