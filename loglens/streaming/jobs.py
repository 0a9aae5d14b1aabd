"""Structured Streaming jobs over landed access-log line files.

Log collectors land Parquet files of ``(path, line_no, line)`` rows in a
folder; each job below reads that folder as a stream (``maxFilesPerTrigger``
files per micro-batch, in arrival order), keeps its checkpoint in the
folder it is given, and resumes from it after a stop.

Exactly-once results come from the Parquet file sink's commit log (for
appended rows) or from :mod:`loglens.streaming.tables`, whose outputs are
committed once per micro-batch id (for maintained tables).  Each ``start_*``
function returns the running queries; each ``read_*`` function returns the
current committed result.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.text import strict_int
from loglens.operators import cleaning, quality, referers
from loglens.operators.traffic import day_start_instant, event_date, event_instant
from loglens.schemas import CLEAN_RECORD_COLUMNS
from loglens.sources.lines import LINE_SCHEMA
from loglens.streaming.tables import BatchLog, BatchTable, KeyedTable

# Lateness accepted for event-time results: a day or an hour is final once
# the stream has seen event times this far past its end.
LATENESS = "2 days"


def line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the line files landing in ``landing``."""
    return spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def start_writer(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with ``available_now`` to consume their input."""
    for q in queries:
        q.awaitTermination()


# ---------------------------------------------------------------- cleaning


def start_clean_stream(
    spark: SparkSession,
    landing: str,
    geo: DataFrame,
    output: str,
    quarantine_output: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Clean landing lines into ``output`` (Parquet by log day) and quarantine short lines.

    ``geo`` is a fixed lookup for the run (a stream-static join, broadcast
    when small).  The file sinks commit each batch once, so after any number
    of stops and restarts every input row is cleaned exactly once.
    """
    lines = line_stream(spark, landing, files_per_batch)
    clean = cleaning.clean_records(cleaning.kept_access_lines(lines), geo)
    q_clean = start_writer(
        clean.writeStream.format("parquet").partitionBy("log_date"), os.path.join(checkpoint, "clean"), available_now
    ).start(output)
    bad = quality.quarantine_lines(lines)
    q_bad = start_writer(
        bad.writeStream.format("parquet").partitionBy("log_date"), os.path.join(checkpoint, "quarantine"), available_now
    ).start(quarantine_output)
    return [q_clean, q_bad]


def read_clean_stream(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*CLEAN_RECORD_COLUMNS)


# ---------------------------------------------------------------- referer hits


def start_referer_hits_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Running hits per referer; a batch rewrites only the parts of the table that its referers fall in."""
    counts = referers.referer_counts(cleaning.kept_access_lines(line_stream(spark, landing, files_per_batch)))
    out = KeyedTable(spark, table, ["http_referer"])

    def commit(batch: DataFrame, batch_id: int) -> None:
        out.upsert(batch, batch_id)

    return start_writer(counts.writeStream.outputMode("update").foreachBatch(commit), checkpoint, available_now).start()


def read_referer_hits_stream(spark: SparkSession, table: str) -> DataFrame | None:
    return KeyedTable(spark, table, ["http_referer"]).read()


def read_table(spark: SparkSession, table: str) -> DataFrame | None:
    return BatchTable(spark, table).read()


# ---------------------------------------------------------------- event-day visitors


def start_event_day_visitors_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Distinct visitors per local calendar day of the line timestamps.

    A streaming de-duplication on ``(day, visitor)`` with a watermark keeps
    visitor state only for days that are not yet final (lateness of two days
    past the day's end); each micro-batch then adds its first-seen visitors
    to the per-day counts.
    """
    kept = cleaning.kept_access_lines(line_stream(spark, landing, files_per_batch))
    ms = F.coalesce(strict_int("time", "bigint"), F.lit(-1).cast("bigint"))
    timed = kept.withColumn("timestamp_ms", ms).filter(F.col("timestamp_ms") >= 0)
    days = timed.select(event_date().alias("event_date"), "mid", "user_id").filter(F.col("event_date").isNotNull())
    days = days.withColumn("day_start", day_start_instant(F.col("event_date")))
    first_seen = days.withWatermark("day_start", "3 days").dropDuplicates(["day_start", "event_date", "mid", "user_id"])
    out = BatchTable(spark, table)

    def commit(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= out.latest_batch():
            return
        added = batch.groupBy("event_date").agg(F.count(F.lit(1)).alias("visitors"))
        previous = out.read()
        if previous is not None:
            added = previous.unionByName(added).groupBy("event_date").agg(F.sum("visitors").alias("visitors"))
        out.commit(added.select("event_date", F.col("visitors").cast("bigint")), batch_id)

    return start_writer(first_seen.writeStream.outputMode("append").foreachBatch(commit), checkpoint, available_now).start()


# ---------------------------------------------------------------- hourly status counts


def _hourly_status_counts(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    kept = cleaning.kept_access_lines(line_stream(spark, landing, files_per_batch))
    typed = cleaning.coerce_numeric_fields(kept).filter(F.col("timestamp_ms") >= 0)
    timed = typed.withColumn("event_time", event_instant()).filter(F.col("event_time").isNotNull())
    return (
        timed.withWatermark("event_time", LATENESS)
        .groupBy(F.window("event_time", "1 hour"), "status")
        .agg(F.count(F.lit(1)).alias("hits"))
        .select(F.col("window.start").alias("window_start"), "status", "hits")
    )


def start_final_hourly_status_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Append each hour's hits per status to ``output`` once, when no line within the lateness can change them."""
    counts = _hourly_status_counts(spark, landing, files_per_batch)
    return start_writer(counts.writeStream.format("parquet").outputMode("append"), checkpoint, available_now).start(output)


def start_hourly_status_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Hits per one-hour event-time window and cleaned status.

    The windowed aggregation keeps state only for windows within the
    lateness bound; every micro-batch upserts the windows it changed into
    the maintained table.
    """
    counts = _hourly_status_counts(spark, landing, files_per_batch)
    out = BatchTable(spark, table)

    def commit(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= out.latest_batch():
            return
        previous = out.read()
        merged = batch
        if previous is not None:
            kept_rows = previous.join(batch.select("window_start", "status"), ["window_start", "status"], "left_anti")
            merged = kept_rows.unionByName(batch)
        out.commit(merged, batch_id)

    return start_writer(counts.writeStream.outputMode("update").foreachBatch(commit), checkpoint, available_now).start()


# ---------------------------------------------------------------- de-duplication


def start_dedupe_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Pass each file position ``(path, line_no)`` once; re-delivered copies are dropped.

    The state per path and block of line numbers is the set of passed line
    numbers as merged ranges (:mod:`loglens.streaming.positions`), so it
    grows with the number of files, survives restarts with the checkpoint,
    and the Parquet sink commits every batch once.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    from loglens.streaming import positions

    lines = line_stream(spark, landing, files_per_batch)
    block = F.floor((F.col("line_no") - 1) / F.lit(positions.POSITION_BLOCK)).cast("bigint")
    passed = lines.withColumn("block", block).groupBy("path", "block").applyInPandasWithState(
        positions.pass_new_positions,
        positions.OUTPUT_SCHEMA,
        positions.STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return start_writer(passed.writeStream.format("parquet").outputMode("append"), checkpoint, available_now).start(output)


# ---------------------------------------------------------------- next-day retention


def start_next_day_retention_stream(
    spark: SparkSession, root: str, landing: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Next-day retention per log day, revised as later days arrive.

    Each micro-batch appends its new ``(log_date, visitor)`` pairs to a log
    partitioned by day, then recomputes the report rows of the days it
    touched and of the days before them, reading only those days' partitions.
    """
    kept = cleaning.kept_access_lines(line_stream(spark, landing, files_per_batch))
    pairs = kept.select("log_date", "mid", "user_id").filter(F.col("log_date").isNotNull())
    pair_log = BatchLog(spark, os.path.join(root, "pairs"), partition_col="log_date")
    report = BatchTable(spark, os.path.join(root, "report"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= report.latest_batch():
            return
        batch_pairs = batch.distinct().persist()
        touched = [r["log_date"] for r in batch_pairs.select("log_date").distinct().collect()]
        fresh = batch_pairs
        known = pair_log.read(before=batch_id)
        if known is not None and touched:
            # Only the touched days' partitions are read (partition pruning).
            fresh = fresh.join(known.filter(F.col("log_date").isin(touched)), ["log_date", "mid", "user_id"], "left_anti")
        pair_log.append(fresh, batch_id)
        batch_pairs.unpersist()
        previous = report.read()
        if not touched:
            if previous is not None:
                report.commit(previous, batch_id)
            return
        affected = sorted(set(touched) | {d - dt.timedelta(days=1) for d in touched})
        needed = sorted(set(affected) | {d + dt.timedelta(days=1) for d in affected})
        stored = pair_log.read().filter(F.col("log_date").isin(needed))
        today = stored.filter(F.col("log_date").isin(affected))
        tomorrow = stored.select(F.date_sub("log_date", 1).alias("log_date"), "mid", "user_id", F.lit(True).alias("back"))
        rows = today.join(tomorrow, ["log_date", "mid", "user_id"], "left").groupBy("log_date").agg(
            F.count(F.lit(1)).alias("visitors"), F.count_if(F.col("back").isNotNull()).alias("retained")
        )
        rows = rows.select(
            "log_date",
            "visitors",
            "retained",
            F.coalesce(F.try_divide(F.col("retained").cast("double"), F.col("visitors").cast("double")), F.lit(0.0)).alias(
                "retention_rate"
            ),
        )
        if previous is not None:
            rows = previous.join(rows.select("log_date"), "log_date", "left_anti").unionByName(rows)
        report.commit(rows, batch_id)

    return start_writer(pairs.writeStream.outputMode("append").foreachBatch(commit), checkpoint, available_now).start()


# ---------------------------------------------------------------- cleaning with a live location table


def start_geo_update_stream(
    spark: SparkSession, geo_landing: str, table: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Maintain the exact-IP table from streaming location files (base and updates).

    All lines are kept beside the table.  Addresses named in a batch are
    computed anew from all their lines in date order, so a file that arrives
    late never overrules a newer one.
    """
    from loglens.plans.state import location_lines, merged_places

    lines = line_stream(spark, geo_landing, files_per_batch)
    out, seen = BatchTable(spark, table), BatchLog(spark, os.path.join(table, "lines"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= out.latest_batch():
            return
        seen.append(location_lines(batch), batch_id)
        touched = location_lines(batch).select("ip").distinct()
        places = merged_places(seen.read().join(touched, "ip", "left_semi"))
        previous = out.read()
        if previous is not None:
            places = previous.join(touched, "ip", "left_anti").unionByName(places)
        out.commit(places, batch_id)

    return start_writer(lines.writeStream.foreachBatch(commit), checkpoint, available_now).start()


def start_live_geo_clean_stream(
    spark: SparkSession,
    landing: str,
    geo_table_root: str,
    output: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean streaming access lines with the location table as committed when each batch runs."""
    lines = line_stream(spark, landing, files_per_batch)
    log = BatchLog(spark, output)
    geo_source = BatchTable(spark, geo_table_root)

    def commit(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        geo = geo_source.read()
        if geo is None:
            geo = spark.createDataFrame([], "ip string, province string, city string")
        clean = cleaning.clean_records(cleaning.kept_access_lines(batch), geo.select("ip", "province", "city"))
        log.append(clean, batch_id)

    return start_writer(lines.writeStream.foreachBatch(commit), checkpoint, available_now).start()


def read_log(spark: SparkSession, root: str) -> DataFrame | None:
    return BatchLog(spark, root).read()
