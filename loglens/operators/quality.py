"""Data-quality reports and line hygiene for raw access logs.

Raw log files can be re-delivered whole (same path, same line numbers) and
clients sometimes send a line twice (same text on the next line number).
These operators measure and remove such repeats, set aside lines the
cleaning cannot use, and count every kind of defaulted field per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.text import field_count, path_day, request_target, strict_int
from loglens.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from loglens.operators.traffic import event_date
from loglens.sources.access import RAW_MIN_FIELDS, parse_raw_access


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per file position with its line and number of copies.

    Rows sharing ``(path, line_no)`` are copies of one line, so any of them
    may be kept; ``any_value`` lets partial aggregation collapse copies
    before the shuffle.
    """
    return lines.groupBy("path", "line_no").agg(
        F.any_value("line").alias("line"),
        F.count(F.lit(1)).alias("copies"),
    )


# Lines per block when comparing each line with the one before it.
SEND_BLOCK_LINES = 4096


def duplicate_sends(lines: DataFrame, block_lines: int = SEND_BLOCK_LINES) -> DataFrame:
    """Non-empty lines equal byte for byte to the line just before them in the same file.

    Re-delivered copies are first collapsed per file position; partial
    aggregation does that before the shuffle, so even a position copied very
    many times costs one row per task.  Each file is then cut into blocks of
    ``block_lines`` line numbers, and the last line of every block is also
    copied into the next block, so every line meets its predecessor inside
    one ``(path, block)`` group and no group exceeds a block however long a
    file is.
    """
    positions = lines.groupBy("path", "line_no").agg(F.any_value("line").alias("line"))
    block = F.floor((F.col("line_no") - 1) / F.lit(block_lines)).cast("bigint")
    tail = F.pmod(F.col("line_no") - 1, F.lit(block_lines)) == block_lines - 1
    own = F.struct(block.alias("block"), F.lit(False).alias("carried"))
    next_block = F.struct((block + 1).alias("block"), F.lit(True).alias("carried"))
    placements = F.when(tail, F.array(own, next_block)).otherwise(F.array(own))
    placed = positions.select("path", "line_no", "line", F.explode(placements).alias("p")).select(
        "path", "line_no", "line", "p.block", "p.carried"
    )
    in_block = Window.partitionBy("path", "block").orderBy("line_no")
    paired = placed.select(
        "path",
        "line_no",
        "line",
        "carried",
        F.lag("line_no").over(in_block).alias("prev_no"),
        F.lag("line").over(in_block).alias("prev_line"),
    )
    same = (F.col("prev_no") == F.col("line_no") - 1) & (F.col("line") == F.col("prev_line")) & (F.col("line") != "")
    return paired.filter(~F.col("carried") & same).select("path", "line_no", "line")


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines the cleaning drops (under ten fields), with the reason.

    ``reason`` is ``empty`` for the empty line and ``short`` otherwise.
    Together with the clean records these account for every input row once.
    """
    counted = lines.withColumn("field_count", field_count("line"))
    short = counted.filter(F.col("field_count") < RAW_MIN_FIELDS)
    return short.select(
        "path",
        "line_no",
        path_day("path").alias("log_date"),
        "line",
        "field_count",
        F.when(F.col("line") == "", F.lit("empty")).otherwise(F.lit("short")).alias("reason"),
    )


def field_quality_report(lines: DataFrame, geo: DataFrame, geo_rows_bound: int | None = None) -> DataFrame:
    """Per day: lines, short and kept lines, and each kind of defaulted field.

    ``repeated_rows`` counts rows beyond the first of each ``(path, line_no)``;
    it is computed per position, then summed per day.  ``no_geo`` flags kept
    lines whose ip is not in the location table; that table is unique per ip,
    so a left join marks misses without multiplying rows.  It is counted before
    it is broadcast unless ``geo_rows_bound`` says how many rows it can have.
    """
    raw = parse_raw_access(lines).withColumn("log_date", path_day("path"))
    known = geo.select(F.col("ip"), F.lit(True).alias("_known"))
    keys = F.broadcast(known) if geo_rows_bound is not None and geo_rows_bound <= DEFAULT_BROADCAST_ROWS else broadcast_if_small(known)
    flagged = raw.join(keys, "ip", "left")
    kept = F.col("field_count") >= RAW_MIN_FIELDS

    def kept_if(cond: F.Column) -> F.Column:
        return F.count_if(kept & F.coalesce(cond, F.lit(False)))

    per_day = flagged.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~kept).alias("short_lines"),
        F.count_if(kept).alias("kept_lines"),
        kept_if(strict_int("login_type", "int").isNull()).alias("bad_login_type"),
        kept_if(strict_int("status", "int").isNull()).alias("bad_status"),
        kept_if(strict_int("time", "bigint").isNull()).alias("bad_time"),
        kept_if(F.col("ip").contains(" ")).alias("ip_with_port"),
        kept_if(request_target("request") == " ").alias("no_request"),
        kept_if(F.col("_known").isNull()).alias("no_geo"),
    )
    repeats = (
        lines.groupBy("path", "line_no")
        .agg((F.count(F.lit(1)) - 1).alias("extra"))
        .filter(F.col("extra") > 0)
        .groupBy(path_day("path").alias("log_date"))
        .agg(F.sum("extra").alias("repeated_rows"))
    )
    report = per_day.join(repeats, per_day["log_date"].eqNullSafe(repeats["log_date"]), "left").drop(repeats["log_date"])
    return report.withColumn("repeated_rows", F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("bigint"))


def late_lines(clean: DataFrame) -> DataFrame:
    """Lines whose timestamp day differs from their file's day, by lag in days."""
    timed = clean.filter(F.col("timestamp_ms") >= 0).select(
        "log_date", F.datediff("log_date", event_date()).cast("int").alias("lag_days")
    )
    return timed.filter(F.col("lag_days") != 0).groupBy("log_date", "lag_days").agg(F.count(F.lit(1)).alias("lines"))
